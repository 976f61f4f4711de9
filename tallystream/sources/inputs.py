"""Readers for input tables, each a ``<name>.parquet`` file or directory in a data directory.

A lakehouse root is also a valid data directory. Its bronze table serves as the raw table, and its
clean table is read directly, so history is deduplicated once rather than by every report.
"""

from pyspark.sql import DataFrame, SparkSession

from tallystream import schemas
from tallystream.operators import silver
from tallystream.schemas import to_ddl
from tallystream.sources.files import HadoopFileSystem, stream_files
from tallystream.sources.lakehouse import BRONZE, Lakehouse

INPUT_TABLES = {
    "transactions_raw": schemas.RAW,
    "transaction_events": schemas.MESSAGE,
    "dlq_corrections": schemas.CORRECTION,
    "fraud_reviews": schemas.REVIEW,
    "user_profiles": schemas.REGISTERED_PROFILE,
    "opening_balances": schemas.BALANCE,
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[table_name])).parquet(
        _path(data_dir, table_name)
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw landing table."""
    if lakehouse := find_lakehouse(spark, data_dir):
        return lakehouse.bronze.read()
    return read_input(spark, data_dir, "transactions_raw")


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read clean transactions from the lakehouse, or derive them from the raw landing table."""
    if lakehouse := find_lakehouse(spark, data_dir):
        return lakehouse.clean.read()
    return silver.clean(read_input(spark, data_dir, "transactions_raw"))


def find_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse | None:
    """Return the lakehouse at ``data_dir`` if it has a bronze table and no raw input, else None."""
    fs = HadoopFileSystem(spark, data_dir)
    raw_path = _path(data_dir, "transactions_raw")
    is_lakehouse = not fs.exists(raw_path) and fs.exists(f"{data_dir}/{BRONZE.name}")
    return Lakehouse(spark, data_dir) if is_lakehouse else None


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's messages."""
    return read_input(spark, data_dir, "transaction_events")


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream.

    The raw table's files may be rewritten upstream. Missing files are skipped, and their
    replacements are read as new files and deduplicated downstream. For any other table, a missing
    file fails the stream.
    """
    path = _path(data_dir, table_name)
    if HadoopFileSystem(spark, path).is_file(path):
        # The file source accepts a directory or glob pattern, but not a single file path.
        path = f"{data_dir}/{{{table_name}.parquet}}"
    ignore_missing_files = str(table_name == "transactions_raw").lower()
    return stream_files(
        spark, path, INPUT_TABLES[table_name], ignoreMissingFiles=ignore_missing_files
    )


def _path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"
