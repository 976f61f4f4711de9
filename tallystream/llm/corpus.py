"""Corpus table access and the row conventions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, defined here as characters and as regular expressions.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(column: str | Column) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(column, F.lit(""))


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def row_key() -> Column:
    """Build a key that distinguishes documents with duplicate or null ids. It sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("anonymous"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def bounded_sample(df: DataFrame, sample_hash: Column, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the lowest ``sample_hash``, which must be a 64-bit hash.

    With a plain limit, every task would send that many rows to a single task. To avoid this, rows are
    prefiltered by a hash threshold that is expected to keep about four times the limit.
    """
    fraction = (4 * limit + 64) / max(df.count(), 1)
    return (
        df.filter(sample_hash.cast("double") <= (2 * fraction - 1) * 2.0**63)
        .orderBy(sample_hash)
        .limit(limit)
    )
