"""Readers for an externally managed raw table in the catalog, in any format the session supports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.times import parse_timestamp
from tallystream.schemas import RAW

# Epoch microseconds leave this many bits of a BIGINT unused until the year 2112.
_TIEBREAK_BITS = 11
_MAX_ARRIVAL_SEQ = 2**63 - 1


def read_raw_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a catalog table and conform it to the raw schema."""
    return to_raw_schema(spark.read.table(table_name))


def stream_raw_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a catalog table as a stream and conform it to the raw schema.

    If a Delta table's files are rewritten, their rows are re-emitted instead of failing the stream,
    and are deduplicated downstream. Other formats ignore the ``ignoreChanges`` option.
    """
    return to_raw_schema(
        spark.readStream.option("ignoreChanges", "true").table(table_name)
    )


def to_raw_schema(df: DataFrame) -> DataFrame:
    """Conform ingested rows to the raw schema, generating ``arrival_seq`` if it is missing.

    The generated sequence is ordered by ``ingested_at``, with unparseable timestamps last. A payload
    hash breaks ties within a microsecond, so deduplication keeps the same record on reruns.
    Generated values may not be unique, so corrections, which identify rows by ``arrival_seq``,
    require a source table that provides the column.
    """
    if "arrival_seq" not in df.columns:
        tiebreaker = F.pmod(F.xxhash64("raw_payload"), F.lit(2**_TIEBREAK_BITS))
        arrival_seq = (
            F.shiftleft(F.unix_micros(parse_timestamp("ingested_at")), _TIEBREAK_BITS)
            + tiebreaker
        )
        df = df.withColumn(
            "arrival_seq", F.coalesce(arrival_seq, F.lit(_MAX_ARRIVAL_SEQ))
        )
    return df.withColumn("amount", F.col("amount").try_cast("double")).select(*RAW)
