"""Dead-letter archive of invalid messages, stored as JSON partitioned by UTC year, month and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallystream.functions.times import format_utc_time, utc_date
from tallystream.operators.messages import validate_messages
from tallystream.schemas import ARCHIVE, to_ddl

_PARTITION_COLUMNS = {"year": "int", "month": "int", "day": "int"}
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "ignoreNullFields": "false",
}


def build_archive_records(messages: DataFrame) -> DataFrame:
    """Build one record, with partition columns, for each message that fails ingestion validation.

    The broker timestamp is used as the failure time to keep reruns deterministic. ``archive_key``
    is a lookup key rather than a file name, so records with the same key are all retained.
    """
    date_parts = F.split(utc_date("broker_time").cast("string"), "-")
    archive_key = F.format_string(
        "dlq/%s/%s_%s.json",
        F.array_join(date_parts, "/"),
        F.coalesce("transaction_id", F.lit("unknown")),
        format_utc_time("broker_time", separator=""),
    )
    return (
        validate_messages(messages)
        .filter("error_reason IS NOT NULL")
        .withColumns(
            {"archive_key": archive_key}
            | {name: date_parts[i] for i, name in enumerate(_PARTITION_COLUMNS)}
        )
        .withColumnsRenamed({"broker_time": "failed_at", "raw_payload": "raw_event"})
        .select(*ARCHIVE, *_PARTITION_COLUMNS)
    )


def archive_writer(messages: DataFrame, path: str) -> DataStreamWriter:
    """Return a file sink for invalid messages. Its metadata log ensures exactly-once output."""
    return (
        build_archive_records(messages)
        .writeStream.format("json")
        .partitionBy(*_PARTITION_COLUMNS)
        .options(path=path, **_JSON_OPTIONS)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive and derive ``archive_date``. Filters on it benefit from partition pruning."""
    records = (
        spark.read.schema(to_ddl(ARCHIVE | _PARTITION_COLUMNS))
        .options(**_JSON_OPTIONS)
        .json(path)
    )
    return records.select(
        *ARCHIVE, F.make_date(*_PARTITION_COLUMNS).alias("archive_date")
    )
