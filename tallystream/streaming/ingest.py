"""Ingestion from the message topic into the raw table and the dead-letter archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream.functions.times import format_iso_timestamp
from tallystream.operators.messages import decode
from tallystream.operators.ordered import with_row_numbers
from tallystream.schemas import TOPIC_ORDER
from tallystream.sources.archive import archive_writer
from tallystream.sources.lakehouse import Lakehouse
from tallystream.sources.tables import Table
from tallystream.streaming.runner import running, start, start_table_sink


def to_raw_rows(messages_df: DataFrame, after: int) -> DataFrame:
    """Decode messages into raw rows, adding the ingestion time and a sequence from ``after + 1``.

    ``arrival_seq`` is gapless and ordered by broker time, shard and offset. Decoding runs after the
    sort, so only the payload is shuffled and a hot shard's decoding is spread across all tasks.
    """
    sequenced_df = with_row_numbers(messages_df, TOPIC_ORDER, "arrival_seq", after + 1)
    return decode(sequenced_df).withColumn(
        "ingested_at", format_iso_timestamp(F.current_timestamp())
    )


def start_landing(
    lake: Lakehouse, messages_df: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Append all messages, including malformed ones, to the raw table."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        lake.raw.append(
            to_raw_rows(batch_df, after=_get_max_arrival_seq(lake.raw)), label
        )

    lake.register(lake.raw)
    return start_table_sink(lake.raw, messages_df, write_batch, every)


def start_archive(
    lake: Lakehouse, messages_df: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Write messages that fail ingestion validation to the dead-letter archive."""
    writer = archive_writer(messages_df, lake.archive)
    return start(lake.spark, writer, f"{lake.archive}/_checkpoint", every)


def ingest(lake: Lakehouse, messages_df: DataFrame) -> None:
    """Run the landing and archive queries concurrently on messages new since the last run."""
    with running(start_archive(lake, messages_df)):
        start_landing(lake, messages_df).awaitTermination()


def stream_landed_rows(lake: Lakehouse) -> DataFrame:
    """Stream the lakehouse's own raw table as the source for its downstream tables."""
    lake.keep_to_source("transactions_raw", "the topic")
    return lake.raw.stream()


def _get_max_arrival_seq(raw_table: Table) -> int:
    """Return the maximum ``arrival_seq`` in the latest non-empty commit, or 0 if there is none."""
    for commit in raw_table.history():
        max_seq = raw_table.read_commits([commit]).agg(F.max("arrival_seq")).first()[0]
        if max_seq is not None:
            return max_seq
    return 0
