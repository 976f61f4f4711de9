"""Streaming sources that read a data directory's raw table and topic into a lakehouse.

Input files are not sorted, so limiting files per trigger could deliver a duplicate before its
original. The first query therefore reads all new files and only sorts them into a staging table.
Downstream queries read that table using Spark's native bounded micro-batches.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.schemas import TOPIC_ORDER
from tallystream.sources.files import HadoopFileSystem
from tallystream.sources.inputs import find_lakehouse, read_topic, stream_input
from tallystream.sources.lakehouse import Lakehouse
from tallystream.sources.tables import TableSpec
from tallystream.streaming.runner import start_table_sink


def raw_rows(lake: Lakehouse, data_dir: str) -> DataFrame | None:
    """Stream the raw table in ``data_dir``, or return ``None`` if that is the target lakehouse."""
    source_lake = find_lakehouse(lake.spark, data_dir)
    if source_lake and source_lake.root == lake.root:
        return None
    lake.keep_to_source(
        "transactions_raw", HadoopFileSystem(lake.spark, data_dir).absolute(data_dir)
    )
    return (
        source_lake.bronze.stream()
        if source_lake
        else stream_input(lake.spark, data_dir, "transactions_raw")
    )


def stream_topic_batches(
    lake: Lakehouse,
    data_dir: str,
    starting_offsets: str = "earliest",
    every: str | None = None,
) -> DataFrame:
    """Stream the topic in ``data_dir`` using the lakehouse's batch size.

    ``starting_offsets`` selects whether to start at the ``earliest`` message or after the
    ``latest`` one. The position is persisted on the first run and reused on all later runs.
    """
    lake.keep_to_source(
        "transaction_events", HadoopFileSystem(lake.spark, data_dir).absolute(data_dir)
    )
    messages_df = stream_input(lake.spark, data_dir, "transaction_events")
    if (position_json := lake.settled("topic_start")) is None:
        max_position_df = read_topic(lake.spark, data_dir).agg(F.max(_topic_position()))
        position_json = lake.settle(
            "topic_start",
            json.dumps(
                max_position_df.first()[0] if starting_offsets == "latest" else None
            ),
        )
    if position := json.loads(position_json):
        messages_df = messages_df.filter(
            _topic_position() > F.lit(position).cast("array<bigint>")
        )
    return rebatch_stream(lake, "topic_queue", messages_df, TOPIC_ORDER, every)


def rebatch_stream(
    lake: Lakehouse,
    name: str,
    df: DataFrame,
    sort_cols: Sequence[str],
    every: str | None = None,
) -> DataFrame:
    """Rebatch a stream to the lakehouse's batch size, in order, via the staging table ``name``.

    If ``every`` is set, the staging query keeps running. A lakehouse initialized without a batch
    size has no staging table and can't add one later, since all its files would be treated as new.
    """
    if lake.batch_size:
        lake.keep_to_source(name, "a queue")
    elif lake.settle(name, "its source") == "its source":
        return df
    spec = TableSpec(
        name, dict(df.dtypes), "bronze", "New rows, cut into batches", order=sort_cols
    )
    staging_table = lake.table(spec)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        staging_table.append(staging_table.arrange(batch_df), label)

    query = start_table_sink(staging_table, df, write_batch, every)
    if every is None:
        query.awaitTermination()
    return staging_table.stream()


def _topic_position() -> Column:
    return F.array(F.unix_micros("broker_time"), "shard_id", "shard_offset")
