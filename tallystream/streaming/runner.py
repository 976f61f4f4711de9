"""Helpers for starting streaming queries and committing each micro-batch exactly once.

Every ``start_*`` function in this package takes a trigger interval, ``every``. If omitted, the query
processes the available data and stops. With an interval such as ``"10 seconds"``, it keeps running.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallystream.session import configured, is_local
from tallystream.sources.files import HadoopFileSystem
from tallystream.sources.tables import KeyedTable, Table, batch_label

# Applied to each query unless already set on the session. State outgrows the heap, so use RocksDB,
# without row count tracking, which would cost a read per write. Microsecond timestamps get Parquet
# statistics, which let later batches skip old files. Without artifact isolation, queries share a
# class loader and reuse the code that Spark generated for earlier queries.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.artifact.isolation.enabled": "false",
}
# On a mounted file system, Hadoop's FileContext API spawns a process for every rename.
_MOUNTED_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


class StaleCheckpointError(RuntimeError):
    """Raised when a stream's checkpoint is behind its target table."""


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    every: str | None,
    table: str | None = None,
) -> StreamingQuery:
    """Start a query checkpointed at ``checkpoint_path``, optionally writing to a catalog table.

    The defaults are set only during startup, when the query copies the session configuration.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", checkpoint_path).trigger(**trigger)
    with configured(spark, _get_missing_defaults(spark, checkpoint_path)):
        return writer.toTable(table) if table else writer.start()


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. The last batch is replayed after a crash."""
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    return start(stream_df.sparkSession, writer, checkpoint_path, every)


def start_table_sink(
    table: Table | KeyedTable,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start an exactly-once table sink. ``write_batch`` must commit under the label it is given."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch_once(table, batch_df, batch_id, write_batch)

    return start_foreach_batch(
        stream_df, get_checkpoint_path(table), process_batch, every, mode
    )


def get_checkpoint_path(table: Table | KeyedTable) -> str:
    """Return the table's streaming checkpoint path, which must exist if any batch was committed."""
    checkpoint_exists = HadoopFileSystem(table.spark, table.checkpoint).exists(
        table.checkpoint
    )
    if not checkpoint_exists and table.last_batch() >= 0:
        raise StaleCheckpointError(
            f"{table.spec.name} holds batches, but its checkpoint is gone"
        )
    return table.checkpoint


def write_batch_once(
    table: Table | KeyedTable,
    batch_df: DataFrame,
    batch_id: int,
    write_batch: Callable[[DataFrame, str], object],
) -> None:
    """Write a batch idempotently, skipping the write if it is already committed to the table.

    A replayed batch is still evaluated, because that is what advances the stream's state. Only the
    last batch can be replayed; an earlier id would mean new rows under an existing label.
    """
    last_batch_id = table.last_batch()
    if batch_id < last_batch_id:
        raise StaleCheckpointError(
            f"{table.spec.name} holds batch {last_batch_id}, but got {batch_id}"
        )
    if batch_id == last_batch_id:
        batch_df.write.format("noop").mode("append").save()
    else:
        write_batch(batch_df, batch_label(batch_id))


@contextmanager
def running(query: StreamingQuery) -> Iterator[None]:
    """Run a block alongside the query, then await termination. Stop the query if the block raises."""
    try:
        yield
        query.awaitTermination()
    finally:
        query.stop()


class Chain(list[StreamingQuery]):
    """Active streaming queries, ordered upstream first. Exiting a ``with`` block stops them."""

    def catch_up(self) -> None:
        """Block until every query has processed all available data, leaving the queries running."""
        for query in self:
            query.processAllAvailable()

    def __enter__(self) -> "Chain":
        return self

    def __exit__(self, *_: object) -> None:
        for query in self:
            query.stop()


def _get_missing_defaults(spark: SparkSession, checkpoint_path: str) -> dict[str, str]:
    defaults = _STREAM_DEFAULTS | (
        _MOUNTED_DEFAULTS if checkpoint_path.startswith("file:") else {}
    )
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
