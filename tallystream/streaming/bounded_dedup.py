"""Deduplication with bounded state, for streams with too many IDs to retain indefinitely.

A row is *late* if its event time is null or it was ingested more than the horizon after that time.
Late rows go to a side output without deduplication. On-time rows are deduplicated by ID and event
time, and each key is evicted from state once any further duplicate would be late.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream.functions.rules import is_valid
from tallystream.functions.times import to_micros, micros_between
from tallystream.operators.silver import cast_raw_columns
from tallystream.session import configured, materialize
from tallystream.sources.lakehouse import Lakehouse
from tallystream.sources.tables import Table, TableSpec
from tallystream.streaming.memory import first_rows_with_new_flag, with_key_markers
from tallystream.streaming.runner import running, start_table_sink

_KEY = ["transaction_id", "event_time"]
_COLUMNS = {
    "arrival_seq": "bigint",
    "transaction_id": "string",
    "user_id": "string",
    "type": "string",
    "amount": "double",
    "event_time": "timestamp",
}
ACCEPTED = TableSpec(
    "accepted_events", _COLUMNS, "silver", "Timely valid events, each once"
)
LATE = TableSpec(
    "late_events", _COLUMNS, "silver", "Valid events too late to be deduplicated"
)

HORIZON = timedelta(hours=4)
_CLOCK_SKEW_TOLERANCE = timedelta(minutes=5)


def start_dedup_stream(
    lake: Lakehouse,
    raw_df: DataFrame,
    horizon: timedelta = HORIZON,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first on-time occurrence of each valid event to ``accepted_events``."""
    accepted_table = lake.table(ACCEPTED)
    on_time_df = _valid_rows_with_timeliness(raw_df, horizon).filter("is_timely")
    # Spark uses the minimum of the two watermarks, so a future-dated event can't evict keys early.
    watermark_delay = f"{(horizon + _CLOCK_SKEW_TOLERANCE).total_seconds():.0f} seconds"
    marked_df = with_key_markers(
        on_time_df.withWatermark("ingested_at", watermark_delay),
        sightings=on_time_df.select(*_KEY).withWatermark("event_time", watermark_delay),
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        accepted_table.append(
            _drop_already_accepted(
                first_rows_with_new_flag(batch_df, _KEY), accepted_table
            ),
            label,
        )

    lake.register(accepted_table)
    # State is evicted one batch after the watermark advances, so no-data batches must be enabled.
    with configured(
        lake.spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
    ):
        return start_table_sink(
            accepted_table, marked_df, write_batch, every, mode="update"
        )


def start_side_output(
    lake: Lakehouse,
    raw_df: DataFrame,
    horizon: timedelta = HORIZON,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append all valid late rows, including duplicates, to ``late_events``."""
    late_table = lake.table(LATE)
    lake.register(late_table)
    return start_table_sink(
        late_table,
        _valid_rows_with_timeliness(raw_df, horizon).filter("NOT is_timely"),
        late_table.append,
        every,
    )


def deduplicate(
    lake: Lakehouse, raw_df: DataFrame, horizon: timedelta = HORIZON
) -> None:
    """Run the deduplication and late-event queries concurrently on rows new since the last run."""
    with running(start_side_output(lake, raw_df, horizon)):
        start_dedup_stream(lake, raw_df, horizon).awaitTermination()


def read_routed_events(lake: Lakehouse) -> DataFrame:
    """Return the union of accepted and late events, tagged with a ``route`` column."""
    accepted_df = lake.table(ACCEPTED).read().withColumn("route", F.lit("accepted"))
    return accepted_df.union(lake.table(LATE).read().withColumn("route", F.lit("late")))


def _valid_rows_with_timeliness(raw_df: DataFrame, horizon: timedelta) -> DataFrame:
    """Return the valid rows with an ``is_timely`` flag."""
    is_timely = micros_between("event_time", "ingested_at") <= to_micros(horizon)
    return (
        cast_raw_columns(raw_df.filter(is_valid()))
        .withColumnRenamed("event_timestamp", "event_time")
        .select(*_COLUMNS, "ingested_at", is_timely.eqNullSafe(True).alias("is_timely"))
    )


def _drop_already_accepted(deduped_df: DataFrame, accepted_table: Table) -> DataFrame:
    """Drop rows from a deduplicated batch if their key was already accepted.

    If the ingestion clock moves back by more than the skew tolerance, an on-time row's key may
    already be evicted from state. The accepted table is read only in that case.
    """
    if accepted_table.version() == 0:
        return deduped_df
    deduped_df = materialize(deduped_df)
    new_df = deduped_df.filter("is_new")
    expired_df = deduped_df.filter("is_new IS NULL")
    if expired_df.isEmpty():
        return new_df
    return new_df.unionByName(expired_df.join(accepted_table.read(), _KEY, "left_anti"))
