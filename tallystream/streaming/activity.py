"""Event history for detectors that match arbitrarily late transactions with nearby events.

Because lateness is unbounded, history can never be evicted. It is stored in a narrow table
partitioned by day rather than in the state store, where high-volume users would create hot keys.
Each micro-batch reads only the relevant hours, then filters to events close in time to its own.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.times import floor_div, to_micros, time_bucket
from tallystream.operators.skew import salted_join
from tallystream.session import materialize, stage
from tallystream.sources.lakehouse import Lakehouse
from tallystream.sources.tables import TableSpec

_HOUR = timedelta(hours=1)
_DAY = timedelta(days=1)
_EVENT = {
    "transaction_id": "string",
    "user_id": "string",
    "type": "string",
    "amount": "double",
    "event_timestamp": "timestamp",
}


def stream_timestamped_events(lake: Lakehouse) -> DataFrame:
    """Stream clean transactions with a non-null event time, selecting the columns detectors use."""
    return lake.clean.stream().filter("event_timestamp IS NOT NULL").select(*_EVENT)


class ActivityLog:
    """Event history for one detector, which matches a user's events up to ``span`` apart."""

    def __init__(self, lake: Lakehouse, name: str, span: timedelta):
        columns = _EVENT | {"hour": "bigint", "day": "bigint"}
        spec = TableSpec(
            name, columns, "silver", "What a detector has seen", partition_by=["day"]
        )
        self._table = lake.table(spec)
        self._span = span

    def with_neighbours(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Append a batch idempotently and return it, flagged ``is_new``, with nearby past events.

        The result is a superset of the events within the span of a new event for the same user.
        """
        commits = self._table.live_commits()
        prior_commits = [commit for commit in commits if commit.label != label]
        if prior_commits == commits:
            self._table.append(_cluster_by_hour(batch_df), label)
        events_df = batch_df.withColumn("is_new", F.lit(True))
        if not prior_commits:
            return events_df
        nearby_df = self._around(self._table.read_commits(prior_commits), batch_df)
        return materialize(
            events_df.unionByName(nearby_df.withColumn("is_new", F.lit(False)))
        )

    def _around(self, history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        bounds = (
            F.unix_micros("event_timestamp") + sign * to_micros(self._span)
            for sign in (-1, 1)
        )
        hour_range = F.sequence(
            *(floor_div(bound, to_micros(_HOUR)) for bound in bounds)
        )
        hours_df = batch_df.select(F.explode(hour_range).alias("hour")).distinct()
        hours_df = stage(
            hours_df.withColumn("day", floor_div(F.col("hour"), _DAY // _HOUR))
        )
        # Collect only the min and max day to the driver, which is enough for partition pruning.
        first_day, last_day = hours_df.agg(F.min("day"), F.max("day")).first()
        candidates_df = history_df.filter(
            F.col("day").between(first_day, last_day)
        ).join(hours_df, hours_df.columns, "left_semi")

        bucket = time_bucket("event_timestamp", self._span)
        keys_df = batch_df.select(
            "user_id", F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot")
        )
        return salted_join(
            candidates_df.withColumn("slot", bucket),
            keys_df.distinct(),
            keys_df.columns,
            "transaction_id",
        ).select(*_EVENT)


def _cluster_by_hour(events_df: DataFrame) -> DataFrame:
    """Partition events by day and sort by hour to enable partition pruning and page skipping."""
    buckets = {
        "day": time_bucket("event_timestamp", _DAY),
        "hour": time_bucket("event_timestamp", _HOUR),
    }
    return (
        events_df.withColumns(buckets)
        .hint("rebalance", "day")
        .sortWithinPartitions(*buckets)
    )
