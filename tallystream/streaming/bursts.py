"""Streaming alerts for high-frequency and repeated-amount transactions."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream.operators.trailing import trailing_counts
from tallystream.reports.bursts import HIGH_FREQUENCY, REPEATED_AMOUNT, BurstPattern
from tallystream.sources.lakehouse import Lakehouse
from tallystream.sources.tables import TableSpec
from tallystream.streaming.activity import ActivityLog, stream_timestamped_events
from tallystream.streaming.runner import start_table_sink

BURST_ALERTS = TableSpec(
    "burst_alerts",
    {
        "transaction_id": "string",
        "pattern": "string",
        "user_id": "string",
        "event_time": "timestamp",
    },
    "silver",
    "Transactions that end a burst, once per pattern",
)


def start_burst_alerts(
    lake: Lakehouse,
    patterns: tuple[BurstPattern, ...] = (HIGH_FREQUENCY, REPEATED_AMOUNT),
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Stream the clean table and append each alert when its window first reaches the threshold."""
    alerts_table = lake.table(BURST_ALERTS)
    activity_log = ActivityLog(
        lake, "burst_activity", max(pattern.span for pattern in patterns)
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        events_df = activity_log.with_neighbours(batch_df, label)
        alert_dfs = (_find_new_burst_alerts(events_df, pattern) for pattern in patterns)
        alerts_table.append(reduce(DataFrame.union, alert_dfs), label)

    lake.register(alerts_table)
    return start_table_sink(
        alerts_table, stream_timestamped_events(lake), write_batch, every
    )


def _find_new_burst_alerts(events_df: DataFrame, pattern: BurstPattern) -> DataFrame:
    """Return alerts for events whose trailing window meets the threshold for the first time.

    Any such window contains a new event, so ``events_df`` covers it fully. Truncated windows
    contain no new events, so their counts are unchanged and they raise no alert.
    """
    count_conditions = {"now": F.lit(True), "before": ~F.col("is_new")}
    return (
        trailing_counts(
            events_df,
            pattern.keys,
            pattern.span,
            count_conditions,
            f"now >= {pattern.min_rows}",
        )
        .filter(f"is_new OR before < {pattern.min_rows}")
        .select(
            "transaction_id",
            F.lit(pattern.name).alias("pattern"),
            "user_id",
            F.col("event_timestamp").alias("event_time"),
        )
    )
