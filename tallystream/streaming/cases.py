"""Sessionization of each user's alerts into cases.

Spark's session windows either drop late rows or rewrite all sessions in every batch, so the cases
table serves as the state instead. Each micro-batch merges its alerts with existing cases within the
session gap, upserts the results and deletes any cases that were merged into another.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream.functions.money import to_cents, from_cents
from tallystream.functions.rules import AlertRule
from tallystream.functions.times import to_micros, micros_between, time_bucket
from tallystream.sources.lakehouse import Lakehouse
from tallystream.sources.tables import KeyedTable, TableSpec
from tallystream.streaming.runner import start_table_sink

ALERT_CASES = TableSpec(
    "alert_cases",
    {
        "user_id": "string",
        "case_start": "timestamp",
        "case_end": "timestamp",
        "alert_count": "bigint",
        "total_amount": "double",
    },
    "gold",
    "Runs of one user's alerts without a long pause",
    key=("user_id", "case_start"),
)


def start_alert_cases(
    lake: Lakehouse,
    rule: AlertRule = AlertRule(),
    gap: timedelta = timedelta(minutes=30),
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Stream the clean table and upsert cases. Only inactivity longer than ``gap`` ends a case."""
    cases_table = lake.keyed_table(ALERT_CASES)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        partial_cases_df = _aggregate_partial_cases(batch_df, gap).withColumn(
            "is_new", F.lit(True)
        )
        if cases_table.version():
            existing_df = _find_candidate_cases(cases_table, batch_df, gap)
            partial_cases_df = partial_cases_df.unionByName(
                existing_df.withColumn("is_new", F.lit(False))
            )
        cases_table.upsert(
            _merge_cases(partial_cases_df, gap), label, removed=F.col("swallowed")
        )

    lake.register(cases_table)
    alerts_df = (
        lake.clean.stream().filter(rule.matches()).filter("event_timestamp IS NOT NULL")
    )
    return start_table_sink(
        cases_table,
        alerts_df.select("user_id", "amount", "event_timestamp"),
        write_batch,
        every,
    )


def _aggregate_partial_cases(alerts_df: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each user's alerts into ``gap``-wide time buckets, which never span two cases.

    This leaves at most one row per user and bucket to merge, regardless of alert volume.
    """
    return (
        alerts_df.groupBy("user_id", time_bucket("event_timestamp", gap))
        .agg(
            F.min("event_timestamp").alias("case_start"),
            F.max("event_timestamp").alias("case_end"),
            F.count("*").alias("alert_count"),
            from_cents(F.sum(to_cents())).alias("total_amount"),
        )
        .select(*ALERT_CASES.columns)
    )


def _find_candidate_cases(
    cases_table: KeyedTable, alerts_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the affected users' cases that end no earlier than ``gap`` before the first alert."""
    cutoff_micros = alerts_df.agg(
        F.min(F.unix_micros("event_timestamp")) - to_micros(gap)
    ).first()[0]
    recent_df = cases_table.read(
        reached=F.col("case_end") >= F.timestamp_micros(F.lit(cutoff_micros))
    )
    return recent_df.join(
        alerts_df.select("user_id").distinct(), "user_id", "left_semi"
    )


def _merge_cases(partial_cases_df: DataFrame, gap: timedelta) -> DataFrame:
    """Return new and updated cases, plus superseded cases flagged ``swallowed`` for deletion."""
    user_window = Window.partitionBy("user_id").orderBy("case_start", "is_new")
    prev_max_end = F.max("case_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        micros_between(prev_max_end, "case_start") <= to_micros(gap)
    ).eqNullSafe(True)
    case_window = Window.partitionBy("user_id", "case_no")
    return (
        partial_cases_df.withColumn("swallowed", is_within_gap)
        .withColumn("case_no", F.count_if(~F.col("swallowed")).over(user_window))
        .withColumns(
            {
                "case_end": F.max("case_end").over(case_window),
                "alert_count": F.sum("alert_count").over(case_window),
                "total_amount": from_cents(
                    F.sum(to_cents("total_amount")).over(case_window)
                ),
                "changed": F.max("is_new").over(case_window),
            }
        )
        .filter("changed AND NOT (swallowed AND is_new)")
    )
