"""Reports on late-arriving transactions, the restatements they cause, and ingestion outages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions.money import from_cents, signed_cents
from tallystream.functions.times import (
    floor_div,
    to_micros,
    micros_between,
    parse_timestamp,
    time_bucket,
    utc_date,
)
from tallystream.operators.ordered import BLOCK, Ordering

LATE_AFTER = timedelta(hours=1)
OUTAGE_AFTER = timedelta(hours=1)


def with_max_event_time(transactions: DataFrame) -> DataFrame:
    """Add ``newest_seen``: the maximum event time across all users up to and including this arrival."""
    arrival_order = Ordering([], ["arrival_seq"])
    blocks = arrival_order.split(transactions)
    return arrival_order.scan(blocks, maxima={"newest_seen": "event_timestamp"}).drop(
        BLOCK
    )


def is_late(late_after: timedelta = LATE_AFTER) -> Column:
    """Check if a ``with_max_event_time`` row lags by at least ``late_after``; null without an event time."""
    return micros_between("event_timestamp", "newest_seen") >= to_micros(late_after)


def late_arrivals(
    transactions: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Return transactions that arrived at least ``late_after`` behind the running maximum event time."""
    events = transactions.select(
        "transaction_id", "arrival_seq", "user_id", "event_timestamp"
    )
    seconds_behind = floor_div(
        micros_between("event_timestamp", "newest_seen"), 1_000_000
    )
    return (
        with_max_event_time(events)
        .filter(is_late(late_after))
        .withColumn("seconds_behind", seconds_behind)
        .withColumnRenamed("event_timestamp", "event_time")
    )


def late_restatements(transactions: DataFrame) -> DataFrame:
    """Return the original and restated net for each event date and bank with rows ingested on a later day."""
    is_late_row = F.col("is_late")
    return (
        transactions.filter("event_timestamp IS NOT NULL")
        .withColumn("event_date", utc_date("event_timestamp"))
        .withColumn("is_late", utc_date("ingested_at") > F.col("event_date"))
        .groupBy("event_date", "bank")
        .agg(
            from_cents(F.sum(F.when(is_late_row, 0).otherwise(signed_cents()))).alias(
                "net_at_close"
            ),
            from_cents(F.sum(signed_cents())).alias("net_final"),
            F.count_if(is_late_row).alias("late_rows"),
            F.count_distinct(F.when(is_late_row, F.col("user_id"))).alias("late_users"),
        )
        .filter("late_rows > 0")
    )


def landing_outages(
    raw: DataFrame, gap_threshold: timedelta = OUTAGE_AFTER
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between consecutive ingestion times.

    No such gap fits inside a time bucket as wide as the threshold, so each bucket is pre-aggregated
    to its first and last ingestion time.
    """
    buckets = (
        raw.select(parse_timestamp("ingested_at").alias("landed"))
        .groupBy(time_bucket("landed", gap_threshold).alias("slot"))
        .agg(
            F.min("landed").alias("first_landed"), F.max("landed").alias("last_landed")
        )
    )
    bucket_order = Ordering([], ["slot"])
    gap_micros = micros_between("silent_from", "silent_until")
    return (
        bucket_order.scan(
            bucket_order.split(buckets), previous={"before": ["last_landed"]}
        )
        .selectExpr("before.last_landed AS silent_from", "first_landed AS silent_until")
        .filter(gap_micros > to_micros(gap_threshold))
        .withColumn("silent_seconds", floor_div(gap_micros, 1_000_000))
    )
