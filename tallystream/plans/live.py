"""Tables maintained by streaming queries. Results do not depend on batch size, stops or restarts."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallystream.jobs.update import get_last_policy
from tallystream.plans.medallion import refresh_bronze, refresh_clean, updated
from tallystream.sources.inputs import stream_input
from tallystream.sources.lakehouse import ChangedSourceError, Lakehouse
from tallystream.streaming import (
    bounded_dedup,
    bursts,
    cases,
    health,
    live_tables,
    pass_through,
)
from tallystream.streaming.intake import stream_topic_batches


def stream_balance_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batch_size: int | None = None
) -> DataFrame:
    """Update balances incrementally by upserting the accounts affected by each micro-batch.

    The ``live_balances`` table matches a full recompute, but the cost scales with the batch rather
    than the full history. Each batch is committed atomically.
    """
    lake = Lakehouse(spark, target, batch_size=batch_size)
    _run_after_clean(lake, data_dir, live_tables.start_live_balances)
    return lake.keyed_table(live_tables.LIVE_BALANCES).read()


def stream_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batch_size: int | None = None
) -> DataFrame:
    """Maintain hourly counts and amounts per channel and type, including late events.

    Rows are grouped by UTC event hour. A late row updates its own hour however late it arrives.
    """
    lake = Lakehouse(spark, target, batch_size=batch_size)
    _run_after_clean(lake, data_dir, live_tables.start_hourly_volume)
    return lake.keyed_table(live_tables.HOURLY_VOLUME).read()


def stream_burst_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batch_size: int | None = None
) -> DataFrame:
    """Raise burst alerts as events arrive, even if a burst spans batches or arrives out of order.

    Returns one row per transaction and pattern: six transactions, or three with the same amount, by
    one user within two seconds. A late row can trigger alerts on rows that arrived before it.
    """
    lake = Lakehouse(spark, target, batch_size=batch_size)
    _run_after_clean(lake, data_dir, bursts.start_burst_alerts)
    return lake.table(bursts.BURST_ALERTS).read()


def stream_alert_cases(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batch_size: int | None = None
) -> DataFrame:
    """Sessionize each user's alerts into cases, so that analysts can review them together.

    Returns one row per case. A gap of more than 30 minutes starts a new case, and a late alert may
    merge two existing cases.
    """
    lake = Lakehouse(spark, target, batch_size=batch_size)
    _run_after_clean(
        lake, data_dir, cases.start_alert_cases, get_last_policy(lake).alert_rule
    )
    return lake.keyed_table(cases.ALERT_CASES).read()


def stream_pass_through(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batch_size: int | None = None
) -> DataFrame:
    """Detect pass-through activity by matching large deposits with outflows as they stream in.

    Returns one row per pair of a deposit of at least 50,000 and an outflow of 90% to 100% of that
    amount by the same user within ten minutes. Either side may arrive first.
    """
    lake = Lakehouse(spark, target, batch_size=batch_size)
    _run_after_clean(lake, data_dir, pass_through.start_pass_throughs)
    return lake.table(pass_through.PASS_THROUGHS).read()


def stream_alert_status(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batch_size: int | None = None
) -> DataFrame:
    """Maintain the review queue by merging the review stream with the alert stream.

    Returns one row per alert. Its status is confirmed, cleared or open, based on the latest review
    with a decision. A review may arrive before its alert.
    """
    lake = Lakehouse(spark, target, batch_size=batch_size)
    reviews = stream_input(spark, data_dir, "fraud_reviews")
    rule = get_last_policy(lake).alert_rule
    _run_after_clean(lake, data_dir, live_tables.start_review_queue, reviews, rule)
    return lake.keyed_table(live_tables.REVIEW_QUEUE).read()


def stream_bounded_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batch_size: int | None = None
) -> DataFrame:
    """Deduplicate with bounded state, routing late rows to a side output.

    Valid rows ingested within four hours of their event time are ``accepted``, once per id and
    event time. All later valid rows, including duplicates, are ``late``, so none is lost. Only keys
    from the last four hours are kept in state between batches.
    """
    lake = Lakehouse(spark, target, batch_size=batch_size)
    bounded_dedup.deduplicate(lake, refresh_bronze(lake, data_dir))
    return bounded_dedup.read_routed_events(lake)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batch_size: int | None = None
) -> DataFrame:
    """Monitor the topic's invalid message rate over a one-hour sliding window.

    Returns one row per non-empty window, with windows starting on each UTC quarter hour. A message
    is invalid if ingest validation would archive it.
    """
    lake = Lakehouse(spark, target, batch_size=batch_size)
    live_tables.start_topic_quality(
        lake, stream_topic_batches(lake, data_dir)
    ).awaitTermination()
    return lake.keyed_table(live_tables.TOPIC_QUALITY).read()


def stream_health_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batch_size: int | None = None
) -> DataFrame:
    """Update the stored tables and return the input rows, dropped rows and state size per batch.

    Metrics come from the streams' progress log, so they include earlier runs on ``target`` by any
    job. A target that was loaded from a different source is reported on but not updated.
    """
    lake = Lakehouse(spark, target, batch_size=batch_size)
    with suppress(ChangedSourceError):
        updated(lake, data_dir)
    return health.batch_health(lake)


def _run_after_clean(
    lake: Lakehouse,
    data_dir: str,
    start_job: Callable[..., StreamingQuery],
    *args: object
) -> None:
    """Refresh the clean table, then run a downstream streaming job to completion."""
    refresh_clean(lake, data_dir)
    start_job(lake, *args).awaitTermination()
