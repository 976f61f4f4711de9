"""Approximate metrics over the full history, computed from compact sketches."""

from pyspark.sql import DataFrame, SparkSession

from tallystream.jobs import summaries
from tallystream.operators.messages import summarize_topic_ids
from tallystream.plans.medallion import refresh_clean
from tallystream.reports import estimates
from tallystream.sources.inputs import read_clean, read_raw, read_topic
from tallystream.sources.lakehouse import Lakehouse
from tallystream.streaming.intake import raw_rows


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duplicate rate without storing or shuffling the ids.

    The valid row count is exact, and the distinct id count is accurate to within 2%.
    """
    return estimates.duplicate_rate(read_raw(spark, data_dir))


def approx_active_users(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Estimate daily and trailing weekly active users from stored daily sketches.

    Returns one row per UTC day, accurate to within 5%. The sketches can be merged over any longer
    period without rescanning the transactions, and later runs process only new rows.
    """
    lake = Lakehouse(spark, target)
    refresh_clean(lake, data_dir)
    summaries.start_daily_users_stream(lake).awaitTermination()
    return estimates.active_users(lake.table(summaries.DAILY_USER_SKETCHES).read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per type and channel, to calibrate alert thresholds.

    The median, p90 and p99 are observed amounts, with a rank error of at most 0.1%.
    """
    return estimates.amount_quantiles(read_clean(spark, data_dir))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily ingestion lag, to reveal outages and tail latency.

    Returns one row per UTC ingestion date. The maximum lag is exact, and the percentiles have a
    rank error of at most 0.1%.
    """
    return estimates.ingest_lag(read_clean(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among user and transaction ids, such as a client in a retry loop.

    Values in at least 0.1% of the raw rows are always returned; those below 0.05% never are.
    """
    return estimates.heavy_senders(read_raw(spark, data_dir))


def approx_seen_ids(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Check topic ids against a stored filter, so only possible duplicates need a history lookup.

    Returns one row per id on the topic. ``maybe_seen`` is true for every ingested id, with a false
    positive rate below 1%. Later runs add only newly ingested rows to the filter.
    """
    lake = Lakehouse(spark, target)
    raw_stream = raw_rows(lake, data_dir)
    source_stream = lake.bronze.stream() if raw_stream is None else raw_stream
    summaries.update_seen_ids(lake, source_stream, history=read_raw(spark, data_dir))
    topic_ids = summarize_topic_ids(read_topic(spark, data_dir)).drop(
        "first_broker_time"
    )
    return summaries.flag_maybe_seen_ids(lake, topic_ids)
