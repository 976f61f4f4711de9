"""Approximate metrics from bounded-size sketches, where exact results would require every value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.rules import is_valid
from tallystream.functions.times import floor_div, micros_between, utc_date
from tallystream.operators import sketches


def duplicate_rate(raw: DataFrame) -> DataFrame:
    """Estimate the duplicate rate of valid rows. The distinct count has a standard error of about 0.4%."""
    summary = sketches.summarize(
        raw.filter(is_valid()),
        [],
        valid_rows=sketches.row_count(),
        ids=sketches.hll_sketch("transaction_id", 16),
    )
    return summary.selectExpr(
        "valid_rows", "least(hll_sketch_estimate(ids), valid_rows) AS distinct_ids"
    ).selectExpr("*", "1 - try_divide(distinct_ids, valid_rows) AS duplicate_rate")


def daily_user_sketches(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and an HLL sketch of users (error about 0.8%) per event date."""
    timestamped = transactions.filter("event_timestamp IS NOT NULL")
    return sketches.summarize(
        timestamped.withColumn("event_date", utc_date("event_timestamp")),
        ["event_date"],
        transaction_count=sketches.row_count(),
        users=sketches.hll_sketch("user_id", 14),
    )


def active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day active users. A date may have several input sketches."""
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(F.date_add("event_date", "age").alias("event_date"))
        .agg(
            F.expr("sum(IF(age = 0, transaction_count, 0)) AS transaction_count"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(IF(age = 0, users, NULL))) AS daily_users"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(users)) AS weekly_users"),
        )
        .filter("transaction_count > 0")
    )


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per type and channel."""
    summary = sketches.summarize(
        transactions,
        ["type", "channel"],
        transaction_count=sketches.row_count(),
        amounts=sketches.kll_sketch("amount", "double"),
    )
    quantiles = {
        f"p{p}": sketches.quantile("amounts", p / 100, "double") for p in (50, 90, 99)
    }
    return summary.withColumns(quantiles).drop("amounts")


def ingest_lag(transactions: DataFrame) -> DataFrame:
    """Return the maximum and approximate p50, p95 and p99 ingestion lag in ms per ingestion date."""
    lags = transactions.filter("event_timestamp IS NOT NULL").select(
        utc_date("ingested_at").alias("ingest_date"),
        floor_div(micros_between("event_timestamp", "ingested_at"), 1000).alias(
            "lag_ms"
        ),
    )
    summary = sketches.summarize(
        lags,
        ["ingest_date"],
        transaction_count=sketches.row_count(),
        max_lag_ms=sketches.max_value("lag_ms"),
        lags=sketches.kll_sketch("lag_ms"),
    )
    quantiles = {f"p{p}_ms": sketches.quantile("lags", p / 100) for p in (50, 95, 99)}
    return summary.withColumns(quantiles).drop("lags")


def heavy_senders(
    raw: DataFrame,
    columns: Sequence[str] = ("user_id", "transaction_id"),
    inverse_support: int = 1000,
) -> DataFrame:
    """Find heavy hitters: values that occur in at least ``1 / inverse_support`` of the rows.

    Counts are off by less than a fifth of that threshold, so the cutoff is three quarters of it.
    Values below half the threshold are never returned.
    """
    summary = sketches.summarize(
        raw.unpivot([], list(columns), "key_name", "key_value"),
        ["key_name"],
        total_rows=sketches.row_count(),
        sketch=sketches.frequent_items_sketch("key_value", 15 * inverse_support),
    )
    top_items = F.inline(sketches.most_frequent("sketch", 2 * inverse_support))
    return summary.select(
        "key_name", top_items.alias("key_value", "row_count"), "total_rows"
    ).filter(
        f"key_value IS NOT NULL AND 4 * {inverse_support} * row_count >= 3 * total_rows"
    )
