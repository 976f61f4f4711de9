"""Individual and combined metrics for the operations dashboard."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.money import to_cents, from_cents
from tallystream.functions.rules import is_valid
from tallystream.schemas import ACCOUNT_KEY


def total_processed(raw: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the received row count and the processed transaction count, user count and amount."""
    return transactions.agg(
        F.count("*").alias("processed"),
        F.count_distinct("user_id").alias("user_count"),
        from_cents(F.coalesce(F.sum(to_cents()), F.lit(0))).alias("processed_amount"),
    ).select(raw.agg(F.count("*")).scalar().alias("received"), "*")


def duplicate_rate(raw: DataFrame) -> DataFrame:
    """Compute the fraction of valid rows that duplicate the id of an earlier valid row."""
    return (
        raw.filter(is_valid())
        .selectExpr(
            "count(*) AS valid_rows", "count(DISTINCT transaction_id) AS distinct_ids"
        )
        .selectExpr("*", "valid_rows - distinct_ids AS duplicates")
        .selectExpr("*", "try_divide(duplicates, valid_rows) AS duplicate_rate")
    )


def with_shares(counts: DataFrame) -> DataFrame:
    """Add a ``share`` column with each ``row_count`` as a fraction of the total."""
    total = counts.agg(F.sum("row_count")).scalar()
    return counts.withColumn("share", F.col("row_count") / total)


def quarantine_breakdown(quarantined: DataFrame) -> DataFrame:
    """Return the count and share of quarantined rows per error reason."""
    return with_shares(
        quarantined.groupBy("error_reason").agg(F.count("*").alias("row_count"))
    )


def alert_breakdown(alerts: DataFrame) -> DataFrame:
    """Return alert, withdrawal and user counts and the total amount per fraud reason."""
    return alerts.groupBy("fraud_reason").agg(
        F.count("*").alias("alert_count"),
        F.count_if(F.col("type") == "withdrawal").alias("withdrawal_count"),
        F.count_distinct("user_id").alias("user_count"),
        from_cents(F.sum(to_cents())).alias("total_amount"),
    )


def top_balances(balances: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the highest balances. Each task keeps a local top N, and only the global top N is ranked."""
    sort_cols = [F.desc("balance"), *ACCOUNT_KEY]
    rank = F.row_number().over(Window.orderBy(*sort_cols)).alias("place")
    return (
        balances.orderBy(*sort_cols).limit(top_n).select(rank, *ACCOUNT_KEY, "balance")
    )


def summary_metrics(
    raw: DataFrame,
    quarantined: DataFrame,
    transactions: DataFrame,
    alerts: DataFrame,
    balances: DataFrame,
) -> DataFrame:
    """Summarize the five tables in one row: row counts, duplicate count and balance totals."""
    row_count = F.count("*")
    total_balance = from_cents(F.coalesce(F.sum(to_cents("balance")), F.lit(0)))
    metrics = {
        "quarantined": quarantined.agg(row_count),
        "duplicates": duplicate_rate(raw).select("duplicates"),
        "processed": transactions.agg(row_count),
        "alerts": alerts.agg(row_count),
        "accounts": balances.agg(row_count),
        "balance_total": balances.agg(total_balance),
        "top_ten_total": top_balances(balances).agg(total_balance),
    }
    metric_cols = (metric.scalar().alias(name) for name, metric in metrics.items())
    return raw.agg(row_count.alias("received")).select("*", *metric_cols)


def build_widgets(
    raw: DataFrame,
    quarantined: DataFrame,
    transactions: DataFrame,
    alerts: DataFrame,
    balances: DataFrame,
) -> DataFrame:
    """Union all five widgets into rows of ``widget``, ``label``, ``place`` and ``figure``."""

    def build_widget(
        name: str, df: DataFrame, label: str, metric: str, rank: str = "0"
    ) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS widget",
            f"{label} AS label",
            f"{rank} AS place",
            f"CAST({metric} AS DOUBLE) AS figure",
        )

    widgets = [
        build_widget("total_processed", transactions, "'all'", "count(*)"),
        build_widget("duplicate_rate", duplicate_rate(raw), "'all'", "duplicate_rate"),
        build_widget(
            "quarantine",
            quarantined.groupBy("error_reason").count(),
            "error_reason",
            "count",
        ),
        build_widget(
            "alerts", alerts.groupBy("fraud_reason").count(), "fraud_reason", "count"
        ),
        build_widget(
            "top_balances", top_balances(balances), "user_id", "balance", "place"
        ),
    ]
    return reduce(DataFrame.union, widgets)
