"""Reports on suspicious amounts that a fixed threshold misses, and on alert threshold performance."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.money import to_cents, is_deposit, from_cents
from tallystream.functions.rules import LARGE_AMOUNT_THRESHOLD, AlertRule
from tallystream.operators import silver
from tallystream.operators.median import lower_medians
from tallystream.operators.skew import salted_join
from tallystream.operators.trailing import trailing_sums
from tallystream.session import materialize

SWEEP_THRESHOLDS = (50_000, 100_000, 150_000, 250_000, 500_000)


def split_outflows(
    transactions: DataFrame,
    threshold: int = LARGE_AMOUNT_THRESHOLD,
    span: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return outflows at or below the threshold whose per-user rolling sum over ``span`` exceeds it."""
    small_outflows = transactions.filter(~is_deposit() & (F.col("amount") <= threshold))
    sum_exprs = {"window_count": F.lit(1), "window_cents": to_cents()}
    return (
        trailing_sums(small_outflows, ["user_id"], span, sum_exprs)
        .filter(F.col("window_cents") > threshold * 100)
        .select(
            "transaction_id",
            "user_id",
            F.col("event_timestamp").alias("event_time"),
            "window_count",
            from_cents("window_cents").alias("window_amount"),
        )
    )


def amount_outliers(
    transactions: DataFrame, factor: int = 10, min_rows: int = 10
) -> DataFrame:
    """Return transactions above ``factor`` times the user's median, for users with at least ``min_rows``."""
    amounts = materialize(
        transactions.select(
            "transaction_id", "user_id", "type", "amount", to_cents().alias("cents")
        )
    )
    medians = lower_medians(amounts, ["user_id"], "cents", min_rows)
    return (
        salted_join(amounts, medians, ["user_id"], "transaction_id")
        .filter(F.col("cents") > factor * F.col("median"))
        .withColumn("median_amount", from_cents("median"))
        .select("transaction_id", "user_id", "type", "amount", "median_amount")
    )


def threshold_sweep(
    transactions: DataFrame,
    reviews: DataFrame,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Evaluate the default and strict rules at each threshold against the fraud labels, in one pass."""

    def build_rule_metrics(rule: AlertRule):
        is_alert = rule.matches()
        is_fraud = F.col("is_fraud")
        return F.struct(
            F.expr(f"'{rule.name}' AS rule_name"),
            F.expr(f"{rule.threshold}L AS threshold"),
            F.count_if(is_alert).alias("alerts"),
            F.count_if(is_alert & is_fraud).alias("confirmed"),
            F.count_if(is_alert & ~is_fraud).alias("cleared"),
            F.count_if(~is_alert & is_fraud).alias("missed"),
        )

    candidate_rules = [
        AlertRule(threshold, strict)
        for threshold in thresholds
        for strict in (False, True)
    ]
    return (
        silver.with_fraud_labels(transactions, reviews)
        .select(F.inline(F.array(*map(build_rule_metrics, candidate_rules))))
        .selectExpr(
            "*",
            "try_divide(confirmed, confirmed + cleared) AS hit_rate",
            "try_divide(confirmed, confirmed + missed) AS recall",
        )
    )
