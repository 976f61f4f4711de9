"""Burst detection: many transactions, or a repeated amount, from one user within seconds."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.money import to_cents, from_cents
from tallystream.functions.rules import AlertRule
from tallystream.operators.trailing import trailing_counts, with_trailing_totals


@dataclass(frozen=True)
class BurstPattern:
    """A burst of at least ``min_rows`` transactions with the same ``keys`` within ``span``, inclusive."""

    name: str
    keys: tuple[str, ...]
    min_rows: int
    span: timedelta = timedelta(seconds=2)

    @property
    def moment(self) -> list[str]:
        """The grouping columns for transactions that share the same trailing window."""
        return [*self.keys, "event_timestamp"]

    def with_hits(self, counts: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` to counts grouped by ``moment``: ``n`` if the group ends a burst, else 0."""
        window_counts = with_trailing_totals(
            counts, self.keys, self.span, {output_col: "n"}
        )
        return window_counts.withColumn(
            output_col, F.expr(f"IF({output_col} >= {self.min_rows}, n, 0)")
        )


HIGH_FREQUENCY = BurstPattern("high_frequency", ("user_id",), 6)
REPEATED_AMOUNT = BurstPattern("repeated_amount", ("user_id", "amount"), 3)


def burst_alerts(
    transactions: DataFrame, pattern: BurstPattern, count_col: str
) -> DataFrame:
    """Return transactions whose trailing window matches ``pattern``, with the window's row count."""
    count_conditions = {count_col: F.lit(True)}
    is_burst = f"{count_col} >= {pattern.min_rows}"
    return trailing_counts(
        transactions, pattern.keys, pattern.span, count_conditions, is_burst
    ).select(
        "transaction_id",
        *pattern.keys,
        F.col("event_timestamp").alias("event_time"),
        count_col,
    )


def user_risk_summary(transactions: DataFrame) -> DataFrame:
    """Return hits per pattern and the flagged amount for each user with bursts or large withdrawals.

    Transactions with the same user, amount and timestamp share all their windows. They are
    pre-aggregated and then rolled up in stages, which avoids a join back to the transactions.
    """
    amount_counts = transactions.groupBy(*REPEATED_AMOUNT.moment).agg(
        F.count("*").alias("n"),
        F.count_if(AlertRule(strict=True).matches()).alias("large"),
    )
    timestamp_totals = (
        REPEATED_AMOUNT.with_hits(amount_counts, "repeated")
        .groupBy(*HIGH_FREQUENCY.moment)
        .agg(
            *(F.sum(name).alias(name) for name in ("n", "large", "repeated")),
            F.sum(to_cents() * F.col("n")).alias("all_cents"),
            F.sum(to_cents() * F.greatest("repeated", "large")).alias("flagged_cents"),
        )
    )
    return (
        HIGH_FREQUENCY.with_hits(timestamp_totals, "fast")
        .filter("fast + repeated + large > 0")
        .groupBy("user_id")
        .agg(
            F.sum("fast").alias("velocity_hits"),
            F.sum("repeated").alias("repeat_hits"),
            F.sum("large").alias("large_withdrawals"),
            from_cents(F.expr("sum(IF(fast > 0, all_cents, flagged_cents))")).alias(
                "flagged_amount"
            ),
        )
    )
