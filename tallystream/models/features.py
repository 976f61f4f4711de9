"""Feature definitions for the fraud models, as named SQL expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions.rules import LARGE_AMOUNT_THRESHOLD
from tallystream.functions.times import micros_between, utc_hour
from tallystream.operators.ordered import Ordering
from tallystream.schemas import CHANNELS

# Derived from the transaction alone. These have at most a few thousand distinct value combinations.
TRANSACTION_FEATURES = {
    "amount_band": "least(greatest(rint(4 * ln(amount / 10000)), -32), 32) / 4",
    "is_large": f"amount > {LARGE_AMOUNT_THRESHOLD}",
    "is_withdrawal": "type = 'withdrawal'",
    "is_transfer": "type = 'transfer'",
    "is_at_night": "hour < 5",
    "is_undated": "hour IS NULL",
} | {f"via_{channel}": f"lower(trim(channel)) = '{channel}'" for channel in CHANNELS}

# Available at ingestion time, derived from the transaction and the user's earlier arrivals.
HISTORY_FEATURES = {
    "is_first": "seen = 1",
    "log_seen": "ln(seen)",
    "above_usual": "(log_amount - try_divide(log_total - log_amount, seen - 1)) / 1000",
    "log_pause": "log1p(pause_seconds)",
    "is_in_burst": "pause_seconds <= 2",
    "is_soon_after": "pause_seconds <= 3600",
    "repeats_amount": "amount = previous.amount",
    "passes_deposit_on": (
        "previous.type = 'deposit' AND type != 'deposit' AND pause_seconds <= 600 "
        "AND amount BETWEEN 0.9 * previous.amount AND previous.amount"
    ),
    "switches_account": "account_number != previous.account_number",
    "is_late": "lag_seconds >= 3600",
}


def with_hour(transactions: DataFrame) -> DataFrame:
    """Add the UTC ``hour`` column required by ``TRANSACTION_FEATURES``."""
    return transactions.withColumn("hour", utc_hour("event_timestamp"))


def with_history(transactions: DataFrame) -> DataFrame:
    """Add the columns required by ``HISTORY_FEATURES``, without leakage from later arrivals.

    Log amounts are summed as integer thousandths, so the sums don't depend on the partitioning.
    """
    lag_columns = ["type", "amount", "account_number", "event_timestamp"]
    df = transactions.select(
        *(
            "transaction_id",
            "user_id",
            "arrival_seq",
            "channel",
            "ingested_at",
            *lag_columns,
        ),
        F.expr("CAST(1000 * ln(amount) AS BIGINT) AS log_amount"),
    )
    arrival_order = Ordering(["user_id"], ["arrival_seq"])
    gap_micros = micros_between("previous.event_timestamp", "event_timestamp")
    return arrival_order.scan(
        arrival_order.split(df),
        sums={"seen": F.lit(1), "log_total": "log_amount"},
        previous={"previous": lag_columns},
    ).withColumns(
        {
            "pause_seconds": F.abs(gap_micros) / 1e6,
            "lag_seconds": micros_between("event_timestamp", "ingested_at") / 1e6,
        }
    )


def feature_array(features: Mapping[str, str]) -> Column:
    """Assemble the features into an array of doubles, replacing nulls with 0."""
    elements = (f"coalesce(CAST(({expr}) AS DOUBLE), 0)" for expr in features.values())
    return F.expr(f"array({', '.join(elements)})")


def predict_probability(intercept: float, weights: Sequence[float]) -> Column:
    """Return the logistic regression probability for the ``features`` array column."""
    terms = " + ".join(
        f"{weight!r}D * features[{i}]" for i, weight in enumerate(weights)
    )
    return F.expr(f"1 / (1 + exp(-({intercept!r}D + {terms})))")
