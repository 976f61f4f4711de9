"""Silver layer: derive quarantined rows, clean transactions, alerts and fraud labels from raw data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions import rules
from tallystream.functions.rules import AlertRule
from tallystream.functions.times import parse_timestamp
from tallystream.operators.dedup import deduplicate_by_arrival, last_per_key


def cast_raw_columns(raw: DataFrame) -> DataFrame:
    """Parse the timestamps and cast the amount to double. Unparseable values become null."""
    timestamp_cols = [
        name for name in ("event_timestamp", "ingested_at") if name in raw.columns
    ]
    return raw.withColumns(
        {name: parse_timestamp(name) for name in timestamp_cols}
        | {"amount": F.expr("try_cast(amount AS DOUBLE)")}
    )


def select_invalid_rows(
    raw: DataFrame, checks: dict[str, str] = rules.QUARANTINE_RULES
) -> DataFrame:
    """Return invalid rows, including duplicates, with the first violation as ``error_reason``."""
    return raw.filter(rules.has_violation(checks)).withColumn(
        "error_reason", rules.first_fault(checks)
    )


def clean(raw: DataFrame, validate_first: bool = False) -> DataFrame:
    """Return typed, validated and deduplicated transactions.

    By default deduplication runs first, so an id whose earliest row is invalid is dropped even if a
    valid duplicate follows. With ``validate_first``, the earliest valid row is kept instead.
    """
    if validate_first:
        return deduplicate_by_arrival(cast_raw_columns(raw).filter(rules.is_valid()))
    return deduplicate_by_arrival(cast_raw_columns(raw)).filter(rules.is_valid())


def alerts(transactions: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Return the clean transactions that match the rule, with their ``fraud_reason``."""
    return transactions.filter(rule.matches()).withColumn("fraud_reason", rule.reason())


def verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_fraud`` label for each transaction id that has one."""
    labelled = reviews.filter("is_fraud IS NOT NULL")
    latest = last_per_key(labelled, ["transaction_id"], ["reviewed_at", "review_id"])
    return latest.select("transaction_id", "is_fraud")


def with_fraud_labels(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``is_fraud`` to clean transactions; it is null for those without a review decision."""
    return transactions.join(verdicts(reviews), "transaction_id", "left")
