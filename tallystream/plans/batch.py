"""The main pipeline steps as read-only batch queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream import schemas
from tallystream.functions.rules import AlertRule
from tallystream.operators import gold, messages, silver
from tallystream.operators.dedup import deduplicate_by_arrival
from tallystream.reports import dashboard
from tallystream.sources.inputs import read_clean, read_raw, read_topic

_ALERT_COLUMNS = schemas.omit_columns(schemas.ALERT, "flagged_at")


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the payload of every topic message, to inspect data before ingestion.

    Returns one row per shard and offset. If a payload is not a JSON object, ``is_object`` is false
    and the event columns are null. Quoted amounts are parsed as null.
    """
    decoded = messages.decode(read_topic(spark, data_dir))
    return decoded.select(*schemas.TOPIC_POSITION, "is_object", *schemas.EVENT)


def ingest_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's ingest validation result: ``ok``, or the reason to archive it.

    The checks run in this order: the payload is a JSON object, the transaction id and user id are
    non-empty, the amount is a non-zero number, the amount is not negative, and the type is known.
    """
    validated = messages.validate_messages(read_topic(spark, data_dir))
    verdict = F.coalesce("error_reason", F.lit("ok")).alias("verdict")
    return validated.select(*schemas.TOPIC_POSITION, "transaction_id", verdict)


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows, valid or not, with their time columns cast to timestamps."""
    return silver.cast_raw_columns(read_raw(spark, data_dir)).drop("raw_payload")


def dlq_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid raw rows, each with the first validation rule it fails.

    Duplicates are included. Rows whose only problem is a null type are excluded.
    """
    invalid_rows = silver.select_invalid_rows(read_raw(spark, data_dir))
    return invalid_rows.select(*schemas.omit_columns(schemas.QUARANTINE, "failed_at"))


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by id before expectations apply, keeping the first arrival even if invalid."""
    return deduplicate_by_arrival(read_raw(spark, data_dir)).select(
        "arrival_seq", *schemas.EVENT
    )


def transactions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, deduplicated and validated transactions.

    Deduplication keeps the first arrival, so an id whose first row is invalid is dropped entirely.
    Rows with an unparseable event time are kept with a null timestamp.
    """
    return read_clean(spark, data_dir).select(*schemas.EVENT)


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and categorize clean transactions that are withdrawals or have large amounts.

    The category depends only on the amount: ``large_withdrawal`` above 100,000 regardless of type,
    and ``high_value_transaction`` for all remaining withdrawals.
    """
    return silver.alerts(read_clean(spark, data_dir)).select(*_ALERT_COLUMNS)


def large_withdrawal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the strict alert rule, which flags only withdrawals with large amounts."""
    rule = AlertRule(strict=True)
    return silver.alerts(read_clean(spark, data_dir), rule).select(*_ALERT_COLUMNS)


def user_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's balance, totals and last activity directly from the raw table.

    Returns one row per user, name, bank and account number, so a customer whose profile varies has
    several rows. Transfers count as withdrawals and do not credit another account.
    """
    return gold.balances(read_clean(spark, data_dir))


def total_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions received and processed.

    Returns a single row: the raw row count, and the count, distinct users and total amount of the
    clean rows.
    """
    return dashboard.total_processed(
        read_raw(spark, data_dir), read_clean(spark, data_dir)
    )


def duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of valid events that are duplicates.

    Returns a single row: the valid row count, distinct id count, duplicate count and duplicate
    rate. ``approx_duplicate_rate`` estimates the same metrics without shuffling the ids.
    """
    return dashboard.duplicate_rate(read_raw(spark, data_dir))


def quarantine_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarantined rows by error reason.

    Returns one row per observed reason, with its row count and share. Duplicates are counted.
    """
    return dashboard.quarantine_breakdown(dlq_events(spark, data_dir))


def alert_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fraud alerts by category.

    Returns one row per category, with its alert, withdrawal and user counts and its total amount.
    """
    return dashboard.alert_breakdown(fraud_alerts(spark, data_dir))


def top_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest balances.

    Ranks start at 1. Ties are broken by user, name, bank and account number.
    """
    return dashboard.top_balances(user_balances(spark, data_dir))
