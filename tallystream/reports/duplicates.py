"""Reports on duplicate ids, duplicate payments and the effects of deduplication."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.money import to_cents, from_cents
from tallystream.functions.rules import is_valid
from tallystream.functions.times import to_micros, micros_between
from tallystream.operators import silver
from tallystream.operators.skew import salted_join
from tallystream.session import materialize

HORIZON_HOURS = (1, 3, 4, 24, 168)


def count_copies_per_id(df: DataFrame) -> DataFrame:
    """Count the ``copies`` of each non-null transaction id."""
    rows_with_id = df.filter("transaction_id IS NOT NULL")
    return rows_with_id.groupBy("transaction_id").agg(F.count("*").alias("copies"))


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return ids that occur more than once, with their ``copies``. Must be empty for the clean table."""
    return count_copies_per_id(df).filter("copies > 1")


def id_uniqueness(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row of transaction id uniqueness metrics for a table."""
    return count_copies_per_id(df).select(
        F.lit(table_name).alias("table_name"),
        F.expr("coalesce(sum(copies), 0) AS row_count"),
        F.expr("count(*) AS distinct_ids"),
        F.expr("count_if(copies > 1) AS repeated_ids"),
        F.expr("coalesce(max(copies), 0) AS max_copies"),
    )


def summarize_resent_ids(raw: DataFrame) -> DataFrame:
    """Return ids ingested more than once, with their count of ``versions``; 1 means unchanged resends."""
    version = F.struct("user_id", "type", "amount", "event_timestamp")
    return (
        raw.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.min("arrival_seq").alias("first_seq"),
            F.max("arrival_seq").alias("last_seq"),
        )
        .filter("copies > 1")
    )


def shadowed_retries(raw: DataFrame) -> DataFrame:
    """Return the first valid copy of each id that deduplication drops for an earlier invalid copy."""
    return (
        raw.filter("transaction_id IS NOT NULL")
        .withColumn("valid_seq", F.when(is_valid(), F.col("arrival_seq")))
        .groupBy("transaction_id")
        .agg(
            F.min("arrival_seq").alias("blocking_seq"),
            F.min("valid_seq").alias("retry_seq"),
            *(
                F.min_by(name, "valid_seq").alias(name)
                for name in ("user_id", "type", "amount")
            ),
            F.count("valid_seq").alias("valid_copies"),
        )
        .filter("blocking_seq < retry_seq")
    )


def double_posts(transactions: DataFrame) -> DataFrame:
    """Return transactions that match an earlier one on user, type, amount and event time, but not id."""
    timestamped = transactions.filter("event_timestamp IS NOT NULL")
    payments = timestamped.withColumnRenamed("event_timestamp", "event_time")
    return _find_later_duplicates(payments, ["user_id", "type", "amount", "event_time"])


def respelled_ids(transactions: DataFrame) -> DataFrame:
    """Return transactions whose id differs from an earlier one only in case or surrounding spaces."""
    normalized = transactions.withColumn("plain_id", F.lower(F.trim("transaction_id")))
    return _find_later_duplicates(
        normalized, ["plain_id"], "user_id", "type", "amount"
    ).drop("plain_id")


def horizon_sizing(
    raw: DataFrame, horizon_hours: Sequence[int] = HORIZON_HOURS
) -> DataFrame:
    """Measure the impact of limiting deduplication state retention to each of ``horizon_hours``.

    ``escaping_copies`` counts duplicates ingested too long after their first copy to be detected.
    ``late_rows`` counts clean transactions ingested too long after their event time to be accepted.
    """
    typed_rows = silver.cast_raw_columns(raw.filter("transaction_id IS NOT NULL"))
    lag = F.when(is_valid(), micros_between("event_timestamp", "ingested_at"))
    first_arrivals = materialize(
        typed_rows.groupBy("transaction_id").agg(
            F.count("*").alias("copies"),
            F.min("arrival_seq").alias("first_seq"),
            F.min_by("ingested_at", "arrival_seq").alias("first_landed"),
            F.min_by(lag, "arrival_seq").alias("lag"),
            F.min_by("amount", "arrival_seq").alias("amount"),
        )
    )
    duplicate_ids = first_arrivals.filter("copies > 1").select(
        "transaction_id", "first_seq", "first_landed"
    )
    duplicate_delays = (
        salted_join(typed_rows, duplicate_ids, ["transaction_id"], "arrival_seq")
        .filter("arrival_seq > first_seq")
        .select(micros_between("first_landed", "ingested_at").alias("wait"))
    )
    ingest_lags = first_arrivals.filter("lag IS NOT NULL").select(
        "lag", to_cents().alias("cents")
    )

    def build_horizon_metrics(hours: int):
        horizon = to_micros(timedelta(hours=hours))
        return F.struct(
            F.lit(hours).alias("horizon_hours"),
            F.expr("count(wait) AS copies"),
            F.expr(f"count_if(wait > {horizon}) AS escaping_copies"),
            F.expr(f"count_if(lag > {horizon}) AS late_rows"),
            from_cents(
                F.expr(f"coalesce(sum(IF(lag > {horizon}, cents, 0)), 0)")
            ).alias("late_amount"),
        )

    delays = duplicate_delays.unionByName(ingest_lags, allowMissingColumns=True)
    return delays.select(F.inline(F.array(*map(build_horizon_metrics, horizon_hours))))


def _find_later_duplicates(
    transactions: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return transactions that match an earlier one on ``keys``, with ``original_id``.

    Each duplicate references only the earliest match, so the result grows linearly, not quadratically.
    """
    candidates = materialize(
        transactions.select("transaction_id", "arrival_seq", *keys, *extra_cols)
    )
    originals = (
        candidates.groupBy(*keys)
        .agg(
            F.expr("min_by(transaction_id, arrival_seq) AS original_id"),
            F.expr("count(*) AS n"),
        )
        .filter("n > 1")
    )
    return (
        salted_join(candidates, originals, keys, "arrival_seq")
        .filter("transaction_id != original_id")
        .select("transaction_id", "original_id", *keys, *extra_cols)
    )
