"""Idempotent repairs, merges and rebuilds of stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream import schemas
from tallystream.jobs import backfills, balances, repairs
from tallystream.jobs.update import get_last_policy
from tallystream.plans.medallion import (
    refresh_archive,
    refresh_quarantine,
    ensure_clean_table,
)
from tallystream.sources.archive import read_archive
from tallystream.sources.inputs import read_input, read_raw, read_topic
from tallystream.sources.lakehouse import Lakehouse
from tallystream.streaming.medallion import start_alerts


def quarantine_replay(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Replay manually corrected events from quarantine into the clean table, and return them.

    A row's latest correction overwrites the fields it specifies. The row is inserted if it is then
    valid and its id is not already in the clean table; otherwise it stays in quarantine.
    """
    return _replay_corrections(
        ensure_clean_table(spark, data_dir, target), data_dir
    ).select(
        *(
            "transaction_id",
            "arrival_seq",
            "correction_id",
            "user_id",
            "type",
            "amount",
        ),
        F.col("event_timestamp").alias("event_time"),
    )


def quarantine_after_replay(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Replay the corrections, and return the rows that remain in quarantine with their status.

    The status is ``uncorrected``, ``still_invalid`` (with the remaining reason) or ``id_taken`` (now
    valid, but the id already exists). The id, user and error reason are the pre-correction values.
    """
    lake = ensure_clean_table(spark, data_dir, target)
    _replay_corrections(lake, data_dir)
    return repairs.report_unresolved_quarantine(
        lake, read_input(spark, data_dir, "dlq_corrections")
    ).select(
        *("arrival_seq", "transaction_id", "user_id", "error_reason"),
        *("correction_id", "status", "remaining_reason"),
    )


def archive_recovery_job(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    archive: str | None = None
) -> DataFrame:
    """Repair archived messages that have only formatting errors, insert each once, and return them.

    Handles objects wrapped in an array, quoted amounts, and types with padding or the wrong case.
    The inserted rows are propagated to the alerts and balances tables.
    """
    lake = Lakehouse(
        spark, ensure_clean_table(spark, data_dir, target).root, archive=archive
    )
    refresh_archive(lake, data_dir)
    archived = read_archive(spark, lake.archive)
    recovered = repairs.recover_archive(lake, read_raw(spark, data_dir), archived)
    start_alerts(lake, get_last_policy(lake).alert_rule).awaitTermination()
    balances.upsert_balances(lake, lake.balances)
    return recovered.select(
        *("transaction_id", *schemas.TOPIC_POSITION, "user_id", "type", "amount"),
        F.col("event_timestamp").alias("event_time"),
    )


def balances_after_replay(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Apply a quarantine replay to the balances table, and return the balances before and after.

    Only accounts with replayed rows are updated and returned.
    """
    lake = ensure_clean_table(spark, data_dir, target)
    balances.upsert_balances(lake, lake.balances)
    _replay_corrections(lake, data_dir)
    balance_changes = balances.upsert_balances(lake, lake.balances)
    return balance_changes.withColumnRenamed("applied", "replayed")


def topic_catch_up(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Backfill lost and pending transactions from the topic into the clean table, and return them.

    For each id missing from the raw table, its first topic message is inserted if valid. If that
    message is ingested later, the clean stream won't insert it again.
    """
    lake = ensure_clean_table(spark, data_dir, target)
    messages = read_topic(spark, data_dir)
    return repairs.catch_up(lake, read_raw(spark, data_dir), messages).select(
        *schemas.EVENT
    )


def opening_balance_merge(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Merge the clean transactions into the opening balances, and return the merged table.

    ``merge_action`` indicates whether an account was inserted, updated or left unchanged. A failed
    merge leaves the existing table intact.
    """
    lake = ensure_clean_table(spark, data_dir, target)
    return balances.merge_into_opening_balances(
        lake, read_input(spark, data_dir, "opening_balances")
    )


def payload_field_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    key: str = "device_id"
) -> DataFrame:
    """Backfill a new column in the clean table from a raw payload key, over the full history.

    Each transaction takes the value from its own payload, never from a later duplicate. Returns the
    transaction id, user id and new column.
    """
    lake = ensure_clean_table(spark, data_dir, target)
    backfilled = backfills.add_payload_column(lake, read_raw(spark, data_dir), key)
    return backfilled.select("transaction_id", "user_id", key)


def strict_row_routing(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Route every raw row to exactly one output, so that null types and retries aren't lost.

    The output is partitioned by route (quarantine, clean or duplicate) and is published only if its
    row count matches the input. Returns each row's route.
    """
    routed = backfills.write_routed_rows(
        Lakehouse(spark, target), read_raw(spark, data_dir)
    )
    return routed.select(
        "arrival_seq", "transaction_id", "route", "error_reason", "duplicate_of"
    )


def clean_backfill_validate_first(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rebuild the clean transactions, validating before deduplicating to keep valid retries.

    Writes and returns the ``transactions_rebuilt`` table, partitioned by UTC event date. It contains
    every row of the clean table, plus valid retries that followed an invalid first arrival.
    """
    rebuilt = backfills.rebuild_clean(
        Lakehouse(spark, target), read_raw(spark, data_dir)
    )
    return rebuilt.select(*schemas.EVENT, "event_date")


def _replay_corrections(lake: Lakehouse, data_dir: str) -> DataFrame:
    refresh_quarantine(lake, data_dir)
    corrections = read_input(lake.spark, data_dir, "dlq_corrections")
    return repairs.replay_quarantine(lake, read_raw(lake.spark, data_dir), corrections)
