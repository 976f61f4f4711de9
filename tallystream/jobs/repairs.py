"""Repair jobs that backfill the clean table with corrected, recovered and missing transactions.

Run these between updates. The clean stream picks up the inserted ids, so it won't insert them again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream import schemas
from tallystream.functions.rules import STRICT_REJECTION_RULES, first_fault, is_valid
from tallystream.functions.times import format_iso_timestamp
from tallystream.jobs.update import get_last_policy
from tallystream.operators import silver
from tallystream.operators.dedup import (
    deduplicate_by_arrival,
    first_per_key,
    last_per_key,
    drop_known_ids,
)
from tallystream.operators.mending import repair_messages
from tallystream.operators.messages import with_payload_keys
from tallystream.operators.ordered import with_row_numbers
from tallystream.session import stage
from tallystream.sources.lakehouse import Lakehouse
from tallystream.sources.tables import TableSpec
from tallystream.streaming.ingest import to_raw_rows
from tallystream.streaming.medallion import SIDE_LOAD, to_clean_schema

REPAIRS = TableSpec(
    "repaired_events",
    schemas.RAW | {"correction_id": "bigint"},
    "silver",
    "Events that a repair job accepted, with their origin",
)


def apply_corrections(quarantined: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the quarantined rows that have a correction, with the latest correction applied."""
    latest = last_per_key(
        corrections, ["arrival_seq"], ["submitted_at", "correction_id"]
    )
    corrected_values = F.struct(*schemas.VALIDATED_COLUMNS).alias("fix")
    return (
        quarantined.join(
            latest.select("arrival_seq", "correction_id", corrected_values),
            "arrival_seq",
        )
        .withColumns(
            {
                name: F.coalesce(f"fix.{name}", name)
                for name in schemas.VALIDATED_COLUMNS
            }
        )
        .drop("fix", "error_reason")
    )


def replay_quarantine(
    lake: Lakehouse, raw: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Insert the first valid corrected row for each id, and return the inserted rows.

    The rows come from ``raw`` because the quarantine table lacks account and event time.
    """
    corrected = apply_corrections(
        silver.select_invalid_rows(raw, get_last_policy(lake).faults), corrections
    )
    return _insert_repaired_rows(
        lake, deduplicate_by_arrival(corrected.filter(is_valid()))
    )


def catch_up(lake: Lakehouse, raw: DataFrame, messages: DataFrame) -> DataFrame:
    """Backfill the first message of each id missing from ``raw``, if valid, and return the inserted rows.

    Messages are selected by id and topic position alone, so only the missing ones are fully decoded.
    They are treated as new arrivals, sequenced after all raw rows.
    """
    ids = with_payload_keys(messages, ["transaction_id"], "payload").drop("payload")
    first_per_id = first_per_key(ids, ["transaction_id"], schemas.TOPIC_ORDER)
    missing = messages.join(
        drop_known_ids(first_per_id, raw), list(schemas.TOPIC_POSITION), "left_semi"
    )
    rows = to_raw_rows(missing, after=_get_max_arrival_seq(raw))
    return _insert_repaired_rows(
        lake, rows.filter(is_valid()).selectExpr("*", "bigint(NULL) AS correction_id")
    )


def recover_archive(lake: Lakehouse, raw: DataFrame, archive: DataFrame) -> DataFrame:
    """Recover archived messages that only have formatting errors, and return the inserted rows.

    The first repairable message of each id is treated as a new arrival, sequenced after all raw rows.
    The archive is not modified.
    """
    messages = archive.selectExpr(
        *schemas.TOPIC_POSITION, "failed_at AS broker_time", "raw_event AS payload"
    )
    first_per_id = first_per_key(
        repair_messages(messages), ["transaction_id"], schemas.TOPIC_ORDER
    )
    rows = with_row_numbers(
        first_per_id, schemas.TOPIC_ORDER, "arrival_seq", _get_max_arrival_seq(raw) + 1
    )
    rows = rows.withColumn("ingested_at", format_iso_timestamp(F.current_timestamp()))
    return _insert_repaired_rows(
        lake, rows.selectExpr("*", "bigint(NULL) AS correction_id")
    )


def get_unresolved_quarantine(lake: Lakehouse) -> DataFrame:
    """Return the quarantined rows that have not been successfully replayed."""
    replayed = lake.table(REPAIRS).read().filter("correction_id IS NOT NULL")
    return lake.quarantine.read().join(replayed, "arrival_seq", "left_anti")


def report_unresolved_quarantine(lake: Lakehouse, corrections: DataFrame) -> DataFrame:
    """Report which rows are still quarantined after ``corrections`` were replayed, and why.

    ``status`` is ``uncorrected``, ``still_invalid`` with a ``remaining_reason``, or ``id_taken``.
    """
    unresolved = get_unresolved_quarantine(lake)
    revalidated = apply_corrections(unresolved, corrections).select(
        "arrival_seq",
        "correction_id",
        first_fault(STRICT_REJECTION_RULES).alias("remaining_reason"),
    )
    status = (
        F.when(F.isnull("correction_id"), "uncorrected")
        .when(F.isnotnull("remaining_reason"), "still_invalid")
        .otherwise("id_taken")
    )
    return unresolved.join(revalidated.distinct(), "arrival_seq", "left").withColumn(
        "status", status
    )


def _get_max_arrival_seq(raw: DataFrame) -> int:
    return raw.agg(F.max("arrival_seq")).first()[0] or 0


def _insert_repaired_rows(lake: Lakehouse, candidates: DataFrame) -> DataFrame:
    """Log and append the candidates whose id is not in the clean table. Their ids must be distinct.

    Once staged, a small candidate set is broadcast, so the clean table is filtered to those ids during
    the scan. If there are no new rows, nothing is committed, so the balances have nothing to process.
    """
    repair_log = lake.table(REPAIRS)
    candidates = stage(candidates)
    existing_rows = lake.clean.read().join(candidates, "transaction_id", "left_semi")
    new_rows = stage(drop_known_ids(candidates, existing_rows))
    if not new_rows.isEmpty():
        repair_log.append(new_rows, SIDE_LOAD)
        lake.clean.append(to_clean_schema(lake, new_rows), SIDE_LOAD)
        lake.register(lake.clean)
    return to_clean_schema(lake, new_rows)
