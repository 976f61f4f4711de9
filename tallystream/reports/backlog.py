"""Report on the size and resolution status of the quarantine backlog."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.rules import is_valid
from tallystream.functions.times import to_micros, micros_between
from tallystream.operators import silver

_OVERDUE_AFTER = timedelta(days=7)


def quarantine_backlog(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Count quarantined rows by error reason and status.

    The status is ``has_valid_copy``, ``correction_submitted`` or ``open``, and age is measured
    against the latest ingestion time. Rows are pre-aggregated per id before the join to valid ids,
    so a hot id contributes only a few rows to that join.
    """
    typed_rows = silver.cast_raw_columns(raw)
    corrected_seqs = corrections.selectExpr(
        "arrival_seq", "TRUE AS is_corrected"
    ).distinct()
    valid_ids = (
        raw.filter(is_valid()).selectExpr("transaction_id", "TRUE AS is_ok").distinct()
    )
    age_micros = micros_between(
        "ingested_at", typed_rows.agg(F.max("ingested_at")).scalar()
    )
    status = (
        F.when(F.col("is_ok"), "has_valid_copy")
        .when(F.col("is_corrected"), "correction_submitted")
        .otherwise("open")
    )
    return (
        silver.select_invalid_rows(typed_rows)
        .withColumn("is_overdue", age_micros > to_micros(_OVERDUE_AFTER))
        .join(corrected_seqs, "arrival_seq", "left")
        .groupBy("transaction_id", "error_reason", "is_corrected")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_overdue").alias("over_7_days"),
            F.min("ingested_at").alias("oldest_ingested"),
        )
        .join(valid_ids, "transaction_id", "left")
        .groupBy("error_reason", status.alias("status"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("over_7_days").alias("over_7_days"),
            F.min("oldest_ingested").alias("oldest_ingested"),
        )
    )
