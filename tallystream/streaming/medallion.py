"""Streaming queries that load raw data into the bronze, quarantine, clean and alert tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream import schemas
from tallystream.functions import rules
from tallystream.functions.rules import AlertRule, Policy
from tallystream.operators import silver
from tallystream.operators.messages import with_payload_keys
from tallystream.sources.lakehouse import Lakehouse
from tallystream.sources.tables import Table
from tallystream.streaming.health import (
    FAILURE_COUNTS,
    BatchMetricsCollector,
    Listener,
    log_batch,
)
from tallystream.streaming.memory import first_rows_of_new_keys, with_key_markers
from tallystream.streaming.runner import (
    get_checkpoint_path,
    start_foreach_batch,
    write_batch_once,
)

# Commit label for batch appends to the clean table. Its stream adds those IDs to its dedup state.
SIDE_LOAD = "side-load"


def start_bronze(
    lake: Lakehouse,
    raw_df: DataFrame,
    *,
    every: str | None = None,
    on_batch: Listener = log_batch,
) -> StreamingQuery:
    """Append a stream of raw rows, unchanged, to the bronze table.

    Rows are written in arrival order so that the silver jobs can read them in bounded batches.
    """
    return _start_appending(
        lake, lake.bronze, raw_df, lambda batch_df, _: batch_df, every, on_batch
    )


def start_quarantine(
    lake: Lakehouse,
    raw_df: DataFrame,
    policy: Policy = Policy(),
    *,
    every: str | None = None,
    on_batch: Listener = log_batch,
) -> StreamingQuery:
    """Append each invalid row of a stream to the quarantine table."""

    def select_invalid(batch_df: DataFrame, _: BatchMetricsCollector) -> DataFrame:
        invalid_df = silver.select_invalid_rows(batch_df, policy.faults)
        return invalid_df.withColumn("failed_at", F.current_timestamp())

    lake.keep_to_routing(policy.routing)
    return _start_appending(
        lake, lake.quarantine, raw_df, select_invalid, every, on_batch
    )


def start_clean(
    lake: Lakehouse,
    raw_df: DataFrame,
    policy: Policy = Policy(),
    *,
    every: str | None = None,
    on_batch: Listener = log_batch,
) -> StreamingQuery:
    """Append the first occurrence of each ID to the clean table, if it meets the expectations.

    IDs stay in state indefinitely, including those loaded by batch jobs, so duplicates are dropped
    however late they arrive. Each batch counts failures per rule: after deduplication by default,
    or across all rows under a lossless policy, which validates before deduplicating.
    """
    is_data_row = F.isnotnull("arrival_seq")
    failure_counts = {
        name: F.count_if(is_data_row & ~rules.meets_expectation(rule))
        for rule, name in FAILURE_COUNTS.items()
    }

    def deduplicate(batch_df: DataFrame, metrics: BatchMetricsCollector) -> DataFrame:
        observed_df = metrics.measure(batch_df, ids_stored=F.count_if("_entered"))
        return first_rows_of_new_keys(observed_df, ["transaction_id"])

    def deduplicate_then_validate(
        batch_df: DataFrame, metrics: BatchMetricsCollector
    ) -> DataFrame:
        observed_df = metrics.measure(
            deduplicate(batch_df, metrics), new_ids=F.count("*"), **failure_counts
        )
        return observed_df.filter(rules.is_valid())

    def validate_then_deduplicate(
        batch_df: DataFrame, metrics: BatchMetricsCollector
    ) -> DataFrame:
        observed_df = metrics.measure(
            batch_df, rows_valid=F.count_if(rules.is_valid()), **failure_counts
        )
        valid_df = observed_df.filter(rules.is_valid() | ~is_data_row)
        return metrics.measure(deduplicate(valid_df, metrics), new_ids=F.count("*"))

    lake.keep_to_routing(policy.routing)
    state_input_df = raw_df.filter(rules.is_valid()) if policy.lossless else raw_df
    marked_df = with_key_markers(
        to_clean_schema(lake, raw_df).select(*lake.clean.columns()),
        sightings=state_input_df.select("transaction_id"),
        known=lake.clean.stream_labelled(SIDE_LOAD).select("transaction_id"),
    )
    transform = (
        validate_then_deduplicate if policy.lossless else deduplicate_then_validate
    )
    return _start_appending(
        lake, lake.clean, marked_df, transform, every, on_batch, mode="update"
    )


def start_alerts(
    lake: Lakehouse,
    rule: AlertRule = AlertRule(),
    *,
    every: str | None = None,
    on_batch: Listener = log_batch,
) -> StreamingQuery:
    """Stream the clean table and append transactions that match the rule to the alert table."""

    def select_alerts(batch_df: DataFrame, _: BatchMetricsCollector) -> DataFrame:
        return silver.alerts(batch_df, rule).withColumn(
            "flagged_at", F.current_timestamp()
        )

    return _start_appending(
        lake, lake.alerts, lake.clean.stream(), select_alerts, every, on_batch
    )


def to_clean_schema(lake: Lakehouse, raw_df: DataFrame) -> DataFrame:
    """Populate all clean table columns, including payload fields added by schema evolution."""
    added_cols = [name for name in lake.clean.columns() if name not in schemas.CLEAN]
    typed_df = silver.cast_raw_columns(with_payload_keys(raw_df, added_cols))
    return typed_df.withColumn("processed_at", F.current_timestamp())


def _start_appending(
    lake: Lakehouse,
    table: Table,
    df: DataFrame,
    transform: Callable[[DataFrame, BatchMetricsCollector], DataFrame],
    every: str | None,
    on_batch: Listener,
    mode: str = "append",
) -> StreamingQuery:
    """Transform and append each micro-batch, record its metrics and pass them to ``on_batch``."""
    max_ingested_ms = F.expr("unix_millis(try_cast(max(ingested_at) AS TIMESTAMP))")
    input_metrics = {"rows_read": F.count("arrival_seq"), "source_ms": max_ingested_ms}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics = BatchMetricsCollector(table.spec.name, batch_id)
        output_df = transform(
            metrics.measure(table.arrange(batch_df), **input_metrics), metrics
        )
        observed_df = metrics.measure(
            output_df, rows_written=F.count("*"), written_ms=max_ingested_ms
        )
        write_batch_once(table, observed_df, batch_id, table.append)
        on_batch(metrics.record(lake))

    lake.register(table)
    return start_foreach_batch(
        df, get_checkpoint_path(table), process_batch, every, mode
    )
