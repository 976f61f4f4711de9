"""Per-batch metrics for the medallion streams: rows read, rejected and written, and source lag."""

import logging
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tallystream.functions.rules import EXPECTATIONS
from tallystream.sources.lakehouse import Lakehouse
from tallystream.sources.tables import Table

_log = logging.getLogger(__name__)

Listener = Callable[[dict], None]

FAILURE_COUNTS = {name: f"failed_{name}" for name in EXPECTATIONS}
_METRICS_SCHEMA = {"table_name": "string"} | dict.fromkeys(
    [
        "batch_id",
        "rows_read",
        "rows_valid",
        "rows_written",
        "new_ids",
        "source_ms",
        "finished_ms",
    ]
    + ["written_ms", "ids_stored", *FAILURE_COUNTS.values()],
    "bigint",
)


def log_batch(entry: dict) -> None:
    _log.info("stored batch %s", entry)


class BatchMetricsCollector:
    """Collects metrics while a micro-batch is written, without an extra pass over the data."""

    def __init__(self, table_name: str, batch_id: int):
        self._entry = {"table_name": table_name, "batch_id": batch_id}
        self._observations: list[Observation] = []

    def measure(self, rows: DataFrame, **metrics: Column) -> DataFrame:
        self._observations.append(Observation())
        metric_cols = (metric.alias(name) for name, metric in metrics.items())
        return rows.observe(self._observations[-1], *metric_cols)

    def record(self, lake: Lakehouse) -> dict:
        """Store and return the metrics. An action must already have run on the observed rows."""
        entry = self._entry | {"finished_ms": time.time_ns() // 1_000_000}
        for observation in self._observations:
            entry |= observation.get
        lake.batches.record(entry["table_name"], entry["batch_id"], entry)
        return entry


def batch_health(lake: Lakehouse) -> DataFrame:
    """Return metrics per table and batch. ID and rule metrics apply only to the clean table.

    ``remembered_ids`` is the state size after the batch: the number of IDs seen or side-loaded,
    counting null as one ID. ``delay_seconds`` is the source lag at that point: the latest ingestion
    time in the upstream table minus the latest ingestion time consumed by the stream.
    """
    cumulative_window = Window.partitionBy("table_name").orderBy("batch_id")
    consumed_ms = F.max("source_ms").over(cumulative_window)

    def get_max_written_ms(table: Table) -> Column:
        written_ms = F.when(F.col("table_name") == table.spec.name, F.col("written_ms"))
        return F.max(written_ms).over(Window.orderBy("finished_ms"))

    reads_from_clean = F.col("table_name") == lake.alerts.spec.name
    available_ms = F.when(reads_from_clean, get_max_written_ms(lake.clean)).otherwise(
        get_max_written_ms(lake.bronze)
    )
    return lake.batches.read(_METRICS_SCHEMA).select(
        "table_name",
        "batch_id",
        "rows_read",
        "rows_written",
        *FAILURE_COUNTS.values(),
        F.expr("coalesce(rows_valid, rows_read) - new_ids AS duplicates_dropped"),
        F.sum("ids_stored").over(cumulative_window).alias("remembered_ids"),
        F.timestamp_millis("source_ms").alias("source_time"),
        ((F.greatest(available_ms, consumed_ms) - consumed_ms) / 1000).alias(
            "delay_seconds"
        ),
    )
