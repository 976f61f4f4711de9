"""Backfill jobs that rebuild a table from its full history. Each run replaces it atomically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream import schemas
from tallystream.functions.rules import Policy, is_valid
from tallystream.functions.times import utc_date
from tallystream.jobs.repairs import REPAIRS
from tallystream.operators import silver
from tallystream.operators.dedup import deduplicate_by_arrival
from tallystream.operators.messages import with_payload_keys
from tallystream.reports.quality import strict_routes
from tallystream.sources.lakehouse import Lakehouse
from tallystream.sources.tables import TableSpec
from tallystream.streaming.medallion import SIDE_LOAD, to_clean_schema

REBUILT_CLEAN = TableSpec(
    "transactions_rebuilt",
    schemas.CLEAN | {"event_date": "date"},
    "silver",
    "The first valid copy of each transaction, by day",
    partition_by=["event_date"],
)
ROUTED = TableSpec(
    "routed_rows",
    schemas.RAW
    | {"error_reason": "string", "duplicate_of": "bigint", "route": "string"},
    "silver",
    "Every raw row on exactly one route",
    partition_by=["route"],
)


class RowCountMismatchError(RuntimeError):
    """Raised when a job writes an unexpected number of rows. The output is not committed."""


def backfill_clean(lake: Lakehouse, raw_df: DataFrame) -> None:
    """Backfill the empty clean table in a single batch, without streaming state.

    The clean stream can take over afterwards and will deduplicate against the backfilled ids.
    """
    if lake.clean.version():
        raise ValueError(f"{lake.clean.path} is not empty")
    lake.keep_to_routing(Policy().routing)
    lake.clean.append(
        deduplicate_by_arrival(to_clean_schema(lake, raw_df)).filter(is_valid()),
        SIDE_LOAD,
    )
    lake.register(lake.clean)


def rebuild_clean(lake: Lakehouse, raw_df: DataFrame) -> DataFrame:
    """Rebuild the clean transactions, validating before deduplicating to keep valid retries."""
    clean_df = silver.clean(raw_df, validate_first=True).withColumns(
        {
            "processed_at": F.current_timestamp(),
            "event_date": utc_date("event_timestamp"),
        }
    )
    table = lake.table(REBUILT_CLEAN)
    # Rebalance by date to avoid small files and split oversized partitions.
    table.replace(
        clean_df.select(*REBUILT_CLEAN.columns).hint("rebalance", "event_date"),
        "rebuild",
    )
    return table.read()


def write_routed_rows(lake: Lakehouse, raw_df: DataFrame) -> DataFrame:
    """Write raw rows partitioned by route, committing only if the row count matches the input."""
    table = lake.table(ROUTED)
    table.replace(
        strict_routes(raw_df),
        "routing",
        verify=lambda written_df: _validate_row_count(written_df, raw_df),
    )
    return table.read()


def add_payload_column(lake: Lakehouse, raw_df: DataFrame, key: str) -> DataFrame:
    """Backfill a top-level key from each row's payload into the clean table as a string column.

    The clean stream also populates the column after its next restart. Downstream streaming readers
    of the clean table don't see the rewrite.
    """
    if not key.isidentifier():
        raise ValueError(f"{key!r} can't be the name of a column")
    if key not in lake.clean.columns():
        join_keys = ["transaction_id", "arrival_seq"]
        # Repaired rows have no matching id in the raw data, so take their payloads from the repair log.
        payloads_df = raw_df.unionByName(
            lake.table(REPAIRS).read(), allowMissingColumns=True
        )
        extracted_df = with_payload_keys(
            payloads_df.select(*join_keys, "raw_payload"), [key]
        )
        lookup_df = (
            extracted_df.filter(F.isnotnull(key))
            .groupBy(*join_keys)
            .agg(F.max(key).alias(key))
        )
        clean_df = lake.clean.read()
        lake.clean.replace(
            clean_df.join(lookup_df, join_keys, "left"),
            "backfill",
            new_columns={key: "string"},
            verify=lambda written_df: _validate_row_count(written_df, clean_df),
        )
        lake.register(lake.clean)
    return lake.clean.read()


def _validate_row_count(written_df: DataFrame, source_df: DataFrame) -> None:
    actual = written_df.count()
    expected = source_df.count()
    if actual != expected:
        raise RowCountMismatchError(f"wrote {actual} rows for {expected}")
