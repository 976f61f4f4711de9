"""Audits that validate stored table contents rather than the logic that produced them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.money import to_cents, from_cents
from tallystream.functions.rules import Policy
from tallystream.jobs.repairs import REPAIRS
from tallystream.jobs.update import (
    read_latest_snapshot,
    read_update_snapshots,
    get_last_policy,
    update,
)
from tallystream.operators import gold, silver
from tallystream.operators.dedup import drop_known_ids
from tallystream.reports.duplicates import id_uniqueness, find_duplicate_ids
from tallystream.schemas import EVENT
from tallystream.sources.lakehouse import RAW, Lakehouse
from tallystream.sources.tables import TableSpec

DUPLICATE_CLEAN_IDS = TableSpec(
    "repeated_clean_ids",
    {"transaction_id": "string", "copies": "bigint"},
    "gold",
    "Ids that the clean table held more than once at the last check",
)
_PROCESSING_TIME_COLUMNS = ("failed_at", "processed_at", "flagged_at")


def summarize_tables(lake: Lakehouse) -> DataFrame:
    """Return each table's layer, row and user counts and total amount at the last completed update."""

    def summarize_table(name: str, quality: str, df: DataFrame) -> DataFrame:
        amount_sql = "balance" if "balance" in df.columns else "nanvl(amount, NULL)"
        return df.select(
            F.lit(name).alias("table_name"),
            F.lit(quality).alias("quality"),
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
            from_cents(F.coalesce(F.sum(to_cents(amount_sql)), F.lit(0))).alias(
                "amount_total"
            ),
        )

    snapshot = read_latest_snapshot(lake)
    specs = (table.spec for table in lake.medallion)
    return reduce(
        DataFrame.union,
        (summarize_table(s.name, s.quality, snapshot[s.name]) for s in specs),
    )


def get_update_history(lake: Lakehouse, num_updates: int = 3) -> DataFrame:
    """Return each table's row count after each of the last ``num_updates`` completed updates."""
    count_dfs = (
        df.selectExpr(
            f"{update_no} AS update_no",
            f"'{name}' AS table_name",
            "count(*) AS row_count",
        )
        for update_no, snapshot in read_update_snapshots(lake, num_updates).items()
        for name, df in snapshot.items()
    )
    return reduce(DataFrame.union, count_dfs)


def audit_idempotency(lake: Lakehouse, raw_df: DataFrame) -> DataFrame:
    """Report duplicate id counts for the raw data and the clean table, which must have none.

    Duplicates in the clean table are written with their counts to ``repeated_clean_ids``.
    """
    clean_df = lake.clean.read()
    duplicates_table = lake.table(DUPLICATE_CLEAN_IDS)
    duplicates_table.replace(find_duplicate_ids(clean_df), "check")
    lake.register(duplicates_table)
    return id_uniqueness(raw_df, RAW.name).union(
        id_uniqueness(clean_df, lake.clean.spec.name)
    )


def reconcile(lake: Lakehouse, policy: Policy | None = None) -> DataFrame:
    """Recompute each silver and gold table from its upstream table and compare with the stored data.

    Returns one row per table with expected, missing and surplus row counts; a row with a wrong
    value counts as both missing and surplus. Transactions added by a repair job don't come from
    the bronze table and are excluded from the clean table comparison. Run this between updates.
    ``policy`` defaults to the policy of the last update.
    """
    policy = policy or get_last_policy(lake)
    bronze_df = lake.bronze.read()
    clean_df = lake.clean.read()
    repaired_ids_df = lake.table(REPAIRS).read().select("transaction_id")

    def exclude_repaired(transactions_df: DataFrame) -> DataFrame:
        return drop_known_ids(transactions_df.select(*EVENT), repaired_ids_df)

    comparisons = {
        lake.quarantine: (
            silver.select_invalid_rows(bronze_df, policy.faults),
            lake.quarantine.read(),
        ),
        lake.clean: (
            exclude_repaired(silver.clean(bronze_df, policy.lossless)),
            exclude_repaired(clean_df),
        ),
        lake.alerts: (silver.alerts(clean_df, policy.alert_rule), lake.alerts.read()),
        lake.balances: (gold.balances(clean_df), lake.balances.read()),
    }
    return reduce(
        DataFrame.union,
        (_diff_table(t.spec.name, *comparisons[t]) for t in comparisons),
    )


def run_update_and_compare(lake: Lakehouse, raw_df: DataFrame) -> DataFrame:
    """Run another update and report whether each table's contents changed."""
    before = read_latest_snapshot(lake)
    update(lake, raw_df)
    return compare_contents(before, read_latest_snapshot(lake))


def compare_contents(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare table row counts and contents between two snapshots, ignoring processing times.

    Each table is reduced to its row count and a checksum (the sum of its 64-bit row hashes) to
    avoid shuffling rows.
    """

    def compute_checksum(df: DataFrame, name: str, is_after: bool) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"{is_after} AS is_after",
            "count(*) AS row_count",
            f"coalesce(sum(CAST({_row_hash_sql(df)} AS DECIMAL(28))), 0) AS checksum",
        )

    checksum_dfs = [compute_checksum(before[name], name, False) for name in before]
    checksum_dfs += [compute_checksum(after[name], name, True) for name in before]
    return (
        reduce(DataFrame.union, checksum_dfs)
        .groupBy("table_name")
        .agg(
            F.min_by("row_count", "is_after").alias("rows_before"),
            F.max_by("row_count", "is_after").alias("rows_after"),
            F.expr(
                "min(row_count) != max(row_count) OR min(checksum) != max(checksum) AS changed"
            ),
        )
    )


def _diff_table(
    table_name: str, expected_df: DataFrame, actual_df: DataFrame
) -> DataFrame:
    """Compare two tables as multisets. Only a hash of each row is shuffled."""
    hash_sql = f"{_row_hash_sql(actual_df)} AS row_hash"
    return (
        expected_df.selectExpr(hash_sql, "TRUE AS is_expected")
        .union(actual_df.selectExpr(hash_sql, "FALSE AS is_expected"))
        .groupBy("row_hash")
        .agg(
            F.expr("count_if(is_expected) AS due"),
            F.expr("count_if(NOT is_expected) AS held"),
        )
        .selectExpr(
            f"'{table_name}' AS table_name",
            "coalesce(sum(due), 0) AS expected_rows",
            "coalesce(sum(greatest(due - held, 0)), 0) AS missing_rows",
            "coalesce(sum(greatest(held - due, 0)), 0) AS surplus_rows",
        )
    )


def _row_hash_sql(df: DataFrame) -> str:
    """Build row hash SQL, excluding processing times. Adds null flags, as xxhash64 skips nulls."""
    columns = (name for name in df.columns if name not in _PROCESSING_TIME_COLUMNS)
    return f"xxhash64({', '.join(f'`{name}`, isnull(`{name}`)' for name in columns)})"
