"""Jobs that keep balance tables in sync with the clean table.

Each balance table commit is labelled with the clean table version it reflects. Data and progress
are therefore committed atomically, so no transaction can be applied twice.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.operators import gold
from tallystream.schemas import ACCOUNT_KEY
from tallystream.sources.lakehouse import BALANCES, Lakehouse
from tallystream.sources.tables import Table

CARRY_FORWARD_BALANCES = replace(
    BALANCES,
    name="carried_balances",
    comment="Balances of older history plus the clean table",
)
_LABEL_PREFIX = "clean-"


def recompute_balances(lake: Lakehouse) -> None:
    """Fully recompute the balance table from the clean table, unless it is already up to date."""
    clean_version = lake.clean.version()
    if _get_applied_version(lake.balances) != clean_version:
        lake.balances.replace(
            gold.balances(lake.clean.read(clean_version)),
            _format_version_label(clean_version),
        )
    lake.register(lake.balances)


def upsert_balances(lake: Lakehouse, balance_table: Table) -> DataFrame:
    """Upsert account balances from the clean rows not yet applied to ``balance_table``.

    The clean table is read incrementally, and all other accounts are left unchanged.
    Returns the changed accounts with the number of rows ``applied`` and the balance before and after.
    """
    applied_version = _get_applied_version(balance_table) or 0
    clean_version = lake.clean.version()
    before_df = balance_table.read()
    if clean_version > applied_version:
        new_df = (
            lake.clean.read_added(applied_version, clean_version)
            if applied_version
            else lake.clean.read(clean_version)
        )
        balance_table.replace(
            gold.merge_balances(before_df, new_df), _format_version_label(clean_version)
        )
    lake.register(balance_table)
    after_df = gold.with_previous_balances(balance_table.read(), before_df)
    return after_df.filter(
        "transaction_count IS DISTINCT FROM earlier.transaction_count"
    ).select(
        *ACCOUNT_KEY,
        F.expr("transaction_count - coalesce(earlier.transaction_count, 0) AS applied"),
        F.expr("coalesce(earlier.balance, 0) AS balance_before"),
        F.col("balance").alias("balance_after"),
    )


def merge_into_opening_balances(lake: Lakehouse, opening_df: DataFrame) -> DataFrame:
    """Load the opening balances on the first run, then merge in any unapplied clean transactions.

    Returns the table with ``merge_action``, which compares each account with its opening row.
    """
    table = lake.table(CARRY_FORWARD_BALANCES)
    if table.version() == 0:
        table.replace(opening_df, _format_version_label(0))
    upsert_balances(lake, table)
    merge_action = (
        F.when(F.isnull("earlier"), "inserted")
        .when(
            F.col("transaction_count") == F.col("earlier.transaction_count"),
            "unchanged",
        )
        .otherwise("updated")
    )
    merged_df = gold.with_previous_balances(table.read(), opening_df)
    return merged_df.withColumn("merge_action", merge_action).drop("earlier")


def _format_version_label(clean_version: int) -> str:
    return f"{_LABEL_PREFIX}{clean_version}"


def _get_applied_version(balance_table: Table) -> int | None:
    """Return the last clean table version applied to a balance table, or None if it has no commits."""
    latest_commit = balance_table.latest()
    return (
        int(latest_commit.label.removeprefix(_LABEL_PREFIX)) if latest_commit else None
    )
