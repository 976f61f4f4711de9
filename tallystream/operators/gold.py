"""Gold layer: aggregate clean transactions into balances."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions.money import (
    to_cents,
    residual_amount,
    is_deposit,
    from_cents,
)
from tallystream.schemas import ACCOUNT_KEY


def balances(transactions: DataFrame, keys: Sequence[str] = ACCOUNT_KEY) -> DataFrame:
    """Compute the balance, totals and last activity per account, for batch or streaming input.

    ``total_withdrawals`` includes transfers. ``last_updated`` is the maximum event time, so a late
    event never moves it back. Partial aggregation before the shuffle handles skew from hot accounts.
    """
    inflow_cents, outflow_cents = _sum_by_direction(to_cents())
    residual_in, residual_out = _sum_by_direction(residual_amount())
    return transactions.groupBy(*keys).agg(
        (from_cents(inflow_cents - outflow_cents) + (residual_in - residual_out)).alias(
            "balance"
        ),
        (from_cents(inflow_cents) + residual_in).alias("total_deposits"),
        (from_cents(outflow_cents) + residual_out).alias("total_withdrawals"),
        F.count("*").alias("transaction_count"),
        F.max("event_timestamp").alias("last_updated"),
    )


def with_previous_balances(accounts: DataFrame, previous: DataFrame) -> DataFrame:
    """Add each account's row from ``previous`` as the struct ``earlier``, or null if unmatched.

    The join key is a struct, which makes the comparison null-safe.
    """
    join_key = F.struct(*ACCOUNT_KEY).alias("_account")
    lookup = previous.select(
        join_key, F.struct(*previous.drop(*ACCOUNT_KEY).columns).alias("earlier")
    )
    return (
        accounts.select("*", join_key).join(lookup, "_account", "left").drop("_account")
    )


def merge_balances(existing: DataFrame, transactions: DataFrame) -> DataFrame:
    """Merge new transactions into a balance table, leaving unaffected accounts unchanged."""

    def merge_amounts(name: str) -> Column:
        total = from_cents(F.sum(to_cents(name))) + F.sum(residual_amount(name))
        return F.when(F.count("*") == 1, F.max(name)).otherwise(total).alias(name)

    return (
        existing.unionByName(balances(transactions))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            merge_amounts("balance"),
            merge_amounts("total_deposits"),
            merge_amounts("total_withdrawals"),
            F.sum("transaction_count").alias("transaction_count"),
            F.max("last_updated").alias("last_updated"),
        )
    )


def _sum_by_direction(value: Column) -> tuple[Column, Column]:
    """Sum ``value`` separately over deposits and over all other transactions."""
    inflow = F.when(is_deposit(), value).otherwise(0)
    outflow = F.when(is_deposit(), 0).otherwise(value)
    return F.sum(inflow), F.sum(outflow)
