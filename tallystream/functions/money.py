"""Monetary amounts are stored as DOUBLE and summed as integer cents in a 38-digit decimal.

Unlike floating-point sums, these are independent of row order, so balances are deterministic
regardless of partitioning or batching. To prevent overflow, amounts are clamped to
``MAX_EXACT_AMOUNT``, and the balance table sums any ``residual_amount`` in floating point.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EXACT_AMOUNT = 1e24
_MAX_BIGINT_AMOUNT = 9e16


def to_cents(amount: str = "amount") -> Column:
    """Convert an amount to integer cents. The BIGINT fast path is equivalent and much cheaper."""
    return F.expr(f"""
        IF(abs({amount}) >= {_MAX_BIGINT_AMOUNT},
           CAST(CAST({_clamp_amount_sql(amount)} AS DECIMAL(25)) * 100 AS DECIMAL(28)),
           CAST(CAST(rint({amount} * 100) AS BIGINT) AS DECIMAL(28)))
    """)


def residual_amount(amount: str = "amount") -> Column:
    """Return the part of an amount removed by clamping, which is 0 for any realistic payment."""
    return F.expr(f"{amount} - {_clamp_amount_sql(amount)}")


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to a DOUBLE amount."""
    cents = F.col(cents) if isinstance(cents, str) else cents
    return cents.cast("double") / 100


def is_deposit() -> Column:
    """Return whether a clean row is an inflow. Transfers have no recipient, so are outflow only."""
    return F.expr("type = 'deposit'")


def inflow_cents() -> Column:
    """Return a clean row's inflow in cents."""
    return F.when(is_deposit(), to_cents()).otherwise(0)


def outflow_cents() -> Column:
    """Return a clean row's outflow in cents."""
    return F.when(is_deposit(), 0).otherwise(to_cents())


def signed_cents() -> Column:
    """Return a clean row's signed balance change in cents."""
    return F.when(is_deposit(), to_cents()).otherwise(-to_cents())


def _clamp_amount_sql(amount: str) -> str:
    return f"least(greatest({amount}, -{MAX_EXACT_AMOUNT}), {MAX_EXACT_AMOUNT})"
