"""Plans for current and historical customer balances and profiles."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallystream.reports import balances, lateness, profiles, statements
from tallystream.sources.inputs import read_clean, read_input


def balances_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one balance row per customer with their latest profile, regardless of profile changes.

    The profile comes from the transaction with the latest event time. ``profile_count`` is the
    number of rows the customer has in the balance table.
    """
    return balances.balances_by_user(read_clean(spark, data_dir))


def balances_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    moment: datetime = datetime(2025, 1, 1, tzinfo=UTC)
) -> DataFrame:
    """Return point-in-time balances as of ``moment`` alongside the current balances.

    The historical figures cover rows ingested before ``moment``, regardless of event time, so later
    arrivals never change them. They are null and 0 for an account that did not exist yet.
    """
    return balances.balances_as_of(read_clean(spark, data_dir), moment)


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statement lines: each transaction and its resulting balance, in event-time order.

    Each customer starts from their opening balances. Late events are ordered by event time, and
    events with a null timestamp sort last.
    """
    return statements.running_balance(*_read_clean_and_opening(spark, data_dir))


def daily_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's flows and closing balance per business day, including inactive days.

    A business day is a UTC day on which any customer transacted. A customer's rows begin at their
    first transaction and include their opening balances.
    """
    return balances.daily_closing_balances(*_read_clean_and_opening(spark, data_dir))


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which a customer's running balance was negative.

    One row per period, with the transaction that started it and the minimum balance. ``ended_at``
    is null for an ongoing overdraft.
    """
    return statements.overdraft_episodes(*_read_clean_and_opening(spark, data_dir))


def funds_checked_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate balances as if outflows with insufficient funds had been declined on arrival.

    One row per customer, starting from their opening balances. A declined outflow leaves the
    balance unchanged and is not retried.
    """
    return statements.funds_checked_balances(*_read_clean_and_opening(spark, data_dir))


def late_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much late-arriving transactions restated each closed day, per bank.

    A transaction is late here if it was ingested on a later UTC day than its event time. One row
    per affected day and bank, with the net flow at close and the final net flow.
    """
    return lateness.late_restatements(read_clean(spark, data_dir))


def bank_channel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volumes, flows and customers by bank and channel, with subtotals and a grand total.

    ``grain`` identifies the four aggregation levels and distinguishes subtotals from a bank or
    channel that is null in the data. Distinct customer counts are exact at each level.
    """
    return balances.bank_channel_rollup(read_clean(spark, data_dir))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's name, bank and account history (SCD Type 2).

    One row per run of consecutive transactions with the same profile, valid until the next run
    begins. Reverting to an earlier profile starts a new version. Profile changes are why a customer
    can have several rows in the balance table.
    """
    return profiles.profile_history(read_clean(spark, data_dir))


def _read_clean_and_opening(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_clean(spark, data_dir), read_input(spark, data_dir, "opening_balances")
