"""Reports that process each customer's transactions in order, starting from the opening balance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.money import from_cents, signed_cents
from tallystream.operators.declines import declined_totals
from tallystream.operators.ordered import Ordering
from tallystream.reports.balances import opening_cents_by_user

# Opening balance entries are null in every sort column, so they sort first.
_BY_EVENT_TIME = Ordering(["user_id"], ["is_undated", "event_time", "arrival_seq"])
_BY_ARRIVAL = Ordering(["user_id"], ["arrival_seq"])


def running_balance(transactions: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """Return each transaction with its running balance, computed by event time with nulls last."""
    return _build_statement(transactions, opening_balances).select(
        "transaction_id",
        "user_id",
        "line_no",
        "event_time",
        from_cents("moved").alias("signed_amount"),
        from_cents("balance").alias("balance_after"),
    )


def overdraft_episodes(
    transactions: DataFrame, opening_balances: DataFrame
) -> DataFrame:
    """Summarize each run of timestamped transactions that left a customer's balance negative."""
    overdraft_lines = (
        _build_statement(
            transactions.filter("event_timestamp IS NOT NULL"), opening_balances
        )
        .selectExpr(
            "*",
            "balance < 0 AS is_under",
            "line_no > 1 AND balance < moved AS was_under",
        )
        .filter("is_under OR was_under")
        .selectExpr("*", "NOT was_under AS opens")
    )
    return (
        _BY_EVENT_TIME.scan(
            overdraft_lines, sums={"episode": F.col("opens").cast("int")}, again=True
        )
        .groupBy("user_id", "episode")
        .agg(
            F.expr("max(IF(opens, transaction_id, NULL)) AS first_transaction_id"),
            F.min("event_time").alias("started_at"),
            F.expr("max(IF(is_under, NULL, event_time)) AS ended_at"),
            F.count_if("is_under").alias("transaction_count"),
            from_cents(F.min("balance")).alias("lowest_balance"),
        )
        .selectExpr("first_transaction_id", "* EXCEPT (first_transaction_id, episode)")
    )


def funds_checked_balances(
    transactions: DataFrame, opening_balances: DataFrame
) -> DataFrame:
    """Compute final balances as if debits with insufficient funds had been declined on arrival."""
    movements = transactions.select(
        "user_id", "arrival_seq", signed_cents().alias("moved")
    )
    entries = _build_ledger_entries(movements, opening_balances, _BY_ARRIVAL)
    shortfalls = (
        _build_statement_lines(entries, _BY_ARRIVAL)
        .filter("moved < 0 AND balance < 0")
        .selectExpr("user_id", "line_no", "-balance AS shortfall", "-moved AS cents")
    )
    return (
        entries.groupBy("user_id")
        .agg(F.sum("moved").alias("unchecked"), F.count("arrival_seq").alias("lines"))
        .filter("lines > 0")
        .join(declined_totals(shortfalls), "user_id", "left")
        .fillna(0, ["declined_count", "declined_cents"])
        .select(
            "user_id",
            from_cents(F.expr("unchecked + declined_cents")).alias("final_balance"),
            F.expr("lines - declined_count AS accepted_count"),
            "declined_count",
            from_cents("declined_cents").alias("declined_amount"),
        )
    )


def _build_statement(transactions: DataFrame, opening_balances: DataFrame) -> DataFrame:
    movements = transactions.select(
        "transaction_id",
        "user_id",
        "arrival_seq",
        F.isnull("event_timestamp").alias("is_undated"),
        F.col("event_timestamp").alias("event_time"),
        signed_cents().alias("moved"),
    )
    return _build_statement_lines(
        _build_ledger_entries(movements, opening_balances, _BY_EVENT_TIME),
        _BY_EVENT_TIME,
    )


def _build_ledger_entries(
    movements: DataFrame, opening_balances: DataFrame, ordering: Ordering
) -> DataFrame:
    """Union movements with opening balances, avoiding a join on user, and split into blocks."""
    opening_entries = opening_cents_by_user(opening_balances).withColumnRenamed(
        "start_cents", "moved"
    )
    return ordering.split(
        movements.unionByName(opening_entries, allowMissingColumns=True)
    )


def _build_statement_lines(entries: DataFrame, ordering: Ordering) -> DataFrame:
    """Add ``line_no`` and a running ``balance``, then filter out the opening balance entries."""
    is_transaction = F.isnotnull("arrival_seq")
    running_sums = {"line_no": is_transaction.cast("int"), "balance": "moved"}
    return ordering.scan(entries, sums=running_sums).filter(is_transaction)
