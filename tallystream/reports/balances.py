"""Balance and volume reports by user, point in time, day, bank and channel."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.money import (
    to_cents,
    inflow_cents,
    from_cents,
    outflow_cents,
    signed_cents,
)
from tallystream.functions.times import utc_date
from tallystream.schemas import ACCOUNT_KEY, PROFILE
from tallystream.session import materialize


def opening_cents_by_user(opening_balances: DataFrame) -> DataFrame:
    """Sum the opening balances of each user's accounts into ``start_cents``."""
    return opening_balances.groupBy("user_id").agg(
        F.sum(to_cents("balance")).alias("start_cents")
    )


def balances_by_user(transactions: DataFrame) -> DataFrame:
    """Return one balance row per user, with the profile from their latest transaction."""
    account_totals = transactions.groupBy(*ACCOUNT_KEY).agg(
        F.sum(inflow_cents()).alias("paid_in"),
        F.sum(outflow_cents()).alias("paid_out"),
        F.count("*").alias("transaction_count"),
        F.max(F.struct("event_timestamp", "arrival_seq")).alias("latest"),
    )
    return account_totals.groupBy("user_id").agg(
        *(F.max_by(name, "latest").alias(name) for name in PROFILE),
        from_cents(F.expr("sum(paid_in - paid_out)")).alias("balance"),
        from_cents(F.sum("paid_in")).alias("total_deposits"),
        from_cents(F.sum("paid_out")).alias("total_withdrawals"),
        F.sum("transaction_count").alias("transaction_count"),
        F.max("latest.event_timestamp").alias("last_updated"),
        F.count("*").alias("profile_count"),
    )


def balances_as_of(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each account's balance from rows ingested before ``as_of``, and its current balance."""
    is_before_cutoff = F.col("ingested_at") < F.lit(as_of)
    return transactions.groupBy(*ACCOUNT_KEY).agg(
        from_cents(F.sum(F.when(is_before_cutoff, signed_cents()))).alias(
            "balance_then"
        ),
        F.count_if(is_before_cutoff).alias("count_then"),
        from_cents(F.sum(signed_cents())).alias("balance_now"),
        F.count("*").alias("count_now"),
    )


def daily_closing_balances(
    transactions: DataFrame, opening_balances: DataFrame
) -> DataFrame:
    """Compute flows and closing balance per user and business day, from the user's first active day.

    A business day is any date with at least one transaction. Flows are pre-aggregated so the window
    processes one row per user and day. Balances are then forward-filled across inactive days.
    """
    daily_flows = materialize(
        transactions.filter("event_timestamp IS NOT NULL")
        .groupBy("user_id", utc_date("event_timestamp").alias("day"))
        .agg(
            F.sum(inflow_cents()).alias("paid_in"),
            F.sum(outflow_cents()).alias("paid_out"),
        )
    )
    calendar = (
        daily_flows.select("day")
        .distinct()
        .agg(F.sort_array(F.collect_list("day")))
        .scalar()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    running_net = F.expr("sum(paid_in - paid_out)").over(user_window)
    start_pos = F.expr("int(array_position(calendar, day))")
    end_pos = F.expr(
        "int(coalesce(array_position(calendar, next_day), size(calendar) + 1))"
    )
    fill_dates = F.slice("calendar", start_pos, end_pos - start_pos)
    is_active_day = F.col("balance_date") == F.col("day")
    return (
        daily_flows.withColumns(
            {"net": running_net, "next_day": F.lead("day").over(user_window)}
        )
        .join(opening_cents_by_user(opening_balances), "user_id", "left")
        .withColumn("calendar", calendar)
        .withColumn("balance_date", F.explode(fill_dates))
        .select(
            "user_id",
            "balance_date",
            from_cents(F.when(is_active_day, F.col("paid_in")).otherwise(0)).alias(
                "inflow"
            ),
            from_cents(F.when(is_active_day, F.col("paid_out")).otherwise(0)).alias(
                "outflow"
            ),
            from_cents(F.expr("net + coalesce(start_cents, 0)")).alias(
                "closing_balance"
            ),
        )
    )


def bank_channel_rollup(transactions: DataFrame) -> DataFrame:
    """Aggregate volumes, flows and distinct users by bank and channel, with subtotals and a grand total.

    Transactions are pre-aggregated to one row per bank, channel and user before the cube.
    """
    grain = F.lit(["bank_channel", "bank", "channel", "total"])[
        F.grouping_id().cast("int")
    ]
    return (
        transactions.groupBy("bank", "channel", "user_id")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum(inflow_cents()).alias("paid_in"),
            F.sum(outflow_cents()).alias("paid_out"),
        )
        .cube("bank", "channel")
        .agg(
            grain.alias("grain"),
            F.sum("transaction_count").alias("transaction_count"),
            F.count_distinct("user_id").alias("user_count"),
            from_cents(F.sum("paid_in")).alias("total_deposits"),
            from_cents(F.sum("paid_out")).alias("total_withdrawals"),
        )
        .selectExpr("grain", "* EXCEPT (grain)")
    )
