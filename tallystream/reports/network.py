"""Graph analysis of users who transact on the same accounts.

Users are linked through their accounts rather than pairwise, so even an account shared by a third
of all users adds only one edge per user.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.rules import AlertRule
from tallystream.operators import silver
from tallystream.operators.components import component_roots
from tallystream.operators.skew import Salting, salted_join
from tallystream.session import stage

_ACCOUNT_COLUMNS = ["bank", "account_number"]
_HAS_ACCOUNT = "bank != '' AND account_number != ''"
_STEPS_PER_WRITE = 5


def account_rings(transactions: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Return each user's ring (connected component over shared accounts), with its size and alert count."""
    alert_counts = stage(
        transactions.groupBy("user_id", *_ACCOUNT_COLUMNS).agg(
            F.count_if(rule.matches()).alias("alerts")
        )
    )
    user_accounts = alert_counts.filter(_HAS_ACCOUNT)
    edges = salted_join(
        user_accounts, _shared_accounts(user_accounts), _ACCOUNT_COLUMNS, "user_id"
    )
    roots = component_roots(edges.select("user_id", "first_user")).toDF(
        "user_id", "root"
    )
    members = stage(
        alert_counts.groupBy("user_id")
        .agg(F.sum("alerts").alias("alerts"))
        .join(roots, "user_id", "left")
        .select("user_id", "alerts", F.coalesce("root", "user_id").alias("ring_id"))
    )
    rings = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"), F.sum("alerts").alias("ring_alerts")
    )
    return salted_join(members, rings, ["ring_id"], "user_id").select(
        "user_id", *rings.columns
    )


def propagate_risk(
    transactions: DataFrame, reviews: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return each user's fraud rate among reviewed transactions, before and after propagation.

    In each iteration, an account's risk is the mean risk of its users, and a user's risk is the
    average of their own fraud rate and the mean risk of their accounts. Users with no shared
    account are unaffected, so they are excluded from the iterations.
    """
    label_counts = stage(
        silver.with_fraud_labels(transactions, reviews)
        .groupBy("user_id", *_ACCOUNT_COLUMNS)
        .agg(
            F.count_if("is_fraud").alias("frauds"),
            F.count("is_fraud").alias("verdicts"),
        )
    )
    initial_risks = label_counts.groupBy("user_id").agg(
        F.expr("coalesce(try_divide(sum(frauds), sum(verdicts)), 0) AS own_risk")
    )
    user_accounts = label_counts.filter(_HAS_ACCOUNT).select(
        "user_id", *_ACCOUNT_COLUMNS
    )
    user_salting, account_salting = (
        Salting.measure(user_accounts, keys) for keys in (["user_id"], _ACCOUNT_COLUMNS)
    )

    linked_ids = account_salting.join(
        user_accounts, _shared_accounts(user_accounts), "user_id"
    ).select("user_id")
    linked_users = initial_risks.join(linked_ids.distinct(), "user_id", "left_semi")
    edges = stage(user_salting.join(user_accounts, linked_users, "account_number"))

    user_risks = edges.select("user_id", F.col("own_risk").alias("risk")).distinct()
    for iteration in range(1, iterations + 1):
        account_risks = (
            user_salting.join(edges, user_risks, "account_number")
            .groupBy(*_ACCOUNT_COLUMNS)
            .agg(F.avg("risk").alias("risk"))
        )
        user_risks = (
            account_salting.join(edges, account_risks, "user_id")
            .groupBy("user_id")
            .agg(F.expr("(max(own_risk) + avg(risk)) / 2 AS risk"))
        )
        if iteration % _STEPS_PER_WRITE == 0:
            user_risks = stage(user_risks)
    return initial_risks.join(user_risks, "user_id", "left").withColumn(
        "risk", F.coalesce("risk", "own_risk")
    )


def _shared_accounts(user_accounts: DataFrame) -> DataFrame:
    """Return accounts with more than one user, with the lowest user id as ``first_user``."""
    return (
        user_accounts.groupBy(*_ACCOUNT_COLUMNS)
        .agg(F.min("user_id").alias("first_user"), F.count("*").alias("users"))
        .filter("users > 1")
        .drop("users")
    )
