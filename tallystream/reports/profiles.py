"""History and mismatch reports for user profiles (name, bank and account)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.operators.ordered import Ordering
from tallystream.schemas import ACCOUNT_KEY, PROFILE

_BY_EVENT_TIME = Ordering(["user_id"], ["event_timestamp", "arrival_seq"])


def profile_history(transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one version per run of a user's transactions with the same profile."""
    timestamped = transactions.filter("event_timestamp IS NOT NULL")
    blocks = _BY_EVENT_TIME.split(
        timestamped.select(*ACCOUNT_KEY, "event_timestamp", "arrival_seq")
    )
    with_change_flag = _BY_EVENT_TIME.scan(
        blocks, previous={"last_profile": PROFILE}
    ).withColumn("opens", ~F.struct(*PROFILE).eqNullSafe(F.col("last_profile")))
    # The first row of a version also supplies valid_to for the previous version.
    return (
        _BY_EVENT_TIME.scan(
            with_change_flag,
            sums={"own_version": F.col("opens").cast("int")},
            again=True,
        )
        .selectExpr(
            "*",
            "explode(sequence(own_version - int(opens), own_version)) AS version_no",
        )
        .filter("version_no > 0")
        .selectExpr("*", "version_no = own_version AS belongs")
        .groupBy("user_id", "version_no")
        .agg(
            *(F.expr(f"max(IF(belongs, {name}, NULL)) AS {name}") for name in PROFILE),
            F.min("event_timestamp").alias("valid_from"),
            F.expr("max(IF(belongs, NULL, event_timestamp)) AS valid_to"),
            F.count_if("belongs").alias("transaction_count"),
        )
    )


def profile_mismatches(
    transactions: DataFrame, registered_profiles: DataFrame
) -> DataFrame:
    """Return transactions whose bank or account does not match the user's registered profile at event time.

    The as-of join is a running maximum over the time-ordered union of transactions and profile
    versions, so no transaction is ever paired with more than one version.
    """
    events = transactions.filter("event_timestamp IS NOT NULL").select(
        "transaction_id",
        "user_id",
        "bank",
        "account_number",
        "event_timestamp",
        "arrival_seq",
    )
    versions = registered_profiles.select(
        "user_id",
        F.col("valid_from").alias("event_timestamp"),
        F.struct("valid_from", "profile_id", "bank", "account_number").alias("version"),
    )
    timeline = _BY_EVENT_TIME.split(
        events.unionByName(versions, allowMissingColumns=True)
    )
    return (
        _BY_EVENT_TIME.scan(timeline, maxima={"registered": "version"})
        .selectExpr(
            "transaction_id",
            "user_id",
            "bank",
            "account_number",
            "registered.profile_id",
            """CASE WHEN registered IS NULL THEN 'no_profile'
                    WHEN bank IS DISTINCT FROM registered.bank THEN 'other_bank'
                    WHEN account_number IS DISTINCT FROM registered.account_number
                        THEN 'other_account'
               END AS finding""",
        )
        .filter("transaction_id IS NOT NULL AND finding IS NOT NULL")
    )
