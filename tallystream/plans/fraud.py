"""Fraud detection: rule-based detectors, shared-account graph analysis and model scoring."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallystream.models import anomalies, classifier, online, segments
from tallystream.plans.medallion import ensure_clean_table
from tallystream.reports import amounts, bursts, network, profiles
from tallystream.sources.inputs import read_clean, read_input, stream_input
from tallystream.sources.lakehouse import Lakehouse


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high-frequency fraud: six or more transactions by one user within two seconds.

    Returns one row per transaction that ends such a window. Windows use event time and inclusive
    bounds. Duplicates are not counted.
    """
    transactions = read_clean(spark, data_dir)
    return bursts.burst_alerts(transactions, bursts.HIGH_FREQUENCY, "events_in_window")


def repeated_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three or more transactions with the same user and amount within two seconds.

    Returns one row per transaction that ends such a window. Other amounts in between are ignored.
    """
    transactions = read_clean(spark, data_dir)
    return bursts.burst_alerts(
        transactions, bursts.REPEATED_AMOUNT, "repeats_in_window"
    )


def user_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a watch list of users with bursts, repeated amounts or large withdrawals.

    Returns one row per flagged user. ``flagged_amount`` counts each transaction once, even if it
    matches several patterns.
    """
    return bursts.user_risk_summary(read_clean(spark, data_dir))


def split_outflow_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: outflows that each stay within the alert threshold but together exceed it.

    Returns one row per small withdrawal or transfer at which the user's rolling 24-hour total of
    small outflows exceeds 100,000.
    """
    return amounts.split_outflows(read_clean(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts above ten times the customer's median, which a global threshold can miss.

    Uses the exact lower median. Customers with fewer than ten transactions are skipped.
    """
    return amounts.amount_outliers(read_clean(spark, data_dir))


def profile_mismatch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions whose account does not match the user's registered profile.

    Each transaction is compared with the profile version in effect at its event time. ``finding``
    is ``no_profile``, ``other_bank`` or ``other_account``. Names are not compared.
    """
    user_profiles = read_input(spark, data_dir, "user_profiles")
    return profiles.profile_mismatches(read_clean(spark, data_dir), user_profiles)


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the default and strict alert rules against analyst labels at several thresholds.

    Returns one row per rule and threshold. ``hit_rate`` is the precision among reviewed alerts,
    and ``recall`` is the share of confirmed fraud that the rule would have flagged.
    """
    return amounts.threshold_sweep(*_read_clean_and_reviews(spark, data_dir))


def linked_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components (rings) of users linked by shared accounts.

    Returns one row per user. A ring is identified by its lowest user id, and an unlinked user
    forms a ring of size one.
    """
    return network.account_rings(read_clean(spark, data_dir))


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from confirmed fraud across shared accounts, to rank users for review.

    Returns one row per user. ``own_risk`` is the fraud rate among the user's labels, and ``risk``
    is the score after ten iterations of averaging over shared accounts.
    """
    return network.propagate_risk(*_read_clean_and_reviews(spark, data_dir))


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    cutoff: datetime = datetime(2025, 1, 6, tzinfo=UTC),
) -> DataFrame:
    """Train on labeled transactions before the cutoff, and score those at or after it.

    Returns the fraud probability of each clean transaction ingested at or after the cutoff. The
    model is saved in the lakehouse with an evaluation report on the held-out labels. Neither those
    labels nor later arrivals leak into the scores.
    """
    lake = Lakehouse(spark, target)
    return classifier.train_and_score(
        lake, *_read_clean_and_reviews(spark, data_dir), cutoff
    )


def online_fraud_model(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Score streaming transactions with a model that is updated weekly from analyst labels.

    Returns one row per clean transaction, with its score, the model that produced it and the number
    of labels that model was trained on. Scores are 0.5 until the first label is available. Each run
    processes only new reviews and raw rows.
    """
    lake = ensure_clean_table(spark, data_dir, target)
    online.start_learning(
        lake, stream_input(spark, data_dir, "fraud_reviews")
    ).awaitTermination()
    online.start_scoring(lake).awaitTermination()
    return lake.table(online.SCORES).read()


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score deviations from each customer's usual amount, frequency, time of day and channel.

    Returns one row per clean transaction, with an anomaly score for each of the four features,
    their sum and the name of the highest-scoring feature. No labels are required.
    """
    return anomalies.compute_anomaly_scores(read_clean(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by activity and cash flow, for per-segment thresholds.

    Returns one row per customer, with their totals and a segment id from 0 to 4. The ids are not
    ordinal.
    """
    return segments.user_segments(read_clean(spark, data_dir))


def _read_clean_and_reviews(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_clean(spark, data_dir), read_input(spark, data_dir, "fraud_reviews")
