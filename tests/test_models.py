"""Tests for the ML jobs: holdout performance, temporal data leakage and edge-case inputs."""

import math
import random
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallystream import schemas
from tallystream.models import anomalies, classifier, segments
from tallystream.operators import silver
from tallystream.plans import fraud
from tallystream.plans.live import stream_health_metrics
from tallystream.sources.inputs import read_clean, read_input, read_raw
from tallystream.sources.lakehouse import Lakehouse
from tests.comparison import to_records, to_tuples
from tests.samples import FileStreamSource, at, create_df, make_raw_row

CUTOFF = datetime(2025, 1, 6, tzinfo=UTC)


def get_labelled_scores(spark, data_dir: str, scores) -> pd.DataFrame:
    """Return the scored transactions that have a fraud label, joined with their amounts."""
    amounts = read_clean(spark, data_dir).select("transaction_id", "amount")
    labels = silver.verdicts(read_input(spark, data_dir, "fraud_reviews"))
    return (
        scores.join(amounts, "transaction_id").join(labels, "transaction_id").toPandas()
    )


def compute_roc_auc(pdf: pd.DataFrame, score_column: str) -> float:
    num_positives = pdf.is_fraud.sum()
    u_statistic = (
        pdf[score_column].rank()[pdf.is_fraud].sum()
        - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(pdf) - num_positives))


def test_classifier_outperforms_amount_baseline_and_reports_auc(
    spark, folders, tmp_path
):
    scores = fraud.fraud_classifier(spark, folders["large"], target=str(tmp_path))
    holdout = get_labelled_scores(spark, folders["large"], scores)
    auc = compute_roc_auc(holdout, "fraud_score")
    assert auc > compute_roc_auc(holdout, "amount") + 0.05

    metrics = classifier.model_metrics_journal(Lakehouse(spark, str(tmp_path))).latest(
        "model"
    )
    assert metrics["verdicts"] == len(holdout)
    assert metrics["auc"] == pytest.approx(auc, abs=1e-9)


def test_scores_have_no_future_data_or_label_leakage(spark, folders, lake):
    data_dir = folders["ordinary"]
    transactions = read_clean(spark, data_dir)
    reviews = read_input(spark, data_dir, "fraud_reviews")
    full_scores = classifier.train_and_score(lake, transactions, reviews, CUTOFF)

    train_transactions = transactions.where(F.col("ingested_at") < CUTOFF)
    early_transactions = transactions.where(
        F.col("ingested_at") < CUTOFF.replace(day=8)
    )
    train_reviews = reviews.join(train_transactions, "transaction_id", "left_semi")
    early_scores = classifier.train_and_score(
        lake, early_transactions, train_reviews, CUTOFF
    )

    expected = dict(to_tuples(full_scores, "transaction_id", "fraud_score"))
    actual = dict(to_tuples(early_scores, "transaction_id", "fraud_score"))
    assert 0 < len(actual) < len(expected)
    assert actual == pytest.approx(
        {txn_id: expected[txn_id] for txn_id in actual}, abs=1e-6
    )


def test_online_model_learns_as_labels_arrive(spark, folders):
    scores = fraud.online_fraud_model(spark, folders["large"])
    assert to_tuples(
        scores.where("model_examples = 0").select("fraud_score").distinct()
    ) == [(0.5,)]
    trained_scores = get_labelled_scores(
        spark, folders["large"], scores.where("model_examples > 500")
    )
    assert (
        compute_roc_auc(trained_scores, "fraud_score")
        > compute_roc_auc(trained_scores, "amount") + 0.02
    )


def test_each_run_scores_new_rows_using_only_prior_labels(lake, tmp_path):
    raw_source = FileStreamSource(lake.spark, tmp_path / "transactions_raw.parquet")
    review_source = FileStreamSource(
        lake.spark, tmp_path / "fraud_reviews.parquet", schemas.REVIEW
    )

    def run(ingest_days: dict[str, int], review_days: dict[str, int]) -> dict[str, int]:
        raw_source.deliver(
            *(
                make_raw_row(day, txn_id, 86400 * day)
                for txn_id, day in ingest_days.items()
            )
        )
        reviews = (
            [day, txn_id, True, at(86400 * day)] for txn_id, day in review_days.items()
        )
        review_source.deliver(
            *(dict(zip(schemas.REVIEW, review)) for review in reviews)
        )
        scores = fraud.online_fraud_model(lake.spark, str(tmp_path), target=lake.root)
        return dict(to_tuples(scores, "transaction_id", "model_examples"))

    # The label for "b" arrives before its transaction, and "a" eventually ages out of the training window.
    assert run({"a": 0}, {"a": 1, "b": 2}) == {"a": 0}
    example_counts = run({"b": 50, "c": 60, "d": 110}, {"b": 51, "x": 100})
    assert example_counts == {"a": 0, "b": 1, "c": 2, "d": 1}


@pytest.mark.parametrize("folder", ["awkward", "empty"])
@pytest.mark.parametrize(
    ("plan", "score", "highest"),
    [
        (fraud.fraud_classifier, "fraud_score", 1),
        (fraud.online_fraud_model, "fraud_score", 1),
        (fraud.transaction_anomaly_scores, "anomaly_score", 1000),
    ],
)
def test_every_transaction_gets_one_score(spark, folders, folder, plan, score, highest):
    transactions = read_clean(spark, folders[folder])
    if plan is fraud.fraud_classifier:
        transactions = transactions.where(F.col("ingested_at") >= CUTOFF)
    actual = to_tuples(plan(spark, folders[folder]), "transaction_id", "user_id", score)
    assert [row[:2] for row in actual] == to_tuples(
        transactions, "transaction_id", "user_id"
    )
    assert all(0 <= row[2] <= highest for row in actual)


def test_anomalies_are_scored_against_per_user_baselines(spark):
    rng = random.Random(5)
    rows = [
        make_raw_row(
            day,
            f"{user_id}-{day}",
            86400 * day + 36000 + rng.randrange(3600),
            user_id=user_id,
        )
        | {"amount": round(baseline_amount * rng.uniform(0.8, 1.2), 2)}
        for user_id, baseline_amount in {"small": 100, "big": 90_000}.items()
        for day in range(60)
    ]
    rows += [
        make_raw_row(
            70, "amount", 86400 * 61 + 36000, user_id="small", amount=90_000.0
        ),
        make_raw_row(
            71,
            "channel",
            86400 * 62 + 36000,
            user_id="big",
            amount=90_000.0,
            channel="pos",
        ),
        make_raw_row(72, "hour", 86400 * 64, user_id="big", amount=90_000.0),
    ]
    scores = anomalies.compute_anomaly_scores(silver.clean(create_df(spark, rows)))
    top_anomalies = scores.orderBy(F.desc("anomaly_score")).limit(3)
    assert to_tuples(top_anomalies, "transaction_id", "main_reason") == [
        (reason, reason) for reason in ("amount", "channel", "hour")
    ]


@pytest.mark.parametrize("folder", ["large", "awkward"])
def test_users_are_assigned_to_nearest_centroid(spark, folders, folder):
    users = fraud.user_segments(spark, folders[folder]).toPandas()
    log_features = np.log1p(
        users[["transaction_count", "total_deposits", "total_withdrawals"]]
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(users.segment).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.98


@pytest.mark.parametrize("points", [0, 1, 3, 5])
def test_identical_users_share_a_segment_and_distinct_users_are_separated(
    spark, points
):
    rows = [
        make_raw_row(
            seq, f"t{seq}", user_id=f"u{seq}", amount=round(math.exp(seq % points), 2)
        )
        for seq in range(4 * points)
    ]
    actual = segments.user_segments(silver.clean(create_df(spark, rows)))
    assert len(set(to_tuples(actual, "total_deposits", "segment"))) == points
    assert len(set(to_tuples(actual, "segment"))) == points


def test_health_metrics_account_for_every_row(spark, folders):
    batches = to_records(
        stream_health_metrics(spark, folders["awkward"], batch_size=500)
    )
    clean_batches = [
        batch for batch in batches if batch["table_name"] == "transactions_clean"
    ]
    raw = read_raw(spark, folders["awkward"])
    assert max(batch["rows_read"] for batch in clean_batches) <= 500
    assert sum(batch["rows_read"] for batch in clean_batches) == raw.count()
    assert (
        sum(batch["rows_written"] for batch in clean_batches)
        == silver.clean(raw).count()
    )
    assert (
        clean_batches[-1]["remembered_ids"]
        == raw.select("transaction_id").distinct().count()
    )
    assert clean_batches[0]["delay_seconds"] > clean_batches[-1]["delay_seconds"] == 0
