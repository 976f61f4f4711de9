"""Streaming fraud scoring with models that are retrained as labels arrive.

Two independent jobs share a schedule of models, one for each week with labelled reviews. The training
job stores each batch of reviews and refits the affected weeks. Each model is trained on transactions
ingested and reviewed by the end of its week, and the scoring job applies it to transactions ingested
afterwards. This prevents label leakage, whether the jobs are processing live traffic or backfilling
years of history in one batch.

The features have a bounded number of value combinations, and the label counts per combination are
sufficient statistics for logistic regression. Spark aggregates the counts; the fit on those few
thousand rows is exact and takes milliseconds.
"""

import json
from dataclasses import asdict, dataclass
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream.functions.times import time_bucket
from tallystream.models.features import TRANSACTION_FEATURES, feature_array, with_hour
from tallystream.operators import silver
from tallystream.schemas import REVIEW
from tallystream.session import materialize
from tallystream.sources.journal import Journal
from tallystream.sources.lakehouse import Lakehouse
from tallystream.sources.tables import TableSpec
from tallystream.streaming.runner import (
    get_checkpoint_path,
    start_foreach_batch,
    start_table_sink,
    write_batch_once,
)

REVIEWS = TableSpec(
    "decided_reviews", REVIEW, "silver", "The reviews that the learner has seen"
)
SCORES = TableSpec(
    "fraud_scores",
    {
        "transaction_id": "string",
        "user_id": "string",
        "fraud_score": "double",
        "model_no": "bigint",
        "model_examples": "bigint",
    },
    "gold",
    "Each transaction's score by the model of its time, and what that model saw",
)
REFRESH_INTERVAL = timedelta(days=7)

_SERIES = "schedule"
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class OnlineModel:
    """A logistic regression for transactions ingested after ``week``. The default always predicts 0.5."""

    week: int = -(2**62)
    examples: int = 0
    intercept: float = 0.0
    weights: tuple[float, ...] = (0.0,) * len(TRANSACTION_FEATURES)


def load_model_schedule(lake: Lakehouse) -> list[OnlineModel]:
    """Load all models in week order, starting with the untrained default."""
    stored = _schedule_journal(lake).latest(_SERIES)
    return (
        [OnlineModel(**model) for model in stored["models"]]
        if stored
        else [OnlineModel()]
    )


def start_scoring(lake: Lakehouse, *, every: str | None = None) -> StreamingQuery:
    """Stream the clean table and append each transaction's score, using the model as of its ingestion."""
    table = lake.table(SCORES)

    def write_scores(batch: DataFrame, commit_label: str) -> None:
        table.append(
            _score_transactions(batch, load_model_schedule(lake)), commit_label
        )

    return start_table_sink(
        table, _extract_features(lake.clean.stream()), write_scores, every
    )


def start_learning(
    lake: Lakehouse,
    reviews: DataFrame,
    lookback: timedelta = timedelta(days=91),
    *,
    every: str | None = None,
) -> StreamingQuery:
    """After each batch of reviews, refit the models for its earliest week and all later weeks.

    Each model is trained on clean transactions ingested within ``lookback`` before the end of its week.
    A refit scans that much of the clean table, so use a long trigger interval.
    """
    table = lake.table(REVIEWS)
    lookback_weeks = lookback // REFRESH_INTERVAL

    def update_models(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(table, batch, batch_id, table.append)
        first_week = batch.agg(F.min(_week("reviewed_at"))).first()[0]
        if first_week is not None:
            models = [
                model for model in load_model_schedule(lake) if model.week < first_week
            ]
            models += _refit(lake, first_week, lookback_weeks)
            _schedule_journal(lake).record(
                _SERIES, batch_id, {"models": list(map(asdict, models))}
            )

    return start_foreach_batch(
        reviews.filter("is_fraud IS NOT NULL"),
        get_checkpoint_path(table),
        update_models,
        every,
    )


def _schedule_journal(lake: Lakehouse) -> Journal:
    return Journal(lake.spark, f"{lake.root}/online_models")


def _week(timestamp_col: str) -> Column:
    return time_bucket(timestamp_col, REFRESH_INTERVAL)


def _extract_features(transactions: DataFrame) -> DataFrame:
    features = feature_array(TRANSACTION_FEATURES).alias("features")
    ingestion_week = _week("ingested_at").alias("week_landed")
    return with_hour(transactions).select(
        "transaction_id", "user_id", ingestion_week, features
    )


def _score_transactions(
    transactions: DataFrame, models: list[OnlineModel]
) -> DataFrame:
    model_schema = "struct<week: bigint, examples: bigint, intercept: double, weights: array<double>>"
    model_array = F.from_json(
        F.lit(json.dumps(list(map(asdict, models)))), f"array<{model_schema}>"
    )
    earlier_weeks = F.filter(
        model_array["week"], lambda week: week < F.col("week_landed")
    )
    terms = "zip_with(features, model.weights, (feature, weight) -> feature * weight)"
    return (
        transactions.withColumn(
            "model_no", F.greatest(F.size(earlier_weeks), F.lit(1)).cast("bigint") - 1
        )
        .withColumn("model", model_array[F.col("model_no")])
        .selectExpr(
            "*",
            f"1 / (1 + exp(-aggregate({terms}, model.intercept, (a, b) -> a + b))) AS fraud_score",
            "model.examples AS model_examples",
        )
    )


def _refit(lake: Lakehouse, first_week: int, lookback_weeks: int) -> list[OnlineModel]:
    """Fit a model for each week with labelled reviews, from ``first_week`` onwards."""
    window_start = F.timestamp_seconds(
        F.lit((first_week - lookback_weeks + 1) * int(REFRESH_INTERVAL.total_seconds()))
    )
    reviews = lake.table(REVIEWS).read().filter(F.col("reviewed_at") >= window_start)
    reviews = reviews.withColumn("week", _week("reviewed_at"))
    features = _extract_features(
        lake.clean.read().filter(F.col("ingested_at") >= window_start)
    )
    reviewed = materialize(features.join(reviews, "transaction_id", "left_semi"))

    def fit_week(week: int) -> OnlineModel:
        in_window = f"BETWEEN {week - lookback_weeks + 1} AND {week}"
        labels = silver.verdicts(reviews.filter(f"week {in_window}"))
        return _fit(
            week,
            reviewed.filter(f"week_landed {in_window}").join(labels, "transaction_id"),
        )

    weeks = reviews.filter(f"week >= {first_week}").select("week").distinct().collect()
    return [fit_week(week) for (week,) in sorted(weeks)]


def _fit(week: int, examples: DataFrame) -> OnlineModel:
    """Fit an L2-regularized logistic regression by Newton's method on counts per feature combination."""
    grouped_counts = sorted(
        examples.groupBy("features").agg(F.count("*"), F.count_if("is_fraud")).collect()
    )
    if not grouped_counts:
        return OnlineModel(week)
    features, totals, fraud_counts = (
        np.array(column, dtype=float) for column in zip(*grouped_counts)
    )
    design_matrix = np.column_stack([np.ones(len(grouped_counts)), features])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probability = 0.5 + 0.5 * np.tanh(design_matrix @ weights / 2)
        gradient = (
            design_matrix.T @ (totals * probability - fraud_counts)
            + _L2_PENALTY * weights
        )
        hessian = (
            design_matrix.T * (totals * probability * (1 - probability))
        ) @ design_matrix
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    intercept, *coefficients = weights.tolist()
    return OnlineModel(week, int(totals.sum()), intercept, tuple(coefficients))
