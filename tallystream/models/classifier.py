"""A fraud classifier trained on labels from analyst reviews."""

import logging
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.models import features
from tallystream.models.evaluation import evaluate_scores
from tallystream.operators import silver
from tallystream.session import materialize
from tallystream.sources.files import HadoopFileSystem
from tallystream.sources.journal import Journal
from tallystream.sources.lakehouse import Lakehouse

_log = logging.getLogger(__name__)

FEATURES = features.TRANSACTION_FEATURES | features.HISTORY_FEATURES


def build_examples(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each clean transaction with its ``features`` and, if labelled, ``is_fraud``."""
    examples = features.with_hour(features.with_history(transactions)).select(
        "transaction_id",
        "user_id",
        "amount",
        "ingested_at",
        features.feature_array(FEATURES).alias("features"),
    )
    return silver.with_fraud_labels(examples, reviews)


def train(examples: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression to the labelled examples.

    With so few features, iteratively reweighted least squares converges in a few passes, whereas
    gradient descent needs dozens. One all-zero example per class is added as a prior, keeping the
    coefficients finite even when all labels are the same or there are none.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {len(FEATURES)}) AS features", "id = 1 AS is_fraud"
    )
    labelled = (
        examples.filter("is_fraud IS NOT NULL")
        .select("features", "is_fraud")
        .union(prior)
        .select(
            array_to_vector("features").alias("features"),
            F.expr("double(is_fraud) AS label"),
        )
    )
    return GeneralizedLinearRegression(family="binomial", regParam=0.001).fit(
        materialize(labelled)
    )


def score(model: GeneralizedLinearRegressionModel, examples: DataFrame) -> DataFrame:
    """Add the predicted fraud probability to each example as ``fraud_score``."""
    probability = features.predict_probability(
        model.intercept, model.coefficients.toArray().tolist()
    )
    return examples.withColumn("fraud_score", probability)


def model_metrics_journal(lake: Lakehouse) -> Journal:
    """Return the journal of saved model paths and holdout metrics, recorded in the ``model`` series."""
    return Journal(lake.spark, f"{lake.root}/fraud_models/quality")


def train_and_score(
    lake: Lakehouse, transactions: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on transactions ingested before ``cutoff``, save the model, and score the rest."""
    examples = materialize(build_examples(transactions, reviews))
    is_train = F.col("ingested_at") < F.lit(cutoff)

    fs = HadoopFileSystem(lake.spark, lake.root)
    models_dir = f"{lake.root}/fraud_models"
    version = len(list(fs.glob_descending(f"{models_dir}/model-*"))) + 1
    staging_path = fs.new_draft(models_dir)
    model_path = f"{models_dir}/model-{version}"
    train(examples.filter(is_train)).save(staging_path)
    fs.publish(staging_path, model_path)

    scored = score(
        GeneralizedLinearRegressionModel.load(model_path), examples.filter(~is_train)
    )
    report = {"path": model_path, "cutoff": cutoff.isoformat()} | evaluate_scores(
        scored
    )
    model_metrics_journal(lake).record("model", version, report)
    _log.info("fraud model on held-out verdicts: %s", report)
    return scored.select("transaction_id", "user_id", "fraud_score")
