"""Evaluate fraud scores against labels from analyst reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.operators.ordered import Ordering

_AUC_SCORE_COLUMNS = {"auc": "fraud_score", "amount_auc": "amount"}


def evaluate_scores(scored: DataFrame) -> dict:
    """Compute the exact ROC AUC of ``fraud_score``, and of the raw amount as a baseline.

    Rows with a null ``is_fraud`` are ignored. The AUCs are ``None`` unless both classes are present.
    """
    stack_args = ", ".join(
        f"'{name}', {column}" for name, column in _AUC_SCORE_COLUMNS.items()
    )
    counts_by_score = (
        scored.filter("is_fraud IS NOT NULL")
        .selectExpr(
            "is_fraud",
            f"stack({len(_AUC_SCORE_COLUMNS)}, {stack_args}) AS (measure, step)",
        )
        .groupBy("measure", "step")
        .agg(
            F.expr("count_if(is_fraud) AS frauds"),
            F.expr("count_if(NOT is_fraud) AS others"),
        )
    )
    score_order = Ordering(["measure"], ["step"])
    metrics = (
        score_order.scan(
            score_order.split(counts_by_score), sums={"others_so_far": "others"}
        )
        .withColumn("outranked", F.expr("others_so_far - others / 2"))
        .groupBy("measure")
        .agg(
            F.expr("sum(frauds + others) AS verdicts"),
            F.expr("sum(frauds) AS frauds"),
            F.expr(
                "try_divide(sum(frauds * outranked), 1D * sum(frauds) * sum(others)) AS area"
            ),
        )
    )
    report = {"verdicts": 0, "frauds": 0} | dict.fromkeys(_AUC_SCORE_COLUMNS)
    for row in metrics.collect():
        report |= {
            "verdicts": row.verdicts,
            "frauds": row.frauds,
            row.measure: row.area,
        }
    return report
