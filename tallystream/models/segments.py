"""Customer segmentation by transaction activity and cash flow."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.operators import gold
from tallystream.session import materialize

_MEASURES = ("transaction_count", "total_deposits", "total_withdrawals")
_MAX_ATTEMPTS = 20


def user_segments(transactions: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each customer's totals and ``segment``, using k-means on standardised log totals.

    No segment is empty if there are at least ``num_segments`` distinct points.
    """
    users = materialize(
        gold.balances(transactions, ["user_id"]).select("user_id", *_MEASURES)
    )
    log_cols = [F.log1p(name) for name in _MEASURES]
    stats = users.select(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    if not any(stddev for _, stddev in stats):
        return users.withColumn("segment", F.lit(0))

    scaled = (
        (col - mean) / (stddev or 1) for col, (mean, stddev) in zip(log_cols, stats)
    )
    features = array_to_vector(F.array(*scaled))
    # Collapse duplicates into weighted points so that the initial centroids are distinct.
    points = materialize(
        users.groupBy(*_MEASURES).count().withColumn("features", features)
    )
    return (
        _fit(points, num_segments)
        .transform(users.withColumn("features", features))
        .drop("features")
    )


def _fit(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with a new random initialisation if a cluster ends up empty."""
    expected_clusters = min(num_segments, points.count())
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        tol=3e-3,
        maxIter=300,
    )
    for attempt in range(_MAX_ATTEMPTS):
        init_mode = "random" if attempt else "k-means||"
        model = kmeans.setSeed(attempt).setInitMode(init_mode).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == expected_clusters:
            return model
    raise RuntimeError(f"k-means left a segment empty in {_MAX_ATTEMPTS} attempts")
