"""Unsupervised anomaly scoring of transactions against each customer's profile.

A profile holds the distributions of a customer's amounts, inter-event times, times of day and channels.
Statistics are leave-one-out, so an outlier cannot bias its own baseline, and are smoothed with a
population prior, which dominates for customers with little history. Each feature's surprisal is a
negative log-likelihood, so the four are summed to give the score.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions.times import micros_between, utc_hour
from tallystream.operators.ordered import Ordering
from tallystream.operators.skew import salted_join
from tallystream.schemas import CHANNELS
from tallystream.session import materialize

# Weight of the population prior in each customer's profile, as a pseudo-count of transactions.
_PRIOR_WEIGHT = 5
_MIN_VARIANCE = 0.01
_HOURS_PER_BUCKET = 4
# Number of categories for each categorical feature.
_CATEGORY_CARDINALITIES = {
    "hour": 24 // _HOURS_PER_BUCKET,
    "channel": len(CHANNELS) + 1,
}
_NUMERIC_FEATURES = ("amount", "pace")


def compute_anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Return four surprisals per transaction, their sum ``anomaly_score``, and the top contributor."""
    features = materialize(_extract_features(transactions))
    stats = F.struct(
        *(_moments(name) for name in _NUMERIC_FEATURES),
        *(_histogram(name) for name in _CATEGORY_CARDINALITIES),
    )
    user_stats = features.groupBy("user_id").agg(stats.alias("own"))
    surprisals = {
        "amount": _numeric_surprisal(_z_score("amount")),
        "pace": _numeric_surprisal(F.least(_z_score("pace"), F.lit(0))),
        "hour": _categorical_surprisal("hour"),
        "channel": _categorical_surprisal("channel"),
    }
    columns = [f"{name}_surprise" for name in surprisals]
    reason_structs = ", ".join(
        f"({name}_surprise AS size, '{name}' AS name)" for name in surprisals
    )
    return (
        salted_join(features, user_stats, ["user_id"], "transaction_id")
        .withColumn("all", features.agg(stats).scalar())
        .select(
            "transaction_id",
            "user_id",
            *(
                F.coalesce(s, F.lit(0.0)).alias(c)
                for c, s in zip(columns, surprisals.values())
            ),
        )
        .withColumn("anomaly_score", F.expr(" + ".join(columns)))
        .withColumn("main_reason", F.expr(f"greatest({reason_structs}).name"))
    )


def _extract_features(transactions: DataFrame) -> DataFrame:
    """Extract log amount, log time since the user's previous event, time-of-day bucket and channel."""
    event_order = Ordering(["user_id"], ["event_timestamp", "arrival_seq"])
    blocks = event_order.split(
        transactions.select(
            "transaction_id", "user_id", "amount", "channel", *event_order.order
        )
    )
    gap_micros = micros_between("previous.event_timestamp", "event_timestamp")
    return event_order.scan(blocks, previous={"previous": ["event_timestamp"]}).select(
        "transaction_id",
        "user_id",
        F.log("amount").alias("amount"),
        F.log1p(gap_micros / 1e6).alias("pace"),
        (utc_hour("event_timestamp") / _HOURS_PER_BUCKET).cast("int").alias("hour"),
        F.expr(
            f"int(array_position(array{CHANNELS}, lower(trim(channel)))) AS channel"
        ),
    )


def _moments(feature: str) -> Column:
    return F.expr(
        f"array(count({feature}), sum({feature}), sum({feature} * {feature})) AS {feature}"
    )


def _histogram(feature: str) -> Column:
    counts = ", ".join(
        f"count_if({feature} = {value})"
        for value in range(_CATEGORY_CARDINALITIES[feature])
    )
    return F.expr(
        f"struct(count({feature}) AS total, array({counts}) AS counts) AS {feature}"
    )


def _z_score(feature: str) -> Column:
    def smoothed_moment(power: int) -> Column:
        leave_one_out = f"own.{feature}[{power}] - pow({feature}, {power})"
        prior = (
            f"{_PRIOR_WEIGHT} * try_divide(all.{feature}[{power}], all.{feature}[0])"
        )
        return F.expr(
            f"({leave_one_out} + {prior}) / (own.{feature}[0] - 1 + {_PRIOR_WEIGHT})"
        )

    mean = smoothed_moment(1)
    variance = F.greatest(smoothed_moment(2) - mean * mean, F.lit(_MIN_VARIANCE))
    return (F.col(feature) - mean) / F.sqrt(variance)


def _numeric_surprisal(z_score: Column) -> Column:
    """Compute surprisal under Student's t (5 degrees of freedom) so that no single feature dominates."""
    return 3 * F.log1p(F.pow(z_score, 2) / 5)


def _categorical_surprisal(feature: str) -> Column:
    prior = f"{_PRIOR_WEIGHT} * try_divide(get(all.{feature}.counts, {feature}), all.{feature}.total)"
    leave_one_out = f"get(own.{feature}.counts, {feature}) - 1"
    return F.expr(
        f"ln((own.{feature}.total - 1 + {_PRIOR_WEIGHT}) / ({leave_one_out} + {prior}))"
    )
