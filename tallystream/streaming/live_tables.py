"""Tables maintained by streaming aggregations. Each micro-batch upserts only the changed rows.

No watermarks are used, because late data must be counted regardless of its delay. The state holds
one small row per output row.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream import schemas
from tallystream.functions.money import to_cents, from_cents
from tallystream.functions.rules import AlertRule
from tallystream.functions.times import time_bucket_start
from tallystream.operators import gold
from tallystream.operators.messages import validate_messages
from tallystream.sources.lakehouse import Lakehouse
from tallystream.sources.tables import TableSpec
from tallystream.streaming.runner import start_table_sink

LIVE_BALANCES = TableSpec(
    "live_balances",
    schemas.BALANCE,
    "gold",
    "Account balances, current to the last batch",
    key=schemas.ACCOUNT_KEY,
)
HOURLY_VOLUME = TableSpec(
    "hourly_volume",
    {
        "hour_start": "timestamp",
        "channel": "string",
        "type": "string",
        "transaction_count": "bigint",
        "total_amount": "double",
        "max_amount": "double",
    },
    "gold",
    "Clean transactions per hour of event time, channel and type",
    key=("hour_start", "channel", "type"),
)
TOPIC_QUALITY = TableSpec(
    "topic_quality",
    {
        "window_start": "timestamp",
        "messages": "bigint",
        "bad_messages": "bigint",
        "bad_share": "double",
    },
    "gold",
    "The share of bad messages over a sliding hour",
    key=("window_start",),
)
REVIEW_QUEUE = TableSpec(
    "review_queue",
    {
        "transaction_id": "string",
        "user_id": "string",
        "amount": "double",
        "status": "string",
        "review_id": "bigint",
    },
    "gold",
    "Every alert and where its review stands",
    key=("transaction_id",),
)


def start_live_balances(lake: Lakehouse, *, every: str | None = None) -> StreamingQuery:
    """Stream the clean table and upsert the balances of the accounts in each micro-batch."""
    return _start_upserting(
        lake, LIVE_BALANCES, gold.balances(lake.clean.stream()), every
    )


def start_hourly_volume(lake: Lakehouse, *, every: str | None = None) -> StreamingQuery:
    """Stream the clean table and upsert hourly totals. Null event times group under a null hour."""
    hour_start = time_bucket_start("event_timestamp", timedelta(hours=1)).alias(
        "hour_start"
    )
    hourly_df = (
        lake.clean.stream()
        .groupBy(hour_start, "channel", "type")
        .agg(
            F.count("*").alias("transaction_count"),
            from_cents(F.sum(to_cents())).alias("total_amount"),
            F.max("amount").alias("max_amount"),
        )
    )
    return _start_upserting(lake, HOURLY_VOLUME, hourly_df, every)


def start_topic_quality(
    lake: Lakehouse, messages_df: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Track the message validation failure rate over one-hour windows sliding every 15 minutes."""
    quality_df = (
        validate_messages(messages_df)
        .selectExpr("broker_time", "error_reason IS NOT NULL AS is_bad")
        .groupBy(F.window("broker_time", "60 minutes", "15 minutes"))
        .agg(F.count("*").alias("messages"), F.count_if("is_bad").alias("bad_messages"))
        .selectExpr(
            "window.start AS window_start", "*", "bad_messages / messages AS bad_share"
        )
    )
    return _start_upserting(lake, TOPIC_QUALITY, quality_df, every)


def start_review_queue(
    lake: Lakehouse,
    reviews: DataFrame,
    rule: AlertRule = AlertRule(),
    *,
    every: str | None = None
) -> StreamingQuery:
    """Merge a stream of reviews with alerts from the clean table.

    Both streams feed one aggregation by transaction ID, so a verdict that arrives before its alert
    is held in state. Out-of-order and duplicate reviews do not affect the result.
    """
    alerts_df = (
        lake.clean.stream()
        .filter(rule.matches())
        .select("transaction_id", "user_id", "amount")
    )
    verdicts_df = reviews.filter("is_fraud IS NOT NULL").select(
        "transaction_id",
        F.struct("reviewed_at", "review_id", "is_fraud").alias("verdict"),
    )
    queue_df = (
        alerts_df.unionByName(verdicts_df, allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(*(F.max(name).alias(name) for name in ("user_id", "amount", "verdict")))
        .filter("user_id IS NOT NULL")
        .selectExpr(
            "*",
            "verdict.review_id",
            "CASE verdict.is_fraud WHEN TRUE THEN 'confirmed' WHEN FALSE THEN 'cleared' "
            "ELSE 'open' END AS status",
        )
    )
    return _start_upserting(lake, REVIEW_QUEUE, queue_df, every)


def _start_upserting(
    lake: Lakehouse, spec: TableSpec, df: DataFrame, every: str | None
) -> StreamingQuery:
    table = lake.keyed_table(spec)
    lake.register(table)
    return start_table_sink(table, df, table.upsert, every, mode="update")
