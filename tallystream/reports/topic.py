"""Data quality and delivery reports for the message topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream import schemas
from tallystream.functions.json_values import json_number, json_text, json_type
from tallystream.functions.rules import MALFORMED_JSON
from tallystream.functions.times import has_time_component, parse_timestamp
from tallystream.operators.messages import (
    summarize_topic_ids,
    with_json_body,
    with_payload_keys,
)
from tallystream.reports.dashboard import with_shares

# The JSON type that the message contract requires for each key.
CONTRACT_TYPES = dict.fromkeys(schemas.MESSAGE_KEYS.values(), "string") | {
    "amount": "number"
}


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report each top-level key and JSON type, when it was seen, and if the contract expects it."""
    expected_fields = [
        f"{key}:{expected_type}" for key, expected_type in CONTRACT_TYPES.items()
    ]
    return (
        with_json_body(messages, "payload")
        .select("broker_time", F.explode("body").alias("field_name", "value"))
        .groupBy("field_name", json_type("value").alias("json_type"))
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn(
            "expected",
            F.concat_ws(":", "field_name", "json_type").isin(expected_fields),
        )
    )


def contract_breaches(messages: DataFrame) -> DataFrame:
    """Return one row per invalid message field: ``missing``, ``wrong_type`` or ``bad_value``."""
    amount = json_number("body.amount")
    bad_value_conditions = {
        "transaction_id": json_text("body.transaction_id") == "",
        "user_id": json_text("body.user_id") == "",
        "type": ~json_text("body.type").isin(*schemas.TRANSACTION_TYPES),
        "amount": F.coalesce(F.nanvl(amount, F.lit(0)), F.lit(0)) <= 0,
        "currency": json_text("body.currency") != schemas.CURRENCY,
        "timestamp": parse_timestamp("sent_time").isNull()
        | ~has_time_component("sent_time"),
        "channel": ~json_text("body.channel").isin(*schemas.CHANNELS),
    }

    def validate_field(key: str, expected_type: str):
        actual_type = F.col(f"type_of_{key}")
        violation = (
            F.when(actual_type == "null", "missing")
            .when(actual_type != expected_type, "wrong_type")
            .when(bad_value_conditions.get(key, F.lit(False)), "bad_value")
        )
        return F.struct(F.lit(key).alias("field_name"), violation.alias("violation"))

    malformed_result = F.expr(
        f"array(struct('payload' AS field_name, '{MALFORMED_JSON}' AS violation))"
    )
    field_results = F.array(
        *(
            validate_field(key, expected_type)
            for key, expected_type in CONTRACT_TYPES.items()
        )
    )
    return (
        with_json_body(messages, "payload", dict.fromkeys(CONTRACT_TYPES, "variant"))
        .withColumns(
            {f"type_of_{key}": json_type(f"body.{key}") for key in CONTRACT_TYPES}
        )
        .withColumn("sent_time", json_text("body.timestamp"))
        .select(
            *schemas.TOPIC_POSITION,
            F.inline(
                F.when(F.isnull("body"), malformed_result).otherwise(field_results)
            ),
        )
        .filter("violation IS NOT NULL")
    )


def unlanded_ids(messages: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return topic IDs missing from raw: ``lost`` if ingestion is past them, else ``pending``."""
    max_ingested_at = raw_df.agg(F.max(parse_timestamp("ingested_at"))).scalar()
    status = F.when(F.col("first_broker_time") <= max_ingested_at, "lost").otherwise(
        "pending"
    )
    ingested_ids = raw_df.select("transaction_id").distinct()
    missing_ids = summarize_topic_ids(messages).join(
        ingested_ids, "transaction_id", "left_anti"
    )
    return missing_ids.withColumn("status", status)


def shard_health(messages: DataFrame) -> DataFrame:
    """Report each shard's share of messages, offset range and number of missing offsets.

    Only shard IDs and offsets are needed, so this also works on a raw table ingested from the topic.
    """
    shard_stats = messages.groupBy("shard_id").agg(
        F.min("shard_offset").alias("first_offset"),
        F.max("shard_offset").alias("last_offset"),
        F.expr(
            "max(shard_offset) - min(shard_offset) + 1 - count(*) AS missing_offsets"
        ),
        F.count("*").alias("row_count"),
    )
    return with_shares(shard_stats).withColumnRenamed("row_count", "messages")


def archive_by_day(archive_df: DataFrame) -> DataFrame:
    """Count archived messages and distinct users by date, error reason and channel."""
    return (
        with_payload_keys(archive_df, ["user_id", "channel"], "raw_event")
        .groupBy("archive_date", "error_reason", "channel")
        .agg(
            F.count("*").alias("messages"),
            F.expr("count(DISTINCT nullif(user_id, '')) AS user_count"),
        )
    )
