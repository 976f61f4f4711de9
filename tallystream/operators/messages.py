"""Decode topic messages and validate them at ingestion. Malformed payloads never fail a job."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions.json_values import json_number
from tallystream.functions.rules import (
    INGESTION_REJECTION_RULES,
    MALFORMED_JSON,
    first_fault,
)
from tallystream.schemas import EVENT, VALIDATED_COLUMNS, MESSAGE_KEYS, Columns, to_ddl

_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
# Patterns for numbers the parser may have reformatted, and for JSON string and number tokens.
_NORMALIZED_NUMBER_PATTERN = r'^(?:0|-?\d+\.\d+(?:E-?\d+)?|"NaN"|"-?Infinity")$'
_STRING_OR_NUMBER_PATTERN = (
    r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+|NaN|[+-]?Infinity)'
)


def with_json_body(
    df: DataFrame, json_col: str, schema: Columns | None = None
) -> DataFrame:
    """Parse ``json_col`` into ``body``, which is null unless the input is exactly one JSON object.

    ``body`` is a struct following ``schema``, or a map of all keys to variants if none is given.
    The parser ignores trailing content after the first value, so the input is wrapped in an array
    with its own SHA-256 as a sentinel second element. Input that adds elements changes the array
    size, and input that closes the array early would have to contain its own hash. Passing the
    result through a generator stops the optimizer from inlining the parse into downstream filters,
    so each value is parsed once.
    """
    element_type = (
        f"struct<{to_ddl(schema | {'_seal': 'string'})}>"
        if schema
        else "map<string, variant>"
    )
    wrapped = F.concat(
        F.lit("["), json_col, F.lit(',{"_seal":"'), "_seal", F.lit('"}]')
    )
    parsed = F.from_json(wrapped, f"array<{element_type}>", _JSON_OPTIONS)
    is_single_value = F.expr(
        "size(_parsed) = 2 AND string(get(_parsed, 1)['_seal']) = _seal"
    )
    return (
        df.withColumn("_seal", F.sha2(json_col, 256))
        .select("*", F.explode_outer(F.array(parsed)).alias("_parsed"))
        .withColumn("body", F.when(is_single_value, F.get("_parsed", 0)))
        .drop("_seal", "_parsed")
    )


def decode(messages: DataFrame, columns: Collection[str] = EVENT) -> DataFrame:
    """Add event columns and ``is_object`` to messages, and rename ``payload`` to ``raw_payload``.

    String columns hold unescaped strings, or JSON text for values of other types. A column is null
    if its key is missing or the payload is not a JSON object.
    """
    schema = {MESSAGE_KEYS[column]: "string" for column in columns} | {
        "amount": "variant"
    }
    fields = {
        column: _extract_verbatim_field(MESSAGE_KEYS[column], "payload")
        for column in columns
    }
    fields |= {"amount": json_number("body.amount"), "is_object": F.isnotnull("body")}
    return (
        with_json_body(messages, "payload", schema)
        .withColumns(fields)
        .drop("body")
        .withColumnRenamed("payload", "raw_payload")
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode the columns checked at ingestion and add ``error_reason``, null for valid messages."""
    rejection_rules = {MALFORMED_JSON: "NOT is_object"} | INGESTION_REJECTION_RULES
    return decode(messages, VALIDATED_COLUMNS).withColumn(
        "error_reason", first_fault(rejection_rules)
    )


def with_payload_keys(
    df: DataFrame, keys: Sequence[str], json_col: str = "raw_payload"
) -> DataFrame:
    """Extract top-level JSON keys into string columns of the same names."""
    if not keys:
        return df
    values = (_extract_verbatim_field(key, json_col).alias(key) for key in keys)
    return with_json_body(df, json_col, dict.fromkeys(keys, "string")).select(
        *df.columns, *values
    )


def summarize_topic_ids(messages: DataFrame) -> DataFrame:
    """Return the message count and earliest broker time for each transaction id on the topic."""
    return (
        with_payload_keys(messages, ["transaction_id"], "payload")
        .filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_time").alias("first_broker_time"),
        )
    )


def _extract_verbatim_field(key: str, json_col: str) -> Column:
    """Extract a string field from ``body``, preserving the original formatting of numbers.

    The parser normalizes ``1.50`` to ``1.5``. In these rare cases, the JSON is parsed again with
    all its numbers quoted.
    """
    value = F.col("body")[key]
    quoted_json = F.regexp_replace(json_col, _STRING_OR_NUMBER_PATTERN, '"$1$2"')
    verbatim = F.when(
        value.rlike(_NORMALIZED_NUMBER_PATTERN),
        F.get_json_object(quoted_json, f"$['{key}']"),
    )
    return F.coalesce(verbatim, value)
