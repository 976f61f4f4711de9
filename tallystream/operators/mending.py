"""Repair messages that were rejected at ingestion only because of their formatting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.json_values import json_text, json_type
from tallystream.functions.rules import is_valid
from tallystream.operators.messages import decode, with_json_body

_ARRAY_WRAPPER_PATTERN = r"(?s)^[ \t\r\n]*\[(.*)\][ \t\r\n]*\z"
_PLAIN_AMOUNT_PATTERN = r"^[0-9]+(?:\.[0-9]{1,2})?\z"
_ID_COLUMNS = ("transaction_id", "user_id")


def repair_messages(messages: DataFrame) -> DataFrame:
    """Decode and repair messages, returning only those that changed and are now valid.

    Unwraps single-object arrays, casts amounts sent as digit strings with up to two decimal places,
    and trims and lowercases the type. Nothing is inferred, so both ids must be non-empty strings.
    """
    unwrapped = messages.withColumns(
        {
            "was_wrapped": F.col("payload").rlike(_ARRAY_WRAPPER_PATTERN),
            "payload": F.regexp_replace("payload", _ARRAY_WRAPPER_PATTERN, "$1"),
        }
    )
    variant_schema = dict.fromkeys([*_ID_COLUMNS, "amount"], "variant")
    amount_text = json_text("body.amount")
    was_quoted = (json_type("body.amount") == "string") & amount_text.rlike(
        _PLAIN_AMOUNT_PATTERN
    )
    normalized_type = F.lower(F.trim("type"))
    has_txn_id, has_user_id = (
        (json_type(f"body.{c}") == "string") & (F.col(c) != "") for c in _ID_COLUMNS
    )
    return (
        with_json_body(decode(unwrapped), "raw_payload", variant_schema)
        .filter(F.col("was_wrapped") | was_quoted | (normalized_type != F.col("type")))
        .withColumns(
            {
                "amount": F.when(was_quoted, amount_text.try_cast("double")).otherwise(
                    F.col("amount")
                ),
                "type": normalized_type,
            }
        )
        .filter(
            is_valid() & has_txn_id & has_user_id & (F.col("amount") < float("inf"))
        )
        .drop("was_wrapped", "body")
    )
