"""Schemas of the input and core tables, as ordered mappings from column name to SQL type."""

Columns = dict[str, str]

# Values allowed by the message contract.
TRANSACTION_TYPES = ("deposit", "withdrawal", "transfer")
CHANNELS = ("mobile_app", "ussd", "web", "pos", "transfer")
CURRENCY = "NGN"

PROFILE = ("user_name", "bank", "account_number")
ACCOUNT_KEY = ("user_id", *PROFILE)
# Columns checked during event validation.
VALIDATED_COLUMNS = ("transaction_id", "user_id", "type", "amount")
TOPIC_ORDER = ("broker_time", "shard_id", "shard_offset")


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def omit_columns(columns: Columns, *names: str) -> Columns:
    """Return a copy of the schema without the named columns."""
    return {name: data_type for name, data_type in columns.items() if name not in names}


EVENT = {
    "transaction_id": "string",
    "user_id": "string",
    "user_name": "string",
    "account_number": "string",
    "bank": "string",
    "type": "string",
    "amount": "double",
    "currency": "string",
    "event_timestamp": "string",
    "channel": "string",
    "description": "string",
}

# Maps each event column to its source JSON key.
MESSAGE_KEYS = {name: name for name in EVENT} | {"event_timestamp": "timestamp"}

TOPIC_POSITION = {"shard_id": "bigint", "shard_offset": "bigint"}
MESSAGE = TOPIC_POSITION | {"broker_time": "timestamp", "payload": "string"}
RAW = (
    {"arrival_seq": "bigint"}
    | EVENT
    | {"ingested_at": "string", "raw_payload": "string"}
)

_EVENT_SUMMARY = omit_columns(EVENT, "account_number", "event_timestamp")
QUARANTINE = (
    {"arrival_seq": "bigint"}
    | _EVENT_SUMMARY
    | {"raw_payload": "string", "failed_at": "timestamp", "error_reason": "string"}
)
CLEAN = EVENT | {
    "event_timestamp": "timestamp",
    "processed_at": "timestamp",
    "arrival_seq": "bigint",
    "ingested_at": "timestamp",
}
ALERT = _EVENT_SUMMARY | {"fraud_reason": "string", "flagged_at": "timestamp"}
BALANCE = dict.fromkeys(ACCOUNT_KEY, "string") | {
    "balance": "double",
    "total_deposits": "double",
    "total_withdrawals": "double",
    "transaction_count": "bigint",
    "last_updated": "timestamp",
}
ARCHIVE = TOPIC_POSITION | {
    "archive_key": "string",
    "error_reason": "string",
    "failed_at": "timestamp",
    "raw_event": "string",
}

CORRECTION = {
    "correction_id": "bigint",
    "arrival_seq": "bigint",
    "transaction_id": "string",
    "user_id": "string",
    "type": "string",
    "amount": "double",
    "submitted_at": "timestamp",
}
REVIEW = {
    "review_id": "bigint",
    "transaction_id": "string",
    "is_fraud": "boolean",
    "reviewed_at": "timestamp",
}
REGISTERED_PROFILE = {
    "profile_id": "bigint",
    "user_id": "string",
    "user_name": "string",
    "account_number": "string",
    "bank": "string",
    "valid_from": "timestamp",
}
