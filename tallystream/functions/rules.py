"""Validation, rejection and alert rules for events.

Every event is checked against two rule sets. The ingestion rules, which route rejects to the
archive, treat empty ids and a zero amount as missing and accept NaN. The quarantine rules accept
empty ids and reject NaN. They do not catch a null type, although such a row is not valid either.
The strict rules close that gap and are used by a lossless ``Policy``.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystream.schemas import TRANSACTION_TYPES

_KNOWN_TYPE_PREDICATE = f"type IN {TRANSACTION_TYPES}"

# Data quality expectations for clean rows, by name. Spark treats NaN as greater than any number.
EXPECTATIONS = {
    "valid_transaction_id": "transaction_id IS NOT NULL",
    "valid_user_id": "user_id IS NOT NULL",
    "valid_amount": "amount > 0 AND NOT isnan(amount)",
    "valid_type": _KNOWN_TYPE_PREDICATE,
}

# Maps each error reason to its SQL predicate; the first match takes precedence.
QUARANTINE_RULES = {
    "missing_transaction_id": "transaction_id IS NULL",
    "missing_user_id": "user_id IS NULL",
    "missing_amount": "amount IS NULL OR isnan(amount)",
    "invalid_amount": "amount <= 0",
    "invalid_type": f"NOT {_KNOWN_TYPE_PREDICATE}",
}
STRICT_REJECTION_RULES = QUARANTINE_RULES | {
    "invalid_type": f"type IS NULL OR NOT {_KNOWN_TYPE_PREDICATE}"
}
INGESTION_REJECTION_RULES = STRICT_REJECTION_RULES | {
    "missing_transaction_id": "transaction_id IS NULL OR transaction_id = ''",
    "missing_user_id": "user_id IS NULL OR user_id = ''",
    "missing_amount": "amount IS NULL OR amount = 0",
}
MALFORMED_JSON = "malformed_json"

# Amounts strictly above this threshold are considered large.
LARGE_AMOUNT_THRESHOLD = 100_000


def meets_expectation(rule_name: str) -> Column:
    """Return whether a row meets the named expectation, treating a null result as false."""
    return F.expr(f"({EXPECTATIONS[rule_name]}) IS TRUE")


def is_valid() -> Column:
    """Return true for rows that meet every expectation, and false or null otherwise."""
    return F.expr(" AND ".join(f"({condition})" for condition in EXPECTATIONS.values()))


def has_violation(faults: dict[str, str]) -> Column:
    """Return true for rows that match any rejection rule, and false or null otherwise."""
    return F.expr(" OR ".join(f"({condition})" for condition in faults.values()))


def first_fault(faults: dict[str, str]) -> Column:
    """Return the error reason of the first matching rule, or null if none matches."""
    branches = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in faults.items()
    )
    return F.expr(f"CASE {branches} END")


def quarantine_status() -> Column:
    """Return the quarantine reason if any, else ``unrouted`` for a null type, else ``ok``."""
    return first_fault(QUARANTINE_RULES | {"unrouted": "type IS NULL", "ok": "TRUE"})


@dataclass(frozen=True)
class AlertRule:
    """Rule that flags clean rows for analyst review.

    By default, all withdrawals and all large amounts are flagged. A strict rule requires both.
    """

    threshold: int = LARGE_AMOUNT_THRESHOLD
    strict: bool = False

    @property
    def name(self) -> str:
        return "amount_and_withdrawal" if self.strict else "amount_or_withdrawal"

    def matches(self) -> Column:
        operator = "AND" if self.strict else "OR"
        return F.expr(f"amount > {self.threshold} {operator} type = 'withdrawal'")

    def reason(self) -> Column:
        """Return the alert category. Despite the label names, it depends only on the amount."""
        return F.expr(
            f"IF(amount > {self.threshold}, 'large_withdrawal', 'high_value_transaction')"
        )


@dataclass(frozen=True)
class Policy:
    """Settings that control how rows are routed to the silver tables.

    By default, two kinds of rows are dropped: those whose only violation is a null type, and valid
    retries of an id whose first record was invalid. A ``lossless`` policy quarantines the former
    and writes the latter to the clean table.
    """

    alert_rule: AlertRule = AlertRule()
    lossless: bool = False

    @property
    def faults(self) -> dict[str, str]:
        return STRICT_REJECTION_RULES if self.lossless else QUARANTINE_RULES

    @property
    def routing(self) -> str:
        return "lossless" if self.lossless else "standard"
