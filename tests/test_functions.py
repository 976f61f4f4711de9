"""Unit tests for the timestamp, money and rule column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallystream.functions import rules
from tallystream.functions.money import to_cents, from_cents
from tallystream.functions.rules import AlertRule
from tallystream.functions.times import (
    floor_div,
    format_iso_timestamp,
    parse_timestamp,
    utc_date,
)
from tests.comparison import to_records
from tests.samples import NAN, create_df, make_raw_row

VALID_TIMESTAMP_CASES = {
    "2025-01-02T03:04:05.000006+00:00": datetime(2025, 1, 2, 3, 4, 5, 6),
    "2025-01-02T03:04:05+00:00": datetime(2025, 1, 2, 3, 4, 5),
    "2025-01-02T03:04:05.5Z": datetime(2025, 1, 2, 3, 4, 5, 500_000),
    "2025-01-02T03:04:05.123456789Z": datetime(2025, 1, 2, 3, 4, 5, 123_456),
    "2025-01-02T03:04:05-05:30": datetime(2025, 1, 2, 8, 34, 5),
    "2025-01-02T03:04:05+0100": datetime(2025, 1, 2, 2, 4, 5),
    "2025-01-02T03:04+01": datetime(2025, 1, 2, 2, 4),
    "2025-01-02T03:04:05": datetime(2025, 1, 2, 3, 4, 5),
    " 2025-01-02 03:04 ": datetime(2025, 1, 2, 3, 4),
    "2025-01-02": datetime(2025, 1, 2),
    "1969-12-31T23:59:59.999999+00:00": datetime(1969, 12, 31, 23, 59, 59, 999_999),
    # This hour falls in a DST gap in the session time zone.
    "2025-03-09T02:30:00.000000+00:00": datetime(2025, 3, 9, 2, 30),
    "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "now",
    "2025",
    "10:00:00",
    "02/01/2025 03:04",
    "2025-13-01T00:00:00.000000+00:00",
    "2025-02-30T00:00:00Z",
    "2025-01-02T25:00:00",
    "2025-01-02T03:04:05 Europe/Paris",
]


def evaluate_expression(spark, data_type: str, inputs: list, expression) -> dict:
    df = create_df(spark, [{"value": value} for value in inputs], {"value": data_type})
    return {
        row["value"]: row["result"]
        for row in to_records(df.withColumn("result", expression))
    }


def test_iso_timestamp_parsing_ignores_session_time_zone(spark):
    assert (
        evaluate_expression(
            spark, "string", list(VALID_TIMESTAMP_CASES), parse_timestamp("value")
        )
        == VALID_TIMESTAMP_CASES
    )


def test_invalid_timestamps_parse_to_null(spark):
    actual = evaluate_expression(
        spark, "string", INVALID_TIMESTAMPS, parse_timestamp("value")
    )
    assert actual == dict.fromkeys(INVALID_TIMESTAMPS)


def test_parsed_timestamps_format_as_iso_utc(spark):
    actual = evaluate_expression(
        spark,
        "string",
        list(VALID_TIMESTAMP_CASES),
        format_iso_timestamp(parse_timestamp("value")),
    )
    assert actual == {
        text: f"{timestamp.isoformat(timespec='microseconds')}+00:00"
        for text, timestamp in VALID_TIMESTAMP_CASES.items()
    }


def test_date_boundary_is_utc_midnight(spark):
    expected_dates = {
        "2025-01-01T23:59:59.999999Z": date(2025, 1, 1),
        "2025-01-02T00:00:00Z": date(2025, 1, 2),
        "1969-12-31T23:59:59Z": date(1969, 12, 31),
    }
    assert (
        evaluate_expression(
            spark, "string", list(expected_dates), utc_date(parse_timestamp("value"))
        )
        == expected_dates
    )


def test_floor_div_rounds_down(spark):
    numbers = [-1001, -1000, -1, 0, 999, 2**62 + 1]
    actual = evaluate_expression(
        spark, "bigint", numbers, floor_div(F.col("value"), 1000)
    )
    assert actual == {number: number // 1000 for number in numbers}


def test_sums_are_exact_to_the_cent(spark):
    amounts_df = create_df(
        spark, [{"amount": 0.1}] * 1000 + [{"amount": 1.15}], {"amount": "double"}
    )
    assert amounts_df.select(from_cents(F.sum(to_cents()))).first()[0] == 101.15


@pytest.mark.parametrize(
    ("changes", "front_door", "quarantine", "strict"),
    [
        ({}, None, None, None),
        ({"transaction_id": None}, *["missing_transaction_id"] * 3),
        ({"transaction_id": ""}, "missing_transaction_id", None, None),
        ({"user_id": None, "amount": None}, *["missing_user_id"] * 3),
        ({"user_id": ""}, "missing_user_id", None, None),
        ({"user_id": " "}, None, None, None),
        ({"amount": None}, *["missing_amount"] * 3),
        ({"amount": NAN}, None, "missing_amount", "missing_amount"),
        ({"amount": 0.0}, "missing_amount", "invalid_amount", "invalid_amount"),
        ({"amount": -1.0, "type": None}, *["invalid_amount"] * 3),
        ({"type": "Deposit"}, *["invalid_type"] * 3),
        ({"type": None}, "invalid_type", None, "invalid_type"),
    ],
)
def test_each_rule_set_reports_first_violation(
    spark, changes, front_door, quarantine, strict
):
    rule_sets = (
        rules.INGESTION_REJECTION_RULES,
        rules.QUARANTINE_RULES,
        rules.STRICT_REJECTION_RULES,
    )
    df = create_df(spark, [make_raw_row(1, "t") | changes])
    *reasons, is_valid = df.select(
        *map(rules.first_fault, rule_sets), rules.is_valid()
    ).first()
    assert reasons == [front_door, quarantine, strict]
    assert bool(is_valid) == (strict is None)


@pytest.mark.parametrize(
    ("kind", "amount", "reason", "strict_match"),
    [
        ("deposit", 100_000.0, None, False),
        ("deposit", 100_000.01, "large_withdrawal", False),
        ("transfer", 5.0, None, False),
        ("withdrawal", 5.0, "high_value_transaction", False),
        ("withdrawal", 100_000.01, "large_withdrawal", True),
    ],
)
def test_alert_rule_matches_large_amounts_or_withdrawals(
    spark, kind, amount, reason, strict_match
):
    rule = AlertRule()
    df = create_df(spark, [make_raw_row(1, "t", type=kind, amount=amount)])
    result_df = df.select(
        F.when(rule.matches(), rule.reason()), AlertRule(strict=True).matches()
    )
    assert tuple(result_df.first()) == (reason, strict_match)
