"""Test report boundary cases on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime

import pytest

from tallystream import schemas
from tallystream.plans.catalog import PLANS
from tests.comparison import to_tuples
from tests.samples import (
    NAN,
    at,
    make_message,
    make_payload,
    make_raw_row,
    write_data_dir,
)

HOUR, DAY, TICK = 3600, 86400, 0.000001
FIRST_DAY = date(2024, 12, 30)
SECOND_DAY = date(2024, 12, 31)
FOURTH_DAY = date(2025, 1, 2)


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(name: str, raw: list[dict], **tables: list[dict]) -> set[tuple]:
        rows = to_tuples(
            PLANS[name](
                spark, write_data_dir(tmp_path, {"transactions_raw": raw} | tables)
            )
        )
        assert len(rows) == len(set(rows))
        return set(rows)

    return run_plan


def when(seconds: float) -> datetime:
    return at(seconds).replace(tzinfo=None)


def make_transactions(*rows: tuple) -> list[dict]:
    """Build transactions t0, t1, ... from (seconds, signed amount, optional overrides) tuples."""
    return [
        make_raw_row(
            n,
            f"t{n}",
            seconds,
            amount=abs(amount),
            type="deposit" if amount > 0 else "transfer",
        )
        | dict(*overrides)
        for n, (seconds, amount, *overrides) in enumerate(rows)
    ]


def make_ingestion_override(seconds: float) -> dict:
    return {"ingested_at": at(seconds).isoformat()}


def make_reviews(*rows: tuple[str, bool | None, int]) -> list[dict]:
    return [
        dict(zip(schemas.REVIEW, [n, id_, verdict, at(seconds)]))
        for n, (id_, verdict, seconds) in enumerate(rows)
    ]


def test_profile_comes_from_latest_record_with_ties_broken_by_last_arrival(run):
    raw = make_transactions(
        (5, 0.1),
        (5, 0.2, {"bank": None}),
        (9, -0.3, {"event_timestamp": "", "bank": "X"}),
    )
    assert run("balances_by_user", raw) == {
        ("ada", "Ada", None, "001", 0.0, 0.3, 0.3, 3, when(5), 3)
    }


def test_closing_balances_are_forward_filled_on_business_days_only(run):
    raw = make_transactions((DAY - TICK, 5), (DAY, 2, {"user_id": "bo"}), (3 * DAY, -1))
    opening_balances = [
        {"user_id": "ada", "balance": 1.5},
        {"user_id": "ada", "bank": "X", "balance": -0.5},
    ]
    assert run("daily_closing_balances", raw, opening_balances=opening_balances) == {
        ("ada", FIRST_DAY, 5, 0, 6),
        ("ada", SECOND_DAY, 0, 0, 6),
        ("ada", FOURTH_DAY, 0, 1, 5),
        ("bo", SECOND_DAY, 2, 0, 2),
        ("bo", FOURTH_DAY, 0, 0, 2),
    }


def test_negative_opening_balance_and_zero_balance_are_not_overdrafts(run):
    raw = make_transactions((0, 1), (1, -0.01), (2, -2), (3, 1), (4, 1.01), (5, -3))
    opening_balances = [{"user_id": "ada", "balance": -1.0}]
    assert run("overdraft_episodes", raw, opening_balances=opening_balances) == {
        ("t1", "ada", when(1), when(4), 3, -2.01),
        ("t5", "ada", when(5), None, 1, -3),
    }


def test_outflow_equal_to_balance_passes_funds_check(run):
    raw = make_transactions(
        (0, 0.1), (1, 0.2), (2, -0.31), (3, -0.3), (4, -1e17), (5, 5), (6, -5)
    )
    assert run("funds_checked_balances", raw) == {("ada", 0, 5, 2, 1e17)}


def test_day_is_restated_by_rows_ingested_at_or_after_midnight(run):
    raw = make_transactions(
        (0, 5, make_ingestion_override(DAY - TICK)),
        (DAY - TICK, -2, make_ingestion_override(DAY)),
        (DAY, 9),
    )
    assert run("late_restatements", raw) == {(FIRST_DAY, "North", 5, 3, 1, 1)}


def test_rollup_distinguishes_null_bank_from_subtotal(run):
    assert run(
        "bank_channel_rollup", make_transactions((0, 5), (1, -2, {"bank": None}))
    ) == {
        ("bank_channel", "North", "web", 1, 1, 5, 0),
        ("bank_channel", None, "web", 1, 1, 0, 2),
        ("bank", "North", None, 1, 1, 5, 0),
        ("bank", None, None, 1, 1, 0, 2),
        ("channel", None, "web", 2, 1, 5, 2),
        ("total", None, None, 2, 1, 5, 2),
    }


def test_reverting_to_earlier_profile_creates_new_version(run):
    raw = make_transactions(
        (0, 1), (7, 1, {"bank": None}), (7, 1, {"bank": None}), (7, 1)
    )
    assert run("profile_history", raw) == {
        ("ada", 1, "Ada", "North", "001", when(0), when(7), 1),
        ("ada", 2, "Ada", None, "001", when(7), when(7), 2),
        ("ada", 3, "Ada", "North", "001", when(7), None, 1),
    }


def test_backlog_prefers_valid_copy_to_correction_and_seven_day_threshold_is_exclusive(
    run,
):
    raw = [
        make_raw_row(seq, id_, -TICK * (id_ == "d"), amount=NAN)
        for seq, id_ in enumerate("abcd")
    ]
    raw += [make_raw_row(5, "a", 7 * DAY), make_raw_row(6, "c", type=None)]
    corrections = [
        {"correction_id": seq, "arrival_seq": seq, "submitted_at": at(9)}
        for seq in (0, 1)
    ]
    assert run("quarantine_backlog", raw, dlq_corrections=corrections) == {
        ("missing_amount", "has_valid_copy", 1, 0, when(1)),
        ("missing_amount", "correction_submitted", 1, 0, when(1)),
        ("missing_amount", "open", 2, 1, when(1 - TICK)),
    }


def test_dedup_horizon_is_inclusive_for_duplicates_and_late_arrivals(run):
    raw = [
        make_raw_row(1, "a", **make_ingestion_override(3 * HOUR)),
        make_raw_row(2, "a", **make_ingestion_override(4 * HOUR)),
    ]
    raw += [
        make_raw_row(3, "a", amount=None, **make_ingestion_override(7 * HOUR + TICK))
    ]
    assert run("dedup_horizon_sizing", raw) == {
        (1, 2, 1, 1, 10),
        (3, 2, 1, 0, 0),
        (4, 2, 1, 0, 0),
        (24, 2, 0, 0, 0),
        (168, 2, 0, 0, 0),
    }


def test_alert_threshold_is_exclusive_and_latest_review_decision_applies(run):
    raw = make_transactions((0, 100_000), (1, 100_000.01, {"type": "withdrawal"}))
    reviews = make_reviews(
        ("t0", False, 1), ("t0", True, 1), ("t0", None, 2), ("t1", False, 1)
    )
    actual = {
        row[:2]: row[2:]
        for row in run("alert_threshold_sweep", raw, fraud_reviews=reviews)
    }
    assert len(actual) == 10
    assert actual["amount_or_withdrawal", 50_000] == (2, 1, 1, 0, 0.5, 1.0)
    assert actual["amount_or_withdrawal", 100_000] == (1, 0, 1, 1, 0.0, 0.0)
    assert actual["amount_and_withdrawal", 100_000] == (1, 0, 1, 1, 0.0, 0.0)
    assert actual["amount_and_withdrawal", 150_000] == (0, 0, 0, 1, None, 0.0)


def test_transaction_matching_all_three_risk_patterns_is_summed_once(run):
    withdrawal = {"type": "withdrawal"}
    raw = make_transactions(
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 200_000),
        (1, 200_000),
        (2, 200_000, withdrawal),
        (2 + TICK, 4),
    )
    assert run("user_risk_summary", raw) == {("ada", 1, 1, 1, 200_000)}


def test_risk_propagates_through_shared_account_unless_account_number_is_empty(run):
    empty_account = {"account_number": ""}
    other_users = [
        {"user_id": "bo"},
        {"user_id": "cy"} | empty_account,
        {"user_id": "di"} | empty_account,
    ]
    raw = make_transactions((0, 1), *((0, 1, user) for user in other_users))
    actual = run(
        "fraud_risk_propagation",
        raw,
        fraud_reviews=make_reviews(("t0", True, 1), ("t2", True, 1)),
    )
    assert actual == {("ada", 1, 0.75), ("bo", 0, 0.25), ("cy", 1, 1), ("di", 0, 0)}


def test_id_variants_differ_only_by_case_and_surrounding_spaces(run):
    raw = [
        make_raw_row(seq, id_) for seq, id_ in enumerate(["Ab", " ab ", "a b", "ab\t"])
    ]
    assert run("respelled_ids", raw) == {(" ab ", "Ab", "ada", "deposit", 10)}


def test_ingestion_gap_of_exactly_one_hour_is_not_an_outage(run):
    raw = make_transactions(
        *(
            (0, 1, make_ingestion_override(seconds))
            for seconds in (HOUR, 0, 2 * HOUR + TICK)
        )
    )
    assert run("landing_outages", raw) == {(when(HOUR), when(2 * HOUR + TICK), HOUR)}


def test_reports_every_contract_violation_in_a_message(run):
    payload = make_payload(
        make_raw_row(0, ""),
        user_id=None,
        account_number=1,
        amount=NAN,
        currency="ngn",
        extra=1,
    )
    assert run(
        "message_contract_check",
        [],
        transaction_events=[make_message(0, payload), make_message(1, "[]")],
    ) == {
        (0, 0, "transaction_id", "bad_value"),
        (0, 0, "user_id", "missing"),
        (0, 0, "account_number", "wrong_type"),
        (0, 0, "amount", "bad_value"),
        (0, 0, "currency", "bad_value"),
        (0, 1, "payload", "malformed_json"),
    }


def test_schema_drift_uses_top_level_keys_and_json_types(run):
    payloads = [
        '{"amount": NaN}',
        '{"amount": 1, "x": {"bank": 1}}',
        '{"amount": "1"}',
        '{"y": 1},',
    ]
    messages = [make_message(n, payload, n) for n, payload in enumerate(payloads)]
    assert run("message_schema_drift", [], transaction_events=messages) == {
        ("amount", "number", 2, when(0), when(1), True),
        ("amount", "string", 1, when(2), when(2), False),
        ("x", "object", 1, when(1), when(1), False),
    }


def test_archive_report_groups_by_broker_date_and_treats_nan_as_valid(run):
    cases = [({"amount": 0}, DAY - 0.001), ({"amount": NAN}, 0), ({"user_id": ""}, DAY)]
    messages = [
        make_message(n, make_payload(make_raw_row(0, "t"), **overrides), seconds)
        for n, (overrides, seconds) in enumerate(cases)
    ]
    assert run(
        "archive_daily_report",
        [],
        transaction_events=[*messages, make_message(9, None)],
    ) == {
        (FIRST_DAY, "missing_amount", "web", 1, 1),
        (FIRST_DAY, "malformed_json", None, 1, 0),
        (SECOND_DAY, "missing_user_id", "web", 1, 0),
    }
