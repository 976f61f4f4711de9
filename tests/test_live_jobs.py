"""Tests for late and out-of-order data in the streaming jobs downstream of the clean table."""

import pytest

from tallystream import schemas
from tallystream.plans.live import stream_bounded_dedup
from tallystream.streaming import (
    bounded_dedup,
    bursts,
    cases,
    live_tables,
    pass_through,
)
from tallystream.streaming.medallion import start_clean
from tests.comparison import to_tuples
from tests.samples import (
    FileStreamSource,
    at,
    remove_last_commit,
    make_raw_row,
    write_data_dir,
)

HOUR, DAY = 3600, 86400


@pytest.fixture
def deliver(lake, tmp_path):
    """Return a function that delivers raw rows, then runs the clean stream and a downstream job."""
    source = FileStreamSource(lake.spark, tmp_path / "raw")

    def run(start_job, *rows: dict) -> None:
        start_clean(lake, source.deliver(*rows)).awaitTermination()
        start_job(lake).awaitTermination()

    return run


def test_upsert_writes_only_affected_accounts_and_is_idempotent(lake, deliver):
    table = lake.keyed_table(live_tables.LIVE_BALANCES)
    start_job = live_tables.start_live_balances
    deliver(start_job, make_raw_row(1, "a"), make_raw_row(2, "b", user_id="bo"))
    deliver(start_job, make_raw_row(3, "c", -DAY))
    assert to_tuples(table.changes.read_added(1, 2), "user_id") == [("ada",)]

    remove_last_commit(table.checkpoint)
    deliver(start_job, make_raw_row(4, "d", type="transfer", amount=1.0))
    assert to_tuples(table.read(), "user_id", "balance") == [
        ("ada", 19.0),
        ("bo", 10.0),
    ]


def test_late_row_triggers_alerts_on_earlier_arrivals_across_midnight(lake, deliver):
    def read_alerts() -> list[tuple]:
        return to_tuples(
            lake.table(bursts.BURST_ALERTS).read(), "transaction_id", "pattern"
        )

    deliver(
        bursts.start_burst_alerts,
        make_raw_row(1, "b", DAY),
        make_raw_row(2, "c", DAY + 1),
    )
    deliver(bursts.start_burst_alerts, make_raw_row(3, "far", 30 * DAY))
    assert read_alerts() == []
    deliver(bursts.start_burst_alerts, make_raw_row(4, "a", DAY - 1))
    assert read_alerts() == [("c", "repeated_amount")]

    remove_last_commit(lake.table(bursts.BURST_ALERTS).checkpoint)
    deliver(bursts.start_burst_alerts, make_raw_row(5, "a2", DAY - 1))
    assert read_alerts() == [("b", "repeated_amount"), ("c", "repeated_amount")]


def test_late_alert_merges_two_cases(lake, deliver):
    def make_alert_row(seq: int, seconds: float) -> dict:
        return make_raw_row(seq, f"t{seq}", seconds, type="withdrawal")

    table = lake.keyed_table(cases.ALERT_CASES)
    deliver(
        cases.start_alert_cases,
        make_alert_row(1, 0),
        make_alert_row(2, HOUR),
        make_alert_row(3, 1.5 * HOUR + 0.000001),
    )
    assert to_tuples(table.read(), "alert_count") == [(1,), (1,), (1,)]
    deliver(cases.start_alert_cases, make_alert_row(4, HOUR / 2))
    assert to_tuples(table.read(), "alert_count", "total_amount") == [
        (1, 10.0),
        (3, 30.0),
    ]


def test_pass_through_matches_outflows_to_late_arriving_deposit(lake, deliver):
    outflows = {
        "least": (45_000.0, 0),
        "last": (50_000.0, 600),
        "small": (44_999.99, 1),
    }
    rows = [
        make_raw_row(seq, txn_id, seconds, type="transfer", amount=amount)
        for seq, (txn_id, (amount, seconds)) in enumerate(outflows.items())
    ]
    deliver(
        pass_through.start_pass_throughs,
        *rows,
        make_raw_row(8, "far", 90 * DAY, amount=60_000.0),
    )
    deliver(pass_through.start_pass_throughs, make_raw_row(9, "in", amount=50_000.0))
    pairs = lake.table(pass_through.PASS_THROUGHS).read()
    assert to_tuples(pairs, "deposit_id", "outflow_id") == [
        ("in", "last"),
        ("in", "least"),
    ]


def test_review_queue_retains_early_verdicts_and_applies_the_latest(
    lake, deliver, tmp_path
):
    review_source = FileStreamSource(lake.spark, tmp_path / "reviews", schemas.REVIEW)

    def deliver_review(review_id: int, is_fraud: bool | None, seconds: int) -> None:
        review_source.deliver(
            dict(zip(schemas.REVIEW, [review_id, "a", is_fraud, at(seconds)]))
        )

    def run_review_queue(*rows: dict) -> list[tuple]:
        deliver(
            lambda lake: live_tables.start_review_queue(lake, review_source.stream),
            *rows,
        )
        queue = lake.keyed_table(live_tables.REVIEW_QUEUE).read()
        return to_tuples(queue, "transaction_id", "status", "review_id")

    deliver_review(1, True, 5)
    assert run_review_queue(make_raw_row(1, "b", type="withdrawal")) == [
        ("b", "open", None)
    ]
    deliver_review(2, False, 4)
    deliver_review(3, None, 9)
    assert run_review_queue(make_raw_row(2, "a", type="withdrawal"))[0] == (
        "a",
        "confirmed",
        1,
    )
    deliver_review(4, False, 5)
    assert run_review_queue()[0] == ("a", "cleared", 4)


def test_bounded_dedup_evicts_keys_without_accepting_duplicates(lake, tmp_path):
    source = FileStreamSource(lake.spark, tmp_path / "raw")
    batches = [
        [
            make_raw_row(1, "a"),
            make_raw_row(2, "a"),
            make_raw_row(3, "future", 400 * DAY, ingested_at=str(at(2))),
        ],
        [
            make_raw_row(4, "a", ingested_at=str(at(4 * HOUR))),
            make_raw_row(5, "b", 10 * DAY),
        ],
        [
            make_raw_row(6, "a", ingested_at=str(at(10 * DAY))),
            make_raw_row(7, "c", 10 * DAY),
        ],
        # The ingestion clock has jumped back, so these rows count as on time despite being behind the watermark.
        [make_raw_row(8, "a"), make_raw_row(9, "unseen"), make_raw_row(10, "unseen")],
    ]
    for rows in batches:
        bounded_dedup.deduplicate(lake, source.deliver(*rows))

    routes = dict(
        to_tuples(bounded_dedup.read_routed_events(lake), "arrival_seq", "route")
    )
    assert routes == dict.fromkeys([1, 3, 5, 7, 9], "accepted") | {6: "late"}
    state = lake.spark.read.format("statestore").load(
        lake.table(bounded_dedup.ACCEPTED).checkpoint
    )
    assert to_tuples(state, "key.transaction_id") == [("b",), ("c",), ("future",)]


def test_bounded_dedup_plan_retains_only_unexpired_keys_in_state(lake, tmp_path):
    rows = [make_raw_row(hour, f"t{hour}", hour * HOUR) for hour in range(10, 40)]
    data_dir = write_data_dir(tmp_path / "data", {"transactions_raw": rows})
    assert stream_bounded_dedup(lake.spark, data_dir, target=lake.root).count() == len(
        rows
    )
    state = lake.spark.read.format("statestore").load(
        lake.table(bounded_dedup.ACCEPTED).checkpoint
    )
    assert to_tuples(state, "key.transaction_id") == [
        (f"t{hour}",) for hour in range(35, 40)
    ]
