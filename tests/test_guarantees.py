"""Pipeline invariants, checked with property-based tests and injected task failures."""

from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallystream import schemas
from tallystream.operators import gold, silver
from tallystream.operators.ordered import with_sequence_ids
from tallystream.reports import quality, statements
from tallystream.sources.inputs import read_input, read_raw
from tests.comparison import assert_results_equal, to_records, to_tuples
from tests.samples import NAN, create_df, make_raw_row

EVENTS_STRATEGY = st.lists(
    st.fixed_dictionaries(
        {
            "transaction_id": st.sampled_from([*"abcdef", "", None]),
            "user_id": st.sampled_from(["ada", "ada", "bo", "", None]),
            "type": st.sampled_from([*schemas.TRANSACTION_TYPES * 2, "refund", None]),
            "amount": st.sampled_from(
                [0.1, 0.2, 19.99, 100_000.01, 0.0, -1.0, NAN, None]
            ),
        }
    ),
    min_size=4,
    max_size=20,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


def create_raw_df(spark, events: list[dict]) -> DataFrame:
    """Create a raw DataFrame from the events, with ingestion times spread over several days."""
    rows = [
        make_raw_row(seq, seconds=30_000 * seq, **event)
        for seq, event in enumerate(events)
    ]
    return create_df(spark, rows)


def compute_expected_balances(events: list[dict]) -> dict[str, float]:
    seen_ids, totals = {None}, {}
    for event in events:
        txn_id, user_id, txn_type, amount = (
            event[column] for column in schemas.VALIDATED_COLUMNS
        )
        is_valid = (
            user_id is not None
            and txn_type in schemas.TRANSACTION_TYPES
            and (amount or 0) > 0
        )
        if is_valid and txn_id not in seen_ids:
            sign = 1 if txn_type == "deposit" else -1
            totals[user_id] = totals.get(user_id, 0) + sign * Decimal(str(amount))
        seen_ids.add(txn_id)
    return {user_id: float(total) for user_id, total in totals.items()}


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, but fail each task's first attempt after it emits its output."""

    def yield_then_fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


@HYPOTHESIS_SETTINGS
@given(events=EVENTS_STRATEGY, data=st.data())
def test_redelivered_events_do_not_change_balances(spark, events, data):
    delivered = []
    for event in events:
        delivered.append(event)
        delivered += data.draw(st.lists(st.sampled_from(delivered), max_size=2))
    balances = gold.balances(silver.clean(create_raw_df(spark, delivered)))
    assert dict(to_tuples(balances, "user_id", "balance")) == compute_expected_balances(
        events
    )


@HYPOTHESIS_SETTINGS
@given(events=EVENTS_STRATEGY)
def test_every_row_takes_exactly_one_route(spark, events):
    daily_counts = to_records(
        quality.routing_audit(create_raw_df(spark, events)).drop("ingest_date")
    )
    assert sum(day["raw_rows"] for day in daily_counts) == len(events)
    assert all(
        day.pop("raw_rows") == sum(day.values()) and min(day.values()) >= 0
        for day in daily_counts
    )


def test_task_retries_do_not_change_running_balance(spark, folders):
    raw = read_raw(spark, folders["awkward"])
    opening = read_input(spark, folders["awkward"], "opening_balances")
    retried = statements.running_balance(
        fail_first_task_attempt(silver.clean(fail_first_task_attempt(raw))), opening
    )
    assert_results_equal(
        fail_first_task_attempt(retried),
        statements.running_balance(silver.clean(raw), opening),
    )


def test_task_retries_keep_sequence_ids_unique_and_ordered(spark, folders):
    messages = read_input(spark, folders["awkward"], "transaction_events").drop(
        "payload"
    )
    sequenced = with_sequence_ids(
        fail_first_task_attempt(messages), schemas.TOPIC_ORDER, "arrival_seq", first=7
    )
    rows = sorted(
        to_tuples(
            fail_first_task_attempt(sequenced), *schemas.TOPIC_ORDER, "arrival_seq"
        )
    )
    sequence_ids = [row[-1] for row in rows]
    assert sequence_ids == sorted(set(sequence_ids))
    assert (sequence_ids[0], len(sequence_ids)) == (7, messages.count())
