"""Test that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tallystream import schemas
from tallystream.jobs import summaries
from tallystream.plans import estimates
from tallystream.plans.sql import build_statement
from tests.comparison import to_records, run_sql, to_tuples
from tests.samples import FileStreamSource, make_message, make_payload, make_raw_row


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, folders) -> str:
    return folders[request.param]


def run_exact_query(data_dir: str, query: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in to_records(run_sql(data_dir, build_statement(query)))
    ]


def group_sorted_values(rows: list[tuple]) -> dict[tuple, list]:
    """Group by all but the last column and collect its values in ascending order."""
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def is_close(estimate: int, exact: int, rel_tol: float) -> bool:
    return abs(estimate - exact) <= max(rel_tol * exact, 2)


def is_approx_quantile(estimate, values: list, probability: float) -> bool:
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    target_rank = probability * len(values)
    tolerance = 0.001 * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_duplicate_rate(spark, data_dir):
    ((expected_count, exact_distinct),) = run_exact_query(
        data_dir,
        "SELECT count(*), count(DISTINCT transaction_id) FROM landed WHERE is_valid",
    )
    ((actual_count, approx_distinct, rate),) = to_tuples(
        estimates.approx_duplicate_rate(spark, data_dir)
    )
    assert (
        actual_count == expected_count
        and approx_distinct <= expected_count
        and is_close(approx_distinct, exact_distinct, 0.02)
    )
    assert rate == (1 - approx_distinct / expected_count if expected_count else None)


def test_active_users(spark, data_dir):
    users_by_day = group_sorted_values(
        run_exact_query(data_dir, "SELECT event_time::DATE, user_id FROM dated")
    )
    actual = to_tuples(estimates.approx_active_users(spark, data_dir))
    assert {(day,): count for day, count, *_ in actual} == {
        k: len(v) for k, v in users_by_day.items()
    }
    for day, _, daily_estimate, weekly_estimate in actual:
        weekly_users = {
            user
            for days_ago in range(7)
            for user in users_by_day.get((day - timedelta(days_ago),), [])
        }
        assert is_close(
            daily_estimate, len(set(users_by_day[day,])), 0.05
        ) and is_close(weekly_estimate, len(weekly_users), 0.05)


def test_amount_quantiles(spark, data_dir):
    amounts = group_sorted_values(
        run_exact_query(data_dir, "SELECT type, channel, amount FROM clean")
    )
    actual = to_tuples(estimates.approx_amount_quantiles(spark, data_dir))
    assert len(actual) == len(amounts)
    for transaction_type, channel, count, *quantiles in actual:
        values = amounts[transaction_type, channel]
        assert count == len(values)
        assert all(
            is_approx_quantile(q, values, p)
            for q, p in zip(quantiles, (0.5, 0.9, 0.99))
        )


def test_ingest_lag(spark, data_dir):
    lag_sql = "floor((epoch_us(landed_at) - epoch_us(event_time)) / 1000)::BIGINT"
    lags_by_day = group_sorted_values(
        run_exact_query(data_dir, f"SELECT landed_at::DATE, {lag_sql} FROM dated")
    )
    actual = to_tuples(estimates.approx_ingest_lag(spark, data_dir))
    assert len(actual) == len(lags_by_day)
    for day, count, max_lag, *quantiles in actual:
        values = lags_by_day[day,]
        assert (count, max_lag) == (len(values), values[-1])
        assert all(
            is_approx_quantile(q, values, p)
            for q, p in zip(quantiles, (0.5, 0.95, 0.99))
        )


def test_heavy_senders(spark, data_dir):
    rows = run_exact_query(data_dir, "SELECT user_id, transaction_id FROM landed")
    counts = Counter(
        pair for row in rows for pair in zip(("user_id", "transaction_id"), row)
    )
    actual = to_tuples(estimates.approx_heavy_senders(spark, data_dir))
    heavy_hitters = {
        key for key, n in counts.items() if key[1] is not None and n >= len(rows) / 1000
    }
    assert heavy_hitters <= {(column, value) for column, value, *_ in actual}
    for column, value, estimate, total in actual:
        assert total == len(rows) and value is not None
        assert (
            abs(estimate - counts[column, value])
            <= total / 2000
            <= counts[column, value]
        )


def test_seen_ids(spark, data_dir):
    ingested_ids = {
        id_ for (id_,) in run_exact_query(data_dir, "SELECT transaction_id FROM landed")
    }
    message_counts = Counter(
        id_
        for (id_,) in run_exact_query(data_dir, "SELECT transaction_id FROM messages")
    )
    del message_counts[None]
    actual = to_tuples(estimates.approx_seen_ids(spark, data_dir))
    assert {id_: count for id_, count, _ in actual} == message_counts
    flagged_ids = {id_ for id_, _, maybe_seen in actual if maybe_seen}
    assert message_counts.keys() & ingested_ids <= flagged_ids
    assert (
        len(flagged_ids - ingested_ids)
        <= 0.02 * len(message_counts.keys() - ingested_ids) + 3
    )


def test_summaries_update_incrementally_and_filter_resizes_when_full(lake, tmp_path):
    raw_source = FileStreamSource(lake.spark, tmp_path / "transactions_raw.parquet")
    topic_source = FileStreamSource(
        lake.spark, tmp_path / "transaction_events.parquet", schemas.MESSAGE
    )
    topic_source.deliver(
        *(
            make_message(n, make_payload(make_raw_row(0, id_)))
            for n, id_ in enumerate("acz")
        )
    )

    def append_and_run(plan, ids: str):
        raw_source.deliver(*(make_raw_row(ord(id_), id_, user_id=id_) for id_ in ids))
        return plan(lake.spark, str(tmp_path), target=lake.root)

    for ids, expected_ids, expected_commits in [
        ("ab", "a", 1),
        ("c", "ac", 2),
        ("dez", "acz", 1),
    ]:
        seen_df = append_and_run(estimates.approx_seen_ids, ids).filter("maybe_seen")
        assert to_tuples(seen_df, "transaction_id") == [(id_,) for id_ in expected_ids]
        assert (
            len(lake.table(summaries.SEEN_ID_FILTER).live_commits()) == expected_commits
        )

    for ids, expected_users in [("", 6), ("af", 7)]:
        assert to_tuples(
            append_and_run(estimates.approx_active_users, ids), "daily_users"
        ) == [(expected_users,)]
    assert to_tuples(
        lake.table(summaries.DAILY_USER_SKETCHES).read(), "transaction_count"
    ) == [(1,), (6,)]
