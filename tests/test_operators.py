"""Test the skew-handling operators against brute-force Python implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from tallystream.operators.bloom import BloomFilter
from tallystream.operators.components import component_roots
from tallystream.operators.declines import declined_totals
from tallystream.operators.median import lower_medians
from tallystream.operators.ordered import BLOCK, Ordering, with_row_numbers
from tallystream.operators.skew import Salting
from tallystream.operators.trailing import trailing_counts, trailing_sums
from tests.comparison import to_records, to_tuples
from tests.samples import START_TIME, at, create_df

COLUMNS = {"key": "string", "seq": "bigint", "value": "bigint"}


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Generate skewed rows, two thirds sharing one key. Null and empty keys are included."""
    rng = random.Random(1)
    keys = ["hot"] * 12 + [None, "", "a", "b", "y", "z"]
    return [
        {"key": rng.choice(keys), "seq": seq, "value": rng.randrange(-200_000, 200_000)}
        for seq in range(600)
    ]


def test_running_aggregates_carry_across_blocks(spark, rows):
    ordering = Ordering(["key"], ["seq"])
    blocks_df = ordering.split(create_df(spark, rows, COLUMNS))
    assert blocks_df.filter("key = 'hot'").select(BLOCK).distinct().count() > 2

    scanned_df = ordering.scan(
        blocks_df,
        sums={"total": "value"},
        maxima={"peak": "value"},
        previous={"before": ["seq"]},
    )
    rows_by_key, expected = defaultdict(list), {}
    for row in rows:
        preceding = rows_by_key[row["key"]]
        values = [other["value"] for other in [*preceding, row]]
        expected[row["seq"]] = (
            sum(values),
            max(values),
            preceding[-1]["seq"] if preceding else None,
        )
        preceding.append(row)
    actual_df = scanned_df.select(
        "seq", "total", "peak", F.col("before.seq").alias("before")
    )
    assert {seq: tuple(rest) for seq, *rest in to_tuples(actual_df)} == expected


def test_each_block_is_scanned_in_a_separate_partition(spark, rows):
    ordering = Ordering([], ["seq"])
    scanned_df = ordering.scan(
        ordering.split(create_df(spark, rows, COLUMNS)), sums={"total": "value"}
    )
    partition_sizes = Counter(to_tuples(scanned_df.select(F.spark_partition_id())))
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < len(rows) / 3


def test_row_numbers_are_consecutive_and_ordered(spark, rows):
    actual_df = with_row_numbers(
        create_df(spark, rows, COLUMNS), ["value", "seq"], "place", first=5
    )
    sorted_rows = sorted(rows, key=lambda row: (row["value"], row["seq"]))
    expected = {row["seq"]: row_number for row_number, row in enumerate(sorted_rows, 5)}
    assert dict(to_tuples(actual_df, "seq", "place")) == expected


def test_salted_join_splits_hot_key_and_matches_unsalted_join(spark, rows):
    left = create_df(spark, rows, COLUMNS)
    right = spark.sql(
        "SELECT * FROM VALUES ('hot', 1), ('a', 2), ('unused', 3) AS t(key, code)"
    )
    salting = Salting.measure(left, ["key"])

    salt_counts = dict(
        to_tuples(left.select("key", salting.pieces.alias("pieces")).distinct())
    )
    assert salt_counts["hot"] >= 8 and salt_counts["a"] <= 2
    for how in ("inner", "left"):
        assert to_tuples(salting.join(left, right, "seq", how)) == to_tuples(
            left.join(right, "key", how)
        )


def test_medians_are_exact_across_value_buckets(spark, rows):
    values_by_key = defaultdict(list)
    for row in rows:
        values_by_key[row["key"]].append(row["value"])
    actual_df = lower_medians(
        create_df(spark, rows, COLUMNS).dropna(), ["key"], "value", min_rows=33
    )
    assert dict(to_tuples(actual_df)) == {
        key: median_low(values)
        for key, values in values_by_key.items()
        if key is not None and len(values) >= 33
    }


def test_trailing_window_bounds_are_inclusive(spark):
    rng = random.Random(2)
    window_size = timedelta(seconds=2)
    pre_epoch_offset = -START_TIME.timestamp() - 15
    events = [
        {
            "transaction_id": str(i),
            "user_id": rng.choice("aaab"),
            "event_timestamp": at(pre_epoch_offset + rng.randrange(60) / 2)
            + timedelta(microseconds=rng.choice([0, 0, 1])),
            "cents": rng.randrange(100),
        }
        for i in range(300)
    ]
    schema = dict(zip(events[0], ["string", "string", "timestamp", "bigint"]))
    events_df = create_df(
        spark, [*events, events[0] | {"event_timestamp": None}], schema
    )
    counts_df = trailing_counts(
        events_df, ["user_id"], window_size, {"rows": F.lit(True)}
    )
    sums_df = trailing_sums(
        events_df, ["user_id"], window_size, {"total": F.col("cents")}
    )

    def get_window_cents(event: dict) -> list[int]:
        end = event["event_timestamp"]
        user_events = (
            other for other in events if other["user_id"] == event["user_id"]
        )
        return [
            other["cents"]
            for other in user_events
            if end - window_size <= other["event_timestamp"] <= end
        ]

    actual = to_records(
        sums_df.join(counts_df, ["transaction_id", "user_id", "event_timestamp"])
    )
    assert len(actual) == len(events)
    assert {row["transaction_id"]: (row["rows"], row["total"]) for row in actual} == {
        event["transaction_id"]: (
            len(get_window_cents(event)),
            sum(get_window_cents(event)),
        )
        for event in events
    }


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(3).sample(range(100), 100)
    hub_edges = [(500, spoke) for spoke in range(200, 400)]
    edges = [*zip(chain, chain[1:]), *hub_edges, (700, 700), (800, 801), (801, 800)]
    edges_df = create_df(
        spark, [{"a": a, "b": b} for a, b in edges], {"a": "bigint", "b": "bigint"}
    )
    assert dict(to_tuples(component_roots(edges_df))) == (
        dict.fromkeys(range(1, 100), 0)
        | dict.fromkeys([*range(201, 400), 500], 200)
        | {801: 800}
    )


def test_declined_totals_match_sequential_funds_check_over_multiple_passes(spark):
    rng = random.Random(4)
    shortfalls = []
    expected = {}
    for user, line_count in {"long": 120, "short": 9}.items():
        unchecked_balance = balance = 0
        declined = []
        for line_no in range(1, line_count + 1):
            signed_cents = rng.randrange(-60, 40)
            unchecked_balance += signed_cents
            if signed_cents < 0 and unchecked_balance < 0:
                shortfalls.append((user, line_no, -unchecked_balance, -signed_cents))
            if balance + signed_cents < 0:
                declined.append(-signed_cents)
            else:
                balance += signed_cents
        expected[user] = len(declined), sum(declined)

    schema = {"user_id": "string"} | dict.fromkeys(
        ["line_no", "shortfall", "cents"], "bigint"
    )
    shortfalls_df = create_df(
        spark, [dict(zip(schema, row)) for row in shortfalls], schema
    )
    actual_df = declined_totals(shortfalls_df, segment_lines=10, segments_per_leg=5)
    assert {user: tuple(totals) for user, *totals in to_tuples(actual_df)} == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr(
        "string(id) AS key", "id < 20000 AS is_member"
    )
    bloom_filter = BloomFilter.sized_for("key", 20_000)
    probed_df = bloom_filter.probe(
        keys_df, bloom_filter.build(keys_df.filter("is_member")), "found"
    )
    outcomes = Counter(to_tuples(probed_df, "is_member", "found"))
    assert outcomes[True, True] == 20_000
    assert outcomes[False, True] < 200
