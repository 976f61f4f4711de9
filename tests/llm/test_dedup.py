"""Test exact deduplication against brute force, for both heavy hitters and infrequent texts."""

import hashlib
import re
from collections import defaultdict

import pytest

from tallystream.llm import dedup
from tests.llm.rows import EDGE_CASE_TEXTS, sorted_tuples, make_documents

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((100 + n, "hot" + " " * (n % 4) + "text") for n in range(120)),
    *((300 + n, f"text {n}") for n in range(200)),
    *[
        (103, "hot   text"),
        (600, "twice"),
        (600, "twice"),
        (None, "twice"),
        (None, "no id"),
    ],
    *[
        (700, "long " * 200_000),
        (701, "long" * 200_000),
        (702, "xyz"),
        (702, "same id"),
    ],
]


def mark_duplicates_brute_force(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        normalized = re.sub("[\x20\x09-\x0d]", "", text or "")
        groups[hashlib.sha256(normalized.encode()).hexdigest()].append((doc_id, text))
    marked = []
    for digest, group in groups.items():
        group.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
        marked += [
            (row, group[0][0], len(group), n == 0, digest)
            for n, row in enumerate(group)
        ]
    return marked


@pytest.mark.parametrize("support", [dedup.DEFAULT_SUPPORT, 0.25])
def test_duplicate_flags_match_brute_force(spark, support):
    expected = [(row[0], *rest) for row, *rest in mark_duplicates_brute_force(ROWS)]
    assert sorted_tuples(
        dedup.mark_copies(make_documents(spark, ROWS), support)
    ) == sorted_tuples(expected)


def test_dedup_keeps_canonical_rows_and_preserves_columns(spark):
    docs_df = make_documents(spark, ROWS)
    deduped_df = dedup.drop_copies(docs_df, support=0.25)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (*row, "extra")
        for row, _, _, is_canonical, _ in mark_duplicates_brute_force(ROWS)
        if is_canonical
    ]
    assert sorted_tuples(deduped_df.select("doc_id", "text", "claim")) == sorted_tuples(
        expected
    )


def test_heavy_hitters_contain_only_frequent_digests_with_exact_counts(spark):
    digests_df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS text_sha256"
    )
    heavy_hitters = dedup.find_heavy_hitters(
        digests_df.selectExpr("*", "7 AS claim"), support=0.1
    )
    assert sorted_tuples(heavy_hitters) == [("hot", 1000, 7)]


def test_empty_input_returns_empty_result_and_plan_has_no_python_udfs(spark, capsys):
    for operator in (dedup.mark_copies, dedup.drop_copies):
        result_df = operator(make_documents(spark, []))
        result_df.explain("extended")
        assert result_df.isEmpty() and not re.search(
            "Python|Pandas|InArrow", capsys.readouterr().out
        )
