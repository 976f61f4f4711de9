"""Test source mixing: targets against iterative reallocation, word budgets and output against plan."""

import random
from collections import Counter

import pytest

from tallystream.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.rows import EDGE_CASE_TEXTS, sorted_tuples, make_documents, random_words

RECIPE = MixConfig(weights=(5, 2, 1))


def generate_corpus() -> list[tuple]:
    rng = random.Random(3)
    sources = (
        ["hot"] * 150
        + ["Tiny"] * 2
        + ["a", "é", "\U0001f642", "～", None] * 14
        + [""] * 5
    )
    rows = [
        (n, " \n".join(random_words(rng, rng.randrange(1, 40))), s)
        for n, s in enumerate(sources)
    ]
    rows += [(1000 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2000, " ", "blank"),
        (None, "no id", "hot"),
        (2001, " long" * 9000, "long"),
    ]
    return rows + [(3000, "the same row again and again", "same")] * 90


def size(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_expected_targets(
    word_counts: Counter, weights: dict, budget: float
) -> dict:
    targets = {source: 0 for source in word_counts if not weights.get(source)}
    while remaining := [source for source in word_counts if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            s: 3 * word_counts[s]
            for s in remaining
            if scale * weights[s] > 3 * word_counts[s]
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
    return targets


def sum_by_key(rows, key_fn, value_fn) -> Counter:
    totals = Counter()
    for row in rows:
        totals[key_fn(row)] += value_fn(row)
    return totals


@pytest.mark.parametrize(
    "recipe",
    [
        RECIPE,
        MixConfig({"hot": 1, None: 0.5, "a": 0}, share=0.3),
        MixConfig([1], share=9),
    ],
)
def test_each_source_meets_its_target_word_count(spark, recipe):
    rows = generate_corpus()
    word_counts = sum_by_key(rows, lambda row: row[2], lambda row: size(row[1]))
    weights = recipe.weights
    if not isinstance(weights, dict):
        sorted_sources = sorted(
            word_counts, key=lambda source: (source is None, source)
        )
        weights = {
            source: weights[n % len(weights)] for n, source in enumerate(sorted_sources)
        }
    targets = compute_expected_targets(
        word_counts, weights, word_counts.total() * recipe.share
    )

    plan = plan_mix(make_documents(spark, rows), recipe).collect()
    assert sorted_tuples([row[:3] for row in plan]) == sorted_tuples(
        [(i, size(t), word_counts[s]) for i, t, s in rows]
    )
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    sampled_words = sum_by_key(plan, lambda row: row.source, lambda row: row.taken)
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert all(0 <= row.taken <= 3 * row.size for row in plan)
    truncated_counts = Counter(
        row.source for row in plan if row.size and row.taken % row.size
    )
    assert max(truncated_counts.values(), default=0) <= 1


def test_mix_matches_plan_regardless_of_row_order(spark):
    rows = generate_corpus()
    docs_df = make_documents(spark, rows)
    mixed_df = mix_sources(docs_df, RECIPE)
    assert mixed_df.columns == docs_df.columns

    mixed_rows = mixed_df.collect()
    plan = plan_mix(make_documents(spark, rows[::-1]).coalesce(1), RECIPE).collect()
    planned_words = sum_by_key(plan, lambda row: row.doc_id, lambda row: row.taken)
    assert (
        sum_by_key(mixed_rows, lambda row: row.doc_id, lambda row: size(row.text))
        == planned_words
    )
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    assert all(
        size(row.text) and text_by_id[row.doc_id].startswith(row.text)
        for row in mixed_rows
    )


def test_empty_input_returns_empty_result(spark):
    assert plan_mix(make_documents(spark, []), RECIPE).isEmpty()
    assert mix_sources(make_documents(spark, [(1, None, None)]), RECIPE).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        MixConfig([1, -1])
