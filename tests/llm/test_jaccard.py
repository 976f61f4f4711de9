"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import pytest

from tallystream.llm import jaccard
from tallystream.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
)
from tests.llm.rows import EDGE_CASE_TEXTS, sorted_tuples, make_documents, random_words


def generate_corpus() -> list[tuple]:
    rng = random.Random(1)
    base_doc, passage, chain, long_doc = (
        random_words(rng, n) for n in (90, 60, 400, 30_000)
    )
    texts = [
        # Near-duplicates of one document, both above and below the threshold.
        *(
            base_doc[:n] + random_words(rng, 1 + n % 12) + base_doc[n + 1 + n % 12 :]
            for n in range(70)
        ),
        # Documents that share a passage and match only if they have little other content.
        *(passage + random_words(rng, 3 * n) for n in range(30)),
        # A transitive chain of matches whose first and last documents do not overlap.
        *(chain[start : start + 100] for start in range(0, 300, 12)),
        *[base_doc] * 25,
        *[long_doc, long_doc[2000:], long_doc[:15_000]],
        # Exactly at the threshold, and just below it.
        *[list("abcdefgh"), list("abcdefg"), list("klmnopq"), list("klmnop")],
        *[["a", "b"], ["b", "a"], ["É"], ["é"], ["z"] * 5, ["z"] * 50, ["z"] * 4],
    ]
    texts = [
        *(" ".join(text) for text in texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:3],
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (None, rows[1][1]),
        (None, "no id"),
        (rows[2][0], "same id"),
    ]


def find_components_brute_force(
    rows: list[tuple], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    shingles = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else []
        shingles.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    components, degrees = [{n} for n in range(len(rows))], [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = components[a] | components[b]
            components = [
                merged if n in merged else component
                for n, component in enumerate(components)
            ]
    member_ids = [
        [rows[n][0] for n in component if rows[n][0] is not None]
        for component in components
    ]
    return [
        (r[0], len(s), min(ids, default=None), n)
        for r, s, ids, n in zip(rows, shingles, member_ids, degrees)
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(group_size=4, chunk_bytes=20_000),
        SimilarityConfig(width=2, threshold=0.5),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, similarity):
    rows = generate_corpus()
    expected = find_components_brute_force(rows, similarity.width, similarity.fraction)
    assert sorted_tuples(
        jaccard_components(make_documents(spark, rows), similarity)
    ) == sorted_tuples(expected)


def test_large_cluster_skips_pairwise_group_comparisons_without_link_counts(
    spark, monkeypatch
):
    original_open, visit_counts = jaccard._open, []

    def spy_open(visits, similarity):
        visit_counts.append(visits.count())
        return original_open(visits, similarity)

    monkeypatch.setattr(jaccard, "_open", spy_open)
    text = " ".join(random_words(random.Random(3), 60))
    cluster = [(2000 + n, f"{text} {n}") for n in range(1200)]
    result_df = jaccard_components(
        make_documents(spark, generate_corpus() + cluster),
        SimilarityConfig(group_size=4),
        False,
    )
    expected = [
        row[:3]
        for row in find_components_brute_force(generate_corpus(), 5, Fraction(3, 4))
    ]
    assert sorted_tuples(result_df) == sorted_tuples(
        expected + [(doc_id, 57, 2000) for doc_id, _ in cluster]
    )
    assert sum(visit_counts) < len(cluster)


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    text = " ".join(random_words(random.Random(2), 100))
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, ""),
        (9, None),
    ]
    docs_df = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted_tuples(deduped_df.select("doc_id", "key")) == [
        (3, "extra"),
        (8, "extra"),
        (9, "extra"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_corpus_has_no_links(spark, rows):
    result_df = jaccard_components(make_documents(spark, rows))
    assert sorted_tuples(result_df) == [(doc_id, 0, doc_id, 0) for doc_id, _ in rows]
