"""Test the Voronoi-partitioned k-NN join against brute-force scoring of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from tallystream.llm import neighbours
from tallystream.llm.neighbours import (
    PartitioningConfig,
    quantize,
    top_k_inner_products,
)
from tests.llm.rows import sorted_tuples, with_conflicting_columns, table

SMALL_PARTITIONING = PartitioningConfig(max_pivots=12, block_rows=25, group_queries=4)


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))
    )


def generate_clustered_vectors(count: int) -> list[tuple]:
    rng = np.random.default_rng(6)
    centroids = rng.integers(-1000, 1000, (6, 8))
    points = centroids[rng.integers(6, size=count)] + rng.integers(-30, 30, (count, 8))
    return list(enumerate(points.tolist()))


def find_neighbours_brute_force(
    queries: list[tuple], data: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        candidates = ((i, vector) for i, vector in data if i != query_id)
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i) for i, vector in candidates
        )[:k]
        results += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(top_k, 1)
        ]
    return sorted_tuples(results)


def test_top_k_is_exact_with_ties_skewed_cells_and_edge_cases(spark):
    data = (
        generate_clustered_vectors(300)
        + [(1000 + n, [900] * 8) for n in range(150)]
        + [(999, [900] * 8)] * 3
    )
    data += [
        (2000, [0] * 8),
        (2001, [5]),
        (2002, []),
        (2003, [2**30 + 1] * 2),
        (2004, [2**30 - 1] * 2),
    ]
    invalid_rows = [
        (3000, None),
        (3001, [1, None]),
        (None, [2**20] * 8),
        (3002, [2**40]),
    ]
    queries = data[:450:15] + data[-5:]
    result_df = top_k_inner_products(
        create_vectors_df(spark, queries + queries[:1] + invalid_rows),
        create_vectors_df(spark, data + invalid_rows),
        k=7,
        partitioning=SMALL_PARTITIONING,
    )
    assert sorted_tuples(result_df) == find_neighbours_brute_force(queries, data, 7)


def test_replication_prunes_clusters_far_from_query(spark, monkeypatch):
    original_replicate = neighbours._replicate
    replicated_counts = []

    def spy_replicate(*args):
        replicated_df = original_replicate(*args)
        replicated_counts.append(
            replicated_df.selectExpr("sum(size(members))").first()[0]
        )
        return replicated_df

    monkeypatch.setattr(neighbours, "_replicate", spy_replicate)
    data = generate_clustered_vectors(900)
    result_df = top_k_inner_products(
        create_vectors_df(spark, data[:1]), create_vectors_df(spark, data), k=5
    )
    assert sorted_tuples(result_df) == find_neighbours_brute_force(data[:1], data, 5)
    assert replicated_counts[0] < len(data) / 2


@pytest.mark.parametrize("count", [0, 1, 4])
def test_returns_all_other_vectors_when_fewer_than_k(spark, count):
    data = generate_clustered_vectors(count)
    result_df = top_k_inner_products(
        create_vectors_df(spark, data), create_vectors_df(spark, data)
    )
    assert sorted_tuples(result_df) == find_neighbours_brute_force(data, data, 10)


def test_quantize_rounds_down_and_nulls_non_finite_or_out_of_range_values(spark):
    rows = [([0.5, -0.0001, float("nan"), float("inf"), None, 1e30],)]
    result_df = table(spark, rows, embedding=pa.list_(pa.float32())).select(
        quantize("embedding")
    )
    assert result_df.first()[0] == [512, -1, None, None, None, None]
