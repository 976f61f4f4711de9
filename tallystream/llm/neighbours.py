"""Exact top-k search by integer inner product, implemented as a Voronoi kNN join.

Based on Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). Data and
query vectors are assigned to their nearest pivot. Each cell is summarised by its radius, its maximum
norm and the members closest to its pivot. Those members give a lower bound on each query's k-th score.
For a query q, a data vector x and its pivot p,

    dot(q, x)  <=  dot(q, p) + |q| |x - p|        and        dot(q, x)  <=  |q| |x|,

so the lower bound implies a minimum distance between a candidate and its pivot. Each query group is
compared only with vectors at or beyond the smallest such distance, in blocks of bounded size that are
searched locally. The pivots are sampled, but affect only performance. On unclustered data, little can
be pruned and the join degrades to comparing all queries with all blocks.

A row is dropped if its id, its vector or any component is null, or if its norm is too large for its
scores to fit into 64 bits. Vectors with fewer dimensions are zero-padded. Duplicate data rows are
separate candidates, queries are deduplicated, and other columns are ignored. Empty input produces
empty output.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.batches import (
    Batches,
    batch_from_rows,
    map_batches,
    concat_ranges,
    slice_batch,
)
from tallystream.llm.corpus import bounded_sample
from tallystream.session import stage

_MAX_SQUARED_NORM = 9.2e18
# Floating-point bounds are widened by this relative tolerance so rounding never prunes a valid result.
_TOLERANCE = 1e-9

_ASSIGNMENTS_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "vector": pa.binary(),
        "cell": pa.int64(),
        "distance": pa.float64(),
        "norm": pa.float64(),
    }
)
_REQUESTS_SCHEMA = pa.schema(
    {
        "cell": pa.int64(),
        "blocks": pa.int64(),
        "least_distance": pa.float64(),
        "queries": pa.binary(),
    }
)
_SCORES_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "query_hash", "vec_id", "score"], pa.int64())
)


@dataclass(frozen=True)
class PartitioningConfig:
    """Size limits for the units of work. These don't affect the result.

    At most ``max_pivots * (k + 2)`` vectors are collected to the driver and broadcast.
    """

    max_pivots: int = 1024
    block_rows: int = 4096
    group_queries: int = 1024


class _CellSummary(NamedTuple):
    """Per-cell statistics, plus the ids and vectors of the members closest to each pivot."""

    pivots: np.ndarray
    blocks: np.ndarray
    radii: np.ndarray
    longest: np.ndarray
    central_ids: np.ndarray
    central: np.ndarray


def quantize(vector: str, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is non-finite or too large."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    exclude_own_id: bool = True,
    partitioning: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and an integer ``vector``. Ties are broken by ascending ``vec_id``.
    """
    sc = data.sparkSession.sparkContext
    queries = _filter_valid_vectors(queries)
    data = _filter_valid_vectors(data)
    row_count, dimension = (
        data.union(queries).agg(F.count("*"), F.max(F.size("vector"))).first()
    )
    pivot_count = min(math.isqrt(row_count) + 1, partitioning.max_pivots)
    sample = bounded_sample(data, F.xxhash64("id", "vector"), pivot_count).toArrow()
    pivots = _to_matrix(sample["vector"].combine_chunks(), dimension or 1)
    pivots = (
        np.unique(pivots, axis=0)
        if len(pivots)
        else np.zeros((1, dimension or 1), np.int64)
    )

    assign_cells = partial(_place, sc.broadcast(pivots))
    assignments = stage(map_batches(data, assign_cells, _ASSIGNMENTS_SCHEMA))
    summary = _summarize_cells(assignments, pivots, k, partitioning.block_rows)

    queries_by_cell = (
        map_batches(queries.distinct(), assign_cells, _ASSIGNMENTS_SCHEMA)
        .repartitionByRange("cell", "id")
        .sortWithinPartitions("cell", "id")
        .select("id", F.xxhash64("vector").alias("hash"), "vector")
    )
    build_requests = partial(
        _build_cell_requests,
        sc.broadcast(summary),
        k,
        exclude_own_id,
        partitioning.group_queries,
    )
    query_block_pairs = _replicate(
        map_batches(queries_by_cell, build_requests, _REQUESTS_SCHEMA),
        assignments,
        summary,
    )
    scores = map_batches(
        query_block_pairs,
        partial(_search_blocks, pivots.shape[1], k, exclude_own_id),
        _SCORES_SCHEMA,
    )

    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        scores.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return rows.filter(F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))


def _summarize_cells(
    placed: DataFrame, pivots: np.ndarray, k: int, block_rows: int
) -> _CellSummary:
    cell_stats = np.zeros((len(pivots), 3))
    cells = placed.groupBy("cell").agg(F.count("*"), F.max("distance"), F.max("norm"))
    for cell, *values in cells.collect():
        cell_stats[cell] = values
    sizes, radii, max_norms = cell_stats.T

    distance_window = Window.partitionBy("cell").orderBy("distance", "id")
    central_members = placed.withColumn(
        "place", F.row_number().over(distance_window)
    ).filter(F.col("place") <= k + 1)
    central_members = central_members.select("id", "vector").toArrow()
    vectors = _unpack_vectors(central_members["vector"], pivots.shape[1])
    block_counts = np.ceil(sizes / block_rows).astype(np.int64)
    return _CellSummary(
        pivots,
        block_counts,
        radii,
        max_norms,
        central_members["id"].to_numpy(),
        vectors,
    )


def _replicate(
    requests: DataFrame, placed: DataFrame, summary: _CellSummary
) -> DataFrame:
    """Join each request's ``queries`` to the candidate ``members`` of every block in the requested cell."""
    block_count = F.expr(f"array({', '.join(map(str, summary.blocks))})")[F.col("cell")]
    # Hashing can't spread exact duplicates across blocks, so collapse them into one row with a count.
    blocks = (
        placed.groupBy("cell", "id", "distance", "vector")
        .agg(F.count("*").alias("copies"))
        .groupBy("cell", F.pmod(F.xxhash64("id", "vector"), block_count).alias("block"))
        .agg(
            F.collect_list(F.struct("id", "distance", "vector", "copies")).alias(
                "members"
            )
        )
    )
    candidates = F.filter(
        "members", lambda member: member["distance"] >= F.col("least_distance")
    )
    # Spark can't estimate the size of the requests, and would broadcast them without the hint.
    return (
        requests.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        .join(blocks.hint("merge"), ["cell", "block"])
        .select("queries", candidates.alias("members"))
    )


def _place(pivots: Broadcast, batches: Batches) -> Batches:
    """Assign each vector to its nearest pivot's ``cell``, and add its pivot ``distance`` and ``norm``."""
    centres = pivots.value.astype(np.float64)
    half_squared_norms = (centres**2).sum(axis=1) / 2
    for input_batch in batches:
        for batch in slice_batch(
            input_batch, np.full(input_batch.num_rows, sum(centres.shape))
        ):
            vectors = _to_matrix(batch["vector"], centres.shape[1])
            cells = (vectors @ centres.T - half_squared_norms).argmax(axis=1)
            columns = [
                batch["id"],
                [vector.tobytes() for vector in vectors],
                cells,
                np.linalg.norm(vectors - centres[cells], axis=1),
                np.linalg.norm(vectors, axis=1),
            ]
            yield pa.record_batch(columns, schema=_ASSIGNMENTS_SCHEMA)


def _build_cell_requests(
    shared: Broadcast, k: int, exclude_own_id: bool, group_size: int, batches: Batches
):
    """Yield a request per query group and unpruned cell, with its queries and minimum pivot distance."""
    summary = shared.value
    for batch in batches:
        for start in range(0, batch.num_rows, group_size):
            group = batch.slice(start, group_size)
            ids = group["id"].to_numpy()
            vectors = _unpack_vectors(group["vector"], summary.pivots.shape[1])
            lower_bounds = _score_lower_bounds(ids, vectors, summary, k, exclude_own_id)
            distances = _min_pivot_distances(vectors, lower_bounds, summary)
            search_mask = (distances <= summary.radii) & (summary.blocks > 0)
            packed_queries = np.column_stack(
                [ids, group["hash"].to_numpy(), lower_bounds, vectors]
            )
            for cell in np.flatnonzero(search_mask.any(axis=0)):
                query_mask = search_mask[:, cell]
                min_distance = distances[query_mask, cell].min()
                request = (
                    cell,
                    summary.blocks[cell],
                    min_distance,
                    packed_queries[query_mask].tobytes(),
                )
                yield batch_from_rows([request], _REQUESTS_SCHEMA)


def _score_lower_bounds(
    ids: np.ndarray,
    vectors: np.ndarray,
    summary: _CellSummary,
    k: int,
    exclude_own_id: bool,
) -> np.ndarray:
    """Return each query's k-th best score among central members, or the int64 minimum if fewer than k."""
    lower_bounds = np.full(len(ids), np.iinfo(np.int64).min)
    if len(summary.central) >= k:
        for chunk in np.array_split(np.arange(len(ids)), math.ceil(len(ids) / 128)):
            excluded_ids = ids[chunk] if exclude_own_id else None
            scores = _compute_inner_products(
                excluded_ids, vectors[chunk], summary.central_ids, summary.central
            )
            lower_bounds[chunk] = np.partition(scores, -k, axis=1)[:, -k]
    return lower_bounds


def _min_pivot_distances(
    vectors: np.ndarray, lower_bounds: np.ndarray, summary: _CellSummary
) -> np.ndarray:
    """Return, per query and cell, the minimum pivot distance needed to meet the query's lower bound."""
    norms = np.maximum(np.linalg.norm(vectors, axis=1), 1)[:, None]
    relaxed_bounds = (
        lower_bounds[:, None]
        - _TOLERANCE * norms * (summary.longest + summary.radii)
        - 1
    )
    distances = (relaxed_bounds - vectors @ summary.pivots.T.astype(np.float64)) / norms
    return np.where(norms * summary.longest >= relaxed_bounds, distances, np.inf)


def _search_blocks(
    dimension: int, k: int, exclude_own_id: bool, batches: Batches
) -> Batches:
    """Yield each query's top-k candidates per block, dropping scores below the query's lower bound."""
    for batch in batches:
        for queries, block in zip(batch["queries"], batch["members"]):
            if not len(block):
                continue
            packed_queries = (
                np.frombuffer(queries.as_buffer(), np.int64)
                .reshape(-1, 3 + dimension)
                .copy()
            )
            query_ids, hashes, lower_bounds = packed_queries[:, :3].T
            members = block.values.sort(by="id")
            ids = members.field("id").to_numpy()
            vectors = _unpack_vectors(members.field("vector"), dimension)
            scores = _compute_inner_products(
                query_ids if exclude_own_id else None,
                packed_queries[:, 3:],
                ids,
                vectors,
            )

            query_idx, member_idx = np.nonzero(_top_k_mask(scores, lower_bounds, k))
            repeats = np.minimum(members.field("copies").to_numpy()[member_idx], k)
            columns = [
                query_ids[query_idx],
                hashes[query_idx],
                ids[member_idx],
                scores[query_idx, member_idx],
            ]
            yield pa.record_batch(
                [column.repeat(repeats) for column in columns], schema=_SCORES_SCHEMA
            )


def _top_k_mask(scores: np.ndarray, lower_bounds: np.ndarray, k: int) -> np.ndarray:
    """Mark scores above each row's k-th best, plus the first k ties, excluding any below its lower bound."""
    kth_idx = max(scores.shape[1] - k, 0)
    threshold = np.maximum(
        np.partition(scores, kth_idx, axis=1)[:, kth_idx], lower_bounds
    )
    threshold = np.maximum(threshold, np.iinfo(np.int64).min + 1)[:, None]
    is_tied = scores == threshold
    return (scores > threshold) | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= k)
    )


def _compute_inner_products(
    excluded_ids: np.ndarray | None,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
) -> np.ndarray:
    """Compute exact inner products, masking each query's excluded id with the int64 minimum."""
    if (
        int(np.abs(queries).max()) * int(np.abs(vectors).max()) * queries.shape[1]
        < 2**53
    ):
        scores = (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(
            np.int64
        )
    else:
        scores = queries @ vectors.T
    if excluded_ids is not None:
        scores[excluded_ids[:, None] == ids] = np.iinfo(np.int64).min
    return scores


def _to_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimension), np.int64)
    matrix[np.repeat(np.arange(len(vectors)), lengths), concat_ranges(lengths)] = (
        vectors.flatten()
    )
    return matrix


def _unpack_vectors(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.int64).reshape(-1, dimension)
