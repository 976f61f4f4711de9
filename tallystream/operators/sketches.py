"""Mergeable, bounded-size sketches for distinct counts, quantiles and frequent items."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGE_BUCKETS = 512


class MergeableAggregate(NamedTuple):
    """SQL to build and merge partial aggregates. ``{}`` in ``merge`` is the partial result column."""

    build: str
    merge: str


def row_count() -> MergeableAggregate:
    """Return an aggregate for the exact row count."""
    return MergeableAggregate("count(*)", "coalesce(sum({}), 0)")


def max_value(expr: str) -> MergeableAggregate:
    """Return an aggregate for the exact maximum."""
    return MergeableAggregate(f"max({expr})", "max({})")


def hll_sketch(expr: str, log_registers: int) -> MergeableAggregate:
    """Return a HyperLogLog aggregate with standard error of about ``1.04 / sqrt(2 ** log_registers)``.

    Values are hashed first because the sketch would ignore empty strings.
    """
    return MergeableAggregate(
        f"hll_sketch_agg(xxhash64({expr}), {log_registers})", "hll_union_agg({})"
    )


def kll_sketch(
    expr: str, dtype: str = "bigint", size: int = 8192
) -> MergeableAggregate:
    """Return a KLL aggregate for ``bigint`` or ``double`` values. Default rank error is about 0.04%."""
    return MergeableAggregate(
        f"kll_sketch_agg_{dtype}({expr}, {size})",
        f"kll_merge_agg_{dtype}({{}}, {size})",
    )


def frequent_items_sketch(expr: str, max_items: int) -> MergeableAggregate:
    """Return a frequent-items aggregate with count error below ``3 / max_items`` of the row count.

    Pass at least one grouping key to ``summarize``, or Spark fails when merging an empty partition.
    """
    return MergeableAggregate(
        f"approx_top_k_accumulate({expr}, {max_items})",
        f"approx_top_k_combine({{}}, {max_items})",
    )


def quantile(sketch_col: str, rank: float, dtype: str = "bigint") -> Column:
    """Return the value at ``rank`` (0 to 1) in a ``kll_sketch``. It is always an observed value."""
    return F.expr(f"kll_sketch_get_quantile_{dtype}({sketch_col}, {rank}D)")


def most_frequent(sketch_col: str, limit: int) -> Column:
    """Return the top items in a ``frequent_items_sketch`` as an array of (item, count) structs."""
    return F.expr(f"approx_top_k_estimate({sketch_col}, {limit})")


def summarize(
    df: DataFrame, keys: Sequence[str], **aggregates: MergeableAggregate
) -> DataFrame:
    """Compute the given aggregates, returning one row per key.

    Every map task emits a sketch per key, and a large table has too many tasks for one reducer to
    merge. The merge therefore runs in two stages: within buckets of partitions, then across buckets.
    """
    partials = (
        df.withColumn("_lane", F.pmod(F.spark_partition_id(), F.lit(_MERGE_BUCKETS)))
        .groupBy(*keys, "_lane")
        .agg(*(F.expr(agg.build).alias(name) for name, agg in aggregates.items()))
    )
    return partials.groupBy(*keys).agg(
        *(
            F.expr(agg.merge.format(name)).alias(name)
            for name, agg in aggregates.items()
        )
    )
