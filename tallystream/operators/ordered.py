"""Skew-tolerant running aggregates over ordered rows.

A plain window sends all rows of a key through one task. Here rows are range-partitioned on both the
key and sort columns, which splits a hot key, or even a hot timestamp, into normal-sized blocks.
Windows run within each block, and are then combined with the carry-over from preceding blocks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.operators.dedup import window_by_key
from tallystream.session import materialize

BLOCK = "_block"

Measures = Mapping[str, Column | str]


@dataclass(frozen=True)
class Ordering:
    """Rows grouped by ``keys`` (one group if empty) and sorted by ``order``, nulls first.

    ``order`` should end with a tiebreaker column, because tied rows stay in the same block.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row a block id. The result is checkpointed so retries can't move boundaries."""
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned.withColumn(BLOCK, F.spark_partition_id()))

    def scan(
        self,
        blocks: DataFrame,
        *,
        sums: Measures | None = None,
        maxima: Measures | None = None,
        previous: Mapping[str, Sequence[str]] | None = None,
        again: bool = False,
    ) -> DataFrame:
        """Add running aggregates to the output of ``split``, or to any subset of it.

        ``sums`` and ``maxima`` include the current row. Each entry of ``previous`` becomes a struct
        of the named columns from the key's preceding row, null for its first row. Set ``again``
        when the input comes from an earlier scan, to skip the redundant shuffle.
        """
        block_window = window_by_key([*self.keys, BLOCK], self.order)
        running_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        key_window = Window.partitionBy(*self.keys).orderBy(BLOCK)
        preceding_blocks = key_window.rowsBetween(Window.unboundedPreceding, -1)

        local_cols, carry_cols, combined_cols = {}, {}, {}
        for name, value in (sums or {}).items():
            local_cols[name] = F.sum(value).over(running_window)
            carry_cols[name] = F.sum(F.sum(value)).over(preceding_blocks)
            combined_cols[name] = F.expr(
                f"coalesce({name}, 0) + coalesce(_carry.{name}, 0)"
            )
        for name, value in (maxima or {}).items():
            local_cols[name] = F.max(value).over(running_window)
            carry_cols[name] = F.max(F.max(value)).over(preceding_blocks)
            combined_cols[name] = F.greatest(name, f"_carry.{name}")
        for name, columns in (previous or {}).items():
            value = F.struct(*columns)
            local_cols[name] = F.lag(value).over(block_window)
            carry_cols[name] = F.lag(F.max_by(value, F.struct(*self.order))).over(
                key_window
            )
            combined_cols[name] = F.coalesce(name, f"_carry.{name}")

        join_key = F.struct(*self.keys, BLOCK)
        carry_df = (
            blocks.groupBy(*self.keys, BLOCK)
            .agg(
                F.lag(BLOCK).over(key_window).alias("_continues"),
                *(value.alias(name) for name, value in carry_cols.items()),
            )
            .filter("_continues IS NOT NULL")
            .select(join_key.alias("_piece"), F.struct(*carry_cols).alias("_carry"))
        )
        if not again:
            # Hash partitioning on the block id would give some tasks several blocks and others none.
            blocks = blocks.repartitionById(blocks.rdd.getNumPartitions(), BLOCK)
        # Safe to broadcast: only one key can span a boundary, so there are fewer rows than partitions.
        return (
            blocks.withColumns(local_cols | {"_piece": join_key})
            .join(F.broadcast(carry_df), "_piece", "left")
            .withColumns(combined_cols)
            .drop("_piece", "_carry")
        )


def with_sequence_ids(
    df: DataFrame, order_by: Sequence[str], id_col: str, first: int = 0
) -> DataFrame:
    """Add increasing ids, with gaps, in the given sort order. This costs only one shuffle.

    ``order_by`` must be unique per row so that a retried task assigns the same ids. Partition
    boundaries may differ between actions, so write the result once and read it back.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(id_col, F.monotonically_increasing_id() + first)


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], id_col: str, first: int = 0
) -> DataFrame:
    """Add consecutive row numbers in sort order by closing the gaps from ``with_sequence_ids``."""
    blocks = materialize(
        with_sequence_ids(df, order_by, id_col).withColumn(
            BLOCK, F.spark_partition_id()
        )
    )
    preceding_count = F.sum(F.count("*")).over(Window.orderBy(BLOCK)) - F.count("*")
    # One offset per partition, since ids are already consecutive within a partition.
    offsets = blocks.groupBy(BLOCK).agg(
        (preceding_count - F.min(id_col) + first).alias("_shift")
    )
    return (
        blocks.join(F.broadcast(offsets), BLOCK)
        .withColumn(id_col, F.col(id_col) + F.col("_shift"))
        .drop(BLOCK, "_shift")
    )
