"""Salted joins for skewed join keys."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.operators import sketches

_SPLITS_PER_PARTITION = 4
_MAX_SPLITS = 20_000


@dataclass(frozen=True)
class Salting:
    """The number of salt buckets per key: one for ordinary keys, more for hot keys."""

    keys: Sequence[str]
    pieces: Column

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> "Salting":
        """Detect hot keys in one pass and size their salt buckets to a fraction of a partition.

        The counts are approximate. They only affect a join's load balancing, never its result.
        """
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        target_splits = min(num_partitions * _SPLITS_PER_PARTITION, _MAX_SPLITS)
        summary = sketches.summarize(
            rows.select(F.lit("all").alias("scope"), F.xxhash64(*keys).alias("key")),
            ["scope"],
            total=sketches.row_count(),
            sketch=sketches.frequent_items_sketch("key", 4 * target_splits),
        )
        top_keys = summary.select(
            "total", F.inline(sketches.most_frequent("sketch", target_splits))
        )
        hashes_by_bucket_count = defaultdict(list)
        for total, key_hash, count in top_keys.collect():
            if count * target_splits > total:
                hashes_by_bucket_count[
                    2 ** math.ceil(math.log2(count * target_splits / total))
                ].append(key_hash)
        buckets_per_key = F.lit(1)
        for bucket_count, key_hashes in hashes_by_bucket_count.items():
            buckets_per_key = F.when(
                F.xxhash64(*keys).isin(key_hashes), bucket_count
            ).otherwise(buckets_per_key)
        return cls(keys, buckets_per_key)

    def deal(self, rows: DataFrame, salt_by: str, salt_col: str) -> DataFrame:
        """Add ``salt_col``, assigning each row to one of its key's buckets by hashing ``salt_by``."""
        return rows.withColumn(salt_col, F.pmod(F.hash(salt_by), self.pieces))

    def copy(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return rows.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), self.pieces - 1))
        )

    def join(
        self, rows: DataFrame, lookup: DataFrame, salt_by: str, how: str = "inner"
    ) -> DataFrame:
        """Perform an inner or left join, salting the hot keys in ``rows`` by the ``salt_by`` column."""
        salted = self.deal(rows, salt_by, "_salt")
        replicated = self.copy(lookup, "_salt")
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, salting the hot keys."""
    return Salting.measure(rows, keys).join(rows, lookup, salt_by, how)


def salted_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_salt_by: str,
    right_salt_by: str,
) -> DataFrame:
    """Perform a salted inner join that handles skew on either or both sides."""
    left_salting = Salting.measure(left, keys)
    right_salting = Salting.measure(right, keys)
    salt_cols = ["_left_salt", "_right_salt"]
    left = right_salting.copy(
        left_salting.deal(left, left_salt_by, "_left_salt"), "_right_salt"
    )
    right = left_salting.copy(
        right_salting.deal(right, right_salt_by, "_right_salt"), "_left_salt"
    )
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)
