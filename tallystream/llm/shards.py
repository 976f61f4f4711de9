"""Partition a corpus into deterministic shards ordered by document id.

``repartitionByRange`` resamples its boundaries on every run and balances rows rather than bytes. This
module derives boundaries from exact prefix sums of the text sizes and shuffles the texts once.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.corpus import null_to_empty
from tallystream.operators.ordered import Ordering
from tallystream.session import stage

DEFAULT_SHARD_BYTES = 16 * 2**20
# Caps the number of boundaries collected and sent to tasks. Larger corpora get larger shards instead.
MAX_SHARDS = 100_000
_ROW_BYTES = 16


def shard_by_doc_id(
    docs: DataFrame, shard_bytes: int = DEFAULT_SHARD_BYTES
) -> DataFrame:
    """Return ``shard``, ``doc_id`` and ``text`` in ascending id order, with one shard per partition.

    Null ids sort last and null text becomes an empty string. Rows with the same id are ordered by text
    hash and may span multiple shards.
    """
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    keyed_docs = keyed_docs.withColumn("position", _sort_position())
    sizes = stage(
        keyed_docs.select(
            "position", (F.octet_length("text") + _ROW_BYTES).alias("bytes")
        )
    )
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    shard_bytes = max(shard_bytes, math.ceil(total_bytes / MAX_SHARDS))

    by_position = Ordering([], ["position", "bytes"])
    shard_starts = (
        by_position.scan(by_position.split(sizes), sums={"through": "bytes"})
        .groupBy(F.expr(f"(through - bytes) DIV {shard_bytes}"))
        .agg(F.min("position").alias("border"))
    )
    boundaries = sorted({row.border for row in shard_starts.collect()}) or [0.0]

    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="position",
        outputCol="bucket",
    )
    return (
        bucketizer.transform(keyed_docs)
        .select((F.col("bucket").cast("int") - 1).alias("shard"), "doc_id", "text")
        .repartitionById(len(boundaries), "shard")
        .sortWithinPartitions(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    )


def _sort_position() -> Column:
    """Return a numeric sort key that is non-decreasing in (id, text hash) order."""
    hash_offset = (F.xxhash64("text").cast("double") / 2.0**64 + 0.5) / 4
    return F.coalesce(
        F.col("doc_id").cast("double") + hash_offset, (1 + hash_offset) * 2.0**64
    )
