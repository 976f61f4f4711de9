"""Build per-document shingle sets, each sorted by ascending document frequency.

Each shingle is represented by a 64-bit hash, called a token. Document frequencies are computed over
the whole corpus without a per-token join. The corpus is hash-partitioned into chunks. Each chunk
shuffles its distinct tokens, packed as binary, to buckets that aggregate the counts and return a
one-byte frequency level per token. Even a token in every document costs only one entry per chunk.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallystream.llm.batches import as_bytes, batch_from_rows, lengths_to_offsets
from tallystream.llm.corpus import row_key
from tallystream.session import ship_package, stage

KEY = pa.struct(
    {"anonymous": pa.bool_(), "doc_id": pa.int64(), "text_hash": pa.int64()}
)
DEFAULT_CHUNK_BYTES = 6 * 2**20

_ROW_BYTES = 64
_CHUNKS_PER_BUCKET = 2
# Levels are log-scaled document frequencies: 0 for a single document, plus this much per doubling.
_LEVELS_PER_DOUBLING = 4
_COUNTS_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "chunk": pa.int64(),
        "counters": pa.binary(),
        "counts": pa.binary(),
    }
)
_LEVELS_SCHEMA = pa.schema(
    {"chunk": pa.int64(), "bucket": pa.int64(), "levels": pa.binary()}
)
_SET_SCHEMA = pa.schema(
    {
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "pivot": pa.int64(),
        "tokens": pa.binary(),
    }
)


def build_shingle_sets(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    chunk_bytes: int = DEFAULT_CHUNK_BYTES,
) -> DataFrame:
    """Return a staged table with each document's ``key`` and shingle set ``size``.

    Candidate sets also have a ``fingerprint``, their shared ``tokens`` in ascending frequency order,
    and a ``pivot``, a blocking key that similar sets are likely to share. These columns are null for
    sets that share too few tokens with the corpus to reach ``threshold`` with any other set.
    """
    spark = docs.sparkSession
    ship_package(spark)
    row_count, text_bytes = docs.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_chunks = math.ceil((row_count * _ROW_BYTES + (text_bytes or 0)) / chunk_bytes)
    num_chunks = max(num_chunks, spark.sparkContext.defaultParallelism)
    counter = _ChunkTokenCounter(
        width, threshold, bucket_bits=(num_chunks // _CHUNKS_PER_BUCKET).bit_length()
    )

    by_chunk = (
        docs.select(row_key().alias("key"), "text")
        .withColumn("chunk", F.pmod(F.xxhash64("key"), F.lit(num_chunks)))
        .groupBy("chunk")
    )
    levels = (
        by_chunk.applyInArrow(
            lambda chunk: counter.count(chunk), from_arrow_schema(_COUNTS_SCHEMA)
        )
        .groupBy("bucket")
        .applyInArrow(_compute_frequency_levels, from_arrow_schema(_LEVELS_SCHEMA))
    )
    return stage(
        by_chunk.cogroup(levels.groupBy("chunk")).applyInArrow(
            lambda chunk, chunk_levels: counter.order(chunk, chunk_levels),
            from_arrow_schema(_SET_SCHEMA.append(pa.field("key", KEY))),
        )
    )


def hash_shingles(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, lowercasing A-Z and splitting on ASCII whitespace.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    weights = np.array(
        [xxhash.xxh3_64_intdigest(b"%d" % i) | 1 for i in range(width)], np.uint64
    )
    token_sets = []
    for text in texts:
        words = text.lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if words:
            hashes = np.sort(np.correlate(hashes, weights[: len(words)]))
            hashes = hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]
        token_sets.append(hashes)
    return token_sets


@dataclass(frozen=True)
class _ChunkTokenCounter:
    """Counts a chunk's tokens and sorts each token set by the corpus-wide frequency levels.

    A token's top bits select its bucket and the next 32 bits select its counter. Counter collisions
    overestimate frequencies, but do so consistently across documents, so no similar pair is missed.
    """

    width: int
    threshold: Fraction
    bucket_bits: int

    def count(self, chunk: pa.Table) -> pa.Table:
        token_sets = hash_shingles(as_bytes(chunk["text"]), self.width)
        counters, counts = np.unique(self._counters(token_sets), return_counts=True)
        buckets = (counters >> 32).astype(np.int64)
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        chunk_id = chunk["chunk"][0].as_py()
        by_bucket = zip(
            buckets[starts].tolist(),
            np.split(counters.astype(np.uint32), starts[1:]),
            np.split(np.minimum(counts, 255).astype(np.uint8), starts[1:]),
        )
        rows = (
            (bucket, chunk_id, ids.tobytes(), freqs.tobytes())
            for bucket, ids, freqs in by_bucket
        )
        return pa.table(batch_from_rows(rows, _COUNTS_SCHEMA))

    def order(self, chunk: pa.Table, chunk_levels: pa.Table) -> pa.Table:
        token_sets = hash_shingles(as_bytes(chunk["text"]), self.width)
        counter_levels = np.frombuffer(
            b"".join(chunk_levels.sort_by("bucket")["levels"].to_pylist()), np.uint8
        )
        levels = counter_levels[
            np.unique(self._counters(token_sets), return_inverse=True)[1]
        ]
        levels_by_set = np.split(
            levels, lengths_to_offsets([len(tokens) for tokens in token_sets])[1:-1]
        )
        set_table = pa.table(
            batch_from_rows(map(self._describe, token_sets, levels_by_set), _SET_SCHEMA)
        )
        return set_table.append_column("key", chunk["key"].cast(KEY))

    def _counters(self, token_sets: list[np.ndarray]) -> np.ndarray:
        return np.concatenate(token_sets) >> (32 - self.bucket_bits)

    def _describe(self, tokens: np.ndarray, levels: np.ndarray) -> tuple:
        size = len(tokens)
        num_shared = np.count_nonzero(levels)
        min_overlap = math.ceil(size * self.threshold)
        if size == 0 or num_shared < min_overlap:
            return size, None, None, None
        order = np.argsort(levels, kind="stable")
        # Use the minimum hash among tokens of typical frequency, excluding rare edits and boilerplate.
        is_typical = (
            np.abs(levels - np.int64(levels[order[size - min_overlap]]))
            <= _LEVELS_PER_DOUBLING
        )
        pivot = int(tokens[is_typical][0] >> 1)
        return (
            size,
            xxhash.xxh3_128_digest(tokens),
            pivot,
            tokens[order[-num_shared:]].tobytes(),
        )


def _compute_frequency_levels(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's counts and return each chunk's frequency levels, preserving its counter order."""
    counts = bucket["counts"].to_pylist()
    counters = np.frombuffer(b"".join(bucket["counters"].to_pylist()), np.uint32)
    counter_indices = np.unique(counters, return_inverse=True)[1]
    totals = np.bincount(counter_indices, np.frombuffer(b"".join(counts), np.uint8))
    levels = np.rint(_LEVELS_PER_DOUBLING * np.log2(totals)).astype(np.uint8)[
        counter_indices
    ]
    parts = np.split(levels, lengths_to_offsets([len(part) for part in counts])[1:-1])
    return pa.table(
        [bucket["chunk"], bucket["bucket"], [part.tobytes() for part in parts]],
        schema=_LEVELS_SCHEMA,
    )
