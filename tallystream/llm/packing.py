"""Pack documents, in order, into training sequences using dynamic programming.

Token ids are concatenated into one stream in ascending ``doc_id`` order. A sequence may end at a
document boundary, at a sentence boundary, or at regular intervals within a long sentence. Split points
are chosen to minimise padding plus a penalty for each split within a document. The stream is solved
exactly in runs of a few thousand sequences, which keeps tasks independent and their memory bounded.

Every token belongs to exactly one sequence. Null or blank text produces only the end token. Null
document ids sort last, duplicate rows count as separate documents, and other columns are ignored.
Empty input produces no sequences.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallystream.llm.batches import (
    Batches,
    as_bytes,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from tallystream.llm.shards import DEFAULT_SHARD_BYTES, shard_by_doc_id
from tallystream.llm.tokenizer import (
    DEFAULT_END_ID,
    Encoder,
    load_encoder,
    broadcast_tokenizer,
)
from tallystream.llm.word_cache import ID_TYPE

_RUN_TOKENS = 2**23
_SEGMENT = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_SEGMENT),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and split penalties, with penalties measured in padding tokens.

    A sentence can be split after every ``break_every`` tokens.
    """

    window: int = 4096
    sentence_penalty: int = 16
    break_penalty: int = 64
    break_every: int = 32
    end_id: int = DEFAULT_END_ID
    pad_id: int = 0

    def __post_init__(self):
        if not 1 <= self.break_every <= self.window:
            raise ValueError("break_every must lie between 1 and the window.")


def pack_sequences(
    docs: DataFrame,
    packing: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Return one row per packed sequence with ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    ``ids`` are little-endian unsigned 32-bit integers, padded to the window unless ``n_tokens`` is a
    power of two. Each entry in ``pieces`` describes a document segment: its ``start`` in the document,
    its ``length``, its ``offset`` in the sequence, and the document's total length (``doc_tokens``).
    Sequence ids are deterministic and monotonically increasing, but not consecutive.
    """
    pack_shard = partial(
        _pack_shard, broadcast_tokenizer(docs.sparkSession, tokenizer_path), packing
    )
    return map_batches(
        shard_by_doc_id(docs, shard_bytes), pack_shard, _SEQUENCES_SCHEMA
    )


def choose_split_points(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Choose minimum-cost split points from ascending ``positions``, at most ``window`` tokens apart.

    The result starts at 0 and ends at the last position. Total padding is total window capacity minus
    the token count, so each split costs one window plus its penalty, regardless of where the previous
    split is. The best predecessor is therefore the cheapest split within one window, which a monotonic
    queue keeps at its front.
    """
    # Each entry is (cost, position, previous split).
    candidates = deque([(0, 0, None)])
    for position, penalty in zip(positions, penalties):
        while candidates[0][1] < position - window:
            candidates.popleft()
        predecessor = candidates[0]
        cost = predecessor[0] + window + penalty
        while candidates[-1][0] >= cost:
            candidates.pop()
        candidates.append((cost, position, predecessor))

    split_points, node = [], candidates[-1]
    while node is not None:
        _, position, node = node
        split_points.append(position)
    return split_points[::-1]


def find_split_candidates(
    is_sentence_end: np.ndarray, doc_ends: np.ndarray, packing: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate split positions in a token run and the penalty for each."""
    mid_sentence = 1
    after_sentence = 2
    after_document = 3
    split_types = np.zeros(len(is_sentence_end) + 1, np.uint8)
    split_types[1:][is_sentence_end] = after_sentence
    split_types[doc_ends] = after_document

    ends = np.flatnonzero(split_types)
    lengths = np.diff(ends, prepend=0)
    break_counts = (lengths - 1) // packing.break_every
    split_types[
        np.repeat(ends - lengths, break_counts)
        + (concat_ranges(break_counts) + 1) * packing.break_every
    ] = mid_sentence

    positions = np.flatnonzero(split_types)
    penalty_by_type = np.array([0, packing.break_penalty, packing.sentence_penalty, 0])
    return positions, penalty_by_type[split_types[positions]]


def _pack_shard(
    tokenizer: Broadcast, packing: PackingConfig, batches: Batches
) -> Batches:
    encoder = load_encoder(tokenizer.value)
    sequence_count = 0
    for shard, doc_ids, encoded_docs in _iter_token_runs(
        batches, encoder, packing.end_id
    ):
        token_ids, doc_offsets = np.concatenate(encoded_docs), lengths_to_offsets(
            list(map(len, encoded_docs))
        )
        is_sentence_end = encoder.sentence_ends[
            np.minimum(token_ids, len(encoder.sentence_ends) - 1)
        ]
        positions, penalties = find_split_candidates(
            is_sentence_end, doc_offsets[1:], packing
        )
        split_points = np.array(
            choose_split_points(positions.tolist(), penalties.tolist(), packing.window)
        )

        sequence_ids = (shard << 32) + sequence_count + np.arange(len(split_points) - 1)
        padded = [
            _pad_sequence(token_ids[start:end], packing)
            for start, end in zip(split_points, split_points[1:])
        ]
        segments = _build_segments(
            pa.array(doc_ids, pa.int64()), doc_offsets, split_points
        )
        yield pa.record_batch(
            [sequence_ids, np.diff(split_points), padded, segments],
            schema=_SEQUENCES_SCHEMA,
        )
        sequence_count += len(sequence_ids)


def _iter_token_runs(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[tuple[int, list, list]]:
    """Tokenize a shard and yield ``(shard, doc_ids, encoded_docs)`` runs, independent of batch size."""
    doc_ids, encoded_docs, token_count = [], [], 0
    for batch in slice_text_batches(batches):
        shard = batch["shard"][0].as_py()
        token_ids, offsets = encoder.encode(as_bytes(batch["text"]), end_id)
        for doc_id, doc_token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
        ):
            doc_ids.append(doc_id)
            encoded_docs.append(doc_token_ids)
            token_count += len(doc_token_ids)
            if token_count >= _RUN_TOKENS:
                yield shard, doc_ids, encoded_docs
                doc_ids, encoded_docs, token_count = [], [], 0
    if doc_ids:
        yield shard, doc_ids, encoded_docs


def _pad_sequence(token_ids: np.ndarray, packing: PackingConfig) -> bytes:
    pad_length = (
        0 if len(token_ids).bit_count() == 1 else packing.window - len(token_ids)
    )
    return token_ids.tobytes() + np.full(pad_length, packing.pad_id, ID_TYPE).tobytes()


def _build_segments(
    doc_ids: pa.Array, doc_offsets: np.ndarray, split_points: np.ndarray
) -> pa.ListArray:
    """Build each sequence's list of segments, delimited by split points and document boundaries."""
    boundaries = np.union1d(doc_offsets, split_points)
    starts = boundaries[:-1]
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_idx = np.searchsorted(split_points, starts, "right") - 1
    fields = [
        doc_ids.take(doc_idx),
        starts - doc_offsets[doc_idx],
        np.diff(boundaries),
        np.diff(doc_offsets)[doc_idx],
        starts - split_points[sequence_idx],
    ]
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, split_points).astype(np.int32),
        pa.StructArray.from_arrays(fields, fields=list(_SEGMENT)),
    )
