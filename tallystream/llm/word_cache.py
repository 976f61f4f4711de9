"""A cache of token ids per word, with vectorized NumPy lookups for thousands of words at a time."""

import itertools
import re
from collections.abc import Callable, Sequence

import numpy as np

from tallystream.llm.batches import lengths_to_offsets
from tallystream.llm.corpus import WHITE_SPACE

ID_TYPE = np.dtype("<u4")

# A cache key packs a word's bytes and length into two 64-bit integers. Longer words are never cached.
_KEY_BYTES = 15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_BLOCK_BYTES = 2**18
_SPACE = re.compile(f"[{WHITE_SPACE}]".encode())
_IS_WORD_BYTE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))


class WordCache:
    """Encodes texts word by word, calling ``encode_word`` only on cache misses.

    The cache is direct-mapped: each word hashes to one slot and evicts any previous entry. Token ids
    are stored in a pool, and the cache is cleared when it fills. Slots and pool use 150 MB by default.
    """

    def __init__(
        self,
        encode_word: Callable[[bytes], list[int]],
        slot_bits: int = 22,
        pool: int = 3 * 2**22,
    ):
        self._encode_word = encode_word
        self._shift = 64 - slot_bits
        # Slot layout: two uint64s for the key, and a third packing (pool offset << 32 | token count).
        self._slots = np.zeros((2**slot_bits, 3), np.uint64)
        self._pool = np.empty(pool, ID_TYPE)
        self._used = 0

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        joined = b" ".join([*texts, b""])
        blocks = []
        start = 0
        while start < len(joined):
            end = _SPACE.search(
                joined, min(start + _BLOCK_BYTES, len(joined) - 1)
            ).end()
            word_starts, counts, ids = self._encode_block(joined[start:end])
            blocks.append((word_starts + start, counts, ids))
            start = end
        word_starts, counts, ids = map(np.concatenate, zip(*blocks))
        first_words = np.searchsorted(
            word_starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        return ids, lengths_to_offsets(counts)[first_words]

    def _encode_block(self, block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's word start offsets, per-word token counts and concatenated token ids."""
        in_word = np.frombuffer(b"\0" + block.translate(_IS_WORD_BYTE), bool)
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        low, high = _pack_word_keys(block, starts, ends - starts)
        slots = (
            (low * _HASH_MULTIPLIERS[0] + high) * _HASH_MULTIPLIERS[1] >> self._shift
        ).astype(np.int64)
        entries = self._slots.take(slots, axis=0)
        spans = entries[:, 2].astype(np.int64)

        misses = np.flatnonzero((entries[:, 0] != low) | (entries[:, 1] != high))
        words = [
            block[a:b] for a, b in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        spans[misses], pool = self._look_up(words)
        if pool is self._pool:
            inserts = misses[ends[misses] - starts[misses] <= _KEY_BYTES]
            inserts = inserts[np.unique(slots[inserts], return_index=True)[1]]
            self._slots[slots[inserts]] = np.column_stack(
                [low[inserts], high[inserts], spans[inserts].view("u8")]
            )

        counts = spans & 0xFFFFFFFF
        offsets = lengths_to_offsets(counts)
        pool_indices = np.repeat((spans >> 32) - offsets[:-1], counts) + np.arange(
            offsets[-1]
        )
        return starts, counts, pool.take(pool_indices)

    def _look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words into the pool. On overflow, clear the cache and return a temporary extended pool."""
        word_to_index: dict[bytes, int] = {}
        word_indices = [
            word_to_index.setdefault(word, len(word_to_index)) for word in words
        ]
        encoded = list(map(self._encode_word, word_to_index))
        offsets = lengths_to_offsets(list(map(len, encoded)))
        ids = np.fromiter(itertools.chain.from_iterable(encoded), ID_TYPE, offsets[-1])
        spans = ((self._used + offsets[:-1]) << 32 | np.diff(offsets))[word_indices]

        if self._used + len(ids) > len(self._pool):
            pool = np.concatenate([self._pool[: self._used], ids])
            self._slots.fill(0)
            self._used = 0
            return spans, pool
        self._pool[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        return spans, self._pool


def _pack_word_keys(
    block: bytes, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    uint64_windows = np.ndarray(len(block) + 8, "<u8", block + bytes(16), strides=1)
    lengths = np.minimum(lengths, _KEY_BYTES + 1)
    low = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    high = uint64_windows[starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
    return low, high | lengths.astype(np.uint64) << 56
