"""Encode text with a Hugging Face ``tokenizers`` tokenizer.

Tokenization costs microseconds per word, and most words in a corpus are repeats. If the tokenizer
encodes words independently, each worker caches the token ids per word. Otherwise, texts are encoded
whole. Both paths produce the same ids as the library.
"""

import functools
import itertools
import os
import re
import string
from collections.abc import Sequence
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallystream.llm.batches import lengths_to_offsets
from tallystream.llm.word_cache import ID_TYPE, WordCache

DEFAULT_TOKENIZER = "word_bpe_49k.json"
DEFAULT_END_ID = 2

# A plain word is a sequence of ASCII and Latin-1 letters with optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    c for c in map(chr, range(0xC0, 0x100)) if c.isalpha()
)
_MARKS = "!#$%&*,.:;?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_MARKS}]*)")
_SENTENCE_END = re.compile(r"""[.!?]["')\]]*$""")
_PROBE_TEXT = (
    f" {_LETTERS}{_MARKS} {' '.join(f'End{mark}' for mark in _MARKS)} it's  New\tYork\n\n12 345"
    f"\x0b(a-b)\x0c. .\r\ńe {' '.join(_LETTERS)} "
)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file to the executors. The default file is read from ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@functools.lru_cache(maxsize=1)
def load_encoder(definition: str) -> "Encoder":
    """Build an encoder from a tokenizer's JSON definition, cached per worker across tasks."""
    return Encoder(definition)


class Encoder:
    """Encodes UTF-8 texts as token ids without truncating or adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._spelling = {
            ord(letter): self._as_model_sees(letter) for letter in _LETTERS
        }
        self._encode_marks = functools.lru_cache(maxsize=4096)(self._encode_text)

        per_word_ids = [
            i for word in _PROBE_TEXT.encode().split() for i in self._encode_word(word)
        ]
        self.by_word = per_word_ids == self._encode_text(_PROBE_TEXT)
        self._encode_all = (
            WordCache(self._encode_word).encode if self.by_word else self._encode_texts
        )

    def encode(
        self, texts: Sequence[bytes], end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more texts, appending ``end_id`` to each. Return flat ids and per-text offsets."""
        ids, offsets = self._encode_all(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    @functools.cached_property
    def sentence_ends(self) -> np.ndarray:
        """Boolean mask, indexed by id, of tokens ending in a period, question mark or exclamation mark."""
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        is_sentence_end = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            is_sentence_end[token_id] = token.endswith(suffix) and bool(
                _SENTENCE_END.search(token.removesuffix(suffix))
            )
        return is_sentence_end

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_texts(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._encode_text(text.decode(errors="replace")) for text in texts]
        ids = np.fromiter(itertools.chain.from_iterable(encoded), ID_TYPE)
        return ids, lengths_to_offsets(list(map(len, encoded)))

    def _encode_word(self, word: bytes) -> list[int]:
        """Encode one word. Plain words go directly to the model, bypassing the tokenizer's regexes."""
        text = word.decode(errors="replace")
        if not (match := _PLAIN_WORD.fullmatch(text)):
            return self._encode_text(text)
        letters, punctuation = match.groups()
        ids = [token.id for token in self._merge(letters.translate(self._spelling))]
        return ids + self._encode_marks(punctuation)

    def _as_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        return text
