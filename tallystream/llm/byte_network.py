"""A small byte-level convolutional network for text classification, implemented in NumPy.

Each text is split into overlapping chunks. The bytes of a chunk are embedded and convolved with learned
filters, and each filter's activations are max-pooled. The pooled features feed a hidden layer, whose
mean over all chunks determines the probability. Narrow filters can't detect repetitive text, so one
input channel flags whether the byte n-gram at each position has already occurred twice in the chunk.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallystream.llm.batches import lengths_to_offsets, concat_ranges

CHUNK_BYTES = 128
# Chunks overlap by more than the kernel width, so every byte window fits entirely within some chunk.
STRIDE = 120
KERNEL_WIDTH = 6
EMBEDDING_DIM = 7
CHANNELS = EMBEDDING_DIM + 1
FILTERS = 16
HIDDEN_DIM = 24

# Padding for texts shorter than a chunk. This byte never occurs in UTF-8.
_PAD = b"\xff"
_REPEAT_SIGNAL = 3.0
_CHUNKS_PER_BLOCK = 64
_DOCS_PER_STEP = 48
_CHUNKS_PER_DOC = 3
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


def chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into chunks, returning one row of bytes per chunk and each text's row offsets.

    The last chunk is aligned to the end of its text. Every text, even an empty one, has a chunk.
    """
    padded = [text.ljust(CHUNK_BYTES, _PAD) for text in texts]
    text_offsets = lengths_to_offsets([len(text) for text in padded])
    last_starts = np.diff(text_offsets) - CHUNK_BYTES
    chunk_counts = -(-last_starts // STRIDE) + 1
    starts = np.minimum(
        concat_ranges(chunk_counts) * STRIDE, np.repeat(last_starts, chunk_counts)
    )
    windows = sliding_window_view(
        np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES
    )
    return windows[
        starts + np.repeat(text_offsets[:-1], chunk_counts)
    ], lengths_to_offsets(chunk_counts)


class ByteNetwork(NamedTuple):
    """The network's weights, about 3,000 parameters."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network that predicts 0.5 for every text."""
        weights = [
            rng.normal(0, 0.5, (256, EMBEDDING_DIM)),
            rng.normal(
                0, (KERNEL_WIDTH * CHANNELS) ** -0.5, (FILTERS, KERNEL_WIDTH * CHANNELS)
            ),
            np.zeros(FILTERS),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_DIM)),
            np.zeros(HIDDEN_DIM),
            np.zeros(HIDDEN_DIM),
            np.zeros(1),
        ]
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks, offsets = chunk_texts(texts)
        pooled = np.empty((len(chunks), FILTERS), np.float32)
        for start in range(0, len(chunks), _CHUNKS_PER_BLOCK):
            block = slice(start, start + _CHUNKS_PER_BLOCK)
            pooled[block] = self._convolve(chunks[block])[1].max(axis=0)
        hidden = self._read(pooled)[1]
        means = (
            np.add.reduceat(hidden, offsets[:-1], dtype=np.float64)
            / np.diff(offsets)[:, None]
        )
        return _sigmoid(means @ self.output + self.output_bias)

    def loss_and_gradient(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> tuple[float, tuple]:
        """Return the mean cross-entropy loss and its gradient for input of shape (text, chunk, byte)."""
        n_texts, chunks_per_text, _ = chunks.shape
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        windows, activations = self._convolve(chunks)
        features, hidden = self._read(activations.max(axis=0))
        means = hidden.reshape(n_texts, chunks_per_text, HIDDEN_DIM).mean(axis=1)
        logits = means @ self.output + self.output_bias
        loss = np.mean(np.logaddexp(0, logits) - labels * logits)

        d_logits = (_sigmoid(logits) - labels) / n_texts
        d_hidden = np.outer(
            np.repeat(d_logits / chunks_per_text, chunks_per_text), self.output
        ) * (1 - hidden**2)
        d_pooled = (d_hidden @ self.hidden.T) * (1 - features**2)
        # With max pooling, only a filter's highest-activation window contributes to its gradient.
        max_positions = activations.argmax(axis=0)
        rows = np.arange(len(chunks))[:, None]
        d_filters = np.einsum("cf,cfw->fw", d_pooled, windows[max_positions, rows])
        window_bytes = sliding_window_view(chunks, KERNEL_WIDTH, axis=1)[
            rows, max_positions
        ].ravel()
        d_bytes = (d_pooled[..., None] * self.filters).reshape(-1, CHANNELS)[
            :, :EMBEDDING_DIM
        ]
        d_embedding = np.stack(
            [np.bincount(window_bytes, d, 256) for d in d_bytes.T], axis=1
        )
        return float(loss), (
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            features.T @ d_hidden,
            d_hidden.sum(axis=0),
            means.T @ d_logits,
            d_logits.sum(keepdims=True),
        )

    def centre(self, chunks: np.ndarray) -> None:
        """Set the filter biases so that the pooled activations have zero mean over ``chunks``."""
        self.filter_bias[:] = -self._convolve(chunks)[1].max(axis=0).mean(axis=0)

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input windows and filter activations, both of shape (position, chunk, value)."""
        inputs = np.pad(self.embedding, [(0, 0), (0, 1)]).take(chunks, axis=0)
        inputs[:, :, EMBEDDING_DIM] = _find_repeated_ngrams(chunks) * np.float32(
            _REPEAT_SIGNAL
        )
        windows = sliding_window_view(
            inputs.reshape(len(chunks), -1), KERNEL_WIDTH * CHANNELS, axis=1
        )
        windows = windows[:, ::CHANNELS].transpose(1, 0, 2).copy()
        activations = windows.reshape(-1, KERNEL_WIDTH * CHANNELS) @ self.filters.T
        return windows, activations.reshape(-1, len(chunks), FILTERS)

    def _read(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.tanh(pooled + self.filter_bias)
        return features, np.tanh(features @ self.hidden + self.hidden_bias)


def fit(
    examples: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train a network with Adam on chunked texts and labels between 0 and 1.

    Each step samples a class-balanced mini-batch with a few chunks per text; the output bias is
    corrected for the class prior at the end. If either class is missing, training is skipped and the
    network predicts the smoothed fraction of label 1 for every text.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    class_indices = [np.flatnonzero(labels < 0.5), np.flatnonzero(labels >= 0.5)]
    if all(len(indices) for indices in class_indices):
        chunks = np.concatenate(examples)
        offsets = lengths_to_offsets([len(text) for text in examples])
        chunk_counts = np.diff(offsets)
        network.centre(chunks[rng.integers(len(chunks), size=256)])
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights)) for weights in network
        ]
        for step in range(1, steps + 1):
            text_indices = np.concatenate(
                [rng.choice(c, _DOCS_PER_STEP // 2) for c in class_indices]
            )
            chunk_indices = rng.integers(
                chunk_counts[text_indices, None],
                size=(len(text_indices), _CHUNKS_PER_DOC),
            )
            _, gradient = network.loss_and_gradient(
                chunks[offsets[text_indices, None] + chunk_indices],
                labels[text_indices].astype(np.float32),
            )
            _apply_adamw_step(
                network,
                gradient,
                moments,
                step,
                _LEARNING_RATE * min(1, 2 - 2 * step / steps),
            )
    network.output_bias[0] += np.log(
        (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    )
    return network


def _apply_adamw_step(
    network: ByteNetwork, gradient: tuple, moments: list, step: int, lr: float
) -> None:
    """Apply one Adam step with decoupled weight decay, in place."""
    for weights, grad, (exp_avg, exp_avg_sq) in zip(network, gradient, moments):
        exp_avg += 0.1 * (grad - exp_avg)
        exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
        direction = (
            exp_avg / (1 - 0.9**step) / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
        )
        weights -= lr * (direction + _WEIGHT_DECAY * weights)


def _find_repeated_ngrams(chunks: np.ndarray) -> np.ndarray:
    """Flag the positions whose 7-byte n-gram occurs at least twice earlier in the same chunk."""
    # Read eight bytes as a uint64 and replace the lowest with the position, so a single sort suffices.
    packed = sliding_window_view(np.ascontiguousarray(chunks), 8, axis=1).view(">u8")[
        :, :, 0
    ]
    keys = np.sort(
        packed >> 8 << 8 | np.arange(packed.shape[1], dtype=np.uint64), axis=1
    )
    is_repeat = np.zeros(chunks.shape, bool)
    rows, cols = np.nonzero(keys[:, 2:] ^ keys[:, :-2] < 256)
    is_repeat[rows, keys[rows, cols + 2] & 255] = True
    return is_repeat


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
