"""Score document quality with a byte-level convolutional network.

The network is trained on a bounded sample of labelled rows. Scoring uses the full text as its only
input and needs no shuffle. Null text is scored as an empty string, and duplicate rows are scored
independently. Empty input produces empty output.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm import byte_network
from tallystream.llm.batches import Batches, as_bytes, map_batches, slice_text_batches
from tallystream.llm.byte_network import CHUNK_BYTES, ByteNetwork
from tallystream.llm.corpus import bounded_sample
from tallystream.session import stage

DEFAULT_THRESHOLD = 0.3

_EXAMPLES_SCHEMA = pa.schema(
    {"draw": pa.int64(), "label": pa.float64(), "chunks": pa.binary()}
)
_SCORES_SCHEMA = pa.schema({"doc_id": pa.int64(), "score": pa.float64()})


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training parameters.

    Up to ``max_docs`` labelled rows are sampled by hash, with up to ``max_chunks`` evenly spaced chunks
    from each text. Only this sample is collected to the driver: at most 20 MB by default.
    """

    max_docs: int = 5000
    max_chunks: int = 32
    steps: int = 500
    seed: int = 0


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ByteNetwork:
    """Train a network on ``docs`` and their ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    Null labels, null ids and labels with no matching document are ignored. Multiple labels per id are
    averaged. Unless both classes are present, all texts get the same score: 0.5 if there are no labels.
    """
    valid_labels = stage(
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(
        valid_labels, F.xxhash64("doc_id", F.lit(config.seed)), config.max_docs
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = map_batches(
        labelled_docs.select(
            F.xxhash64("doc_id", "text").alias("draw"), "label", "text"
        ),
        partial(_sample_chunks, config.max_chunks),
        _EXAMPLES_SCHEMA,
    )
    # Document ids may be duplicated, so apply the limit again after the join.
    sample = examples.orderBy("draw").limit(config.max_docs).collect()
    return byte_network.fit(
        [
            np.frombuffer(row.chunks, np.uint8).reshape(-1, CHUNK_BYTES)
            for row in sample
        ],
        np.array([row.label for row in sample]),
        config.steps,
        config.seed,
    )


def score_documents(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return ``doc_id`` and a quality ``score`` between 0 and 1 for each row."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(texts, partial(_score_batches, network), _SCORES_SCHEMA)


def filter_by_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return map_batches(docs, partial(_filter_batches, network, threshold), docs.schema)


def _sample_chunks(limit: int, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        chunks, offsets = byte_network.chunk_texts(as_bytes(batch["text"]))
        sampled_chunks = [
            chunks[
                start + np.linspace(0, count - 1, min(count, limit)).astype(int)
            ].tobytes()
            for start, count in zip(offsets, np.diff(offsets))
        ]
        yield pa.record_batch(
            [batch["draw"], batch["label"], sampled_chunks], schema=_EXAMPLES_SCHEMA
        )


def _score_batches(network: ByteNetwork, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        scores = network.probabilities(as_bytes(batch["text"]))
        yield pa.record_batch([batch["doc_id"], scores], schema=_SCORES_SCHEMA)


def _filter_batches(
    network: ByteNetwork, threshold: float, batches: Batches
) -> Batches:
    for batch in slice_text_batches(batches):
        yield batch.filter(network.probabilities(as_bytes(batch["text"])) >= threshold)
