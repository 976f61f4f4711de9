"""Parse formatted conversations to verify that no turn was dropped, injected or incorrectly masked."""

import hashlib
import itertools
from collections.abc import Iterable
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from tallystream.llm.batches import (
    Batches,
    batch_from_rows,
    map_batches,
    slice_text_batches,
)
from tallystream.llm.chat import ChatTemplate

_ROWS_PER_BATCH = 4096
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums per conversation, using only the output of ``format_conversations``.

    ``turns_sha256`` covers the role and the text of each turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. SHA-256 can't be
    parallelized, so the parts of a split conversation are streamed sequentially through a single task.
    """
    split_parts = formatted.filter("NOT whole").repartition("conv_id")
    digest_func = partial(_digest_batches, template)
    return map_batches(formatted.filter("whole"), digest_func, _DIGESTS_SCHEMA).union(
        map_batches(
            split_parts.sortWithinPartitions("conv_id", "part"),
            digest_func,
            _DIGESTS_SCHEMA,
        )
    )


def _digest_batches(template: ChatTemplate, batches: Batches) -> Batches:
    parts = (
        part
        for batch in slice_text_batches(batches, "formatted")
        for part in batch.to_pylist()
    )
    digests = (
        (conv_id, *_digest_conversation(conv_parts, template))
        for conv_id, conv_parts in itertools.groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(itertools.islice(digests, _ROWS_PER_BATCH)):
        yield batch_from_rows(rows, _DIGESTS_SCHEMA)


def _digest_conversation(
    parts: Iterable[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = template.unescape(part["formatted"][span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
