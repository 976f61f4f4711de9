"""Format conversations as training text with a loss mask, using vectorized byte operations.

There is no per-turn Python loop. For each batch of conversations, header and content lengths are
converted to offsets and then to scatter indices. These are used to copy the bytes into a single
preallocated Arrow buffer, which backs the output column.

Rows are ordered by ``turn`` (nulls last), then by role and text. A null role or text is treated as
empty, duplicate rows are kept as separate turns, rows with a null ``conv_id`` form one conversation,
and other columns are ignored. Empty input produces empty output.
"""

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    slice_batch,
)
from tallystream.llm.corpus import null_to_empty
from tallystream.operators.ordered import Ordering
from tallystream.operators.skew import Salting
from tallystream.session import stage

DEFAULT_PART_BYTES = 4 * 2**20

_ESCAPE = "\\"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN_ORDER = ["undated", "turn", "role", "text"]
_TURN_BYTES = 32
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "formatted": pa.string(),
        "loss_spans": pa.list_(_SPAN),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``begin``, the role, a newline, the text and ``end``.

    To prevent turn injection, roles and texts are escaped: backslashes are doubled, and a backslash is
    inserted after the first character of each marker and ``reserved`` string. Newlines in roles are
    also escaped. The loss mask covers the texts of ``trained_roles``, plus ``end`` if ``train_on_end``.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls} | {_ESCAPE}
        if any(
            len(c) < 2 or c[0] == _ESCAPE or first_chars & set(c[1:])
            for c in self.controls
        ):
            raise ValueError(
                "A control string needs two characters or more, no backslash, and a first character"
                " that stands nowhere else in any of them."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.begin, self.end, *self.reserved)

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, _ESCAPE, 2 * _ESCAPE)
        for control in self.controls:
            texts = pc.replace_substring(
                texts, control, control[0] + _ESCAPE + control[1:]
            )
        return texts

    def unescape(self, text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation back into its original (role, text) pairs."""
        for turn in formatted.split(self.begin)[1:]:
            role = re.match(r"(?:[^\\\n]|\\.)*+", turn, re.DOTALL)[0]
            yield self.unescape(role), self.unescape(
                turn[len(role) + 1 :].removesuffix(self.end)
            )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = DEFAULT_PART_BYTES,
) -> DataFrame:
    """Return ``conv_id``, ``part``, ``formatted``, ``loss_spans`` (in code points) and ``whole``.

    A conversation of up to ``part_bytes`` becomes one row with ``whole`` set to true. A longer one is
    never collected into a single row: prefix sums split it at turn boundaries into parts of about that
    size. Concatenating them in ``part`` order gives the full text.
    """
    rows = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("conversation"),
        F.isnull("turn").alias("undated"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    ).withColumn("bytes", F.octet_length("role") + F.octet_length("text") + _TURN_BYTES)
    oversized = stage(
        rows.groupBy("conversation")
        .agg(F.sum("bytes").alias("all_bytes"))
        .filter(F.col("all_bytes") > part_bytes)
    )
    salting = Salting.measure(rows, ["conversation"])
    unsplit_rows = salting.join(rows, oversized, "text", "left_anti").withColumn(
        "part", F.lit(0)
    )

    ordering = Ordering(["conversation"], _TURN_ORDER)
    blocks = ordering.split(salting.join(rows, oversized, "text", "left_semi"))
    split_rows = ordering.scan(blocks, sums={"through": "bytes"}).withColumn(
        "part", F.expr(f"(through - bytes) DIV {part_bytes}")
    )
    return _format_parts(unsplit_rows, template, True).union(
        _format_parts(split_rows, template, False)
    )


def apply_chat_template(
    roles: pa.Array, texts: pa.Array, conv_offsets: np.ndarray, template: ChatTemplate
) -> tuple[pa.Array, pa.Array]:
    """Return the formatted texts and loss spans of conversations, given as offsets into the turn arrays."""
    begin = template.begin.encode()
    newline = b"\n"
    end = template.end.encode()
    escaped_roles = template.escape(roles)
    escaped_texts = template.escape(texts)
    escaped_roles = pc.replace_substring(escaped_roles, "\n", f"{_ESCAPE}\n")
    segments = [begin, escaped_roles, newline, escaped_texts, end]

    lengths = np.empty((len(roles), len(segments)), np.int64)
    for column, segment in enumerate(segments):
        is_constant = isinstance(segment, bytes)
        lengths[:, column] = len(segment) if is_constant else pc.binary_length(segment)
    offsets = lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)

    buffer = pa.allocate_buffer(int(offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for column, segment in enumerate(segments):
        _scatter(segment, starts[:, column], output)
    value_offsets = pa.array(offsets[conv_offsets * len(segments)], pa.int32())
    formatted = pa.StringArray.from_buffers(
        len(value_offsets) - 1, value_offsets.buffers()[1], buffer
    )

    is_trained = pc.is_in(roles, pa.array(template.trained_roles, roles.type))
    return formatted, _compute_loss_spans(
        escaped_roles, escaped_texts, is_trained, conv_offsets, template
    )


def _format_parts(rows: DataFrame, template: ChatTemplate, is_whole: bool) -> DataFrame:
    parts = rows.groupBy("conversation", "part").agg(
        F.sum("bytes").alias("bytes"),
        F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns"),
    )
    parts = parts.selectExpr(
        "conversation.id AS conv_id", "bigint(part)", "bytes", "turns"
    )
    formatted = map_batches(
        parts, functools.partial(_format_batches, template), _FORMATTED_SCHEMA
    )
    return formatted.withColumn("whole", F.lit(is_whole))


def _format_batches(template: ChatTemplate, batches: Batches) -> Batches:
    for batch in batches:
        for parts in slice_batch(batch, batch["bytes"].to_numpy()):
            turns = parts["turns"].flatten()
            conv_offsets = lengths_to_offsets(
                pc.list_value_length(parts["turns"]).to_numpy()
            )
            columns = apply_chat_template(
                turns.field("role"), turns.field("text"), conv_offsets, template
            )
            yield pa.record_batch(
                [parts["conv_id"], parts["part"], *columns], schema=_FORMATTED_SCHEMA
            )


def _scatter(segment: bytes | pa.Array, starts: np.ndarray, output: np.ndarray) -> None:
    """Copy a constant marker to every offset in ``starts``, or each array element to its own offset."""
    if isinstance(segment, bytes):
        output[starts[:, None] + np.arange(len(segment))] = np.frombuffer(
            segment, np.uint8
        )
        return
    strings = segment.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    src_offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    src_start = src_offsets[0]
    src_end = src_offsets[-1]
    if src_end > src_start:
        indices = np.repeat(
            starts - src_offsets[:-1], np.diff(src_offsets)
        ) + np.arange(src_start, src_end)
        output[indices] = np.frombuffer(data, np.uint8)[src_start:src_end]


def _compute_loss_spans(
    roles: pa.Array,
    texts: pa.Array,
    is_trained: pa.Array,
    conv_offsets: np.ndarray,
    template: ChatTemplate,
) -> pa.ListArray:
    header_lengths = pc.utf8_length(roles).to_numpy() + len(template.begin) + 1
    text_lengths = pc.utf8_length(texts).to_numpy()
    turn_starts = lengths_to_offsets(header_lengths + text_lengths + len(template.end))
    starts = turn_starts[:-1] - np.repeat(
        turn_starts[conv_offsets[:-1]], np.diff(conv_offsets)
    )
    starts += header_lengths
    ends = starts + text_lengths + len(template.end) * template.train_on_end

    loss_mask = is_trained.to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays(
        [starts[loss_mask], ends[loss_mask]], fields=list(_SPAN)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(loss_mask)[conv_offsets].astype(np.int32), spans
    )
