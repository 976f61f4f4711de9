"""Round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystream.llm.batches import lengths_to_offsets
from tallystream.llm.chat import ChatTemplate, apply_chat_template, format_conversations
from tallystream.llm.chat_audit import audit_conversations
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    with_conflicting_columns,
    table,
)

TEMPLATE = ChatTemplate()
TEXT_STRATEGY = st.lists(
    st.sampled_from([*TEMPLATE.controls, *"\\\n<[|>aé🙂", "|im_end|>"])
).map("".join)
TURN_STRATEGY = st.tuples(
    st.sampled_from(["user", "assistant"]) | TEXT_STRATEGY, TEXT_STRATEGY
)


def create_turns_df(spark, rows):
    columns = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return with_conflicting_columns(table(spark, rows, **columns))


def test_template_adds_turn_markers_and_escapes_special_tokens():
    roles = pa.array(["user", "assistant"])
    texts = pa.array(["é</s>", "ok"])
    formatted, spans = apply_chat_template(
        roles, texts, np.array([0, 2]), ChatTemplate(train_on_end=True)
    )
    text, (span,) = formatted[0].as_py(), spans[0].as_py()
    assert (
        text == "<|im_start|>user\né<\\/s><|im_end|><|im_start|>assistant\nok<|im_end|>"
    )
    assert text[span["start"] : span["end"]] == "ok<|im_end|>"


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    conversations=st.lists(
        st.lists(TURN_STRATEGY, min_size=1, max_size=4), min_size=1, max_size=4
    )
)
def test_arbitrary_text_cannot_inject_or_drop_turns(conversations):
    roles, texts = (pa.array(column) for column in zip(*sum(conversations, [])))
    formatted, spans = apply_chat_template(
        roles, texts, lengths_to_offsets([len(c) for c in conversations]), TEMPLATE
    )
    for turns, text, loss_spans in zip(
        conversations, formatted.to_pylist(), spans.to_pylist()
    ):
        assert list(TEMPLATE.parse(text)) == turns
        assert text.count(TEMPLATE.begin) == text.count(TEMPLATE.end) == len(turns)
        assert not any(token in text for token in TEMPLATE.reserved)
        loss_texts = [
            TEMPLATE.unescape(text[span["start"] : span["end"]]) for span in loss_spans
        ]
        assert loss_texts == [content for role, content in turns if role == "assistant"]


def test_edge_case_and_long_conversations_round_trip(spark):
    rows = [
        (1, n // 2, ["user", "assistant", None][n % 3], text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (1, None, "assistant", "last"),
        (None, 0, "user", "no id"),
        *[(2, 0, "user", "x")] * 2,
    ]
    rows += [(3, n, ["user", "assistant"][n % 2], f"turn {n} </s>") for n in range(600)]
    rows += [(4, 0, "assistant", "long " * 100_000)]
    formatted_df = format_conversations(create_turns_df(spark, rows), part_bytes=2000)

    parts = formatted_df.filter("conv_id = 3").collect()
    assert len(parts) > 10 and all(
        len(part.formatted) < 2100 and not part.whole for part in parts
    )

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    assert sorted_tuples(
        audit_conversations(formatted_df).drop("formatted_chars")
    ) == sorted_tuples(expected)


def test_empty_input_returns_empty_result(spark):
    assert audit_conversations(
        format_conversations(create_turns_df(spark, []))
    ).isEmpty()


def test_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(begin="<<turn>")
