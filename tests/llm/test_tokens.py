"""Test encoding, token files and packing against the tokenizers library and brute-force search."""

import itertools
import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallystream.llm.packing import (
    PackingConfig,
    find_split_candidates,
    choose_split_points,
    pack_sequences,
)
from tallystream.llm.shards import shard_by_doc_id
from tallystream.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    write_token_files,
)
from tallystream.llm.tokenizer import DEFAULT_TOKENIZER, Encoder
from tallystream.llm.word_cache import ID_TYPE, WordCache
from tests.llm.rows import EDGE_CASE_TEXTS, sorted_tuples, make_documents, prose

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
FRAGMENTS = [
    *"aAéÉßÿİΣ1'.,!?$ \t\n\x0b\x1c\x85\xa0́\0",
    "'s",
    "the",
    "<|endoftext|>",
    "🙂",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder((TOKENIZER_DIR / DEFAULT_TOKENIZER).read_text(encoding="utf-8"))


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def encode_text(encoder: Encoder, text: str) -> list[int]:
    return encoder.encode([text.encode()], 2)[0].tolist()


def generate_corpus() -> list[tuple]:
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, *(prose(rng, rng.randrange(1, 30)) for _ in range(150))]
    texts += [prose(rng, 2000), "no stops " * 3000]
    rows = list(zip(rng.sample(range(-100, 10**6), len(texts)), texts))
    return [*rows, rows[20], (None, "no id"), (2**62 + 1, "large"), (2**62, "ids")]


@HYPOTHESIS_SETTINGS
@given(
    text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
        "".join
    )
)
def test_cached_encoding_matches_reference_tokenizer(library, encoder, text):
    assert encoder.by_word
    assert encode_text(encoder, text) == encode_with_reference(library, text)


def test_word_cache_handles_slot_collisions_and_full_pool():
    cache = WordCache(list, slot_bits=3, pool=200)
    rng = random.Random(5)
    similar_words = [
        prefix + suffix
        for prefix in (b"", b"a" * 7, b"a" * 14, b"a" * 15)
        for suffix in (b"a", b"a\0", b"b")
    ]
    for _ in range(300):
        texts = [
            b" ".join(rng.choices(similar_words, k=rng.randrange(4))) for _ in range(3)
        ]
        token_ids, offsets = cache.encode(texts)
        assert [
            bytes(text_tokens.tolist())
            for text_tokens in np.split(token_ids, offsets[1:-1])
        ] == [text.replace(b" ", b"") for text in texts]


def test_whitespace_sensitive_tokenizer_encodes_whole_texts():
    tokenizer_json = (TOKENIZER_DIR / "byte_bpe_50k.json").read_text(encoding="utf-8")
    text = "Two  words.\n"
    bpe_encoder = Encoder(tokenizer_json)
    assert not bpe_encoder.by_word
    assert encode_text(bpe_encoder, text) == encode_with_reference(
        Tokenizer.from_str(tokenizer_json), text
    )


def test_skewed_doc_id_is_spread_across_shards(spark):
    rows = [(doc_id, f"text {n}") for n, doc_id in enumerate([7, None, 1] * 200)]
    shard_counts_df = (
        shard_by_doc_id(make_documents(spark, rows), shard_bytes=2500)
        .groupBy("shard")
        .count()
    )
    assert max(count for _, count in sorted_tuples(shard_counts_df)) < 120


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_store_all_tokens_in_order(
    spark, library, tmp_path, capsys, encoding, stored_as
):
    rows = generate_corpus()
    path = str(tmp_path / "ids")
    layout = TokenFileLayout(
        encoding, shard_bytes=120_000, row_group_bytes=16_384, page_bytes=2048
    )
    write_token_files(make_documents(spark, rows), path, layout=layout)

    actual = read_token_files(spark, path).orderBy("start").collect()
    assert sorted_tuples([(r.doc_id, r.ids) for r in actual]) == sorted_tuples(
        [(i, encode_with_reference(library, t)) for i, t in rows]
    )
    assert [row.doc_id for row in actual] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *itertools.accumulate(r.n_tokens for r in actual),
    ][:-1]

    files = [
        pq.ParquetFile(file) for file in sorted(Path(path, "tokens").glob("*.parquet"))
    ]
    assert [token_ids for f in files for token_ids in f.read()["ids"].to_pylist()] == [
        row.ids for row in actual
    ]
    row_groups = [
        f.metadata.row_group(n) for f in files for n in range(f.num_row_groups)
    ]
    assert len(row_groups) > len(files) > 1
    assert all(
        g.column(0).has_column_index and g.column(4).has_offset_index
        for g in row_groups
    )
    assert stored_as in row_groups[0].column(4).encodings

    read_token_files(spark, path).filter("doc_id = 5").select("start").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,5)" in plan and "ids:array" not in plan


def test_empty_input_produces_empty_files_and_no_sequences(spark, tmp_path):
    write_token_files(make_documents(spark, []), str(tmp_path / "ids"))
    assert read_token_files(spark, str(tmp_path / "ids")).isEmpty()
    assert pack_sequences(make_documents(spark, [])).isEmpty()


@HYPOTHESIS_SETTINGS
@given(
    steps=st.lists(
        st.tuples(st.integers(1, 10), st.integers(0, 25)), min_size=1, max_size=9
    )
)
def test_split_points_have_minimum_cost(steps):
    positions = list(itertools.accumulate(length for length, _ in steps))
    penalties = dict(zip(positions, (penalty for _, penalty in steps)))

    def compute_cost(splits: list[int]) -> float:
        spans = list(itertools.pairwise(splits))
        return sum(
            10 - (end - start) + penalties[end] if end - start <= 10 else np.inf
            for start, end in spans
        )

    candidate_splits = (
        c for n in range(len(steps)) for c in itertools.combinations(positions[:-1], n)
    )
    chosen_splits = choose_split_points(positions, list(penalties.values()), 10)
    assert (chosen_splits[0], chosen_splits[-1]) == (0, positions[-1])
    assert compute_cost(chosen_splits) == min(
        compute_cost([0, *splits, positions[-1]]) for splits in candidate_splits
    )


def test_split_penalty_is_zero_at_document_end_and_highest_mid_sentence():
    is_sentence_end = np.isin(np.arange(14), [1, 10])
    positions, penalties = find_split_candidates(
        is_sentence_end, np.array([11, 14]), PackingConfig(8, 5, 9, 4)
    )
    assert dict(zip(positions, penalties)) == {2: 5, 6: 9, 10: 9, 11: 0, 14: 0}


def test_packing_preserves_token_order_with_low_padding(spark, library):
    rows = generate_corpus()
    config = PackingConfig(window=1024, pad_id=7)
    sequences = sorted(
        pack_sequences(
            make_documents(spark, rows), config, shard_bytes=200_000
        ).collect()
    )
    repacked_df = pack_sequences(
        make_documents(spark, rows[::-1]), config, shard_bytes=200_000
    )
    assert sorted(repacked_df.collect()) == sequences

    tokens_by_doc, doc_order = defaultdict(list), []
    for _, n_tokens, packed_bytes, segments in sequences:
        token_ids = np.frombuffer(packed_bytes, ID_TYPE).tolist()
        offset = 0
        assert token_ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (1024 - n_tokens)
        )
        for segment in segments:
            assert (segment.offset, segment.start) == (
                offset,
                len(tokens_by_doc[segment.doc_id]) % segment.doc_tokens,
            )
            offset += segment.length
            tokens_by_doc[segment.doc_id] += token_ids[segment.offset : offset]
            doc_order.append(np.inf if segment.doc_id is None else segment.doc_id)
        assert offset == n_tokens <= 1024

    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id] += encode_with_reference(library, text)
    assert tokens_by_doc == expected and doc_order == sorted(doc_order)
    assert sum(sequence.n_tokens for sequence in sequences) > 0.96 * 1024 * len(
        sequences
    )
