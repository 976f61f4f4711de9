"""End-to-end tests for the queries and corpus pipeline on a full data directory."""

import html
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallystream.llm import queries
from tallystream.llm.corpus import read_table
from tallystream.llm.tokenizer import DEFAULT_TOKENIZER
from tallystream.llm.word_cache import ID_TYPE
from tallystream.session import stage
from tests.llm.rows import sorted_tuples, make_documents, run_sql


@pytest.fixture(scope="module")
def data_dir(folders) -> str:
    return folders["ordinary"]


@pytest.fixture(scope="module")
def ids(spark, data_dir) -> dict[int, np.ndarray]:
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    docs = read_table(spark, data_dir, "documents").orderBy("doc_id").collect()
    encodings = reference_tokenizer.encode_batch(
        [doc.text for doc in docs], add_special_tokens=False
    )
    return {
        doc.doc_id: np.array([*e.ids, 2], ID_TYPE) for doc, e in zip(docs, encodings)
    }


@pytest.mark.parametrize(
    ("query", "name", "statement"),
    [
        (queries.exact_copies, "documents", queries.EXACT_DUPLICATES_SQL),
        (queries.near_copies, "documents", queries.NEAR_DUPLICATES_SQL),
        (queries.nearest_neighbours, "embeddings", queries.NEAREST_NEIGHBOURS_SQL),
    ],
    ids=["exact_copies", "near_copies", "nearest_neighbours"],
)
def test_query_matches_sql(spark, data_dir, query, name, statement):
    assert sorted_tuples(query(spark, data_dir)) == run_sql(data_dir, name, statement)


def test_token_checksums_match_reference_tokenizer(spark, data_dir, ids):
    offsets = np.cumsum([0, *map(len, ids.values())]).tolist()
    expected = [
        (doc_id, offset, len(tokens), zlib.crc32(tokens))
        for (doc_id, tokens), offset in zip(ids.items(), offsets)
    ]
    assert sorted_tuples(
        queries.compute_token_checksums(spark, data_dir)
    ) == sorted_tuples(expected)


def test_packed_segments_cover_every_token_once(spark, data_dir, ids):
    segments = sorted(queries.compute_packed_segments(spark, data_dir).collect())
    token_counts = Counter()
    for segment in segments:
        assert segment.start == token_counts[segment.doc_id]
        token_counts[segment.doc_id] += segment.length
        assert segment.ids_crc32 == zlib.crc32(
            ids[segment.doc_id][segment.start : token_counts[segment.doc_id]]
        )
    assert token_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert token_counts.total() > 0.99 * 4096 * len(
        {segment.sequence_id for segment in segments}
    )


def test_quality_predictions_match_held_out_labels(spark, data_dir):
    scores_df = queries.compute_quality_scores(spark, data_dir)
    rows = scores_df.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.97
    )


def test_extracted_text_matches_article_element(spark, data_dir):
    def parse_article(markup: str) -> str:
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n\n".join(
            " ".join(html.unescape(text).split()) for text in fragments if text.strip()
        )

    pages = read_table(spark, data_dir, "pages").collect()
    expected = [
        (p.page_id, p.url, parse_article(p.html), len(parse_article(p.html)))
        for p in pages
    ]
    assert sorted_tuples(queries.extract_articles(spark, data_dir)) == sorted_tuples(
        expected
    )


def test_each_pipeline_stage_produces_expected_output(spark, data_dir, tmp_path):
    docs_df = source_df = read_table(spark, data_dir, "documents")
    outputs = {}
    for name, run_stage in corpus_pipeline.STAGES:
        run_stage(spark, docs_df, data_dir).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        docs_df = read_table(spark, f"{tmp_path}/{name}", "documents")
        outputs[name] = docs_df.collect()
        assert name == "packing" or docs_df.dtypes == source_df.dtypes

    def get_doc_ids(stage_name: str) -> set[int]:
        return {row.doc_id for row in outputs[stage_name]}

    labels = read_table(spark, data_dir, "labels").collect()
    assert (
        np.mean(
            [(row.doc_id in get_doc_ids("quality")) == row.quality for row in labels]
        )
        >= 0.99
    )
    exact_duplicates = run_sql(
        f"{tmp_path}/quality", "documents", queries.EXACT_DUPLICATES_SQL
    )
    assert (
        get_doc_ids("exact_dedup")
        == {keep_id for _, keep_id, *_ in exact_duplicates}
        < get_doc_ids("quality")
    )
    components = run_sql(
        f"{tmp_path}/exact_dedup", "documents", queries.NEAR_DUPLICATES_SQL
    )
    assert (
        get_doc_ids("near_dedup")
        == {row[2] for row in components}
        < get_doc_ids("exact_dedup")
    )

    words_before, words_after = (
        sum(len(r.text.split()) for r in outputs[n]) for n in ("near_dedup", "mixing")
    )
    assert abs(words_after - words_before) <= len(
        {row.source for row in outputs["mixing"]}
    )
    assert all(row.n_chars == len(row.text) for row in outputs["mixing"])
    packed_doc_counts = Counter(
        segment.doc_id for segment in outputs["packing"] if segment.start == 0
    )
    assert packed_doc_counts == Counter(row.doc_id for row in outputs["mixing"])


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", "a"), (None, "Plain words.", None)] * 2]
)
def test_every_stage_handles_empty_and_edge_case_input(spark, data_dir, rows):
    docs_df = stage(make_documents(spark, rows))
    for _, run_stage in corpus_pipeline.STAGES:
        assert {
            row.doc_id for row in run_stage(spark, docs_df, data_dir).collect()
        } <= {r[0] for r in rows}
