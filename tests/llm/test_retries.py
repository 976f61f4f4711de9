"""Test that multi-pass operators return the same rows when every read task fails once and is retried."""

import random

import pytest

from tallystream.llm import dedup, jaccard, mixing, packing
from tests.llm.rows import sorted_tuples, make_documents, prose
from tests.test_guarantees import fail_first_task_attempt

OPERATORS = {
    "exact copies": dedup.mark_copies,
    "near copies": jaccard.jaccard_components,
    "mixing": lambda docs_df: mixing.plan_mix(docs_df, mixing.MixConfig((5, 2, 1))),
    "packing": lambda docs_df: packing.pack_sequences(docs_df, shard_bytes=8000),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_output(spark, name):
    rng = random.Random(11)
    texts = [prose(rng, 5) for _ in range(30)]
    rows = [
        (n, rng.choice(texts) + " more" * (n % 2), f"source {n % 4}")
        for n in range(100)
    ]
    docs_df = make_documents(spark, rows)
    operator = OPERATORS[name]
    assert sorted_tuples(
        fail_first_task_attempt(operator(fail_first_task_attempt(docs_df)))
    ) == sorted_tuples(operator(docs_df))
