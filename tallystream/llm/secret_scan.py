"""Scan texts for secrets using only built-in DataFrame functions.

A broad regex finds candidates: private keys, passwords in URLs, assigned values, and long tokens that
are not plain words. Most are false positives, so a random forest trained on labelled findings classifies
them by length, character transitions, dictionary coverage, path and neighbouring words. The forest is
compiled to a single SQL expression, so it runs in generated code and can be stored as text.

Texts are read once and never shuffled. Null or empty text has no findings, and a null path is treated as
empty. Rows are deduplicated by id, path and text, and other columns are ignored.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.corpus import bounded_sample, row_key
from tallystream.llm.secret_features import (
    DICTIONARY,
    build_features,
    detect_secret_format,
)
from tallystream.session import stage

CONTEXT_CHARS = 48

_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----|\s*+[A-Za-z0-9+/=\r\n]*+)"
)
_URL_USER = r"://[^\s:/@]{1,64}+:"
_ASSIGNMENT = r"""[=:][ \t]{0,8}+["']?+"""
# Rejects the start of a path, URL, key or another assignment, and stops before the next URL parameter.
_VALUE = (
    r"(?![/=]|-----|Bearer |[A-Za-z_.+-]{1,40}+[\"']?[ \t]{0,8}+[=:][ \t]{0,8}+[^=\s])"
    r"(?:[^\s\"',;&]|&(?!\w{1,40}+=)){6,}+"
)
_LONG_TOKEN = (
    r"(?<![\w+/-])(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-])|[A-Z]++(?![\w+/-]))"
    r"[\w+/-]++(?:\.[\w-]{8,}+){0,2}+(?:={1,2}+(?![^\s,;\"'])(?![\"']\w))?+(?![ \t]{0,8}[=:])"
)
_CANDIDATE = "|".join(
    [
        _PRIVATE_KEY,
        rf"{_URL_USER}[^\s/@]++(?=@)",
        _ASSIGNMENT + _VALUE,
        _LONG_TOKEN,
    ]
)


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest. ``vote_sql`` computes the fraction of trees that predict a secret."""

    vote_sql: str
    dictionary: Sequence[str] = DICTIONARY


def find_candidates(docs: DataFrame, path_column: str = "path") -> DataFrame:
    """Return one row per candidate secret.

    The columns are ``doc_id``, ``path``, ``start`` (zero-based, in code points), ``value``, ``before``
    and ``after``.
    """
    split_docs = docs.select(
        row_key().alias("key"),
        F.col(path_column).alias("path"),
        F.col("text"),
        F.regexp_extract_all("text", F.lit(_CANDIDATE), 0).alias("matches"),
    ).withColumn("gaps", F.when(F.size("matches") > 0, F.split("text", _CANDIDATE)))
    match_structs = F.expr(
        "transform(matches, (match, i) -> named_struct("
        "  'number', i, 'match', match, 'advance', length(gaps[i]) + length(match),"
        f" 'before', right(gaps[i], {CONTEXT_CHARS}), 'after', left(gaps[i + 1], {CONTEXT_CHARS})))"
    )
    # An outer explode keeps the optimizer from adding a filter that would scan each text again.
    matches = split_docs.select("key", "path", F.inline_outer(match_structs)).filter(
        "number IS NOT NULL"
    )

    running_window = Window.partitionBy("key", "path").orderBy("number")
    prefix = F.regexp_extract("match", f"^(?:{_URL_USER}|{_ASSIGNMENT})", 0)
    value = F.substr("match", F.length(prefix) + 1)
    return matches.distinct().select(
        F.col("key.doc_id").alias("doc_id"),
        "path",
        (F.sum("advance").over(running_window) - F.length(value)).alias("start"),
        value.alias("value"),
        F.concat("before", prefix).alias("before"),
        "after",
    )


def train_forest(
    findings: DataFrame,
    max_findings: int = 20_000,
    num_trees: int = 21,
    max_depth: int = 8,
    dictionary: Sequence[str] = DICTIONARY,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on ``path``, ``before``, ``value``, ``after`` and the ``is_secret`` label.

    Up to ``max_findings`` rows are sampled by hash. Null labels are ignored. With no labels, no
    candidate can be ruled out, so the forest classifies every candidate as a secret.
    """
    features = build_features(dictionary)
    sample_key = F.xxhash64(
        "path", "before", "value", "after", "is_secret", F.lit(seed)
    )
    labelled = bounded_sample(
        findings.filter("is_secret IS NOT NULL"), sample_key, max_findings
    )
    feature_columns = (column.alias(name) for name, column in features.items())
    sample = stage(labelled.select(F.col("is_secret").cast("double"), *feature_columns))
    if sample.isEmpty():
        return SecretForest("1D", dictionary)
    forest = RandomForestClassifier(
        labelCol="is_secret",
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.4",
        seed=seed,
    ).fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            sample
        )
    )
    votes = [
        _tree_to_sql(iter(t.toDebugString.splitlines()[1:]), list(features))
        for t in forest.trees
    ]
    return SecretForest(f"({' + '.join(votes)}) / {num_trees}", dictionary)


def score_findings(findings: DataFrame, forest: SecretForest) -> DataFrame:
    """Add the forest's ``score`` (0 to 1) to each finding, replacing any existing ``score`` column."""
    feature_columns = [
        column.alias(name) for name, column in build_features(forest.dictionary).items()
    ]
    # The generator keeps the optimizer from inlining a feature into every tree node that tests it.
    return (
        findings.drop("score")
        .select(
            F.struct("*").alias("finding"),
            F.inline_outer(F.array(F.struct(*feature_columns))),
        )
        .select("finding.*", F.expr(forest.vote_sql).alias("score"))
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_column: str = "path",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the text spans of candidates that score at least ``threshold``, omitting their values.

    The columns are ``doc_id``, ``path``, ``start``, ``length``, ``kind`` and ``score``.
    """
    return (
        score_findings(stage(find_candidates(docs, path_column)), forest)
        .filter(F.col("score") >= threshold)
        .select(
            "doc_id",
            "path",
            "start",
            F.length("value").cast("long").alias("length"),
            F.coalesce(detect_secret_format(F.col("value")), F.lit("generic")).alias(
                "kind"
            ),
            "score",
        )
    )


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert the next subtree of an MLlib tree's debug string to nested SQL ``IF`` expressions."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    index, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    next(lines)
    return f"IF({feature_names[int(index)]} <= {threshold}D, {left_sql}, {_tree_to_sql(lines, feature_names)})"
