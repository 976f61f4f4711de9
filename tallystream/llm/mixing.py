"""Sample and mix sources according to target weights, with exact word counts.

Each document gets a pseudorandom hash key. A source's documents are range-partitioned and sorted by
that key, and a cumulative sum of their sizes is computed across partitions, so no source has to fit
into one task. A source's word budget is filled with full epochs first. The remainder is sampled from
the start of the sort order, truncating at most one document.

A document's size is its word count. Null or blank text has size 0 and is never sampled. A null source
is treated as a separate source, and duplicate rows count as separate documents. The result is
deterministic for the same rows and seed. Empty input produces empty output.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.corpus import (
    WHITE_SPACE_PATTERN,
    WHITE_SPACE,
    WORD_PATTERN,
    null_to_empty,
    row_struct,
)
from tallystream.operators.ordered import Ordering, with_row_numbers
from tallystream.operators.skew import Salting
from tallystream.session import stage

_TIE_BREAK_COLUMNS = ["doc_id", "size"]


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` is either a mapping from source name to weight, which excludes unlisted sources, or a
    sequence cycled over the sources in code point order, nulls last. The mix has ``share`` times the
    corpus's word count. Each source is capped at ``max_epochs`` times its own word count, and any
    shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "A recipe needs weights and a share of 0 or more, and an epoch."
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each row.

    ``taken`` is the number of words sampled, including repeats. Per source, it sums to the rounded target.
    """
    return _allocate_words(_stage_word_counts(docs, config), config).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.expr("epochs * size + extra").alias("taken"),
        F.col("origin.source").alias("source"),
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix with the columns of ``docs``, emitting one row each time a document is sampled.

    At most one row per source has its text truncated. Documents are filtered map-side against their
    source's cutoff, so they are only shuffled if there are too many sources for Spark to broadcast.
    """
    word_counts = _stage_word_counts(docs, config)
    cutoff_candidate = F.when(
        F.col("extra") > 0, F.struct("key", F.expr("rest - before").alias("words"))
    )
    cutoffs = stage(
        _allocate_words(word_counts, config)
        .groupBy("origin")
        .agg(F.max("epochs").alias("epochs"), F.max(cutoff_candidate).alias("cut"))
    )
    keyed_docs = docs.select(row_struct(), "doc_id", *_sampling_columns(config))
    docs_with_cutoffs = Salting.measure(word_counts, ["origin"]).join(
        keyed_docs, cutoffs, "key"
    )

    repeat_count = F.expr("int(epochs) + IF(key < cut.key, 1, 0)")
    full_docs = docs_with_cutoffs.filter(F.col("row.text").rlike(WORD_PATTERN)).select(
        "row", F.explode(F.array_repeat(F.lit(0), repeat_count))
    )
    preceding_window = (
        Window.partitionBy("origin")
        .orderBy(*_TIE_BREAK_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_docs = (
        docs_with_cutoffs.filter("key = cut.key")
        .withColumn("size", word_count("row.text"))
        .withColumn(
            "room",
            F.col("cut.words")
            - F.coalesce(F.sum("size").over(preceding_window), F.lit(0)),
        )
        .filter("room > 0 AND size > 0")
        .withColumn(
            "row", F.col("row").withField("text", _truncate_words("row.text", "room"))
        )
    )
    return full_docs.select("row.*").union(boundary_docs.select("row.*"))


def word_count(text_col: str) -> Column:
    """Count the words in a text column, delimited by ASCII whitespace."""
    return F.regexp_count(null_to_empty(text_col), F.lit(WORD_PATTERN)).cast("long")


def _sampling_columns(config: MixConfig) -> list[Column]:
    """Return a null-safe source join key that sorts nulls last, and a pseudorandom sampling key."""
    return [
        F.struct(F.isnull("source").alias("unnamed"), "source").alias("origin"),
        F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("key"),
    ]


def _stage_word_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    return stage(
        docs.select(
            "doc_id", word_count("text").alias("size"), *_sampling_columns(config)
        )
    )


def _allocate_words(word_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Add the source's full ``epochs`` and each document's ``extra`` words in the final partial epoch."""
    sampling_order = Ordering(["origin"], ["key", *_TIE_BREAK_COLUMNS])
    running_totals = sampling_order.scan(
        sampling_order.split(word_counts), sums={"through": "size"}
    )
    return (
        Salting.measure(word_counts, ["origin"])
        .join(running_totals, _compute_source_budgets(word_counts, config), "key")
        .withColumn("before", F.expr("through - size"))
        .withColumn("extra", F.expr("greatest(0, least(size, rest - before))"))
    )


def _compute_source_budgets(word_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` and split it into full ``epochs`` and remaining words (``rest``).

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. For each source, assume
    all earlier ones are capped and divide the remaining words by the remaining weight. The maximum of
    these ratios is the actual number of words per unit of weight.
    """
    sources = word_counts.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = stage(
        _assign_weights(sources, config).withColumn(
            "cap", F.col("source_size") * config.max_epochs
        )
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    saturation_order = Ordering([], ["room", "origin"])
    active_sources = sources.filter("weight > 0").withColumn(
        "room", F.expr("cap / weight")
    )
    running_totals = saturation_order.scan(
        saturation_order.split(active_sources),
        sums={"caps": "cap", "weights": "weight"},
    )
    remaining_words = F.lit((total_words or 0) * float(config.share)) - F.expr(
        "caps - cap"
    )
    remaining_weight = F.greatest(
        F.lit(total_weight or 0.0) - F.expr("weights - weight"), "weight"
    )
    max_ratio_row = running_totals.agg(
        F.max(
            F.struct(
                remaining_words / remaining_weight, remaining_words, remaining_weight
            )
        )
    ).first()[0]
    _, words, weight = max_ratio_row or (0.0, 0.0, 1.0)

    return stage(
        sources.withColumn("target", F.least("cap", F.col("weight") * words / weight))
        .withColumn("budget", F.round("target").cast("long"))
        .selectExpr(
            "origin",
            "source_size",
            "target",
            "budget DIV greatest(source_size, 1) AS epochs",
            "budget % greatest(source_size, 1) AS rest",
        )
    )


def _assign_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_cases = [
            F.when(F.col("origin.source").eqNullSafe(name), float(weight))
            for name, weight in config.weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    weight_cycle = F.lit([float(weight) for weight in config.weights])
    return with_row_numbers(sources, ["origin"], "place").withColumn(
        "weight", weight_cycle[F.col("place") % len(config.weights)]
    )


def _truncate_words(text_col: str, max_words_col: str) -> Column:
    """Truncate text to the word limit in ``max_words_col``, leaving text within the limit unchanged."""
    whitespace = F.lit(WHITE_SPACE)
    max_words = F.col(max_words_col).cast("int")
    remainder = null_to_empty(
        F.get(
            F.split(
                F.ltrim(text_col, whitespace), F.lit(WHITE_SPACE_PATTERN), max_words + 1
            ),
            max_words,
        )
    )
    truncated = F.rtrim(
        F.left(text_col, F.length(text_col) - F.length(remainder)), whitespace
    )
    return F.when(remainder == "", F.col(text_col)).otherwise(truncated)
