"""Exact deduplication with separate handling of heavy hitters, using only DataFrame functions.

Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. Each
group keeps the text with the most code points, breaking ties by smallest id (nulls last). If rows are
still tied, exactly one is kept.

A Misra-Gries summary finds every digest whose fraction of the rows exceeds ``support``. The group sizes
and canonical rows of these few digests are computed exactly and broadcast, so their duplicates are
resolved without a shuffle. The rest is shuffled by digest, and no shuffled group exceeds ``support``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.corpus import WHITE_SPACE, null_to_empty, row_key, row_struct
from tallystream.session import stage

DEFAULT_SUPPORT = 1e-4


def text_digest(text: str | Column) -> Column:
    """Return the SHA-256 of a text with its whitespace removed, as lowercase hex."""
    normalized = null_to_empty(text)
    for character in WHITE_SPACE:
        normalized = F.replace(normalized, F.lit(character), F.lit(""))
    return F.sha2(normalized, 256)


def mark_copies(docs: DataFrame, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Only ``doc_id`` and ``text`` are read, in a single scan, and no text is shuffled. Empty input
    produces empty output.
    """
    digests = stage(docs.select(*_dedup_columns()))
    joined = digests.join(
        F.broadcast(find_heavy_hitters(digests, support)), "text_sha256", "left"
    )

    def build_output_columns(
        canonical: Column, group_size: Column, is_kept: Column
    ) -> list[Column]:
        return [
            F.col("claim.key.doc_id").alias("doc_id"),
            canonical["key"]["doc_id"].alias("keep_id"),
            group_size.alias("group_size"),
            is_kept.alias("kept"),
            F.col("text_sha256"),
        ]

    rank_window = Window.partitionBy("text_sha256").orderBy("claim")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    broadcast_cols = build_output_columns(
        F.col("winner"), F.col("copies"), F.lit(False)
    )
    window_cols = build_output_columns(
        F.first("claim").over(group_window),
        F.coalesce("copies", F.count("*").over(group_window)),
        F.row_number().over(rank_window) == 1,
    )
    return (
        joined.filter(_is_duplicate())
        .select(broadcast_cols)
        .union(joined.filter(~_is_duplicate()).select(window_cols))
    )


def drop_copies(docs: DataFrame, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Deduplicate documents, preserving all input columns regardless of their names."""
    heavy_hitters = find_heavy_hitters(stage(docs.select(*_dedup_columns())), support)
    return (
        docs.select(row_struct(), *_dedup_columns())
        .join(F.broadcast(heavy_hitters), "text_sha256", "left")
        .filter(~_is_duplicate())
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("text_sha256").orderBy("claim")),
        )
        .filter("place = 1")
        .select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, support: float) -> DataFrame:
    """Return the exact ``copies`` and ``winner`` of each frequent digest, in at most ``1 / support`` rows.

    ``freqItems`` is Spark's Misra-Gries summary: each task keeps ``1 / support`` counters, which are
    then merged. It can return false positives, so a second pass verifies the candidates.
    """
    hashed = digests.withColumn("counter", F.xxhash64("text_sha256"))
    summary = hashed.stat.freqItems(["counter"], support)
    candidates = summary.select(F.explode("counter_freqItems").alias("counter"))
    return stage(
        hashed.join(F.broadcast(candidates), "counter", "left_semi")
        .groupBy("text_sha256")
        .agg(F.count("*").alias("copies"), F.min("claim").alias("winner"))
        .filter("copies > 1")
    )


def _dedup_columns() -> list[Column]:
    """Return the digest and sort key (``claim``) columns. Each digest keeps the row with the lowest key."""
    sort_key = F.struct(
        (-F.length(null_to_empty("text"))).alias("brevity"), row_key().alias("key")
    )
    return [text_digest("text").alias("text_sha256"), sort_key.alias("claim")]


def _is_duplicate() -> Column:
    return F.col("winner").isNotNull() & (F.col("claim") > F.col("winner"))
