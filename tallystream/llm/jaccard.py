"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Identical sets are deduplicated into one node, so duplicates are compared only once.
2. Similar sets are partitioned into groups of bounded size, and each group's token union is stored.
   Tokens unique to one document are excluded, since they can't contribute to any overlap.
3. The token-group matrix is stored as an inverted index of rare tokens only: any two sets that meet
   the threshold must share a rare token. Boilerplate therefore produces no candidate pairs.
4. A query's overlap with a group's union is an upper bound on its overlap with each member. Exact
   overlaps are computed, by matrix multiplication, only if that bound meets the threshold.
5. Each task emits link counts and a spanning forest, from which connected components are computed.

Matches per document are not capped. Counting the links in a cluster of ``m`` distinct near-duplicates
therefore takes ``(m / group_size) ** 2`` matrix products. If only components are needed, the cluster is
first connected through one of its groups in linear time, which avoids comparing its groups pairwise.

Text that is null or has no words has an empty set and no links. Duplicate rows count as separate
documents, null ids sort last, and other columns are ignored or passed through. Empty input produces
empty output.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm import token_groups
from tallystream.llm.batches import map_batches
from tallystream.llm.corpus import row_key, row_struct
from tallystream.llm.shingles import DEFAULT_CHUNK_BYTES, build_shingle_sets
from tallystream.operators.components import component_roots
from tallystream.operators.skew import salted_join, salted_many_to_many_join
from tallystream.session import stage

# A rare token shared by more than this many groups indicates a large cluster of near-duplicates.
_FREQUENT_TOKEN_THRESHOLD = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking sets of ``width``-word shingles with Jaccard similarity >= ``threshold``.

    ``group_size`` and ``chunk_bytes`` size the units of work and don't affect the result.
    """

    width: int = 5
    threshold: float = 0.75
    group_size: int = token_groups.DEFAULT_GROUP_SIZE
    chunk_bytes: int = DEFAULT_CHUNK_BYTES

    def __post_init__(self):
        if self.width < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]."
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each row.

    ``component_id`` is the smallest id in the row's connected component. ``n_links``, included when
    ``count_links`` is set, is the number of other rows directly linked to the row.
    """
    columns = [
        "key.doc_id AS doc_id",
        "size AS n_shingles",
        "root.doc_id AS component_id",
    ]
    return _find_components(docs, similarity, count_links).selectExpr(
        columns + ["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns."""
    components = _find_components(docs, similarity, count_links=False)
    duplicate_keys = stage(components.filter("key != root").select("key").distinct())
    return (
        docs.select(row_struct(), row_key().alias("key"))
        .join(duplicate_keys, "key", "left_anti")
        .withColumn(
            "repeat", F.row_number().over(Window.partitionBy("key").orderBy("key"))
        )
        .filter("repeat = 1")
        .select("row.*")
    )


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    shingle_sets = build_shingle_sets(
        docs, similarity.width, similarity.fraction, similarity.chunk_bytes
    )
    candidate_sets = shingle_sets.filter("fingerprint IS NOT NULL")
    shared_columns = [
        F.first(column).alias(column) for column in ("size", "pivot", "tokens")
    ]
    nodes = candidate_sets.groupBy("fingerprint").agg(
        F.min("key").alias("node"), F.count("*").alias("copies"), *shared_columns
    )
    groups = _group_nodes(nodes, similarity)
    large_components = (
        None if count_links else _find_large_components(groups, similarity)
    )
    if large_components is not None:
        groups = _group_nodes(
            _assign_component_pivots(nodes, large_components), similarity
        )

    links = _open(
        _cross_group_comparisons(_find_candidate_pairs(groups), groups).union(
            _within_group_comparisons(groups)
        ),
        similarity,
    )
    edges = links.select("node", "anchor")
    node_components = (
        groups.select(F.inline("members"))
        .join(
            component_roots(
                edges if large_components is None else edges.union(large_components)
            ),
            "node",
            "left",
        )
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .selectExpr(
            "fingerprint",
            "coalesce(root, node) AS root",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    doc_components = salted_join(
        candidate_sets.select("fingerprint", "key", "size"),
        node_components,
        ["fingerprint"],
        "key",
    )
    singletons = shingle_sets.filter("fingerprint IS NULL").selectExpr(
        "key", "size", "key AS root", "0 AS n_links"
    )
    return doc_components.drop("fingerprint").unionByName(singletons)


def _group_nodes(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Group nodes, using range partitioning to split large pivots and co-locate sets of similar size.

    Groups with the same negative pivot are known to be connected and share a ``family`` value. Every
    other group gets a unique ``family``.
    """
    sort_columns = ["pivot", "size", "fingerprint"]
    sorted_nodes = nodes.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    build_groups = partial(
        token_groups.build_groups, similarity.fraction, similarity.group_size
    )
    groups = stage(map_batches(sorted_nodes, build_groups, token_groups.GROUPS_SCHEMA))
    return groups.withColumn(
        "family", F.expr("IF(pivot < 0, binary(string(pivot)), group)")
    )


def _build_inverted_index(groups: DataFrame) -> DataFrame:
    """Build the inverted index, with one row per group and rare token."""
    entries = F.inline(F.arrays_zip("rare_tokens", "reaches")).alias("token", "reach")
    return groups.select(
        "group", "family", F.size("members").alias("sets"), "smallest", entries
    )


def _find_candidate_pairs(groups: DataFrame) -> DataFrame:
    """Find group pairs that differ in ``family``, share a rare token and pass its ``reach`` size filter."""
    inverted_index = _build_inverted_index(groups)
    # For the smaller set of a pair, a token's reach must be at least the set's size. Few tokens qualify.
    smaller_side = (
        inverted_index.filter("reach >= smallest")
        .groupBy("token", F.col("family").alias("partners"))
        .agg(
            F.min("smallest").alias("their_smallest"),
            F.max("reach").alias("their_reach"),
        )
    )
    return (
        salted_many_to_many_join(
            inverted_index, smaller_side, ["token"], "group", "partners"
        )
        .filter(
            "family != partners AND their_smallest <= reach AND smallest <= their_reach"
        )
        .select("group", "partners")
        .distinct()
        .join(groups.selectExpr("family AS partners", "group AS partner"), "partners")
        .selectExpr("least(group, partner) AS one", "greatest(group, partner) AS other")
        .distinct()
    )


def _find_large_components(
    groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame | None:
    """Return ``node`` and ``root`` for sets linked via each frequent token's largest group, if any."""
    inverted_index = _build_inverted_index(groups)
    frequent_tokens = stage(
        inverted_index.groupBy("token")
        .agg(
            F.count("*").alias("groups"),
            F.max(F.struct("sets", "group")).alias("leader"),
        )
        .filter(F.col("groups") > _FREQUENT_TOKEN_THRESHOLD)
    )
    if frequent_tokens.isEmpty():
        return None
    pairs = salted_join(inverted_index, frequent_tokens, ["token"], "group").selectExpr(
        "group AS one", "leader.group AS other"
    )
    links = _open(
        _cross_group_comparisons(pairs.filter("one != other").distinct(), groups),
        similarity,
    )
    return component_roots(links.select("node", "anchor"))


def _assign_component_pivots(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Assign the nodes of each component a negative pivot derived from its root."""
    pivot = F.when(F.isnull("root"), F.col("pivot")).otherwise(
        F.xxhash64("root").bitwiseOR(-(2**63))
    )
    return (
        nodes.join(components, "node", "left").withColumn("pivot", pivot).drop("root")
    )


def _cross_group_comparisons(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each pair to its group data, with ``one`` as ``queries`` and ``other`` as ``target``."""
    return (
        pairs.join(
            groups.select(F.col("group").alias("one"), _group_struct("queries")), "one"
        )
        .join(
            groups.select(F.col("group").alias("other"), _group_struct("target")),
            "other",
        )
        .select("queries", "target")
    )


def _within_group_comparisons(groups: DataFrame) -> DataFrame:
    return groups.filter(F.size("members") > 1).select(
        _group_struct("queries"), F.lit(None).alias("target")
    )


def _group_struct(name: str) -> Column:
    return F.struct("members", "union", "bits").alias(name)


def _open(visits: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    compare_groups = partial(token_groups.open_groups, similarity.fraction)
    return stage(map_batches(visits, compare_groups, token_groups.LINKS_SCHEMA))
