"""Extract the main text of web pages using per-host consensus.

Scoring a page in isolation can be unreliable, e.g. when its comments are longer than its article.
Pages on the same host share templates, so each page scores its containers and votes for the
generalised tag-class path of the best one. Spark aggregates the votes by host, and a second pass
extracts each page from the container whose path has the highest vote share among the pages that
contain it. The same aggregation finds paths whose text is identical across a host's pages, such as
notices without a recognisable class, and these are removed as boilerplate.

A page with no host, or with none of its host's paths, falls back to its own scores. Null HTML, or HTML
containing only boilerplate, produces an empty string. Duplicate rows each vote and are all returned.
Other columns are ignored. Empty input produces empty output.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.batches import (
    Batches,
    as_bytes,
    batch_from_rows,
    map_batches,
    slice_text_batches,
)
from tallystream.llm.corpus import null_to_empty
from tallystream.llm.page_content import score_containers, extract_container_text
from tallystream.llm.page_tree import CONTAINER_TAGS, Element, parse_page
from tallystream.operators.skew import salted_join
from tallystream.session import stage

# Minimum number of distinct pages with identical text at a path for it to count as boilerplate.
_MIN_CONSENSUS_PAGES = 3
_HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?(?i:www\.)?([^/?#:]*)"
)

_VOTES_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "page_key": pa.int64(),
        "path": pa.int64(),
        "vote": pa.bool_(),
        "text_hash": pa.int64(),
        "page_hash": pa.int64(),
    }
)
_TEXTS_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` for each input row of ``page_id``, ``url`` and ``html``.

    Pages are never grouped by host. Each page is joined only to the consensus for its own paths,
    regardless of how many paths its host has. This shuffles the pages once, unless the consensus is
    small enough for Spark to broadcast.
    """
    keyed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        null_to_empty("html").alias("html"),
        extract_host("url").alias("host"),
        F.xxhash64("page_id", "url", "html").alias("page_key"),
    )
    pages_with_host = keyed_pages.filter("host != ''").select(
        "host", "page_key", "html"
    )
    votes = stage(map_batches(pages_with_host, _compute_batch_votes, _VOTES_SCHEMA))
    page_consensus = _get_page_consensus(votes, stage(compute_host_consensus(votes)))
    pages_with_consensus = keyed_pages.join(
        page_consensus, ["host", "page_key"], "left"
    )
    return map_batches(pages_with_consensus, _extract_batches, _TEXTS_SCHEMA)


def extract_host(url_col: str) -> Column:
    """Return the lowercase host without ``www.``, or an empty string if the URL has no host."""
    return F.lower(F.regexp_extract(null_to_empty(url_col), _HOST_PATTERN, 1))


def compute_host_consensus(votes: DataFrame) -> DataFrame:
    """Compute ``support`` for each ``host`` and ``path`` that has a vote or is ``unchanging``.

    Support is the fraction of a path's pages that voted for it, smoothed by adding one to the denominator.
    Duplicate pages all vote, but count as a single page for boilerplate detection.
    """
    distinct_page_stats = votes.groupBy("host", "path", "page_hash").agg(
        F.count("*").alias("pages"),
        F.count_if("vote").alias("votes"),
        F.min("text_hash").alias("least_hash"),
        F.max("text_hash").alias("greatest_hash"),
    )
    has_identical_text = F.min("least_hash") == F.max("greatest_hash")
    has_enough_pages = F.count("*") >= _MIN_CONSENSUS_PAGES
    return (
        distinct_page_stats.groupBy("host", "path")
        .agg(
            F.sum("pages").alias("pages"),
            F.sum("votes").alias("votes"),
            (has_identical_text & has_enough_pages).alias("unchanging"),
        )
        .filter("votes > 0 OR unchanging")
        .selectExpr("host", "path", "votes / (pages + 1) AS support", "unchanging")
    )


def _get_page_consensus(votes: DataFrame, consensus: DataFrame) -> DataFrame:
    """Collect the consensus for each page's ``paths``, keyed by ``host`` and ``page_key``.

    Pages on a host whose keys collide also get each other's paths, which doesn't affect their text.
    """
    return (
        salted_join(votes, consensus, ["host", "path"], "page_key")
        .groupBy("host", "page_key")
        .agg(F.collect_set(F.struct("path", "support", "unchanging")).alias("paths"))
    )


def _decode_html(batch: pa.RecordBatch) -> list[str]:
    """Decode the HTML, replacing invalid bytes because crawled pages are not always valid UTF-8."""
    return [page.decode(errors="replace") for page in as_bytes(batch["html"])]


def _compute_batch_votes(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, "html"):
        pages = zip(
            batch["host"].to_pylist(),
            batch["page_key"].to_pylist(),
            _decode_html(batch),
        )
        yield batch_from_rows(
            (
                (host, key, *vote)
                for host, key, page in pages
                for vote in _compute_page_votes(page)
            ),
            _VOTES_SCHEMA,
        )


def _compute_page_votes(html: str) -> Iterator[tuple[int, bool, int, int]]:
    """Yield ``(path, vote, text_hash, page_hash)`` for each path of a container or named element."""
    tree = parse_page(html)
    scores = score_containers(tree)
    if not scores:
        return
    best_container = max(scores, key=scores.get)

    subtree_hashes = defaultdict(int)
    path_hashes = defaultdict(int)
    for element, text, _ in tree.blocks:
        subtree_hashes[element] += xxhash.xxh3_64_intdigest(text.encode())
    for element in reversed(tree.elements):
        if element in subtree_hashes and not element.traits.clutter:
            subtree_hashes[element.parent] += subtree_hashes[element]
            if (
                element.parent is None
                or element.tag in CONTAINER_TAGS
                or element.traits.step != element.tag
            ):
                path_hashes[element.path] += subtree_hashes[element]
    page_hash = (
        subtree_hashes[tree.elements[0]] + subtree_hashes[best_container]
    ) % 2**63
    for path, text_hash in path_hashes.items():
        yield path, path == best_container.path, text_hash % 2**63, page_hash


def _extract_batches(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, "html"):
        pages = zip(_decode_html(batch), batch["paths"])
        texts = [_extract_page_text(page, paths.as_py() or []) for page, paths in pages]
        yield pa.record_batch(
            [batch["page_id"], batch["url"], texts], schema=_TEXTS_SCHEMA
        )


def _extract_page_text(html: str, paths: list[dict]) -> str:
    tree = parse_page(html)
    scores = score_containers(tree)
    if not scores:
        return ""
    boilerplate_paths = {entry["path"] for entry in paths if entry["unchanging"]}
    support_by_path = {entry["path"]: entry["support"] for entry in paths}

    def ranking_key(container: Element) -> tuple:
        support = support_by_path.get(container.path, 0)
        return (
            support > 0 and container.path not in boilerplate_paths,
            support,
            scores[container],
        )

    best_container = max(scores, key=ranking_key)
    if best_container.path not in boilerplate_paths:
        return extract_container_text(tree, best_container, boilerplate_paths)
    # Either the page has no article, or most pages on its host are duplicates of the same article.
    return (
        extract_container_text(tree, best_container)
        if support_by_path[best_container.path] > 0.5
        else ""
    )
