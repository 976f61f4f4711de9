"""Group similar token sets and find Jaccard matches within and between groups.

Each group is stored as one row with the sorted ``union`` of its members' shared tokens and a
member-by-token bit matrix. Near-duplicates therefore take little more space than a single set.
"""

import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallystream.llm.batches import Batches, batch_from_rows, slice_text_batches
from tallystream.llm.shingles import KEY

DEFAULT_GROUP_SIZE = 512

# Per-group limits on total member tokens and bit matrix size. Single-member groups are exempt.
_MAX_TOKENS = 2**20
_MAX_BITS = 2**22
_GROUPS_PER_BATCH = 64

_MEMBER = pa.struct(
    {"node": KEY, "fingerprint": pa.binary(), "size": pa.int64(), "copies": pa.int64()}
)
GROUPS_SCHEMA = pa.schema(
    {
        "group": pa.binary(),
        "pivot": pa.int64(),
        "members": pa.list_(_MEMBER),
        "union": pa.binary(),
        "bits": pa.binary(),
        "smallest": pa.int64(),
        "rare_tokens": pa.list_(pa.int64()),
        "reaches": pa.list_(pa.int64()),
    }
)
LINKS_SCHEMA = pa.schema({"node": KEY, "anchor": KEY, "links": pa.int64()})


def build_groups(threshold: Fraction, group_size: int, batches: Batches) -> Batches:
    """Pack sets presorted by pivot into size-limited ``GROUPS_SCHEMA`` rows, each with a single pivot."""
    groups = (
        group
        for run in _iter_member_runs(batches, group_size)
        for group in _encode_groups(run, threshold)
    )
    while rows := list(itertools.islice(groups, _GROUPS_PER_BATCH)):
        yield batch_from_rows(rows, GROUPS_SCHEMA)


def open_groups(threshold: Fraction, batches: Batches) -> Batches:
    """Match the members of ``queries`` against ``target``, or against each other if ``target`` is null.

    Links are aggregated rather than emitted as pairs. Each linked member gets one ``LINKS_SCHEMA`` row
    with its linked document count and an ``anchor``, the root of its connected component in these links.
    """
    for batch in batches:
        rows = []
        for queries, target in zip(batch["queries"], batch["target"]):
            rows += _find_links(queries.as_py(), target.as_py(), threshold)
        yield batch_from_rows(rows, LINKS_SCHEMA)


def _iter_member_runs(batches: Batches, group_size: int) -> Iterator[list[dict]]:
    run, token_count = [], 0
    for batch in slice_text_batches(batches, "tokens"):
        for member in batch.to_pylist():
            is_full = (
                len(run) == group_size or token_count + member["size"] > _MAX_TOKENS
            )
            if run and (is_full or member["pivot"] != run[0]["pivot"]):
                yield run
                run, token_count = [], 0
            run.append(member)
            token_count += member["size"]
    if run:
        yield run


def _encode_groups(members: list[dict], threshold: Fraction) -> Iterator[tuple]:
    """Encode members as one group, splitting recursively if the bit matrix would exceed ``_MAX_BITS``."""
    token_sets = [np.frombuffer(member["tokens"], np.int64) for member in members]
    union, columns = np.unique(np.concatenate(token_sets), return_inverse=True)
    if len(members) > 1 and len(members) * len(union) > _MAX_BITS:
        yield from _encode_groups(members[: len(members) // 2], threshold)
        yield from _encode_groups(members[len(members) // 2 :], threshold)
        return

    lengths = np.array([len(tokens) for tokens in token_sets])
    sizes = np.array([member["size"] for member in members])
    rows = np.repeat(np.arange(len(members)), lengths)
    membership = np.zeros((len(members), len(union)), bool)
    membership[rows, columns] = True

    # Positional filter: two sets can overlap only in their rarest common token and the tokens after it.
    # For each token, compute the largest matching set size that could still meet the threshold.
    numerator, denominator = threshold.as_integer_ratio()
    suffix_lengths = np.cumsum(lengths)[rows] - np.arange(len(rows))
    size_bounds = suffix_lengths * (numerator + denominator) // numerator - sizes[rows]
    in_prefix = size_bounds * denominator >= sizes[rows] * numerator
    max_match_sizes = np.zeros(len(union), np.int64)
    np.maximum.at(max_match_sizes, columns[in_prefix], size_bounds[in_prefix])
    yield (
        members[0]["fingerprint"],
        members[0]["pivot"],
        members,
        union.tobytes(),
        np.packbits(membership).tobytes(),
        sizes.min(),
        union[max_match_sizes > 0],
        max_match_sizes[max_match_sizes > 0],
    )


class _Group:
    """A decoded group row."""

    def __init__(self, row: dict):
        self.nodes = [member["node"] for member in row["members"]]
        self.sizes = np.array([member["size"] for member in row["members"]])
        self.copies = np.array([member["copies"] for member in row["members"]])
        self.union = np.frombuffer(row["union"], np.int64)
        self._bits = np.frombuffer(row["bits"], np.uint8)

    def open(self, columns: np.ndarray) -> np.ndarray:
        """Unpack the membership matrix and return the selected token columns."""
        shape = len(self.nodes), len(self.union)
        return np.unpackbits(self._bits, count=shape[0] * shape[1]).reshape(shape)[
            :, columns
        ]


def _find_links(
    query_row: dict, target_row: dict | None, threshold: Fraction
) -> Iterator[tuple]:
    queries = _Group(query_row)
    target = queries if target_row is None else _Group(target_row)
    positions = np.minimum(
        np.searchsorted(target.union, queries.union), len(target.union) - 1
    )
    in_union = target.union[positions] == queries.union
    query_matrix = queries.open(in_union)

    # Prune with an upper bound on similarity, using the target's union and its smallest member size.
    max_overlap = query_matrix.sum(axis=1, dtype=np.int64)
    is_candidate = _meets_jaccard_threshold(
        max_overlap,
        queries.sizes,
        np.maximum(max_overlap, target.sizes.min()),
        threshold,
    )
    if not is_candidate.any():
        return

    exact_dtype = np.float32 if max_overlap.max() < 2**24 else np.float64
    overlaps = (
        query_matrix[is_candidate].astype(exact_dtype)
        @ target.open(positions[in_union]).astype(exact_dtype).T
    )
    adjacency = np.zeros((len(queries.nodes), len(target.nodes)), bool)
    adjacency[is_candidate] = _meets_jaccard_threshold(
        overlaps.astype(np.int64),
        queries.sizes[is_candidate, None],
        target.sizes,
        threshold,
    )
    if target is queries:
        np.fill_diagonal(adjacency, True)
        sides = [
            (
                queries,
                _find_component_roots(adjacency)[0],
                adjacency @ queries.copies - queries.copies,
            )
        ]
    else:
        query_roots, target_roots = _find_component_roots(adjacency)
        sides = [
            (queries, query_roots, adjacency @ target.copies),
            (target, target_roots, queries.copies @ adjacency),
        ]
    for group, roots, link_counts in sides:
        for i in np.flatnonzero(link_counts):
            yield group.nodes[i], queries.nodes[roots[i]], link_counts[i]


def _meets_jaccard_threshold(
    overlap: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, threshold: Fraction
):
    """Check whether Jaccard similarity is at least ``threshold``, using exact integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size_a + size_b - overlap) * threshold.numerator
    )


def _find_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the lowest row index in its connected component."""
    sentinel = len(adjacency)
    row_roots = np.arange(len(adjacency))
    while True:
        column_roots = np.where(adjacency, row_roots[:, None], sentinel).min(axis=0)
        new_roots = np.minimum(
            row_roots, np.where(adjacency, column_roots, sentinel).min(axis=1)
        )
        if np.array_equal(new_roots, row_roots):
            return row_roots, column_roots
        row_roots = new_roots[new_roots]
