"""Score the containers of a page and extract the text of a selected container."""

import math
from collections import Counter, defaultdict
from collections.abc import Set

from tallystream.llm.page_tree import CONTAINER_TAGS, HEADING_TAGS, Element, PageTree

# Weights for propagating scores to a container from its top child and from its other children.
# Children with the same path, such as the sections of an article, are scored as one group.
_TOP_CHILD_WEIGHT = 0.7
_OTHER_CHILDREN_WEIGHT = 0.2
# Multiplier for being an article or containing the headline. Offsets one level of score decay.
_BOOST = 1.5
_BOILERPLATE_WEIGHT = 0.02
# A list or container with a lower ratio of non-link text is treated as a menu.
_MIN_PROSE_RATIO = 0.25
_MENU_TAGS = CONTAINER_TAGS - {"td"} | {"ul", "ol"}


def score_containers(tree: PageTree) -> dict[Element, float]:
    """Return a main-content score for each container with non-link text, including the root."""
    own_scores = Counter()
    block_counts = Counter()
    child_scores = defaultdict(lambda: defaultdict(list))
    for element, text, prose_ratio in tree.blocks:
        own_scores[element] += len(text) * prose_ratio
        block_counts[element] += 1

    with_headline, raw_scores = set(), {}
    for element in reversed(tree.elements):
        score = raw_scores[element] = own_scores[element] + _aggregate_child_scores(
            child_scores.get(element)
        )
        parent, traits = element.parent, element.traits
        if parent is None or traits.clutter or traits.hidden:
            continue
        block_counts[parent] += block_counts[element]
        is_text_element = element.tag not in CONTAINER_TAGS
        if (
            element.tag == "h1"
            and score
            or element in with_headline
            and (traits.header or is_text_element)
        ):
            with_headline.add(parent)
        if is_text_element:
            own_scores[parent] += score
        elif score and not traits.header:
            is_record = element.tag != "section" and block_counts[element] > 1
            child_scores[parent][element.path].append((score, is_record))

    scores, weights = {}, {None: 1.0}
    for element in tree.elements:
        traits = element.traits
        # Boilerplate is never the article, but a form or a misnamed wrapper may contain it.
        penalized = traits.clutter or traits.header
        weights[element] = (
            0.0
            if traits.hidden
            else weights[element.parent] * _BOILERPLATE_WEIGHT**penalized
        )
        if element.parent is None:
            scores[element] = raw_scores[element]
        elif element.tag in CONTAINER_TAGS and not penalized:
            boost = _BOOST ** (traits.article + (element in with_headline))
            scores[element] = raw_scores[element] * boost * weights[element]
    return {element: score for element, score in scores.items() if score > 0}


def extract_container_text(
    tree: PageTree, container: Element, template_paths: Set[int] = frozenset()
) -> str:
    """Return the text blocks of a container and its same-path siblings, joined by blank lines.

    Excludes boilerplate, menus, elements at ``template_paths``, and header text other than headings.
    """
    total_chars, prose_chars = Counter(), Counter()
    for block in tree.blocks:
        total_chars[block.element] += len(block.text)
        prose_chars[block.element] += len(block.text) * block.prose
    for element in reversed(tree.elements):
        total_chars[element.parent] += total_chars[element]
        prose_chars[element.parent] += prose_chars[element]

    # Maps each included element to whether it is inside a header.
    included: dict[Element, bool] = {}
    for element in tree.elements:
        traits = element.traits
        if element.path == container.path and element.parent is container.parent:
            if not (traits.hidden or traits.clutter):
                included[element] = False
        elif element.parent in included and not (
            traits.clutter
            or traits.hidden
            or element.path in template_paths
            or (traits.header and container.parent is None)
            or (
                element.tag in _MENU_TAGS
                and prose_chars[element] < _MIN_PROSE_RATIO * total_chars[element]
            )
        ):
            included[element] = included[element.parent] or traits.header
    return "\n\n".join(
        text
        for element, text, _ in tree.blocks
        if element in included
        and (not included[element] or element.tag in HEADING_TAGS)
    )


def _aggregate_child_scores(
    children_by_path: dict[int, list[tuple[float, bool]]] | None,
) -> float:
    if not children_by_path:
        return 0.0
    groups = [
        (_combine_sibling_scores(group), len(group))
        for group in children_by_path.values()
    ]
    top_score, top_count = max(groups)
    other_total = sum(score for score, _ in groups) - top_score
    return (
        top_score * (1 if top_count > 1 else _TOP_CHILD_WEIGHT)
        + other_total * _OTHER_CHILDREN_WEIGHT
    )


def _combine_sibling_scores(siblings: list[tuple[float, bool]]) -> float:
    """Sum sibling scores, or take their L2 norm if all are records such as comments or teasers."""
    scores, record_flags = zip(*siblings)
    return math.hypot(*scores) if all(record_flags) else sum(scores)
