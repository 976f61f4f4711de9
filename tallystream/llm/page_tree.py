"""Parse a web page into text blocks and a tree of block-level elements.

Malformed HTML is handled as in browsers wherever it affects the text: paragraphs, list items and cells
close implicitly, unmatched end tags are ignored, and script content is not parsed as markup. The parser
is iterative, so nesting depth is unlimited.
"""

import functools
import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# Block-level HTML elements: containers that can hold an article, and elements that form its text.
CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup legend li"
        " menu ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
# Elements with no text of their own, and elements whose text is skipped because it is not prose.
_EMPTY_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open tags it implicitly closes and the tags that bound its scope.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Tags, and keywords in classes, ids and roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
# Layout wrappers are often named after one of their parts, as in "layout-sidebar" or "sticky-footer".
_LAYOUT_WORDS = frozenset(
    "foot footer menu menubar nav navbar navigation sidebar toolbar topbar widget".split()
)
_BOILERPLATE_WORDS = (
    _ADVERT_WORDS
    | _LAYOUT_WORDS
    | frozenset(
        "alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent"
        " contentinfo cookie cookies copyright dialog discussion disqus gdpr login masthead modal"
        " newsletter notice pager pagination popup recommended related replies reply respond search"
        " share sharing signup social subscribe".split()
    )
)
# Tags that may wrap a whole page, regardless of their class or id.
_WRAPPER_TAGS = frozenset("article div form section".split())
# State and topic classes, which vary between pages that share a template.
_IGNORED_CLASS = re.compile(
    r"(?:has|is|no|with|category|tag|topic|lang)[-_].*|active|current|odd|even"
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"""|(script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^>]*+(?<=[\s"']/)>)"""
    r"(?:[^<]++|<(?!/\1[\s>]))*+(?:<[^>]*+>?)?"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|hidden|id|itemprop|role|style", re.IGNORECASE)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class TagFeatures(NamedTuple):
    """Features of a start tag. ``step`` is its path segment: the tag plus normalized id and classes."""

    step: str
    clutter: bool
    advert: bool
    layout: bool
    header: bool
    hidden: bool
    article: bool


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``path`` is a hash of the path segments from the root to the element."""

    tag: str
    traits: TagFeatures
    parent: "Element | None"
    path: int
    bare_children: int = 0


class Block(NamedTuple):
    """The text between block-level tags. ``prose`` is its ratio of non-link text."""

    element: Element
    text: str
    prose: float


@dataclass
class PageTree:
    """Elements and text blocks in document order. The root is first and parents precede children."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def parse_page(markup: str) -> PageTree:
    """Parse an HTML page, decoding entities and collapsing whitespace within each block."""
    parser = _PageParser()
    parts = _MARKUP.split(markup.removeprefix("\ufeff"))
    parser.text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    if not _has_landmark(parser.tree):
        _unflag_content_wrappers(parser.tree)
    return parser.tree


def _has_landmark(tree: PageTree) -> bool:
    """Return whether a visible ``main``, article or ``h1`` exists outside boilerplate and headers."""
    content_elements = {None}
    for element in tree.elements:
        traits = element.traits
        if element.parent in content_elements and not (
            traits.clutter or traits.header or traits.hidden
        ):
            if traits.article or element.tag in ("main", "h1"):
                return True
            content_elements.add(element)
    return False


def _unflag_content_wrappers(tree: PageTree) -> None:
    """Clear the boilerplate flag on layout wrappers with a headline and most of the page's prose."""
    prose_chars = Counter()
    with_headline = set()
    wrappers = []
    for element, text, prose_ratio in tree.blocks:
        if element.tag == "h1":
            with_headline.add(element)
        else:
            prose_chars[element] += len(text) * prose_ratio
    for element in reversed(tree.elements):
        traits = element.traits
        if (
            traits.hidden
            or traits.clutter
            and not (traits.layout and element in with_headline)
        ):
            continue
        prose_chars[element.parent] += prose_chars[element]
        if element in with_headline:
            with_headline.add(element.parent)
        if traits.clutter:
            wrappers.append(element)
    for element in wrappers:
        if 2 * prose_chars[element] > prose_chars[tree.elements[0]]:
            element.traits = element.traits._replace(clutter=False)


class _PageParser:
    """HTML parser with separate block and inline stacks, so a misplaced inline tag cannot close a block."""

    def __init__(self):
        root = Element("body", _parse_tag_features("body", ""), None, 0)
        self.tree = PageTree([root])
        self._open = [root]
        self._depths: dict[str, list[int]] = {}
        # Stack of open inline elements: (tag, block depth, is skipped, is deferred, is in a link).
        self._inline = [("", 0, False, False, False)]
        self._inline_tags = Counter()
        self._landmarks = set()
        # Suspected inline boilerplate is deferred here and kept only if the sentence continues after it.
        self._doubted = []
        self._run = []
        self._linked = 0
        self._line_is_empty = False

    def text(self, text: str) -> None:
        _, _, skipped, deferred, in_link = self._inline[-1]
        if skipped or not text:
            return
        decoded = _decode_entities(text) if "&" in text else text
        if deferred:
            self._doubted.append(decoded)
            return
        if self._doubted:
            self._settle_doubt(decoded)
        self._run.append(decoded)
        self._linked += len(text.strip()) * in_link
        self._line_is_empty &= text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, _parse_tag_features(tag, attributes))
            if tag == "main" or tag == "h1" and self._depths.get("article"):
                self._clear_wrappers(tag)
            elif tag == "h1" and not self._depths.get("header"):
                self._landmarks.add(tag)
        elif tag == "hr" or tag == "br" and self._line_is_empty:
            self.end_block()
        elif tag == "br":
            self._run.append(" ")
            self._doubted.clear()
            self._line_is_empty = True
        elif tag not in _EMPTY_TAGS and (tag == "a" or not attributes.endswith("/")):
            traits, (_, _, skipped, deferred, in_link) = (
                _parse_tag_features(tag, attributes),
                self._inline[-1],
            )
            is_boilerplate = self._is_inline_clutter(traits)
            skipped = (
                skipped
                or tag in _SKIPPED_TAGS
                or traits.hidden
                or is_boilerplate
                and traits.advert
            )
            in_link = in_link or tag == "a" and "href" in attributes.lower()
            self._inline.append(
                (tag, len(self._open), skipped, deferred or is_boilerplate, in_link)
            )
            self._inline_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            if depths := self._depths.get(tag):
                self._close_from(depths[-1])
        elif self._inline_tags[tag]:
            while self._close_inline() != tag:
                pass

    def end_block(self) -> None:
        self._doubted.clear()
        if self._run:
            if text := _normalize_whitespace("".join(self._run)):
                prose_ratio = max(0.0, 1 - self._linked / len(text))
                self.tree.blocks.append(Block(self._open[-1], text, prose_ratio))
            self._run, self._linked, self._line_is_empty = [], 0, False

    def _start_block(self, tag: str, traits: TagFeatures) -> None:
        self.end_block()
        if (
            self._open[-1].tag == "p"
            or self._open[-1].tag in HEADING_TAGS
            and tag != "div"
        ):
            self._close_from(len(self._open) - 1)
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._deepest, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)

        parent, segment = self._open[-1], traits.step
        if segment in ("div", "td"):
            # Layout elements with no id or class are distinguished by their position among siblings.
            parent.bare_children += 1
            segment = f"{segment}:{parent.bare_children}"
        path = xxhash.xxh3_64_intdigest(segment.encode(), parent.path) >> 1
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(Element(tag, traits, parent, path))
        self.tree.elements.append(self._open[-1])

    def _clear_wrappers(self, landmark: str) -> None:
        """Unflag non-ad wrappers of the first ``main``, or of an article with the page's first headline."""
        if landmark not in self._landmarks:
            self._landmarks.add(landmark)
            for element in self._open:
                if element.traits.clutter and element.tag in _WRAPPER_TAGS:
                    element.traits = element.traits._replace(
                        clutter=element.traits.advert
                    )

    def _is_inline_clutter(self, traits: TagFeatures) -> bool:
        """Return whether an inline element is boilerplate: never in code, and only ads mid-sentence."""
        if not traits.clutter or self._depths.get("pre") or self._inline_tags["code"]:
            return False
        in_text = self._run and self._open[-1].tag not in CONTAINER_TAGS
        last_char = self._run[-1].rstrip()[-1:] if in_text else ""
        return traits.advert or not (last_char.isalnum() or last_char == ",")

    def _settle_doubt(self, next_text: str) -> None:
        first_char = next_text.lstrip()[:1]
        if not first_char:
            self._doubted.append(next_text)
            return
        if first_char.islower() or first_char in ",;'’":
            self._run += self._doubted
        self._doubted.clear()

    def _deepest(self, tags: tuple[str, ...]) -> int:
        return max((self._depths.get(tag) or [0])[-1] for tag in tags)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        while self._inline[-1][1] > depth:
            self._close_inline()

    def _close_inline(self) -> str:
        tag = self._inline.pop()[0]
        self._inline_tags[tag] -= 1
        return tag


def _normalize_whitespace(text: str) -> str:
    """Collapse whitespace. Space is the only printable whitespace, so most texts can skip the split."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _decode_entities(text: str) -> str:
    return html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))


def _parse_tag_features(tag: str, attributes: str) -> TagFeatures:
    if not (attributes and _RELEVANT_ATTRIBUTE.search(attributes)):
        return _build_tag_features(tag, "", "", False)
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or "style" in values
        and _INVISIBLE.search(values["style"]) is not None
    )
    # Ignore heading and paragraph ids, which are anchors generated from their text.
    element_id = values.get("id", "") if tag != "p" and tag not in HEADING_TAGS else ""
    roles = f"{values.get('role', '')} {values.get('itemprop', '')}"
    return _build_tag_features(
        tag, f"{values.get('class', '')} {element_id}", roles, hidden
    )


@functools.lru_cache(maxsize=2**14)
def _build_tag_features(tag: str, names: str, roles: str, hidden: bool) -> TagFeatures:
    stable_names = [
        name for name in names.split() if not _IGNORED_CLASS.fullmatch(name)
    ]
    custom_tag = [tag] if "-" in tag else []
    words = {
        word.lower()
        for name in [*stable_names, *custom_tag, *roles.split()]
        for word in _tokenize_name(name)
    }
    normalized = {
        "-".join(_tokenize_name(name)).lower() or name
        for name in stable_names
        if not name.isdigit()
    }
    return TagFeatures(
        step=".".join([tag, *sorted(normalized)]),
        clutter=tag in _BOILERPLATE_TAGS
        or tag != "main"
        and not words.isdisjoint(_BOILERPLATE_WORDS),
        advert=not words.isdisjoint(_ADVERT_WORDS),
        layout=tag in _WRAPPER_TAGS and words & _BOILERPLATE_WORDS <= _LAYOUT_WORDS,
        header=tag == "header" or tag in CONTAINER_TAGS and "header" in words,
        hidden=hidden,
        article=tag == "article" or "article" in roles,
    )


def _tokenize_name(name: str) -> list[str]:
    """Split a class or id into words, dropping numbers and auto-generated parts."""
    parts = (
        re.fullmatch(r"([A-Za-z]+)\d*", part) for part in re.split(r"[-_:.]", name)
    )
    return [
        word
        for part in parts
        if part
        for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", part[1])
    ]
