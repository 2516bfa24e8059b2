"""Parse an HTML page into blocks of visible text, classified by their markup."""

import html
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

# Page zones, ordered from least to most likely to contain the main text. FURNITURE is boilerplate.
FURNITURE, BODY, MAIN, ARTICLE = range(4)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) (?:[^>]*/> | .*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Void elements, inline elements, and elements that implicitly close an open element with the same tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong sub
    sup time tt u var wbr""".split()
)
_OPTIONAL_END_TAGS = set("p li dt dd tr td th option".split())

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer menu nav select svg template".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar social sponsor sponsored subscribe""".split()
)
# Class names or ids of site headers. Matched in full so that an article's "entry-header" is excluded.
_HEADER_NAMES = {
    ("header",),
    *((word, "header") for word in ("global", "main", "site", "top")),
}
# Class name prefixes that describe a layout or a topic, as in "has-sidebar" or "tag-cookies".
_MODIFIER_WORDS = set("category has is layout no tag with without".split())


class Block(NamedTuple):
    """A block of ``text`` with its ``zone``, its enclosing ``element`` index and a ``headline`` flag."""

    text: str
    zone: int
    element: int
    headline: bool


class _Element(NamedTuple):
    """An open element. ``framed`` marks text in a header or form as boilerplate, unless a nested article resets it."""

    tag: str
    number: int
    zone: int
    framed: bool


def _infer_role(tag: str, attributes: str) -> str:
    """Return the element's effective role: ``aside`` for boilerplate, ``header``, ``main``, or else its own tag."""
    if tag in _BOILERPLATE_TAGS:
        return "aside"
    for name, *values in (
        _ATTRIBUTE_PATTERN.findall(attributes)
        if tag not in ("html", "body", "main")
        else ()
    ):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value):
            return "aside"
        if (name, value) == ("role", "main") and tag != "article":
            return "main"
        for token in value.split() if name in ("class", "id", "role") else ():
            parts = tuple(part.lower() for part in _NAME_PART_PATTERN.findall(token))
            if parts in _HEADER_NAMES:
                return "header"
            if (
                not _BOILERPLATE_WORDS.isdisjoint(parts)
                and parts[0] not in _MODIFIER_WORDS
            ):
                return "aside"
    return tag


class Page:
    """A parsed page, with ``blocks`` in document order and ``parents`` indexed by element. Tolerates malformed HTML."""

    def __init__(self, source: str):
        self.blocks: list[Block] = []
        self.parents = [0]
        self._stack = [_Element("", 0, BODY, False)]
        self._open = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        parts = _MARKUP_PATTERN.split(source.removeprefix("\N{BYTE ORDER MARK}"))
        self._add(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag and closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            self._add(text)
        self._flush()

    def _add(self, text: str) -> None:
        if text and not (
            self._stack[-1].tag in _INLINE_TAGS and self._stack[-1].zone == FURNITURE
        ):
            self._pieces.append(html.unescape(text))
            self._linked += len(text.strip()) * self._in_link

    def _flush(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            _, element_id, zone, in_header_or_form = self._stack[-1]
            is_headline = self._open["h1"] > 0
            in_header_or_form = in_header_or_form and not (is_headline and zone > BODY)
            mostly_links = (
                zone < ARTICLE and not is_headline and self._linked > 0.8 * len(text)
            )
            self.blocks.append(
                Block(
                    text,
                    FURNITURE if in_header_or_form or mostly_links else zone,
                    element_id,
                    is_headline,
                )
            )
        self._pieces, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        self._in_link |= tag == "a" and "href" in attributes.lower()
        if tag not in _INLINE_TAGS:
            self._flush()
            if tag != "br" and (
                self._stack[-1].tag == "p"
                or self._stack[-1].tag == tag
                and tag in _OPTIONAL_END_TAGS
            ):
                self._end(self._stack[-1].tag)
        if (
            tag in _VOID_TAGS
            or tag in _INLINE_TAGS
            and tag != "span"
            or tag == "svg"
            and attributes.endswith("/")
        ):
            return
        (_, parent_id, zone, in_header_or_form), role = self._stack[-1], _infer_role(
            tag, attributes
        )
        if role == "aside":
            zone = FURNITURE
        elif role == "main":
            zone, in_header_or_form = max(zone, MAIN), False
        elif role == "article" and zone != FURNITURE:
            # Treat a nested article as a comment or a teaser.
            zone = MAIN if self._open["article"] else ARTICLE
            in_header_or_form = False
        elif role in ("header", "form"):
            in_header_or_form = True
        if tag != "span" or zone == FURNITURE:
            self._stack.append(
                _Element(tag, len(self.parents), zone, in_header_or_form)
            )
            self._open[tag] += 1
            self.parents.append(parent_id)

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag not in _INLINE_TAGS:
            self._flush()
        if self._open[tag]:
            while (closed_tag := self._stack.pop().tag) != tag:
                self._open[closed_tag] -= 1
            self._open[tag] -= 1


def find_main_region(
    blocks: Sequence[Block], parents: Sequence[int], min_fraction: float
) -> list[Block]:
    """Return the blocks of the smallest element that contains the main text.

    The element must contain multiple blocks, at least ``min_fraction`` of the text, and the first headline, if any.
    """
    char_counts = [0] * len(parents)
    block_counts = [0] * len(parents)
    for block in blocks:
        char_counts[block.element] += len(block.text)
        block_counts[block.element] += 1
    headline_id = next((block.element for block in blocks if block.headline), None)
    has_headline = [
        headline_id in (None, element_id) for element_id in range(len(parents))
    ]
    for element_id in range(len(parents) - 1, 0, -1):
        char_counts[parents[element_id]] += char_counts[element_id]
        block_counts[parents[element_id]] += block_counts[element_id]
        has_headline[parents[element_id]] |= has_headline[element_id]
    candidates = (
        i
        for i, size in enumerate(char_counts)
        if size >= min_fraction * char_counts[0]
        and block_counts[i] > 1
        and has_headline[i]
    )
    subtree_ids = {max(candidates, default=0)}
    for element_id, parent_id in enumerate(parents):
        if parent_id in subtree_ids:
            subtree_ids.add(element_id)
    return [block for block in blocks if block.element in subtree_ids]
