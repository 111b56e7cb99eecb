"""Main text extraction from web pages by scoring each page's DOM tree.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors with decreasing
weight. A container's score is discounted by its link density. The highest-scoring container is kept, along with any
siblings that also score well or are plain prose. Elements whose tag or attributes identify them as boilerplate
(menus, adverts, comments and so on) are not scored and are excluded wherever they appear.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartwake.llm.arrays import map_text_blocks
from cartwake.llm.frames import with_struct_fields

# HTML tag categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = set(
    "p pre h1 h2 h3 h4 h5 h6 li dt dd caption figcaption address summary".split()
)
_PROSE_TAGS = _PARAGRAPH_TAGS | set(
    "ul ol dl blockquote table figure hgroup header".split()
)
_BOILERPLATE_TAGS = set("nav header footer aside form menu dialog".split())
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | set("article main section div center details fieldset tr td th hr".split())
)
_IGNORED_TAGS = set(
    "noscript template svg canvas iframe object video audio button select".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    "a": {"a"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate or content.
_BOILERPLATE_KEYWORDS = _BOILERPLATE_TAGS | set(
    """ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disclaimer disqus foot gdpr login masthead modal navbar
    navigation newsletter notice pager pagination popup promo related replies reply search share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_KEYWORDS = set("article content entry main post story text".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Unterminated markup matches to the end of the page, which avoids backtracking and keeps scanning linear for any input.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea)(?=[\s>]).*?(?:</(?P=raw)[^>]*>?|\Z)
    | <(?P<ends>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)\s*(?:=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python raises an error when parsing an integer with thousands of digits.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,}")

_ANCESTOR_WEIGHTS = (1, 0.4, 0.16, 0.1, 0.08)
_FULL_PARAGRAPH_CHARS = 25
_CONTENT_BONUS = 3
# Minimum sibling score, clamped to between a fifth and a half of the best container's score.
_SIBLING_SCORE_THRESHOLD = 10


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    classes: str = ""
    unseen: bool = False
    furniture: bool = False
    content: bool = False
    titled: bool = False
    kept: bool = False
    all_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    @property
    def score(self) -> float:
        return (
            self.points
            * (1 - self.link_density)
            * (_CONTENT_BONUS if self.content else 1)
        )


class _Page:
    """A parsed page: ``elements`` in pre-order, and ``blocks`` as (containing element, text) in document order."""

    def __init__(self, html: str) -> None:
        self.elements = [_Element("body")]
        self.blocks: list[tuple[_Element, str]] = []
        self._open, self._open_blocks, self._open_tags = (
            self.elements[:],
            self.elements[:],
            defaultdict(int),
        )
        self._pieces: list[str] = []
        self._link_chars, self._after_break = 0, False
        offset = int(html.startswith("\N{BYTE ORDER MARK}"))
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[offset : markup.start()])
            offset = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag and not markup["ends"]:
                self._start(tag, markup["attributes"])
            if tag and (
                markup["ends"]
                or (tag in _IGNORED_TAGS and markup["attributes"].endswith("/"))
            ):
                self._end(tag)
        self._add_text(html[offset:])
        self._end_block()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if self._open[-1].unseen == self._open_blocks[-1].unseen:
            if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
                self._end_block()
            if tag in _BLOCK_TAGS and self._open_blocks[-1].tag == "p":
                self._end("p")
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        while self._open[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._end(self._open[-1].tag)
        element = self._classified(tag, raw_attributes)
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS and not element.parent.unseen:
            self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, and its open descendants. Unmatched end tags are ignored."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].unseen:
            self._pieces.append(
                text := unescape(_OVERSIZED_CHARREF_PATTERN.sub("&#0", text))
            )
            self._after_break &= text.isspace()
            if self._open_tags["a"]:
                self._link_chars += len(text.strip())

    def _classified(self, tag: str, raw_attributes: str) -> _Element:
        attributes = {
            name.lower(): value
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        names = (
            " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        tokens = {tag, *map(str.lower, _NAME_TOKEN_PATTERN.findall(names))}
        # An article's header contains its headline, so only the page header counts as boilerplate.
        is_boilerplate = not _BOILERPLATE_KEYWORDS.isdisjoint(
            tokens - {"header"} if self._open_tags["article"] else tokens
        )
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
        )
        is_ignored = (
            self._open[-1].unseen
            or tag in _IGNORED_TAGS
            or is_hidden
            or (is_boilerplate and tag not in _BLOCK_TAGS)
        )
        is_content = not _CONTENT_KEYWORDS.isdisjoint(tokens)
        classes = attributes.get("class", "")
        has_title = tag in ("h1", "main")
        return _Element(
            tag,
            self._open[-1],
            classes,
            is_ignored,
            is_boilerplate,
            is_content,
            has_title,
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open_blocks[-1]
            self.blocks.append((element, text))
            element.chars += len(text)
            element.link_chars += min(self._link_chars, len(text))
            element.all_chars = (
                0 if element.tag == "h1" else element.chars - element.link_chars
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _compute_text_stats(page: _Page) -> None:
    """Resolve the boilerplate flags and aggregate non-boilerplate character counts up the tree.

    An element with a title and most of the page's other text is treated as an article wrapper, regardless of its
    tag or attributes.
    """
    root, *elements = page.elements
    for element in reversed(elements):
        element.parent.all_chars += element.all_chars
        element.parent.titled |= element.titled
    for element in elements:
        is_wrapper = element.titled and 2 * element.all_chars > root.all_chars
        element.furniture = element.parent.furniture or (
            element.furniture and not is_wrapper
        )
    for element in reversed(elements):
        if not element.furniture:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars


def _find_best_container(page: _Page) -> _Element:
    for block_element, text in page.blocks:
        if not block_element.furniture:
            num_commas = text.count(",") + text.count("，") + text.count("、")
            block_score = (
                min(len(text) / _FULL_PARAGRAPH_CHARS, 1)
                + num_commas
                + min(len(text) / 100, 3)
            )
            ancestor = (
                block_element.parent
                if block_element.tag in _PARAGRAPH_TAGS
                else block_element
            )
            for weight in _ANCESTOR_WEIGHTS:
                ancestor.points += block_score * weight
                if (ancestor := ancestor.parent) is None:
                    break
    for element in reversed(page.elements[1:]):
        # A wrapper with no additional text gets at least its child's points.
        if element.chars == element.parent.chars:
            element.parent.points = max(element.parent.points, element.points)
    best = max(page.elements, key=lambda element: element.score)
    ancestor = best.parent
    while ancestor is not None and best.tag != "article":
        # Expand to the parent, since a list or quotation is only part of a text and a wrapper hides the real siblings.
        should_expand = ancestor is best.parent and (
            best.tag in _PROSE_TAGS or ancestor.chars == best.chars
        )
        if should_expand or ancestor.tag == "article":
            ancestor.points = max(ancestor.points, best.points)
            ancestor.content |= best.content
            best = ancestor
        ancestor = ancestor.parent
    return best


def _should_include_sibling(sibling: _Element, best: _Element) -> bool:
    """Return whether a sibling is main content. An article is self-contained, so only its headline qualifies."""
    if best.tag in ("article", "main"):
        return sibling.tag == "h1" and not sibling.link_chars
    if sibling.tag in _PROSE_TAGS:
        return sibling.link_density < 0.25
    is_similar = (sibling.tag, sibling.classes) == (best.tag, best.classes) and (
        best.tag == "section" or best.classes
    )
    return bool(is_similar) or sibling.score >= min(
        max(_SIBLING_SCORE_THRESHOLD, best.score / 5), best.score / 2
    )


def html_to_main_text(html: str) -> str:
    """Return the text blocks of a page's main content in document order, joined by blank lines."""
    page = _Page(html)
    _compute_text_stats(page)
    best = _find_best_container(page)
    best.kept = best.score > 0
    for element in page.elements[1:]:
        is_link_list = (
            element.tag in _BLOCK_TAGS
            and element.tag not in _PARAGRAPH_TAGS
            and element.link_density > 0.5
        )
        if element is not best and not element.furniture and not is_link_list:
            element.kept = element.parent.kept or (
                element.parent is best.parent and _should_include_sibling(element, best)
            )
    return "\n\n".join(
        text for block_element, text in page.blocks if block_element.kept
    )


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add each full page's main ``text`` and its length in code points, ``n_chars``, in one pass without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by blank lines.
    Markup may be malformed or nested to any depth. A page that is null or has no content yields an empty string.
    Ties go to the first container. Duplicate rows are preserved, and existing ``text`` and ``n_chars`` columns are
    replaced.
    """

    def extract_batch(batch: pa.Array) -> dict:
        texts = [html_to_main_text(page) for page in batch.to_pylist()]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_struct_fields(
        pages,
        map_text_blocks(
            extract_batch, "text string, n_chars long", col(html).cast("string")
        ),
    )
