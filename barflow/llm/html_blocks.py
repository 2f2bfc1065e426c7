"""Split a web page into text blocks and compute numeric features for each block.

Like a browser, the parser tolerates unclosed tags, unmatched tags and truncated pages.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "in_furniture",
    "content_level",
    "below_best_level",
    "is_title",
    "is_prose",
    "share_of_kind",
    "in_text_region",
    "beside_title",
)

# HTML tags, grouped by their role in text extraction.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_IMPLIED_END_TAGS = {
    "a": "a",
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords in a class, id or role that indicate boilerplate or content. Content signals are weak (1) or strong (2).
_BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus "
    "feedback foot footer gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo rail recommended related replies reply respond responses share sharing side sidebar "
    "signup social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
_CONTENT_WORDS = {
    "content": 1,
    "main": 1,
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
}
_CONTENT_TAGS = {"main": 1, "article": 3}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifiers such as "has-sidebar" describe an element's contents or topic, not its role.
_MODIFIER = re.compile(r"\b(?:has|no|with|tag|category)-\S*")
_UNFINISHED_TAG = re.compile(r"<[A-Za-z/!?]")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class _Element:
    """An HTML element and its inherited state. `furniture` indexes the nearest enclosing boilerplate element."""

    tag: str
    parent: int = 0
    block_tag: str = ""
    unseen: bool = False
    link: bool = False
    is_header: bool = False
    level: int = 0
    furniture: int = 0
    first_block: int = 0
    end_block: int = 0


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element = field(repr=False)


def text_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Return a page's visible text blocks in document order, and a row of `FEATURES` for each.

    Whitespace is collapsed and character references are decoded.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    if not parser.blocks:
        return [], np.zeros((0, len(FEATURES)))
    return [block.text for block in parser.blocks], _describe(
        parser.blocks, parser.elements
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self.elements = [_Element("")]
        self._current, self._open_tags = 0, Counter()
        self._pieces: list[str] = []
        self._linked_characters = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        is_block = (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self.elements[self._current].unseen
        )
        if is_block:
            self._end_block()
        for implied_end_tag in (
            "p " * is_block + _IMPLIED_END_TAGS.get(tag, "")
        ).split():
            if implied_end_tag in (self.elements[self._current].block_tag, "a"):
                self.handle_endtag(implied_end_tag)
        self.elements.append(self._new_element(tag, dict(attrs), is_block))
        self._current = len(self.elements) - 1
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_depth, 0):
            self._close_current()

    def handle_data(self, data: str) -> None:
        element = self.elements[self._current]
        if not element.unseen:
            self._pieces.append(data)
            if element.link:
                self._linked_characters += sum(map(len, data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        if _UNFINISHED_TAG.match(self.rawdata):
            self.rawdata = ""
        super().close()
        while self._current:
            self._close_current()
        self._close_current()

    def _new_element(
        self, tag: str, attributes: dict[str, str | None], is_block: bool
    ) -> _Element:
        parent = self.elements[self._current]
        index = len(self.elements)
        is_hidden = "hidden" in attributes or bool(
            _HIDING_STYLE.search(attributes.get("style") or "")
        )
        keywords = (
            _attribute_words(attributes)
            if is_block and tag not in _HEADING_TAGS and tag not in ("html", "body")
            else set()
        )
        boilerplate_index = (
            index
            if tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_WORDS
            else parent.furniture
        )
        if tag == "main" or (
            tag in _HEADING_TAGS and self._heads_the_content(boilerplate_index)
        ):
            boilerplate_index = 0
        return _Element(
            tag,
            self._current,
            tag if is_block else parent.block_tag,
            parent.unseen or is_hidden or tag in _HIDDEN_TAGS,
            parent.link or (tag == "a" and "href" in attributes),
            "header" in (tag, *keywords),
            max(
                parent.level,
                _CONTENT_TAGS.get(tag, 0),
                *(_CONTENT_WORDS.get(keyword, 0) for keyword in keywords),
            ),
            boilerplate_index,
            len(self.blocks),
        )

    def _heads_the_content(self, index: int) -> bool:
        """Return whether the element is an article header, which contains the title, rather than the site header."""
        element = self.elements[index]
        in_content = element.level > 1 or self._open_tags["main"] > 0
        return (
            element.is_header
            and in_content
            and not self.elements[element.parent].furniture
        )

    def _close_current(self) -> None:
        element = self.elements[self._current]
        if element.tag not in _INLINE_TAGS and not element.unseen:
            self._end_block()
        element.end_block, self._current = len(self.blocks), element.parent
        self._open_tags[element.tag] -= 1

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            link_density = self._linked_characters / (len(text) - len(words) + 1)
            self.blocks.append(
                _Block(text, len(words), link_density, self.elements[self._current])
            )
        self._pieces, self._linked_characters = [], 0


def _attribute_words(attributes: dict[str, str | None]) -> set[str]:
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    return {
        word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", attribute_text))
    }


def _describe(blocks: list[_Block], elements: list[_Element]) -> np.ndarray:
    block_stats = np.array([(block.words, block.link_density) for block in blocks])
    padded_stats, (word_counts, link_density) = (
        np.pad(block_stats, ((1, 1), (0, 0))),
        block_stats.T,
    )
    levels = np.array([block.element.level for block in blocks])
    is_title = np.array([block.element.block_tag == "h1" for block in blocks])
    is_prose = np.array(
        [block.element.block_tag in _PROSE_TAGS for block in blocks], int
    )
    in_boilerplate = _boilerplate_mask(blocks, elements, word_counts, is_title)

    weights = word_counts * (1 - link_density) * ~in_boilerplate
    best_level = np.flatnonzero(np.bincount(levels, weights) > 0.1 * weights.sum()).max(
        initial=0
    )
    median_block = blocks[np.searchsorted(np.cumsum(weights), weights.sum() / 2)]
    in_text_region = _enclosing_element_mask(
        elements[median_block.element.parent], elements, weights, 0.6
    )
    # Use a neutral value for every block if the page has no title.
    near_title = np.full(len(blocks), 0.5)
    if len(titles := np.flatnonzero(is_title & (weights > 0))):
        near_title = _enclosing_element_mask(
            blocks[titles[levels[titles].argmax()]].element,
            elements,
            weights * ~is_title,
            0.2,
        )
    # A plain div is likely content on a page made of plain divs, but an outlier on a page of paragraphs.
    type_fraction = np.bincount(is_prose, weights)[is_prose] / max(weights.sum(), 1)

    context = (
        in_boilerplate,
        levels,
        levels < best_level,
        is_title,
        is_prose,
        type_fraction,
        in_text_region,
        near_title,
    )
    return np.column_stack([block_stats, padded_stats[:-2], padded_stats[2:], *context])


def _boilerplate_mask(
    blocks: list[_Block],
    elements: list[_Element],
    word_counts: np.ndarray,
    is_title: np.ndarray,
) -> np.ndarray:
    """Return a mask of the blocks inside boilerplate elements.

    An element that contains a title and most of the page's words, such as a page-wide form, is treated as a layout
    wrapper rather than boilerplate, unless it is a `<header>`.
    """
    regions = [elements[block.element.furniture] for block in blocks]
    start, end = np.array(
        [(region.first_block, region.end_block) for region in regions]
    ).T
    word_cumsum, title_cumsum = (
        np.cumulative_sum(counts, include_initial=True)
        for counts in (word_counts, is_title)
    )
    wrapper_mask = (title_cumsum[end] > title_cumsum[start]) & (
        2 * (word_cumsum[end] - word_cumsum[start]) > word_counts.sum()
    )
    return np.array(
        [
            region.tag == "header" or (region.tag != "" and not is_wrapper)
            for region, is_wrapper in zip(regions, wrapper_mask)
        ]
    )


def _enclosing_element_mask(
    element: _Element,
    elements: list[_Element],
    weights: np.ndarray,
    min_fraction: float,
) -> np.ndarray:
    """Return a mask of the blocks in the nearest ancestor-or-self with at least `min_fraction` of the total weight."""
    cumsum = np.cumulative_sum(weights, include_initial=True).tolist()
    while (
        element.tag
        and cumsum[element.end_block] - cumsum[element.first_block]
        < min_fraction * cumsum[-1]
    ):
        element = elements[element.parent]
    mask = np.zeros(len(weights), bool)
    mask[element.first_block : element.end_block] = True
    return mask
