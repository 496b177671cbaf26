"""Parse an HTML page into a sequence of leaf text blocks and extract features for each block."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by layout role. All other tags are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that contain body text, as opposed to defining a page region.
_TEXT_TAGS = _HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
# Maps each start tag to the open tags it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}} | dict.fromkeys(
    _HEADINGS, _HEADINGS
)

# Keywords that identify each page region in tag names, classes, IDs and roles.
REGION_WORDS = {
    "comments": "comment comments commentlist reply replies discussion responses disqus feedback reviews",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay dialog disclaimer paywall",
    "form": "form search login signup subscribe subscription newsletter",
    "sidebar": "aside sidebar side widget widgets rail complementary related recommended popular trending share social",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar tags skip",
    "footer": "footer foot contentinfo copyright colophon legal bottom",
    "header": "header masthead banner topbar logo brand",
    "content": "article main content post entry story body text prose",
}
_REGION_BY_WORD = {
    word: region for region, words in REGION_WORDS.items() for word in words.split()
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LENGTH_BINS = (12, 40, 100, 300)
_LINK_DENSITY_BINS = (0, 0.5, 0.85)
_SENTENCE_ENDS = tuple('.!?…。"”»')

# Possible relations to the previous block: same container, nested containers or disjoint containers.
NUM_RELATIONS = 3


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. `number` is its index in document order, and `last` is the last index in its subtree."""

    tag: str
    parent: Element | None
    number: int
    region: str | None = None
    last: float = float("inf")
    container: Element = field(init=False)

    def __post_init__(self) -> None:
        self.container = (
            self.parent.container
            if self.tag in _TEXT_TAGS and self.region is None
            else self
        )

    def holds(self, other: Element | None) -> bool:
        return other is not None and self.number <= other.number <= self.last

    def nearest(self, predicate: Callable[[Element], bool]) -> Element:
        """Return this element or its nearest ancestor matching `predicate`, falling back to the root."""
        element = self
        while element.parent and not predicate(element):
            element = element.parent
        return element


@dataclass(slots=True)
class Block:
    """A span of text between block-level tags, with whitespace collapsed to single spaces."""

    text: str
    element: Element
    link_share: float


def _is_section(element: Element) -> bool:
    return element.tag not in _TEXT_TAGS and element.region != "header"


def _region(tag: str, attributes: dict[str, str | None]) -> str | None:
    if not attributes:
        return _REGION_BY_WORD.get(tag) if tag != "body" else None
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    matches = {
        _REGION_BY_WORD.get(word.lower())
        for word in _NAME_TOKEN_PATTERN.findall(f"{tag} {attribute_text}")
    }
    return next(
        (region for region in REGION_WORDS if region in matches and tag != "body"), None
    )


class Page(HTMLParser):
    """Parse HTML into text `blocks`, tolerating malformed markup and skipping non-rendered content."""

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[Block] = []
        self._elements = [Element("", None, 0)]
        self._current = self._elements[0]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._linked = False, 0
        # The hidden element being skipped, if any, and the open tag counts within it, including its own tag.
        self._unseen_tag = ""
        self._open_unseen: Counter[str] = Counter()
        # Browsers treat "<![" as the start of a comment, whereas HTMLParser would fail on an unknown keyword.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen_tag:
            closes_hidden = (
                tag in _BLOCK_TAGS
                if self._unseen_tag == "p"
                else self._unseen_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            )
            if not closes_hidden:
                self._open_unseen[tag] += 1
                return
            self._unseen_tag = ""
        if tag in _VOID_TAGS:
            if tag == "hr":
                self._end_block()
            elif tag == "br":
                self._pieces.append(" ")
            return
        attributes = dict(attrs)
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            ):
                self._end_element()
        if (
            tag in _NON_RENDERED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        ):
            self._unseen_tag, self._open_unseen = tag, Counter([tag])
        elif tag in _BLOCK_TAGS:
            self._current = Element(
                tag, self._current, len(self._elements), _region(tag, attributes)
            )
            self._elements.append(self._current)
            self._open_tags[tag] += 1
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag and self._open_unseen[tag]:
            self._open_unseen[tag] -= 1
            if not self._open_unseen[self._unseen_tag]:
                self._unseen_tag = ""
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_block()
            # An unclosed hidden element is implicitly closed with its enclosing element.
            self._unseen_tag = "" if self._open_tags[tag] else self._unseen_tag
            target_depth = max(self._open_tags[tag] - 1, 0)
            while self._open_tags[tag] > target_depth:
                self._end_element()

    def handle_data(self, data: str) -> None:
        if not self._unseen_tag:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._in_link else 0

    def _end_element(self) -> None:
        self._current.last = len(self._elements) - 1
        self._open_tags[self._current.tag] -= 1
        self._current = self._current.parent

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, self._current, min(self._linked / len(text), 1))
            )
        self._pieces, self._linked = [], 0

    def _surroundings(
        self, *content_elements: Element | None
    ) -> list[tuple[str | None, frozenset[str]]]:
        """Return each element's enclosing boilerplate region, if any, along with its own and inherited features.

        Elements containing any of `content_elements` never start a boilerplate region, even with a name
        such as "page-with-sidebar".
        """
        contexts: list[tuple[str | None, frozenset[str]]] = [(None, frozenset())]
        for element in self._elements[1:]:
            boilerplate_region, inherited = contexts[element.parent.number]
            is_boilerplate = element.region not in (None, "content")
            if is_boilerplate and any(
                element.holds(content) for content in content_elements
            ):
                contexts.append((boilerplate_region, inherited))
                continue
            own_features = (
                {f"in:{element.tag}", f"region:{element.region}"}
                if element.region
                else {f"in:{element.tag}"}
            )
            contexts.append(
                (
                    element.region if is_boilerplate else boilerplate_region,
                    inherited | own_features,
                )
            )
        return contexts

    def _headline_and_core(self) -> tuple[Element | None, Element]:
        """Find the main heading and the container with the most body text, preferring containers near the heading."""
        contexts = self._surroundings()
        # An h1 in a header is treated as the site name and skipped, unless the header is in a content region.
        headings = [
            (boilerplate_region is not None, block.link_share == 1, block.element)
            for block in self.blocks
            for boilerplate_region, inherited in [contexts[block.element.number]]
            if block.element.tag == "h1"
            and (boilerplate_region != "header" or "region:content" in inherited)
        ]
        headline = (
            min(headings, key=lambda heading: heading[:2])[2] if headings else None
        )
        contexts, headline_section = self._surroundings(
            headline
        ), headline and headline.nearest(_is_section)
        scores: Counter[Element] = Counter()
        for block in self.blocks:
            container = block.element.container
            weight = (
                0.001
                if contexts[container.number][0]
                else 10 if headline_section and headline_section.holds(container) else 1
            )
            scores[container] += len(block.text) * (1 - block.link_share) * weight
            scores[container.parent or container] += (
                len(block.text) * (1 - block.link_share) * weight / 2
            )
        return headline, max(scores, key=scores.get)

    def features(self) -> tuple[list[list[str]], list[int]]:
        """Return each block's feature names and its relation to the previous block."""
        if not self.blocks:
            return [], []
        headline, main_content = self._headline_and_core()
        contexts = self._surroundings(main_content)
        # Find the lowest common ancestor of the main content and headline, and the nearest enclosing content region.
        article_root = main_content.nearest(
            lambda element: headline is None or element.holds(headline)
        )
        content_root = main_content.nearest(lambda element: element.region == "content")
        headline_section = headline and headline.nearest(_is_section)
        features = []
        relations = []
        prev_container = self._elements[0]
        for block in self.blocks:
            element, container = block.element, block.element.container
            boilerplate_region, inherited = contexts[element.number]
            if main_content.holds(element):
                position = "core" if container is main_content else "under_core"
            else:
                position = (
                    "before" if element.number < main_content.number else "after"
                ) + "_in_story" * article_root.holds(element)
            link_density_bin = bisect_left(_LINK_DENSITY_BINS, block.link_share)
            headline_order = headline and (element.number > headline.number) - (
                element.number < headline.number
            )
            features.append(
                [
                    *inherited,
                    f"tag:{element.tag}",
                    f"margin:{boilerplate_region is not None}",
                    f"place:{position}",
                    f"place_and_tag:{position},{element.tag}",
                    f"place_and_region:{position},{boilerplate_region or container.region}",
                    f"headline:{headline_order}",
                    f"beside_headline:{headline_section and headline_section.holds(element)},{headline_section and headline_section.holds(main_content)}",
                    f"frame:{content_root.tag},{content_root.holds(element)},{boilerplate_region is not None}",
                    f"beside_core:{container is not main_content and container.parent is main_content.parent},{container.tag}",
                    f"links:{link_density_bin}",
                    f"links_and_tag:{link_density_bin},{element.tag}",
                    f"length:{bisect_left(_LENGTH_BINS, len(block.text))}",
                    f"sentence:{block.text.endswith(_SENTENCE_ENDS)}",
                    f"copyright:{'©' in block.text}",
                ]
            )
            relations.append(
                0
                if container is prev_container
                else (
                    1
                    if container.holds(prev_container)
                    or prev_container.holds(container)
                    else 2
                )
            )
            prev_container = container
        return features, relations
