"""Synthetic training data for the default extractor: labelled pages generated from common web layouts.

The extractor uses markup, lengths and links rather than the words themselves, so pages contain placeholder text.
Regions are marked with semantic tags or descriptive class names, or left unmarked, and their order is randomized.
"""

from __future__ import annotations

import random

from tierscope.llm.html_blocks import REGION_WORDS

_PLACEHOLDER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut et".split()
_SEMANTIC_TAGS = {
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "header": "header",
    "content": "article",
}
# Layout templates with placeholders for the left, middle and right columns of a page.
_TABLE_LAYOUT = "<table><tr><td>{}</td><td>{}</td><td>{}</td></tr></table>"
_COLUMN_LAYOUTS = (
    "{}{}{}",
    "{}<main>{}</main>{}",
    "{}<div>{}</div>{}",
    '<div id="content">{}{}{}</div>',
    '<div class="with-sidebar">{}{}{}</div>',
    _TABLE_LAYOUT,
)


class _PageGenerator:
    """Generates one synthetic page and records its main text blocks in `main`."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._marking = self._random.choice(
            ["tags", "tags", "names", "names", "mixed", "none"]
        )
        self._paragraph_tag = self._random.choice(["p", "p", "p", "p", "div"])
        self.main: list[str] = []

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                _PLACEHOLDER_WORDS, k=self._random.randint(min_words, max_words)
            )
        ).capitalize()

    def _prose(self) -> str:
        return self._words(
            1, self._random.choice([3, 15, 40, 110])
        ) + "." * self._chance(0.85)

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int = 3) -> str:
        links = [self._link(max_words) for _ in self._times(2, 7)]
        return (
            f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _blurb(self) -> str:
        text = self._prose() + f" {self._link()}" * self._chance(0.3)
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _region(self, region: str, inner_html: str, always_marked: bool = False) -> str:
        markup_style = (
            self._random.choice(["tags", "names", "none"])
            if self._marking == "mixed"
            else self._marking
        )
        if markup_style == "tags" and region in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[region]}>{inner_html}</{_SEMANTIC_TAGS[region]}>"
        class_name = (
            "box"
            if markup_style == "none" and not always_marked
            else self._random.choice(REGION_WORDS[region].split())
        )
        tag = self._random.choice(["div", "div", "section"])
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _subheading(self) -> str:
        level = self._random.randint(2, 4)
        return f"<h{level}>{self._words(1, 4)}</h{level}>" * self._chance(0.6)

    def _comment(self, tag: str) -> str:
        author = (
            f"<div>{self._link(2) if self._chance(0.5) else self._words(1, 3)}</div>"
            * self._chance(0.6)
        )
        return f"<{tag}>{author}{self._blurb()}</{tag}>"

    def _margin(self, region: str, always_marked: bool = False) -> str:
        if region == "form":
            return (
                f"<form>{self._blurb()}<label>{self._words(1, 3)}</label><input></form>"
            )
        if region == "menu":
            inner_html = self._links()
        elif region == "header":
            site_name = self._link() if self._chance(0.6) else self._words(1, 3)
            inner_html = (
                f"<h1>{site_name}</h1>" if self._chance(0.3) else site_name
            ) + self._blurb() * self._chance(0.4)
        elif region == "sidebar":
            widgets = [
                self._links(9) if self._chance(0.5) else self._blurb()
                for _ in self._times(1, 3)
            ]
            inner_html = "".join(self._subheading() + widget for widget in widgets)
        elif region == "comments":
            tag = self._random.choice(["div", "div", "article", "li"])
            comments = "".join(self._comment(tag) for _ in self._times(1, 5))
            inner_html = self._subheading() + (
                f"<ol>{comments}</ol>" if tag == "li" else comments
            )
        elif region == "footer":
            inner_html = (
                self._links() * self._chance(0.4)
                + "&copy; " * self._chance(0.6)
                + self._blurb()
            )
        else:
            inner_html = self._blurb()
        return self._region(region, inner_html, always_marked)

    def _margins(
        self, probability: float, *regions: str, always_marked: bool = False
    ) -> str:
        selected = [region for region in regions if self._chance(probability)]
        return "".join(
            self._margin(region, always_marked)
            for region in self._random.sample(selected, len(selected))
        )

    def _kept(self, tag: str, text: str) -> str:
        self.main.append(text)
        words = text.split()
        if self._chance(0.15):
            num_link_words = self._random.randint(1, 5)
            text = " ".join(
                [
                    f'<a href="/">{" ".join(words[:num_link_words])}</a>',
                    *words[num_link_words:],
                ]
            )
        return f"<{tag}>{text}</{tag}>"

    def _passage(self) -> str:
        kind = self._random.choice(
            ["paragraph"] * 12
            + ["heading", "list", "quote", "table", "figure", "insert"]
        )
        if kind == "heading":
            return self._kept(f"h{self._random.randint(2, 5)}", self._words(1, 8))
        if kind == "list":
            list_tag, *item_tags = self._random.choice(
                [("ul", "li"), ("ul", "li"), ("ol", "li"), ("dl", "dt", "dd")]
            )
            items = [
                self._kept(item_tag, self._words(1, 14))
                for _ in self._times(2, 4)
                for item_tag in item_tags
            ]
            return f"<{list_tag}>{''.join(items)}</{list_tag}>"
        if kind == "quote":
            if self._chance(0.4):
                return f"<blockquote>{self._kept('p', self._prose())}</blockquote>"
            return self._kept(self._random.choice(["blockquote", "pre"]), self._prose())
        if kind == "table":
            rows = [
                "".join(self._kept(cell_tag, self._words(1, 4)) for _ in range(2))
                for cell_tag in ("th", "td")
            ]
            return f"<table><tbody><tr>{'</tr><tr>'.join(rows)}</tr></tbody></table>"
        if kind == "figure":
            return (
                f"<figure><img>{self._kept('figcaption', self._words(2, 12))}</figure>"
            )
        if kind == "insert":
            return self._margins(
                0.35, "advert", "sidebar", "form", "notice", always_marked=True
            )
        return self._kept(self._paragraph_tag, self._prose())

    def _section(self) -> str:
        first_paragraph = self._kept(self._paragraph_tag, self._prose())
        return first_paragraph + "".join(
            self._passage() for _ in self._times(0, self._random.choice([1, 5, 12]))
        )

    def _article(self) -> str:
        title = ""
        if self._chance(0.85):
            tag = self._random.choice(["h1"] * 6 + ["h2"])
            title = self._kept(tag, self._words(1, 12) + "." * self._chance(0.2))
            title = (
                f"<header>{title}</header>"
                if tag == "h1" and self._chance(0.15)
                else title
            )
        if self._chance(0.2):
            tag = self._random.choice(["section", "div"])
            body = "".join(
                f"<{tag}>{self._section()}</{tag}>" for _ in self._times(2, 4)
            )
        else:
            body = (
                f"<div>{self._section()}</div>"
                if self._chance(0.25)
                else self._section()
            )
        body += self._margins(
            0.12, "comments", "footer", "sidebar", "menu", always_marked=True
        )
        if self._chance(0.1):
            return f"<div>{title}{self._region('content', body)}</div>"
        return self._region(
            "content",
            self._margins(0.08, "menu", "advert", always_marked=True) + title + body,
        )

    def page(self) -> str:
        top = self._margins(0.7, "header", "menu") + self._margins(
            0.3, "notice", "advert", "form"
        )
        left = self._margins(0.2, "sidebar", "menu")
        middle = self._margins(0.15, "advert", "notice") + self._article()
        middle += self._margins(0.4, "comments") + self._margins(
            0.15, "advert", "sidebar", "form"
        )
        right = self._margins(0.4, "sidebar") + self._margins(0.2, "advert")
        bottom = self._margins(0.85, "footer") + self._margins(0.2, "notice")
        layout = self._random.choice(_COLUMN_LAYOUTS)
        if layout == _TABLE_LAYOUT:
            left, right = (
                self._blurb() if self._chance(0.4) else side for side in (left, right)
            )
        return f"<html><body>{top}{layout.format(left, middle, right)}{bottom}</body></html>"


def generate_synthetic_page(seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its main text (one block per line)."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.main)
