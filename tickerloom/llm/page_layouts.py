"""Synthetic pages with known main text, used to train an extractor on layouts that crawled markup cannot label.

The words are random, since no feature depends on them. Only the structure varies: semantic tags, containers with or
without class names, and boilerplate before, after and inside the article.
"""

import random
from string import ascii_lowercase

from tickerloom.llm.page_tree import ROLE_KEYWORDS

_SEMANTIC_TAGS = {
    "navigation": "nav",
    "header": "header",
    "footer": "footer",
    "aside": "aside",
    "form": "form",
}
_BOILERPLATE_ABOVE = ("notice", "header", "navigation", "advert", "form", "aside")
_BOILERPLATE_BELOW = (
    "advert",
    "aside",
    "comments",
    "form",
    "navigation",
    "footer",
    "notice",
)
_BOILERPLATE_WITHIN = ("advert", "aside", "form", "navigation", "notice")
_BLOCK_TYPE_WEIGHTS = {
    "p": 24,
    "div": 2,
    "pre": 1,
    "heading": 3,
    "list": 2,
    "table": 1,
    "quote": 2,
    "section": 2,
    "furniture": 5,
}
_MISLEADING_WRAPPERS = (
    "page with-sidebar",
    "layout has-ads",
    "content-sidebar-wrap",
    "site menu-closed",
)


def generate_synthetic_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` pages as ``(html, main_text)`` pairs."""
    return [
        _PageGenerator(random.Random(f"{seed} {index}")).build()
        for index in range(count)
    ]


def _render_element(tag: str, inner_html: str, class_name: str = "") -> str:
    return f'<{tag} class="{class_name}">{inner_html}</{tag}>'


class _PageGenerator:
    def __init__(self, chance: random.Random) -> None:
        self._chance = chance
        self._style = chance.choices(("semantic", "named", "bare"), (4, 4, 2))[0]
        self._paragraph_words = chance.choice(
            (12, 40, 80, 200) if self._style != "bare" else (60, 120, 200)
        )
        self._blocks: list[str] = []

    def build(self) -> tuple[str, str]:
        boilerplate_rate = self._chance.choice((0, 0.4, 0.6, 0.6, 0.8, 0.9))
        above, below = (
            [self._furniture(r) for r in roles if self._maybe(boilerplate_rate)]
            for roles in (_BOILERPLATE_ABOVE, _BOILERPLATE_BELOW)
        )
        content = self._article() if self._style == "bare" or self._maybe(0.96) else ""
        while self._maybe(0.4):
            siblings = (above.pop() if above and self._maybe(0.4) else ""), (
                below.pop(0) if below else ""
            )
            tag = "main" if self._style == "semantic" and self._maybe(0.5) else "div"
            content = _render_element(
                tag,
                content.join(siblings),
                self._name("content") if self._maybe(0.3) else "",
            )
        body = "".join((*above, content, *below))
        if self._maybe(0.3):
            class_name = (
                self._chance.choice(_MISLEADING_WRAPPERS) if self._maybe(0.3) else ""
            )
            body = _render_element(
                "form" if self._maybe(0.15) else "div", body, class_name
            )
        return (
            f"<html><head></head><body>{body}</body></html>"
            if self._maybe(0.9)
            else body
        ), "\n".join(self._blocks)

    def _article(self) -> str:
        title = (
            self._block("h1" if self._maybe(0.9) else "h2", 10)
            if self._maybe(0.8)
            else ""
        )
        if title and self._style != "bare" and self._maybe(0.2):
            title = self._box("header", title)
        parts = [self._block("p", self._paragraph_words)]
        parts += [
            self._article_part()
            for _ in range(self._chance.choice((0, 1, 2, 4, 6, 12)))
        ]
        if self._style != "bare":
            parts += [
                self._furniture(role)
                for role in ("aside", "footer", "comments")
                if self._maybe(0.2)
            ]
        body = "".join(parts)
        if self._maybe(0.3):
            body = _render_element(
                "div", body, self._name("content") if self._maybe(0.7) else ""
            )
        if self._maybe(0.08):
            return title + body
        if self._style == "semantic" and self._maybe(0.8):
            return _render_element("article", title + body)
        return _render_element(
            "div",
            title + body,
            self._name(self._chance.choice(("article", "content"))) * self._maybe(0.8),
        )

    def _article_part(self) -> str:
        block_type = self._chance.choices(
            list(_BLOCK_TYPE_WEIGHTS), _BLOCK_TYPE_WEIGHTS.values()
        )[0]
        if block_type == "heading":
            return self._block("h2", 8)
        if block_type == "list":
            return _render_element(
                "ul", "".join(self._block("li", 14) for _ in self._several(5))
            )
        if block_type == "table":
            rows = (
                _render_element("tr", self._block("td", 4) + self._block("td", 4))
                for _ in self._several(3)
            )
            return _render_element("table", "".join(rows))
        if block_type == "quote":
            return _render_element("blockquote", self._block("p", 40))
        if block_type == "section":
            return _render_element(
                "section",
                self._block("h2", 8)
                + "".join(self._article_part() for _ in self._several(3)),
            )
        if block_type == "furniture":
            return self._furniture(
                "navigation"
                if self._style == "bare"
                else self._chance.choice(_BOILERPLATE_WITHIN)
            )
        return self._block(block_type, self._paragraph_words)

    def _block(self, tag: str, max_words: int) -> str:
        """Record and render a block of main text, occasionally adding links or emphasis."""
        words = self._prose(max_words).split()
        self._blocks.append(" ".join(words))
        for _ in range(
            len(words) // 4 if self._maybe(0.1) else len(words) > 2 and self._maybe(0.3)
        ):
            index = self._chance.randrange(len(words))
            words[index] = _render_element(
                self._chance.choice(("a", "a", "em")), words[index]
            )
        return (
            " ".join(words) + "<br>"
            if tag == "p" and self._maybe(0.05)
            else _render_element(tag, " ".join(words))
        )

    def _furniture(self, role: str) -> str:
        max_words = 14 if self._style == "bare" else self._chance.choice((8, 30, 90))
        if role == "comments" and self._style != "bare":
            inner_html = "".join(self._comment() for _ in self._several(5))
        elif (
            role == "navigation"
            or role in ("aside", "footer", "header")
            and self._maybe(0.5)
        ):
            inner_html = self._links() + _render_element(
                "p", self._prose(max_words)
            ) * self._maybe(0.3)
        else:
            tag = self._chance.choice(("p", "p", "span", "a"))
            inner_html = " ".join(
                _render_element(tag, self._prose(max_words)) for _ in self._several(2)
            )
        if self._maybe(0.3):
            inner_html = (
                _render_element(
                    "h1" if role == "header" and self._style != "bare" else "h3",
                    self._prose(4),
                )
                + inner_html
            )
        return self._box(role, inner_html)

    def _comment(self) -> str:
        body = _render_element(
            "div",
            _render_element("p", self._prose(120)),
            self._name("content") * self._maybe(0.4),
        )
        tag = self._chance.choice(("article", "div", "li"))
        return _render_element(
            tag,
            _render_element("b", self._prose(2)) + body,
            self._name("comments") * self._maybe(0.5),
        )

    def _links(self) -> str:
        links = [
            _render_element("a", self._prose(self._chance.choice((2, 9))))
            for _ in self._several(7)
        ]
        items = "".join(_render_element("li", link) for link in links)
        return _render_element("ul", items) if self._maybe(0.6) else " | ".join(links)

    def _box(self, role: str, inner_html: str) -> str:
        if self._style == "semantic" and role in _SEMANTIC_TAGS:
            return _render_element(_SEMANTIC_TAGS[role], inner_html)
        return _render_element(
            "div",
            inner_html,
            "" if role == "navigation" and self._maybe(0.2) else self._name(role),
        )

    def _name(self, role: str) -> str:
        return (
            ""
            if self._style == "bare"
            else self._chance.choice(ROLE_KEYWORDS[role].split())
        )

    def _prose(self, max_words: int) -> str:
        lengths = (self._chance.randint(1, 9) for _ in self._several(max_words))
        words = (
            "".join(self._chance.sample(ascii_lowercase, length)) for length in lengths
        )
        return " ".join(word + "." * self._maybe(0.12) for word in words)

    def _several(self, max_count: int) -> range:
        return range(self._chance.randint(1, max_count))

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability
