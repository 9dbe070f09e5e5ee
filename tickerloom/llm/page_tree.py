"""Within a task: the block structure of web pages, and the features of its nodes."""

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from html import unescape
from itertools import zip_longest
from typing import NamedTuple

import numpy as np

# Elements by what they do to text: they have none, hide it, flow within a line, or end an open one of their family.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags by the kind of node that they make. Any other is a container, and a run of text is a node of its own.
NODE_KINDS = {
    "text": "",
    "paragraph": "p pre blockquote figcaption",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "item": "li dd dt td th",
    "list": "ul ol dl table thead tbody tr",
}
# Words in tag names, classes, ids and roles by the part of a page that they suggest.
ROLE_KEYWORDS = {
    "article": "article main",
    "content": "body content entry post prose story text",
    "navigation": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination skip toolbar topbar",
    "header": "banner brand header logo masthead",
    "footer": "colophon contentinfo copyright foot footer legal",
    "aside": "aside byline complementary popular rail recommended related share sharing side sidebar social tags"
    " trending widget",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising adverts promo promoted sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr modal notice notification overlay paywall popup",
    "form": "form login newsletter search signup subscribe subscription",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond responses",
}
BOILERPLATE_ROLES = tuple(
    role for role in ROLE_KEYWORDS if role not in ("article", "content")
)

_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(NODE_KINDS.values()) for tag in tags.split()
}
_TEXT, _CONTAINER = 0, len(NODE_KINDS)
_BIT_BY_ROLE = {role: 1 << place for place, role in enumerate(ROLE_KEYWORDS)}
_ROLE_BIT_BY_KEYWORD = {
    word: _BIT_BY_ROLE[role]
    for role, role_words in ROLE_KEYWORDS.items()
    for word in role_words.split()
}
_BLOCK_ROLE_MASK = _BIT_BY_ROLE["advert"] | _BIT_BY_ROLE["notice"]
_ROLE_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop", "aria-label"))
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python refuses to read numbers of thousands of digits, and no character has one.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{1000,};?")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    "|".join(sorted({*_ROLE_ATTRIBUTES, "hidden", "style"}))
)
_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
# Code with its tags, a tag, a comment or a declaration. Each also ends with the page, so no match is ever tried twice.
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        (script|style) (?=[\s/>]) {_TAG_BODY_PATTERN} (?<!/)> .*? (?: </\1 (?=[\s/>]) [^>]*+ >? | \Z )
        | (/?[a-z][^\s/>]*+) ({_TAG_BODY_PATTERN}) >?
        | !-- (?: -?> | .*? (?: --!?> | \Z ) )
        | [/!?] [^>]*+ >?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


class _Element(NamedTuple):
    """What a start tag opens, and the open blocks that it ``ends`` first."""

    is_block: bool
    unseen: bool
    roles: int
    ends: tuple[str, ...]


class _Parser:
    """Appends a page's nodes, parents first, as rows of ``nodes`` and ``texts``. Broken markup is mended on the way."""

    def __init__(self, nodes: list[tuple], texts: list[str]) -> None:
        self._nodes, self._texts = nodes, texts
        self._run = []
        self._linked_chars = 0
        self._inline_tags = 0
        # The block that takes the text at this point, and what holds for that text.
        self._node = self._add(len(nodes), _CONTAINER)
        self._node_tag = ""
        self._unseen = False
        self._linked = False
        # Each open element's tag, and those four as they were outside it.
        self._open: list[tuple[str, int, str, bool, bool]] = []
        self._open_tags = defaultdict(int)

    def read(self, html: str) -> None:
        parts = _MARKUP_PATTERN.split(
            _OVERSIZED_CHARREF_PATTERN.sub("�", html).removeprefix("﻿")
        )
        for text, tag, attributes in zip_longest(parts[::4], parts[2::4], parts[3::4]):
            if text and not self._unseen:
                self._run.append(text := unescape(text))
                self._linked_chars += len(text) * self._linked
            if not tag:
                continue
            if tag[0] == "/":
                self._end(tag[1:].lower())
                continue
            self._start(tag.lower(), attributes)
            if attributes.endswith("/"):
                self._end(tag.lower())
        self._end_run()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._unseen:
                self._end_run()
            return
        telling = attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes.lower())
        is_block, unseen, roles, ends = (
            _classify_element(tag, *_parse_attributes(attributes))
            if telling
            else _classify_element(tag)
        )
        while self._node_tag in ends and self._open[-1][0] not in _NON_CONTENT_TAGS:
            self._end(self._node_tag)
        self._open.append((tag, self._node, self._node_tag, self._unseen, self._linked))
        self._open_tags[tag] += 1
        self._unseen |= unseen
        self._linked |= tag == "a"
        if is_block:
            self._node_tag = tag
        if is_block and not self._unseen:
            self._end_run()
            self._node = self._add(self._node, _KIND_BY_TAG.get(tag, _CONTAINER), roles)
        else:
            self._inline_tags += 1

    def _end(self, tag: str) -> None:
        """As in a browser, a heading ends at the end tag of any level, and a stray ``</p>`` or ``</br>`` is a break."""
        if tag in _HEADING_TAGS and self._node_tag in _HEADING_TAGS:
            tag = self._node_tag
        if not self._open_tags[tag]:
            if tag in ("p", "br"):
                self._start("br", "")
            return
        ended = None
        while ended != tag:
            ended, outer, self._node_tag, self._unseen, self._linked = self._open.pop()
            self._open_tags[ended] -= 1
            if outer != self._node:
                self._end_run()
                self._node = outer

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            linked = min(self._linked_chars, len(text))
            stops = text.count(".") + text.count(",")
            self._nodes.append(
                (self._node, _TEXT, 0, len(text), linked, stops, self._inline_tags)
            )
            self._texts.append(text)
        self._run, self._linked_chars, self._inline_tags = [], 0, 0

    def _add(self, parent: int, kind: int, roles: int = 0) -> int:
        self._nodes.append((parent, kind, roles, 0, 0, 0, 0))
        self._texts.append("")
        return len(self._nodes) - 1


@lru_cache(4096)
def _classify_element(tag: str, named_roles: int = 0, hidden: bool = False) -> _Element:
    roles, hidden = (
        (0, False) if tag in ("html", "body") else (named_roles | _roles(tag), hidden)
    )
    is_block = tag not in _NON_CONTENT_TAGS and (
        tag not in _INLINE_TAGS or bool(roles & _BLOCK_ROLE_MASK)
    )
    ends = (
        ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        if is_block and tag not in _INLINE_TAGS
        else ()
    )
    return _Element(is_block, hidden or tag in _NON_CONTENT_TAGS, roles, ends)


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """The roles that an element's names suggest, and whether it is hidden."""
    roles, hidden = 0, False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        if (name := name.lower()) in _ROLE_ATTRIBUTES:
            roles |= _roles(value)
        hidden = (
            hidden
            or name == "hidden"
            or name == "style"
            and bool(_HIDDEN_STYLE_PATTERN.search(value))
        )
    return roles, hidden


def _roles(names: str) -> int:
    """A bit for each role that a word of ``names`` suggests."""
    return sum(
        {
            _ROLE_BIT_BY_KEYWORD.get(word.lower(), 0)
            for word in _NAME_TOKEN_PATTERN.findall(names)
        }
    )


class PageTrees:
    """The trees of several pages, with their nodes in page order. A root is its own parent; only leaves have text."""

    def __init__(self, pages: Iterable[str | None]) -> None:
        nodes, self.texts = [], []
        for html in pages:
            _Parser(nodes, self.texts).read(html or "")
        self.parents, self._kinds, self._roles, *counts = np.array(nodes, np.int64).T
        self._chars, self._linked_chars, self._stops, self._inline_tags = counts
        self._nodes = np.arange(len(nodes))
        self.roots = np.flatnonzero(self.parents == self._nodes)
        self._pages = np.cumsum(self.parents == self._nodes) - 1
        last_child = self._nodes.copy()
        np.maximum.at(last_child, self.parents, self._nodes)
        self._ends = _find_roots(last_child) + 1

    def main_texts(self, kept: np.ndarray) -> list[str]:
        """Each page's text in the ``kept`` nodes, a line per block."""
        blocks = [[] for _ in self.roots]
        leaves = np.flatnonzero(kept & (self._chars > 0))
        for page, leaf in zip(self._pages[leaves].tolist(), leaves.tolist()):
            blocks[page].append(self.texts[leaf])
        return ["\n".join(page) for page in blocks]

    def holding(self, main_texts: Iterable[str | None]) -> np.ndarray:
        """Which nodes hold a line of their page's main text."""
        lines = [set((text or "").split("\n")) - {""} for text in main_texts]
        return (
            self._below(
                np.array(
                    [text in lines[page] for text, page in zip(self.texts, self._pages)]
                )
            )
            > 0
        )

    def marked_articles(self) -> np.ndarray:
        """The nodes in an article, on pages that mark exactly one and have no furniture inside it."""
        inside = self._has("article")[self._nearest(self._has("article"))]
        plain = (self._below(self._has("article")) == 1) & (
            self._below(inside & self._has(*BOILERPLATE_ROLES)) == 0
        )
        return inside & plain[self.roots][self._pages]

    def votes(self) -> np.ndarray:
        """The weight of each node's score. Nested boxes around the very same text share one vote, however many."""
        leaves = self._chars > 0
        text = (
            np.cumsum(leaves) * (len(leaves) + 1) + self._below(leaves)
        ) * 2 + leaves
        _, group, sizes = np.unique(text, return_inverse=True, return_counts=True)
        return (self._below(leaves) > 0) / sizes[group]

    def features(self) -> np.ndarray:
        """A row per node: on its subtree and those above it, its place and siblings, and the names around it."""
        root = self.roots[self._pages]
        parents = self.parents
        is_child = parents != self._nodes
        chars = self._below(self._chars)
        page_share = chars / (chars[root] + 1)
        titles = self._kinds == list(NODE_KINDS).index("title")
        titles_so_far = np.cumsum(titles) - np.cumsum(titles)[root]
        # A container's own prose is the unlinked text of its paragraphs. The article usually has the most.
        prose = np.bincount(
            parents[parents], self._chars - self._linked_chars, len(chars)
        )
        prose_share = prose / (np.maximum.reduceat(prose, self.roots)[self._pages] + 1)
        subtree = [
            chars,
            page_share,
            prose_share,
            chars / self._below(self._inline_tags + 1),
            self._below(self._linked_chars) / (chars + 1),
            self._below(self._stops) / (chars + 1),
            self._below(titles),
            self._kinds,
        ]

        siblings = np.bincount(parents, is_child, len(chars))[parents]
        family = parents * (_CONTAINER + 1) + self._kinds
        place = [
            self._nodes - np.cumsum(np.bincount(self._ends))[:-1],
            (self._nodes - root) / (self._ends[root] - root),
            np.where(self._below(titles)[root] > 0, titles_so_far, -1),
            siblings,
            np.bincount(family)[family] / (siblings + 1),
            chars[parents] / (siblings + 1),
            chars / (chars[parents] + 1),
        ]

        # A name on an element that wraps the whole page, such as "with-sidebar", says nothing about its parts.
        def enclosing_share(marked: np.ndarray) -> np.ndarray:
            nearest = self._nearest(marked)
            return np.where(marked[nearest], page_share[nearest], 2.0)

        article = self._has("article")
        titled = self._below(titles) > 0
        furniture = self._has(*BOILERPLATE_ROLES)
        names = [
            *(enclosing_share(self._has(role)) for role in ROLE_KEYWORDS),
            enclosing_share(furniture),
            enclosing_share(furniture & ~titled & (chars < chars[root])),
            enclosing_share(titled & ~titles),
            enclosing_share(prose_share > 0.9),
            self._below(article),
            self._below(article)[root],
            self._below(self._has("content")),
            self._below(self._has("content"))[root],
        ]
        lineage = [
            values[above]
            for above in (self._nodes, parents, parents[parents])
            for values in subtree
        ]
        return np.column_stack([*lineage, *place, *names]).astype(float)

    def _has(self, *roles: str) -> np.ndarray:
        return (self._roles & sum(_BIT_BY_ROLE[role] for role in roles)) > 0

    def _below(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` over each node's subtree."""
        running = np.concatenate(([0], np.cumsum(values)))
        return running[self._ends] - running[:-1]

    def _nearest(self, marked: np.ndarray) -> np.ndarray:
        """Each node's closest ``marked`` ancestor, itself included, or else its root."""
        return _find_roots(np.where(marked, self._nodes, self.parents))


def _find_roots(pointers: np.ndarray) -> np.ndarray:
    """Where each chain of pointers ends, in a number of steps logarithmic in its length."""
    while (pointers[pointers] != pointers).any():
        pointers = pointers[pointers]
    return pointers
