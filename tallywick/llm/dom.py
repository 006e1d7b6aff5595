"""Simplified DOM trees of block elements with text nodes as leaves, stored in flat arrays."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

TEXT_TAG = "#text"
PAGE_TAG = "#page"

# HTML elements grouped by their role in tree construction.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Open elements that each start tag implicitly closes. Unlisted tags close only a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "tr": {"p", "tr", "td", "th"},
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    **dict.fromkeys(["dt", "dd"], {"p", "dt", "dd"}),
    **dict.fromkeys(["p", *HEADING_TAGS], {"p", *HEADING_TAGS}),
    **dict.fromkeys(NON_CONTENT_TAGS, ()),
}

# Bit flags for attribute hints, and the class, id or role keywords that set them. FURNITURE marks boilerplate.
FURNITURE, BODY, HIDDEN, HEAD = 1, 2, 4, 8
_HINT_PATTERNS = {
    FURNITURE: re.compile(
        r"\b(ads?|adv|adbox|adslot|aside|bottom|dialog|foot|links|more|rail|side|tags|topbar)\b|\bnav|nav\b|adsense|"
        r"adsby|advert|alert|banner|breadcrumb|comment(?!ary)|complementary|consent|contentinfo|cookie|copyright|"
        r"disclaimer|discussion|disqus|footer|gdpr|legal|login|masthead|menu|modal|newsletter|notice|pager|pagination|"
        r"popup|promo|recommend|related|repl(y|ies)|respon(d|ses)|search|share|sidebar|signup|social|sponsor|subscri|"
        r"teaser|toolbar|widget"
    ),
    BODY: re.compile(r"article|\b(body|content|entry|main|post|prose|story|text)\b"),
    HEAD: re.compile(r"\b(head|header|hdr|top|logo)\b"),
}
# Modifier classes such as has-sidebar or tag-social describe an element but do not identify its role.
_MODIFIER_PATTERN = re.compile(r"\b(category|has|no|tag|with|without)[-_]\S+")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_PATTERN = re.compile(
    r"\Atrue\Z|display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True)
class Forest:
    """DOM nodes of multiple pages in document order. The subtree of node ``i`` spans ``[i, ends[i])``."""

    tags: list[str]
    texts: list[str]
    parents: np.ndarray
    depths: np.ndarray
    ends: np.ndarray
    hints: np.ndarray
    link_chars: np.ndarray

    @classmethod
    def parse(cls, pages: Iterable[str]) -> Forest:
        builder = _ForestBuilder()
        for page in pages:
            builder.add_page(page)
        tags, texts, *numeric_columns = (
            zip(*builder.nodes) if builder.nodes else [()] * 7
        )
        return cls(
            list(tags),
            list(texts),
            *(np.array(column, np.int64) for column in numeric_columns),
        )

    def __len__(self) -> int:
        return len(self.tags)

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.depths == 0)

    @property
    def pages(self) -> np.ndarray:
        """The page index of each node."""
        return np.cumsum(self.depths == 0) - 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def within(self, is_marked: np.ndarray) -> np.ndarray:
        """Return a mask of the marked nodes and their descendants."""
        return (
            np.cumsum(
                is_marked
                - np.bincount(self.ends[is_marked], minlength=len(self) + 1)[:-1]
            )
            > 0
        )

    def blocks(self, is_selected: np.ndarray) -> list[list[str]]:
        """Return the selected text blocks of each page, in document order."""
        result: list[list[str]] = [[] for _ in self.roots]
        for node, page in zip(
            np.flatnonzero(is_selected).tolist(), self.pages[is_selected].tolist()
        ):
            if self.texts[node]:
                result[page].append(self.texts[node])
        return result


class _ForestBuilder(HTMLParser):
    """Parser that collects nodes as lists in ``Forest`` field order. Tolerates unmatched and missing end tags."""

    _END = 4

    def __init__(self) -> None:
        super().__init__()
        self.nodes: list[list] = []

    def add_page(self, page: str) -> None:
        self.reset()
        self._open: list[int] = []
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars = self._muted = 0
        self._in_link = False
        self._push(PAGE_TAG, 0)
        # Browsers treat "<![" as the start of a comment, but the standard library parser may fail on it.
        self.feed(page.replace("<![", "<! ["))
        self.close()
        while self._open:
            self._pop()

    def close(self) -> None:
        """Finish parsing, discarding a truncated trailing tag or comment so that it is not emitted as text."""
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        hints = _extract_hints(attrs) if attrs and tag not in ("html", "body") else 0
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        if tag in INLINE_TAGS:
            # Create an inline node only if it may be boilerplate, is hidden, or is inside a node with the same tag.
            if tag not in VOID_TAGS and (
                hints & (FURNITURE | HIDDEN) or self._open_tags[tag]
            ):
                self._push(tag, hints)
        elif tag in VOID_TAGS:
            self._run.append(" ")
        elif tag != "head":
            while self.nodes[self._open[-1]][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._pop()
            self._push(tag, hints)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_run()

    def handle_data(self, data: str) -> None:
        if not self._muted:
            self._run.append(data)
            self._link_chars += len(data) if self._in_link else 0

    def _push(self, tag: str, hints: int) -> None:
        self._muted += tag in NON_CONTENT_TAGS
        self._end_run()
        self.nodes.append(
            [
                tag,
                "",
                self._open[-1] if self._open else -1,
                len(self._open),
                0,
                hints,
                0,
            ]
        )
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        self._end_run()
        node = self.nodes[self._open.pop()]
        tag, node[self._END] = node[0], len(self.nodes)
        self._open_tags[tag] -= 1
        self._muted -= tag in NON_CONTENT_TAGS
        # Prevent an unclosed link from marking the rest of the page as link text.
        self._in_link &= tag not in ("li", "td", "nav", "header", "p")
        return tag

    def _end_run(self) -> None:
        if self._run and not self._muted:
            if text := " ".join("".join(self._run).split()):
                link_len = min(self._link_chars, len(text))
                self.nodes.append(
                    [
                        TEXT_TAG,
                        text,
                        self._open[-1],
                        len(self._open),
                        len(self.nodes) + 1,
                        0,
                        link_len,
                    ]
                )
            self._run, self._link_chars = [], 0


def _extract_hints(attributes: list[tuple[str, str | None]]) -> int:
    hints = 0
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop") and value:
            words = " ".join(
                _NAME_TOKEN_PATTERN.findall(_MODIFIER_PATTERN.sub("", value))
            ).lower()
            hints |= sum(
                hint
                for hint, pattern in _HINT_PATTERNS.items()
                if pattern.search(words)
            )
        elif (
            name == "hidden"
            or name in ("style", "aria-hidden")
            and _HIDDEN_PATTERN.search(value or "")
        ):
            hints |= HIDDEN
    return hints
