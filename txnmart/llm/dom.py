"""Parse the visible block structure of an HTML page, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT_TAG = "#text"

# Element categories from the HTML standard.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rb rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist iframe noscript object script style svg template title video".split()
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open element.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dd", "dt"},
    "dd": {"dd", "dt"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "tbody", "thead"},
}
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """A block element, or a text node (tagged ``TEXT_TAG``) holding the text between two block boundaries.

    Nodes are listed in document order, so a node's subtree is the slice from its own index up to ``end``.
    """

    tag: str
    parent: int
    depth: int
    end: int
    names: str = ""
    text: str = ""
    link_chars: int = 0


def parse(html: str | None) -> list[Node]:
    """Return the root node, which is its own parent, followed by all nodes that contain visible text.

    Character references are decoded. Whitespace and line breaks within a text node are collapsed to single spaces.
    """
    builder = _DomBuilder()
    # HTMLParser raises on "<![" and overlong character references. Browsers read a comment and an invalid character.
    builder.feed(_OVERLONG_CHAR_REF.sub("\ufffd", (html or "").replace("<![", "<!-[")))
    builder.close()
    return builder.nodes


class _DomBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", parent=0, depth=0, end=1)]
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        # While inside a hidden element: its tag, and the number of open elements per tag, including itself.
        self._unseen_tag = ""
        self._unseen: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if self._unseen_tag == tag and (tag == "p" or tag in IMPLICITLY_CLOSED_TAGS):
            self._unseen_tag = ""
        if self._unseen_tag:
            self._unseen[tag] += 1
        elif tag == "hr":
            self._end_text()
        elif tag in VOID_TAGS:
            self._pieces.append(" " if tag == "br" else "")
        elif tag in NON_RENDERED_TAGS or attrs and _is_hidden(dict(attrs)):
            self._unseen_tag, self._unseen = tag, Counter([tag])
        elif tag in INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in dict(attrs)
        else:
            self._start_block(
                tag,
                " ".join(
                    value or ""
                    for name, value in attrs
                    if name in ("class", "id", "role")
                ),
            )

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag and self._unseen[tag]:
            self._unseen[tag] -= 1
            self._unseen_tag = (
                self._unseen_tag if self._unseen[self._unseen_tag] else ""
            )
        elif tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self._end_text()
            self._unseen_tag, self._in_link = "", False
            while self._end_block() != tag:
                pass
        elif tag == "p":
            self._end_text()

    def handle_data(self, data: str) -> None:
        if not self._unseen_tag:
            self._pieces.append(data)
            self._link_chars += len(data) * self._in_link

    def close(self) -> None:
        # Drop an unterminated tag or comment, as a browser does. Reparsing it as text takes quadratic time.
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        self._end_text()
        while len(self._open) > 1:
            self._end_block()
        self.nodes[0].end = len(self.nodes)

    def _start_block(self, tag: str, names: str) -> None:
        self._end_text()
        while (
            innermost_tag := self.nodes[self._open[-1]].tag
        ) == "p" or innermost_tag in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._end_block()
        self.nodes.append(
            Node(tag, self._open[-1], len(self._open), end=0, names=names)
        )
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def _end_block(self) -> str:
        node = self.nodes[self._open.pop()]
        node.end = len(self.nodes)
        self._open_tags[node.tag] -= 1
        if self.nodes[-1] is node:
            self.nodes.pop()
        return node.tag

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(
                    TEXT_TAG,
                    self._open[-1],
                    len(self._open),
                    len(self.nodes) + 1,
                    "",
                    text,
                    link_chars,
                )
            )
        self._pieces, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
