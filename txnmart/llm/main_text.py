"""Extract the main text of web pages with gradient-boosted trees over DOM nodes.

The model predicts the log odds that each node's subtree contains main text. Decoding then selects the set of nodes that
maximizes the total log odds, subject to every selected node's parent also being selected. As a result, a long comment
cannot be kept inside a dropped section, and a low-scoring wrapper does not suppress the article inside it. Pages are
never shuffled.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, make_valid_utf8, xxhash64

from txnmart.llm.arrays import lengths_to_offsets, positions_within_sequences, find_runs
from txnmart.llm.batches import chunk_bounds
from txnmart.llm.boosting import BoostedTrees, fit_trees
from txnmart.llm.dom import TEXT_TAG, Node, parse

# Tags grouped by their role in a page.
TAG_GROUPS = {
    "text": {TEXT_TAG},
    "article": {"article", "main"},
    "clutter": {
        "aside",
        "button",
        "dialog",
        "footer",
        "label",
        "menu",
        "nav",
        "select",
        "textarea",
    },
    "header": {"header"},
    "form": {"form"},
    "headline": {"h1"},
    "heading": {"h2", "h3", "h4", "h5", "h6"},
    "paragraph": {"blockquote", "p", "pre"},
    "list": {"dd", "dl", "dt", "li", "ol", "ul"},
    "table": {"table", "tbody", "td", "th", "thead", "tr"},
}
# Tokens in an element's class, id or role attribute that indicate main text or boilerplate.
CONTENT_TOKENS = frozenset(
    "article body content entry main post prose story text".split()
)
BOILERPLATE_TOKENS = frozenset(
    "ad ads advert advertisement alert aside banner bottom breadcrumb breadcrumbs colophon comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion foot footer gdpr header legal login "
    "masthead menu modal nav navbar navigation newsletter notice pagination popular popup promo rail recommended "
    "related replies reply responses search share sharing side sidebar signup social sponsor sponsored subscribe tags "
    "teaser toolbar tools top topbar widget".split()
)
# Words typical of the short boilerplate text around an article.
BOILERPLATE_CUES = frozenset(
    "© advertisement comment comments cookies copyright more newsletter privacy related reply reserved sponsored "
    "subscribe wrote".split()
)
MAX_CUE_CHARS = 300

_CUE_TOKEN = re.compile(r"©|\w+")
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TAG_TO_GROUP = {
    tag: group_id for group_id, tags in enumerate(TAG_GROUPS.values()) for tag in tags
}

# A page's nodes and a per-node label that is true for main-text nodes.
LabelledPage = tuple[list[Node], Sequence[bool]]


def label_by_text(html: str, main_text: str) -> LabelledPage:
    """Label a page's nodes from its known main text, given as one block per line."""
    nodes = parse(html)
    lines = set(main_text.split("\n")) - {""}
    return nodes, [node.text in lines for node in nodes]


def label_by_markup(pages: DataFrame, max_pages: int = 100) -> Iterator[LabelledPage]:
    """Derive labels from the markup of up to ``max_pages`` pages that contain an ``<article>``, sampled by hash.

    Main text is the text inside the article, excluding elements whose tag or attributes indicate boilerplate. Teasers
    and comments also use the tag, so a page is skipped unless it has one article and most of its text is main text.
    """
    article_pages = pages.select("html").filter(col("html").contains("<article"))
    for (html,) in article_pages.orderBy(xxhash64("html")).limit(max_pages).collect():
        batch = _NodeBatch([nodes := parse(html)])
        is_boilerplate = (
            batch.tagged["clutter"] | batch.tagged["form"] | batch.clutter_name
        )
        is_article = np.array([node.tag == "article" for node in nodes])
        is_main_text = (
            batch.tagged["text"]
            & (batch.from_root(is_article) > 0)
            & (batch.from_root(is_boilerplate) == 0)
        )
        if (
            is_article.sum() == 1
            and 2 * batch.own_chars[is_main_text].sum() > batch.own_chars.sum()
        ):
            yield nodes, is_main_text


def fit_extractor(
    examples: Iterable[LabelledPage], num_trees: int = 90, max_depth: int = 6
) -> BoostedTrees:
    pages, labels = zip(*examples)
    batch = _NodeBatch(pages)
    return fit_trees(
        batch.features(),
        batch.in_subtree(np.concatenate(labels)) > 0,
        num_trees,
        max_depth,
    )


def extract_main_text(pages: DataFrame, extractor: BoostedTrees) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for every input row, including duplicates and null ids.

    ``text`` holds the selected blocks in page order, one per line. It is empty if none is selected or ``html`` is null.
    """

    @arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        chunks = (html.slice(*bounds).to_pylist() for bounds in chunk_bounds(html))
        return pa.array(
            [
                text
                for chunk in chunks
                for text in extract_texts_from_html(chunk, extractor)
            ],
            pa.string(),
        )

    texts = pages.select(
        "page_id", "url", main_text(make_valid_utf8("html")).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def extract_texts_from_html(
    html_pages: Sequence[str | None], extractor: BoostedTrees
) -> list[str]:
    batch = _NodeBatch(pages := list(map(parse, html_pages)))
    masks = np.split(
        decode(extractor.logits(batch.features()), batch.parent, batch.depth),
        batch.roots[1:],
    )
    return [
        "\n".join(node.text for node in compress(*page) if node.text)
        for page in zip(pages, masks)
    ]


def decode(logits: np.ndarray, parent: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes the logit sum and includes each selected node's parent. Roots have depth 0."""
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, find_runs(depth[order])[0][1:])[1:]
    gain = logits.copy()
    for level in reversed(levels):
        np.add.at(gain, parent[level], np.maximum(gain[level], 0))
    selected = gain > 0
    for level in levels:
        selected[level] &= selected[parent[level]]
    return selected


class _NodeBatch:
    """Columnar representation of the DOM nodes of a batch of pages."""

    def __init__(self, pages: Sequence[list[Node]]):
        nodes = [node for page in pages for node in page]
        sizes = list(map(len, pages))
        self.roots = lengths_to_offsets(sizes)[:-1]
        self.root = np.repeat(self.roots, sizes)
        self.index = np.arange(len(nodes))
        records = [
            (
                n.parent,
                n.end,
                n.depth,
                len(n.text),
                n.link_chars,
                _TAG_TO_GROUP.get(n.tag, -1),
            )
            for n in nodes
        ]
        parent, end, self.depth, self.own_chars, self.own_link_chars, self.group = (
            np.array(records).T
        )
        self.parent, self.end = parent + self.root, end + self.root
        self.tagged = {
            name: self.group == group_id for group_id, name in enumerate(TAG_GROUPS)
        }
        tokens = {
            names: set(map(str.lower, _NAME_TOKEN.findall(names)))
            for names in {node.names for node in nodes}
        }
        self.content_name = np.array(
            [not CONTENT_TOKENS.isdisjoint(tokens[node.names]) for node in nodes]
        )
        self.clutter_name = np.array(
            [not BOILERPLATE_TOKENS.isdisjoint(tokens[node.names]) for node in nodes]
        )
        short_texts = (
            node.text.lower() if len(node.text) <= MAX_CUE_CHARS else ""
            for node in nodes
        )
        self.cue = np.array(
            [
                not BOILERPLATE_CUES.isdisjoint(_CUE_TOKEN.findall(text))
                for text in short_texts
            ]
        )

    def in_subtree(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def from_root(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def earlier_on_page(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.root]

    def of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * (self.depth > 0), len(values))

    def most_on_page(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.maximum.reduceat(values, self.roots), self.end[self.roots] - self.roots
        )

    def features(self) -> np.ndarray:
        """Build one row per node: subtree features (own, parent and grandparent), ancestry and sibling features."""
        chars = self.in_subtree(self.own_chars)
        subtree = self._subtree_features(chars)
        inherited = [
            values[ancestor]
            for ancestor in (self.parent, self.parent[self.parent])
            for values in subtree
        ]
        columns = [
            *self.tagged.values(),
            *subtree,
            *inherited,
            *self._ancestry_features(chars),
            *self._sibling_features(chars),
        ]
        return np.ascontiguousarray(np.array(columns, np.float32).T)

    def _prose(self, chars: np.ndarray) -> np.ndarray:
        """Count non-link characters in each node's paragraphs (children with one text node), over the page maximum."""
        non_link_chars = chars - self.in_subtree(self.own_link_chars)
        text_counts = self.in_subtree(self.tagged["text"])
        prose_chars = self.of_children(non_link_chars * (text_counts == 1)) * (
            text_counts > 1
        )
        return prose_chars / np.maximum(self.most_on_page(prose_chars), 1)

    def _subtree_features(self, chars: np.ndarray) -> list[np.ndarray]:
        return [
            chars,
            chars / np.maximum(chars[self.root], 1),
            chars / (self.end - self.index),
            self.in_subtree(self.own_link_chars) / np.maximum(chars, 1),
            self.in_subtree(self.tagged["headline"]),
            self.of_children(self.tagged["headline"]),
            self.of_children(self.tagged["paragraph"]),
            self.of_children(self.in_subtree(self.tagged["text"]) > 1),
            self._prose(chars),
            self.in_subtree(self.cue)
            / np.maximum(self.in_subtree(self.tagged["text"]), 1),
            self.content_name,
            self.group,
        ]

    def _ancestry_features(self, chars: np.ndarray) -> list[np.ndarray]:
        is_headline = self.tagged["headline"]
        has_most_prose = self._prose(chars) == 1
        is_content = (self.tagged["article"] | self.content_name) & ~self.clutter_name
        # A class such as "with-sidebar" is a weak signal on a wrapper around the headline or, if the page has no
        # headline, around the node with the most prose.
        headline_counts = self.in_subtree(is_headline)
        is_wrapper = (
            np.where(
                headline_counts[self.root] > 0,
                headline_counts,
                self.in_subtree(has_most_prose),
            )
            > 0
        )
        # The article root is the innermost element that contains both a headline and paragraphs.
        has_headline_and_body = (headline_counts > 0) & (
            self.in_subtree(self.tagged["text"]) > headline_counts
        )
        is_article_root = has_headline_and_body & (
            self.of_children(has_headline_and_body) == 0
        )
        is_boilerplate = (
            self.tagged["clutter"]
            | (self.tagged["form"] | self.clutter_name) & ~is_wrapper
        )
        flags = (
            is_content,
            is_boilerplate,
            self.clutter_name,
            self.tagged["header"],
            has_most_prose,
            is_article_root,
        )
        return [
            self.depth,
            *map(self.from_root, flags),
            self.in_subtree(is_content),
            self.in_subtree(has_most_prose),
            self.in_subtree(is_content)[self.root],
            headline_counts[self.root],
            headline_counts[self.root] - self.earlier_on_page(is_headline),
            self.earlier_on_page(self.own_chars) / np.maximum(chars[self.root], 1),
        ]

    def _sibling_features(self, chars: np.ndarray) -> list[np.ndarray]:
        """Compute sibling features. A text node that is an only child inherits those of its parent element."""
        num_siblings = np.maximum(self.of_children(np.ones(len(chars))), 1)[self.parent]
        order = np.argsort(self.parent, kind="stable")
        position = np.empty(len(chars))
        position[order] = positions_within_sequences(
            find_runs(self.parent[order])[1]
        ) - (self.depth[order] == 1)
        _, group_idx, group_sizes = np.unique(
            self.parent * (len(TAG_GROUPS) + 1) + self.group, False, True, True
        )
        element = np.where(
            self.tagged["text"] & (num_siblings == 1), self.parent, self.index
        )
        ratio_to_mean = chars * num_siblings / np.maximum(chars[self.parent], 1)
        return [
            values[element]
            for values in (
                num_siblings,
                position,
                num_siblings - position,
                group_sizes[group_idx] / num_siblings,
                ratio_to_mean,
            )
        ]
