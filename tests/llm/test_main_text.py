import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    read,
    with_conflicting_columns,
)
from tests.support import make_df_from_columns, values
from txnmart.llm.boosting import BoostedTrees
from txnmart.llm.dom import parse
from txnmart.llm.jobs import page_texts
from txnmart.llm.layouts import generate_layout_examples
from txnmart.llm.main_text import (
    decode,
    extract_main_text,
    fit_extractor,
    label_by_text,
    extract_texts_from_html,
)

ARTICLE_BLOCKS = [
    "River rises & falls",
    generate_text(45, 1),
    generate_text(70, 2),
    "Short one.",
    generate_text(30, 3),
]
ARTICLE_TEMPLATE = "<h1>River rises &amp; falls</h1><p>{1}</p><p>{2}</p>{advert}<p>Short <em>one</em>.</p><p>{4}</p>"
MENU_HTML = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul>'
COMMENT_TEXT = generate_text(60, "made-up comment")
HAND_WRITTEN_PAGES = {
    "semantic tags": f"""<header><p>The Daily Example</p><nav>{MENU_HTML}</nav></header><dialog open>We use cookies.</dialog>
        <main><article>{ARTICLE_TEMPLATE.format(*ARTICLE_BLOCKS, advert="<aside>Buy a boat today.</aside>")}
        <footer>Filed under floods</footer></article>
        <section id="comments"><h2>2 comments</h2><article><p>{COMMENT_TEXT}</p></article></section></main>
        <aside><h3>About us</h3><p>{COMMENT_TEXT}</p></aside><footer>&copy; Nobody</footer>""",
    "class names": f"""<div id="topBar">{MENU_HTML}</div><div class="cookie-notice">We use cookies.<button>OK</button></div>
        <div class="page has-sidebar">
        <div class="entry-content">{ARTICLE_TEMPLATE.format(*ARTICLE_BLOCKS, advert='<div class="ad">Boats!</div>')}
        </div><div class="sidebar"><p>{COMMENT_TEXT}</p></div></div>
        <div class="commentList"><div><p>{COMMENT_TEXT}</p></div></div>
        <form><p>Get our letter every week.</p><input></form><div class="site-footer">&copy; Nobody</div>""",
    "no hints": f"""<div class="x1">{MENU_HTML}</div><div class="x2"><div class="x3">{ARTICLE_TEMPLATE.format(*ARTICLE_BLOCKS, advert="")}</div>
        <div class="x4"><h3>More</h3>{MENU_HTML}</div></div><div class="x5"><div><b>Ann</b><p>{generate_text(20, 5)}</p></div>
        <div><b>Bob</b><p>{generate_text(35, 6)}</p></div></div>
        <div class="x6">&copy; Nobody. Printed on recycled pixels.</div>""",
    "table": f"""<table><tr><td>{MENU_HTML}<td>{ARTICLE_TEMPLATE.format(*ARTICLE_BLOCKS, advert="")}<tr><td colspan=2>&copy; Nobody</table>""",
}


@pytest.fixture(scope="module")
def extractor() -> BoostedTrees:
    return fit_extractor(
        label_by_text(*example) for example in generate_layout_examples(3000)
    )


def extract_text_blocks(page: str) -> list[str]:
    return [node.text for node in parse(page) if node.text]


def test_extracts_full_articles_from_sample_pages(spark, sample_exports):
    actual = collect_by_id(page_texts(spark, sample_exports), "page_id")
    pages = read(sample_exports, "pages")
    assert len(actual) == len(pages)
    for page in pages:
        blocks = re.split(
            "</?p>|</?h1>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        assert actual[page["page_id"]] == {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }


def test_accuracy_on_held_out_layouts(extractor):
    pages, expected = zip(*generate_layout_examples(300, seed=1))
    assert (
        np.mean(
            [
                actual == text
                for actual, text in zip(
                    extract_texts_from_html(pages, extractor), expected
                )
            ]
        )
        > 0.9
    )


@pytest.mark.parametrize("style", HAND_WRITTEN_PAGES)
def test_extracts_article_from_hand_written_pages(extractor, style):
    assert (
        extract_texts_from_html([HAND_WRITTEN_PAGES[style]], extractor)[0].split("\n")
        == ARTICLE_BLOCKS
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<title>t</title><script>var a='</p>'</script><style>p{}</style><!-- no --><p>a<b>b<br>c<p>d",
            ["ab c", "d"],
        ),
        (
            "<p> a\n\t&nbsp;b &lt;i&gt; &#x1F600;&amp;amp; 1 < 2</p></p></div>tail",
            ["a b <i> 😀&amp; 1 < 2", "tail"],
        ),
        (f"<p>a&#{'9' * 5000};b", ["a\ufffdb"]),
        (
            "<div hidden><div>x</div>y</div>a<span style='DISPLAY: none'>z</span>b<hr>c",
            ["ab", "c"],
        ),
        (
            "<div><span hidden>never closed</div><ul><li hidden>x<li>seen</ul><![if ie]>end<![",
            ["seen", "end"],
        ),
        ("<p>text" + "<a " * 100_000, ["text"]),
    ],
    ids=[
        "unseen",
        "references",
        "endless reference",
        "hidden",
        "unclosed",
        "endless tag",
    ],
)
def test_parses_html_into_text_blocks(page, expected):
    assert extract_text_blocks(page) == expected


@settings(deadline=None)
@given(
    pieces=st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <tr> <a\thref> </a> <svg> <br/> <!-- <! < & x".split()
        )
    )
)
def test_malformed_html_parses_to_valid_tree(extractor, pieces):
    nodes = parse(page := "".join(pieces))
    for index, node in enumerate(nodes[1:], start=1):
        assert (
            node.parent < index < node.end <= nodes[node.parent].end
            and node.depth == nodes[node.parent].depth + 1
        )
    assert set(extract_texts_from_html([page], extractor)[0].splitlines()) <= set(
        extract_text_blocks(page)
    )


@pytest.mark.parametrize("seed", range(20))
def test_decode_finds_optimal_labeling_without_orphan_nodes(seed):
    parent = np.array([0, 0, 1, 1, 3, 0, 5, 7, 7])
    depth = np.array([0, 1, 2, 2, 3, 1, 2, 0, 1])
    logits = np.random.default_rng(seed).standard_normal(len(parent))
    labelings = np.array(list(product([False, True], repeat=len(parent))))
    valid_labelings = labelings[(labelings <= labelings[:, parent]).all(axis=1)]
    assert (
        decode(logits, parent, depth).tolist()
        == valid_labelings[(valid_labelings @ logits).argmax()].tolist()
    )


def test_handles_null_duplicate_deeply_nested_and_very_long_pages(spark, extractor):
    paragraphs = [generate_text(40, i) for i in range(5000)]
    html_sources = [
        None,
        "",
        f"{'<div>' * 3000}<p>{ARTICLE_BLOCKS[1]}",
        f"<article><p>{'<p>'.join(paragraphs)}</article>",
    ]
    pages_df = with_conflicting_columns(
        make_df_from_columns(
            spark, page_id=[1, 1, 2, None], url=["u", "u", None, "v"], html=html_sources
        )
    )
    expected = [
        (1, "u", ""),
        (1, "u", ""),
        (2, None, ARTICLE_BLOCKS[1]),
        (None, "v", "\n".join(paragraphs)),
    ]
    assert values(extract_main_text(pages_df, extractor)) == [
        (*row, len(row[-1])) for row in expected
    ]
    assert values(extract_main_text(pages_df.limit(0), extractor)) == []
