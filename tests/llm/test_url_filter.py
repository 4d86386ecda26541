import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, isnotnull, isnull, when

from tests.llm.corpus import export_tables, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_df_from_columns,
    query_exports,
    values,
)
from txnmart.llm.jobs import URL_RULES, url_verdicts
from txnmart.llm.sql import URL_RULE_MATCHES_SQL
from txnmart.llm.url_filter import filter_urls, fit_url_model

EDGE_CASE_URLS = [
    None,
    "",
    "no scheme.net/",
    "://",
    "http://NET/",
    "http://a.net",
    "http://a.net?x=/en/",
    "http://magnet/",
    "HTTP://WWW.Example.NET/en/1#x",
    "http://badexample.net/en/",
    "http://example.net/EN/",
    "http://example.net:80/en/",
    "http://É.example.com/de/",
    "http://a.org/fr",
    "x?u=http://a.org/fr/://b.net/",
    "http://a.net/\nb",
    "http://" + "a" * 50_000,
]


@pytest.fixture(scope="module")
def odd_pages(tmp_path_factory) -> str:
    urls = EDGE_CASE_URLS * 2
    return export_tables(
        tmp_path_factory.mktemp("odd-pages"),
        pages=pa.table({"page_id": range(len(urls)), "url": urls}),
    )


@pytest.mark.parametrize("pages", ["sample_exports", "odd_pages"])
def test_url_parsing_and_rules_match_reference_sql(spark, request, pages):
    export_dir = request.getfixturevalue(pages)
    verdicts_df = url_verdicts(spark, export_dir)
    rule_matches_df = verdicts_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        when(isnotnull("rule"), col("verdict")).alias("verdict"),
    )
    assert_same_rows(
        rule_matches_df.toArrow(), query_exports(export_dir, URL_RULE_MATCHES_SQL)
    )
    for verdict, score in values(
        verdicts_df.filter(isnull("rule")), "verdict", "score"
    ):
        assert verdict == ("block" if score > 0.5 else "allow")
    assert not any(
        node in get_final_plan(verdicts_df) for node in ("Python", "Exchange")
    )


def generate_url(rng: random.Random, is_blocked: bool) -> str:
    """Generate a URL. Blocked URLs have one of three traits: a random host, many query parameters, or one of two TLDs."""
    trait = rng.randrange(3) if is_blocked else None
    host = (
        "".join(rng.choices("0123456789xqzk", k=8))
        if trait == 0
        else rng.choice(["news", "library", "cityhall"])
    )
    tld = rng.choice(["aaa", "ccc"] if trait == 1 else ["bbb", "ddd"])
    query = "&".join(
        f"{key}=1"
        for key in "abcdef"[: rng.randint(4, 6) if trait == 2 else rng.randint(0, 2)]
    )
    return f"https://{host}.{tld}/{'page/' * rng.randint(0, 4)}{rng.randrange(10**5)}?{query}"


def test_tree_model_classifies_held_out_urls(spark):
    rng = random.Random(0)
    labels = [rng.random() < 0.3 for _ in range(2000)]
    pages_df = with_conflicting_columns(
        make_df_from_columns(
            spark,
            page_id=range(2000),
            url=[generate_url(rng, is_blocked) for is_blocked in labels],
            blocked=labels,
        )
    )
    model = fit_url_model(pages_df.filter("page_id >= 500"), max_examples=1000)
    verdicts = values(
        filter_urls(pages_df.filter("page_id < 500"), [], model), "page_id", "verdict"
    )
    assert (
        sum((verdict == "block") == labels[page_id] for page_id, verdict in verdicts)
        >= 490
    )


def test_without_labels_only_rules_block(spark):
    pages_df = make_df_from_columns(
        spark,
        page_id=[1, 1, None],
        url=["http://a.net/", "http://a.net/", None],
        blocked=[None, None, True],
    )
    model = fit_url_model(pages_df)
    expected = [(1, "block", 0.5), (1, "block", 0.5), (None, "allow", 0.5)]
    assert (
        values(filter_urls(pages_df, URL_RULES, model), "page_id", "verdict", "score")
        == expected
    )
    assert values(filter_urls(pages_df.limit(0), URL_RULES, model)) == []
