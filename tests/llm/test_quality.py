import pytest

from tests.llm.corpus import collect_by_id, make_documents_df, generate_text, read
from tests.support import assert_same_rows, get_final_plan, query_exports, values
from txnmart.llm.jobs import quality_verdicts
from txnmart.llm.quality import QualityPolicy, assess_quality, filter_by_quality
from txnmart.llm.sql import QUALITY_FIGURES_SQL

BODY_TEXT = generate_text(80, "body")
FAILING_LINES = {
    "Home | News | Sport | Contact": "navigation",
    "  Read more... ": "navigation",
    "This site uses cookies. Fine?": "boilerplate",
    "© 2020 Nobody. All rights reserved.": "boilerplate",
    "cheap shoes best shoes red shoes": "punctuation",
    "BUY!! NOW!! TODAY!!": "punctuation",
    "win$$$ big### now.": "punctuation",
}
PASSING_LINES = [
    "",
    "  ",
    'He said "yes."',
    "Costs rose by 5% to $3 in that year.",
    "你好。",
    f"{BODY_TEXT} See our privacy policy.",
]


def test_quality_metrics_match_reference_sql(spark, corpus):
    expected = query_exports(corpus, QUALITY_FIGURES_SQL)
    assert_same_rows(
        quality_verdicts(spark, corpus).select(expected.column_names).toArrow(),
        expected,
    )


def test_verdicts_match_labels_when_base_rules_pass(spark, sample_exports):
    results = collect_by_id(quality_verdicts(spark, sample_exports))
    assert not any(row["kept"] for row in results.values() if row["base_failed"])
    labeled_rows = [
        (results[label["doc_id"]], label["quality"])
        for label in read(sample_exports, "labels")
    ]
    matches = [
        row["kept"] == expected
        for row, expected in labeled_rows
        if not row["base_failed"]
    ]
    assert sum(matches) >= 0.99 * len(matches)


def test_each_rule_removes_only_matching_lines(spark):
    lines = [*FAILING_LINES, *PASSING_LINES]
    results = collect_by_id(
        assess_quality(
            make_documents_df(spark, [f"Start.\n{line}\nEnd." for line in lines])
        )
    )
    for doc_id, line in enumerate(lines):
        row, rule = results[doc_id], FAILING_LINES.get(line)
        assert [name for name, count in row["removed_lines"].items() if count] == (
            [rule] if rule else []
        ), line
        assert row["clean_text"] == (
            "Start.\nEnd." if rule else f"Start.\n{line}\nEnd."
        )
        assert row["lost_chars"] == (len(line) if rule else 0)


@pytest.mark.parametrize(("junk", "kept"), [(300, True), (301, False)])
def test_removed_fraction_threshold_is_inclusive(spark, junk, kept):
    text = f"{BODY_TEXT.ljust(999 - junk)}\n{'x' * junk}"
    assert values(assess_quality(make_documents_df(spark, [text])), "kept") == [kept]


def test_filter_preserves_columns_and_duplicates_in_single_pass_without_udfs(spark):
    docs_df = make_documents_df(
        spark,
        [f"menu\n{BODY_TEXT}", f"menu\n{BODY_TEXT}", BODY_TEXT, None, "Short."],
        ids=[1, 1, None, 2, 3],
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id", "text", "kept") == [
        (1, BODY_TEXT, "mine"),
        (1, BODY_TEXT, "mine"),
        (None, BODY_TEXT, "mine"),
    ]
    assert (
        "Python" not in (plan := get_final_plan(filtered_df))
        and plan.count("sort_array") == 1
    )
    assert values(filter_by_quality(make_documents_df(spark, []))) == []


def test_custom_rules_replace_defaults(spark):
    policy = QualityPolicy({"quoted": lambda line: line.startswith(">")}, min_words=1)
    assert values(
        filter_by_quality(make_documents_df(spark, ["> a\nno full stop here"]), policy),
        "text",
    ) == ["no full stop here"]
