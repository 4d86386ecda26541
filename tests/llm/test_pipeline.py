from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, export_tables, read
from tests.support import query_exports, values
from txnmart.llm.frames import read_table, materialize_and_free_shuffles
from txnmart.llm.jobs import load_default_codec
from txnmart.llm.sql import NEAR_DUPLICATES_SQL


def collect_stage_results(spark, docs, export_dir: str) -> list[pa.Table]:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize_and_free_shuffles(stage(spark, results[-1], export_dir))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.toArrow() for result in results[1:]]


def test_each_stage_produces_expected_output(spark, sample_exports, tmp_path):
    results = collect_stage_results(
        spark, read_table(spark, sample_exports, "documents"), sample_exports
    )
    non_toxic, high_quality, deduplicated, mixed, encoded = (
        Counter(result["doc_id"].to_pylist()) for result in results
    )
    labels = read(sample_exports, "labels")

    retention_counts = Counter(
        (label["toxic"], label["doc_id"] in non_toxic) for label in labels
    )
    assert (
        retention_counts[1, True] < 0.2 * retention_counts[1, False]
        and retention_counts[0, False] < 0.01 * retention_counts[0, True]
    )
    assert high_quality < non_toxic and not any(
        label["doc_id"] in high_quality for label in labels if not label["quality"]
    )
    assert all(row["n_chars"] == len(row["text"]) for row in results[1].to_pylist())
    component_ids = query_exports(
        export_tables(tmp_path, documents=results[1]), NEAR_DUPLICATES_SQL
    )["component_id"]
    assert deduplicated < high_quality and deduplicated == Counter(
        component_ids.unique().to_pylist()
    )
    assert mixed.keys() < deduplicated.keys() and 1 < max(mixed.values()) <= 3
    assert (
        encoded
        == mixed
        == Counter(values(corpus_pipeline.run(spark, sample_exports), "doc_id"))
    )

    decoded = load_default_codec().decode_lists(
        results[4].sort_by("doc_id")["ids"].combine_chunks()
    )
    assert (
        decoded.cast(pa.string()).to_pylist()
        == results[3].sort_by("doc_id")["text"].to_pylist()
    )


@pytest.mark.parametrize(
    ("texts", "survivors"), [(EDGE_CASE_TEXTS * 2, 1), ([], 0)], ids=["odd", "none"]
)
def test_handles_edge_case_rows_and_empty_input(
    spark, sample_exports, texts, survivors
):
    docs = make_documents_df(
        spark,
        texts,
        ids=[None, *range(-len(texts), -1)][: len(texts)],
        sources=[None] * len(texts),
    )
    assert (
        len(collect_stage_results(spark, docs.union(docs), sample_exports)[-1])
        == survivors
    )
