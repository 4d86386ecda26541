import math
from collections import Counter
from itertools import cycle

import pytest

from tests.llm.corpus import collect_by_id, make_documents_df, read
from tests.support import get_final_plan, settings, values
from txnmart.llm.jobs import source_mix
from txnmart.llm.mixing import MixConfig, mix_sources, plan_mix


def expected_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {
        source: sum(sizes.values()) * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    while over_cap := [
        source for source in weights if targets[source] > 3 * sizes[source]
    ]:
        excess = sum(targets[source] - 3 * sizes[source] for source in over_cap)
        targets |= {source: 3 * sizes[source] for source in over_cap}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }
        targets |= {
            source: targets[source] + excess * weight / sum(weights.values())
            for source, weight in weights.items()
        }
    return targets


def test_computes_expected_sizes_targets_and_copies(spark, corpus):
    docs = read(corpus, "documents")
    actual = collect_by_id(source_mix(spark, corpus))
    sizes = Counter()
    for doc in docs:
        doc["size"] = len((doc["text"] or "").encode().split())
        sizes[doc["source"]] += doc["size"]
    targets = expected_targets(sizes)
    assert len(actual) == len(docs)
    for doc in docs:
        row, source = actual[doc["doc_id"]], doc["source"]
        assert (row["size"], row["source_size"], row["target"]) == (
            doc["size"],
            sizes[source],
            pytest.approx(targets[source]),
        )
        rate = targets[source] / sizes[source]
        assert row["taken"] in (
            math.floor(rate) * doc["size"],
            math.ceil(rate) * doc["size"],
        )


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, corpus):
    rows = collect_by_id(source_mix(spark, corpus)).values()
    for source in {row["source"] for row in rows}:
        source_rows = [row for row in rows if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
            <= max(row["size"] for row in source_rows) / 2
        )


@pytest.mark.parametrize("tries", [1, 32])
def test_upsampling_is_not_biased_by_document_length(spark, tries):
    docs = make_documents_df(
        spark, ["w", "w " * 20] * 4000, sources=[str(i // 400) for i in range(8000)]
    )
    upsampled_by_size = Counter(
        values(
            plan_mix(docs, MixConfig((1,), volume=1.3, tries=tries)).filter(
                "copies = 2"
            ),
            "size",
        )
    )
    assert upsampled_by_size == pytest.approx({1: 1200, 20: 1200}, rel=0.08)


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    sizes = {"a": 1, "b": 70, "c": 0, "d": 400, None: 600}
    docs = make_documents_df(
        spark, ["w " * size for size in sizes.values()], sources=sizes
    )
    assert dict(
        values(plan_mix(docs, MixConfig((5, 2, 1))), "source", "target")
    ) == pytest.approx(expected_targets(sizes))
    assert values(plan_mix(docs, MixConfig((1,), volume=10)), "copies") == [
        0,
        3,
        3,
        3,
        3,
    ]


def test_mix_matches_weights_regardless_of_partitioning(spark):
    docs = make_documents_df(
        spark, ["two words"] * 9000, sources=["hot"] * 6000 + ["rare", "unnamed"] * 1500
    )
    config = MixConfig({"hot": 3, "rare": 2})
    mixed_df = mix_sources(docs, config)
    assert mixed_df.columns == docs.columns and "Python" not in get_final_plan(mixed_df)
    assert Counter(values(mixed_df, "source")) == pytest.approx(
        {"hot": 5400, "rare": 3600}, rel=0.02
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert values(mix_sources(docs.repartition(7), config), "doc_id") == values(
            mixed_df, "doc_id"
        )


def test_handles_duplicate_rows_null_ids_empty_input_and_invalid_config(spark):
    docs = make_documents_df(spark, ["a b", "a b", "c", None], ids=[1, 1, None, None])
    assert values(mix_sources(docs, MixConfig((1,)))) == values(docs)
    assert values(mix_sources(make_documents_df(spark, []), MixConfig((1,)))) == []
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"a": -1})
    with pytest.raises(ValueError, match="one try"):
        MixConfig((1,), tries=0)
