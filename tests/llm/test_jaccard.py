import random

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, export_tables, generate_text, table
from tests.support import assert_same_rows, query_exports, settings, values
from txnmart.llm import tiles
from txnmart.llm.batches import map_groups
from txnmart.llm.divide_skip import InvertedIndex
from txnmart.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_components,
)
from txnmart.llm.jobs import near_duplicates
from txnmart.llm.shingles import SimilarityConfig
from txnmart.llm.sql import NEAR_DUPLICATES_SQL


def test_components_and_edges_match_reference_sql(spark, corpus):
    assert_same_rows(
        near_duplicates(spark, corpus).toArrow(),
        query_exports(corpus, NEAR_DUPLICATES_SQL),
    )


def test_finds_all_edges_with_shared_passages_chains_and_borderline_duplicates(
    spark, tmp_path
):
    rng = random.Random(0)
    base_words = generate_text(120, "base").split()
    passage = generate_text(60, "passage")
    chain_words = generate_text(400, 1).split()

    def make_variant(num_edits: int) -> str:
        positions = rng.sample(range(len(base_words)), num_edits)
        return " ".join(
            rng.choice("xy") if i in positions else word
            for i, word in enumerate(base_words)
        )

    texts = [
        *(make_variant(rng.randint(0, 4)) for _ in range(400)),
        *(f"{passage} {generate_text(rng.randint(1, 25), i)}" for i in range(200)),
        *(" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)),
        *(
            " ".join(generate_text(60, f"cut {size}").split()[:num_words])
            for size in range(5, 50)
            for num_words in (size, size * 4 // 5 + 1)
        ),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(200)),
    ]
    rng.shuffle(texts)
    docs = make_documents_df(spark, texts)
    expected = query_exports(
        export_tables(tmp_path, documents=table(texts)), NEAR_DUPLICATES_SQL
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(jaccard_join(docs, slice_shingles=4000).toArrow(), expected)
    components_df = near_duplicate_components(docs, slice_shingles=2000)
    assert_same_rows(components_df.toArrow(), expected.select(components_df.columns))


def test_tile_replication_is_bounded_with_many_near_duplicates_and_shared_passages(
    spark, monkeypatch
):
    shuffled_row_counts = []

    def map_groups_spy(df, *args):
        shuffled_row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(tiles, "map_groups", map_groups_spy)
    near_duplicate_texts = [
        f"{generate_text(60, 'flood')} number {i}" for i in range(3000)
    ]
    shared_passage_texts = [
        f"{generate_text(60, 'passage')} {generate_text(10, i)}" for i in range(3000)
    ]
    components_df = near_duplicate_components(
        make_documents_df(spark, near_duplicate_texts + shared_passage_texts),
        slice_shingles=10_000,
    )
    assert values(components_df, "component_id") == [0] * 3000 + list(range(3000, 6000))
    assert sum(shuffled_row_counts) < 4 * 3000


@pytest.mark.parametrize("seed", range(4))
def test_divide_skip_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    # Token values grow with the set index, so most posting lists have no entries in most pages, forcing the merge to skip.
    sets = [
        np.unique([*rng.integers(0, 6, 3), *(10 + i // 40 + rng.integers(0, 12, 9))])
        for i in range(1500)
    ]
    index = InvertedIndex(sets)
    eligible = rng.random(len(sets)) < 0.8
    for query in (
        np.union1d(sets[first], sets[second][-2:])
        for first, second in rng.integers(0, len(sets), (15, 2))
    ):
        expected_overlaps = np.array([len(set(query) & set(tokens)) for tokens in sets])
        for threshold in range(1, len(query) + 2):
            matches, overlaps = index.search(query, threshold, eligible)
            assert (
                matches.tolist()
                == np.flatnonzero(eligible & (expected_overlaps >= threshold)).tolist()
            )
            assert overlaps.tolist() == expected_overlaps[matches].tolist()


def test_custom_similarity_threshold_is_inclusive(spark):
    docs = make_documents_df(spark, ["a b c", "a b d", "p q r s", "p q t"])
    assert values(jaccard_join(docs, SimilarityConfig(words=1, min_pct=50))) == [
        (0, 3, 0, 1),
        (1, 3, 0, 1),
        (2, 4, 2, 0),
        (3, 3, 3, 0),
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(100, "kept")
    docs = make_documents_df(
        spark,
        [text, text, f"{text} more", text.upper(), None, "", "no id"],
        ids=[1, 1, 2, 3, 4, 5, None],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text") == [(1, text), (4, None), (5, "")]


def test_handles_empty_input(spark):
    assert values(jaccard_join(make_documents_df(spark, []))) == []
