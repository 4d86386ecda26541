import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import make_df_from_columns, values
from txnmart.llm.boosting import fit_trees
from txnmart.llm.frames import deduplicate_by_key
from txnmart.llm.packing import pack_arrays, unpack_arrays
from txnmart.llm.words import hash_words


@given(st.lists(st.none() | st.text("aAbäÄ\x00 \n\x0b\x1c ", max_size=40), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = hash_words(pa.array(texts, pa.string()))
    words_per_text = [(text or "").encode().lower().split() for text in texts]
    words = [word for text_words in words_per_text for word in text_words]
    assert counts.tolist() == list(map(len, words_per_text))
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@given(st.lists(st.tuples(st.integers(0, 2**63 - 1), st.integers(0, 300))))
def test_pack_arrays_round_trip(rows):
    arrays = np.array(rows, np.int64).reshape(-1, 2).T
    assert np.array_equal(unpack_arrays(pack_arrays(*arrays)), arrays)


def test_deduplicate_by_key_keeps_max_value(spark):
    df = make_df_from_columns(
        spark, key=[1, 1, 1, 2, 3, 3, None], value=["a", "b", None, None, "c", "c", "d"]
    )
    assert values(deduplicate_by_key(df, "key", "value")) == [
        (1, "b"),
        (2, None),
        (3, "c"),
    ]


def test_trees_learn_feature_interaction_and_match_sql_logits(spark):
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = fit_trees(features[:2000], labels[:2000], trees=15, depth=3)
    logits = trees.logits(features[2000:])
    assert np.mean((logits > 0) == labels[2000:]) > 0.97

    logits_df = make_df_from_columns(
        spark, **dict(zip("abc", features[2000:].T))
    ).select(trees.logit_column("abc").alias("logit"))
    assert values(logits_df, "logit") == pytest.approx(sorted(logits))
