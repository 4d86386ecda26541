import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    export_tables,
    generate_text,
    read,
)
from tests.support import make_df_from_columns, values
from txnmart.llm.jobs import toxicity_scores
from txnmart.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, score_toxicity

# Made-up insults.
INSULTS = ["blarg", "zonk", "frubble"]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Fit a model on documents where 'you' precedes every insult but also appears in half of the non-toxic ones."""
    rng = random.Random(0)
    labels = [i % 5 == 0 for i in range(400)]
    remarks = [
        f"You {rng.choice(INSULTS)}!" if is_toxic else rng.choice(["Thank you.", ""])
        for is_toxic in labels
    ]
    docs_df = make_documents_df(
        spark,
        [
            f"{generate_text(40, i)} {remark} {generate_text(30, -i)}"
            for i, remark in enumerate(remarks)
        ],
    )
    return fit_toxicity(
        docs_df,
        make_df_from_columns(
            spark,
            doc_id=[*range(400), 0, None, 1],
            toxic=[*map(int, labels), 0, 1, None],
        ),
    )


def test_classifies_held_out_documents(spark, sample_exports):
    results = collect_by_id(toxicity_scores(spark, sample_exports))
    assert len(results) == len(read(sample_exports, "documents"))
    for doc_id, row in results.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    held_out_labels = [
        label
        for label in read(sample_exports, "labels")
        if results[label["doc_id"]]["held_out"]
    ]
    clean_scores, toxic_scores = (
        np.array(
            [
                results[label["doc_id"]]["score"]
                for label in held_out_labels
                if label["toxic"] == target
            ]
        )
        for target in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9
    assert (toxic_scores >= 0.7).mean() > 0.7 and (clean_scores >= 0.7).mean() < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, sample_exports, tmp_path):
    results = collect_by_id(toxicity_scores(spark, sample_exports))
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ results[row["doc_id"]]["held_out"]}
        for row in read(sample_exports, "labels")
    ]
    docs = pq.read_table(
        f"{sample_exports}/documents.parquet", columns=["doc_id", "text"]
    )
    assert (
        collect_by_id(
            toxicity_scores(
                spark,
                export_tables(
                    tmp_path,
                    documents=docs,
                    labels=pa.Table.from_pylist(flipped_labels),
                ),
            )
        )
        == results
    )


def test_locates_toxic_span_at_end_of_long_text(spark, model):
    texts = [
        f"😀 Thank you. {generate_text(20_000, 'long')}\nWhat a ZONK, really! Good day.",
        "Version 1.5 is frubble",
    ]
    results = collect_by_id(score_toxicity(make_documents_df(spark, texts), model))
    span_texts = [
        [text[span["start"] : span["end"]] for span in results[doc_id]["offending"]]
        for doc_id, text in enumerate(texts)
    ]
    assert span_texts == [["What a ZONK, really!"], ["Version 1.5 is frubble"]]
    assert all(row["score"] > 0.9 for row in results.values())


def fit_test_model(
    spark, toxic_texts: list[str], clean_texts: list[str]
) -> ToxicityModel:
    labels = [1] * len(toxic_texts) + [0] * len(clean_texts)
    return fit_toxicity(
        make_documents_df(spark, toxic_texts + clean_texts),
        make_df_from_columns(spark, doc_id=range(len(labels)), toxic=labels),
    )


def test_benign_words_in_near_duplicate_toxic_texts_score_low(spark):
    body = generate_text(200, "copied")
    toxic_texts = [f"{body} Zonk! Copy {i}." for i in range(150)] + [
        f"{generate_text(50, i)} Zonk!" for i in range(30)
    ]
    model = fit_test_model(
        spark, toxic_texts, [generate_text(50, -i) for i in range(1, 300)]
    )
    assert (
        model.judge_text(body)["score"] < 0.1
        and model.judge_text(f"{body} Zonk!")["score"] > 0.9
    )


def test_flags_co_occurring_insults_and_unseen_stem_variants(spark):
    toxic_texts = [
        f"Zonk! {generate_text(40, i)} {'Blarg!' * (i % 2)} Frubble{i}!"
        for i in range(40)
    ]
    model = fit_test_model(
        spark,
        toxic_texts,
        [
            f"{generate_text(40, -i)} {'Frubble.' * (i % 10 == 0)}"
            for i in range(1, 300)
        ],
    )
    span_counts = [
        len(model.judge_text(text)["offending"])
        for text in ("Blarg!", "Frubbleish!", "Frubble.")
    ]
    assert span_counts == [1, 1, 0]


@pytest.mark.parametrize(
    ("toxic", "clean"),
    [([""], [None]), (["zonk", "zonk zonk"], [""]), ([None], ["fine"])],
)
def test_empty_training_texts_yield_valid_probabilities(spark, toxic, clean):
    assert all(
        0 < prediction["score"] < 1
        for prediction in fit_test_model(spark, toxic, clean).judge_texts(
            ["", "zonk", "fine"]
        )
    )


def test_sentence_scores_combine_by_noisy_or():
    model = ToxicityModel({"zonk": 30.0}, bias=-30.0, leak=-np.log(9))
    assert model.judge_text("Zonk. Fine. Zonk zonk.")["score"] == pytest.approx(
        1 - 0.9 * 0.5 * 0.5
    )


def test_drop_toxic_preserves_edge_case_rows_duplicates_and_columns(spark, model):
    docs_df = make_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, "Thank you.", "blarg"],
        ids=[None] * len(EDGE_CASE_TEXTS) + [1, 2],
    )
    assert values(drop_toxic(docs_df, model, 0.7)) == values(
        docs_df.filter("doc_id IS DISTINCT FROM 2")
    )


@pytest.mark.parametrize("texts", [[], [None, "", "zonk"]])
def test_flags_nothing_without_toxic_training_examples(spark, texts):
    docs_df = make_documents_df(spark, texts)
    scored_df = score_toxicity(
        docs_df,
        fit_toxicity(
            docs_df, make_df_from_columns(spark, doc_id=[0, 1, 2], toxic=[0, 0, 0])
        ),
    )
    assert values(scored_df, "score", "offending") == [(pytest.approx(0.2), [])] * len(
        texts
    )
