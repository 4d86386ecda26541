"""Predefined corpus jobs. Each applies one operator to full tables in a directory of Parquet exports.

The tables are ``documents(doc_id, text, source)``, ``labels(doc_id, toxic)``, ``pages(page_id, url, html)`` and
``embeddings(vec_id, embedding)``. Additional columns are ignored.
"""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, sha2, size

from txnmart.llm.bpe import BytePairCodec
from txnmart.llm.frames import assign_fold, read_table
from txnmart.llm.jaccard import jaccard_join
from txnmart.llm.layouts import generate_layout_examples
from txnmart.llm.main_text import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
    label_by_text,
)
from txnmart.llm.mixing import MixConfig, plan_mix
from txnmart.llm.neighbours import find_nearest_neighbours
from txnmart.llm.pitman_yor import fit_pitman_yor
from txnmart.llm.quality import assess_quality
from txnmart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from txnmart.llm.url_filter import (
    UrlRule,
    filter_urls,
    fit_url_model,
    generate_seed_labels,
)

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# Hostname keywords that indicate adult content, ads, gambling, drugs or spam.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)
MIX_RECIPE = MixConfig(weights=(5, 2, 1), volume=1.0, max_rate=3)
TOXICITY_THRESHOLD = 0.7
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by ``URL_RULES``, falling back to a tree model trained on the rules and host keywords."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(
        pages,
        URL_RULES,
        fit_url_model(generate_seed_labels(pages, URL_RULES, UNWANTED_HOST_WORDS)),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 20, k: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by ``query_every``, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % query_every == 0), embeddings, k
    )


def source_mix(
    spark: SparkSession, data_dir: str, config: MixConfig = MIX_RECIPE
) -> DataFrame:
    """Return each document's source target and the words it contributes to the mix (``taken``), including repeats."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), config)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "row.doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and locate its toxic sentences. A third of the labels are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 3) == 1
    scores = score_toxicity(
        docs,
        fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out)),
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "offending"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    codec = load_default_codec(tokenizer_dir)
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _ids_sha256("ids").alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a model trained on all but a ``held_out`` tenth."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 10) == 0
    model = fit_pitman_yor(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line-cleaning statistics and whether it passes the filter."""
    return assess_quality(read_table(spark, data_dir, "documents")).drop("clean_text")


def page_texts(
    spark: SparkSession, data_dir: str, num_layouts: int = 3000
) -> DataFrame:
    """Extract each page's main text with a model trained on ``num_layouts`` synthetic pages and the crawl's markup."""
    pages = read_table(spark, data_dir, "pages")
    examples = [
        label_by_text(html, text)
        for html, text in generate_layout_examples(num_layouts)
    ]
    return extract_main_text(pages, fit_extractor([*examples, *label_by_markup(pages)]))


def load_default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the multilingual BPE ranks from ``tokenizer_dir``, or from the ``TOKENIZER_DIR`` environment variable."""
    return BytePairCodec.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )


def _ids_sha256(ids_col: str) -> Column:
    """Return the SHA-256 digest of the token ids, encoded as little-endian unsigned 32-bit integers."""

    @arrow_udf("string")
    def ids_sha256(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                for row in id_lists
            ],
            pa.string(),
        )

    return ids_sha256(ids_col)
