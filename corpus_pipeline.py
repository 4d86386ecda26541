"""Turn raw documents into training tokens: filter by toxicity and quality, deduplicate, mix sources, and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the export directory, and processes the full output of
the previous stage. All stages except the last preserve the columns of ``docs``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from txnmart.llm.frames import read_table, materialize_and_free_shuffles
from txnmart.llm.jaccard import drop_near_duplicates
from txnmart.llm.jobs import MIX_RECIPE, TOXICITY_THRESHOLD, load_default_codec
from txnmart.llm.mixing import mix_sources
from txnmart.llm.quality import filter_by_quality
from txnmart.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on all labelled documents in ``sf_dir``. Keep null and empty texts."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including null and empty documents."""
    filtered_df = filter_by_quality(docs)
    if "n_chars" not in docs.columns:
        return filtered_df
    return filtered_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each group of exact and near duplicates. Drop rows with a null ID."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated rows keep their ``doc_id``."""
    return mix_sources(docs, MIX_RECIPE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, ``source``, token ``ids`` and ``n_tokens``."""
    encoded_df = docs.select(
        "doc_id", "source", load_default_codec().encode("text").alias("ids")
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", clean_lines),
    ("near_duplicates", deduplicate),
    ("source_mix", mix),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_free_shuffles(stage(spark, docs, sf_dir))
    return docs
