"""Helpers for building small test corpora. All texts, insults and addresses in these tests are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that collide with the operators' output or intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = "row size score copies count kept rate target node block place slot host path _origin _salts a.b".split()


def generate_text(num_words: int, seed: object) -> str:
    """Generate ten-word sentences from a vocabulary large enough that different seeds have almost no overlap."""
    rng = random.Random(str(seed))
    return " ".join(
        f"w{rng.randrange(50_000)}{'.' * (i % 10 == 9 or i == num_words - 1)}"
        for i in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Ä b",
    "ä B",
    "a b c\x1cd\x00e",
    "four words\r\nonly here",
    "😀 𝒳 漢字 é é five six",
    "same line\n\nsame line\n \n \nsame line\r\n",
    "la " * 300,
    "x" * 70_000,
    generate_text(30_000, "long"),
]


def table(
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
    sources: Iterable | None = None,
) -> pa.Table:
    texts = list(texts)
    return pa.table(
        [list(ids or range(len(texts))), texts, list(sources or ["web"] * len(texts))],
        schema=DOCUMENT_SCHEMA,
    )


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], **columns: Iterable
) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(table(texts, **columns)).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def export_tables(export_dir: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, export_dir / f"{name}.parquet")
    return str(export_dir)


def read(export_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{export_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
