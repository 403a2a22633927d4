"""Helpers for building small test corpora. All texts, words and labels are synthetic."""

from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "\x00\x1f\x7f",
    "\u0301",
    "漢字 😀 İß",
    "long " * 60_000,
]


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None, **columns
) -> DataFrame:
    """Create a DataFrame of doc_id, text and any extra columns. IDs default to 0, 1, 2, ..."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    )


def labels(spark: SparkSession, label_col: str, values: list) -> DataFrame:
    """Create a DataFrame of integer labels for the first `len(values)` documents."""
    return make_documents(
        spark, [None] * len(values), **{label_col: pa.array(values, pa.int32())}
    )


def words(rng: Random, count: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    """Generate `count` random words. Duplicates are possible but rare."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(rng: Random, count: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a text of `count` random words."""
    return " ".join(words(rng, count, alphabet))


def assert_agrees_with_sql(result: DataFrame, sql: str, corpus_dir: str) -> None:
    """Assert that `result` has the same columns and rows as `sql` run on the corpus in DuckDB."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    expected = connection.execute(sql)
    assert result.columns == [column[0] for column in expected.description]
    assert sorted(map(tuple, result.collect())) == sorted(expected.fetchall())


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan as text."""
    df.explain()
    return capsys.readouterr().out
