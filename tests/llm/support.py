"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "block chain component_id content copy decoded document domain draw epoch fingerprint keep_id kept lang_pred "
    "n_tokens path position purpose query_id rank rendered run salt score section seed shard spans start token_ids "
    "verdict"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "it's  they'll\n\n  e.g., 1,000.50 \n",
    "a<|endoftext|>b  <|endoftext|>\n<|endoftext|><s></s><unk> <|end",
    "naïve\u00a0 café\u3000 日本語\u2028\nx \u2581 \u2581y\x85 z\x1c 🌮👩‍👩‍👧 e\u0301\n\u0301",
    "\x00 nul\x00\ufffd",
    " " * 70 + "indented\r\n" + "=" * 300,
    "ab" * 20_000,
]


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words. Texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_document_table(rows: Iterable[tuple] | Mapping[int, str | None]) -> pa.Table:
    """Build a document table from tuples of leading column values or an ID-to-text mapping. Other columns are null."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple] | Mapping[int, str | None]
) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to catch name collisions in the operators."""
    return with_clashing_columns(
        spark.createDataFrame(make_document_table(rows)).repartition(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def write_corpus(directory: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def read_corpus_texts(data_dir: str) -> dict[int, str]:
    """Return the corpus texts keyed by document ID, replacing nulls with empty strings."""
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return {doc_id: text or "" for doc_id, text in zip(table["doc_id"], table["text"])}


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, table_name: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        expected = connection.sql(sql)
        expected_types = [
            str(dtype).lower().replace("varchar", "string").replace("integer", "int")
            for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert sorted(map(tuple, result.collect())) == sorted(expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
