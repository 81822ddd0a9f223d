"""Corpus table loading and the conventions shared by all document operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfork.session import apply_job_defaults
from tallyfork.sources.folders import literal_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the corpus directory. It may be a single file or a directory of files."""
    return apply_job_defaults(spark).read.parquet(
        literal_path(f"{data_dir}/{name}.parquet")
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with "". Rows with a null id can't be reported, so drop them."""
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return texts.filter("doc_id IS NOT NULL")


def lookup_documents(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return the full document for each row of `selected_ids`, joined on `doc_id`.

    Documents are deduplicated by id, keeping the row whose text sorts last.
    """
    keyed_docs = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("document")
    )
    id_window = Window.partitionBy("doc_id").orderBy(F.desc("document.text"))
    deduplicated = keyed_docs.withColumn("copy", F.row_number().over(id_window)).filter(
        "copy = 1"
    )
    return deduplicated.join(
        selected_ids.select("doc_id").hint("merge"), "doc_id"
    ).select("document.*")
