"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage consumes the previous stage's output. Results are materialized to the cluster's shared directory and read
back, so losing an executor recomputes at most part of one stage.

Every stage processes texts of any length without truncation, returns an empty DataFrame for empty input, and avoids
name collisions between its own columns and the input's. Each docstring describes null and duplicate row handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork.llm import bpe
from tallyfork.llm.corpus import read_table
from tallyfork.llm.exact_dedup import drop_exact_duplicates
from tallyfork.llm.jobs import BYTE_TOKENIZER, TRAINING_MIXTURE
from tallyfork.llm.language_id import filter_by_language_score, train_language_model
from tallyfork.llm.mixing import mix_documents, with_training_order
from tallyfork.llm.simhash import drop_near_duplicates
from tallyfork.llm.tokenizer_files import tokenizer_path
from tallyfork.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts with no letters or a low language score.

    Null and empty texts are dropped. Duplicate rows and rows with a null id are kept.
    """
    return filter_by_language_score(
        docs, train_language_model(docs), MIN_LANGUAGE_SCORE
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, or the first on a tie.

    Null texts are treated as empty. Duplicate rows are kept once, and rows with a null id are dropped.
    """
    return drop_exact_duplicates(docs, keep_longest=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the first document in each connected component of similar SimHash fingerprints.

    Null and empty texts form one component. Duplicate rows are kept once, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, with sizes measured in words. A document appears once per epoch that uses it.

    Texts with no words and rows with a null id are never sampled. Duplicate rows count once.
    """
    return mix_documents(docs, TRAINING_MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, and add a round-trip decoding flag and the training order.

    Sort by `epoch` and `draw` for training. Duplicates of a row are assigned to later epochs. Null texts have no tokens.
    """
    encoded_df = bpe.encode_and_verify(
        with_training_order(docs, TRAINING_MIXTURE), tokenizer_path(BYTE_TOKENIZER)
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        n_tokens,
        "decodes_to_text",
        "epoch",
        "draw",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
