"""Jobs that apply each operator, with its production settings, to a full table in a corpus directory.

Jobs whose full output would be as large as the corpus return digests instead, which can be used to compare runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork.llm import bpe, pieces
from tallyfork.llm.chat import format_conversations
from tallyfork.llm.chat_digests import digest_windows
from tallyfork.llm.corpus import read_table
from tallyfork.llm.exact_dedup import find_exact_duplicates
from tallyfork.llm.language_id import identify_languages, train_language_model
from tallyfork.llm.link_counts import count_linked_pairs, score_links
from tallyfork.llm.mixing import MixtureLevel, MixtureRecipe, sample_mixture
from tallyfork.llm.passages import find_repeated_passages
from tallyfork.llm.periodic_runs import (
    find_periodic_runs,
    remove_periodic_runs,
    summarize_runs,
)
from tallyfork.llm.simhash import find_near_duplicates
from tallyfork.llm.token_alignment import align_tokens
from tallyfork.llm.token_counts import count_tokens
from tallyfork.llm.token_files import read_token_files, write_token_files
from tallyfork.llm.tokenizer_files import tokenizer_path
from tallyfork.llm.top_k import quantise, top_k_by_inner_product
from tallyfork.sources.folders import temporary_folder
from tallyfork.sources.scratch import materialize

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT = 0
CONTEXT_TOKENS = 4096

# Sources are numbered: 0-9 are web crawls, 10-14 are books, and the rest are reference works.
_SOURCE_DOMAIN_SQL = """
    CASE WHEN source RLIKE '^src[0-9]$' THEN 'web' WHEN source RLIKE '^src1[0-4]$' THEN 'books' ELSE 'reference' END
"""
TRAINING_MIXTURE = MixtureRecipe(
    levels=(
        MixtureLevel(
            "domain",
            {"web": 0.5, "books": 0.3, "reference": 0.2},
            group=_SOURCE_DOMAIN_SQL,
        ),
        MixtureLevel(
            "lang", {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}, default_weight=0.02
        ),
        MixtureLevel("source"),
    ),
    corpus_share=0.8,
    max_epochs=2,
)

EXACT_DUPLICATES_SQL = r"""
    WITH normalised AS (
        SELECT doc_id, length(coalesce(text, '')) AS code_points,
               regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
        FROM documents)
    SELECT doc_id,
           first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY content) AS group_size,
           doc_id = keep_id AS kept,
           sha256(content) AS text_sha256
    FROM normalised
"""

NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT query.vec_id AS query_id, candidate.vec_id,
               coalesce(list_sum([x[1] * x[2] FOR x IN list_zip(query.vector, candidate.vector)]), 0)::BIGINT AS score
        FROM vectors query JOIN vectors candidate ON query.vec_id != candidate.vec_id
        WHERE query.vec_id % 50 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scores
    QUALIFY rank <= 5
"""


def training_mixture(
    spark: SparkSession, data_dir: str, recipe: MixtureRecipe = TRAINING_MIXTURE
) -> DataFrame:
    """Sample the documents for each training epoch according to the domain, language and source weights."""
    return sample_mixture(read_table(spark, data_dir, "documents"), recipe)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first document in its near-duplicate cluster."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return its token count and digests of both results."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _round_trip_digests(
        bpe.encode_and_decode(docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return its token count and digests of both results."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _round_trip_digests(
        pieces.encode_and_decode(docs, tokenizer_path(PIECE_TOKENIZER, tokenizer_dir))
    )


def tokenizer_agreement(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers on each document, and return token, group and link counts with link frequency scores.

    Alignment runs once. Of the links, only the distinct pairs are materialized for counting and scoring.
    """
    aligned = _load_aligned_documents(spark, data_dir, tokenizer_dir)
    size_fields = {
        "n_a": "ids_a",
        "n_b": "ids_b",
        "n_groups": "group_ends_a",
        "n_links": "links_a",
    }
    sizes = (
        F.size(f"alignment.{field}").cast("long").alias(name)
        for name, field in size_fields.items()
    )
    digest = F.expr(
        "IF(alignment.groups = '', '', sha2(alignment.groups, 256)) AS groups_sha256"
    )
    docs = materialize(
        aligned.select("doc_id", *sizes, digest, "alignment.linked_pairs"), "alignments"
    )
    scored = docs.join(
        score_links(docs, count_linked_pairs(docs)).hint("merge"), "doc_id", "left"
    )
    scores = (F.zeroifnull(name).alias(name) for name in ("n_best", "count_sum"))
    return scored.select("doc_id", *size_fields, *scores, "groups_sha256")


def vocabulary_map(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Map each byte-level token in the corpus to its linked SentencePiece ids with the highest document frequency."""
    aligned = _load_aligned_documents(spark, data_dir, tokenizer_dir).select(
        "alignment.linked_pairs"
    )
    return count_linked_pairs(aligned).filter("is_best").drop("is_best")


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's periodic runs (6+ words, 4 repeats), with digests of the runs and remaining text."""
    return summarize_runs(
        find_periodic_runs(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )


def documents_without_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with each periodic run collapsed to its first period."""
    return remove_periodic_runs(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 or more words that are at least 80% similar to a passage in an earlier document."""
    return find_repeated_passages(read_table(spark, data_dir, "documents"))


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and CRC-32.

    Without `output_dir`, the files go to a temporary directory that is removed when the application ends.
    """
    docs = read_table(spark, data_dir, "documents")
    shard_dir = output_dir or temporary_folder(spark, "token-files")
    write_token_files(
        docs, shard_dir, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    stored_docs = read_token_files(spark, shard_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def document_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(PIECE_TOKENIZER, tokenizer_dir),
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts match ignoring whitespace, and mark the longest in each group as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep_longest=True
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding, quantised to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 256).alias("vector")
    )
    return top_k_by_inner_product(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def chat_windows(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split conversations into training windows of whole turns, with a loss mask covering each assistant text once."""
    turns = read_table(spark, data_dir, "conversations")
    return format_conversations(turns, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))


def conversation_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each conversation's turns and training target text, reconstructed from its windows."""
    return digest_windows(chat_windows(spark, data_dir, tokenizer_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _load_aligned_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None
) -> DataFrame:
    tokenizer_paths = (
        tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)
    )
    return align_tokens(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        *tokenizer_paths,
    )


def _round_trip_digests(df: DataFrame) -> DataFrame:
    return df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
