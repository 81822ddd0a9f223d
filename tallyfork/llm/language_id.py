"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Inference runs on the full text of every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfork.llm.byte_network import (
    PADDING,
    WIDEST_FILTER,
    ByteNetwork,
    train_network,
)
from tallyfork.llm.pretokens import lengths_to_offsets, text_bytes
from tallyfork.llm.runtime import prepare_workers

UNDETERMINED = "und"
WINDOW_BYTES = 64
_WINDOWS_PER_STEP = 128
_MIN_TRAINING_WINDOW_BYTES = 8


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: the network and the language label of each output class."""

    languages: Sequence[str]
    network: ByteNetwork | None

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities as a length-weighted average over its windows."""
        content, bounds = text_bytes(texts)
        sizes = np.diff(bounds)
        window_offsets = lengths_to_offsets(-(-sizes // WINDOW_BYTES))
        text_ids = np.arange(len(sizes)).repeat(np.diff(window_offsets))
        starts = (
            bounds[text_ids]
            + (np.arange(len(text_ids)) - window_offsets[text_ids]) * WINDOW_BYTES
        )
        bytes_left = bounds[text_ids + 1] - starts
        weights = bytes_left.clip(max=WINDOW_BYTES) / sizes[text_ids]
        probabilities = self.network.probabilities(
            _extract_windows(_lowercase_and_pad(content), starts, bytes_left)
        )
        return np.stack(
            [
                np.bincount(text_ids, weights * column, len(sizes))
                for column in probabilities.T
            ],
            axis=1,
        )


def train_language_model(
    labelled_docs: DataFrame,
    sampled_documents: int = 8000,
    excerpt_bytes: int = 1024,
    filters_per_width: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> LanguageModel:
    """Train on `text` and `lang`, using one excerpt each from up to `sampled_documents` rows, balanced by language.

    Sampling is based on a hash of the text, so it is independent of partitioning and duplicates count once. Rows
    with no label or no letters are ignored; if none remain, the model has no languages.
    """
    sample = _sample_excerpts(labelled_docs, sampled_documents, excerpt_bytes, seed)
    if not sample:
        return LanguageModel([], None)
    languages, class_sizes = np.unique(
        [language for language, _ in sample], return_counts=True
    )
    excerpts, bounds = text_bytes(
        pa.array([excerpt for _, excerpt in sample], pa.binary())
    )
    padded = _lowercase_and_pad(excerpts)
    class_starts = lengths_to_offsets(class_sizes)

    def sample_batch(rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        classes = rng.integers(len(languages), size=_WINDOWS_PER_STEP)
        excerpt_ids = class_starts[classes] + rng.integers(class_sizes[classes])
        # Truncate about half of the windows to mimic short texts.
        lengths = rng.integers(
            _MIN_TRAINING_WINDOW_BYTES, 2 * WINDOW_BYTES, _WINDOWS_PER_STEP
        )
        ends = bounds[excerpt_ids + 1]
        starts = bounds[excerpt_ids] + rng.integers(
            (ends - bounds[excerpt_ids] - lengths).clip(min=0) + 1
        )
        return (
            _extract_windows(padded, starts, np.minimum(lengths, ends - starts)),
            classes,
        )

    return LanguageModel(
        languages.tolist(),
        train_network(sample_batch, len(languages), filters_per_width, steps, seed),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most probable language over the full `text`, and its probability as `score`.

    Ties are broken alphabetically. Texts that are null or have no letters get "und" with score 0, as do all texts
    if the model has no languages. All rows are preserved, including duplicates. Other columns pass through and
    don't affect the prediction; existing `lang_pred` and `score` columns are overwritten.
    Empty input returns no rows.
    """
    prediction = _predict_language(docs, model)
    scored = docs.withColumn("lang_pred", prediction)
    return scored.withColumns(
        {"lang_pred": F.col("lang_pred.language"), "score": F.col("lang_pred.score")}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep the documents for which `identify_languages` predicts a language with a score of at least `min_score`.

    The output has the input columns, with null `lang` values filled from the prediction. Empty input returns no rows.
    """
    scored = docs.select(
        F.struct("*").alias("document"), _predict_language(docs, model).alias("verdict")
    )
    accepted = scored.filter(
        (F.col("verdict.language") != UNDETERMINED)
        & (F.col("verdict.score") >= min_score)
    )
    labelled_doc = F.col("document").withField(
        "lang", F.coalesce("document.lang", "verdict.language")
    )
    return accepted.select(labelled_doc.alias("document")).select("document.*")


def _sample_excerpts(
    docs: DataFrame, max_samples: int, excerpt_bytes: int, seed: int
) -> list[tuple[str, bytes]]:
    """Sample excerpts stratified by language, taking the lowest text hashes and always each language's minimum."""
    content = F.col("text").cast("binary")
    text_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), content), 1)
    offset = text_hash % F.greatest(F.length(content) - excerpt_bytes + 1, F.lit(1))
    candidates = docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string"),
        (text_hash / 2.0**63).alias("lot"),
        F.substring(content, offset.cast("int") + 1, excerpt_bytes).alias("excerpt"),
    )
    stats = (
        candidates.groupBy("lang")
        .agg(F.count("*").alias("size"), F.min("lot").alias("lowest"))
        .take(max_samples + 1)
    )
    if len(stats) > max_samples:
        raise ValueError("There are more languages than sampled documents.")
    if not stats:
        return []

    def lookup_stat(stat_name: str) -> Column:
        return F.create_map(
            *(F.lit(row[name]) for row in stats for name in ("lang", stat_name))
        )[F.col("lang")]

    ranked = candidates.withColumn(
        "expected_rank", (F.col("lot") - lookup_stat("lowest")) * lookup_stat("size")
    )
    sampled = ranked.filter(
        F.col("expected_rank") < max_samples / len(stats)
    ).distinct()
    return sorted(
        (row.lang, bytes(row.excerpt))
        for row in sampled.orderBy("expected_rank", "lang").take(max_samples)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return undetermined
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("struct<language: string, score: double>")
    def predict_batch(texts: pa.Array) -> pa.Array:
        probabilities = model.shares(texts)
        languages = pa.array(model.languages).take(probabilities.argmax(axis=1))
        scores = pa.array(probabilities.max(axis=1).clip(max=1), pa.float64())
        return pa.StructArray.from_arrays([languages, scores], ["language", "score"])

    # Mark the UDF nondeterministic so Spark doesn't evaluate it twice when a filter and a later column both use it.
    return F.when(_has_letter(), predict_batch.asNondeterministic()("text")).otherwise(
        undetermined
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _lowercase_and_pad(content: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, since all-caps texts are rare in the training sample, and append zero padding."""
    return np.frombuffer(
        content.tobytes().lower() + bytes(WINDOW_BYTES + WIDEST_FILTER), np.uint8
    )


def _extract_windows(
    padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return fixed-length windows as rows. Each overlaps the next so that a filter can start at every byte."""
    offsets = np.arange(WINDOW_BYTES + WIDEST_FILTER - 1)
    return np.where(
        offsets < lengths[:, None],
        sliding_window_view(padded, len(offsets))[starts],
        np.uint8(PADDING),
    )
