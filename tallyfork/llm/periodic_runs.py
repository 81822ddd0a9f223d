"""Detect and remove consecutively repeated word sequences, typical of looping generators and broken web pages.

Each text is processed independently, so no shuffle is needed. See `suffix_classes` for the algorithm.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfork.llm.pretokens import lengths_to_offsets
from tallyfork.llm.runtime import prepare_workers
from tallyfork.llm.suffix_classes import find_runs

_RUN_FIELDS = ("start", "length", "period")
_WORD_WITH_SPACE_PATTERN = re.compile(r"\s*\S+|\s+", re.ASCII)


@dataclass(frozen=True)
class PeriodicRunRules:
    """Thresholds for a run: at least `min_words` words and at least `min_repeats` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2 or self.min_words < 1:
            raise ValueError("A run has a word, and holds its period at least twice.")

    def least_length(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)

    @property
    def least_overlap(self) -> int:
        """Minimum number of words in any run after its first period."""
        return min(
            self.least_length(period) - period
            for period in range(1, self.min_words + 1)
        )


def find_periodic_runs(
    docs: DataFrame, rules: PeriodicRunRules = PeriodicRunRules(), text: str = "text"
) -> DataFrame:
    """Add a `runs` column with each text's periodic runs, and a `collapsed` column with the repeats removed.

    A run is a maximal periodic span of words, described by its zero-based `start`, its `length` and its smallest
    `period`. Runs are sorted by start and then period, and may overlap. Words are split on ASCII whitespace and
    compared exactly. `collapsed` drops the words after the first period of each run and joins the rest with single
    spaces.

    All rows are preserved, including duplicates, and empty input produces empty output. A null or empty text has no
    runs and collapses to "". Texts of any length are searched in full, in O(n log^2 n) time. Other columns pass
    through; existing `runs` and `collapsed` columns are overwritten.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf(
        "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
    )
    def find_runs_udf(texts: pa.Array) -> pa.Array:
        return find_runs_in_batch(texts, rules)

    result_df = docs.withColumn("runs", find_runs_udf(text))
    return result_df.withColumns(
        {"runs": F.col("runs.runs"), "collapsed": F.col("runs.collapsed")}
    )


def remove_periodic_runs(
    docs: DataFrame, rules: PeriodicRunRules = PeriodicRunRules(), text: str = "text"
) -> DataFrame:
    """Remove the words after the first period of each run, along with their leading whitespace.

    All other whitespace is preserved, including line and paragraph breaks. Texts without runs, including null and
    empty texts, are unchanged. Rows and other columns pass through as in `find_periodic_runs`.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("string")
    def remove_repeats_udf(texts: pa.Array) -> pa.Array:
        runs = find_runs_in_batch(texts, rules).field("runs")
        has_runs = pc.greater(runs.value_lengths(), 0)
        cleaned_texts = map(
            _remove_repeats,
            texts.filter(has_runs).to_pylist(),
            runs.filter(has_runs).to_pylist(),
        )
        return pc.replace_with_mask(
            texts, has_runs, pa.array(cleaned_texts, texts.type)
        )

    return docs.withColumn(text, remove_repeats_udf(text))


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize each `find_periodic_runs` row: `doc_id`, run count, longest run, and digests of both result columns.

    Ties for the longest run go to the first; its four columns are null if there are no runs. `exponent_milli` is the
    number of periods in that run, in thousandths.
    """
    lines = F.transform(
        "runs",
        lambda run: F.concat(
            F.concat_ws(",", *map(run.getField, _RUN_FIELDS)), F.lit("\n")
        ),
    )
    longest_run = F.expr(
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    return runs_df.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(longest_run[name].alias(name) for name in _RUN_FIELDS),
        F.call_function(
            "div", 1000 * longest_run["length"], longest_run["period"]
        ).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def find_runs_in_batch(texts: pa.Array, rules: PeriodicRunRules) -> pa.StructArray:
    """Compute `runs` and `collapsed` for each text, using one suffix array for the whole batch."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    doc_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    doc_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))

    # Give the same word a different id in each text so that runs cannot cross text boundaries.
    word_ids = np.append(
        doc_indices * len(words) + words.dictionary_encode().indices.to_numpy() + 1, 0
    )
    valid_runs = [
        run
        for run in find_runs(word_ids, rules.least_overlap)
        if run[1] >= rules.least_length(run[2])
    ]
    starts, lengths, periods = (
        np.array(sorted(valid_runs, key=lambda run: run[::2]), np.int64)
        .reshape(-1, 3)
        .T
    )

    start_counts, end_counts = (
        np.bincount(edges, minlength=len(word_ids))
        for edges in (starts + periods, starts + lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    retained_words = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[doc_offsets], words.filter(keep_mask)
    )
    runs = pa.StructArray.from_arrays(
        [starts - doc_offsets[doc_indices[starts]], lengths, periods], _RUN_FIELDS
    )
    runs_by_text = pa.ListArray.from_arrays(np.searchsorted(starts, doc_offsets), runs)
    collapsed = pc.binary_join(retained_words, pa.scalar(" ", words.type))
    return pa.StructArray.from_arrays([runs_by_text, collapsed], ["runs", "collapsed"])


def _remove_repeats(text: str, runs: list[dict[str, int]]) -> str:
    words = _WORD_WITH_SPACE_PATTERN.findall(text)
    keep_mask = np.ones(len(words), bool)
    for run in runs:
        keep_mask[run["start"] + run["period"] : run["start"] + run["length"]] = False
    return "".join(compress(words, keep_mask))
