"""Detect exact and near-duplicate passages across documents using seed-chain-align.

Every word k-mer is a seed, with k small enough that several survive the edits in any passage. Minimizers of longer
k-mers are also used as seeds, since they stay selective where short phrases are common. Each seed is matched only to
its first occurrence in the corpus, so the number of matches is linear rather than quadratic in the number of copies.
A document's matches are chained per source, and each chain is aligned against the source's words. Only passages
confirmed by alignment are reported.

Documents that quote parts of a passage can capture all of its seed matches, hiding the source that contains it in
full. A second pass therefore covers long spans that are shared but unconfirmed, using seeds that span the minimum
passage length and so cannot match a shorter quote: the span itself, and pairs of distant minimizers, which tolerate
any edits between them. Together, the two passes find every exact duplicate passage.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfork.llm import minimizers
from tallyfork.llm.alignment import (
    MAX_EDIT_LENGTH,
    MatchingBlock,
    find_passages_along_chain,
)
from tallyfork.llm.batches import (
    map_arrow_batches,
    map_partition_rows,
    iter_batch_slices,
)
from tallyfork.llm.chaining import find_collinear_chains
from tallyfork.llm.corpus import select_id_and_text
from tallyfork.llm.packs import RecordPacker, records_from_columns
from tallyfork.llm.runtime import materialize_and_clean_up, prepare_workers
from tallyfork.llm.seed_join import SEED_DTYPE, SeedJoin, SeedGenerator
from tallyfork.sources.scratch import materialize, releasing_shuffles

_ALIGNED_SCHEMA = """
    doc_id long,
    passages array<struct<
        source_doc_id: long, start_word: int, end_word: int, source_start_word: int, source_end_word: int,
        identity: double, start_char: int, end_char: int>>,
    open_starts array<int>,
    open_hashes array<long>
"""
# Chains a task groups by source at a time, and chains per row. The source text is sent to Python once per row.
_CHAINS_AT_ONCE, _CHAINS_PER_ROW = 30_000, 256


@dataclass(frozen=True)
class PassageRules:
    """Thresholds for a passage: at least `min_words` words, and at least a `min_identity` fraction of matches.

    A passage starts and ends with a matching word. `seed_words` and `seed_window` configure the minimizers.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    seed_window: int = 10

    def __post_init__(self) -> None:
        if (
            not 0 < self.seed_words <= self.min_words
            or self.seed_window < 1
            or not 0 < self.min_identity <= 1
        ):
            raise ValueError(
                "A passage must hold a seed, and its identity must be a share above 0."
            )

    @property
    def long_words(self) -> int:
        return (self.min_words + 1) // 2

    @property
    def long_window(self) -> int:
        return self.min_words - self.long_words + 1

    @cached_property
    def sure_words(self) -> int:
        """Number of consecutive unedited words guaranteed in any passage, even with evenly spaced edits."""
        return min(
            self.seed_words, *(n // (edits + 1) for n, edits in self._most_edits())
        )

    @cached_property
    def least_cover(self) -> int:
        """Minimum word coverage for a chain to be aligned. Any passage's seeds reach it, as do two disjoint seeds."""
        return min(
            2 * self.sure_words,
            *(n - edits * self.sure_words for n, edits in self._most_edits()),
        )

    def _most_edits(self) -> list[tuple[int, int]]:
        lengths = range(self.min_words, 2 * self.min_words)
        return [
            (
                n,
                max(
                    edits for edits in range(n) if (n - edits) / n >= self.min_identity
                ),
            )
            for n in lengths
        ]


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return one row per passage that `doc_id` repeats from `source_doc_id`, a document with a smaller id.

    The passage spans words [`start_word`, `end_word`) and code points [`start_char`, `end_char`), both zero-based.
    It matches [`source_start_word`, `source_end_word`) in the source with similarity `identity`. Passages contained
    in another passage are omitted. If several sources match the same span, the highest identity wins, then the
    smallest id. Words are split on ASCII whitespace and compared ignoring ASCII case.

    Null and empty texts have no passages, and long texts are not truncated. Duplicate rows count once, and rows
    with the same id are never compared. Rows with a null id are dropped, other columns are ignored, and empty input
    produces empty output.
    """
    prepare_workers(docs.sparkSession)
    texts = select_id_and_text(docs)
    spark = docs.sparkSession
    seed_join = SeedJoin(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)

    def run_search_pass(find_matches: Callable[[], DataFrame]) -> DataFrame:
        chains = materialize_and_clean_up(
            spark, lambda: _build_chains(find_matches(), seed_join.matches, rules)
        )
        return materialize(_align(texts, chains, rules), "alignments")

    with releasing_shuffles(spark):
        first_pass = run_search_pass(
            partial(
                seed_join.match, texts, build_seed_generators(rules), short_keys=True
            )
        )
        second_pass = run_search_pass(
            partial(
                seed_join.match,
                first_pass.drop("passages"),
                [partial(_generate_unconfirmed_seeds, rules)],
            )
        )

    sort_order = (
        "start_word",
        F.desc("end_word"),
        F.desc("identity"),
        "source_doc_id",
        "source_start_word",
    )
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        first_pass.union(second_pass)
        .selectExpr("doc_id", "inline(passages)")
        .withColumn("covered", F.max("end_word").over(preceding_rows))
        .filter("end_word > coalesce(covered, 0)")
        .drop("covered")
    )


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove `find_repeated_passages` matches from `text`, keeping first occurrences and all rows and columns."""
    spans = F.array_sort(F.collect_list(F.struct("start_char", "end_char"))).alias(
        "spans"
    )
    spans_by_doc = find_repeated_passages(docs, rules).groupBy("doc_id").agg(spans)
    remaining_text = F.expr("""
        aggregate(
            spans,
            struct('' AS kept, 0 AS at),
            (done, span) -> struct(
                done.kept || substr(document.text, done.at + 1, span.start_char - done.at) AS kept,
                greatest(done.at, span.end_char) AS at),
            done -> done.kept || substr(document.text, done.at + 1))
    """)
    docs_with_spans = docs.select("doc_id", F.struct("*").alias("document")).join(
        spans_by_doc, "doc_id", "left"
    )
    deduplicated_doc = F.col("document").withField(
        "text", F.coalesce(remaining_text, "document.text")
    )
    return docs_with_spans.select(deduplicated_doc.alias("document")).select(
        "document.*"
    )


def build_seed_generators(rules: PassageRules) -> list[SeedGenerator]:
    """Return the first-pass seed generators: one per half of the k-mer hash space, and one for the minimizers.

    The seeds are generated in three parts because they take more space than the texts.
    """
    dense_shapes = [(rules.sure_words, 1, False)]
    sparse_shapes = [
        (2 * rules.sure_words, rules.seed_window, False),
        (rules.long_words, rules.long_window, True),
    ]
    dense_generators = [
        partial(_generate_seeds, rules, dense_shapes, (half,)) for half in (0, 1)
    ]
    return [*dense_generators, partial(_generate_seeds, rules, sparse_shapes, (0, 1))]


def _generate_seeds(
    rules: PassageRules,
    shapes: list[tuple],
    halves: tuple[int, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    is_selected_half = np.isin([0, 1], halves)
    for batch in (
        full_batch[part]
        for full_batch in batches
        for part in iter_batch_slices(full_batch["text"])
    ):
        word_hashes, doc_indices = minimizers.hash_words(batch["text"])
        positions = (
            np.arange(len(doc_indices))
            - np.searchsorted(doc_indices, np.arange(len(batch)))[doc_indices]
        )
        for k, window, is_long_seed in shapes:
            starts, hashes = minimizers.find_minimizers(
                word_hashes, doc_indices, k, window
            )
            selected = np.flatnonzero(is_selected_half[hashes.view(np.int64) >> 63])
            locations = doc_indices[starts[selected]], positions[starts[selected]]
            yield from _build_seed_records(
                rules,
                batch["doc_id"],
                hashes[selected],
                *locations,
                words=k,
                echoes=is_long_seed,
            )


def _generate_unconfirmed_seeds(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for doc_ids, starts, hashes in (batch.columns for batch in batches):
        columns = (
            hashes.flatten().view(pa.uint64()),
            starts.value_parent_indices(),
            starts.flatten(),
        )
        yield from _build_seed_records(
            rules,
            doc_ids,
            *(column.to_numpy() for column in columns),
            words=rules.least_cover,
        )


def _build_seed_records(
    rules: PassageRules,
    doc_ids: pa.Array,
    hashes: np.ndarray,
    doc_indices: np.ndarray,
    positions: np.ndarray,
    **fields: int,
) -> Iterator[np.ndarray]:
    """Yield seed records. The n-th occurrence is emitted twice, to match both the n-th and first in another text."""
    occurrences = minimizers.number_seed_occurrences(
        hashes, doc_indices, positions, rules.long_words
    )
    seeds = records_from_columns(
        SEED_DTYPE,
        key=hashes,
        doc_id=doc_ids.to_numpy()[doc_indices],
        position=positions,
        **fields,
    )
    yield seeds.compress(occurrences > 0)
    seeds["key"] += occurrences.view(np.uint64)
    yield seeds.compress(occurrences >= 0)


def _build_chains(
    matches: DataFrame, packer: RecordPacker, rules: PassageRules
) -> DataFrame:
    """Chain the seed matches. Each output row has a source's `doc_id` and a chunk of the `chains` that match it."""

    def group_chains_by_source(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        chains = (
            chain
            for records in packer.unpack(batches)
            for chain in _chain_matches(rules, records)
        )
        while chunk := list(islice(chains, _CHAINS_AT_ONCE)):
            chains_by_source = defaultdict(list)
            for source_id, doc_id, runs in chunk:
                chains_by_source[source_id].append((doc_id, runs))
            for source_id, group in chains_by_source.items():
                yield from (
                    (source_id, group[i : i + _CHAINS_PER_ROW])
                    for i in range(0, len(group), _CHAINS_PER_ROW)
                )

    schema = (
        "doc_id long, chains array<struct<repeated_in: long, runs: array<array<int>>>>"
    )
    return map_arrow_batches(packer.by_bucket(matches), group_chains_by_source, schema)


def _chain_matches(rules: PassageRules, matches: np.ndarray) -> Iterator[tuple]:
    """Yield (source id, doc id, runs) per chain. An extra self-referencing chain carries a doc's shared long seeds."""
    shared = matches.compress(matches["echoes"])
    for doc_id, seeds in groupby(
        sorted(zip(shared["doc_id"].tolist(), shared["position"].tolist())),
        itemgetter(0),
    ):
        yield doc_id, doc_id, [[position for _, position in seeds]]
    earlier_matches = matches.compress(matches["source_doc_id"] < matches["doc_id"])
    for (doc_id, source_id), runs in groupby(
        _merge_diagonal_runs(earlier_matches, rules.least_cover), itemgetter(0, 1)
    ):
        run_lengths = {(x, y): length for *_, x, y, length in runs}
        starts = sorted(run_lengths)
        weights = [run_lengths[start] / rules.sure_words for start in starts]
        for chain in (
            find_collinear_chains(starts, weights) if len(starts) > 1 else [starts]
        ):
            if sum(map(run_lengths.get, chain)) >= rules.least_cover:
                yield source_id, doc_id, [
                    (*start, run_lengths[start]) for start in chain
                ]


def _merge_diagonal_runs(matches: np.ndarray, min_coverage: int) -> Iterator[tuple]:
    """Merge overlapping or adjacent matches on a diagonal into runs, dropping document pairs below `min_coverage`."""
    columns = (
        matches["doc_id"],
        matches["source_doc_id"],
        matches["source_position"] - matches["position"],
    )
    order = np.lexsort((matches["position"], *columns[::-1]))
    doc_ids, source_ids, diagonals = (column[order] for column in columns)
    starts = matches["position"][order]
    seed_lengths = matches["words"][order]
    is_new_pair = (np.diff(doc_ids, prepend=~doc_ids[:1]) != 0) | (
        np.diff(source_ids, prepend=0) != 0
    )
    # Offset each diagonal past the previous ones so that a single running maximum works for all of them.
    offset_starts = starts + (
        np.cumsum(is_new_pair | (np.diff(diagonals, prepend=0) != 0)) << 32
    )
    max_ends = np.maximum.accumulate(offset_starts + seed_lengths)
    run_heads = np.flatnonzero(offset_starts > np.append(0, max_ends)[:-1])
    lengths = np.maximum.reduceat(max_ends, run_heads) - offset_starts[run_heads]
    pair_ids = np.cumsum(is_new_pair)[run_heads]
    has_coverage = np.bincount(pair_ids, lengths)[pair_ids] >= min_coverage
    runs = (
        column[run_heads[has_coverage]].tolist()
        for column in (doc_ids, source_ids, starts, starts + diagonals)
    )
    return zip(*runs, lengths[has_coverage].tolist())


def _align(texts: DataFrame, chains: DataFrame, rules: PassageRules) -> DataFrame:
    """Join each chain to its source and document texts, and align them.

    Both joins reuse one shuffle of the texts, and adaptive query execution splits skewed sources with many chains.
    Each seed has at most one match, so the excerpts collected for a text are proportional to its own length.
    """
    excerpts = map_partition_rows(
        texts.join(chains.hint("merge"), "doc_id"),
        partial(_extract_source_excerpts, rules),
        "doc_id long, found struct<source_id: long, runs: array<array<int>>, offset: int, excerpt: binary>",
    )
    joined = texts.join(
        excerpts.groupBy("doc_id").agg(F.collect_list("found")).hint("merge"), "doc_id"
    )
    return map_partition_rows(joined, partial(_align_chains, rules), _ALIGNED_SCHEMA)


def _extract_source_excerpts(
    rules: PassageRules, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the source words each chain spans, with enough margin to extend a single match into a full passage."""
    margin = rules.min_words + rules.long_words
    for (source_id, text), source_rows in groupby(rows, itemgetter(0, 1)):
        words = _split_words(text)
        for doc_id, runs in (
            chain.values() for *_, chains in source_rows for chain in chains
        ):
            if source_id == doc_id:
                yield doc_id, (source_id, runs, 0, b"")
            else:
                start = max(runs[0][1] - margin, 0)
                end = max(y + length for _, y, length in runs) + margin
                yield doc_id, (source_id, runs, start, b" ".join(words[start:end]))


def _align_chains(rules: PassageRules, rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, chains in rows:
        words, confirmed, all_blocks, long_seeds = _split_words(text), [], [], []
        for source_id, runs, offset, excerpt in map(
            dict.values, sorted(chains, key=_chain_sort_key)
        ):
            if source_id == doc_id:
                long_seeds += runs[0]
                continue
            padded_start, padded_end = (
                max(runs[0][0] - rules.min_words, 0),
                runs[-1][0] + runs[-1][2] + rules.min_words,
            )
            if any(
                x <= padded_start and min(padded_end, len(words)) <= y and score == 1
                for _, x, y, _, _, score in confirmed
            ):
                continue
            anchors = [
                (x + step, y - offset + step)
                for x, y, length in runs
                for step in (0, length - 1)
            ]
            aligned, blocks = find_passages_along_chain(
                words, excerpt.split(), anchors, rules.min_words, rules.min_identity
            )
            all_blocks += blocks
            for start, end, *excerpt_bounds, identity in aligned:
                confirmed.append(
                    (
                        source_id,
                        start,
                        end,
                        *(offset + bound for bound in excerpt_bounds),
                        identity,
                    )
                )
        starts, ends = _word_bounds(text) if confirmed else ((), ())
        passages = [
            (*passage, starts[passage[1]], ends[passage[2] - 1])
            for passage in confirmed
        ]
        second_pass_seeds = [
            _find_unconfirmed_seeds(rules, words, long_seeds, all_blocks)
        ]
        second_pass_seeds += (
            _spanning_minimizer_pairs(rules, words, *span)
            for span in _find_composite_spans(rules, all_blocks, confirmed)
        )
        yield doc_id, passages, *(
            [value for part in column for value in part]
            for column in zip(*second_pass_seeds)
        )


def _chain_sort_key(chain: dict) -> tuple:
    """Sort longest excerpts first, so that chains well inside an exact match can skip alignment: they add nothing."""
    return -len(chain["excerpt"]), chain["source_id"], chain["runs"]


def _find_composite_spans(
    rules: PassageRules, blocks: list[MatchingBlock], passages: list[tuple]
) -> list[list[int]]:
    """Return long spans matched piecewise by earlier texts, except those that a single passage nearly covers."""
    spans: list[list[int]] = []
    for start, _, length in sorted(blocks):
        if not spans or start - spans[-1][1] > MAX_EDIT_LENGTH:
            spans.append([start, start])
        spans[-1][1] = max(spans[-1][1], start + length)
    return [
        [start, end]
        for start, end in spans
        if end - start >= rules.min_words
        and not any(
            first - MAX_EDIT_LENGTH <= start and end <= last + MAX_EDIT_LENGTH
            for _, first, last, *_ in passages
        )
    ]


def _spanning_minimizer_pairs(
    rules: PassageRules, words: list[bytes], start: int, end: int
) -> tuple[list[int], list[int]]:
    """Return the starts and hashes of the minimizer pairs in a range that span `min_words` plus up to two windows."""
    hashed_span = minimizers.hash_words(
        pa.array([b" ".join(words[start:end])], pa.string())
    )
    positions, hashes = minimizers.find_minimizers(
        *hashed_span, rules.seed_words, rules.seed_window
    )
    min_right_positions = positions + rules.min_words - rules.seed_words
    lower, upper = np.searchsorted(
        positions, [min_right_positions, min_right_positions + 2 * rules.seed_window]
    )
    left = np.arange(len(positions)).repeat(upper - lower)
    right = np.arange(len(left)) - (np.cumsum(upper - lower) - upper)[left]
    return (start + positions[left]).tolist(), minimizers.combine_hashes(
        hashes[left], hashes[right]
    ).view(np.int64).tolist()


def _find_unconfirmed_seeds(
    rules: PassageRules,
    words: list[bytes],
    long_seeds: list[int],
    blocks: list[MatchingBlock],
) -> tuple:
    """Return the starts and hashes of spans that have a shared long seed but are not inside any matching block."""
    first = max(min(long_seeds, default=len(words)) - rules.long_window + 1, 0)
    end = min(max(long_seeds, default=0) + rules.min_words, len(words))
    is_unconfirmed = np.ones(max(end - rules.min_words + 1, 0), bool)
    for start, _, length in blocks:
        is_unconfirmed[start : start + max(length - rules.min_words + 1, 0)] = False
    if not is_unconfirmed[first:].any():
        return [], []

    word_hashes, _ = minimizers.hash_words(
        pa.array([b" ".join(words[first:end])], pa.string())
    )
    kmers = minimizers.hash_kmers(word_hashes, rules.long_words)
    shared_hashes = kmers.take(np.array(long_seeds) - first, mode="clip")
    has_shared_seed = np.isin(
        kmers[minimizers.sliding_window_argmin(kmers, rules.long_window)], shared_hashes
    )
    starts = np.flatnonzero(is_unconfirmed[first:] & has_shared_seed)
    hashes = minimizers.combine_hashes(
        kmers[starts], kmers[starts + rules.long_window - 1]
    )
    return (first + starts).tolist(), hashes.view(np.int64).tolist()


def _word_bounds(text: str) -> tuple[np.ndarray, np.ndarray]:
    return minimizers.word_bounds(np.frombuffer(text.encode("utf-32-le"), "<u4"))


def _split_words(text: str) -> list[bytes]:
    return text.encode().lower().split()
