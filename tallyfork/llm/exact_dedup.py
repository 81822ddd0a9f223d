"""Exact deduplication by sorting texts and comparing adjacent rows in full.

Spark samples range bounds, range-partitions the texts and sorts each partition, spilling to disk if needed.
Bounds must be short, so the partition key is a text prefix, then a hash to spread texts that share the prefix,
then the id to spread copies of one text. Equality is never decided by hash. A large duplicate group can therefore
span several partitions, so runs at partition boundaries are compared again and merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfork.llm.batches import map_partition_rows
from tallyfork.llm.corpus import lookup_documents, select_id_and_text
from tallyfork.sources.scratch import materialize

ASCII_WHITE_SPACE = r"[\x20\x09-\x0D]"
_SPLITTER_BYTES = 32
_RUNS_PER_RANGE = 1 << 33


class _ScannedRow(NamedTuple):
    """A row of a sorted partition.

    Optional fields are set only on the first row of a run, and `content` only for runs at a partition boundary.
    """

    doc_id: int
    run: int
    run_size: int | None = None
    demerit: int | None = None
    text_sha256: str | None = None
    content: bytes | None = None


def find_exact_duplicates(
    docs: DataFrame, ignore_pattern: str = ASCII_WHITE_SPACE, keep_longest: bool = False
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `text_sha256` for each document.

    Texts are compared after removing all matches of `ignore_pattern`. Each group keeps its smallest id, or with
    `keep_longest` the smallest id among its longest original texts. Null, empty and blank texts form one group,
    and long texts are compared in full. Repeated rows count as duplicates, so exactly one row per group is
    `kept`. Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    normalised = select_id_and_text(docs).select(
        F.regexp_replace("text", ignore_pattern, "").cast("binary").alias("content"),
        (-F.length("text") if keep_longest else F.lit(0)).alias("demerit"),
        "doc_id",
    )
    prefix = F.substring("content", 1, _SPLITTER_BYTES)
    keyed = normalised.select(
        prefix.alias("start"), F.xxhash64("content").alias("tiebreak"), "*"
    )
    sorted_docs = keyed.repartitionByRange(
        "start", "tiebreak", "doc_id"
    ).sortWithinPartitions(*keyed.columns)
    schema = "doc_id long, run long, run_size long, demerit int, text_sha256 string, content binary"
    scanned = materialize(
        map_partition_rows(sorted_docs, _number_duplicate_runs, schema), "sorted-runs"
    )

    is_kept = F.col("run_size").isNotNull() & (F.col("run") == F.col("best.run"))
    return (
        scanned.select("doc_id", "run", "run_size")
        .join(_assign_run_groups(scanned.filter("run_size IS NOT NULL")), "run")
        .select(
            "doc_id",
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
            is_kept.alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, ignore_pattern: str = ASCII_WHITE_SPACE, keep_longest: bool = False
) -> DataFrame:
    """Return the documents that `find_exact_duplicates` keeps, with all columns and one row per id."""
    canonical_docs = find_exact_duplicates(docs, ignore_pattern, keep_longest).filter(
        "kept"
    )
    return lookup_documents(docs, canonical_docs.select("doc_id").distinct())


def _number_duplicate_runs(rows: Iterator[tuple]) -> Iterator[_ScannedRow]:
    """Assign ids to runs of equal texts in a sorted partition. Runs with the first or last key may span partitions."""
    run_id = TaskContext.get().partitionId() * _RUNS_PER_RANGE
    run_heads: list[_ScannedRow] = []
    for key_index, (_, key_rows) in enumerate(groupby(rows, itemgetter(0, 1))):
        yield from (
            run_heads
            if key_index == 1
            else (head._replace(content=None) for head in run_heads)
        )
        run_heads = []
        for content, duplicates in groupby(key_rows, itemgetter(2)):
            run_id, run_size = run_id + 1, 1
            *_, length_rank, first_id = next(duplicates)
            for *_, doc_id in duplicates:
                run_size += 1
                yield _ScannedRow(doc_id, run_id)
            run_heads.append(
                _ScannedRow(
                    first_id,
                    run_id,
                    run_size,
                    length_rank,
                    hashlib.sha256(content).hexdigest(),
                    content,
                )
            )
    yield from run_heads


def _assign_run_groups(run_heads: DataFrame) -> DataFrame:
    """Map each run to its duplicate group. A group's collected run list has at most one entry per partition."""
    candidate = F.struct("demerit", "doc_id", "run")
    interior_runs = run_heads.filter("content IS NULL").select(
        "run",
        candidate.alias("best"),
        F.col("run_size").alias("group_size"),
        "text_sha256",
    )
    boundary_runs = (
        run_heads.filter("content IS NOT NULL")
        .groupBy("content", "text_sha256")
        .agg(
            F.collect_list("run").alias("runs"),
            F.min(candidate).alias("best"),
            F.sum("run_size").alias("group_size"),
        )
        .select(F.explode("runs").alias("run"), "best", "group_size", "text_sha256")
    )
    return interior_runs.unionByName(boundary_runs)
