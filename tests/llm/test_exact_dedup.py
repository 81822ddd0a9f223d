"""Tests for exact deduplication against reference SQL and hand-computed results."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tallyfork.llm import exact_dedup, jobs
from tallyfork.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import assert_matches_sql, make_documents_df, generate_text
from tests.support import settings

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def collect_duplicate_groups(result_df) -> list[tuple]:
    return sorted(
        map(
            tuple, result_df.select("doc_id", "keep_id", "group_size", "kept").collect()
        )
    )


def test_job_matches_reference_sql(spark, corpus_dir):
    with settings(spark, MANY_PARTITIONS_CONF):
        assert_matches_sql(
            jobs.exact_duplicates(spark, corpus_dir),
            jobs.EXACT_DUPLICATES_SQL,
            corpus_dir,
            "documents",
        )


def test_keeps_first_or_longest_row_per_duplicate_group(spark):
    long_text = generate_text(1, 50_000)
    docs_df = make_documents_df(
        spark,
        [
            (1, "a b"),
            (2, "a\t\nb"),
            (3, " ab "),
            (4, "a\u00a0b"),
            (5, None),
            (6, " "),
            (7, long_text + "x"),
            (8, long_text + "y"),
        ]
        + [(9, "twice"), (9, "twice"), (None, "a b")],
    )
    expected_common = [
        (7, 7, 1, True),
        (8, 8, 1, True),
        (9, 9, 2, False),
        (9, 9, 2, True),
    ]
    expected_first = [
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 1, 3, False),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
    ]
    expected_longest = [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
    ]
    assert (
        collect_duplicate_groups(find_exact_duplicates(docs_df))
        == expected_first + expected_common
    )
    assert (
        collect_duplicate_groups(find_exact_duplicates(docs_df, keep_longest=True))
        == expected_longest + expected_common
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == [1, 4, 5, 7, 8, 9]


def test_skewed_group_is_split_across_range_partitions_and_merged(spark):
    texts = {
        doc_id: "common " * 9 + ("copy" if doc_id % 3 == 1 else str(doc_id))
        for doc_id in range(3000)
    }
    with settings(spark, MANY_PARTITIONS_CONF):
        result_df = find_exact_duplicates(make_documents_df(spark, texts))
    assert collect_duplicate_groups(result_df) == [
        (i, 1, 1000, i == 1) if i % 3 == 1 else (i, i, 1, True) for i in texts
    ]
    partition_sizes = Counter(
        spark.read.parquet(*result_df.inputFiles())
        .select(F.input_file_name())
        .collect()
    )
    assert max(partition_sizes.values()) < 400


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup.F, "xxhash64", lambda content: F.length(content) * 0
    )
    texts = {doc_id: "common " * 9 + str(doc_id % 5) for doc_id in range(200)}
    with settings(spark, MANY_PARTITIONS_CONF):
        assert collect_duplicate_groups(
            find_exact_duplicates(make_documents_df(spark, texts))
        ) == [(i, i % 5, 40, i < 5) for i in texts]


def test_empty_table(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).collect() == []
