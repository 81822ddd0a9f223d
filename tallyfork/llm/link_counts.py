"""Count linked token id pairs between two tokenizers across a corpus, and score documents by link frequency.

Both functions take rows with the `linked_pairs` produced by `align_tokens` and use only DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfork.sources.scratch import materialize

# A broadcast table with this many pairs takes about 30 MB.
MAX_BROADCAST_PAIRS = 500_000
_PAIR_KEY_SQL = "shiftleft(bigint(id_a), 32) | id_b"
# Spark's hash table for a single long key mostly uses the low 32 bits, so pairs sharing an `id_b` would collide.
_SCRAMBLED_PAIR_KEY_SQL = (
    "shiftleft(bigint(id_a), 32) | ((id_b + id_a * 2654435761L) & 4294967295L)"
)


def count_linked_pairs(aligned: DataFrame) -> DataFrame:
    """Return the document frequency (`documents`) and an `is_best` flag for each linked (`id_a`, `id_b`) pair.

    `is_best` marks the most frequent pairs for each `id_a`, including ties. These pairs map vocabulary A to
    vocabulary B. Each input row counts as one document, even if duplicated. Null or empty lists and other columns
    are ignored, and empty input returns no rows.

    Counts are partially aggregated before the shuffle, so even a pair found in every document is shuffled once per
    task. The number of pairs per `id_a` is bounded by the size of vocabulary B.
    """
    counts = (
        aligned.selectExpr("inline(linked_pairs)")
        .groupBy(F.expr(f"{_PAIR_KEY_SQL} AS pair"))
        .count()
    )
    pairs = counts.selectExpr(
        "int(pair >> 32) AS id_a",
        "int(pair & 4294967295L) AS id_b",
        "count AS documents",
    )
    return pairs.withColumn(
        "is_best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("id_a")),
    )


def score_links(
    aligned: DataFrame,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """For each `doc_id` with links, count its `is_best` links (`n_best`) and sum `documents` over all (`count_sum`).

    `counts` is the output of `count_linked_pairs` for this or another corpus; missing pairs count as 0. Rows with
    the same id are summed, rows with a null id are dropped, and other columns are ignored. Empty input returns
    no rows.

    The `max_broadcast_pairs` most frequent pairs are resolved with a broadcast join. Only the remaining links need
    a shuffle join, which therefore has no hot keys. The limit doesn't affect the result.
    """
    keyed = materialize(
        counts.selectExpr(f"{_SCRAMBLED_PAIR_KEY_SQL} AS pair", "documents", "is_best"),
        "linked-pairs",
    )
    top_pairs = materialize(
        keyed.orderBy(F.desc("documents"), "pair").limit(max_broadcast_pairs),
        "frequent-pairs",
    )
    links = aligned.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "inline(linked_pairs)"
    )
    n_best = "IF(is_best, links, 0)"
    count_sum = "links * coalesce(documents, 0)"
    # Links resolved by the broadcast join get a sentinel key that matches no pair and varies by document to avoid skew.
    sentinel_key = "-1 - abs(bigint(hash(doc_id)))"
    return (
        links.withColumn("pair", F.expr(_SCRAMBLED_PAIR_KEY_SQL))
        .join(F.broadcast(top_pairs), "pair", "left")
        .groupBy(
            "doc_id", F.expr(f"IF(documents IS NULL, pair, {sentinel_key}) AS pair")
        )
        .agg(
            *map(
                F.expr,
                (
                    "sum(links) AS links",
                    f"sum({n_best}) AS n_best",
                    f"sum({count_sum}) AS count_sum",
                ),
            )
        )
        .join(keyed.hint("merge"), "pair", "left")
        .groupBy("doc_id")
        .agg(
            F.expr(f"sum(n_best + {n_best}) AS n_best"),
            F.expr(f"sum(count_sum + {count_sum}) AS count_sum"),
        )
    )
