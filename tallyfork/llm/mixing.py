"""Sample a weighted training mixture from a hierarchy of groups, such as domain, language and source.

The token budget is allocated top-down. A group that can't fill its share is capped at its capacity, and the
shortfall is redistributed to its siblings first, then to its parent's siblings. Each leaf then samples documents
in a seeded random order per epoch until its budget is reached. Only DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfork.llm.corpus import lookup_documents
from tallyfork.llm.salting import explode_salts, salt_for_id, salt_bitmask_agg
from tallyfork.operators.running_totals import add_running_totals
from tallyfork.sources.scratch import materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy. `group` is a SQL expression for the grouping key, by default the column `name`.

    Weights are relative to sibling groups. They are looked up by the group's path, such as "web/en", and then by
    its name. A null group is treated as "", and a weight of 0 excludes a group.
    """

    name: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    group: str | None = None


@dataclass(frozen=True)
class MixtureRecipe:
    """Sampling configuration. The budget is `total_tokens` if set, else `corpus_share` times the corpus token count.

    `tokens` is a SQL expression for a document's token count, by default its word count. Each document is sampled
    at most `max_epochs` times.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    tokens: str = r"regexp_count(text, '\\S+')"

    def __post_init__(self) -> None:
        weights = [
            weight
            for level in self.levels
            for weight in (level.default_weight, *level.weights.values())
        ]
        if (
            not self.levels
            or min(*weights, self.total_tokens or 0, self.corpus_share) < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "A recipe needs a level and an epoch, and no weight or budget may be negative."
            )


def sample_mixture(docs: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Return one row per sampled document and epoch: `doc_id`, its group per level, `epoch`, `n_tokens` and `draw`.

    Each leaf's documents are ordered by `epoch`, `draw` and `doc_id`, and all that start within its budget are
    selected, so it overshoots by less than one document, of any length. A corpus too small for the budget is
    repeated `max_epochs` times. Documents with no tokens or a null id are skipped, and rows are deduplicated by id,
    keeping the one with the most tokens. Other columns are ignored, and empty input returns no rows.
    """
    sizes = _compute_document_sizes(docs, recipe)
    leaves = _compute_leaf_budgets(sizes, recipe).selectExpr(
        "path",
        "salts",
        "budget DIV tokens AS full_epochs",
        "budget % tokens AS remainder",
        "ceil(sqrt(documents)) AS slices",
    )
    # Only the final, partial epoch needs sorting. A leaf's n sort keys are split into sqrt(n) ranges, so a task
    # processes either the rows of one range or one subtotal per range, never the whole leaf.
    bucketed = (
        sizes.join(explode_salts(leaves), ["path", "salt"])
        .withColumn("draw", _epoch_sort_key(recipe, F.col("full_epochs")))
        .withColumn("slice", F.expr(f"draw DIV ({1 << 62} DIV slices + 1)"))
    )
    totals = add_running_totals(
        bucketed,
        ["slice"],
        ["draw", "doc_id"],
        ["path"],
        tokens_through=F.col("n_tokens"),
    )
    epoch_counts = totals.withColumn(
        "uses", F.expr("full_epochs + int(tokens_through - n_tokens < remainder)")
    )
    return (
        epoch_counts.filter("uses > 0")
        .withColumn("epoch", F.explode(F.expr("sequence(0, int(uses) - 1)")))
        .select(
            "doc_id",
            *_group_columns(recipe),
            "epoch",
            "n_tokens",
            _epoch_sort_key(recipe, F.col("epoch")).alias("draw"),
        )
    )


def mix_documents(docs: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Return the documents selected by `sample_mixture` with all their columns, once per sampled epoch."""
    return lookup_documents(docs, sample_mixture(docs, recipe))


def with_training_order(sampled_docs: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Add the `epoch` and `draw` columns, which define the training order, to the output of `mix_documents`.

    A document's epochs are consecutive from 0, so both can be derived from its id. Existing values are overwritten.
    """
    epoch = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id")) - 1
    return sampled_docs.withColumn("epoch", epoch).withColumn(
        "draw", _epoch_sort_key(recipe, F.col("epoch"))
    )


def plan_budgets(docs: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Return each leaf's groups, its available `documents` and `tokens`, and its allocated `budget`."""
    leaves = _compute_leaf_budgets(_compute_document_sizes(docs, recipe), recipe)
    return leaves.select(*_group_columns(recipe), "documents", "tokens", "budget")


def _compute_document_sizes(docs: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    groups = (
        F.expr(level.group) if level.group else F.col(level.name)
        for level in recipe.levels
    )
    sizes = docs.select(
        F.col("doc_id").cast("long"),
        F.array(
            *(F.coalesce(group.cast("string"), F.lit("")) for group in groups)
        ).alias("path"),
        F.expr(recipe.tokens).cast("long").alias("n_tokens"),
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(F.desc("n_tokens"), "path")
    ranked = sizes.filter("doc_id IS NOT NULL").withColumn(
        "copy", F.row_number().over(dedup_window)
    )
    eligible = ranked.filter("copy = 1 AND n_tokens > 0").select(
        "doc_id", "path", "n_tokens", salt_for_id("doc_id")
    )
    return materialize(eligible, "document-sizes")


def _compute_leaf_budgets(sizes: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    weights = F.array(
        *(_level_weight(level, depth) for depth, level in enumerate(recipe.levels, 1))
    )
    leaves = (
        sizes.groupBy("path")
        .agg(
            F.count("*").alias("documents"),
            F.sum("n_tokens").alias("tokens"),
            salt_bitmask_agg(),
        )
        .withColumn("weights", weights)
        .withColumn(
            "capacity",
            F.expr(f"IF(array_min(weights) > 0, tokens * {recipe.max_epochs}, 0)"),
        )
    )
    leaves = materialize(leaves, "mixture-leaves")
    target_tokens = (
        F.sum("tokens") * recipe.corpus_share
        if recipe.total_tokens is None
        else F.lit(recipe.total_tokens)
    )
    budget = F.least(F.round(target_tokens).cast("long"), F.sum("capacity"))
    nodes = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        budget.alias("budget")
    )
    for depth in range(1, len(recipe.levels) + 1):
        children = leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            F.sum("capacity").alias("capacity"),
            F.max(F.element_at("weights", depth)).alias("weight"),
        )
        eligible_children = children.filter("capacity > 0").withColumn(
            "parent", F.slice("path", 1, depth - 1)
        )
        nodes = _allocate_budget(
            eligible_children.join(nodes.toDF("parent", "parent_budget"), "parent")
        )
    return materialize(
        leaves.join(nodes, "path", "left").fillna({"budget": 0}), "mixture-budgets"
    )


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Allocate min(capacity, weight * rate) to each child, at the rate that uses its parent's budget (water-filling).

    Children are sorted by capacity / weight, and each gives a candidate rate assuming only those before it are capped.
    The actual rate is the highest candidate. Rounding the running total keeps the sum of the integer budgets exact.
    """
    parent_window = Window.partitionBy("parent")
    asc_window = parent_window.orderBy(F.col("capacity") / F.col("weight"), "path")
    running_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    desc_window = parent_window.orderBy(
        F.desc(F.col("capacity") / F.col("weight")), F.desc("path")
    )
    remaining_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    remaining_budget = (
        F.col("parent_budget")
        - F.sum("capacity").over(running_window)
        + F.col("capacity")
    )
    return (
        children.withColumn("proposal", remaining_budget / remaining_weight)
        .withColumn(
            "share",
            F.least(
                "capacity", F.col("weight") * F.max("proposal").over(parent_window)
            ),
        )
        .withColumn(
            "through", F.round(F.sum("share").over(running_window)).cast("long")
        )
        .select(
            "path",
            F.least(
                "capacity", F.col("through") - F.lag("through", 1, 0).over(asc_window)
            ).alias("budget"),
        )
    )


def _level_weight(level: MixtureLevel, depth: int) -> Column:
    map_args = (
        F.lit(item)
        for name, weight in level.weights.items()
        for item in (name, float(weight))
    )
    weights = F.create_map(*map_args).cast("map<string, double>")
    path_key = F.array_join(F.slice("path", 1, depth), "/")
    name_key = F.element_at("path", depth)
    default = F.lit(float(level.default_weight))
    return F.coalesce(
        F.try_element_at(weights, path_key),
        F.try_element_at(weights, name_key),
        default,
    )


def _epoch_sort_key(recipe: MixtureRecipe, epoch: Column) -> Column:
    """Return a document's sort key within an epoch: a seeded hash in [0, 2**62)."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(recipe.seed).cast("long"), epoch.cast("long"), "doc_id"), 2
    )


def _group_columns(recipe: MixtureRecipe) -> list[Column]:
    return [
        F.col("path")[index].alias(level.name)
        for index, level in enumerate(recipe.levels)
    ]
