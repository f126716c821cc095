"""Weighted source mixing: allocate a token budget across domains, languages and sources.

A node's capacity is its token count times `max_epochs`. Its budget is split among its children by
weight, and any amount above a child's capacity is redistributed to its siblings. Only the amount
above their combined capacity goes to the node's own siblings. Each leaf then samples its documents
epoch by epoch, with a different seeded order per epoch, until its budget is reached.

Texts are never sorted: the plan is computed from ids and token counts, and reduces to one cutoff
per leaf. A leaf of any size is distributed across many tasks. Uses built-in functions only.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.llm.columns import unique_column_name, with_lookup
from rooftree.llm.words import word_count
from rooftree.operators.joins import broadcast_if_small
from rooftree.operators.ordered import add_running_total
from rooftree.workspace import materialize, scratch_tables

ANY = "*"


@dataclass(frozen=True)
class MixConfig:
    """Target weights and token budget for a data mix.

    `weights` maps a node's path to its weight relative to its siblings, e.g. `("web",): 3` or
    `(ANY, "en"): 2`. The matching path with the fewest `ANY` wildcards applies. The default weight
    is 1, and weight 0 excludes a node. The budget is `total_tokens` if set, otherwise
    `corpus_share` times the input token count.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        values = [*self.weights.values(), self.total_tokens or 0, self.corpus_share]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError("weights and the budget must be finite and not negative")
        if self.max_epochs < 1:
            raise ValueError("a recipe needs at least one epoch")


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    levels: Sequence[Column | str] = ("domain", "lang", "source"),
    tokens: Column | None = None,
    identity: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Sample documents to match the mix, returning one row each time a document is sampled.

    `levels` define a document's path in the hierarchy, from the root. `tokens` defaults to the word
    count of `text`. Adds or replaces the columns `n_tokens`, `epoch` (zero-based) and `ticket` (the
    sort key within an epoch). A leaf's last epoch is the shortest prefix that reaches its budget,
    so the budget is exceeded by less than one document.

    Null is treated as a regular node. Documents with a zero, null or negative token count are never
    sampled. Rows with equal `identity` columns, which should be short, are sampled together; if ids
    can be duplicated or null, add a hash of the text. Empty input returns an empty DataFrame.
    """
    n_tokens = _token_count(tokens)
    path = _path(levels)
    key = F.struct(*identity)
    plan_col = unique_column_name(docs, "plan")
    with scratch_tables(docs.sparkSession, "mixing") as store:
        doc_sizes = docs.select(
            path.alias("path"), key.alias("id"), n_tokens.alias("tokens")
        )
        cutoffs = _compute_sampling_cutoffs(
            store(doc_sizes).where(F.col("tokens") > 0), config, len(levels)
        )
        plans = cutoffs.select(
            F.col("path").alias("key"), F.struct("epochs", "cutoff").alias(plan_col)
        )
        plans = broadcast_if_small(plans)

    full_epochs = F.col(plan_col)["epochs"]
    in_prefix = _sampling_hash(config, full_epochs, key) <= F.col(plan_col)["cutoff"]
    n_copies = full_epochs + F.when(in_prefix, 1).otherwise(0)
    copies = F.filter(F.array_repeat(n_tokens, n_copies), lambda size: size > 0)
    sampled = with_lookup(docs, path, plans).drop("epoch", "n_tokens")
    sampled = sampled.select("*", F.posexplode(copies).alias("epoch", "n_tokens")).drop(
        plan_col
    )
    return sampled.withColumn("ticket", _sampling_hash(config, F.col("epoch"), key))


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    levels: Sequence[Column | str] = ("domain", "lang", "source"),
    tokens: Column | None = None,
) -> DataFrame:
    """Preview the per-leaf allocation of `mix_sources`, to check a config before sampling.

    Returns one row per `path` with its available `tokens`, its `target` based on weights alone, its
    `budget` after redistributing shortfalls, and the resulting number of `epochs`. All four are 0
    for a leaf without tokens.
    """
    grouped = docs.groupBy(_path(levels).alias("path"))
    leaves = materialize(grouped.agg(F.sum(_token_count(tokens)).alias("tokens")))
    uncapped = allocate_leaf_budgets(
        leaves, replace(config, max_epochs=sys.maxsize), len(levels)
    )
    targets = uncapped.select("path", F.col("budget").alias("target"))
    epochs = F.zeroifnull(F.try_divide("budget", "tokens")).alias("epochs")
    budgets = allocate_leaf_budgets(leaves, config, len(levels))
    return budgets.join(targets, "path").select(
        "path", "tokens", "target", "budget", epochs
    )


def allocate_leaf_budgets(
    leaves: DataFrame, config: MixConfig, n_levels: int
) -> DataFrame:
    """Add an integer token `budget` to `leaves`, which has one row per `path` with its `tokens`."""
    depths = range(1, n_levels + 1)
    total = F.sum("tokens") * config.corpus_share
    total = (
        total
        if config.total_tokens is None
        else F.max(F.lit(float(config.total_tokens)))
    )
    # Using a literal for the root's empty path would turn the first join into a nested loop join.
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        total.alias("budget")
    )

    eligible = leaves.where(
        F.least("tokens", *(_weight(config, depth) for depth in depths)) > 0
    )
    for depth in depths:
        children = (
            eligible.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg((F.sum("tokens") * float(config.max_epochs)).alias("capacity"))
            .withColumn("weight", _weight(config, depth))
            .withColumn("parent", F.slice("path", 1, depth - 1))
        )
        budgets = _allocate_child_budgets(
            children.join(budgets.withColumnRenamed("path", "parent"), "parent")
        )
    budget = F.zeroifnull(F.round("budget").cast("long"))
    return leaves.join(budgets, "path", "left").withColumn("budget", budget)


def _token_count(tokens: Column | None) -> Column:
    return F.greatest(
        word_count("text") if tokens is None else tokens.cast("long"), F.lit(0)
    )


def _path(levels: Sequence[Column | str]) -> Column:
    columns = (F.col(level) if isinstance(level, str) else level for level in levels)
    return F.array(*(column.cast("string") for column in columns))


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's `budget` by water-filling: a child gets `min(capacity, weight x level)`.

    Children saturate in order of capacity per weight. Assuming that all preceding children are
    saturated gives each child a lower bound on the level. That bound is exact for one child, so
    the maximum is the true level.
    """
    siblings = Window.partitionBy("parent")
    order = [F.col("capacity") / F.col("weight"), F.col("path")]
    saturated_capacity = F.sum("capacity").over(siblings.orderBy(*order)) - F.col(
        "capacity"
    )
    remaining_weight = F.sum("weight").over(
        siblings.orderBy(*(column.desc() for column in order))
    )
    with_level = children.withColumn(
        "level", (F.col("budget") - saturated_capacity) / remaining_weight
    )
    allocation = F.least("capacity", F.col("weight") * F.max("level").over(siblings))
    return with_level.select("path", allocation.alias("budget"))


def _weight(config: MixConfig, depth: int) -> Column:
    weight = F.lit(1.0)
    patterns = (pattern for pattern in config.weights if len(pattern) == depth)
    for pattern in sorted(patterns, key=lambda pattern: -pattern.count(ANY)):
        matches = F.lit(True)
        for index, name in enumerate(pattern):
            if name != ANY:
                matches &= F.col("path")[index].eqNullSafe(name)
        weight = F.when(matches, float(config.weights[pattern])).otherwise(weight)
    return weight


def _sampling_hash(config: MixConfig, epoch: Column, key: Column | str) -> Column:
    return F.xxhash64(F.lit(config.seed), epoch.cast("int"), key)


def _compute_sampling_cutoffs(
    doc_sizes: DataFrame, config: MixConfig, n_levels: int
) -> DataFrame:
    """Return each path's full `epochs` and the hash `cutoff` of its partial epoch, null if none."""
    leaves = doc_sizes.groupBy("path").agg(F.sum("tokens").alias("tokens"))
    quotas = broadcast_if_small(
        allocate_leaf_budgets(leaves, config, n_levels).select(
            "path",
            F.expr("budget div tokens").cast("int").alias("epochs"),
            (F.col("budget") % F.col("tokens")).alias("remainder"),
        )
    )
    last_epoch = (
        doc_sizes.join(quotas, "path")
        .where(F.col("remainder") > 0)
        .groupBy(
            "path",
            "remainder",
            _sampling_hash(config, F.col("epochs"), "id").alias("ticket"),
        )
        .agg(F.sum("tokens").alias("tokens"))
    )
    cutoffs = (
        add_running_total(last_epoch, ["path"], ["ticket"], "tokens")
        .where(F.col("total_before") < F.col("remainder"))
        .groupBy("path")
        .agg(F.max("ticket").alias("cutoff"))
    )
    return quotas.join(cutoffs, "path", "left")
