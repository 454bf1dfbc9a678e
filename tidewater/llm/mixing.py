"""Mixing a corpus to target weights over a tree of domains, languages and sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.components import stored
from tidewater.session import read_table

#: Slices of the hash range by which a leaf's documents are summed before they are ordered.
#: Their number is 2 to this power.
SLICE_BITS = 16


def count_words(text: Column) -> Column:
    """Tokens of a text, counted as runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_form(text: Column) -> Column:
    """The domain of a document without a stated one: long-form from 5,000 characters on."""
    return F.when(F.length(text) >= 5000, "long-form").otherwise("short-form")


def share_out(nodes: DataFrame) -> DataFrame:
    """Split each ``parent``'s ``budget`` among its nodes by ``weight``, into ``given``.

    A node takes at most its ``capacity``; what it can't take goes to its siblings by their
    weights. Nodes are filled in the order in which they would run full.
    """
    group = Window.partitionBy("parent")
    order = group.orderBy(F.col("capacity") / F.col("weight"), "node")
    before = F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("capacity")
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    full = nodes.withColumn("full", F.col("capacity") * left <= (F.col("budget") - before) * F.col("weight"))
    rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(group)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(group)
    return full.withColumn("given", F.when(F.col("full"), F.col("capacity")).otherwise(rest * F.col("weight") / open_weight))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], temper: float,
                 budget_share: float, max_epochs: int) -> DataFrame:
    """``given`` tokens for each ``leaf``, a struct of the levels, from its ``tokens``.

    Budgets go down the tree level by level. A subtree's capacity is known when its own share
    is set, so a shortage stays among siblings while they have room, and only then passes to
    the ancestors' siblings.
    """
    above = leaves.agg((F.sum("tokens") * budget_share).alias("budget")).select(F.struct(F.lit(0)).alias("parent"), "budget")
    for depth, level in enumerate(levels):
        name, size = F.col("node")[level], F.greatest("tokens", F.lit(1)).cast("double")
        weight = F.pow(size, F.lit(temper))
        if level in weights:
            target = F.coalesce(*(F.when(name == value, float(w)) for value, w in weights[level].items()))
            named = lambda x: F.sum(F.when(target.isNotNull(), x)).over(Window.partitionBy("parent"))
            weight = F.coalesce(target, F.when(named(target) > 0, size * named(target) / named(size)), size)
        path = lambda k: F.struct(*(F.col("leaf")[c].alias(c) for c in levels[:k])) if k else F.struct(F.lit(0))
        nodes = leaves.groupBy(path(depth).alias("parent"), path(depth + 1).alias("node")).agg(F.sum("tokens").alias("tokens"))
        # a node without weight has no capacity, so it takes nothing whatever its siblings lack
        nodes = nodes.withColumn("weight", weight).withColumn("capacity", F.when(F.col("weight") > 0, F.col("tokens")).otherwise(0) * float(max_epochs))
        nodes = nodes.withColumn("weight", F.when(F.col("weight") > 0, F.col("weight")).otherwise(1.0))
        above = share_out(nodes.join(above, "parent")).select(F.col("node").alias("parent"), F.col("given").alias("budget"))
    return above.select(F.col("parent").alias("leaf"), F.col("budget").alias("given"))


def mix(docs: DataFrame, levels: dict[str, Column], tokens: Column, weights: dict[str, dict[str, float]],
        temper: float = 0.7, budget_share: float = 1.0, max_epochs: int = 4, seed: int = 1, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``leaf`` (a struct of their place in the
    tree), ``tokens`` and ``epoch``.

    ``levels`` name the tree's levels from the top, with an expression each. ``weights`` give
    the target weights of a level's values. Values that are not named, null included, keep their
    share of the tokens, and the named ones split the rest; a level without an entry is
    weighted by its tokens to the power ``temper``. The mix has ``budget_share``
    times the tokens of ``docs``, or less if ``max_epochs`` passes over every leaf don't suffice.

    A leaf gives whole epochs while its budget lasts. Of the last one it gives the first
    documents in an order that ``seed``, the epoch and the id set, up to the one that reaches
    the budget. Rows with equal ids are taken together. A value with a weight of 0 is left out. A null level value is a node of its own;
    a leaf without tokens is taken once. An empty table gives an empty result. Columns of
    ``docs`` with the names of the added ones are replaced.
    """
    leaf = F.struct(*(value.alias(name) for name, value in levels.items()))
    rows = docs.withColumns({"leaf": leaf, "tokens": tokens})

    sizes = stored(rows.select(F.col(id_col).alias("id"), "leaf", "tokens"), "mix-sizes")
    leaves = sizes.groupBy("leaf").agg(F.sum("tokens").alias("tokens"))
    given = leaf_budgets(leaves, list(levels), weights, temper, budget_share, max_epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("given") / F.col("tokens") + 1e-9)).otherwise(1).cast("int")
    plan = stored(leaves.join(given, "leaf").select(
        "leaf", whole.alias("whole"), (F.col("given") - whole * F.col("tokens")).alias("rest")), "mix-plan")

    dice = lambda whole, key: F.xxhash64(F.lit(seed), F.col(whole) + 1, F.col(key))
    placed = sizes.join(plan, "leaf").where("rest >= 1").withColumn("dice", dice("whole", "id")).withColumn(
        "slice", F.shiftright("dice", 64 - SLICE_BITS))
    sums = placed.groupBy("leaf", "slice").agg(F.sum("tokens").alias("sum"), F.first("rest").alias("rest"))
    before = F.sum("sum").over(Window.partitionBy("leaf").orderBy("slice")) - F.col("sum")
    edge = sums.withColumn("before", before).where("before < rest AND before + sum >= rest").select("leaf", "slice", "before")
    reached = F.col("before") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy("dice"))
    last = placed.join(edge, ["leaf", "slice"]).withColumn("reached", reached).where("reached >= rest").groupBy("leaf").agg(
        F.min("dice").alias("last"))

    limits = stored(plan.join(last, "leaf", "left").select("leaf", F.struct("whole", "last").alias("__mix")), "mix-limits")
    epochs = F.col("__mix.whole") + F.coalesce(dice("__mix.whole", id_col) <= F.col("__mix.last"), F.lit(False)).cast("int")
    names = [c for c in docs.columns if c not in ("leaf", "tokens", "epoch")]
    return rows.join(limits, "leaf").where(epochs > 0).select(*names, "leaf", "tokens", F.explode(F.sequence(F.lit(1), epochs)).alias("epoch"))


#: Target weights of the production mix. Sources are weighted by size, large ones held back.
TARGETS = {
    "domain": {"long-form": 0.4, "short-form": 0.6},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the production mix, one row for each epoch that takes them."""
    docs = read_table(spark, tables_dir, "documents")
    levels = {"domain": text_form(docs.text), "lang": docs.lang, "source": docs.source}
    return mix(docs, levels, count_words(docs.text), TARGETS).select("doc_id", "leaf.*", "tokens", "epoch")
