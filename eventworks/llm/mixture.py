"""Mixing sources to target weights under a token budget.

Weights stand on a tree such as domain, language, source. A node passes its
budget on to its children by weight. A child that can't use its share, because
its documents would have to repeat more often than allowed, leaves the rest to
its siblings; only what a whole branch can't use goes to the branches beside
it. Each leaf then takes documents in a seeded random order, epoch after epoch,
until its budget is used up.

All steps are joins, aggregates and windows. A leaf's choice comes down to one
number, the hash up to which its documents are taken, so texts never move.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventworks.llm.tables import fresh, stored, total_before

Weights = Mapping[str, Mapping[str, float]]


def count_words(text: Column) -> Column:
    """Words of a text: runs of anything but space and U+0009 to U+000D."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _weight(weights: Weights, level: str) -> Column:
    """A value's weight at ``level``; 1 where none is given."""
    out = F.lit(1.0)
    for value, w in (weights.get(level) or {}).items():
        out = F.when(F.col(level) == value, F.lit(float(w))).otherwise(out)
    return out


def _share(nodes: DataFrame, parents: Sequence[str]) -> DataFrame:
    """Add ``budget``: the part of ``given`` (the parent's budget) for each
    node, by ``weight`` and at most ``room``.

    With siblings sorted by room per weight, those that fill up come first.
    ``level`` is the budget per weight left to the others if all before a node
    fill up; that of the first node which doesn't is the right one.
    """
    by = Window.partitionBy(*parents).orderBy(F.col("room") / F.col("weight"), "room", "weight")
    before = F.coalesce(F.sum("room").over(by.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("given") - before) / rest
    return (nodes.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("room") > F.col("weight") * F.col("level"), F.col("level")))
                        .over(Window.partitionBy(*parents)))
            .withColumn("budget", F.greatest(F.lit(0.0), F.coalesce(F.least("room", F.col("weight") * F.col("level")), "room")))
            .drop("level", "given"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Weights, budget: float, epochs: int) -> DataFrame:
    """``leaves`` (the columns ``levels`` and ``tokens``) with ``budget``.

    ``budget`` is the total as a share of all tokens. Values of weight 0 get
    nothing. Each leaf can give its tokens ``epochs`` times.
    """
    leaves = leaves.withColumn("_root", F.lit(0))
    usable = leaves.where("tokens > 0")
    for level in levels:
        usable = usable.where(_weight(weights, level) > 0)
    nodes = leaves.groupBy("_root").agg((F.sum("tokens") * budget).alias("budget"))
    for k, level in enumerate(levels):
        own, above = ["_root", *levels[: k + 1]], ["_root", *levels[:k]]
        here = usable.groupBy(*own).agg((F.sum("tokens") * float(epochs)).alias("room")).withColumn("weight", _weight(weights, level))
        given = nodes.select(*above, F.col("budget").alias("given"))
        nodes = _share(here.join(given, above), above).select(*own, "budget")
    return leaves.join(nodes, ["_root", *levels], "left").drop("_root").fillna(0.0, ["budget"])


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Weights, budget: float = 1.0,
        epochs: int = 4, seed: int = 1) -> DataFrame:
    """``docs`` that are chosen, with ``copies``: how often each is taken.

    ``levels`` names the levels of the tree from the top and gives each one's
    column (null counts as a value of its own, named ``?``). ``docs`` has
    ``doc_id`` and ``text``; a document's tokens are its words. All columns
    stay, and ``copies`` (``copies_`` if taken) is added. A leaf takes whole
    documents, the last one if at least half of it is within the budget. Rows with
    equal ``doc_id`` are taken or left together. Documents without words cost
    nothing and stay once where their leaf gets a budget at all.
    """
    names = [fresh(docs, f"_level{k}") for k in range(len(levels))]
    order, copies, cut, full = (fresh(docs, x) for x in ("_order", "copies", "_cut", "_full"))
    weights = {n: weights.get(level, {}) for n, level in zip(names, levels)}
    values = dict(zip(names, (F.coalesce(c.cast("string"), F.lit("?")) for c in levels.values())))
    epoch = lambda k: F.xxhash64(F.lit(seed), k, F.col("doc_id"))

    rows = stored(docs.select("doc_id", *(c.alias(n) for n, c in values.items()), count_words(F.col("text")).alias("tokens")), "mix-tokens")
    leaves = leaf_budgets(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")), names, weights, budget, epochs)
    leaves = (leaves.withColumn(full, F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0).cast("int"))
              .withColumn("rest", F.col("budget") - F.col(full) * F.col("tokens")).withColumnRenamed("tokens", "all"))
    leaves = stored(leaves, "mix-leaves")
    # the last epoch of a leaf is taken up to its budget: find the hash there
    last = rows.join(leaves, names).where("rest > 0").withColumn("at", epoch(F.col(full)))
    last = total_before(last, names, F.col("at"), F.col("tokens"), "before")
    over = last.where(F.col("before") + F.col("tokens") / 2 > F.col("rest")).groupBy(*names).agg(F.min("at").alias(cut))
    chosen = stored(leaves.where("budget > 0").join(over, names, "left").select(*names, full, cut, "rest"), "mix-cuts")
    rest = fresh(docs, "rest")
    marked = docs.withColumns(values).join(chosen.withColumnRenamed("rest", rest), names)
    part = (F.col(rest) > 0) & (F.col(cut).isNull() | (epoch(F.col(full)) < F.col(cut)))
    return (marked.withColumn(copies, F.col(full) + part.cast("int")).where(F.col(copies) > 0).select(*docs.columns, copies))


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """One row for each time a document is taken; drops the last column."""
    *names, copies = mixed.columns
    return mixed.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*names)
