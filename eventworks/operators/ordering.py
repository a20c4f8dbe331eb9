"""Positions and running totals within large ordered groups.

A plain window (``row_number`` or a cumulative ``sum`` over
``partitionBy(group).orderBy(key)``) sorts a whole group in one task, which
fails when one log partition holds a third of the data. These helpers split
each group into ranges of the order key: a small table of per-range totals
gives each range its starting total, and the window then runs inside one
range at a time, so no task ever holds more than one range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGE = 1 << 20

#: A group with more rows is cut into ``PARTS`` parts of about equal size.
LARGE_GROUP = 10_000_000
PARTS = 128


def running_total(df: DataFrame, groups: Sequence[str], order: str, value: Column,
                  out: str, width: int = DEFAULT_RANGE, descending: bool = False) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same group whose
    ``order`` comes at or before this row's (inclusive), in ascending order
    of ``order`` or descending when ``descending``.

    ``order`` is an integer column, unique within a group; ``width`` is the
    range of ``order`` values handled by one task.
    """
    groups = list(groups)
    rng = F.floor(F.col(order) / F.lit(width)).cast("bigint")
    staged = df.withColumn("_rng", rng).withColumn("_v", value.cast("bigint"))
    per_range = staged.groupBy(*groups, "_rng").agg(F.sum("_v").alias("_rv"))
    rng_order = F.desc("_rng") if descending else F.asc("_rng")
    before = Window.partitionBy(*groups).orderBy(rng_order).rowsBetween(Window.unboundedPreceding, -1)
    starts = per_range.select(*groups, "_rng", F.coalesce(F.sum("_rv").over(before), F.lit(0)).alias("_start"))
    row_order = F.desc(order) if descending else F.asc(order)
    inside = Window.partitionBy(*groups, "_rng").orderBy(row_order).rowsBetween(Window.unboundedPreceding, 0)
    joined = staged.join(starts, [*groups, "_rng"])
    return joined.withColumn(out, F.col("_start") + F.sum("_v").over(inside)).drop("_rng", "_v", "_start")


def position(df: DataFrame, groups: Sequence[str], order: str, out: str,
             width: int = DEFAULT_RANGE) -> DataFrame:
    """Add ``out``: 0-based position of each row in its group by ``order``."""
    ranked = running_total(df, groups, order, F.lit(1), "_rank_incl", width)
    return ranked.withColumn(out, F.col("_rank_incl") - 1).drop("_rank_incl")


def dense_index(df: DataFrame, out: str) -> DataFrame:
    """Add ``out``: a dense 0-based index over all rows, in scan order.

    One pass counts the rows of each Spark partition (a table with one row
    per partition); the second adds each row's offset inside its partition
    to its partition's starting count. Nothing is shuffled but the counts.
    The input must be deterministic (a table scan, or a scan spread
    round-robin), as it is computed twice.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    all_rows = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_pid", F.coalesce(F.sum("_n").over(all_rows), F.lit(0)).alias("_start"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (tagged.join(F.broadcast(starts), "_pid")
            .withColumn(out, F.col("_start") + local).drop("_pid", "_mid", "_start"))


def next_in_group(df: DataFrame, groups: Sequence[str], order: str, out: str,
                  width: int = DEFAULT_RANGE) -> DataFrame:
    """Add ``out``: the next larger ``order`` value in the same group (null for the last).

    Inside a range, a ``lead`` gives the next value; the last row of a range
    takes the smallest value of the next non-empty range, found in a table
    with one row per range.
    """
    groups = list(groups)
    staged = df.withColumn("_rng", F.floor(F.col(order) / F.lit(width)).cast("bigint"))
    firsts = staged.groupBy(*groups, "_rng").agg(F.min(order).alias("_first"))
    by_range = Window.partitionBy(*groups).orderBy("_rng")
    following = firsts.select(*groups, "_rng", F.lead("_first").over(by_range).alias("_next_range"))
    inside = Window.partitionBy(*groups, "_rng").orderBy(order)
    return (staged.join(following, [*groups, "_rng"])
            .withColumn(out, F.coalesce(F.lead(order).over(inside), F.col("_next_range")))
            .drop("_rng", "_next_range"))


def cut_large_groups(df: DataFrame, groups: Sequence[str], order: str, large: int | None = None) -> DataFrame | None:
    """``groups`` and ``_cuts``: where to cut each group of more than ``large``
    rows into ``PARTS`` parts of about equal size, by any type of ``order``,
    spread in any way. None if no group is that large.

    There is at most one such group per ``large`` rows, so the result, worked
    out at once, stays small.
    """
    groups, large = list(groups), large or LARGE_GROUP
    many = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > large).select(*groups)
    shares = [i / PARTS for i in range(1, PARTS)]
    cuts = (df.join(F.broadcast(many), groups).groupBy(*groups)
            .agg(F.percentile_approx(order, shares, 10000).alias("_cuts")))
    rows = cuts.collect()
    return df.sparkSession.createDataFrame(rows, cuts.schema) if rows else None


def beside(df: DataFrame, groups: Sequence[str], order: str, value: Column, out: str, which: str,
           cuts: DataFrame | None = None) -> DataFrame:
    """Add ``out``, taken from the other rows of the same group by ``order``:
    ``value`` of the row ``"before"`` or ``"after"`` this one, or the
    ``"least_after"``, the smallest of all later rows. Null where there are none.

    ``order`` is unique within a group, and ``value`` is never null. Groups
    listed in ``cuts`` (see ``cut_large_groups``) are handled part by part, and
    each part learns from a small table what stands in the next ones.
    """
    groups = list(groups)
    df = df.withColumn("_v", value)
    if cuts is not None:
        below = F.size(F.filter("_cuts", lambda cut: cut < F.col(order)))
        df = df.join(F.broadcast(cuts), groups, "left").withColumn("_part", F.when(F.col("_cuts").isNotNull(), below).otherwise(0))
    by_part = Window.partitionBy(*groups).orderBy("_part")
    inside = Window.partitionBy(*groups, *(["_part"] if cuts is not None else [])).orderBy(order)
    if which == "before":
        edge, carry, near = F.max_by("_v", order), F.lag("_edge").over(by_part), F.lag("_v").over(inside)
    elif which == "after":
        edge, carry, near = F.min_by("_v", order), F.lead("_edge").over(by_part), F.lead("_v").over(inside)
    elif which == "least_after":
        edge = F.min("_v")
        carry = F.min("_edge").over(by_part.rowsBetween(1, Window.unboundedFollowing))
        near = F.min("_v").over(inside.rowsBetween(1, Window.unboundedFollowing))
    else:
        raise ValueError(f"unknown neighbour {which!r}")
    if cuts is None:
        return df.withColumn(out, near).drop("_v")
    edges = (df.where(F.col("_cuts").isNotNull()).groupBy(*groups, "_part").agg(edge.alias("_edge"))
             .select(*groups, "_part", carry.alias("_carry")))
    both = F.least(near, "_carry") if which == "least_after" else F.coalesce(near, "_carry")
    return df.join(F.broadcast(edges), [*groups, "_part"], "left").withColumn(out, both).drop("_cuts", "_v", "_part", "_carry")
