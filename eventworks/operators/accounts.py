"""What the stores hold about each user, and removing users from all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventworks.functions.text import nvl_blank
from eventworks.operators import cells as C
from eventworks.operators.joins import left_join_nullable


def without_users(rows: DataFrame, users: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that name none of ``users`` (distinct ``uid``)
    in ``columns``, and the number of other rows per user, as ``uid, n``. A row
    that names two users counts for both, one that names a user twice counts
    once. Rows without a uid stay, spread over the tasks."""
    marks, flagged = [f"_gone{i}" for i in range(len(columns))], rows.withColumn("_row", F.monotonically_increasing_id())
    for column, mark in zip(columns, marks):
        flagged = left_join_nullable(flagged, users.select(F.col("uid").alias(column), F.lit(True).alias(mark)), column, ["_row"])
    gone = F.coalesce(*marks, F.lit(False))
    named = F.array_distinct(F.filter(F.array(*(F.when(F.col(m), F.col(c)) for c, m in zip(columns, marks))), lambda u: u.isNotNull()))
    removed = flagged.where(gone).select(F.explode(named).alias("uid")).groupBy("uid").agg(F.count(F.lit(1)).alias("n"))
    return flagged.where(~gone).select(*rows.columns), removed


def receipt(users: DataFrame, removed: dict[str, DataFrame]) -> DataFrame:
    """One row per user with the rows removed from each store (0: none)."""
    for name, counts in removed.items():
        users = users.join(counts.withColumnRenamed("n", name), "uid", "left")
    return users.select("uid", *(F.coalesce(n, F.lit(0)).alias(n) for n in removed))


def compare_profiles(expected: DataFrame, published: DataFrame) -> DataFrame:
    """Users whose ``user_id`` or ``username`` isn't the same on both sides:
    ``uid, issue, table_username, topic_username``.

    ``issue`` is ``missing`` (only expected), ``extra`` (only published) or
    ``differs``. Names compare exactly, and ``''`` is one. Each side has one
    row per ``uid``.
    """
    profile = F.struct("user_id", "username")
    sides = expected.select("uid", profile.alias("_table")).join(published.select("uid", profile.alias("_topic")), "uid", "full_outer")
    table, topic = F.col("_table"), F.col("_topic")
    issue = F.when(topic.isNull(), "missing").when(table.isNull(), "extra").when(~table.eqNullSafe(topic), "differs")
    return sides.select("uid", issue.alias("issue"), table["username"].alias("table_username"),
                        topic["username"].alias("topic_username")).where("issue is not null")


def overview(users: DataFrame, starts: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per user with name, channel, starts, last start, friends and
    friends that have started the app.

    ``starts`` has one row per ``uid`` (``starts, last_ms``), ``cells`` is the
    friend table. Blank names become the uid and blank channels ``unknown``.
    A friend counts as active with or without a row in ``users``. The links of
    a popular user are split over tasks on both joins: by the friend's uid
    first, then as partial counts.
    """
    links = cells.where(F.col("family") == C.FRIENDS).select(F.col("row_key").alias("uid"), "qualifier")
    active = starts.select(F.col("uid").alias("qualifier"), F.lit(1).alias("_active"))
    friends = (links.join(active, "qualifier", "left").groupBy("uid")
               .agg(F.count(F.lit(1)).alias("friends"), F.count("_active").alias("active_friends")))
    rows = users.join(starts.select("uid", "starts", "last_ms"), "uid", "left").join(friends, "uid", "left")
    zero: Column = F.lit(0).cast("bigint")
    return rows.select(
        "user_id", "uid", nvl_blank("username", "uid").alias("username"), nvl_blank("channel", F.lit("unknown")).alias("channel"),
        F.coalesce("starts", zero).alias("starts"), "last_ms", F.coalesce("friends", zero).alias("friends"),
        F.coalesce("active_friends", zero).alias("active_friends"))
