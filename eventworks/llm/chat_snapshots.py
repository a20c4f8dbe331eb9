"""Chats logged again and again as they grow: keep the longest, and render it.

Each conversation gets a hash for every prefix of its turns, each made from
the one before. Where one conversation's last hash is a prefix hash of a longer
one, the first is a snapshot of the second and goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turn(t: Column) -> Column:
    """A turn with the lengths of its parts, so that no two turns look alike."""
    role, text = F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))
    return F.concat_ws(":", F.octet_length(role).cast("string"), F.octet_length(text).cast("string"), role, text)


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that aren't the beginning of a longer one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Returns ``conv_id``, ``turns`` (an array of ``turn``,
    ``role``, ``text`` in order; turns without a number come first) and
    ``snapshots``: how many other conversations it stands for that are equal
    to it. Of equal conversations the smallest ``conv_id`` stays. Null roles
    and texts count as empty, exactly repeated rows as one, and rows without a
    ``conv_id`` are left out.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.struct("turn", "role", "text").alias("t")).distinct()
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    # an array of all prefix hashes: each is the hash of the last one and a turn
    step = lambda seen, t: F.concat(seen, F.array(F.sha2(F.concat(F.coalesce(F.try_element_at(seen, F.lit(-1)), F.lit("")), _turn(t)), 256)))
    hashed = chats.withColumn("hashes", F.aggregate("turns", F.array().cast("array<string>"), step)).withColumn("whole", F.element_at("hashes", -1))
    begun = hashed.select(F.explode(F.slice("hashes", 1, F.size("hashes") - 1)).alias("whole")).distinct()
    kept = hashed.groupBy("whole").agg(F.min("conv_id").alias("conv_id"), (F.count(F.lit(1)) - 1).alias("snapshots"))
    kept = kept.join(begun, "whole", "left_anti")
    return chats.join(kept, "conv_id").select("conv_id", "turns", "snapshots")


def render(chats: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """Add ``rendered``: each turn as ``start`` role, a line break, the text,
    ``end`` and a line break. Where ``start`` or ``end`` occur in a role or a
    text, a zero-width space behind their first character keeps them from
    reading as marks."""
    def plain(c: Column) -> Column:
        c = F.coalesce(c, F.lit(""))
        for mark in (start, end):
            c = F.replace(c, F.lit(mark), F.lit(f"{mark[0]}\u200b{mark[1:]}"))
        return c

    turn = lambda t: F.concat(F.lit(start), plain(t["role"]), F.lit("\n"), plain(t["text"]), F.lit(f"{end}\n"))
    return chats.withColumn("rendered", F.array_join(F.transform("turns", turn), ""))
