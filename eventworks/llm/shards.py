"""Sharding that keeps linked documents together and shards even.

Balanced label propagation: documents start in shards drawn by hash. Round by
round, each asks for the shard that most of its neighbours are in, and as many
requests are met as the shard has room for. Then rows are counted: what a
shard has above its quota, and all documents without links, fill the gaps, so
that row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventworks.llm.tables import stored, total_before


def group_links(docs: DataFrame, group: str, most: int | None = None, often: float = 0.001) -> DataFrame:
    """Links ``(src, dst)`` from each document to the smallest ``doc_id`` with
    the same ``group``: as many links as documents, however large a group is.

    A group of more than ``most`` documents, what a shard has room for, is cut
    into parts that fit, each linked within itself; else all its documents
    would ask for one shard, and those turned away would stay scattered.
    Groups with more than the share ``often`` of all documents, of which there
    are at most ``1 / often``, are linked without sorting them into one task.
    """
    total = docs.count()
    n = F.col("_n")
    large = (docs.where(F.col(group).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where(n > max(often * total, 1))
             .select(group, F.ceil(n / F.lit(0.9 * (most or total))).alias("_parts")))
    marked = docs.select("doc_id", group).join(F.broadcast(large), group, "left")
    parts = marked.where("_parts is not null").withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.col("_parts")))
    rest = marked.where("_parts is null").select("doc_id", group)
    first = lambda rows, *by: rows.groupBy(*by).agg(F.min("doc_id").alias("dst"), F.max("doc_id").alias("_last")).where("dst < _last").drop("_last")
    links = parts.join(F.broadcast(first(parts, group, "_part")), [group, "_part"]).select("doc_id", "dst").unionByName(
        rest.join(first(rest, group), group).select("doc_id", "dst"))
    return links.where("doc_id != dst").select(F.col("doc_id").alias("src"), "dst").distinct()


def propagate(links: DataFrame, shards: int, quota: int, rounds: int = 12, seed: int = 1) -> DataFrame:
    """Shard of each linked document: ``doc_id``, ``shard``.

    ``quota`` is the number of rows that a shard may take. A request is met if
    a hash of document and round is below room / requests, so that no list of
    requests is ever ranked; overfull shards are mended by ``assign``. Ends
    when nobody asks or after ``rounds``.
    """
    ways = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).where("src != dst").distinct()
    ways = stored(ways, "shard-links")
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(shards)).cast("int")
    state = stored(ways.select(F.col("src").alias("doc_id")).distinct().withColumn("shard", drawn), "shard-state")
    for k in range(rounds):
        votes = ways.join(state.toDF("dst", "to"), "dst").groupBy(F.col("src").alias("doc_id"), "to").count()
        best = votes.groupBy("doc_id").agg(F.max(F.struct("count", F.hash("to", F.lit(seed)).alias("tie"), "to")).alias("best"))
        now = votes.withColumnRenamed("to", "shard").withColumnRenamed("count", "here")
        # half of the documents may move in a round: neighbours don't just change places
        turn = F.pmod(F.xxhash64(F.lit(seed + k), "doc_id"), F.lit(2)) == 0
        asked = (state.join(best, "doc_id").join(now, ["doc_id", "shard"], "left")
                 .withColumn("to", F.when(turn & (F.col("best.count") > F.coalesce("here", F.lit(0))), F.col("best.to")))
                 .select("doc_id", "shard", "to"))
        asked = stored(asked, "shard-requests")
        rows = {r["shard"]: r["count"] for r in state.groupBy("shard").count().collect()}
        wish = {r["to"]: r["count"] for r in asked.where("to is not null").groupBy("to").count().collect()}
        left = {r["shard"]: r["count"] for r in asked.where("to is not null").groupBy("shard").count().collect()}
        met = F.lit(0.0)
        for j, n in wish.items():
            # a shard that all room is asked of can count on half of those that ask to leave it
            room = quota - rows.get(j, 0) + left.get(j, 0) // 2
            met = F.when(F.col("to") == j, F.lit(max(0.0, min(1.0, room / n)))).otherwise(met)
        chance = F.xxhash64(F.lit(-seed - k), "doc_id") / F.lit(2.0**64) + 0.5
        state = stored(asked.select("doc_id", F.when(chance < met, F.col("to")).otherwise(F.col("shard")).alias("shard")), "shard-state")
        if not wish and k:
            break
    return state


def assign(docs: DataFrame, links: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """``docs`` with ``shard`` (0 up to ``shards`` - 1) and ``slot``, the place
    in it from 0 without gaps. Row counts differ by one at most.

    ``links`` has pairs of ``doc_id`` (``src``, ``dst``). Every row gets a
    place, also rows with a null or repeated ``doc_id``. ``docs`` should be
    narrow: its rows are shuffled.
    """
    total = docs.count()
    quota = [total // shards + (k < total % shards) for k in range(shards)]
    state = propagate(links, shards, total // shards, seed=seed)
    placed = docs.join(state, "doc_id", "left")
    order = F.xxhash64(F.lit(seed), "doc_id")
    linked = stored(total_before(placed.where("shard is not null"), ["shard"], order, F.lit(1), "slot"), "shard-linked")
    limit = F.element_at(F.array(*map(F.lit, quota)), F.col("shard") + 1)
    used = {r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()}
    fill = (linked.where(F.col("slot") >= limit).drop("shard", "slot")
            .unionByName(placed.where("shard is null").drop("shard")).withColumn("_all", F.lit(0)))
    fill = total_before(fill, ["_all"], order, F.lit(1), "at").drop("_all")
    shard, slot, start = F.lit(None).cast("int"), F.lit(None).cast("bigint"), 0
    for k in range(shards):
        taken = min(used.get(k, 0), quota[k])
        here = F.col("at").between(start, start + quota[k] - taken - 1)
        shard, slot = F.when(here, F.lit(k)).otherwise(shard), F.when(here, F.col("at") - start + taken).otherwise(slot)
        start += quota[k] - taken
    moved = fill.withColumn("shard", shard).withColumn("slot", slot).drop("at")
    return linked.where(F.col("slot") < limit).unionByName(moved)
