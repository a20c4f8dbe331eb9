"""Near copies among vectors, found by their order of reference points.

Each vector is described by its nearest pivots, closest first. Inverted lists
give the vectors that have a pivot in common. Within a list, pairs that share
enough pivots are compared exactly. Lists are cut into blocks of bounded size
and pairs of blocks are separate groups, so a popular pivot only means more
groups. A group returns counts and its linked parts, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventworks.llm.tables import in_arrow, send_package, stored
from eventworks.operators.graph import connected_components


def unit_vectors(rows: pa.Array) -> np.ndarray:
    """Vectors of equal length at length 1, in double precision."""
    x = np.asarray(rows.flatten(), np.float64).reshape(len(rows), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def apart(points: np.ndarray, nearest: float) -> np.ndarray:
    """Those of the unit vectors ``points`` that have a cosine below
    ``nearest`` with all that were kept before them."""
    near, keep = points @ points.T >= nearest, np.ones(len(points), bool)
    for i in range(len(points)):
        if keep[i]:
            keep[i + 1 :] &= ~near[i, i + 1 :]
    return points[keep]


def choose_pivots(vectors: DataFrame, most: int, least: float, seed: int = 1) -> np.ndarray:
    """Reference points: a sample of the vectors, chosen by a hash of them.
    The sample grows as four times the square root of the number of vectors,
    up to ``most``.

    No two pivots are near copies of each other. A large group of near copies
    would otherwise have many, and which of them are nearest to a member would
    depend on little but chance. The margin of 0.1 below ``least`` also thins
    groups in which only some pairs are linked.
    """
    n = min(most, int(4 * vectors.count() ** 0.5) + 1)
    rows = vectors.select("embedding").orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(n).collect()
    return apart(unit_vectors(pa.array([r[0] for r in rows], pa.list_(pa.float64()))), least - 0.1) if rows else np.zeros((0, 1))


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that have a direction: not null, not zero, only finite numbers."""
    e = F.col("embedding")
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(e.isNotNull() & finite & F.exists(e, lambda x: x != 0))


def pivots_by_length(vectors: DataFrame, most: int, least: float) -> list[tuple[int, int, np.ndarray]]:
    """For each length of vectors that two or more have: the length, the number
    of its first pivot, and its pivots. Tables have few lengths, as a rule one."""
    lengths = vectors.groupBy(F.size("embedding").alias("k")).count().where("count > 1").orderBy("k").collect()
    out, first = [], 0
    for k in (r["k"] for r in lengths):
        points = choose_pivots(vectors.where(F.size("embedding") == k), most, least)
        out.append((k, first, points))
        first += len(points)
    return out


def _group_links(left: tuple, right: tuple | None, pivot: int, shared: int, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two blocks of a list, or within one: ids, how many links
    each has here, and the smallest id of its linked part."""
    ids, near, x = left
    inner = right is None
    other, near2, y = left if inner else right
    same, earlier = np.zeros((len(ids), len(other)), np.int8), np.zeros((len(ids), len(other)), bool)
    for a in near.T:
        for b in near2.T:
            eq = a[:, None] == b[None]
            same += eq
            earlier |= eq & (a[:, None] < pivot)
    # each pair counts in the list of the smallest pivot that both have
    link = (same >= shared) & ~earlier & (x @ y.T >= least)
    if inner:
        np.fill_diagonal(link, False)
        every, counts = ids, link.sum(1)
    else:
        every, counts = np.concatenate([ids, other]), np.concatenate([link.sum(1), link.sum(0)])
    i, j = np.nonzero(link)
    j = j if inner else j + len(ids)
    label = every.copy()
    while True:
        before = label.copy()
        np.minimum.at(label, i, label[j])
        np.minimum.at(label, j, label[i])
        if (label == before).all():
            return every, counts, label


def link_vectors(vectors: DataFrame, least: float = 0.9, nearest: int = 8, shared: int = 2, most_pivots: int = 2048, block: int = 1024) -> DataFrame:
    """Links between vectors with a cosine of ``least`` or more.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` that links lead to) and ``kept``,
    true where that is its own. Pairs are compared if they share ``shared`` of
    their ``nearest`` pivots, so that a few links may be missed; none is wrong.
    Vectors of different lengths aren't compared, and each length has pivots of
    its own. Vectors without a direction have no links, nor have rows without a
    ``vec_id``. Of rows that share a ``vec_id`` one vector is looked at.
    """
    everything = vectors.select("vec_id")
    rows = usable(vectors.where("vec_id is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))).dropDuplicates(["vec_id"])
    pivots = rows.sparkSession.sparkContext.broadcast(pivots_by_length(rows, most_pivots, least))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("embedding"))
            for length, start, points in pivots.value:
                rows, k = batch.filter(pc.equal(lengths, length)), min(nearest, len(points))
                for lo in range(0, rows.num_rows, 2048):
                    part = rows.slice(lo, 2048)
                    close = -(unit_vectors(part.column("embedding")) @ points.T)
                    first = np.argpartition(close, k - 1, axis=1)[:, :k]
                    first = np.take_along_axis(first, np.argsort(np.take_along_axis(close, first, 1), 1), 1).astype(np.int32) + np.int32(start)
                    yield pa.record_batch({"vec_id": part.column("vec_id"), "embedding": part.column("embedding"),
                                           "near": pa.ListArray.from_arrays(np.arange(0, first.size + 1, k, dtype=np.int32), first.ravel())})

    described = stored(in_arrow(rows, describe, "vec_id bigint, embedding array<double>, near array<int>"), "pivot-order")
    lists = described.select("*", F.explode("near").alias("pivot"))
    sizes = lists.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))  # at most one row per pivot
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    placed = (lists.join(F.broadcast(sizes), "pivot").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("pivot", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "vec_id", "near", "embedding"))

    send_package(rows)

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        pivot, a, b = (group.column(c)[0].as_py() for c in ("pivot", "a", "b"))
        def side(k: int) -> tuple:
            t = group.filter(pa.array(np.array(group.column("own")) == k)).combine_chunks()
            if not t.num_rows:
                return np.zeros(0, np.int64), np.zeros((0, 1), np.int32), np.zeros((0, 1))
            near = t.column("near").combine_chunks()
            return np.array(t.column("vec_id")), np.array(near.flatten()).reshape(t.num_rows, -1), unit_vectors(t.column("embedding").combine_chunks())
        left, right = side(a), None if a == b else side(b)
        if not len(left[0]) or right and not len(right[0]):
            return pa.table({"vec_id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "label": pa.array([], pa.int64())})
        ids, counts, label = _group_links(left, right, pivot, min(shared, left[1].shape[1]), least)
        some = counts > 0
        return pa.table({"vec_id": ids[some], "links": counts[some].astype(np.int64), "label": label[some]})

    found = stored(placed.groupBy("pivot", "a", "b").applyInArrow(compare, "vec_id bigint, links bigint, label bigint"), "pivot-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    label = connected_components(found.select(F.col("vec_id").alias("src"), F.col("label").alias("dst"))).toDF("vec_id", "component_id")
    return (everything.join(counts, "vec_id", "left").join(label, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
