"""Analytics over the directed friend graph (cells read as links).

Every computation is a join or aggregate over edge lists, partitioned by
key. None of them groups a user's friends into one list: a popular user's
links stay spread over tasks, and adaptive execution splits a skewed join
partition when one key dominates. Only ``suggestions`` works on blocks of links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventworks.operators.ordering import dense_index


def edges_of(cells: DataFrame, family: str = "friends") -> DataFrame:
    """Distinct directed links ``(src, dst)`` of one family."""
    return (cells.where(F.col("family") == family)
            .select(F.col("row_key").alias("src"), F.col("qualifier").alias("dst"))
            .distinct())


def nodes_of(edges: DataFrame) -> DataFrame:
    """Every uid that is a source or destination of a link."""
    return (edges.select(F.col("src").alias("uid"))
            .union(edges.select(F.col("dst").alias("uid"))).distinct())


def one_way_edges(edges: DataFrame) -> DataFrame:
    """Links (a, b) with no link (b, a); self links count as mutual."""
    rev = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.join(rev, ["src", "dst"], "left_anti")


def degrees(edges: DataFrame) -> DataFrame:
    """Per uid: out-degree, in-degree and mutual links, in one aggregation.

    Each link contributes an out-count to its source (plus a mutual count when
    the reverse link exists) and an in-count to its destination; the two
    contributions are unioned and summed per uid.
    """
    rev = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("_m"))
    marked = edges.join(rev, ["src", "dst"], "left")
    contrib = marked.select(
        F.col("src").alias("uid"), F.lit(1).alias("o"), F.lit(0).alias("i"),
        F.coalesce(F.col("_m"), F.lit(0)).alias("m"),
    ).unionByName(edges.select(
        F.col("dst").alias("uid"), F.lit(0).alias("o"), F.lit(1).alias("i"), F.lit(0).alias("m")))
    return contrib.groupBy("uid").agg(
        F.sum("o").cast("bigint").alias("out_degree"),
        F.sum("i").cast("bigint").alias("in_degree"),
        F.sum("m").cast("bigint").alias("mutual"),
    )


def common_friend_counts(edges: DataFrame) -> DataFrame:
    """For each link (a, b): distinct c not in {a, b} with links a->c and b->c.

    Work per link is the smaller of the two users' out-degrees: the link walks
    the friend list of its less popular end and probes each friend against
    the other end's links with a keyed join on (user, friend). A popular user
    is only walked for links to users at least as popular, so no user's
    friend list is ever paired with itself.
    """
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    da = out_deg.select(F.col("src").alias("a"), F.col("deg").alias("deg_a"))
    db = out_deg.select(F.col("src").alias("b"), F.col("deg").alias("deg_b"))
    links = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    sided = (links.join(da, "a", "left").join(db, "b", "left")
             .select("a", "b",
                     F.coalesce("deg_a", F.lit(0)).alias("deg_a"),
                     F.coalesce("deg_b", F.lit(0)).alias("deg_b")))
    walk_a = F.col("deg_a") <= F.col("deg_b")
    sided = sided.select(
        "a", "b",
        F.when(walk_a, F.col("a")).otherwise(F.col("b")).alias("walk"),
        F.when(walk_a, F.col("b")).otherwise(F.col("a")).alias("probe"),
    )
    walked = sided.join(edges.select(F.col("src").alias("walk"), F.col("dst").alias("c")), "walk")
    walked = walked.where((F.col("c") != F.col("a")) & (F.col("c") != F.col("b")))
    hits = walked.join(
        edges.select(F.col("src").alias("probe"), F.col("dst").alias("c")),
        ["probe", "c"], "left_semi")
    counts = hits.groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))
    return (links.join(counts, ["a", "b"], "left")
            .select(F.col("a").alias("row_key"), F.col("b").alias("qualifier"),
                    F.coalesce("common", F.lit(0)).cast("bigint").alias("common")))


#: Links that one task of ``suggestions`` holds, about; and the least number of
#: groups that users are dealt into.
BLOCK_LINKS = 8_000_000
USER_BLOCKS = 24


def suggestions(edges: DataFrame, top: int = 10, hub_paths: int = 4096, checkpoint=None) -> DataFrame:
    """Top ``top`` friend-of-friend candidates per user by shared friends.

    Candidate c for user a: c != a, no link a->c, and links a->b->c for at
    least one b; score = number of such b. Ranked by score, then c in
    code-point order. Exact.

    Two-hop paths through a middle user b number in(b) * out(b), which is
    quadratic for popular users, so they are never made into rows. Users are
    dealt into blocks, and so are candidates; a task gets all links of its users
    and all links to its candidates, which is all it needs for exact scores
    (``best_candidates``), and the best of each block are ranked together.
    Users with more than ``hub_paths`` paths are searched step by step, and most
    of their paths are never looked at.

    ``checkpoint`` may replace ``DataFrame.checkpoint``.
    """
    save = checkpoint or (lambda df: df.checkpoint(eager=True))
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    ids = save(dense_index(save(nodes_of(e).orderBy("uid")), "id"))  # in code-point order
    links = save(e.join(ids.select(F.col("uid").alias("src"), F.col("id").alias("a")), "src")
                 .join(ids.select(F.col("uid").alias("dst"), F.col("id").alias("b")), "dst").select("a", "b"))
    n = links.count()
    theirs, users = 1 + n // BLOCK_LINKS, max(USER_BLOCKS, n // BLOCK_LINKS)
    every = lambda k: F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    keys = ["user_block", "block"]
    first = (links.withColumn("user_block", (F.col("a") % users).cast("int")).withColumn("block", every(theirs))
             .repartition(2 * users * theirs, *keys))
    second = (links.withColumn("block", (F.col("b") % theirs).cast("int")).withColumn("user_block", every(users))
              .repartition(2 * users * theirs, *keys))

    def search(own: pa.Table, to_candidates: pa.Table) -> pa.Table:
        found = best_candidates(*(t[c].to_numpy() for t in (own, to_candidates) for c in ("a", "b")), top, hub_paths)
        return pa.table(dict(zip(("a", "c", "score"), found, strict=True)))

    scored = first.groupBy(*keys).cogroup(second.groupBy(*keys)).applyInArrow(search, "a bigint, c bigint, score bigint")
    w = Window.partitionBy("a").orderBy(F.desc("score"), F.asc("c"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return (ranked.join(ids.select(F.col("uid").alias("row_key"), F.col("id").alias("a")), "a")
            .join(ids.select(F.col("uid").alias("candidate"), F.col("id").alias("c")), "c")
            .select("row_key", "candidate", "score", F.col("rank").cast("int").alias("rank")))


def best_candidates(a: np.ndarray, b: np.ndarray, src: np.ndarray, dst: np.ndarray, top: int,
                    at_once: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Users, candidates and scores: the ``top`` best of the candidates ``dst``
    for each user of the links ``a -> b``, over the links ``src -> dst``.

    Candidates are searched in ascending order, in portions that grow. Later
    ones lose ties, so once ``top`` candidates have a score of s or more, only
    those with more than s friends in common still count. Each of them is in
    the list of at least one friend besides the s with the longest lists, in
    which it only has to be looked up. Users with up to ``at_once`` paths are
    searched in one portion.
    """
    order = np.lexsort((dst, src))
    src, dst = src[order], dst[order]
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    low, high = np.searchsorted(src, b), np.searchsorted(src, b, "right")
    users, starts = np.unique(a, return_index=True)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for user, i, j in zip(users, starts, [*starts[1:], len(a)], strict=True):
        known = np.append(b[i:j], user)
        lists = [dst[x:y] for x, y in zip(low[i:j], high[i:j], strict=True) if x < y]
        step = 128 if sum(map(len, lists)) > at_once else len(dst)
        best, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 0
        while len(lists) > least:
            lists.sort(key=len)
            portion = lists
            if len(lists[-1]) > step:
                cuts = [int(x.searchsorted(lists[-1][step])) for x in lists]
                portion = sorted((x[:k] for x, k in zip(lists, cuts, strict=True)), key=len)
                lists = [x[k:] for x, k in zip(lists, cuts, strict=True) if k < len(x)]
            else:
                lists = []
            step *= 4
            few = len(portion) - least
            found, score = np.unique(np.concatenate(portion[:few]), return_counts=True)
            for longer in portion[few:]:
                if len(longer):
                    score += longer[np.minimum(longer.searchsorted(found), len(longer) - 1)] == found
            keep = score > least
            keep[keep] = ~np.isin(found[keep], known)
            best, scores = np.append(best, found[keep]), np.append(scores, score[keep])
            order = np.lexsort((best, -scores))[:top]
            best, scores = best[order], scores[order]
            least = int(scores[-1]) if len(best) == top else 0
        out.append((np.full(len(best), user), best, scores))
    return tuple(np.concatenate(x) if x else np.empty(0, np.int64) for x in (zip(*out, strict=True) if out else [()] * 3))


def connected_components(edges: DataFrame, checkpoint=None) -> DataFrame:
    """Label every uid with the smallest uid of its undirected component.

    Min-label propagation with pointer jumping: each round a uid takes the
    smallest label among itself and its neighbours, then jumps to its
    label's label. Rounds repeat until no label changes, so the result is
    exact whatever the graph's diameter; pointer jumping keeps the number of
    rounds near logarithmic. Each round's labels are checkpointed (reliable
    checkpoint in ``spark.checkpoint.dir``) to cut lineage and survive
    executor loss. ``checkpoint`` may replace ``DataFrame.checkpoint``.
    """
    save = checkpoint or (lambda df: df.checkpoint(eager=True))
    und = (edges.where(F.col("src") != F.col("dst"))
           .select("src", "dst")
           .union(edges.where(F.col("src") != F.col("dst")).select(
               F.col("dst").alias("src"), F.col("src").alias("dst")))
           .distinct())
    und = save(und)
    labels = save(nodes_of(edges).select("uid", F.col("uid").alias("label")))
    while True:
        from_nbrs = und.join(labels.withColumnRenamed("uid", "src"), "src").select(
            F.col("dst").alias("uid"), "label")
        best = labels.unionByName(from_nbrs).groupBy("uid").agg(F.min("label").alias("label"))
        parent = best.select(F.col("uid").alias("label"), F.col("label").alias("grand"))
        jumped = best.join(parent, "label").select(
            "uid", F.least(F.col("label"), F.col("grand")).alias("label"))
        jumped = save(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "uid")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select("uid", F.col("label").alias("component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-3,
             block: int = 10, max_rounds: int = 1000, checkpoint=None) -> DataFrame:
    """PageRank with uniform teleport; dangling users spread rank uniformly.

    Solved as ``y = d * M y + 1/N`` (M: column-stochastic over non-dangling
    sources) and normalized at the end: the dangling mass and teleport only
    add a uniform term, so the normalized fixed point is exactly PageRank
    and no per-iteration scalar needs to reach the driver. Self links are
    ignored.

    The weighted links are written once as a table bucketed by source, with
    as many buckets as shuffle partitions, in the shared folder. A step
    joins it with the current values and aggregates by destination: when the
    link table is small the planner broadcasts it (measured size), otherwise
    the join is co-located with the links' buckets and only the value vector
    moves, one shuffle per step.

    Iterates in blocks of ``block`` steps, checkpointing each block, until
    the largest relative change over a block is below ``tol``. A block of
    ten steps shrinks the error by at least ``d ** 10`` (about 0.2), so the
    error left is about a quarter of the last block's change: under 0.03%
    for the default, inside a 0.1% tolerance.
    """
    import uuid

    from eventworks.session import shared_root

    spark = edges.sparkSession
    save = checkpoint or (lambda df: df.checkpoint(eager=True))
    links = edges.where(F.col("src") != F.col("dst"))
    nodes = save(nodes_of(edges))
    n = nodes.count()
    out_deg = links.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"pagerank_links_{uuid.uuid4().hex[:12]}"
    (links.join(out_deg, "src").select("src", "dst", (F.lit(damping) / F.col("deg")).alias("w"))
     .repartition(buckets, "src").write.bucketBy(buckets, "src")
     .option("path", f"{shared_root(spark)}/{name}").saveAsTable(name))
    try:
        weighted = spark.table(name)
        base = 1.0 / n
        teleport = nodes.select("uid", F.lit(base).alias("y"))
        # Start at the fixed point's mean level, 1 / (N (1 - d)), not at 1/N.
        y = save(nodes.select("uid", F.lit(base / (1.0 - damping)).alias("y")))
        prev = y
        for _ in range(max_rounds):
            for _ in range(block):
                contrib = weighted.join(y.withColumnRenamed("uid", "src"), "src").select(
                    F.col("dst").alias("uid"), (F.col("y") * F.col("w")).alias("y"))
                y = teleport.unionByName(contrib).groupBy("uid").agg(F.sum("y").alias("y"))
            y = save(y)
            delta = (y.join(prev.withColumnRenamed("y", "y0"), "uid")
                     .agg(F.max(F.abs(F.col("y") - F.col("y0")) / F.col("y")).alias("d")).first()["d"])
            prev = y
            if delta is None or delta < tol:
                break
        else:
            raise RuntimeError(f"PageRank still changes by {delta:g} after {max_rounds * block} steps")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    total = y.agg(F.sum("y").alias("t")).first()["t"]
    return y.select("uid", (F.col("y") / F.lit(total)).alias("rank"))
