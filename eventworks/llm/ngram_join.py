"""Join of near copies by the Jaccard similarity of their word n-grams.

Two documents with similarity t or more must share an n-gram among the first
(1 - t) of each one's n-grams, under any order of all n-grams. The rarest
first is the order of the index: passages that many documents share come last
and are hardly ever looked up. The hash order and its reverse are two more
orders; a candidate has to share a prefix under these as well before its sets
are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventworks.llm.tables import in_arrow, only_ids, split_by_ids, stored, without_ids
from eventworks.llm.words import Words, hash_words, slices
from eventworks.operators.graph import connected_components

COUNT_BITS = 20
_PARTS = 64


def _grams(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """N-gram hashes in text order and each text's bounds in them. A text of
    fewer words has one, of all its words."""
    sizes = np.diff(words.bounds)
    keep = words.whole(width)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    hashes = words.ngrams(width)
    for i in short:
        lo, hi = words.bounds[i], words.bounds[i + 1]
        part = Words(words.hashes[lo:hi], None, None, None, None, None)
        hashes[lo], keep[lo] = part.ngrams(width)[0], True
    upto = np.concatenate([[0], np.cumsum(keep)])
    return hashes[keep], upto[words.bounds]


def gram_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How often n-grams occur in all documents, by the first bits of their
    hash: 2^20 counters whatever the corpus size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                h, _ = _grams(hash_words(part.column("text"), True), width)
                total += np.bincount((h >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        if total.any():
            yield pa.record_batch({"part": pa.array(range(_PARTS), pa.int32()),
                                   "counts": [x.tobytes() for x in np.split(total.astype(np.uint32), _PARTS)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, raw in zip(batch.column("part").to_pylist(), batch.column("counts")):
                new = np.frombuffer(raw.as_buffer(), np.uint32).astype(np.uint64)
                sums[k] = sums[k] + new if k in sums else new
        if sums:
            yield pa.record_batch({"part": pa.array(list(sums), pa.int32()),
                                   "counts": [np.minimum(x, 2**32 - 1).astype(np.uint32).tobytes() for x in sums.values()]})

    schema = "part int, counts binary"
    parts = in_arrow(docs.select("text"), count, schema).repartition(_PARTS, "part")
    rows = in_arrow(parts, add, schema).collect()
    out = np.zeros((_PARTS, (1 << COUNT_BITS) // _PARTS), np.uint32)
    for r in rows:
        out[r["part"]] = np.frombuffer(r["counts"], np.uint32)
    return out.ravel()


def _prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: the number of its n-grams, two numbers that tell their
    set, and the rarest n-grams, one of which any near copy shares."""
    counts = docs.sparkSession.sparkContext.broadcast(gram_counts(docs, width))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                h, bounds = _grams(hash_words(part.column("text"), True), width)
                sizes, sums, squares, firsts = [], [], [], []
                for lo, hi in zip(bounds[:-1], bounds[1:]):
                    own = np.unique(h[lo:hi])
                    n = len(own)
                    order = np.argsort(counts.value[(own >> np.uint64(64 - COUNT_BITS)).astype(np.int64)], kind="stable")
                    sizes.append(n)
                    sums.append(own.sum(dtype=np.uint64))
                    squares.append((own * (own >> np.uint64(7))).sum(dtype=np.uint64))
                    firsts.append(own[order[: n - (percent * n + 99) // 100 + 1]].view(np.int64) if n else own.view(np.int64))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n": pa.array(sizes, pa.int64()),
                    "f1": np.array(sums, np.uint64).view(np.int64), "f2": np.array(squares, np.uint64).view(np.int64),
                    "prefix": pa.ListArray.from_arrays(
                        np.concatenate([[0], np.cumsum([len(x) for x in firsts])]).astype(np.int32),
                        np.concatenate(firsts) if firsts else np.zeros(0, np.int64))})

    return in_arrow(
        docs.select("doc_id", "text"), rarest, "doc_id bigint, n bigint, f1 bigint, f2 bigint, prefix array<bigint>")


def _sets(docs: DataFrame, width: int, percent: int | None = None) -> DataFrame:
    """N-grams per document in the order of their hashes; with ``percent``
    only the prefixes by this order and by its reverse, as the upper half of
    each hash: two prefixes that overlap also do so in these."""

    def lists(values: list[np.ndarray]) -> pa.Array:
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(x) for x in values])]).astype(np.int32), np.concatenate(values))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                h, bounds = _grams(hash_words(part.column("text"), True), width)
                own = [np.unique(h[lo:hi]) for lo, hi in zip(bounds[:-1], bounds[1:])]
                if percent is None:
                    columns = {"grams": lists([x.view(np.int64) for x in own])}
                else:
                    need = [-(-percent * len(x) // 100) for x in own]
                    half = [(x >> np.uint64(32)).astype(np.uint32).view(np.int32) for x in own]
                    columns = {"first": lists([x[: len(x) - n + 1] for x, n in zip(half, need)]),
                               "last": lists([x[max(0, n - 1) :] for x, n in zip(half, need)])}
                yield pa.record_batch({"doc_id": part.column("doc_id")} | columns)

    columns = "grams array<bigint>" if percent is None else "first array<int>, last array<int>"
    return in_arrow(docs.select("doc_id", "text"), sets, f"doc_id bigint, {columns}")


def _both(pairs: DataFrame, docs: DataFrame, *how: int) -> DataFrame:
    """``pairs`` (a, b) with the n-grams of ``a`` in ``x`` and of ``b`` in ``y``."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = _sets(split_by_ids(docs, ids)[0], *how)
    of = lambda key, out: sets.select(F.col("doc_id").alias(key), F.struct(*sets.columns[1:]).alias(out))
    return pairs.join(of("a", "x"), "a").join(of("b", "y"), "b")


def _similar(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that are near copies: first the other orders'
    prefixes, then, for the few pairs that pass, the full sets."""
    close = _both(pairs, docs, width, percent).where(F.arrays_overlap("x.first", "y.first") & F.arrays_overlap("x.last", "y.last"))
    shared = F.size(F.array_intersect("x.grams", "y.grams"))
    return (_both(stored(close.select("a", "b").distinct(), "gram-close"), docs, width)
            .where(100 * shared >= percent * (F.size("x.grams") + F.size("y.grams") - shared)).select("a", "b"))


def _may_reach(percent: int):
    """Upper bound of a pair's similarity from its sizes and the places
    ``i`` and ``j`` at which both have their first common n-gram."""
    shared = F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j"))
    return 100 * shared >= percent * (F.col("n") + F.col("m") - shared)


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A-Z count
    as a-z. Returns per document ``doc_id``, ``n_shingles`` (distinct n-grams;
    one of all words if there are fewer than ``width``) and ``component_id``,
    the smallest ``doc_id`` that links lead to. Texts that are null or without
    words have no n-grams and no links, nor do rows without a ``doc_id``.
    Repeated rows give repeated results.

    Equal sets count once, by their smallest ``doc_id``. For each rare n-gram
    the member with the fewest rarer ones is compared with all others, which
    settles groups of near copies in linear time. Then only those members are
    compared that are in different components still.
    """
    docs = docs.select("doc_id", "text")
    known = docs.where(F.col("doc_id").isNotNull())
    found = stored(_prefixes(known, width, percent), "gram-prefixes")
    classes = found.where("n > 0").groupBy("n", "f1", "f2").agg(F.min("doc_id").alias("rep"))
    copies = stored(found.join(classes, ["n", "f1", "f2"]).where("doc_id != rep").select("doc_id", "rep").distinct(), "gram-copies")
    one = without_ids(found.where("n > 0").select("doc_id", "n", "prefix"), copies)
    rows = one.select("doc_id", "n", F.posexplode("prefix").alias("i", "gram"))
    common = rows.groupBy("gram").agg(F.count(F.lit(1)).alias("k")).where("k > 1").select("gram")
    shared = stored(only_ids(rows, stored(common, "gram-common"), "gram"), "gram-shared")
    central = (shared.groupBy("gram").agg(F.min(F.struct("i", "doc_id", "n")).alias("c"))
               .select("gram", F.col("c.doc_id").alias("b"), F.col("c.n").alias("m"), F.col("c.i").alias("j")))
    pairs = (shared.join(central, "gram").where("doc_id != b").where(_may_reach(percent))
             .select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct())
    links = stored(_similar(known, stored(pairs, "gram-pairs"), width, percent), "gram-links")
    label = connected_components(links.toDF("src", "dst")).toDF("doc_id", "label")

    left = (shared.select("gram", "doc_id", "n", "i").join(label, "doc_id", "left")
            .withColumn("label", F.coalesce("label", "doc_id")))
    apart = left.groupBy("gram").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo < hi").select("gram")
    left = stored(left.join(apart, "gram", "left_semi"), "gram-apart")
    other = left.select("gram", F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("i").alias("j"), F.col("label").alias("other"))
    more = (left.join(other, "gram").where("label < other").where(_may_reach(percent))
            .select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct()
            .join(pairs, ["a", "b"], "left_anti"))
    links = links.unionByName(_similar(known, stored(more, "gram-more"), width, percent))
    links = links.toDF("src", "dst").unionByName(copies.toDF("src", "dst"))
    label = connected_components(links).toDF("doc_id", "component_id")
    out = found.select("doc_id", F.col("n").alias("n_shingles")).join(label, "doc_id", "left")
    lost = _prefixes_none(docs)
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).unionByName(lost)


def _prefixes_none(docs: DataFrame) -> DataFrame:
    """Rows without an id: nothing can name them, so they have no group."""
    return docs.where(F.col("doc_id").isNull()).select(
        "doc_id", F.lit(None).cast("bigint").alias("n_shingles"), F.lit(None).cast("bigint").alias("component_id"))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the
    smallest ``doc_id``; all columns stay."""
    groups = near_copies(docs, width, percent)
    return without_ids(docs, groups.where(F.col("doc_id") != F.col("component_id")))
