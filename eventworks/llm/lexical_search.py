"""The documents that match each of a set of query texts best, word by word.

A document is a vector with an impact for every query term it holds, a query
the set of its terms, and a score their inner product. Vectors are ordered by
length and searched in buckets from the longest on. By Cauchy and Schwarz a
bucket whose longest vector can't reach a query's tenth best score is skipped.
Inside a bucket the impacts of the query's heaviest terms, and the length of
what is left of each vector, bound its score. Those that may still get in are
scored exactly, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventworks.llm.tables import in_arrow, stored
from eventworks.llm.words import buffers, slices

#: Queries searched in one pass over the documents.
QUERIES = 2000
#: The first search covers at least so many of the longest vectors.
LEADING = 10_000
BUCKET = 4096
#: Room for rounding where sums of doubles bound a score.
SLACK = 1 + 1e-9

_TERM = np.zeros(256, bool)
_TERM[48:58] = _TERM[65:91] = _TERM[97:123] = _TERM[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def find_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of ``texts`` in order and the text each is from. A term is a
    run of ASCII letters and digits and all other characters beyond ASCII;
    only A-Z are lower-cased."""
    data, offsets = buffers(texts)
    inside = _TERM[data]
    begins = np.ones(len(data) + 1, bool)
    begins[1:-1] = inside[1:] != inside[:-1]
    begins[offsets] = True
    bounds = np.flatnonzero(begins)
    runs = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(_LOWER[data]))
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(bounds, offsets)))
    keep = inside[bounds[:-1]]
    return runs.filter(pa.array(keep)), text[keep]


@dataclass
class Queries:
    """Query ids, the distinct terms of all, and each query's places in them."""

    ids: list
    terms: pa.Array
    places: list[np.ndarray]

    @staticmethod
    def of(rows: list[tuple]) -> Queries:
        """Rows of (id, text); those that share an id are one query."""
        found, row = find_terms(pa.array([text for _, text in rows], pa.string()))
        found = found.dictionary_encode()
        places: dict = {i: [] for i, _ in rows}
        for r, place in zip(row, found.indices.to_numpy()):
            places[rows[r][0]].append(place)
        return Queries(list(places), found.dictionary, [np.unique(np.array(p, np.int64)) for p in places.values()])


def term_counts(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """Per document: ``n`` terms in all, and which of ``terms`` it holds how
    many ``times``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                found, text = find_terms(rows.column("text"))
                place = pc.fill_null(pc.index_in(found, terms), -1).to_numpy().astype(np.int64)
                known, size = place >= 0, max(1, len(terms))
                pairs, times = np.unique(text[known] * size + place[known], return_counts=True)
                bounds = pa.array(np.searchsorted(pairs // size, np.arange(rows.num_rows + 1)), pa.int32())
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "n": np.bincount(text, minlength=rows.num_rows).astype(np.int64),
                                       "terms": pa.ListArray.from_arrays(bounds, pa.array(pairs % size, pa.int32())),
                                       "times": pa.ListArray.from_arrays(bounds, pa.array(times, pa.int32()))})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return in_arrow(rows, count, "doc_id bigint, n bigint, terms array<int>, times array<int>")


@dataclass
class Vectors:
    """Impact vectors of a batch: entry ``k`` belongs to row ``row[k]``."""

    row: np.ndarray
    term: np.ndarray
    impact: np.ndarray

    @staticmethod
    def of(batch: pa.RecordBatch, weights: np.ndarray) -> Vectors:
        terms, m = batch.column("terms"), batch.column("m").to_numpy()
        row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(terms).to_numpy())
        term, tf = terms.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
        return Vectors(row, term, weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 8 * m[row])))

    def lengths(self, rows: int) -> np.ndarray:
        return np.sqrt(np.bincount(self.row, self.impact.astype(float) ** 2, rows))


def with_lengths(counts: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add each vector's ``length``; those without a weighted term go."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = Vectors.of(batch, weights).lengths(batch.num_rows)
            yield batch.append_column("length", pa.array(length)).filter(pa.array(length > 0))

    return in_arrow(counts, measure, "doc_id bigint, terms array<int>, times array<int>, m bigint, length double")


class Search:
    """The best ``k`` documents of every query among the batches seen so far."""

    def __init__(self, queries: Queries, weights: np.ndarray, k: int, least: dict[int, int]):
        self.k, self.weights = k, weights
        self.least = np.array([least.get(q, 1) for q in range(len(queries.ids))], np.int64)
        self.size = np.sqrt([len(p) for p in queries.places])
        # the heavier half of a query's terms come first
        self.places = [p[np.argsort(-weights[p], kind="stable")] for p in queries.places]
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]

    def add(self, batch: pa.RecordBatch) -> None:
        ids, length = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy()
        if not (self.size * length.max(initial=0) * SLACK >= self.least).any():
            return
        vectors = Vectors.of(batch, self.weights)
        order = np.argsort(vectors.term, kind="stable")
        row, impact = vectors.row[order], vectors.impact[order]
        bounds = np.searchsorted(vectors.term[order], np.arange(len(self.weights) + 1))
        for q in np.flatnonzero(self.size * length.max() * SLACK >= self.least):
            self._search(q, ids, length, row, impact, bounds)

    def _search(self, q: int, ids: np.ndarray, length: np.ndarray, row: np.ndarray, impact: np.ndarray, bounds: np.ndarray) -> None:
        places = self.places[q]
        lists = [np.arange(bounds[p], bounds[p + 1]) for p in places]
        half = ceil(len(lists) / 2)
        heavy, light = np.concatenate(lists[:half]), np.concatenate([*lists[half:], np.zeros(0, np.int64)])
        known = np.bincount(row[heavy], impact[heavy].astype(float), len(ids))
        rest = np.maximum(length**2 * SLACK - np.bincount(row[heavy], impact[heavy].astype(float) ** 2, len(ids)), 0)
        chosen = known + np.sqrt((len(lists) - half) * rest)
        score = np.zeros(len(ids), np.int64)
        may = chosen * SLACK >= self.least[q]
        for part in (heavy, light):
            part = part[may[row[part]]]
            np.add.at(score, row[part], impact[part])
        found = np.flatnonzero(may & (score >= self.least[q]))
        if len(found):
            scores, docs = np.concatenate([self.best[q][0], score[found]]), np.concatenate([self.best[q][1], ids[found]])
            first = np.lexsort((docs, -scores))[: self.k]
            self.best[q] = scores[first], docs[first]
            if len(first) == self.k:
                self.least[q] = scores[first[-1]]

    def result(self) -> pa.RecordBatch:
        query = np.repeat(np.arange(len(self.best)), [len(s) for s, _ in self.best])
        return pa.record_batch({"query": pa.array(query, pa.int32()), "doc_id": np.concatenate([d for _, d in self.best]),
                                "score": np.concatenate([s for s, _ in self.best])})


def best_of(vectors: DataFrame, queries: Queries, weights: np.ndarray, k: int, least: dict[int, int]) -> DataFrame:
    """``query, doc_id, score, rank`` of each query's best ``k`` documents.
    Scores below ``least`` are known not to be among them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(queries, weights, k, least)
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET):
                found.add(batch.slice(at, BUCKET))
        yield found.result()

    rows = in_arrow(vectors, search, "query int, doc_id bigint, score bigint")
    order = [F.desc("score"), F.asc("doc_id")]
    # of each query's rows, one from every task, no task gets all
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    for groups in ([F.col("query"), part], [F.col("query")]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= k)
    return rows


def _search_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    spark = docs.sparkSession
    counts = stored(term_counts(docs, queries.terms), "term-counts")
    n_docs, n_terms = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(queries.terms), np.int64)
    for place, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[place] = n
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    share = F.expr(f"cast(n as decimal(19, 0)) * {90 * n_docs}BD div {max(1, n_terms)}BD")
    vectors = with_lengths(counts.where("doc_id is not null and size(terms) > 0").select("doc_id", "terms", "times", (10 + share).alias("m")), weights)
    vectors = stored(vectors.repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length")), "impact-vectors")
    steps = F.floor(F.log2("length") * 16)
    seen, least = 0, {}
    for step, n in vectors.groupBy(steps.alias("step")).count().orderBy(F.desc("step")).collect():
        seen += n
        if seen >= LEADING:
            leading = vectors.where(F.col("length") >= 2.0 ** (step / 16))
            least = {r["query"]: r["score"] for r in best_of(leading, queries, weights, k, {}).where(F.col("rank") == k).collect()}
            break
    ids = spark.createDataFrame(list(enumerate(queries.ids)), "query int, item_id bigint")
    return best_of(vectors, queries, weights, k, least).join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best ``docs`` (``doc_id, text``) for each of ``items``
    (``item_id, text``), as ``item_id, rank, doc_id, score``.

    With N documents that hold a term, L terms in all, n of them in the
    document and df documents with a term, that term weighs
    ``floor(1000 ln((2N + 2) / (2 df + 1)))``. It adds its weight times
    ``10^9 tf div (1000 tf + 8 m)`` to the score, where tf counts it in the
    document and ``m = 10 + 90 n N div L``. Equal scores rank by ``doc_id``.

    Only scores above 0 are returned. Null and empty texts hold no term. Items
    that share an id are one query with the terms of all; documents that do so
    are ranked one by one, and those without an id never are. Ids are integers.
    Other columns are ignored. Items go to the tasks in blocks of about
    ``QUERIES``, and each block reads the documents once.
    """
    blocks = max(1, ceil(items.count() / QUERIES))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = []
    for b in range(blocks):
        rows = [tuple(r) for r in items.where(block == b).select(F.col("item_id").cast("bigint"), "text").collect()]
        queries = Queries.of(rows)
        if len(queries.terms):
            found.append(_search_block(docs, queries, k))
    nothing = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionByName, found, nothing)
