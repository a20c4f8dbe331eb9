"""Document fingerprints that tell which paragraphs differ between versions.

A fingerprint is an invertible Bloom lookup table of paragraph digests: each
digest is added to three of its cells. Subtracting two fingerprints cancels
what both texts share; cells left with one digest give it away, which frees
others, until all differing digests are known. If too many differ for the
table, both texts are sketched again at four times the size.

A paragraph is a line; longer lines count as runs of eight words, and words of
over 24 bytes as several. The first eight words of a text make four digests, of
1, 1, 2 and 4 words, so that versions of a short text share some of them too.
Sketches of many documents are built and peeled together in numpy.
"""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventworks.llm.tables import in_arrow
from eventworks.llm.words import hash_words, mix, slices

CELLS = 24
RUN = 8
OPENING = (0, 1, 2, 4)
LONGEST_WORD = 24
MOST_RANGES = 20_000
_TURNS = mix(np.arange(1, RUN + 1, dtype=np.uint64)) | np.uint64(1)


@dataclass
class Digests:
    """Distinct paragraph digests (``keys``) of several texts and whose they are."""

    owner: np.ndarray
    keys: np.ndarray
    sizes: np.ndarray

    def of(self, rows: np.ndarray) -> Digests:
        """Digests of the texts ``rows``, which become texts 0, 1, 2..."""
        starts = np.concatenate([[0], np.cumsum(self.sizes)])
        sizes = self.sizes[rows]
        at = np.repeat(starts[rows] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        return Digests(np.repeat(np.arange(len(rows)), sizes), self.keys[at], sizes)


def paragraph_digests(texts: pa.Array) -> Digests:
    w = hash_words(texts, longest=LONGEST_WORD)
    n = len(w.hashes)
    first = np.zeros(n, bool)
    opening = w.bounds[:-1][np.diff(w.bounds) > 0]
    first[opening] = True
    lines = np.searchsorted(w.starts, np.flatnonzero(w.data == 10))
    first[lines[lines < n]] = True
    at = np.flatnonzero(first)
    place = np.arange(n) - np.repeat(at, np.diff(np.append(at, n)))
    begins = place % RUN == 0
    for k in OPENING:
        inside = opening[opening + k < n] + k
        begins[inside[place[inside] == k]] = True
    at = np.flatnonzero(begins)
    keys = mix(np.add.reduceat(w.hashes * _TURNS[place % RUN], at)) if n else np.zeros(0, np.uint64)
    owner = np.searchsorted(w.bounds, at, "right") - 1
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    owner, keys = owner[new], keys[new]
    return Digests(owner, keys, np.bincount(owner, minlength=len(texts)))


class Sketches:
    """Tables of ``cells`` cells (a multiple of three) for several documents."""

    def __init__(self, rows: int, cells: int):
        self.rows, self.cells = rows, cells
        self.count = np.zeros(rows * cells, np.int64)
        self.keys = np.zeros(rows * cells, np.uint64)
        self.checks = np.zeros(rows * cells, np.uint64)

    def _at(self, owner: np.ndarray, keys: np.ndarray, part: int) -> np.ndarray:
        third = self.cells // 3
        place = (mix(keys + np.uint64(part + 1)) % np.uint64(third)).astype(np.int64)
        return owner * self.cells + part * third + place

    def add(self, owner: np.ndarray, keys: np.ndarray, sign: np.ndarray) -> Sketches:
        """Add each key ``sign`` times, +1 or -1."""
        times = sign.astype(np.int64).view(np.uint64)
        checks = mix(~keys) * times
        for part in range(3):
            at = self._at(owner, keys, part)
            np.add.at(self.count, at, sign)
            np.add.at(self.keys, at, keys * times)
            np.add.at(self.checks, at, checks)
        return self

    def minus(self, other: Sketches) -> Sketches:
        out = Sketches(self.rows, self.cells)
        out.count, out.keys, out.checks = self.count - other.count, self.keys - other.keys, self.checks - other.checks
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recover what is in the tables: owner, key and sign of each digest,
        and which tables came out whole. Empties the tables."""
        found, third = [], self.cells // 3
        places = np.arange(self.rows * self.cells).reshape(self.rows, 3, third)
        while True:
            before = len(found)
            for part in range(3):
                at = places[:, part].ravel()
                at = at[np.abs(self.count[at]) == 1]
                times = self.count[at].view(np.uint64)
                keys = self.keys[at] * times
                pure = self.checks[at] == mix(~keys) * times
                at, keys = at[pure], keys[pure]
                if len(at):
                    found.append((at // self.cells, keys, self.count[at]))
                    self.add(at // self.cells, keys, -self.count[at])
            if len(found) == before:
                break
        whole = ~((self.count != 0) | (self.keys != 0)).reshape(self.rows, -1).any(1)
        owner, keys, sign = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
        return owner, keys, sign, whole

    def texts(self, sizes: np.ndarray) -> list[str]:
        """Each table as text: the number of digests, then counts, sums of
        digests and of checks (the low 32 bits), base64."""
        raw = [np.ascontiguousarray(x.reshape(self.rows, -1)) for x in (self.count.astype("<i4"), self.keys.astype("<u8"), self.checks.astype("<u4"))]
        head = sizes.astype("<u4")
        return [base64.b64encode(b"".join((head[i].tobytes(), *(x[i].tobytes() for x in raw)))).decode() for i in range(self.rows)]


def sketch(digests: Digests, cells: int = CELLS) -> Sketches:
    return Sketches(len(digests.sizes), cells).add(digests.owner, digests.keys, np.ones(len(digests.keys), np.int64))


def differing(a: Digests, b: Digests, first: Sketches | None = None, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests that text i of ``a`` and text i of ``b`` don't share: owner, key,
    and sign (+1: only in ``a``). ``first`` is the difference of their sketches
    of ``cells`` cells; what can't be peeled is sketched again, larger."""
    rows, out = np.arange(len(a.sizes)), []
    table = first or sketch(a, cells).minus(sketch(b, cells))
    while True:
        owner, keys, sign, whole = table.peel()
        done = whole[owner]
        out.append((rows[owner[done]], keys[done], sign[done]))
        if whole.all():
            return tuple(np.concatenate(x) for x in zip(*out))
        rows, cells = rows[~whole], cells * 4
        table = sketch(a.of(rows), cells).minus(sketch(b.of(rows), cells))


def likeness(a: Digests, b: Digests, first: Sketches | None = None) -> np.ndarray:
    """Shared part of all digests of two texts, from what differs (both empty: 1)."""
    n = np.bincount(differing(a, b, first)[0], minlength=len(a.sizes))
    both = a.sizes + b.sizes
    return np.where(both + n > 0, (both - n) / np.maximum(both + n, 1), 1.0)


def _cuts_below(value: Column, cuts: list[int], step: int = 128) -> Column:
    """How many of the sorted ``cuts`` are below ``value``: first by every
    128th one, then among the 128 that follow."""
    values = lambda some: F.from_json(F.lit(json.dumps(some)), "array<bigint>")
    below = lambda some: F.size(F.filter(some, lambda cut: cut < value))
    whole = below(values(cuts[step - 1 :: step])) * step
    return whole + below(F.slice(values(cuts), whole + 1, F.lit(step)))


def with_next(docs: DataFrame, row_bytes: int = 32 << 20) -> DataFrame:
    """``doc_id`` and ``text`` in descending ``doc_id``, in partitions that
    each hold one range of about ``row_bytes`` of text (more beyond
    ``MOST_RANGES`` ranges).

    Every range ends with a row of which ``_last`` is true: a copy of the row
    that follows it (after the last range: the first row). So each row's
    successor is the next row of its partition.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = min(MOST_RANGES, max(1, total // row_bytes))
    steps = [k / ranges for k in range(1, ranges)]
    found = docs.agg(F.percentile_approx("doc_id", steps, max(10_000, 10 * ranges))).first()[0] if steps else []
    cuts = sorted(set(found or []))
    # the first range has the largest ids
    part = F.lit(len(cuts)) - _cuts_below(F.coalesce("doc_id", F.lit(-(2**63))), cuts)
    docs = docs.withColumn("_range", part).withColumn("_hash", F.xxhash64("text"))
    heads = docs.groupBy("_range").agg(F.max(F.struct("doc_id", "_hash")).alias("head")).orderBy("_range").collect()
    # the head of a range also ends the range before it
    ends = [(r["_range"], r["head"]["doc_id"], r["head"]["_hash"], heads[k - 1]["_range"]) for k, r in enumerate(heads)]
    ends = docs.sparkSession.createDataFrame(ends, "_of int, _id bigint, _head bigint, _into int")
    is_head = (F.col("_range") == F.col("_of")) & F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_head"))
    copies = docs.join(F.broadcast(ends), is_head).select("doc_id", "text", F.col("_into").alias("_range"), "_hash").dropDuplicates(["_range"])
    return (docs.withColumn("_last", F.lit(False)).unionByName(copies.withColumn("_last", F.lit(True)))
            .repartitionById(len(cuts) + 1, "_range").sortWithinPartitions("_range", "_last", F.desc("doc_id"), F.desc("_hash")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited version of it, and compare.

    The next document is the one with the next smaller ``doc_id`` (after the
    smallest: the largest; rows without an id come last, rows that share one
    in a fixed order). The edited text has the last half of the characters
    replaced by as many from the start of the next text, or all it has.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and null
    texts count as empty. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and ``near_edited`` and
    ``near_next``: the shared part of all paragraph digests, 0 to 1.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                if held is not None:
                    part = pa.Table.from_batches([held, part]).combine_chunks().to_batches()[0]
                held = part.slice(part.num_rows - 1)
                if part.num_rows > 1:
                    yield _compare(part)

    return in_arrow(
        with_next(docs).select("doc_id", "text", "_last"), compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def _compare(part: pa.RecordBatch) -> pa.RecordBatch:
    """Results for all rows that have their successor behind them."""
    texts = part.column("text").to_pylist()
    rows = np.flatnonzero(~np.array(part.column("_last"))[:-1])
    edited = [(t := texts[i])[: len(t) - len(t) // 2] + texts[i + 1][: len(t) // 2] for i in rows]
    every, new = paragraph_digests(part.column("text")), paragraph_digests(pa.array(edited, pa.string()))
    own, after = every.of(rows), every.of(rows + 1)
    a, b, c = sketch(own), sketch(new), sketch(after)
    return pa.record_batch({
        "doc_id": part.column("doc_id").take(pa.array(rows)), "n_chars": pa.array([len(texts[i]) for i in rows], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        "fingerprint": pa.array(a.texts(own.sizes), pa.string()), "edited_fingerprint": pa.array(b.texts(new.sizes), pa.string()),
        "near_edited": likeness(own, new, a.minus(b)), "near_next": likeness(own, after, a.minus(c))})
