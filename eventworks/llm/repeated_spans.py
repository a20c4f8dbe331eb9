"""Removal of passages that occur earlier in the corpus, to the word.

Each text is cut into blocks of four words that don't overlap, and their
hashes form the index. Wherever a window of 20 words occurs twice, four
successive blocks of one place match words at the other, whatever the offset.
So every text probes the index with the four words from each of its words on,
and only windows with four hits in a row can repeat. Their hashes, over all 20
words, decide: every occurrence but the first goes. As the windows overlap,
the words they cover are the maximal repeats.

A text that occurs before as a whole goes as a whole, without a look at its
windows. Only hashes and places are shuffled to find the first occurrences;
texts are read again to cut them.

The index is a table of bits. Its size is bounded; where a corpus overfills
it, more windows are compared than need be, and the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventworks.llm.tables import fresh, in_arrow, only_ids, stored, without_ids
from eventworks.llm.words import Words, hash_words, mix, slices

INDEX_BITS = 27
_PARTS = 64


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _aligned(words: Words, block: int) -> np.ndarray:
    """True at the words where a block of the text begins."""
    first = np.repeat(words.bounds[:-1], np.diff(words.bounds))
    return (np.arange(len(first)) - first) % block == 0


def block_index(docs: DataFrame, block: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two tables of 2^bits bits: hashes of blocks that occur, and of those
    that occur more than once."""
    low = bits - 6

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in slices(batch, "text"):
                w = hash_words(part.column("text"))
                found.append(_places(w.ngrams(block)[w.whole(block) & _aligned(w, block)], bits))
            at = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
            cuts = np.searchsorted(at, np.arange(1, _PARTS) << low)
            yield pa.record_batch({"part": pa.array(range(_PARTS), pa.int32()),
                                   "at": [(x & ((1 << low) - 1)).astype(np.uint32).tobytes() for x in np.split(at, cuts)]})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, raw in zip(batch.column("part").to_pylist(), batch.column("at")):
                at = np.frombuffer(raw.as_buffer(), np.uint32)
                times = seen.setdefault(k, np.zeros(1 << low, np.uint8))
                again = at[1:][at[1:] == at[:-1]]
                times[at] = np.minimum(times[at] + 1, 2)
                times[again] = 2
        for k, times in seen.items():
            yield pa.record_batch({"part": pa.array([k], pa.int32()), "once": [np.packbits(times > 0).tobytes()],
                                   "twice": [np.packbits(times > 1).tobytes()]})

    places = in_arrow(docs.select("text"), blocks, "part int, at binary").repartition(_PARTS, "part")
    rows = in_arrow(places, gather, "part int, once binary, twice binary").toLocalIterator()
    once, twice = np.zeros((2, _PARTS, (1 << low) // 8), np.uint8)
    for r in rows:
        once[r["part"]], twice[r["part"]] = np.frombuffer(r["once"], np.uint8), np.frombuffer(r["twice"], np.uint8)
    return once.ravel(), twice.ravel()


def _bit(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (table[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 > 0


def _may_repeat(w: Words, window: int, block: int, bits: int, once: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """True at words from which ``window`` words may occur elsewhere too."""
    size = len(w.hashes)
    hit = np.zeros(size + window, bool)
    at, own = _places(w.ngrams(block), bits), _aligned(w, block)
    hit[:size] = _bit(once, at)
    hit[np.flatnonzero(own)] = _bit(twice, at[own])
    rows = (window - block + 1) // block
    run = hit.copy()
    for k in range(1, rows):
        run[: len(hit) - k * block] &= hit[k * block :]
    some = run[:size].copy()
    for r in range(1, block):
        some |= run[r : size + r]
    return some & w.whole(window)


def remove_repeats(docs: DataFrame, window: int = 20, block: int = 4, bits: int = INDEX_BITS) -> DataFrame:
    """``docs`` without words that lie in a repeated run of ``window`` words.

    A word goes if it lies in ``window`` successive words of its document that
    also begin earlier: in a document with a smaller ``doc_id``, or further up
    in the same one. What counts is the input, not what is left of it. Words
    are told apart exactly, case included.

    All columns stay; ``text`` loses the words and the space after them, and a
    new last column ``n_removed`` (``n_removed_`` if that name is taken) has
    their number. Null texts stay null, texts of fewer words stay as they are,
    and so do rows without a ``doc_id``. Rows that share a ``doc_id`` are seen
    as one place: none of them counts as earlier than the other.
    """
    names, removed, place, same, firsts = docs.columns, *(fresh(docs, x) for x in ("n_removed", "_place", "_same", "_firsts"))
    schema = T.StructType([*docs.schema.fields, T.StructField(removed, T.LongType())])
    digest = F.sha2("text", 256)
    known = docs.where(F.col("doc_id").isNotNull()).withColumn(place, F.concat_ws(":", "doc_id", digest))
    copies = stored(_later_copies(known.select("doc_id", F.col(place).alias("place"), digest.alias("same"))), "text-copies").toDF(place)
    texts = without_ids(known, copies, place).drop(place)
    index = docs.sparkSession.sparkContext.broadcast(block_index(texts, block, bits))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                w = hash_words(part.column("text"))
                at = np.flatnonzero(_may_repeat(w, window, block, bits, *index.value))
                bounds = np.searchsorted(at, w.bounds)
                rows = np.flatnonzero(np.diff(bounds))
                if len(rows):
                    offsets = np.append(bounds[rows], len(at)).astype(np.int32)
                    first = np.repeat(w.bounds[rows], np.diff(offsets))
                    again = Words(mix(w.hashes + np.uint64(1)), *(None,) * 5).ngrams(window)[at] >> np.uint64(32)
                    lists = ((at - first).astype(np.int32), w.ngrams(window)[at].view(np.int64), again.astype(np.uint32).view(np.int32))
                    yield pa.record_batch({"doc_id": part.column("doc_id").take(pa.array(rows))}
                                          | {k: pa.ListArray.from_arrays(offsets, x) for k, x in zip(("at", "h", "more"), lists)})

    lists = [T.StructField(k, T.ArrayType(t)) for k, t in (("at", T.IntegerType()), ("h", T.LongType()), ("more", T.IntegerType()))]
    found = in_arrow(texts.select("doc_id", "text"), probe, T.StructType([docs.schema["doc_id"], *lists]))
    windows = found.select("doc_id", F.inline(F.arrays_zip("at", "h", "more")))
    kept = (windows.groupBy("h", "more").agg(F.min(F.struct("doc_id", "at")).alias("first"))
            .groupBy("first.doc_id").agg(F.collect_list("first.at").alias(firsts)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                w = hash_words(part.column("text"))
                repeats = _may_repeat(w, window, block, bits, *index.value)
                for i, first in enumerate(part.column(firsts)):
                    if first.is_valid:
                        repeats[w.bounds[i] + np.array(first.values)] = False
                yield _cut(part, w, repeats, window, names, removed)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                w = hash_words(part.column("text"))
                yield _cut(part, w, w.whole(window), window, names, removed)

    others = docs.where(F.col("doc_id").isNull()).withColumn(removed, F.lit(0).cast("bigint"))
    return (in_arrow(texts.join(kept, "doc_id", "left").select(*names, firsts), cut, schema)
            .unionByName(in_arrow(only_ids(known, copies, place).select(*names), drop, schema)).unionByName(others))


def _later_copies(texts: DataFrame) -> DataFrame:
    """Places of texts that occur in a document with a smaller id as well."""
    first = texts.groupBy("same").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return texts.join(first, "same").where("doc_id > first").select("place").distinct()


def _cut(part: pa.RecordBatch, w: Words, repeats: np.ndarray, window: int, names: list[str], removed: str) -> pa.RecordBatch:
    """``part`` without the windows that begin at ``repeats``."""
    again = np.flatnonzero(repeats)
    bounds = np.searchsorted(again, w.bounds)
    changed = np.flatnonzero(np.diff(bounds))
    texts, counts = part.column("text").to_pylist() if len(changed) else [], np.zeros(part.num_rows, np.int64)
    for i in changed:
        lo = w.bounds[i]
        texts[i], counts[i] = _without(w, i, lo, w.bounds[i + 1], again[bounds[i] : bounds[i + 1]] - lo, window)
    text = pa.array(texts, pa.string()) if len(changed) else part.column("text")
    return pa.RecordBatch.from_arrays([*(text if c == "text" else part.column(c) for c in names), pa.array(counts)], names=[*names, removed])


def _without(w: Words, i: int, lo: int, hi: int, again: np.ndarray, window: int) -> tuple[str, int]:
    """Text ``i``, whose words are ``lo`` to ``hi``, without the windows that
    begin at the words ``again``; and the number of words that went."""
    change = np.zeros(hi - lo + 1, np.int32)
    np.add.at(change, again.astype(np.int64), 1)
    np.add.at(change, again.astype(np.int64) + window, -1)
    gone = np.cumsum(change[:-1]) > 0
    edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    text, at, out = w.data, w.offsets[i], []
    for a, b in edge.reshape(-1, 2):
        out.append(text[at : w.starts[lo + a]].tobytes())
        at = w.starts[lo + b] if lo + b < hi else w.offsets[i + 1]
    out.append(text[at : w.offsets[i + 1]].tobytes())
    return b"".join(out).decode(), int(gone.sum())
