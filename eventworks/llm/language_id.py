"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its byte n-grams, which are hashed
to a fixed number of rows; a linear softmax over it gives the language. Both
layers are learned by stochastic gradient descent in numpy from a bounded
sample of labelled documents, whose n-gram counts Spark prepares. As the model
is linear, a text's scores are averages over its n-grams of one small table,
so whole texts of any length take one pass.

Probabilities are calibrated on documents kept out of the descent, which also
set the probability below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventworks.llm.tables import fresh, in_arrow
from eventworks.llm.words import buffers, slices

UNKNOWN = "und"
BUCKETS = 1 << 15
LENGTHS = (2, 3, 4)
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


@dataclass
class LanguageModel:
    """``table``: score of each language (columns) for each n-gram bucket;
    ``reject_below``: texts with a smaller probability are rejected."""

    languages: list[str]
    table: np.ndarray
    reject_below: float


def subwords(data: np.ndarray, left: np.ndarray) -> list[np.ndarray]:
    """Buckets of the n-grams that start at each byte, for each length.
    ``left`` counts the bytes from each one to its text's end; what an n-gram
    has beyond that end are spaces, whatever text comes next."""
    text, out, h = np.append(_LOWER[data], np.full(max(LENGTHS), 32, np.uint32)), [], np.zeros(len(data), np.uint32)
    for k in range(max(LENGTHS)):
        h = (h + np.where(left > k, text[k : k + len(data)], np.uint32(32)) + np.uint32(1)) * np.uint32(0x9E3779B1)
        if k + 1 in LENGTHS:
            out.append((h ^ (h >> np.uint32(15))) >> np.uint32(17))
    return out


def _bags(labelled: DataFrame) -> DataFrame:
    """Per labelled text, the buckets that occur in it and their shares."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column("text"))
            rows = []
            for lo, hi in zip(offsets[:-1], offsets[1:]):
                total = np.zeros(BUCKETS, np.int64)
                for at in range(lo, hi, 1 << 20):
                    upto = min(hi, at + (1 << 20))
                    for ids in subwords(data[at:upto], hi - np.arange(at, upto)):
                        total += np.bincount(ids, minlength=BUCKETS)
                ids = np.flatnonzero(total)
                rows.append((ids.astype(np.int32).tobytes(), (total[ids] / total.sum()).astype(np.float32).tobytes()))
            yield pa.record_batch({"lang": batch.column("lang"), "order": batch.column("order"),
                                   "ids": pa.array([x for x, _ in rows], pa.binary()),
                                   "shares": pa.array([y for _, y in rows], pa.binary())})

    return in_arrow(labelled, count, "lang string, order bigint, ids binary, shares binary")


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(docs: DataFrame, per_language: int = 600, dim: int = 16, epochs: int = 12, rate: float = 1.0,
          batch: int = 32, seed: int = 1, keep: float = 0.999) -> LanguageModel:
    """Learn from rows of ``docs`` (``doc_id``, ``text``, ``lang``) that have a
    text with letters and a label.

    The sample is about ``per_language`` documents of each language, chosen by
    a hash of ``doc_id``; all documents where there are fewer. A fifth of it
    calibrates the probabilities; of the texts told correctly there, the share
    ``keep`` is to be accepted. Texts with at least even odds always are.
    """
    labelled = docs.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), 0.0)
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))])
    chosen = labelled.where((order / F.lit(2.0**64) + 0.5) < share[F.col("lang")])
    rows = sorted(_bags(chosen.select("lang", "text", order.alias("order"))).collect(), key=lambda r: (r["order"], r["lang"]))
    bags = [(np.frombuffer(r["ids"], np.int32), np.frombuffer(r["shares"], np.float32)) for r in rows]
    labels = np.array([languages.index(r["lang"]) for r in rows])

    def dense(which: np.ndarray) -> np.ndarray:
        out = np.zeros((len(which), BUCKETS), np.float32)
        for row, i in enumerate(which):
            out[row, bags[i][0]] = bags[i][1]
        return out

    rnd = np.random.RandomState(seed)
    held = np.arange(len(rows)) % 5 == 4
    inner = rnd.normal(0, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    outer = np.zeros((dim, len(languages)), np.float32)
    own = np.flatnonzero(~held)
    steps, done = epochs * -(-len(own) // batch), 0
    for _ in range(epochs):
        rnd.shuffle(own)
        for k in range(0, len(own), batch):
            which = own[k : k + batch]
            x = dense(which)
            hidden = x @ inner
            error = _softmax(hidden @ outer)
            error[np.arange(len(which)), labels[which]] -= 1
            error *= rate * (1 - done / steps) / len(which)
            back = error @ outer.T
            outer -= 50 * hidden.T @ error
            inner -= 50 * x.T @ back
            done += 1
    table = inner @ outer
    test = np.flatnonzero(held) if held.any() else own
    scores = np.concatenate([dense(test[k : k + batch]) @ table for k in range(0, len(test), batch)])
    truth = labels[test]
    loss = lambda t: -np.log(_softmax(scores * t)[np.arange(len(test)), truth] + 1e-9).mean()
    sharp = min(np.geomspace(0.25, 32, 29), key=loss)
    p = _softmax(scores * sharp)
    right = np.sort(p.max(1)[p.argmax(1) == truth])
    below = min(0.5, float(right[int((1 - keep) * len(right))])) if len(right) else 0.0
    return LanguageModel(languages, (table * sharp).astype(np.float32), below)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted`` at the end.

    Only ``text`` is looked at. ``lang_pred`` is the likeliest language and
    ``score`` its probability; a text that is null or has no letter gets
    ``und``, 0 and false. Where ``docs`` has columns of these names, the new
    ones end in an underscore.
    """
    lang, score, accepted, letters = (fresh(docs, x) for x in ("lang_pred", "score", "accepted", "_letters"))
    held = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = held.value
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                data, offsets = buffers(part.column("text"))
                total = np.zeros((part.num_rows, len(m.languages)), np.float64)
                left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
                full = np.flatnonzero(np.diff(offsets))
                for at in range(0, len(data), 1 << 20):
                    piece = data[at : at + (1 << 20)]
                    rows = full[(offsets[full] < at + len(piece)) & (offsets[full + 1] > at)]
                    cuts = np.maximum(offsets[rows] - at, 0)
                    for ids in subwords(piece, left[at : at + len(piece)]):
                        for k in range(len(m.languages)):
                            total[rows, k] += np.add.reduceat(m.table[:, k][ids], cuts, dtype=np.float64)
                p = _softmax(total / np.maximum(np.diff(offsets), 1)[:, None] / len(LENGTHS)) if m.languages else total
                known = np.array(part.column(letters).fill_null(False)) & bool(m.languages)
                best = p.argmax(1) if m.languages else np.zeros(len(p), int)
                top = np.where(known, p.max(1, initial=0), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names), pa.array([m.languages[b] if ok else UNKNOWN for b, ok in zip(best, known)], pa.string()),
                     pa.array(top), pa.array(known & (top >= m.reject_below))], names=[*names, lang, score, accepted])

    fields = [T.StructField(lang, T.StringType()), T.StructField(score, T.DoubleType()), T.StructField(accepted, T.BooleanType())]
    return in_arrow(docs.withColumn(letters, has_letter(F.col("text"))), predict, T.StructType([*docs.schema.fields, *fields]))


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")
