"""Number of tokens of every text, without encoding the texts.

A text is cut wherever no piece of the vocabulary goes across, mostly before
the space of each word. What lies between two cuts is encoded alike wherever
it stands, so each distinct part of the corpus is encoded once. A text's count
is the sum over its parts, found by joining their counts to how often the text
holds them. No ids are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventworks.llm.tables import in_arrow, stored
from eventworks.llm.words import buffers, slices

#: At most this many parts are broadcast, each of at most ``PART_BYTES``.
FREQUENT_PARTS = 1 << 17
PART_BYTES = 64


class PartCounter:
    """Cuts texts into parts and counts the pieces of each part.

    The vocabulary must take texts as they are (spaces as U+2581, one more in
    front), and no piece of it may hold a line feed.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(len(self.model)) if not (
            self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))]
        self.joined = np.zeros((256, 256), bool)
        for i in plain:
            piece = np.frombuffer(self.model.id_to_piece(i).replace("▁", " ").encode(), np.uint8)
            self.joined[piece[:-1], piece[1:]] = True
        probe = "ﬁ  Å "
        if self.model.decode(self.model.encode(probe)) != probe:
            raise ValueError(f"{path} changes texts before it encodes them")
        if self.joined[10].any() or self.joined[:, 10].any():
            raise ValueError(f"{path} has pieces with a line feed")
        self.before = len(self.model.encode("\n"))

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All parts of ``texts`` in order, and the text that each is from."""
        texts = texts.fill_null("").cast(pa.large_string())
        none, space = pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        marked = pc.replace_substring(pc.binary_join_element_wise(none, texts, space), "▁", " ")
        data, offsets = buffers(pc.if_else(pc.equal(texts, none), none, marked))
        begins = np.ones(len(data) + 1, bool)
        begins[1:-1] = ~self.joined[data[:-1], data[1:]] & (data[1:] & 0xC0 != 0x80)
        begins[offsets] = True
        bounds = np.flatnonzero(begins)
        parts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
        sizes = np.diff(np.searchsorted(bounds, offsets))
        return parts, np.repeat(np.arange(len(texts)), sizes)

    def ids(self, parts: list[str]) -> list[list[int]]:
        """Piece ids of each part. A line feed before the part keeps the
        library from putting a space there."""
        return [ids[self.before :] for ids in self.model.encode(["\n" + p for p in parts], num_threads=1)]


@lru_cache(1)
def _counter(path: str) -> PartCounter:
    return PartCounter(path)


def distinct_parts(docs: DataFrame, model: str) -> DataFrame:
    """Every distinct ``part`` of all texts and how often it occurs (``n``)."""

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                found = _counter(model).cut(rows.column("text"))[0].value_counts()
                yield pa.record_batch({"part": found.field("values").cast(pa.string()), "n": found.field("counts")})

    return in_arrow(docs.select("text"), occurrences, "part string, n bigint").groupBy("part").agg(F.sum("n").alias("n"))


def part_counts(docs: DataFrame, model: str) -> DataFrame:
    """``distinct_parts`` with the number of ``pieces`` of each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "part"):
                ids = _counter(model).ids(rows.column("part").to_pylist())
                yield rows.append_column("pieces", pa.array(map(len, ids), pa.int64()))

    return in_arrow(distinct_parts(docs, model), count, "part string, n bigint, pieces bigint")


def piece_counts(docs: DataFrame, model: str) -> DataFrame:
    """How often each piece (``id``) occurs in all texts (``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(_counter(model).model), np.int64)
        for batch in batches:
            for rows in slices(batch, "part"):
                ids = _counter(model).ids(rows.column("part").to_pylist())
                flat = np.fromiter(chain.from_iterable(ids), np.int64)
                np.add.at(total, flat, np.repeat(rows.column("n").to_numpy(), [len(x) for x in ids]))
        some = np.flatnonzero(total)
        yield pa.record_batch({"id": some.astype(np.int32), "n": total[some]})

    return in_arrow(distinct_parts(docs, model), count, "id int, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def parts_of_texts(docs: DataFrame, model: str) -> DataFrame:
    """The distinct parts of each text and how often it holds them: ``doc_id,
    part, times``. Nothing is shuffled."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                found, text = _counter(model).cut(rows.column("text"))
                found = found.dictionary_encode()
                size = max(1, len(found.dictionary))
                pairs, times = np.unique(text * size + found.indices.to_numpy(), return_counts=True)
                yield pa.record_batch({"doc_id": rows.column("doc_id").take(pa.array(pairs // size)),
                                       "part": found.dictionary.take(pa.array(pairs % size)).cast(pa.string()), "times": times})

    docs = docs.select("doc_id", "text")
    return in_arrow(docs, parts, docs.select("doc_id").schema.add("part", T.StringType()).add("times", T.LongType()))


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """Tokens of every text by the SentencePiece vocabulary in file ``model``,
    as its library counts them, without begin and end.

    Returns ``doc_id, n_bytes, n_tokens``. A text that is null or empty has
    none. Rows that share a ``doc_id``, or have none, count together. Other
    columns are ignored.

    Parts that make up at least one in ``FREQUENT_PARTS`` of the corpus are
    few, whatever its size. They hold most of every text and are broadcast; the
    other parts are joined by a shuffle.
    """
    counts = stored(part_counts(docs, model), "part-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = (F.col("n") * FREQUENT_PARTS >= total) & (F.octet_length("part") <= PART_BYTES)
    parts = parts_of_texts(docs, model)
    common = F.broadcast(counts.where(frequent).select("part", "pieces"))
    rare = parts.join(common, "part", "left_anti").join(counts.where(~frequent).select("part", "pieces"), "part")
    tokens = F.col("times") * F.col("pieces")
    zero = F.lit(0).cast("bigint")
    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), zero).alias("n_bytes"), zero.alias("n_tokens"))
    found = parts.join(common, "part").unionByName(rare).select("doc_id", zero.alias("n_bytes"), tokens.alias("n_tokens"))
    return sizes.unionByName(found).groupBy("doc_id").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
