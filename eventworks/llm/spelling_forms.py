"""Groups spelling variants of words: each rare word and its common form.

Two words are near if one inserted, deleted or replaced character makes them
equal. Cut one of them in half: the other has one half unchanged, and the
error lies across the other half. So a word is looked up by an exact half,
from its outer end inwards, and then extended across the other half with one
error, in an FM-index: the vocabulary as one delimited text, where an interval
of suffix ranks stands for all places of a string. Heads are found in an index
that reads forwards, tails in one that reads backwards.

The vocabulary is spread over many small indexes by its halves, so that a word
meets only indexes that hold its own half. A half that very many words share
is cut into a grid of parts.
"""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventworks.llm.tables import send_package, stored

#: Words in an index, and words looked up in it at once.
INDEX_WORDS = 20_000
HEAD, TAIL = 0, 1


def letter_runs(docs: DataFrame, least: int = 7) -> DataFrame:
    """``doc_id, word``: every run of at least ``least`` letters (A-Z, a-z and
    U+00C0 to U+00FF) in ``text``, with only A-Z lower-cased. Null and empty
    texts have none."""
    found = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(found).alias("word")).select("doc_id", F.translate("word", upper, upper.lower()).alias("word"))


class SuffixIndex:
    """FM-index over distinct words, read from the end of each.

    Rows are the suffixes of all words in order. Each word ends in a delimiter
    of its own, the smallest symbols of all, by which equal suffixes are told
    apart. ``steps`` holds each row's preceding symbol and the row itself, in
    order: searching it gives the interval one symbol further.
    """

    def __init__(self, codes: np.ndarray, sizes: np.ndarray):
        words, self.rows = len(sizes), len(codes) + len(sizes)
        self.alphabet, symbols = np.unique(codes, return_inverse=True)
        ends = np.cumsum(sizes + 1) - 1
        text = np.zeros(self.rows, np.int64)
        inside = np.ones(self.rows, bool)
        inside[ends] = False
        text[inside] = symbols + 1
        rank = np.where(inside, words + text, 0)
        rank[ends] = np.arange(words)
        reach = 1
        while True:
            after = np.zeros(self.rows, np.int64)
            after[:-reach] = rank[reach:]
            found, rank = np.unique(rank * (self.rows + len(self.alphabet) + 2) + after, return_inverse=True)
            if len(found) == self.rows:
                break
            reach *= 2
        before = np.concatenate([[0], text[:-1]])
        self.before, self.word = np.empty(self.rows, np.int64), np.empty(self.rows, np.int64)
        self.before[rank], self.word[rank] = before, np.repeat(np.arange(words), sizes + 1)
        self.steps = np.sort(self.before * self.rows + np.arange(self.rows))
        self.words = words

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """Symbols of characters; those that no word has get one of their own."""
        at = np.searchsorted(self.alphabet, codes)
        known = at < len(self.alphabet)
        known[known] = self.alphabet[at[known]] == codes[known]
        return np.where(known, at + 1, len(self.alphabet) + 1)

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the same strings with ``symbol`` in front."""
        return np.searchsorted(self.steps, symbol * self.rows + low), np.searchsorted(self.steps, symbol * self.rows + high)

    def choices(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval, the symbols that may stand in front: the number
        of the interval and the symbol, once each."""
        width, every = high - low, len(self.alphabet) + 1
        few = np.flatnonzero(width <= every)
        at = np.repeat(few, width[few])
        row = np.arange(len(at)) - np.repeat(np.cumsum(width[few]) - width[few], width[few]) + low[at]
        many = np.flatnonzero(width > every)
        pairs = np.concatenate([np.unique(at * every + self.before[row]), (many[:, None] * every + np.arange(every)).ravel()])
        pairs = pairs[pairs % every > 0]
        return pairs // every, pairs % every

    def whole(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The word that each interval's string is, or -1."""
        first, upto = np.searchsorted(self.steps, low), np.searchsorted(self.steps, high)
        row = self.steps[np.minimum(first, self.rows - 1)]
        return np.where(first < upto, self.word[np.minimum(row, self.rows - 1)], -1)


def _codes(words: list[str], backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    text = "".join(w[::-1] for w in words) if backwards else "".join(words)
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64), np.array([len(w) for w in words], np.int64)


def near_words(index_words: list[str], queries: list[str], lengths: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, index word) one error apart, where the index word has the
    length asked for and shares its head (or only its tail, by ``side``) with
    the query. ``index_words`` are distinct."""
    index = SuffixIndex(*_codes(index_words, backwards=side == HEAD))
    codes, sizes = _codes(queries, backwards=side == TAIL)
    pattern = np.concatenate([index.symbols(codes), [0]])
    start = np.cumsum(sizes) - sizes
    half = lengths // 2 if side == HEAD else lengths - lengths // 2
    place = {w: i for i, w in enumerate(index_words)}
    own = np.array([place.get(w, -2) for w in queries])

    def alive(query: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Intervals that hold more than the query itself."""
        return np.flatnonzero((high - low > 1) | ((high - low == 1) & (index.word[np.minimum(low, index.rows - 1)] != own[query])))

    query = np.arange(len(queries))
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), index.words)
    at, wrong = 0, []
    while len(query):
        across = at >= half[query]
        more = np.sign(lengths[query] - sizes[query])  # 1: the index word is longer
        branch = np.flatnonzero(across & (more >= 0) & (at + 1 - more <= sizes[query]))
        which, symbol = index.choices(low[branch], high[branch])
        which = branch[which]
        new = (more[which] > 0) | (symbol != pattern[start[query[which]] + at])
        which, symbol = which[new], symbol[new]
        wrong.append((query[which], *index.extend(low[which], high[which], symbol), at + 1 - more[which]))
        skip = np.flatnonzero(across & (more < 0) & (at < sizes[query]))
        wrong.append((query[skip], low[skip], high[skip], np.full(len(skip), at + 1)))
        go = np.flatnonzero(at < sizes[query])
        query = query[go]
        low, high = index.extend(low[go], high[go], pattern[start[query] + at])
        keep = alive(query, low, high)
        query, low, high = query[keep], low[keep], high[keep]
        at += 1

    query, low, high, at = (np.concatenate(x) for x in zip(*wrong)) if wrong else (np.zeros(0, np.int64),) * 4
    found = []
    while len(query):
        keep = alive(query, low, high)
        query, low, high, at = query[keep], low[keep], high[keep], at[keep]
        done = at == sizes[query]
        found.append(np.stack([query[done], index.whole(low[done], high[done])]))
        query, at = query[~done], at[~done]
        low, high = index.extend(low[~done], high[~done], pattern[start[query] + at])
        at = at + 1
    pairs = np.unique(np.concatenate([*found, np.zeros((2, 0), np.int64)], axis=1), axis=1)
    pairs = pairs[:, pairs[1] >= 0]
    right = [len(index_words[v]) == lengths[q] and (side == HEAD or index_words[v][: lengths[q] // 2] != queries[q][: lengths[q] // 2])
             for q, v in pairs.T]
    return pairs[0][right], pairs[1][right]


def _look_up(rows: pa.Table) -> pa.Table:
    """Near words of one index's queries: how many, and the most frequent."""
    side, query = rows.column("side")[0].as_py(), np.array(rows.column("query").to_pylist(), bool)
    words, n = rows.column("word").to_pylist(), rows.column("n").to_numpy()
    indexed = sorted(np.flatnonzero(~query), key=words.__getitem__)
    asked = np.flatnonzero(query)
    if not len(indexed):
        return rows.schema.empty_table().select(["word", "n"]).append_column("form_n", pa.array([], pa.int64())).append_column("form", pa.array([], pa.string()))
    q, v = near_words([words[i] for i in indexed], [words[i] for i in asked], rows.column("length").to_numpy()[asked].astype(np.int64), side)
    form_n = n[indexed][v]
    order = np.lexsort((v, -form_n, q))
    first = order[np.unique(q[order], return_index=True)[1]]
    return pa.table({"word": pa.array([words[asked[i]] for i in q[first]], pa.string()), "n": np.bincount(q, minlength=1)[q[first]],
                     "form_n": form_n[first], "form": pa.array([words[indexed[i]] for i in v[first]], pa.string())})


def most_frequent_near_words(vocabulary: DataFrame) -> DataFrame:
    """Of each of the distinct words (``word, n``) that has near words:
    ``n_near``, their number, and the most frequent, ``near`` with ``near_n``
    (ties: the smallest in code-point order)."""
    size = F.length("word")

    def keyed(rows: DataFrame, query: bool) -> DataFrame:
        # the halves of a word with ``length`` characters, as the row's word has them
        head = F.left("word", F.floor(F.col("length") / 2).cast("int"))
        tail = F.right("word", F.ceil(F.col("length") / 2).cast("int"))
        rows = rows.withColumn("side", F.explode(F.array(F.lit(HEAD), F.lit(TAIL))))
        half = F.xxhash64("side", "length", F.when(F.col("side") == HEAD, head).otherwise(tail))
        return rows.select("word", "n", "length", "side", half.alias("half"), F.lit(query).alias("query"))

    lengths = F.explode(F.sequence(F.greatest(size - 1, F.lit(1)), size + 1))
    rows = keyed(vocabulary.withColumn("length", size), False).unionByName(keyed(vocabulary.withColumn("length", lengths), True))
    parts = lambda of: F.ceil(F.count_if(of) / INDEX_WORDS).cast("int")
    large = (rows.groupBy("side", "half").agg(parts(~F.col("query")).alias("down"), parts(F.col("query")).alias("across"))
             .where("greatest(down, across) > 1"))
    one, h = F.lit(1), F.xxhash64("word")
    rows = rows.join(F.broadcast(large), ["side", "half"], "left")
    down, across = F.greatest(F.coalesce("down", one), one), F.greatest(F.coalesce("across", one), one)
    # a part of the words to look in, beside every part of those to look up
    mine = F.when(F.col("query"), F.pmod(h, across)).otherwise(F.pmod(h, down)).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.when(F.col("query"), down).otherwise(across) - 1))
    rows = rows.withColumn("_mine", mine).withColumn("_other", others)
    cell = F.when(F.col("query"), F.xxhash64("half", "_other", "_mine")).otherwise(F.xxhash64("half", "_mine", "_other"))
    indexes = vocabulary.count() // INDEX_WORDS + 1
    rows = rows.select("word", "n", "length", "side", "query", F.pmod(cell, F.lit(indexes)).alias("index"))
    send_package(rows)
    found = rows.groupBy("side", "index").applyInArrow(_look_up, "word string, n bigint, form_n bigint, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("near"), (-F.col("best.less")).alias("near_n"))


def spelling_forms(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group the spelling variants among ``words``, one row with column
    ``word`` per occurrence.

    Takes words of at least ``least_length`` characters (2 or more) that occur
    ``least_count`` times. A word's ``form`` is its most frequent near word,
    if that is at least ``ratio`` (2 or more) times as frequent, else null;
    ``root`` is where following the forms ends, the word itself without one.
    Returns ``word, form, root, n, n_near, form_n``: the occurrences of the
    word, the number of its near words and the occurrences of its form.

    Nulls are no words. Other columns are ignored.
    """
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counts.where(F.col("n") >= least_count), "vocabulary")
    near = most_frequent_near_words(vocabulary)
    found = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *(F.when(F.col("near_n") >= ratio * F.col("n"), F.col(c)).alias(f) for c, f in (("near", "form"), ("near_n", "form_n")))), "near-words")
    forms = found.where(F.col("form").isNotNull()).select(F.col("word").alias("root"), F.col("form").alias("_next"))
    rows = found.withColumn("root", F.coalesce("form", "word"))
    # each form is ``ratio`` times as frequent as the last
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    for _ in range(int(log(most, ratio) + 1e-9)):
        rows = rows.join(forms, "root", "left").withColumn("root", F.coalesce("_next", "root")).drop("_next")
    return rows.select("word", "form", "root", "n", "n_near", "form_n")
