"""N-best piece encoding of texts with a SentencePiece vocabulary, and back.

The pieces that fit a text form a lattice. A forward Viterbi pass gives the
best score up to each character. A search from the end then extends the path
with the best total first: its own score plus the forward score of the rest,
which is exact, so that complete paths come out in order.

No piece of the vocabulary goes from letters to other characters or past a
word's end, so the lattice falls apart there into short units. Each distinct
unit is searched once, and a text's n best segmentations combine those of the
few units with the closest alternatives.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventworks.llm.tables import fresh, in_arrow
from eventworks.llm.token_counts import piece_counts
from eventworks.llm.words import mix, slices, span_hashes

MODEL_FILE = "piece_bpe_32k.model"
WIDTHS = (4, 6, 8, 10, 12, 15, 24)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def default_model() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _unit_starts(chars: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where units begin: a run of spaces and the letters, or the other
    characters, that follow. ``texts``: where texts begin."""
    space, letter = chars == 32, _letters()[chars]
    first = np.zeros(len(chars), bool)
    first[1:] = ~space[:-1] & (space[1:] | (letter[1:] != letter[:-1]))
    first[texts] = True
    return np.flatnonzero(first)


class PieceModel:
    """Pieces with ids and scores; a space stands for the mark U+2581.
    ``scores`` has one for each id; without them, those of the file count."""

    def __init__(self, path: str, scores: np.ndarray | None = None):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(len(sp)) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.pieces = {sp.id_to_piece(i).replace("▁", " "): (i, float(sp.get_score(i) if scores is None else scores[i])) for i in plain}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.pieces))
        # a character without a piece costs more than any piece
        self.fallback = min(s for _, s in self.pieces.values()) - 10
        self.values = [b""] * len(sp)
        for text, (i, _) in self.pieces.items():
            self.values[i] = text.encode()
        for b, i in enumerate(self.bytes):
            self.values[i] = bytes([b])
        crossing = [p for p in self.pieces if len(_unit_starts(np.array(list(map(ord, p))), np.array([0]))) > 1]
        if crossing:
            raise ValueError(f"pieces span letters and other characters, or words: {crossing[:5]}")
        self._index()

    def _index(self) -> None:
        """Tables that find pieces by hash: those that clash in one table are
        in the next. A place without a piece points to the last one, nothing."""
        texts = sorted(self.pieces)
        self.ids = np.array([self.pieces[p][0] for p in texts] + [-1], np.int32)
        self.scores = np.array([self.pieces[p][1] for p in texts] + [-np.inf])
        hashes = [0] * len(texts)
        for k, text in enumerate(texts):
            for v in mix(np.array(list(map(ord, text)), np.uint64) + np.uint64(1)).tolist():
                hashes[k] = (hashes[k] * int(_BASE) + v) % 2**64
        self.hashes = np.array(hashes + [0], np.uint64)
        self.tables, self.clash, left = [], np.zeros(len(self.ids), bool), np.arange(len(texts))
        while len(left):
            table, at = np.full(1 << 18, len(texts), np.int32), self._place(self.hashes[left], len(self.tables))
            table[at] = left
            self.tables.append(table)
            self.clash[table[at[table[at] != left]]] = True
            left = left[table[at] != left]

    @staticmethod
    def _place(hashes: np.ndarray, level: int) -> np.ndarray:
        return (hashes * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(46 - 9 * level)) & np.uint64((1 << 18) - 1)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        found = self.tables[0][self._place(hashes, 0)]
        other = self.hashes[found] != hashes
        again = np.flatnonzero(other & self.clash[found])
        found[other] = len(self.ids) - 1
        for level in range(1, len(self.tables)):
            more = self.tables[level][self._place(hashes[again], level)]
            right = self.hashes[more] == hashes[again]
            found[again[right]] = more[right]
        return found

    def best_of_many(self, text: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``best`` for many short units at once. ``text`` has a unit per
        column, ``size`` their lengths. Returns the number of pieces of each,
        all ids together (-1: a character without a piece), scores and losses."""
        length, n = text.shape
        sums = np.zeros((length + 1, n), np.uint64)
        power = np.cumprod(np.array([1] + [int(_BASE)] * length, np.uint64), dtype=np.uint64)
        for k, v in enumerate(mix(text.astype(np.uint64) + np.uint64(1))):
            sums[k + 1] = sums[k] * _BASE + v
        best, last, ids = np.full((length + 1, n), -np.inf), np.zeros((length + 1, n), np.int8), np.zeros((length + 1, n), np.int32)
        best[0], edges = 0, []
        for end in range(1, length + 1):
            for span in range(min(end, self.longest), 0, -1):
                piece = self._find(sums[end] - sums[end - span] * power[span])
                score = self.scores[piece]
                if span == 1:
                    score[piece == len(self.ids) - 1] = self.fallback
                edges.append((end, span, score))
                total = best[end - span] + score
                better = total > best[end]
                best[end][better], last[end][better], ids[end][better] = total[better], span, self.ids[piece[better]]
        every, at, own = np.arange(n), size.copy(), np.zeros((length + 1, n), np.int8)
        while at.any():
            span = last[at, every]
            own[at, every] = span
            at = at - span
        own[0] = 0
        rest, second, top = np.full((length + 1, n), -np.inf), np.full(n, -np.inf), best[size, every]
        rest[size, every] = 0
        for end, span, score in reversed(edges):
            total = score + rest[end]
            np.maximum(rest[end - span], total, out=rest[end - span])
            second = np.where(own[end] != span, np.maximum(second, total + best[end - span]), second)
        return (own > 0).sum(0), ids.T[own.T > 0], top, top - second

    def _forward(self, text: str) -> tuple[list[float], list[tuple], list[tuple]]:
        """Best score up to each character, the last edge of its path, and all
        edges of the lattice by their end. A character without a piece stands
        for itself there."""
        size, get, longest = len(text), self.pieces.get, self.longest
        best, last, edges = [0.0] * (size + 1), [()] * (size + 1), []
        for end in range(1, size + 1):
            top = None
            for start in range(end - longest if end > longest else 0, end):
                piece = get(text[start:end])
                if piece:
                    total = best[start] + piece[1]
                    edge = (start, end, piece[1], piece[0])
                    edges.append(edge)
                    if top is None or total > top:
                        top, last[end] = total, edge
            if text[end - 1] not in self.pieces:
                edge = (end - 1, end, self.fallback, text[end - 1])
                edges.append(edge)
                if top is None or best[end - 1] + self.fallback > top:
                    top, last[end] = best[end - 1] + self.fallback, edge
            best[end] = top
        return best, last, edges

    def best(self, text: str) -> tuple[float, tuple[int, ...], float]:
        """The best segmentation's score and ids, and how much less the next
        best scores: what the best path through any edge beside it loses."""
        best, last, edges = self._forward(text)
        path, own, at = None, set(), len(text)
        while at:
            edge = last[at]
            own.add(edge)
            path, at = (edge[3], path), edge[0]
        rest, second = [float("-inf")] * len(text) + [0.0], float("-inf")
        for edge in reversed(edges):
            start, end, score, _ = edge
            total = score + rest[end]
            if total > rest[start]:
                rest[start] = total
            if best[start] + total > second and edge not in own:
                second = best[start] + total
        return best[-1], tuple(self._ids(path)), best[-1] - second

    def n_best(self, text: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations (fewer if there are no more): score
        and piece ids, best first."""
        size = len(text)
        best, _, edges = self._forward(text)
        into = [[] for _ in range(size + 1)]
        for start, end, score, piece in edges:
            into[end].append((start, score, piece))
        # heap: total, where the path has come to, order of entry, own score, path
        heap, entered, done, seen = [(-best[size], size, 0, 0.0, None)], 0, [], {}
        while heap and len(done) < n:
            total, at, _, own, path = heapq.heappop(heap)
            if not at:
                done.append((-total, tuple(self._ids(path))))
                continue
            seen[at] = seen.get(at, 0) + 1
            if seen[at] > n:
                continue
            for start, score, piece in into[at]:
                entered += 1
                heapq.heappush(heap, (-(best[start] + score + own), start, entered, score + own, (piece, path)))
        return done

    def _ids(self, path: tuple | None) -> Iterator[int]:
        while path:
            piece, path = path
            if isinstance(piece, str):
                yield from (self.bytes[b] for b in piece.encode())
            else:
                yield piece

    def units(self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """What ``best`` gives for the distinct units, and which each unit is:
        numbers of pieces, where they begin, all ids, scores, losses, which."""
        hashes = span_hashes(lambda lo, hi: mix(chars[lo:hi].astype(np.uint64) + np.uint64(1)), starts, ends)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        starts, size, n = starts[first], (ends - starts)[first], len(first)
        count, begin, score, loss, flat, done = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n), np.zeros(n), [], 0
        slow = size > WIDTHS[-1]
        for low, width in zip((0, *WIDTHS), WIDTHS):
            group = np.flatnonzero((size > low) & (size <= width))
            for k in range(0, len(group), 8192):
                rows = group[k : k + 8192]
                at = starts[rows] + np.arange(width)[:, None]
                count[rows], ids, score[rows], loss[rows] = self.best_of_many(chars[np.minimum(at, len(chars) - 1)], size[rows])
                begin[rows] = done + np.cumsum(count[rows]) - count[rows]
                flat.append(ids)
                done += len(ids)
                slow[rows[np.searchsorted(begin[rows], done - len(ids) + np.flatnonzero(ids < 0), "right") - 1]] = True
        for i in np.flatnonzero(slow):  # long, or with characters that become bytes
            score[i], ids, loss[i] = self.best(_text(chars[starts[i] : starts[i] + size[i]]))
            count[i], begin[i] = len(ids), done
            flat.append(np.array(ids, np.int32))
            done += len(ids)
        return count, begin, np.concatenate(flat), score, loss, which


def _text(chars: np.ndarray) -> str:
    return chars.tobytes().decode("utf-32-le")


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs of ``values``, one behind the other."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


def _alternatives(ranked: dict[int, list[tuple[float, tuple[int, ...]]]], n: int) -> list[tuple[float, list]]:
    """The next best segmentations of one text, from those of some units:
    loss of score, and changes."""
    paths = [(0.0, [])]
    for i, found in ranked.items():
        paths = heapq.nsmallest(n, [(loss + found[0][0] - s, [*changes, (i, ids)] if k else changes)
                                    for loss, changes in paths for k, (s, ids) in enumerate(found)], key=lambda p: p[0])
    return paths[1:]


def piece_scores(docs: DataFrame, model_file: str) -> np.ndarray:
    """Logarithm of the share that each piece has in all texts, by id.

    The scores in the file of a vocabulary built by merges are the order of
    the merges. Their sum says nothing about a text, and is least bad for many
    short pieces. So the pieces are counted in the merged texts instead, each
    with half an occurrence more. Scores are multiples of 2^-10, which makes
    their sums exact.
    """
    import sentencepiece

    counts = np.full(len(sentencepiece.SentencePieceProcessor(model_file=model_file)), 0.5)
    for r in piece_counts(docs, model_file).collect():
        counts[r["id"]] += r["n"]
    return np.round(np.log(counts / counts.sum()) * 1024) / 1024


def encode(docs: DataFrame, model_file: str, n_best: int = 3, scores: np.ndarray | None = None) -> DataFrame:
    """``docs`` with the best segmentation of ``text`` and the next best ones,
    by ``scores`` for each piece id (by default ``piece_scores`` of ``docs``).

    Adds ``pieces`` (ids), ``score``, and ``others``: for each further one of
    the ``n_best``, its ``score`` and ``changes``, each of which replaces the
    ``drop`` pieces from the place ``at`` of ``pieces`` by its own. As usual for
    such vocabularies, a text begins with a space of its own. Characters
    without a piece become bytes, so ``decode`` returns any text exactly. Null
    texts give nulls and empty texts no pieces. Names that are taken get an
    underscore.
    """
    names = docs.columns
    pieces, score, others = (fresh(docs, x) for x in ("pieces", "score", "others"))
    held = docs.sparkSession.sparkContext.broadcast(PieceModel(model_file, piece_scores(docs, model_file) if scores is None else scores))
    change = T.StructType([T.StructField("at", T.IntegerType()), T.StructField("drop", T.IntegerType()), T.StructField("pieces", T.ArrayType(T.IntegerType()))])
    other = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("changes", T.ArrayType(change))])
    arrow = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("pieces", pa.list_(pa.int32()))])))]))

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids, offsets, scores, more = _segment(held.value, part.column("text").to_pylist(), n_best)
                void = np.array(part.column("text").is_null())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names), pa.ListArray.from_arrays(offsets.astype(np.int32), ids, mask=pa.array(void)),
                     pa.array(scores, mask=void), pa.array(more, arrow, mask=void)], names=[*names, pieces, score, others])

    fields = [T.StructField(pieces, T.ArrayType(T.IntegerType())), T.StructField(score, T.DoubleType()), T.StructField(others, T.ArrayType(other))]
    return in_arrow(docs, segment, T.StructType([*docs.schema.fields, *fields]))


def _segment(model: PieceModel, texts: list[str | None], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
    texts = [f" {t}" if t else "" for t in texts]
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    begin = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    if not len(chars):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64), np.zeros(len(texts)), [[] for _ in texts]
    starts = _unit_starts(chars, begin[:-1][np.diff(begin) > 0])
    ends = np.append(starts[1:], len(chars))
    sizes, first, flat, score, loss, which = model.units(chars, starts, ends)
    ids = _gather(flat, first[which], sizes[which])
    upto = np.concatenate([[0], np.cumsum(sizes[which])])
    bounds = np.searchsorted(starts, begin)
    total = np.concatenate([[0.0], np.cumsum(score[which])])
    scores = total[bounds[1:]] - total[bounds[:-1]]
    # only the units with the smallest losses can be part of the n best
    loss = loss[which]
    ranked = lru_cache(None)(lambda unit: model.n_best(unit, n))
    more = []
    for k, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        near = lo + (np.argsort(loss[lo:hi], kind="stable") if hi - lo < 4 * n else _smallest(loss[lo:hi], n - 1))[: n - 1]
        found = {i: _put_first(tuple(ids[upto[i] : upto[i + 1]].tolist()), ranked(_text(chars[starts[i] : ends[i]]))) for i in near if loss[i] < np.inf}
        more.append([{"score": scores[k] - lost, "changes": [{"at": upto[i] - upto[lo], "drop": upto[i + 1] - upto[i], "pieces": new} for i, new in sorted(changes)]}
                     for lost, changes in _alternatives(found, n)])
    return ids, upto[bounds], scores, more


def _put_first(best: tuple[int, ...], found: list[tuple[float, tuple[int, ...]]]) -> list[tuple[float, tuple[int, ...]]]:
    """``found`` with the path that was taken in front, whichever of several
    equally good ones that is."""
    rest = [x for x in found if x[1] != best]
    return [(found[0][0], best), *(rest if len(rest) < len(found) else rest[:-1])]


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` smallest values, the first ones among equals."""
    if not n:
        return np.zeros(0, np.int64)
    edge = np.partition(values, n - 1)[n - 1]
    below = np.flatnonzero(values < edge)
    return np.concatenate([below, np.flatnonzero(values == edge)[: n - len(below)]])


def decode(rows: DataFrame, model_file: str, column: str = "pieces") -> DataFrame:
    """``rows`` with ``decoded``, the text that the piece ids in ``column``
    stand for (null: null). Ids of control pieces stand for nothing; bytes that
    aren't valid UTF-8 become U+FFFD."""
    names, out = rows.columns, fresh(rows, "decoded")
    held = rows.sparkSession.sparkContext.broadcast(PieceModel(model_file).values)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(v) for v in held.value])
        flat, starts = np.frombuffer(b"".join(held.value), np.uint8), np.cumsum(sizes) - sizes
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                ids = part.column(column)
                own = np.array(ids.flatten())
                data = _gather(flat, starts[own], sizes[own]).tobytes()
                upto = np.concatenate([[0], np.cumsum(sizes[own])])
                ends = upto[np.concatenate([[0], np.cumsum(np.array(ids.value_lengths().fill_null(0)))])]
                texts = [data[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string(), mask=np.array(ids.is_null()))], names=[*names, out])

    return in_arrow(rows, join, T.StructType([*rows.schema.fields, T.StructField(out, T.StringType())]))
