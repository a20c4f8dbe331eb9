"""Hashes of the words of many texts at once, in numpy over Arrow buffers.

A word is a run of bytes other than space and U+0009 to U+000D. Texts are
never turned into Python strings: byte values are mapped to random 64-bit
numbers, weighted by powers of an odd base, and summed over each word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that are hashed at once.
BLOCK = 1 << 16
_SEED = np.random.RandomState(20240301)


def _random_words(n: int) -> np.ndarray:
    return _SEED.randint(0, 2**63 - 1, n, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


_BYTES = _random_words(256)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_STEPS = _random_words(64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, BLOCK + 1), _powers(_INVERSE, BLOCK + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass
class Words:
    """Words of consecutive texts: ``hashes``, byte ``starts`` and ``ends`` in
    ``data``, and ``bounds``: text ``i`` has the words ``bounds[i]`` up to
    ``bounds[i + 1]``. ``offsets`` are the texts' own byte bounds."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def ngrams(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each word on. Only those that end in
        the same text are meaningful; see ``whole``."""
        h, size = self.hashes, len(self.hashes)
        total = np.zeros(size, np.uint64)
        for j in range(min(n, size)):
            total[: size - j] += h[j:] * (_STEPS[j % 64] + np.uint64(2 * (j // 64)))
        return mix(total)

    def whole(self, n: int) -> np.ndarray:
        """True at each word from which ``n`` words lie in the same text."""
        ok = np.zeros(len(self.hashes) + 1, np.int32)
        first, last = self.bounds[:-1], self.bounds[1:] - n + 1
        some = last > first
        np.add.at(ok, first[some], 1)
        np.add.at(ok, last[some], -1)
        return np.cumsum(ok[:-1]) > 0


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts together and their bounds (null: empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def hash_words(texts: pa.Array, fold_case: bool = False, longest: int = 0) -> Words:
    """Hash every word of ``texts``; ``fold_case`` treats A-Z as a-z. If
    ``longest`` is given, longer words count as several of that many bytes."""
    data, offsets = buffers(texts)
    size = len(data)
    space = np.ones(size + 1, bool)
    space[:-1] = _SPACE[data]
    cut = np.zeros(size + 1, bool)  # a text begins here
    cut[offsets] = True
    word = ~space[:-1]
    before = np.concatenate([[True], space[:-2]]) if size else np.zeros(0, bool)
    starts = np.flatnonzero(word & (before | cut[:-1]))
    ends = np.flatnonzero(word & (space[1:] | cut[1:])) + 1
    if longest:
        parts = -(-(ends - starts) // longest)
        place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + longest * place
        ends = np.minimum(starts + longest, np.repeat(ends, parts))
    table = _FOLDED if fold_case else _BYTES
    hashes = span_hashes(lambda lo, hi: table[data[lo:hi]], starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def span_hashes(values: Callable[[int, int], np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of a sequence, by what ``values`` gives for a range
    of it: a 64-bit number per place. Spans are in order and don't overlap."""
    hashes, done = np.zeros(len(starts), np.uint64), 0
    while done < len(starts):
        lo = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, lo + BLOCK, "right")))
        hi = ends[upto - 1]
        if hi - lo > BLOCK:
            hashes[done] = _long_span(values, lo, hi)
        else:
            sums = np.zeros(hi - lo + 1, np.uint64)
            np.cumsum(values(lo, hi) * _UP[: hi - lo], out=sums[1:])
            s, e = starts[done:upto] - lo, ends[done:upto] - lo
            hashes[done:upto] = (sums[e] - sums[s]) * _DOWN[s]
        done = upto
    return mix(hashes)


def _long_span(values: Callable[[int, int], np.ndarray], lo: int, hi: int) -> np.uint64:
    total, scale = 0, 1
    for at in range(lo, hi, BLOCK):
        part = values(at, min(hi, at + BLOCK))
        total = (total + scale * int((part * _UP[: len(part)]).sum(dtype=np.uint64))) % 2**64
        scale = scale * int(_UP[BLOCK]) % 2**64
    return np.uint64(total)


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text, so
    that work space doesn't follow the batch size. A longer text stands alone."""
    _, offsets = buffers(batch.column(column))
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield batch.slice(lo, hi - lo)
        lo = hi
