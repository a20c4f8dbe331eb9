"""Comparison helpers for tests: DataFrames as multisets of plain tuples."""

from collections import Counter


def _plain(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def bag(df, cols=None):
    """Multiset of the rows of ``df`` (maps and arrays made hashable)."""
    cols = cols or df.columns
    return Counter(tuple(_plain(r[c]) for c in cols) for r in df.select(*cols).collect())
