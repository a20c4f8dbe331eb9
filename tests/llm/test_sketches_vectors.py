"""Paragraph sketches and vector links against plain comparisons."""

import hashlib
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from eventworks.llm.paragraph_sketch import compare_with_edits, differing, likeness, paragraph_digests, with_next
from eventworks.llm.pivot_index import link_vectors


def test_peeling_recovers_what_differs():
    rnd = random.Random(1)
    lines = [f"line {k} of the text" for k in range(900)]
    old = [rnd.sample(lines, rnd.randrange(0, n)) for n in (1, 2, 30, 300, 900)]
    new = [[x for x in t if rnd.random() < 0.8] + rnd.sample(lines, n) for t, n in zip(old, (1, 2, 0, 200, 3))]
    a, b = (paragraph_digests(pa.array(["\n".join(["title", *x]) for x in t])) for t in (old, new))
    title = set(paragraph_digests(pa.array(["title"])).keys)
    after_title = lambda x: set(paragraph_digests(pa.array([f"title\n{x}"])).keys) - title
    digest = {x: int(key) for x in lines for key, in [after_title(x)]}
    owner, keys, sign = differing(a, b)
    for i in range(5):
        for s, only in ((1, set(old[i]) - set(new[i])), (-1, set(new[i]) - set(old[i]))):
            assert sorted(map(int, keys[(owner == i) & (sign == s)])) == sorted(digest[x] for x in only)


def test_versions_of_a_table(spark):
    rnd = random.Random(2)
    texts = ["\n".join(" ".join(rnd.choices("é un deux trois 四 five".split(), k=rnd.randrange(1, 20))) for _ in range(rnd.randrange(0, 30))) for _ in range(90)]
    texts += [None, "", "x", texts[3], texts[3]]
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id bigint, text string, n_chars string").repartition(4)
    got = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    assert len(got) == len(rows)

    def units(text):
        found = set()
        for n, w in enumerate(line.split() for line in text.split("\n") if line.split()):
            begins = sorted({*range(0, len(w), 8), *((1, 2, 4) if n == 0 else ())})
            found |= {(a % 8, *w[a:b]) for a, b in zip(begins, [*begins[1:], None]) if a < len(w)}
        return found

    alike = lambda a, b: len(units(a) & units(b)) / len(units(a) | units(b)) if units(a) | units(b) else 1.0
    for i, (doc, text) in enumerate(rows):
        text, after = text or "", rows[i - 1][1] or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        r = got[doc]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert abs(r.near_edited - alike(text, edited)) < 1e-9 and abs(r.near_next - alike(text, after)) < 1e-9
    assert got[9].fingerprint == got[3 * 93].fingerprint != got[12].fingerprint
    parts = with_next(docs, row_bytes=2000)
    assert parts.where("_last").count() > 5 and parts.where("not _last").count() == len(rows)
    assert compare_with_edits(docs.limit(0)).count() == 0 and compare_with_edits(docs.limit(1)).count() == 1


def test_short_texts_that_share_their_first_half(spark):
    halves = ["one two", "one two three four", "四" * 20, "http://example.org/a/long/address/without/spaces", "a b c d e f g h i j"]
    olds, news = ([f"{h}{mark * len(h)}" for h in halves] for mark in ("x", "y"))
    a, b = (paragraph_digests(pa.array(t)) for t in (olds, news))
    assert (likeness(a, b) > 0).all() and (likeness(a, b) < 1).all() and (likeness(a, a) == 1).all()
    assert (likeness(a, paragraph_digests(pa.array(["other words altogether"] * 5))) == 0).all()


def test_thousands_of_ranges(spark):
    rows = [(i * 7 - 9000, f"text {i}") for i in range(2500)]
    parts = with_next(spark.createDataFrame(rows, "doc_id bigint, text string"), row_bytes=10).select("doc_id", "_last", F.spark_partition_id().alias("p")).collect()
    assert len({r.p for r in parts}) >= 2000 and sum(not r._last for r in parts) == len(rows)
    after = {a.doc_id: b.doc_id for a, b in zip(parts, parts[1:]) if not a._last}
    ids = sorted((i for i, _ in rows), reverse=True)
    assert after == dict(zip(ids, [*ids[1:], ids[0]]))


def test_links_of_vectors(spark):
    rnd = np.random.RandomState(3)
    base = rnd.normal(size=(150, 24))
    x = np.concatenate([base, base[:60] + rnd.normal(0, 0.1, (60, 24)), base[:1] + rnd.normal(0, 0.12, (200, 24)), base[:3] * 5])
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0], [float("inf")] + [1.0] * 23]
    rows = [(i + 5, [float(v) for v in row], 1) for i, row in enumerate(x)] + [(5000 + i, v, 1) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, n_links int")
    got = {r.vec_id: r for r in link_vectors(vectors, block=64).collect()}
    u = x.astype(np.float32).astype(float)
    u /= np.linalg.norm(u, axis=1)[:, None]
    true = (u @ u.T >= 0.9).sum(1) - 1
    found = np.array([got[i + 5].n_links for i in range(len(x))])
    assert len(got) == len(rows) and (found <= true).all() and found.sum() >= 0.9 * true.sum()
    assert all(r.component_id <= r.vec_id and r.kept == (r.component_id == r.vec_id) for r in got.values())
    assert all(got[5000 + i].n_links == 0 and got[5000 + i].kept for i in range(len(odd)))
    assert len({got[i + 5].component_id for i in range(210, 410)}) <= 5
    assert link_vectors(vectors.limit(0)).count() == 0


def test_links_in_a_large_group_of_near_copies(spark):
    rnd = np.random.RandomState(4)
    x = np.concatenate([rnd.normal(size=(1600, 64)), rnd.normal(size=(1, 64)) + rnd.normal(0, 0.25, (800, 64))])
    u = x / np.linalg.norm(x, axis=1)[:, None]
    for lo in (0, 1600):  # with other vectors, and alone
        rows = [(i, [float(v) for v in x[i]]) for i in range(lo, len(x))]
        got = {r.vec_id: r.n_links for r in link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
        true = (u[lo:] @ u[lo:].T >= 0.9).sum(1) - 1
        found = np.array([got[i] for i in range(lo, len(x))])
        assert true.sum() > 500_000 and (found <= true).all() and found.sum() >= 0.9 * true.sum()


def test_each_length_of_vectors_has_links_of_its_own(spark):
    rnd = np.random.RandomState(5)
    x = {k: rnd.normal(size=(n, k)) for k, n in ((16, 200), (24, 60), (3, 2), (5, 1))}
    rows = [[float(v) for v in row] for k, part in x.items() for row in np.concatenate([part, part[:40] * 2])]
    got = {r.vec_id: r.n_links for r in link_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>")).collect()}

    def cosine(a, b):
        return np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) if len(a) == len(b) else 0

    true = [sum(cosine(a, b) >= 0.9 for b in rows) - 1 for a in rows]
    assert all(got[i] <= n for i, n in enumerate(true)) and sum(got.values()) >= 0.95 * sum(true)
    assert all(got[i] for i, row in enumerate(rows) if len(row) == 24 and true[i])
