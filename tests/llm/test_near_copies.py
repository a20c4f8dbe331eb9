"""Near copies against a comparison of all pairs."""

import random
import tracemalloc
from types import SimpleNamespace

import pyarrow as pa

from eventworks.llm import ngram_join
from eventworks.llm.ngram_join import near_copies, one_of_each

SCHEMA = "doc_id bigint, text string, n bigint"


def made_up_texts(seed: int, width: int) -> list[tuple]:
    rnd = random.Random(seed)
    word = lambda: rnd.choice("the of and a in to is was by on at be".split()) if rnd.random() < 0.3 else f"w{rnd.randrange(4000)}"
    line = [word() for _ in range(12)]
    rows: list[tuple] = []
    for _ in range(12):
        base = [word() for _ in range(rnd.randrange(1, 160))] + (line if rnd.random() < 0.5 else [])
        for _ in range(rnd.randrange(1, 14)):
            text = list(base)
            for _ in range(rnd.randrange(0, 3 + len(base) // 40)):
                text[rnd.randrange(len(text))] = word()
            rows.append(" ".join(text).upper() if rnd.random() < 0.2 else rnd.choice([" ", "\n", "\t "]).join(text))
    rows += [None, "", " \n", "a", "A", "one two", "one two", "É x y", "é x y"]
    rnd.shuffle(rows)
    return [(3 * i + 1, t, 7) for i, t in enumerate(rows)]


def expected(rows: list[tuple], width: int, percent: int) -> dict[int, tuple]:
    sets = {}
    for i, text, _ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        before = dict(group)
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_same_groups_as_comparing_all_pairs(spark):
    for seed, width, percent in ((1, 4, 85), (2, 5, 80), (3, 4, 85)):
        rows = made_up_texts(seed, width)
        got = near_copies(spark.createDataFrame(rows, SCHEMA), width, percent).collect()
        assert len(got) == len(rows)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows, width, percent)


def test_empty_table_and_rows_without_id(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e f", 1), (1, "a b c d e f", 2), (2, "a b c d e f", 3), (2, "a b c d e f", 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_copies(docs).collect()) == [(0, 0), (1, 1), (2, 1), (2, 1)]
    assert sorted(r.n for r in one_of_each(docs).collect()) == [1, 2]


def test_work_space_of_sets_does_not_follow_the_batch(monkeypatch):
    monkeypatch.setattr(ngram_join, "in_arrow", lambda df, function, schema: function)
    text = " ".join(str(i) for i in range(2000))
    batch = pa.record_batch({"doc_id": pa.array(range(800), pa.int64()), "text": [text] * 800})
    docs = SimpleNamespace(select=lambda *columns: None)
    tracemalloc.start()
    try:
        rows = sum(out.num_rows for out in ngram_join._sets(docs, 5)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 800 and peak < 40 << 20
