"""Ranked search against scoring every document for every query."""

import math
import random
import re

from eventworks.llm.lexical_search import search

DOCS, ITEMS = "doc_id bigint, text string, score bigint", "item_id bigint, text string, rank string"


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def expected(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    texts = [(i, terms(t)) for i, t, _ in docs]
    full = [t for _, t in texts if t]
    total, rows = sum(map(len, full)), []
    df: dict[str, int] = {}
    for t in full:
        for x in set(t):
            df[x] = df.get(x, 0) + 1
    for item, text, _ in items:
        scores = []
        for i, t in texts:
            m = 10 + 90 * len(t) * len(full) // total if total else 0
            s = sum(math.floor(1000 * math.log((2 * len(full) + 2) / (2 * df[x] + 1))) * (10**9 * t.count(x) // (1000 * t.count(x) + 8 * m))
                    for x in set(terms(text)) if x in t)
            if s > 0:
                scores.append((-s, i))
        rows += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


def made_up_tables(seed: int) -> tuple[list[tuple], list[tuple]]:
    rnd = random.Random(seed)
    word = lambda: f"w{int(rnd.paretovariate(0.7))}" if rnd.random() < 0.9 else rnd.choice(["É1", "é1", "A", "a", "中文", "½"])
    docs = [rnd.choice([" ", "-", "\n"]).join(word() for _ in range(rnd.randrange(1, 90))) for _ in range(400)]
    items = [" ".join(word() for _ in range(rnd.randrange(1, 30))) for _ in range(25)]
    docs += [None, "", "...", *docs[:40], *[items[3]] * 30, " ".join(items) * 30]
    rnd.shuffle(docs)
    return [(i * 3, t, 1) for i, t in enumerate(docs)], [(i, t, "x") for i, t in enumerate([*items, None, "", "?", "unheard-of", items[0]])]


def test_same_ranking_as_scoring_everything(spark, monkeypatch):
    for seed, leading, bucket in ((1, 10_000, 4096), (2, 30, 16), (3, 1, 7)):
        monkeypatch.setattr("eventworks.llm.lexical_search.LEADING", leading)
        monkeypatch.setattr("eventworks.llm.lexical_search.BUCKET", bucket)
        docs, items = made_up_tables(seed)
        got = search(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS)).collect()
        assert sorted(map(tuple, got)) == expected(docs, items, 10)


def test_queries_in_blocks_and_shared_ids(spark, monkeypatch):
    monkeypatch.setattr("eventworks.llm.lexical_search.QUERIES", 8)
    docs, items = made_up_tables(4)
    got = search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), 3).collect()
    assert sorted(map(tuple, got)) == expected(docs, items, 3)
    twice = spark.createDataFrame([(1, "w1 w2", ""), (1, "w5", "")], ITEMS)
    assert sorted(map(tuple, search(spark.createDataFrame(docs, DOCS), twice).collect())) == expected(docs, [(1, "w1 w2 w5", "")], 10)


def test_empty_tables(spark):
    docs, items = made_up_tables(5)
    assert search(spark.createDataFrame([], DOCS), spark.createDataFrame(items, ITEMS)).count() == 0
    assert search(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], ITEMS)).count() == 0
    rows = [(None, "w1", 1), (4, "w1", 1), (4, "w1", 1)]
    got = search(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(1, "w1", "")], ITEMS)).collect()
    assert [r.doc_id for r in got] == [4, 4] and sorted(r["rank"] for r in got) == [1, 2]
