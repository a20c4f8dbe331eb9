"""Removal of repeated passages against a lookup of every window."""

import random
import tracemalloc

import pyarrow as pa

from eventworks.llm.repeated_spans import remove_repeats
from eventworks.llm.words import hash_words, slices


def expected(rows: list[tuple], window: int) -> dict[int, list[bytes]]:
    seen, kept = set(), {}
    for i, text in sorted(rows):
        w = (text or "").encode().split()
        gone = set()
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            if key in seen:
                gone.update(range(k, k + window))
            seen.add(key)
        kept[i] = [x for k, x in enumerate(w) if k not in gone]
    return kept


def made_up_texts(seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    words = lambda n, of=3000: [f"ä{rnd.randrange(of)}" for _ in range(n)]
    passages = [words(rnd.randrange(18, 60)) for _ in range(8)]
    texts = [None, "", "x", " ".join(["so"] * 70), "\n".join(["so"] * 21), "a b " * 40]
    for _ in range(60):
        parts = [words(rnd.randrange(0, 30)) if rnd.random() < 0.6 else rnd.choice(passages) for _ in range(rnd.randrange(1, 8))]
        texts.append(rnd.choice([" ", "\n", " \t"]).join(x for p in parts for x in p))
    texts += texts[10:14] + texts[10:11]
    rnd.shuffle(texts)
    return [(i * 5, t) for i, t in enumerate(texts)]


def test_same_words_as_looking_up_every_window(spark):
    for seed in (1, 2, 3):
        rows = made_up_texts(seed)
        docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, _starts string").repartition(5)
        got = {r.doc_id: r for r in remove_repeats(docs, bits=16 if seed == 3 else 22).collect()}
        want = expected(rows, 20)
        assert {i: (r.text or "").encode().split() for i, r in got.items()} == want
        for i, text in rows:
            assert got[i].n_removed == len((text or "").encode().split()) - len(want[i]) and got[i]._starts == "x"
            assert got[i].n_removed or got[i].text == text


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id bigint, text string, n_removed int"
    assert remove_repeats(spark.createDataFrame([], schema), bits=16).count() == 0
    text = " ".join(map(str, range(25)))
    rows = remove_repeats(spark.createDataFrame([(None, text, 1), (None, text, 2)], schema), bits=16).collect()
    assert [(r.text, r.n_removed_) for r in rows] == [(text, 0)] * 2


def test_rows_that_share_an_id_are_one_place(spark):
    text, other = " ".join(map(str, range(25))), " ".join(map(str, range(50, 90)))
    rows = [(1, text), (2, text), (2, other), (3, other), (3, other), (1, text)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), bits=16).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (1, 0), (2, 0), (2, 25), (3, 40), (3, 40)]


def test_hashing_a_batch_takes_little_memory_beside_it():
    texts = [" ".join(f"w{i * k % 9973}" for i in range(2000)) for k in range(1, 701)]
    batch = pa.record_batch({"text": texts})
    tracemalloc.start()
    try:
        for part in slices(batch, "text"):
            hash_words(part.column("text")).ngrams(20)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert batch.nbytes > 7 << 20
    assert peak < 16 << 20
