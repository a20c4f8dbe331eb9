"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from eventworks.llm import spelling_forms as S


def near(a: str, b: str) -> bool:
    """One character inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    return a != b and len(b) - len(a) < 2 and any(a[:i] + a[i + (len(a) == len(b)):] == b[:i] + b[i + 1:] for i in range(len(b)))


def expected(occurrences: list[str]) -> list[tuple]:
    n = {w: c for w, c in Counter(w for w in occurrences if w and len(w) >= 7).items() if c >= 2}
    around = {w: sorted((v for v in n if near(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] for w, v in around.items() if v and n[v[0]] >= 10 * n[w]}
    rows = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n[w], len(around[w]), n.get(form.get(w))))
    return sorted(rows)


def made_up_words(seed: int) -> list[str]:
    """Words, misspelt again and again, with runs of equal letters."""
    rnd = random.Random(seed)
    letters = "abé" if seed % 2 else "abcdefghijklmnopqrstuvwxyzàÿ"
    words = ["".join(rnd.choice(letters) for _ in range(rnd.randrange(6, 14))) for _ in range(60)] + ["a" * k for k in range(5, 12)]
    for _ in range(400):
        w = rnd.choice(words)
        i = rnd.randrange(len(w) + 1)
        words.append(w[:i] + rnd.choice(["", rnd.choice(letters)]) + w[i + rnd.randrange(2):])
    return [w for w in words for _ in range(int(rnd.paretovariate(0.4)) % 3000)]


@pytest.mark.parametrize("size", [20_000, 20])
def test_same_groups_as_comparing_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(S, "INDEX_WORDS", size)
    for seed in (1, 2):
        words = made_up_words(seed) + [None, "", "é"] * 2
        rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
        want = expected(words)
        assert sorted(map(tuple, S.spelling_forms(rows).collect())) == want
        assert any(r[2] != (r[1] or r[0]) for r in want)


def test_runs_of_letters(spark):
    docs = [(1, "Naïveté ABCDEFGH-shorter x" + "É" * 7), (2, None), (3, ""), (4, "straße1abcdefg×÷")]
    rows = S.letter_runs(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert sorted(map(tuple, rows)) == [(1, "abcdefgh"), (1, "naïveté"), (1, "shorter"), (1, "x" + "É" * 7), (4, "abcdefg×÷")]


def test_long_words_and_an_empty_table(spark):
    long = "ab" * 100_000
    rows = spark.createDataFrame([(w,) for w in [long] * 20 + [long + "b"] * 2 + ["c" + long[:-9]] * 2], "word string")
    got = {len(r.word): (r.n_near, r.form == long) for r in S.spelling_forms(rows).collect()}
    assert got == {200_000: (1, False), 200_001: (1, True), 199_992: (0, False)}
    assert S.spelling_forms(spark.createDataFrame([], "word string")).count() == 0
