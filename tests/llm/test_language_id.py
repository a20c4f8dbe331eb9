"""Language identification by its accuracy on texts it hasn't learned from."""

import random

from eventworks.llm.language_id import identify, train

# Made-up syllables stand for the languages.
SYLLABLES = {"aa": "ka lo mi tu re".split(), "bb": "schn üb erg ung icht".split(), "cc": "жи но ра ста".split()}


def made_up(n: int, seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    text = lambda k: " ".join("".join(rnd.choices(SYLLABLES[k], k=rnd.randrange(1, 4))) for _ in range(rnd.randrange(3, 60)))
    return [(i, text(k), k) for i in range(n) for k in [rnd.choice(sorted(SYLLABLES))]]


def test_unseen_texts_and_odd_rows(spark):
    schema = "doc_id bigint, text string, lang string"
    model = train(spark.createDataFrame([*made_up(400, 1), (900, None, "aa"), (901, "12", "zz"), (902, "ka lo", None)], schema))
    assert model.languages == ["aa", "bb", "cc"]
    rows = spark.createDataFrame([*made_up(300, 2), (900, None, None), (901, "", "x"), (902, "12 !?\n", "y"), (903, "ka" * 1_500_000, "aa")],
                                 "doc_id bigint, text string, score string")
    got = identify(rows, model)
    assert got.columns == ["doc_id", "text", "score", "lang_pred", "score_", "accepted"]
    got = got.collect()
    known = [r for r in got if r.doc_id < 300 or r.doc_id == 903]
    assert sum(r.lang_pred == r.score for r in known) >= 0.98 * len(known)
    assert sum(r.accepted for r in known) >= 0.97 * len(known) and all(0 < r.score_ <= 1 for r in known)
    assert {(r.lang_pred, r.score_, r.accepted) for r in got if 900 <= r.doc_id < 903} == {("und", 0.0, False)}


def test_a_text_counts_alone(spark):
    """The same score beside any neighbour: all rows are in one batch."""
    schema = "doc_id bigint, text string, lang string"
    model = train(spark.createDataFrame(made_up(400, 1), schema))
    short = ["ka", "lo m", "üb", "ж", "t", "ka lo mi"]
    alone = {t: identify(spark.createDataFrame([(1, t, None)], schema), model).first() for t in short}
    texts = [x for t in short for n in [*short, "ergung", "ра", ""] for x in (t, n)]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], schema).coalesce(1)
    for r in identify(rows, model).where("text <> ''").collect():
        if r.text in alone:
            assert r.lang_pred == alone[r.text].lang_pred and abs(r.score - alone[r.text].score) < 1e-9


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ka lo", None)], "doc_id bigint, text string, lang string")
    assert [r.lang_pred for r in identify(docs, train(docs)).collect()] == ["und"]
    assert identify(docs.limit(0), train(docs.limit(0))).count() == 0
