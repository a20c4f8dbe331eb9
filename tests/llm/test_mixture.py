"""Mixing to weights against a plain calculation of the budgets."""

import random

import pytest
from pyspark.sql import functions as F

from eventworks.llm.jobs import MIX_WEIGHTS, mix_levels
from eventworks.llm.mixture import leaf_budgets, mix, repeat_copies


def share(given: float, nodes: dict) -> dict:
    """Give by weight; what is over a node's room goes to the others."""
    out, left = {}, dict(nodes)
    while left:
        total = sum(w for w, _ in left.values())
        full = {k: room for k, (w, room) in left.items() if room <= given * w / total}
        if not full:
            return out | {k: given * w / total for k, (w, _) in left.items()}
        out |= full
        given -= sum(full.values())
        left = {k: v for k, v in left.items() if k not in full}
    return out


@pytest.mark.parametrize("budget", [0.3, 1.0, 1.9, 5.0])
def test_budgets_go_to_siblings_first(spark, budget):
    rnd = random.Random(3)
    leaves = {(a, b): rnd.choice([0, 1, 10, 200, 3000]) for a in "xyz" for b in "1234"}
    weights = {"a": {"x": 5, "y": 0.5}, "b": {"2": 3, "4": 0}}
    rows = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "a string, b string, tokens bigint")
    got = {(r.a, r.b): r.budget for r in leaf_budgets(rows, ["a", "b"], weights, budget, 2).collect()}
    room = {k: 2.0 * v for k, v in leaves.items() if v and k[1] != "4"}
    top = share(budget * sum(leaves.values()), {a: (weights["a"].get(a, 1), sum(v for k, v in room.items() if k[0] == a)) for a in "xyz"})
    want = dict.fromkeys(leaves, 0.0)
    for a, given in top.items():
        want |= share(given, {k: (weights["b"].get(k[1], 1), v) for k, v in room.items() if k[0] == a})
    assert got == pytest.approx(want)


def test_documents_follow_the_budget(spark):
    rnd = random.Random(4)
    rows = [(i, " ".join(["w"] * rnd.randrange(0, 30)), rnd.choice(["en", "en", "en", "fr", None]), "c") for i in range(900)] + [(5000, None, "fr", "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, copies string").repartition(7)
    tokens = F.coalesce(F.size(F.expr("filter(split(text, ' '), x -> x != '')")), F.lit(0))
    got = mix(docs, {"lang": F.col("lang")}, {"lang": {"en": 1, "fr": 2, "?": 1}}, budget=1.0, epochs=2)
    assert got.columns == [*docs.columns, "copies_"]
    all_tokens = docs.agg(F.sum(F.greatest(tokens, F.lit(0)))).first()[0]
    taken = {r[0]: r[1] for r in got.groupBy("lang").agg(F.sum(tokens * F.col("copies_"))).collect()}
    own = {r[0]: r[1] for r in docs.where("text is not null").groupBy("lang").agg(F.sum(tokens)).collect()}
    want = share(all_tokens, {k: (2 if k == "fr" else 1, 2.0 * own[k]) for k in own})
    for k in own:
        assert abs(taken[k] - want[k]) <= 15  # half of the longest text
    assert repeat_copies(got).count() == got.agg(F.sum("copies_")).first()[0]
    assert sorted(got.collect()) == sorted(mix(docs.repartition(3), {"lang": F.col("lang")}, {"lang": {"en": 1, "fr": 2, "?": 1}}, 1.0, 2).collect())
    assert mix(docs.limit(0), {"lang": F.col("lang")}, {}).count() == 0


def test_a_long_document_ends_its_leaf_only_if_it_must(spark):
    """One document as long as all others: it is taken or left as a whole,
    and what is taken stays within half of it."""
    docs = spark.createDataFrame([(i, "w " * (1000 if i == 7 else 10), "x") for i in range(101)], "doc_id bigint, text string, lang string")
    for seed in range(6):
        got = mix(docs, {"lang": F.col("lang")}, {}, budget=0.6, seed=seed).collect()
        assert abs(sum(len(r.text) // 2 * r.copies for r in got) - 1200) <= 500
    alone = docs.where("doc_id = 7")
    assert mix(alone, {"lang": F.col("lang")}, {}, budget=0.9).count() == 1


def test_target_shares_hold_beside_other_languages(spark):
    langs = ["en"] * 6 + ["de", "de", "fr", "fr", "es", "es", None, None, "it", "pt", "", "nl"]
    docs = spark.createDataFrame([(i, "w " * 10, langs[i % 18], "web") for i in range(3600)], "doc_id bigint, text string, lang string, source string")
    got = {r[0]: r[1] for r in mix(docs, mix_levels(), MIX_WEIGHTS).groupBy("lang").agg(F.sum("copies")).collect()}
    total = sum(got.values())
    for lang, share_ in (("en", 0.5), ("de", 0.2), ("fr", 0.2), ("es", 0.1)):
        assert got[lang] / total == pytest.approx(share_, abs=0.01)
