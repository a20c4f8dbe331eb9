import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventworks.operators import cells as C
from eventworks.operators import graph as G
from eventworks.plans import friend_jobs as FJ
from eventworks.streaming import friend_stream
from tests.helpers import bag

SEED = {"uid1": ["uid2", "uid3", "uid4", "uid5"],
        "uid2": ["uid1", "uid3", "uid4", "uid5"],
        "uid3": ["uid1", "uid2", "uid4", "uid5"]}


@pytest.fixture(scope="module")
def seed(spark):
    rows = [(a, "friends", b, b) for a, bs in SEED.items() for b in bs]
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string")


def requests(spark, *pairs):
    return spark.createDataFrame([(a, "friends", b) for a, b in pairs],
                                 "row_key string, family string, qualifier string")


def links(df):
    return {(r["row_key"], r["qualifier"]) for r in df.collect()}


@pytest.mark.parametrize("pairs,removed", [
    ([("uid1", "uid2")], {("uid1", "uid2"), ("uid2", "uid1")}),
    ([("uid1", "uid4")], {("uid1", "uid4")}),
    ([("uid4", "uid1")], {("uid1", "uid4")}),
    ([("uid4", "uid5")], set()),
    ([("uid1", "uid1")], set()),
    ([("uid1", "uid2"), ("uid2", "uid1")], {("uid1", "uid2"), ("uid2", "uid1")}),
])
def test_unfriend_cases(spark, seed, pairs, removed):
    before = links(seed)
    after = links(C.edges_unfriend(seed, requests(spark, *pairs)))
    assert before - after == removed and after <= before
    again = links(C.edges_unfriend(C.edges_unfriend(seed, requests(spark, *pairs)), requests(spark, *pairs)))
    assert again == after


def test_unfriend_then_put_restores_one_direction(spark, seed):
    muts = spark.createDataFrame(
        [(1, "delete", "uid1", "friends", "uid2", None), (2, "put", "uid1", "friends", "uid2", "uid2")],
        "seq long, op string, row_key string, family string, qualifier string, value string")
    after = links(C.apply_mutations(seed, muts))
    assert links(seed) - after == {("uid2", "uid1")}
    assert len(after) == 11


def test_mirror_deletes_and_exists(spark, seed):
    d = requests(spark, ("uid1", "uid2"), ("uid4", "uid1"), ("uid3", "uid3"))
    assert links(C.edges_mirror_deletes(seed, d)) == {("uid2", "uid1"), ("uid1", "uid4")}
    ex = {(r["row_key"], r["qualifier"]): r["exists"] for r in C.cells_exists(seed, d).collect()}
    assert ex == {("uid1", "uid2"): True, ("uid4", "uid1"): False, ("uid3", "uid3"): False}


def test_table_build_refuses_existing(spark, sf001, scratch):
    path = os.path.join(scratch, "friends")
    built = FJ.friend_table_build(spark, sf001, path)
    assert built.count() == FJ.friend_table(spark, sf001).count()
    with pytest.raises(Exception):
        FJ.friend_table_build(spark, sf001, path)


def test_rows_round_trip(spark, sf001):
    table = FJ.friend_table(spark, sf001)
    assert bag(C.rows_to_cells(C.rows_by_key(table))) == bag(table)
    wide = {(r["row_key"], r["family"]): (r["cells"], r["n_cells"]) for r in C.cells_to_rows(table).collect()}
    for r in table.collect():
        cells, n = wide[(r["row_key"], r["family"])]
        assert cells[r["qualifier"]] == r["value"] and n == len(cells)


def _edges(spark, folder):
    return G.edges_of(FJ.friend_table(spark, folder))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_root, folder):
    e = _edges(spark, os.path.join(data_root, folder))
    pairs = [(r["src"], r["dst"]) for r in e.collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    want = {x: min(ms) for ms in members.values() for x in ms}
    got = {r["uid"]: r["component"] for r in G.connected_components(e).collect()}
    assert got == want


def test_components_long_chain(spark):
    # A made-up path graph whose diameter forces many propagation rounds.
    n = 200
    rows = [(f"u{i:04d}", f"u{i + 1:04d}") for i in range(n)]
    e = spark.createDataFrame(rows, "src string, dst string")
    got = {r["component"] for r in G.connected_components(e).collect()}
    assert got == {"u0000"}


def test_pagerank_matches_dense_solution(spark, sf001):
    e = _edges(spark, sf001)
    pairs = [(r["src"], r["dst"]) for r in e.collect() if r["src"] != r["dst"]]
    nodes = sorted({r["src"] for r in e.collect()} | {r["dst"] for r in e.collect()})
    idx = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(list)
    for a, b in pairs:
        out[a].append(b)
    m = np.zeros((n, n))
    for a, bs in out.items():
        for b in bs:
            m[idx[b], idx[a]] += 1.0 / len(bs)
    dangling = np.array([0.0 if out.get(u) else 1.0 for u in nodes])
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        r = 0.15 / n + 0.85 * (m @ r + dangling @ r / n)
    got = {row["uid"]: row["rank"] for row in G.pagerank(e).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for u in nodes:
        assert abs(got[u] - r[idx[u]]) <= 1e-3 * r[idx[u]]


def test_stream_apply_with_replay_equals_batch(spark, sf001, scratch):
    muts = FJ.mutations(spark, sf001)
    src = os.path.join(scratch, "mutations")
    # The feed split into four files, so the stream sees several batches.
    muts.repartitionByRange(4, "seq").write.parquet(src)
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    friend_stream.apply_stream(spark, src, state, ckpt, max_files_per_trigger=1)
    commits = sorted(os.listdir(os.path.join(ckpt, "commits")))
    last = [c for c in commits if not c.startswith(".")][-1]
    # Forget the last batch's commit, as if the job died right after writing it.
    os.remove(os.path.join(ckpt, "commits", last))
    crc = os.path.join(ckpt, "commits", f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    friend_stream.apply_stream(spark, src, state, ckpt, max_files_per_trigger=1)
    got = friend_stream.current_table(spark, FJ.friend_table(spark, sf001), state)
    assert bag(got) == bag(FJ.friend_mutations_apply(spark, sf001, os.path.join(scratch, "batch")))


@pytest.mark.parametrize("hub_paths", [0, 50, 10 ** 12])
def test_suggestions_exact_with_hubs(spark, sf001, hub_paths):
    from tests.oracle import duck_rows, spark_rows
    e = _edges(spark, sf001)
    got = spark_rows(G.suggestions(e, top=10, hub_paths=hub_paths))
    assert got == duck_rows(sf001, FJ.FRIEND_SUGGESTIONS_SQL)


@pytest.mark.parametrize("at_once", [0, 50, 10 ** 12])
def test_best_candidates_of_users_with_popular_friends(at_once):
    rng = np.random.default_rng(1)
    for n in (5, 60, 900):
        ends = np.minimum(rng.pareto(0.6, (2, n * 6)) * 3, n - 1).astype(int)
        links = sorted({(x, y) for x, y in rng.permutation(n)[ends].T.tolist() if x != y})
        friends = {}
        for x, y in links:
            friends.setdefault(x, set()).add(y)
        want = set()
        for x, own in friends.items():
            common = Counter(c for y in own for c in friends.get(y, ()) if c != x and c not in own)
            want |= {(x, c, s) for c, s in sorted(common.items(), key=lambda cs: (-cs[1], cs[0]))[:10]}
        a, b = np.array(links).T
        got = list(zip(*(v.tolist() for v in G.best_candidates(a, b, a, b, 10, at_once)), strict=True))
        assert len(got) == len(want) and set(got) == want


def test_suggestions_in_several_blocks(spark, sf001, monkeypatch):
    from tests.oracle import duck_rows, spark_rows
    monkeypatch.setattr(G, "BLOCK_LINKS", 2000)
    monkeypatch.setattr(G, "USER_BLOCKS", 3)
    assert spark_rows(G.suggestions(_edges(spark, sf001))) == duck_rows(sf001, FJ.FRIEND_SUGGESTIONS_SQL)
