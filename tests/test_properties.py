"""Randomized small logs and graphs against plain-Python statements."""

import random
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventworks.operators import cells as C
from eventworks.operators import topics as T
from eventworks.plans import log_jobs as LJ
from eventworks.sources.tables import MESSAGE_SCHEMA

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def random_log(seed, n=300):
    """A made-up message log with gaps, retries, transactions and null keys."""
    rnd = random.Random(seed)
    rows, txns = [], {}
    for p in range(3):
        off = rnd.randint(0, 5)
        for _ in range(n // 3):
            off += rnd.choice([1, 1, 1, 2, 5])
            key = rnd.choice([None, b"a", b"b", b"c", b"d"])
            val = rnd.choice([None, b"x", b"yy", b"zzz"])
            pid = rnd.choice([None, 1, 2])
            seq = rnd.randint(0, 20) if pid else None
            txn = rnd.choice([None, None, "t1", "t2", "t3", "t4"])
            rows.append((key, val, "t", p, off, T0 + timedelta(seconds=rnd.randint(0, 1000)), pid, seq, txn))
    for t in ["t1", "t2", "t3"]:
        txns[t] = rnd.choice(["committed", "aborted", "open"])
    return rows, txns


def by_part(rows):
    parts = defaultdict(list)
    for r in rows:
        parts[r[3]].append(r)
    return {p: sorted(rs, key=lambda r: r[4]) for p, rs in parts.items()}


def ids(df):
    return {(r["partition"], r["offset"]) for r in df.select("partition", "offset").collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_retain_size_and_committed(spark, seed):
    rows, txns = random_log(seed)
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    budget = 40
    cfg = spark.createDataFrame([("t", "delete", None, None, None, budget, None)],
                                "topic string, cleanup_policy string, retention_ms long, retention_minutes int, "
                                "retention_hours int, retention_bytes long, min_compaction_lag_ms long")
    want = set()
    for p, rs in by_part(rows).items():
        total = 0
        for r in reversed(rs):
            total += len(r[0] or b"") + len(r[1] or b"")
            if total <= budget:
                want.add((p, r[4]))
    for width in (3, 16, 1 << 20):
        assert ids(T.retain_size(msgs, cfg, width=width)) == want
    tx = spark.createDataFrame(list(txns.items()), "txn_id string, status string")
    want = set()
    for p, rs in by_part(rows).items():
        state = [("none" if r[8] is None else txns.get(r[8], "open")) for r in rs]
        stop = next((r[4] for r, s in zip(rs, state) if s == "open"), None)
        want |= {(p, r[4]) for r, s in zip(rs, state)
                 if (stop is None or r[4] < stop) and s in ("none", "committed")}
    assert ids(T.read_committed(msgs, tx)) == want


@pytest.mark.parametrize("seed", [4, 5])
def test_compaction_and_dedup_are_idempotent(spark, seed):
    rows, _ = random_log(seed)
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    spare = F.lit(T0 + timedelta(seconds=900))
    once = msgs.join(T.compact_ids(msgs, spare), T.IDS, "left_semi")
    twice = once.join(T.compact_ids(once, spare), T.IDS, "left_semi")
    assert ids(once) == ids(twice)
    d1 = T.first_copies(msgs)
    assert ids(T.first_copies(d1)) == ids(d1)
    gaps = {(r["partition"], r["gap_start"], r["gap_end"]) for r in T.offset_gaps(msgs, width=4).collect()}
    want = set()
    for p, rs in by_part(rows).items():
        offs = sorted({r[4] for r in rs})
        want |= {(p, a + 1, b) for a, b in zip(offs, offs[1:]) if b > a + 1}
    assert gaps == want


@pytest.mark.parametrize("seed", [6, 7])
def test_unfriend_laws_on_random_graphs(spark, seed):
    rnd = random.Random(seed)
    users = [f"u{i}" for i in range(12)]
    links = {(a, b) for a in users for b in users if rnd.random() < 0.3}
    cells = spark.createDataFrame([(a, "friends", b, b) for a, b in sorted(links)],
                                  "row_key string, family string, qualifier string, value string")
    pairs = [(rnd.choice(users), rnd.choice(users)) for _ in range(10)]
    req = spark.createDataFrame([(a, "friends", b) for a, b in pairs], "row_key string, family string, qualifier string")
    rev = spark.createDataFrame([(b, "friends", a) for a, b in pairs], "row_key string, family string, qualifier string")
    got = {(r["row_key"], r["qualifier"]) for r in C.edges_unfriend(cells, req).collect()}
    want = {l for l in links if l not in pairs and (l[1], l[0]) not in pairs}
    assert got == want
    assert {(r["row_key"], r["qualifier"]) for r in C.edges_unfriend(cells, rev).collect()} == want


def test_volume_anomaly_rows_cover_every_dated_line(spark, sf001):
    out = LJ.log_volume_anomalies(spark, sf001)
    rows = out.collect()
    keys = [(r["logtime"], r["host"]) for r in rows]
    assert len(keys) == len(set(keys))
    lines = [r["body"] for r in spark.read.parquet(f"{sf001}/app_logs.parquet").select("body").collect()]
    dated = sum(bool(re.match(r"\ufeff*\d{4}-\d\d-\d\d(?=[ \t\n\x0b\f\r]|\Z)", x)) for x in lines)
    assert sum(r["starts"] + r["rejects"] for r in rows) == dated
    assert all(isinstance(r["anomaly"], bool) for r in rows)


def test_volume_spikes_and_silent_days_are_flagged(spark):
    """Two hosts with about 100 starts a day; the lines are made up."""
    rnd, rows = random.Random(4), []
    for host in ("h1", "h2"):
        for day in range(1, 21):
            n = rnd.randrange(90, 111)
            n = {("h1", 7): 400, ("h2", 12): 0, ("h2", 20): 0}.get((host, day), n)
            mark = "\ufeff" if day % 5 == 0 else ""
            body = f'{mark}2024-03-{day:02d} 10:00:00.000 [main] INFO  app - {{"app_active":{{"time":1710000000000}}}}'
            rows += [(body, {"host": host})] * n
    rows.append(("no date here", {"host": "h1"}))
    events = spark.createDataFrame(rows, "body string, headers map<string,string>")
    got = LJ.volume_anomalies(events).collect()
    assert len(got) == 40
    assert {(r.host, r.logtime) for r in got if r.anomaly} == {("h1", "2024-03-07"), ("h2", "2024-03-12"), ("h2", "2024-03-20")}


def test_housekeeping_and_mutation_batches_are_idempotent(spark, sf001):
    from eventworks.plans import friend_jobs as FJ
    from eventworks.plans import topic_jobs as TJ
    from tests.helpers import bag
    msgs = TJ.messages(spark, sf001)
    cfg = spark.read.parquet(f"{sf001}/topic_configs.parquet")
    starts = spark.read.parquet(f"{sf001}/log_starts.parquet")
    as_of = F.lit(TJ.AS_OF).cast("timestamp")
    once = TJ.maintained_log(msgs, cfg, starts, as_of)
    twice = TJ.maintained_log(once, cfg, starts, as_of)
    assert bag(once.select(*T.IDS)) == bag(twice.select(*T.IDS))
    table = FJ.friend_table(spark, sf001)
    muts = FJ.mutations(spark, sf001)
    applied = C.apply_mutations(table, muts)
    assert bag(C.apply_mutations(applied, muts)) == bag(applied)
