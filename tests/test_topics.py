import hashlib
import os
import struct
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventworks.functions import frames as FR
from eventworks.operators import topics as T
from eventworks.plans import topic_jobs as TJ
from eventworks.sources import topics as store
from eventworks.sources.tables import MESSAGE_SCHEMA

# A small made-up log: one topic, two partitions, retries, transactions,
# a null key and a null value.
EDGE = [
    (0, 0, "a", "v1", 100, 1, 0, None),
    (0, 1, "b", "v2", 300, 1, 1, None),
    (0, 2, "b", "v2", 300, 1, 1, None),
    (0, 3, "a", "v3", 200, 2, 0, "T1"),
    (0, 4, "c", "v4", 400, 3, 0, "T2"),
    (0, 5, "c", "v5", 500, 4, 0, "T3"),
    (0, 6, "b", None, 600, 1, 2, None),
    (1, 0, None, "v6", 150, 1, 0, None),
]


def ts(sec):
    return datetime.fromtimestamp(sec, tz=timezone.utc)


@pytest.fixture(scope="module")
def msgs(spark):
    rows = [(k.encode() if k else None, v.encode() if v else None, "t", p, o, ts(t), pid, seq, txn)
            for p, o, k, v, t, pid, seq, txn in EDGE]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


@pytest.fixture(scope="module")
def txns(spark):
    return spark.createDataFrame([("T1", "committed"), ("T2", "aborted"), ("T3", "open")],
                                 "txn_id string, status string")


def ids(df):
    out = defaultdict(set)
    for r in df.select("partition", "offset").collect():
        out[r["partition"]].add(r["offset"])
    return {p: sorted(v) for p, v in out.items()}


def test_bounds_and_time_lookup(msgs):
    b = {r["partition"]: (r["begin_offset"], r["end_offset"]) for r in T.offset_bounds(msgs).collect()}
    assert b == {0: (0, 7), 1: (0, 1)}
    t = {r["partition"]: r["offset"] for r in T.offset_for_time(msgs, F.lit(ts(200))).collect()}
    assert t == {0: 1, 1: None}


def test_dedup_committed_compact(msgs, txns):
    assert ids(T.first_copies(msgs)) == {0: [0, 1, 3, 4, 5, 6], 1: [0]}
    assert ids(T.first_copies(T.first_copies(msgs))) == ids(T.first_copies(msgs))
    assert ids(T.read_committed(msgs, txns)) == {0: [0, 1, 2, 3], 1: [0]}
    assert ids(T.compact_ids(msgs)) == {0: [3, 5, 6]}


def test_retention(spark, msgs):
    cfg = spark.createDataFrame(
        [("t", "delete", 1000 * (600 - 300), None, None, None, None)],
        "topic string, cleanup_policy string, retention_ms long, retention_minutes int, "
        "retention_hours int, retention_bytes long, min_compaction_lag_ms long")
    kept = T.retain_time(msgs, cfg, F.lit(ts(600)))
    assert ids(kept) == {0: [1, 2, 4, 5, 6]}
    sized = cfg.withColumn("retention_bytes", F.lit(7).cast("long"))
    assert ids(T.retain_size(msgs, sized, width=2)) == {0: [4, 5, 6], 1: [0]}
    assert ids(T.retain_size(msgs, sized)) == {0: [4, 5, 6], 1: [0]}


def test_resume_policies(spark, msgs):
    offs = spark.createDataFrame([("g", "t", 0, 5, ts(1))],
                                 "group_id string, topic string, partition int, next_offset long, committed_at timestamp")
    assert ids(T.resume(msgs, offs, "g", ["t"], "earliest")) == {0: [5, 6], 1: [0]}
    assert ids(T.resume(msgs, offs, "g", ["t"], "latest")) == {0: [5, 6]}
    with pytest.raises(Exception):
        T.resume(msgs, offs, "g", ["t"], "none").collect()


def frame(uid, name):
    if name is None or not -2**31 <= uid < 2**31:
        return None
    b = name.encode("utf-8")
    return struct.pack(">iI", uid, len(b)) + b


def test_frames_round_trip(spark):
    rows = [(1, "ab"), (-1, ""), (258, "é"), (1, None), (2**31, "x"), (-2**31, "最长的名字" * 50)]
    df = spark.createDataFrame(rows, "user_id long, name string")
    enc = df.select("user_id", "name", FR.encode_frame(F.col("user_id"), F.col("name")).alias("v"))
    for r in enc.collect():
        want = frame(r["user_id"], r["name"])
        assert (bytes(r["v"]) if r["v"] is not None else None) == want
    assert bytes(enc.where("user_id = 1 and name = 'ab'").first()["v"]).hex() == "000000010000000261" "62"
    dec = enc.select("user_id", "name", FR.frame_user_id(F.col("v")).alias("u"), FR.frame_name(F.col("v")).alias("n"))
    for r in dec.collect():
        if frame(r["user_id"], r["name"]) is not None:
            assert (r["u"], r["n"]) == (r["user_id"], r["name"])
        else:
            assert (r["u"], r["n"]) == (None, None)


def test_bad_frames_decode_to_null(spark):
    # Made-up corrupt frames: short, wrong length, invalid UTF-8.
    vals = [b"\x00\x00", struct.pack(">iI", 5, 3) + b"ab", struct.pack(">iI", 5, 1) + b"\xff", None]
    df = spark.createDataFrame([(v,) for v in vals], "v binary")
    got = [(r["u"], r["n"]) for r in df.select(FR.frame_user_id(F.col("v")).alias("u"),
                                              FR.frame_name(F.col("v")).alias("n")).collect()]
    assert got == [(None, None), (None, None), (5, "�"), (None, None)]


def test_route_matches_md5(spark, sf001):
    out = TJ.topic_route(spark, sf001).collect()
    keys = {(r["partition"], r["offset"]): r for r in TJ.messages(spark, sf001).where("topic = 'app_start_raw'").collect()}
    for r in out:
        k = keys[(r["partition"], r["offset"])]["key"]
        if k is None:
            assert r["new_partition"] == r["offset"] % 6
        else:
            h = int.from_bytes(hashlib.md5(bytes(k)).digest()[:4], "big", signed=True)
            assert r["new_partition"] == h % 6


def test_route_custom_rejects_out_of_range(spark, sf001):
    with pytest.raises(Exception):
        TJ.topic_route_custom(spark, sf001, rule=lambda d: F.lit(3), n=3).collect()
    with pytest.raises(Exception):
        TJ.topic_route_custom(spark, sf001, rule=lambda d: F.lit(None).cast("int"), n=3).collect()
    assert {r["new_partition"] for r in TJ.topic_route_custom(spark, sf001).collect()} == {0}


def test_assign_offsets_brute_force(spark, sf001):
    users = [(r["user_id"], r["uid"]) for r in spark.read.parquet(f"{sf001}/app_users.parquet").collect()]
    profile = TJ.messages(spark, sf001).where("topic = 'user_profile'")
    ends = {r["partition"]: r["end_offset"] for r in T.offset_bounds(profile).collect()}
    want = {}
    per = defaultdict(list)
    for uid_n, uid in users:
        h = int.from_bytes(hashlib.md5(uid.encode()).digest()[:4], "big", signed=True)
        per[h % 4].append(uid_n)
    for p, us in per.items():
        for i, u in enumerate(sorted(us)):
            want[u] = (p, ends.get(p, 0) + i)
    got = {r["user_id"]: (r["partition"], r["offset"]) for r in TJ.topic_assign_offsets(spark, sf001).collect()}
    assert got == want


def test_ordering_ranges_match_plain_window(spark, sf001):
    from pyspark.sql import Window
    from eventworks.operators import ordering
    m = TJ.messages(spark, sf001).select("topic", "partition", "offset", "key", "value")
    small = ordering.position(m, ["topic", "partition"], "offset", "pos", width=7)
    w = Window.partitionBy("topic", "partition").orderBy("offset")
    plain = m.withColumn("pos", F.row_number().over(w) - 1)
    a = {(r["topic"], r["partition"], r["offset"]): r["pos"] for r in small.collect()}
    b = {(r["topic"], r["partition"], r["offset"]): r["pos"] for r in plain.collect()}
    assert a == b


def test_topic_write_spreads_evenly(spark, sf001, scratch):
    out = TJ.topic_write(spark, sf001, os.path.join(scratch, "store")).collect()
    n = spark.read.parquet(f"{sf001}/app_logs.parquet").count()
    assert len(out) == n
    sizes = Counter(r["partition"] for r in out)
    assert set(sizes) == {0, 1, 2} and max(sizes.values()) - min(sizes.values()) <= 1
    for p in sizes:
        assert sorted(r["offset"] for r in out if r["partition"] == p) == list(range(sizes[p]))
    bodies = Counter(r["body"] for r in spark.read.parquet(f"{sf001}/app_logs.parquet").collect())
    assert Counter(bytes(r["value"]).decode("utf-8") for r in out) == bodies


def test_lines_are_written_by_the_tasks_that_read_them(spark, scratch):
    path = os.path.join(scratch, "store")
    lines = spark.range(0, 4000, 1, 16).selectExpr("string(id) AS body")
    for _ in range(2):
        TJ.write_lines(lines, path, "t", 3)
    files = [f for f in os.listdir(os.path.join(path, "topic=t")) if f.endswith(".parquet")]
    assert len(files) == 32
    got = spark.read.parquet(path).groupBy("partition").agg(F.countDistinct("offset"), F.max("offset")).collect()
    assert sorted(map(tuple, got)) == [(0, 2668, 2667), (1, 2666, 2665), (2, 2666, 2665)]


def test_publish_profiles_append_continues(spark, sf001, scratch):
    path = os.path.join(scratch, "store")
    users = spark.read.parquet(f"{sf001}/app_users.parquet")
    TJ.publish_profiles(users, path, "user_profile_v2", 4)
    TJ.publish_profiles(users, path, "user_profile_v2", 4)
    recs = store.read_store(spark, path).collect()
    assert len(recs) == 2 * users.count()
    per = defaultdict(list)
    for r in recs:
        per[r["partition"]].append(r["offset"])
    for p, offs in per.items():
        assert sorted(offs) == list(range(len(offs)))


def test_approximate_reports_within_bounds(spark, sf001):
    m = TJ.messages(spark, sf001)
    exact = {(r["topic"], r["partition"]): r["d"] for r in
             m.groupBy("topic", "partition").agg(F.count_distinct("key").alias("d")).collect()}
    for r in TJ.topic_distinct_keys_approx(spark, sf001).collect():
        e = exact[(r["topic"], r["partition"])]
        assert abs(r["distinct_keys"] - e) <= (0.05 * e if e > 1000 else max(0.1 * e, 2))
    n = {r["topic"]: r["count"] for r in m.groupBy("topic").count().collect()}
    counts = {(r["topic"], bytes(r["key"])): r["count"] for r in
              m.where("key is not null").groupBy("topic", "key").count().collect()}
    hh = {(r["topic"], bytes(r["key"])): r["records_est"] for r in TJ.topic_key_heavy_hitters(spark, sf001).collect()}
    for (t, k), c in counts.items():
        if c >= 0.01 * n[t]:
            assert (t, k) in hh and abs(hh[(t, k)] - c) <= 0.001 * n[t]
        if c < 0.009 * n[t]:
            assert (t, k) not in hh


def test_profile_snapshot_brute_force(spark, sf001):
    rows = TJ.messages(spark, sf001).where("topic = 'user_profile' and key is not null").collect()
    cut = datetime(2024, 3, 15)
    best = {}
    for r in rows:
        if r["timestamp"] > cut:
            continue
        k = bytes(r["key"])
        per = best.setdefault(k, {})
        cur = per.get(r["partition"])
        if cur is None or r["offset"] > cur["offset"]:
            per[r["partition"]] = r
    want = {}
    for k, per in best.items():
        r = max(per.values(), key=lambda x: (x["timestamp"], x["partition"]))
        v = bytes(r["value"]) if r["value"] is not None else None
        if v is None or len(v) < 8 or len(v) != 8 + struct.unpack(">I", v[4:8])[0]:
            continue
        want[k.decode("utf-8", "replace")] = (struct.unpack(">i", v[:4])[0],
                                              v[8:].decode("utf-8", "replace"), r["partition"], r["offset"])
    got = {r["uid"]: (r["user_id"], r["username"], r["partition"], r["offset"])
           for r in TJ.topic_snapshot_at_time(spark, sf001).collect()}
    assert got == want


def test_housekeeping_is_the_intersection_of_rules(spark, sf001, scratch):
    out = TJ.topic_housekeeping(spark, sf001, path=os.path.join(scratch, "kept"))
    got = {(r["topic"], r["partition"], r["offset"]) for r in out.collect()}
    cfg = {r["topic"]: r["cleanup_policy"] for r in spark.read.parquet(f"{sf001}/topic_configs.parquet").collect()}
    t = {tuple(r) for r in TJ.topic_retain_time(spark, sf001).collect()}
    s = {tuple(r) for r in TJ.topic_retain_size(spark, sf001).collect()}
    o = {tuple(r) for r in TJ.topic_retain_offset(spark, sf001).collect()}
    c = {tuple(r) for r in TJ.topic_compact(spark, sf001).collect()}
    allm = {(r["topic"], r["partition"], r["offset"]) for r in TJ.messages(spark, sf001).collect()}
    want = set()
    for i in allm:
        pol = cfg.get(i[0])
        keep = i in o
        if pol == "compact":
            keep = keep and i in c
        elif pol == "delete":
            keep = keep and i in t and i in s
        if keep:
            want.add(i)
    assert got == want


def test_replay_one_writer_per_partition_in_offset_order(spark, sf001):
    df = TJ.topic_replay_ordered(spark, sf001).withColumn("_task", F.spark_partition_id())
    rows = df.collect()
    owners = defaultdict(set)
    seen = defaultdict(list)
    for r in rows:
        owners[(r["topic"], r["partition"])].add(r["_task"])
        seen[(r["_task"], r["topic"], r["partition"])].append(r["offset"])
    assert all(len(t) == 1 for t in owners.values())
    assert all(offs == sorted(offs) for offs in seen.values())
    assert len(rows) == TJ.messages(spark, sf001).where("topic = 'app_start_raw'").count()


def test_offset_gaps_small_ranges(spark, msgs):
    from eventworks.operators import ordering
    rows = [("t", 0, o) for o in [0, 1, 2, 5, 6, 9, 30, 31]] + [("t", 1, o) for o in [3, 4]]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    for width in (2, 3, 1000):
        nxt = {(r["partition"], r["offset"]): r["n"] for r in
               ordering.next_in_group(df, ["topic", "partition"], "offset", "n", width).collect()}
        assert nxt[(0, 2)] == 5 and nxt[(0, 9)] == 30 and nxt[(0, 31)] is None and nxt[(1, 3)] == 4
    gaps = sorted((r["gap_start"], r["gap_end"], r["missing"]) for r in T.offset_gaps(df, width=4).collect())
    assert gaps == [(3, 5, 2), (7, 9, 2), (10, 30, 20)]


def test_left_join_nullable_matches_plain_join(spark):
    from eventworks.operators.joins import left_join_nullable
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, None), (5, "zz")], "id int, k string")
    right = spark.createDataFrame([("a", 10), ("b", 20), ("c", 30)], "k string, v int")
    got = {(r["id"], r["k"], r["v"]) for r in left_join_nullable(left, right, "k", ["id"]).collect()}
    assert got == {(1, "a", 10), (2, None, None), (3, "b", 20), (4, None, None), (5, "zz", None)}


def test_route_explicit_then_key_then_round_robin(spark):
    rows = [(b"k1", 0, 7, 2), (b"k1", 1, 8, None), (None, 2, 9, None), (None, 3, 10, 5)]
    df = spark.createDataFrame(rows, "key binary, partition int, offset long, explicit int")
    out = {r["offset"]: r["p"] for r in df.select("offset", T.route(df, 4, explicit=F.col("explicit")).alias("p")).collect()}
    h = int.from_bytes(hashlib.md5(b"k1").digest()[:4], "big", signed=True) % 4
    assert out == {7: 2, 8: h, 9: 9 % 4, 10: 5}


def test_select_topics_by_names_and_whole_pattern(msgs, spark):
    rows = [(None, None, t, 0, 0, ts(1), None, None, None) for t in ["app_start_raw", "app_start_rawx", "xapp_start", "other"]]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    pick = lambda **kw: sorted(r["topic"] for r in T.select_topics(df, **kw).collect())
    assert pick(pattern="app_start_raw") == ["app_start_raw"]
    assert pick(pattern="app_start_.*") == ["app_start_raw", "app_start_rawx"]
    assert pick(names=["other"], pattern="x.*") == ["other", "xapp_start"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_decode_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want = {}
    for r in TJ.messages(spark, d).where("topic = 'user_profile'").collect():
        k = bytes(r["key"]).decode("utf-8", "replace") if r["key"] is not None else None
        v = bytes(r["value"]) if r["value"] is not None else None
        uid = name = None
        if v is not None and len(v) >= 8 and len(v) == 8 + struct.unpack(">I", v[4:8])[0]:
            uid, name = struct.unpack(">i", v[:4])[0], v[8:].decode("utf-8", "replace")
        want[(r["partition"], r["offset"])] = (k, uid, name)
    got = {(r["partition"], r["offset"]): (r["key_text"], r["user_id"], r["username"])
           for r in TJ.records_decode(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_encode_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    users = spark.read.parquet(f"{d}/app_users.parquet").collect()
    want = {r["user_id"]: (r["uid"].encode("utf-8"), frame(r["user_id"], r["username"])) for r in users}
    got = {r["user_id"]: (bytes(r["key"]), bytes(r["value"]) if r["value"] is not None else None)
           for r in TJ.records_encode(spark, d).collect()}
    assert got == want
