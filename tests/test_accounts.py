"""User overview, erasure and profile audit against plain loops."""

import os
from collections import Counter, defaultdict

import pytest

from eventworks.operators import accounts
from eventworks.operators import logs as ops
from eventworks.plans import account_jobs as AJ
from eventworks.plans import friend_jobs as FJ
from eventworks.plans import log_jobs as LJ
from eventworks.plans import topic_jobs as TJ
from eventworks.sources.tables import current_version, read_table
from tests.helpers import bag


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_overview(spark, folder, scratch):
    starts = {r.uid: (r.starts, r.last_ms) for r in LJ.user_first_last_start(spark, folder).collect()}
    friends = defaultdict(list)
    for r in FJ.friend_table(spark, folder).collect():
        if r.family == "friends":
            friends[r.row_key].append(r.qualifier)
    blank = lambda x: x is None or all(c <= " " for c in x)
    want = Counter((r.user_id, r.uid, r.uid if blank(r.username) else r.username, "unknown" if blank(r.channel) else r.channel,
                    *starts.get(r.uid, (0, None)), len(friends[r.uid]), sum(q in starts for q in friends[r.uid]))
                   for r in read_table(spark, folder, "app_users").collect())
    root = os.path.join(scratch, "overview")
    assert bag(AJ.user_overview_build(spark, folder, root)) == want
    AJ.user_overview_build(spark, folder, root)
    assert bag(current_version(spark, root)) == want


def test_erasure(spark, folder, scratch):
    latest = {}
    for r in TJ.messages(spark, folder).where("topic = 'user_profile' and key is not null").collect():
        per = latest.setdefault(bytes(r.key), {})
        if r.partition not in per or per[r.partition].offset < r.offset:
            per[r.partition] = r
    gone = {k.decode("utf-8", "replace") for k, per in latest.items()
            if max(per.values(), key=lambda r: (r.timestamp, r.partition)).value is None}
    clean = ops.log_clean_with(LJ.raw_events(spark, folder), ("uid",)).collect()
    cells, users = FJ.friend_table(spark, folder).collect(), read_table(spark, folder, "app_users").collect()
    want = {u: [0, 0, 0] for u in gone}
    for r in clean:
        if r.uid in gone:
            want[r.uid][0] += 1
    for r in cells:
        for u in {r.row_key, r.qualifier} & gone:
            want[u][1] += 1
    for r in users:
        if r.uid in gone:
            want[r.uid][2] += 1
    root = os.path.join(scratch, "erased")
    assert {r.uid: [r.starts, r.cells, r.accounts] for r in AJ.user_erasure(spark, folder, root).collect()} == want
    left = {s: AJ.read_erased(spark, root, s) for s in ("starts", "cells", "accounts")}
    assert left["starts"].columns == list(ops.CLEAN_COLUMNS)
    assert left["starts"].count() == sum(r.uid not in gone for r in clean)
    assert bag(left["cells"]) == Counter(tuple(r) for r in cells if not {r.row_key, r.qualifier} & gone)
    assert bag(left["accounts"]) == Counter(tuple(r) for r in users if r.uid not in gone)


def test_erasing_again_removes_nothing(spark, scratch):
    users = spark.createDataFrame([("a",), ("b",), ("nobody",)], "uid string")
    rows = spark.createDataFrame([("a", "b"), ("a", "a"), ("c", "a"), ("c", None), (None, None), ("A", "c")], "x string, y string")
    receipt = AJ.erase_users(users, {"links": (rows, ["x", "y"])}, scratch)
    assert sorted(map(tuple, receipt.collect())) == [("a", 3), ("b", 1), ("nobody", 0)]
    left = current_version(spark, f"{scratch}/links")
    assert bag(left) == Counter([("c", None), (None, None), ("A", "c")])
    again = AJ.erase_users(users, {"links": (left, ["x", "y"])}, f"{scratch}/again")
    assert {r.links for r in again.collect()} == {0}


def test_audit(spark, folder):
    published = {r.uid: (r.user_id, r.username) for r in TJ.profile_latest(spark, folder).collect()}
    expected = {r.uid: (r.user_id, r.username) for r in read_table(spark, folder, "app_users").collect()
                if r.username is not None and -2**31 <= r.user_id < 2**31}
    want = Counter()
    for u in expected.keys() | published.keys():
        a, b = expected.get(u), published.get(u)
        if a != b:
            want[u, "missing" if b is None else "extra" if a is None else "differs", a and a[1], b and b[1]] += 1
    assert bag(AJ.profile_topic_audit(spark, folder)) == want


def test_names_compare_exactly(spark):
    schema = "uid string, user_id bigint, username string"
    table = [("same", 1, ""), ("case", 2, "Ann"), ("space", 3, "Bo "), ("accent", 4, "\u00e9"), ("id", 5, "x"), ("gone", 6, "")]
    topic = [("same", 1, ""), ("case", 2, "ann"), ("space", 3, "Bo"), ("accent", 4, "e\u0301"), ("id", 50, "x"), ("new", 7, "")]
    got = accounts.compare_profiles(spark.createDataFrame(table, schema), spark.createDataFrame(topic, schema))
    assert bag(got) == Counter([("case", "differs", "Ann", "ann"), ("space", "differs", "Bo ", "Bo"), ("accent", "differs", "\u00e9", "e\u0301"),
                                ("id", "differs", "x", "x"), ("gone", "missing", "", None), ("new", "extra", None, "")])
