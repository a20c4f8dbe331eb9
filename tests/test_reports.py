"""Log reports against plain-Python recomputation over whole tables."""

import os
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventworks.functions.text import fill_blank, is_blank, nvl_blank, register_nvl_blank
from eventworks.plans import log_jobs as J
from tests import brute_logs as B

CLOCK = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}")


@pytest.fixture(scope="module")
def lines(spark, sf001):
    rows = J.raw_events(spark, sf001).collect()
    return [(r["body"], r["headers"]) for r in rows]


def test_late_lines(spark, sf001, lines):
    want = Counter()
    for body, _ in lines:
        reason, logtime, _, ms = B.classify(body)
        if reason is None:
            day = B.event_date(ms)
            if day is None or day != logtime:
                want[(logtime, day)] += 1
    got = {(r["logtime"], r["event_date"]): r["lines"] for r in J.log_late_lines(spark, sf001).collect()}
    assert got == dict(want)


def test_user_first_last(spark, sf001, lines):
    acc = defaultdict(lambda: [0, None, None, set()])
    for body, _ in lines:
        reason, logtime, payload, ms = B.classify(body)
        if reason is None:
            uid = B.attr_text(payload, "uid")
            if uid is None:
                continue
            a = acc[uid]
            a[0] += 1
            a[1] = ms if a[1] is None else min(a[1], ms)
            a[2] = ms if a[2] is None else max(a[2], ms)
            a[3].add(logtime)
    got = {r["uid"]: (r["starts"], r["first_ms"], r["last_ms"], r["log_days"])
           for r in J.user_first_last_start(spark, sf001).collect()}
    assert got == {u: (a[0], a[1], a[2], len(a[3])) for u, a in acc.items()}


def test_reject_summary(spark, sf001, lines):
    want = Counter()
    for body, headers in lines:
        reason = B.classify(body)[0]
        if reason:
            want[((headers or {}).get("host"), reason)] += 1
    got = {(r["host"], r["reason"]): r["lines"] for r in J.log_reject_summary(spark, sf001).collect()}
    assert got == dict(want)


def test_delay_quantiles_rank_error(spark, sf001, lines):
    delays = defaultdict(list)
    for body, _ in lines:
        reason, logtime, _, ms = B.classify(body)
        if reason is not None:
            continue
        toks = B.SPLIT.split(body)
        text = f"{toks[0]} {toks[1]}" if len(toks) > 1 else ""
        if not CLOCK.fullmatch(text):
            continue
        try:
            t = datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=timezone.utc)
        except ValueError:
            continue
        clock_ms = int(t.timestamp() * 1000)
        delays[logtime].append(clock_ms - ms)
    got = {r["logtime"]: r for r in J.log_delay_quantiles(spark, sf001).collect()}
    assert set(got) == set(delays)
    for day, ds in delays.items():
        ds.sort()
        n = len(ds)
        assert got[day]["lines"] == n
        for q, col in [(0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")]:
            v = got[day][col]
            ranks = [i for i, x in enumerate(ds) if x == v]
            assert ranks, (day, col)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_blank_rule_on_random_text(spark):
    rnd = random.Random(7)
    alphabet = ["\x00", "\x01", "\t", "\n", "\x0b", "\x1f", " ", "\x7f", " ", "　", "a", "é", "中"]
    # Made-up strings mixing control, space and visible characters.
    values = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 5))) for _ in range(400)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = df.select("x", is_blank("x").alias("b"), nvl_blank("x", F.lit("Y")).alias("y")).collect()
    for r in got:
        blank = r["x"] is None or all(ord(c) <= 32 for c in r["x"])
        assert r["b"] == blank
        assert r["y"] == ("Y" if blank else r["x"])


def test_fill_blank_cases(spark):
    rows = [(1, None, "u1"), (2, "", "u2"), (3, "  ", "u3"), (4, "\t\n", "u4"), (5, "\x00\x1f", "u5"),
            (6, " a ", "u6"), (7, " ", "u7"), (8, "　", "u8"), (9, "\x7f", "u9"), (10, None, None)]
    df = spark.createDataFrame(rows, "id int, x string, fb string")
    out = {r["id"]: r["x"] for r in fill_blank(df, {"x": F.col("fb")}).collect()}
    assert out == {1: "u1", 2: "u2", 3: "u3", 4: "u4", 5: "u5", 6: " a ", 7: " ", 8: "　",
                   9: "\x7f", 10: None}
    register_nvl_blank(spark)
    df.createOrReplaceTempView("blank_cases")
    sql = {r["id"]: r["v"] for r in spark.sql("SELECT id, nvl_blank(x, 'Y') AS v FROM blank_cases").collect()}
    assert sql[1] == "Y" and sql[6] == " a " and sql[8] == "　" and sql[5] == "Y"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enriched_keeps_every_start(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    users = {r["uid"]: (r["user_id"], r["username"], r["channel"])
             for r in spark.read.parquet(f"{d}/app_users.parquet").collect() if r["uid"] is not None}
    want = Counter()
    for r in J.raw_events(spark, d).select("body").collect():
        reason, logtime, payload, ms = B.classify(r["body"])
        if reason is None:
            uid = B.attr_text(payload, "uid")
            u = users.get(uid, (None, None, None)) if uid is not None else (None, None, None)
            want[(logtime, ms, uid) + u] += 1
    got = Counter((r["logtime"], r["time_ms"], r["uid"], r["user_id"], r["username"], r["user_channel"])
                  for r in J.app_start_enriched(spark, d).collect())
    assert got == want
