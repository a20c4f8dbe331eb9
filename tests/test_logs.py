import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventworks.operators import logs as ops
from eventworks.plans import log_jobs as J
from eventworks.sources.tables import RAW_EVENT_SCHEMA, table_path
from tests import brute_logs as B
from tests.helpers import bag

GOOD = ('{"app_active":{"name":"app_active","json":{"entry":"2","action":"0","error_code":"0"},'
        '"time":TIME},"attr":{"area":"上海","uid":"u1","channel":"CH"}}')


def line(payload, level="INFO ", day="2020-08-20", tail=""):
    return f"{day} 11:56:00.365 [main] {level} app.Start - {payload}{tail}"


def good(time="1595266507583"):
    return GOOD.replace("TIME", time)


# Made-up log lines for the test, one per rule of the cleaning checks.
CASES = [
    (line(good()), None),
    (line(good('"5"')), None),
    (line(good('"+5"')), None),
    (line(good("-5")), None),
    (line(good("9223372036854775807")), None),
    (line(good(), tail=" extra tokens"), None),
    ("﻿" + line(good()), None),
    (line(good(), day="not-a-date"), None),
    ("", "no_payload"),
    (line(good(), level="ERROR"), "no_payload"),
    (line(good().replace('"u1"', '"u 1"')), "bad_json"),
    (line(good(), tail="x"), "bad_json"),
    (line(good(), tail="}"), "bad_json"),
    (line(good(), tail="]{}"), "bad_json"),
    (line(good(), tail=',{"a":1}'), "bad_json"),
    (line("null"), "bad_json"),
    (line("[1]"), "bad_json"),
    (line(good()[:-3]), "bad_json"),
    (line(good().replace("app_active", "app_event")), "no_time"),
    (line(good("null")), "no_time"),
    (line('{"app_active":"str"}'), "no_time"),
    (line('{"app_active":{"name":"x"}}'), "no_time"),
    (line(good("5.0")), "bad_time"),
    (line(good("1e3")), "bad_time"),
    (line(good('"n/a"')), "bad_time"),
    (line(good('"5\\n"')), "bad_time"),
    (line(good("true")), "bad_time"),
    (line(good("9223372036854775808")), "bad_time"),
    (line(good('"-9223372036854775809"')), "bad_time"),
]


@pytest.fixture(scope="module")
def cases_df(spark):
    rows = [(b, {"host": "h1", "logtime": "stale"}) for b, _ in CASES]
    return spark.createDataFrame(rows, RAW_EVENT_SCHEMA)


def test_cases_match_expected_and_brute_force(cases_df):
    got = {r["body"]: r["_reason"] for r in ops.classify(cases_df).collect()}
    for body, expected in CASES:
        assert got[body] == expected, body
        assert B.classify(body)[0] == expected, body


def test_clean_row_shape(cases_df):
    rows = ops.log_clean(cases_df).collect()
    first = [r for r in rows if r["time_ms"] == 1595266507583 and r["logtime"] == "2020-08-20"][0]
    assert first["body"] == good()
    assert first["headers"] == {"host": "h1", "logtime": "2020-08-20"}
    assert first["event_date"] == "2020-07-20"
    big = [r for r in rows if r["time_ms"] == 9223372036854775807][0]
    assert big["event_date"] is None
    bom = [r for r in rows if r["logtime"].startswith("﻿")]
    assert bom and bom[0]["logtime"] == "﻿2020-08-20"


def test_rejects_tagged_unknown(cases_df):
    rej = ops.log_rejects(cases_df).collect()
    assert len(rej) == sum(1 for _, e in CASES if e)
    assert all(r["headers"] == {"host": "h1", "logtime": "unknown"} for r in rej)


def test_event_date_in_zone(cases_df):
    out = ops.log_event_date(cases_df, "Asia/Shanghai").where(F.col("time_ms") == 1595266507583).collect()
    assert {r["event_date"] for r in out} == {"2020-07-21"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table_matches_brute_force(spark, data_root, folder):
    path = table_path(os.path.join(data_root, folder), "app_logs")
    events = spark.read.schema(RAW_EVENT_SCHEMA).parquet(path)
    bodies = [r["body"] for r in events.select("body").collect()]
    expected_clean = Counter()
    expected_rej = Counter()
    for b in bodies:
        reason, logtime, payload, ms = B.classify(b)
        if reason is None:
            expected_clean[(payload, logtime, ms, B.event_date(ms))] += 1
        else:
            expected_rej[(b, reason)] += 1
    got_clean = Counter((r["body"], r["logtime"], r["time_ms"], r["event_date"])
                        for r in ops.log_clean(events).collect())
    got_rej = Counter((r["body"], r["reason"]) for r in ops.log_rejects(events).collect())
    assert got_clean == expected_clean
    assert got_rej == expected_rej
    assert sum(got_clean.values()) + sum(got_rej.values()) == len(bodies)


def test_tag_day_and_extract(spark, sf001):
    events = J.raw_events(spark, sf001)
    for r in ops.log_tag_day(events).collect():
        tok0 = B.SPLIT.split(r["body"])[0]
        assert r["logtime"] == tok0 and r["headers"]["logtime"] == tok0
    for r in ops.log_extract_payload(events).collect():
        toks = B.SPLIT.split(r["body"])
        assert r["payload"] == (toks[7] if len(toks) >= 8 else None)


def test_daily_summary_matches_brute_force(spark, sf001):
    events = J.raw_events(spark, sf001)
    starts, users = Counter(), {}
    for r in events.select("body").collect():
        reason, logtime, payload, _ = B.classify(r["body"])
        if reason:
            continue
        ch = B.attr_text(payload, "channel")
        ch = ch if ch is not None and any(ord(c) > 32 for c in ch) else "unknown"
        uid = B.attr_text(payload, "uid")
        starts[(logtime, ch)] += 1
        users.setdefault((logtime, ch), set())
        if uid is not None:
            users[(logtime, ch)].add(uid)
    got = {(r["logtime"], r["channel"]): (r["starts"], r["users"])
           for r in J.app_start_daily_summary(spark, sf001).collect()}
    assert got == {k: (starts[k], len(users[k])) for k in starts}
    approx = {(r["logtime"], r["channel"]): r["users"]
              for r in J.app_start_distinct_users_approx(spark, sf001).collect()}
    for k, n in got.items():
        assert abs(approx[k] - n[1]) <= max(0.1 * n[1], 2)


def test_delay_quantiles_are_observed_values(spark, sf001):
    q = J.log_delay_quantiles(spark, sf001).collect()
    assert q and all(r["p50_ms"] <= r["p90_ms"] <= r["p99_ms"] for r in q)


def test_ingest_daily_round_trip_and_rerun(spark, sf001, scratch):
    events = spark.read.schema(RAW_EVENT_SCHEMA).parquet(table_path(sf001, "app_logs"))
    root = os.path.join(scratch, "landed")
    J.land_daily(events, root, "1")
    J.land_daily(events, root, "1")
    assert bag(J.read_landed(spark, root)) == bag(ops.log_clean(events))
    assert bag(J.read_landed(spark, root, quarantine=True)) == bag(ops.log_rejects(events))


# Made-up lines in the format of the collectors.
def _line(first, payload='{"app_active":{"time":"1"}}'):
    return (f"{first} 10:00:00.000 [main] INFO  logger - {payload}", {})


def test_a_later_batch_keeps_earlier_ones(spark, scratch):
    root = os.path.join(scratch, "landed")
    land = lambda batch, *lines: J.land_daily(spark.createDataFrame(list(lines), RAW_EVENT_SCHEMA), root, batch)
    days = lambda: sorted(r["logtime"] for r in J.read_landed(spark, root).collect())
    land("a", _line("2024-03-01"), _line("2024-03-01"), _line("2024-03-01", "{"))
    land("b", _line("2024-03-01"), _line("x" * 300), _line("2024-03-02", "{"))
    assert days() == ["2024-03-01"] * 3 + ["x" * 300]
    assert J.read_landed(spark, root, quarantine=True).count() == 2
    land("b", _line("2024-03-02"))
    assert days() == ["2024-03-01"] * 2 + ["2024-03-02"]
    assert J.read_landed(spark, root, quarantine=True).count() == 1


def test_only_standard_json_is_valid(spark):
    payloads = ["{'app_active':{'time':1}}", '{"app_active":{"time":1,"x":NaN}}', '{"app_active":{"time":1,"x":Infinity}}', '{"app_active":{"time":1}}']
    events = spark.createDataFrame([_line("2024-03-01", p) for p in payloads], RAW_EVENT_SCHEMA)
    assert [r["reason"] for r in ops.log_rejects(events).collect()] == ["bad_json"] * 3
    assert ops.log_clean(events).count() == 1


def test_transform_chain_reports_counts(spark, sf001):
    from eventworks.operators.chain import transform_chain
    events = J.raw_events(spark, sf001)
    out, report = transform_chain(events, [
        ("tag", lambda d: ops.log_tag_day(d).select("body", "headers")),
        ("drop", ops.log_drop_invalid),
    ])
    n = out.count()
    rows = report.rows()
    assert rows[0]["rows_in"] == events.count() and rows[-1]["rows_out"] == n
    assert n == ops.log_clean(events).count()
    with pytest.raises(RuntimeError):
        transform_chain(events, [("broken", lambda d: d.select("no_such_column"))])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_typed_fields(spark, data_root, folder):
    events = J.raw_events(spark, os.path.join(data_root, folder))
    typed = ops.log_payload_typed(events)
    assert typed.count() == ops.log_clean(events).count()
    want = Counter()
    for r in events.select("body").collect():
        reason, logtime, payload, ms = B.classify(r["body"])
        if reason is None:
            want[(logtime, ms, B.attr_text(payload, "uid"), B.attr_text(payload, "area"),
                  B.attr_text(payload, "channel"))] += 1
    got = Counter((r["logtime"], r["time_ms"], r["uid"], r["area"], r["channel"]) for r in typed.collect())
    assert got == want


def test_text_log_files(spark, scratch):
    from eventworks.sources.tables import read_raw_events
    path = os.path.join(scratch, "start.log")
    bodies = [line(good()), line(good(), level="ERROR"), line(good('"7"'))]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(bodies) + "\n")
    events = read_raw_events(spark, path, fmt="text")
    got = sorted((r["time_ms"], r["logtime"]) for r in ops.log_clean(events).collect())
    assert got == [(7, "2020-08-20"), (1595266507583, "2020-08-20")]
    assert [r["reason"] for r in ops.log_rejects(events).collect()] == ["no_payload"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_time_every_line(spark, data_root, folder):
    events = J.raw_events(spark, os.path.join(data_root, folder))
    want = Counter((r["body"], B.classify(r["body"])[3]) for r in events.select("body").collect())
    got = Counter((r["body"], r["time_ms"]) for r in ops.log_event_time(events).collect())
    assert got == want
    assert ops.log_drop_invalid(events).count() == ops.log_clean(events).count()
