"""Sessions, retention and activity against plain loops over the same starts."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from eventworks.operators import usage
from eventworks.plans import log_jobs as LJ
from eventworks.operators import logs as ops
from tests.helpers import bag

DAY = dt.timedelta(days=1)


def expected_sessions(starts, gap=usage.GAP_MS):
    times = defaultdict(set)
    for device, t in starts:
        if device is not None:
            times[device].add(t)
    rows = Counter()
    for device, seen in times.items():
        runs = []
        for t in sorted(seen):
            if runs and t - runs[-1][-1] < gap:
                runs[-1].append(t)
            else:
                runs.append([t])
        rows.update((device, r[0], len(r), r[-1] - r[0]) for r in runs)
    return rows


def test_sessions_of_made_up_times(spark):
    rnd = random.Random(3)
    gap = usage.GAP_MS
    times = [-2**63, -2**63 + 5, 2**63 - 1, 2**63 - gap, 2**63 - gap - 1, 0, -1, -gap, -gap - 1, gap, gap - 1, 2 * gap]
    rows = [("hot", t) for t in times] + [(None, 5)] * 3 + [("", 1), ("hot ", 1), ("hot", 0)]
    for device in "abcde":
        t = rnd.randrange(-10**8, 10**8)
        for _ in range(200):
            t += rnd.choice([0, 1, 1000, gap - 1, gap, gap + 1, 10 * gap])
            rows.append((device, t))
    rnd.shuffle(rows)
    assert bag(usage.sessions(spark.createDataFrame(rows, "device_id string, time_ms bigint"))) == expected_sessions(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sessions_of_the_log(spark, data_root, folder):
    starts = ops.valid_starts(LJ.raw_events(spark, f"{data_root}/{folder}"), ("device_id",)).collect()
    assert bag(LJ.app_start_sessions(spark, f"{data_root}/{folder}")) == expected_sessions([(r.device_id, r.time_ms) for r in starts])


def expected_days(starts):
    days = defaultdict(set)
    for uid, logtime in starts:
        text = (logtime or "").lstrip("﻿")
        try:
            ok = uid is not None and len(text) == 10 and text.isascii() and text[4] == text[7] == "-"
            day = dt.date(int(text[:4]), int(text[5:7]), int(text[8:])) if ok else None
        except ValueError:
            day = None
        if day:
            days[uid].add(day)
    return days


def expected_retention(days):
    users, size = Counter(), Counter()
    for seen in days.values():
        first = min(seen)
        size[first] += 1
        users.update((first, (d - first).days) for d in seen)
    return Counter((c.isoformat(), n, k, size[c]) for (c, n), k in users.items())


def expected_activity(days):
    rows = Counter()
    for day in set().union(*days.values()):
        within = lambda seen, a, b: any(a <= (day - d).days <= b for d in seen)
        all_ = list(days.values())
        rows[(day.isoformat(), sum(day in s for s in all_), sum(within(s, 0, 6) for s in all_), sum(within(s, 0, 29) for s in all_),
              sum(min(s) == day for s in all_), sum(day in s and not within(s, 1, 7) and min(s) < day for s in all_),
              sum(within(s, 7, 7) and not within(s, 0, 6) for s in all_))] += 1
    return rows


def test_days_of_made_up_users(spark):
    rnd = random.Random(4)
    logtimes = ["0001-01-01", "9999-12-31", "0000-01-01", "2024-02-30", "2024-2-03", "２０２４-03-01", "2024-03-01 ", "", None,
                "﻿﻿2024-03-09", "2024-03-01x"]
    rows = [(u, t) for t in logtimes for u in ("a", "A", None, "")]
    for u in range(60):
        day = dt.date(2024, 1, rnd.randrange(1, 30))
        for _ in range(rnd.randrange(1, 12)):
            rows += [(f"u{u}", day.isoformat())] * rnd.randrange(1, 3)
            day += DAY * rnd.choice([1, 1, 2, 6, 7, 8, 29, 30, 31])
    days = expected_days(rows)
    got = usage.active_days(spark.createDataFrame(rows, "uid string, logtime string"))
    assert bag(usage.retention(got)) == expected_retention(days)
    assert bag(usage.activity(got)) == expected_activity(days)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_days_of_the_log(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    days = expected_days([(r.uid, r.logtime) for r in ops.valid_starts(LJ.raw_events(spark, folder), ("uid",)).collect()])
    assert bag(LJ.app_start_retention(spark, folder)) == expected_retention(days)
    assert bag(LJ.user_activity_build(spark, folder)) == expected_activity(days)


def write_log(spark, folder, lines):
    """Made-up log lines as the app_logs table of ``folder``; (day, time, host)."""
    body = '{} 00:00:00.000 [main] INFO  x.Y - {{"app_active":{{"time":{}}}}}'
    rows = [(body.format(day, time), {"host": host}) for day, time, host in lines]
    spark.createDataFrame(rows, "body string, headers map<string,string>").write.parquet(f"{folder}/app_logs.parquet")
    return folder


def test_delays_beyond_64_bits(spark, scratch):
    times = [-2**63, 2**63 - 1, 1709251200000]
    folder = write_log(spark, scratch, [("2024-03-01", t, "h") for t in times] + [("1960-01-01", 2**63 - 1, "h")])
    rows = {r.logtime: r for r in LJ.log_delay_quantiles(spark, folder).collect()}
    assert (rows["2024-03-01"].lines, rows["2024-03-01"].p50_ms, rows["2024-03-01"].p99_ms) == (3, 0, 2**63 - 1)
    assert rows["1960-01-01"].p50_ms == -2**63


def test_a_wrong_date_adds_no_silent_days(spark, scratch):
    lines = [(f"2024-03-{d:02}", 1, h) for d in range(1, 10) for h in ("a", "b") for _ in range(200) if (h, d) != ("b", 9)]
    folder = write_log(spark, scratch, [*lines, ("9999-12-31", 1, "a"), ("0001-01-01", 1, "a"), ("9999-12-30", 1, "late")])
    rows = {(r.host, r.logtime): r for r in LJ.log_volume_anomalies(spark, folder).collect()}
    assert len(rows) == 9 + 9 + 3
    assert {k for k, r in rows.items() if r.anomaly and k[1].startswith("2024")} == {("b", "2024-03-09")}
