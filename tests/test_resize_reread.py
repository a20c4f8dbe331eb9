"""Moved topics, read-again ranges, failed starts and return scores against plain loops."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from eventworks.operators import returning, usage
from eventworks.operators import topics as T
from eventworks.plans import log_jobs as LJ
from eventworks.plans import topic_jobs as TJ
from eventworks.sources.tables import current_version, read_table
from tests.helpers import bag

START = datetime(2024, 3, 1)
COMMITS = "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp"


def expected_rereads(msgs, commits):
    present, moves, rows = defaultdict(set), defaultdict(dict), Counter()
    for topic, partition, offset in msgs:
        present[topic, partition].add(offset)
    for group, topic, partition, place, at in commits:
        if (topic, partition) in present:
            moves[group, topic, partition][at] = place
    for (group, topic, partition), by_time in moves.items():
        log = present[topic, partition]
        place, times = min(log), Counter()
        for _, to in sorted(by_time.items()):
            times.update(o for o in range(place, to) if min(log) <= o <= max(log))
            place = to
        first = None
        for o in range(min(log), max(log) + 2):
            if first is not None and times[o] != times[first]:
                n = sum(first <= x < o for x in log)
                if times[first] > 1 and n:
                    rows[group, topic, partition, first, o, times[first], n] += 1
                first = None
            first = o if first is None else first
    return rows


@pytest.mark.parametrize("large", [None, 5])
def test_ranges_read_again(spark, large):
    rnd = random.Random(5)
    msgs = [("t", p, o) for p in range(3) for o in range(20, 120) if rnd.random() < 0.6 or o in (20, 119)]
    commits = [("steady", "t", 0, 20 + 10 * k, START + timedelta(seconds=k)) for k in range(10)] + [("x", "other", 0, 5, START)]
    for group in ("a", "b"):
        for p in range(3):
            commits += [(group, "t", p, rnd.randrange(0, 150), START + timedelta(seconds=k)) for k in range(25)]
    got = T.reread_ranges(spark.createDataFrame(msgs, "topic string, partition int, offset bigint"), spark.createDataFrame(commits + commits[:9], COMMITS), large)
    want = expected_rereads(msgs, commits)
    assert bag(got) == want and len(want) > 20 and not any(k[0] == "steady" for k in want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resized_topic(spark, data_root, scratch, folder):
    folder = f"{data_root}/{folder}"
    msgs = T.select_topics(TJ.messages(spark, folder), names=[TJ.RAW_TOPIC])
    TJ.topic_resize_build(spark, folder, scratch)
    got = TJ.topic_resize_build(spark, folder, scratch).collect()
    assert Counter((r.src_partition, r.src_offset, r.key, r.value, r.timestamp) for r in got) == bag(msgs.select("partition", "offset", "key", "value", "timestamp"))
    route = {(r.partition, r.offset): r.p for r in msgs.where("key is not null").select("partition", "offset", T.route(msgs, 16).alias("p")).collect()}
    assert all(route[r.src_partition, r.src_offset] == r.partition for r in got if r.key is not None)
    free = Counter({p: 0 for p in range(16)}) + Counter(r.partition for r in got if r.key is None)
    assert not free or max(free.values()) - min(free[p] for p in range(16)) <= 1
    log = defaultdict(list)
    for r in sorted(got, key=lambda r: r.offset):
        log[r.partition].append(r)
    for rows in log.values():
        assert [r.offset for r in rows] == list(range(len(rows)))
        last = {}
        for r in rows:
            assert last.get(r.src_partition, -1) < r.src_offset
            last[r.src_partition] = r.src_offset
    places = {(r.group_id, r.partition): r.next_offset for r in current_version(spark, f"{scratch}/positions").collect()}
    groups = {r[0] for r in read_table(spark, folder, "consumer_offsets").where(f"topic = '{TJ.RAW_TOPIC}'").select("group_id").collect()}
    assert groups and {g for g, _ in places} == groups
    for group in groups:
        unread = {(r.partition, r.offset) for r in TJ.topic_resume(spark, folder, group).collect()}
        for p in range(16):
            rows = log.get(p, [])
            assert places[group, p] == min((r.offset for r in rows if (r.src_partition, r.src_offset) in unread), default=len(rows))


def expected_errors(rows):
    cells = defaultdict(lambda: [0, 0, set(), set()])
    for app, system, device, code in rows:
        failed = code is not None and any(c > " " for c in code) and code != "0"
        for key in (("version_os", app, system), ("version", app, None), ("os", None, system), ("all", None, None)):
            c = cells[key]
            c[0] += 1
            c[1] += failed
            if device is not None:
                c[2].add(device)
                if failed:
                    c[3].add(device)
    return Counter((*k, c[0], c[1], len(c[2]), len(c[3])) for k, c in cells.items())


def test_failed_starts(spark):
    rnd = random.Random(6)
    rows = [(rnd.choice(["1", "1 ", "2", None]), rnd.choice(["ios", "IOS", None]), rnd.choice(["a", "b", "c", "", None]), rnd.choice(["0", "", " \t", None, "7", "00"]))
            for _ in range(300)]
    starts = spark.createDataFrame(rows, "app_v string, os_type string, device_id string, error_code string")
    assert bag(usage.error_report(starts)) == expected_errors(rows)
    assert usage.error_report(starts.limit(0)).count() == 0


def test_failed_starts_of_the_log(spark, sf001):
    rows = LJ.log_payload_typed(spark, sf001).select("app_v", "os_type", "device_id", "error_code").collect()
    assert bag(LJ.app_start_error_report(spark, sf001)) == expected_errors(map(tuple, rows))


def better_pairs(rows):
    """Share of pairs of a returned and another user in which the first scores higher; ties count half."""
    yes, no = ([s for s, back in rows if back is want] for want in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_return_scores_of_steady_users(spark):
    rnd, cutoff = random.Random(7), date(2024, 3, 25)
    users = []
    for u in range(2500):
        habit = rnd.betavariate(0.6, 4)
        users.append((str(u), [d for d in (date(2024, 3, 1) + timedelta(days=k) for k in range(31)) if rnd.random() < habit]))
    users = [u for u in users if u[1]]
    days = spark.createDataFrame(users, "uid string, days array<date>")
    model = returning.learn(returning.examples(days, cutoff - returning.WEEK))
    got = {r.uid: (r.score, r.returned) for r in returning.score(returning.examples(days, cutoff), model).collect()}
    seen = {u: sum(d < cutoff for d in ds) for u, ds in users if ds[0] < cutoff}
    assert {u: back for u, (_, back) in got.items()} == {u: any(cutoff <= d < cutoff + returning.WEEK for d in ds) for u, ds in users if ds[0] < cutoff}
    assert min(Counter(back for _, back in got.values()).values()) >= 500
    assert better_pairs(got.values()) >= better_pairs([(seen[u], back) for u, (_, back) in got.items()]) - 0.02
    assert abs(sum(s - back for s, back in got.values()) / len(got)) < 0.1


def test_return_scores_ignore_what_follows(spark, sf001):
    rows = LJ.user_return_scores(spark, sf001).collect()
    days = LJ._active_days(spark, sf001)
    cut = days.selectExpr("uid", "filter(days, d -> d < date'2024-03-25') AS days").where("size(days) > 0")
    model = returning.learn(returning.examples(cut, LJ.SCORES_FROM - returning.WEEK))
    alone = {r.uid: r.score for r in returning.score(returning.examples(cut, LJ.SCORES_FROM), model).collect()}
    assert {r.uid for r in rows} == set(alone) and all(abs(alone[r.uid] - r.score) < 1e-6 for r in rows)


def test_return_scores_read_the_log_once(spark, scratch, monkeypatch):
    users = [(str(u), [date(2024, 3, 1 + k) for k in range(30) if (u + k) % (2 + u % 5) == 0]) for u in range(60)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    days = spark.createDataFrame(spark.sparkContext.parallelize(users, 2).map(counted), "uid string, days array<date>")
    monkeypatch.setattr(LJ, "_active_days", lambda *_: days)
    assert LJ.user_return_scores(spark, "", root=scratch).count() == read.value == 60


def test_return_scores_without_a_past(spark):
    days = spark.createDataFrame([("a", [date(2024, 3, 24)])], "uid string, days array<date>")
    model = returning.learn(returning.examples(days, date(2024, 3, 18)))
    assert [r.score for r in returning.score(returning.examples(days, date(2024, 3, 25)), model).collect()] == [0.5]
