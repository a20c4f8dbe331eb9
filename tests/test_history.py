"""Profile history and consumer catch-up against direct counts."""

import math
import os
import random
import struct
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventworks.operators import topics as T
from eventworks.plans import topic_jobs as TJ
from eventworks.sources.tables import read_table

SCHEMA = "key binary, value binary, partition int, offset bigint, timestamp timestamp"
START = datetime(2024, 3, 1)


def made_up_records(seed):
    """Profile records of a few users in three partitions, times out of order."""
    rnd = random.Random(seed)
    frame = lambda i, name: struct.pack(">ii", i, len(name.encode())) + name.encode()
    values = [frame(1, "Ann"), frame(1, "ann"), frame(2, "Ann"), frame(1, ""), None, b"short"]
    rows = []
    for partition in range(3):
        for offset in range(400):
            at = START + timedelta(seconds=offset // 4 + rnd.choice([0, 0, 0, 1, -1, -30]), microseconds=rnd.choice([0, 1]))
            key = rnd.choice([b"hot", b"hot", b"hot", b"a", b"b\xff", None])
            rows.append((key, rnd.choice(values[: rnd.choice([1, 2, 6])]), partition, offset, at))
    rnd.shuffle(rows)
    return rows


def covering(history, t):
    return sorted((r.uid, r.user_id, r.username) for r in history if r.valid_from <= t and (r.valid_to is None or t < r.valid_to))


def latest_profiles(rows, t):
    """The profiles at ``t``, from the records alone."""
    state = {}
    for key, value, partition, offset, at in rows:
        if key is not None and at <= t:
            per = state.setdefault(bytes(key), {})
            per[partition] = max(per.get(partition, (-1,)), (offset, at, partition, value or b""))
    found = []
    for key, per in state.items():
        value = max(per.values(), key=lambda r: (r[1], r[2]))[3]
        if len(value) >= 8 and struct.unpack(">i", value[4:8])[0] == len(value) - 8:
            found.append((key.decode(errors="replace"), struct.unpack(">i", value[:4])[0], value[8:].decode()))
    return sorted(found)


@pytest.mark.parametrize("large", [None, 40])
def test_history_covers_what_held_at_any_time(spark, large):
    rows = made_up_records(large or 1)
    history = T.profile_history(spark.createDataFrame(rows, SCHEMA), large).collect()
    for t in {r[4] for r in rows} | {START - timedelta(days=1), START + timedelta(days=9)}:
        for at in (t, t - timedelta(microseconds=1)):
            assert covering(history, at) == latest_profiles(rows, at)
    spans = sorted(history, key=lambda r: (r.uid, r.valid_from))
    for a, b in zip(spans, spans[1:]):
        if a.uid == b.uid:
            assert a.valid_from < a.valid_to <= b.valid_from
            assert a.valid_to < b.valid_from or (a.user_id, a.username) != (b.user_id, b.username)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_equals_snapshots(spark, data_root, folder, scratch):
    folder, root = os.path.join(data_root, folder), os.path.join(scratch, "history")
    TJ.profile_history_build(spark, folder, root)
    history = TJ.profile_history_build(spark, folder, root).collect()
    for t in (datetime(2024, 3, 2, 5), datetime(2024, 3, 15), datetime(2024, 3, 27, 13, 7), datetime(2025, 1, 1)):
        snapshot = TJ.topic_snapshot_at_time(spark, folder, t).collect()
        assert covering(history, t) == sorted((r.uid, r.user_id, r.username) for r in snapshot)


def direct_catchup(msgs, offsets, size):
    lag, want = T.consumer_lag(msgs, offsets).collect(), {}
    present = {}
    for r in msgs.select("topic", "partition", "offset").collect():
        present.setdefault((r.topic, r.partition), []).append(r.offset)
    for r in lag:
        at = present[r.topic, r.partition]
        start = r.position if r.position is not None and not r.out_of_range else min(at)
        n = sum(o >= start for o in at)
        want[r.group_id, r.topic, r.partition] = (r.lag, n, math.ceil(n / size))
    return want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catchup_equals_direct_count(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    got = {(r.group_id, r.topic, r.partition): (r.lag, r.pending, r.batches) for r in TJ.consumer_group_catchup(spark, folder).collect()}
    assert got == direct_catchup(TJ.messages(spark, folder), read_table(spark, folder, "consumer_offsets"), 1000)


def test_catchup_with_gaps(spark):
    msgs = spark.createDataFrame([("t", p, o) for p in range(2) for o in (3, 4, 9, 10, 11, 40)], "topic string, partition int, offset bigint")
    places = [("a", 0), ("b", 3), ("c", 5), ("d", 9), ("e", 12), ("f", 41), ("g", 99), ("h", 40)]
    rows = [(g, "t", 0, o, START) for g, o in places * 2]
    offsets = spark.createDataFrame(rows, "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp")
    got = T.catchup(msgs, offsets, 2)
    assert {(r.group_id, r.topic, r.partition): (r.lag, r.pending, r.batches) for r in got.collect()} == direct_catchup(msgs, offsets, 2)
    assert got.where(F.col("group_id") == "f").agg(F.min("batches")).first()[0] == 0


def test_profile_table(spark, scratch):
    rows = [r for r in made_up_records(7) if r[2] < 2]
    folder, table = os.path.join(scratch, "tables"), os.path.join(scratch, "profiles")
    spark.createDataFrame(rows, SCHEMA).withColumn("topic", F.lit("user_profile")).write.parquet(f"{folder}/topic_messages.parquet")
    TJ.profile_state_table(spark, folder, table)
    got = TJ.profile_state_table(spark, folder, table).collect()
    assert sorted((r.uid, r.user_id, r.username) for r in got) == latest_profiles(rows, datetime(2030, 1, 1))
    last = {}
    for key, _, partition, offset, at in rows:
        if key is not None:
            per = last.setdefault(bytes(key).decode(errors="replace"), {})
            per[partition] = max(per.get(partition, (-1,)), (offset, at))
    assert all(r.updated_at == max(at for _, at in last[r.uid].values()) for r in got)
