"""Queries and maintenance over partitioned, offset-addressed message logs.

A message table has the columns of Spark's Kafka source (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``) plus optional
delivery metadata (``producer_id``, ``sequence``, ``txn_id``). A log
partition is ``(topic, partition)``; offsets order it.

Per-partition summaries have one row per log partition, so their size is
bounded by the partition count, not by the data: joins against them are
broadcast, so that the log itself isn't shuffled. Work that
depends on order inside a partition goes through ``ordering``, which never
sorts a whole partition in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventworks import session
from eventworks.functions import frames as FR
from eventworks.operators import ordering
from eventworks.operators.joins import left_join_nullable

P = ["topic", "partition"]
IDS = ["topic", "partition", "offset"]
DEFAULT_RETENTION_MS = 7 * 24 * 3600 * 1000


def record_size(key: Column | None = None, value: Column | None = None) -> Column:
    k = key if key is not None else F.col("key")
    v = value if value is not None else F.col("value")
    return (F.coalesce(F.octet_length(k), F.lit(0)) + F.coalesce(F.octet_length(v), F.lit(0))).cast("bigint")


def offset_gaps(msgs: DataFrame, width: int = ordering.DEFAULT_RANGE) -> DataFrame:
    """Offset ranges missing inside each partition's [begin, end) span.

    One row per gap: ``gap_start`` (first missing offset), ``gap_end``
    (next offset present) and ``missing``. Transaction markers, deleted
    retries and compaction all leave gaps; comparing them with what the
    maintenance jobs removed tells expected holes from lost records.
    """
    ids = msgs.select(*IDS).distinct()
    nxt = ordering.next_in_group(ids, P, "offset", "_next", width)
    return (nxt.where(F.col("_next") > F.col("offset") + 1)
            .select(*P, (F.col("offset") + 1).alias("gap_start"), F.col("_next").alias("gap_end"),
                    (F.col("_next") - F.col("offset") - 1).alias("missing")))


def select_topics(msgs: DataFrame, names: Sequence[str] | None = None,
                  pattern: str | None = None) -> DataFrame:
    """Records of topics named in ``names`` or whose whole name matches ``pattern``."""
    cond = F.lit(False)
    if names:
        cond = cond | F.col("topic").isin(list(names))
    if pattern is not None:
        cond = cond | F.col("topic").rlike(f"^(?:{pattern})\\z")
    return msgs.where(cond)


def offset_bounds(msgs: DataFrame) -> DataFrame:
    """Per partition: first offset present and next offset to be written."""
    return msgs.groupBy(*P).agg(
        F.min("offset").alias("begin_offset"),
        (F.max("offset") + 1).alias("end_offset"))


def read_range(msgs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records with ``start <= offset < end`` for each (topic, partition, start, end).

    ``ranges`` has one row per partition. It is worked out first, so that the
    smallest start and the largest end are known numbers when the log is read
    and Parquet skips the row groups outside them.
    """
    rows = ranges.collect()
    if not rows:
        return msgs.where(F.lit(False))
    ranges = msgs.sparkSession.createDataFrame(rows, ranges.schema)
    low, high = min(r["start"] for r in rows), max(r["end"] for r in rows)
    return (msgs.where((F.col("offset") >= low) & (F.col("offset") < high)).join(F.broadcast(ranges), P)
            .where((F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("end")))
            .drop("start", "end"))


def last_n_ranges(msgs: DataFrame, n: int) -> DataFrame:
    """Ranges covering each partition's last ``n`` offsets (bounded below by its first)."""
    b = offset_bounds(msgs)
    return b.select(*P, F.greatest(F.col("begin_offset"), F.col("end_offset") - n).alias("start"),
                    F.col("end_offset").alias("end"))


def offset_for_time(msgs: DataFrame, ts: Column) -> DataFrame:
    """Per partition: smallest offset whose timestamp is at or after ``ts``."""
    return msgs.groupBy(*P).agg(F.min(F.when(F.col("timestamp") >= ts, F.col("offset"))).alias("offset"))


def describe(msgs: DataFrame) -> DataFrame:
    """Per topic: partition count, sorted partition list, record count."""
    per_part = msgs.groupBy(*P).agg(F.count(F.lit(1)).alias("n"))
    return per_part.groupBy("topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sort_array(F.collect_list("partition")).alias("partition_list"),
        F.sum("n").cast("bigint").alias("records"))


def first_copies(msgs: DataFrame) -> DataFrame:
    """Drop retried sends: per (topic, partition, producer_id, sequence) keep
    the smallest offset. Records missing either id always stay.

    One shuffle of whole records by the id. Records without ids get their own
    offset as a tie-breaking key, so they never collapse into one null group.
    """
    has_ids = F.col("producer_id").isNotNull() & F.col("sequence").isNotNull()
    solo = F.when(~has_ids, F.col("offset"))
    w = Window.partitionBy("topic", "partition", "producer_id", "sequence", solo).orderBy("offset")
    return msgs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def txn_state(msgs: DataFrame, txns: DataFrame) -> DataFrame:
    """Add ``state``: ``none`` without txn_id, else its status, ``open`` when unlisted.

    Most records carry no transaction id; they are spread, not sent to one
    task, if the outcome table is too large to broadcast.
    """
    t = txns.select("txn_id", F.col("status").alias("_status"))
    joined = left_join_nullable(msgs, t, "txn_id", ["topic", "partition", "offset"])
    return joined.withColumn(
        "state",
        F.when(F.col("txn_id").isNull(), F.lit("none"))
         .otherwise(F.coalesce(F.col("_status"), F.lit("open")))).drop("_status")


def read_committed(msgs: DataFrame, txns: DataFrame) -> DataFrame:
    """What a read-committed consumer sees.

    Aborted records go; in each partition nothing at or after the first
    record of an open transaction is visible, transactional or not.
    """
    s = txn_state(msgs, txns)
    limit = (s.where(F.col("state") == "open").groupBy(*P)
             .agg(F.min("offset").alias("_stable_end")))
    return (s.join(F.broadcast(limit), P, "left")
            .where((F.col("_stable_end").isNull() | (F.col("offset") < F.col("_stable_end")))
                   & F.col("state").isin("none", "committed"))
            .drop("_stable_end", "state"))


def compact_ids(msgs: DataFrame, spare_from: Column | None = None) -> DataFrame:
    """Identities kept by log compaction of keyed records.

    Per (topic, partition, key): the largest offset, plus every record whose
    timestamp is at or after ``spare_from`` (the minimum compaction lag).
    Null-key records are left out. The last-offset search is a map-side
    combined aggregate, so a hot key costs one row per task before the
    shuffle.
    """
    keyed = msgs.where(F.col("key").isNotNull())
    last = keyed.groupBy("topic", "partition", "key").agg(F.max("offset").alias("offset")).select(*IDS)
    if spare_from is None:
        return last
    spared = keyed.where(F.col("timestamp") >= spare_from).select(*IDS)
    return last.unionByName(spared).distinct()


def retention_ms(configs: DataFrame) -> Column:
    """Time retention: ms, else minutes, else hours, else seven days."""
    return F.coalesce(
        F.col("retention_ms"),
        F.col("retention_minutes").cast("bigint") * 60000,
        F.col("retention_hours").cast("bigint") * 3600000,
        F.lit(DEFAULT_RETENTION_MS))


def retain_time(msgs: DataFrame, configs: DataFrame, as_of: Column) -> DataFrame:
    """Drop records older than their ``delete`` topic's time retention."""
    c = configs.select("topic", F.col("cleanup_policy").alias("_policy"), retention_ms(configs).alias("_ret"))
    cutoff = F.timestamp_add("MILLISECOND", -F.col("_ret"), as_of)
    j = msgs.join(c, "topic", "left")
    keep = (F.col("_policy").isNull() | (F.col("_policy") != "delete")) | (F.col("timestamp") >= cutoff)
    return j.where(keep).drop("_policy", "_ret")


def retain_size(msgs: DataFrame, configs: DataFrame, width: int = ordering.DEFAULT_RANGE) -> DataFrame:
    """Keep, per partition of a ``delete`` topic with a byte budget, the newest
    records whose total size from the top offset down fits the budget."""
    c = (configs.where((F.col("cleanup_policy") == "delete") & F.col("retention_bytes").isNotNull())
         .select("topic", F.col("retention_bytes").alias("_budget")))
    j = msgs.join(c, "topic", "left")
    bounded = j.where(F.col("_budget").isNotNull())
    free = j.where(F.col("_budget").isNull()).drop("_budget")
    totals = ordering.running_total(bounded, P, "offset", record_size(), "_from_top", width, descending=True)
    kept = totals.where(F.col("_from_top") <= F.col("_budget")).drop("_budget", "_from_top")
    return free.unionByName(kept)


def current_starts(log_starts: DataFrame) -> DataFrame:
    """Newest log start per partition."""
    return log_starts.groupBy(*P).agg(F.max_by("start_offset", "moved_at").alias("start_offset"))


def retain_offset(msgs: DataFrame, log_starts: DataFrame) -> DataFrame:
    """Drop records below their partition's current log start."""
    s = current_starts(log_starts)
    return (msgs.join(F.broadcast(s), P, "left")
            .where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
            .drop("start_offset"))


def saved_positions(offsets: DataFrame, group: str, topics: Sequence[str] | None = None) -> DataFrame:
    """A group's position per partition: next_offset of its newest commit."""
    o = offsets.where(F.col("group_id") == group)
    if topics:
        o = o.where(F.col("topic").isin(list(topics)))
    return o.groupBy(*P).agg(F.max_by("next_offset", "committed_at").alias("position"))


def resume_starts(msgs: DataFrame, offsets: DataFrame, group: str, topics: Sequence[str],
                  reset: str = "earliest") -> DataFrame:
    """Per partition holding records: where the group resumes reading.

    A saved position is valid when ``begin <= position <= end``. A missing or
    invalid one resets to ``begin`` (``earliest``) or ``end`` (``latest``);
    with ``none`` the job fails.
    """
    bounds = offset_bounds(select_topics(msgs, names=topics))
    pos = saved_positions(offsets, group, topics)
    j = bounds.join(pos, P, "left")
    valid = F.col("position").isNotNull() & F.col("position").between(F.col("begin_offset"), F.col("end_offset"))
    if reset == "earliest":
        fallback = F.col("begin_offset")
    elif reset == "latest":
        fallback = F.col("end_offset")
    elif reset == "none":
        fallback = F.raise_error(F.concat(
            F.lit("no valid saved position for "), F.col("topic"), F.lit("/"),
            F.col("partition").cast("string"))).cast("bigint")
    else:
        raise ValueError(f"unknown reset policy {reset!r}")
    return j.select(*P, F.when(valid, F.col("position")).otherwise(fallback).alias("start"))


def resume(msgs: DataFrame, offsets: DataFrame, group: str, topics: Sequence[str],
           reset: str = "earliest") -> DataFrame:
    """Records the group has not consumed yet, from its resume positions on."""
    starts = resume_starts(msgs, offsets, group, topics, reset)
    return (select_topics(msgs, names=topics).join(F.broadcast(starts), P)
            .where(F.col("offset") >= F.col("start")).drop("start"))


def next_positions(batch: DataFrame, offsets: DataFrame, group: str, topics: Sequence[str]) -> DataFrame:
    """Positions to save after ``batch``: last offset read + 1, else the old one."""
    read = batch.groupBy(*P).agg((F.max("offset") + 1).alias("_read"))
    old = saved_positions(offsets, group, topics)
    return read.join(old, P, "full_outer").select(
        F.lit(group).alias("group_id"), *P,
        F.coalesce(F.col("_read"), F.col("position")).alias("next_offset"))


def route(df: DataFrame, n: int, explicit: Column | None = None, seq: Column | None = None) -> Column:
    """Partition for each record: explicit, else key hash mod n, else round robin."""
    rr = F.pmod(seq if seq is not None else F.col("offset"), F.lit(n)).cast("int")
    by_key = FR.hash_partition(F.col("key"), n)
    parts = [explicit] if explicit is not None else []
    return F.coalesce(*parts, by_key, rr)


def check_partition(p: Column, n: int) -> Column:
    """``p`` unchanged, failing the job when it is null or outside 0..n-1."""
    bad = p.isNull() | (p < 0) | (p >= n)
    msg = F.concat(F.lit(f"partition outside 0..{n - 1}: "), F.coalesce(p.cast("string"), F.lit("null")))
    return F.when(bad, F.raise_error(msg)).otherwise(p).cast("int")


def consumer_lag(msgs: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per (group, topic) committed in ``offsets`` and each partition with records:
    saved position, log end, whether the position is out of range, and lag."""
    bounds = offset_bounds(msgs)
    pairs = offsets.select("group_id", "topic").distinct()
    pos = offsets.groupBy("group_id", *P).agg(F.max_by("next_offset", "committed_at").alias("position"))
    j = pairs.join(bounds, "topic").join(pos, ["group_id", *P], "left")
    oor = F.col("position").isNotNull() & (
        (F.col("position") < F.col("begin_offset")) | (F.col("position") > F.col("end_offset")))
    lag = F.when(F.col("position").isNotNull() & ~oor, F.col("end_offset") - F.col("position")) \
        .otherwise(F.col("end_offset") - F.col("begin_offset"))
    return j.select("group_id", *P, "position", "end_offset", oor.alias("out_of_range"), lag.alias("lag"))


def partition_skew(msgs: DataFrame) -> DataFrame:
    """Per partition: records, bytes, distinct keys, busiest key's share."""
    per_key = msgs.groupBy("topic", "partition", "key").agg(
        F.count(F.lit(1)).alias("n"), F.sum(record_size()).alias("b"))
    return per_key.groupBy(*P).agg(
        F.sum("n").cast("bigint").alias("records"),
        F.sum("b").cast("bigint").alias("bytes"),
        F.count("key").alias("distinct_keys"),
        F.max(F.when(F.col("key").isNotNull(), F.col("n"))).alias("_top"),
    ).select(*P, "records", "bytes", "distinct_keys",
             (F.coalesce(F.col("_top"), F.lit(0)) / F.col("records")).cast("double").alias("top_key_share"))


def key_heavy_hitters(msgs: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``share`` of their topic's records (exact counts).

    Counting per (topic, key) combines map-side, so each task ships one row
    per key it saw; the per-topic totals are one row per topic.
    """
    per_key = msgs.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("records_est"))
    totals = msgs.groupBy("topic").agg(F.count(F.lit(1)).alias("_n"))
    return (per_key.join(totals, "topic")
            .where(F.col("records_est") >= F.lit(share) * F.col("_n"))
            .select("topic", "key", "records_est"))


def latest_per_key(msgs: DataFrame) -> DataFrame:
    """For each non-null key, its latest record: the largest offset within a
    partition, and across partitions the newest timestamp, then the higher
    partition. Both steps are map-side combined aggregates."""
    keyed = msgs.where(F.col("key").isNotNull())
    rec = F.struct("offset", "value", "timestamp", "partition")
    per_part = keyed.groupBy("key", "partition").agg(F.max_by(rec, F.col("offset")).alias("r"))
    best = per_part.groupBy("key").agg(
        F.max_by(F.col("r"), F.struct(F.col("r.timestamp"), F.col("r.partition"))).alias("r"))
    return best.select("key", "r.partition", "r.offset", "r.value", "r.timestamp")


def decoded_profiles(latest: DataFrame) -> DataFrame:
    """Latest profile records that decode: uid, user_id, username (+ coordinates)."""
    return latest.where(FR.frame_is_valid(F.col("value"))).select(
        FR.text_of(F.col("key")).alias("uid"),
        FR.frame_user_id(F.col("value")).alias("user_id"),
        FR.frame_name(F.col("value")).alias("username"),
        "partition", "offset", "timestamp")


def profile_history(msgs: DataFrame, large: int | None = None) -> DataFrame:
    """Which profile each key had from when to when: ``uid, valid_from,
    valid_to, user_id, username``.

    At any instant the rows that cover it are those of ``decoded_profiles`` of
    ``latest_per_key`` over the records up to then. ``valid_to`` is exclusive,
    and null for a profile that still holds. A record that repeats the profile
    starts no row; a deletion or an undecodable value leaves a gap.

    Timestamps may fall while offsets rise. A record whose partition has a
    later one with the same or an older time never takes effect; the others
    follow each other in time, and of several partitions the higher one wins a
    tie. Keys with more than ``large`` records are cut into parts.
    """
    keyed = msgs.where(F.col("key").isNotNull()).select("key", "partition", "offset", "timestamp", "value")
    places = ordering.cut_large_groups(keyed, ["key", "partition"], "offset", large)
    times = ordering.cut_large_groups(keyed, ["key"], "timestamp", large)
    keyed = ordering.beside(keyed, ["key", "partition"], "offset", F.col("timestamp"), "_later", "least_after", places)
    effective = keyed.where(F.col("_later").isNull() | (F.col("timestamp") < F.col("_later")))
    value = F.col("value")
    profile = F.when(FR.frame_is_valid(value), F.struct(FR.frame_user_id(value).alias("user_id"), FR.frame_name(value).alias("username")))
    states = effective.groupBy("key", "timestamp").agg(F.max_by(F.struct(profile.alias("profile")), "partition").alias("state"))
    if times is not None:  # used several times below
        session.shared_root(msgs.sparkSession)
        states = states.checkpoint()
    states = ordering.beside(states, ["key"], "timestamp", F.col("state"), "_before", "before", times)
    changes = states.where(F.col("_before").isNull() | ~F.col("_before.profile").eqNullSafe(F.col("state.profile")))
    spans = ordering.beside(changes, ["key"], "timestamp", F.col("timestamp"), "valid_to", "after", times)
    return spans.where(F.col("state.profile").isNotNull()).select(
        FR.text_of(F.col("key")).alias("uid"), F.col("timestamp").alias("valid_from"), "valid_to",
        "state.profile.user_id", "state.profile.username")


def catchup(msgs: DataFrame, offsets: DataFrame, size: int) -> DataFrame:
    """Per row of ``consumer_lag``: ``pending`` records at or above the place
    where the group reads on, and the ``batches`` of at most ``size`` records
    that they fill. Missing offsets hold no record, so ``pending`` may be less
    than ``lag``.

    The log is read once for all groups. Each record counts for the range
    between two groups' places that it lies in, and a group's pending records
    are those of all ranges from its own place on.
    """
    lag = consumer_lag(msgs, offsets).withColumn("_start", F.col("end_offset") - F.col("lag"))
    starts = lag.groupBy(*P).agg(F.array_sort(F.collect_set("_start")).alias("_starts"))
    passed = F.size(F.filter("_starts", lambda start: start <= F.col("offset")))
    counts = msgs.select(*IDS).join(F.broadcast(starts), P).groupBy(*P, passed.alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    # ranges without a record count too, as places that groups start from
    every = starts.select(*P, F.posexplode("_starts").alias("_range", "_start")).withColumn("_range", F.col("_range") + 1)
    onward = Window.partitionBy(*P).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, 0)
    pending = every.join(counts, [*P, "_range"], "left").select(
        *P, "_start", F.coalesce(F.sum("_n").over(onward), F.lit(0)).alias("pending"))
    return lag.join(pending, [*P, "_start"]).select(
        "group_id", *P, "lag", "pending", F.ceil(F.col("pending") / F.lit(size)).cast("bigint").alias("batches"))


def reread_ranges(msgs: DataFrame, offsets: DataFrame, large: int | None = None) -> DataFrame:
    """Stretches of the log that a group read more than once: ``group_id,
    topic, partition, from_offset, to_offset, times, records``.

    A group starts at the partition's first offset. A commit above its place
    means that it read everything in between; one at or below it only moves the
    place back. ``to_offset`` is exclusive, and stretches without a record are
    left out. Groups with more than ``large`` commits in a partition are cut
    into parts.

    Each read adds one where it begins and takes one off where it ends. Steps
    at the same offset cancel out, so that only rewinds leave any.
    """
    who = ["group_id", *P]
    commits = offsets.select(*who, "committed_at", "next_offset").dropDuplicates([*who, "committed_at"])
    cuts = ordering.cut_large_groups(commits, who, "committed_at", large)
    moves = ordering.beside(commits, who, "committed_at", F.col("next_offset"), "_place", "before", cuts).join(F.broadcast(offset_bounds(msgs)), P)
    begin = F.greatest(F.coalesce("_place", "begin_offset"), F.col("begin_offset"))
    reads = moves.select(*who, begin.alias("_begin"), F.least("next_offset", "end_offset").alias("_end")).where("_begin < _end")
    step = lambda at, by: F.struct(F.col(at).alias("offset"), F.lit(by).alias("_step"))
    steps = (reads.select(*who, F.inline(F.array(step("_begin", 1), step("_end", -1))))
             .groupBy(*who, "offset").agg(F.sum("_step").alias("_step")).where("_step != 0"))
    times = ordering.running_total(steps, who, "offset", F.col("_step"), "times")
    spans = (ordering.next_in_group(times, who, "offset", "to_offset").where("times > 1")
             .select(*who, F.col("offset").alias("from_offset"), "to_offset", "times"))
    return _records_between(msgs, spans).where("records > 0")


def _records_between(msgs: DataFrame, spans: DataFrame) -> DataFrame:
    """``spans`` with ``records``, the number from ``from_offset`` to below
    ``to_offset``: the records below the end less those below the start, each
    counted once for all spans that begin or end there."""
    ends = spans.select(*P, F.explode(F.array("from_offset", "to_offset")).alias("offset")).distinct()
    reach = ends.groupBy(*P).agg(F.min("offset").alias("_low"), F.max("offset").alias("_high"))
    inside = msgs.select(*IDS).join(F.broadcast(reach), P).where("offset >= _low and offset < _high")
    # an end comes before the record at the same offset
    both = inside.select(*P, (F.col("offset") * 2 + 1).alias("_at"), F.lit(1).alias("_n")).unionByName(
        ends.select(*P, (F.col("offset") * 2).alias("_at"), F.lit(0).alias("_n")))
    below = ordering.running_total(both, P, "_at", F.col("_n"), "_below").where("_at % 2 = 0").select(*P, F.expr("_at div 2").alias("_at"), "_below")
    return (spans.join(below.toDF(*P, "from_offset", "_before"), [*P, "from_offset"]).join(below.toDF(*P, "to_offset", "_below"), [*P, "to_offset"])
            .select("group_id", *P, "from_offset", "to_offset", "times", (F.col("_below") - F.col("_before")).alias("records")))


def resized(msgs: DataFrame, n: int, width: int = ordering.DEFAULT_RANGE) -> DataFrame:
    """The records of one topic, dealt anew over ``n`` partitions:
    ``src_partition, src_offset, partition, offset, key, value, timestamp``.

    A key's hash gives its partition; records without a key are dealt out in
    turn. Records of one old partition keep their order, and those of different
    ones take turns by offset. ``width`` is how many places one task numbers.
    """
    keyed = msgs.where(F.col("key").isNotNull()).withColumn("_to", FR.hash_partition(F.col("key"), n))
    free = ordering.dense_index(msgs.where(F.col("key").isNull()), "_i")
    free = free.withColumn("_to", F.pmod("_i", F.lit(n)).cast("int")).drop("_i")
    partitions = (msgs.agg(F.max("partition")).first()[0] or 0) + 1
    rows = keyed.unionByName(free).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), F.col("_to").alias("partition"), "key", "value", "timestamp",
        (F.col("offset") * partitions + F.col("partition")).alias("_order"))
    placed = ordering.position(rows, ["partition"], "_order", "offset", width)
    return placed.select("src_partition", "src_offset", "partition", "offset", "key", "value", "timestamp")


def moved_positions(resized: DataFrame, lag: DataFrame, n: int) -> DataFrame:
    """Where each group reads on in each of the ``n`` partitions of a topic made
    by ``resized``: ``group_id, partition, next_offset``, the first record there
    that it hasn't read, or the partition's end (0 without records).

    ``lag`` has the groups' ``consumer_lag`` rows of the old topic. As in
    ``catchup``, the log is read once for all groups: a record counts for the
    range between two groups' places that it lies in.
    """
    lag = lag.select("group_id", F.col("partition").alias("src_partition"), (F.col("end_offset") - F.col("lag")).alias("_start"))
    starts = lag.groupBy("src_partition").agg(F.array_sort(F.collect_set("_start")).alias("_starts"))
    passed = F.size(F.filter("_starts", lambda start: start <= F.col("src_offset")))
    first = (resized.select("src_partition", "src_offset", "partition", "offset").join(F.broadcast(starts), "src_partition")
             .groupBy("src_partition", "partition", passed.alias("_range")).agg(F.min("offset").alias("_first")))
    own = lag.join(starts, "src_partition").select("group_id", "src_partition", F.array_position("_starts", F.col("_start")).alias("_own"))
    unread = own.join(first, "src_partition").where("_range >= _own").groupBy("group_id", "partition").agg(F.min("_first").alias("_first"))
    ends = resized.groupBy("partition").agg((F.max("offset") + 1).alias("_end"))
    every = lag.select("group_id").distinct().withColumn("partition", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return (every.join(F.broadcast(ends), "partition", "left").join(unread, ["group_id", "partition"], "left")
            .select("group_id", "partition", F.coalesce("_first", "_end", F.lit(0)).cast("bigint").alias("next_offset")))
