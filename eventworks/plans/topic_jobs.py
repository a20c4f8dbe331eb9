"""Runnable message-log jobs and reports over a folder of tables.

Inputs: ``topic_messages`` (the logs), ``txn_status``, ``consumer_offsets``,
``log_starts``, ``topic_configs`` and, for producing profiles,
``app_users``. Each function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks import session
from eventworks.functions import frames as FR
from eventworks.operators import logs as log_ops
from eventworks.operators import topics as T
from eventworks.operators.ordering import dense_index
from eventworks.sources import topics as store
from eventworks.sources.tables import read_raw_events, read_table, replace_table, table_path

RAW_TOPIC = "app_start_raw"
CLEAN_TOPIC = "app_start_clean"
PROFILE_TOPIC = "user_profile"
AS_OF = datetime(2024, 4, 1, tzinfo=timezone.utc)
LOOKUP_TIME = datetime(2024, 3, 15, tzinfo=timezone.utc)
RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp",
                  "producer_id", "sequence", "txn_id"]


def _ts(t: datetime) -> Column:
    return F.lit(t).cast("timestamp")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def topic_read(spark: SparkSession, tables_dir: str, pattern: str = "app_start_.*") -> DataFrame:
    """Records of every topic whose whole name matches ``pattern``."""
    return T.select_topics(messages(spark, tables_dir), pattern=pattern).select(*RECORD_COLUMNS)


def topic_read_range(spark: SparkSession, tables_dir: str, last: int = 50) -> DataFrame:
    """The last ``last`` offsets of every partition of the clean topic."""
    m = T.select_topics(messages(spark, tables_dir), names=[CLEAN_TOPIC])
    return T.read_range(m, T.last_n_ranges(m, last)).select(
        "topic", "partition", "offset", "key", "value", "timestamp")


def topic_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges inside every log partition."""
    return T.offset_gaps(messages(spark, tables_dir))


def topic_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics with data, their partitions and record counts."""
    return T.describe(messages(spark, tables_dir))


def topic_offset_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and next offset per partition."""
    return T.offset_bounds(messages(spark, tables_dir))


def topic_offset_for_time(spark: SparkSession, tables_dir: str, at: datetime = LOOKUP_TIME) -> DataFrame:
    """Per partition, the first offset at or after ``at``."""
    return T.offset_for_time(messages(spark, tables_dir), _ts(at))


def topic_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identities left after removing retried sends."""
    return T.first_copies(messages(spark, tables_dir)).select(*T.IDS)


def topic_read_committed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identities visible to a read-committed consumer."""
    return T.read_committed(messages(spark, tables_dir), _table(spark, tables_dir, "txn_status")).select(*T.IDS)


def topic_exactly_once_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed records, each once: read-committed, then retries removed."""
    visible = T.read_committed(messages(spark, tables_dir), _table(spark, tables_dir, "txn_status"))
    return T.first_copies(visible).select(*T.IDS, "key", "value")


def txn_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and records per topic by transaction outcome."""
    s = T.txn_state(messages(spark, tables_dir), _table(spark, tables_dir, "txn_status"))
    return s.groupBy("topic", "state").agg(
        F.count_distinct("txn_id").alias("txns"), F.count(F.lit(1)).alias("records"))


def compaction_lag_ms(spark: SparkSession, tables_dir: str, topic: str) -> int:
    """The topic's minimum compaction lag (0 when unset); one config row."""
    row = (_table(spark, tables_dir, "topic_configs").where(F.col("topic") == topic)
           .select("min_compaction_lag_ms").first())
    return int(row[0]) if row is not None and row[0] is not None else 0


def topic_compact(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Identities kept by compacting the profile topic at ``as_of``.

    The lag is read first so the spared-records cutoff is a literal: the
    timestamp filter then reaches the Parquet scan and skips old row groups.
    """
    m = T.select_topics(messages(spark, tables_dir), names=[PROFILE_TOPIC])
    lag = compaction_lag_ms(spark, tables_dir, PROFILE_TOPIC)
    return T.compact_ids(m, _ts(as_of - timedelta(milliseconds=lag)))


def topic_retain_time(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Identities left after time retention at ``as_of``."""
    return T.retain_time(messages(spark, tables_dir), _table(spark, tables_dir, "topic_configs"),
                         _ts(as_of)).select(*T.IDS)


def topic_retain_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identities left after size retention."""
    return T.retain_size(messages(spark, tables_dir), _table(spark, tables_dir, "topic_configs")).select(*T.IDS)


def topic_retain_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identities at or above their partition's log start."""
    return T.retain_offset(messages(spark, tables_dir), _table(spark, tables_dir, "log_starts")).select(*T.IDS)


def maintained_log(msgs: DataFrame, configs: DataFrame, log_starts: DataFrame, as_of: Column) -> DataFrame:
    """Every record that each applicable cleanup rule keeps.

    Rules are judged on the full input log: time and size retention for
    ``delete`` topics, compaction for ``compact`` topics, log start for all.
    The kept identities are intersected, then joined back to the records on
    the unique (topic, partition, offset); offsets never change.
    """
    policy = configs.select("topic", F.col("cleanup_policy").alias("_policy"),
                            F.coalesce(F.col("min_compaction_lag_ms"), F.lit(0)).alias("_lag"))
    tagged = msgs.join(policy, "topic", "left")
    compact = tagged.where(F.col("_policy") == "compact")
    spare = F.timestamp_add("MILLISECOND", -F.col("_lag"), as_of)
    compact_keep = T.compact_ids(compact, spare)
    rest = tagged.where(F.col("_policy").isNull() | (F.col("_policy") != "compact")).drop("_policy", "_lag")
    time_keep = T.retain_time(rest, configs, as_of).select(*T.IDS)
    size_keep = T.retain_size(rest, configs).select(*T.IDS)
    delete_keep = time_keep.join(size_keep, T.IDS, "left_semi")
    start_keep = T.retain_offset(msgs.select(*T.IDS), log_starts).select(*T.IDS)
    keep = compact_keep.unionByName(delete_keep).join(start_keep, T.IDS, "left_semi")
    return msgs.join(keep, T.IDS, "left_semi")


def topic_housekeeping(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF,
                       path: str | None = None) -> DataFrame:
    """Apply every topic's cleanup settings and write the maintained log.

    The result is written as a new version (a fresh folder, or ``path``, which
    must not exist yet) and read back.
    """
    if path and session.path_exists(spark, path):
        raise FileExistsError(f"{path} holds a log already; write each version to a new folder")
    target = path or session.new_folder(spark, "topic_log_version")
    kept = maintained_log(messages(spark, tables_dir), _table(spark, tables_dir, "topic_configs"),
                          _table(spark, tables_dir, "log_starts"), _ts(as_of))
    store.append_store(kept, target)
    return store.read_store(spark, target).select(*RECORD_COLUMNS)


def topic_replay_ordered(spark: SparkSession, tables_dir: str, topic: str = RAW_TOPIC) -> DataFrame:
    """The topic's records with each partition emitted by one task in offset order.

    Records are hash-partitioned on (topic, partition), so every log
    partition is written by exactly one task (as one consumer owns a
    partition), then sorted by (partition, offset) inside each task. Several
    small log partitions may share a task; none is split.
    """
    m = T.select_topics(messages(spark, tables_dir), names=[topic])
    return (m.select("topic", "partition", "offset", "key", "value")
            .repartition("topic", "partition")
            .sortWithinPartitions("topic", "partition", "offset"))


def topic_next_batch(spark: SparkSession, tables_dir: str, n: int = 1000, topic: str = RAW_TOPIC) -> DataFrame:
    """The next ``n`` pending records: a gap-free prefix of every partition."""
    m = T.select_topics(messages(spark, tables_dir), names=[topic])
    return m.orderBy("offset", "partition").limit(n).select("topic", "partition", "offset", "key", "value")


def topic_resume(spark: SparkSession, tables_dir: str, group: str = "log-loader",
                 topic: str = RAW_TOPIC, reset: str = "earliest") -> DataFrame:
    """Records the group has not yet consumed."""
    return T.resume(messages(spark, tables_dir), _table(spark, tables_dir, "consumer_offsets"),
                    group, [topic], reset).select("topic", "partition", "offset", "key", "value")


def topic_next_offsets(spark: SparkSession, tables_dir: str, group: str = "log-loader",
                       topic: str = RAW_TOPIC) -> DataFrame:
    """Positions to save after consuming what ``topic_resume`` returns."""
    offsets = _table(spark, tables_dir, "consumer_offsets")
    batch = T.resume(messages(spark, tables_dir), offsets, group, [topic], "earliest")
    return T.next_positions(batch, offsets, group, [topic])


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved position, log end and lag per group and partition."""
    return T.consumer_lag(messages(spark, tables_dir), _table(spark, tables_dir, "consumer_offsets"))


def consumer_group_catchup(spark: SparkSession, tables_dir: str, size: int = 1000) -> DataFrame:
    """Batches of ``size`` records that each group has yet to read."""
    return T.catchup(messages(spark, tables_dir), _table(spark, tables_dir, "consumer_offsets"), size)


def consumer_reread_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of the log that a group read again after going back."""
    return T.reread_ranges(messages(spark, tables_dir), _table(spark, tables_dir, "consumer_offsets"))


def topic_resize_build(spark: SparkSession, tables_dir: str, root: str | None = None, topic: str = RAW_TOPIC, partitions: int = 16) -> DataFrame:
    """Move ``topic`` to the new topic ``app_start_wide`` with another number of
    partitions, and every consumer group's position with it.

    Below ``root`` (by default a new folder) the tables ``app_start_wide`` and
    ``positions`` get new content; the old topic and its positions stay as they
    are.
    """
    root = root or session.new_folder(spark, "topic_resize")
    msgs = T.select_topics(messages(spark, tables_dir), names=[topic])
    wide = replace_table(T.resized(msgs, partitions), f"{root}/app_start_wide")
    offsets = _table(spark, tables_dir, "consumer_offsets").where(F.col("topic") == topic)
    positions = T.moved_positions(wide, T.consumer_lag(msgs, offsets), partitions)
    replace_table(positions.withColumn("topic", F.lit("app_start_wide")).withColumn("committed_at", F.current_timestamp()), f"{root}/positions")
    return wide


def topic_partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, bytes, distinct keys and busiest key's share per partition."""
    return T.partition_skew(messages(spark, tables_dir))


def topic_key_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with at least 1% of their topic's records."""
    return T.key_heavy_hitters(messages(spark, tables_dir), 0.01)


def topic_distinct_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys per partition (HyperLogLog++, 1% rsd)."""
    return messages(spark, tables_dir).groupBy(*T.P).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("key", 0.01).alias("distinct_keys"))


def topic_route(spark: SparkSession, tables_dir: str, n: int = 6, topic: str = RAW_TOPIC) -> DataFrame:
    """New partition for re-sending a topic: key hash, else round robin."""
    m = T.select_topics(messages(spark, tables_dir), names=[topic])
    return m.select("topic", "partition", "offset", T.route(m, n).alias("new_partition"))


def send_all_to_zero(df: DataFrame) -> Column:
    """Sample routing rule: every record goes to partition 0."""
    return F.lit(0)


def topic_route_custom(spark: SparkSession, tables_dir: str, rule=send_all_to_zero, n: int = 3,
                       topic: str = PROFILE_TOPIC) -> DataFrame:
    """Partition by a user rule; any result outside 0..n-1 fails the job."""
    m = T.select_topics(messages(spark, tables_dir), names=[topic])
    return m.select("topic", "partition", "offset", T.check_partition(rule(m), n).alias("new_partition"))


def profile_latest(spark: SparkSession, tables_dir: str, at: datetime | None = None) -> DataFrame:
    """Latest decodable profile per key of the profile topic (optionally as of ``at``)."""
    m = T.select_topics(messages(spark, tables_dir), names=[PROFILE_TOPIC])
    if at is not None:
        m = m.where(F.col("timestamp") <= _ts(at))
    return T.decoded_profiles(T.latest_per_key(m))


def topic_snapshot_at_time(spark: SparkSession, tables_dir: str, at: datetime = LOOKUP_TIME) -> DataFrame:
    """Each user's profile as it stood at ``at``."""
    return profile_latest(spark, tables_dir, at).select("uid", "user_id", "username", "partition", "offset")


def profile_state_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Materialize the latest profile per user; a rerun replaces the table."""
    target = path or session.new_folder(spark, "profile_table")
    latest = profile_latest(spark, tables_dir).select(
        "uid", "user_id", "username", F.col("timestamp").alias("updated_at"))
    latest.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def profile_history_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write which profile each user had from when to when, as the new content
    of the table in ``root`` (by default a new folder)."""
    m = T.select_topics(messages(spark, tables_dir), names=[PROFILE_TOPIC])
    return replace_table(T.profile_history(m), root or session.new_folder(spark, "profile_history"))


def records_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User rows as message bytes: uid key, id-length-name frame value."""
    u = _table(spark, tables_dir, "app_users")
    return u.select("user_id", FR.utf8(F.col("uid")).alias("key"),
                    FR.encode_frame(F.col("user_id"), F.col("username")).alias("value"))


def records_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile messages decoded: key text, user id and name."""
    m = T.select_topics(messages(spark, tables_dir), names=[PROFILE_TOPIC])
    return m.select("partition", "offset", FR.text_of(F.col("key")).alias("key_text"),
                    FR.frame_user_id(F.col("value")).alias("user_id"),
                    FR.frame_name(F.col("value")).alias("username"))


def profile_records(users: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Framed, keyed, routed profile records for every user."""
    key = FR.utf8(F.col("uid"))
    return users.select(
        F.lit(topic).alias("topic"), "user_id",
        key.alias("key"), FR.encode_frame(F.col("user_id"), F.col("username")).alias("value"),
        FR.hash_partition(key, partitions).alias("partition"))


def topic_assign_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets for one new profile record per user after each partition's end."""
    users = _table(spark, tables_dir, "app_users")
    new = profile_records(users, PROFILE_TOPIC, 4)
    existing = T.select_topics(messages(spark, tables_dir), names=[PROFILE_TOPIC])
    return store.assign_offsets(new, existing, "user_id").select("partition", "offset", "user_id")


def publish_profiles(users: DataFrame, store_path: str, topic: str, partitions: int) -> None:
    """Append every user's framed profile to ``topic`` in a Parquet store."""
    spark = users.sparkSession
    existing = T.select_topics(store.read_store(spark, store_path), names=[topic])
    recs = store.assign_offsets(profile_records(users, topic, partitions), existing, "user_id")
    store.append_store(recs.withColumn("timestamp", F.current_timestamp()).drop("user_id"), store_path)


def topic_publish_profiles(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish all users to a fresh ``user_profile_v2`` topic and read it back."""
    target = path or session.new_folder(spark, "topic_store")
    publish_profiles(_table(spark, tables_dir, "app_users"), target, "user_profile_v2", 4)
    return T.select_topics(store.read_store(spark, target), names=["user_profile_v2"]).select(
        "topic", "partition", "offset", "key", "value", "timestamp")


def write_lines(events: DataFrame, store_path: str, topic: str, partitions: int) -> None:
    """Append log lines as unkeyed records spread round robin over partitions."""
    spark = events.sparkSession
    indexed = dense_index(events.select("body"), "_i")
    existing = T.select_topics(store.read_store(spark, store_path), names=[topic])
    recs = indexed.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.col("_i"), F.lit(partitions)).cast("int").alias("partition"),
        F.floor(F.col("_i") / F.lit(partitions)).cast("bigint").alias("_seq"),
        F.lit(None).cast("binary").alias("key"),
        FR.utf8(F.col("body")).alias("value"))
    ends = store.end_offsets(existing)
    out = (recs.join(F.broadcast(ends), T.P, "left")
           .withColumn("offset", F.coalesce(F.col("_end"), F.lit(0)) + F.col("_seq"))
           .withColumn("timestamp", F.current_timestamp()).drop("_seq", "_end"))
    store.append_store(out, store_path)


def topic_write(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Append every app_logs line to a new 3-partition topic and read it back."""
    target = path or session.new_folder(spark, "topic_store")
    write_lines(read_raw_events(spark, table_path(tables_dir, "app_logs")), target, "app_start_replay", 3)
    return T.select_topics(store.read_store(spark, target), names=["app_start_replay"]).select(
        "topic", "partition", "offset", "key", "value", "timestamp")


def relay_clean_records(msgs: DataFrame) -> DataFrame:
    """Raw-log records whose value passes log cleaning, as relay output rows."""
    lines = msgs.where(F.col("value").isNotNull()).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "key",
        FR.text_of(F.col("value")).alias("body"), F.create_map().cast("map<string,string>").alias("headers"))
    c = log_ops.classify(lines).where(F.col("_reason").isNull())
    return c.select("src_partition", "src_offset", "key",
                    FR.utf8(F.col("_payload")).alias("value"), F.col("_logtime").alias("logtime"))


def split_ok_bad(msgs: DataFrame) -> DataFrame:
    """Each raw-log record routed to ``app_start_ok`` or ``app_start_bad``."""
    lines = msgs.select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "value",
        F.coalesce(FR.text_of(F.col("value")), F.lit("")).alias("body"),
        F.create_map().cast("map<string,string>").alias("headers"))
    c = log_ops.classify(lines)
    ok = F.col("value").isNotNull() & F.col("_reason").isNull()
    return c.select(F.when(ok, F.lit("app_start_ok")).otherwise(F.lit("app_start_bad")).alias("topic"),
                    "src_partition", "src_offset", "value")


# DuckDB statements of what the message-log queries return, over views named
# as the tables; tests compare each query with its statement.
_STATE = """state AS (
    SELECT m.*, CASE WHEN m.txn_id IS NULL THEN 'none' ELSE coalesce(t.status, 'open') END AS state
    FROM topic_messages m LEFT JOIN txn_status t ON t.txn_id = m.txn_id)"""
_COMMITTED = f"""{_STATE},
stable AS (SELECT topic, "partition", min("offset") AS stable_end FROM state
           WHERE state = 'open' GROUP BY topic, "partition"),
visible AS (SELECT s.* FROM state s LEFT JOIN stable e USING (topic, "partition")
            WHERE (e.stable_end IS NULL OR s."offset" < e.stable_end)
              AND s.state IN ('none', 'committed'))"""
_BOUNDS = """bounds AS (SELECT topic, "partition", min("offset") AS begin_offset,
                   max("offset") + 1 AS end_offset FROM topic_messages GROUP BY topic, "partition")"""
_RESUME = f"""{_BOUNDS},
pos AS (SELECT topic, "partition", arg_max(next_offset, committed_at) AS position
        FROM consumer_offsets WHERE group_id = 'log-loader' AND topic = 'app_start_raw'
        GROUP BY topic, "partition"),
starts AS (SELECT b.topic, b."partition",
                  CASE WHEN p.position BETWEEN b.begin_offset AND b.end_offset THEN p.position
                       ELSE b.begin_offset END AS start
           FROM bounds b LEFT JOIN pos p USING (topic, "partition") WHERE b.topic = 'app_start_raw'),
resumed AS (SELECT m.* FROM topic_messages m JOIN starts s USING (topic, "partition")
            WHERE m."offset" >= s.start)"""

TOPIC_OFFSET_BOUNDS_SQL = f"WITH {_BOUNDS} SELECT * FROM bounds"

TOPIC_OFFSET_FOR_TIME_SQL = """
SELECT topic, "partition",
       min(CASE WHEN "timestamp" >= TIMESTAMPTZ '2024-03-15 00:00:00+00' THEN "offset" END) AS "offset"
FROM topic_messages GROUP BY topic, "partition"
"""

TOPIC_DESCRIBE_SQL = """
SELECT topic, count(DISTINCT "partition") AS partitions,
       list_sort(list(DISTINCT "partition")) AS partition_list, count(*) AS records
FROM topic_messages GROUP BY topic
"""

TOPIC_DEDUP_SQL = """
SELECT topic, "partition", "offset" FROM topic_messages WHERE producer_id IS NULL OR sequence IS NULL
UNION ALL
SELECT topic, "partition", min("offset") FROM topic_messages
WHERE producer_id IS NOT NULL AND sequence IS NOT NULL
GROUP BY topic, "partition", producer_id, sequence
"""

TOPIC_READ_COMMITTED_SQL = f'WITH {_COMMITTED} SELECT topic, "partition", "offset" FROM visible'

TOPIC_EXACTLY_ONCE_VIEW_SQL = f"""
WITH {_COMMITTED}
SELECT topic, "partition", "offset", "key", "value" FROM visible
WHERE producer_id IS NULL OR sequence IS NULL
UNION ALL
SELECT topic, "partition", "offset", "key", "value" FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", producer_id, sequence
                                 ORDER BY "offset") AS rn
    FROM visible WHERE producer_id IS NOT NULL AND sequence IS NOT NULL) WHERE rn = 1
"""

TXN_OUTCOME_SUMMARY_SQL = f"""
WITH {_STATE}
SELECT topic, state, count(DISTINCT txn_id) AS txns, count(*) AS records FROM state GROUP BY topic, state
"""

TOPIC_COMPACT_SQL = """
WITH m AS (SELECT * FROM topic_messages WHERE topic = 'user_profile' AND "key" IS NOT NULL),
lag AS (SELECT coalesce(max(min_compaction_lag_ms), 0) AS lag_ms FROM topic_configs
        WHERE topic = 'user_profile'),
last AS (SELECT topic, "partition", "key", max("offset") AS last_offset FROM m
         GROUP BY topic, "partition", "key")
SELECT m.topic, m."partition", m."offset" FROM m JOIN last USING (topic, "partition", "key"), lag
WHERE m."offset" = last.last_offset
   OR m."timestamp" >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - to_milliseconds(lag.lag_ms)
"""

TOPIC_RETAIN_TIME_SQL = """
SELECT m.topic, m."partition", m."offset"
FROM topic_messages m LEFT JOIN topic_configs c USING (topic)
WHERE c.cleanup_policy IS DISTINCT FROM 'delete'
   OR m."timestamp" >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - to_milliseconds(coalesce(
        c.retention_ms, CAST(c.retention_minutes AS BIGINT) * 60000,
        CAST(c.retention_hours AS BIGINT) * 3600000, 604800000))
"""

TOPIC_RETAIN_SIZE_SQL = """
WITH sized AS (
    SELECT m.topic, m."partition", m."offset", c.retention_bytes AS budget,
           sum(coalesce(octet_length(m."key"), 0) + coalesce(octet_length(m."value"), 0)) OVER (
               PARTITION BY m.topic, m."partition" ORDER BY m."offset" DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS from_top,
           c.cleanup_policy
    FROM topic_messages m LEFT JOIN topic_configs c USING (topic))
SELECT topic, "partition", "offset" FROM sized
WHERE cleanup_policy IS DISTINCT FROM 'delete' OR budget IS NULL OR from_top <= budget
"""

TOPIC_RETAIN_OFFSET_SQL = """
WITH s AS (SELECT topic, "partition", arg_max(start_offset, moved_at) AS start_offset
           FROM log_starts GROUP BY topic, "partition")
SELECT m.topic, m."partition", m."offset" FROM topic_messages m LEFT JOIN s USING (topic, "partition")
WHERE s.start_offset IS NULL OR m."offset" >= s.start_offset
"""

TOPIC_READ_SQL = """
SELECT topic, "partition", "offset", "key", "value", "timestamp", producer_id, sequence, txn_id
FROM topic_messages WHERE regexp_full_match(topic, 'app_start_.*')
"""

TOPIC_READ_RANGE_SQL = f"""
WITH {_BOUNDS}
SELECT m.topic, m."partition", m."offset", m."key", m."value", m."timestamp"
FROM topic_messages m JOIN bounds b USING (topic, "partition")
WHERE m.topic = 'app_start_clean' AND m."offset" >= greatest(b.begin_offset, b.end_offset - 50)
  AND m."offset" < b.end_offset
"""

TOPIC_NEXT_BATCH_SQL = """
SELECT topic, "partition", "offset", "key", "value" FROM topic_messages
WHERE topic = 'app_start_raw' ORDER BY "offset", "partition" LIMIT 1000
"""

TOPIC_RESUME_SQL = f'WITH {_RESUME} SELECT topic, "partition", "offset", "key", "value" FROM resumed'

TOPIC_NEXT_OFFSETS_SQL = f"""
WITH {_RESUME},
got AS (SELECT topic, "partition", max("offset") + 1 AS next_read FROM resumed GROUP BY topic, "partition")
SELECT 'log-loader' AS group_id, coalesce(g.topic, p.topic) AS topic,
       coalesce(g."partition", p."partition") AS "partition",
       coalesce(g.next_read, p.position) AS next_offset
FROM got g FULL OUTER JOIN pos p ON g.topic = p.topic AND g."partition" = p."partition"
"""

CONSUMER_LAG_SQL = f"""
WITH {_BOUNDS},
pairs AS (SELECT DISTINCT group_id, topic FROM consumer_offsets),
pos AS (SELECT group_id, topic, "partition", arg_max(next_offset, committed_at) AS position
        FROM consumer_offsets GROUP BY group_id, topic, "partition"),
j AS (SELECT p.group_id, b.topic, b."partition", q.position, b.begin_offset, b.end_offset
      FROM pairs p JOIN bounds b ON b.topic = p.topic
      LEFT JOIN pos q ON q.group_id = p.group_id AND q.topic = b.topic AND q."partition" = b."partition")
SELECT group_id, topic, "partition", position, end_offset,
       position IS NOT NULL AND (position < begin_offset OR position > end_offset) AS out_of_range,
       CASE WHEN position IS NOT NULL AND position BETWEEN begin_offset AND end_offset
            THEN end_offset - position ELSE end_offset - begin_offset END AS lag
FROM j
"""

TOPIC_PARTITION_SKEW_SQL = """
WITH per_key AS (
    SELECT topic, "partition", "key", count(*) AS n,
           sum(coalesce(octet_length("key"), 0) + coalesce(octet_length("value"), 0)) AS b
    FROM topic_messages GROUP BY topic, "partition", "key")
SELECT topic, "partition", CAST(sum(n) AS BIGINT) AS records, CAST(sum(b) AS BIGINT) AS bytes,
       count("key") AS distinct_keys,
       coalesce(max(CASE WHEN "key" IS NOT NULL THEN n END), 0) / sum(n) AS top_key_share
FROM per_key GROUP BY topic, "partition"
"""

TOPIC_CONSUME_RESUME_SQL = f'WITH {_RESUME} SELECT topic, "partition", "offset", "value" FROM resumed'

TOPIC_OFFSET_GAPS_SQL = """
WITH n AS (SELECT topic, "partition", "offset",
                  lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
           FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages))
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""
