"""Streaming consumers, relays and maintainers of message logs.

Sources are Parquet folders of message records read as file streams (a
Kafka source gives the same columns). Append-only outputs go to file sinks,
whose commit log and the query checkpoint make output and consumer progress
one commit; state-shaped outputs are written as batch-id versions.
"""

from __future__ import annotations

import json
from itertools import groupby, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks import session
from eventworks.operators import topics as T
from eventworks.operators.ordering import position
from eventworks.plans.topic_jobs import relay_clean_records, split_ok_bad
from eventworks.sources.tables import MESSAGE_SCHEMA, stream_table
from eventworks.streaming import runner

RELAYED_TOPIC = "app_start_relayed"
COMPACT_SCHEMA = "partition INT, key BINARY, offset BIGINT, value BINARY, timestamp TIMESTAMP"


def _topic_stream(spark: SparkSession, source: str, topic: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, source, MESSAGE_SCHEMA, max_files).where(F.col("topic") == topic)


def relay_clean(spark: SparkSession, source: str, out: str, checkpoint: str,
                topic: str = "app_start_raw", max_files_per_trigger: int | None = None) -> None:
    """Consume raw log records, keep those that clean, produce them to topic
    ``app_start_relayed`` of the topic store in ``out`` (a folder per topic).

    Each output row names its source record (``src_partition``,
    ``src_offset``), so any downstream broker copy can be deduplicated too.
    """
    recs = relay_clean_records(_topic_stream(spark, source, topic, max_files_per_trigger))
    w = (recs.withColumn("topic", F.lit(RELAYED_TOPIC)).writeStream.format("parquet").outputMode("append")
         .partitionBy("topic").option("checkpointLocation", checkpoint))
    runner.run_available(w, out)


def read_relayed(spark: SparkSession, out: str) -> DataFrame:
    """Committed records of topic ``app_start_relayed``."""
    schema = "src_partition INT, src_offset BIGINT, key BINARY, value BINARY, logtime STRING, topic STRING"
    return read_sink(spark, out, schema).where(F.col("topic") == RELAYED_TOPIC).drop("topic")


def write_atomic(spark: SparkSession, source: str, out: str, checkpoint: str,
                 topic: str = "app_start_raw", max_files_per_trigger: int | None = None) -> None:
    """Route each record to ``app_start_ok`` or ``app_start_bad`` in one sink.

    Both output topics are folders of one file sink partitioned by topic, so
    a batch's files for both become visible in one commit-log entry, and a
    failed batch's files are never listed.
    """
    routed = split_ok_bad(_topic_stream(spark, source, topic, max_files_per_trigger))
    w = (routed.writeStream.format("parquet").outputMode("append").partitionBy("topic")
         .option("checkpointLocation", checkpoint))
    runner.run_available(w, out)


def read_sink(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Committed content of a file sink (read through its commit log)."""
    return spark.read.schema(schema).parquet(out)


def dedup(spark: SparkSession, source: str, out: str, checkpoint: str, delay: str = "1 hour",
          max_files_per_trigger: int | None = None) -> None:
    """Drop redelivered records across batches by producer id and sequence.

    A record is a redelivery when its (topic, partition, producer_id,
    sequence) was already seen less than ``delay`` ago. Ids are remembered
    by arrival time (the micro-batch time), not by the records' own
    timestamps: the state still forgets every id after ``delay``, but a
    record whose timestamp is old, or that arrives in an unexpected order, is
    never dropped as late. Records without ids are keyed by their own offset,
    so only exact redeliveries of them drop. Across batches the copy that
    arrived first survives; when copies arrive in the same micro-batch, which
    one survives follows arrival order, not offset (the batch job
    ``operators.topics.first_copies`` keeps the smallest offset).
    """
    m = stream_table(spark, source, MESSAGE_SCHEMA, max_files_per_trigger)
    has_ids = F.col("producer_id").isNotNull() & F.col("sequence").isNotNull()
    keyed = (m.withColumn("_pid", F.when(has_ids, F.col("producer_id")))
             .withColumn("_seq", F.when(has_ids, F.col("sequence")))
             .withColumn("_own", F.when(~has_ids, F.col("offset")))
             .withColumn("_seen", F.current_timestamp()))
    kept = (keyed.withWatermark("_seen", delay)
            .dropDuplicatesWithinWatermark(["topic", "partition", "_pid", "_seq", "_own"])
            .drop("_pid", "_seq", "_own", "_seen"))
    w = kept.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    runner.run_available(w, out)


def compact(spark: SparkSession, source: str, root: str, checkpoint: str, topic: str = "user_profile",
            max_files_per_trigger: int | None = None) -> None:
    """Keep the record with the largest offset per (partition, key) as state.

    Each batch writes the latest record of the keys it holds. No state is
    kept between batches: the largest offset of a key's rows decides when they
    are merged.
    """
    m = _topic_stream(spark, source, topic, max_files_per_trigger).where(F.col("key").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        runner.write_changes(_largest_offset(batch), root, batch_id, COMPACT_SCHEMA, _largest_offset)

    runner.run_available(m.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))


def _largest_offset(records: DataFrame) -> DataFrame:
    return records.groupBy("partition", "key").agg(
        F.max(F.struct("offset", "value", "timestamp")).alias("r")
    ).select("partition", "key", "r.offset", "r.value", "r.timestamp")


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    return runner.read_state(spark, root, COMPACT_SCHEMA, _largest_offset)


POSITION_SCHEMA = "topic STRING, partition INT, start BIGINT"
BATCH_SCHEMA = "topic STRING, partition INT, offset BIGINT, value BINARY"
#: Records that one task numbers at most when batches are planned.
PLAN_RANGE = 1 << 16


def consume_from_positions(spark: SparkSession, msgs: DataFrame, offsets: DataFrame, group: str,
                           topic: str, root: str, max_records: int = 1000,
                           reset: str = "earliest", stop_after: int | None = None) -> int:
    """Consume ``topic`` in batches of at most ``max_records`` from saved positions.

    State lives under ``root``: ``batches/v=<n>`` holds batch n's records and
    ``positions/<n>.json`` the positions after it (``0`` those that the group
    resumes from). Saving the positions is the commit: readers see no batch
    before it, and a restart goes on from the newest positions and replaces
    what was not committed, so no record is lost or written twice. Partitions
    that have appeared since the last run start where the group's own commits
    or ``reset`` say. Returns the number of the last committed batch.

    Each run divides what is pending into batches and writes them in one job;
    it then commits one batch after the other, which takes one small file
    each. A batch takes an equal number of records from every partition that has
    some left, in offset order, and is full unless it is the last: the number of
    batches follows the records, not the partition with most of them. Positions
    have one row per log partition.

    This loop serves stores without a streaming offset source. On Kafka, the
    same job is a stream with ``startingOffsets`` from the saved positions,
    ``maxOffsetsPerTrigger`` and a checkpoint.
    """
    batch_root = f"{root}/batches"
    msgs = T.select_topics(msgs, names=[topic])
    n = _last_batch(spark, root)
    at: dict[tuple[str, int], int] = {}
    if n is not None:
        at = {(r["topic"], r["partition"]): r["start"] for r in positions(spark, root).collect()}
    known = spark.createDataFrame([(*p, start) for p, start in at.items()], POSITION_SCHEMA)
    unseen = msgs.join(F.broadcast(known), T.P, "left_anti")
    new = {(r["topic"], r["partition"]): r["start"]
           for r in T.resume_starts(unseen, offsets, group, [topic], reset).collect()}
    at |= new
    if n is None:
        n = 0
        _save_positions(spark, root, n, at)
    elif new:  # saved at once, with an empty batch
        n += 1
        runner.write_version(spark.createDataFrame([], BATCH_SCHEMA), batch_root, n)
        _save_positions(spark, root, n, at)

    starts = spark.createDataFrame([(*p, at[p], i) for i, p in enumerate(sorted(at))], f"{POSITION_SCHEMA}, turn INT")
    pending = (msgs.select("topic", "partition", "offset", "value").join(F.broadcast(starts), T.P)
               .where(F.col("offset") >= F.col("start")))
    last = n - (-pending.count() // max_records)
    if last == n:
        return n
    # Partitions take turns, record by record, and every batch is full but the last.
    placed = position(pending, T.P, "offset", "place", PLAN_RANGE).withColumn("slot", F.col("place") * len(at) + F.col("turn"))
    number = F.floor(F.col("nth") / max_records) + n + 1
    (position(placed, ["topic"], "slot", "nth", PLAN_RANGE)
     .select("topic", "partition", "offset", "value", F.lpad(number.cast("string"), 12, "0").alias("v"))
     .repartition("v").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("v").parquet(batch_root))
    ends = (_batches(spark, root, n + 1, last).groupBy("v", *T.P).agg((F.max("offset") + 1).alias("next"))
            .orderBy("v").toLocalIterator())
    for v, read in islice(groupby(ends, key=lambda r: r["v"]), stop_after):
        at |= {(r["topic"], r["partition"]): r["next"] for r in read}
        _save_positions(spark, root, v, at)
        n = v
    return n


def _batches(spark: SparkSession, root: str, first: int, last: int) -> DataFrame:
    return (spark.read.schema(f"{BATCH_SCHEMA}, v BIGINT").parquet(f"{root}/batches")
            .where(F.col("v").between(first, last)))


def _last_batch(spark: SparkSession, root: str) -> int | None:
    names = session.list_children(spark, f"{root}/positions")
    return max((int(f.removesuffix(".json")) for f in names if f.endswith(".json")), default=None)


def _positions_path(root: str, n: int) -> str:
    return f"{root}/positions/{n:012d}.json"


def _save_positions(spark: SparkSession, root: str, n: int, at: dict[tuple[str, int], int]) -> None:
    lines = [json.dumps({"topic": t, "partition": p, "start": start}) for (t, p), start in at.items()]
    session.write_once(spark, _positions_path(root, n), "\n".join(lines))


def consumed(spark: SparkSession, root: str) -> DataFrame:
    """Records of every committed batch of ``consume_from_positions``."""
    last = _last_batch(spark, root)
    if not last:
        return spark.createDataFrame([], BATCH_SCHEMA)
    return _batches(spark, root, 1, last).drop("v")


def positions(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed positions of ``consume_from_positions``."""
    last = _last_batch(spark, root)
    return None if last is None else spark.read.schema(POSITION_SCHEMA).json(_positions_path(root, last))
