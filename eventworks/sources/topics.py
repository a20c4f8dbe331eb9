"""Topic stores: where message logs are read from and appended to.

Two stores share the message-table columns:

- a **Parquet store**: a folder partitioned by ``topic``, appended to by
  batch jobs. New records get offsets after each partition's current end,
  so offsets are never reused.
- a **Kafka cluster** through Spark's Kafka source and sink (needs the
  ``spark-sql-kafka`` package on the classpath). The broker assigns offsets
  and timestamps itself; ``partition`` may be set per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks import session
from eventworks.operators import ordering
from eventworks.operators.topics import P
from eventworks.sources.tables import MESSAGE_SCHEMA

STORE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp",
                 "producer_id", "sequence", "txn_id"]


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All records of a Parquet topic store (empty when it does not exist)."""
    if not session.path_exists(spark, path):
        return spark.createDataFrame([], MESSAGE_SCHEMA)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path).select(*STORE_COLUMNS)


def end_offsets(existing: DataFrame) -> DataFrame:
    """Next offset to write per (topic, partition) of existing records.

    One row per log partition: join it as a broadcast, since a shuffle by
    partition would put a whole log partition into one task.
    """
    return existing.groupBy(*P).agg((F.max("offset") + 1).alias("_end"))


def assign_offsets(records: DataFrame, existing: DataFrame, order: str,
                   width: int = ordering.DEFAULT_RANGE) -> DataFrame:
    """Number new records per partition after the current end, by ``order``.

    ``records`` carries ``topic``, ``partition`` and an integer ``order``
    column unique per partition; ``existing`` is the log as it stands. The
    first new record of a partition gets its end offset (0 when empty).
    """
    ranked = ordering.position(records, P, order, "_pos", width)
    return (ranked.join(F.broadcast(end_offsets(existing)), P, "left")
            .withColumn("offset", F.coalesce(F.col("_end"), F.lit(0)) + F.col("_pos"))
            .drop("_pos", "_end"))


def append_store(records: DataFrame, path: str) -> None:
    """Append records that already carry offsets to a Parquet topic store."""
    out = records
    for c, t in [("producer_id", "bigint"), ("sequence", "bigint"), ("txn_id", "string")]:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast(t))
    out.select(*STORE_COLUMNS).write.mode("append").partitionBy("topic").parquet(path)


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Send records to Kafka; ``partition``, when present, is honoured."""
    cols = [c for c in ("key", "value", "topic", "partition") if c in records.columns]
    writer = records.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str] | None = None,
               pattern: str | None = None, starting: str = "earliest", ending: str = "latest",
               read_committed: bool = False) -> DataFrame:
    """Batch read from Kafka by topic list or pattern, between offset specs."""
    r = spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    r = r.option("subscribePattern", pattern) if pattern else r.option("subscribe", ",".join(topics or []))
    if read_committed:
        r = r.option("kafka.isolation.level", "read_committed")
    return r.option("startingOffsets", starting).option("endingOffsets", ending).load()
