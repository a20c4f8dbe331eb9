"""Runnable log jobs and reports over a folder of tables.

Each function takes ``(spark, tables_dir)``, reads ``app_logs`` (and
``app_users`` where noted) from that folder and returns a DataFrame. None of
them collects data to the driver; aggregates combine map-side before their
one shuffle, which keeps the hot uid and the flood of empty lines cheap.
"""

from __future__ import annotations

import logging
import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventworks import session
from eventworks.functions import logline as L
from eventworks.operators import logs as ops
from eventworks.operators import returning, usage
from eventworks.operators.chain import transform_chain as run_chain
from eventworks.operators.joins import left_join_nullable
from eventworks.sources.tables import read_raw_events, read_table, replace_table, table_path

SCORES_FROM = date(2024, 3, 25)


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_events(spark, table_path(tables_dir, "app_logs"))


def log_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid app-start lines, tagged with their log day (flagship job)."""
    return ops.log_clean(raw_events(spark, tables_dir))


def log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines cleaning drops, with the first check they failed."""
    return ops.log_rejects(raw_events(spark, tables_dir))


def log_extract_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token 7 of every line, unchecked."""
    return ops.log_extract_payload(raw_events(spark, tables_dir))


def log_tag_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line tagged with token 0 as its log day."""
    return ops.log_tag_day(raw_events(spark, tables_dir))


def log_drop_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines, untouched."""
    return ops.log_drop_invalid(raw_events(spark, tables_dir))


def log_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its validated event time."""
    return ops.log_event_time(raw_events(spark, tables_dir))


def log_event_date(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Valid lines with the event day in ``zone``."""
    return ops.log_event_date(raw_events(spark, tables_dir), zone)


def log_payload_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid payloads as typed text columns."""
    return ops.log_payload_typed(raw_events(spark, tables_dir))


def log_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per collector host and reason."""
    c = ops.classify(raw_events(spark, tables_dir)).where(F.col("_reason").isNotNull())
    return (c.groupBy(F.col("headers").getItem("host").alias("host"), F.col("_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("lines")))


def log_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines whose event day is missing or differs from the log day."""
    clean = ops.log_clean(raw_events(spark, tables_dir))
    late = clean.where(F.col("event_date").isNull() | (F.col("event_date") != F.col("logtime")))
    return late.groupBy("logtime", "event_date").agg(F.count(F.lit(1)).alias("lines"))


def log_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts delivered more than once, with their copy counts."""
    events = raw_events(spark, tables_dir)
    return (events.groupBy("body").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def app_start_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid starts and exact distinct users per log day and channel."""
    starts = ops.valid_starts(raw_events(spark, tables_dir), ("uid", "channel"))
    return (starts.groupBy("logtime", ops.channel_or_unknown(F.col("channel")).alias("channel"))
            .agg(F.count(F.lit(1)).alias("starts"), F.count_distinct("uid").alias("users")))


def app_start_distinct_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the daily summary, with users estimated by HyperLogLog++ (1% rsd).

    Each task keeps a fixed-size sketch per group, so a day with billions of
    starts costs the same memory as a small one.
    """
    starts = ops.valid_starts(raw_events(spark, tables_dir), ("uid", "channel"))
    return (starts.groupBy("logtime", ops.channel_or_unknown(F.col("channel")).alias("channel"))
            .agg(F.count(F.lit(1)).alias("starts"),
                 F.approx_count_distinct("uid", 0.01).alias("users")))


def user_first_last_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uid: valid starts, first and last event time, distinct log days."""
    starts = ops.valid_starts(raw_events(spark, tables_dir), ("uid",)).where(F.col("uid").isNotNull())
    return starts.groupBy("uid").agg(
        F.count(F.lit(1)).alias("starts"),
        F.min("time_ms").alias("first_ms"),
        F.max("time_ms").alias("last_ms"),
        F.count_distinct("logtime").alias("log_days"),
    )


def app_start_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, runs of starts without a gap of half an hour."""
    return usage.sessions(ops.valid_starts(raw_events(spark, tables_dir), ("device_id",)))


def _active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.active_days(ops.valid_starts(raw_events(spark, tables_dir), ("uid",)))


def app_start_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users by first day, and how many of them came back how much later."""
    return usage.retention(_active_days(spark, tables_dir))


def user_activity_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Daily, weekly and monthly users with new, returned and lapsed ones,
    written as the new content of the table in ``root`` (by default a new folder)."""
    return replace_table(usage.activity(_active_days(spark, tables_dir)), root or session.new_folder(spark, "user_activity"))


def app_start_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed starts and their devices per app and system version, with subtotals."""
    return usage.error_report(ops.log_payload_typed(raw_events(spark, tables_dir)))


def user_return_scores(spark: SparkSession, tables_dir: str, cutoff: date = SCORES_FROM, root: str | None = None) -> DataFrame:
    """How likely each user is to come back in the week from ``cutoff`` on, and
    whether they did.

    Learns from the week before. The model and the scores are the new content
    of the folders ``model`` and ``scores`` below ``root`` (by default a new folder).
    """
    root = root or session.new_folder(spark, "user_return")
    days = _active_days(spark, tables_dir).persist()  # read several times: the log is parsed once
    try:
        model = returning.learn(returning.examples(days, cutoff - returning.WEEK))
        replace_table(model, f"{root}/model")
        return replace_table(returning.score(returning.examples(days, cutoff), model), f"{root}/scores")
    finally:
        days.unpersist()


def log_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of (log clock - event time) per log day.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy) and always returns observed values. Delays beyond 64 bits count
    as the largest or smallest 64-bit number.
    """
    c = ops.classify(raw_events(spark, tables_dir)).where(F.col("_reason").isNull())
    clock, event = L.log_clock_ms(F.col("body")), F.col("_time_ms")
    farthest = F.when(event < 0, F.lit(2**63 - 1)).otherwise(F.lit(-(2**63)))
    delays = c.select(
        F.col("_logtime").alias("logtime"),
        F.when(clock.isNotNull(), F.coalesce(F.try_subtract(clock, event), farthest)).alias("delay_ms"),
    ).where(F.col("delay_ms").isNotNull())
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    return delays.groupBy("logtime").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "logtime", "lines",
        F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"),
    )


def app_start_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid starts joined to the user table by exact uid; unknown users kept.

    A left join on uid. The hot uid is one key on the large side; adaptive
    execution splits that skewed partition across tasks, and broadcasts the
    user table instead whenever its measured size allows. Starts without a
    uid are spread by a row id rather than sent to one task as null keys.
    """
    starts = ops.valid_starts(raw_events(spark, tables_dir), ("uid",)).withColumn(
        "_row", F.monotonically_increasing_id())
    users = read_table(spark, tables_dir, "app_users").select(
        "uid", "user_id", "username", F.col("channel").alias("user_channel"))
    joined = left_join_nullable(starts, users, "uid", ["_row"])
    return joined.select("logtime", "time_ms", "uid", "user_id", "username", "user_channel")


def transform_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag each event with its log day, then drop invalid events.

    Writes the result and reads it back. Rows in and out of each step are
    logged; they are counted while the result is written.
    """
    steps = [
        ("log_tag_day", lambda d: ops.log_tag_day(d).select("body", "headers")),
        ("log_drop_invalid", ops.log_drop_invalid),
    ]
    out, report = run_chain(raw_events(spark, tables_dir), steps)
    path = session.new_folder(spark, "transform_chain")
    out.write.parquet(path)
    for row in report.rows():
        logging.getLogger(__name__).info("%(step)s: %(rows_in)d rows in, %(rows_out)d out", row)
    return spark.read.schema(out.schema).parquet(path)


def log_volume_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 3.5) -> DataFrame:
    """Start and reject volumes per log day and host, with unusual ones flagged."""
    return volume_anomalies(raw_events(spark, tables_dir), threshold)


def volume_anomalies(events: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Flag (log day, host) pairs whose start or reject volume is unusual.

    Each host's usual daily volume is learned as the median over its days,
    with the median absolute deviation (MAD) as its spread. A spread counts as
    no less than what chance alone gives a count of that size (the square root
    of the median), so that small hosts aren't flagged for a few lines more
    or less. A day is flagged when ``0.6745 * (x - median) / spread`` of its
    starts or its rejects exceeds ``threshold`` in size.

    A byte-order mark before the date is ignored; lines without a date as
    first token are left out. Rows: one per host (null is one) and day with
    lines, and with zero lines each other day from the host's first to the last
    day of the log, so that a host which falls silent shows. Days with less
    than a hundredth of the busiest day's lines don't extend the log: a few
    lines with a wrong date add no calendar of silent days.
    """
    c = ops.classify(events)
    day = F.regexp_extract("_logtime", "^\ufeff*([0-9]{4}-[0-9]{2}-[0-9]{2})$", 1)
    counts = (c.select(F.try_to_date(day, "yyyy-MM-dd").alias("day"), F.col("headers").getItem("host").alias("host"), "_reason")
              .where(F.col("day").isNotNull()).groupBy("day", "host")
              .agg(F.count_if(F.col("_reason").isNull()).alias("starts"), F.count("_reason").alias("rejects")))
    total = counts.groupBy("day").agg(F.sum(F.col("starts") + F.col("rejects")).alias("n"))
    real = total.where(F.col("n") * 100 >= total.agg(F.max("n")).scalar())
    last = real.agg(F.max("day")).scalar()
    first = F.greatest(F.min("day"), real.agg(F.min("day")).scalar())
    every = counts.groupBy("host").agg(first.alias("first")).where(F.col("first") <= last).select(
        F.explode(F.sequence("first", last)).alias("day"), "host", F.lit(0).cast("bigint").alias("starts"), F.lit(0).cast("bigint").alias("rejects"))
    scored = counts.unionByName(every).groupBy("day", "host").agg(F.sum("starts").alias("starts"), F.sum("rejects").alias("rejects"))
    by_host = Window.partitionBy("host")
    for m in ("starts", "rejects"):
        median = F.percentile_approx(m, 0.5, 10000).over(by_host)
        scored = scored.withColumn(f"{m}_median", median)
        mad = F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}_median")), 0.5, 10000).over(by_host)
        scored = scored.withColumn(f"{m}_mad", mad)
        chance = 0.6745 * F.sqrt(f"{m}_median")
        scored = scored.withColumn(f"{m}_z", 0.6745 * (F.col(m) - F.col(f"{m}_median"))
                                   / F.greatest(F.col(f"{m}_mad").cast("double"), chance, F.lit(1.0)))
    return scored.select(
        F.date_format("day", "yyyy-MM-dd").alias("logtime"), "host", "starts", "rejects",
        F.round("starts_z", 3).alias("starts_z"), F.round("rejects_z", 3).alias("rejects_z"),
        ((F.abs("starts_z") > threshold) | (F.abs("rejects_z") > threshold)).alias("anomaly"),
    )


def land_daily(events: DataFrame, root: str, batch: str) -> None:
    """Land one batch of raw events: clean lines and the quarantine, by day.

    Files go to ``<root>/batch=<batch>/run=<number>/outcome=<kept|rejected>/
    day=<day>``. Landing a batch again adds a run, and readers take the newest
    complete one: it replaces that batch as a whole and no other, even where
    it holds other days than before. ``day`` is for pruning only; the first
    token of a line, whatever it is, stands in the files as ``logtime``.

    Rows are shuffled by outcome and day, and Spark sizes the partitions: a
    busy day is split, and quiet days share a task.
    """
    out = ops.log_outcomes(events).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("kept")).otherwise(F.lit("rejected")))
    (out.withColumn("day", L.day_folder(F.col("logtime"))).hint("rebalance", "outcome", "day")
        .write.mode("errorifexists").partitionBy("outcome", "day")
        .parquet(f"{root}/batch={batch}/run={time.time_ns():020d}"))


def read_landed(spark: SparkSession, root: str, quarantine: bool = False) -> DataFrame:
    """The clean table (or the quarantine) of all batches landed in ``root``."""
    paths = []
    for batch in session.list_children(spark, root):
        runs = [f"{root}/{batch}/{r}" for r in session.list_children(spark, f"{root}/{batch}") if r.startswith("run=")]
        done = [r for r in runs if session.path_exists(spark, f"{r}/_SUCCESS")]
        paths += [max(done)] if done else []
    schema = ("body STRING, headers MAP<STRING,STRING>, logtime STRING, time_ms BIGINT, event_date STRING, "
              "reason STRING, batch STRING, run STRING, outcome STRING, day STRING")
    df = spark.read.schema(schema).option("basePath", root).parquet(*paths) if paths else spark.createDataFrame([], schema)
    df = df.where(F.col("outcome") == ("rejected" if quarantine else "kept"))
    return df.select("body", "headers", "reason") if quarantine else df.select(*ops.CLEAN_COLUMNS)


def log_ingest_daily(spark: SparkSession, tables_dir: str, root: str | None = None, batch: str = "1") -> DataFrame:
    """Land app_logs as batch ``batch`` of a day-partitioned clean table plus
    quarantine in ``root`` (a new folder by default), and read the table back.
    """
    root = root or session.new_folder(spark, "log_ingest_daily")
    land_daily(read_raw_events(spark, table_path(tables_dir, "app_logs")), root, batch)
    return read_landed(spark, root)


# DuckDB statement of the duplicate-line report (for tests).
LOG_DUPLICATE_LINES_SQL = """
SELECT body, count(*) AS copies FROM app_logs GROUP BY body HAVING count(*) > 1
"""


def log_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw collector events (body text and headers) read with a declared schema."""
    return raw_events(spark, tables_dir)


def log_write_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land clean events one folder per log day and read them back."""
    return log_ingest_daily(spark, tables_dir)
