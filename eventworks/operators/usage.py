"""How devices and users come back to the app, from its valid starts.

Input rows are what ``logs.valid_starts`` gives. Everything is first reduced
to one row per device and half hour, or per user and day, by aggregates that
combine before their shuffle; what is then ordered in a window is small even
for a device or user with a large part of all starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventworks.functions import logline as L
from eventworks.functions.text import is_blank

GAP_MS = 30 * 60 * 1000


def sessions(starts: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Runs of each device's starts without a gap of ``gap_ms`` or more:
    ``device_id, first_ms, starts, span_ms``.

    Takes ``device_id`` and ``time_ms``; starts without a device are left out,
    and starts of a device at the same time are one. Two starts in the same
    interval of ``gap_ms`` are never a gap apart, so only the intervals' first
    and last starts are put in order. Times may be any 64-bit integers.
    """
    t, width = F.col("time_ms"), F.lit(gap_ms)
    # division towards minus infinity, without leaving 64 bits
    interval = F.expr(f"time_ms div {gap_ms}") - F.when(t % width < 0, 1).otherwise(0)
    distinct = starts.where(F.col("device_id").isNotNull()).select("device_id", "time_ms").distinct()
    filled = distinct.groupBy("device_id", interval.alias("interval")).agg(
        F.min(t).alias("first"), F.max(t).alias("last"), F.count(F.lit(1)).alias("starts"))
    in_order = Window.partitionBy("device_id").orderBy("interval")
    gap = F.try_subtract(F.col("first"), F.lag("last").over(in_order))  # null: none before, or beyond 64 bits
    runs = filled.withColumn("new", F.when(gap < gap_ms, 0).otherwise(1))
    runs = runs.withColumn("run", F.sum("new").over(in_order))
    return runs.groupBy("device_id", "run").agg(
        F.min("first").alias("first_ms"), F.sum("starts").alias("starts"), (F.max("last") - F.min("first")).alias("span_ms")).drop("run")


def active_days(starts: DataFrame) -> DataFrame:
    """``uid, days``: the distinct log days on which each user started the app,
    in order. Starts without a uid or a real log day are left out."""
    days = starts.select("uid", L.log_day(F.col("logtime")).alias("day")).where("uid is not null and day is not null")
    return days.groupBy("uid").agg(F.array_sort(F.collect_set("day")).alias("days"))


def retention(days: DataFrame) -> DataFrame:
    """Users by the day of their first start and the days until they were back:
    ``cohort_day, days_after, users, cohort_users``. Takes ``active_days``."""
    cohort = F.get("days", 0)
    seen = days.select(cohort.alias("day"), F.explode("days").alias("back"))
    counts = seen.groupBy("day", F.date_diff("back", "day").alias("days_after")).agg(F.count(F.lit(1)).alias("users"))
    whole = F.max(F.when(F.col("days_after") == 0, F.col("users"))).over(Window.partitionBy("day"))
    return counts.select(F.date_format("day", "yyyy-MM-dd").alias("cohort_day"), "days_after", "users", whole.alias("cohort_users"))


def activity(days: DataFrame) -> DataFrame:
    """Per day with a start: distinct users of that day, of the 7 and of the 30
    days ending with it, users seen for the first time, those back after more
    than 7 days, and those whose last start lies 7 days back.

    Takes ``active_days``. A user's day counts for the days after it, up to the
    user's next one: plus one where that span begins, minus one where it ends.
    Adding up these steps by day gives the users of each window, and no window
    is built from the users themselves.
    """
    at = F.posexplode("days").alias("place", "day")
    rows = days.select("days", at)
    before, after = F.get("days", F.col("place") - 1), F.get("days", F.col("place") + 1)
    before = F.when(F.col("place") > 0, before)
    zero = dict.fromkeys(("day_users", "week_users", "month_users", "new_users", "returned_users", "lapsed_users"), F.lit(0))

    def step(day, **counts):
        return F.struct(day.alias("day"), *(F.coalesce(v.cast("bigint"), F.lit(0)).alias(k) for k, v in (zero | counts).items()))

    day, one = F.col("day"), F.lit(1)
    end = lambda n: F.least(F.date_add("day", n), after)
    steps = F.array(
        step(day, day_users=one, week_users=one, month_users=one, new_users=before.isNull(), returned_users=F.date_diff("day", before) > 7),
        step(end(7), week_users=-one), step(end(30), month_users=-one),
        step(F.date_add("day", 7), lapsed_users=after.isNull() | (F.date_diff(after, "day") > 7)))
    sums = rows.select(F.inline(steps)).groupBy("day").agg(*(F.sum(k).alias(k) for k in zero))
    # one row per day of the calendar at most
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    for k in ("week_users", "month_users"):
        sums = sums.withColumn(k, F.sum(k).over(so_far))
    return sums.where("day_users > 0").withColumn("day", F.date_format("day", "yyyy-MM-dd"))


def error_report(starts: DataFrame) -> DataFrame:
    """Starts, failed starts and their devices per app and system version, with
    subtotals: ``level, app_v, os_type, starts, failed_starts, devices,
    failed_devices``.

    Takes ``app_v``, ``os_type``, ``device_id`` and ``error_code``. A start
    failed if its code is neither blank nor ``0``. ``level`` names what a row
    adds up: ``version_os``, ``version``, ``os`` or ``all``. A null version is
    a group of its own on the levels that have versions.

    Starts are first added up per device, so that devices are counted without
    keeping a list of them, and subtotals are made from these sums.
    """
    failed = ~is_blank("error_code") & (F.col("error_code") != "0")
    by_device = starts.groupBy("app_v", "os_type", "device_id").agg(F.count(F.lit(1)).alias("starts"), F.count_if(failed).alias("failed"))
    sets = [["app_v", "os_type", "device_id"], ["app_v", "device_id"], ["os_type", "device_id"], ["device_id"]]
    level = F.when(F.grouping("app_v") + F.grouping("os_type") == 2, "all").when(F.grouping("app_v") == 1, "os").when(
        F.grouping("os_type") == 1, "version").otherwise("version_os")
    every = by_device.groupingSets(sets, "app_v", "os_type", "device_id").agg(
        level.alias("level"), F.sum("starts").alias("starts"), F.sum("failed").alias("failed"))
    return every.groupBy("level", "app_v", "os_type").agg(
        F.sum("starts").alias("starts"), F.sum("failed").alias("failed_starts"), F.count("device_id").alias("devices"),
        F.count_if(F.col("device_id").isNotNull() & (F.col("failed") > 0)).alias("failed_devices"))
