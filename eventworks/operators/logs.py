"""Transforms over raw app-start log events (``body``, ``headers``).

``classify`` does the one expensive step, parsing the JSON payload, exactly
once per line. The parse sits inside a one-row generator so that Catalyst
cannot copy it into the filters that follow (pushing a filter through a
projection would otherwise repeat ``from_json`` once per predicate). Every
other transform here is a projection or filter on top of it, so a whole
cleaning pass is one narrow stage: scan, parse, project, filter, write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventworks.functions import logline as L
from eventworks.functions.text import nvl_blank

# Columns of the clean event table.
CLEAN_COLUMNS = ("body", "headers", "logtime", "time_ms", "event_date")


def classify(df: DataFrame, attr_fields: tuple[str, ...] = (), full: bool = False) -> DataFrame:
    """Add ``_logtime``, ``_payload``, ``_parsed``, ``_reason`` and ``_time_ms``.

    ``_reason`` is null for a valid line, else the first failing check.
    ``attr_fields`` names the ``attr`` fields to parse along (as text) for
    callers that need them, reachable as ``F.get('_parsed', 0)['attr'][f]``.
    """
    body = F.col("body")
    payload = L.token(body, L.PAYLOAD_TOKEN)
    staged = df.select(
        "*",
        F.inline(F.array(F.struct(
            L.token(body, L.LOGTIME_TOKEN).alias("_logtime"),
            payload.alias("_payload"),
            L.parse_payload(payload, attr_fields, full).alias("_parsed"),
        ))),
    )
    reason = L.reject_reason(F.col("_payload"), F.col("_parsed"))
    return staged.withColumn("_reason", reason).withColumn(
        "_time_ms", F.when(F.col("_reason").isNull(), L.time_value(L.time_text(F.col("_parsed"))))
    )


def attr(name: str) -> Column:
    """An ``attr`` field of a classified line's payload, as text."""
    return F.get(F.col("_parsed"), 0).getField("attr").getField(name)


def _clean_projection(zone: str = "UTC") -> list[Column]:
    return [
        F.col("_payload").alias("body"),
        L.with_logtime(F.col("headers"), F.col("_logtime")).alias("headers"),
        F.col("_logtime").alias("logtime"),
        F.col("_time_ms").alias("time_ms"),
        L.event_date(F.col("_time_ms"), zone).alias("event_date"),
    ]


def log_clean(df: DataFrame) -> DataFrame:
    """Valid lines: payload as body, headers tagged with the log day.

    One row per valid input row; duplicates stay. Columns: body (token 7,
    unchanged), headers (with ``logtime`` set), logtime (token 0, never
    checked as a date), time_ms, event_date (UTC day of time_ms).
    """
    return classify(df).where(F.col("_reason").isNull()).select(_clean_projection())


def log_clean_with(df: DataFrame, attr_fields: tuple[str, ...]) -> DataFrame:
    """``log_clean`` with some of the payload's ``attr`` fields as columns."""
    return classify(df, attr_fields).where(F.col("_reason").isNull()).select(
        *_clean_projection(), *[attr(f).alias(f) for f in attr_fields])


def log_rejects(df: DataFrame) -> DataFrame:
    """Lines that cleaning drops, headers tagged ``unknown``, with the reason."""
    return classify(df).where(F.col("_reason").isNotNull()).select(
        F.col("body"),
        L.with_logtime(F.col("headers"), F.lit("unknown")).alias("headers"),
        F.col("_reason").alias("reason"),
    )


def log_outcomes(df: DataFrame) -> DataFrame:
    """Clean and rejected lines in one pass, for jobs that land both.

    Columns: the clean columns plus ``reason``; clean rows have a null reason,
    rejected rows keep their original body, ``logtime = 'unknown'`` in their
    headers, and null time columns.
    """
    c = classify(df)
    ok = F.col("_reason").isNull()
    return c.select(
        F.when(ok, F.col("_payload")).otherwise(F.col("body")).alias("body"),
        L.with_logtime(F.col("headers"), F.when(ok, F.col("_logtime")).otherwise(F.lit("unknown"))).alias("headers"),
        F.when(ok, F.col("_logtime")).otherwise(F.lit("unknown")).alias("logtime"),
        F.col("_time_ms").alias("time_ms"),
        L.event_date(F.col("_time_ms")).alias("event_date"),
        F.col("_reason").alias("reason"),
    )


def log_extract_payload(df: DataFrame, index: int = L.PAYLOAD_TOKEN) -> DataFrame:
    """The input line and its token ``index`` (null when too short)."""
    return df.select("body", L.token(F.col("body"), index).alias("payload"))


def log_tag_day(df: DataFrame) -> DataFrame:
    """Set header ``logtime`` to token 0 of the line; no validation."""
    day = L.token(F.col("body"), L.LOGTIME_TOKEN)
    return df.select(
        "body",
        L.with_logtime(F.col("headers"), day).alias("headers"),
        day.alias("logtime"),
    )


def log_drop_invalid(df: DataFrame) -> DataFrame:
    """Keep valid lines with body and headers exactly as they came in."""
    return classify(df).where(F.col("_reason").isNull()).select(df.columns)


def log_event_time(df: DataFrame) -> DataFrame:
    """Every line with its validated event time, null when the line is bad."""
    return classify(df).select("body", F.col("_time_ms").alias("time_ms"))


def log_event_date(df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Valid lines' payload, time and event day in ``zone``."""
    return classify(df).where(F.col("_reason").isNull()).select(
        F.col("_payload").alias("payload"),
        F.col("_time_ms").alias("time_ms"),
        L.event_date(F.col("_time_ms"), zone).alias("event_date"),
    )


def log_payload_typed(df: DataFrame) -> DataFrame:
    """Valid lines with every app-start and device field as a text column."""
    c = classify(df, full=True).where(F.col("_reason").isNull())
    obj = F.get(F.col("_parsed"), 0)
    active = obj.getField("app_active")
    cols = [
        F.col("_logtime").alias("logtime"),
        F.col("_time_ms").alias("time_ms"),
        active.getField("name").alias("name"),
    ]
    cols += [active.getField("json").getField(f).alias(f) for f in L.APP_ACTIVE_JSON_FIELDS]
    cols += [obj.getField("attr").getField(f).alias(f) for f in L.ATTR_FIELDS]
    return c.select(cols)


def valid_starts(df: DataFrame, attr_fields: tuple[str, ...]) -> DataFrame:
    """Valid lines as (logtime, time_ms, <attr fields>), for reports."""
    c = classify(df, attr_fields=attr_fields).where(F.col("_reason").isNull())
    return c.select(
        F.col("_logtime").alias("logtime"),
        F.col("_time_ms").alias("time_ms"),
        *[attr(f).alias(f) for f in attr_fields],
    )


def channel_or_unknown(channel: Column) -> Column:
    """The channel, or ``'unknown'`` when it is null or blank."""
    return nvl_blank(channel, F.lit("unknown"))
