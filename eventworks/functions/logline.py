"""Column expressions for raw app-start log lines.

A line looks like::

    2024-03-01 00:01:41.458 [main] INFO  io.example.Launch - {"app_active":{...},"attr":{...}}

It is split at every single ASCII whitespace character, so the two spaces
after a five-character ``INFO`` or ``WARN`` give an empty token and the JSON
payload is token 7 (zero-based). Token 0 is the log day. The payload must be
one JSON object with nothing after its closing brace, carrying
``app_active.time`` as a JSON integer or as a string of an optional sign and
digits within signed 64 bits.

Everything here is a native Spark expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators: the six ASCII whitespace characters space, tab, LF, VT, FF, CR.
SPLIT_PATTERN = "[ \\t\\n\\x0B\\f\\r]"
LOGTIME_TOKEN = 0
CLOCK_TOKEN = 1
PAYLOAD_TOKEN = 7

# An optional sign and ASCII digits, anchored at the true end of the text.
INTEGER_TEXT = "^[+-]?[0-9]+\\z"

# Rejection reasons, in the order the checks run.
NO_PAYLOAD = "no_payload"
BAD_JSON = "bad_json"
NO_TIME = "no_time"
BAD_TIME = "bad_time"
REJECT_REASONS = (NO_PAYLOAD, BAD_JSON, NO_TIME, BAD_TIME)

# Fields of the payload's two objects, as the app writes them.
APP_ACTIVE_JSON_FIELDS = ("entry", "action", "error_code")
ATTR_FIELDS = (
    "area", "uid", "app_v", "event_type", "device_id",
    "os_type", "channel", "language", "brand",
)

# Instants whose day can be formatted: 0001-01-01T00:00Z up to 9999-12-31T23:59:59.999Z,
# widened by two days so that any zone's offset still lands inside.
_MIN_MS = -62135596800000 - 2 * 86400000
_MAX_MS = 253402300799999 + 2 * 86400000


def tokens(body: Column) -> Column:
    """The line split at every single whitespace character, empties kept."""
    return F.split(body, SPLIT_PATTERN, -1)


def token(body: Column, index: int) -> Column:
    """Token ``index`` of the line, null when the line is shorter."""
    return F.get(tokens(body), index)


def payload_schema(attr_fields: tuple[str, ...] = (), full: bool = False) -> str:
    """DDL of the payload struct; every leaf is read as text.

    Reading leaves as STRING keeps a JSON string's decoded text and gives any
    other JSON value as its JSON text, so a number is never rounded and a
    type surprise never makes a valid line look malformed.
    """
    active = ["time: STRING"]
    if full:
        inner = ", ".join(f"{f}: STRING" for f in APP_ACTIVE_JSON_FIELDS)
        active = ["name: STRING", f"json: STRUCT<{inner}>"] + active
    parts = [f"app_active: STRUCT<{', '.join(active)}>"]
    fields = ATTR_FIELDS if full else attr_fields
    if fields:
        parts.append(f"attr: STRUCT<{', '.join(f + ': STRING' for f in fields)}>")
    return f"STRUCT<{', '.join(parts)}>"


def log_day(logtime: Column) -> Column:
    """The log day as a DATE: the first token without leading byte-order
    marks, if that is a real day of years 1 to 9999 written ``yyyy-MM-dd``."""
    day = F.try_to_date(F.regexp_extract(logtime, "^\ufeff*([0-9]{4}-[0-9]{2}-[0-9]{2})\\z", 1), "yyyy-MM-dd")
    return F.when(F.year(day) >= 1, day)


#: JSON as the standard has it: no single quotes, NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def day_folder(logtime: Column) -> Column:
    """Folder name of a log day: the token itself if it is a plain date, else
    a hash of it, since a first token can be of any length."""
    return (F.when(logtime.rlike(r"^\d{4}-\d{2}-\d{2}$"), logtime)
            .otherwise(F.concat(F.lit("other-"), F.substring(F.sha2(F.coalesce(logtime, F.lit("")), 256), 1, 16))))


def parse_payload(payload: Column, attr_fields: tuple[str, ...] = (), full: bool = False) -> Column:
    """Parse the payload as a one-element JSON array of the payload struct.

    Wrapping in ``[...]`` makes trailing text after the object a parse error
    (a bare ``from_json`` ignores it) and makes a value that is not an object
    fail. Returns ``ARRAY<STRUCT<...>>``, null when malformed.
    """
    schema = f"ARRAY<{payload_schema(attr_fields, full)}>"
    return F.from_json(F.concat(F.lit("["), payload, F.lit("]")), schema, STRICT_JSON)


def is_single_object(payload: Column, parsed: Column) -> Column:
    """True when the payload is exactly one JSON object with nothing after it.

    ``parsed`` is ``parse_payload(payload)``. A one-element array leaves one
    escape: text that starts with ``]`` right after the object, which needs a
    ``}]`` in the payload. Only such rare lines pay for a second parse, inside
    ``{"k": ...}``, where a stray ``]`` is an error.
    """
    one = parsed.isNotNull() & (F.size(parsed) == 1) & F.get(parsed, 0).isNotNull()
    wrapped = F.from_json(F.concat(F.lit('{"k":'), payload, F.lit("}")), "MAP<STRING,STRING>", STRICT_JSON)
    return one & (~payload.contains("}]") | wrapped.isNotNull())


def time_text(parsed: Column) -> Column:
    """``app_active.time`` as text, null when absent or JSON null."""
    return F.get(parsed, 0).getField("app_active").getField("time")


def time_value(text: Column) -> Column:
    """The 64-bit integer in ``text``, null unless sign-and-digits in range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def reject_reason(payload: Column, parsed: Column) -> Column:
    """First failing check for a line, or null when the line is valid."""
    t = time_text(parsed)
    return (
        F.when(payload.isNull(), F.lit(NO_PAYLOAD))
        .when(~is_single_object(payload, parsed), F.lit(BAD_JSON))
        .when(t.isNull(), F.lit(NO_TIME))
        .when(time_value(t).isNull(), F.lit(BAD_TIME))
    )


def event_date(time_ms: Column, zone: str = "UTC") -> Column:
    """Calendar day ``yyyy-MM-dd`` of epoch milliseconds seen in ``zone``.

    Computed on wall-clock (NTZ) timestamps, so the session and machine time
    zones never matter. Null when the day falls outside years 1-9999.
    """
    utc_wall = F.timestamp_add("MILLISECOND", time_ms, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    local = utc_wall if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    in_range = time_ms.between(_MIN_MS, _MAX_MS)
    return F.when(in_range, F.when(F.year(local).between(1, 9999), F.date_format(local, "yyyy-MM-dd")))


def log_clock_ms(body: Column) -> Column:
    """Epoch ms of tokens 0 and 1 read as a UTC ``yyyy-MM-dd HH:mm:ss.SSS``.

    Null when the two tokens do not form such a time. Parsed as a wall clock
    (NTZ), so the session time zone does not matter.
    """
    text = F.concat_ws(" ", token(body, LOGTIME_TOKEN), token(body, CLOCK_TOKEN))
    shaped = text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}\\z")
    wall = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSS"))
    wall_ntz = F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss.SSS"))
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    diff = F.timestamp_diff("MILLISECOND", epoch, wall_ntz)
    return F.when(shaped & wall.isNotNull(), diff)


def with_logtime(headers: Column, logtime: Column) -> Column:
    """``headers`` with key ``logtime`` set to ``logtime``, other keys kept."""
    kept = F.map_filter(F.coalesce(headers, F.create_map().cast("map<string,string>")),
                        lambda k, v: k != F.lit("logtime"))
    return F.map_concat(kept, F.create_map(F.lit("logtime"), logtime))
