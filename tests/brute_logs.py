"""Plain-Python restatement of the log-line rules, used as a test oracle.

It works one line at a time with the standard ``json`` module, completely
independently of the Spark expressions under test.
"""

import json
import re
from datetime import datetime, timedelta, timezone

SPLIT = re.compile(r"[ \t\n\x0b\f\r]")
INTEGER = re.compile(r"[+-]?[0-9]+")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def classify(body):
    """Return (reason, logtime, payload, time_ms); reason None when valid."""
    toks = SPLIT.split(body)
    logtime = toks[0]
    if len(toks) < 8:
        return "no_payload", logtime, None, None
    payload = toks[7]
    try:
        obj = json.loads(payload)
    except ValueError:
        return "bad_json", logtime, payload, None
    if not isinstance(obj, dict):
        return "bad_json", logtime, payload, None
    active = obj.get("app_active")
    if not isinstance(active, dict) or active.get("time") is None:
        return "no_time", logtime, payload, None
    t = active["time"]
    if isinstance(t, bool):
        return "bad_time", logtime, payload, None
    if isinstance(t, int):
        v = t
    elif isinstance(t, str) and INTEGER.fullmatch(t):
        v = int(t)
    else:
        return "bad_time", logtime, payload, None
    if not -(2 ** 63) <= v < 2 ** 63:
        return "bad_time", logtime, payload, None
    return None, logtime, payload, v


def event_date(ms, offset_hours=0):
    try:
        d = EPOCH + timedelta(milliseconds=ms) + timedelta(hours=offset_hours)
    except OverflowError:
        return None
    return d.strftime("%Y-%m-%d") if 1 <= d.year <= 9999 else None


def attr_text(payload, field):
    obj = json.loads(payload)
    a = obj.get("attr")
    if not isinstance(a, dict):
        return None
    v = a.get(field)
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
