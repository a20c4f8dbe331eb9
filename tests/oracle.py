"""Run DuckDB statements over the Parquet tables of a folder and compare."""

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["app_logs", "app_users", "friend_cells", "friend_mutations", "topic_messages",
          "txn_status", "consumer_offsets", "log_starts", "topic_configs"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall())


def spark_rows(df):
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())
