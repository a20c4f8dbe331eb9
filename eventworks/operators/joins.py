"""Joins that stay balanced when the join key is often null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_nullable(left: DataFrame, right: DataFrame, key: str, spread: Sequence[str]) -> DataFrame:
    """``left`` left-joined to ``right`` on ``key``, where ``key`` may be null.

    A shuffled join sends every null key to one partition, so a table where
    most rows have no key would be joined by a single task. Null-key rows get
    a stand-in key built from ``spread`` (columns that vary across them, such
    as offsets) and a null flag that is part of the join key; the right side
    always carries the flag false, so they still never match, but they are
    hashed evenly. When ``right`` is small enough to broadcast, the extra
    columns cost nothing.
    """
    is_null = F.col(key).isNull()
    stand_in = F.concat_ws("/", *[F.col(c).cast("string") for c in spread])
    lk = left.withColumn("_jn", is_null).withColumn(
        "_jk", F.when(is_null, stand_in).otherwise(F.col(key).cast("string")))
    rk = right.withColumn("_jk", F.col(key).cast("string")).withColumn("_jn", F.lit(False)).drop(key)
    return lk.join(rk, ["_jk", "_jn"], "left").drop("_jk", "_jn")
