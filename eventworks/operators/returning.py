"""How likely users are to come back, learned from whether they did before.

Every user is described as they stood on some day, by the share of the log's
days on which they started the app: of all days so far, and of the last seven.
A logistic regression learns from a day in the past, whose following week is
known. Shares mean the same on both days, although the log has grown since.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = timedelta(days=7)
FEATURES = ["all_days", "last_week", "recent"]


def examples(days: DataFrame, on: date) -> DataFrame:
    """Users with a start before the day ``on``: ``uid``, what was known of them
    then, and ``returned``, whether they had a start in the seven days from
    ``on`` on. Takes ``usage.active_days``."""
    start, week_before, end = F.lit(on), F.lit(on - WEEK), F.lit(on + WEEK)
    before = F.filter("days", lambda d: d < start)
    log_days = days.select(F.explode(before).alias("day")).distinct()  # one row per day of the calendar at most
    n, n_week = log_days.agg(F.count(F.lit(1)), F.count_if(F.col("day") >= week_before)).first()
    seen = days.withColumn("_before", before).where(F.size("_before") > 0)
    return seen.select(
        "uid", (F.size("_before") / F.lit(max(n, 1))).alias("all_days"),
        (F.size(F.filter("_before", lambda d: d >= week_before)) / F.lit(max(n_week, 1))).alias("last_week"),
        F.exp(-F.date_diff(start, F.array_max("_before")) / F.lit(7.0)).alias("recent"),
        F.exists("days", lambda d: (d >= start) & (d < end)).alias("returned"))


def learn(known: DataFrame) -> DataFrame:
    """The model: one row with the ``weights`` of ``FEATURES`` and ``bias``.

    Where nobody or everybody returned, or nothing is known, the smoothed share
    of returned users decides alone.
    """
    n, back = known.agg(F.count(F.lit(1)), F.count_if("returned")).first()
    share = (back + 1) / (n + 2)
    weights, bias = [0.0] * len(FEATURES), float(share / (1 - share))
    if 0 < back < n:
        rows = known.select(array_to_vector(F.array(*FEATURES)).alias("features"), F.col("returned").cast("double").alias("label"))
        fitted = LogisticRegression(regParam=1e-4, maxIter=50).fit(rows)
        return known.sparkSession.createDataFrame([([float(w) for w in fitted.coefficients], float(fitted.intercept))], "weights array<double>, bias double")
    return known.sparkSession.createDataFrame([(weights, bias)], "weights array<double>, bias double").withColumn("bias", F.log("bias"))


def score(users: DataFrame, model: DataFrame) -> DataFrame:
    """``uid, score, returned``: the model's probability for each of ``examples``."""
    row = model.first()
    z = F.lit(row["bias"])
    for name, weight in zip(FEATURES, row["weights"]):
        z = z + F.col(name) * weight
    return users.select("uid", (1 / (1 + F.exp(-z))).alias("score"), "returned")
