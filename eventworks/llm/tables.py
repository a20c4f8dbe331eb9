"""DataFrame helpers of the corpus operators."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

import eventworks
from eventworks.session import new_folder

FILTER_BITS = 1 << 23
BATCH_BYTES = 2 << 20
_SENT: set[str] = set()
_STORED: list[str] = []


def send_package(df: DataFrame) -> None:
    """Let the executors import this package, once per application: it need
    not be installed there."""
    sc = df.sparkSession.sparkContext
    if sc.applicationId not in _SENT:
        root = os.path.dirname(os.path.dirname(os.path.abspath(eventworks.__file__)))
        if os.path.isdir(root):  # else it came as an archive already
            sc.addPyFile(shutil.make_archive(os.path.join(tempfile.mkdtemp(), "eventworks"), "zip", root, "eventworks"))
        _SENT.add(sc.applicationId)


def in_arrow(df: DataFrame, function: Callable, schema: str | T.StructType) -> DataFrame:
    """``mapInArrow`` with a function of this package.

    Sets the session's Arrow batches to 2 MB: with Spark's own limit of 64 MB,
    batches of long texts take most of a worker's memory, and as much again
    outside the executor's heap.
    """
    send_package(df)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared root and read it back: later
    steps neither compute it again nor depend on the executors that made it."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    _STORED.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_since(count: int = 0) -> list[str]:
    """Folders that ``stored`` has written in this process, after the first ``count``."""
    return _STORED[count:]


def remove_unread(folders: list[str], df: DataFrame) -> list[str]:
    """Free what earlier steps have left behind: their shuffle files, and
    ``folders`` written by ``stored``. Folders that ``df`` reads stay and are
    returned."""
    spark = df.sparkSession
    files = df.inputFiles()
    kept = [f for f in folders if any(f"/{f.rsplit('/', 1)[1]}/" in x for x in files)]
    # Spark drops shuffles and broadcasts once the JVM has collected what used them
    spark.sparkContext._jvm.System.gc()
    for folder in set(folders) & set(_STORED) - set(kept):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return kept


def fresh(df: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def split_by_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``ids`` and rows whose
    ``key`` surely isn't, without shuffling ``df``.

    The ids set bits of a table of 2^23 bits, held as at most 131,072 rows of
    64 bits however many ids there are, which is why it may be broadcast. An
    exact join of the first part alone then costs a shuffle of few rows.
    """
    h = F.pmod(F.xxhash64(F.col(key)), F.lit(FILTER_BITS))
    word, bit = fresh(df, "_word"), fresh(df, "_bits")
    bits = (ids.select(h.alias("h")).distinct()
            .groupBy(F.shiftright("h", 6).alias(word))
            .agg(F.expr("bit_or(shiftleft(1L, cast(h & 63 as int)))").alias(bit)))
    marked = df.withColumn(word, F.shiftright(h, 6)).join(F.broadcast(bits), word, "left")
    hit = F.coalesce(F.getbit(F.col(bit), h.bitwiseAND(F.lit(63)).cast("int")) == 1, F.lit(False))
    return marked.where(hit).select(*df.columns), marked.where(~hit).select(*df.columns)


def only_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``ids``."""
    return split_by_ids(df, ids, key)[0].join(ids.select(key).distinct(), key, "left_semi")


def without_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows of ``df`` whose ``key`` isn't in ``ids`` (null keys stay)."""
    maybe, other = split_by_ids(df, ids, key)
    return other.unionByName(maybe.join(ids.select(key).distinct(), key, "left_anti"))


def total_before(df: DataFrame, groups: list[str], order: Column, value: Column, out: str,
                 parts: int = 4096) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group that
    come before this one by ``order``, a hash spread evenly over 64 bits
    (ties: by the value itself, equal rows in any order).

    Each group is cut into ``parts`` ranges of the hash. A small table has
    the sum of each range; the window runs within one range, so that no task
    has a whole group.
    """
    h, part, v, start = (fresh(df, x) for x in ("_order", "_part", "_value", "_start"))
    staged = (df.withColumn(h, order).withColumn(v, value.cast("bigint"))
              .withColumn(part, F.floor((F.col(h) / F.lit(2.0**64) + 0.5) * parts).cast("int")))
    sums = staged.groupBy(*groups, part).agg(F.sum(v).alias(start))
    so_far = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*groups, part, F.coalesce(F.sum(start).over(so_far), F.lit(0)).alias(start))
    inside = Window.partitionBy(*groups, part).orderBy(h, v).rowsBetween(Window.unboundedPreceding, -1)
    return (staged.join(starts, [*groups, part])
            .withColumn(out, F.col(start) + F.coalesce(F.sum(v).over(inside), F.lit(0)))
            .drop(h, part, v, start))
