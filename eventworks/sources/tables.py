"""Readers for the input tables and for raw log files.

Tables are Parquet, one dataset per name inside a folder
(``<folder>/<name>.parquet``, a file or a directory of part files). Raw
events are read with a declared schema, never inferred, so a bad file
cannot change column types downstream.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventworks import session

RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("body", T.StringType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
])

CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("producer_id", T.LongType()),
    T.StructField("sequence", T.LongType()),
    T.StructField("txn_id", T.StringType()),
])

MUTATION_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_raw_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw collector events as ``body STRING, headers MAP<STRING,STRING>``.

    ``fmt='parquet'`` reads a table of events with a declared schema;
    ``fmt='text'`` reads plain log files, one line per event and no headers.
    """
    if fmt == "text":
        from pyspark.sql import functions as F
        return spark.read.text(path).select(
            F.col("value").alias("body"),
            F.create_map().cast("map<string,string>").alias("headers"),
        )
    return spark.read.schema(RAW_EVENT_SCHEMA).parquet(path)


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the new content of the table in folder ``root`` and
    read it back.

    Each write is a version of its own (``root/version=<time>``), so readers
    never see half of one and those still reading an older version can go on.
    Old versions stay until someone removes them.
    """
    df.write.parquet(f"{root}/version={time.time_ns():020d}")
    return current_version(df.sparkSession, root)


def current_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of a table written by ``replace_table``."""
    versions = [f"{root}/{v}" for v in session.list_children(spark, root) if v.startswith("version=")]
    return spark.read.parquet(max(v for v in versions if session.path_exists(spark, f"{v}/_SUCCESS")))


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet dataset read as a stream: every file that lands is new input.

    ``path`` may be a folder that receives new files, or a single Parquet file
    (streamed through its folder with a name filter), which then arrives as
    one batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())
