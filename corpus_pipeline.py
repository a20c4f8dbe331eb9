"""From raw documents to training pieces, one stage after the other.

Each stage works on what the last one kept and returns the columns of
``documents``, except the last, which returns encoded texts. Between stages
the rows are written as Parquet, so that a lost executor costs one stage.
What a stage has stored on the way is removed when the next one begins, unless
that one still reads it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.llm.jobs import MIX_WEIGHTS, mix_levels
from eventworks.llm.language_id import identify, train
from eventworks.llm.mixture import mix, repeat_copies
from eventworks.llm.ngram_join import one_of_each
from eventworks.llm.pieces import default_model, encode
from eventworks.llm.repeated_spans import remove_repeats
from eventworks.llm.tables import remove_unread, stored, stored_since
from eventworks.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left_behind: list[str] = []


def tidy(stage: Stage) -> Stage:
    """``stage``, which first removes what earlier stages have left behind."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        _left_behind[:] = remove_unread(_left_behind, docs)
        before = len(stored_since())
        out = stage(spark, docs, sf_dir)
        _left_behind.extend(stored_since(before))
        return out

    return run_stage


@tidy
def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is told with enough certainty."""
    return identify(docs, train(docs)).where("accepted").select(*docs.columns)


@tidy
def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(docs, width=5, percent=80)


@tidy
def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that occur earlier; what loses all words goes."""
    rows = remove_repeats(docs, window=20).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return rows.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


@tidy
def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents by target weights, repeated where a source is to count more."""
    return repeat_copies(mix(docs, mix_levels(), MIX_WEIGHTS))


@tidy
def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each text, with the next best segmentations."""
    return encode(docs, default_model(), n_best=3).select("doc_id", "lang", "source", "pieces", "score", "others")


STAGES = [
    ("language ID", known_languages),
    ("n-gram join", distinct_documents),
    ("repeated passages", distinct_passages),
    ("source mix", mixed),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        before = len(stored_since())
        docs = stored(stage(spark, docs, sf_dir), "corpus-stage")
        _left_behind.extend(set(stored_since(before)) - set(_left_behind))
    remove_unread(_left_behind, docs)
    _left_behind.clear()  # the result belongs to the caller
    return docs
