"""Jobs that bring the user table, the logs and the friend table together.

Each function takes ``(spark, tables_dir)``. Tables are written as a new
version in ``root`` (by default a new folder), and a rerun with the same
``root`` replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks import session
from eventworks.functions import frames as FR
from eventworks.operators import accounts as A
from eventworks.operators import logs as log_ops
from eventworks.operators import topics as T
from eventworks.plans.friend_jobs import friend_table
from eventworks.plans.log_jobs import raw_events, user_first_last_start
from eventworks.plans.topic_jobs import PROFILE_TOPIC, messages, profile_latest
from eventworks.sources.tables import current_version, read_table, replace_table


def deleted_users(msgs: DataFrame) -> DataFrame:
    """``uid`` of every user whose latest profile record is a deletion."""
    latest = T.latest_per_key(T.select_topics(msgs, names=[PROFILE_TOPIC]))
    return latest.where(F.col("value").isNull()).select(FR.text_of(F.col("key")).alias("uid")).distinct()


def erase_users(users: DataFrame, stores: dict[str, tuple[DataFrame, list[str]]], root: str) -> DataFrame:
    """Write each store (name: rows and their uid columns) without ``users`` to
    a table of its name in ``root``, and return the receipt: how many rows went
    per user and store. The stores themselves are left as they are."""
    users = replace_table(users, f"{root}/erased_users")
    removed = {}
    for name, (rows, columns) in stores.items():
        kept, counts = A.without_users(rows, users, columns)
        replace_table(kept, f"{root}/{name}")
        removed[name] = counts
    return replace_table(A.receipt(users, removed), f"{root}/receipt")


def user_erasure(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Remove users who deleted their profile from the clean log (``starts``),
    the friend table (``cells``) and the user table (``accounts``)."""
    clean = log_ops.log_clean_with(raw_events(spark, tables_dir), ("uid",))
    return erase_users(deleted_users(messages(spark, tables_dir)), {
        "starts": (clean, ["uid"]),
        "cells": (friend_table(spark, tables_dir), ["row_key", "qualifier"]),
        "accounts": (read_table(spark, tables_dir, "app_users"), ["uid"]),
    }, root or session.new_folder(spark, "user_erasure"))


def read_erased(spark: SparkSession, root: str, store: str) -> DataFrame:
    """A store as ``user_erasure`` left it: ``starts``, ``cells`` or ``accounts``."""
    rows = current_version(spark, f"{root}/{store}")
    return rows.select(*log_ops.CLEAN_COLUMNS) if store == "starts" else rows


def profile_topic_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose published profile isn't what the user table has."""
    users = read_table(spark, tables_dir, "app_users")
    expected = users.where(FR.encode_frame(F.col("user_id"), F.col("username")).isNotNull())
    return A.compare_profiles(expected, profile_latest(spark, tables_dir))


def user_overview_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One reporting row per registered user, written as a table."""
    rows = A.overview(read_table(spark, tables_dir, "app_users"), user_first_last_start(spark, tables_dir),
                      friend_table(spark, tables_dir))
    return replace_table(rows, root or session.new_folder(spark, "user_overview"))
