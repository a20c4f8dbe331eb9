"""The wide-column friend table, held as one row per cell.

A cell is ``(row_key, family, qualifier) -> value``; in the friend table the
row key is a user, the family is ``friends`` and the qualifier is a friend.
Links are directed and never symmetrized on load or put. Deleting a link
also deletes its reverse, so the net effect of a batch of unfriend requests
is one anti-join against the requests and their swapped copies: no
iteration, and both directions disappear together.

The long cell form is the primary representation: it spreads a popular
user's tens of thousands of cells over tasks, where a wide row would put
them all in one record.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.sources.tables import CELL_SCHEMA

KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = KEY + ["value"]
FRIENDS = "friends"


def current_cells(versions: DataFrame) -> DataFrame:
    """One row per cell carrying the value of its newest version.

    ``versions`` has the cell columns plus ``cell_ts``. Identical repeated
    rows count once; an empty value is a value, not a missing cell.
    """
    return versions.groupBy(*KEY).agg(F.max_by("value", "cell_ts").alias("value"))


def create_table(cells: DataFrame, path: str, families: Iterable[str] = (FRIENDS,)) -> None:
    """Create a cell table at ``path`` and bulk-load ``cells`` into it.

    Fails when ``path`` already exists, and fails the load (no partial
    table is left visible to readers) if a cell names a family the table
    was not created with. Cells are stored one folder per family.
    """
    fams = list(families)
    checked = cells.select(
        *[c for c in KEY if c != "family"], "value",
        F.when(F.col("family").isin(fams), F.col("family"))
         .otherwise(F.raise_error(F.concat(F.lit("unknown column family: "), F.col("family"))))
         .alias("family"),
    )
    checked.write.mode("errorifexists").partitionBy("family").parquet(path)


def read_cell_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a cell table written by ``create_table``."""
    return spark.read.schema(CELL_SCHEMA).parquet(path).select(*CELL_COLUMNS)


def latest_per_cell(changes: DataFrame, order: str = "seq") -> DataFrame:
    """For each cell the change with the largest ``order``: (K, op, value, order)."""
    return changes.groupBy(*KEY).agg(
        F.max_by(F.struct("op", "value", order), order).alias("w")
    ).select(*KEY, "w.op", "w.value", f"w.{order}")


def cells_put(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Upsert: the put with the highest ``seq`` per cell replaces its value.

    No reverse cell is added.
    """
    last = puts.groupBy(*KEY).agg(F.max_by("value", "seq").alias("value"))
    return cells.join(last.select(*KEY), KEY, "left_anti").unionByName(last)


def cells_exists(cells: DataFrame, probes: DataFrame) -> DataFrame:
    """Each distinct probe with ``exists``: the table holds exactly that cell."""
    present = cells.select(*KEY, F.lit(True).alias("_hit"))
    return (probes.select(*KEY).distinct()
            .join(present, KEY, "left")
            .select(*KEY, F.coalesce(F.col("_hit"), F.lit(False)).alias("exists")))


def cells_delete(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove the named cells; naming a missing cell does nothing."""
    return cells.join(deletes.select(*KEY), KEY, "left_anti")


def swapped(keys: DataFrame) -> DataFrame:
    """Cell keys with row key and qualifier exchanged (the reverse links)."""
    return keys.select(
        F.col("qualifier").alias("row_key"), "family", F.col("row_key").alias("qualifier"))


def edges_mirror_deletes(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Reverse cells that a batch of deletes must also remove.

    For each delete (a, f, b): the table cell (b, f, a), unless (b, f, a) is
    itself one of the deletes. Self pairs never appear.
    """
    d = deletes.select(*KEY).distinct()
    reverse = swapped(d).join(d, KEY, "left_anti")
    return cells.join(reverse, KEY, "left_semi").select(*CELL_COLUMNS)


def edges_unfriend(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Delete each requested link and its reverse, in one anti-join.

    Idempotent; (a, b) and (b, a) have the same effect; a missing forward cell
    still removes an existing reverse cell.
    """
    r = requests.select(*KEY)
    both = r.unionByName(swapped(r)).distinct()
    return cells.join(both, KEY, "left_anti")


def mirrored_changes(mutations: DataFrame) -> DataFrame:
    """Mutations plus, for each delete, a delete of the reverse cell.

    The mirrored delete carries its original's ``seq``, so a later put of
    either direction still wins over it.
    """
    m = mutations.select("seq", "op", *KEY, "value")
    mirror = m.where(F.col("op") == "delete").select(
        "seq", "op", F.col("qualifier").alias("row_key"), "family",
        F.col("row_key").alias("qualifier"), "value")
    return m.unionByName(mirror)


def apply_winners(cells: DataFrame, winners: DataFrame) -> DataFrame:
    """Overlay per-cell winning changes (K, op, value) on a cell table."""
    kept = cells.join(winners.select(*KEY), KEY, "left_anti")
    puts = winners.where(F.col("op") == "put").select(*CELL_COLUMNS)
    return kept.unionByName(puts)


def apply_mutations(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Apply puts and mirrored deletes; per cell the highest ``seq`` decides.

    Redelivered copies of a change (same ``seq``) count once by construction.
    Applying the same batch twice gives the same table.
    """
    return apply_winners(cells, latest_per_cell(mirrored_changes(mutations)))


def overridden_changes(mutations: DataFrame) -> DataFrame:
    """Changes that a later change to the same cell overrides.

    Mirrored deletes count as changes of the reverse cell (``mirrored`` is
    true for them). One row per losing change with the winning change's
    ``seq`` and ``op``: a put undone by a later unfriend, a delete undone by
    a later put, or a mirrored delete overtaken by a put of the reverse link.
    """
    m = mutations.select("seq", "op", *KEY, "value").distinct()
    direct = m.withColumn("mirrored", F.lit(False))
    mirror = m.where(F.col("op") == "delete").select(
        "seq", "op", F.col("qualifier").alias("row_key"), "family",
        F.col("row_key").alias("qualifier"), "value", F.lit(True).alias("mirrored"))
    changes = direct.unionByName(mirror)
    winners = latest_per_cell(changes.drop("mirrored")).select(
        *KEY, F.col("seq").alias("winner_seq"), F.col("op").alias("winner_op"))
    return (changes.join(winners, KEY).where(F.col("seq") < F.col("winner_seq"))
            .select(*KEY, "seq", "op", "mirrored", "winner_seq", "winner_op"))


def cells_to_rows(cells: DataFrame) -> DataFrame:
    """One wide row per (row_key, family): a qualifier-to-value map.

    A popular user's row holds all of that user's cells, so its size grows
    with the user's degree; keep the cell form as the table of record.
    """
    return cells.groupBy("row_key", "family").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells"),
        F.count(F.lit(1)).alias("n_cells"),
    )


def rows_by_key(cells: DataFrame) -> DataFrame:
    """Wide rows keyed by row_key: family -> (qualifier -> value)."""
    per_family = cells_to_rows(cells)
    return per_family.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("family", "cells"))).alias("families"))


def rows_to_cells(rows: DataFrame, families_col: str = "families") -> DataFrame:
    """Flatten ``row_key, families MAP<family, MAP<qualifier, value>>`` to cells."""
    fam = rows.select("row_key", F.explode(families_col).alias("family", "cells"))
    return fam.select("row_key", "family", F.explode("cells").alias("qualifier", "value"))


def family_is(name: str) -> Column:
    return F.col("family") == F.lit(name)
