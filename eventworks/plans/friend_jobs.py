"""Runnable friend-table jobs over a folder of tables.

``friend_cells`` is an export of cell versions; the friend table is its
newest version per cell. ``friend_mutations`` is the change feed of puts and
deletes ordered by ``seq``. Each function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks import session
from eventworks.operators import cells as C
from eventworks.operators import graph as G
from eventworks.sources.tables import read_table


def friend_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current friend table (newest version per cell), not written."""
    return C.current_cells(read_table(spark, tables_dir, "friend_cells"))


def mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "friend_mutations")


def _op(spark: SparkSession, tables_dir: str, op: str) -> DataFrame:
    return mutations(spark, tables_dir).where(F.col("op") == op)


def friend_table_build(spark: SparkSession, tables_dir: str, path: str | None = None,
                       families: list[str] | None = None) -> DataFrame:
    """Create the friend table from the export and read it back.

    Writes to ``path`` (a fresh folder under the shared root by default);
    creating over an existing table fails. The table gets ``families``, by
    default all that the export has; cells of any other family are an error.
    """
    target = path or session.new_folder(spark, "friend_table")
    cells = friend_table(spark, tables_dir)
    families = families or [r["family"] for r in cells.select("family").distinct().collect()]
    C.create_table(cells, target, families=families)
    return C.read_cell_table(spark, target)


def cells_put(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the feed's puts (last by seq per cell); deletes ignored."""
    return C.cells_put(friend_table(spark, tables_dir), _op(spark, tables_dir, "put"))


def cells_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distinct deleted cell of the feed: is it in the table?"""
    return C.cells_exists(friend_table(spark, tables_dir), _op(spark, tables_dir, "delete"))


def cells_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table without the feed's deleted cells; reverse cells untouched."""
    return C.cells_delete(friend_table(spark, tables_dir), _op(spark, tables_dir, "delete"))


def edges_mirror_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reverse cells the feed's deletes must also remove."""
    return C.edges_mirror_deletes(friend_table(spark, tables_dir), _op(spark, tables_dir, "delete"))


def edges_unfriend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after unfriending every deleted pair in both directions."""
    return C.edges_unfriend(friend_table(spark, tables_dir), _op(spark, tables_dir, "delete"))


def friend_mutations_apply(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Apply the whole feed (puts, mirrored deletes) as one new table version.

    The new version is written to a fresh folder and read back, so readers
    of the old version never see a half-applied batch.
    """
    target = path or session.new_folder(spark, "friend_table_version")
    new = C.apply_mutations(friend_table(spark, tables_dir), mutations(spark, tables_dir))
    new.write.mode("errorifexists").partitionBy("family").parquet(target)
    return C.read_cell_table(spark, target)


def friend_mutation_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed changes overridden by a later change to the same cell."""
    return C.overridden_changes(mutations(spark, tables_dir))


def cells_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per (user, family) with a qualifier-to-value map."""
    return C.cells_to_rows(friend_table(spark, tables_dir))


def rows_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide rows (family -> qualifier -> value) flattened back to cells."""
    return C.rows_to_cells(C.rows_by_key(friend_table(spark, tables_dir)))


def _friend_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.edges_of(friend_table(spark, tables_dir), C.FRIENDS)


def friend_one_way_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that exist in one direction only."""
    return G.one_way_edges(_friend_edges(spark, tables_dir)).select(
        F.col("src").alias("row_key"), F.col("dst").alias("qualifier"))


def friend_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-, in- and mutual link counts per user."""
    return G.degrees(_friend_edges(spark, tables_dir))


def friend_mutual_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common friends for every link."""
    return G.common_friend_counts(_friend_edges(spark, tables_dir))


def friend_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten friend-of-friend suggestions per user."""
    session.shared_root(spark)
    return G.suggestions(_friend_edges(spark, tables_dir), top=10)


def friend_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the undirected friend graph."""
    session.shared_root(spark)
    return G.connected_components(_friend_edges(spark, tables_dir))


def friend_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every user over the directed friend graph."""
    session.shared_root(spark)
    return G.pagerank(_friend_edges(spark, tables_dir))


# DuckDB statements of what the friend queries return, over views named as
# the tables; tests compare each query with its statement.
_FRIEND_TABLE = """friend_table AS (
    SELECT row_key, family, qualifier, arg_max(value, cell_ts) AS value
    FROM friend_cells GROUP BY row_key, family, qualifier)"""
_DELETES = """deletes AS (
    SELECT DISTINCT row_key, family, qualifier FROM friend_mutations WHERE op = 'delete')"""
_LINKS = """links AS (
    SELECT DISTINCT row_key AS src, qualifier AS dst FROM friend_table WHERE family = 'friends')"""

FRIEND_TABLE_BUILD_SQL = f"WITH {_FRIEND_TABLE} SELECT * FROM friend_table"

CELLS_PUT_SQL = f"""
WITH {_FRIEND_TABLE},
puts AS (SELECT row_key, family, qualifier, arg_max(value, seq) AS value
         FROM friend_mutations WHERE op = 'put' GROUP BY row_key, family, qualifier)
SELECT t.* FROM friend_table t
WHERE NOT EXISTS (SELECT 1 FROM puts p WHERE p.row_key = t.row_key AND p.family = t.family
                  AND p.qualifier = t.qualifier)
UNION ALL SELECT * FROM puts
"""

CELLS_EXISTS_SQL = f"""
WITH {_FRIEND_TABLE}, {_DELETES}
SELECT d.row_key, d.family, d.qualifier,
       EXISTS (SELECT 1 FROM friend_table t WHERE t.row_key = d.row_key AND t.family = d.family
               AND t.qualifier = d.qualifier) AS "exists"
FROM deletes d
"""

CELLS_DELETE_SQL = f"""
WITH {_FRIEND_TABLE}, {_DELETES}
SELECT t.* FROM friend_table t
WHERE NOT EXISTS (SELECT 1 FROM deletes d WHERE d.row_key = t.row_key AND d.family = t.family
                  AND d.qualifier = t.qualifier)
"""

EDGES_MIRROR_DELETES_SQL = f"""
WITH {_FRIEND_TABLE}, {_DELETES},
reverse AS (SELECT qualifier AS row_key, family, row_key AS qualifier FROM deletes
            EXCEPT SELECT * FROM deletes)
SELECT t.* FROM friend_table t JOIN reverse r
  ON r.row_key = t.row_key AND r.family = t.family AND r.qualifier = t.qualifier
"""

EDGES_UNFRIEND_SQL = f"""
WITH {_FRIEND_TABLE}, {_DELETES},
both_ways AS (SELECT * FROM deletes
              UNION SELECT qualifier, family, row_key FROM deletes)
SELECT t.* FROM friend_table t
WHERE NOT EXISTS (SELECT 1 FROM both_ways b WHERE b.row_key = t.row_key AND b.family = t.family
                  AND b.qualifier = t.qualifier)
"""

FRIEND_MUTATIONS_APPLY_SQL = f"""
WITH {_FRIEND_TABLE},
m AS (SELECT DISTINCT seq, op, row_key, family, qualifier, value FROM friend_mutations),
changes AS (SELECT seq, op, row_key, family, qualifier, value FROM m
            UNION ALL
            SELECT seq, op, qualifier, family, row_key, value FROM m WHERE op = 'delete'),
winners AS (SELECT row_key, family, qualifier, arg_max({{'op': op, 'value': value}}, seq) AS w
            FROM changes GROUP BY row_key, family, qualifier)
SELECT t.* FROM friend_table t
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.row_key = t.row_key AND w.family = t.family
                  AND w.qualifier = t.qualifier)
UNION ALL
SELECT row_key, family, qualifier, w.value FROM winners WHERE w.op = 'put'
"""

FRIEND_ONE_WAY_EDGES_SQL = f"""
WITH {_FRIEND_TABLE}, {_LINKS}
SELECT src AS row_key, dst AS qualifier FROM links l
WHERE NOT EXISTS (SELECT 1 FROM links r WHERE r.src = l.dst AND r.dst = l.src)
"""

FRIEND_DEGREE_SQL = f"""
WITH {_FRIEND_TABLE}, {_LINKS},
nodes AS (SELECT src AS uid FROM links UNION SELECT dst FROM links)
SELECT n.uid,
       (SELECT count(*) FROM links l WHERE l.src = n.uid) AS out_degree,
       (SELECT count(*) FROM links l WHERE l.dst = n.uid) AS in_degree,
       (SELECT count(*) FROM links l JOIN links r ON r.src = l.dst AND r.dst = l.src
        WHERE l.src = n.uid) AS mutual
FROM nodes n
"""

FRIEND_MUTUAL_COUNTS_SQL = f"""
WITH {_FRIEND_TABLE}, {_LINKS}
SELECT l.src AS row_key, l.dst AS qualifier,
       (SELECT count(DISTINCT a.dst) FROM links a JOIN links b ON b.dst = a.dst
        WHERE a.src = l.src AND b.src = l.dst AND a.dst <> l.src AND a.dst <> l.dst) AS common
FROM links l
"""

FRIEND_SUGGESTIONS_SQL = f"""
WITH {_FRIEND_TABLE}, {_LINKS},
scores AS (
    SELECT ab.src AS a, bc.dst AS c, count(DISTINCT ab.dst) AS score
    FROM links ab JOIN links bc ON bc.src = ab.dst
    WHERE bc.dst <> ab.src
      AND NOT EXISTS (SELECT 1 FROM links k WHERE k.src = ab.src AND k.dst = bc.dst)
    GROUP BY ab.src, bc.dst),
ranked AS (
    SELECT a, c, score, row_number() OVER (PARTITION BY a ORDER BY score DESC, c ASC) AS rank
    FROM scores)
SELECT a AS row_key, c AS candidate, score, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10
"""

FRIEND_MUTATION_CONFLICTS_SQL = """
WITH m AS (SELECT DISTINCT seq, op, row_key, family, qualifier, value FROM friend_mutations),
changes AS (SELECT seq, op, row_key, family, qualifier, FALSE AS mirrored FROM m
            UNION ALL
            SELECT seq, op, qualifier, family, row_key, TRUE FROM m WHERE op = 'delete'),
winners AS (SELECT row_key, family, qualifier, max(seq) AS winner_seq,
                   arg_max(op, seq) AS winner_op FROM changes GROUP BY row_key, family, qualifier)
SELECT c.row_key, c.family, c.qualifier, c.seq, c.op, c.mirrored, w.winner_seq, w.winner_op
FROM changes c JOIN winners w USING (row_key, family, qualifier)
WHERE c.seq < w.winner_seq
"""
