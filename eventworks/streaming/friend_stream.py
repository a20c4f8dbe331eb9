"""Keeping the friend table current from a stream of puts and deletes.

The table is kept as two parts: the bulk-loaded cells (static) and the
winning change per touched cell (op, value, seq), deletes included as
tombstones. Each micro-batch mirrors its deletes and writes the winning change
of the cells it touches, as the version named by its batch id. A replayed
batch therefore writes the same version, and changes arriving out of order
still resolve by the highest seq. Readers merge the versions and overlay them
on the loaded cells.

A batch's cost is proportional to its own changes, neither to the whole table
nor to the changes before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventworks.operators import cells as C
from eventworks.sources.tables import MUTATION_SCHEMA, stream_table
from eventworks.streaming import runner

STATE_SCHEMA = "row_key STRING, family STRING, qualifier STRING, op STRING, value STRING, seq BIGINT"


def apply_stream(spark: SparkSession, source: str, state_root: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Write the winning change of every cell that a batch touches."""
    muts = stream_table(spark, source, MUTATION_SCHEMA, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        runner.write_changes(C.latest_per_cell(C.mirrored_changes(batch)), state_root, batch_id, STATE_SCHEMA, C.latest_per_cell)

    w = muts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    runner.run_available(w)


def current_table(spark: SparkSession, base: DataFrame, state_root: str) -> DataFrame:
    """The friend table: loaded cells with the newest change state applied."""
    state = runner.read_state(spark, state_root, STATE_SCHEMA, C.latest_per_cell)
    return C.apply_winners(base.select(*C.CELL_COLUMNS), state)
