"""Ordered chains of row rewrites and filters, with per-step row counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

Step = tuple[str, Callable[[DataFrame], DataFrame]]


@dataclass
class ChainReport:
    """Row counts per step, filled in once the chain's output is consumed.

    Counts come from ``DataFrame.observe``: they ride along the job that
    writes or collects the output, so reporting costs no extra pass.
    """

    names: list[str]
    observations: list[Observation] = field(default_factory=list)

    def rows(self) -> list[dict]:
        """``[{step, rows_in, rows_out}, ...]`` in chain order."""
        counts = [int(o.get["rows"]) for o in self.observations]
        out = []
        for i, name in enumerate(self.names):
            out.append({"step": name, "rows_in": counts[i], "rows_out": counts[i + 1]})
        return out


def transform_chain(df: DataFrame, steps: Sequence[Step]) -> tuple[DataFrame, ChainReport]:
    """Apply ``steps`` in order, each to the previous step's output.

    Each step is ``(name, fn)`` with ``fn: DataFrame -> DataFrame``. A step
    that raises, or returns something that is not a DataFrame, stops the job
    with an error naming the step; no rows are dropped silently.
    """
    report = ChainReport(names=[name for name, _ in steps])
    first = Observation("rows_in")
    report.observations.append(first)
    current = df.observe(first, F.count(F.lit(1)).alias("rows"))
    for name, fn in steps:
        try:
            out = fn(current)
        except Exception as exc:
            raise RuntimeError(f"chain step {name!r} failed: {exc}") from exc
        if not isinstance(out, DataFrame):
            raise TypeError(f"chain step {name!r} returned {type(out).__name__}, not a DataFrame")
        obs = Observation(f"after_{name}")
        report.observations.append(obs)
        current = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    return current, report
