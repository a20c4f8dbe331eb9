"""Blank-aware defaults for text columns.

A value is blank when it is null or every character is at or below U+0020,
which is what Java's ``String.trim`` strips: spaces, tabs, line breaks and
the other control characters. U+00A0 and U+3000 are not blank. Spark's own
``nvl`` keeps ``''`` and its ``trim`` strips only spaces, so neither matches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A character above U+0020: its presence makes a value non-blank.
NON_BLANK_CHAR = "[^\\x00-\\x20]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(x: Column | str) -> Column:
    """True when ``x`` is null or has no character above U+0020."""
    x = _col(x)
    return x.isNull() | ~x.rlike(NON_BLANK_CHAR)


def nvl_blank(x: Column | str, y: Column | str) -> Column:
    """``y`` when ``x`` is blank, else ``x`` unchanged (never trimmed).

    ``y`` is returned as it is, even when it is null or blank itself.
    """
    x = _col(x)
    return F.when(x.rlike(NON_BLANK_CHAR), x).otherwise(_col(y))


def fill_blank(df: DataFrame, fallbacks: Mapping[str, Column | str | None]) -> DataFrame:
    """Replace blank values column by column.

    ``fallbacks`` maps a column name to its fallback: a ``Column`` (for
    example ``F.col('uid')``), or a plain Python value taken as a literal.
    Other columns pass through unchanged.
    """
    replaced = {
        name: nvl_blank(name, fb if isinstance(fb, Column) else F.lit(fb)).alias(name)
        for name, fb in fallbacks.items()
    }
    return df.select([replaced.get(c, F.col(c)) for c in df.columns])


# SQL body of nvl_blank; compiled by Catalyst like any CASE expression, so it
# runs inside generated code with no Python worker.
NVL_BLANK_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION nvl_blank(x STRING, y STRING)
RETURNS STRING
RETURN CASE WHEN x RLIKE '[^\\\\x00-\\\\x20]' THEN x ELSE y END
"""


def register_nvl_blank(spark: SparkSession) -> None:
    """Register ``nvl_blank(x, y)`` as a SQL function in this session."""
    spark.sql(NVL_BLANK_FUNCTION_SQL)
