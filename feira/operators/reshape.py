"""Long-to-wide reshaping with an explicit value list, so the output schema is fixed
by the request and Spark runs no extra job to discover pivot values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_wide(
    df: DataFrame, index: str, column: str, value: str, values: Sequence, fill=None,
) -> DataFrame:
    """One row per ``index`` and one column per entry of ``values`` (in that order)."""
    wide = df.groupBy(index).pivot(column, list(values)).agg(F.first(value))
    if fill is not None:
        wide = wide.fillna(fill, subset=[str(v) for v in values])
    return wide


def pivot_table(
    df: DataFrame, rows: str | Sequence[str], column: str, values: Sequence, measure=None, fill=0,
) -> DataFrame:
    """Aggregating cross table: ``measure`` (default row count) per row key and column value."""
    rows = [rows] if isinstance(rows, str) else list(rows)
    agg = measure if measure is not None else F.count(F.lit(1))
    wide = df.groupBy(*rows).pivot(column, list(values)).agg(agg)
    if fill is not None:
        wide = wide.fillna(fill, subset=[str(v) for v in values])
    return wide
