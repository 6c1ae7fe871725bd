"""Time-series operators over long tables ``(keys..., period, value)``.

Windows are always partitioned by the series key and ordered by the period,
and run on already aggregated rows (one per key and period), so a window
partition is one key's calendar, never raw fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cumulative(keys: Sequence[str], order: Sequence[str | Column]) -> Window:
    """Frame from the first row of the key up to the current row."""
    return (
        Window.partitionBy(*keys).orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str, name: str) -> DataFrame:
    return df.withColumn(name, F.sum(value).over(cumulative(keys, order)))


def running_avg(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str, name: str) -> DataFrame:
    """Unweighted running mean: each row counts once."""
    return df.withColumn(name, F.avg(value).over(cumulative(keys, order)))


def lag_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str, name: str) -> DataFrame:
    """The previous row's value within the key (NULL on the first row)."""
    return df.withColumn(name, F.lag(value).over(Window.partitionBy(*keys).orderBy(*order)))


def forward_fill(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str, name: str, initial=0,
) -> DataFrame:
    """Carry the last non-NULL value forward; rows before the first value get ``initial``."""
    carried = F.last(value, ignorenulls=True).over(cumulative(keys, order))
    return df.withColumn(name, F.coalesce(carried, F.lit(initial)) if initial is not None else carried)


def avg_of_avgs(df: DataFrame, keys: Sequence[str], unit: str, value: str, name: str) -> DataFrame:
    """Mean per ``keys`` of the per-``unit`` means, so every unit weighs the same."""
    per_unit = df.groupBy(*keys, unit).agg(F.avg(value).alias("_unit_mean"))
    return per_unit.groupBy(*keys).agg(F.avg("_unit_mean").alias(name))


def avg_of_sums(df: DataFrame, keys: Sequence[str], unit: str, value: str, name: str) -> DataFrame:
    """Mean per ``keys`` of the per-``unit`` totals, as DOUBLE (exact decimal sum / count)."""
    per_unit = df.groupBy(*keys, unit).agg(F.sum(value).alias("_unit_sum"))
    return per_unit.groupBy(*keys).agg(
        (F.sum("_unit_sum").cast("double") / F.count(F.lit(1))).alias(name)
    )


def month_grid(keys: DataFrame, first: str, last: str, name: str = "month") -> DataFrame:
    """One row per key row and month from its ``first`` to its ``last`` month (DATE columns)."""
    months = F.sequence(F.col(first), F.col(last), F.expr("INTERVAL 1 MONTH"))
    return keys.withColumn(name, F.explode(months)).drop(first, last)


def number_grid(keys: DataFrame, start: int, end: int, name: str) -> DataFrame:
    """One row per key row and integer from ``start`` to ``end`` inclusive."""
    return keys.withColumn(name, F.explode(F.sequence(F.lit(start), F.lit(end))))


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Join on equal columns where NULL matches NULL; the right key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = None
    for c in on:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return joined
    if how in ("full", "outer", "full_outer", "fullouter", "right", "right_outer", "rightouter"):
        # A row found only on the right has its key values only on the right side.
        keys = [F.coalesce(left[c], F.col(f"_r_{c}")).alias(c) for c in on]
        rest = [F.col(c) for c in joined.columns if c not in on and not c.startswith("_r_")]
        return joined.select(*keys, *rest)
    return joined.drop(*[f"_r_{c}" for c in on])


def missing_periods(present: DataFrame, grid: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``grid`` (keys and periods) that have no row in ``present``; NULL keys match NULL."""
    return null_safe_join(grid, present.select(*on).distinct(), on, "left_anti")


def fill_calendar_gaps(
    df: DataFrame, keys: Sequence[str], period: str, value: str, start: int, end: int, initial=0,
) -> DataFrame:
    """Give every key a row for every integer period ``start..end`` and forward-fill ``value``.

    Rows of ``df`` outside the range are kept as they are.
    """
    grid = number_grid(df.select(*keys).distinct(), start, end, period)
    full = null_safe_join(grid, df, [*keys, period], "full")
    return forward_fill(full, keys, [period], value, value, initial)
