"""Ranking operators: top/bottom k per group, global top n with an "others" row, shares.

Per-group top-k is ``row_number`` filtered by ``<= k``. Spark turns that
pattern into a ``WindowGroupLimit``: each map task keeps only its local k
best rows per group before the shuffle, so a group holding a third of all
rows still sends at most k rows per task to the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, name: str = "range") -> DataFrame:
    """Keep the first k rows of each group in the given order, numbered 1..k in ``name``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    window = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= F.lit(k))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], value: str, k: int,
    tie_breakers: Sequence[Column] = (), name: str = "range", nulls_first: bool = True,
) -> DataFrame:
    """The k largest values per group; unknown (NULL) values rank first by default, as in PostgreSQL ``DESC``."""
    primary = F.col(value).desc_nulls_first() if nulls_first else F.col(value).desc_nulls_last()
    return number_within(df, keys, [primary, *tie_breakers], k, name)


def bottom_k_per_group(
    df: DataFrame, keys: Sequence[str], value: str, k: int,
    tie_breakers: Sequence[Column] = (), name: str = "range",
) -> DataFrame:
    """The k smallest values per group; NULL values rank last, as in PostgreSQL ``ASC``."""
    return number_within(df, keys, [F.col(value).asc_nulls_last(), *tie_breakers], k, name)


def share_of_total(df: DataFrame, value: str, name: str = "pct", keys: Sequence[str] = ()) -> DataFrame:
    """Add ``100 * value / total of value`` (within ``keys``); NULL when the total is 0.

    Meant for already aggregated, small inputs such as one row per state.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy(*_cols(keys)))
    return df.withColumn(name, F.try_divide(F.col(value).cast("double") * F.lit(100.0), total.cast("double")))


def top_n_with_others(
    df: DataFrame, label: str, value: str, n: int = 5, other: str = "others", skip_next: bool = False,
) -> DataFrame:
    """The n rows with the largest ``value`` plus one ``other`` row summing the rest.

    ``df`` has one row per label. Ties go to the lower label, NULL labels
    last. The ``other`` row is always present (0 when nothing is left). With
    ``skip_next`` the row ranked n+1 is left out of the ``other`` sum, which
    is how the first pie-chart computation behaved.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    order = [F.col(value).desc(), F.col(label).asc_nulls_last()]
    head = df.orderBy(*order).limit(n) if n else df.limit(0)
    cut = df.orderBy(*order).limit(n + 1) if skip_next else head
    keep = cut.select(F.col(label).alias("_cut_label"))
    rest = df.join(keep, df[label].eqNullSafe(keep["_cut_label"]), "left_anti")
    others = rest.agg(F.coalesce(F.sum(value), F.lit(0)).cast(df.schema[value].dataType).alias(value))
    others = others.select(F.lit(other).alias(label), value)
    return head.select(label, value).unionByName(others)
