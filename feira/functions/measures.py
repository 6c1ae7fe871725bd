"""Numeric helpers: volumes, money totals and percentage labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def volume(length: str = "length", height: str = "height", width: str = "width") -> Column:
    """Product of three integer dimensions as BIGINT; NULL if any factor is NULL."""
    return F.col(length).cast("bigint") * F.col(height).cast("bigint") * F.col(width).cast("bigint")


def money(col: Column | str) -> Column:
    """A decimal money total handed out in currency units as DOUBLE."""
    return (F.col(col) if isinstance(col, str) else col).cast("double")


def exact_percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` as an exact decimal (scale 15); NULL when whole is 0."""
    p = (F.col(part) if isinstance(part, str) else part).cast("decimal(20,0)")
    w = (F.col(whole) if isinstance(whole, str) else whole).cast("decimal(20,0)")
    return F.try_divide(p * F.lit(100), w)


def percent_label(part: Column | str, whole: Column | str) -> Column:
    """Label such as ``22.2%``: the exact share rounded half-to-even to one decimal.

    Rounding the exact decimal share (not its binary double) makes a true
    half such as 0.15 go to the even digit.
    """
    rounded = F.bround(exact_percent(part, whole), 1).cast("decimal(38,1)")
    return F.concat(rounded.cast("string"), F.lit("%"))
