"""Deterministic stratified sampling with an exact per-stratum size.

Each row gets a uniform number in [0, 1) from a seeded 64-bit hash of its
key, so the same seed always picks the same rows, on any partitioning. A
stratum of n rows keeps its round(fraction * n) smallest numbers. The cut
is found on a histogram of the numbers (strata x buckets), so only the
single bucket that straddles the cut is ranked row by row; a stratum
holding a third of all rows never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.operators.series import null_safe_join

_MASK53 = (1 << 53) - 1


def uniform_hash(key: Column, seed: int) -> Column:
    """A number in [0, 1) derived from ``xxhash64(key, seed)``."""
    return (F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit(_MASK53))).cast("double") / F.lit(float(1 << 53))


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, fraction: float, seed: int = 7, buckets: int = 1 << 16,
) -> DataFrame:
    """Rows of ``df`` sampled per stratum: round(fraction * n) rows, no row twice."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    strata = list(strata)
    scored = df.withColumn("_u", uniform_hash(F.col(key), seed)).withColumn(
        "_b", F.floor(F.col("_u") * buckets).cast("int")
    )
    hist = scored.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_n").over(upto)).withColumn(
        "_target", F.floor(F.sum("_n").over(Window.partitionBy(*strata)) * F.lit(fraction) + F.lit(0.5))
    )
    cut = hist.where(F.col("_cum") - F.col("_n") < F.col("_target")).select(
        *strata, "_b", F.least(F.col("_n"), F.col("_target") - (F.col("_cum") - F.col("_n"))).alias("_need"),
        F.col("_n"),
    )
    picked = null_safe_join(scored, cut, [*strata, "_b"], "inner")
    whole = picked.where(F.col("_need") >= F.col("_n"))
    partial = picked.where(F.col("_need") < F.col("_n"))
    rank = F.row_number().over(Window.partitionBy(*strata, "_b").orderBy("_u", key))
    partial = partial.withColumn("_r", rank).where(F.col("_r") <= F.col("_need")).drop("_r")
    return whole.unionByName(partial).drop("_u", "_b", "_need", "_n")
