"""Projections of the base tables shared by many reports.

Each helper selects only the columns a report needs under the names the
joins use, so Catalyst prunes the Parquet scans to those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.dates import in_range, month_start, year_start
from feira.model import Marketplace


def orders(m: Marketplace, *extra: str, period: str | None = None, start=None, end=None) -> DataFrame:
    """Orders as ``order_id, customer_id[, period][, extra...]``, optionally limited to ``[start, end)``."""
    df = m.purchases
    if start is not None:
        df = df.where(in_range("purchase_timestamp", start, end))
    cols = [F.col("id").alias("order_id"), F.col("customer_id")]
    if period == "month":
        cols.append(month_start("purchase_timestamp").alias("period"))
    elif period == "year":
        cols.append(year_start("purchase_timestamp").alias("period"))
    cols.extend(F.col(c) for c in extra)
    return df.select(*cols)


def customer_states(m: Marketplace) -> DataFrame:
    return m.customers.select(F.col("id").alias("customer_id"), F.col("state"))


def customer_persons(m: Marketplace) -> DataFrame:
    return m.customers.select(F.col("id").alias("customer_id"), F.col("unique_id"))


def seller_states(m: Marketplace) -> DataFrame:
    return m.sellers.select(F.col("id").alias("seller_id"), F.col("state"))


def product_categories(m: Marketplace, *extra: str) -> DataFrame:
    return m.products.select(F.col("id").alias("product_id"), F.col("category_name"), *extra)


def order_totals(m: Marketplace) -> DataFrame:
    """``order_id, total``: exact decimal sum of the prices of each order's lines (repeats count).

    The aggregate leaves its rows hash-partitioned by ``order_id``, which is
    the partitioning the following join with the orders needs, so the
    pre-aggregation adds no exchange and shrinks every later one.
    """
    return m.order_products.groupBy("order_id").agg(F.sum("price").alias("total"))


def order_review_sums(m: Marketplace) -> DataFrame:
    """``order_id, score_sum, reviews``: sum and number of review rows per order (repeats count)."""
    return m.reviews.groupBy("order_id").agg(
        F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("reviews")
    )
