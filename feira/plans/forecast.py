"""Monthly demand per product category, forecast from the market's trend and each category's share of it.

Single categories sell too few items a month to show a trend of their own; the whole market does. The market's total follows a
robust line (the median of the slopes between all pairs of its latest months, so one exceptional month doesn't bend it), and a category's share is
its share of past sales, where a year counts half as much as the year after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions.dates import month_start
from feira.model import Marketplace
from feira.plans.common import product_categories

TREND_MONTHS = 12
SHARE_HALF_LIFE = 12


def monthly_category_sales(m: Marketplace) -> DataFrame:
    """``category_name, month, items``: item lines with an order and a product, repeats included; NULL is a category."""
    bought = m.purchases.select(F.col("id").alias("order_id"), month_start("purchase_timestamp").alias("month"))
    lines = m.order_products.select("order_id", "product_id").join(bought, "order_id").join(product_categories(m), "product_id")
    return lines.groupBy("category_name", "month").agg(F.count(F.lit(1)).alias("items"))


def _median(values: Column) -> Column:
    """The median of an array, NULL if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    middle = lambda at: F.get(ordered, F.floor(at).cast("int"))
    return (middle((n - 1) / 2) + middle(n / 2)) / 2


def market_forecast(sales: DataFrame, known_until: Column, horizon: int = 3) -> DataFrame:
    """``month, expected``: items the whole market should sell in each of the ``horizon`` months after ``known_until``, never below 0.

    Only months up to ``known_until`` count, at most ``TREND_MONTHS`` of them; months without a sale count as 0. Without any the market is
    expected to sell nothing.
    """
    past = sales.where(F.col("month") <= known_until).groupBy("month").agg(F.sum("items").alias("items"))
    # One entry for each month of the calendar.
    series = past.agg(F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "items"))).alias("by_month"))
    series = series.withColumn("until", known_until)
    month_at = lambda place: F.add_months("until", place)
    places = F.filter(F.sequence(F.lit(1 - TREND_MONTHS), F.lit(0)), lambda at: month_at(at) >= F.col("first"))
    points = F.transform(places, lambda at: F.struct(at.alias("x"), F.coalesce(F.col("by_month")[month_at(at)], F.lit(0)).cast("double").alias("y")))
    series = series.select(F.coalesce(points, F.array().cast("array<struct<x: int, y: double>>")).alias("points"), "until")
    slopes = F.flatten(F.transform("points", lambda p: F.transform(
        F.filter("points", lambda q: q["x"] > p["x"]), lambda q: (q["y"] - p["y"]) / (q["x"] - p["x"]))))
    series = series.withColumn("slope", F.coalesce(_median(slopes), F.lit(0.0)))
    level = _median(F.transform("points", lambda p: p["y"] - F.col("slope") * p["x"]))
    ahead = series.select("until", "slope", F.coalesce(level, F.lit(0.0)).alias("level"), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"))
    return ahead.select(month_at(F.col("ahead")).alias("month"), F.greatest(F.lit(0.0), F.col("level") + F.col("slope") * F.col("ahead")).alias("expected"))


def category_demand_forecast(m: Marketplace, horizon: int = 3) -> DataFrame:
    """Items each category sold in the last ``horizon`` months and should sell in the next, each month with its forecast.

    The forecasts for past months use only the sales before all of them, so setting them against ``actual`` shows how far the method can be
    trusted. ``actual`` is NULL for months to come. A category without sales to learn from is expected to sell nothing.
    """
    sales = monthly_category_sales(m)
    last = sales.agg(F.max("month")).scalar()
    parts = []
    for known_until in (F.add_months(last, -horizon), last):
        age = F.months_between(known_until, "month")
        weight = F.when(age >= 0, F.col("items") * F.pow(F.lit(0.5), age / SHARE_HALF_LIFE)).otherwise(0.0)
        weighed = sales.groupBy("category_name").agg(
            F.sum(weight).alias("weight"), F.map_from_entries(F.collect_list(F.struct("month", "items"))).alias("sold"))
        total = sales.agg(F.sum(weight)).scalar()
        share = F.coalesce(F.try_divide(F.col("weight"), total), F.lit(0.0))
        # The market's forecast has a row for each of a few months.
        months = F.broadcast(market_forecast(sales, known_until, horizon))
        actual = F.when(F.col("month") <= last, F.coalesce(F.col("sold")[F.col("month")], F.lit(0)).cast("bigint"))
        parts.append(weighed.crossJoin(months).select("category_name", "month", actual.alias("actual"), (share * F.col("expected")).alias("forecast")))
    return parts[0].unionByName(parts[1])
