"""Distinct counts, quantiles, heavy hitters and samples for ad hoc work.

Distinct counts are exact at every size: pairs of key and value are made distinct first and counted per
key then, so a hot key is spread over tasks and no group is ever held whole. Quantiles use
``percentile_approx`` with accuracy 10,000 (rank error at most 0.01% of the group). Heavy hitters are counted
with partial aggregation in one scan, so their counts carry no error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.model import Marketplace
from feira.operators.sampling import stratified_sample
from feira.plans.common import customer_states, order_totals, orders

def approx_distinct_buyers_by_state_month(m: Marketplace) -> DataFrame:
    """Distinct buying persons per customer state and purchase month."""
    joined = orders(m, period="month").join(
        m.customers.select(F.col("id").alias("customer_id"), "unique_id", "state"), "customer_id"
    )
    pairs = joined.select("state", F.col("period").alias("month"), "unique_id").distinct()
    return pairs.groupBy("state", "month").agg(F.count("unique_id").alias("buyers"))


def approx_distinct_products_per_seller(m: Marketplace) -> DataFrame:
    """Number of distinct products each seller sold."""
    pairs = m.order_products.select("seller_id", "product_id").distinct()
    return pairs.groupBy("seller_id").agg(F.count("product_id").alias("products"))


def approx_heavy_sellers(m: Marketplace, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all item lines, with their line counts."""
    lines = m.order_products.select("seller_id")
    total = lines.agg(F.count(F.lit(1)))
    per_seller = lines.groupBy("seller_id").agg(F.count(F.lit(1)).alias("lines"))
    return per_seller.where(F.col("lines").cast("double") >= total.scalar() * F.lit(share))


def approx_order_value_quantiles(m: Marketplace, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per purchase month."""
    totals = order_totals(m).join(orders(m, period="month"), "order_id")
    q = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per_month = totals.groupBy(F.col("period").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q")
    )
    return per_month.select("month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                            F.col("q")[2].alias("p99"))


def sample_orders_by_state(m: Marketplace, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Stratified sample of orders: round(fraction x n) orders of each customer state."""
    joined = orders(m).join(customer_states(m), "customer_id").select("order_id", "state")
    return stratified_sample(joined, ["state"], "order_id", fraction, seed)


APPROX_HEAVY_SELLERS_SQL = """
SELECT seller_id, COUNT(*) AS lines FROM order_products GROUP BY 1
HAVING COUNT(*) * 100 >= (SELECT COUNT(*) FROM order_products)
"""
