"""Payment analytics: instalment use, payment mix and reconciliation with item lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.model import Marketplace
from feira.plans.common import customer_states, orders


def installments_by_state(m: Marketplace) -> DataFrame:
    """Credit card payments per customer state: count, mean instalments and share over 6 instalments."""
    cards = m.payments.where(F.col("type") == "credit_card").select("order_id", "installments")
    joined = cards.join(orders(m), "order_id").join(customer_states(m), "customer_id")
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg("installments").alias("mean_installments"),
        (F.count(F.when(F.col("installments") > 6, True)) / F.count(F.lit(1))).alias("share_over_6"),
    )


INSTALLMENTS_BY_STATE_SQL = """
SELECT c.state, COUNT(*) AS payments, AVG(pa.installments) AS mean_installments,
       CAST(COUNT(*) FILTER (WHERE pa.installments > 6) AS DOUBLE) / COUNT(*) AS share_over_6
FROM payments pa JOIN purchases p ON p.id = pa.order_id JOIN customers c ON c.id = p.customer_id
WHERE pa.type = 'credit_card' GROUP BY 1
"""


def payment_mix_by_month(m: Marketplace) -> DataFrame:
    """Number and value of payments per payment type and purchase month."""
    joined = m.payments.select("order_id", "type", "installments", "value").join(
        orders(m, period="month"), "order_id"
    )
    return joined.groupBy(F.col("period").alias("month"), "type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("value").cast("double").alias("value_total"),
        F.avg("installments").alias("mean_installments"),
    )


PAYMENT_MIX_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS month, pa.type, COUNT(*) AS payments,
       CAST(SUM(pa.value) AS DOUBLE) AS value_total, AVG(pa.installments) AS mean_installments
FROM payments pa JOIN purchases p ON p.id = pa.order_id GROUP BY 1, 2
"""


def payment_reconciliation(m: Marketplace, tolerance: str = "0.01") -> DataFrame:
    """Orders whose payments differ from item prices plus freight by more than ``tolerance``.

    Both sides are summed per order first (each aggregate leaves its rows
    partitioned by order id), then joined to the orders; all arithmetic stays
    in exact decimals.
    """
    paid = m.payments.groupBy("order_id").agg(F.sum("value").alias("paid"))
    billed = m.order_products.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight")).alias("billed"))
    zero = F.lit(0).cast("decimal(22,2)")
    joined = (
        m.purchases.select(F.col("id").alias("order_id"))
        .join(paid, "order_id", "left").join(billed, "order_id", "left")
        .select(
            "order_id",
            F.coalesce(F.col("paid").cast("decimal(22,2)"), zero).alias("paid"),
            F.coalesce(F.col("billed").cast("decimal(22,2)"), zero).alias("billed"),
        )
    )
    diff = (F.col("paid") - F.col("billed")).cast("decimal(22,2)")
    return joined.withColumn("difference", diff).where(
        F.abs(F.col("difference")) > F.lit(tolerance).cast("decimal(22,2)")
    )


PAYMENT_RECONCILIATION_SQL = """
WITH pa AS (SELECT order_id, SUM(value) AS paid FROM payments GROUP BY 1),
b AS (SELECT order_id, SUM(price + freight) AS billed FROM order_products GROUP BY 1),
j AS (SELECT p.id AS order_id, CAST(COALESCE(pa.paid, 0) AS DECIMAL(22,2)) AS paid,
             CAST(COALESCE(b.billed, 0) AS DECIMAL(22,2)) AS billed
      FROM purchases p LEFT JOIN pa ON pa.order_id = p.id LEFT JOIN b ON b.order_id = p.id)
SELECT order_id, paid, billed, CAST(paid - billed AS DECIMAL(22,2)) AS difference
FROM j WHERE abs(paid - billed) > 0.01
"""
