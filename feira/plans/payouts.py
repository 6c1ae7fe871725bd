"""What each seller gets of what buyers paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.model import Marketplace


def seller_payouts(m: Marketplace) -> DataFrame:
    """Splits the payments of each delivered order among its sellers by what they billed, exact to the cent.

    Parts are rounded down to whole cents. The cents left over go, one each, to the sellers who lost most by that, the smaller
    id first. Sellers who billed nothing between them share alike. Repeated rows of payments and item lines count once.
    Everything is counted in whole cents, so no fraction is lost.
    """
    delivered = m.purchases.where("status = 'delivered'").select(F.col("id").alias("order_id"))
    paid = m.payments.distinct().groupBy("order_id").agg((F.sum("value") * 100).cast("decimal(20,0)").alias("paid"))
    billed = m.order_products.distinct().groupBy("order_id", "seller_id").agg(F.sum(F.col("price") + F.col("freight")).cast("decimal(22,2)").alias("billed"))
    of_order = Window.partitionBy("order_id")  # one row per seller
    total = F.sum("billed").over(of_order)
    weight = F.when(total == 0, 1).otherwise(F.col("billed") * 100).cast("decimal(18,0)")
    shares = billed.join(delivered, "order_id").join(paid, "order_id").withColumn("weight", weight)
    shares = shares.withColumn("weights", F.sum("weight").over(of_order).cast("decimal(18,0)")).withColumn("due", F.col("paid") * F.col("weight"))
    shares = shares.withColumns({"lost": F.expr("due % weights"), "part": F.expr("due div weights")})
    left_over = F.col("paid") - F.sum("part").over(of_order)
    place = F.row_number().over(of_order.orderBy(F.desc("lost"), "seller_id"))
    cents = F.col("part") + F.when(place <= left_over, 1).otherwise(0)
    return shares.select("order_id", "seller_id", "billed", (cents.cast("decimal(20,0)") / 100).cast("decimal(22,2)").alias("payout"))


SELLER_PAYOUTS_SQL = """
WITH p AS (SELECT order_id, CAST(SUM(value) * 100 AS HUGEINT) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
b AS (SELECT order_id, seller_id, SUM(price + freight) AS billed FROM (SELECT DISTINCT * FROM order_products) GROUP BY 1, 2),
w AS (SELECT b.*, paid, CASE WHEN SUM(billed) OVER (PARTITION BY order_id) = 0 THEN 1 ELSE CAST(billed * 100 AS HUGEINT) END AS weight
      FROM b JOIN p USING (order_id) WHERE order_id IN (SELECT id FROM purchases WHERE status = 'delivered')),
t AS (SELECT *, CAST(SUM(weight) OVER (PARTITION BY order_id) AS HUGEINT) AS weights FROM w),
d AS (SELECT *, paid * weight // weights AS part, paid * weight % weights AS lost FROM t),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY lost DESC, seller_id) AS place, paid - SUM(part) OVER (PARTITION BY order_id) AS spare FROM d)
SELECT order_id, seller_id, CAST(billed AS DECIMAL(22, 2)) AS billed,
       CAST(CAST(part + CASE WHEN place <= spare THEN 1 ELSE 0 END AS DECIMAL(22, 2)) / 100 AS DECIMAL(22, 2)) AS payout FROM r
"""
