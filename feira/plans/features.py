"""What was known about sellers and buyers at the moment of each sale, for models that must not see the future."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.model import Marketplace
from feira.plans.common import customer_persons


def known_before(asked: DataFrame, events: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Adds to each row of ``asked`` the sums of ``values`` over the events of its ``key`` that are earlier than its ``at``.

    Sums run in two steps: over the days of a key, then within one day. So a key that holds a large part of all events is
    spread over as many tasks as it has days.
    """
    day = F.to_date("at")
    asks = asked.select("*", *[F.lit(0).cast("long").alias(v) for v in values], F.lit(0).alias("turn"))
    rows = asks.unionByName(events.select(key, "at", *[F.col(v).cast("long").alias(v) for v in values], F.lit(1).alias("turn")), allowMissingColumns=True)
    # At equal times questions come first, so that only earlier events are in their sums.
    same_day = Window.partitionBy(key, "day").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumn("day", day).withColumns({v: F.sum(v).over(same_day) for v in values}).where("turn = 0").drop("turn")
    by_day = rows.groupBy(key, day.alias("day")).agg(*[F.sum(v).alias(v) for v in values])
    days_before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_day.select(key, "day", *[F.coalesce(F.sum(v).over(days_before), F.lit(0)).alias(f"earlier_{v}") for v in values])
    return within.join(earlier, [key, "day"]).select(*asked.columns, *[(F.col(v) + F.col(f"earlier_{v}")).alias(v) for v in values])


def sale_features_at_purchase(m: Marketplace) -> DataFrame:
    """One row per order and seller with the history of both sides up to the purchase, equal times left out.

    Of the seller: earlier sales, how many of them were delivered by then and how many late, and the number and mean score of
    the reviews answered by then. Of the buyer, a person who may have several customer ids: earlier orders.
    """
    # Equal times share a rank, so it counts the person's orders before this one. The sales then carry that number, not the person.
    earlier = F.rank().over(Window.partitionBy("unique_id").orderBy("purchase_timestamp")) - 1
    orders = m.purchases.select(
        F.col("id").alias("order_id"), "customer_id", "purchase_timestamp", "delivered_customer_date", "estimated_delivery_date").join(customer_persons(m), "customer_id").select(
        "order_id", "purchase_timestamp", "delivered_customer_date", "estimated_delivery_date",
        F.when(F.col("unique_id").isNotNull(), earlier).otherwise(0).cast("long").alias("buyer_orders"))
    sales = m.order_products.select("order_id", "seller_id").distinct().join(orders, "order_id")
    bought, delivered = F.col("purchase_timestamp"), F.col("delivered_customer_date")
    names = ["seller_sales", "seller_deliveries", "seller_late", "seller_reviews", "scores"]

    def event(frame: DataFrame, at: F.Column, **values) -> DataFrame:
        return frame.select("seller_id", at.alias("at"), *[F.lit(values.get(n, 0)).cast("long").alias(n) for n in names])

    reviewed = sales.select("order_id", "seller_id", "purchase_timestamp").join(m.reviews.distinct().select("order_id", "score", "answer_timestamp"), "order_id")
    # An event counts from when it and the sale that it belongs to have both happened.
    events = event(sales, bought, seller_sales=1).unionByName(
        event(sales.where(delivered.isNotNull()), F.greatest(bought, delivered), seller_deliveries=1,
              seller_late=F.coalesce(delivered > F.col("estimated_delivery_date"), F.lit(False)).cast("int"))).unionByName(
        event(reviewed, F.greatest(bought, "answer_timestamp"), seller_reviews=1, scores=F.col("score")))
    asked = sales.select("order_id", "seller_id", "buyer_orders", bought.alias("at"))
    with_seller = known_before(asked, events, "seller_id", names)
    mean = F.when(F.col("seller_reviews") > 0, F.col("scores") / F.col("seller_reviews"))
    return with_seller.select(
        "order_id", "seller_id", F.col("at").alias("purchase_timestamp"), *names[:4], mean.alias("seller_mean_score"), "buyer_orders")


SALE_FEATURES_AT_PURCHASE_SQL = """
WITH s AS (SELECT DISTINCT l.order_id, l.seller_id, c.unique_id, p.purchase_timestamp AS t, p.delivered_customer_date AS d, p.estimated_delivery_date AS e
           FROM order_products l JOIN purchases p ON p.id = l.order_id JOIN customers c ON c.id = p.customer_id),
r AS (SELECT s.seller_id, s.t, v.score, v.answer_timestamp AS a FROM s JOIN (SELECT DISTINCT * FROM reviews) v ON v.order_id = s.order_id),
o AS (SELECT c.unique_id, p.purchase_timestamp AS t FROM purchases p JOIN customers c ON c.id = p.customer_id),
x AS (SELECT s.order_id, s.seller_id, COUNT(h.t) AS n, COUNT(CASE WHEN h.d < s.t THEN 1 END) AS d, COUNT(CASE WHEN h.d < s.t AND h.d > h.e THEN 1 END) AS l
      FROM s LEFT JOIN s h ON h.seller_id = s.seller_id AND h.t < s.t GROUP BY 1, 2),
y AS (SELECT s.order_id, s.seller_id, COUNT(r.score) AS n, AVG(r.score) AS m FROM s LEFT JOIN r ON r.seller_id = s.seller_id AND r.t < s.t AND r.a < s.t GROUP BY 1, 2),
z AS (SELECT s.order_id, s.seller_id, COUNT(o.t) AS n FROM s LEFT JOIN o ON o.unique_id = s.unique_id AND o.t < s.t GROUP BY 1, 2)
SELECT s.order_id, s.seller_id, s.t AS purchase_timestamp, x.n AS seller_sales, x.d AS seller_deliveries, x.l AS seller_late,
       y.n AS seller_reviews, y.m AS seller_mean_score, z.n AS buyer_orders
FROM s JOIN x USING (order_id, seller_id) JOIN y USING (order_id, seller_id) JOIN z USING (order_id, seller_id)
"""
