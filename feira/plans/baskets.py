"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.model import Marketplace

#: A basket of more products than this is split over tasks, piece by piece.
PRODUCTS_A_PIECE = 500


def products_bought_together(m: Marketplace, products_a_piece: int = PRODUCTS_A_PIECE) -> DataFrame:
    """For every two products of the same order how many orders hold both, and how strongly they go together.

    Each pair comes in both directions. ``confidence`` is the share of ``product_id``'s orders that also hold the companion, ``lift`` how
    many times more often that is than if the two were bought independently.

    Baskets of one product never meet the join. A large basket is cut into pieces: each product goes to one piece and meets the
    products with a larger id there, which are sent to all pieces. Every pair is counted once and turned round at the end.
    """
    baskets = m.order_products.select("order_id", "product_id").where("order_id is not null and product_id is not null").distinct()
    orders_with = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("with_it"))
    n_orders = m.order_products.agg(F.count_distinct("order_id")).scalar()

    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("products")).where("products > 1")
    pieces = F.ceil(F.col("products") / products_a_piece).cast("int")
    several = baskets.join(sizes, "order_id").withColumn("pieces", pieces)
    left = several.select("order_id", F.col("product_id").alias("a"), F.pmod(F.hash("product_id"), F.col("pieces")).alias("piece"))
    right = several.select("order_id", F.col("product_id").alias("b"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    pairs = left.join(right, ["order_id", "piece"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))

    pairs = pairs.join(orders_with.select(F.col("product_id").alias("a"), F.col("with_it").alias("with_a")), "a")
    pairs = pairs.join(orders_with.select(F.col("product_id").alias("b"), F.col("with_it").alias("with_b")), "b")
    lift = F.col("orders").cast("double") * n_orders / (F.col("with_a").cast("double") * F.col("with_b"))
    direction = lambda one, other: F.struct(
        F.col(one).alias("product_id"), F.col(other).alias("companion_id"), "orders",
        (F.col("orders") / F.col(f"with_{one}")).alias("confidence"), lift.alias("lift"))
    return pairs.select(F.inline(F.array(direction("a", "b"), direction("b", "a"))))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_products),
n AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS companion_id, COUNT(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2)
SELECT p.product_id, p.companion_id, p.orders, p.orders / CAST(n.n AS DOUBLE) AS confidence,
       p.orders / CAST(n.n AS DOUBLE) / (c.n / CAST((SELECT COUNT(DISTINCT order_id) FROM b) AS DOUBLE)) AS lift
FROM p JOIN n ON n.product_id = p.product_id JOIN n c ON c.product_id = p.companion_id
"""
