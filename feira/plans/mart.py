"""The wide sales table that dashboards and ad hoc analysis read, and the cube of its figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.dates import month_start
from feira.functions.measures import money, volume
from feira.model import Marketplace
from feira.plans.common import order_review_sums, orders, product_categories

LINES_A_PART = 200_000  # item lines whose buyers one task of the cube marks


def sales_mart(m: Marketplace) -> DataFrame:
    """One row per item line with its order, buyer, product and seller, and the number and mean score of the order's reviews.

    Lines without one of these partners drop out; repeated lines stay. Reviews are reduced to a row an order first, so
    they never multiply a line.
    """
    purchases = m.purchases.select(
        F.col("id").alias("order_id"), "customer_id", "status", "purchase_timestamp", month_start("purchase_timestamp").alias("purchase_month"))
    customers = m.customers.select(F.col("id").alias("customer_id"), F.col("unique_id").alias("person"), F.col("state").alias("customer_state"))
    sellers = m.sellers.select(F.col("id").alias("seller_id"), F.col("state").alias("seller_state"))
    products = m.products.select(F.col("id").alias("product_id"), "category_name", "weight", volume().alias("volume"))
    reviewed = order_review_sums(m).select("order_id", F.col("reviews").alias("n"), (F.col("score_sum") / F.col("reviews")).alias("mean_score"))
    per_order = purchases.join(customers, "customer_id").join(reviewed, "order_id", "left")
    lines = m.order_products.select("order_id", "item_number", "product_id", "seller_id", "price", "freight")
    return lines.join(per_order, "order_id").join(products, "product_id").join(sellers, "seller_id").select(
        "order_id", "item_number", "product_id", "seller_id", "customer_id", "person", "status", "purchase_timestamp", "purchase_month",
        "customer_state", "seller_state", "category_name", "weight", "volume", "price", "freight",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("reviews"), "mean_score")


SALES_MART_SQL = """
WITH r AS (SELECT order_id, COUNT(*) AS reviews, AVG(score) AS mean_score FROM reviews GROUP BY 1)
SELECT l.order_id, l.item_number, l.product_id, l.seller_id, p.customer_id, c.unique_id AS person, p.status, p.purchase_timestamp,
       CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS purchase_month, c.state AS customer_state, s.state AS seller_state,
       pr.category_name, pr.weight, CAST(pr.length AS BIGINT) * pr.height * pr.width AS volume, l.price, l.freight,
       COALESCE(r.reviews, 0) AS reviews, r.mean_score
FROM order_products l JOIN purchases p ON p.id = l.order_id JOIN customers c ON c.id = p.customer_id
JOIN products pr ON pr.id = l.product_id JOIN sellers s ON s.id = l.seller_id LEFT JOIN r ON r.order_id = l.order_id
"""


def sales_cube(m: Marketplace) -> DataFrame:
    """Lines, revenue, orders and buyers by purchase month, customer state and category, with every subtotal.

    ``all_months``, ``all_states`` and ``all_categories`` tell a subtotal from a group whose state or category is NULL.

    Lines are first reduced to a row for each order and category. An order belongs to one month and state, so it is counted by
    adding up: once for each of its categories where these are told apart, and once, at its first category, where they aren't.
    Buyers come back in other months and states, so each subtotal adds up a mark of its own, which one row of a buyer in each of
    its groups has. The cube then keeps a row per group in memory, not a row per group and buyer.
    """
    customers = m.customers.select(F.col("id").alias("customer_id"), "unique_id", "state")
    lines = m.order_products.select("order_id", "product_id", "price").join(product_categories(m), "product_id")
    per_category = lines.groupBy("order_id", "category_name").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category_name")) == 1
    baskets = per_category.withColumn("first", first.cast("long")).join(orders(m, period="month"), "order_id").join(customers, "customer_id")
    # One exchange by buyer serves the grouping and all marks. Its parts grow in number with the lines, not in size.
    per_buyer = baskets.repartition(1 + m.order_products.count() // LINES_A_PART, "unique_id").groupBy(
        F.col("period").alias("month"), "state", "category_name", "unique_id").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"), F.sum("first").alias("first"))
    known = F.col("unique_id").isNotNull()
    marked, marks = per_buyer.withColumn("buyer", known.cast("long")), {(0, 0, 0): "buyer"}
    columns = ["month", "state", "category_name"]
    for turn in range(3):  # subtotals whose marks need the same order follow each other
        order = columns[turn:] + columns[:turn]
        for n in (2, 1, 0)[: 3 if turn == 0 else 2]:
            one = F.row_number().over(Window.partitionBy("unique_id", *order[:n]).orderBy(*order[n:])) == 1
            mark = marks[tuple(int(c not in order[:n]) for c in columns)] = "_".join(["buyer_by", *order[:n]])
            marked = marked.withColumn(mark, (known & one).cast("long"))
    summed = marked.cube(*columns).agg(
        F.grouping("month").alias("no_month"), F.grouping("state").alias("no_state"), F.grouping("category_name").alias("no_category"),
        F.sum("lines").alias("lines"), money(F.sum("revenue")).alias("revenue"), F.sum("orders").alias("orders"), F.sum("first").alias("first"),
        *[F.sum(mark).alias(mark) for mark in marks.values()])
    buyers = F.coalesce(*[
        F.when((F.col("no_month") == m) & (F.col("no_state") == s) & (F.col("no_category") == c), F.col(mark)) for (m, s, c), mark in marks.items()])
    # Without any sale the cube would hold an empty grand total.
    return summed.where("lines is not null").select(
        (F.col("no_month") == 1).alias("all_months"), (F.col("no_state") == 1).alias("all_states"), (F.col("no_category") == 1).alias("all_categories"),
        "month", "state", "category_name", "lines", "revenue",
        F.when(F.col("no_category") == 1, F.col("first")).otherwise(F.col("orders")).alias("orders"), buyers.alias("buyers"))


SALES_CUBE_SQL = """
SELECT GROUPING(month) = 1 AS all_months, GROUPING(state) = 1 AS all_states, GROUPING(category_name) = 1 AS all_categories,
       month, state, category_name, COUNT(*) AS lines, CAST(SUM(price) AS DOUBLE) AS revenue,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT unique_id) AS buyers
FROM (SELECT CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS month, c.state, pr.category_name, l.price, l.order_id, c.unique_id
      FROM order_products l JOIN purchases p ON p.id = l.order_id JOIN customers c ON c.id = p.customer_id JOIN products pr ON pr.id = l.product_id)
GROUP BY CUBE (month, state, category_name)
"""
