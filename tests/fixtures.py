"""Small hand-made marketplaces for exact expected results.

All rows are made up for the tests. Order 6 has no items, order 5 has no
review, order 4 has two reviews, customer 4 has no orders, and order 99
does not exist.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from feira.model import TABLE_SCHEMAS, Marketplace


def _rows(table: str, rows: list[dict]):
    names = [f.name for f in TABLE_SCHEMAS[table].fields]
    return [tuple(r.get(n) for n in names) for r in rows]


def frame(spark: SparkSession, table: str, rows: list[dict]):
    return spark.createDataFrame(_rows(table, rows), TABLE_SCHEMAS[table])


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def small_marketplace(spark: SparkSession) -> Marketplace:
    customers = [dict(id=i, unique_id=f"p{i}", zip_prefix="01000", city="x", state=s)
                 for i, s in ((1, "SP"), (2, "SP"), (3, "RJ"), (4, "MG"))]
    sellers = [dict(id=i, zip_prefix="01000", city="y", state=s) for i, s in ((10, "SP"), (11, "SP"), (12, "RJ"))]
    products = [
        dict(id=100, category_name="art", length=2, height=3, width=4, weight=500),
        dict(id=101, category_name="toys", length=10, height=10, width=10, weight=2000),
        dict(id=102, category_name=None, length=None, height=5, width=5, weight=None),
    ]
    orders = [
        (1, 1, "2016-12-31 23:59:59", "delivered"), (2, 1, "2017-01-01 00:00:00", "delivered"),
        (3, 1, "2017-01-20 12:00:00", "delivered"), (4, 2, "2017-03-05 12:00:00", "canceled"),
        (5, 3, "2017-03-09 12:00:00", "delivered"), (6, 3, "2017-12-31 23:59:59", "delivered"),
        (7, 2, "2017-04-02 12:00:00", "delivered"),
    ]
    purchases = [dict(id=i, customer_id=c, purchase_timestamp=ts(t), status=s,
                      estimated_delivery_date=ts(t)) for i, c, t, s in orders]
    lines = [(1, 100, 10, "7.00"), (2, 100, 10, "10.00"), (2, 100, 10, "10.00"), (2, 100, 10, "10.00"),
             (3, 101, 10, "50.00"), (4, 101, 11, "40.00"), (4, 102, 11, "5.00"), (5, 100, 12, "20.00"),
             (7, 100, 10, "3.00"), (99, 100, 10, "999.00")]
    order_products = [dict(order_id=o, item_number=1, product_id=p, seller_id=s, price=Decimal(v),
                           freight=Decimal("0.00"), shipping_limit_date=ts("2017-01-01 00:00:00"))
                      for o, p, s, v in lines]
    reviews = [dict(id=900 + i, order_id=o, score=s, creation_date=ts("2018-01-01 00:00:00"),
                    answer_timestamp=ts("2018-01-02 00:00:00"))
               for i, (o, s) in enumerate(((1, 2), (2, 5), (3, 1), (4, 3), (4, 4), (7, 2)))]
    return Marketplace.of(
        spark,
        customers=frame(spark, "customers", customers), sellers=frame(spark, "sellers", sellers),
        products=frame(spark, "products", products), purchases=frame(spark, "purchases", purchases),
        order_products=frame(spark, "order_products", order_products), reviews=frame(spark, "reviews", reviews),
    )


def trend_marketplace(spark: SparkSession) -> Marketplace:
    """Category a sells 10, 15, 15 in months 2, 5, 12 of 2017; category b sells 3 and 6 in months 1 and 11."""
    sales = [("a", 2, "10.00"), ("a", 5, "15.00"), ("a", 12, "15.00"), ("b", 1, "3.00"), ("b", 11, "6.00")]
    products = [dict(id=1, category_name="a"), dict(id=2, category_name="b")]
    purchases, lines = [], []
    for i, (cat, month, price) in enumerate(sales, start=1):
        purchases.append(dict(id=i, customer_id=1, status="delivered",
                              purchase_timestamp=dt.datetime(2017, month, 15, 10, 0, 0),
                              estimated_delivery_date=dt.datetime(2017, month, 20)))
        lines.append(dict(order_id=i, item_number=1, product_id=1 if cat == "a" else 2, seller_id=1,
                          price=Decimal(price), freight=Decimal("0"), shipping_limit_date=dt.datetime(2017, 1, 1)))
    return Marketplace.of(
        spark, products=frame(spark, "products", products), purchases=frame(spark, "purchases", purchases),
        order_products=frame(spark, "order_products", lines),
    )
