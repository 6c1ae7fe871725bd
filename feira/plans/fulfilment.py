"""Order fulfilment, delivery punctuality and review timing.

Durations are computed from microsecond timestamps as DOUBLE seconds and
scaled to hours (3,600 s) or days (86,400 s).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.dates import days_between, hours_between, month_start
from feira.model import Marketplace
from feira.plans.common import customer_states, orders, product_categories, seller_states


def _delivered(m: Marketplace) -> DataFrame:
    return m.purchases.where(
        (F.col("status") == "delivered") & F.col("delivered_customer_date").isNotNull()
    )


def canceled_share_by_month(m: Marketplace) -> DataFrame:
    """Share of orders per purchase month that ended canceled or unavailable."""
    per_month = m.purchases.groupBy(month_start("purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("status").isin("canceled", "unavailable"), True)).alias("failed"),
    )
    return per_month.withColumn("failed_share", F.col("failed") / F.col("orders"))


CANCELED_SHARE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', purchase_timestamp) AS DATE) AS month, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE status IN ('canceled', 'unavailable')) AS failed,
       CAST(COUNT(*) FILTER (WHERE status IN ('canceled', 'unavailable')) AS DOUBLE) / COUNT(*) AS failed_share
FROM purchases GROUP BY 1
"""


def delivery_delay_by_state(m: Marketplace) -> DataFrame:
    """Delivered orders per customer state and month, mean days late and share delivered late."""
    delivered = _delivered(m).select(
        "customer_id", month_start("purchase_timestamp").alias("month"),
        days_between("estimated_delivery_date", "delivered_customer_date").alias("delay"),
        (F.col("delivered_customer_date") > F.col("estimated_delivery_date")).alias("late"),
    )
    joined = delivered.join(customer_states(m), "customer_id")
    return joined.groupBy("state", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("delay").alias("mean_delay_days"),
        (F.count(F.when(F.col("late"), True)) / F.count(F.lit(1))).alias("late_share"),
    )


DELIVERY_DELAY_BY_STATE_SQL = """
SELECT c.state, CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS month, COUNT(*) AS orders,
       AVG(epoch_us(p.delivered_customer_date - p.estimated_delivery_date) / 86400e6) AS mean_delay_days,
       CAST(COUNT(*) FILTER (WHERE p.delivered_customer_date > p.estimated_delivery_date) AS DOUBLE) / COUNT(*) AS late_share
FROM purchases p JOIN customers c ON c.id = p.customer_id
WHERE p.status = 'delivered' AND p.delivered_customer_date IS NOT NULL
GROUP BY 1, 2
"""


def delivery_delay_by_seller_state(m: Marketplace) -> DataFrame:
    """Delivered shipments per seller state and customer state: mean days late and share late.

    A shipment is one seller's part of an order: an order with two sellers
    counts once for each, and one seller's many lines of an order count
    once. Separating the sending state from the receiving one tells slow
    senders from distant receivers.
    """
    shipments = m.order_products.select("order_id", "seller_id").distinct()
    delivered = _delivered(m).select(
        F.col("id").alias("order_id"), "customer_id",
        days_between("estimated_delivery_date", "delivered_customer_date").alias("delay"),
        (F.col("delivered_customer_date") > F.col("estimated_delivery_date")).alias("late"),
    )
    joined = (
        shipments.join(delivered, "order_id")
        .join(customer_states(m).withColumnRenamed("state", "customer_state"), "customer_id")
        .join(seller_states(m).withColumnRenamed("state", "seller_state"), "seller_id")
    )
    return joined.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg("delay").alias("mean_delay_days"),
        (F.count(F.when(F.col("late"), True)) / F.count(F.lit(1))).alias("late_share"),
    )


DELIVERY_DELAY_BY_SELLER_STATE_SQL = """
WITH sh AS (SELECT DISTINCT order_id, seller_id FROM order_products)
SELECT s.state AS seller_state, c.state AS customer_state, COUNT(*) AS shipments,
       AVG(epoch_us(p.delivered_customer_date - p.estimated_delivery_date) / 86400e6) AS mean_delay_days,
       CAST(COUNT(*) FILTER (WHERE p.delivered_customer_date > p.estimated_delivery_date) AS DOUBLE) / COUNT(*) AS late_share
FROM sh JOIN purchases p ON p.id = sh.order_id JOIN customers c ON c.id = p.customer_id
JOIN sellers s ON s.id = sh.seller_id
WHERE p.status = 'delivered' AND p.delivered_customer_date IS NOT NULL
GROUP BY 1, 2
"""


def order_fulfilment_times(m: Marketplace) -> DataFrame:
    """Mean hours from purchase to approval, carrier hand-over and delivery, per purchase month."""
    p = m.purchases
    return p.groupBy(month_start("purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(hours_between("purchase_timestamp", "approved_at")).alias("approve_hours"),
        F.avg(hours_between("purchase_timestamp", "delivered_carrier_date")).alias("carrier_hours"),
        F.avg(hours_between("purchase_timestamp", "delivered_customer_date")).alias("deliver_hours"),
    )


ORDER_FULFILMENT_TIMES_SQL = """
SELECT CAST(date_trunc('month', purchase_timestamp) AS DATE) AS month, COUNT(*) AS orders,
       AVG(epoch_us(approved_at - purchase_timestamp) / 3600e6) AS approve_hours,
       AVG(epoch_us(delivered_carrier_date - purchase_timestamp) / 3600e6) AS carrier_hours,
       AVG(epoch_us(delivered_customer_date - purchase_timestamp) / 3600e6) AS deliver_hours
FROM purchases GROUP BY 1
"""


def seller_on_time_rate(m: Marketplace) -> DataFrame:
    """Per seller: distinct delivered orders and the share delivered on or before the estimate."""
    delivered = _delivered(m).select(
        F.col("id").alias("order_id"),
        (F.col("delivered_customer_date") <= F.col("estimated_delivery_date")).alias("on_time"),
    )
    seller_orders = m.order_products.select("order_id", "seller_id").join(delivered, "order_id").distinct()
    return seller_orders.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        (F.count(F.when(F.col("on_time"), True)) / F.count(F.lit(1))).alias("on_time_share"),
    )


SELLER_ON_TIME_RATE_SQL = """
WITH d AS (
  SELECT DISTINCT op.seller_id, p.id, p.delivered_customer_date <= p.estimated_delivery_date AS on_time
  FROM order_products op JOIN purchases p ON p.id = op.order_id
  WHERE p.status = 'delivered' AND p.delivered_customer_date IS NOT NULL)
SELECT seller_id, COUNT(*) AS orders, CAST(COUNT(*) FILTER (WHERE on_time) AS DOUBLE) / COUNT(*) AS on_time_share
FROM d GROUP BY 1
"""


def review_score_by_delay(m: Marketplace) -> DataFrame:
    """Mean review score and review count by whole days of delivery delay, clipped to -30..30."""
    delivered = _delivered(m).select(
        F.col("id").alias("order_id"),
        F.floor(days_between("estimated_delivery_date", "delivered_customer_date")).alias("raw_delay"),
    )
    joined = m.reviews.select("order_id", "score").join(delivered, "order_id")
    clipped = F.least(F.greatest(F.col("raw_delay"), F.lit(-30)), F.lit(30)).cast("int")
    return joined.groupBy(clipped.alias("delay_days")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("mean_score")
    )


REVIEW_SCORE_BY_DELAY_SQL = """
SELECT CAST(LEAST(GREATEST(floor(epoch_us(p.delivered_customer_date - p.estimated_delivery_date) / 86400e6), -30), 30) AS INTEGER) AS delay_days,
       COUNT(*) AS reviews, AVG(r.score) AS mean_score
FROM reviews r JOIN purchases p ON p.id = r.order_id
WHERE p.status = 'delivered' AND p.delivered_customer_date IS NOT NULL
GROUP BY 1
"""


def late_review_share(m: Marketplace, days: int = 60) -> DataFrame:
    """Share of (distinct) reviews created more than ``days`` days after the purchase, per purchase month."""
    reviews = m.reviews.distinct().select("order_id", "creation_date")
    joined = reviews.join(
        m.purchases.select(F.col("id").alias("order_id"), "purchase_timestamp"), "order_id"
    )
    late = days_between("purchase_timestamp", "creation_date") > F.lit(float(days))
    per_month = joined.groupBy(month_start("purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count(F.when(late, True)).alias("late")
    )
    return per_month.withColumn("late_share", F.col("late") / F.col("reviews"))


LATE_REVIEW_SHARE_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS month, COUNT(*) AS reviews,
       COUNT(*) FILTER (WHERE epoch_us(r.creation_date - p.purchase_timestamp) > 60 * 86400e6) AS late,
       CAST(COUNT(*) FILTER (WHERE epoch_us(r.creation_date - p.purchase_timestamp) > 60 * 86400e6) AS DOUBLE) / COUNT(*) AS late_share
FROM r JOIN purchases p ON p.id = r.order_id GROUP BY 1
"""


def review_coverage_by_month(m: Marketplace) -> DataFrame:
    """Share of orders per purchase month with at least one review, and the mean score of their reviews."""
    per_order = m.reviews.groupBy("order_id").agg(
        F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("n")
    )
    joined = m.purchases.select(
        F.col("id").alias("order_id"), month_start("purchase_timestamp").alias("month")
    ).join(per_order, "order_id", "left")
    per_month = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("n").alias("reviewed"),
        F.sum("score_sum").alias("s"), F.sum("n").alias("k"),
    )
    return per_month.select(
        "month", "orders", "reviewed", (F.col("reviewed") / F.col("orders")).alias("coverage"),
        F.try_divide(F.col("s").cast("double"), F.col("k").cast("double")).alias("mean_score"),
    )


REVIEW_COVERAGE_BY_MONTH_SQL = """
WITH r AS (SELECT order_id, SUM(score) AS s, COUNT(*) AS n FROM reviews GROUP BY 1)
SELECT CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS month, COUNT(*) AS orders, COUNT(r.n) AS reviewed,
       CAST(COUNT(r.n) AS DOUBLE) / COUNT(*) AS coverage, CAST(SUM(r.s) AS DOUBLE) / SUM(r.n) AS mean_score
FROM purchases p LEFT JOIN r ON r.order_id = p.id GROUP BY 1
"""


def review_response_time(m: Marketplace, late_hours: int = 72) -> DataFrame:
    """Mean hours from review creation to answer per creation month, and answers later than ``late_hours``."""
    reviews = m.reviews.distinct().select(
        month_start("creation_date").alias("month"),
        hours_between("creation_date", "answer_timestamp").alias("hours"),
    )
    return reviews.groupBy("month").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("hours").alias("mean_hours"),
        F.count(F.when(F.col("hours") > F.lit(float(late_hours)), True)).alias("late_answers"),
    )


REVIEW_RESPONSE_TIME_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT CAST(date_trunc('month', creation_date) AS DATE) AS month, COUNT(*) AS reviews,
       AVG(epoch_us(answer_timestamp - creation_date) / 3600e6) AS mean_hours,
       COUNT(*) FILTER (WHERE epoch_us(answer_timestamp - creation_date) > 72 * 3600e6) AS late_answers
FROM r GROUP BY 1
"""


def category_review_scores(m: Marketplace) -> DataFrame:
    """Reviewed orders, mean score and share of low scores (1 or 2) per product category and purchase year.

    An order's score is the mean of its review rows, and the order counts
    once for each distinct category among its lines, however many lines or
    reviews it has. Reviews are reduced to one row per order before they
    meet the item lines.
    """
    order_score = m.reviews.groupBy("order_id").agg(F.avg("score").alias("order_score"))
    order_categories = (
        m.order_products.select("order_id", "product_id").join(product_categories(m), "product_id")
        .select("order_id", "category_name").distinct()
    )
    joined = order_categories.join(order_score, "order_id").join(orders(m, period="year"), "order_id")
    return joined.groupBy("category_name", F.col("period").alias("year")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("order_score").alias("mean_score"),
        (F.count(F.when(F.col("order_score") <= 2, True)) / F.count(F.lit(1))).alias("low_share"),
    )


CATEGORY_REVIEW_SCORES_SQL = """
WITH o AS (SELECT order_id, AVG(score) AS s FROM reviews GROUP BY 1),
oc AS (SELECT DISTINCT op.order_id, pr.category_name FROM order_products op JOIN products pr ON pr.id = op.product_id)
SELECT oc.category_name, CAST(date_trunc('year', p.purchase_timestamp) AS DATE) AS year, COUNT(*) AS orders,
       AVG(o.s) AS mean_score, CAST(COUNT(*) FILTER (WHERE o.s <= 2) AS DOUBLE) / COUNT(*) AS low_share
FROM oc JOIN o ON o.order_id = oc.order_id JOIN purchases p ON p.id = oc.order_id
GROUP BY 1, 2
"""


def order_status_by_month(m: Marketplace) -> DataFrame:
    """Orders per purchase month and status, the funnel from created to delivered or canceled."""
    return m.purchases.groupBy(month_start("purchase_timestamp").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("orders")
    )


ORDER_STATUS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', purchase_timestamp) AS DATE) AS month, status, COUNT(*) AS orders
FROM purchases GROUP BY 1, 2
"""


def freight_by_customer_state(m: Marketplace) -> DataFrame:
    """Item lines, mean freight per line and freight's share of what buyers paid, per customer state and year."""
    lines = m.order_products.select("order_id", "price", "freight").join(orders(m, period="year"), "order_id")
    sums = lines.join(customer_states(m), "customer_id").groupBy("state", F.col("period").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("freight").cast("double").alias("mean_freight"),
        F.sum("price").alias("_price"), F.sum("freight").alias("_freight"),
    )
    paid = F.col("_price").cast("double") + F.col("_freight").cast("double")
    return sums.select(
        "state", "year", "lines", "mean_freight",
        F.try_divide(F.col("_freight").cast("double"), paid).alias("freight_share"),
    )


FREIGHT_BY_CUSTOMER_STATE_SQL = """
SELECT c.state, CAST(date_trunc('year', p.purchase_timestamp) AS DATE) AS year, COUNT(*) AS lines,
       AVG(op.freight) AS mean_freight,
       CAST(SUM(op.freight) AS DOUBLE)
         / NULLIF(CAST(SUM(op.price) AS DOUBLE) + CAST(SUM(op.freight) AS DOUBLE), 0) AS freight_share
FROM order_products op JOIN purchases p ON p.id = op.order_id JOIN customers c ON c.id = p.customer_id
GROUP BY 1, 2
"""


def category_delivery_delay(m: Marketplace) -> DataFrame:
    """Delivered orders, mean days late and late share per product category and purchase month.

    An order counts once for each distinct category among its lines, so
    bulky or fragile categories can be told apart from slow routes.
    """
    delivered = _delivered(m).select(
        F.col("id").alias("order_id"), month_start("purchase_timestamp").alias("month"),
        days_between("estimated_delivery_date", "delivered_customer_date").alias("delay"),
        (F.col("delivered_customer_date") > F.col("estimated_delivery_date")).alias("late"),
    )
    order_categories = (
        m.order_products.select("order_id", "product_id").join(product_categories(m), "product_id")
        .select("order_id", "category_name").distinct()
    )
    return order_categories.join(delivered, "order_id").groupBy("category_name", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("delay").alias("mean_delay_days"),
        (F.count(F.when(F.col("late"), True)) / F.count(F.lit(1))).alias("late_share"),
    )


CATEGORY_DELIVERY_DELAY_SQL = """
WITH oc AS (SELECT DISTINCT op.order_id, pr.category_name FROM order_products op JOIN products pr ON pr.id = op.product_id)
SELECT oc.category_name, CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS month, COUNT(*) AS orders,
       AVG(epoch_us(p.delivered_customer_date - p.estimated_delivery_date) / 86400e6) AS mean_delay_days,
       CAST(COUNT(*) FILTER (WHERE p.delivered_customer_date > p.estimated_delivery_date) AS DOUBLE) / COUNT(*) AS late_share
FROM oc JOIN purchases p ON p.id = oc.order_id
WHERE p.status = 'delivered' AND p.delivered_customer_date IS NOT NULL
GROUP BY 1, 2
"""


BACKLOG_STEPS = ("awaiting_approval", "awaiting_carrier", "in_transit", "overdue")


def order_backlog_by_day(m: Marketplace) -> DataFrame:
    """Open orders at the end of each day by the step they wait for, and how many of them are overdue.

    Canceled and unavailable orders, and delivered ones without a delivery time, are left out: nobody recorded when they ended.

    An order makes one event where it enters a step and one where it leaves it. These are added up by day and then over the
    days, so the work follows the orders and not the days they stay open.
    """
    recorded = ~F.col("status").isin("canceled", "unavailable") & ((F.col("status") != "delivered") | F.col("delivered_customer_date").isNotNull())
    never = F.lit("9999-12-31").cast("date")
    day = lambda column: F.coalesce(F.to_date(column), never)
    dated = m.purchases.where(recorded).select(
        F.to_date("purchase_timestamp").alias("bought"), day("approved_at").alias("approved"), day("delivered_carrier_date").alias("sent"),
        day("delivered_customer_date").alias("delivered"), day("estimated_delivery_date").alias("due"))
    # The first day at whose end an order is in a step, and the first at whose end it no longer is.
    bought, delivered = F.col("bought"), F.col("delivered")
    spans = {
        "awaiting_approval": (bought, F.least("approved", "sent", delivered)),
        "awaiting_carrier": (F.greatest(bought, "approved"), F.least("sent", delivered)),
        "in_transit": (F.greatest(bought, "sent"), delivered),
        "overdue": (F.greatest(bought, "due"), delivered),
    }
    event = lambda step, day, change, counts: F.struct(
        F.lit(step).alias("step"), day.alias("day"), F.lit(change).alias("change"), counts.alias("counts"))
    events = [event(step, day, change, begin < end) for step, (begin, end) in spans.items() for day, change in ((begin, 1), (end, -1))]
    changes = dated.select(F.inline(F.array(*events))).where("counts").groupBy("day").agg(
        *(F.sum(F.when(F.col("step") == step, F.col("change"))).alias(step) for step in BACKLOG_STEPS))
    span = dated.agg(F.min("bought").alias("first"), F.max("bought").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")  # a row for each day of the calendar
    return days.join(changes, "day", "left").select("day", *(F.coalesce(F.sum(step).over(so_far), F.lit(0)).alias(step) for step in BACKLOG_STEPS))


ORDER_BACKLOG_BY_DAY_SQL = """
WITH o AS (SELECT * FROM purchases WHERE status NOT IN ('canceled', 'unavailable') AND NOT (status = 'delivered' AND delivered_customer_date IS NULL)),
d AS (SELECT CAST(UNNEST(generate_series(MIN(CAST(purchase_timestamp AS DATE)), MAX(CAST(purchase_timestamp AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT d.day,
       COUNT(o.id) FILTER (WHERE NOT COALESCE(o.delivered_carrier_date < d.day + 1, FALSE) AND NOT COALESCE(o.approved_at < d.day + 1, FALSE)) AS awaiting_approval,
       COUNT(o.id) FILTER (WHERE NOT COALESCE(o.delivered_carrier_date < d.day + 1, FALSE) AND o.approved_at < d.day + 1) AS awaiting_carrier,
       COUNT(o.id) FILTER (WHERE o.delivered_carrier_date < d.day + 1) AS in_transit,
       COUNT(o.id) FILTER (WHERE o.estimated_delivery_date < d.day + 1) AS overdue
FROM d LEFT JOIN o ON o.purchase_timestamp < d.day + 1 AND NOT COALESCE(o.delivered_customer_date < d.day + 1, FALSE)
GROUP BY 1
"""
