"""The nine dashboard reports and the two chart post-processing reports.

Each report is one lazy plan. Two choices recur:

* Reviews are reduced to one row per order (score sum and count) before they
  meet item lines. A report that averages over "every item line times every
  review of the order" then needs no fan-out: the mean over those i x r rows
  is ``sum(lines * score_sum) / sum(lines * reviews)``, which is the same
  number computed from far fewer rows.
* Seller and customer attributes are joined after aggregating to the
  seller/customer grain, where the rows are fewest.

Every report keeps SQL semantics: inner joins drop rows without partners,
repeated rows count, NULL states or categories form their own group.
The ``*_SQL`` constants state each default result in plain SQL over the
same tables; the tests compare the plans with them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.dates import month_label_range, year_range
from feira.functions.measures import money, percent_label, volume
from feira.model import Marketplace
from feira.operators.ranking import bottom_k_per_group, number_within, share_of_total, top_k_per_group, top_n_with_others
from feira.operators.series import forward_fill, lag_previous, running_avg, running_sum
from feira.plans.common import (
    customer_states, order_review_sums, order_totals, orders, product_categories, seller_states,
)

DEFAULT_YEAR = 2017
DEFAULT_MONTH = "2016.10"
# Categories the trend chart shows when none are asked for.
DEFAULT_CATEGORIES = ("casa_conforto", "agro_maquinas", "cds_vinis")


# --------------------------------------------------------------------------- orders


def monthly_orders_by_state(m: Marketplace) -> DataFrame:
    """Orders per customer state and purchase month, ordered by month then state."""
    counts = (
        orders(m, period="month").join(customer_states(m), "customer_id")
        .groupBy("state", "period").agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.orderBy(F.col("period").asc(), F.col("state").asc_nulls_last())


MONTHLY_ORDERS_BY_STATE_SQL = """
SELECT c.state, CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS period, COUNT(*) AS count
FROM purchases p JOIN customers c ON p.customer_id = c.id
GROUP BY 1, 2
ORDER BY period, state NULLS LAST
"""


def _month_state_counts(m: Marketplace, month: str) -> DataFrame:
    start, end = month_label_range(month)
    return (
        orders(m, start=start, end=end).join(customer_states(m), "customer_id")
        .groupBy("state").agg(F.count(F.lit(1)).alias("count"))
    )


def state_order_share(m: Marketplace, month: str = DEFAULT_MONTH, n: int = 5, as_written: bool = False) -> DataFrame:
    """One month's orders: the n busiest customer states, one ``others`` row, and percentage shares.

    ``as_written`` keeps the first pie-chart computation, whose ``others``
    row skipped the state ranked n+1 (it vanished from counts and shares).
    """
    rows = top_n_with_others(_month_state_counts(m, month), "state", "count", n, "others", skip_next=as_written)
    return share_of_total(rows, "count", "pct").select("state", "count", "pct")


def state_order_share_as_written(m: Marketplace, month: str = DEFAULT_MONTH, n: int = 5) -> DataFrame:
    return state_order_share(m, month, n, as_written=True)


def state_order_share_labels(m: Marketplace, month: str = DEFAULT_MONTH, n: int = 5) -> DataFrame:
    """The order share rows with pie-chart labels such as ``22.2%`` (half to even, one decimal)."""
    rows = top_n_with_others(_month_state_counts(m, month), "state", "count", n, "others")
    # rows holds at most n + 1 rows (the head and "others"), so one window over all of them is bounded.
    total = F.sum("count").over(Window.partitionBy())
    return rows.select("state", "count", percent_label(F.col("count"), total).alias("label"))


STATE_ORDER_SHARE_SQL = """
WITH c AS (
  SELECT cu.state, COUNT(*) AS count
  FROM purchases p JOIN customers cu ON p.customer_id = cu.id
  WHERE p.purchase_timestamp >= TIMESTAMP '2016-10-01' AND p.purchase_timestamp < TIMESTAMP '2016-11-01'
  GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY count DESC, state ASC NULLS LAST) AS rn FROM c),
u AS (SELECT state, count FROM r WHERE rn <= 5
      UNION ALL SELECT 'others', COALESCE(SUM(count), 0) FROM r WHERE rn > 5)
SELECT state, CAST(count AS BIGINT) AS count,
       CAST(count AS DOUBLE) * 100 / NULLIF(CAST(SUM(count) OVER () AS DOUBLE), 0) AS pct
FROM u
"""

STATE_ORDER_SHARE_AS_WRITTEN_SQL = """
WITH c AS (
  SELECT cu.state, COUNT(*) AS count
  FROM purchases p JOIN customers cu ON p.customer_id = cu.id
  WHERE p.purchase_timestamp >= TIMESTAMP '2016-10-01' AND p.purchase_timestamp < TIMESTAMP '2016-11-01'
  GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY count DESC, state ASC NULLS LAST) AS rn FROM c),
u AS (SELECT state, count FROM r WHERE rn <= 5
      UNION ALL SELECT 'others', COALESCE(SUM(count), 0) FROM r WHERE rn > 6)
SELECT state, CAST(count AS BIGINT) AS count,
       CAST(count AS DOUBLE) * 100 / NULLIF(CAST(SUM(count) OVER () AS DOUBLE), 0) AS pct
FROM u
"""


# --------------------------------------------------------------------------- revenue


def yearly_revenue_by_state(m: Marketplace) -> DataFrame:
    """Plain sum of item prices per customer state and purchase year, ordered by state then year."""
    totals = (
        order_totals(m).join(orders(m, period="year"), "order_id")
        .join(customer_states(m), "customer_id")
        .groupBy("state", "period").agg(F.sum("total").alias("sum"))
    )
    return totals.select("state", "period", money("sum").alias("sum")).orderBy(
        F.col("state").asc_nulls_last(), F.col("period").asc()
    )


YEARLY_REVENUE_BY_STATE_SQL = """
SELECT c.state, CAST(date_trunc('year', p.purchase_timestamp) AS DATE) AS period, CAST(SUM(op.price) AS DOUBLE) AS sum
FROM customers c JOIN purchases p ON p.customer_id = c.id JOIN order_products op ON op.order_id = p.id
GROUP BY 1, 2
ORDER BY state NULLS LAST, period
"""


def _state_monthly_revenue(m: Marketplace, year: int) -> DataFrame:
    start, end = year_range(year)
    return (
        order_totals(m).join(orders(m, period="month", start=start, end=end), "order_id")
        .join(customer_states(m), "customer_id")
        .groupBy("state", "period").agg(F.sum("total").alias("month_total"))
    )


def state_running_revenue(m: Marketplace, year: int = DEFAULT_YEAR) -> DataFrame:
    """Year-to-date item price per customer state and month; totals restart each January."""
    monthly = _state_monthly_revenue(m, year)
    running = running_sum(monthly, ["state"], ["period"], "month_total", "sum")
    return running.select("period", "state", money("sum").alias("sum"))


STATE_RUNNING_REVENUE_SQL = """
WITH g AS (
  SELECT c.state, CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS period, SUM(op.price) AS total
  FROM order_products op JOIN purchases p ON p.id = op.order_id JOIN customers c ON c.id = p.customer_id
  WHERE p.purchase_timestamp >= TIMESTAMP '2017-01-01' AND p.purchase_timestamp < TIMESTAMP '2018-01-01'
  GROUP BY 1, 2)
SELECT period, state,
       CAST(SUM(total) OVER (PARTITION BY state ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS sum
FROM g
"""


def _category_monthly(m: Marketplace, year: int, measure: str) -> DataFrame:
    start, end = year_range(year)
    lines = m.order_products.select("order_id", "product_id", "price")
    joined = (
        lines.join(orders(m, period="month", start=start, end=end), "order_id")
        .join(product_categories(m, "weight"), "product_id")
    )
    return joined.groupBy("category_name", "period").agg(F.sum(measure).alias("month_total"))


def category_running_totals(m: Marketplace, year: int = DEFAULT_YEAR, measure: str = "price") -> DataFrame:
    """``period, category_name, sum``: running total of ``measure`` (price or weight), exact type kept."""
    if measure not in ("price", "weight"):
        raise ValueError("measure is 'price' or 'weight'")
    monthly = _category_monthly(m, year, measure)
    return running_sum(monthly, ["category_name"], ["period"], "month_total", "sum").select(
        "period", "category_name", "sum"
    )


def category_running_revenue(m: Marketplace, year: int = DEFAULT_YEAR) -> DataFrame:
    """Year-to-date item price per product category and month (the report the dashboard titled "weight")."""
    running = category_running_totals(m, year, "price")
    return running.select("period", "category_name", money("sum").alias("sum"))


def category_running_weight(m: Marketplace, year: int = DEFAULT_YEAR) -> DataFrame:
    """Year-to-date product weight (grams) per category and month, as the report's title says."""
    running = category_running_totals(m, year, "weight")
    return running.select("period", "category_name", F.col("sum").cast("bigint").alias("sum"))


CATEGORY_RUNNING_REVENUE_SQL = """
WITH g AS (
  SELECT pr.category_name, CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS period, SUM(op.price) AS total
  FROM order_products op JOIN purchases p ON p.id = op.order_id JOIN products pr ON pr.id = op.product_id
  WHERE p.purchase_timestamp >= TIMESTAMP '2017-01-01' AND p.purchase_timestamp < TIMESTAMP '2018-01-01'
  GROUP BY 1, 2)
SELECT period, category_name,
       CAST(SUM(total) OVER (PARTITION BY category_name ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS sum
FROM g
"""

CATEGORY_RUNNING_WEIGHT_SQL = """
WITH g AS (
  SELECT pr.category_name, CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS period, SUM(pr.weight) AS total
  FROM order_products op JOIN purchases p ON p.id = op.order_id JOIN products pr ON pr.id = op.product_id
  WHERE p.purchase_timestamp >= TIMESTAMP '2017-01-01' AND p.purchase_timestamp < TIMESTAMP '2018-01-01'
  GROUP BY 1, 2)
SELECT period, category_name,
       CAST(SUM(total) OVER (PARTITION BY category_name ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS sum
FROM g
"""


def top_customers_by_order_value(m: Marketplace, k: int = 5) -> DataFrame:
    """The k customer ids with the highest mean order total in each purchase month."""
    per_customer = (
        order_totals(m).join(orders(m, period="month"), "order_id")
        .groupBy("customer_id", "period")
        .agg((F.sum("total").cast("double") / F.count(F.lit(1))).alias("price"))
    )
    ranked = top_k_per_group(per_customer, ["period"], "price", k, [F.col("customer_id").asc()])
    return ranked.select("period", "customer_id", "price", "range")


# --------------------------------------------------------------------------- volumes


def largest_item_volumes(
    m: Marketplace, k: int = 5, delivered_only: bool = False, known_only: bool = False,
) -> DataFrame:
    """The k largest item volumes per customer state and purchase year, one candidate per item line.

    Unknown (NULL) volumes rank first, as a SQL ``ORDER BY volume DESC``
    puts them. ``delivered_only`` and ``known_only`` give the reading of the report's
    title: delivered orders and known volumes only.
    """
    order_rows = orders(m, "status", period="year")
    if delivered_only:
        order_rows = order_rows.where(F.col("status") == "delivered")
    products = m.products.select(F.col("id").alias("product_id"), volume().alias("volume"))
    if known_only:
        products = products.where(F.col("volume").isNotNull())
    joined = (
        m.order_products.select("order_id", "product_id")
        .join(order_rows, "order_id")
        .join(products, "product_id")
        .join(customer_states(m), "customer_id")
    )
    ranked = top_k_per_group(joined, ["state", "period"], "volume", k, nulls_first=True)
    return ranked.select("period", "state", "volume", "range")


def largest_delivered_volumes(m: Marketplace, k: int = 5) -> DataFrame:
    """The k largest known item volumes per customer state and year among delivered orders."""
    return largest_item_volumes(m, k, delivered_only=True, known_only=True)


# --------------------------------------------------------------------------- seller scores


def _seller_period_scores(m: Marketplace, period: str) -> DataFrame:
    """``seller_id, period, score``: mean score over every (item line x review) row of the seller's orders.

    Computed without the fan-out as ``sum(score_sum) / sum(reviews)`` over the
    seller's item lines, each line carrying its order's review sum and count.
    """
    lines = m.order_products.select("order_id", "seller_id")
    per = (
        lines.join(order_review_sums(m), "order_id")
        .join(orders(m, period=period).drop("customer_id"), "order_id")
        .groupBy("seller_id", "period")
        .agg((F.sum("score_sum").cast("double") / F.sum("reviews").cast("double")).alias("score"))
    )
    return per


def seller_score_change(m: Marketplace) -> DataFrame:
    """Change of each seller's running mean of monthly mean scores since their previous reviewed month."""
    monthly = _seller_period_scores(m, "month").join(
        m.sellers.select(F.col("id").alias("seller_id")), "seller_id"
    ).withColumnRenamed("seller_id", "id")
    running = running_avg(monthly, ["id"], ["period"], "score", "running")
    changed = lag_previous(running, ["id"], ["period"], "running", "previous")
    return changed.select("id", "period", (F.col("running") - F.col("previous")).alias("score"))


def best_seller_by_state(m: Marketplace) -> DataFrame:
    """The best rated seller per seller state and purchase year (ties to the lower seller id)."""
    scored = _seller_period_scores(m, "year").join(seller_states(m), "seller_id")
    best = number_within(
        scored, ["state", "period"], [F.col("score").desc_nulls_last(), F.col("seller_id").asc()], 1, "_rank"
    )
    return best.select("state", "period", "seller_id", "score").orderBy(
        F.col("state").asc_nulls_last(), F.col("period").asc()
    )


def seller_score_extremes(m: Marketplace, k: int = 3, period: str = "year") -> DataFrame:
    """The k lowest and k highest rated sellers per seller state and purchase year (or month).

    A seller's score is the mean of per-order means, so each order counts
    once however many lines and reviews it has. Both rankings are
    independent: one seller can be both ``min`` and ``max``.
    """
    order_mean = m.reviews.groupBy("order_id").agg(F.avg("score").alias("order_score"))
    seller_orders = (
        m.order_products.select("order_id", "seller_id")
        .join(order_mean, "order_id")
        .join(orders(m, period=period).drop("customer_id"), "order_id")
        .select("seller_id", "period", "order_id", "order_score").distinct()
    )
    scored = (
        seller_orders.groupBy("seller_id", "period").agg(F.avg("order_score").alias("score"))
        .join(seller_states(m), "seller_id")
    )
    tie = [F.col("seller_id").asc()]
    lows = bottom_k_per_group(scored, ["state", "period"], "score", k, tie).withColumn("type", F.lit("min"))
    highs = top_k_per_group(scored, ["state", "period"], "score", k, tie).withColumn("type", F.lit("max"))
    cols = ["period", "state", "seller_id", "score", "range", "type"]
    return lows.select(*cols).unionByName(highs.select(*cols))

# The same report by purchase month, the dashboard's drill-down below the year.


def seller_score_extremes_monthly(m: Marketplace, k: int = 3) -> DataFrame:
    """The k lowest and k highest rated sellers per seller state and purchase month."""
    return seller_score_extremes(m, k, period="month")



# --------------------------------------------------------------------------- category trend matrix


def _distinct_categories(categories: Sequence[str]) -> list[str]:
    if isinstance(categories, str):
        categories = [c for c in categories.split(", ")]
    chosen = list(dict.fromkeys(categories))
    if not chosen:
        raise ValueError("at least one category is needed")
    return chosen


def category_trend_matrix(
    m: Marketplace, categories: Sequence[str] = DEFAULT_CATEGORIES, year: int = DEFAULT_YEAR,
    as_written: bool = False,
) -> DataFrame:
    """Year-to-date revenue of chosen categories: one row per month 1..12, one column per category.

    Values are rounded to cents (half to even) and carried forward over
    months without sales; a category with no sales is all zeros. Repeated
    names collapse; columns keep the order asked for.

    ``as_written`` keeps the first line-chart computation: gaps are filled for
    months 1..10 only, months 11 and 12 appear only when the first category
    sold in them, and there a category without its own row is NULL.
    """
    chosen = _distinct_categories(categories)
    running = category_running_totals(m, year, "price").where(F.col("category_name").isin(chosen))
    values = running.select(
        "category_name",
        F.month("period").cast("bigint").alias("month"),
        F.bround(F.col("sum"), 2).cast("double").alias("value"),
    )
    asked = m.spark.createDataFrame([(c,) for c in chosen], "category_name string")
    last_filled = 10 if as_written else 12
    grid = asked.withColumn("month", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(last_filled).cast("bigint"))))
    filled = forward_fill(
        grid.join(values, ["category_name", "month"], "left"), ["category_name"], ["month"], "value", "value", 0.0
    )
    long = filled.select("category_name", "month", "value")
    if as_written:
        first_months = values.where(
            (F.col("category_name") == chosen[0]) & (F.col("month") > last_filled)
        ).select("month")
        tail = values.where(F.col("month") > last_filled).join(first_months, "month", "left_semi")
        long = long.unionByName(tail.select("category_name", "month", "value"))
    wide = long.groupBy("month").pivot("category_name", chosen).agg(F.first("value"))
    return wide.select("month", *[F.col(f"`{c}`") for c in chosen]).orderBy("month")


def category_trend_matrix_as_written(
    m: Marketplace, categories: Sequence[str] = DEFAULT_CATEGORIES, year: int = DEFAULT_YEAR,
) -> DataFrame:
    return category_trend_matrix(m, categories, year, as_written=True)


_TREND_BASE_SQL = """
WITH g AS (
  SELECT pr.category_name, CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS period, SUM(op.price) AS total
  FROM order_products op JOIN purchases p ON p.id = op.order_id JOIN products pr ON pr.id = op.product_id
  WHERE p.purchase_timestamp >= TIMESTAMP '2017-01-01' AND p.purchase_timestamp < TIMESTAMP '2018-01-01'
  GROUP BY 1, 2),
v AS (
  SELECT category_name, CAST(month(period) AS BIGINT) AS month,
         CAST(SUM(total) OVER (PARTITION BY category_name ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS value
  FROM g WHERE category_name IN ('casa_conforto', 'agro_maquinas', 'cds_vinis')),
cats(category_name) AS (VALUES ('casa_conforto'), ('agro_maquinas'), ('cds_vinis'))
"""

CATEGORY_TREND_MATRIX_SQL = _TREND_BASE_SQL + """,
grid AS (SELECT c.category_name, CAST(t.m AS BIGINT) AS month FROM cats c, range(1, 13) t(m)),
f AS (
  SELECT g.category_name, g.month,
         COALESCE(LAST_VALUE(v.value IGNORE NULLS) OVER (PARTITION BY g.category_name ORDER BY g.month
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS value
  FROM grid g LEFT JOIN v ON v.category_name = g.category_name AND v.month = g.month)
SELECT month,
       MAX(value) FILTER (WHERE category_name = 'casa_conforto') AS casa_conforto,
       MAX(value) FILTER (WHERE category_name = 'agro_maquinas') AS agro_maquinas,
       MAX(value) FILTER (WHERE category_name = 'cds_vinis') AS cds_vinis
FROM f GROUP BY month ORDER BY month
"""

CATEGORY_TREND_MATRIX_AS_WRITTEN_SQL = _TREND_BASE_SQL + """,
grid AS (SELECT c.category_name, CAST(t.m AS BIGINT) AS month FROM cats c, range(1, 11) t(m)),
f AS (
  SELECT g.category_name, g.month,
         COALESCE(LAST_VALUE(v.value IGNORE NULLS) OVER (PARTITION BY g.category_name ORDER BY g.month
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS value
  FROM grid g LEFT JOIN v ON v.category_name = g.category_name AND v.month = g.month),
t AS (
  SELECT category_name, month, value FROM v
  WHERE month > 10 AND month IN (SELECT month FROM v WHERE category_name = 'casa_conforto')),
u AS (SELECT * FROM f UNION ALL SELECT * FROM t)
SELECT month,
       MAX(value) FILTER (WHERE category_name = 'casa_conforto') AS casa_conforto,
       MAX(value) FILTER (WHERE category_name = 'agro_maquinas') AS agro_maquinas,
       MAX(value) FILTER (WHERE category_name = 'cds_vinis') AS cds_vinis
FROM u GROUP BY month ORDER BY month
"""
