"""Sales, catalogue and customer analytics beyond the dashboard reports.

All of them follow the same rules as the reports: inner joins, repeated rows
count, NULL keys form their own group, money is summed as exact decimals and
handed out as DOUBLE currency units. "Top one per group" uses
``min(struct(-measure, tie_key))`` as an ordinary aggregate, which is
partially aggregated on the map side and so never gathers a hot group (such
as the one very large seller) into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.dates import year_range
from feira.functions.measures import money, volume
from feira.functions.text import normalise_text
from feira.model import Marketplace
from feira.operators.ranking import top_k_per_group
from feira.operators.reshape import pivot_table
from feira.operators.series import missing_periods, month_grid, null_safe_join, number_grid
from feira.plans.common import (
    customer_persons, customer_states, order_totals, orders, product_categories, seller_states,
)

# The 27 Brazilian federative unit codes, in alphabetical order: the columns of the
# spreadsheet-style order cross table.
STATE_CODES = (
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
    "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO",
)


def _lines(m: Marketplace, *cols: str) -> DataFrame:
    return m.order_products.select(*cols)


def basket_size_distribution(m: Marketplace) -> DataFrame:
    """Number of orders by number of item lines per order (orders without lines count as 0)."""
    per_order = _lines(m, "order_id").groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    all_orders = m.purchases.select(F.col("id").alias("order_id"))
    sized = all_orders.join(per_order, "order_id", "left").select(
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines")
    )
    return sized.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"))


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH l AS (SELECT order_id, COUNT(*) AS n FROM order_products GROUP BY 1)
SELECT CAST(COALESCE(l.n, 0) AS BIGINT) AS lines, COUNT(*) AS orders
FROM purchases p LEFT JOIN l ON l.order_id = p.id GROUP BY 1
"""


def _category_lines(m: Marketplace, period: str | None = None, **kw) -> DataFrame:
    joined = _lines(m, "order_id", "product_id", "price").join(orders(m, period=period, **kw), "order_id")
    return joined.join(product_categories(m), "product_id")


def category_monthly_revenue_filled(m: Marketplace) -> DataFrame:
    """Monthly item revenue per category over the whole sales span, 0 for months without sales."""
    monthly = (
        _category_lines(m, "month").groupBy("category_name", F.col("period").alias("month"))
        .agg(F.sum("price").alias("revenue"))
    )
    first, last = monthly.agg(F.min("month")).scalar(), monthly.agg(F.max("month")).scalar()
    spans = monthly.select("category_name").distinct().select("category_name", first.alias("first"), last.alias("last"))
    grid = month_grid(spans, "first", "last", "month")
    filled = null_safe_join(grid, monthly, ["category_name", "month"], "left")
    return filled.select("category_name", "month", money(F.coalesce("revenue", F.lit(0))).alias("revenue"))


CATEGORY_MONTHLY_REVENUE_FILLED_SQL = """
WITH j AS (
  SELECT pr.category_name, CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS month, op.price
  FROM order_products op JOIN purchases p ON p.id = op.order_id JOIN products pr ON pr.id = op.product_id),
g AS (SELECT category_name, month, SUM(price) AS revenue FROM j GROUP BY 1, 2),
b AS (SELECT MIN(month) AS lo, MAX(month) AS hi FROM j),
c AS (SELECT DISTINCT category_name FROM j),
grid AS (SELECT c.category_name, CAST(t.m AS DATE) AS month FROM c, b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) t(m))
SELECT grid.category_name, grid.month, CAST(COALESCE(g.revenue, 0) AS DOUBLE) AS revenue
FROM grid LEFT JOIN g ON g.category_name IS NOT DISTINCT FROM grid.category_name AND g.month = grid.month
"""


def category_names_english(m: Marketplace) -> DataFrame:
    """Item revenue per English category name; untranslated categories keep their own name."""
    names = m.category_names.select("category_name", "category_name_english")
    lines = _lines(m, "product_id", "price").join(product_categories(m), "product_id")
    named = lines.join(names, "category_name", "left").select(
        F.coalesce("category_name_english", "category_name").alias("name"), "price"
    )
    return named.groupBy("name").agg(F.count(F.lit(1)).alias("lines"), money(F.sum("price")).alias("revenue"))


CATEGORY_NAMES_ENGLISH_SQL = """
SELECT COALESCE(cn.category_name_english, pr.category_name) AS name, COUNT(*) AS lines, CAST(SUM(op.price) AS DOUBLE) AS revenue
FROM order_products op JOIN products pr ON pr.id = op.product_id
LEFT JOIN category_names cn ON cn.category_name = pr.category_name
GROUP BY 1
"""


def category_revenue_by_state(m: Marketplace) -> DataFrame:
    """Item revenue and lines per customer state, product category and purchase year."""
    joined = _category_lines(m, "year").join(customer_states(m), "customer_id")
    return joined.groupBy("state", "category_name", F.col("period").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), money(F.sum("price")).alias("revenue")
    )


CATEGORY_REVENUE_BY_STATE_SQL = """
SELECT c.state, pr.category_name, CAST(date_trunc('year', p.purchase_timestamp) AS DATE) AS year,
       COUNT(*) AS lines, CAST(SUM(op.price) AS DOUBLE) AS revenue
FROM order_products op JOIN purchases p ON p.id = op.order_id
JOIN customers c ON c.id = p.customer_id JOIN products pr ON pr.id = op.product_id
GROUP BY 1, 2, 3
"""


def category_share_of_state_revenue(m: Marketplace) -> DataFrame:
    """Each product category's share (0-100) of a customer state's item revenue in a purchase year.

    Sums stay exact decimals until the division. The share window runs over
    the aggregated cells, one row per category within a state and year.
    """
    joined = _category_lines(m, "year").join(customer_states(m), "customer_id")
    cells = joined.groupBy("state", F.col("period").alias("year"), "category_name").agg(
        F.sum("price").alias("_revenue")
    )
    total = F.sum("_revenue").over(Window.partitionBy("state", "year"))
    return cells.select(
        "state", "year", "category_name", money("_revenue").alias("revenue"),
        F.try_divide(F.col("_revenue").cast("double") * F.lit(100.0), total.cast("double")).alias("share_pct"),
    )


CATEGORY_SHARE_OF_STATE_REVENUE_SQL = """
WITH g AS (
  SELECT c.state, CAST(date_trunc('year', p.purchase_timestamp) AS DATE) AS year, pr.category_name,
         SUM(op.price) AS revenue
  FROM order_products op JOIN purchases p ON p.id = op.order_id
  JOIN customers c ON c.id = p.customer_id JOIN products pr ON pr.id = op.product_id
  GROUP BY 1, 2, 3)
SELECT state, year, category_name, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue AS DOUBLE) * 100.0 / NULLIF(CAST(SUM(revenue) OVER (PARTITION BY state, year) AS DOUBLE), 0) AS share_pct
FROM g
"""


def monthly_active_sellers(m: Marketplace) -> DataFrame:
    """Sellers with at least one item line per purchase month, and how many of them sold for the first time.

    The first-month window runs over one row per seller and month, so even
    the busiest seller's window partition holds only its months.
    """
    seller_months = (
        _lines(m, "order_id", "seller_id").where(F.col("seller_id").isNotNull())
        .join(orders(m, period="month"), "order_id")
        .select("seller_id", F.col("period").alias("month")).distinct()
    )
    first = F.min("month").over(Window.partitionBy("seller_id"))
    tagged = seller_months.withColumn("first_month", first)
    return tagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_sellers"),
        F.count(F.when(F.col("month") == F.col("first_month"), True)).alias("new_sellers"),
    )


MONTHLY_ACTIVE_SELLERS_SQL = """
WITH sm AS (
  SELECT DISTINCT op.seller_id, CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS month
  FROM order_products op JOIN purchases p ON p.id = op.order_id WHERE op.seller_id IS NOT NULL),
f AS (SELECT seller_id, MIN(month) AS first_month FROM sm GROUP BY 1)
SELECT sm.month, COUNT(*) AS active_sellers, COUNT(*) FILTER (WHERE sm.month = f.first_month) AS new_sellers
FROM sm JOIN f ON f.seller_id = sm.seller_id
GROUP BY 1
"""


def orders_by_weekday_hour(m: Marketplace) -> DataFrame:
    """Orders by ISO weekday of purchase (1 Monday .. 7 Sunday) and hour of day, for a buying-time heat map."""
    ts = F.col("purchase_timestamp")
    return m.purchases.groupBy(
        (F.weekday(ts) + F.lit(1)).alias("weekday"), F.hour(ts).alias("hour")
    ).agg(F.count(F.lit(1)).alias("orders"))


ORDERS_BY_WEEKDAY_HOUR_SQL = """
SELECT isodow(purchase_timestamp) AS weekday, hour(purchase_timestamp) AS hour, COUNT(*) AS orders
FROM purchases GROUP BY 1, 2
"""


def seller_churn_by_month(m: Marketplace, quiet_months: int = 3) -> DataFrame:
    """Sellers active in a purchase month who then sell nothing for the next ``quiet_months`` months.

    Only months whose quiet span ends by the last month with sales are
    reported, since later ones cannot be judged yet. The next-active-month
    window runs over one row per seller and month.
    """
    seller_months = (
        _lines(m, "order_id", "seller_id").where(F.col("seller_id").isNotNull())
        .join(orders(m, period="month"), "order_id").where(F.col("period").isNotNull())
        .select("seller_id", F.col("period").alias("month")).distinct()
    )
    last_month = seller_months.agg(F.max("month")).scalar()
    following = F.lead("month").over(Window.partitionBy("seller_id").orderBy("month"))
    quiet_until = F.add_months(F.col("month"), quiet_months)
    tagged = seller_months.withColumn("next_month", following).where(quiet_until <= last_month)
    churned = F.col("next_month").isNull() | (F.col("next_month") > quiet_until)
    return tagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_sellers"),
        F.count(F.when(churned, True)).alias("churned_sellers"),
    ).withColumn("churn_share", F.col("churned_sellers") / F.col("active_sellers"))


SELLER_CHURN_BY_MONTH_SQL = """
WITH sm AS (
  SELECT DISTINCT op.seller_id, CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS month
  FROM order_products op JOIN purchases p ON p.id = op.order_id
  WHERE op.seller_id IS NOT NULL AND p.purchase_timestamp IS NOT NULL),
n AS (SELECT seller_id, month, LEAD(month) OVER (PARTITION BY seller_id ORDER BY month) AS next_month FROM sm),
hi AS (SELECT MAX(month) AS last_month FROM sm)
SELECT month, COUNT(*) AS active_sellers,
       COUNT(*) FILTER (WHERE next_month IS NULL OR next_month > month + INTERVAL 3 MONTH) AS churned_sellers,
       CAST(COUNT(*) FILTER (WHERE next_month IS NULL OR next_month > month + INTERVAL 3 MONTH) AS DOUBLE) / COUNT(*) AS churn_share
FROM n, hi WHERE month + INTERVAL 3 MONTH <= last_month
GROUP BY 1
"""


def seller_reactivation_by_month(m: Marketplace, quiet_months: int = 3) -> DataFrame:
    """Sellers who sell again after at least ``quiet_months`` months without a sale, by month of return and months away.

    The window looks back over one row per seller and month with sales.
    """
    seller_months = (
        _lines(m, "order_id", "seller_id").where(F.col("seller_id").isNotNull())
        .join(orders(m, period="month"), "order_id").where(F.col("period").isNotNull())
        .select("seller_id", F.col("period").alias("month")).distinct()
    )
    before = F.lag("month").over(Window.partitionBy("seller_id").orderBy("month"))
    away = (F.months_between("month", before) - 1).cast("int")
    returns = seller_months.withColumn("months_away", away).where(F.col("months_away") >= quiet_months)
    return returns.groupBy("month", "months_away").agg(F.count(F.lit(1)).alias("sellers"))


SELLER_REACTIVATION_BY_MONTH_SQL = """
WITH sm AS (
  SELECT DISTINCT op.seller_id, CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS month
  FROM order_products op JOIN purchases p ON p.id = op.order_id WHERE op.seller_id IS NOT NULL),
g AS (SELECT month, date_diff('month', LAG(month) OVER (PARTITION BY seller_id ORDER BY month), month) - 1 AS away FROM sm)
SELECT month, CAST(away AS INTEGER) AS months_away, COUNT(*) AS sellers FROM g WHERE away >= 3 GROUP BY 1, 2
"""


def customer_lifetime_value(m: Marketplace) -> DataFrame:
    """Per person (customers.unique_id): orders, first and last purchase, and spend on item lines."""
    person_orders = m.purchases.select(
        F.col("id").alias("order_id"), "customer_id", "purchase_timestamp"
    ).join(customer_persons(m), "customer_id")
    with_spend = person_orders.join(order_totals(m), "order_id", "left")
    # Order ids are unique in purchases and order_totals has one row per order,
    # so counting rows counts distinct orders without a second shuffle.
    return with_spend.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("purchase_timestamp").alias("first_purchase"),
        F.max("purchase_timestamp").alias("last_purchase"),
        money(F.coalesce(F.sum("total"), F.lit(0))).alias("spend"),
    )


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH t AS (SELECT order_id, SUM(price) AS total FROM order_products GROUP BY 1)
SELECT c.unique_id, COUNT(DISTINCT p.id) AS orders, MIN(p.purchase_timestamp) AS first_purchase,
       MAX(p.purchase_timestamp) AS last_purchase, CAST(COALESCE(SUM(t.total), 0) AS DOUBLE) AS spend
FROM purchases p JOIN customers c ON c.id = p.customer_id LEFT JOIN t ON t.order_id = p.id
GROUP BY 1
"""


def freight_share_by_category(m: Marketplace) -> DataFrame:
    """Freight relative to item price per product category."""
    lines = _lines(m, "product_id", "price", "freight").join(product_categories(m), "product_id")
    sums = lines.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("p"), F.sum("freight").alias("f")
    )
    return sums.select(
        "category_name", "lines", money("p").alias("price_total"), money("f").alias("freight_total"),
        F.when(F.col("p") != 0, F.col("f").cast("double") / F.col("p").cast("double")).alias("freight_ratio"),
    )


FREIGHT_SHARE_BY_CATEGORY_SQL = """
SELECT pr.category_name, COUNT(*) AS lines, CAST(SUM(op.price) AS DOUBLE) AS price_total,
       CAST(SUM(op.freight) AS DOUBLE) AS freight_total,
       CASE WHEN SUM(op.price) <> 0 THEN CAST(SUM(op.freight) AS DOUBLE) / CAST(SUM(op.price) AS DOUBLE) END AS freight_ratio
FROM order_products op JOIN products pr ON pr.id = op.product_id GROUP BY 1
"""


def interstate_trade_flows(m: Marketplace) -> DataFrame:
    """Item lines, revenue and freight from each seller state to each customer state."""
    joined = (
        _lines(m, "order_id", "seller_id", "price", "freight").join(orders(m), "order_id")
        .join(customer_states(m).withColumnRenamed("state", "customer_state"), "customer_id")
        .join(seller_states(m).withColumnRenamed("state", "seller_state"), "seller_id")
    )
    return joined.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("lines"), money(F.sum("price")).alias("revenue"), money(F.sum("freight")).alias("freight")
    )


INTERSTATE_TRADE_FLOWS_SQL = """
SELECT s.state AS seller_state, c.state AS customer_state, COUNT(*) AS lines,
       CAST(SUM(op.price) AS DOUBLE) AS revenue, CAST(SUM(op.freight) AS DOUBLE) AS freight
FROM order_products op JOIN purchases p ON p.id = op.order_id
JOIN customers c ON c.id = p.customer_id JOIN sellers s ON s.id = op.seller_id
GROUP BY 1, 2
"""


def missing_category_months(m: Marketplace, year: int = 2017) -> DataFrame:
    """Each category selling in the year, with every month 1..12 in which it sold nothing."""
    start, end = year_range(year)
    present = _category_lines(m, "month", start=start, end=end).select(
        "category_name", F.month("period").alias("month")
    ).distinct()
    grid = number_grid(present.select("category_name").distinct(), 1, 12, "month")
    return missing_periods(present, grid, ["category_name", "month"]).select(
        "category_name", F.col("month").cast("int").alias("month")
    )


MISSING_CATEGORY_MONTHS_SQL = """
WITH s AS (
  SELECT DISTINCT pr.category_name, CAST(month(p.purchase_timestamp) AS INTEGER) AS month
  FROM order_products op JOIN purchases p ON p.id = op.order_id JOIN products pr ON pr.id = op.product_id
  WHERE p.purchase_timestamp >= TIMESTAMP '2017-01-01' AND p.purchase_timestamp < TIMESTAMP '2018-01-01'),
c AS (SELECT DISTINCT category_name FROM s),
g AS (SELECT c.category_name, CAST(t.m AS INTEGER) AS month FROM c, range(1, 13) t(m))
SELECT g.category_name, g.month FROM g
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.category_name IS NOT DISTINCT FROM g.category_name AND s.month = g.month)
"""


def monthly_orders_state_pivot(m: Marketplace) -> DataFrame:
    """Cross table of orders: one row per purchase month, one column per state code."""
    joined = orders(m, period="month").join(customer_states(m), "customer_id")
    wide = pivot_table(joined, "period", "state", STATE_CODES, fill=0)
    return wide.select("period", *[F.col(s).cast("bigint").alias(s) for s in STATE_CODES])


MONTHLY_ORDERS_STATE_PIVOT_SQL = (
    "SELECT CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS period, "
    + ", ".join(f"CAST(COUNT(*) FILTER (WHERE c.state = '{s}') AS BIGINT) AS {s}" for s in STATE_CODES)
    + " FROM purchases p JOIN customers c ON c.id = p.customer_id GROUP BY 1"
)


def _month_order_totals(m: Marketplace) -> DataFrame:
    return order_totals(m).join(orders(m, period="month"), "order_id").select(
        F.col("period").alias("month"), "total"
    )


def order_value_percentiles(m: Marketplace) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of order totals per purchase month.

    The month's totals are first reduced to a histogram (distinct total and
    its count); the running count over that histogram finds each nearest
    rank. The window then holds one row per distinct total of a month, not
    one per order.
    """
    hist = _month_order_totals(m).groupBy("month", "total").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("month").orderBy("total").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("n").over(upto)).withColumn(
        "orders", F.sum("n").over(Window.partitionBy("month"))
    )

    def nearest_rank(q: int):
        return money(F.min(F.when(F.col("cum") * 100 >= F.col("orders") * q, F.col("total"))))

    return hist.groupBy("month").agg(
        F.first("orders").alias("orders"),
        nearest_rank(50).alias("p50"), nearest_rank(90).alias("p90"), nearest_rank(99).alias("p99"),
    )


ORDER_VALUE_PERCENTILES_SQL = """
WITH t AS (SELECT order_id, SUM(price) AS total FROM order_products GROUP BY 1),
o AS (SELECT CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS month, t.total
      FROM t JOIN purchases p ON p.id = t.order_id),
r AS (SELECT month, total, ROW_NUMBER() OVER (PARTITION BY month ORDER BY total) AS rk,
             COUNT(*) OVER (PARTITION BY month) AS n FROM o)
SELECT month, MAX(n) AS orders,
       CAST(MIN(total) FILTER (WHERE rk * 100 >= n * 50) AS DOUBLE) AS p50,
       CAST(MIN(total) FILTER (WHERE rk * 100 >= n * 90) AS DOUBLE) AS p90,
       CAST(MIN(total) FILTER (WHERE rk * 100 >= n * 99) AS DOUBLE) AS p99
FROM r GROUP BY 1
"""


def revenue_growth_by_state(m: Marketplace) -> DataFrame:
    """Year-over-year change of item revenue per customer state."""
    yearly = (
        order_totals(m).join(orders(m, period="year"), "order_id").join(customer_states(m), "customer_id")
        .groupBy("state", "period").agg(F.sum("total").alias("revenue"))
    )
    w = Window.partitionBy("state").orderBy("period")
    prev_period, prev_revenue = F.lag("period").over(w), F.lag("revenue").over(w)
    with_prev = yearly.select(
        "state", "period", "revenue",
        F.when(prev_period == F.add_months("period", -12), prev_revenue).alias("previous"),
    )
    return with_prev.select(
        "state", "period", money("revenue").alias("revenue"), money("previous").alias("previous"),
        (F.try_divide(F.col("revenue").cast("double"), F.col("previous").cast("double")) - F.lit(1.0)).alias("growth"),
    )


REVENUE_GROWTH_BY_STATE_SQL = """
WITH y AS (
  SELECT c.state, CAST(date_trunc('year', p.purchase_timestamp) AS DATE) AS period, SUM(op.price) AS revenue
  FROM customers c JOIN purchases p ON p.customer_id = c.id JOIN order_products op ON op.order_id = p.id
  GROUP BY 1, 2)
SELECT a.state, a.period, CAST(a.revenue AS DOUBLE) AS revenue, CAST(b.revenue AS DOUBLE) AS previous,
       CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 AS growth
FROM y a LEFT JOIN y b ON b.state IS NOT DISTINCT FROM a.state AND b.period = a.period - INTERVAL 1 YEAR
"""


def seller_daily_sales(m: Marketplace) -> DataFrame:
    """Daily item lines and revenue per seller."""
    joined = _lines(m, "order_id", "seller_id", "price").join(
        m.purchases.select(F.col("id").alias("order_id"), F.to_date("purchase_timestamp").alias("day")), "order_id"
    )
    return joined.groupBy("seller_id", "day").agg(
        F.count(F.lit(1)).alias("lines"), money(F.sum("price")).alias("revenue")
    )


SELLER_DAILY_SALES_SQL = """
SELECT op.seller_id, CAST(p.purchase_timestamp AS DATE) AS day, COUNT(*) AS lines, CAST(SUM(op.price) AS DOUBLE) AS revenue
FROM order_products op JOIN purchases p ON p.id = op.order_id GROUP BY 1, 2
"""


def seller_dependency_on_top_customer(m: Marketplace) -> DataFrame:
    """Per seller: revenue, the buying person with most revenue (ties to smaller id) and their share."""
    joined = (
        _lines(m, "order_id", "seller_id", "price").join(orders(m), "order_id")
        .join(customer_persons(m), "customer_id")
    )
    per_person = joined.groupBy("seller_id", "unique_id").agg(F.sum("price").alias("rev"))
    per_seller = per_person.groupBy("seller_id").agg(
        F.sum("rev").alias("revenue"),
        F.min(F.struct((-F.col("rev")).alias("neg"), F.col("unique_id"))).alias("top"),
    )
    return per_seller.select(
        "seller_id", money("revenue").alias("revenue"), F.col("top.unique_id").alias("top_person"),
        F.when(F.col("revenue") != 0, (-F.col("top.neg")).cast("double") / F.col("revenue").cast("double")).alias("top_share"),
    )


SELLER_DEPENDENCY_ON_TOP_CUSTOMER_SQL = """
WITH pp AS (
  SELECT op.seller_id, c.unique_id, SUM(op.price) AS rev
  FROM order_products op JOIN purchases p ON p.id = op.order_id JOIN customers c ON c.id = p.customer_id
  GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY seller_id ORDER BY rev DESC, unique_id) AS rn,
             SUM(rev) OVER (PARTITION BY seller_id) AS revenue FROM pp)
SELECT seller_id, CAST(revenue AS DOUBLE) AS revenue, unique_id AS top_person,
       CASE WHEN revenue <> 0 THEN CAST(rev AS DOUBLE) / CAST(revenue AS DOUBLE) END AS top_share
FROM r WHERE rn = 1
"""


def seller_monthly_revenue_rank(m: Marketplace, k: int = 10) -> DataFrame:
    """The k sellers with most item revenue in each purchase month, with their share of the month."""
    per_seller = (
        _lines(m, "order_id", "seller_id", "price").join(orders(m, period="month"), "order_id")
        .groupBy(F.col("period").alias("month"), "seller_id").agg(F.sum("price").alias("revenue"))
    )
    month_total = per_seller.groupBy("month").agg(F.sum("revenue").alias("month_revenue"))
    top = top_k_per_group(per_seller, ["month"], "revenue", k, [F.col("seller_id").asc()], name="rank")
    return top.join(month_total, "month").select(
        "month", "rank", "seller_id", money("revenue").alias("revenue"),
        F.try_divide(F.col("revenue").cast("double"), F.col("month_revenue").cast("double")).alias("share"),
    )


SELLER_MONTHLY_REVENUE_RANK_SQL = """
WITH g AS (
  SELECT CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS month, op.seller_id, SUM(op.price) AS revenue
  FROM order_products op JOIN purchases p ON p.id = op.order_id GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY month ORDER BY revenue DESC, seller_id) AS rank,
             SUM(revenue) OVER (PARTITION BY month) AS total FROM g)
SELECT month, CAST(rank AS INTEGER) AS rank, seller_id, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM r WHERE rank <= 10
"""


def seller_revenue_by_state_year(m: Marketplace) -> DataFrame:
    """Item revenue, lines and active sellers per seller state and purchase year."""
    per_seller = (
        _lines(m, "order_id", "seller_id", "price").join(orders(m, period="year"), "order_id")
        .groupBy("seller_id", "period").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    )
    joined = per_seller.join(seller_states(m), "seller_id")
    return joined.groupBy("state", "period").agg(
        F.count(F.lit(1)).alias("sellers"), F.sum("lines").alias("lines"), money(F.sum("revenue")).alias("revenue")
    )


SELLER_REVENUE_BY_STATE_YEAR_SQL = """
SELECT s.state, CAST(date_trunc('year', p.purchase_timestamp) AS DATE) AS period, COUNT(DISTINCT op.seller_id) AS sellers,
       COUNT(*) AS lines, CAST(SUM(op.price) AS DOUBLE) AS revenue
FROM order_products op JOIN purchases p ON p.id = op.order_id JOIN sellers s ON s.id = op.seller_id
GROUP BY 1, 2
"""


def top_products_by_category(m: Marketplace, k: int = 5) -> DataFrame:
    """The k products with most item revenue per category (ties to the lower product id)."""
    per_product = (
        _lines(m, "product_id", "price").join(product_categories(m), "product_id")
        .groupBy("category_name", "product_id")
        .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )
    top = top_k_per_group(per_product, ["category_name"], "revenue", k, [F.col("product_id").asc()], name="rank")
    return top.select("category_name", "rank", "product_id", money("revenue").alias("revenue"), "lines")


TOP_PRODUCTS_BY_CATEGORY_SQL = """
WITH g AS (
  SELECT pr.category_name, op.product_id, SUM(op.price) AS revenue, COUNT(*) AS lines
  FROM order_products op JOIN products pr ON pr.id = op.product_id GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category_name ORDER BY revenue DESC, product_id) AS rank FROM g)
SELECT category_name, CAST(rank AS INTEGER) AS rank, product_id, CAST(revenue AS DOUBLE) AS revenue, lines
FROM r WHERE rank <= 5
"""


def delivered_volume_by_category(m: Marketplace) -> DataFrame:
    """Shipped volume and weight of delivered item lines per category and purchase year."""
    delivered = orders(m, "status", period="year").where(F.col("status") == "delivered")
    products = m.products.select(
        F.col("id").alias("product_id"), "category_name", volume().alias("volume"), F.col("weight")
    )
    joined = _lines(m, "order_id", "product_id").join(delivered, "order_id").join(products, "product_id")
    return joined.groupBy("category_name", "period").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("volume").alias("volume"), F.sum("weight").cast("bigint").alias("weight")
    )


DELIVERED_VOLUME_BY_CATEGORY_SQL = """
SELECT pr.category_name, CAST(date_trunc('year', p.purchase_timestamp) AS DATE) AS period, COUNT(*) AS lines,
       CAST(SUM(CAST(pr.length AS BIGINT) * pr.height * pr.width) AS BIGINT) AS volume,
       CAST(SUM(pr.weight) AS BIGINT) AS weight
FROM order_products op JOIN purchases p ON p.id = op.order_id JOIN products pr ON pr.id = op.product_id
WHERE p.status = 'delivered' GROUP BY 1, 2
"""


def repeat_buyer_rate_by_state(m: Marketplace) -> DataFrame:
    """Share of persons with two or more orders, per state of the person's earliest order."""
    joined = m.purchases.select(
        F.col("id").alias("order_id"), "customer_id", "purchase_timestamp"
    ).join(m.customers.select(F.col("id").alias("customer_id"), "unique_id", "state"), "customer_id")
    # One row per order (order ids are unique), so a row count is the number of distinct orders.
    persons = joined.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min(F.struct("purchase_timestamp", "order_id", "state")).alias("first"),
    )
    by_state = persons.groupBy(F.col("first.state").alias("state")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("orders") >= 2, True)).alias("repeat_buyers"),
    )
    return by_state.withColumn("repeat_share", F.col("repeat_buyers") / F.col("buyers"))


REPEAT_BUYER_RATE_BY_STATE_SQL = """
WITH j AS (SELECT c.unique_id, c.state, p.id, p.purchase_timestamp FROM purchases p JOIN customers c ON c.id = p.customer_id),
f AS (SELECT unique_id, state, ROW_NUMBER() OVER (PARTITION BY unique_id ORDER BY purchase_timestamp, id) AS rn FROM j),
n AS (SELECT unique_id, COUNT(DISTINCT id) AS orders FROM j GROUP BY 1)
SELECT f.state, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n.orders >= 2) AS repeat_buyers,
       CAST(COUNT(*) FILTER (WHERE n.orders >= 2) AS DOUBLE) / COUNT(*) AS repeat_share
FROM f JOIN n ON n.unique_id = f.unique_id WHERE f.rn = 1 GROUP BY 1
"""


def monthly_cohort_retention(m: Marketplace) -> DataFrame:
    """Share of each first-purchase cohort of persons buying again in later months."""
    person_months = (
        orders(m, period="month").join(customer_persons(m), "customer_id")
        .select("unique_id", F.col("period").alias("month")).distinct()
    )
    cohorts = person_months.groupBy("unique_id").agg(F.min("month").alias("cohort"))
    joined = person_months.join(cohorts, "unique_id").withColumn(
        "offset", F.months_between("month", "cohort").cast("int")
    )
    counts = joined.groupBy("cohort", "offset").agg(F.count(F.lit(1)).alias("persons"))
    sizes = counts.where(F.col("offset") == 0).select("cohort", F.col("persons").alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        "cohort", "offset", "persons", "cohort_size", (F.col("persons") / F.col("cohort_size")).alias("retention")
    )


MONTHLY_COHORT_RETENTION_SQL = """
WITH pm AS (
  SELECT DISTINCT c.unique_id, CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS month
  FROM purchases p JOIN customers c ON c.id = p.customer_id),
co AS (SELECT unique_id, MIN(month) AS cohort FROM pm GROUP BY 1),
g AS (SELECT co.cohort, CAST(date_diff('month', co.cohort, pm.month) AS INTEGER) AS "offset", COUNT(*) AS persons
      FROM pm JOIN co ON co.unique_id = pm.unique_id GROUP BY 1, 2)
SELECT g.cohort, g."offset", g.persons, s.persons AS cohort_size, CAST(g.persons AS DOUBLE) / s.persons AS retention
FROM g JOIN g s ON s.cohort = g.cohort AND s."offset" = 0
"""


def clean_city(col) -> "F.Column":
    """Trimmed, single-spaced, lower-case, accent-free city text, cut at the first comma."""
    text = normalise_text(col)
    return F.regexp_replace(F.regexp_replace(text, r"(?s),.*$", ""), r"(?U)^\s+|\s+$", "")


def city_name_cleanup(m: Marketplace) -> DataFrame:
    """Distinct customer cities per state after cleaning free-text city names."""
    cities = m.customers.select("state", F.col("city").alias("raw"), clean_city("city").alias("city"))
    per_variant = cities.groupBy("state", "city", "raw").agg(F.count(F.lit(1)).alias("n"))
    return per_variant.groupBy("state", "city").agg(
        F.sum("n").alias("customers"), F.count(F.lit(1)).alias("variants")
    )
