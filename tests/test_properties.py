"""Laws the dashboard reports obey with one another, checked on the sf0.01 tables."""

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from feira import jobs
from feira.model import TABLE_NAMES, Marketplace
from feira.plans import reports
from tests.oracle import duck_rows


def _close(a, b):
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)


def test_monthly_orders_count_every_order_with_a_customer(spark, sf001):
    m = Marketplace(spark, sf001)
    total = jobs.monthly_orders_by_state(spark, sf001).agg(F.sum("count")).first()[0]
    with_customer = m.purchases.join(m.customers.select(F.col("id").alias("customer_id")), "customer_id").count()
    assert total == with_customer > 0


def test_year_to_date_ends_at_the_yearly_total(spark, sf001):
    running = jobs.state_running_revenue(spark, sf001, year=2017)
    last = {r.state: r.sum for r in running.groupBy("state").agg(F.max_by("sum", "period").alias("sum")).collect()}
    yearly = {r.state: r.sum for r in jobs.yearly_revenue_by_state(spark, sf001)
              .where(F.col("period") == dt.date(2017, 1, 1)).collect()}
    assert last and set(last) == set(yearly)
    assert all(_close(last[s], yearly[s]) for s in last)


def test_order_share_keeps_the_monthly_total(spark, sf001):
    share = jobs.state_order_share(spark, sf001, month="2017.11", n=5)
    monthly = jobs.monthly_orders_by_state(spark, sf001).where(F.col("period") == dt.date(2017, 11, 1))
    assert share.agg(F.sum("count")).first()[0] == monthly.agg(F.sum("count")).first()[0] > 0
    assert _close(share.agg(F.sum("pct")).first()[0], 100.0)
    assert share.where(F.col("state") == "others").count() == 1


def test_trend_matrix_has_twelve_full_rows(spark, sf001):
    matrix = jobs.category_trend_matrix(spark, sf001, categories=["cama_mesa_banho", "beleza_saude"], year=2017)
    rows = matrix.collect()
    assert [r.month for r in rows] == list(range(1, 13))
    assert all(v is not None for r in rows for v in r)


def test_score_changes_add_up_to_the_moved_running_mean(spark, sf001):
    """Per seller, the changes sum to the last running mean minus the first one."""
    _, monthly = duck_rows("""
        SELECT s.id, CAST(date_trunc('month', p.purchase_timestamp) AS DATE) AS period, AVG(r.score) AS score
        FROM order_products op JOIN purchases p ON p.id = op.order_id
        JOIN sellers s ON s.id = op.seller_id JOIN reviews r ON r.order_id = p.id
        GROUP BY 1, 2""", sf001)
    means = defaultdict(list)
    for seller, period, score in monthly:
        means[seller].append((period, score))
    expected = {s: sum(v for _, v in ms) / len(ms) - min(ms)[1] for s, ms in means.items()}
    changes = jobs.seller_score_change(spark, sf001).groupBy("id").agg(
        F.coalesce(F.sum("score"), F.lit(0.0)).alias("moved"))
    got = {r.id: r.moved for r in changes.collect()}
    assert got.keys() == expected.keys()
    assert all(_close(got[s], expected[s]) for s in got)


def test_repartitioned_input_gives_the_same_reports(spark, sf001):
    plain = Marketplace(spark, sf001)
    shuffled = Marketplace.of(spark, **{t: plain.table(t).repartition(7) for t in TABLE_NAMES})

    def bag(df):
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)

    for report in (reports.seller_score_extremes, reports.top_customers_by_order_value,
                   reports.largest_item_volumes, reports.category_running_revenue, reports.best_seller_by_state):
        assert bag(report(shuffled)) == bag(report(plain)), report.__name__
