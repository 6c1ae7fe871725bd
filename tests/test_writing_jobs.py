"""Jobs that write their result: what they store equals what plain counts and the reports say."""

import datetime as dt
import os
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from feira import jobs
from feira.model import Marketplace
from feira.plans import maintenance, reports, sales
from feira.sources.sinks import read_report
from tests.fixtures import frame


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dashboard_export_holds_every_report(spark, sf0001, scratch_dir):
    got = {r.report: r.rows for r in jobs.export_dashboard_tables(spark, sf0001, scratch_dir).collect()}
    assert sorted(got) == sorted(maintenance.DASHBOARD_REPORTS)
    for name, rows in got.items():
        stored = read_report(spark, os.path.join(scratch_dir, name))
        assert stored.count() == rows
        assert _bag(stored) == _bag(getattr(jobs, name)(spark, sf0001)), name


def test_pivot_workbook_sums_match_the_long_tables(spark, sf0001, scratch_dir):
    m = Marketplace(spark, sf0001)
    counts = {r.sheet: r.rows for r in jobs.export_pivot_workbook(spark, sf0001, scratch_dir).collect()}
    sheet = read_report(spark, os.path.join(scratch_dir, "orders_by_month_and_state"), "csv").collect()
    assert counts["orders_by_month_and_state"] == len(sheet)
    got = {(r["period"], s): int(r[s]) for r in sheet for s in sales.STATE_CODES if int(r[s] or 0)}
    long = reports.monthly_orders_by_state(m).where("state is not null").collect()
    assert got == {(str(r["period"])[:10], r["state"]): r["count"] for r in long}


def test_named_report_is_that_report(spark, sf0001, scratch_dir):
    want = _bag(jobs.top_customers_by_order_value(spark, sf0001, k=2))
    assert _bag(jobs.run_named_report(spark, sf0001, "top_customers_by_order_value", k=2)) == want
    assert _bag(jobs.run_named_report(spark, sf0001, "top_customers_by_order_value", os.path.join(scratch_dir, "top"), k=2)) == want
    with pytest.raises(KeyError):
        jobs.run_named_report(spark, sf0001, "no_such_report")


def test_share_labels_follow_the_shares(spark, sf0001):
    labels = jobs.state_order_share_labels(spark, sf0001, month="2017.11", n=3).collect()
    shares = jobs.state_order_share(spark, sf0001, month="2017.11", n=3).collect()
    total = sum(r["count"] for r in shares)
    percent = lambda n: (Decimal(100 * n) / total).quantize(Decimal("0.1"), ROUND_HALF_EVEN)
    assert len(labels) == 4
    assert sorted(tuple(r) for r in labels) == sorted((r["state"], r["count"], f"{percent(r['count'])}%") for r in shares)


def test_quarantine_names_the_first_missing_parent(spark, scratch_dir):
    """Made-up lines that lack one or more of their order, product and seller."""
    line = dict(item_number=1, shipping_limit_date=dt.datetime(2017, 1, 1), price=Decimal(1), freight=Decimal(0))
    ids = [(1, 1, 1), (1, 1, 1), (9, 9, 9), (1, 9, 9), (1, 1, 9), (9, 1, 1)]
    m = Marketplace.of(
        spark, order_products=frame(spark, "order_products", [dict(line, order_id=o, product_id=p, seller_id=s) for o, p, s in ids]),
        purchases=frame(spark, "purchases", [dict(id=1)]), products=frame(spark, "products", [dict(id=1)]), sellers=frame(spark, "sellers", [dict(id=1)]))
    clean, quarantine = maintenance.write_quarantine(m, scratch_dir)
    assert spark.read.parquet(clean).count() == 1
    got = sorted((r.order_id, r.product_id, r.seller_id, r.reason) for r in spark.read.parquet(quarantine).collect())
    assert got == [(1, 1, 1, "duplicate"), (1, 1, 9, "orphan_seller"), (1, 9, 9, "orphan_product"), (9, 1, 1, "orphan_order"), (9, 9, 9, "orphan_order")]
