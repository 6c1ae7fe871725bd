"""Physical plan shapes: pushed date filters, pruned scans, per-group limits and no Python evaluation."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from feira import jobs
from feira.model import TABLE_SCHEMAS, Marketplace
from feira.plans import features, mart


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [jobs.category_running_revenue, jobs.state_running_revenue,
                                 jobs.category_running_weight, jobs.state_order_share, jobs.missing_category_months])
def test_date_filter_reaches_parquet(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "GreaterThanOrEqual(purchase_timestamp" in text and "LessThan(purchase_timestamp" in text


@pytest.mark.parametrize("job", [jobs.largest_item_volumes, jobs.top_customers_by_order_value,
                                 jobs.seller_score_extremes, jobs.best_seller_by_state, jobs.top_products_by_category,
                                 jobs.review_word_counts, jobs.seller_monthly_revenue_rank,
                                 jobs.seller_score_extremes_monthly])
def test_top_k_limits_rows_before_the_shuffle(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(jobs.monthly_orders_by_state(spark, sf001))
    assert "ReadSchema: struct<customer_id:bigint,purchase_timestamp:timestamp_ntz>" in text
    assert "ReadSchema: struct<id:bigint,state:string>" in text


def test_no_python_evaluation_in_reports(spark, sf001):
    names = [n for n in dir(jobs) if not n.startswith("_")]
    skip = {"quarantine_order_lines", "validate_marketplace_tables", "export_dashboard_tables", "export_pivot_workbook",
            "run_named_report", "seller_customer_components", "product_copurchase_rank", "low_score_risk_model",
            "delivery_days_model", "review_sentiment_model", "customer_segments"}
    checked = 0
    for name in names:
        job = getattr(jobs, name)
        if not callable(job) or name in skip or getattr(job, "__module__", "") != "feira.jobs":
            continue
        text = plan_text(job(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name
        checked += 1
    assert checked > 40


def made_up_tables(spark, rows: int) -> Marketplace:
    """All tables with rows that hold their number in every column; only good for plans and counts."""
    return Marketplace.of(spark, **{
        name: spark.range(rows).select(*[F.col("id").cast("string").cast(f.dataType).alias(f.name) for f in schema]) for name, schema in TABLE_SCHEMAS.items()})


def test_cube_deals_buyers_over_more_parts_for_more_lines(spark, monkeypatch):
    monkeypatch.setattr(mart, "LINES_A_PART", 10)
    plan = mart.sales_cube(made_up_tables(spark, 40))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(unique_id#\d+, 5\)", plan)


def test_sale_features_order_persons_without_their_sales(spark):
    plan = features.sale_features_at_purchase(made_up_tables(spark, 40))._jdf.queryExecution().optimizedPlan().toString()
    by_person = [line for line in plan.splitlines() if "Window [" in line and "unique_id" in line]
    assert by_person and not any("seller" in line for line in by_person)
