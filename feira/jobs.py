"""Runnable jobs: one function per report taking ``(spark, tables_dir, **params)``.

``tables_dir`` holds one ``<table>.parquet`` dataset per marketplace table.
Each job builds the report's lazy plan over those tables and returns the
DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from feira.model import Marketplace
from feira.plans import (
    activity, baskets, features, forecast, fulfilment, graphs, maintenance, mart, models, payments, payouts, quality, reports, review_text, sales, sketches,
)
from feira.session import run_folder
from feira.sources.sinks import publish_report, read_report, replace_folder_atomically


def _m(spark: SparkSession, tables_dir: str) -> Marketplace:
    return Marketplace(spark, tables_dir)


def _job(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A plan over a ``Marketplace`` as a job over a folder of tables, with the plan's own parameters."""

    @wraps(plan, assigned=("__name__", "__qualname__", "__doc__"))
    def job(spark: SparkSession, tables_dir: str, *args, **params) -> DataFrame:
        return plan(_m(spark, tables_dir), *args, **params)

    return job


seller_score_extremes = _job(reports.seller_score_extremes)
seller_score_extremes_monthly = _job(reports.seller_score_extremes_monthly)
monthly_orders_by_state = _job(reports.monthly_orders_by_state)
category_running_revenue = _job(reports.category_running_revenue)
category_running_weight = _job(reports.category_running_weight)
yearly_revenue_by_state = _job(reports.yearly_revenue_by_state)
top_customers_by_order_value = _job(reports.top_customers_by_order_value)
state_running_revenue = _job(reports.state_running_revenue)
largest_item_volumes = _job(reports.largest_item_volumes)
largest_delivered_volumes = _job(reports.largest_delivered_volumes)
seller_score_change = _job(reports.seller_score_change)
best_seller_by_state = _job(reports.best_seller_by_state)
state_order_share = _job(reports.state_order_share)
state_order_share_as_written = _job(reports.state_order_share_as_written)
state_order_share_labels = _job(reports.state_order_share_labels)
category_trend_matrix = _job(reports.category_trend_matrix)
category_trend_matrix_as_written = _job(reports.category_trend_matrix_as_written)

# --------------------------------------------------------------------------- sales and catalogue

basket_size_distribution = _job(sales.basket_size_distribution)
category_monthly_revenue_filled = _job(sales.category_monthly_revenue_filled)
category_names_english = _job(sales.category_names_english)
category_revenue_by_state = _job(sales.category_revenue_by_state)
category_share_of_state_revenue = _job(sales.category_share_of_state_revenue)
monthly_active_sellers = _job(sales.monthly_active_sellers)
orders_by_weekday_hour = _job(sales.orders_by_weekday_hour)
seller_churn_by_month = _job(sales.seller_churn_by_month)
seller_reactivation_by_month = _job(sales.seller_reactivation_by_month)
sales_cube = _job(mart.sales_cube)
category_demand_forecast = _job(forecast.category_demand_forecast)
products_bought_together = _job(baskets.products_bought_together)
active_buyers_by_day = _job(activity.active_buyers_by_day)
sale_features_at_purchase = _job(features.sale_features_at_purchase)
seller_payouts = _job(payouts.seller_payouts)
customer_lifetime_value = _job(sales.customer_lifetime_value)
freight_share_by_category = _job(sales.freight_share_by_category)
interstate_trade_flows = _job(sales.interstate_trade_flows)
missing_category_months = _job(sales.missing_category_months)
monthly_orders_state_pivot = _job(sales.monthly_orders_state_pivot)
order_value_percentiles = _job(sales.order_value_percentiles)
revenue_growth_by_state = _job(sales.revenue_growth_by_state)
seller_daily_sales = _job(sales.seller_daily_sales)
seller_dependency_on_top_customer = _job(sales.seller_dependency_on_top_customer)
seller_monthly_revenue_rank = _job(sales.seller_monthly_revenue_rank)
seller_revenue_by_state_year = _job(sales.seller_revenue_by_state_year)
top_products_by_category = _job(sales.top_products_by_category)
delivered_volume_by_category = _job(sales.delivered_volume_by_category)
repeat_buyer_rate_by_state = _job(sales.repeat_buyer_rate_by_state)
monthly_cohort_retention = _job(sales.monthly_cohort_retention)
city_name_cleanup = _job(sales.city_name_cleanup)

# --------------------------------------------------------------------------- fulfilment and payments

canceled_share_by_month = _job(fulfilment.canceled_share_by_month)
delivery_delay_by_state = _job(fulfilment.delivery_delay_by_state)
delivery_delay_by_seller_state = _job(fulfilment.delivery_delay_by_seller_state)
category_review_scores = _job(fulfilment.category_review_scores)
order_status_by_month = _job(fulfilment.order_status_by_month)
freight_by_customer_state = _job(fulfilment.freight_by_customer_state)
category_delivery_delay = _job(fulfilment.category_delivery_delay)
order_fulfilment_times = _job(fulfilment.order_fulfilment_times)
seller_on_time_rate = _job(fulfilment.seller_on_time_rate)
review_score_by_delay = _job(fulfilment.review_score_by_delay)
late_review_share = _job(fulfilment.late_review_share)
review_coverage_by_month = _job(fulfilment.review_coverage_by_month)
order_backlog_by_day = _job(fulfilment.order_backlog_by_day)
review_response_time = _job(fulfilment.review_response_time)
installments_by_state = _job(payments.installments_by_state)
payment_mix_by_month = _job(payments.payment_mix_by_month)
payment_reconciliation = _job(payments.payment_reconciliation)

# --------------------------------------------------------------------------- reviews and quality

review_word_counts = _job(review_text.review_word_counts)
review_title_normalised_counts = _job(review_text.review_title_normalised_counts)
dedupe_reviews = _job(review_text.dedupe_reviews)
dedupe_order_lines = _job(quality.dedupe_order_lines)

# --------------------------------------------------------------------------- sketches and samples

approx_distinct_buyers_by_state_month = _job(sketches.approx_distinct_buyers_by_state_month)
approx_distinct_products_per_seller = _job(sketches.approx_distinct_products_per_seller)
approx_heavy_sellers = _job(sketches.approx_heavy_sellers)
approx_order_value_quantiles = _job(sketches.approx_order_value_quantiles)
sample_orders_by_state = _job(sketches.sample_orders_by_state)


# --------------------------------------------------------------------------- writing jobs


def quarantine_order_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean item lines and the quarantine (default: a fresh run folder); return the quarantine."""
    out = out_dir or run_folder(spark, "quarantine_order_lines")
    _, quarantine_path = maintenance.write_quarantine(_m(spark, tables_dir), out)
    return spark.read.parquet(quarantine_path)


def validate_marketplace_tables(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Count rule violations per table and write the report (default: a fresh run folder)."""
    out = report_dir or run_folder(spark, "validate_marketplace_tables")
    target = f"{out}/validation_report"
    replace_folder_atomically(spark, quality.validation_counts(_m(spark, tables_dir)), target)
    return spark.read.parquet(target)


def export_dashboard_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the nine dashboard reports, one folder each; return ``report, rows``."""
    out = out_dir or run_folder(spark, "export_dashboard_tables")
    return maintenance.export_dashboard(_m(spark, tables_dir), out)


def export_pivot_workbook(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the monthly order and revenue cross tables as CSV; return ``sheet, rows``."""
    out = out_dir or run_folder(spark, "export_pivot_workbook")
    return maintenance.export_pivot_workbook(_m(spark, tables_dir), out)


def build_sales_mart(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the wide sales table, laid out by purchase month, in ``target`` (default: a fresh run folder); return its current version."""
    target = target or f"{run_folder(spark, 'build_sales_mart')}/sales"
    sales_rows = mart.sales_mart(_m(spark, tables_dir))
    # Each month's rows go to as few files as their size asks for.
    publish_report(spark, sales_rows.hint("rebalance", "purchase_month"), target, partition_by="purchase_month")
    return read_report(spark, target).select(*sales_rows.columns)


def run_named_report(
    spark: SparkSession, tables_dir: str, name: str = "seller_score_extremes", output: str | None = None, **params,
) -> DataFrame:
    """Run any registered report by name with its parameters."""
    return maintenance.run_named_report(_m(spark, tables_dir), name, output, **params)


# --------------------------------------------------------------------------- graphs and models


seller_customer_components = _job(graphs.seller_customer_components)
product_copurchase_rank = _job(graphs.product_copurchase_rank)
low_score_risk_model = _job(models.low_score_risk_model)
delivery_days_model = _job(models.delivery_days_model)
review_sentiment_model = _job(models.review_sentiment_model)
customer_segments = _job(models.customer_segments)
