"""Sales, fulfilment, payment and quality plans against plain SQL over the same tables."""

import pytest

from feira import jobs
from feira.plans import baskets, fulfilment, mart, payments, quality, review_text, sales, sketches
from tests.oracle import assert_matches_sql

CASES = [
    ("basket_size_distribution", jobs.basket_size_distribution, sales.BASKET_SIZE_DISTRIBUTION_SQL),
    ("category_monthly_revenue_filled", jobs.category_monthly_revenue_filled, sales.CATEGORY_MONTHLY_REVENUE_FILLED_SQL),
    ("category_names_english", jobs.category_names_english, sales.CATEGORY_NAMES_ENGLISH_SQL),
    ("category_revenue_by_state", jobs.category_revenue_by_state, sales.CATEGORY_REVENUE_BY_STATE_SQL),
    ("customer_lifetime_value", jobs.customer_lifetime_value, sales.CUSTOMER_LIFETIME_VALUE_SQL),
    ("freight_share_by_category", jobs.freight_share_by_category, sales.FREIGHT_SHARE_BY_CATEGORY_SQL),
    ("interstate_trade_flows", jobs.interstate_trade_flows, sales.INTERSTATE_TRADE_FLOWS_SQL),
    ("missing_category_months", jobs.missing_category_months, sales.MISSING_CATEGORY_MONTHS_SQL),
    ("monthly_orders_state_pivot", jobs.monthly_orders_state_pivot, sales.MONTHLY_ORDERS_STATE_PIVOT_SQL),
    ("order_value_percentiles", jobs.order_value_percentiles, sales.ORDER_VALUE_PERCENTILES_SQL),
    ("revenue_growth_by_state", jobs.revenue_growth_by_state, sales.REVENUE_GROWTH_BY_STATE_SQL),
    ("seller_daily_sales", jobs.seller_daily_sales, sales.SELLER_DAILY_SALES_SQL),
    ("seller_dependency_on_top_customer", jobs.seller_dependency_on_top_customer,
     sales.SELLER_DEPENDENCY_ON_TOP_CUSTOMER_SQL),
    ("seller_monthly_revenue_rank", jobs.seller_monthly_revenue_rank, sales.SELLER_MONTHLY_REVENUE_RANK_SQL),
    ("seller_revenue_by_state_year", jobs.seller_revenue_by_state_year, sales.SELLER_REVENUE_BY_STATE_YEAR_SQL),
    ("top_products_by_category", jobs.top_products_by_category, sales.TOP_PRODUCTS_BY_CATEGORY_SQL),
    ("delivered_volume_by_category", jobs.delivered_volume_by_category, sales.DELIVERED_VOLUME_BY_CATEGORY_SQL),
    ("repeat_buyer_rate_by_state", jobs.repeat_buyer_rate_by_state, sales.REPEAT_BUYER_RATE_BY_STATE_SQL),
    ("monthly_cohort_retention", jobs.monthly_cohort_retention, sales.MONTHLY_COHORT_RETENTION_SQL),
    ("canceled_share_by_month", jobs.canceled_share_by_month, fulfilment.CANCELED_SHARE_BY_MONTH_SQL),
    ("delivery_delay_by_state", jobs.delivery_delay_by_state, fulfilment.DELIVERY_DELAY_BY_STATE_SQL),
    ("order_fulfilment_times", jobs.order_fulfilment_times, fulfilment.ORDER_FULFILMENT_TIMES_SQL),
    ("seller_on_time_rate", jobs.seller_on_time_rate, fulfilment.SELLER_ON_TIME_RATE_SQL),
    ("review_score_by_delay", jobs.review_score_by_delay, fulfilment.REVIEW_SCORE_BY_DELAY_SQL),
    ("late_review_share", jobs.late_review_share, fulfilment.LATE_REVIEW_SHARE_SQL),
    ("review_coverage_by_month", jobs.review_coverage_by_month, fulfilment.REVIEW_COVERAGE_BY_MONTH_SQL),
    ("review_response_time", jobs.review_response_time, fulfilment.REVIEW_RESPONSE_TIME_SQL),
    ("installments_by_state", jobs.installments_by_state, payments.INSTALLMENTS_BY_STATE_SQL),
    ("payment_mix_by_month", jobs.payment_mix_by_month, payments.PAYMENT_MIX_BY_MONTH_SQL),
    ("payment_reconciliation", jobs.payment_reconciliation, payments.PAYMENT_RECONCILIATION_SQL),
    ("dedupe_reviews", jobs.dedupe_reviews, review_text.DEDUPE_REVIEWS_SQL),
    ("dedupe_order_lines", jobs.dedupe_order_lines, quality.DEDUPE_ORDER_LINES_SQL),
    ("approx_heavy_sellers", jobs.approx_heavy_sellers, sketches.APPROX_HEAVY_SELLERS_SQL),
    ("category_share_of_state_revenue", jobs.category_share_of_state_revenue,
     sales.CATEGORY_SHARE_OF_STATE_REVENUE_SQL),
    ("delivery_delay_by_seller_state", jobs.delivery_delay_by_seller_state,
     fulfilment.DELIVERY_DELAY_BY_SELLER_STATE_SQL),
    ("monthly_active_sellers", jobs.monthly_active_sellers, sales.MONTHLY_ACTIVE_SELLERS_SQL),
    ("category_review_scores", jobs.category_review_scores, fulfilment.CATEGORY_REVIEW_SCORES_SQL),
    ("orders_by_weekday_hour", jobs.orders_by_weekday_hour, sales.ORDERS_BY_WEEKDAY_HOUR_SQL),
    ("order_status_by_month", jobs.order_status_by_month, fulfilment.ORDER_STATUS_BY_MONTH_SQL),
    ("freight_by_customer_state", jobs.freight_by_customer_state, fulfilment.FREIGHT_BY_CUSTOMER_STATE_SQL),
    ("seller_churn_by_month", jobs.seller_churn_by_month, sales.SELLER_CHURN_BY_MONTH_SQL),
    ("seller_reactivation_by_month", jobs.seller_reactivation_by_month, sales.SELLER_REACTIVATION_BY_MONTH_SQL),
    ("sales_cube", jobs.sales_cube, mart.SALES_CUBE_SQL),
    ("products_bought_together", jobs.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("order_backlog_by_day", jobs.order_backlog_by_day, fulfilment.ORDER_BACKLOG_BY_DAY_SQL),
    ("category_delivery_delay", jobs.category_delivery_delay, fulfilment.CATEGORY_DELIVERY_DELAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_plan_matches_sql(spark, sf001, name, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_plan_matches_sql_on_odd_rows(spark, name, job, sql):
    """The small copy with NULLs, repeated rows and repeated keys."""
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(job(spark, odd), sql, odd)
