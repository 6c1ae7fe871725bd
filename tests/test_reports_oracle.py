"""The dashboard reports against plain SQL over the same tables (DuckDB)."""

import pytest

from feira import jobs
from feira.plans import reports
from tests.oracle import assert_matches_sql

CASES = [
    ("monthly_orders_by_state", jobs.monthly_orders_by_state, reports.MONTHLY_ORDERS_BY_STATE_SQL, True),
    ("yearly_revenue_by_state", jobs.yearly_revenue_by_state, reports.YEARLY_REVENUE_BY_STATE_SQL, True),
    ("state_running_revenue", jobs.state_running_revenue, reports.STATE_RUNNING_REVENUE_SQL, False),
    ("category_running_revenue", jobs.category_running_revenue, reports.CATEGORY_RUNNING_REVENUE_SQL, False),
    ("category_running_weight", jobs.category_running_weight, reports.CATEGORY_RUNNING_WEIGHT_SQL, False),
    ("state_order_share", jobs.state_order_share, reports.STATE_ORDER_SHARE_SQL, False),
    ("state_order_share_as_written", jobs.state_order_share_as_written, reports.STATE_ORDER_SHARE_AS_WRITTEN_SQL, False),
    ("category_trend_matrix", jobs.category_trend_matrix, reports.CATEGORY_TREND_MATRIX_SQL, True),
    ("category_trend_matrix_as_written", jobs.category_trend_matrix_as_written,
     reports.CATEGORY_TREND_MATRIX_AS_WRITTEN_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, job, sql, ordered):
    df = job(spark, sf001)
    assert_matches_sql(df, sql, sf001, ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, name, job, sql, ordered):
    """The small copy with NULLs, repeated rows and repeated keys."""
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(job(spark, odd), sql, odd, ordered=ordered)
