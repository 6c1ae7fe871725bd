"""Payouts, active buyers and sale features against SQL over small and odd tables, and payouts by hand."""

import os
from decimal import Decimal

import pytest

from feira import jobs
from feira.model import Marketplace
from feira.plans import activity, features, payouts
from tests.conftest import data_root
from tests.fixtures import frame
from tests.oracle import assert_matches_sql

PAIRS = [
    (jobs.seller_payouts, payouts.SELLER_PAYOUTS_SQL), (jobs.active_buyers_by_day, activity.ACTIVE_BUYERS_BY_DAY_SQL),
    (jobs.sale_features_at_purchase, features.SALE_FEATURES_AT_PURCHASE_SQL)]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, job, sql, size):
    tables = os.path.join(data_root(), size)
    assert_matches_sql(job(spark, tables), sql, tables)


def test_spare_cents_go_to_those_who_lost_most(spark):
    """Made-up orders: three equal sellers, one who billed twice as much, and two who billed nothing."""
    billed = {1: {7: 1, 8: 1, 9: 1}, 2: {7: 2, 8: 1}, 3: {9: 0, 8: 0}, 4: {7: 5}}
    lines = [dict(order_id=o, item_number=i, product_id=1, seller_id=s, price=Decimal(p), freight=Decimal(0)) for o, of in billed.items() for i, (s, p) in enumerate(of.items())]
    paid = {1: "1.00", 2: "1.00", 3: "0.01", 4: "4.44"}
    m = Marketplace.of(
        spark, order_products=frame(spark, "order_products", lines + lines[:2]), purchases=frame(spark, "purchases", [dict(id=o, status="delivered") for o in billed]),
        payments=frame(spark, "payments", [dict(order_id=o, sequential=1, value=Decimal(v)) for o, v in paid.items()] * 2))
    got = {(r.order_id, r.seller_id): str(r.payout) for r in payouts.seller_payouts(m).collect()}
    assert got == {(1, 7): "0.34", (1, 8): "0.33", (1, 9): "0.33", (2, 7): "0.67", (2, 8): "0.33", (3, 8): "0.01", (3, 9): "0.00", (4, 7): "4.44"}
