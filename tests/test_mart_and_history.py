"""The sales mart, demand forecasts, order histories and published versions, against plain versions over small and odd tables."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from feira import jobs
from feira.model import Marketplace
from feira.plans import baskets, fulfilment, history, mart
from feira.plans.forecast import category_demand_forecast
from feira.sources import sinks
from tests.conftest import data_root
from tests.fixtures import frame, ts
from tests.oracle import assert_matches_sql

SIZES = ["sf0.01", "odd"]


@pytest.mark.parametrize("size", SIZES)
def test_sales_mart_is_replaced_by_a_rerun(spark, scratch_dir, size):
    tables, target = os.path.join(data_root(), size), os.path.join(scratch_dir, "sales")
    first = jobs.build_sales_mart(spark, tables, target)
    assert_matches_sql(first, mart.SALES_MART_SQL, tables)
    again = jobs.build_sales_mart(spark, tables, target)
    assert again.schema == first.schema and again.exceptAll(first).count() == 0 == first.exceptAll(again).count()
    one_month = again.where("purchase_month = date'2017-11-01'")
    assert "PartitionFilters: [isnotnull(purchase_month" in one_month._jdf.queryExecution().toString()


def test_large_baskets_are_split_without_losing_pairs(spark):
    """Made-up orders of up to 40 products, cut into pieces of three."""
    rng = random.Random(2)
    lines = [(order, rng.randrange(50)) for order in range(30) for _ in range(rng.choice((1, 2, 40)))]
    rows = [dict(order_id=o, product_id=p, item_number=1, seller_id=1, price=Decimal(1), freight=Decimal(0)) for o, p in lines]
    m = Marketplace.of(spark, order_products=frame(spark, "order_products", rows))
    holding = defaultdict(set)
    for order, product in lines:
        holding[product].add(order)
    want = {(a, b): len(holding[a] & holding[b]) for a in holding for b in holding if a != b and holding[a] & holding[b]}
    got = baskets.products_bought_together(m, products_a_piece=3).collect()
    assert {(r.product_id, r.companion_id): r.orders for r in got} == want and len(got) == len(want)
    lift = {(r.product_id, r.companion_id): r.lift for r in got}
    assert all(lift[a, b] == lift[b, a] for a, b in lift)


# --------------------------------------------------------------------------- forecasts


def sold(spark, months):
    """A made-up marketplace that sells so many items of each category in each month."""
    products = [dict(id=i, category_name=c) for i, c in enumerate(months)]
    purchases, lines = [], []
    for product, counts in enumerate(months.values()):
        for month, n in counts.items():
            order = len(purchases)
            purchases.append(dict(id=order, customer_id=1, status="delivered", purchase_timestamp=dt.datetime(*month, 3)))
            lines += [dict(order_id=order, product_id=product, item_number=1, seller_id=1, price=Decimal(1), freight=Decimal(0))] * n
    return Marketplace.of(spark, products=frame(spark, "products", products), purchases=frame(spark, "purchases", purchases),
                          order_products=frame(spark, "order_products", lines))


def forecasts(m):
    return {(r.category_name, str(r.month)[:7]): (r.actual, r.forecast) for r in category_demand_forecast(m).collect()}


def test_forecasts_follow_a_steady_market(spark):
    year = {(2017, k): 10 + 2 * k for k in range(1, 13)}
    got = forecasts(sold(spark, {"a": year, None: year, "late": {(2017, 12): 1}}))
    assert len(got) == 18
    for category in ("a", None):
        for k in (10, 11, 12):
            actual, forecast = got[category, f"2017-{k}"]
            assert actual == 10 + 2 * k and forecast == pytest.approx(actual)
        assert got[category, "2018-01"][0] is None and 34 < got[category, "2018-01"][1] < 38
    assert [got["late", f"2017-{k}"] for k in (10, 11, 12)] == [(0, 0.0), (0, 0.0), (1, 0.0)] and got["late", "2018-03"][1] > 0


def test_later_sales_leave_earlier_forecasts_alone(spark):
    past = {(2017, k): 5 + k % 3 for k in range(1, 10)}
    one = forecasts(sold(spark, {"a": past | {(2017, 12): 1}, "b": past}))
    other = forecasts(sold(spark, {"a": past | {(2017, 10): 40, (2017, 12): 60}, "b": past | {(2017, 11): 9}}))
    months = [(c, f"2017-{k}") for c in "ab" for k in (10, 11, 12)]
    assert [one[k][1] for k in months] == [other[k][1] for k in months]
    assert one["a", "2018-01"][1] != other["a", "2018-01"][1]


def test_a_market_of_one_month_has_nothing_to_learn_from(spark):
    got = forecasts(sold(spark, {"a": {(2017, 5): 4}}))
    assert [got["a", f"2017-0{k}"] for k in range(3, 9)] == [(0, 0.0), (0, 0.0), (4, 0.0), (None, 4.0), (None, 4.0), (None, 4.0)]
    assert forecasts(sold(spark, {})) == {}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecasts_beat_repeating_the_last_known_month(spark, size):
    rows = jobs.category_demand_forecast(spark, os.path.join(data_root(), size)).collect()
    from feira.plans.forecast import monthly_category_sales
    sales = {(r.category_name, r.month): r["items"] for r in monthly_category_sales(Marketplace(spark, os.path.join(data_root(), size))).collect()}
    last = max(month for _, month in sales)
    before = (last.replace(day=1) - dt.timedelta(days=80)).replace(day=1)
    judged = [r for r in rows if r.actual is not None]
    assert {r.month for r in judged} == {m for _, m in sales if before < m} and sum(r.actual for r in judged) >= 1000
    assert all(r.actual == sales.get((r.category_name, r.month), 0) for r in judged) and all(r.forecast >= 0 for r in rows)
    assert sum(abs(r.actual - r.forecast) for r in judged) < sum(abs(r.actual - sales.get((r.category_name, before), 0)) for r in judged)


# --------------------------------------------------------------------------- order histories


def plain_history(changes):
    steps, times = list(history.STATUS_TIMES), {}
    for order, status, time in changes:
        times[order, status] = min(time, times.get((order, status), time))
    by_order = defaultdict(list)
    for (order, status), time in times.items():
        by_order[order].append((time, steps.index(status), status))
    return sorted((order, row[2], row[0], following[0] if following else None)
                  for order, rows in by_order.items() for row, following in zip(sorted(rows), sorted(rows)[1:] + [None]))


@pytest.mark.parametrize("size", SIZES)
def test_history_follows_from_the_changes_in_any_order(spark, scratch_dir, size):
    changes = history.status_changes(Marketplace(spark, os.path.join(data_root(), size)).purchases)
    want = plain_history([tuple(r) for r in changes.collect()])
    some, rest = changes.where("status in ('approved', 'delivered')"), changes.where("status in ('created', 'shipped')")
    for name, batches in {"late": (some, rest.unionByName(some)), "early": (rest, some, rest)}.items():
        for batch in batches:
            got = history.merge_status_changes(spark, f"{scratch_dir}/{name}", batch, parts=4)
        assert sorted(map(tuple, got.collect())) == want


def test_late_changes_split_spans_and_known_ones_write_nothing(spark, scratch_dir):
    """Made-up changes; order 2 isn't touched by the second batch."""
    schema, path = "order_id long, status string, time timestamp_ntz", f"{scratch_dir}/history"
    day = lambda n: ts(f"2017-01-{n:02}")
    first = spark.createDataFrame([(1, "created", day(1)), (1, "delivered", day(9)), (2, "created", day(1)), (None, "created", day(1)), (3, "shipped", None)], schema)
    history.merge_status_changes(spark, path, first, parts=8)
    late = spark.createDataFrame([(1, "shipped", day(5)), (1, "approved", day(5))], schema)
    got = sorted(map(tuple, history.merge_status_changes(spark, path, late, parts=8).collect()))
    assert got == [(1, "approved", day(5), day(5)), (1, "created", day(1), day(5)), (1, "delivered", day(9), None), (1, "shipped", day(5), day(9)), (2, "created", day(1), None)]
    files = lambda: sorted(os.path.join(d, f) for d, _, names in os.walk(path) for f in names)
    before = files()
    for batch in (late, first):
        assert sorted(map(tuple, history.merge_status_changes(spark, path, batch, parts=8).collect())) == got
    assert files() == before


def test_backlog_counts_each_open_order_once(spark):
    """Made-up orders: one approved after it was sent, one never delivered, and one canceled."""
    row = lambda i, status, *times: dict(zip(
        ("id", "status", "purchase_timestamp", "approved_at", "delivered_carrier_date", "delivered_customer_date", "estimated_delivery_date"),
        (i, status, *(t and ts(f"2017-01-{t}") for t in times))), customer_id=1)
    m = Marketplace.of(spark, purchases=frame(spark, "purchases", [
        row(1, "delivered", "01 23:59:59", "03 00:00:00", "02 08:00:00", "04 00:00:00", "02 00:00:00"), row(2, "created", "03 10:00:00", None, None, None, "09 00:00:00"),
        row(3, "canceled", "01 00:00:00", None, None, None, "09 00:00:00"), row(4, "delivered", "01 00:00:00", None, None, None, "09 00:00:00"),
        row(5, "approved", "05 00:00:00", "05 00:00:00", None, None, "05 00:00:00")]))
    got = [tuple(r)[1:] for r in fulfilment.order_backlog_by_day(m).orderBy("day").collect()]
    assert got == [(1, 0, 0, 0), (0, 0, 1, 1), (1, 0, 1, 1), (1, 0, 0, 0), (1, 1, 0, 1)]


# --------------------------------------------------------------------------- published versions


def test_a_stop_at_any_point_leaves_a_readable_report(spark, scratch_dir, monkeypatch):
    target = f"{scratch_dir}/report"
    with pytest.raises(FileNotFoundError):
        sinks.read_report(spark, target)
    sinks.publish_report(spark, spark.range(3), target)
    reader = sinks.read_report(spark, target)
    for step in ("export_report", "point_to", "write_text_file"):
        def stop(*args, step=step, whole=getattr(sinks, step), **options):
            if step == "export_report":
                whole(*args, **options)
            raise RuntimeError("stopped")
        with monkeypatch.context() as patch:
            patch.setattr(sinks, step, stop)
            with pytest.raises(RuntimeError):
                sinks.publish_report(spark, spark.range(9), target)
        assert sinks.read_report(spark, target).count() == 3
    sinks.publish_report(spark, spark.range(5), target)
    assert sinks.read_report(spark, target).count() == 5 and reader.count() == 3
    assert len(sinks.old_versions(spark, target)) == 4 and sinks.current_version(spark, target) not in sinks.old_versions(spark, target)
    assert Counter(name.split("-")[0] for name in os.listdir(target) if not name.startswith("."))["version"] == 5
