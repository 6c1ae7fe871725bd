"""Reports on small hand-made marketplaces with hand-worked expected rows."""

import datetime as dt
import math

import pytest

from feira.operators.ranking import bottom_k_per_group, number_within, share_of_total, top_k_per_group, top_n_with_others
from feira.plans import reports
from tests.fixtures import small_marketplace, trend_marketplace

from pyspark.sql import functions as F


def d(text):
    parts = [int(p) for p in text.split("-")]
    return dt.date(parts[0], parts[1] if len(parts) > 1 else 1, 1)


def rows(df):
    return [tuple(r) for r in df.collect()]


def same(actual, expected):
    def norm(row):
        return tuple(round(v, 6) if isinstance(v, float) else v for v in row)

    def key(row):
        return tuple((v is None, str(v)) for v in row)
    a, e = sorted(map(norm, actual), key=key), sorted(map(norm, expected), key=key)
    assert a == e, (a, e)


@pytest.fixture(scope="module")
def m(spark):
    return small_marketplace(spark)


def test_seller_score_extremes(m):
    same(rows(reports.seller_score_extremes(m)), [
        (d("2016"), "SP", 10, 2.0, 1, "min"), (d("2017"), "SP", 10, 8 / 3, 1, "min"), (d("2017"), "SP", 11, 3.5, 2, "min"),
        (d("2016"), "SP", 10, 2.0, 1, "max"), (d("2017"), "SP", 11, 3.5, 1, "max"), (d("2017"), "SP", 10, 8 / 3, 2, "max"),
    ])


def test_monthly_orders_by_state_in_order(m):
    assert rows(reports.monthly_orders_by_state(m)) == [
        ("SP", d("2016-12"), 1), ("SP", d("2017-01"), 2), ("RJ", d("2017-03"), 1), ("SP", d("2017-03"), 1),
        ("SP", d("2017-04"), 1), ("RJ", d("2017-12"), 1),
    ]


def test_category_running_revenue(m):
    same(rows(reports.category_running_revenue(m)), [
        (d("2017-01"), "art", 30.0), (d("2017-03"), "art", 50.0), (d("2017-04"), "art", 53.0),
        (d("2017-01"), "toys", 50.0), (d("2017-03"), "toys", 90.0), (d("2017-03"), None, 5.0),
    ])


def test_category_running_weight(m):
    same(rows(reports.category_running_weight(m)), [
        (d("2017-01"), "art", 1500), (d("2017-03"), "art", 2000), (d("2017-04"), "art", 2500),
        (d("2017-01"), "toys", 2000), (d("2017-03"), "toys", 4000), (d("2017-03"), None, None),
    ])


def test_yearly_revenue_by_state_in_order(m):
    assert rows(reports.yearly_revenue_by_state(m)) == [("RJ", d("2017"), 20.0), ("SP", d("2016"), 7.0), ("SP", d("2017"), 128.0)]


def test_top_customers_by_order_value(m):
    same(rows(reports.top_customers_by_order_value(m)), [
        (d("2016-12"), 1, 7.0, 1), (d("2017-01"), 1, 40.0, 1), (d("2017-03"), 2, 45.0, 1), (d("2017-03"), 3, 20.0, 2),
        (d("2017-04"), 2, 3.0, 1),
    ])


def test_state_running_revenue(m):
    same(rows(reports.state_running_revenue(m)), [
        (d("2017-01"), "SP", 80.0), (d("2017-03"), "SP", 125.0), (d("2017-04"), "SP", 128.0), (d("2017-03"), "RJ", 20.0),
    ])


def test_largest_item_volumes_unknown_first(m):
    same(rows(reports.largest_item_volumes(m)), [
        (d("2016"), "SP", 24, 1), (d("2017"), "RJ", 24, 1), (d("2017"), "SP", None, 1), (d("2017"), "SP", 1000, 2),
        (d("2017"), "SP", 1000, 3), (d("2017"), "SP", 24, 4), (d("2017"), "SP", 24, 5),
    ])


def test_largest_delivered_volumes(m):
    same(rows(reports.largest_delivered_volumes(m)), [
        (d("2016"), "SP", 24, 1), (d("2017"), "RJ", 24, 1), (d("2017"), "SP", 1000, 1), (d("2017"), "SP", 24, 2),
        (d("2017"), "SP", 24, 3), (d("2017"), "SP", 24, 4), (d("2017"), "SP", 24, 5),
    ])


def test_seller_score_change(m):
    same(rows(reports.seller_score_change(m)), [
        (10, d("2016-12"), None), (10, d("2017-01"), 1.0), (10, d("2017-04"), -1 / 3), (11, d("2017-03"), None),
    ])


def test_best_seller_by_state_weights_item_review_rows(m):
    assert rows(reports.best_seller_by_state(m)) == [("SP", d("2016"), 10, 2.0), ("SP", d("2017"), 10, 3.6)]


# ----------------------------------------------------------------------------- top five and others


def _counts(spark, pairs):
    return spark.createDataFrame(pairs, "state string, count bigint")


EIGHT = [("A", 80), ("B", 70), ("C", 60), ("D", 50), ("E", 40), ("F", 30), ("G", 20), ("H", 10)]


@pytest.mark.parametrize("pairs,skip,expected_others,total", [
    (EIGHT, False, 60, 360), (EIGHT, True, 30, 330), (EIGHT[:2], False, 0, 150), (EIGHT[:2], True, 0, 150),
])
def test_top_n_with_others(spark, pairs, skip, expected_others, total):
    out = share_of_total(top_n_with_others(_counts(spark, pairs), "state", "count", 5, skip_next=skip), "count")
    got = {r["state"]: (r["count"], r["pct"]) for r in out.collect()}
    assert got["others"][0] == expected_others
    assert sum(c for c, _ in got.values()) == total
    assert math.isclose(got["A"][1], 100 * 80 / total)
    assert len(got) == min(len(pairs), 5) + 1


def test_top_n_with_others_empty(spark):
    out = share_of_total(top_n_with_others(_counts(spark, []), "state", "count", 5), "count")
    assert rows(out) == [("others", 0, None)]


def test_percent_labels_round_half_even(spark):
    from feira.functions.measures import percent_label
    df = spark.createDataFrame([(80, 360), (80, 330), (80, 150), (1, 8), (3, 2000), (0, 0)], "c bigint, t bigint")
    got = [r[0] for r in df.select(percent_label("c", "t")).collect()]
    assert got == ["22.2%", "24.2%", "53.3%", "12.5%", "0.2%", None]


# ----------------------------------------------------------------------------- gap filling and pivot


def test_category_trend_matrix(spark):
    tm = trend_marketplace(spark)
    got = rows(reports.category_trend_matrix(tm, ["a", "b"]))
    expected = [(1, 0.0, 3.0)] + [(mo, 10.0, 3.0) for mo in range(2, 5)] + [(mo, 25.0, 3.0) for mo in range(5, 11)]
    expected += [(11, 25.0, 9.0), (12, 40.0, 9.0)]
    assert got == expected


def test_category_trend_matrix_as_written(spark):
    tm = trend_marketplace(spark)
    got = rows(reports.category_trend_matrix_as_written(tm, ["a", "b"]))
    expected = [(1, 0.0, 3.0)] + [(mo, 10.0, 3.0) for mo in range(2, 5)] + [(mo, 25.0, 3.0) for mo in range(5, 11)]
    expected += [(12, 40.0, None)]
    assert got == expected


def test_category_trend_matrix_repeats_and_missing(spark):
    tm = trend_marketplace(spark)
    df = reports.category_trend_matrix(tm, ["a", "a", "z"])
    assert df.columns == ["month", "a", "z"]
    assert [r["z"] for r in df.collect()] == [0.0] * 12
    with pytest.raises(ValueError):
        reports.category_trend_matrix(tm, [])


# ----------------------------------------------------------------------------- ties and NULL order


def test_ties_and_null_order(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 5.0), (4, 1.0), (5, None)], "seller_id long, score double")
    df = df.withColumn("g", F.lit(1))
    tie = [F.col("seller_id").asc()]
    top = top_k_per_group(df, ["g"], "score", 3, tie).orderBy("range")
    bottom = bottom_k_per_group(df, ["g"], "score", 3, tie).orderBy("range")
    best = number_within(df, ["g"], [F.col("score").desc_nulls_last(), *tie], 1, "r")
    assert [r.seller_id for r in top.collect()] == [5, 1, 2]
    assert [r.seller_id for r in bottom.collect()] == [4, 1, 2]
    assert [r.seller_id for r in best.collect()] == [1]
