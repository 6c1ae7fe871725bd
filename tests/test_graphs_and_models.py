"""Graph jobs against plain Python on the same rows, and model quality on held-out rows."""

import collections
import os
import statistics

import duckdb
import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from feira import jobs
from feira.model import Marketplace


def _duck(sql, folder):
    con = duckdb.connect()
    for t in ("purchases", "order_products", "reviews", "customers"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_components_union_find(spark, folder):
    edges = _duck("SELECT DISTINCT op.seller_id, c.unique_id FROM order_products op JOIN purchases p ON p.id = op.order_id "
                  "JOIN customers c ON c.id = p.customer_id", folder)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, u in edges:
        parent[find(("s", s))] = find(("u", u))
    groups = collections.defaultdict(list)
    for s in {s for s, _ in edges}:
        groups[find(("s", s))].append(s)
    expected = {s: (min(g), len(g)) for g in groups.values() for s in g}
    got = {r.seller_id: (r.component, r.sellers) for r in jobs.seller_customer_components(spark, folder).collect()}
    assert got == expected


def test_pagerank_dense(spark, folder):
    pairs = _duck("SELECT DISTINCT order_id, product_id FROM order_products", folder)
    products = sorted({p for _, p in pairs})
    index = {p: i for i, p in enumerate(products)}
    n = len(products)
    by_order = collections.defaultdict(list)
    for o, p in pairs:
        by_order[o].append(index[p])
    w = np.zeros((n, n))
    for members in by_order.values():
        for a in members:
            for b in members:
                if a != b:
                    w[a, b] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    while True:
        flow = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0) @ w
        new = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
        done = np.abs(new - r).max() <= 1e-10
        r = new
        if done:
            break
    got = {row.product_id: row.rank for row in jobs.product_copurchase_rank(spark, folder).collect()}
    assert set(got) == set(products)
    assert max(abs(got[p] - r[index[p]]) for p in products) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_low_score_model_auc(spark, sf001):
    m = Marketplace(spark, sf001)
    pred = jobs.low_score_risk_model(spark, sf001)
    held = m.reviews.where(F.pmod("order_id", F.lit(5)) == 0)
    assert pred.count() == held.count()
    labels = held.select(F.col("id").alias("review_id"), "order_id", (F.col("score") <= 2).cast("double").alias("label")).distinct()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(pred.join(labels, ["review_id", "order_id"]))
    assert auc >= 0.60


def test_sentiment_model_auc(spark, sf001):
    m = Marketplace(spark, sf001)
    pred = jobs.review_sentiment_model(spark, sf001)
    labels = m.reviews.distinct().select(F.col("id").alias("review_id"), "order_id",
                                         (F.col("score") >= 4).cast("double").alias("label")).distinct()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(pred.join(labels, ["review_id", "order_id"]))
    assert auc >= 0.55


def test_delivery_model_beats_median(spark, sf001):
    rows = _duck("SELECT id, epoch_us(delivered_customer_date - purchase_timestamp) / 86400e6 FROM purchases "
                 "WHERE status = 'delivered' AND delivered_customer_date IS NOT NULL", sf001)
    train = [d for i, d in rows if i % 5 != 0]
    test = {i: d for i, d in rows if i % 5 == 0}
    median = statistics.median(train)
    pred = {r.order_id: r.predicted_days for r in jobs.delivery_days_model(spark, sf001).collect()}
    assert set(pred) == set(test)
    mae = sum(abs(pred[i] - d) for i, d in test.items()) / len(test)
    baseline = sum(abs(median - d) for d in test.values()) / len(test)
    assert mae < baseline


def test_customer_segments_cover_every_person(spark, sf001):
    df = jobs.customer_segments(spark, sf001)
    persons = _duck("SELECT COUNT(DISTINCT c.unique_id) FROM purchases p JOIN customers c ON c.id = p.customer_id", sf001)[0][0]
    assert df.count() == persons == df.select("unique_id").distinct().count()
    assert {r.segment for r in df.select("segment").distinct().collect()} == {0, 1, 2, 3}
