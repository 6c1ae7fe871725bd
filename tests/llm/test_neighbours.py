"""Nearest neighbours against a comparison with every vector; vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feira.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain(rows, k=5):
    good = {}
    for i, v, _ in rows:
        if i is None or not v or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            continue
        good[i] = np.array(v, np.float32).astype(float)
    out = []
    for q in (i for i in good if i % 50 == 0):
        near = sorted((-round(float(good[q] @ v / np.linalg.norm(good[q]) / np.linalg.norm(v)), 12), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(near[:k])]
    return out


def made_up(n=1500, width=8):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=width).astype(np.float32).tolist(), "x") for i in range(n)]
    same = rows[3][1]
    rows += [(5000 + i, same, "x") for i in range(300)]
    rows += [(9000, None, "x"), (9050, [0.0] * width, "x"), (9100, [1.0, None] * (width // 2), "x"), (9150, [float("nan")] * width, "x"),
             (9200, [float("inf")] * width, "x"), (9250, [], "x"), (None, same, "x"), (9300, [1.0, 2.0], "x"), (50, rows[50][1], "x")]
    return rows


@pytest.mark.parametrize("shard_rows", [50_000, 400, 60])
def test_exact_search(spark, shard_rows):
    rows = made_up()
    frame = spark.createDataFrame(rows, SCHEMA)
    got = neighbours.nearest(frame, F.col("vec_id") % 50 == 0, shard_rows=shard_rows).collect()
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got)
    expected = sorted(plain(rows))
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in expected])


def test_ties_go_to_the_smallest_ids(spark):
    """Multiples of one vector point the same way, however many there are."""
    one = np.random.default_rng(3).normal(size=24).astype(np.float32).astype(float)
    rows = [(i, (one * i).tolist(), "x") for i in range(1, 200)] + [(1000, (one * 3).tolist(), "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, source string")
    for shard_rows in (10_000, 30):
        got = neighbours.nearest(frame, F.col("vec_id").isin(1000, 50), shard_rows=shard_rows).collect()
        assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [(q, n, n) for q in (50, 1000) for n in range(1, 6)]


def test_whole_regions_are_ruled_out(spark, monkeypatch):
    """Made-up clusters far from each other: a query is sent to few shards besides those of its own region."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16)) * 20
    rows = [(i, (centres[i % 12] + rng.normal(size=16)).tolist(), "x") for i in range(2400)]
    sent, search = [], neighbours._search_shards
    monkeypatch.setattr(neighbours, "_search_shards", lambda held, asked, *rest: sent.append(asked.count()) or search(held, asked, *rest))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, source string")
    got = neighbours.nearest(frame, F.col("vec_id") % 50 == 0, shard_rows=60).collect()
    unit = np.array([v for _, v, _ in rows]) / np.linalg.norm([v for _, v, _ in rows], axis=1, keepdims=True)
    for q in range(0, 2400, 50):
        others = np.argsort(-unit @ unit[q])[:6]
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)] == [i for i in others if i != q][:5]
    assert sum(sent) < 48 * 40 / 3  # a full search would ask 40 shards or more for each of 48 queries


def test_relaxed_search_keeps_recall_and_skips_more():
    rng = np.random.default_rng(9)
    vectors, queries = rng.normal(size=(6000, 6)), rng.normal(size=(80, 6))
    tree = neighbours.VantageTree(np.arange(6000), vectors, 6)
    exact = np.sort(tree.search(np.arange(80), queries, 5, 1.0)[0], axis=1)
    relaxed = np.sort(tree.search(np.arange(80), queries, 5, 0.7)[0], axis=1)
    assert (relaxed >= exact - 1e-12).all()
    assert np.mean(relaxed <= exact + 1e-12) >= 0.9


def test_few_and_no_candidates(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [0.0, 2.0], "x")], SCHEMA)
    assert [tuple(r) for r in neighbours.nearest(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 0.0)]
    assert neighbours.nearest(frame.limit(0), F.col("vec_id") == 0).collect() == []
