"""Text normalisation, approximate answers and samples against brute-force Python over the same rows."""

import collections
import math
import os
import re
import unicodedata

import duckdb
import pytest

from feira import jobs
from feira.functions.text import fold_accents, normalise_text, split_words


def py_fold(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))


def py_words(text: str) -> list[str]:
    return [w for w in re.split(r"[^\w]|_", py_fold(text.lower())) if w]


def test_fold_accents_and_words(spark):
    # Made-up review text with accents, mixed case, line breaks, emoji and a decomposed accent.
    samples = ["Não gostei, PÉSSIMO!!", "  ótimo\r\nproduto 😀 recomendo ", "açaí e café", "ÇÀ ê", ""]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = df.select(fold_accents("t").alias("f"), split_words("t").alias("w"), normalise_text("t").alias("n")).collect()
    for s, row in zip(samples, got):
        assert row.f == py_fold(s)
        assert [w for w in row.w if w] == py_words(s)
        assert row.n == " ".join(py_fold(s.lower()).split())


def _duck(sql, folder):
    con = duckdb.connect()
    for t in ("purchases", "order_products", "reviews", "customers"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_review_word_counts_brute_force(spark, folder):
    rows = _duck("SELECT DISTINCT * FROM reviews", folder)
    counts = collections.defaultdict(collections.Counter)
    for r in rows:
        if r[4] is not None:
            counts[r[2]].update(py_words(r[4]))
    expected = set()
    for score, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        expected |= {(score, i + 1, w, n) for i, (w, n) in enumerate(ranked)}
    got = {tuple(r) for r in jobs.review_word_counts(spark, folder).collect()}
    assert got == expected


def test_review_titles_brute_force(spark, folder):
    rows = _duck("SELECT DISTINCT * FROM reviews", folder)
    acc = collections.defaultdict(list)
    for r in rows:
        if r[3] is not None:
            title = " ".join(py_fold(r[3].lower()).split())
            if title:
                acc[title].append(r[2])
    got = {r.title: (r.reviews, r.mean_score) for r in jobs.review_title_normalised_counts(spark, folder).collect()}
    assert set(got) == set(acc)
    for t, scores in acc.items():
        assert got[t][0] == len(scores) and math.isclose(got[t][1], sum(scores) / len(scores))


def test_city_cleanup_brute_force(spark, folder):
    rows = _duck("SELECT state, city FROM customers", folder)
    acc = collections.defaultdict(lambda: [0, set()])
    for state, city in rows:
        clean = py_fold(" ".join(city.split()).lower()).split(",")[0].strip()
        acc[(state, clean)][0] += 1
        acc[(state, clean)][1].add(city)
    got = {(r.state, r.city): (r.customers, r.variants) for r in jobs.city_name_cleanup(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in acc.items()}


def test_approx_distinct_counts(spark, folder):
    exact = dict(((s, m), n) for s, m, n in _duck(
        "SELECT c.state, CAST(date_trunc('month', p.purchase_timestamp) AS DATE), COUNT(DISTINCT c.unique_id) "
        "FROM purchases p JOIN customers c ON c.id = p.customer_id GROUP BY 1, 2", folder))
    got = {(r.state, r.month): r.buyers for r in jobs.approx_distinct_buyers_by_state_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n <= 100 else abs(got[k] - n) <= 0.05 * n
    exact = dict(_duck("SELECT seller_id, COUNT(DISTINCT product_id) FROM order_products GROUP BY 1", folder))
    got = {r.seller_id: r.products for r in jobs.approx_distinct_products_per_seller(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n <= 100 else abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_within_one_percent_of_rank(spark, folder):
    totals = collections.defaultdict(list)
    for month, total in _duck(
        "SELECT CAST(date_trunc('month', p.purchase_timestamp) AS DATE), SUM(op.price) "
        "FROM order_products op JOIN purchases p ON p.id = op.order_id GROUP BY op.order_id, 1", folder):
        totals[month].append(float(total))
    got = {r.month: r for r in jobs.approx_order_value_quantiles(spark, folder).collect()}
    assert set(got) == set(totals)
    for month, values in totals.items():
        values.sort()
        n = len(values)
        assert got[month].orders == n
        for q, v in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_stratified_sample_sizes(spark, folder):
    per_state = collections.Counter(s for (s,) in _duck(
        "SELECT c.state FROM purchases p JOIN customers c ON c.id = p.customer_id", folder))
    sample = jobs.sample_orders_by_state(spark, folder, 0.01, 7)
    rows = sample.collect()
    assert len({r.order_id for r in rows}) == len(rows)
    got = collections.Counter(r.state for r in rows)
    for state, n in per_state.items():
        f = 0.01 * n
        assert f - 3 * math.sqrt(f) - 1 <= got.get(state, 0) <= f + 3 * math.sqrt(f) + 1
    again = {r.order_id for r in jobs.sample_orders_by_state(spark, folder, 0.01, 7).collect()}
    assert again == {r.order_id for r in rows}
