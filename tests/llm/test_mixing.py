"""Mixes of made-up sources: targets, permutations, and words taken against a plain count."""

from collections import Counter
from fractions import Fraction

import numpy as np

from feira.llm import mixing


def test_targets_stop_at_three_passes():
    got = mixing.targets({"b": 100, "a": 10, None: 1000, "c": 0})
    assert got["a"] == 30 and got["c"] == 0  # weights: a 5, b 2, c 1, null 5
    assert got["b"] + got[None] == 1080 and got["b"] == 300
    assert mixing.targets({"a": 80, "b": 80, "c": 80}) == {"a": Fraction(150), "b": Fraction(60), "c": Fraction(30)}
    assert mixing.targets({}) == {} and mixing.targets({"x": 0}) == {"x": 0}


def test_shards_draw_exact_totals():
    slots = [1000, 0, 37, 5000]
    rows = [mixing.shard_counts(s, 13, slots, seed=4) for s in range(13)]
    assert sum(here for _, here in rows).tolist() == slots
    total = np.zeros(4, int)
    for before, here in rows:
        assert (before == total).all() and abs(here.sum() - 6037 / 13) <= 1
        total += here
    assert len({tuple(here) for _, here in rows}) > 5


def test_draws_stay_random_beyond_a_billion_slots():
    slots = [3 * 10**12, 10**9, 7, 0]
    rows = [mixing.shard_counts(s, 64, slots, seed=4) for s in range(64)]
    counts = np.array([here for _, here in rows])
    assert counts.sum(axis=0).tolist() == slots and (counts >= 0).all()
    assert rows[9][1].tolist() == mixing.shard_counts(9, 64, slots, seed=4)[1].tolist()
    # Shares of the second source vary as draws without replacement do, by about 4,000 slots a shard.
    assert 2_000 < counts[:, 1].std() < 8_000


def test_large_draws_spread_like_small_ones(monkeypatch):
    rng = np.random.default_rng(1)
    exact = [mixing.drawn_slots(rng, 30_000, 70_000, 20_000) for _ in range(4000)]
    monkeypatch.setattr(mixing, "MOST_SLOTS", 10)
    near = [mixing.drawn_slots(rng, 30_000, 70_000, 20_000) for _ in range(4000)]
    assert abs(np.mean(exact) - np.mean(near)) < 5 and abs(np.std(exact) / np.std(near) - 1) < 0.08
    assert [mixing.drawn_slots(rng, 5, 20, take) for take in (0, 25)] == [0, 5]


def test_permutation_reaches_every_index_once():
    for n in (1, 2, 3, 16, 17, 1000):
        got = mixing.permuted(np.arange(n), n, (1, n))
        assert sorted(got.tolist()) == list(range(n))
    assert mixing.permuted(np.arange(1000), 1000, (1, 2)).tolist() != mixing.permuted(np.arange(1000), 1000, (1, 3)).tolist()


def made_up(spark):
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(i % 90)), ["big", "b", "c", None][0 if i % 3 else i % 4], i, "x") for i in range(900)]
    rows += [(5000, None, "b", 0, "x"), (5001, "", "only empty", 0, "x"), (5, "again under one id", "b", 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, target string")


def test_mix_takes_each_source_to_its_target(spark):
    docs = made_up(spark)
    rows = mixing.mix_report(docs, block_words=16, shard_slots=100).collect()
    assert len(rows) == docs.count()
    by_target = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        by_target.setdefault((r.target, r.source_size), []).append(r.taken)
    for (target, _), taken in by_target.items():
        assert abs(sum(taken) - target) <= 0.02 * target + 50
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_report(docs.repartition(5), block_words=16, shard_slots=100).collect()))


def test_mixed_documents_hold_the_words_taken(spark):
    docs = made_up(spark)
    taken = Counter()
    for r in mixing.mix_report(docs, block_words=16).collect():
        taken[r.doc_id] += r.taken
    mixed, got = mixing.mixed_documents(docs, block_words=16), Counter()
    assert mixed.columns == docs.columns
    texts = {r.doc_id: r.text for r in docs.where("doc_id <> 5").collect()}
    for r in mixed.collect():
        words = r.text.split()
        got[r.doc_id] += len(words)
        assert r.n_chars == len(r.text)
        assert r.doc_id == 5 or set(words) <= set(texts[r.doc_id].split())
    assert got == Counter({k: v for k, v in taken.items() if v})


def test_columns_may_have_any_name(spark):
    docs = made_up(spark).selectExpr("*", "doc_id as _row", "1 as _size", "'x' as _taken", "2 as row", "3 as size")
    mixed = mixing.mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    assert sorted(r.text for r in mixed.collect()) == sorted(r.text for r in mixing.mixed_documents(made_up(spark), block_words=16).collect())


def test_empty_table(spark):
    docs = made_up(spark).limit(0)
    assert mixing.mix_report(docs).collect() == [] and mixing.mixed_documents(docs).collect() == []
