"""Runs against a plain search over all periods; all texts are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from feira.llm.periodic_runs import periodic_runs, run_report, runs_of, text_runs


def plain_runs(words, least):
    """Every longest stretch with equal words one period apart, unless a smaller period explains it."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for at in range(len(words) - period + 1):
            same = at < len(words) - period and words[at] == words[at + period]
            if same and start is None:
                start = at
            elif not same and start is not None:
                size = at + period - start
                if size >= 2 * period and size >= least:
                    found.setdefault((start, size), period)
                start = None
    return sorted((start, size, period) for (start, size), period in found.items())


def test_runs_match_a_plain_search():
    rng = random.Random(11)
    for trial in range(1500):
        words = [rng.choice("abc"[: rng.choice((1, 2, 3))]) for _ in range(rng.randrange(60))]
        if trial % 3 == 0:  # whole phrases that repeat
            phrase = [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 9))]
            words[len(words) // 2 : len(words) // 2] = phrase * rng.randrange(5) + phrase[: rng.randrange(len(phrase))]
        for least in (2, 5, 12):
            assert runs_of(words, least) == plain_runs(words, least), words
            assert text_runs(words, least) == plain_runs(words, least), words


def test_documents_keep_one_period_of_each_run(spark):
    line = "one two three four five"
    rows = [(1, f"start {line} {line}\n{line} end"), (2, None), (3, ""), (4, "la " * 3000), (5, line), (5, line), (None, "x y " * 6 + "z"),
            (6, f"{line} " * 3 + "six seven " * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(0))
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    assert got == {
        1: ([(1, 15, 5)], f"start {line} end"), 2: ([], ""), 3: ([], ""), 4: ([(0, 3000, 1)], "la"), 5: ([], line), None: ([(0, 12, 2)], "x y z"),
        6: ([(0, 15, 5), (15, 18, 2)], f"{line} six seven")}
    report = {r.doc_id: r for r in run_report(docs).collect()}
    r = report[6]
    assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (2, 15, 18, 2, 9000)
    assert r.runs_sha256 == hashlib.sha256(b"0,15,5\n15,18,2\n").hexdigest()
    r = report[2]
    assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (0, None, None, None, None)
    assert r.runs_sha256 == r.collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_report(docs.limit(0)).collect() == []
