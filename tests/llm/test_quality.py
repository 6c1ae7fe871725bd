"""Quality scores on held-out documents; all texts and labels are made up for the tests."""

import random
import zlib

import numpy as np

from feira.llm import quality


def corpus(n=600):
    rng = random.Random(2)
    good, bad = ["river", "of", "stone", "the", "walks", "home"], ["CLICK", "$$$", "win!!", "|", "now"]
    rows = []
    for i in range(n):
        label = i % 3 != 0
        pool = good if label else bad
        rows.append((i, " ".join(rng.choices(pool + ["a", "to"], k=rng.randrange(5, 80))), int(label)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(9000, None, "x"), (9001, "", "x"), (9001, "", "x"), (None, "the river", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q, 0) for i, _, q in rows] + [(1, None, 0), (1, 1, 0)], "doc_id long, quality int, toxic int")
    got = quality.quality_scores(docs, labels).collect()
    assert len(got) == len(rows) + 4 and all(0 <= r.score <= 1 for r in got)
    score = {r.doc_id: r.score for r in got}
    held = [(score[i] >= 0.3) == q for i, _, q in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert len(held) > 50 and np.mean(held) > 0.97
    assert quality.keep_good(docs, labels).columns == docs.columns
    assert {r.doc_id for r in quality.keep_good(docs, labels).collect()} == {r.doc_id for r in got if r.score >= 0.3}


def test_held_out_labels_change_no_score(spark):
    rows = corpus(200)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    scores = []
    for flip in (0, 1):
        labels = [(i, q ^ (flip if zlib.crc32(str(i).encode()) % 5 == 0 else 0)) for i, _, q in rows]
        scores.append(sorted(quality.quality_scores(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()))
    assert scores[0] == scores[1]


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [tuple(r) for r in quality.quality_scores(docs, none).collect()] == [(1, 0.5)]
    assert quality.quality_scores(docs.limit(0), none).collect() == []
