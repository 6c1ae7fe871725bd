"""Collocations against plain counts of all phrases; all texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feira.llm.collocations import _scores, collocations, count_phrases, frequent_phrases, phrase_slots

LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain_counts(rows, longest=5):
    counts, words_in = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_in[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts, words_in


def plain_collocations(rows, top, least):
    counts, words_in = plain_counts(rows)
    out = []
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if a >= least and len(p) > 1}
        hidden = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and seen[p[i:j]] <= a}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in hidden:
                score, cut = min((1000 * a * words_in[lang] // (seen[phrase[:k]] * seen[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), seen[phrase[:cut]], seen[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words_in[lang], -score))
    return sorted(out)


def made_texts(seed, n):
    rng = random.Random(seed)
    common = ["New York", "on the other hand", "the", "of", "größe", "Été", "state of the art work", "a a", "rare-%d"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "!? ", "\r\n", " \x0b"]
    rows = []
    for _ in range(n):
        text = "".join((w % rng.randrange(999) if "%" in w else w) + rng.choice(ends) for w in rng.choices(common, k=rng.randrange(30)))
        rows.append((rng.choice(["en", "en", "en", "de", None]), rng.choice(["", " ", "."]) + text))
    return rows + [("en", None), (None, ""), ("xx", "only once here"), ("en", "a " * 4000)]


@pytest.mark.parametrize("shards,slots", [(4, 1 << 22), (3, 8), (1, 1 << 22)])
def test_counts_are_exact_even_where_all_phrases_share_slots(spark, shards, slots):
    rows = made_texts(1, 400)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    got = {(r.lang, r.phrase): r["count"] for r in frequent_phrases(docs, 30, 5, shards, slots).collect()}
    counts, words_in = plain_counts(rows)
    want = {(lang, " ".join(p)): a for lang, seen in counts.items() for p, a in seen.items() if a >= 30}
    assert got == want | {(lang, ""): n for lang, n in words_in.items() if n}


def test_phrases_are_settled_once_their_own_cycle_is_over():
    joined = np.zeros(1 << 16, np.uint16)
    joined[phrase_slots(["en\ta", "en\tb", "en\tc"], len(joined))] = [1, 1, 2]
    found = count_phrases(pa.array(["en"]), pa.array(["a b. b c. a b. c d"]), joined, step=2, shards=2, longest=5)
    rows = [tuple(row.values()) for batch in found for row in batch.to_pylist()]
    # "a b" was counted in step 1 too, "b c" still has a step to go.
    assert sorted(rows) == [("en\ta b", 2, 2), ("en\tb c", 1, 3)]


@pytest.mark.parametrize("shards", [2, 3])
def test_null_empty_and_repeated_rows(spark, shards):
    rows = made_texts(3, 100) * 3 + [(None, None), ("en", ""), (None, "a a. A a"), ("", "a a a")] * 20
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = {(r.lang, r.phrase): r["count"] for r in frequent_phrases(docs, 20, 5, shards).where("lang <> ''").collect()}
    counts, words_in = plain_counts([(lang, text) for lang, text in rows if lang != ""])
    want = {(lang, " ".join(p)): a for lang, seen in counts.items() for p, a in seen.items() if a >= 20}
    assert got == want | {(lang, ""): n for lang, n in words_in.items() if n}


def test_ranks_match_plain_counts(spark):
    rows = made_texts(2, 500)
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit("x")).withColumn("shard", F.lit(9))
    got = sorted(tuple(r) for r in collocations(docs, top=12, least=20).collect())
    assert got == plain_collocations(rows, 12, 20)
    assert {r[0] for r in got} == {"en", "de", "und"}


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 3_000_000_000_007
    rows = [("en", "", 0, 10 * big), ("en", "x", 1, big), ("en", "y", 1, big - 2), ("en", "x y", 2, big - 5)]
    got = _scores(spark.createDataFrame(rows, "lang string, phrase string, words int, count long")).first()
    assert got.score == 1000 * (big - 5) * 10 * big // (big * (big - 2)) and (got.l, got.r) == (big, big - 2)
