"""Exact copies against a plain dictionary of texts; all texts are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feira.llm.exact_copies import RadixTrie, exact_copies, larger, smaller


def expected(rows, keep):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    pick = {"smallest": min, "largest": max}[keep]
    out = []
    for doc_id, text in rows:
        ids = groups[text or ""]
        known = [i for i in ids if i is not None]
        out.append((doc_id, pick(known) if known else None, len(ids), hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_copies_match_a_dictionary_of_texts(spark, keep):
    rng = random.Random(3)
    texts = [None, "", " ", "a", "A", "ação", "long " * 5000, "long " * 5000 + "x"] + [f"text {i % 40}" for i in range(80)]
    rows = [(i, rng.choice(texts)) for i in range(600)] + [(1000 + i, "everywhere") for i in range(400)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("mine")).withColumn("row", F.lit(1)).repartition(7)
    got = exact_copies(docs, keep, trie_bytes=20_000).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == expected(rows, keep)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_one_row_stays_where_ids_repeat_or_lack(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (1, "b"), (None, "c"), (None, "c"), (None, "a"), (None, None), (5, "")]
    got = exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    kept = defaultdict(int)
    for r in got:
        kept[r.text_sha256] += r.kept
    assert len(kept) == 4 and set(kept.values()) == {1}
    assert {(r.keep_id, r.group_size) for r in got} == {(1, 4), (1, 1), (None, 2), (5, 2)}


def test_no_documents(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id string, text string")).collect() == []


def test_trie_holds_strings_that_share_beginnings():
    rng = random.Random(5)
    keys = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(12))) for _ in range(3000)]
    for choose, pick in ((smaller, min), (larger, max)):
        trie, want = RadixTrie(choose), defaultdict(list)
        for i, key in enumerate(keys):
            trie.add(key, i)
            want[key].append(i)
        gone = list(trie.give_up(b"abab"))
        assert gone and not any(key.startswith(b"abab") for key, *_ in gone)
        assert sorted(gone + list(trie.give_up())) == sorted((k, pick(v), len(v)) for k, v in want.items())
        assert not list(trie.give_up())
