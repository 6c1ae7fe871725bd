"""SimHash groups against all-pairs comparison; texts and fingerprints are made up for the tests."""

import random

import numpy as np
import pytest
import xxhash

from feira.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a, fa in prints.items():
            for b, fb in prints.items():
                if (fa ^ fb).bit_count() <= 4 and group[a] < group[b]:
                    group[b], changed = group[a], True
    return group


def test_fingerprint_of_odd_texts():
    for text in (None, "", " \n", "One", "one two THREE", "Straße über ÄÖ a b c d e", "a " * 70000, "x y\x1cz q r s"):
        assert simhash.fingerprint(text and text.encode()) == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(200)]
    texts = [None, "", "short", "Short"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=150)
        for _ in range(8):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(150)] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(i + 7, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i + 7: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert got == {doc: (prints[doc], group) for doc, group in plain_groups(prints).items()}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {group for _, group in got.values()}


@pytest.mark.parametrize("crowd", [4096, 3])
def test_links_connect_what_is_near(spark, crowd):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    prints = {0}
    for centre in centres.tolist():
        for _ in range(40):
            prints.add(centre ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)))
    prints = sorted(prints)
    frame = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
    links = [(r.a & (1 << 64) - 1, r.b & (1 << 64) - 1) for r in simhash.fingerprint_links(frame, crowd=crowd).collect()]
    group = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == plain_groups({p: p for p in prints})


def test_one_row_of_each_group_stays(spark):
    rows = [(4, "same words in all of these"), (4, "same words in all of these"), (None, "same words in all of these"), (9, "same words in all of these"),
            (None, "nobody named this other text"), (None, "nobody named this other text"), (5, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[4], rows[6]], key=str)


def test_large_groups_of_copies_are_spread_over_tasks(spark):
    """One fingerprint holds most rows; its rows stay where they are instead of meeting in one task."""
    prints = [7] * 900 + list(range(100, 200))
    marked = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long").repartition(6)
    named = spark.createDataFrame([(p, prints.count(p), p + 1) for p in set(prints)], "fingerprint long, rows long, component_id long")
    got = simhash.with_group(marked, named, shares=10)
    assert sorted(map(tuple, got.collect())) == [(i, p, p + 1) for i, p in enumerate(prints)]
    sizes = got.where("fingerprint = 7").rdd.glom().map(len).collect()
    assert max(sizes) < 300


def test_more_fingerprints_make_finer_cells():
    sizes = [simhash.agreeing_blocks(10**n, 4, 4096) for n in (0, 6, 8, 10, 12)]
    assert sizes[:3] == [3, 3, 3] and sizes == sorted(sizes) and sizes[-1] > 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []
    assert simhash.drop_near_duplicates(docs).collect() == []
