"""Leaked passages against a plain search for every window; items and documents are made up for the tests."""

import hashlib
import random
import re

import pytest

from feira.llm import decontamination


def plain_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_leaks(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else ()
        for i in range(len(words)):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()


def made_up():
    rng = random.Random(1)
    pool = ["ab", "Cd", "é", "x1", "The", "über", "z"]
    items = [(i, rng.choice([" ", "--", "\n"]).join(rng.choices(pool, k=rng.choice([2, 3, 9, 10, 11, 25])))) for i in range(30)]
    items += [(100, None), (101, ""), (102, "..."), (103, "solo"), (3, "repeated id with nine words or a few less")]
    texts = [None, "", "!", "solo", "not solo here", items[3][1], items[4][1] * 2]
    for _ in range(60):
        words = rng.choices(pool + ["foreign"], k=rng.randrange(60))
        words[20:20] = [rng.choice(items[:30])[1]]
        texts.append(" ".join(words))
    return items, texts


@pytest.mark.parametrize("max_words", [2_000_000, 60])
@pytest.mark.parametrize("short", [True, False])
def test_leaks_match_plain_search(spark, max_words, short):
    items, texts = made_up()
    items = items if short else [i for i in items if len(plain_words(i[1])) >= 10]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.leaked_passages(docs, bench, max_words=max_words).collect()
    got = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), len(r["items"]), decontamination.digest_of(r["items"])) for r in rows}
    assert got == {i: plain_leaks(t, items) for i, t in enumerate(texts)}


def test_decontaminated_documents_hold_no_window(spark):
    items, texts = made_up()
    items = [i for i in items if len(plain_words(i[1])) >= 10]
    texts.append("Some words before. " + "filler " * 40 + items[0][1] + " and, after it: the End.")
    docs = spark.createDataFrame([(i, t, len(t or ""), "m") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, spans string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    out = {r.doc_id: r for r in decontamination.decontaminate(docs, bench).collect()}
    for i, text in enumerate(texts):
        n, hit, *_ = plain_leaks(text, items)
        if hit == 0:
            assert out[i].text == text
        elif hit > n / 2:
            assert i not in out
        elif i in out:
            assert plain_leaks(out[i].text, items)[1] == 0 and out[i].n_chars == len(out[i].text)
    assert out[len(texts) - 1].text == "Some words before. " + "filler " * 40 + " and, after it: the End."


def test_divided_items_cut_and_judge_alike(spark):
    items, texts = made_up()
    items = [i for i in items if len(plain_words(i[1])) >= 10]
    one, two = " ".join(f"one{i}" for i in range(12)), " ".join(f"two{i}" for i in range(12))
    items += [(200, one), (201, two)]
    other = " ".join(f"other{i}" for i in range(16))
    texts += [f"{one} {other} {two}", f"{one} {other} {other} {two}"]  # 24 of 40 words leaked, and 24 of 56
    texts.append(f"{other} {other} " + " ".join(one.split()[:6]) + f" {two} " + " ".join(one.split()[6:]))  # a passage forms around the cut
    docs = spark.createDataFrame([(i, t, len(t or ""), "m") for i, t in enumerate(texts)], "doc_id long, text string, n_chars int, row string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    whole, divided = (decontamination.decontaminate(docs, bench, max_words=n) for n in (2_000_000, 12))
    assert divided.schema.simpleString() == whole.schema.simpleString()
    got = {r.doc_id: tuple(r) for r in divided.collect()}
    assert got == {r.doc_id: tuple(r) for r in whole.collect()}
    assert len(texts) - 3 not in got and got[len(texts) - 2][1].split() == f"{other} {other}".split()
    assert got[len(texts) - 1][1].split() == f"{other} {other}".split()


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontamination.leaked_passages(docs, none).collect()] == [(1, 2, [], [])]
    assert decontamination.decontaminate(docs, none).collect() == docs.collect()
    assert decontamination.leaked_passages(docs.limit(0), none).collect() == []
