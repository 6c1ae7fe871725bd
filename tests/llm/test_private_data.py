"""Certain spans against the plain patterns; all addresses and numbers are made up for the tests."""

import random
import re
import time

from pyspark.sql import functions as F

from feira.llm import private_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return sorted(out)


def made_up():
    rng = random.Random(6)
    parts = ["a.b@c.d", "x@y", "@", "é", "😀", "1.2.3.4", "256.1.1.1", "0001.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+12", "a@b@c.de%f@g.h",
             " ", ".", "-", "word", "\n", "7", "+", "Call", "99999999999999.1.1.1"]
    texts = [None, "", "4" * 30_000, "a" * 30_000 + "@", "1 " * 9000]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(500)]
    return texts


def test_certain_spans_match_plain_patterns(spark):
    texts = made_up()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = private_data.private_spans(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert sorted((s.kind, s.start, s.end) for s in r.certain) == plain_spans(texts[r.doc_id]), texts[r.doc_id][:300]
        assert {tuple(s) for s in r.certain} <= {tuple(s) for s in r.spans}


def test_check_digit_decides_for_cards_with_other_separators(spark):
    rng = random.Random(7)
    numbers = ["".join(rng.choices("0123456789", k=15)) for _ in range(150)]
    numbers = [n + next(d for d in "0123456789" if luhn(n + d) == (i % 2 == 0)) for i, n in enumerate(numbers)]
    texts = [f"Paid by card {n}, thanks." for n in numbers]  # both outcomes to learn from
    parted = [f"Paid by card {mark.join(n[i : i + 4] for i in range(0, 16, 4))}, thanks." for n, mark in zip(numbers[:30], "../__/" * 5)]
    docs = spark.createDataFrame(list(enumerate(texts + parted)), "doc_id long, text string")
    got = {r.doc_id: r for r in private_data.private_spans(docs).collect()}
    for i in range(len(parted)):
        r = got[len(texts) + i]
        assert [tuple(s) for s in r.spans if s.kind == "card"] == [("card", 13, 32)] * (i % 2 == 0) and not r.certain


def test_nothing_in_clean_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Clean prose, 12 apples and 3.5 pears in 2018."), (1, None)], "doc_id long, text string")
    assert [tuple(r) for r in private_data.private_spans(docs).collect()] == [(1, [], []), (1, [], [])]
    assert private_data.private_spans(docs.limit(0)).collect() == []


def test_forest_judges_numbers_and_addresses_without_a_check(spark):
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    texts = []
    for _ in range(120):  # what the corpus teaches: certain spans, dates, stock numbers and times of day
        texts += [f"Please call +1 ({digits(3)}) {digits(3)}-{digits(4)} today.", f"Tel. +1 {digits(3)}-{digits(3)}-{digits(4)}, ask for me.",
                  f"Noted on {rng.randrange(1990, 2020)}-{rng.randrange(10, 13)}-{rng.randrange(10, 29)} by us.", f"There are {digits(3)}-{digits(3)}-{digits(4)} parts in stock.",
                  f"You can contact person{digits(2)}@mail{digits(1)}.example.com about it.", f"The lot sold at {digits(1)}.{digits(2)} then."]
    asked = {
        "Please call (555) 010-1234 today.": ("phone", "(555) 010-1234"), "Tel. 555-010-7788, ask for me.": ("phone", "555-010-7788"),
        "There are 100-200-3000 parts in stock.": None, "Noted on 2017-10-20 by us.": None,
        "You can contact person77 [at] mail4.example.com about it.": ("email", "person77 [at] mail4.example.com"), "The lot sold (at) 5.30 then.": None}
    docs = spark.createDataFrame(list(enumerate(texts + list(asked))), "doc_id long, text string")
    got = {r.doc_id: r for r in private_data.private_spans(docs).collect()}
    for i, (text, wanted) in enumerate(asked.items()):
        r = got[len(texts) + i]
        assert [(s.kind, text[s.start : s.end]) for s in r.spans] == [wanted] * (wanted is not None) and not r.certain, text


def test_every_example_is_learnt_from(spark):
    prose = spark.range(21_000).select(
        F.col("id").alias("row"), F.lit("prose").alias("kind"), F.lit(5).alias("start"), F.lit(False).alias("strict"), F.lit(False).alias("valid"),
        F.lit("sold at 5.30").alias("match"), F.lit("").alias("before"), F.lit("").alias("after"))
    assert private_data.examples_of(prose).count() == 21_000


def test_time_follows_the_length_of_a_text_full_of_numbers(spark):
    docs = spark.createDataFrame([(1, "+1 555 010 1234 x, " * 100_000 + "4 y " * 100_000)], "doc_id long, text string")
    start = time.monotonic()
    (r,) = private_data.private_spans(docs).select(F.size("certain").alias("n"), F.col("certain")[99_999].alias("last")).collect()
    assert (r.n, r["last"].start) == (100_000, 99_999 * 19)
    assert time.monotonic() - start < 60


def test_redaction_replaces_spans_and_nothing_else(spark):
    rng, rows = random.Random(9), []
    for i in range(60):
        text = "".join(rng.choices("ab é😀\n", k=rng.choice([0, 5, 40, 3000])))
        spans = []
        for _ in range(rng.randrange(6) if text else 0):
            start = rng.randrange(len(text))
            spans.append((start, rng.randrange(start + 1, min(len(text), start + 9) + 1), rng.choice(private_data.KINDS)))
        rows.append((i, text, spans))
    rows.append((60, None, []))
    docs = spark.createDataFrame(rows, "doc_id int, text string, spans array<struct<start:int,end:int,kind:string>>")
    got = {r.doc_id: r.out for r in docs.select("doc_id", private_data.redacted(F.col("text"), F.col("spans"), block=16).alias("out")).collect()}
    for i, text, spans in rows:
        out, at = "", 0
        for start, end, kind in sorted(spans):
            if start >= at:
                out += text[at:start] + f"<{kind}>"
            at = max(at, end)
        assert got[i] == (None if text is None else out + text[at:])
