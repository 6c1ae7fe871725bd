"""Counts after edits against counting the edited text anew; texts and edits are made up for the tests."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from feira.llm import tokens
from feira.llm.token_counts import edit_counted, edited_counts, read_counts, write_counted


def test_counts_follow_edits(spark):
    rng, plain = random.Random(12), Tokenizer.from_file(tokens.tokenizer_file())
    size = lambda text: len(plain.encode(text, add_special_tokens=False).ids)
    pool = ["word", "Word.", "don't", "é", "12", "x" * 30, "\n", "  ", "\t", " ", "日本"]
    texts = [None, "", "short"] + ["".join(rng.choice(pool) + rng.choice([" ", "", " "]) for _ in range(rng.randrange(1, 900))) for _ in range(120)]
    edits, expected = [], {}
    for doc, text in enumerate(texts):
        now, places = text or "", sorted(rng.sample(range(len(text or "") + 1), min(4, len(text or "") + 1)))
        own = [(a, min(b, a + rng.choice([0, 3, 400])), rng.choice(["", " new", "new  words\n", "'s", " "])) for a, b in zip(places[::2], places[1::2])]
        for start, end, new in reversed(own):
            now = now[:start] + new + now[end:]
        edits += [(doc, *e) for e in own]
        expected[doc] = (size(text or ""), size(now), len(now))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, new string")
    edits = spark.createDataFrame(edits + [(9999, 0, 1, "unknown")], "doc_id long, start long, end long, new string")
    got = edited_counts(docs, edits).collect()
    assert {r.doc_id: (r.n_tokens, r.edited_tokens, r.edited_chars) for r in got} == expected


def test_only_the_region_is_encoded_again(spark):
    docs = spark.createDataFrame([(1, "many words here " * 5000), (2, None)], "doc_id long, text string")
    edits = spark.createDataFrame([(1, 40000, 40010, "x"), (2, None, None, "put in"), (1, 5, 9, None)], "doc_id long, start long, end long, new string")
    got = {r.doc_id: r for r in edited_counts(docs, edits).collect()}
    assert got[1].encoded_again < 3000 and got[2].edited_tokens > 0
    assert edited_counts(docs.limit(0), edits).collect() == []


def test_leaves_use_the_word_memory():
    """A leaf begins with the space or line break before its first word; the tokenizer sees each word once."""
    words = tokens.Encoder(tokens.tokenizer_definition())
    plain = Tokenizer.from_file(tokens.tokenizer_file())
    asked, ids = [], words._ids
    words._ids = lambda text: asked.append(text) or ids(text)
    for leaf in (" one two three", "\nthree two one", " two\none", "one three"):
        assert np.frombuffer(words.encode(leaf), np.uint32).tolist() == plain.encode(leaf, add_special_tokens=False).ids
    assert sorted(asked) == sorted([" one", " two", " three", "three", "one"])


def test_stored_counts_follow_one_batch_of_edits_after_another(spark, tmp_path):
    rng, plain, path = random.Random(8), Tokenizer.from_file(tokens.tokenizer_file()), str(tmp_path / "counted")
    size = lambda text: len(plain.encode(text, add_special_tokens=False).ids)
    texts = {i: " ".join(rng.choice(["some", "plain", "words,", "été", "12\n"]) for _ in range(rng.randrange(600))) for i in range(60)} | {60: None}
    write_counted(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), path, parts_by_id=8)
    texts[60] = ""
    folders = lambda: {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("part=")}
    for docs in (range(0, 60, 7), [3, 60, 999], []):
        edits, before = [], folders()
        for i in docs:
            start = rng.randrange(len(texts.get(i, "")) + 1)
            edits.append((i, start, start + rng.randrange(40), rng.choice([None, "new words ", "x"])))
            if i in texts:
                texts[i] = texts[i][:start] + (edits[-1][3] or "") + texts[i][edits[-1][2]:]
        got = edit_counted(spark, path, spark.createDataFrame(edits, "doc_id long, start long, end long, new string"), parts_by_id=8).collect()
        assert {r.doc_id: r.n_tokens for r in got} == {i: size(texts[i]) for i in docs if i in texts}
        assert all(r.encoded_again < 2500 for r in got)
        assert {r.doc_id: r.n_tokens for r in read_counts(spark, path).collect()} == {i: size(t) for i, t in texts.items()}
        changed = {d for d, files in folders().items() if before[d] != files}
        assert len(changed) <= len(docs) and bool(changed) == bool(docs)
