"""Token files against the tokenizer itself; texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from feira.llm import tokens


def made_up():
    rng = random.Random(3)
    parts = ["word", "Word.", "don't", " ", "  ", "\n", "\n\n", "\t", "é", "ß,", " ", " ", "日本語", "😀", "<|endoftext|>", "12345", "a" * 500, "\0", "\r\n", "\x1c"]
    texts = [None, "", " ", "\n", "a ", " a", "a  ", "x" * 20000, "one two\nthree"]
    for _ in range(300):
        texts.append("".join(rng.choice(parts) + rng.choice([" ", "", "\n", " "]) for _ in range(rng.randrange(30))))
        texts.append(" ".join(rng.choice(["plain", "words", "only."]) for _ in range(rng.randrange(1, 30))))
    return texts


def test_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    texts = made_up()
    plain = Tokenizer.from_file(tokens.tokenizer_file())
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (6, "second row of an id", "x")]
    random.Random(4).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(7)
    folder = str(tmp_path / "tokens")
    tokens.write_tokens(docs, folder)
    expected = {}
    for doc, text, _ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        expected.setdefault(doc, []).append((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    got = tokens.token_positions(spark, folder).collect()
    found, at = {}, 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
        found.setdefault(r.doc_id, []).append((r.n_tokens, r.ids_crc32))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    ids = [r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])


def test_files_can_be_read_in_part(spark, tmp_path):
    docs = spark.range(20000).selectExpr("id as doc_id", "repeat(concat('w', id, ' '), 20) as text")
    tokens.write_tokens(docs.coalesce(1), str(tmp_path / "t"), row_group_bytes=1 << 20, page_bytes=16 << 10)
    files = [f for f in os.listdir(tmp_path / "t") if f.endswith(".parquet")]
    meta = pq.ParquetFile(tmp_path / "t" / files[0]).metadata
    column = meta.row_group(0).column(2)
    assert column.has_column_index and column.has_offset_index and column.has_dictionary_page
    plan = tokens.read_tokens(spark, str(tmp_path / "t")).where("doc_id between 5 and 9").select("n_tokens")
    assert "tokens:array" not in plan._jdf.queryExecution().toString().split("Physical Plan")[-1]
    assert plan.count() == 5


def test_empty_table(spark):
    assert tokens.tokenized(spark.createDataFrame([], "doc_id long, text string")).collect() == []
