"""Archives are read back whole and record by record; pages are made up for the tests."""

import base64
import glob
import hashlib
import io
from urllib.parse import quote

import zstandard

from feira.llm import warc


def made_up():
    rows = [(i, f"http://made.example/{i}", f"<p>{i}</p>" * (i % 40), "x") for i in range(300)]
    rows += [(1000 + i, "http://made.example/copy", "same é content", "x") for i in range(50)]
    return rows + [(2000, None, None, "x"), (2001, "bad\r\nurl ü", "", "x"), (2002, "u", "line\r\n\r\nbreaks\r\n", "x"), (2003, "u", "z" * 3_000_000, "x")]


def expected(rows, at_least=0):
    first, out = {}, []
    for page, _, html, _ in sorted(rows, key=lambda r: r[0]):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        refers_to = first.setdefault(payload, page) if len(payload) >= at_least else page
        kind, refers_to = ("response", None) if refers_to == page else ("revisit", refers_to)
        out.append((page, len(payload), digest, kind, refers_to, payload if kind == "response" else b""))
    return out


def test_archives_round_trip(spark, tmp_path):
    rows = made_up()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(5)
    for at_least in (0, 20):
        folder = str(tmp_path / f"a{at_least}")
        warc.write_archives(pages, folder, min_revisit_bytes=at_least, archive_bytes=20_000, frame_bytes=4_000)
        got = warc.read_archives(spark, folder)
        assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, bytes(r.payload)) for r in got.collect()) == expected(rows, at_least)
    some = warc.read_archives(spark, folder, [7, 2002, 999])
    assert sorted((r.page_id, bytes(r.payload)) for r in some.collect()) == [(7, b"<p>7</p>" * 7), (2002, b"line\r\n\r\nbreaks\r\n")]


def test_plain_readers_can_decompress_an_archive(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", "text " * 100) for i in range(40)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "a"), frame_bytes=2_000)
    data = b"".join(open(f, "rb").read() for f in sorted(glob.glob(str(tmp_path / "a/part-*"))))
    text = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\n") == 40 and text.endswith(b"\r\n\r\n")


def test_long_url(spark):
    url = "http://made.example/" + "ü" * 20_000  # 120,000 characters once it is percent-encoded
    pages = spark.createDataFrame([(1, url, "a"), (2, url, "a")], "page_id long, url string, html string")
    got = sorted((r.page_id, r.url, r.record_type, bytes(r.payload)) for r in warc.archived(pages).collect())
    assert got == [(1, quote(url, safe=":/"), "response", b"a"), (2, quote(url, safe=":/"), "revisit", b"")]


def test_repeated_rows_and_empty_table(spark):
    pages = spark.createDataFrame([(1, "u", "a"), (1, "u", "a"), (None, "u", "a"), (2, "u", "a")], "page_id long, url string, html string")
    got = sorted((r.page_id, r.record_type, r.refers_to) for r in warc.archived(pages).collect())
    assert got == [(1, "response", None), (1, "response", None), (2, "revisit", 1)]
    assert warc.archived(pages.limit(0)).collect() == []
