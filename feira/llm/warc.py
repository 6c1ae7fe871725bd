"""Web archives (WARC 1.1) in seekable Zstandard files.

Pages are grouped into archives by ranges of their ids. Inside an archive, records are gathered into frames that
decompress on their own. Two skippable frames follow, which ordinary Zstandard readers pass over: one maps record
ids to their frame and their place in it, and the last is the seek table of the Zstandard seekable format. So one
record is read by decompressing one frame.

Pages with the same content are stored once: the one with the smallest id is a response, the others are revisit
records that refer to it.

Archives are written by Spark's text writer, a file for each row, because that one commits whole files on any file
system that Spark reaches, and a lost or repeated task leaves no half archive. The line separator it adds after the
row is the magic number that ends every seekable file.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.session import run_folder

SEEK_TABLE, RECORD_INDEX = 0x184D2A5E, 0x184D2A5D  # magic numbers of skippable frames
SEEKABLE = struct.pack("<I", 0x8F92EAB1)  # the last four bytes of a seekable file
ID_PREFIX = "urn:page:"
DATE = "2000-01-01T00:00:00Z"
RECORD = "page_id {kind}, payload_bytes long, payload_digest string, record_type string, refers_to {kind}, url string, payload binary"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that refers to the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{ID_PREFIX}{page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="".join(map(chr, range(33, 127)))))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parsed(data: memoryview) -> dict:
    """Fields and payload of the record that ``data`` holds."""
    whole = bytes(data)
    end = whole.index(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in whole[:end].decode().split("\r\n")[1:])
    http_end = whole.index(b"\r\n\r\n", end + 4)
    http, payload = whole[end + 4 : http_end], whole[http_end + 4 : end + 4 + int(fields["Content-Length"])]
    number = lambda name: int(fields[name][1 + len(ID_PREFIX) : -1]) if name in fields else None
    return {
        "page_id": number("WARC-Record-ID"), "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": fields["WARC-Payload-Digest"][5:],
        "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "url": fields.get("WARC-Target-URI"), "payload": payload}


class Archive:
    """An archive being built; frames are closed once they hold ``frame_bytes``."""

    def __init__(self, frame_bytes: int):
        self.frame_bytes, self.packer = frame_bytes, zstandard.ZstdCompressor(level=3)
        self.out, self.sizes, self.index, self.frame, self.size = [], [], [], bytearray(), 0

    def add(self, page_id: int, data: bytes) -> None:
        self.index.append((page_id, len(self.sizes), len(self.frame), len(data)))
        self.frame += data
        self.size += len(data)
        if len(self.frame) >= self.frame_bytes:
            self._close()

    def _close(self) -> None:
        packed = self.packer.compress(bytes(self.frame))
        self.out.append(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.frame = bytearray()

    def finished(self) -> bytes:
        """All frames, the record index and the seek table but for its last four bytes."""
        if self.frame:
            self._close()
        index = b"".join(struct.pack("<qIQQ", *entry) for entry in self.index)
        packed = self.packer.compress(index)
        self.out.append(struct.pack("<II", RECORD_INDEX, len(packed)) + packed)
        frames = [*self.sizes, (len(packed) + 8, 0)]
        table = b"".join(struct.pack("<II", *entry) for entry in frames)
        return b"".join([*self.out, struct.pack("<II", SEEK_TABLE, len(table) + 9), table, struct.pack("<IB", len(frames), 0)])


class ArchiveReader:
    """Random access to the records of an archive by their id."""

    def __init__(self, data: bytes):
        frames, _, magic = struct.unpack("<IB4s", data[-9:])
        if magic != SEEKABLE:
            raise ValueError("not a seekable Zstandard file")
        self.data, self.starts, at = memoryview(data), [], 0
        for packed, _ in struct.iter_unpack("<II", data[-9 - 8 * frames : -9]):
            self.starts.append(at)
            at += packed
        self.starts.append(at)
        index = zstandard.ZstdDecompressor().decompress(data[self.starts[-2] + 8 : self.starts[-1]])
        self.places = {page: place for page, *place in struct.iter_unpack("<qIQQ", index)}
        self.order = list(struct.iter_unpack("<qIQQ", index))

    def frame(self, number: int) -> memoryview:
        return memoryview(zstandard.ZstdDecompressor().decompress(self.data[self.starts[number] : self.starts[number + 1]]))

    def read(self, page_id: int) -> dict:
        frame, at, size = self.places[page_id]
        return parsed(self.frame(frame)[at : at + size])

    def __iter__(self) -> Iterator[dict]:
        number, frame = -1, None
        for _, own, at, size in self.order:
            if own != number:
                number, frame = own, self.frame(own)
            yield parsed(frame[at : at + size])


def write_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0, archive_bytes: int = 16 << 20, frame_bytes: int = 256 << 10, date: str = DATE,
) -> None:
    """Write ``pages`` (page_id, url, html) to seekable archives in the new folder ``folder``.

    Of pages with equal content of ``min_revisit_bytes`` or more, the one with the smallest id is a response and the
    others revisit it. Null content is empty. Rows that repeat a page_id each get a record; rows without page_id get none.
    Other columns are ignored. Archives hold about ``archive_bytes`` of records, or one larger record.
    """
    slim = pages.where("page_id is not null").select("page_id", F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    hashed = slim.select("page_id", F.sha1(F.col("html").cast("binary")).alias("sha1"), F.octet_length("html").alias("size"))
    first = hashed.where(F.col("size") >= min_revisit_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = hashed.join(first.where("n > 1"), "sha1").where("page_id > first").select("page_id", F.col("first").alias("refers_to")).distinct()
    ranged = slim.join(copies, "page_id", "left").repartitionByRange("page_id").sortWithinPartitions("page_id")

    def pack(batches):
        archive = Archive(frame_bytes)
        for batch in batches:
            for page, url, html, refers_to in zip(*[batch.column(i) for i in range(4)]):
                payload, number = html.as_buffer().to_pybytes(), page.as_py()
                archive.add(number, record(number, url.as_py(), payload, payload_digest(payload), refers_to.as_py(), date))
                if archive.size >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([archive.finished()], pa.binary())], ["archive"])
                    archive = Archive(frame_bytes)
        if archive.size:
            yield pa.RecordBatch.from_arrays([pa.array([archive.finished()], pa.binary())], ["archive"])

    archives = ranged.select("page_id", "url", F.col("html").cast("binary").alias("html"), "refers_to").mapInArrow(pack, "archive binary")
    writer = archives.select(F.col("archive").cast("string").alias("value")).write.option("maxRecordsPerFile", 1)
    writer.option("encoding", "ISO-8859-1").option("lineSep", SEEKABLE.decode("latin-1")).text(folder)


def read_archives(spark: SparkSession, folder: str, page_ids: list[int] | None = None) -> DataFrame:
    """Records of all archives in ``folder``, or those of ``page_ids``, for which only their frames are decompressed.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload``; a revisit has the length
    and digest of the full payload but no payload.
    """
    fields = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def unpack(batches):
        for batch in batches:
            for content in batch.column(0):
                reader = ArchiveReader(content.as_py())
                records = reader if page_ids is None else (reader.read(p) for p in page_ids if p in reader.places)
                held, size = [], 0
                for found in records:
                    held.append(found)
                    size += len(found["payload"])
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array([r[f] for r in held], k) for f, k in zip(fields, kinds)], fields)
                        held, size = [], 0
                yield pa.RecordBatch.from_arrays([pa.array([r[f] for r in held], k) for f, k in zip(fields, kinds)], fields)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(unpack, RECORD.format(kind="long"))


def archived(pages: DataFrame, **options) -> DataFrame:
    """Write the pages to a new folder of the shared checkpoint folder and read the archives back."""
    folder = run_folder(pages.sparkSession, "archives")
    write_archives(pages, folder, **options)
    return read_archives(pages.sparkSession, folder)
