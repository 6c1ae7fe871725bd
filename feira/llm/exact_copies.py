"""Exact copies of documents, told apart by their full text.

Every text belongs to the owner of its length and content hash. An owner inserts the whole byte strings into a compressed radix
trie whose end nodes hold the identifier to keep and the number of rows seen, so texts that merely share a hash stay apart.
Tasks that read documents first merge their own copies in such a trie, and hand on one text for each; a text that a third of all
rows share therefore reaches its owner once a task.

Memory stays bounded by giving up subtrees. Owners see their texts in order of length and hash, so all subtrees beside the current
one are complete and can be written out whenever the trie has grown too large. Reading tasks hand on what they have and begin anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.session import run_folder

TRIE_BYTES = 32 << 20
PREFIX = 16
#: A text that more than one row in so many holds counts as common; fewer texts than this can be.
COMMON = 1000


class Node:
    """Bytes on the edge to this node, its children by first byte, and the identifier and row count of a string ending here."""

    __slots__ = ("label", "children", "best", "rows")

    def __init__(self, label: bytes):
        self.label, self.children, self.best, self.rows = label, {}, None, 0


def shared_length(label: bytes, key: bytes, at: int) -> int:
    """How many bytes ``label`` has in common with ``key`` from ``at`` on, by halving."""
    low, high = 0, min(len(label), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == key[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Byte strings with the identifier to keep of each (``choose`` picks one of two) and the number of rows inserted."""

    def __init__(self, choose: Callable):
        self.root, self.choose, self.bytes = Node(b""), choose, 0

    def add(self, key: bytes, best, rows: int = 1) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = Node(key[at:])
                self.bytes += len(child.label) + 200  # about what a node takes besides its label
            elif not key.startswith(child.label, at):
                same = shared_length(child.label, key, at)
                fork = node.children[key[at]] = Node(child.label[:same])
                child.label = child.label[same:]
                fork.children[child.label[0]] = child
                self.bytes += 200
                child = fork
            node, at = child, at + len(child.label)
        node.best = best if not node.rows else self.choose(node.best, best)
        node.rows += rows

    def give_up(self, current: bytes = b"") -> Iterator[tuple[bytes, object, int]]:
        """Take out the subtrees beside the path to ``current``, string by string; whatever begins with it stays. Without it, all go."""
        node, path = self.root, b""
        while current.startswith(path) and len(path) < len(current):
            onward = node.children.get(current[len(path)])
            for child in [c for c in node.children.values() if c is not onward]:
                del node.children[child.label[0]]
                yield from self._strings(child, path)
            if onward is None:
                break
            node, path = onward, path + onward.label
        if not current:
            yield from self._strings(self.root, b"")
            self.root = Node(b"")
        self.bytes = sum(len(key) + 200 for key, *_ in self._strings(self.root, b""))

    def _strings(self, top: Node, path: bytes) -> Iterator[tuple[bytes, object, int]]:
        ahead = [(top, path)]
        while ahead:
            node, path = ahead.pop()
            path += node.label
            if node.rows:
                yield path, node.best, node.rows
            ahead.extend((child, path) for child in node.children.values())


def smaller(a, b):
    """The smaller of two identifiers; null only where both are."""
    return b if a is None else a if b is None else min(a, b)


def larger(a, b):
    """The larger of two identifiers; null only where both are."""
    return b if a is None else a if b is None else max(a, b)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Rows that begin with a byte string as record batches of about ``size`` bytes."""
    held, held_bytes = [], 0
    for row in rows:
        held.append(row)
        held_bytes += len(row[0]) + 100
        if held_bytes > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, held_bytes = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def text_groups(docs: DataFrame, keep: str = "smallest", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``digest, keep_id, group_size`` of every distinct text: its SHA-256, the identifier to keep and its number of rows."""
    choose = {"smallest": smaller, "largest": larger}[keep]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    slim = docs.select(text.cast("binary").alias("text"), F.col("doc_id").alias("best"), F.xxhash64(text).alias("hash"))
    id_type = slim.schema["best"].dataType

    def merge(batches):
        """One row for each text of this task, or several if the trie had to give up subtrees in between."""
        trie, schema = RadixTrie(choose), None
        for batch in batches:
            schema = schema or pa.schema([("text", pa.binary()), ("hash", pa.int64()), ("best", batch.column(1).type), ("rows", pa.int64())])
            hand_on = lambda: ((key[PREFIX:], int.from_bytes(key[8:PREFIX], signed=True), best, rows) for key, best, rows in trie.give_up())
            for value, best, code in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                value = value.as_py()
                trie.add(len(value).to_bytes(8) + code.to_bytes(8, signed=True) + value, best)
                if trie.bytes > trie_bytes:
                    yield from _in_batches(hand_on(), schema)
        if schema:
            yield from _in_batches(hand_on(), schema)

    def own(batches):
        """One row for each distinct text; all rows of one length and hash arrive together."""
        trie, schema = RadixTrie(choose), None
        finish = lambda current=b"": ((hashlib.sha256(memoryview(key)[PREFIX:]).digest(), best, rows) for key, best, rows in trie.give_up(current))
        for batch in batches:
            schema = schema or pa.schema([("digest", pa.binary()), ("keep_id", batch.column(2).type), ("group_size", pa.int64())])
            for value, code, best, rows in zip(batch.column(0), *(batch.column(i).to_pylist() for i in (1, 2, 3))):
                value = value.as_py()
                prefix = len(value).to_bytes(8) + code.to_bytes(8, signed=True)
                if trie.bytes > trie_bytes:
                    yield from _in_batches(finish(prefix), schema)
                trie.add(prefix + value, best, rows)
        if schema:
            yield from _in_batches(finish(), schema)

    merged = slim.mapInArrow(merge, T.StructType().add("text", "binary").add("hash", "long").add("best", id_type).add("rows", "long"))
    size = F.octet_length("text")
    owned = merged.repartition(size, "hash").sortWithinPartitions(size, "hash")
    return owned.mapInArrow(own, T.StructType().add("digest", "binary").add("keep_id", id_type).add("group_size", "long"))


def exact_copies(docs: DataFrame, keep: str = "smallest", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """For every document the row of its text that stays: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if all their bytes are; null counts as empty. Of equal texts the row with the ``keep`` ("smallest" or
    "largest") doc_id stays, null only if no row has an id. Where several rows hold both that id and that text, exactly one of them is
    ``kept``. An empty table gives no rows; other columns are ignored.

    Documents find their group by SHA-256. Texts common enough to crowd a task are few, so these are looked up in a broadcast of
    fewer than ``COMMON`` rows and the rest in a join.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "exact_copies")
    text_groups(docs, keep, trie_bytes).write.parquet(f"{folder}/groups")
    digest = F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"), 256))
    # Row numbers hold only once they are written.
    docs.select("doc_id", digest.alias("digest"), F.monotonically_increasing_id().alias("row")).write.parquet(f"{folder}/rows")
    groups, rows = spark.read.parquet(f"{folder}/groups"), spark.read.parquet(f"{folder}/rows")

    total = groups.agg(F.coalesce(F.sum("group_size"), F.lit(0))).first()[0]
    common = groups.where(F.col("group_size") * COMMON > total)
    common = F.broadcast(common.select("digest", F.struct("keep_id", "group_size").alias("common")))
    rare = groups.where(F.col("group_size") * COMMON <= total)
    rare = rare.select(F.col("digest").alias("rare_digest"), F.struct("keep_id", "group_size").alias("rare"))
    found = rows.join(common, "digest", "left")
    # Rows that have their group already are dealt out by their number and meet nothing.
    wanted = F.when(F.col("common").isNull(), F.col("digest")).otherwise(F.unhex(F.hex("row")))
    found = found.join(rare, wanted == F.col("rare_digest"), "left").withColumn("group", F.coalesce("common", "rare"))

    repeated = rows.groupBy(F.col("digest").alias("same_digest"), F.col("doc_id").alias("same_id")).agg(
        F.min("row").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    found = found.join(repeated, (F.col("digest") == F.col("same_digest")) & F.col("doc_id").eqNullSafe(F.col("same_id")), "left")
    kept = F.col("doc_id").eqNullSafe(F.col("group.keep_id")) & F.coalesce(F.col("row") == F.col("first"), F.lit(True))
    return found.select("doc_id", "group.keep_id", "group.group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
