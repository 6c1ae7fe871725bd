"""Token counts of documents that follow edits without counting the whole text again.

The words of a text, each with the space before it, never share a token. They are gathered into leaves, and a segment
tree over the leaves holds how many characters and tokens lie below each node. An edit replaces a stretch of characters. The tree
finds the leaves it touches; with the leaf before and after them as context they are encoded again, and only the sums on the
way to the root change.

``write_counted`` stores the leaves of all documents beside their texts. Each batch of edits then loads the trees of the documents it
touches and encodes nothing else (``edit_counted``).
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.tokens import encoder, parts, tokenizer_definition
from feira.session import run_folder
from feira.sources.sinks import finish_swap, in_partitions, replace_folder_atomically, replace_partitions, touched_partitions

LEAF_CHARS = 256
#: A space or line break between two characters that are no white space; a cut before it parts no token.
CUT = re.compile(r"(?<=\S)[ \n](?=\S)")


def cut_points(text: str) -> list[int]:
    """Ends of leaves: the first safe cut after each ``LEAF_CHARS`` characters, and the end of the text."""
    ends, at = [], 0
    while (found := CUT.search(text, at + LEAF_CHARS)) is not None:
        at = found.start()
        ends.append(at)
    return [*ends, len(text)] if text else []


class CountTree:
    """Characters and tokens of a text's leaves, summed up in a segment tree."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.width = 1 << max(0, int(len(chars) - 1).bit_length())
        self.leaves = len(chars)
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width : self.width + len(chars)] = np.stack([chars, tokens], axis=1) if len(chars) else 0
        for node in range(self.width - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    @classmethod
    def of(cls, text: str, count) -> CountTree:
        ends = cut_points(text)
        starts = [0, *ends[:-1]]
        return cls(np.diff([0, *ends]), np.array([count(text[a:b]) for a, b in zip(starts, ends)], np.int64))

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if char - before >= self.sums[node, 0] and self.sums[node + 1, 0]:
                before += int(self.sums[node, 0])
                node += 1
        return node - self.width, before

    def edit(self, text: str, start: int, end: int, new: str, count) -> tuple[str, int]:
        """Replace characters ``start`` to ``end`` of ``text``; returns the text and how many characters were encoded again."""
        start, end = max(0, min(start, len(text))), max(0, min(end, len(text)))
        end = max(start, end)
        if not self.leaves:
            self.__init__(*_sums(CountTree.of(new, count)))
            return new, len(new)
        first, begin = self.leaf_at(start)
        last, _ = self.leaf_at(max(start, end - 1))
        if first:
            first -= 1
            begin -= int(self.sums[self.width + first, 0])
        last = min(last + 1, self.leaves - 1)
        old = int(self.sums[self.width + first : self.width + last + 1, 0].sum())
        region = text[begin:start] + new + text[end : begin + old]
        changed = text[:start] + new + text[end:]
        self._replace(first, last, region, count)
        return changed, len(region)

    def edit_all(self, text: str, edits: list[dict], count) -> tuple[str, int]:
        """Apply edits, last place first; returns the text and how many characters were encoded again."""
        again = 0
        for edit in edits:
            text, size = self.edit(text, edit["start"], edit["end"], edit["new"], count)
            again += size
        return text, again

    def _replace(self, first: int, last: int, region: str, count) -> None:
        part = CountTree.of(region, count)
        got = part.sums[part.width : part.width + part.leaves]
        if part.leaves <= last - first + 1:
            # Empty leaves at the end of the region keep the places of all others.
            for leaf in range(first, last + 1):
                self._set(leaf, got[leaf - first] if leaf - first < part.leaves else 0)
            return
        own = self.sums[self.width : self.width + self.leaves]
        self.__init__(*np.concatenate([own[:first], got, own[last + 1 :]]).T)

    def _set(self, leaf: int, sums) -> None:
        node = self.width + leaf
        change = sums - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2


def _sums(tree: CountTree) -> np.ndarray:
    return tree.sums[tree.width : tree.width + tree.leaves].T


def _changes(edits: DataFrame) -> DataFrame:
    """``doc_id, edits``: the edits of each document, last place first."""
    end = F.lit((1 << 31) - 1)
    change = F.struct(
        F.coalesce(F.col("start").cast("long"), end).alias("start"), F.coalesce(F.col("end").cast("long"), end).alias("end"),
        F.coalesce(F.col("new").cast("string"), F.lit("")).alias("new"))
    return edits.groupBy("doc_id").agg(F.sort_array(F.collect_list(change), asc=False).alias("edits"))


def edited_counts(docs: DataFrame, edits: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every text before and after its edits (doc_id, start, end, new).

    Edits of a document apply from its end to its start, so positions, in characters of the text as it was, stay right.
    Returns ``doc_id, n_tokens, edited_tokens, edited_chars, encoded_again``. Null and empty texts have no token and can be edited;
    an edit without a start or beyond the end of the text applies at the end; null ``new`` deletes. Documents without edits keep their count; edits
    of unknown documents do nothing; rows that repeat a doc_id are edited alike. Other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))
    slim = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(_changes(edits), "doc_id", "left")

    def follow(batches):
        with encoder(definition.value) as words:
            count = lambda text: len(words.encode(text)) // 4
            for batch in batches:
                rows = []
                for value, edits in zip(batch.column(1), batch.column(2)):
                    text = value.as_py() or ""
                    tree = CountTree.of(text, count)
                    before = tree.tokens
                    text, again = tree.edit_all(text, edits.as_py() or [], count)
                    rows.append((before, tree.tokens, len(text), again))
                columns = zip(*rows) if rows else ((),) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_tokens", "edited_tokens", "edited_chars", "encoded_again"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(follow, f"doc_id {kind}, n_tokens long, edited_tokens long, edited_chars long, encoded_again long")


LEAVES = "array<struct<chars: int, tokens: int>>"
PARTS = 256


def _leaf_lists(trees: list[CountTree]) -> pa.ListArray:
    sums = [tree.sums[tree.width : tree.width + tree.leaves] for tree in trees]
    chars, tokens = np.concatenate(sums or [np.zeros((0, 2), np.int64)]).T.astype(np.int32)
    ends = np.cumsum([0, *map(len, sums)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(chars), pa.array(tokens)], ["chars", "tokens"]))


def _part(parts: int) -> F.Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("part")


def write_counted(docs: DataFrame, path: str, tokenizer: str | None = None, parts_by_id: int = PARTS) -> DataFrame:
    """Store documents with the leaves of their count trees in ``path`` and return their counts: ``doc_id, n_tokens``.

    Null texts count as empty; other columns are left out. The table is laid out in ``parts_by_id`` parts by a hash of doc_id.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))

    def count_leaves(batches):
        with encoder(definition.value) as words:
            for batch in batches:
                for some in parts(batch):
                    trees = [CountTree.of(text, lambda t: len(words.encode(t)) // 4) for text in some.column(1).to_pylist()]
                    yield pa.RecordBatch.from_arrays([*some.columns, _leaf_lists(trees)], ["doc_id", "text", "part", "leaves"])

    slim = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), _part(parts_by_id))
    counted = slim.mapInArrow(count_leaves, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, text string, part int, leaves {LEAVES}")
    replace_folder_atomically(docs.sparkSession, counted.repartition("part"), path, partition_by="part")
    return read_counts(docs.sparkSession, path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, n_tokens`` of the documents stored in ``path``, summed from their leaves; no text is read.

    If a batch of edits stopped halfway, call ``finish_swap`` first. Reading never does so itself, since a batch may be running.
    """
    tokens = F.aggregate("leaves", F.lit(0).cast("long"), lambda n, leaf: n + leaf["tokens"])
    return spark.read.parquet(path).select("doc_id", tokens.alias("n_tokens"))


def edit_counted(spark: SparkSession, path: str, edits: DataFrame, tokenizer: str | None = None, parts_by_id: int = PARTS) -> DataFrame:
    """Apply a batch of edits (``doc_id, start, end, new``, as in ``edited_counts``) to the documents stored in ``path``.

    Returns ``doc_id, n_tokens, encoded_again`` for the edited documents. Only the parts of the table that hold such documents are
    read and rewritten, and of these documents only what the edits touch is encoded. Edits count as often as they are applied; ``parts_by_id`` must be that
    of ``write_counted``.
    """
    finish_swap(spark, path)
    definition = spark.sparkContext.broadcast(tokenizer_definition(tokenizer))
    changes = _changes(edits).withColumn("part", _part(parts_by_id))
    touched = touched_partitions(changes, "part")
    stored = spark.read.parquet(path).where(in_partitions("part", [value for value, _ in touched]))

    def follow(batches):
        with encoder(definition.value) as words:
            count = lambda text: len(words.encode(text)) // 4
            for batch in batches:
                for some in parts(batch):
                    trees, texts, again = [], [], []
                    for text, leaves, edits in zip(*(some.column(i).to_pylist() for i in (2, 3, 4))):
                        sums = np.array([(leaf["chars"], leaf["tokens"]) for leaf in leaves], np.int64).reshape(-1, 2)
                        trees.append(CountTree(*sums.T))
                        text, size = trees[-1].edit_all(text, edits, count)
                        texts.append(text)
                        again.append(size)
                    yield pa.RecordBatch.from_arrays(
                        [some.column(0), some.column(1), pa.array(texts, pa.string()), _leaf_lists(trees), pa.array(again, pa.int64()), pa.array([t.tokens for t in trees], pa.int64())],
                        ["doc_id", "part", "text", "leaves", "encoded_again", "n_tokens"])

    kind = stored.schema["doc_id"].dataType.simpleString()
    edited_path = f"{run_folder(spark, 'edited_counts')}/edited"
    found = stored.join(changes.select("doc_id", "edits"), "doc_id").select("doc_id", "part", "text", "leaves", "edits")
    found.mapInArrow(follow, f"doc_id {kind}, part int, text string, leaves {LEAVES}, encoded_again long, n_tokens long").write.parquet(edited_path)
    edited = spark.read.parquet(edited_path)
    if touched:
        others = stored.join(changes.select("doc_id"), "doc_id", "left_anti")
        replace_partitions(spark, others.unionByName(edited.select(others.columns)), path, "part", [text for _, text in touched])
    return edited.select("doc_id", "n_tokens", "encoded_again")
