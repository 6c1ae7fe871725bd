"""Token ids of documents in Parquet files that can be read in part.

The files hold a row per document in ascending order of doc_id: its id, its number of tokens and the list of
its token ids. The ids are written with dictionary encoding, in row groups and pages of a chosen size and with
page indexes. So a reader that wants lengths alone never touches a token, and one that wants a range of
documents skips all other row groups and pages.

Tokenizing is split at white space. A word together with the space before it always gives the same ids, so
each task asks the tokenizer for a word once and looks it up after that.
"""

from __future__ import annotations

import os
import re
import threading
import zlib
from array import array
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.session import run_folder

REMEMBERED = 400_000


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer's file, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizer's file, which tasks get as it is, so executors need no copy of the file."""
    with open(tokenizer_file(path), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes whole texts exactly as the tokenizer does, and remembers the ids of words.

    Words move to ``older`` when there are too many, and come back when they are seen again.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(definition)
        self.signs = ByteLevel(add_prefix_space=False, use_regex=False)  # the vocabulary's signs for bytes
        self.known: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}
        self.marks = {mark: self._ids(mark) for mark in ("\n", ".", ",")}
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or "(?!)")

    def _ids(self, text: str) -> bytes:
        """Ids of any text; letters of Latin script alone need no splitting first."""
        letters = text[1:] if text[:1] == " " else text
        if letters.isalpha() and max(letters) < "\u0250":
            coded = text.replace(" ", "\u0120") if letters.isascii() else self.signs.pre_tokenize_str(text)[0][0]
            return array("I", [t.id for t in self.tokenizer.model.tokenize(coded)]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes | None:
        """Ids of a piece with the space or line break before it; None if it can't be told without its neighbours.

        Pieces begin with their line break, but without their space. Letters, full stops and line breaks never share a token.
        """
        if piece in self.known:
            return self.known[piece]
        if piece in self.older:
            got = self.older[piece]
        else:
            word = piece[1:] if piece[:1] == "\n" else piece
            if not word or word[0].isspace() or word[-1].isspace() or self.special.search(word):
                got = None
            elif word[-1] in ".," and word[-2:-1].isalpha():
                got = self._piece(piece[:-1]) + self.marks[word[-1]]
            else:
                got = self.marks["\n"] + self._ids(word) if word is not piece else self._ids(" " + word)
        self.known[piece] = got
        return got

    def encode_all(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """The ids of each text, then ``end_id``; null counts as empty.

        Texts are cut before each space and line break, and each distinct piece is looked up once. Texts with other or
        repeated white space go to the tokenizer whole.
        """
        texts = pc.fill_null(texts, "")
        if not len(texts):
            return pa.array([], pa.list_(pa.int32()))
        # A line break before the text, taken off again below, keeps its first word apart from words after a space.
        lines = pc.binary_join_element_wise("\n", pc.replace_substring(texts, "\n", " \n"), "")
        pieces = pc.split_pattern(lines, " ")
        coded = pieces.flatten().dictionary_encode()
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        known, piece = self.known, self._piece
        found = [known[p] if p in known else piece(p) for p in coded.dictionary.to_pylist()]
        which = coded.indices.to_numpy()
        sizes = np.fromiter((len(f) // 4 if f is not None else -1 for f in found), np.int64, len(found))
        store = [f for f in found if f]
        places = np.cumsum(np.maximum(sizes, 0)) - np.maximum(sizes, 0)
        size, place = sizes[which], places[which]

        counts = pc.list_value_length(pieces).to_numpy()
        first = np.cumsum(counts) - counts
        whole = np.minimum.reduceat(size, first) < 0
        size[first] -= 1
        place[first] += 1
        size[np.repeat(whole, counts)] = 0
        end = int(np.maximum(sizes, 0).sum())
        for at in np.flatnonzero(whole):
            store.append(self._ids(texts[int(at)].as_py()))
            size[first[at]], place[first[at]] = len(store[-1]) // 4, end
            end += len(store[-1]) // 4

        ends = np.cumsum(np.add.reduceat(size, first) + 1)
        own = np.ones(ends[-1], bool)
        own[ends - 1] = False
        ids = np.full(ends[-1], end_id, np.int32)
        ids[own] = np.frombuffer(b"".join(store), np.int32)[np.repeat(place - np.cumsum(size) + size, size) + np.arange(size.sum())]
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(ids))

    def encode(self, text: str | None) -> bytes:
        """Ids of one text as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        known, piece = self.known, self._piece
        # Pieces know the space or line break before them. A text that begins with a word gets a line break, taken off again.
        spaced = text[0] in " \n" and not text[1:2].isspace()
        lines = text.replace("\n", " \n")
        found = [known[p] if p in known else piece(p) for p in (lines[1:] if spaced else "\n" + lines).split(" ")]
        return self._ids(text) if None in found else b"".join(found)[0 if spaced else len(self.marks["\n"]):]


def parts(batch: pa.RecordBatch, size: int = 16 << 20):
    """The batch in parts of about ``size`` bytes, so that long texts don't pile up."""
    rows = max(1, len(batch) * size // max(batch.nbytes, 1))
    return (batch.slice(at, rows) for at in range(0, len(batch), rows))


IDLE_SECONDS = 5
_encoders: dict[int, Encoder] = {}
_forget: list[threading.Timer] = []


@contextmanager
def encoder(definition: str) -> Iterator[Encoder]:
    """The encoder of this worker process, which keeps its words for the next task.

    A process that encodes nothing for ``IDLE_SECONDS`` forgets them, so that its memory is free for other work.
    """
    while _forget:
        _forget.pop().cancel()
    key = zlib.crc32(definition.encode())
    held = _encoders.get(key) or Encoder(definition)
    _encoders[key] = held
    try:
        yield held
    finally:
        del held
        timer = threading.Timer(IDLE_SECONDS, _encoders.clear)
        timer.daemon = True
        _forget.append(timer)
        timer.start()


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 0,
    row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10, part_bytes: int = 16 << 20,
) -> None:
    """Write the token ids of every text to ``folder``, ``end_id`` after each document.

    Rows are in ascending order of ``doc_id``, null first, within a file and from file to file. Null and empty texts
    hold the end id alone; rows that repeat a doc_id stay apart; other columns are left out. An empty table gives a
    folder without rows. Texts are encoded in parts of about ``part_bytes``: smaller ones take less memory and more time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))

    def encode(batches):
        with encoder(shared.value) as words:
            for batch in batches:
                for some in parts(batch, part_bytes):
                    ids = words.encode_all(some.column("text"), end_id)
                    yield pa.RecordBatch.from_arrays(
                        [some.column("doc_id"), ids.value_lengths().cast(pa.int64()), ids], ["doc_id", "n_tokens", "tokens"])

    slim = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    ordered = slim.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(encode, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, n_tokens long, tokens array<int>")
    encoded.write.options(**{
        "parquet.block.size": row_group_bytes, "parquet.page.size": page_bytes, "parquet.enable.dictionary": "true",
        "parquet.dictionary.page.size": 1 << 20, "parquet.writer.version": "PARQUET_2_0", "compression": "zstd",
    }).parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``write_tokens``: ``doc_id, n_tokens, tokens``. Columns and id ranges not asked for aren't read."""
    return spark.read.parquet(folder)


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files.

    ``start`` counts the tokens of all documents before it and ``ids_crc32`` is the checksum of its ids as
    little-endian unsigned 32-bit integers. Each file is counted by itself first; one number a file is then
    added up over the files.
    """
    stored = read_tokens(spark, folder)

    def checksums(batches):
        for batch in batches:
            lists = batch.column("tokens")
            ids, ends = lists.flatten().to_numpy().astype("<u4", copy=False), np.cumsum(lists.value_lengths().to_numpy())
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(np.concatenate(([0], ends[:-1])).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(4)] + [pa.array(sums, pa.int64())], ["doc_id", "n_tokens", "file", "place", "ids_crc32"])

    kind = stored.schema["doc_id"].dataType.simpleString()
    placed = stored.select("doc_id", "n_tokens", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"), "tokens")
    summed = placed.mapInArrow(checksums, f"doc_id {kind}, n_tokens long, file string, place long, ids_crc32 long")
    # Files hold separate ranges of ids, so their smallest ids order them; null comes first.
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    files = stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("in_file"))
    files = files.select("file", F.coalesce(F.sum("in_file").over(before), F.lit(0)).alias("before_file"))
    within = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before_file") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return summed.join(files, "file").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def tokenized(docs: DataFrame, tokenizer: str | None = None, **options) -> DataFrame:
    """Write the documents' tokens to a new folder of the shared checkpoint folder and return their positions."""
    folder = run_folder(docs.sparkSession, "tokens")
    write_tokens(docs, folder, tokenizer, **options)
    return token_positions(docs.sparkSession, folder)
