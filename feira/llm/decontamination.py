"""Remove benchmark passages from training documents.

The words of all benchmark items form one suffix automaton: a small graph that reads words one by one and
always knows the longest run of words, ending at the last one, that occurs in some item. A document word
belongs to a leaked passage if it lies in such a run of ``window`` words, or in a whole item shorter than
that. Documents are read once, in parallel; only the automaton travels to the tasks.

An automaton holds ``max_words`` item words at most. A larger benchmark is cut into several, which pass over
the documents one after another, so neither the driver nor a task ever holds more than one. What they find is
put together before anything is cut or judged, so the result doesn't depend on how the items were divided.
"""

from __future__ import annotations

import hashlib
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.session import run_folder

WORD_BYTES = set(b"0123456789abcdefghijklmnopqrstuvwxyz") | set(range(0x80, 0x100))
#: Lower-cases A-Z and turns every byte that is in no word into a space.
TO_WORDS = bytes(low if (low := b | 0x20 if 0x41 <= b <= 0x5A else b) in WORD_BYTES else 0x20 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of UTF-8 text: runs of digits, letters A-Z and all characters beyond ASCII."""
    return (text or b"").translate(TO_WORDS).split()


class ItemAutomaton:
    """Suffix automaton over the words of several items; matches never run from one item into the next."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, [self.ids.setdefault(w, len(self.ids) + 1) for w in words]) for item, words in items if words]
        for _, codes in coded:
            state = 0
            for code in codes:
                state = self._extend(state, code)
        #: Items by the state of each of their windows; a window's length tells apart the runs of one state.
        self.found: dict[int, dict[int, set]] = {}
        for item, codes in coded:
            size = min(window, len(codes))
            state = run = 0
            for code in codes:
                state, run = self._step(state, run, code)
                if run >= size:
                    self.found.setdefault(self._suffix(state, size), {}).setdefault(size, set()).add(item)
        self.sizes = sorted({min(window, len(codes)) for _, codes in coded})
        self.pairs = np.unique(np.array([a * (len(self.ids) + 1) + b for _, codes in coded for a, b in zip(codes, codes[1:])], np.int64))

    def _extend(self, last: int, code: int) -> int:
        """Add ``code`` after the run that ends in ``last``; returns the state of the longer run."""
        if code in self.next[last]:
            seen = self.next[last][code]
            return seen if self.length[seen] == self.length[last] + 1 else self._split(last, code, seen)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last >= 0:
            seen = self.next[last][code]
            self.link[new] = seen if self.length[seen] == self.length[last] + 1 else self._split(last, code, seen)
        return new

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, code: int, seen: int) -> int:
        """Part the shorter runs of ``seen``, which now end in more places than its longer ones."""
        shorter = self._state(dict(self.next[seen]), self.length[last] + 1, self.link[seen])
        self.link[seen] = shorter
        while last >= 0 and self.next[last].get(code) == seen:
            self.next[last][code] = shorter
            last = self.link[last]
        return shorter

    def _step(self, state: int, run: int, code: int) -> tuple[int, int]:
        """The longest run known after one more word."""
        while state and code not in self.next[state]:
            state = self.link[state]
            run = self.length[state]
        return (self.next[state][code], run + 1) if code in self.next[state] else (0, 0)

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a run in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans of leaked words, as merged ranges of word numbers with exclusive ends, and the items they are from."""
        spans: list[tuple[int, int]] = []
        items: set = set()
        if not self.sizes:
            return spans, items
        codes = np.fromiter(map(self.ids.get, words, _zeros()), np.int64, len(words))
        for start, end in self._candidates(codes):
            state = run = 0
            for at in range(start, end):
                state, run = self._step(state, run, int(codes[at]))
                for size in self.sizes:
                    if size > run:
                        break
                    if got := self.found.get(self._suffix(state, size), {}).get(size):
                        items |= got
                        begin = at + 1 - size
                        while spans and spans[-1][1] >= begin:
                            begin = min(begin, spans.pop()[0])
                        spans.append((begin, at + 1))
        return spans, items

    def _candidates(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """Stretches long enough for the shortest window in which all words, and all pairs of neighbours, occur in items."""
        known = codes > 0
        if not known.any():
            return []
        if self.sizes[0] == 1:
            joined = known[1:] & known[:-1]
        else:
            pair = codes[:-1] * (len(self.ids) + 1) + codes[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joined = known[1:] & known[:-1] & (self.pairs[at] == pair)
        starts = np.flatnonzero(known & np.concatenate(([True], ~joined)))
        ends = np.flatnonzero(known & np.concatenate((~joined, [True]))) + 1
        long = ends - starts >= self.sizes[0]
        return list(zip(starts[long].tolist(), ends[long].tolist()))


def _zeros():
    while True:
        yield 0


def item_automata(items: DataFrame, window: int, max_words: int):
    """Automata that together hold the words of all items, ``max_words`` at most in each (one item may exceed it)."""
    held, size = [], 0
    slim = items.select("item_id", F.col("text").cast("string").cast("binary").alias("text")).where("text is not null")
    for row in slim.toLocalIterator():
        words = words_of(bytes(row.text))
        if held and size + len(words) > max_words:
            yield ItemAutomaton(held, window)
            held, size = [], 0
        held.append((row.item_id, words))
        size += len(words)
    yield ItemAutomaton(held, window)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def leaked_passages(docs: DataFrame, items: DataFrame, window: int = 10, max_words: int = 2_000_000) -> DataFrame:
    """Passages of benchmark ``items`` (item_id, text) in every document.

    Returns ``doc_id, n_words, spans`` (word numbers, exclusive ends) and ``items`` (ids as strings, sorted) for each
    row. Null and empty texts have no words, as have items without text; rows that repeat a doc_id each get a row;
    other columns are ignored; without items nothing is hit.
    """
    spark = docs.sparkSession
    span, kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), docs.schema["doc_id"].dataType
    marked = docs.select(
        "doc_id", F.col("text").cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:long,end:long>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    schema = f"doc_id {kind.simpleString()}, text string, n_words long, spans array<struct<start:long,end:long>>, items array<string>"
    automata = item_automata(items, window, max_words)
    automaton, run = next(automata), run_folder(spark, "leaked_passages")
    part = 0
    while automaton:
        packed = spark.sparkContext.broadcast(pickle.dumps(automaton))
        following = next(automata, None)
        marked = marked.mapInArrow(_marker(packed, span, keep_text=following is not None), schema)
        if following:
            marked.write.parquet(f"{run}/part-{part}")
            marked, part = spark.read.parquet(f"{run}/part-{part}"), part + 1
        automaton = following
    return marked.drop("text")


def _marker(packed, span: pa.DataType, keep_text: bool):
    def mark(batches):
        automaton = pickle.loads(packed.value)
        for batch in batches:
            counts, spans, items = [], [], []
            for text, old_spans, old_items in zip(batch.column("text").cast(pa.binary()), batch.column("spans"), batch.column("items")):
                words = words_of(text.as_py())
                got, ids = automaton.match(words)
                counts.append(len(words))
                if len(old_spans):
                    got = merged(got + [(s["start"], s["end"]) for s in old_spans.as_py()])
                spans.append([{"start": a, "end": b} for a, b in got])
                items.append(sorted({*old_items.as_py(), *map(str, ids)}) if ids or len(old_items) else [])
            texts = batch.column("text") if keep_text else pa.nulls(len(batch), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), texts, pa.array(counts, pa.int64()), pa.array(spans, span), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "text", "n_words", "spans", "items"])

    return mark


def items_digest(items: F.Column) -> F.Column:
    """Lower-case hex SHA-256 of the sorted item ids, comma-joined."""
    return F.sha2(F.array_join(items, ",").cast("binary"), 256)


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Text without the given ranges of words, and without what stands between the words of a range."""
    plain = np.frombuffer(text.translate(TO_WORDS), np.uint8) != 0x20
    edges = np.diff(np.concatenate(([0], plain.view(np.int8), [0])))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at : starts[first]])
        at = ends[last - 1]
    return b"".join([*kept, text[at:]])


def decontaminate(
    docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5, max_words: int = 2_000_000,
) -> DataFrame:
    """Documents without the passages they share with benchmark items.

    A passage of ``window`` words or more goes from its text, and ``n_chars``, if there is such a column, follows.
    A document of which more than ``max_coverage`` of all words are leaked goes as a whole. Cutting repeats until
    no passage is left, as the ends around a cut could form one. Documents without leaks stay as they are,
    null and empty texts included; columns and their order stay too. A repeated row is treated like its twin.
    """
    columns, spark = docs.columns, docs.sparkSession
    automata = item_automata(items, window, max_words)
    packed = [spark.sparkContext.broadcast(pickle.dumps(automaton)) for automaton in automata]
    if len(packed) > 1:
        return _decontaminated_by_parts(docs, packed, max_coverage)
    schema = docs.withColumn("text", F.col("text").cast("string")).schema
    out = docs.select(*[F.col(f"`{c}`").cast("string").alias(c) if c == "text" else F.col(f"`{c}`") for c in columns])
    return out.mapInArrow(_cutter(packed[0], columns, max_coverage), schema)


def _decontaminated_by_parts(docs: DataFrame, automata: list, max_coverage: float) -> DataFrame:
    """``decontaminate`` for items in several broadcast automata.

    Each turn gathers the passages that any automaton finds, then cuts them all. Only texts that were cut can hold new
    ones, so only they take another turn.
    """
    spark, run, columns = docs.sparkSession, run_folder(docs.sparkSession, "decontaminate"), docs.columns
    # Columns go by number, so that none is taken for the row's own number.
    text = f"c{columns.index('text')}"
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), *[(F.col(f"`{c}`").cast("string") if c == "text" else F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(columns)])
    numbered.write.parquet(f"{run}/documents")
    numbered = spark.read.parquet(f"{run}/documents")
    current = numbered.select("row", F.col(text).alias("text"), F.lit(0).cast("long").alias("whole"))
    span, turns = "array<struct<start:long,end:long>>", []
    while True:
        folders = [f"{run}/found-{len(turns)}-{part}" for part in range(len(automata))]
        for packed, folder in zip(automata, folders):
            current.select("row", "text").mapInArrow(_finder(packed), f"row long, spans {span}").write.parquet(folder)
        found = spark.read.parquet(*folders)
        if found.isEmpty():
            break
        spans = found.groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans"))
        cut = current.join(spans, "row").mapInArrow(_cut_spans(max_coverage), "row long, text string, whole long, keep boolean")
        cut.withColumn("turn", F.lit(len(turns))).write.parquet(f"{run}/cut-{len(turns)}")
        turns.append(f"{run}/cut-{len(turns)}")
        current = spark.read.parquet(turns[-1]).where("keep").select("row", "text", "whole")
    if not turns:
        return numbered.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(columns)])
    last = spark.read.parquet(*turns).groupBy("row").agg(F.max_by("text", "turn").alias("cut"), F.min("keep").alias("keep"))
    out = numbered.join(last, "row", "left").where(F.coalesce("keep", F.lit(True)))
    changed = {"text": F.col("cut"), "n_chars": F.char_length("cut")}
    return out.select(*[
        (F.when(F.col("cut").isNotNull(), changed[c].cast(numbered.schema[f"c{i}"].dataType)).otherwise(F.col(f"c{i}")) if c in changed else F.col(f"c{i}")).alias(c)
        for i, c in enumerate(columns)])


def _finder(packed):
    """Rows whose text holds passages of one automaton, with their spans."""
    def find(batches):
        automaton = pickle.loads(packed.value)
        for batch in batches:
            rows, spans = [], []
            for row, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                if got := automaton.match(words_of(text.as_py()))[0]:
                    rows.append(row.as_py())
                    spans.append([{"start": a, "end": b} for a, b in got])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(spans, kind)], ["row", "spans"])

    return find


def _cut_spans(max_coverage: float):
    """Texts without their spans; ``whole`` is how many words a text had before its first cut."""
    def cut(batches):
        for batch in batches:
            texts, wholes, keep = [], [], []
            for text, whole, spans in zip(batch.column("text").cast(pa.binary()), batch.column("whole").to_pylist(), batch.column("spans")):
                text, spans = text.as_py(), merged([(s["start"], s["end"]) for s in spans.as_py()])
                words = len(words_of(text))
                whole = whole or words
                left = words - sum(b - a for a, b in spans)
                texts.append(without_spans(text, spans).decode())
                wholes.append(whole)
                keep.append(whole - left <= max_coverage * whole)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), pa.array(wholes, pa.int64()), pa.array(keep, pa.bool_())], ["row", "text", "whole", "keep"])

    return cut


def _cutter(packed, columns: list[str], max_coverage: float):
    def cut(batches):
        automaton = pickle.loads(packed.value)
        at = columns.index("text")
        for batch in batches:
            keep, texts = np.ones(len(batch), bool), {}
            for row, value in enumerate(batch.column(at).cast(pa.binary())):
                text, whole = value.as_py(), None
                while spans := automaton.match(words := words_of(text))[0]:
                    whole = whole or len(words)
                    left = len(words) - sum(b - a for a, b in spans)
                    keep[row] = keep[row] and whole - left <= max_coverage * whole
                    text = texts[row] = without_spans(text, spans)
            if texts:
                cells = batch.column(at).to_pylist()
                for row, text in texts.items():
                    cells[row] = text.decode()
                arrays = [pa.array(cells, pa.string()) if c == "text" else batch.column(i) for i, c in enumerate(columns)]
                if "n_chars" in columns:
                    i = columns.index("n_chars")
                    counts = arrays[i].to_pylist()
                    for row in texts:
                        counts[row] = len(cells[row])
                    arrays[i] = pa.array(counts, arrays[i].type)
                batch = pa.RecordBatch.from_arrays(arrays, schema=batch.schema)
            yield batch.filter(pa.array(keep))

    return cut


def digest_of(ids) -> str:
    """The digest of ``items_digest`` for ids at hand."""
    return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
