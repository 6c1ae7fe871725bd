"""Text quality scores from random-indexing word vectors and a small neural network.

Every document gets a sparse random index vector, drawn from its text. The vector of a word is the sum of the
index vectors of the documents that hold it, so words that keep the same company point the same way. Words
are hashed into a fixed number of rows, which bounds the table of vectors at every corpus size; all documents
take part in it. A document is the mean and the spread of its words' vectors, followed by a few ratios of its
characters. A two-layer network, fitted with numpy on a bounded sample of labelled documents, turns that into
a score, and a temperature fitted on a part of the sample kept aside makes the score a probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 1 << 14  # rows of the table of word vectors
WIDTH = 24  # components of a word vector
SPARSE = 4  # components that a document's index vector sets
PARTS = 16  # the table is summed up in so many parts
SHAPES = 8


class WordRows(dict):
    """Row of each word in the table of vectors; remembers the words it has seen, up to a bound."""

    def __missing__(self, word: bytes) -> int:
        row = zlib.crc32(word) % ROWS
        if len(self) < 500_000:
            self[word] = row
        return row


def word_rows(text: bytes, rows: WordRows) -> np.ndarray:
    """Table rows of the lower-cased words of UTF-8 text, in order."""
    words = text.lower().split()
    return np.fromiter(map(rows.__getitem__, words), np.int64, len(words))


def shape(text: bytes, n_words: int, distinct: int) -> np.ndarray:
    """Ratios that tell prose from shouting, tables, symbols and repetition; zeros for text without words."""
    if not n_words:
        return np.zeros(SHAPES, np.float32)
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, lower, digits = count[65:91].sum(), count[97:123].sum(), count[48:58].sum()
    marks = count[33:48].sum() + count[58:65].sum() + count[91:97].sum() + count[123:127].sum()
    full = count[[44, 46]].sum()
    return np.array([
        upper / (upper + lower + 1), digits / len(text), (marks - full) / n_words, full / n_words, count[10] / n_words,
        np.log1p(n_words) / 10, len(text) / n_words / 10, distinct / min(n_words, ROWS)], np.float32)


def index_vector(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Components that a document sets in its words' vectors, and their signs."""
    rng = np.random.Generator(np.random.PCG64(zlib.crc32(text)))
    return rng.choice(WIDTH, SPARSE, replace=False), rng.choice((-1.0, 1.0), SPARSE)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The table of word vectors of all documents, one unit vector a row; its size doesn't depend on the corpus."""

    def add_up(batches):
        table, rows = np.zeros((ROWS, WIDTH), np.float32), WordRows()
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                text = value.as_py() or b""
                held = np.unique(word_rows(text, rows))
                at, signs = index_vector(text)
                table[held[:, None], at] += signs
        parts = [part.tobytes() for part in np.split(table, PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "sums"])

    def total(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(ROWS // PARTS * WIDTH, np.float64)
        for batch in batches:
            for sums in batch.column("sums"):
                table += np.frombuffer(sums.as_py(), np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([table.tobytes()], pa.binary())], ["part", "sums"])

    partial = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(add_up, "part int, sums binary")
    parts = partial.groupBy("part").applyInArrow(total, "part int, sums binary").orderBy("part").collect()
    if not parts:
        return np.zeros((ROWS, WIDTH), np.float32)
    table = np.concatenate([np.frombuffer(p.sums, np.float64) for p in parts]).reshape(ROWS, WIDTH)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def features(text: bytes | None, vectors: np.ndarray, rows: WordRows) -> np.ndarray:
    """Mean and spread of the vectors of a text's words, and its shape."""
    text = text or b""
    held, times = np.unique(word_rows(text, rows), return_counts=True)
    if not len(held):
        return np.zeros(2 * WIDTH + SHAPES, np.float32)
    own, share = vectors[held], (times / times.sum()).astype(np.float32)
    mean, square = share @ own, share @ (own * own)
    return np.concatenate([mean, np.sqrt(np.maximum(square - mean * mean, 0)), shape(text, int(times.sum()), len(held))])


class Network:
    """Two layers: tanh units, then one sigmoid unit whose input is divided by a temperature."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, hidden: int = 16, epochs: int = 60, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.centre, self.scale = inputs.mean(0), inputs.std(0) + 1e-3
        aside = rng.random(len(labels)) < 0.2
        aside &= len(labels) >= 50
        x, y = self._scaled(inputs), labels.astype(np.float32)
        self.weights = [rng.normal(0, 0.3, (x.shape[1], hidden)).astype(np.float32), np.zeros(hidden, np.float32),
                        rng.normal(0, 0.3, hidden).astype(np.float32), np.zeros(1, np.float32)]
        self.temperature = 1.0
        self._fit(x[~aside], y[~aside], epochs, rng)
        self._calibrate(self._margin(x[aside] if aside.any() else x), y[aside] if aside.any() else y)

    def _scaled(self, inputs: np.ndarray) -> np.ndarray:
        return np.clip((inputs - self.centre) / self.scale, -8, 8).astype(np.float32)

    def _margin(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh(x @ w1 + b1) @ w2 + b2[0]

    def _fit(self, x: np.ndarray, y: np.ndarray, epochs: int, rng) -> None:
        """Adam on the cross-entropy with a small weight decay."""
        first, second, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for at in range(0, len(y), 128):
                some, step = order[at : at + 128], step + 1
                w1, b1, w2, b2 = self.weights
                hidden = np.tanh(x[some] @ w1 + b1)
                off = (sigmoid(hidden @ w2 + b2[0]) - y[some]) / len(some)
                back = off[:, None] * w2 * (1 - hidden * hidden)
                slopes = [x[some].T @ back, back.sum(0), hidden.T @ off, off.sum(keepdims=True)]
                for w, m, v, g in zip(self.weights, first, second, slopes):
                    g = g + 1e-4 * w
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _calibrate(self, margin: np.ndarray, y: np.ndarray) -> None:
        """The temperature with the least cross-entropy on rows that took no part in the fit."""
        def loss(t: float) -> float:
            p = np.clip(sigmoid(margin / t), 1e-7, 1 - 1e-7)
            return -float(np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))

        self.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self._margin(self._scaled(inputs)) / self.temperature).astype(np.float64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def is_held_out(doc_id: F.Column, folds: int = 5) -> F.Column:
    """Rows whose labels are never learnt from: crc32 of the id as text is divisible by ``folds``; also those without id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(True))


def fit(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, max_labelled: int = 20_000) -> Network | None:
    """A network fitted on at most ``max_labelled`` labelled rows that aren't held out, chosen by a hash of their id.

    None if no row has a label. Rows whose quality is null or that repeat are used as they come.
    """
    known = labels.where(F.col("quality").isNotNull() & ~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    def describe(batches):
        rows = WordRows()
        for batch in batches:
            found = [features(t.as_py(), vectors, rows).tobytes() for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality").cast(pa.int32()), pa.array(found, pa.binary())], ["doc_id", "quality", "features"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
    kind = texts.schema["doc_id"].dataType.simpleString()
    got = texts.mapInArrow(describe, f"doc_id {kind}, quality int, features binary").collect()
    if not got:
        return None
    got.sort(key=lambda r: (r.doc_id, r.features))
    return Network(np.stack([np.frombuffer(r.features, np.float32) for r in got]), np.array([r.quality for r in got]))


def quality_scores(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a document is of good quality, for every row.

    Null and empty texts score like a text without words; rows that repeat a doc_id each get a row; other columns
    are ignored. Without any label to learn from every score is 0.5. An empty table gives an empty result.
    """
    score = _scorer(docs, labels, max_labelled)

    def rate(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), score(batch.column("text"))], ["doc_id", "score"])

    slim = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return slim.mapInArrow(rate, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_labelled: int = 20_000) -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns as they are."""
    score, at = _scorer(docs, labels, max_labelled), docs.columns.index("text")

    def choose(batches):
        for batch in batches:
            yield batch.filter(pa.array(score(batch.column(at)).to_numpy(zero_copy_only=False) >= threshold))

    return docs.mapInArrow(choose, docs.schema)


def _scorer(docs: DataFrame, labels: DataFrame, max_labelled: int):
    vectors = word_vectors(docs)
    network = fit(docs, labels, vectors, max_labelled)
    shared, rows = docs.sparkSession.sparkContext.broadcast((vectors, network)), WordRows()

    def score(texts: pa.Array) -> pa.Array:
        vectors, network = shared.value
        if not len(texts) or network is None:
            return pa.array(np.full(len(texts), 0.5))
        return pa.array(network.score(np.stack([features(t.as_py(), vectors, rows) for t in texts.cast(pa.binary())])))

    return score
