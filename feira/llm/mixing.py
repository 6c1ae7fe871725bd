"""Mix sources of documents to target weights, block by block.

The words of each source are packed end to end into blocks of a fixed length. The mix is a row of output
shards with a fixed number of slots. Each shard draws how many of its slots go to each source, from a
multinomial whose totals over all shards are fixed, so every source ends up at its target. The slots of a source
are numbered through, and a pseudorandom permutation of the source's block numbers says which block a slot
gets: one pass takes every block once before any block comes again. Slots and blocks then meet in a join.

All draws follow from a seed, the shard and the source, so a lost task draws the same again.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.session import run_folder

WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"
#: Numpy draws without replacement from fewer slots than this.
MOST_SLOTS = 10**9


def n_words(text: F.Column) -> F.Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights=WEIGHTS, max_passes: int = 3) -> dict[str | None, Fraction]:
    """Words to take from each source: shares of all words by weight, none above ``max_passes`` times its size.

    Sources in code-point order, null last, weigh ``weights`` in turn. What a source can't take is shared among the
    others by weight, until none is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = Fraction(sum(sizes.values())), set(order), {}
    while open_:
        each = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if each * weight[s] > max_passes * sizes[s]}
        for s in full or open_:
            out[s] = Fraction(max_passes * sizes[s]) if full else each * weight[s]
        left -= sum(out[s] for s in full)
        open_ = open_ - full if full else set()
    return out


def drawn_slots(rng: np.random.Generator, own: int, others: int, take: int) -> int:
    """How many of ``take`` slots, drawn without replacement, are among ``own`` rather than ``others``.

    For a billion slots or more it draws from the normal distribution of the same mean and variance, which by then can't be told apart.
    """
    least, most, total = max(0, take - others), min(own, take), own + others
    if total < MOST_SLOTS or least == most:
        return int(rng.hypergeometric(own, others, take)) if least < most else least
    mean = take * own / total
    spread = math.sqrt(mean * (others / total) * ((total - take) / (total - 1)))
    return min(most, max(least, round(rng.normal(mean, spread))))


def shard_counts(shard: int, shards: int, slots: list[int], seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each source in the shards before ``shard`` and in it; over all shards they add up to ``slots``.

    The shards are halved again and again. Each halving draws how many slots of each source fall to the left half,
    from a generator that depends on the half alone, so all shards agree without talking to each other.
    """
    low, high, left_of, here = 0, shards, np.zeros(len(slots), np.int64), np.array(slots, np.int64)
    while high - low > 1:
        middle, total = (low + high) // 2, int(here.sum())
        take = total * (middle - low) // (high - low)
        rng = np.random.default_rng((seed, low, high))
        drawn, rest = np.zeros_like(here), total
        for i, n in enumerate(here.tolist()):
            drawn[i] = drawn_slots(rng, n, rest - n, take)
            rest, take = rest - n, take - int(drawn[i])
        if shard < middle:
            high, here = middle, drawn
        else:
            low, left_of, here = middle, left_of + drawn, here - drawn
    return left_of, here


def permuted(index: np.ndarray, n: int, key: tuple[int, ...]) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(n)``, chosen by ``key``, sends each index.

    Four Feistel rounds permute the numbers below a power of four; those that land beyond ``n`` go on until they don't.
    """
    half = max(1, math.ceil(max(1, (n - 1).bit_length()) / 2))
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.random.default_rng(key).integers(0, 1 << 63, 4, dtype=np.uint64)
    out, at = index.astype(np.uint64), np.arange(len(index))
    while len(at):
        left, right = out[at] >> shift, out[at] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
        out[at] = left << shift | right
        at = at[out[at] >= n]
    return out.astype(np.int64)


def with_offsets(docs: DataFrame, group_rows: int = 2_000) -> DataFrame:
    """Adds ``start``, the words of its source before a row, to rows with ``source_no, doc_id, size``.

    The order within a source is pseudorandom but fixed. Rows are counted in groups of about ``group_rows``, so a
    source that holds most of them is spread over many tasks.
    """
    groups = max(1, docs.count() // group_rows)
    split = docs.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    before = Window.partitionBy("source_no").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    totals = split.groupBy("source_no", "group").agg(F.sum("size").alias("words"))
    totals = totals.select("source_no", "group", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("source_no", "group").orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum("size").over(within), F.lit(0))
    return split.join(totals, ["source_no", "group"]).withColumn("start", start).drop("group", "base")


def draw_mix(
    docs: DataFrame, row: F.Column | None = None, block_words: int = 64, shard_slots: int = 4096, weights=WEIGHTS, max_passes: int = 3, seed: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Documents with their sizes, and the pieces of them that the mix takes.

    Returns ``row, doc_id, size, source_size, target`` for every row, and ``row, pass, first, last`` for each piece: the
    words ``first`` to ``last`` (exclusive) of a row's text, taken in that pass over its source. ``row`` tells rows
    apart that repeat a doc_id; it is numbered here unless given. The sources' sizes, a number for each source, are gathered on the driver.
    """
    spark, run = docs.sparkSession, run_folder(docs.sparkSession, "draw_mix")
    row = F.monotonically_increasing_id() if row is None else row
    slim = docs.select(row.alias("row"), "doc_id", F.col("source").cast("string").alias("source"), n_words(F.col("text")).alias("size"))
    slim.write.parquet(f"{run}/sizes")
    sized = spark.read.parquet(f"{run}/sizes")
    sizes = {r.source: r.words for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    wanted = targets(sizes, weights, max_passes)
    order = list(wanted)
    blocks = [-(-sizes[s] // block_words) for s in order]
    slots = [min(round(wanted[s] / sizes[s] * b) if sizes[s] else 0, max_passes * b) for s, b in zip(order, blocks)]
    shards = max(1, -(-sum(slots) // shard_slots))
    sources = spark.createDataFrame(
        [(i, s, sizes[s], float(wanted[s])) for i, s in enumerate(order)], "source_no int, source string, source_size long, target double")
    sized = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop("source")

    def fill_slots(batches):
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                before, here = shard_counts(shard, shards, slots, seed)
                for source, (first, n) in enumerate(zip(before.tolist(), here.tolist())):
                    number = np.arange(first, first + n)
                    for turn in np.unique(number // blocks[source]).tolist() if n else ():
                        some = number[number // blocks[source] == turn] % blocks[source]
                        block = permuted(some, blocks[source], (seed, source, turn))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(some), x, t)) for x, t in ((source, np.int32), (turn, np.int32))] + [pa.array(block)],
                            ["source_no", "pass", "block"])

    filled = spark.range(shards).mapInArrow(fill_slots, "source_no int, pass int, block long")
    placed = with_offsets(sized.where("size > 0").select("source_no", "doc_id", "row", "size"))
    block = F.explode(F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}")))
    pieces = placed.select("source_no", "row", "start", "size", block.alias("block")).join(filled.hint("merge"), ["source_no", "block"]).select(
        "row", "pass", F.greatest(F.lit(0), F.col("block") * block_words - F.col("start")).alias("first"),
        F.least("size", (F.col("block") + 1) * block_words - F.col("start")).alias("last"))
    return sized.select("row", "doc_id", "size", "source_size", "target"), pieces


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: the words of every row that the mix takes, repeats counted.

    Null and empty texts have size 0 and are never taken. Null is a source like any other, the last. Rows that
    repeat a doc_id count as documents of their own. Other columns are ignored; an empty table gives an empty result.
    """
    sized, pieces = draw_mix(docs, **options)
    taken = pieces.groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return sized.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: a row for each pass that takes words of a document, with the words it takes.

    A document taken whole keeps its text as it is; one taken in part keeps the stretches of words in its taken blocks,
    each ending in a line break where something is left out. ``n_chars``, if there is such a column, follows the text;
    other columns stay. A document can come up to ``max_passes`` times, under the same doc_id.
    """
    spark, run = docs.sparkSession, run_folder(docs.sparkSession, "mixed_documents")
    columns = docs.columns
    # Names longer than any of the table's own can't clash with them.
    own = "_" * (1 + max(map(len, columns)))
    docs.withColumn(f"{own}row", F.monotonically_increasing_id()).write.parquet(f"{run}/documents")
    numbered = spark.read.parquet(f"{run}/documents")
    sized, pieces = draw_mix(numbered, row=F.col(f"{own}row"), **options)
    taken = pieces.groupBy("row", "pass").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias(f"{own}taken"))
    taken = taken.join(sized.select("row", F.col("size").alias(f"{own}size")), "row").withColumnRenamed("row", f"{own}row")
    rows = numbered.join(taken, f"{own}row").select(*[F.col(f"`{c}`") for c in columns], f"{own}size", f"{own}taken")
    schema, at = docs.schema, columns.index("text")

    def cut(batches):
        for batch in batches:
            texts = [
                kept_words(t.as_py(), [(p["first"], p["last"]) for p in taken], size).decode()
                for t, taken, size in zip(batch.column(at).cast(pa.binary()), batch.column(len(columns) + 1).to_pylist(), batch.column(len(columns)).to_pylist())]
            arrays = [pa.array(texts, pa.string()) if i == at else batch.column(i) for i in range(len(columns))]
            if "n_chars" in columns:
                i = columns.index("n_chars")
                arrays[i] = pa.array(list(map(len, texts))).cast(arrays[i].type)
            yield pa.RecordBatch.from_arrays(arrays, columns)

    return rows.mapInArrow(cut, schema)


def kept_words(text: bytes, spans: list[tuple[int, int]], size: int) -> bytes:
    """Stretches of words of UTF-8 text, with the white space between their words."""
    joined: list[list[int]] = []
    for first, last in spans:
        if joined and joined[-1][1] == first:
            joined[-1][1] = last
        else:
            joined.append([first, last])
    if joined == [[0, size]]:
        return text
    letters = np.frombuffer(text, np.uint8)
    inside = ~((letters == 32) | ((letters >= 9) & (letters <= 13)))
    edges = np.diff(np.concatenate(([0], inside.view(np.int8), [0])))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return b"\n".join(text[starts[a] : ends[b - 1]] for a, b in joined)
