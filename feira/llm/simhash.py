"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A document's 64-bit fingerprint sets each bit that is set in over half of its word shingles' hashes.
Finding all fingerprints within ``max_bits`` of each other works on counts instead of bits: the
fingerprint is cut into 32 segments of two bits and mapped to the number of set bits in each. Flipping
one bit moves one count by one, so the Manhattan distance of two count vectors never exceeds the number
of differing bits. Two vectors within that distance agree on all counts but those of ``max_bits``
blocks of segments at most; every choice of the blocks that must agree is a grid, and the vectors that
share a cell of some grid are the candidates. Those within the Manhattan distance are then compared bit
by bit.

Cells stay small unless thousands of different fingerprints crowd together. The members of a crowded
cell are linked another way, exact as well: two fingerprints within ``max_bits`` always meet in a third
one at most half as far from both, so each is sent to every value that near, and those that meet there
are linked. Both ways cost rows in proportion to the fingerprints, never to their pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.operators.graph import connected_components
from feira.session import run_folder

SEED = 42
PAIR_BITS = np.uint64(0x5555555555555555)
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of lower-cased text (UTF-8) over shingles of words, repeats included; 0 without any word.

    Text of fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    shingles = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[: shingles - 1] + 1)).tolist()
    ends = ends[-shingles:].tolist()
    digest, set_in = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, shingles, HASHES_AT_ONCE):
        upto = at + HASHES_AT_ONCE
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:upto], ends[at:upto])], "<u8")
        set_in += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(set_in * 2 > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row."""

    def score(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "fingerprint"])

    slim = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return slim.mapInArrow(score, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def segment_counts(bits: np.ndarray) -> np.ndarray:
    """Set bits of each two-bit segment, each count in the place of its segment."""
    return (bits & PAIR_BITS) + ((bits >> np.uint64(1)) & PAIR_BITS)


def manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Manhattan distance of two arrays of segment counts."""
    shifts = np.arange(0, 64, 2, dtype=np.uint64)
    spread = [((x[:, None] >> shifts) & np.uint64(3)).astype(np.int8) for x in (a, b)]
    return np.abs(spread[0] - spread[1]).sum(1)


def grid_masks(max_bits: int, agreeing: int) -> list[int]:
    """Bits of the segments that must agree, for each choice of ``agreeing`` of ``max_bits + agreeing`` blocks."""
    blocks = np.array_split(np.arange(32), max_bits + agreeing)
    return [sum(3 << (2 * int(s)) for k in chosen for s in blocks[k]) for chosen in combinations(range(len(blocks)), agreeing)]


def join_links(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Point the members that ``a`` and ``b`` link at the smallest of their group; ``root`` maps members to roots."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root = root[root]
    return root


def linked_in_cells(cell: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within ``max_bits`` in the same cell; rows come sorted by cell."""
    counts, root = segment_counts(bits), np.arange(len(bits))
    at = np.arange(len(bits))
    for step in range(1, len(bits)):
        at = at[: np.searchsorted(at, len(bits) - step)]
        at = at[cell[at] == cell[at + step]]
        if not len(at):
            break
        near = at[manhattan(counts[at], counts[at + step]) <= max_bits]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= max_bits]
        root = join_links(root, near, near + step)
    linked = np.flatnonzero(root != np.arange(len(bits)))
    return bits[root[linked]], bits[linked]


def agreeing_blocks(fingerprints: int, max_bits: int, crowd: int) -> int:
    """How many blocks must agree, three at least, for cells of random fingerprints to stay well below ``crowd``.

    The count of a segment carries 1.5 bits, so cells divide fingerprints by two to the power of that for each segment
    that must agree.
    """
    agreeing = 3
    while agreeing + max_bits < 32 and fingerprints / 2 ** (1.5 * 32 * agreeing / (max_bits + agreeing)) > crowd / 8:
        agreeing += 1
    return agreeing


def fingerprint_links(distinct: DataFrame, max_bits: int = 4, agreeing: int | None = None, crowd: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints reachable over steps of ``max_bits`` bits at most.

    ``distinct`` holds different fingerprints. More ``agreeing`` blocks make more grids of finer cells; by default they
    grow with the number of fingerprints. A cell of more than ``crowd`` members is handled by meeting points. Neither changes which fingerprints connect.
    """
    spark, run = distinct.sparkSession, run_folder(distinct.sparkSession, "fingerprint_links")
    masks = grid_masks(max_bits, agreeing or agreeing_blocks(distinct.count(), max_bits, crowd))

    def to_cells(batches):
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            counts = segment_counts(bits)
            for grid, mask in enumerate(masks):
                cell = (counts & np.uint64(mask)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(bits), grid, np.int32)), pa.array(cell), batch.column(0)], ["grid", "cell", "bits"])

    def rows(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        right = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), right], ["a", "b"])

    def within_cells(batches):
        """Links of the whole cells; members of crowded cells alone, with no partner."""
        held, crowded = None, None
        for batch in batches:
            got = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
            if crowded is not None:
                same = (got[:2] == crowded).all(0)
                yield rows(got[2][same], None)
                got = got[:, ~same]
                crowded = crowded if same.all() else None
            held = got if held is None else np.concatenate([held, got], axis=1)
            if not held.shape[1]:
                continue
            last = np.flatnonzero((held[:2] != held[:2, -1:]).any(0))
            whole = last[-1] + 1 if len(last) else 0
            yield from of_whole_cells(held[:, :whole])
            held = held[:, whole:]
            if held.shape[1] > crowd:
                crowded = held[:2, -1:]
                yield rows(held[2], None)
                held = None
        if held is not None:
            yield from of_whole_cells(held)

    def of_whole_cells(part):
        if part.shape[1] < 2:
            return
        starts = np.concatenate(([True], (part[:2, 1:] != part[:2, :-1]).any(0)))
        cell = np.cumsum(starts)
        size = np.bincount(cell)[cell]
        yield rows(part[2][size > crowd], None)
        some = (size > 1) & (size <= crowd)
        yield rows(*linked_in_cells(cell[some], part[2][some].view(np.uint64), max_bits))

    cells = distinct.select("fingerprint").mapInArrow(to_cells, "grid int, cell long, bits long")
    cells = cells.repartition("grid", "cell").sortWithinPartitions("grid", "cell")
    cells.mapInArrow(within_cells, "a long, b long").write.parquet(f"{run}/found")
    found = spark.read.parquet(f"{run}/found")

    flips = [sum(1 << bit for bit in chosen) for n in range((max_bits + 1) // 2 + 1) for chosen in combinations(range(64), n)]
    flips = np.array(flips, np.uint64)

    def to_meeting_points(batches):
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(bits), 64):
                some = bits[at : at + 64]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((some[:, None] ^ flips).ravel().view(np.int64)), pa.array(np.repeat(some, len(flips)).view(np.int64))],
                    ["point", "a"])

    crowded = found.where("b is null").select("a").distinct().repartition("a")
    first = F.min("a").over(Window.partitionBy("point"))  # at most one member for each flip meets at a point
    met = crowded.mapInArrow(to_meeting_points, "point long, a long").select("a", first.alias("b")).where("a <> b")
    if max_bits % 2:  # both halves are rounded up then, so some that meet are one bit too far apart
        met = met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return found.where("b is not null").unionByName(met).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id, fingerprint, component_id``.

    Documents whose fingerprints differ in ``max_bits`` bits at most are linked, and ``component_id`` is the
    smallest doc_id reachable over links, the document's own included. Null and empty texts have fingerprint 0
    and link like any other. Rows that repeat a doc_id each get a row. A row without a doc_id gets its group's
    id, null if no row of the group has one. Other columns are ignored; an empty table gives an empty result.
    """
    spark, run = docs.sparkSession, run_folder(docs.sparkSession, "near_duplicates")
    fingerprints(docs, shingle_words).write.parquet(f"{run}/fingerprints")
    marked = spark.read.parquet(f"{run}/fingerprints")
    marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")).write.parquet(f"{run}/distinct")
    distinct = spark.read.parquet(f"{run}/distinct")
    groups = connected_components(fingerprint_links(distinct, max_bits), "a", "b").withColumnRenamed("node", "fingerprint")
    smallest = groups.join(distinct, "fingerprint").groupBy("component").agg(F.min("first").alias("smallest"))
    linked = groups.join(smallest, "component").select("fingerprint", "smallest")
    named = distinct.join(linked, "fingerprint", "left").select("fingerprint", "rows", F.coalesce("smallest", "first").alias("component_id"))
    named.write.parquet(f"{run}/named")
    return with_group(marked, spark.read.parquet(f"{run}/named"))


def with_group(marked: DataFrame, named: DataFrame, shares: int = 1000) -> DataFrame:
    """Adds the ``component_id`` of its fingerprint to each row, however many rows share one.

    ``named`` has the number of ``rows`` of each fingerprint. Fewer than ``shares`` fingerprints can hold more than that
    part of all rows each; those travel to the rows. The others meet their rows by key, so no task gets a large group.
    """
    total = named.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    hot = F.broadcast(named.where(F.col("rows") * shares > total).select("fingerprint", "component_id"))
    rest = marked.join(hot, "fingerprint", "left_anti").join(named.where(F.col("rows") * shares <= total).hint("merge"), "fingerprint")
    columns = ["doc_id", "fingerprint", "component_id"]
    return marked.join(hot, "fingerprint").select(*columns).unionByName(rest.select(*columns))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near copies; columns and texts stay as they are.

    It is the one with the smallest doc_id. Among rows that share that id, or in a group without any, one row stays.
    """
    spark, run = docs.sparkSession, run_folder(docs.sparkSession, "drop_near_duplicates")
    # Columns go by number, so that none is taken for the row's own number.
    docs.select(F.monotonically_increasing_id().alias("row"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)]).write.parquet(f"{run}/documents")
    numbered = spark.read.parquet(f"{run}/documents")
    doc_id, text = (F.col(f"c{docs.columns.index(c)}") for c in ("doc_id", "text"))
    place = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), F.col("row").alias("row"))
    groups = near_duplicates(numbered.select(place.alias("doc_id"), text.alias("text")), shingle_words, max_bits)
    dropped = groups.where("doc_id.row <> component_id.row").select("doc_id.row")
    return numbered.join(dropped, "row", "left_anti").select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)])
