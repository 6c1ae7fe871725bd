"""Nearest neighbours by cosine with a vantage-point tree per shard.

Vectors are scaled to length one, where the nearest by cosine are the nearest by distance. Each belongs to the region of its nearest pivot,
one of a bounded number of vectors, and a region is cut into shards of bounded size. A shard splits its vectors by their distance from a vantage
point, again and again. A query that has found neighbours within some distance skips the far side of a split if no vector there can be nearer, by the
triangle inequality. With ``factor`` below one that bound is tightened: more is skipped, and some neighbours may be missed; with
one the search is exact.

Queries search their own region first. What they find there bounds how far they have to look, so the same inequality rules out whole regions:
neither their vectors nor the query are sent anywhere for those. The queries pass through each shard in batches, so a task holds one shard
and one batch at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.session import run_folder

LEAF = 64
SLACK = 1e-7  # for rounding of distances, which are least precise near 0
MOST_PIVOTS = 1024
#: Directions whose coordinates agree to so many binary places are one.
PLACES = 40
NO_PIVOT = -1


def units(vectors: np.ndarray) -> np.ndarray:
    """The rows scaled to length one, in extended precision, so that multiples of a vector agree."""
    wide = vectors.astype(np.longdouble)
    return wide / np.sqrt((wide * wide).sum(1, keepdims=True))


class VantageTree:
    """Vectors of one shard by direction. Vectors of one direction share a place, which offers the ``per_place`` smallest of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, per_place: int):
        unit = units(vectors)
        direction = np.rint(unit * 2**PLACES).astype(np.int64)
        order = np.lexsort((ids, *direction.T[::-1]))
        direction = direction[order]
        new = np.concatenate(([True], (direction[1:] != direction[:-1]).any(1)))
        starts = np.flatnonzero(new)
        rank = np.arange(len(ids)) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
        some = rank < per_place
        self.ids, self.vectors = ids, vectors
        self.rows = np.full((len(starts), per_place), -1, np.int64)
        self.rows[(np.cumsum(new) - 1)[some], rank[some]] = order[some]
        self.unit = unit[order[starts]].astype(np.float64)
        self.root = self._build(np.arange(len(starts)))

    def _build(self, members: np.ndarray):
        """A leaf is its members; a split is the vantage point, the median distance and the sides within and beyond it."""
        if len(members) <= LEAF:
            return members
        vantage = self.unit[members[len(members) // 2]]
        away = np.sqrt(np.maximum(0, 2 - 2 * self.unit[members] @ vantage))
        middle = float(np.median(away))
        near = away <= middle
        if near.all():
            near = away < middle
        if near.all() or not near.any():
            return members
        return vantage, middle, self._build(members[near]), self._build(members[~near])

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and places of the ``k + 1`` nearest places of each query, its own included; infinite where there are fewer."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        best, places = np.full((len(ids), k + 1), np.inf), np.zeros((len(ids), k + 1), np.int64)

        def visit(node, who):
            if not len(who):
                return
            if isinstance(node, np.ndarray):
                away = np.sqrt(np.maximum(0, 2 - 2 * unit[who] @ self.unit[node].T))
                away = np.concatenate([best[who], away], axis=1)
                held = np.concatenate([places[who], np.broadcast_to(node, (len(who), len(node)))], axis=1)
                first = np.argpartition(away, k, axis=1)[:, : k + 1]
                best[who], places[who] = np.take_along_axis(away, first, 1), np.take_along_axis(held, first, 1)
                return
            vantage, middle, within, beyond = node
            away = np.sqrt(np.maximum(0, 2 - 2 * unit[who] @ vantage))
            inside = away <= middle
            visit(within, who[inside])
            visit(beyond, who[~inside])
            reach = factor * best[who].max(1) + SLACK
            visit(beyond, who[inside & (middle - away <= reach)])
            visit(within, who[~inside & (away - middle <= reach)])

        visit(self.root, np.arange(len(ids)))
        return best, places


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows, worked out in extended precision and rounded once, so equal directions tie."""
    return (units(a) * units(b)).sum(1).astype(np.float64)


def _found(tree: VantageTree, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> pa.RecordBatch:
    """The ``k`` nearest vectors of one shard for each query."""
    best, places = tree.search(ids, queries, k, factor)
    who, at = np.nonzero(np.isfinite(best))
    rows = tree.rows[places[who, at]]
    pair, nth = np.nonzero(rows >= 0)
    who, row = who[pair], rows[pair, nth]
    other = ids[who] != tree.ids[row]
    who, row = who[other], row[other]
    query, score = ids[who], cosines(queries[who], tree.vectors[row])
    order = np.lexsort((tree.ids[row], -score, query))
    query, other, score = query[order], tree.ids[row][order], score[order]
    starts = np.concatenate(([True], query[1:] != query[:-1])) if len(query) else np.zeros(0, bool)
    rank = np.arange(len(query)) - np.maximum.accumulate(np.where(starts, np.arange(len(query)), 0))
    return pa.RecordBatch.from_arrays([pa.array(x[rank < k]) for x in (query, other, score)], ["query_id", "vec_id", "score"])


def _matrices(batch: pa.RecordBatch, lengths: str, vectors: str):
    """Row numbers and vectors of a batch for each length of vector."""
    sizes, values = batch.column(lengths).to_numpy(), batch.column(vectors)
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield size, rows, values.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), -1)


def _search_shards(held: DataFrame, asked: DataFrame, shards: int, k: int, factor: float) -> DataFrame:
    """``query_id, vec_id, score``: for each query the nearest vectors in each shard that it asks. One task searches one shard."""
    columns = ["shard", "length", "asks", "vec_id", "embedding"]
    rows = held.withColumn("asks", F.lit(False)).select(columns).unionByName(asked.withColumn("asks", F.lit(True)).select(columns))

    def search(batches):
        """Rows come shard by shard and length by length: first the vectors, then the queries."""
        key, ids, parts, tree = None, [], [], None
        for batch in batches:
            shard, size, asks, all_ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            cuts = np.flatnonzero((np.diff(shard) != 0) | (np.diff(size) != 0) | (asks[1:] != asks[:-1])) + 1 if len(shard) else []
            for a, b in zip([0, *cuts], [*cuts, len(shard)]):
                if a == b:
                    continue
                own, matrix = all_ids[a:b], batch.column(4).slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
                if key != (shard[a], size[a]):
                    key, ids, parts, tree = (shard[a], size[a]), [], [], None
                if not asks[a]:
                    ids.append(own)
                    parts.append(matrix)
                elif ids:
                    tree = tree or VantageTree(np.concatenate(ids), np.concatenate(parts), k + 1)
                    for at in range(0, b - a, 2048):
                        yield _found(tree, own[at : at + 2048], matrix[at : at + 2048], k, factor)

    gathered = rows.repartitionById(shards, "shard").sortWithinPartitions("shard", "length", "asks")
    return gathered.mapInArrow(search, "query_id long, vec_id long, score double")


def nearest(
    vectors: DataFrame, is_query: F.Column, k: int = 5, factor: float = 1.0, shard_rows: int = 10_000,
) -> DataFrame:
    """The ``k`` nearest other vectors of every row of ``vectors`` (vec_id, embedding) for which ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``: nearest first, from rank 1, ties to the smaller vec_id; fewer rows where there
    are fewer candidates. Vectors that are null, zero, or hold null or non-finite components take no part, as do those
    without vec_id. Of rows that repeat a vec_id, the smallest vector counts. Vectors of different lengths are compared
    with their like only. Other columns are ignored; an empty table gives an empty result.

    One pivot for ``shard_rows`` vectors, ``MOST_PIVOTS`` at most, and one row for each region are gathered on the driver.
    """
    spark, run = vectors.sparkSession, run_folder(vectors.sparkSession, "neighbours")
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("embedding"), is_query.alias("asks"))
    good = good.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    one = good.groupBy("vec_id").agg(F.min(F.struct("embedding", "asks")).alias("v")).select("vec_id", F.size("v.embedding").alias("length"), "v.*")

    wanted = min(MOST_PIVOTS, max(1, -(-vectors.count() // shard_rows)))
    pivots: dict[int, list] = {}
    for row in good.select("embedding").orderBy(F.xxhash64("vec_id"), "embedding").limit(wanted).collect():
        pivots.setdefault(len(row.embedding), []).append(row.embedding)
    pivots = {size: units(np.array(rows)).astype(np.float64) for size, rows in pivots.items()}
    shared = spark.sparkContext.broadcast(pivots)

    def place(batches):
        for batch in batches:
            region, away = np.full(len(batch), NO_PIVOT, np.int32), np.full(len(batch), np.inf)
            for size, rows, matrix in _matrices(batch, "length", "embedding"):
                if size in shared.value:
                    distance = np.sqrt(np.maximum(0, 2 - 2 * units(matrix).astype(np.float64) @ shared.value[size].T))
                    region[rows], away[rows] = distance.argmin(1), distance.min(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(region), pa.array(away)], [*batch.schema.names, "region", "away"])

    one.mapInArrow(place, "vec_id long, length int, embedding array<double>, asks boolean, region int, away double").write.parquet(f"{run}/placed")
    placed = spark.read.parquet(f"{run}/placed")
    found = placed.groupBy("length", "region").agg(F.max("away").alias("radius"), F.count(F.lit(1)).alias("rows")).orderBy("length", "region").collect()
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    parts = [-(-r.rows // shard_rows) for r in found]
    first = np.concatenate(([0], np.cumsum(parts))).tolist()
    regions = F.broadcast(spark.createDataFrame(  # a row for each pivot
        [(r.length, r.region, start, n) for r, start, n in zip(found, first, parts)], "length int, region int, first int, parts int"))
    radii = {(r.length, r.region): r.radius for r in found}

    to_all = F.explode(F.sequence(F.col("first"), F.col("first") + F.col("parts") - 1)).alias("shard")
    held = placed.join(regions, ["length", "region"]).withColumn("shard", F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    queries = placed.where("asks").select("vec_id", "length", "embedding", "region")
    own = queries.join(regions, ["length", "region"]).select("vec_id", "length", "embedding", to_all)
    _search_shards(held, own, first[-1], k, factor).write.parquet(f"{run}/near")
    near = spark.read.parquet(f"{run}/near")
    if len(found) == 1:
        return _ranked(near, k)
    bounds = _ranked(near, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))

    def reach(batches):
        """The other regions that may hold a vector nearer than the worst one found."""
        for batch in batches:
            home, bound = batch.column("region").to_numpy(), batch.column("bound").to_numpy(zero_copy_only=False)
            limit = np.where(np.isnan(bound), np.inf, factor * np.sqrt(np.maximum(0, 2 - 2 * bound)) + SLACK)
            out = [[] for _ in home]
            for size, rows, matrix in _matrices(batch, "length", "embedding"):
                at = [region for length, region in radii if length == size and region != NO_PIVOT]
                if at:
                    distance = np.sqrt(np.maximum(0, 2 - 2 * units(matrix).astype(np.float64) @ shared.value[size][at].T))
                    near_enough = distance - np.array([radii[size, region] for region in at]) <= limit[rows, None]
                    for row, kept in zip(rows.tolist(), near_enough):
                        out[row] = [region for region, keep in zip(at, kept) if keep and region != home[row]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("length"), batch.column("embedding"), pa.array(out, pa.list_(pa.int32()))], ["vec_id", "length", "embedding", "regions"])

    far = queries.join(bounds, "vec_id", "left").mapInArrow(reach, "vec_id long, length int, embedding array<double>, regions array<int>")
    far = far.select("vec_id", "length", "embedding", F.explode("regions").alias("region")).join(regions, ["length", "region"])
    far.select("vec_id", "length", "embedding", to_all).write.parquet(f"{run}/far")
    far = spark.read.parquet(f"{run}/far")
    visited = held.join(far.select("shard").distinct(), "shard", "left_semi")
    return _ranked(near.unionByName(_search_shards(visited, far, first[-1], k, factor)), k)


def _ranked(close: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of what the shards found."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return close.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
