"""Iterative graph algorithms on edge DataFrames.

Each iteration is a pair of joins and aggregations; the result of every
iteration is written with a reliable ``checkpoint()`` to the shared
checkpoint folder, which cuts the lineage (a lost executor recomputes one
iteration, not all of them) and keeps the plans small. Only scalars (a
change count, a maximum difference, a dangling-rank sum) reach the driver.

PageRank over "bought in the same order" never materialises product pairs:
with ``x_p = rank_p / weighted_degree_p`` the rank a product receives is
``sum over its orders of (S_o - x_q)`` where ``S_o`` is the sum of ``x`` over
the order's products. That needs only the order-product incidence, so an
order with n products costs n rows, not n^2 pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.session import ensure_checkpoint_dir, remove_own_folder, run_folder


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of an undirected graph; returns ``node, component`` with the smallest node id.

    Every node starts with its own id as label. In each round a node takes
    the smallest label among its neighbours, hands it on to the node its
    own label points at, and then jumps to its label's label, so labels
    travel exponentially far and a long chain needs few rounds. The loop
    ends when a round changes nothing, which means that both ends of every
    edge carry the same label. An edge from a node to itself keeps a node
    without other links. Each round is written to the shared folder, so a
    lost executor repeats one round at most.
    """
    spark = edges.sparkSession
    run = run_folder(spark, "connected_components")
    both = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().write.parquet(f"{run}/links")
    links = spark.read.parquet(f"{run}/links")
    links.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct().write.parquet(f"{run}/round-0")
    labels, done = spark.read.parquet(f"{run}/round-0"), 0
    while True:
        near = (
            links.where("a <> b").join(labels.select(F.col("node").alias("b"), "label"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        )
        handed_on = near.join(labels, "node").select(F.col("label").alias("node"), F.col("near").alias("label"))
        unknown = F.lit(None).cast(labels.schema["label"].dataType).alias("old")
        hooked = (
            labels.select("node", "label", F.col("label").alias("old"))
            .unionByName(near.select("node", F.col("near").alias("label"), unknown))
            .unionByName(handed_on.select("node", "label", unknown))
            .groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        )
        jump = hooked.select(F.col("node").alias("label"), F.col("label").alias("next"))
        done += 1
        hooked.join(jump, "label").select("node", F.least("label", "next").alias("label"), "old").write.parquet(
            f"{run}/round-{done}")
        written = spark.read.parquet(f"{run}/round-{done}")
        remove_own_folder(spark, f"{run}/round-{done - 1}")
        labels = written.select("node", "label")
        if not written.where("label <> old").limit(1).count():
            return labels.withColumnRenamed("label", "component")


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of a bipartite graph; returns ``left, component`` with the smallest left id.

    All left nodes of one right node belong together, so each is linked to
    the smallest of them: as many links as edges, and the right side drops
    out of the graph.
    """
    edges = edges.select(left, right).distinct()
    first = edges.groupBy(right).agg(F.min(left).alias("_first"))
    return connected_components(edges.join(first, right), left, "_first").withColumnRenamed("node", left)


def copurchase_pagerank(
    incidence: DataFrame, node: str, group: str, damping: float = 0.85, tol: float = 1e-10,
) -> DataFrame:
    """PageRank of ``node`` over the weighted graph "shares a ``group``" (weight = shared groups).

    ``incidence`` has one row per (group, node); repeats are ignored. A node
    without edges spreads its rank evenly over all nodes. Iterates until no
    rank moves by more than ``tol``; since every round shrinks the error by
    ``damping``, that bounds the rounds, and a run that needs more raises.
    Returns ``node, rank``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    spark = incidence.sparkSession
    ensure_checkpoint_dir(spark)
    inc = incidence.select(group, node).distinct()
    sizes = inc.groupBy(group).agg(F.count(F.lit(1)).alias("_d"))
    inc = inc.join(sizes, group).checkpoint()
    nodes = inc.groupBy(node).agg(
        F.sum(F.col("_d") - 1).alias("_w"), F.count(F.when(F.col("_d") > 1, True)).alias("_c")
    ).checkpoint()
    n = nodes.count()
    multi = inc.where(F.col("_d") > 1).select(group, node).checkpoint()
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    dangling = ranks.where(F.col("_w") == 0).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    # The sum of all moves is at most 2 * damping^round, so this many rounds always suffice.
    rounds = 10 + math.ceil(math.log(max(tol, 1e-15) / 2) / math.log(damping)) if damping else 10
    for _ in range(rounds):
        x = ranks.select(node, F.when(F.col("_w") > 0, F.col("rank") / F.col("_w")).otherwise(0.0).alias("_x"))
        mx = multi.join(x, node).withColumn("_s", F.sum("_x").over(Window.partitionBy(group)))
        flow = mx.groupBy(node).agg(F.sum(F.col("_s") - F.col("_x")).alias("_flow"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(flow, node, "left").select(
            node, "_w", "_c", F.col("rank").alias("_old"),
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_flow"), F.lit(0.0))).alias("rank"),
        ).checkpoint()
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("_old"))).alias("moved"),
            F.coalesce(F.sum(F.when(F.col("_w") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ).first()
        ranks, dangling = new.drop("_old"), stats["dangling"]
        if stats["moved"] is None or stats["moved"] <= tol:
            return ranks.select(node, "rank")
    raise RuntimeError(f"ranks still move by {stats['moved']} after {rounds} rounds; tol {tol} is below their precision")
