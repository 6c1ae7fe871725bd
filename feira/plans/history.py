"""The stored history of order statuses, kept right while changes arrive late, repeatedly and in any order.

The history is a table of time spans: one row for each status an order had, from its change to the next. A late change splits the span
it falls into. Each status of an order counts from the earliest time reported for it, so the history follows from the set
of changes alone, whatever order they came in and however often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.session import run_folder
from feira.sources.sinks import (
    finish_swap, in_partitions, path_exists, replace_folder_atomically, replace_partitions, touched_partitions,
)

#: The steps of an order, in the order in which they follow each other at equal times, and their times in the orders table.
STATUS_TIMES = {
    "created": "purchase_timestamp", "approved": "approved_at", "shipped": "delivered_carrier_date", "delivered": "delivered_customer_date",
}
#: The history is stored in so many parts by order id; a batch rewrites the parts its orders are in.
PARTS = 64


def status_changes(purchases: DataFrame) -> DataFrame:
    """``order_id, status, time`` for every step that the orders table has a time for."""
    steps = F.array(*(F.struct(F.lit(status).alias("status"), F.col(column).alias("time")) for status, column in STATUS_TIMES.items()))
    return purchases.select(F.col("id").alias("order_id"), F.inline(steps)).where("time is not null")


def _spans(changes: DataFrame) -> DataFrame:
    """``order_id, status, valid_from, valid_to, part`` from one row per order and status."""
    place = F.coalesce(F.array_position(F.array(*map(F.lit, STATUS_TIMES)), F.col("status")), F.lit(0))
    following = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("valid_from", place, "status"))
    spans = changes.select("order_id", "status", "valid_from", following.alias("valid_to"), "part")
    # Each part goes to as few files as its size asks for.
    return spans.hint("rebalance", "part")


def merge_status_changes(spark: SparkSession, path: str, changes: DataFrame, parts: int = PARTS) -> DataFrame:
    """Merge changes (``order_id, status, time``) into the history stored at ``path`` and return it: ``order_id, status, valid_from, valid_to``.

    Changes without an order, status or time are left out. Changes that the history already knows cost a look, and nothing is
    written for them. For the others only the orders they belong to get new spans, and only those parts of the table are rewritten
    that hold such orders. ``parts`` must stay the same for the life of a table. A swap of parts that stopped halfway is completed first.
    """
    finish_swap(spark, path)
    known = changes.where("order_id is not null and status is not null and time is not null")
    known = known.groupBy("order_id", "status").agg(F.min("time").alias("valid_from"))
    known = known.withColumn("part", F.pmod(F.xxhash64("order_id"), F.lit(parts)).cast("int"))
    if not path_exists(spark, path):
        replace_folder_atomically(spark, _spans(known), path, partition_by="part")
        return read_status_history(spark, path)

    stored = spark.read.parquet(path)
    news_path = f"{run_folder(spark, 'status_changes')}/news"
    earlier = stored.select("order_id", "status", F.col("valid_from").alias("since"))
    news = known.join(earlier, ["order_id", "status"], "left").where("since is null or valid_from < since").drop("since")
    news.write.parquet(news_path)
    news = spark.read.parquet(news_path)
    touched = touched_partitions(news, "part")
    if touched:
        affected = stored.where(in_partitions("part", [value for value, _ in touched]))
        orders = news.select("order_id").distinct()
        same = affected.join(orders, "order_id", "left_anti")
        changed = affected.join(orders, "order_id", "left_semi").select("order_id", "status", "valid_from", "part").unionByName(news)
        changed = changed.groupBy("order_id", "status", "part").agg(F.min("valid_from").alias("valid_from"))
        replace_partitions(spark, same.unionByName(_spans(changed)), path, "part", [text for _, text in touched])
    return read_status_history(spark, path)


def read_status_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history: ``order_id, status, valid_from, valid_to`` (NULL for an order's last status).

    If a merge stopped halfway, merge again or call ``finish_swap`` first. Reading never does so itself, since a merge may be running.
    """
    return spark.read.parquet(path).select("order_id", "status", "valid_from", "valid_to")
