"""Streaming jobs over tables that arrive as a growing folder of Parquet files.

Every job reads its source with ``readStream`` (files in arrival order,
``maxFilesPerTrigger`` per micro-batch), keeps its progress and state in a
checkpoint folder, and can be stopped and restarted without losing or
double counting rows: the file source log records which files each batch
read, and sinks are either the exactly-once file sink (append jobs) or a
key-based merge of absolute values per batch (aggregate jobs), which gives
the same table if a batch is replayed after a failure.

Aggregates keep late rows of any age in their own period, so they run
without a watermark; their state is one row per output key. Deduplicating
jobs keep every key they have seen (as the result requires); sessions from
``feira.build_session`` keep that state in the RocksDB state store, off the
JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feira.functions.dates import days_between, month_start
from feira.model import TABLE_SCHEMAS
from feira.plans.maintenance import merge_by_key
from feira.plans.quality import LINE_COLUMNS
from feira.session import run_folder

BUCKETS = 16


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_trigger: int = 1) -> DataFrame:
    """A marketplace table arriving as Parquet files in ``source_dir``, read in file arrival order."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def _start(df: DataFrame, checkpoint: str, mode: str, available_now: bool, sink=None, path: str | None = None,
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").option("path", path).start()


def _merge_sink(table_path: str, keys: list[str], partition_column: str):
    """Merges each micro-batch by its keys, which fix the partition: only partitions with new values are read."""
    def sink(batch: DataFrame, epoch_id: int) -> None:
        merge_by_key(batch.sparkSession, table_path, batch, keys, partition_column, stays_put=True)
    return sink


def _bucket(*cols: str):
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(BUCKETS)).cast("int")


# ----------------------------------------------------------------------------- aggregates


def monthly_orders_by_state(
    orders: DataFrame, customers: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Keep ``state, period, count`` current in the table at ``table_path`` as orders stream in."""
    joined = orders.select("customer_id", month_start("purchase_timestamp").alias("period")).join(
        customers.select(F.col("id").alias("customer_id"), "state"), "customer_id"
    )
    counts = joined.groupBy("state", "period").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, checkpoint, "update", available_now, _merge_sink(table_path, ["state", "period"], "period"))


def read_monthly_orders(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select("state", "period", "count")


def daily_revenue_by_state(
    lines: DataFrame, purchases: DataFrame, customers: DataFrame, table_path: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``state, day, lines, revenue`` current as item lines stream in (orders and customers static).

    Orders meet their customers once, when the job starts; each micro-batch reads the state and day of an order from there.
    """
    spark = lines.sparkSession
    placed = f"{run_folder(spark, 'daily_revenue_by_state')}/orders"
    orders = purchases.select(F.col("id").alias("order_id"), "customer_id", F.to_date("purchase_timestamp").alias("day"))
    states = customers.select(F.col("id").alias("customer_id"), "state")
    orders.join(states, "customer_id").select("order_id", "state", "day").write.parquet(placed)
    joined = lines.select("order_id", "price").join(spark.read.parquet(placed), "order_id")
    daily = joined.groupBy("state", "day").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    daily = daily.withColumn("month", F.trunc("day", "month"))
    return _start(daily, checkpoint, "update", available_now, _merge_sink(table_path, ["state", "day"], "month"))


def read_daily_revenue(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select("state", "day", "lines", F.col("revenue").cast("double").alias("revenue"))


def seller_scores(
    reviews: DataFrame, order_products: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Running review mean per seller as reviews stream in; each review counts once per line of its order.

    The few reviews of a micro-batch meet the item lines as they are stored, so only
    lines of reviewed orders are grouped.
    """
    joined = reviews.select("order_id", "score").join(order_products.select("order_id", "seller_id"), "order_id")
    per_seller = joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("score").cast("long").alias("score_sum")
    ).withColumn("bucket", _bucket("seller_id"))
    return _start(per_seller, checkpoint, "update", available_now, _merge_sink(table_path, ["seller_id"], "bucket"))


def read_seller_scores(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(
        "seller_id", "reviews", (F.col("score_sum").cast("double") / F.col("reviews")).alias("mean_score")
    )


def hourly_orders_windowed(
    orders: DataFrame, table_path: str, checkpoint: str, lateness: str = "2 hours", available_now: bool = True,
) -> StreamingQuery:
    """Tumbling one-hour order counts; rows later than ``lateness`` behind the newest seen are dropped."""
    timed = orders.select(F.col("purchase_timestamp").cast("timestamp").alias("event_time"))
    counts = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("orders"))
        .select(
            F.col("window.start").cast("timestamp_ntz").alias("window_start"),
            F.col("window.end").cast("timestamp_ntz").alias("window_end"),
            "orders",
        )
    )
    return _start(counts, checkpoint, "append", available_now, path=table_path)


# ----------------------------------------------------------------------------- append-only


def dedupe_order_lines(lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct item line once to a clean table, however far apart its copies arrive."""
    return _start(lines.dropDuplicates(list(LINE_COLUMNS)), checkpoint, "append", available_now, path=table_path)


def review_ingest(reviews: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct review row once, text stored exactly as received."""
    return _start(reviews.dropDuplicates(reviews.columns), checkpoint, "append", available_now, path=table_path)


def late_delivery_alerts(orders: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """One alert per delivered order that arrived after its estimate, with whole days late."""
    late = orders.where(
        (F.col("status") == "delivered")
        & (F.col("delivered_customer_date") > F.col("estimated_delivery_date"))
    ).dropDuplicates(["id"])
    alerts = late.select(
        F.col("id").alias("order_id"), "customer_id",
        F.floor(days_between("estimated_delivery_date", "delivered_customer_date")).cast("int").alias("days_late"),
    )
    return _start(alerts, checkpoint, "append", available_now, path=table_path)
