"""Table maintenance: key-based merges, incremental report refresh, exports and the report registry.

Parquet folders have no transactions, so merges rewrite only the partitions
they touch. The new partitions are written to a staging folder while the
table is still whole; then each old partition folder is moved aside and
the new one renamed into place (``feira.sources.sinks.replace_partitions``),
so no job overwrites files it is still reading and nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.dates import month_start
from feira.model import Marketplace
from feira.operators.series import null_safe_join
from feira.plans import reports, sales
from feira.session import remove_own_folder, run_folder
from feira.sources.sinks import (
    finish_swap, in_partitions, partitions_with_marker, path_exists, publish_report, read_report, replace_folder_atomically,
    replace_partitions, touched_partitions, write_text_file,
)

# ----------------------------------------------------------------------------- merges


def write_partitioned(df: DataFrame, path: str, partition_column: str) -> None:
    """Create (or replace, moving the old table aside) a table partitioned by ``partition_column``."""
    replace_folder_atomically(df.sparkSession, df, path, partition_by=partition_column)


@contextmanager
def written_once(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``df`` as a table in a folder of this run, for steps that would each compute it again; the folder goes when they are done."""
    spark = df.sparkSession
    folder = run_folder(spark, job)
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        remove_own_folder(spark, folder)


def merge_by_key(
    spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str], partition_column: str,
    latest_by: str | None = None, stays_put: bool = False,
) -> DataFrame:
    """Upsert ``updates`` into the partitioned table at ``path``: a row with an existing key replaces it.

    Keys compare NULL-safe (a NULL state is a key like any other). Only
    partitions holding an update or a replaced row are rewritten; a missing
    table is created. Of several updates with one key the one with the largest
    ``latest_by`` wins (a column that isn't stored); without it, different updates
    with one key are refused. Running the same merge again leaves the table as it is.

    ``stays_put`` says that a key fixes its partition, as a day fixes its month. Replaced rows then lie in the
    partitions of the updates, and no other part of the table is read. Each partition is then written by one task, since
    such tables hold few rows a partition and every task would else add a small file to each.
    """
    finish_swap(spark, path)
    keys = list(keys)
    cols = [c for c in updates.columns if c != latest_by]
    rest = [c for c in cols if c not in keys]
    order = [latest_by] if latest_by else []
    row = F.struct(*order, *rest)
    differ = F.lit(False) if latest_by else ~F.max(row).eqNullSafe(F.min(row))
    latest = updates.groupBy(*keys).agg(F.max(row).alias("_row"), differ.alias("_differ")).select(*keys, "_row.*", "_differ").drop(*order)
    with written_once(latest, "merge") as upd:
        if not latest_by and upd.where("_differ").limit(1).count():
            raise ValueError(f"several updates with the same {', '.join(keys)}: name the column that orders them in latest_by")
        upd = upd.select(*cols)
        if not path_exists(spark, path):
            write_partitioned(upd.repartition(partition_column) if stays_put else upd, path, partition_column)
            return spark.read.parquet(path)
        base = spark.read.parquet(path).select(*cols)
        upd_keys = upd.select(*keys)
        # The partitions to rewrite: those of the updates and, where a key may change partition, of the
        # rows they replace. Only their folders are read again for the rewrite.
        places = upd.select(partition_column)
        if not stays_put:
            places = places.unionByName(null_safe_join(base, upd_keys, keys, "left_semi").select(partition_column))
        touched = touched_partitions(places, partition_column)
        affected = base.where(in_partitions(partition_column, [v for v, _ in touched]))
        merged = null_safe_join(affected, upd_keys, keys, "left_anti").unionByName(upd)
        if stays_put:
            merged = merged.repartition(partition_column)
        replace_partitions(spark, merged, path, partition_column, [t for _, t in touched])
    return spark.read.parquet(path)


ORDERS_PARTITION = "purchase_month"


def orders_table_rows(purchases: DataFrame) -> DataFrame:
    """Orders with the month partition column the stored orders table is laid out by."""
    return purchases.withColumn(ORDERS_PARTITION, month_start("purchase_timestamp"))


def merge_order_updates(
    spark: SparkSession, orders_path: str, updates: DataFrame, latest_by: str | None = None,
) -> DataFrame:
    """Merge status changes and new orders into the stored orders table; returns the orders columns.

    ``latest_by`` names a column of the updates that says which of several changes to an order is the latest.
    """
    merged = merge_by_key(spark, orders_path, orders_table_rows(updates), ["id"], ORDERS_PARTITION, latest_by)
    return merged.drop(ORDERS_PARTITION)


# ----------------------------------------------------------------------------- incremental report


def write_monthly_orders_report(df: DataFrame, report_path: str) -> None:
    """Store a monthly orders-by-state result partitioned by month."""
    write_partitioned(df.select("state", "count", "period"), report_path, "period")


def refresh_monthly_orders(
    spark: SparkSession, report_path: str, new_orders: DataFrame, customers: DataFrame, batch_id: str,
) -> DataFrame:
    """Add a batch of newly arrived orders (late ones included) to the stored monthly report.

    Only the months present in the batch are rewritten: their stored counts
    plus the batch counts. A batch id already applied is skipped, so
    repeating a batch changes nothing. Each rewritten month folder carries
    the batch id as a hidden file, so a run that stopped between months is
    finished by a rerun without counting any month twice (rerun a stopped
    batch before the next batch rewrites its months).
    """
    finish_swap(spark, report_path)
    marker = f"{report_path}/_batches/{batch_id}"
    if not path_exists(spark, marker):
        m = Marketplace.of(spark, purchases=new_orders, customers=customers)
        counted = reports.monthly_orders_by_state(m).select("state", "period", F.col("count").alias("added"))
        month_marker = f"_batch-{batch_id}"
        applied = partitions_with_marker(spark, report_path, "period", month_marker)
        touched = [(v, t) for v, t in touched_partitions(counted, "period") if t not in applied]
        batch = counted.where(in_partitions("period", [v for v, _ in touched]))
        old = spark.read.parquet(report_path).where(in_partitions("period", [v for v, _ in touched]))
        merged = null_safe_join(old, batch, ["state", "period"], "full").select(
            "state",
            (F.coalesce(F.col("count"), F.lit(0)) + F.coalesce(F.col("added"), F.lit(0))).cast("bigint").alias("count"),
            "period",
        )
        replace_partitions(spark, merged, report_path, "period", [t for _, t in touched], marker=month_marker)
        write_text_file(spark, marker, batch_id)
    return spark.read.parquet(report_path).select("state", "period", "count")


# ----------------------------------------------------------------------------- registry and exports

REPORTS: dict[str, Callable[..., DataFrame]] = {
    "seller_score_extremes": reports.seller_score_extremes,
    "monthly_orders_by_state": reports.monthly_orders_by_state,
    "category_running_revenue": reports.category_running_revenue,
    "yearly_revenue_by_state": reports.yearly_revenue_by_state,
    "top_customers_by_order_value": reports.top_customers_by_order_value,
    "state_running_revenue": reports.state_running_revenue,
    "largest_item_volumes": reports.largest_item_volumes,
    "seller_score_change": reports.seller_score_change,
    "best_seller_by_state": reports.best_seller_by_state,
    "state_order_share": reports.state_order_share,
    "state_order_share_as_written": reports.state_order_share_as_written,
    "state_order_share_labels": reports.state_order_share_labels,
    "category_trend_matrix": reports.category_trend_matrix,
    "category_trend_matrix_as_written": reports.category_trend_matrix_as_written,
    "category_running_weight": reports.category_running_weight,
    "largest_delivered_volumes": reports.largest_delivered_volumes,
    "monthly_orders_state_pivot": sales.monthly_orders_state_pivot,
}

# The nine reports of the dashboard, in the order of its panels.
DASHBOARD_REPORTS = (
    "seller_score_extremes", "monthly_orders_by_state", "category_running_revenue", "yearly_revenue_by_state",
    "top_customers_by_order_value", "state_running_revenue", "largest_item_volumes", "seller_score_change",
    "best_seller_by_state",
)


def run_named_report(m: Marketplace, name: str, output: str | None = None, fmt: str = "parquet", **params) -> DataFrame:
    """Look a report up by name, apply its parameters, and return it (or write it and return what was written)."""
    try:
        build = REPORTS[name]
    except KeyError:
        raise KeyError(f"unknown report {name!r}; known: {', '.join(sorted(REPORTS))}") from None
    df = build(m, **params)
    if output is None:
        return df
    publish_report(m.spark, df, output, fmt)
    return read_report(m.spark, output, fmt)


def _row_count(spark: SparkSession, target: str, label: str, key: str, fmt: str = "parquet") -> DataFrame:
    return read_report(spark, target, fmt).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(label).alias(key), "rows"
    )


def export_dashboard(m: Marketplace, out_dir: str, names: Sequence[str] = DASHBOARD_REPORTS) -> DataFrame:
    """Publish each dashboard report in ``<out_dir>/<report>``, where a pointer file names its current version; returns ``report, rows``."""
    counts = []
    for name in names:
        target = f"{out_dir.rstrip('/')}/{name}"
        publish_report(m.spark, REPORTS[name](m), target)
        counts.append(_row_count(m.spark, target, name, "report"))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def revenue_state_pivot(m: Marketplace) -> DataFrame:
    """Cross table of item revenue: one row per purchase month, one column per state code."""
    from feira.operators.reshape import pivot_table
    from feira.plans.common import customer_states, order_totals, orders

    joined = order_totals(m).join(orders(m, period="month"), "order_id").join(customer_states(m), "customer_id")
    wide = pivot_table(joined, "period", "state", sales.STATE_CODES, measure=F.sum("total"), fill=None)
    return wide.select("period", *[F.coalesce(F.col(s), F.lit(0)).cast("double").alias(s) for s in sales.STATE_CODES])


def export_pivot_workbook(m: Marketplace, out_dir: str) -> DataFrame:
    """Write the monthly order and revenue cross tables as headed CSV files for a spreadsheet tool.

    Each cross table has one row per month, so a single CSV file per table
    (one task) is bounded by the calendar, not by the data volume.
    """
    sheets = {
        "orders_by_month_and_state": sales.monthly_orders_state_pivot(m),
        "revenue_by_month_and_state": revenue_state_pivot(m),
    }
    counts = []
    for name, df in sheets.items():
        target = f"{out_dir.rstrip('/')}/{name}"
        publish_report(m.spark, df.orderBy("period").coalesce(1), target, "csv")
        counts.append(_row_count(m.spark, target, name, "sheet", "csv"))
    return counts[0].unionByName(counts[1])


def write_quarantine(m: Marketplace, out_dir: str) -> tuple[str, str]:
    """Write the clean item lines and the quarantine as two tables under ``out_dir``.

    The lines meet their orders, products and sellers once; both tables are then made from what that found.
    """
    from feira.plans.quality import lines_with_reason, split_order_lines

    flagged = f"{run_folder(m.spark, 'quarantine')}/flagged"
    lines_with_reason(m).write.parquet(flagged)
    clean, quarantine = split_order_lines(m.spark.read.parquet(flagged))
    clean_path, quarantine_path = f"{out_dir}/order_products_clean", f"{out_dir}/order_products_quarantine"
    replace_folder_atomically(m.spark, clean, clean_path)
    replace_folder_atomically(m.spark, quarantine, quarantine_path)
    return clean_path, quarantine_path
