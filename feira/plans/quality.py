"""Data quality: deduplication, quarantine of bad item lines and rule-violation counts.

Orphan checks are left-anti joins against the parent keys; duplicates are
found by grouping on every column (NULLs compare equal), so no rule needs
more than one shuffle per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.model import TABLE_NAMES, Marketplace

LINE_COLUMNS = ("order_id", "item_number", "product_id", "seller_id", "shipping_limit_date", "price", "freight")


def dedupe_order_lines(m: Marketplace) -> DataFrame:
    """One row per distinct item line (all seven columns equal, NULLs equal)."""
    return m.order_products.select(*LINE_COLUMNS).distinct()


DEDUPE_ORDER_LINES_SQL = "SELECT DISTINCT order_id, item_number, product_id, seller_id, shipping_limit_date, price, freight FROM order_products"


def lines_with_reason(m: Marketplace) -> DataFrame:
    """Item lines with ``reason``: the first missing parent (order, product, seller) or NULL."""
    lines = m.order_products.select(*LINE_COLUMNS)
    order_ids = m.purchases.select(F.col("id").alias("_order")).distinct()
    product_ids = m.products.select(F.col("id").alias("_product")).distinct()
    seller_ids = m.sellers.select(F.col("id").alias("_seller")).distinct()
    flagged = (
        lines.join(order_ids, lines["order_id"] == order_ids["_order"], "left")
        .join(product_ids, F.col("product_id") == product_ids["_product"], "left")
        .join(seller_ids, F.col("seller_id") == seller_ids["_seller"], "left")
    )
    reason = (
        F.when(F.col("_order").isNull(), "orphan_order")
        .when(F.col("_product").isNull(), "orphan_product")
        .when(F.col("_seller").isNull(), "orphan_seller")
    )
    return flagged.select(*LINE_COLUMNS, reason.alias("reason"))


def split_order_lines(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` of ``lines_with_reason``: every line lands in exactly one of them.

    Lines whose order, product or seller is missing go to quarantine with
    that reason (every copy). Of k identical remaining lines one stays clean
    and k-1 are quarantined as ``duplicate`` with ``dup_index`` 1..k-1.
    Copies are numbered by an aggregate count and ``explode(sequence)``
    rather than a window, so a line repeated many times never gathers its
    copies into one task beyond the count itself.
    """
    orphans = flagged.where(F.col("reason").isNotNull()).withColumn("dup_index", F.lit(None).cast("int"))
    copies = flagged.where(F.col("reason").isNull()).groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_k"))
    clean = copies.select(*LINE_COLUMNS)
    dups = copies.where(F.col("_k") > 1).select(
        *LINE_COLUMNS, F.explode(F.sequence(F.lit(1), (F.col("_k") - 1).cast("int"))).alias("dup_index")
    ).withColumn("reason", F.lit("duplicate"))
    cols = [*LINE_COLUMNS, "reason", "dup_index"]
    quarantine = orphans.select(*cols).unionByName(dups.select(*cols))
    return clean, quarantine


# Row-level rules per table, besides key_null and duplicate_row which every table has.
ROW_RULES = {
    "reviews": {"score_range": "score < 1 OR score > 5"},
    "order_products": {"negative_money": "price < 0 OR freight < 0"},
    "payments": {"negative_money": "value < 0"},
    "purchases": {"delivered_without_date": "status = 'delivered' AND delivered_customer_date IS NULL"},
}

# Parent-key rules: (table, rule, column, parent table).
ORPHAN_RULES = (
    ("order_products", "orphan_order", "order_id", "purchases"),
    ("reviews", "orphan_order", "order_id", "purchases"),
    ("payments", "orphan_order", "order_id", "purchases"),
    ("order_products", "orphan_product", "product_id", "products"),
    ("order_products", "orphan_seller", "seller_id", "sellers"),
    ("purchases", "orphan_customer", "customer_id", "customers"),
)


def validation_counts(m: Marketplace) -> DataFrame:
    """``table, rule, violations`` for every rule of every table (0 included).

    All row rules of a table come from one aggregation over its distinct
    rows (grouping on every column, with the repeat count), so each table
    is scanned and shuffled once for them; orphan rules are one left-anti
    join each against the parent's ids.
    """
    parts: list[DataFrame] = []
    for name in TABLE_NAMES:
        df = m.table(name)
        rules = {"key_null": F.col(df.columns[0]).isNull(),
                 **{rule: F.expr(cond) for rule, cond in ROW_RULES.get(name, {}).items()}}
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        counts = groups.agg(
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicate_row"),
            *[F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).alias(rule) for rule, cond in rules.items()],
        )
        names = ["key_null", "duplicate_row", *[r for r in rules if r != "key_null"]]
        stacked = F.expr("stack({}, {})".format(len(names), ", ".join(f"'{r}', `{r}`" for r in names)))
        parts.append(counts.select(F.lit(name).alias("table"), stacked.alias("rule", "violations")))
    for table, rule, column, parent in ORPHAN_RULES:
        ids = m.table(parent).select(F.col("id").alias(column))
        orphans = m.table(table).select(column).join(ids, column, "left_anti").agg(F.count(F.lit(1)).alias("v"))
        parts.append(orphans.select(F.lit(table).alias("table"), F.lit(rule).alias("rule"), F.col("v").alias("violations")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table", "rule", F.col("violations").cast("bigint").alias("violations"))
