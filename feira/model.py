"""Table schemas of the marketplace export and a lazy bundle of its tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Reads use the
declared schema, so no footer inference runs and the timestamp columns stay
``TIMESTAMP_NTZ`` (local time without a zone).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ID = T.LongType()
_MONEY = T.DecimalType(12, 2)
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "purchases": _schema(
        ("id", _ID), ("customer_id", _ID), ("status", T.StringType()),
        ("purchase_timestamp", _TS), ("approved_at", _TS), ("delivered_carrier_date", _TS),
        ("delivered_customer_date", _TS), ("estimated_delivery_date", _TS),
    ),
    "order_products": _schema(
        ("order_id", _ID), ("item_number", T.IntegerType()), ("product_id", _ID), ("seller_id", _ID),
        ("shipping_limit_date", _TS), ("price", _MONEY), ("freight", _MONEY),
    ),
    "reviews": _schema(
        ("id", _ID), ("order_id", _ID), ("score", T.IntegerType()), ("comment_title", T.StringType()),
        ("comment_message", T.StringType()), ("creation_date", _TS), ("answer_timestamp", _TS),
    ),
    "payments": _schema(
        ("order_id", _ID), ("sequential", T.IntegerType()), ("type", T.StringType()),
        ("installments", T.IntegerType()), ("value", _MONEY),
    ),
    "customers": _schema(
        ("id", _ID), ("unique_id", T.StringType()), ("zip_prefix", T.StringType()),
        ("city", T.StringType()), ("state", T.StringType()),
    ),
    "sellers": _schema(("id", _ID), ("zip_prefix", T.StringType()), ("city", T.StringType()), ("state", T.StringType())),
    "products": _schema(
        ("id", _ID), ("category_name", T.StringType()), ("name_length", T.IntegerType()),
        ("description_length", T.IntegerType()), ("photos", T.IntegerType()), ("weight", T.IntegerType()),
        ("length", T.IntegerType()), ("height", T.IntegerType()), ("width", T.IntegerType()),
    ),
    "category_names": _schema(("category_name", T.StringType()), ("category_name_english", T.StringType())),
}

TABLE_NAMES = tuple(TABLE_SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (filters and projections push down)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class Marketplace:
    """The eight tables of one export, read lazily on first use.

    Tables can also be handed in as DataFrames (``Marketplace.of``), which is
    how tests and streaming jobs feed their own rows through the same reports.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Marketplace":
        return cls(spark, None, frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} was not given")
            self._frames[name] = scan_table(self.spark, self.root, name)
        return self._frames[name]

    def with_table(self, name: str, frame: DataFrame) -> "Marketplace":
        frames = dict(self._frames)
        frames[name] = frame
        return Marketplace(self.spark, self.root, frames)

    purchases = property(lambda self: self.table("purchases"))
    order_products = property(lambda self: self.table("order_products"))
    reviews = property(lambda self: self.table("reviews"))
    payments = property(lambda self: self.table("payments"))
    customers = property(lambda self: self.table("customers"))
    sellers = property(lambda self: self.table("sellers"))
    products = property(lambda self: self.table("products"))
    category_names = property(lambda self: self.table("category_names"))


def load_marketplace(spark: SparkSession, root: str) -> Marketplace:
    return Marketplace(spark, root)
