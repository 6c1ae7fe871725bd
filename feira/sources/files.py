"""Ingest of the raw marketplace export: headed CSV files with long column names.

Each raw file is read with a declared schema (no inference pass over the
data), its columns are renamed to the short names the reports use, and it
is written as one Parquet table. Quoted fields may hold commas and any
Unicode. Orders, item lines and payments hold ids, codes, numbers and times
alone, so their files are split at any line. The other tables hold free text
that may break lines; ``csv_records`` splits their files between records. Both
are read in parallel, and a folder of part files works the same as one file.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Iterator
from itertools import islice

from pyspark import RDD
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.model import TABLE_SCHEMAS, table_path
from feira.sources.sinks import replace_folder_atomically

# Raw export layout: table -> (file name, raw column names in file order).
# The raw names are those of the public marketplace export, including its
# spelling ("lenght"); each maps positionally onto the short names of
# TABLE_SCHEMAS[table].
RAW_EXPORT: dict[str, tuple[str, tuple[str, ...]]] = {
    "purchases": ("orders_dataset.csv", (
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    )),
    "order_products": ("order_items_dataset.csv", (
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
    )),
    "reviews": ("order_reviews_dataset.csv", (
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp",
    )),
    "payments": ("order_payments_dataset.csv", (
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
    )),
    "customers": ("customers_dataset.csv", (
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    )),
    "sellers": ("sellers_dataset.csv", ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")),
    "products": ("products_dataset.csv", (
        "product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    )),
    "category_names": ("product_category_name_translation.csv", (
        "product_category_name", "product_category_name_english",
    )),
}

# Raw files that carry nothing the reports use and are left out of the ingest.
EXCLUDED_FILES = ("geolocation_dataset.csv",)

# Tables without free text: no field holds a line break, so a file can be split at any line.
ONE_LINE_TABLES = frozenset({"purchases", "order_products", "payments"})

TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def raw_schema(table: str) -> T.StructType:
    """The declared schema of a raw file: short-schema types under the raw column names."""
    _, raw_names = RAW_EXPORT[table]
    short = TABLE_SCHEMAS[table]
    return T.StructType([T.StructField(raw, f.dataType, True) for raw, f in zip(raw_names, short.fields)])


def csv_options(table: str) -> dict[str, str]:
    return {
        "header": "true",
        "multiLine": str(table not in ONE_LINE_TABLES).lower(),
        "quote": '"',
        "escape": '"',
        # An empty field is NULL and an empty pair of quotes an empty text; no text of the export stands for NULL.
        "nullValue": "\u0001",
        "emptyValue": "",
        "mode": "FAILFAST",
        "timestampNTZFormat": TIMESTAMP_PATTERN,
        "enforceSchema": "false",
    }


# A line that starts outside quotes and ends within a quoted field. A quote opens a field only as its first character.
_ENDS_QUOTED = re.compile(r'(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?+,)*+"(?:[^"]++|"")*+\Z')


def ends_quoted(line: str, quoted: bool) -> bool:
    """Whether a quoted field is still open after ``line``, given whether one was open before it."""
    if '"' not in line:
        return quoted
    return _ENDS_QUOTED.match(f'"{line}' if quoted else line) is not None


def _split_summary(lines: Iterable[tuple[int, str]]) -> Iterator[tuple[str | None, bool, bool]]:
    """The first line if the split begins a file, and whether the split ends in quotes when it starts outside and inside them."""
    header, outside, inside = None, False, True
    for offset, line in lines:
        if offset == 0:
            header = line
        outside, inside = ends_quoted(line, outside), ends_quoted(line, inside)
    yield header, outside, inside


def _rest_of_record(lines: Iterable[tuple[int, str]]) -> Iterator[tuple[list[str], bool]]:
    """The lines that end the record in which a split starts, and whether the record goes on after the split."""
    taken, quoted = [], True
    for _, line in lines:
        taken.append(line)
        quoted = ends_quoted(line, quoted)
        if not quoted:
            break
    yield taken, quoted


def csv_records(spark: SparkSession, path: str, columns: Iterable[str]) -> RDD[str]:
    """The records of headed CSV files as one text each, without the headers; quoted fields may hold line breaks.

    Files are split at lines. One pass finds the splits that start within a quoted field; the
    record cut there is completed in the split where it began, so no task reads a whole file.
    """
    size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))
    lines = spark.sparkContext.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text",
        conf={"textinputformat.record.delimiter": "\n", "mapreduce.input.fileinputformat.split.maxsize": str(size)},
    )
    starts_quoted, returns, quoted, ends_in_return = [], [], False, False
    for header, outside, inside in lines.mapPartitions(_split_summary).collect():
        if header is not None:
            quoted, ends_in_return = False, header.endswith("\r")
            names = next(csv.reader([header.removesuffix("\r")]), [])
            if [n.lower() for n in names] != [c.lower() for c in columns]:
                raise ValueError(f"{path} has the columns {names}, not {list(columns)}")
        starts_quoted.append(quoted)
        returns.append(ends_in_return)
        quoted = inside if quoted else outside
    cut = [split for split, inside in enumerate(starts_quoted) if inside]
    rests = dict(zip(cut, spark.sparkContext.runJob(lines, _rest_of_record, cut))) if cut else {}

    def records(split: int, part: Iterable[tuple[int, str]]) -> Iterator[str]:
        record, quoted = [], False
        if split in rests:
            part = islice(part, len(rests[split][0]), None)
        for offset, line in part:
            if offset == 0:
                continue
            record.append(line)
            quoted = ends_quoted(line, quoted)
            if not quoted:
                yield "\n".join(record).removesuffix("\r" if returns[split] else "")
                record = []
        if record:
            while quoted and split + 1 in rests:
                split += 1
                rest, quoted = rests[split]
                record.extend(rest)
            yield "\n".join(record).removesuffix("\r" if returns[split] else "")

    return lines.mapPartitionsWithIndex(records)


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw file (or folder of part files) and rename its columns to the short names."""
    _, raw_names = RAW_EXPORT[table]
    reader = spark.read.schema(raw_schema(table)).options(**csv_options(table))
    if table in ONE_LINE_TABLES:
        df = reader.csv(path)
    else:
        df = reader.option("header", "false").option("lineSep", "\n").csv(csv_records(spark, path, raw_names))
    renames = {raw: f.name for raw, f in zip(raw_names, TABLE_SCHEMAS[table].fields)}
    return df.withColumnsRenamed(renames)


def ingest_csv_tables(
    spark: SparkSession, source_dir: str, target_dir: str, tables=None, file_names: dict | None = None,
) -> DataFrame:
    """Load raw CSV files into Parquet tables ``<target_dir>/<table>.parquet`` (replaced on rerun).

    Each table is written to a staging folder and renamed into place, so a
    failed run leaves the previous table whole.

    Files not named in ``RAW_EXPORT`` (such as the geolocation file) are
    never read. Returns ``table, rows`` with the rows written per table, counted
    during the write; a table without rows is left out.
    """
    names = list(tables or RAW_EXPORT)
    counts = []
    for table in names:
        file_name = (file_names or {}).get(table, RAW_EXPORT[table][0])
        if file_name in EXCLUDED_FILES:
            continue
        df = read_raw_csv(spark, f"{source_dir.rstrip('/')}/{file_name}", table)
        written = Observation()
        replace_folder_atomically(spark, df.observe(written, F.count(F.lit(1)).alias("rows")), table_path(target_dir, table))
        counts.append((table, written.get["rows"]))
    return spark.createDataFrame([(table, rows) for table, rows in counts if rows], "table string, rows long")
