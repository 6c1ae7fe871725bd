"""Round trips through CSV and folder sinks, JDBC argument checks, and idempotent merges."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feira.model import Marketplace
from feira.plans import maintenance, reports
from feira.sources.files import RAW_EXPORT, csv_options, ingest_csv_tables, read_raw_csv
from feira.sources.jdbc import read_jdbc
from feira.sources.sinks import replace_folder_atomically, replace_partitions
from tests.fixtures import frame


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_ingest_keeps_types_nulls_and_odd_text(spark, scratch_dir):
    # Made-up reviews: commas, quotes, CR/LF, emoji, padding, empty and NULL text, and a repeated row.
    rows = [
        dict(id=1, order_id=10, score=5, comment_title=None, comment_message='bom, "muito" bom\r\nrecomendo 😀',
             creation_date=dt.datetime(2017, 1, 2), answer_timestamp=dt.datetime(2017, 1, 3, 4, 5, 6)),
        dict(id=1, order_id=11, score=1, comment_title="  Péssimo ", comment_message="",
             creation_date=dt.datetime(2017, 2, 2), answer_timestamp=dt.datetime(2017, 2, 3, 0, 0, 1)),
        dict(id=2, order_id=12, score=3, comment_title="ok", comment_message=None,
             creation_date=dt.datetime(2017, 3, 2), answer_timestamp=dt.datetime(2017, 3, 3, 23, 59, 59)),
    ]
    rows.append(dict(rows[0]))
    source = frame(spark, "reviews", rows)
    _, raw_names = RAW_EXPORT["reviews"]
    raw_dir = os.path.join(scratch_dir, "raw")
    (source.toDF(*raw_names).coalesce(1).write.option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(os.path.join(raw_dir, RAW_EXPORT["reviews"][0])))
    read = read_raw_csv(spark, os.path.join(raw_dir, RAW_EXPORT["reviews"][0]), "reviews")
    assert read.schema == source.schema
    assert _bag(read) == _bag(source)
    target = os.path.join(scratch_dir, "tables")
    counts = ingest_csv_tables(spark, raw_dir, target, tables=["reviews"])
    assert [tuple(r) for r in counts.collect()] == [("reviews", 4)]
    ingest_csv_tables(spark, raw_dir, target, tables=["reviews"])
    assert _bag(Marketplace(spark, target).reviews) == _bag(source)
    assert csv_options("reviews")["multiLine"] == "true"


def test_every_table_survives_its_raw_file(spark, sf0001, scratch_dir):
    """Whole tables, in which some texts are made empty, next to a geolocation file of any content."""
    m, raw_dir, target = Marketplace(spark, sf0001), os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "tables")
    sources = {}
    for table, (file_name, raw_names) in RAW_EXPORT.items():
        df = m.table(table)
        texts = [f.name for f in df.schema if f.dataType.typeName() == "string"]
        df = df.withColumns({c: F.when(F.pmod(F.hash(*df.columns), F.lit(7)) == 3, "").otherwise(F.col(c)) for c in texts})
        sources[table] = df
        (df.toDF(*raw_names).coalesce(1).write.option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(os.path.join(raw_dir, file_name)))
    with open(os.path.join(raw_dir, "geolocation_dataset.csv"), "w") as file:
        file.write("not,a table\n")
    counts = {r.table: r.rows for r in ingest_csv_tables(spark, raw_dir, target).collect()}
    assert counts == {table: df.count() for table, df in sources.items()}
    assert sources["customers"].where("city = ''").count() and sources["reviews"].where("comment_title is null").count()
    for table, df in sources.items():
        assert _bag(Marketplace(spark, target).table(table)) == _bag(df), table


def test_ingest_counts_rows_while_it_writes_them(spark, scratch_dir):
    # Made-up tables: repeated rows and null texts count, and a table without rows is written but not listed.
    sources = {
        "category_names": frame(spark, "category_names", [dict(category_name="moda", category_name_english=None)] * 2),
        "sellers": frame(spark, "sellers", []),
    }
    raw_dir, target = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "tables")
    os.makedirs(raw_dir)
    for table, text in (("category_names", "moda,\nmoda,\n"), ("sellers", "")):
        file_name, raw_names = RAW_EXPORT[table]
        with open(os.path.join(raw_dir, file_name), "w") as file:
            file.write(f"{','.join(raw_names)}\n{text}")
    counts = ingest_csv_tables(spark, raw_dir, target, tables=list(sources))
    assert [tuple(r) for r in counts.collect()] == [("category_names", 2)]
    assert counts.inputFiles() == []
    for table, df in sources.items():
        assert _bag(Marketplace(spark, target).table(table)) == _bag(df), table


def test_item_lines_are_read_in_several_parts(spark, sf0001, scratch_dir):
    lines = Marketplace(spark, sf0001).order_products
    _, raw_names = RAW_EXPORT["order_products"]
    path = os.path.join(scratch_dir, "lines")
    lines.toDF(*raw_names).coalesce(1).write.option("header", "true").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        read = read_raw_csv(spark, path, "order_products")
        assert read.rdd.getNumPartitions() > 2
        assert _bag(read) == _bag(lines)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_texts_with_line_breaks_are_read_in_several_parts(spark, scratch_dir, line_end):
    # Made-up reviews: line breaks, commas and quotes at every place of a text, texts and a line longer than several splits, and a stray quote.
    texts = [["a\nb", 'x,\n"y",\n', '"\n"', "", None, "plain", "\r\n,", 'he said ""\n'][i % 8] for i in range(400)]
    texts[200] = 'long, "text"\n' * 700
    texts[300] = "short\n" + "long line " * 900 + "\nshort"
    day = dt.datetime(2017, 1, 2)
    rows = [dict(id=i, order_id=i, score=1 + i % 5, comment_title='5" pipe' if i % 9 == 0 else "t", comment_message=text,
                 creation_date=day, answer_timestamp=day) for i, text in enumerate(texts)]
    _, raw_names = RAW_EXPORT["reviews"]
    path = os.path.join(scratch_dir, "reviews.csv")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(",".join(raw_names) + line_end)
        for r in rows:
            text = "" if r["comment_message"] is None else '"' + r["comment_message"].replace('"', '""') + '"'
            file.write(f"{r['id']},{r['order_id']},{r['score']},{r['comment_title']},{text},{day},{day}{line_end}")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        read = read_raw_csv(spark, path, "reviews")
        assert read.rdd.getNumPartitions() > 10
        assert _bag(read) == _bag(frame(spark, "reviews", rows))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_jdbc_read_needs_exactly_one_source(spark):
    """Argument checks only: no database runs in the tests."""
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:postgresql://db.example/shop", table="purchases", query="SELECT 1")
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:postgresql://db.example/shop")


def test_replace_folder_atomically(spark, scratch_dir):
    target = os.path.join(scratch_dir, "out", "report")
    replace_folder_atomically(spark, spark.range(3), target)
    replace_folder_atomically(spark, spark.range(5), target)
    assert spark.read.parquet(target).count() == 5
    assert len(os.listdir(os.path.join(scratch_dir, "out", "_previous"))) == 1


def test_replace_partitions_moves_old_partitions_aside(spark, scratch_dir):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("p", T.StringType())])
    target = os.path.join(scratch_dir, "table")
    start = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "c/d"), (6, "e")]
    maintenance.write_partitioned(spark.createDataFrame(start, schema), target, "p")
    new_rows = spark.createDataFrame([(10, "a"), (11, None), (12, "c/d"), (13, "f")], schema)
    replace_partitions(spark, new_rows, target, "p", ["a", None, "c/d", "e", "f"])
    got = sorted((r.k, r.p) for r in spark.read.parquet(target).collect())
    # "b" was not touched; "e" was touched without new rows, so it is gone.
    assert got == [(3, "b"), (10, "a"), (11, None), (12, "c/d"), (13, "f")]
    (moved,) = os.listdir(os.path.join(scratch_dir, "_previous"))
    aside = sorted(os.listdir(os.path.join(scratch_dir, "_previous", moved)))
    assert len(aside) == 4 and all(name.startswith("p=") for name in aside)


def test_touched_partition_filter_prunes_folders(spark, scratch_dir):
    import contextlib
    import io
    from feira.sources.sinks import in_partitions
    path = os.path.join(scratch_dir, "months")
    rows = spark.createDataFrame([(1, dt.date(2017, m, 1)) for m in range(1, 7)], "n long, period date")
    maintenance.write_partitioned(rows, path, "period")
    chosen = spark.read.parquet(path).where(in_partitions("period", [dt.date(2017, 2, 1), None]))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        chosen.explain(mode="formatted")
    text = buf.getvalue()
    assert "PartitionFilters: [" in text and "PartitionFilters: []" not in text
    assert [r.period for r in chosen.collect()] == [dt.date(2017, 2, 1)]


def test_merge_moves_a_key_to_its_new_partition(spark, scratch_dir):
    path = os.path.join(scratch_dir, "keyed")
    base = spark.createDataFrame([(1, "x", 1), (2, "y", 2)], "id long, v string, part int")
    maintenance.write_partitioned(base, path, "part")
    moved = spark.createDataFrame([(1, "x2", 3)], "id long, v string, part int")
    got = maintenance.merge_by_key(spark, path, moved, ["id"], "part")
    assert sorted(tuple(r) for r in got.select("id", "v", "part").collect()) == [(1, "x2", 3), (2, "y", 2)]


def test_merge_computes_its_updates_once(spark, scratch_dir):
    # Made-up updates: a NULL key, a key that moves, and an update that comes twice.
    path, schema = os.path.join(scratch_dir, "keyed"), "id long, v string, part int"
    maintenance.write_partitioned(spark.createDataFrame([(1, "x", 1), (None, "n", 1), (2, "y", 2)], schema), path, "part")
    rows = [(None, "n2", 1), (1, None, 3), (1, None, 3), (4, "new", None)]
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    updates = spark.createDataFrame(rows, schema).mapInArrow(counted, schema)
    got = maintenance.merge_by_key(spark, path, updates, ["id"], "part")
    assert computed.value == len(rows)
    want = sorted([(None, "n2", 1), (1, None, 3), (2, "y", 2), (4, "new", None)], key=repr)
    assert _bag(got.select("id", "v", "part")) == want
    assert _bag(maintenance.merge_by_key(spark, path, updates.limit(0), ["id"], "part").select("id", "v", "part")) == want


def test_merge_by_key_is_idempotent(spark, scratch_dir):
    path = os.path.join(scratch_dir, "orders")
    base = frame(spark, "purchases", [
        dict(id=i, customer_id=i, status="shipped" if i % 2 else "delivered",
             purchase_timestamp=dt.datetime(2017, 1 + i % 3, 1), estimated_delivery_date=dt.datetime(2017, 6, 1))
        for i in range(1, 11)])
    maintenance.write_partitioned(maintenance.orders_table_rows(base), path, maintenance.ORDERS_PARTITION)
    updates = base.where(F.col("status") == "shipped").withColumn("status", F.lit("delivered")).unionByName(
        base.where(F.col("id") == 2).withColumn("id", F.lit(-2).cast("bigint")))
    once = _bag(maintenance.merge_order_updates(spark, path, updates))
    twice = _bag(maintenance.merge_order_updates(spark, path, updates))
    assert once == twice
    assert len(once) == 11
    assert {r[2] for r in once} == {"delivered"}


def test_merges_of_aggregates_write_one_file_per_partition(spark, scratch_dir):
    path = os.path.join(scratch_dir, "days")
    usual = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in the micro-batches of a stream
    try:
        for added in (0, 1):
            days = spark.range(400).select(F.col("id").alias("day"), (F.col("id") + added).alias("lines"), (F.col("id") % 3).alias("month"))
            maintenance.merge_by_key(spark, path, days, ["day"], "month", stays_put=True)
            for month in range(3):
                assert len([f for f in os.listdir(f"{path}/month={month}") if f.endswith(".parquet")]) == 1
        assert _bag(spark.read.parquet(path).select("day", "lines")) == sorted(((i, i + 1) for i in range(400)), key=repr)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", usual)


def test_refresh_monthly_orders_matches_full_recompute(spark, scratch_dir):
    customers = frame(spark, "customers", [dict(id=i, unique_id=str(i), zip_prefix="0", city="c",
                                                state=None if i == 3 else ("SP" if i % 2 else "RJ")) for i in range(1, 6)])
    orders = frame(spark, "purchases", [
        dict(id=i, customer_id=1 + i % 5, status="delivered", purchase_timestamp=dt.datetime(2017, 1 + i % 4, 2),
             estimated_delivery_date=dt.datetime(2017, 8, 1)) for i in range(40)])
    old, new = orders.where(F.col("id") < 30), orders.where(F.col("id") >= 30)
    path = os.path.join(scratch_dir, "report")
    maintenance.write_monthly_orders_report(
        reports.monthly_orders_by_state(Marketplace.of(spark, purchases=old, customers=customers)), path)
    first = _bag(maintenance.refresh_monthly_orders(spark, path, new, customers, "b1"))
    again = _bag(maintenance.refresh_monthly_orders(spark, path, new, customers, "b1"))
    full = _bag(reports.monthly_orders_by_state(Marketplace.of(spark, purchases=orders, customers=customers)))
    assert first == again == full


def test_refresh_finishes_a_batch_that_stopped_between_months(spark, scratch_dir):
    customers = frame(spark, "customers", [dict(id=i, unique_id=str(i), zip_prefix="0", city="c",
                                                state="SP" if i % 2 else "RJ") for i in range(1, 6)])
    orders = frame(spark, "purchases", [
        dict(id=i, customer_id=1 + i % 5, status="delivered", purchase_timestamp=dt.datetime(2017, 1 + i % 4, 2),
             estimated_delivery_date=dt.datetime(2017, 8, 1)) for i in range(40)])
    old, new = orders.where(F.col("id") < 30), orders.where(F.col("id") >= 30)
    path = os.path.join(scratch_dir, "report")
    maintenance.write_monthly_orders_report(
        reports.monthly_orders_by_state(Marketplace.of(spark, purchases=old, customers=customers)), path)
    full = reports.monthly_orders_by_state(Marketplace.of(spark, purchases=orders, customers=customers))
    # What a run of batch b1 leaves when it stops after swapping in January only.
    january = full.where(F.col("period") == dt.date(2017, 1, 1)).select("state", "count", "period")
    replace_partitions(spark, january, path, "period", ["2017-01-01"], marker="_batch-b1")
    finished = _bag(maintenance.refresh_monthly_orders(spark, path, new, customers, "b1"))
    assert finished == _bag(full)


def test_quarantine_is_a_partition_of_the_input(spark):
    from feira.plans.quality import lines_with_reason, split_order_lines
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    m = Marketplace(spark, folder)
    clean, quarantine = split_order_lines(lines_with_reason(m))
    cols = list(m.order_products.columns)
    assert _bag(clean.unionByName(quarantine.select(*cols))) == _bag(m.order_products)
    assert clean.count() == clean.distinct().count()
    dup = quarantine.where(F.col("reason") == "duplicate")
    assert dup.where(F.col("dup_index").isNull()).count() == 0
    assert quarantine.where(F.col("reason") != "duplicate").where(F.col("dup_index").isNotNull()).count() == 0


@pytest.mark.parametrize("moved", [0, 1])
def test_merge_finishes_a_swap_that_stopped(spark, scratch_dir, moved, monkeypatch):
    """Stop a swap before its first rename or between its two, then merge again."""
    from feira.sources import sinks

    path = f"{scratch_dir}/table"
    rows = spark.createDataFrame([("SP", "may", 10), ("RJ", "may", 20), ("SP", "june", 1)], "state string, month string, n long")
    maintenance.write_partitioned(rows, path, "month")
    change = spark.createDataFrame([("SP", "may", 11)], "state string, month string, n long")
    with monkeypatch.context() as stopped:
        stopped.setattr(sinks, "finish_swap", lambda *_: None)
        maintenance.merge_by_key(spark, path, change, ["state", "month"], "month")
    if moved:
        os.makedirs(f"{scratch_dir}/aside", exist_ok=True)
        record = sinks.read_text_file(spark, sinks.swap_record(path))
        import json
        previous = json.loads(record)["previous"]
        os.makedirs(previous, exist_ok=True)
        os.rename(f"{path}/month=may", f"{previous}/month=may")
    got = maintenance.merge_by_key(spark, path, change, ["state", "month"], "month")
    assert sorted((r.state, r.month, r.n) for r in got.collect()) == [("RJ", "may", 20), ("SP", "june", 1), ("SP", "may", 11)]


def test_latest_update_wins(spark, scratch_dir):
    path = f"{scratch_dir}/orders"
    schema = "id long, status string, month string, at int"
    maintenance.write_partitioned(spark.createDataFrame([(1, "created", "may")], "id long, status string, month string"), path, "month")
    both = spark.createDataFrame([(1, "shipped", "may", 1), (1, "delivered", "may", 2)], schema)
    got = maintenance.merge_by_key(spark, path, both, ["id"], "month", latest_by="at")
    assert [(r.id, r.status) for r in got.collect()] == [(1, "delivered")]
    with pytest.raises(ValueError):
        maintenance.merge_by_key(spark, path, both.drop("at"), ["id"], "month")
