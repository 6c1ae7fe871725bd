"""Parallel reads of a relational database query over JDBC.

Given a numeric ``partition_column``, Spark opens ``num_partitions``
connections, each reading one stride of the column's range, so a large
report result arrives in parallel rather than through one connection.
Missing bounds are fetched first with a small ``MIN``/``MAX`` query that
runs inside the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession, url: str, *, table: str | None = None, query: str | None = None,
    partition_column: str | None = None, lower_bound=None, upper_bound=None, num_partitions: int | None = None,
    fetch_size: int = 10_000, driver: str | None = None, properties: dict | None = None,
    lower_case_columns: bool = True,
) -> DataFrame:
    """Read a table or a query result; partitioned when ``partition_column`` is given.

    Databases that fold unquoted names to upper case return upper-case
    column names; ``lower_case_columns`` gives them back in lower case.
    """
    df = _read(spark, url, table, query, partition_column, lower_bound, upper_bound, num_partitions,
               fetch_size, driver, properties)
    return df.toDF(*[c.lower() for c in df.columns]) if lower_case_columns else df


def _read(spark, url, table, query, partition_column, lower_bound, upper_bound, num_partitions, fetch_size,
          driver, properties) -> DataFrame:
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query}) feira_q"
    opts = {"url": url, "fetchsize": str(fetch_size), **(properties or {})}
    if driver:
        opts["driver"] = driver
    if partition_column is None:
        return spark.read.format("jdbc").options(**opts, dbtable=source).load()
    if lower_bound is None or upper_bound is None:
        bounds = (
            spark.read.format("jdbc")
            .options(**opts, query=f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {source}")
            .load().first()
        )
        lower_bound = bounds[0] if lower_bound is None else lower_bound
        upper_bound = bounds[1] if upper_bound is None else upper_bound
    if lower_bound is None:
        return spark.read.format("jdbc").options(**opts, dbtable=source).load()
    return (
        spark.read.format("jdbc")
        .options(
            **opts, dbtable=source, partitionColumn=partition_column, lowerBound=str(lower_bound),
            upperBound=str(upper_bound), numPartitions=str(num_partitions or spark.sparkContext.defaultParallelism),
        )
        .load()
    )
