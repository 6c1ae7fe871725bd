"""Report sinks: plain writes and folder replacement that readers never see half-written.

``replace_folder_atomically`` writes the new result into a staging folder
beside the target and then renames it into place through the Hadoop file
system of the target path (HDFS, object stores, local). The previous
folder is moved aside under ``_previous`` rather than deleted, so its
removal stays the owner's decision. ``replace_partitions`` does the same
for single partitions of a partitioned table. ``publish_report`` serves
readers who must never find a report missing: it keeps versions side by
side and switches a pointer file from one to the next.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Folder value Spark writes for a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def export_report(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists", partition_by=None,
                  options: dict | None = None) -> None:
    """Write a report for a BI or spreadsheet tool (``parquet`` or ``csv`` with a header) to a new folder.

    To refresh an existing report folder use ``replace_folder_atomically``,
    which keeps the previous folder instead of deleting it.
    """
    writer = df.write.mode(mode).format(fmt).options(**(options or {}))
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.save(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically (write a sibling, then rename over nothing)."""
    fs, jpath = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jpath):
        raise OSError(f"could not publish {path}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)


def replace_folder_atomically(
    spark: SparkSession, df: DataFrame, target: str, fmt: str = "parquet", partition_by=None,
) -> str:
    """Write ``df`` as the folder ``target``; readers see the old or the new folder, never a partial one.

    Returns the run id used for the staging and ``_previous`` names.
    """
    run = uuid.uuid4().hex[:12]
    parent, name = target.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_staging/{name}-{run}"
    export_report(df, staging, fmt, mode="errorifexists", partition_by=partition_by)
    fs, jtarget = _fs(spark, target)
    jvm = spark.sparkContext._jvm
    if fs.exists(jtarget):
        previous = jvm.org.apache.hadoop.fs.Path(f"{parent}/_previous/{name}-{run}")
        fs.mkdirs(previous.getParent())
        if not fs.rename(jtarget, previous):
            raise OSError(f"could not move {target} aside")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), jtarget):
        raise OSError(f"could not publish {target}")
    return run


#: The file in a report's folder that names its current version.
POINTER = "_current"


def publish_report(spark: SparkSession, df: DataFrame, target: str, fmt: str = "parquet", partition_by=None) -> str:
    """Write ``df`` as a new version of the report in the folder ``target`` and return the version's folder.

    A version is a folder of its own and never changes once it is written. The last step puts its name into a small pointer file,
    which takes the old one's place in one move. A run that stops anywhere before leaves the previous version current, and whoever still
    reads that one isn't disturbed. Old versions stay until the owner removes them; ``old_versions`` lists them.
    """
    version = f"version-{uuid.uuid4().hex[:12]}"
    folder = f"{target.rstrip('/')}/{version}"
    export_report(df, folder, fmt, partition_by=partition_by)
    point_to(spark, target, version)
    return folder


def point_to(spark: SparkSession, target: str, version: str) -> None:
    """Make a written version of the report in ``target`` the current one, in one move."""
    pointer = f"{target.rstrip('/')}/{POINTER}"
    written = f"{pointer}.{uuid.uuid4().hex[:12]}"
    write_text_file(spark, written, version)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    overwrite[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    _, path = _fs(spark, pointer)
    files = hadoop.FileContext.getFileContext(path.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(hadoop.Path(written), path, overwrite)


def current_version(spark: SparkSession, target: str) -> str:
    """The folder that holds the current version of the report in ``target``."""
    version = read_text_file(spark, f"{target.rstrip('/')}/{POINTER}")
    if version is None:
        raise FileNotFoundError(f"{target} holds no published report")
    return f"{target.rstrip('/')}/{version}"


def read_report(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The current version of a published report."""
    reader = spark.read.option("header", "true") if fmt == "csv" else spark.read
    return reader.format(fmt).load(current_version(spark, target))


def old_versions(spark: SparkSession, target: str) -> list[str]:
    """Folders of versions that are no longer current, or that a stopped run left unfinished."""
    fs, path = _fs(spark, target)
    current = current_version(spark, target).rsplit("/", 1)[1]
    names = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
    return sorted(f"{target.rstrip('/')}/{name}" for name in names if name.startswith("version-") and name != current)


def _unescape(value: str) -> str:
    return re.sub(r"%([0-9A-Fa-f]{2})", lambda g: chr(int(g.group(1), 16)), value)


def _partition_folders(spark: SparkSession, root: str, column: str) -> dict[str, str]:
    """Partition value (as text) -> folder name, for the ``column=value`` folders directly under ``root``."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return {}
    prefix = f"{column}="
    found = {}
    for status in fs.listStatus(jroot):
        folder = status.getPath().getName()
        if status.isDirectory() and folder.startswith(prefix):
            found[_unescape(folder[len(prefix):])] = folder
    return found


def touched_partitions(df: DataFrame, partition_column: str) -> list[tuple[object, str | None]]:
    """The distinct values of ``partition_column`` in ``df`` as ``(value, text)`` pairs (text None for NULL).

    Meant for the partition values a merge touches: at most one row per
    partition of the table reaches the driver.
    """
    col = F.col(partition_column)
    return [(r[0], r[1]) for r in df.select(col, col.cast("string")).distinct().collect()]


def in_partitions(partition_column: str, values) -> F.Column:
    """A filter on the given partition values (NULL included when given), which prunes the partition folders read."""
    col = F.col(partition_column)
    named = [v for v in values if v is not None]
    cond = col.isin(named) if named else F.lit(False)
    return cond | col.isNull() if any(v is None for v in values) else cond


def partitions_with_marker(spark: SparkSession, target: str, partition_column: str, marker: str) -> set[str | None]:
    """Texts of the partitions of ``target`` (None for NULL) whose folder holds the file ``marker``."""
    fs, _ = _fs(spark, target)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = set()
    for value, folder in _partition_folders(spark, target, partition_column).items():
        if fs.exists(path(f"{target}/{folder}/{marker}")):
            found.add(None if value == NULL_PARTITION else value)
    return found


def replace_partitions(
    spark: SparkSession, rows: DataFrame, target: str, partition_column: str, touched, marker: str | None = None,
) -> str:
    """Make ``rows`` the whole content of the ``touched`` partitions of the Parquet table ``target``.

    ``touched`` lists the partition values to replace as text, as
    ``touched_partitions`` returns it (None for the NULL partition); a
    touched partition without rows ends up absent. The new partitions are
    written to a staging folder first, so the table is only read while it
    is still whole; then each old partition folder is moved aside under
    ``_previous`` and its new folder renamed into place. Nothing is
    deleted. With ``marker``, each new partition folder gets that (hidden)
    file before it is renamed in, so a rerun can tell which partitions
    already hold this change. Returns the run id of the staging and
    ``_previous`` names.
    """
    run = uuid.uuid4().hex[:12]
    parent, name = target.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_staging/{name}-{run}"
    previous = f"{parent}/_previous/{name}-{run}"
    rows.write.mode("errorifexists").partitionBy(partition_column).parquet(staging)
    values = {NULL_PARTITION if t is None else t for t in touched}
    old = _partition_folders(spark, target, partition_column)
    new = _partition_folders(spark, staging, partition_column)
    if marker:
        for folder in new.values():
            write_text_file(spark, f"{staging}/{folder}/{marker}", marker)
    moves = [[old.get(value), new.get(value)] for value in sorted(values | set(new))]
    # From here on the swap is on record, and whoever reads or merges next finishes it if this run stops.
    write_text_file(spark, swap_record(target), json.dumps({"staging": staging, "previous": previous, "moves": moves}))
    finish_swap(spark, target)
    return run


def swap_record(target: str) -> str:
    """The file that describes a swap of partitions of ``target`` until it is complete."""
    parent, name = target.rstrip("/").rsplit("/", 1)
    return f"{parent}/_swaps/{name}.json"


def finish_swap(spark: SparkSession, target: str) -> None:
    """Complete the swap of partitions that is on record for ``target``, from wherever it stopped; else do nothing.

    Call it before reading a table that merges write to.
    """
    record = swap_record(target)
    text = read_text_file(spark, record)
    if text is None:
        return
    swap, (fs, jrecord) = json.loads(text), _fs(spark, record)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(path(swap["previous"]))
    for old, new in swap["moves"]:
        staged = new and fs.exists(path(f"{swap['staging']}/{new}"))
        # A new folder still in staging, or none at all, means that a folder in the table is the old one.
        if old and (staged or not new) and fs.exists(path(f"{target}/{old}")):
            if not fs.rename(path(f"{target}/{old}"), path(f"{swap['previous']}/{old}")):
                raise OSError(f"could not move partition {old} of {target} aside")
        if staged and not fs.rename(path(f"{swap['staging']}/{new}"), path(f"{target}/{new}")):
            raise OSError(f"could not publish partition {new} of {target}")
    fs.delete(jrecord, False)
