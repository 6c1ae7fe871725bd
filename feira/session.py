"""Spark session settings for the reports.

On a cluster the master, memory and shuffle sizing come from spark-submit;
``build_session`` only adds what every report relies on: adaptive query
execution (partition coalescing and skew-join splitting at run time), the
UTC session zone, a disabled web UI and the RocksDB state store for
streams.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (seen keys of the deduplicating streams, running aggregates) lives in RocksDB
    # off the JVM heap, and each micro-batch commits only its changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "feira", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with the base settings; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir`` setting, or the directory
    already given to ``SparkContext.setCheckpointDir``. Where neither is
    set it is a folder of the session's warehouse, which every executor
    reaches as well; it is never a machine-local temporary folder.
    """
    sc = spark.sparkContext
    root = (
        sc.getConf().get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    import uuid

    return f"{checkpoint_root(spark)}/feira/{job}/{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at the shared folder and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote in this run under its own ``run_folder``."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
