"""Spark session settings and storage locations used by the jobs."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and
# coalesces shuffle partitions from runtime sizes, and splits skewed join
# partitions (one seller holds a tenth of all items). Times carry no zone,
# so the session zone is pinned to UTC to keep date casts stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "marketlake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster leave ``master`` unset so the launcher decides, and size
    ``shuffle_partitions`` to the data: adaptive execution coalesces small
    partitions but never splits large ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and lineage-cutting tables.

    Read from ``spark.checkpoint.dir``. When it is unset on a local master
    (tests, a laptop) a fresh temporary folder is set; on a cluster an unset
    value is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) that every executor can read"
        )
    folder = tempfile.mkdtemp(prefix="marketlake-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def folder_tag(raw_dir: str) -> str:
    """A short name for a raw folder, part of the places where its tables are stored."""
    return hashlib.sha1(raw_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def warehouse_root(spark: SparkSession, raw_dir: str) -> str:
    """Where the jobs store tables built from the raw folder ``raw_dir``.

    One warehouse per raw folder under ``spark.sql.warehouse.dir``, so loads
    from different folders never mix.
    """
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/marketlake_{folder_tag(raw_dir)}"
