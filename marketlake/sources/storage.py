"""Stored tables: write with full replacement, read back, expose to SQL.

A table is a folder under a warehouse root that holds a subfolder for each
version. A write adds a version, and readers take the newest one that is
complete. So a write that stops halfway leaves the table as it was, and a
DataFrame opened before a replacement still reads what it was opened on.
Nothing here deletes older versions; storage rules or a scheduled clean-up may,
once no reader needs them.

Tables kept by partition, such as histories, have their files directly in the
folder and replace single partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = "version-"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, tag: str = "") -> None:
    """Replace the table at ``path`` with ``df``, schema included.

    With ``partition_by`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite); the others are kept. ``tag``, made
    of letters and digits, can be read back with :func:`table_tag`.
    """
    if partition_by:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
        return
    spark = df.sparkSession
    numbers = [int(v.split("-")[1]) for v in _versions(spark, path)]
    version = f"{_VERSION}{max(numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}-{tag}"
    # The marker of a finished write is what makes a version count.
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{path.rstrip('/')}/{version}")


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of a table's versions, newest first, finished or not."""
    if not path_exists(spark, path):
        return []
    names = [entry.rstrip("/").rsplit("/", 1)[-1] for entry in list_files(spark, path)]
    return sorted((n for n in names if n.startswith(_VERSION)), reverse=True)


def table_location(spark: SparkSession, path: str) -> str:
    """The folder that holds the files of the table's newest finished version."""
    for version in _versions(spark, path):
        folder = f"{path.rstrip('/')}/{version}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return folder
    return path


def table_tag(spark: SparkSession, path: str) -> str | None:
    """The tag the current version was written with; None without a version."""
    location = table_location(spark, path)
    return None if location == path else location.rsplit("-", 1)[-1]


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add ``df``'s rows to the table at ``path``, creating it if missing."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored table."""
    return spark.read.parquet(table_location(spark, path))


def publish_view(df: DataFrame, name: str) -> None:
    """Expose a relation to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible store."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the entries directly inside ``folder`` (not recursive).

    Only names are listed on the Spark driver; no data is read.
    """
    fs, hpath = _hadoop_path(spark, folder)
    return sorted(str(status.getPath().toString()) for status in fs.listStatus(hpath))


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file that Spark reads at ``path``, 0 without files; none is opened."""
    return spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0


def register_table(spark: SparkSession, namespace: str, name: str, path: str) -> None:
    """Expose a stored table in Spark's catalog as ``namespace.name``.

    Creates the namespace if it is missing, then (re)creates an external
    table over the current version, so the catalog entry always carries the
    stored schema. Register again after a write. Dropping an external table never deletes its files.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
    location = table_location(spark, path).replace("'", "\\'")
    spark.sql(f"CREATE TABLE `{namespace}`.`{name}` USING parquet LOCATION '{location}'")
