"""Published tables and working folders.

A published table is a folder of immutable versions, ``<location>/version=<v>``.
Publishing writes a new version next to the old ones and readers take the
newest complete one, so a failed run leaves the previous version readable and
a rerun replaces the content without ever writing over a path being read.
Working folders for jobs live under the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/shoplens/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def new_version() -> str:
    """A version label that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(
    df: DataFrame, location: str, *, sort_by=None, range_by=None, partitions=None, version: str | None = None
) -> str:
    """Write ``df`` as a new version of the table at ``location``; return the version.

    ``range_by`` range-partitions the files on those columns and ``sort_by``
    sorts rows inside each file, so lookups on those columns skip most files
    and row groups through Parquet statistics.
    """
    out = df
    if range_by:
        cols = [range_by] if isinstance(range_by, str) else list(range_by)
        out = out.repartitionByRange(partitions, *cols) if partitions else out.repartitionByRange(*cols)
    if sort_by:
        cols = [sort_by] if isinstance(sort_by, str) else list(sort_by)
        out = out.sortWithinPartitions(*cols)
    version = version or new_version()
    out.write.mode("errorifexists").parquet(f"{location.rstrip('/')}/version={version}")
    return version


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def latest_version(spark: SparkSession, location: str) -> str | None:
    """Newest complete version at ``location``, from the folder listing alone.

    A version counts only once its ``_SUCCESS`` marker exists, which Spark
    writes after the whole job has committed.
    """
    fs, root = filesystem(spark, location)
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("version=")):
            continue
        if not fs.exists(status.getPath().suffix("/_SUCCESS")):
            continue
        version = name[len("version="):]
        if best is None or version > best:
            best = version
    return best


def complete_versions(spark: SparkSession, location: str, prefix: str = "") -> list[str]:
    """Complete versions at ``location`` whose label starts with ``prefix``, sorted."""
    fs, root = filesystem(spark, location)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version=" + prefix):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(name[len("version="):])
    return sorted(found)


def read_published(spark: SparkSession, location: str, schema=None) -> DataFrame:
    """The newest version of a published table."""
    version = latest_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"nothing published at {location}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{location.rstrip('/')}/version={version}")
