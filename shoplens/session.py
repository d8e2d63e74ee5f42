"""Spark session helpers."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED = "_shoplens_shipped"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark context.

    Operators backed by pandas functions run in Python workers; when the
    package is not installed on the executors, this zips it on the driver
    and distributes it with ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    if getattr(sc, _SHIPPED, False):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    fd, archive = tempfile.mkstemp(prefix="shoplens-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("shoplens", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    setattr(sc, _SHIPPED, True)
