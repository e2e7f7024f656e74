"""Session helpers: shared work folders and shipping this package to Python workers."""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_ATTR = "_barlab_shipped"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints below it, so they survive the loss of an
    executor. The setting is read from the session and never invented here; a session
    without it is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the work root for one run of job ``name``.

    Each run takes its own folder, so overwriting inside it never touches another run's data.
    """
    return f"{work_root(spark)}/barlab/{name}-{uuid.uuid4().hex[:12]}"


def _package_zip() -> bytes:
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for f in sorted(files):
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make ``barlab`` importable by Python workers (pandas UDFs, grouped maps).

    Zips the package once per SparkContext into the shared work root (through the Hadoop
    file system, so any store Spark can write works) and registers it with ``addPyFile``,
    the same mechanism as ``spark-submit --py-files``.
    """
    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_ATTR, False):
        return
    target = f"{new_run_dir(spark, 'pyfiles')}/barlab.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(_package_zip()))
    finally:
        out.close()
    sc.addPyFile(target)
    setattr(sc, _SHIPPED_ATTR, True)
