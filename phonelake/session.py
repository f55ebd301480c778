"""Session helpers: where shared intermediate data lives."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stores, commit logs and materialised intermediates live there so that any executor can
    read them after another one is lost. The setting belongs to whoever runs the session;
    this library never invents a machine-local default.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/phonelake/{purpose}/{uuid.uuid4().hex}"


def create_once(spark: SparkSession, target: str, data: bytes) -> bool:
    """Write a new file in one step; False, with nothing changed, when another writer was first.

    The bytes are written under another name first, so readers see all of the file or none. Relies on
    the atomic rename of HDFS or the links of a POSIX file system.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    draft = jvm.org.apache.hadoop.fs.Path(path.getParent(), f"_{uuid.uuid4().hex}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()
    try:
        if fs.getUri().getScheme() != "file":
            return not fs.exists(path) and fs.rename(draft, path)
        link, written = (jvm.java.io.File(fs.makeQualified(p).toUri().getPath()).toPath() for p in (path, draft))
        jvm.java.nio.file.Files.createLink(link, written)
        return True
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    finally:
        if fs.exists(draft):
            fs.delete(draft, False)


_SHIPPED: set[int] = set()


def _write_shared_file(spark: SparkSession, target: str, data: bytes) -> None:
    """Write bytes to a path of the shared folder, local or on a cluster file system."""
    import os

    if "://" not in target or target.startswith("file:"):
        local = target.split("file:", 1)[-1] if target.startswith("file:") else target
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "wb") as out:
            out.write(data)
        return
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Jobs that run Python on executors (the workbook decoder) need the package there. When it
    is not installed cluster-wide, a zip of it is written to the shared folder and added with
    ``addPyFile``, which distributes it to every executor.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for base, _, names in os.walk(root):
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(base, n)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{new_folder(spark, 'pyfiles')}/phonelake.zip"
    _write_shared_file(spark, target, buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))
