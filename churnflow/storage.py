"""Storage helpers shared by all layers: input fingerprints, path checks and logging.

File-system calls go through the Hadoop FileSystem API of the session, so they work
the same on local disks, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import SparkSession

log = logging.getLogger("churnflow")


def input_fingerprint(spark: SparkSession, paths: list[str], *extra: object) -> str:
    """A short hash of the input files (names, sizes, modification times) and ``extra``.

    Used to key stored results (the trained model of a table folder, for instance), so
    changed inputs never reuse results of old ones.  Only file metadata is read.
    """
    parts: list[str] = []
    for p in sorted(paths):
        files = file_versions(spark, p)
        parts.extend([f"{name}:{version}" for name, version in files] if files is not None else [f"{p}:absent"])
    parts.extend(repr(e) for e in extra)
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


def file_versions(spark: SparkSession, p: str) -> list[tuple[str, str]] | None:
    """Path and ``size:modification time`` of every file at or below ``p``; None when ``p``
    does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    found, files = [], fs.listFiles(path, True)
    while files.hasNext():
        st = files.next()
        found.append((st.getPath().toString(), f"{st.getLen()}:{st.getModificationTime()}"))
    return found


def path_exists(spark: SparkSession, p: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(p)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))


def delete_own_path(spark: SparkSession, p: str) -> None:
    """Delete a folder this run created itself (staging output), recursively."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(p)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path):
        fs.delete(path, True)


def touch(spark: SparkSession, p: str) -> None:
    """Create an empty marker file (a single atomic create)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(p)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the visible entries of ``folder`` (not ``.``/``_`` files such as
    checksums); empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(path)]
    return [n for n in names if not n.startswith((".", "_"))]


def find_folders(spark: SparkSession, root: str, name: str) -> list[str]:
    """Every folder called ``name`` anywhere below ``root`` that holds a file, in order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found, files = set(), fs.listFiles(path, True)
    while files.hasNext():
        folder = files.next().getPath().getParent()
        if folder.getName() == name:
            found.add(folder.toString())
    return sorted(found)
