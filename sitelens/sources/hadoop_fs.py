"""Small file-system helpers over the Hadoop FileSystem API of the session.

They work on any path Spark itself can read (local, HDFS, object stores) and are
used only on the driver for version listings, commit markers and small manifests,
never for table data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Creates a small UTF-8 text file (a marker or manifest); fails if it already exists.

    The text is written under another name first, so readers never see part of it.
    """
    fs, p = _fs_and_path(spark, path)
    partial = p.suffix(f".{uuid.uuid4().hex}.partial")
    out = fs.create(partial, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(partial, p):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Reads a small UTF-8 text file (markers and manifests only)."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        return bytes(data).decode("utf-8")
    finally:
        stream.close()


def ensure_commit_marker(spark: SparkSession) -> None:
    """Makes sure Spark's job commit writes the ``_SUCCESS`` marker that completes a version."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
