"""Listing the entries of a folder on any file system Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly inside ``folder`` (sorted).

    Uses the Hadoop file system of the folder's URI scheme, the same one
    Spark's readers and writers use.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        raise FileNotFoundError(folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def glob_entries(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Full paths of the entries (files or folders) directly in ``folder`` matching ``pattern``.

    Names starting with ``_`` or ``.`` (commit markers, checksums) are left
    out, as Spark's own readers do.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(conf)
    if not fs.exists(base):
        raise FileNotFoundError(folder)
    matches = fs.globStatus(jvm.org.apache.hadoop.fs.Path(base, pattern)) or []
    names = []
    for status in matches:
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            names.append(status.getPath().toString())
    return sorted(names)


def leaf_files(spark: SparkSession, path: str) -> list[str]:
    """The data files under ``path`` (the path itself when it is a file), hidden names left out."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(path)
    fs = base.getFileSystem(conf)
    if not fs.exists(base):
        raise FileNotFoundError(path)
    if fs.getFileStatus(base).isFile():
        return [base.toString()]
    found = []
    files = fs.listFiles(base, True)
    while files.hasNext():
        file_path = files.next().getPath()
        relative = file_path.toString()[len(base.toString()):]
        if not any(part.startswith(("_", ".")) for part in relative.split("/") if part):
            found.append(file_path.toString())
    return sorted(found)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, compressed or not; only its first bytes are read, and no Spark job runs."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(conf).open(target)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(target)
        text = codec.createInputStream(stream) if codec else stream
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine() or ""
    finally:
        stream.close()
