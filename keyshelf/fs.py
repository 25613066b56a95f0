"""Small file-system helpers that go through Hadoop's FileSystem API.

They work for any URI Spark can write to (local, HDFS, object stores), so the
library never assumes a machine-local path.  Only metadata-sized content
(layout descriptors, progress markers) is read or written through the driver.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _jvm_path(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str, replace: bool = True) -> bool:
    """Write a small text file whole or not at all.

    The text goes to a hidden file that is then renamed. Without ``replace`` a file that exists stays as
    it is, and the result is False.
    """
    fs, p = _jvm_path(spark, path)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    p = fs.makeQualified(p)
    part = hadoop.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(part, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    how = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(how, 1)
    options[0] = how.OVERWRITE if replace else how.NONE
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(part, p, options)
    except Py4JJavaError as failed:
        fs.delete(part, False)
        if "FileAlreadyExistsException" in str(failed.java_exception):
            return False
        raise
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _jvm_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        content = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(content)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, p = _jvm_path(spark, src)
    _, q = _jvm_path(spark, dst)
    if not fs.rename(p, q):
        raise IOError(f"could not rename {src} to {dst}")


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created earlier in the same run."""
    fs, p = _jvm_path(spark, path)
    fs.delete(p, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def join(base: str, *parts: str) -> str:
    out = base.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out
