"""Small file-system helpers that work on any Hadoop-supported store.

Paths may be local folders or URIs (``file:``, ``hdfs:``, ``s3a:`` ...); all
calls go through Hadoop's FileSystem API in the JVM, as Spark itself does.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def join(base: str, *parts: str) -> str:
    """Join path parts with ``/``, keeping a URI scheme intact."""
    path = base.rstrip("/")
    for part in parts:
        path = f"{path}/{part.strip('/')}"
    return path


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Create (or replace) the file ``path`` holding ``data``."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
