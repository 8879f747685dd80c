"""Readers for event tables, batch or streaming, always with an explicit schema."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from surgescope.sources.schemas import TABLE_SCHEMAS
from surgescope.sources.storage import join


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return join(data_dir, f"{name}.parquet")


def read_events(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    fmt: str = "parquet",
    streaming: bool = False,
    options: dict | None = None,
) -> DataFrame:
    """Read an event source with ``schema``; a stream when ``streaming``.

    ``schema`` is a ``StructType`` or a DDL string.

    Any format Spark reads works (``parquet``, ``json``, ``csv``, ``orc`` ...).
    A streaming file source needs a directory: pass the directory as ``path``
    and select files with the ``pathGlobFilter`` option.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(fmt).schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its declared schema."""
    return read_events(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
