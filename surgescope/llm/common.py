"""Helpers that the corpus operators share: written tables, text batches and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgescope.session import run_dir
from surgescope.sources.readers import table_path

#: A word is a run of characters between ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


#: Odd factors that spread 64-bit names.
SPREAD, ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mix(names: np.ndarray) -> np.ndarray:
    """64-bit ``names`` with every bit spread over the others; different names stay different."""
    names = (names ^ (names >> np.uint64(32))) * SPREAD
    return names ^ (names >> np.uint64(29))


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``data_dir``, with the schema its files carry."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    What follows depends on files every executor can read, so a lost executor
    costs no recomputation of the steps before, and Spark knows the table's size.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_batches(frames: Iterator[pd.DataFrame], column: str, chars: int) -> Iterator[pd.DataFrame]:
    """Cut Arrow batches so that each holds about ``chars`` characters of ``column``, or one row."""
    for frame in frames:
        start, held = 0, 0
        for i, text in enumerate(frame[column]):
            size = len(text) if text is not None else 0
            if i > start and held + size > chars:
                yield frame.iloc[start:i]
                start, held = i, 0
            held += size
        if start < len(frame):
            yield frame.iloc[start:]


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected ``links`` (columns a, b), as rows (node, root).

    Each pass points neighbours at the smallest node around them, first from
    every node to its larger neighbours, then among the smaller ones, until
    each component is a star around its smallest node. The links stay in
    written tables; nothing is gathered on the driver.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = stored(small.where("a <> b").distinct(), "links")
