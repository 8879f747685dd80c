"""Jobs that reconcile fresh detector output with the published table."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgescope.operators import published as pub
from surgescope.operators.outputs import alerts
from surgescope.plans.traffic import scored_traffic
from surgescope.session import run_dir
from surgescope.sources.readers import read_table
from surgescope.sources.storage import join


def published_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current value of every published series, key and window."""
    return pub.current_published(read_table(spark, data_dir, "published_outputs"))


def alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts new, retracted or changed relative to the published ones."""
    current = published_current(spark, data_dir)
    published_alerts = current.where(F.col("series") == pub.SERIES_ALERT).select(
        "key", "window_start_ms", F.col("value").alias("window_count")
    )
    return pub.alert_changes(published_alerts, alerts(scored_traffic(spark, data_dir)))


def outputs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fresh outputs into the current published table and write it.

    The merge is written as a new table version under a fresh run folder and
    read back; merging the same fresh rows into it again changes nothing.
    """
    merged = pub.upsert_outputs(
        published_current(spark, data_dir), pub.as_published_rows(scored_traffic(spark, data_dir))
    )
    path = join(run_dir(spark, "outputs-upsert"), "published")
    merged.write.parquet(path)
    return spark.read.parquet(path)
