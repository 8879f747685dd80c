"""Jobs over the collectors' per-minute count feed."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from surgescope.operators import validation
from surgescope.operators.count_feed import merge_counts
from surgescope.operators.detector import score
from surgescope.plans.jobs import write_outputs
from surgescope.session import run_dir
from surgescope.sources.readers import read_table
from surgescope.sources.storage import join


def count_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per reason; unusable rows are written to a quarantine table."""
    checked = validation.with_reason(
        read_table(spark, data_dir, "traffic_counts"), validation.count_row_reason()
    )
    validation.write_quarantine(checked, join(run_dir(spark, "count-validation"), "quarantine"))
    return validation.reason_counts(checked)


def count_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One resolved count per address and minute."""
    return merge_counts(read_table(spark, data_dir, "traffic_counts"))


def count_feed_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the resolved per-minute counts and publish the outputs."""
    merged = merge_counts(read_table(spark, data_dir, "traffic_counts"))
    paths = write_outputs(spark, score(merged), run_dir(spark, "count-detection"))
    return spark.read.parquet(paths["scored"]).select(
        "key", "window_start_ms", "window_count", "prediction", "is_anomaly", "is_alert"
    )
