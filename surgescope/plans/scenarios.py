"""Jobs over the catalogue of synthetic traffic scenarios.

Each scenario becomes one key whose one-second windows hold the expanded
counts; scoring them shows how the detector reacts to known shapes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgescope.operators.detector import score
from surgescope.operators.scenarios import expand_scenarios, scenario_counts, to_epochs
from surgescope.sources.readers import read_table


def scenario_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second event counts of every scenario."""
    return expand_scenarios(read_table(spark, data_dir, "scenario_segments"))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_epochs(score(scenario_counts(scenario_expand(spark, data_dir))))


def scenario_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty second of every scenario, scored."""
    return _scored(spark, data_dir).select(
        "scenario_id", "epoch", "window_count", "expected", "prediction", "is_anomaly", "is_alert"
    )


def scenario_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts the detector raises on each scenario."""
    return _scored(spark, data_dir).where(F.col("is_alert")).select(
        "scenario_id", "epoch", "window_count"
    )
