"""Jobs over the raw JSON message feed."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgescope.operators import messages as msg
from surgescope.operators.detector import score
from surgescope.plans.jobs import write_outputs
from surgescope.session import run_dir
from surgescope.sources.readers import read_table
from surgescope.sources.storage import join


def parsed_feed(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The feed parsed once and written under ``out``, with the payloads of invalid messages only.

    Those are also written, once per log position, to a quarantine.
    """
    parsed = msg.parse_messages(read_table(spark, data_dir, "traffic_messages"))
    bad = F.when(F.col("reason").isNotNull(), F.col("payload"))
    parsed.drop("log_append_ms").withColumn("payload", bad).write.parquet(join(out, "parsed"))
    stored = spark.read.parquet(join(out, "parsed"))
    msg.quarantine(stored).write.parquet(join(out, "quarantine"))
    return stored


def message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its decoded event or its rejection reason."""
    return parsed_feed(spark, data_dir, run_dir(spark, "message-parse")).drop("payload")


def message_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per log position with its number of deliveries."""
    return msg.dedup_messages(read_table(spark, data_dir, "traffic_messages"))


def message_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, quarantine, count each message once, score and publish.

    Returns the alerts read back from the written alerts table.
    """
    out = run_dir(spark, "message-detection")
    parsed = parsed_feed(spark, data_dir, out)
    paths = write_outputs(spark, score(msg.message_window_counts(parsed)), out)
    return spark.read.parquet(paths["alerts"])
