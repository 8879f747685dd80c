"""Jobs that take a second look at alerts and at what the detector cannot see."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgescope.config import DEFAULT_WINDOW_MS
from surgescope.functions.timecols import MINUTE_MS, floor_to
from surgescope.operators import messages as msg
from surgescope.operators import review
from surgescope.operators.binding import bind_events
from surgescope.operators.count_feed import merge_counts
from surgescope.operators.detector import score
from surgescope.operators.outputs import alerts
from surgescope.operators.windows import window_counts
from surgescope.plans.jobs import detect
from surgescope.session import run_dir
from surgescope.sources.readers import read_table

#: The time at which outputs were published before late events came in: 2026-03-04 00:00 UTC.
PUBLISHED_MS = 1772582400000


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of ``job`` and read back."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def alert_source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who sent the traffic of every alert, how much of it, and whether they were new to the address."""
    traffic = read_table(spark, data_dir, "traffic")
    raised = detect(traffic, columns=("key", "window_start_ms", "window_count", "is_alert"), only="is_alert")
    events = traffic.where("timestamp_ms is not null").select(
        F.col("target_ip").alias("key"), "source_ip", F.col("timestamp_ms").alias("ts_ms")
    )
    return review.alert_senders(written(alerts(raised), "alert-senders"), events)


def detector_backtest(
    spark: SparkSession,
    data_dir: str,
    sizes_ms: Sequence[int] = (1000, 10_000, 60_000),
    thresholds: Sequence[int] = (30, 50, 100, 200),
) -> DataFrame:
    """How much the detector would have alerted under other window sizes and thresholds.

    Events are counted once, in windows that all sizes are multiples of.
    """
    counted_ms = gcd(*sizes_ms)
    counts = written(window_counts(bind_events(read_table(spark, data_dir, "traffic")), counted_ms), "backtest")

    def wider(size_ms: int) -> DataFrame:
        start = floor_to(F.col("window_start_ms"), size_ms).alias("window_start_ms")
        return counts.groupBy("key", start).agg(F.sum("window_count").alias("window_count"))

    def run(size_ms: int) -> DataFrame:
        windows = counts if size_ms == counted_ms else wider(size_ms)
        scored = score(windows, columns=["key", "n", "window_count", "expected", "previous_count", "previous_expected"])
        return review.backtest(scored, thresholds).select(F.lit(size_ms).cast("long").alias("window_ms"), "*")

    return reduce(DataFrame.unionByName, map(run, sizes_ms))


def late_arrival_restatement(spark: SparkSession, data_dir: str, published_ms: int = PUBLISHED_MS) -> DataFrame:
    """Corrections to the outputs of all windows closed at ``published_ms``, given what arrived since.

    Only addresses with such late events can change, so only they are scored
    again. The corrections are written as a table and returned from there.
    """
    closed = published_ms // DEFAULT_WINDOW_MS * DEFAULT_WINDOW_MS
    events = read_table(spark, data_dir, "traffic").where((F.col("timestamp_ms") < closed) & F.col("target_ip").isNotNull())
    late = written(events.where(F.col("received_ms") >= published_ms).select("target_ip").distinct(), "late-addresses")
    start = floor_to(F.col("timestamp_ms"), DEFAULT_WINDOW_MS).alias("window_start_ms")
    counts = events.join(late, "target_ip", "left_semi").groupBy(F.col("target_ip").alias("key"), start).agg(
        F.count_if(F.col("received_ms") < published_ms).alias("published"), F.count(F.lit(1)).alias("restated")
    )
    return written(review.restatement(written(counts, "restated-counts")), "corrections")


def zero_fill_outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses of the collectors' feed that fell silent when traffic was expected; written as a table and read back."""
    counts = written(merge_counts(read_table(spark, data_dir, "traffic_counts")), "outage-counts")
    return written(review.outages(counts, MINUTE_MS), "outages")


def key_alias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses of the traffic table and of the message feed that differ only in case, padding or invisible characters."""
    feeds = {
        "traffic": window_counts(bind_events(read_table(spark, data_dir, "traffic"))),
        "messages": msg.message_window_counts(msg.parse_messages(read_table(spark, data_dir, "traffic_messages"))),
    }
    found = [review.key_aliases(counts).select(F.lit(feed).alias("feed"), "*") for feed, counts in feeds.items()]
    return found[0].unionByName(found[1])
