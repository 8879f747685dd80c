"""Batch jobs over the raw network ``traffic`` table.

The default binding is the receiving address (``target_ip``) with one-second
windows. Every job reads the whole table, counts first (map-side combined),
scores every key's whole history, and only then filters or summarises, so
that a time filter never restarts a key's warm-up.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgescope.config import DEFAULT_CONFIG, DEFAULT_WINDOW_MS
from surgescope.functions.timecols import MINUTE_MS
from surgescope.operators import lateness, report, summaries, validation
from surgescope.operators.binding import bind_events
from surgescope.operators.detector import PUBLIC_SCORED_COLUMNS, carry_state, score, state_after
from surgescope.operators.outputs import alerts, predictions as prediction_rows
from surgescope.operators.windows import window_counts as count_windows
from surgescope.plans.jobs import detect, write_outputs
from surgescope.session import run_dir
from surgescope.sources.readers import read_table
from surgescope.sources.storage import join

# The period of the "alerts in a period" report: 2026-03-03 00:00 to
# 2026-03-04 00:00 UTC, in epoch milliseconds.
PERIOD_START_MS = 1772496000000
PERIOD_END_MS = 1772582400000
# Cut between the two runs of the incremental job: 2026-03-04 00:00 UTC.
INCREMENTAL_CUT_MS = 1772582400000


def traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic")


def traffic_counts_per_window(spark: SparkSession, data_dir: str, size=DEFAULT_WINDOW_MS) -> DataFrame:
    return count_windows(bind_events(traffic(spark, data_dir)), size)


def scored_traffic(
    spark: SparkSession, data_dir: str, *columns: str, size=DEFAULT_WINDOW_MS, only: str | None = None
) -> DataFrame:
    """The scored windows of every target address, or just the named columns of them."""
    return detect(traffic(spark, data_dir), size=size, columns=columns, only=only)


#: The detector's columns that alerts are made of.
ALERT_COLUMNS = ("key", "window_start_ms", "window_count", "is_alert")


def event_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw events, read with the explicit traffic schema."""
    return traffic(spark, data_dir)


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events bound to the detector: ``(key, ts_ms)``, unusable rows dropped."""
    return bind_events(traffic(spark, data_dir))


def sink_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write counts, predictions and alerts from one scored frame and report
    ``(sink, rows)`` for each written table."""
    paths = write_outputs(spark, scored_traffic(spark, data_dir), run_dir(spark, "sink-fanout"))
    parts = [
        spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("sink"), "rows"
        )
        for name in ("counts", "predictions", "alerts")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def window_counts(spark: SparkSession, data_dir: str, size=DEFAULT_WINDOW_MS) -> DataFrame:
    """Events per target address and tumbling window (one second by default)."""
    return traffic_counts_per_window(spark, data_dir, size)


def scored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector's full per-window result for every target address."""
    return scored_traffic(spark, data_dir, *PUBLIC_SCORED_COLUMNS)


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window's prediction (truncated mean after learning the window)."""
    return prediction_rows(scored_traffic(spark, data_dir, "key", "window_start_ms", "prediction"))


def warmup_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window numbers and the warm-up flag."""
    number = F.row_number().over(Window.partitionBy("key").orderBy("window_start_ms")).cast("long")
    numbered = traffic_counts_per_window(spark, data_dir).select("key", "window_start_ms", number.alias("n"))
    return numbered.withColumn("is_warmup", F.col("n") < DEFAULT_CONFIG.warmup_limit)


def adaptive_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight on history applied at each window."""
    return scored_traffic(spark, data_dir, "key", "window_start_ms", "weight")


def moving_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adaptive moving mean after each window, with its truncation."""
    return scored_traffic(spark, data_dir, "key", "window_start_ms", "mean", "prediction")


def moving_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moving standard deviation from the weighted second moment."""
    return scored_traffic(spark, data_dir, "key", "window_start_ms", "stddev")


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected value and anomaly flag of every window."""
    return scored_traffic(spark, data_dir, "key", "window_start_ms", "window_count", "expected", "is_anomaly")


def alert_latch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert flag: first window of each run of anomalies."""
    return scored_traffic(spark, data_dir, "key", "window_start_ms", "is_alert")


def traffic_minute_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the target-address detector with one-minute windows."""
    return alerts(scored_traffic(spark, data_dir, *ALERT_COLUMNS, size=MINUTE_MS, only="is_alert"))


def source_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the detector bound to sending addresses."""
    return alerts(detect(traffic(spark, data_dir), key="source_ip", columns=ALERT_COLUMNS, only="is_alert"))


def untested_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target addresses with too few windows ever to be tested."""
    return summaries.untested_keys(traffic_counts_per_window(spark, data_dir))


def alert_summary_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: windows, events, anomalies, alerts, first alert, tested."""
    return summaries.key_summary(scored_traffic(spark, data_dir, "key", "window_start_ms", "window_count", "is_anomaly", "is_alert"))


def top_alerting_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty target addresses with the most alerts."""
    return summaries.top_alerting(summaries.key_summary(scored_traffic(spark, data_dir, "key", "window_start_ms", "window_count", "is_anomaly", "is_alert")), 20)


def daily_alert_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: windows, anomalies, alerts and addresses alerted."""
    return summaries.daily_totals(scored_traffic(spark, data_dir, "key", "window_start_ms", "window_count", "is_anomaly", "is_alert"))


def current_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address's latest window and the expected count of its next one."""
    return summaries.latest_windows(scored_traffic(spark, data_dir))


def detector_state_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address's detector state after its last window."""
    return state_after(scored_traffic(spark, data_dir))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unbroken run of anomalous windows."""
    return summaries.anomaly_episodes(
        scored_traffic(spark, data_dir, "key", "window_start_ms", "window_count", "episode_start_ms")
    )


def alerts_in_period(
    spark: SparkSession, data_dir: str, start_ms: int = PERIOD_START_MS, end_ms: int = PERIOD_END_MS
) -> DataFrame:
    """Alerts inside ``[start_ms, end_ms)``, scored over each key's full history."""
    # Later windows cannot change earlier ones, so the scan stops at the end of the period's last window.
    needed = traffic(spark, data_dir).where(F.col("timestamp_ms") < _first_window(end_ms))
    found = alerts(detect(needed, columns=ALERT_COLUMNS, only="is_alert"))
    return found.where((F.col("window_start_ms") >= start_ms) & (F.col("window_start_ms") < end_ms))


def _first_window(ms: int, size_ms: int = DEFAULT_WINDOW_MS) -> int:
    """Start of the first window that does not begin before ``ms``."""
    return -(-ms // size_ms) * size_ms


def incremental_scoring(spark: SparkSession, data_dir: str, cut_ms: int = INCREMENTAL_CUT_MS) -> DataFrame:
    """Score windows from ``cut_ms`` on, continuing from state saved at the cut.

    The first run scores the windows before the cut and saves each key's
    state as a table; the second run reads that table and resumes each key
    from it (keys first seen after the cut start fresh), writes its scored
    windows, and saves the state the next run would start from.
    """
    raw, cut = traffic(spark, data_dir), _first_window(cut_ms)
    before, after = (count_windows(bind_events(raw.where(part))) for part in (F.col("timestamp_ms") < cut, F.col("timestamp_ms") >= cut))
    out = run_dir(spark, "incremental")
    state_path, scored_path, next_path = (join(out, n) for n in ("state", "scored", "next_state"))
    state_after(score(before)).write.parquet(state_path)
    saved = spark.read.parquet(state_path)
    score(after, initial_state=saved).write.parquet(scored_path)
    resumed = spark.read.parquet(scored_path)
    carry_state(saved, resumed).write.parquet(next_path)
    return resumed.select(
        "key", "window_start_ms", "window_count", "n", "prediction", "is_anomaly", "is_alert"
    )


def traffic_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per reason (``null_target``, ``null_time``, ``ok``); unusable rows
    are written to a quarantine table with their reason."""
    checked = validation.with_reason(traffic(spark, data_dir), validation.traffic_reason())
    validation.write_quarantine(checked, join(run_dir(spark, "traffic-validation"), "quarantine"))
    return validation.reason_counts(checked)


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: events a zero-delay stream would have dropped as late."""
    raw = traffic(spark, data_dir)
    kept = raw.where(F.col("target_ip").isNotNull() & F.col("timestamp_ms").isNotNull()).select(
        F.col("target_ip").alias("key"), F.col("timestamp_ms").alias("ts_ms"), "received_ms"
    )
    return lateness.late_event_audit(kept)


def traffic_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job: count, score and publish counts, predictions and alerts.

    The three outputs are written under a fresh run folder; the returned
    alerts are read back from the written alerts table.
    """
    paths = write_outputs(spark, scored_traffic(spark, data_dir), run_dir(spark, "traffic-detection"))
    return spark.read.parquet(paths["alerts"])


def report_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every count, prediction and alert as a chart point."""
    return report.report_points(scored_traffic(spark, data_dir))


def report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address's three time-sorted point arrays."""
    return report.report_series(scored_traffic(spark, data_dir))


def report_series_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point arrays cut per address and UTC day."""
    return report.report_series_daily(scored_traffic(spark, data_dir))


def report_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, predictions and alerts aligned per address and window."""
    return report.timeline(scored_traffic(spark, data_dir))


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-address report as one JSON document per key and read it back."""
    path = join(run_dir(spark, "anomaly-report"), "report")
    report.write_report(report.report_series(scored_traffic(spark, data_dir)), path)
    return report.read_report(spark, path)
