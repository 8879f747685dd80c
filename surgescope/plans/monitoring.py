"""Jobs that keep watch: daily runs, whole networks, numbered sensor feeds and alert budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgescope.functions.timecols import DAY_MS, floor_to
from surgescope.operators import networks, reruns, review, sensors
from surgescope.operators.binding import bind_events
from surgescope.operators.detector import carry_state, score
from surgescope.operators.windows import window_counts
from surgescope.plans.jobs import detect, write_outputs
from surgescope.plans.review import written
from surgescope.session import run_dir
from surgescope.sources.readers import read_table
from surgescope.sources.schemas import DETECTOR_STATE
from surgescope.sources.storage import join

CHANGES = "series string, key string, window_start_ms long, change string, value long"


def threshold_calibration(spark: SparkSession, data_dir: str, budget: int = 3, lowest: int = 30) -> DataFrame:
    """For every address, the lowest alert threshold that keeps it within ``budget`` alerts."""
    scored = detect(read_table(spark, data_dir, "traffic"), columns=("key", "n", "window_count", "expected"))
    return review.calibrate(scored, budget, lowest)


def network_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surges and drops of whole networks that none of their addresses shows by itself."""
    counts = window_counts(bind_events(read_table(spark, data_dir, "traffic")))
    return networks.network_alerts(written(networks.address_counts(counts), "address-counts"))


def sensor_feed_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts on events that sensors number, with the events lost around each; counts, predictions and alerts are written."""
    events = written(sensors.events_once(read_table(spark, data_dir, "sensor_traffic")), "sensor-events")
    scored = score(window_counts(events.where("key is not null and ts_ms is not null")))
    paths = write_outputs(spark, scored, run_dir(spark, "sensor-detection"))
    alerts = spark.read.parquet(paths["scored"]).where("is_alert")
    return sensors.lost_around(alerts, events, sensors.numbering_gaps(events))


def daily_detection_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector once for each day on which events arrived, and log every output that a run adds, changes or withdraws.

    A run reads the events received that day, each key's state after the runs
    before, and for keys with late events the windows that those runs saved. It
    saves the windows it scored, of which the newest version is the published
    one, the state of all keys, and its part of the change log.
    """
    traffic = read_table(spark, data_dir, "traffic")
    day = floor_to(F.col("received_ms"), DAY_MS)
    days = sorted(r[0] for r in traffic.where("received_ms is not null").select(day).distinct().collect())
    folder = run_dir(spark, "daily-runs")
    windows, changes = join(folder, "windows"), join(folder, "changes")
    state = spark.createDataFrame([], DETECTOR_STATE)
    saved = spark.createDataFrame([], f"{reruns.SAVED}, run_day_ms long")
    log = spark.createDataFrame([], f"{CHANGES}, run_day_ms long")
    for start in days:
        received = traffic.where((F.col("received_ms") >= start) & (F.col("received_ms") < start + DAY_MS))
        arrived = written(window_counts(bind_events(received)), "arrived-counts")
        keys = written(reruns.arrived_keys(arrived, state), "arrived-keys")
        late = written(reruns.late_keys(keys), "late-keys")
        latest = written(reruns.latest_windows(saved, late), "latest-windows")
        before = reruns.state_before(saved, late)
        part = f"run_day_ms={start}"
        reruns.rescore(arrived, keys, late, latest, before).write.parquet(join(windows, part))
        fresh = spark.read.schema(reruns.SAVED).parquet(join(windows, part))
        reruns.changes(latest, fresh, late).write.parquet(join(changes, part))
        state = written(carry_state(state, fresh), "detector-state")
        saved = spark.read.schema(saved.schema).parquet(windows)
        log = spark.read.schema(log.schema).parquet(changes)
    return log.select("run_day_ms", "series", "key", "window_start_ms", "change", "value")
