"""Stated laws of the jobs, checked on the small dirty stored tables."""

import pytest
from pyspark.sql import functions as F

from surgescope.operators.binding import bind_events
from surgescope.operators.outputs import alerts
from surgescope.operators.windows import window_counts
from surgescope.plans import count_feed, messages, traffic
from surgescope.plans.jobs import detect
from surgescope.sources.readers import read_table


@pytest.fixture(scope="module")
def d(data_root):
    return f"{data_root}/odd"


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_validation_rows_cover_the_tables(spark, d):
    checked = {r.reason: r.rows for r in traffic.traffic_validation(spark, d).collect()}
    assert sum(checked.values()) == read_table(spark, d, "traffic").count()
    assert checked["ok"] == total(traffic.window_counts(spark, d), "window_count")
    feed = count_feed.count_feed_validation(spark, d)
    assert total(feed, "rows") == read_table(spark, d, "traffic_counts").count()
    copies = messages.message_redelivery_dedup(spark, d)
    assert total(copies, "copies") == read_table(spark, d, "traffic_messages").count()


def test_summaries_agree_with_the_alerts(spark, d):
    found = traffic.traffic_anomaly_detection(spark, d).cache()
    assert total(traffic.daily_alert_totals(spark, d), "alerts") == found.count()
    summary = traffic.alert_summary_by_key(spark, d).cache()
    assert total(summary, "alerts") == found.count()
    top = traffic.top_alerting_targets(spark, d).collect()
    by_key = {r.key: (r.alerts, r.anomalies) for r in summary.collect()}
    assert all(by_key[r.key] == (r.alerts, r.anomalies) and r.alerts > 0 for r in top)
    in_period = traffic.alerts_in_period(spark, d)
    expected = found.where(
        (F.col("window_start_ms") >= traffic.PERIOD_START_MS) & (F.col("window_start_ms") < traffic.PERIOD_END_MS)
    )
    assert sorted(in_period.collect()) == sorted(expected.collect())


def test_untested_keys_never_flag(spark, d):
    untested = traffic.untested_keys(spark, d).select("key")
    scored = traffic.scored_windows(spark, d)
    assert scored.join(untested, "key").where("is_anomaly").count() == 0
    latest = traffic.current_baseline(spark, d).select("key", "n")
    windows = scored.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(latest.collect()) == sorted(windows.collect())


def test_source_binding_equals_target_job_on_swapped_copy(spark, d):
    raw = read_table(spark, d, "traffic")
    swapped = raw.withColumn("target_ip", F.col("source_ip"))
    assert sorted(traffic.source_anomaly_alerts(spark, d).collect()) == sorted(alerts(detect(swapped)).collect())


def test_minute_counts_sum_second_counts(spark, d):
    bound = bind_events(read_table(spark, d, "traffic"))
    minutes = window_counts(bound, "1 minute")
    minute_of = F.col("window_start_ms") - F.pmod("window_start_ms", F.lit(60000))
    seconds = (
        window_counts(bound)
        .groupBy("key", minute_of.alias("window_start_ms"))
        .agg(F.sum("window_count").alias("window_count"))
    )
    assert sorted(minutes.collect()) == sorted(seconds.collect())
