"""Second looks at the detector's alerts: who sent them, other settings, late corrections, silence and aliases."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgescope.config import DEFAULT_CONFIG, DEFAULT_WINDOW_MS, DetectorConfig
from surgescope.functions.timecols import MINUTE_MS, floor_to
from surgescope.operators.detector import score


def alert_senders(alerts: DataFrame, events: DataFrame, size_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Each sender's part in every alert.

    ``alerts`` holds ``(key, window_start_ms, window_count)``, each window
    once, and ``events`` holds ``(key, source_ip, ts_ms)``. No step gathers the
    events of a key: they meet the alerts by key and window, and first contacts
    are found by key and sender, so a busy key is spread over all tasks. Of the
    first join only the alerts are held in memory. A null sender is a group of
    its own whose ``first_contact`` is null.
    """
    first = events.where("source_ip is not null").groupBy("key", "source_ip").agg(F.min("ts_ms").alias("first_ms"))
    parts = (
        events.select("key", floor_to(F.col("ts_ms"), size_ms).alias("window_start_ms"), "source_ip")
        .join(alerts.hint("shuffle_hash"), ["key", "window_start_ms"])
        .groupBy("key", "window_start_ms", "window_count", "source_ip")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return parts.join(first, ["key", "source_ip"], "left").select(
        "key",
        "window_start_ms",
        "source_ip",
        "events",
        (F.col("events") / F.col("window_count")).alias("share"),
        (F.col("first_ms") >= F.col("window_start_ms")).alias("first_contact"),
    )


def backtest(scored: DataFrame, thresholds: Sequence[int], config: DetectorConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each deviation threshold, in percent, would have raised.

    What the detector learns does not depend on the threshold, so one scan
    (``key``, ``n``, ``window_count``, ``expected``, ``previous_count``,
    ``previous_expected``) serves all of them. Each window comes with the one
    before it, so only sums for each key are shuffled. Returns a row for each
    threshold, also when nothing was scored.
    """

    def off(threshold: int, n: Column, count: str, expected: str) -> Column:
        strays = F.abs(F.col(count) - F.col(expected)) * 100 > threshold * F.col(expected)
        return F.coalesce((n >= config.warmup_limit) & strays, F.lit(False))

    n = F.col("n")
    now = [off(t, n, "window_count", "expected") for t in thresholds]
    before = [off(t, n - 1, "previous_count", "previous_expected") for t in thresholds]
    every = range(len(thresholds))
    per_key = scored.groupBy("key").agg(
        F.count_if(n >= config.warmup_limit).alias("tested"),
        *[F.count_if(now[i]).alias(f"anomalies_{i}") for i in every],
        *[F.count_if(now[i] & ~before[i]).alias(f"alerts_{i}") for i in every],
    )
    totals = per_key.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in per_key.columns[1:]],
        *[F.count_if(F.col(f"alerts_{i}") > 0).alias(f"keys_{i}") for i in every],
    )
    rows = [
        F.struct(
            F.lit(t).cast("long").alias("threshold_pct"),
            F.col("tested").alias("tested_windows"),
            F.col(f"anomalies_{i}").alias("anomalies"),
            F.col(f"alerts_{i}").alias("alerts"),
            F.col(f"keys_{i}").alias("alerting_keys"),
        )
        for i, t in enumerate(thresholds)
    ]
    return totals.select(F.inline(F.array(*rows)))


def calibrate(scored: DataFrame, budget: int = 3, lowest: int = 30, config: DetectorConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each key, the lowest whole threshold from which on no threshold raises more than ``budget`` alerts.

    ``scored`` holds ``(key, n, window_count, expected)``; keys without a tested
    window are left out. A window is abnormal up to some threshold, its level.
    It starts an alert at thresholds above the level of the window before it,
    up to its own. Adding up these steps from the highest level down gives the
    alerts at every threshold in one pass, without trying any.
    """
    tested = F.col("n") >= config.warmup_limit
    # Counts are at least 1, so what is expected is too.
    level = F.when(tested & (F.col("window_count") != F.col("expected")), F.expr("(abs(window_count - expected) * 100 - 1) div expected"))
    levels = scored.select("key", "n", tested.alias("is_tested"), F.coalesce(level, F.lit(-1)).alias("level"))
    before = F.coalesce(F.lag("level").over(Window.partitionBy("key").orderBy("n")), F.lit(-1))
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    steps = F.array(
        F.struct(F.lit(-1).cast("long").alias("level"), none.alias("step"), one.alias("tested")),
        F.struct(F.col("level").cast("long").alias("level"), one.alias("step"), none.alias("tested")),
        F.struct(F.least("level", "before").cast("long").alias("level"), (-one).alias("step"), none.alias("tested")),
    )
    stepped = levels.withColumn("before", before).where("is_tested").select("key", F.inline(steps)).where((F.col("level") >= lowest) | (F.col("tested") > 0))
    summed = stepped.groupBy("key", "level").agg(F.sum("step").alias("step"), F.sum("tested").alias("tested"))
    above = F.sum("step").over(Window.partitionBy("key").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, 0))
    # The highest threshold that breaks the budget, with the alerts just above it.
    broken = F.max(F.when(F.col("alerts") > budget, F.struct("level", (F.col("alerts") - F.col("step")).alias("alerts"))))
    return (
        summed.withColumn("alerts", above)
        .groupBy("key")
        .agg(F.sum("tested").alias("tested_windows"), F.sum("step").alias("default_alerts"), broken.alias("broken"))
        .select(
            "key",
            "tested_windows",
            "default_alerts",
            F.coalesce(F.col("broken.level") + 1, F.lit(lowest)).alias("threshold_pct"),
            F.coalesce("broken.alerts", "default_alerts").alias("alerts"),
        )
    )


def restatement(counts: DataFrame) -> DataFrame:
    """Outputs that change when late events are counted too.

    ``counts`` holds each window's ``published`` count, 0 if it had none, and
    its ``restated`` count. Returns ``(series, key, window_start_ms,
    published_value, restated_value)`` for every value that differs; a value
    that one side lacks is null there.
    """
    columns = ["key", "window_start_ms", "window_count", "prediction", "is_alert"]

    def side(name: str) -> DataFrame:
        rows = counts.where(F.col(name) > 0).select("key", "window_start_ms", F.col(name).alias("window_count"))
        return score(rows, columns=columns).select("key", "window_start_ms", F.struct(*columns[2:]).alias(name))

    return output_changes(side("restated").join(side("published"), ["key", "window_start_ms"], "left"))


def output_changes(both: DataFrame) -> DataFrame:
    """The outputs in which the structs ``published`` and ``restated`` of a window differ; either may be null.

    Both hold ``window_count``, ``prediction`` and ``is_alert``.
    """

    def output(series: str, value) -> Column:
        sides = [value(name).alias(f"{name}_value") for name in ("published", "restated")]
        return F.struct(F.lit(series).alias("series"), *sides)

    outputs = F.array(
        output("count", lambda s: F.col(f"{s}.window_count")),
        output("prediction", lambda s: F.col(f"{s}.prediction")),
        output("alert", lambda s: F.when(F.col(f"{s}.is_alert"), F.col(f"{s}.window_count"))),
    )
    changed = both.select("key", "window_start_ms", F.inline(outputs)).where(~F.col("published_value").eqNullSafe(F.col("restated_value")))
    return changed.select("series", "key", "window_start_ms", "published_value", "restated_value")


def outages(counts: DataFrame, size_ms: int = MINUTE_MS, config: DetectorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Runs of empty windows that the detector finds abnormal.

    Every key's series is filled with zero counts from its first window to the
    latest window of any key. Returns one row for each run of empty windows
    with an anomaly: ``(key, window_start_ms, expected, resumed_ms)``, the
    first abnormal window, the count expected there and the key's next window
    with events, or null. ``counts`` is read twice.
    """
    end = F.lit(counts.agg(F.max("window_start_ms")).first()[0]).cast("long")
    start = F.col("window_start_ms")
    following = F.lead(start).over(Window.partitionBy("key").orderBy(start))
    gaps = counts.select("key", (start + size_ms).alias("from"), F.coalesce(following - size_ms, end).alias("to"))
    empty = gaps.where(F.col("from") <= F.col("to")).select(
        "key", F.explode(F.sequence("from", "to", F.lit(size_ms).cast("long"))).alias("window_start_ms"), F.lit(0).alias("window_count")
    )
    filled = counts.select("key", "window_start_ms", "window_count").unionByName(empty)
    scored = score(filled, replace(config, least_count=0), columns=["key", "window_start_ms", "window_count", "expected", "is_anomaly"])
    # Backwards in time, the last window with events is the next one.
    later = Window.partitionBy("key").orderBy(start.desc())
    resumed = F.last(F.when(F.col("window_count") > 0, start), ignorenulls=True).over(later)
    silent = scored.where("window_count > 0 or is_anomaly").withColumn("resumed_ms", resumed).where("window_count = 0")
    return silent.groupBy("key", "resumed_ms").agg(
        F.min("window_start_ms").alias("window_start_ms"), F.min_by("expected", "window_start_ms").alias("expected")
    ).select("key", "window_start_ms", "expected", "resumed_ms")


def plain_address(key: Column) -> Column:
    """``key`` without invisible characters and padding, in lower case."""
    seen = F.regexp_replace(key, r"[\p{Cc}\p{Cf}]+", "")
    return F.lower(F.regexp_replace(seen, r"^[\p{Zs}\p{Zl}\p{Zp}]+|[\p{Zs}\p{Zl}\p{Zp}]+\z", ""))


def key_aliases(counts: DataFrame) -> DataFrame:
    """Keys that share their :func:`plain_address` with another key of ``counts``, with their windows and events."""
    keys = counts.groupBy("key").agg(F.count(F.lit(1)).alias("windows"), F.sum("window_count").alias("events"))
    named = keys.withColumn("address", plain_address(F.col("key")))
    sharing = named.withColumn("keys", F.count(F.lit(1)).over(Window.partitionBy("address"))).where("keys > 1")
    return sharing.select("key", "address", "windows", "events")
