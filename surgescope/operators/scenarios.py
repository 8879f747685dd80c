"""Expand a catalogue of traffic shapes into per-second counts and events.

A scenario is an ordered list of segments. Steady segments last 10 seconds
with deterministic noise, increases and decreases last 3 seconds. Epochs are
numbered from 0 across the whole scenario. The expansion is a window sum for
each segment's first epoch, then an ``explode`` of each segment's epochs, all
in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Segment lengths in one-second epochs.
STEADY_EPOCHS = 10
RAMP_EPOCHS = 3
# Multiplier of the deterministic noise hash for steady segments (mod 2^32).
NOISE_MULTIPLIER = 2654435761
# Time of epoch 0 of every scenario: 2024-01-01 00:00:00 UTC in epoch ms.
SCENARIO_ORIGIN_MS = 1704067200000


def expand_scenarios(segments: DataFrame) -> DataFrame:
    """``(scenario_id, epoch, event_count)``, zero counts included.

    With ``s = start_value``, ``r = change_rate``, integer division and ``i``
    the epoch: steady gives ``s - f + ((i * 2654435761) mod 2^32) mod (2f + 1)``
    with ``f = s * r / 100``; an increase gives ``s``, ``s + ((s*r - s)/5)*4``,
    ``s*r``; a decrease gives ``s``, ``s - (s - s/r)/5``, ``s/r``.
    """
    length = F.when(F.col("kind") == "steady", STEADY_EPOCHS).otherwise(RAMP_EPOCHS)
    offsets = segments.withColumn("length", length).withColumn(
        "first_epoch",
        F.coalesce(
            F.sum("length").over(
                Window.partitionBy("scenario_id")
                .orderBy("seq")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    epochs = offsets.select(
        "scenario_id",
        "kind",
        F.col("start_value").cast("long").alias("s"),
        F.col("change_rate").cast("long").alias("r"),
        F.posexplode(F.sequence(F.lit(0), F.col("length") - 1)).alias("j", "_j"),
        "first_epoch",
    ).withColumn("epoch", (F.col("first_epoch") + F.col("j")).cast("long"))
    count = F.expr(
        f"""CASE kind
          WHEN 'steady' THEN s - (s * r div 100)
               + pmod(epoch * {NOISE_MULTIPLIER}, 4294967296) % (2 * (s * r div 100) + 1)
          WHEN 'increase' THEN CASE j WHEN 0 THEN s
               WHEN 1 THEN s + ((s * r - s) div 5) * 4 ELSE s * r END
          WHEN 'decrease' THEN CASE j WHEN 0 THEN s
               WHEN 1 THEN s - (s - s div r) div 5 ELSE s div r END
        END"""
    )
    return epochs.select("scenario_id", "epoch", count.cast("long").alias("event_count"))


def scenario_events(expanded: DataFrame) -> DataFrame:
    """Stand-in events: event ``j`` of ``c`` in epoch ``i`` at
    ``origin + 1000 i + (1000 j) div c``, keyed by the scenario id."""
    return expanded.where(F.col("event_count") > 0).select(
        F.col("scenario_id").cast("string").alias("key"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("event_count") - 1)).alias("j"),
        "epoch",
        "event_count",
    ).select(
        "key",
        (
            F.lit(SCENARIO_ORIGIN_MS)
            + F.col("epoch") * 1000
            + F.expr("(1000 * j) div event_count")
        ).alias("ts_ms"),
    )


def scenario_counts(expanded: DataFrame) -> DataFrame:
    """One-second window counts of the stand-in events, without materialising them.

    Event ``j`` of ``c`` lands ``(1000 j) div c < 1000`` ms into its epoch, so
    each epoch with events is exactly one window holding ``event_count``.
    """
    return expanded.where(F.col("event_count") > 0).select(
        F.col("scenario_id").cast("string").alias("key"),
        (F.lit(SCENARIO_ORIGIN_MS) + F.col("epoch") * 1000).alias("window_start_ms"),
        F.col("event_count").alias("window_count"),
    )


def to_epochs(scored: DataFrame) -> DataFrame:
    """Map scored scenario windows back to ``scenario_id`` and ``epoch``."""
    return scored.withColumn("scenario_id", F.col("key").cast("long")).withColumn(
        "epoch", F.expr(f"(window_start_ms - {SCENARIO_ORIGIN_MS}) div 1000")
    )
