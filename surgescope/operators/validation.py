"""Row checks that route unusable input to a quarantine with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = "ok"


def traffic_reason(target: str = "target_ip", time: str = "timestamp_ms") -> Column:
    """Why a raw event cannot be scored: ``null_target``, ``null_time`` or ``ok``.

    Any non-null text is a usable key and any non-null time a usable time.
    """
    return (
        F.when(F.col(target).isNull(), "null_target")
        .when(F.col(time).isNull(), "null_time")
        .otherwise(OK)
    )


def count_row_reason() -> Column:
    """Why a collector count row is unusable: ``null_ip``, ``null_count``,
    ``nonpositive_count``, or ``ok``."""
    return (
        F.when(F.col("ip").isNull(), "null_ip")
        .when(F.col("window_count").isNull(), "null_count")
        .when(F.col("window_count") < 1, "nonpositive_count")
        .otherwise(OK)
    )


def with_reason(df: DataFrame, reason: Column) -> DataFrame:
    return df.withColumn("reason", reason)


def reason_counts(checked: DataFrame) -> DataFrame:
    """``(reason, rows)`` for every reason present, repeated rows each counted."""
    return checked.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def write_quarantine(checked: DataFrame, path: str) -> None:
    """Write the rows whose reason is not ``ok``, with their reason."""
    checked.where(F.col("reason") != OK).write.parquet(path)
