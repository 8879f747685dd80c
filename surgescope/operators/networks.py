"""Surges and drops that are spread over the addresses of a network."""

from __future__ import annotations

from collections.abc import Iterator
from ipaddress import IPv4Address, IPv4Network, IPv6Address, IPv6Network

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgescope.config import DEFAULT_CONFIG, DetectorConfig
from surgescope.operators.detector import score
from surgescope.session import ship_package

#: Leading bits of an address that name its network.
IPV4_BITS, IPV6_BITS = 24, 48
LONGEST_ADDRESS = 45


def place(text: str) -> tuple[str, str] | None:
    """The network and the usual spelling of the address that ``text`` holds between spaces, or None."""
    text = text.strip(" ")
    if len(text) > LONGEST_ADDRESS or "%" in text:
        return None
    try:
        if ":" in text:
            address = IPv6Address(text)
            return str(IPv6Network((int(address), IPV6_BITS), strict=False)), str(address)
        address = IPv4Address(text)
        return str(IPv4Network((int(address), IPV4_BITS), strict=False)), str(address)
    except ValueError:
        return None


def address_counts(counts: DataFrame) -> DataFrame:
    """``(network, address, window_start_ms, window_count)`` from counts by key as stored.

    Spellings of one address are added up; keys that are no address are left out.
    """
    ship_package(counts.sparkSession)

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = {key: place(key) for key in frame["key"].unique()}
            usable = [found[key] is not None for key in frame["key"]]
            frame = frame[usable].reset_index(drop=True)
            if frame.empty:
                continue
            at = [found[key] for key in frame["key"]]
            columns = {"network": [a[0] for a in at], "address": [a[1] for a in at]}
            yield pd.DataFrame({**columns, "window_start_ms": frame["window_start_ms"], "window_count": frame["window_count"]})

    schema = "network string, address string, window_start_ms long, window_count long"
    rows = counts.select("key", "window_start_ms", "window_count").mapInPandas(placed, schema)
    return rows.groupBy("network", "address", "window_start_ms").agg(F.sum("window_count").alias("window_count"))


def network_alerts(members: DataFrame, config: DetectorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Alerts on whole networks in windows in which none of their addresses is abnormal.

    ``members`` comes from :func:`address_counts` and is read three times.
    Returns ``(network, window_start_ms, window_count, expected, addresses)``,
    the last being the addresses with traffic in the window.
    """
    at = ["network", "window_start_ms"]
    whole = members.groupBy(F.col("network").alias("key"), "window_start_ms").agg(F.sum("window_count").alias("window_count"))
    raised = score(whole, config, columns=["key", "window_start_ms", "window_count", "expected"], only="is_alert")
    single = members.select(F.concat_ws(" ", "network", "address").alias("key"), "window_start_ms", "window_count")
    abnormal = score(single, config, columns=["key", "window_start_ms"], only="is_anomaly")
    explained = abnormal.select(F.substring_index("key", " ", 1).alias("network"), "window_start_ms").distinct()
    hidden = raised.withColumnRenamed("key", "network").join(explained, at, "left_anti")
    return hidden.join(members.select(*at), at).groupBy(*at, "window_count", "expected").agg(F.count(F.lit(1)).alias("addresses"))
