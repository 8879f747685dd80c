"""Raw JSON event messages: parsing with a reason for every rejection, and
collapsing redelivered copies.

The fields of the payload schema are read into Spark's semi-structured
``variant`` type, which keeps each field's JSON type, so the checks below (a
string address? an integer time?) are exact and run in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgescope.config import DEFAULT_WINDOW_MS
from surgescope.functions.timecols import duration_ms, floor_to
from surgescope.sources.schemas import MESSAGE_PAYLOAD

SOURCE, TARGET, TIME = MESSAGE_PAYLOAD.fields

# Strict JSON: Spark's reader would otherwise accept quotes and numbers that JSON does not have.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

POSITION = ["msg_partition", "msg_offset"]


def _is_integer(type_name: Column) -> Column:
    return type_name.isin("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_messages(messages: DataFrame) -> DataFrame:
    """One row per message: the decoded event, or a reason why there is none.

    Reasons, first match wins: ``malformed`` (payload not a JSON object, or
    followed by other text), ``missing_target`` (``targetIP`` absent, null or
    not a string), ``missing_time`` (``timestampInMilliseconds`` absent or
    null) and ``bad_time`` (time quoted, fractional, exponent or out of range).
    Valid messages get ``reason`` null and ``source_ip`` (null unless a
    string), ``target_ip`` exactly as decoded, and ``timestamp_ms``; invalid
    ones get those three null. Fields outside the payload schema are ignored,
    repeated ones too; of a repeated event field the last counts. Other columns
    of ``messages`` are kept.
    """
    # With an end mark after it, the payload must be the first of exactly two values.
    values = F.from_json(F.concat(F.lit("["), F.col("payload"), F.lit(',"end"]')), "array<string>", STRICT)
    whole = (F.size(values) == 2) & (F.get(values, F.lit(1)) == "end") & F.col("payload").rlike(r"^\s*\{")
    fields = T.StructType([T.StructField(f.name, T.VariantType()) for f in MESSAGE_PAYLOAD])
    parsed = messages.withColumn("_event", F.when(whole, F.from_json("payload", fields, STRICT)))

    def kind(field: T.StructField) -> Column:
        return F.schema_of_variant(F.col("_event")[field.name])

    def value(field: T.StructField) -> Column:
        return F.variant_get(F.col("_event")[field.name], "$", field.dataType.simpleString())

    reason = (
        F.when(F.col("_event").isNull(), "malformed")
        .when(F.coalesce(kind(TARGET), F.lit("VOID")) != "STRING", "missing_target")
        .when(F.coalesce(kind(TIME), F.lit("VOID")) == "VOID", "missing_time")
        .when(~_is_integer(kind(TIME)), "bad_time")
    )
    parsed = parsed.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return parsed.select(
        *messages.columns,
        F.when(valid & (kind(SOURCE) == "STRING"), value(SOURCE)).alias("source_ip"),
        F.when(valid, value(TARGET)).alias("target_ip"),
        F.when(valid, value(TIME)).alias("timestamp_ms"),
        "reason",
    )


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per log position with the number of times it was delivered.

    Copies of a position are identical rows, so grouping on all four columns
    gives one group per position; it keeps the aggregation hash-based (no
    sort of payloads) and collapses copies map-side before the shuffle.
    """
    return messages.groupBy(*POSITION, "log_append_ms", "payload").agg(
        F.count(F.lit(1)).alias("copies")
    )


def message_window_counts(parsed: DataFrame, size=DEFAULT_WINDOW_MS) -> DataFrame:
    """Window counts of valid parsed messages, each log position counted once.

    Two aggregations, each combined map-side before its shuffle: first one
    row per log position (copies of a position carry the same event, so
    position, key and window together are one distinct row), then a count per
    key and window. A
    message delivered many times collapses before it crosses the network, and
    a hot key's windows spread over partitions. No payload text is shuffled.
    """
    size_ms = duration_ms(size)
    events = parsed.where(F.col("reason").isNull()).select(
        F.col("target_ip").alias("key"),
        floor_to(F.col("timestamp_ms"), size_ms).alias("window_start_ms"),
        *POSITION,
    )
    once = events.distinct()
    return once.groupBy("key", "window_start_ms").agg(F.count(F.lit(1)).alias("window_count"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid messages, once per log position, with their reason."""
    bad = parsed.where(F.col("reason").isNotNull()).select(*POSITION, "payload", "reason")
    return bad.dropDuplicates(POSITION)
