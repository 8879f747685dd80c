"""Explicit schemas of the tables the jobs read and write.

Every reader passes one of these, so no job depends on schema inference.
"""

from pyspark.sql import types as T

# Raw network events, one row per observed connection.
TRAFFIC = T.StructType(
    [
        T.StructField("source_ip", T.StringType()),
        T.StructField("target_ip", T.StringType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("received_ms", T.LongType()),
    ]
)

# Raw event messages read from a partitioned log; ``payload`` is JSON text.
TRAFFIC_MESSAGES = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("log_append_ms", T.LongType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The fields of one event inside a message payload.
MESSAGE_PAYLOAD = T.StructType(
    [
        T.StructField("sourceIP", T.StringType()),
        T.StructField("targetIP", T.StringType()),
        T.StructField("timestampInMilliseconds", T.LongType()),
    ]
)

# Raw events that each sensor numbers before sending.
SENSOR_TRAFFIC = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("source_ip", T.StringType()),
        T.StructField("target_ip", T.StringType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("received_ms", T.LongType()),
    ]
)

# Per-minute counts reported by collectors.
TRAFFIC_COUNTS = T.StructType(
    [
        T.StructField("collector", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("window_start_ms", T.LongType()),
        T.StructField("window_count", T.LongType()),
        T.StructField("emitted_ms", T.LongType()),
    ]
)

# Catalogue of synthetic traffic shapes.
SCENARIO_SEGMENTS = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("start_value", T.IntegerType()),
        T.StructField("change_rate", T.IntegerType()),
    ]
)

# Rows that detector runs have written to the published output table.
PUBLISHED_OUTPUTS = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("window_start_ms", T.LongType()),
        T.StructField("value", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("written_ms", T.LongType()),
    ]
)

# Generic application events (only the columns the detector can bind to).
EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

# Per-window counts, the detector's input.
COUNTS = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("window_start_ms", T.LongType()),
        T.StructField("window_count", T.LongType()),
    ]
)

# The detector's full per-window result.
SCORED = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("window_start_ms", T.LongType()),
        T.StructField("window_count", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("is_warmup", T.BooleanType()),
        T.StructField("expected", T.LongType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("mean_sq", T.DoubleType()),
        T.StructField("stddev", T.DoubleType()),
        T.StructField("prediction", T.LongType()),
        T.StructField("is_anomaly", T.BooleanType()),
        T.StructField("is_alert", T.BooleanType()),
    ]
)

# Per-key detector state, enough to continue scoring without the history.
DETECTOR_STATE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("last_window_start_ms", T.LongType()),
        T.StructField("windows_seen", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("mean_sq", T.DoubleType()),
        T.StructField("in_anomaly", T.BooleanType()),
    ]
)

TABLE_SCHEMAS = {
    "traffic": TRAFFIC,
    "traffic_messages": TRAFFIC_MESSAGES,
    "traffic_counts": TRAFFIC_COUNTS,
    "sensor_traffic": SENSOR_TRAFFIC,
    "scenario_segments": SCENARIO_SEGMENTS,
    "published_outputs": PUBLISHED_OUTPUTS,
    "events": EVENTS,
}
