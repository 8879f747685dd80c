"""DuckDB statements that state what the batch queries return.

Each constant is a complete query over views named after the tables
(``traffic``, ``events``, ``traffic_counts`` ...). The tests run them in
DuckDB and compare the results with the Spark queries of the same name. The
detector is written as a recursive CTE: it follows each key's windows one
step at a time, exactly as the definition reads, with no shared code.
"""

from __future__ import annotations


def _scored(counts_sql: str) -> str:
    """The scored frame over ``counts_sql`` (columns key, w, x)."""
    return f"""
WITH RECURSIVE counts AS ({counts_sql}
), series AS (
  SELECT key, w, x, row_number() OVER (PARTITION BY key ORDER BY w) AS n FROM counts
), fold AS (
  SELECT key, w, x, n, CAST(NULL AS BIGINT) AS e, 0e0 AS a,
         CAST(x AS DOUBLE) AS m, CAST(x * x AS DOUBLE) AS q
  FROM series WHERE n = 1
  UNION ALL
  SELECT key, w, x, n, CAST(trunc(m) AS BIGINT), a, a * m + (1 - a) * x, a * q + (1 - a) * (x * x)
  FROM (
    SELECT s.*, f.m, f.q,
           CASE WHEN s.n < 10 THEN 1e0 ELSE 0.8500000238418579e0
             * (1 - exp(((s.x - f.m) / f.m) * ((s.x - f.m) / f.m) / -2) / sqrt(2 * pi())) END AS a
    FROM fold f JOIN series s ON s.key = f.key AND s.n = f.n + 1
  )
), flagged AS (
  SELECT *, n >= 10 AND abs(x - e) * 100 > 30 * e AS is_anomaly FROM fold
), scored AS (
  SELECT key, w AS window_start_ms, x AS window_count, n, n < 10 AS is_warmup, e AS expected,
         a AS weight, m AS mean, q AS mean_sq, sqrt(greatest(q - m * m, 0)) AS stddev,
         CAST(trunc(m) AS BIGINT) AS prediction, is_anomaly,
         is_anomaly AND NOT coalesce(lag(is_anomaly) OVER (PARTITION BY key ORDER BY w), false)
           AS is_alert
  FROM flagged
)"""


def _traffic_counts(size_ms: int, key: str = "target_ip") -> str:
    return f"""
  SELECT {key} AS key, timestamp_ms - (timestamp_ms % {size_ms} + {size_ms}) % {size_ms} AS w,
         count(*) AS x
  FROM traffic WHERE {key} IS NOT NULL AND timestamp_ms IS NOT NULL GROUP BY 1, 2"""


TRAFFIC_SCORED = _scored(_traffic_counts(1000))

SCORED_WINDOWS_SQL = TRAFFIC_SCORED + """
SELECT key, window_start_ms, window_count, n, is_warmup, expected, weight, mean, stddev,
       prediction, is_anomaly, is_alert FROM scored"""

STREAM_DETECTOR_SQL = TRAFFIC_SCORED + """
SELECT key, window_start_ms, window_count, n, expected, prediction, is_anomaly, is_alert
FROM scored"""

WINDOW_COUNTS_SQL = f"""
SELECT key, w AS window_start_ms, x AS window_count FROM ({_traffic_counts(1000)})"""

TRAFFIC_ANOMALY_DETECTION_SQL = TRAFFIC_SCORED + """
SELECT key, window_start_ms, window_count FROM scored WHERE is_alert"""

TRAFFIC_MINUTE_ALERTS_SQL = _scored(_traffic_counts(60000)) + """
SELECT key, window_start_ms, window_count FROM scored WHERE is_alert"""

SOURCE_ANOMALY_ALERTS_SQL = _scored(_traffic_counts(1000, "source_ip")) + """
SELECT key, window_start_ms, window_count FROM scored WHERE is_alert"""

ALERT_SUMMARY_BY_KEY_SQL = TRAFFIC_SCORED + """
SELECT key, count(*) AS windows, sum(window_count) AS events,
       count(*) FILTER (WHERE is_anomaly) AS anomalies, count(*) FILTER (WHERE is_alert) AS alerts,
       min(window_start_ms) FILTER (WHERE is_alert) AS first_alert_ms, count(*) >= 10 AS tested
FROM scored GROUP BY key"""

DAILY_ALERT_TOTALS_SQL = TRAFFIC_SCORED + """
SELECT window_start_ms - (window_start_ms % 86400000 + 86400000) % 86400000 AS day_start_ms,
       count(*) AS windows, count(*) FILTER (WHERE is_anomaly) AS anomalies,
       count(*) FILTER (WHERE is_alert) AS alerts,
       count(DISTINCT key) FILTER (WHERE is_alert) AS keys_alerted
FROM scored GROUP BY 1"""

DETECTOR_STATE_EXPORT_SQL = TRAFFIC_SCORED + """
SELECT key, window_start_ms AS last_window_start_ms, n AS windows_seen, mean, mean_sq,
       is_anomaly AS in_anomaly
FROM scored QUALIFY row_number() OVER (PARTITION BY key ORDER BY window_start_ms DESC) = 1"""

REPORT_TIMELINE_SQL = TRAFFIC_SCORED + """
SELECT key, window_start_ms, window_count, prediction,
       CASE WHEN is_alert THEN window_count END AS alert_count FROM scored"""

UNTESTED_KEYS_SQL = f"""
SELECT key, count(*) AS windows, sum(x) AS events, min(w) AS first_window_ms,
       max(w) AS last_window_ms
FROM ({_traffic_counts(1000)}) GROUP BY key HAVING count(*) < 10"""

TRAFFIC_VALIDATION_SQL = """
SELECT CASE WHEN target_ip IS NULL THEN 'null_target' WHEN timestamp_ms IS NULL THEN 'null_time'
            ELSE 'ok' END AS reason, count(*) AS rows
FROM traffic GROUP BY 1"""

LATE_EVENT_AUDIT_SQL = """
WITH kept AS (
  SELECT target_ip AS key, timestamp_ms AS ts, received_ms AS r FROM traffic
  WHERE target_ip IS NOT NULL AND timestamp_ms IS NOT NULL
), per_arrival AS (
  SELECT r, max(ts) AS g FROM kept GROUP BY r
), marks AS (
  SELECT r, max(g) OVER (ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM per_arrival
)
SELECT key, count(*) AS late_rows, max(m - ts) AS max_lateness_ms
FROM kept JOIN marks USING (r)
WHERE ts - (ts % 1000 + 1000) % 1000 + 1000 <= m
GROUP BY key"""

EVENTS_HOURLY_SCORED_SQL = _scored("""
  SELECT event_type AS key, epoch_ms(date_trunc('hour', ts)) AS w, count(*) AS x
  FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2""") + """
SELECT key, window_start_ms, window_count, n, is_warmup, expected, weight, mean, stddev,
       prediction, is_anomaly, is_alert FROM scored"""

EVENTS_USER_DAILY_SCORED_SQL = _scored("""
  SELECT CAST(user_id AS VARCHAR) AS key, epoch_ms(date_trunc('day', ts)) AS w, count(*) AS x
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2""") + """
SELECT key, window_start_ms, window_count, n, is_warmup, expected, weight, mean, stddev,
       prediction, is_anomaly, is_alert FROM scored"""

EVENTS_HOURLY_ALERTS_SQL = (
    "SELECT key, window_start_ms, window_count FROM (" + EVENTS_HOURLY_SCORED_SQL + ") WHERE is_alert"
)

EVENTS_USER_DAILY_ALERTS_SQL = (
    "SELECT key, window_start_ms, window_count FROM (" + EVENTS_USER_DAILY_SCORED_SQL + ") WHERE is_alert"
)

COUNT_FEED_VALIDATION_SQL = """
SELECT CASE WHEN ip IS NULL THEN 'null_ip' WHEN window_count IS NULL THEN 'null_count'
            WHEN window_count < 1 THEN 'nonpositive_count' ELSE 'ok' END AS reason,
       count(*) AS rows
FROM traffic_counts GROUP BY 1"""

_LATEST_REPORTS = """
  SELECT DISTINCT collector, ip, window_start_ms, window_count, emitted_ms FROM traffic_counts
  WHERE ip IS NOT NULL AND window_count >= 1
  QUALIFY emitted_ms = max(emitted_ms) OVER (PARTITION BY collector, ip, window_start_ms)"""

COUNT_FEED_MERGE_SQL = f"""
SELECT ip AS key, window_start_ms, sum(window_count) AS window_count,
       count(*) AS collectors, max(emitted_ms) AS last_emitted_ms
FROM ({_LATEST_REPORTS}) GROUP BY 1, 2"""

COUNT_FEED_DETECTION_SQL = _scored(f"""
  SELECT ip AS key, window_start_ms AS w, sum(window_count) AS x FROM ({_LATEST_REPORTS})
  GROUP BY 1, 2""") + """
SELECT key, window_start_ms, window_count, prediction, is_anomaly, is_alert FROM scored"""

MESSAGE_REDELIVERY_DEDUP_SQL = """
SELECT msg_partition, msg_offset, any_value(log_append_ms) AS log_append_ms,
       any_value(payload) AS payload, count(*) AS copies
FROM traffic_messages GROUP BY 1, 2"""

PUBLISHED_CURRENT_SQL = """
SELECT DISTINCT series, key, window_start_ms, value, batch_id, written_ms FROM published_outputs
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY series, key, window_start_ms)"""

SCENARIO_EXPAND_SQL = """
WITH seg AS (
  SELECT *, CASE kind WHEN 'steady' THEN 10 ELSE 3 END AS len FROM scenario_segments
), placed AS (
  SELECT *, coalesce(sum(len) OVER (PARTITION BY scenario_id ORDER BY seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first
  FROM seg
), epochs AS (
  SELECT scenario_id, kind, CAST(start_value AS BIGINT) AS s, CAST(change_rate AS BIGINT) AS r,
         j, first + j AS i
  FROM placed, range(0, 10) t(j) WHERE j < len
)
SELECT scenario_id, i AS epoch, CAST(CASE kind
  WHEN 'steady' THEN s - s * r // 100 + ((i * 2654435761) % 4294967296) % (2 * (s * r // 100) + 1)
  WHEN 'increase' THEN CASE j WHEN 0 THEN s WHEN 1 THEN s + ((s * r - s) // 5) * 4 ELSE s * r END
  ELSE CASE j WHEN 0 THEN s WHEN 1 THEN s - (s - s // r) // 5 ELSE s // r END END AS BIGINT)
  AS event_count
FROM epochs"""

EVENT_TIME_SQL = """
SELECT target_ip AS key, timestamp_ms AS ts_ms FROM traffic
WHERE target_ip IS NOT NULL AND timestamp_ms IS NOT NULL"""

PREDICTIONS_SQL = TRAFFIC_SCORED + """
SELECT key, window_start_ms, prediction FROM scored"""

WARMUP_PHASE_SQL = TRAFFIC_SCORED + """
SELECT key, window_start_ms, n, is_warmup FROM scored"""

ADAPTIVE_WEIGHT_SQL = TRAFFIC_SCORED + """
SELECT key, window_start_ms, weight FROM scored"""

MOVING_MEAN_SQL = TRAFFIC_SCORED + """
SELECT key, window_start_ms, mean, prediction FROM scored"""

MOVING_STDDEV_SQL = TRAFFIC_SCORED + """
SELECT key, window_start_ms, stddev FROM scored"""

ANOMALY_FLAGS_SQL = TRAFFIC_SCORED + """
SELECT key, window_start_ms, window_count, expected, is_anomaly FROM scored"""

ALERT_LATCH_SQL = TRAFFIC_SCORED + """
SELECT key, window_start_ms, is_alert FROM scored"""

REPORT_POINTS_SQL = TRAFFIC_SCORED + """
SELECT key, 'count' AS series, window_start_ms AS xaxis, window_count AS yaxis FROM scored
UNION ALL SELECT key, 'prediction', window_start_ms, prediction FROM scored
UNION ALL SELECT key, 'alert', window_start_ms, window_count FROM scored WHERE is_alert"""

CURRENT_BASELINE_SQL = TRAFFIC_SCORED + """
SELECT key, window_start_ms, window_count, n, prediction, is_warmup, is_anomaly FROM scored
QUALIFY row_number() OVER (PARTITION BY key ORDER BY window_start_ms DESC) = 1"""

ALERTS_IN_PERIOD_SQL = TRAFFIC_SCORED + """
SELECT key, window_start_ms, window_count FROM scored
WHERE is_alert AND window_start_ms >= 1772496000000 AND window_start_ms < 1772582400000"""

INCREMENTAL_SCORING_SQL = TRAFFIC_SCORED + """
SELECT key, window_start_ms, window_count, n, prediction, is_anomaly, is_alert FROM scored
WHERE window_start_ms >= 1772582400000"""

TOP_ALERTING_TARGETS_SQL = TRAFFIC_SCORED + """
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, anomalies DESC, encode(key)) AS INTEGER) AS rank,
       key, alerts, anomalies
FROM (SELECT key, count(*) FILTER (WHERE is_alert) AS alerts,
             count(*) FILTER (WHERE is_anomaly) AS anomalies
      FROM scored GROUP BY key HAVING count(*) FILTER (WHERE is_alert) > 0)
ORDER BY rank LIMIT 20"""

ANOMALY_EPISODES_SQL = TRAFFIC_SCORED + """
, runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY key ORDER BY n) AS run,
         max(n) OVER (PARTITION BY key) AS key_last_n
  FROM (SELECT s.*, max(n) OVER (PARTITION BY key) AS last_n FROM scored s)
  WHERE is_anomaly
)
SELECT key, min(window_start_ms) AS start_ms, max(window_start_ms) AS end_ms, count(*) AS windows,
       max(window_count) AS peak_count, min(window_count) AS low_count,
       max(n) = max(last_n) AS ongoing
FROM runs GROUP BY key, run"""

_CURRENT_ALERTS = """
  SELECT key, window_start_ms, value AS window_count FROM (""" + PUBLISHED_CURRENT_SQL + """)
  WHERE series = 'alert'"""

ALERT_CHANGES_SQL = TRAFFIC_SCORED + f"""
, fresh AS (SELECT key, window_start_ms, window_count FROM scored WHERE is_alert)
, published AS ({_CURRENT_ALERTS})
SELECT key, window_start_ms,
       CASE WHEN p.window_count IS NULL THEN 'new' WHEN f.window_count IS NULL THEN 'retracted'
            ELSE 'changed' END AS change,
       p.window_count AS published_count, f.window_count AS fresh_count
FROM published p FULL OUTER JOIN fresh f USING (key, window_start_ms)
WHERE p.window_count IS DISTINCT FROM f.window_count"""

OUTPUTS_UPSERT_SQL = TRAFFIC_SCORED + f"""
, fresh AS (
  SELECT 'count' AS series, key, window_start_ms, window_count AS value FROM scored
  UNION ALL SELECT 'prediction', key, window_start_ms, prediction FROM scored
  UNION ALL SELECT 'alert', key, window_start_ms, window_count FROM scored WHERE is_alert
), current AS (SELECT series, key, window_start_ms, value FROM ({PUBLISHED_CURRENT_SQL}))
SELECT series, key, window_start_ms, coalesce(f.value, c.value) AS value
FROM current c FULL OUTER JOIN fresh f USING (series, key, window_start_ms)"""

_SCENARIO_SCORED = _scored(f"""
  SELECT CAST(scenario_id AS VARCHAR) AS key, 1704067200000 + 1000 * epoch AS w, event_count AS x
  FROM ({SCENARIO_EXPAND_SQL}) WHERE event_count > 0""")

SCENARIO_SCORED_SQL = _SCENARIO_SCORED + """
SELECT CAST(key AS BIGINT) AS scenario_id, (window_start_ms - 1704067200000) // 1000 AS epoch,
       window_count, expected, prediction, is_anomaly, is_alert FROM scored"""

SCENARIO_DETECTION_SQL = _SCENARIO_SCORED + """
SELECT CAST(key AS BIGINT) AS scenario_id, (window_start_ms - 1704067200000) // 1000 AS epoch,
       window_count FROM scored WHERE is_alert"""

MESSAGE_PARSE_SQL = """
WITH m AS (
  SELECT msg_partition, msg_offset,
         CASE WHEN coalesce(json_valid(payload), false) THEN payload END AS p
  FROM traffic_messages
), typed AS (
  SELECT *, coalesce(json_type(p) = 'OBJECT', false) AS is_object,
         json_type(p, '$.targetIP') AS target_type,
         json_type(p, '$.timestampInMilliseconds') AS time_type,
         json_type(p, '$.sourceIP') AS source_type
  FROM m
), checked AS (
  SELECT *, CASE WHEN NOT is_object THEN 'malformed'
                 WHEN target_type IS NULL OR target_type <> 'VARCHAR' THEN 'missing_target'
                 WHEN time_type IS NULL OR time_type = 'NULL' THEN 'missing_time'
                 WHEN time_type NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_time' END AS reason
  FROM typed
)
SELECT msg_partition, msg_offset,
       CASE WHEN reason IS NULL AND source_type = 'VARCHAR'
            THEN json_extract_string(p, '$.sourceIP') END AS source_ip,
       CASE WHEN reason IS NULL THEN json_extract_string(p, '$.targetIP') END AS target_ip,
       CASE WHEN reason IS NULL THEN CAST(json_extract(p, '$.timestampInMilliseconds') AS BIGINT) END
         AS timestamp_ms,
       reason
FROM checked"""

MESSAGE_ANOMALY_DETECTION_SQL = _scored(f"""
  SELECT target_ip AS key, timestamp_ms - (timestamp_ms % 1000 + 1000) % 1000 AS w, count(*) AS x
  FROM (SELECT DISTINCT msg_partition, msg_offset, target_ip, timestamp_ms
        FROM ({MESSAGE_PARSE_SQL}) WHERE reason IS NULL)
  GROUP BY 1, 2""") + """
SELECT key, window_start_ms, window_count FROM scored WHERE is_alert"""

EVENT_SOURCE_SQL = """
SELECT source_ip, target_ip, timestamp_ms, received_ms FROM traffic"""

_LAST_EVENT = """(SELECT max(timestamp_ms) FROM traffic WHERE target_ip IS NOT NULL)"""

STREAM_WATERMARK_SQL = f"""
SELECT key, w AS window_start_ms, x AS window_count FROM ({_traffic_counts(1000)})
WHERE w + 1000 <= {_LAST_EVENT}"""

STREAM_FLUSH_SQL = f"""
SELECT key, w AS window_start_ms, x AS window_count FROM ({_traffic_counts(1000)})
WHERE w + 1000 > {_LAST_EVENT}"""

SINK_FANOUT_SQL = TRAFFIC_SCORED + """
SELECT 'counts' AS sink, count(*) AS rows FROM scored
UNION ALL SELECT 'predictions', count(*) FROM scored
UNION ALL SELECT 'alerts', count(*) FROM scored WHERE is_alert"""

THRESHOLD_CALIBRATION_SQL = TRAFFIC_SCORED + """
, tested AS (
  SELECT key, n, 100 * abs(window_count - expected) AS off, expected FROM scored WHERE n >= 10
), tried AS (
  SELECT DISTINCT key, greatest(30, unnest([30, off // expected, off // expected + 1])) AS pct FROM tested
), raised AS (
  SELECT key, pct, off > pct * expected AS now,
         coalesce(lag(off > pct * expected) OVER (PARTITION BY key, pct ORDER BY n), false) AS before
  FROM tried JOIN tested USING (key)
), alerts AS (
  SELECT key, pct, count(*) FILTER (WHERE now AND NOT before) AS alerts FROM raised GROUP BY 1, 2
), judged AS (
  SELECT *, max(alerts) OVER (PARTITION BY key ORDER BY pct DESC) AS most FROM alerts
)
SELECT key, (SELECT count(*) FROM tested t WHERE t.key = j.key) AS tested_windows,
       (SELECT alerts FROM alerts a WHERE a.key = j.key AND pct = 30) AS default_alerts,
       pct AS threshold_pct, alerts
FROM judged j WHERE most <= 3 QUALIFY row_number() OVER (PARTITION BY key ORDER BY pct) = 1"""

DAILY_DETECTION_RUNS_SQL = _scored("""
  SELECT day || ' ' || target_ip AS key, timestamp_ms - (timestamp_ms % 1000 + 1000) % 1000 AS w, count(*) AS x
  FROM (SELECT DISTINCT received_ms // 86400000 * 86400000 AS day FROM traffic)
  JOIN traffic ON received_ms < day + 86400000
  WHERE target_ip IS NOT NULL AND timestamp_ms IS NOT NULL GROUP BY 1, 2""") + """
, outputs AS (
  SELECT 'count' AS series, key, window_start_ms, window_count AS value FROM scored
  UNION ALL SELECT 'prediction', key, window_start_ms, prediction FROM scored
  UNION ALL SELECT 'alert', key, window_start_ms, CASE WHEN is_alert THEN window_count END FROM scored
), runs AS (
  SELECT CAST(split_part(key, ' ', 1) AS BIGINT) AS run_day_ms, series,
         substr(key, strpos(key, ' ') + 1) AS key, window_start_ms, value
  FROM outputs
), compared AS (
  SELECT *, lag(value) OVER (PARTITION BY series, key, window_start_ms ORDER BY run_day_ms) AS old FROM runs
)
SELECT run_day_ms, series, key, window_start_ms,
       CASE WHEN old IS NULL THEN 'added' WHEN value IS NULL THEN 'withdrawn' ELSE 'changed' END AS change, value
FROM compared WHERE value IS DISTINCT FROM old"""

_SENSOR_EVENTS = """
  SELECT sensor_id, seq, target_ip, timestamp_ms FROM sensor_traffic
  QUALIFY row_number() OVER (PARTITION BY sensor_id, seq ORDER BY target_ip NULLS FIRST, timestamp_ms) = 1"""

SENSOR_FEED_DETECTION_SQL = _scored(f"""
  SELECT target_ip AS key, timestamp_ms - (timestamp_ms % 1000 + 1000) % 1000 AS w, count(*) AS x
  FROM ({_SENSOR_EVENTS}) WHERE target_ip IS NOT NULL GROUP BY 1, 2""") + f"""
, once AS ({_SENSOR_EVENTS}), neighbours AS (
  SELECT sensor_id, seq, timestamp_ms AS t, lag(seq) OVER s AS seq0, lag(timestamp_ms) OVER s AS t0
  FROM once WINDOW s AS (PARTITION BY sensor_id ORDER BY seq)
), gaps AS (
  SELECT sensor_id, least(t, t0) AS from_ms, greatest(t, t0) AS to_ms, seq - seq0 - 1 AS lost
  FROM neighbours WHERE seq - seq0 > 1
), watched AS (SELECT DISTINCT sensor_id, target_ip AS key FROM once)
SELECT key, window_start_ms, window_count, expected, CAST(coalesce(sum(lost), 0) AS BIGINT) AS lost_events
FROM scored JOIN watched USING (key)
LEFT JOIN gaps ON gaps.sensor_id = watched.sensor_id AND from_ms < window_start_ms + 1000 AND to_ms >= window_start_ms
WHERE is_alert GROUP BY ALL"""

# Query name -> statement, for the queries whose result SQL can state.
BY_QUERY = {
    "scored_windows": SCORED_WINDOWS_SQL,
    "window_counts": WINDOW_COUNTS_SQL,
    "traffic_anomaly_detection": TRAFFIC_ANOMALY_DETECTION_SQL,
    "traffic_minute_alerts": TRAFFIC_MINUTE_ALERTS_SQL,
    "source_anomaly_alerts": SOURCE_ANOMALY_ALERTS_SQL,
    "alert_summary_by_key": ALERT_SUMMARY_BY_KEY_SQL,
    "daily_alert_totals": DAILY_ALERT_TOTALS_SQL,
    "detector_state_export": DETECTOR_STATE_EXPORT_SQL,
    "report_timeline": REPORT_TIMELINE_SQL,
    "untested_keys": UNTESTED_KEYS_SQL,
    "traffic_validation": TRAFFIC_VALIDATION_SQL,
    "late_event_audit": LATE_EVENT_AUDIT_SQL,
    "count_feed_validation": COUNT_FEED_VALIDATION_SQL,
    "count_feed_merge": COUNT_FEED_MERGE_SQL,
    "count_feed_detection": COUNT_FEED_DETECTION_SQL,
    "message_redelivery_dedup": MESSAGE_REDELIVERY_DEDUP_SQL,
    "published_current": PUBLISHED_CURRENT_SQL,
    "scenario_expand": SCENARIO_EXPAND_SQL,
    "event_time": EVENT_TIME_SQL,
    "event_source": EVENT_SOURCE_SQL,
    "sink_fanout": SINK_FANOUT_SQL,
    "message_parse": MESSAGE_PARSE_SQL,
    "message_anomaly_detection": MESSAGE_ANOMALY_DETECTION_SQL,
    "predictions": PREDICTIONS_SQL,
    "warmup_phase": WARMUP_PHASE_SQL,
    "adaptive_weight": ADAPTIVE_WEIGHT_SQL,
    "moving_mean": MOVING_MEAN_SQL,
    "moving_stddev": MOVING_STDDEV_SQL,
    "anomaly_flags": ANOMALY_FLAGS_SQL,
    "alert_latch": ALERT_LATCH_SQL,
    "report_points": REPORT_POINTS_SQL,
    "current_baseline": CURRENT_BASELINE_SQL,
    "alerts_in_period": ALERTS_IN_PERIOD_SQL,
    "incremental_scoring": INCREMENTAL_SCORING_SQL,
    "top_alerting_targets": TOP_ALERTING_TARGETS_SQL,
    "anomaly_episodes": ANOMALY_EPISODES_SQL,
    "alert_changes": ALERT_CHANGES_SQL,
    "outputs_upsert": OUTPUTS_UPSERT_SQL,
    "scenario_scored": SCENARIO_SCORED_SQL,
    "scenario_detection": SCENARIO_DETECTION_SQL,
    "threshold_calibration": THRESHOLD_CALIBRATION_SQL,
    "daily_detection_runs": DAILY_DETECTION_RUNS_SQL,
    "sensor_feed_detection": SENSOR_FEED_DETECTION_SQL,
}
