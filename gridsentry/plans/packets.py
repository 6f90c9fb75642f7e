"""Packet-side monitor views over a folder of telemetry tables.

Each function takes ``(spark, data_dir)`` and returns the view as a lazy
DataFrame.  The ``*_SQL`` constants state the same result in plain SQL over
views named like the tables; the tests run them in DuckDB as a reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridsentry.operators import activity, alerts, latency, protocols, quality, status
from gridsentry.operators.retention import distinct_rows, retain_last
from gridsentry.sources import tables

# Distinct packets: copies share seq and are identical.
_DISTINCT = "(SELECT DISTINCT ON (seq) * FROM packets)"
_ANOM = "coalesce(is_anomaly = 1, false)"
_ADMIT = f"({_ANOM} AND coalesce(confidence_score >= 75, false))"
_MSG = ("'Anomalous TCP traffic detected from ' || coalesce(source, 'N/A') || ' to ' "
        "|| coalesce(destination, 'N/A')")
_CLOCK = "strftime(ts AT TIME ZONE 'UTC', '%H:%M:%S')"


def _packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.packets(spark, data_dir)


LABEL_PACKETS_SQL = f"""
SELECT seq, is_anomaly, {_ANOM} AS anomalous,
       CAST(CASE WHEN {_ANOM} THEN confidence_score ELSE 0 END AS INTEGER) AS confidence
FROM {_DISTINCT}
"""


def label_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct packet with its label, anomalous flag and confidence (0 for normal
    packets)."""
    p = distinct_rows(_packets(spark, data_dir).select("seq", "is_anomaly", "confidence_score"))
    return alerts.label_packets(p, fallback=None, score="confidence_score").select(
        "seq", "is_anomaly", "anomalous", "confidence")


DERIVE_ALERTS_SQL = f"""
SELECT seq, capture_time AS id, 'critical' AS type, {_MSG} AS message,
       confidence_score AS confidence, ts, protocol
FROM {_DISTINCT} WHERE {_ANOM}
"""


def derive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One critical alert per distinct anomalous packet, before any confidence threshold."""
    return distinct_rows(alerts.derive_alerts(_packets(spark, data_dir)))


ADMIT_ALERTS_SQL = f"""
SELECT seq, capture_time AS id, 'critical' AS type, {_MSG} AS message,
       confidence_score AS confidence, ts, protocol
FROM {_DISTINCT} WHERE {_ADMIT}
"""


def admit_alerts(spark: SparkSession, data_dir: str, threshold: int = 75) -> DataFrame:
    """Alerts whose confidence reaches the threshold (inclusive; null never admitted)."""
    p = _packets(spark, data_dir)
    return distinct_rows(alerts.admit_alerts(alerts.derive_alerts(p), threshold))


ACTIVE_ALERTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY seq DESC) AS INTEGER) AS rank, seq, {_MSG} AS message,
       confidence_score AS confidence, ts, protocol
FROM {_DISTINCT} WHERE {_ADMIT}
ORDER BY seq DESC LIMIT 20
"""


def active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most recently arrived admitted alerts, rank 1 newest."""
    return alerts.active_alerts(_packets(spark, data_dir))


ACTIVE_ALERTS_BY_FEED_SQL = f"""
SELECT * FROM (
  SELECT feed_id, CAST(row_number() OVER (PARTITION BY feed_id ORDER BY seq DESC) AS INTEGER)
         AS rank, seq, {_MSG} AS message, confidence_score AS confidence, ts, protocol
  FROM {_DISTINCT} WHERE {_ADMIT}) WHERE rank <= 20
"""


def active_alerts_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture feed, its 20 most recently arrived admitted alerts."""
    return alerts.active_alerts(_packets(spark, data_dir), by=["feed_id"])


FORMAT_ALERTS_SQL = f"""
SELECT seq, 'danger' AS severity, '🔴' AS icon, '🔴 CRITICAL' AS title,
       'Protocol: ' || coalesce(protocol, 'N/A') || ' | AI Confidence: '
       || CAST(confidence_score AS VARCHAR) || '% | ' || {_CLOCK} AS detail
FROM {_DISTINCT} WHERE {_ADMIT}
"""


def format_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each admitted alert as a display card: severity, icon, title and detail line."""
    admitted = alerts.admit_alerts(alerts.derive_alerts(_packets(spark, data_dir)))
    return alerts.format_alerts(distinct_rows(admitted))


ACTIVE_THREAT_HISTORY_SQL = f"""
SELECT seq, CAST(least(sum(CASE WHEN {_ADMIT} THEN 1 ELSE 0 END)
                 OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING), 20) AS INTEGER) AS active,
       least(sum(CASE WHEN {_ADMIT} THEN 1 ELSE 0 END)
             OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING), 20) > 2 AS escalated
FROM {_DISTINCT}
"""


def active_threat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each distinct packet, the active alert count (capped at 20) and whether it exceeds
    two."""
    return status.active_threat_history(_packets(spark, data_dir))


SYSTEM_METRICS_SQL = f"""
SELECT CAST(least((SELECT count(*) FROM {_DISTINCT} WHERE {_ADMIT}), 20) AS INTEGER)
         AS active_threats,
       75 AS threshold,
       (SELECT CASE WHEN isfinite(response_time) THEN CAST(trunc(response_time * 1000) AS BIGINT)
               END FROM packets ORDER BY seq DESC LIMIT 1) AS last_ping_ms
"""


def system_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: active threats, the threshold in force and the newest packet's response in whole
    ms."""
    return status.system_metrics(_packets(spark, data_dir))


INSIGHTS_SQL = f"""
SELECT 1 AS position, 'Insight: Monitoring ' || coalesce(
         (SELECT protocol FROM packets ORDER BY seq DESC LIMIT 1), 'N/A') || ' traffic.' AS message
UNION ALL
SELECT 2, 'Action: Critical anomalies detected. Review alerts.'
WHERE EXISTS (SELECT 1 FROM packets WHERE {_ADMIT})
"""


def insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advisory lines: the protocol watched now and, when alerts exist, a call to action."""
    return status.insights(_packets(spark, data_dir))


TOP_ALERT_SOURCES_SQL = f"""
WITH a AS (SELECT source FROM {_DISTINCT} WHERE {_ADMIT}),
     c AS (SELECT source, count(*) AS alerts FROM a WHERE source IS NOT NULL GROUP BY source)
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, source) AS INTEGER) AS rank, source,
       CAST(alerts AS BIGINT) AS alerts, alerts / (SELECT count(*) FROM a) AS share
FROM c ORDER BY alerts DESC, source LIMIT 10
"""


def top_alert_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sources with the most admitted alerts and their share of all alerts."""
    return alerts.top_alert_sources(_packets(spark, data_dir))


_UTC_HOUR = "to_timestamp(floor(epoch(ts) / 3600) * 3600)"

ALERT_RATE_HOURLY_SQL = f"""
SELECT {_UTC_HOUR} AS hour, protocol, count(*) AS packets,
       CAST(count(*) FILTER (WHERE {_ANOM}) AS BIGINT) AS anomalous,
       CAST(count(*) FILTER (WHERE {_ADMIT}) AS BIGINT) AS admitted
FROM {_DISTINCT} GROUP BY ALL
"""


def alert_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets, anomalous packets and admitted alerts per UTC hour of event time and protocol."""
    return alerts.alert_rate_hourly(_packets(spark, data_dir))


PROTOCOL_EVENTS_SQL = f"""
SELECT seq, ts, protocol, flags AS command, source AS source_ip, destination,
       {_ANOM} AS is_anomaly, CASE WHEN {_ANOM} THEN 'Suspicious Flag' END AS anomaly_type,
       response_time * 1000 AS response_ms
FROM {_DISTINCT}
"""


def protocol_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct packet normalised into a protocol event (command, label, response in ms)."""
    return protocols.protocol_events(distinct_rows(_packets(spark, data_dir)))


RETAIN_LAST_SQL = f"SELECT * FROM {_DISTINCT} ORDER BY seq DESC LIMIT 500"


def retain_last_packets(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """The distinct packets with the ``n`` largest arrival numbers, all columns."""
    return retain_last(_packets(spark, data_dir), n)


_LAST500 = f"(SELECT * FROM {_DISTINCT} ORDER BY seq DESC LIMIT 500)"

PROTOCOL_COUNTS_SQL = f"""
SELECT protocol, {_ANOM} AS is_anomaly, count(*) AS count
FROM {_LAST500} WHERE protocol IS NOT NULL GROUP BY ALL
"""


def protocol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets per observed (protocol, label) pair among the newest 500 packets."""
    return protocols.protocol_counts(_packets(spark, data_dir))


PROTOCOL_PIVOT_SQL = f"""
SELECT protocol, CAST(count(*) FILTER (WHERE NOT {_ANOM}) AS BIGINT) AS normal,
       CAST(count(*) FILTER (WHERE {_ANOM}) AS BIGINT) AS anomalous
FROM {_LAST500} WHERE protocol IS NOT NULL GROUP BY protocol
"""


def protocol_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal and anomalous packet counts per protocol among the newest 500 packets."""
    return protocols.protocol_pivot(_packets(spark, data_dir))


def _mix_sql(source: str, by: str = "") -> str:
    return f"""
WITH p AS (SELECT {by} protocol,
                  CAST(count(*) FILTER (WHERE NOT {_ANOM}) AS BIGINT) AS normal,
                  CAST(count(*) FILTER (WHERE {_ANOM}) AS BIGINT) AS anomalous
           FROM {source} WHERE protocol IS NOT NULL GROUP BY ALL)
SELECT {by} protocol, 'Normal Traffic' AS traffic_type, normal AS count FROM p
UNION ALL
SELECT {by} protocol, 'Anomalous Traffic', anomalous FROM p
"""


PROTOCOL_MIX_SQL = _mix_sql(_LAST500)
PROTOCOL_MIX_ALL_SQL = _mix_sql(_DISTINCT)
PROTOCOL_MIX_BY_FEED_SQL = _mix_sql(
    f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY seq DESC) AS r "
    f"FROM {_DISTINCT}) WHERE r <= 500)", by="feed_id,")


def protocol_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic mix of the newest 500 packets: a Normal and an Anomalous count per protocol."""
    return protocols.protocol_mix(_packets(spark, data_dir))


def protocol_mix_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic mix over all distinct packets ever received."""
    return protocols.protocol_mix(_packets(spark, data_dir), last=None)


def protocol_mix_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic mix per capture feed over each feed's own newest 500 packets."""
    return protocols.protocol_mix(_packets(spark, data_dir), by=["feed_id"])


COMMAND_LOG_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY seq DESC) AS INTEGER) AS rank, seq, {_CLOCK} AS time,
       coalesce(protocol, 'N/A') AS protocol, coalesce(flags, 'N/A') AS command,
       coalesce(source, 'N/A') AS source, coalesce(destination, 'N/A') AS destination,
       CASE WHEN isfinite(response_time)
            THEN printf('%.0f', round_even(response_time * 1000, 0)) || 'ms' ELSE 'N/A' END
         AS response,
       CASE WHEN {_ANOM} THEN '🔴 Anomaly' ELSE '🟢 Normal' END AS status
FROM {_DISTINCT} ORDER BY seq DESC LIMIT 20
"""


def command_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 newest packets as display rows: time, protocol, command, addresses, response,
    status."""
    return protocols.command_log(_packets(spark, data_dir))


RECENT_ANOMALIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY seq DESC) AS INTEGER) AS rank, seq,
       coalesce(protocol, 'N/A') || ' - ' || coalesce(flags, 'N/A') AS title,
       coalesce(source, 'N/A') AS source, {_CLOCK} AS time
FROM {_LAST500} WHERE {_ANOM} ORDER BY seq DESC LIMIT 5
"""


def recent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest anomalies among the newest 500 packets, as display rows."""
    return protocols.recent_anomalies(_packets(spark, data_dir))


_ACTUAL = "CASE WHEN isfinite(response_time) THEN response_time END"

RESPONSE_BASELINE_SQL = f"""
WITH r AS (SELECT seq, {_ACTUAL} AS actual FROM {_DISTINCT} ORDER BY seq DESC LIMIT 60)
SELECT CAST(row_number() OVER (ORDER BY seq) - 1 AS INTEGER) AS position, seq, actual,
       avg(actual) OVER (ORDER BY seq ROWS 9 PRECEDING) AS baseline
FROM r
"""


def response_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, actual and trailing 10-packet mean response over the newest 60 packets."""
    return latency.response_baseline(_packets(spark, data_dir))


RESPONSE_BASELINE_ALL_SQL = f"""
SELECT row_number() OVER (ORDER BY seq) - 1 AS position, seq, {_ACTUAL} AS actual,
       avg({_ACTUAL}) OVER (ORDER BY seq ROWS 9 PRECEDING) AS baseline
FROM {_DISTINCT}
"""


def response_baseline_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 10-packet mean response for every packet ever received, in arrival order."""
    return latency.response_baseline_all(_packets(spark, data_dir))


RESPONSE_BASELINE_BY_FEED_SQL = f"""
SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY seq) - 1 AS position, seq,
       {_ACTUAL} AS actual,
       avg({_ACTUAL}) OVER (PARTITION BY feed_id ORDER BY seq ROWS 9 PRECEDING) AS baseline
FROM {_DISTINCT}
"""


def response_baseline_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 10-packet mean response per capture feed over all history."""
    return latency.response_baseline_all(_packets(spark, data_dir), by=["feed_id"])


LATENCY_DEVIATION_SQL = f"""
WITH x AS (
  SELECT feed_id, seq, {_ACTUAL} AS actual,
         avg({_ACTUAL}) OVER (PARTITION BY feed_id ORDER BY seq
                              ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS expected
  FROM {_DISTINCT})
SELECT feed_id, seq, actual, expected, actual / expected AS ratio
FROM x WHERE actual IS NOT NULL AND expected > 0 AND actual > 3 * expected
"""


def latency_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets whose response exceeds three times the mean of the ten before them on their feed."""
    return latency.latency_deviation(_packets(spark, data_dir))


FEED_SILENCE_SQL = f"""
WITH x AS (SELECT feed_id, ts, lag(ts) OVER (PARTITION BY feed_id ORDER BY ts) AS prev
           FROM {_DISTINCT})
SELECT feed_id, prev AS gap_start, ts AS gap_end,
       (epoch_us(ts) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM x WHERE prev IS NOT NULL AND (epoch_us(ts) - epoch_us(prev)) / 1e6 > 600
"""


def feed_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than ten minutes between consecutive packets of a feed, in event time."""
    return latency.feed_silence(_packets(spark, data_dir))


LATENCY_FORECAST_SQL = f"""
WITH x AS (SELECT feed_id, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour,
                  response_time * 1000 AS ms
           FROM {_DISTINCT} WHERE isfinite(response_time) AND response_time >= 0),
h AS (SELECT feed_id, hour, avg(ms) AS mean_ms, count(*) AS n FROM x GROUP BY ALL),
l AS (SELECT feed_id, max(hour) AS last_hour FROM h GROUP BY feed_id),
j AS (SELECT h.*, (SELECT max(hour) FROM h) AS newest, (epoch(l.last_hour) - epoch(h.hour)) / 3600 AS age
      FROM h JOIN l USING (feed_id))
SELECT feed_id, newest + INTERVAL 1 HOUR AS forecast_hour,
       sum(pow(0.5, age / 6) * mean_ms) / sum(pow(0.5, age / 6)) AS forecast_ms,
       avg(mean_ms) FILTER (WHERE floor(epoch(hour) / 3600) % 24
                                  = floor(epoch(newest) / 3600 + 1) % 24) AS same_hour_ms,
       count(*) AS history_hours, CAST(sum(n) AS BIGINT) AS history_packets
FROM j GROUP BY feed_id, newest
"""


def latency_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, a forecast of the next hour's mean response time from its recent hourly means."""
    return latency.latency_forecast(_packets(spark, data_dir))


DUPLICATE_PACKET_REPORT_SQL = """
WITH s AS (SELECT feed_id, seq, count(*) AS k FROM packets GROUP BY ALL)
SELECT feed_id, CAST(sum(k) AS BIGINT) AS rows, count(*) AS packets,
       CAST(sum(k) - count(*) AS BIGINT) AS copies, max(k) AS max_copies
FROM s GROUP BY feed_id
"""


def duplicate_packet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: delivered rows, distinct packets, redelivered copies, most copies of one
    packet."""
    return quality.duplicate_packet_report(_packets(spark, data_dir))


PACKET_QUALITY_REPORT_SQL = f"""
WITH x AS (
  SELECT *, max(ts) OVER (PARTITION BY feed_id ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM {_DISTINCT})
SELECT feed_id, count(*) AS packets,
  CAST(count(*) FILTER (WHERE protocol IS NULL) AS BIGINT) AS null_protocol,
  CAST(count(*) FILTER (WHERE source IS NULL) AS BIGINT) AS null_source,
  CAST(count(*) FILTER (WHERE response_time IS NULL OR NOT isfinite(response_time)
                         OR response_time < 0) AS BIGINT) AS bad_response,
  CAST(count(*) FILTER (WHERE is_anomaly IS NULL OR is_anomaly NOT IN (0, 1)) AS BIGINT)
    AS odd_label,
  CAST(count(*) FILTER (WHERE confidence_score IS NULL) AS BIGINT) AS null_score,
  CAST(count(*) FILTER (WHERE epoch_us(prior) - epoch_us(ts) > 60000000) AS BIGINT) AS late
FROM x GROUP BY feed_id
"""


def packet_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: packets with missing or unusable fields, odd labels and late arrivals."""
    return quality.packet_quality_report(_packets(spark, data_dir))


ALERT_BURSTS_SQL = f"""
WITH a AS (SELECT feed_id, ts, count(*) AS n, max(confidence_score) AS conf
           FROM {_DISTINCT} WHERE {_ADMIT} GROUP BY feed_id, ts),
s AS (SELECT *, lag(ts) OVER (PARTITION BY feed_id ORDER BY ts) AS prev FROM a),
b AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 600000000
                         THEN 1 ELSE 0 END)
                OVER (PARTITION BY feed_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS burst FROM s)
SELECT feed_id, CAST(burst AS BIGINT) AS burst, min(ts) AS burst_start, max(ts) AS burst_end,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds,
       CAST(sum(n) AS BIGINT) AS alerts, CAST(max(conf) AS INTEGER) AS max_confidence
FROM b GROUP BY feed_id, burst
"""


def alert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storms of admitted alerts per feed: runs of alerts at most ten minutes apart in event
    time."""
    return activity.alert_bursts(_packets(spark, data_dir))


PROTOCOL_COMMAND_PROFILE_SQL = f"""
WITH d AS {_DISTINCT},
m AS (SELECT max(ts) AS as_of FROM packets),
p AS (SELECT protocol, flags AS command, count(*) AS packets,
             count(*) FILTER (WHERE epoch_us(as_of) - epoch_us(ts) < 86400000000) AS recent
      FROM d, m GROUP BY ALL),
t AS (SELECT protocol, sum(packets) AS tp, sum(recent) AS tr FROM p GROUP BY protocol)
SELECT p.protocol, command, packets, recent AS recent_packets, packets / tp AS share,
       CASE WHEN tr > 0 THEN recent / tr END AS recent_share,
       packets = recent AND recent > 0 AS new_command,
       NOT (packets = recent AND recent > 0)
         AND coalesce(CASE WHEN tr > 0 THEN recent / tr END
                      >= 3 * CASE WHEN tp - tr > 0 THEN (packets - recent) / (tp - tr) END,
                      false) AS surge
FROM p JOIN t ON p.protocol IS NOT DISTINCT FROM t.protocol
"""


def protocol_command_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per protocol and command, recent and overall traffic shares, with new and surging commands
    flagged."""
    return activity.protocol_command_profile(_packets(spark, data_dir))


NEW_CONNECTIONS_SQL = f"""
WITH d AS (SELECT * FROM {_DISTINCT}
           WHERE source <> '' AND destination <> ''),
m AS (SELECT max(ts) AS as_of FROM packets),
p AS (SELECT source, destination, min(ts) AS first_seen, max(ts) AS last_seen,
             count(*) AS packets, CAST(count(*) FILTER (WHERE {_ANOM}) AS BIGINT) AS anomalous
      FROM d GROUP BY ALL)
SELECT source, destination, first_seen, last_seen, packets, anomalous
FROM p, m WHERE epoch_us(as_of) - epoch_us(first_seen) < 86400000000
"""


def new_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address pairs first seen in the last day before the newest packet."""
    return activity.new_connections(_packets(spark, data_dir))
