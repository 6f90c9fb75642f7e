"""Log-side monitor views: classification, timelines and correlation chains.

Each function takes ``(spark, data_dir)``; the ``*_SQL`` constants state the
same result in plain SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridsentry.operators import correlation
from gridsentry.sources import tables

_DISTINCT = "(SELECT DISTINCT ON (seq) * FROM sensor_logs)"
_LAST200 = f"(SELECT * FROM {_DISTINCT} ORDER BY seq DESC LIMIT 200)"
_ABNORMAL = "coalesce(event.status IN ('critical', 'suspicious'), false)"
_LANE = "CASE source WHEN 'network' THEN 1 WHEN 'scada' THEN 2 WHEN 'sensor' THEN 3 END"
_UTC_HOUR = "to_timestamp(floor(epoch(ts) / 3600) * 3600)"


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.sensor_logs(spark, data_dir)


CLASSIFY_LOGS_SQL = f"""
SELECT seq, source, event.status AS status, {_ABNORMAL} AS abnormal FROM {_DISTINCT}
"""


def classify_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct log with its status and abnormal flag."""
    return correlation.classify_logs(_logs(spark, data_dir))


SOURCE_TIMELINE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_LANE}, ts, seq) AS INTEGER) AS position, seq,
       CAST({_LANE} AS INTEGER) AS lane, upper(source[1]) || source[2:] AS label, ts,
       {_ABNORMAL} AS abnormal
FROM {_LAST200} WHERE source IN ('network', 'scada', 'sensor')
"""


def source_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest 200 logs of known sources on lanes network 1, scada 2, sensor 3, in time order."""
    return correlation.source_timeline(_logs(spark, data_dir))


MERGE_LOGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ts, seq) AS INTEGER) AS position, seq, ts, source,
       event.status AS status, correlation_id
FROM {_LAST200}
"""


def merge_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All log feeds share one arrival sequence in the log table; their union
    is the table itself."""
    return correlation.merge_logs(_logs(spark, data_dir))


CORRELATION_CHAINS_SQL = f"""
SELECT correlation_id, CAST(count(*) AS INTEGER) AS n_logs, min(ts) AS first_ts,
       max(ts) AS last_ts,
       list({{'seq': seq, 'ts': ts, 'source': source, 'status': event.status}}
            ORDER BY ts, seq) AS logs
FROM {_LAST200} GROUP BY correlation_id HAVING count(*) >= 2
"""


def correlation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of two or more among the newest 200 logs, grouped by correlation id, in time
    order."""
    return correlation.correlation_chains(_logs(spark, data_dir))


def _edges_sql(source: str) -> str:
    return f"""
WITH x AS (
  SELECT correlation_id, seq, ts, CAST({_LANE} AS INTEGER) AS lane, {_ABNORMAL} AS abnormal,
         lead(seq) OVER w AS to_seq, lead(ts) OVER w AS to_ts,
         CAST(lead({_LANE}) OVER w AS INTEGER) AS to_lane
  FROM {source} WINDOW w AS (PARTITION BY correlation_id ORDER BY ts, seq))
SELECT correlation_id, seq AS from_seq, to_seq, ts AS from_ts, to_ts, lane AS from_lane,
       to_lane, abnormal
FROM x WHERE to_seq IS NOT NULL
"""


CORRELATION_EDGES_SQL = _edges_sql(_LAST200)
LOG_CORRELATION_EDGES_SQL = _edges_sql(_DISTINCT)


def correlation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links from each of the newest 200 logs to the next log with the same correlation id."""
    return correlation.correlation_edges(_logs(spark, data_dir))


def correlation_edges_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges over all history (no retention)."""
    return correlation.correlation_edges(_logs(spark, data_dir), last=None)


CHAIN_SUMMARY_SQL = f"""
SELECT correlation_id, count(*) AS n_logs, min(ts) AS first_ts, max(ts) AS last_ts,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS span_seconds,
       CAST(count(*) FILTER (WHERE {_ABNORMAL}) AS BIGINT) AS abnormal_logs,
       CAST(count(*) FILTER (WHERE source = 'network') AS BIGINT) AS n_network,
       CAST(count(*) FILTER (WHERE source = 'scada') AS BIGINT) AS n_scada,
       CAST(count(*) FILTER (WHERE source = 'sensor') AS BIGINT) AS n_sensor,
       CAST(count(*) FILTER (WHERE source IS NULL OR source NOT IN ('network', 'scada', 'sensor'))
            AS BIGINT) AS n_other
FROM {_DISTINCT} GROUP BY correlation_id
"""


def chain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per correlation id over all history: size, time span, abnormal logs and logs per source."""
    return correlation.chain_summary(_logs(spark, data_dir))


LATE_LOG_REPORT_SQL = f"""
WITH x AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING) AS prior_max_ts FROM {_DISTINCT})
SELECT seq, ts, prior_max_ts, (epoch_us(prior_max_ts) - epoch_us(ts)) / 1e6 AS late_by_seconds
FROM x WHERE ts < prior_max_ts
"""


def late_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs whose event time is earlier than a log that arrived before them, and by how much."""
    return correlation.late_log_report(_logs(spark, data_dir))


LOG_SOURCE_HOURLY_SQL = f"""
SELECT {_UTC_HOUR} AS hour, source, count(*) AS logs,
       CAST(count(*) FILTER (WHERE {_ABNORMAL}) AS BIGINT) AS abnormal
FROM {_DISTINCT} GROUP BY ALL
"""


def log_source_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs and abnormal logs per UTC hour of event time and source."""
    return correlation.log_source_hourly(_logs(spark, data_dir))


SENSOR_LOG_TABLE_SQL = f"""
SELECT seq, ts, site_id, source, event.status AS status, event.code AS code, correlation_id,
       CAST({_LANE} AS INTEGER) AS lane, {_ABNORMAL} AS abnormal
FROM {_DISTINCT}
"""


def sensor_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated log rows with lane and abnormal flag (not written)."""
    return correlation.log_table(_logs(spark, data_dir))
