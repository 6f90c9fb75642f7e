"""Site status and threat-timeline views.

Each function takes ``(spark, data_dir)``; the ``*_SQL`` constants state the
same result in plain SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridsentry.operators import latency, status
from gridsentry.sources import tables

_ADMITTED = ("(SELECT DISTINCT seq, feed_id FROM packets WHERE coalesce(is_anomaly = 1, false) "
             "AND coalesce(confidence_score >= 75, false))")
_ACTIVE = f"(SELECT least(count(*), 20) FROM {_ADMITTED})"

SITE_STATUS_SQL = f"""
SELECT site_id, name, lat, lon,
       CASE WHEN {_ACTIVE} > 2 THEN escalated_status ELSE 'Normal' END AS status,
       rated_load AS load, CAST({_ACTIVE} AS INTEGER) AS active
FROM sites
"""


def site_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site with its status: its preset escalated status once more than two alerts are
    active."""
    return status.site_status(tables.sites(spark, data_dir), tables.packets(spark, data_dir))


SITE_ALERT_STATUS_SQL = f"""
WITH c AS (SELECT f.site_id, count(*) AS alerts FROM {_ADMITTED} a JOIN feeds f USING (feed_id)
           GROUP BY f.site_id)
SELECT s.site_id, s.name, coalesce(c.alerts, 0) AS alerts,
       CAST(least(coalesce(c.alerts, 0), 20) AS INTEGER) AS active,
       CASE WHEN least(coalesce(c.alerts, 0), 20) > 2 THEN s.escalated_status ELSE 'Normal' END
         AS status
FROM sites s LEFT JOIN c USING (site_id)
"""


def site_alert_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site status from each site's own admitted alerts, through the feed table."""
    return status.site_alert_status(tables.sites(spark, data_dir), tables.feeds(spark, data_dir),
                                    tables.packets(spark, data_dir))


_READINGS = """(SELECT DISTINCT ts, site_id, base, source FROM threat_base)"""
_VALID = "CASE WHEN NOT isnan(base) THEN base END"

THREAT_TIMELINE_SQL = f"""
WITH a AS (SELECT max(ts) AS as_of FROM threat_base),
     p AS (SELECT h, as_of - h * INTERVAL 1 HOUR AS point_ts FROM a, range(1, 25) t(h))
SELECT p.point_ts, coalesce(avg({_VALID}), 0) AS base_avg,
       coalesce(avg({_VALID}), 0) + 10 * {_ACTIVE} AS threat_level, 75 AS threshold
FROM p LEFT JOIN {_READINGS} r ON r.ts >= p.point_ts AND r.ts < p.point_ts + INTERVAL 1 HOUR
GROUP BY p.point_ts
"""


def threat_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threat level for the 24 hours before the latest reading, with the threshold alongside."""
    return status.threat_timeline(tables.threat_base(spark, data_dir),
                                  tables.packets(spark, data_dir))


SITE_THREAT_TIMELINE_SQL = f"""
WITH a AS (SELECT max(ts) AS as_of FROM threat_base),
     p AS (SELECT s.site_id, as_of - h * INTERVAL 1 HOUR AS point_ts
           FROM sites s, a, range(1, 25) t(h)),
     c AS (SELECT f.site_id, least(count(*), 20) AS active
           FROM {_ADMITTED} x JOIN feeds f USING (feed_id) GROUP BY f.site_id),
     b AS (SELECT p.site_id, p.point_ts, coalesce(avg({_VALID}), 0) AS base_avg
           FROM p LEFT JOIN {_READINGS} r ON r.site_id = p.site_id AND r.ts >= p.point_ts
                AND r.ts < p.point_ts + INTERVAL 1 HOUR
           GROUP BY p.site_id, p.point_ts)
SELECT b.site_id, b.point_ts, b.base_avg, b.base_avg + 10 * coalesce(c.active, 0) AS threat_level
FROM b LEFT JOIN c USING (site_id)
"""


def site_threat_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site 24-hour threat timeline from the site's readings and its own alerts."""
    return status.site_threat_timeline(
        tables.threat_base(spark, data_dir), tables.packets(spark, data_dir),
        tables.feeds(spark, data_dir), tables.sites(spark, data_dir))


THREAT_BASE_HOURLY_SQL = f"""
SELECT site_id, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, count(*) AS readings,
       avg({_VALID}) AS mean_base, min({_VALID}) AS min_base, max({_VALID}) AS max_base
FROM {_READINGS} GROUP BY ALL
"""


def threat_base_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and mean, minimum and maximum base level per site and UTC hour."""
    return status.threat_base_hourly(tables.threat_base(spark, data_dir))


SITE_RESPONSE_BASELINE_SQL = """
WITH d AS (SELECT f.site_id, p.seq,
                  CASE WHEN isfinite(p.response_time) THEN p.response_time END AS actual
           FROM (SELECT DISTINCT ON (seq) * FROM packets) p JOIN feeds f USING (feed_id))
SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY seq) - 1 AS position, seq,
       actual, avg(actual) OVER (PARTITION BY site_id ORDER BY seq ROWS 9 PRECEDING) AS baseline
FROM d
"""


def site_response_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.site_response_baseline(tables.packets(spark, data_dir),
                                          tables.feeds(spark, data_dir))
