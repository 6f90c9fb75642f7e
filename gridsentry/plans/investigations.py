"""Views that follow up on alerts: support by logs, effects of commands, devices,
unusual behaviour and daily reports."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from gridsentry.operators import activity, behaviour, corroboration, inventory, pseudonyms, reports
from gridsentry.operators.tables_io import write_table
from gridsentry.session import new_work_dir
from gridsentry.sources import capture_csv, tables

CORROBORATED_ALERTS_SQL = """
WITH a AS (SELECT p.seq, f.site_id, p.ts FROM (SELECT DISTINCT ON (seq) * FROM packets) p LEFT JOIN feeds f USING (feed_id)
           WHERE p.is_anomaly = 1 AND p.confidence_score >= 75),
l AS (SELECT DISTINCT ON (seq) * FROM sensor_logs WHERE event.status IN ('critical', 'suspicious')),
x AS (SELECT a.seq AS alert, l.seq, l.source, epoch_us(l.ts) - epoch_us(a.ts) AS gap
      FROM a JOIN l ON a.site_id = l.site_id AND abs(epoch_us(l.ts) - epoch_us(a.ts)) <= 600000000)
SELECT a.seq, any_value(a.site_id) AS site_id, any_value(a.ts) AS ts,
       count(*) FILTER (x.source = 'network') AS n_network, count(*) FILTER (x.source = 'scada') AS n_scada,
       count(*) FILTER (x.source = 'sensor') AS n_sensor,
       count(*) FILTER (x.seq IS NOT NULL AND coalesce(x.source, '') NOT IN ('network', 'scada', 'sensor')) AS n_other,
       arg_min(x.seq, (abs(x.gap), x.seq)) AS nearest_log, arg_min(x.gap, (abs(x.gap), x.seq)) / 1e6 AS gap_seconds
FROM a LEFT JOIN x ON x.alert = a.seq GROUP BY a.seq
"""

COORDINATED_ATTACKS_SQL = """
WITH a AS (SELECT p.source, f.site_id, epoch_us(p.ts) AS us, p.ts
           FROM (SELECT DISTINCT ON (seq) * FROM packets) p JOIN feeds f USING (feed_id)
           WHERE p.is_anomaly = 1 AND p.confidence_score >= 75 AND p.source <> '' AND f.site_id IS NOT NULL),
o AS (SELECT DISTINCT source, us, ts FROM a),
w AS (SELECT o.source, o.ts AS window_start, count(*) AS alerts, list_sort(list(DISTINCT a.site_id)) AS sites
      FROM o JOIN a ON a.source = o.source AND a.us >= o.us AND a.us < o.us + 3600000000 GROUP BY ALL)
SELECT * FROM w WHERE len(sites) >= 3
QUALIFY row_number() OVER (PARTITION BY source ORDER BY len(sites) DESC, window_start) = 1
"""

THRESHOLD_REPORT_SQL = """
WITH s AS (SELECT CAST(unnest(range(50, 100, 5)) AS INTEGER) AS threshold),
l AS (SELECT * FROM sensor_logs WHERE event.status IN ('critical', 'suspicious')),
a AS (SELECT p.seq, f.site_id, p.ts, p.confidence_score AS score,
             EXISTS (SELECT 1 FROM l WHERE l.site_id = f.site_id
                     AND abs(epoch_us(l.ts) - epoch_us(p.ts)) <= 600000000) AS supported
      FROM (SELECT DISTINCT ON (seq) * FROM packets) p LEFT JOIN feeds f USING (feed_id) WHERE p.is_anomaly = 1),
x AS (SELECT * FROM s JOIN a ON a.score >= s.threshold)
SELECT threshold, (SELECT count(*) FROM x WHERE x.threshold = s.threshold) AS alerts,
       (SELECT count(*) FROM x WHERE x.threshold = s.threshold AND supported) AS supported,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM x WHERE x.threshold = s.threshold
                                         GROUP BY epoch_us(ts) // 3600000000)) AS busiest_hour,
       (SELECT count(*) FROM (SELECT site_id FROM x WHERE x.threshold = s.threshold AND site_id IS NOT NULL
                              GROUP BY site_id HAVING count(*) > 2)) AS escalated_sites
FROM s
"""

COMMAND_IMPACT_SQL = """
WITH l AS (SELECT * FROM sensor_logs WHERE event.status IN ('critical', 'suspicious') AND source IN ('scada', 'sensor')),
p AS (SELECT f.site_id, p.protocol, p.flags,
             EXISTS (SELECT 1 FROM l WHERE l.site_id = f.site_id
                     AND epoch_us(l.ts) - epoch_us(p.ts) BETWEEN 0 AND 60000000) AS followed
      FROM (SELECT DISTINCT ON (seq) * FROM packets) p JOIN feeds f USING (feed_id)
      WHERE p.protocol IS NOT NULL AND p.flags IS NOT NULL),
s AS (SELECT *, avg(CAST(followed AS INTEGER)) OVER (PARTITION BY site_id) AS share FROM p)
SELECT protocol, flags AS command, count(*) AS packets, count(*) FILTER (followed) AS followed, sum(share) AS expected,
       CASE WHEN sum(share) > 0 THEN count(*) FILTER (followed) / sum(share) END AS lift
FROM s GROUP BY protocol, flags
"""

UNUSUAL_COMMAND_SEQUENCES_SQL = """
WITH p AS (SELECT seq, protocol, source, destination, flags AS command,
                  lag(flags) OVER (PARTITION BY source, destination, protocol ORDER BY ts, seq) AS previous
           FROM (SELECT DISTINCT ON (seq) * FROM packets)
           WHERE source IS NOT NULL AND destination IS NOT NULL AND protocol IS NOT NULL AND flags IS NOT NULL)
SELECT seq, protocol, source, destination, previous, command,
       count(*) OVER (PARTITION BY protocol, previous, command)
       / count(*) OVER (PARTITION BY protocol, previous) AS probability
FROM p WHERE previous IS NOT NULL QUALIFY probability < 0.02
"""

FEED_CLOCK_SKEW_SQL = """
WITH p AS (SELECT seq, feed_id, epoch_us(ts) AS us FROM (SELECT DISTINCT ON (seq) * FROM packets)),
r AS (SELECT *, sum(new) OVER (ORDER BY seq) AS run FROM (
        SELECT *, CAST(feed_id IS DISTINCT FROM lag(feed_id) OVER (ORDER BY seq) AS INTEGER) AS new FROM p)),
e AS (SELECT run, arg_min(us, seq) AS first_us, arg_max(us, seq) AS last_us FROM r GROUP BY run),
n AS (SELECT r.feed_id, r.us, coalesce(b.last_us, a.first_us) AS x, coalesce(a.first_us, b.last_us) AS y
      FROM r LEFT JOIN e b ON b.run = r.run - 1 LEFT JOIN e a ON a.run = r.run + 1),
c AS (SELECT feed_id, count(*) AS packets, count(*) FILTER (us - greatest(x, y) > 1000000) AS ahead,
             count(*) FILTER (least(x, y) - us > 1000000) AS behind, median(2 * us - x - y) / 2e6 AS skew_seconds
      FROM n GROUP BY feed_id)
SELECT *, 2 * greatest(ahead, behind) > packets AS untrusted FROM c
"""

SITE_DAILY_REPORT_SQL = """
WITH p AS (SELECT f.site_id, CAST(timezone('UTC', p.ts) AS DATE) AS day, coalesce(is_anomaly = 1, false) AS bad,
                  coalesce(confidence_score >= 75, false) AS sure, response_time AS r
           FROM (SELECT DISTINCT ON (seq) * FROM packets) p JOIN feeds f USING (feed_id)),
l AS (SELECT site_id, CAST(timezone('UTC', ts) AS DATE) AS day, coalesce(event.status IN ('critical', 'suspicious'), false) AS bad
      FROM (SELECT DISTINCT ON (seq) * FROM sensor_logs)),
b AS (SELECT DISTINCT site_id, CAST(timezone('UTC', ts) AS DATE) AS day, ts, source, base FROM threat_base),
pd AS (SELECT site_id, day, count(*) AS packets, count(*) FILTER (bad) AS anomalous, count(*) FILTER (bad AND sure) AS alerts,
              avg(r) FILTER (isfinite(r)) * 1000 AS mean_response_ms FROM p GROUP BY ALL),
ld AS (SELECT site_id, day, count(*) AS logs, count(*) FILTER (bad) AS abnormal_logs FROM l GROUP BY ALL),
bd AS (SELECT site_id, day, avg(base) FILTER (isfinite(base)) AS mean_base FROM b GROUP BY ALL),
k AS (SELECT site_id, day FROM pd UNION SELECT site_id, day FROM ld UNION SELECT site_id, day FROM bd)
SELECT site_id, day, name, coalesce(packets, 0) AS packets, coalesce(anomalous, 0) AS anomalous,
       coalesce(alerts, 0) AS alerts, mean_response_ms, coalesce(logs, 0) AS logs, coalesce(abnormal_logs, 0) AS abnormal_logs,
       mean_base, CASE WHEN coalesce(alerts, 0) > 2 THEN escalated_status ELSE 'Normal' END AS status
FROM k JOIN sites USING (site_id) LEFT JOIN pd USING (site_id, day) LEFT JOIN ld USING (site_id, day)
LEFT JOIN bd USING (site_id, day)
"""

ASSET_INVENTORY_SQL = """
WITH p AS (SELECT p.*, f.site_id FROM (SELECT DISTINCT ON (seq) * FROM packets) p LEFT JOIN feeds f USING (feed_id)),
e AS (SELECT source AS address, destination AS peer, 1 AS sent, 0 AS received, ts, protocol, site_id FROM p
      UNION ALL SELECT destination, source, 0, 1, ts, protocol, site_id FROM p)
SELECT address, min(ts) AS first_seen, max(ts) AS last_seen, CAST(sum(sent) AS BIGINT) AS sent,
       CAST(sum(received) AS BIGINT) AS received, count(DISTINCT peer) FILTER (peer != '' AND peer != address) AS peers,
       coalesce(list_sort(list(DISTINCT protocol) FILTER (protocol IS NOT NULL)), []) AS protocols,
       coalesce(list_sort(list(DISTINCT site_id) FILTER (site_id IS NOT NULL)), []) AS sites
FROM e WHERE address != '' GROUP BY address
"""


def _with_logs(operator, spark: SparkSession, data_dir: str) -> DataFrame:
    return operator(tables.packets(spark, data_dir), tables.feeds(spark, data_dir), tables.sensor_logs(spark, data_dir))


def corroborated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every admitted alert with the abnormal logs at its site within ten minutes, to
    tell attacks that reached the process from noise."""
    return _with_logs(corroboration.corroborated_alerts, spark, data_dir)


def threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each confidence threshold from 50 to 95 would admit, and how much of it
    logs support."""
    return _with_logs(corroboration.threshold_report, spark, data_dir)


def command_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands after which the process is disturbed more often than usual."""
    return _with_logs(corroboration.command_impact, spark, data_dir)


def unusual_command_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets whose command rarely follows the command before it, a sign of misuse
    that no single command shows."""
    return behaviour.unusual_command_sequences(tables.packets(spark, data_dir))


def feed_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture feeds whose event times can't be trusted."""
    return behaviour.feed_clock_skew(tables.packets(spark, data_dir))


def site_daily_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write one report row per site and day, and read the report table back."""
    out = out_path or new_work_dir(spark, "daily-report")
    reports.write_daily_report(reports.site_daily_report(
        tables.sites(spark, data_dir), tables.feeds(spark, data_dir), tables.packets(spark, data_dir),
        tables.sensor_logs(spark, data_dir), tables.threat_base(spark, data_dir)), out)
    return reports.read_daily_report(spark, out)


def capture_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every received CSV export delivered, so that bad exports stand out."""
    lines = capture_csv.read_capture_lines(spark, tables.table_path(data_dir, "capture_lines"))
    return reports.capture_file_report(lines)


def asset_inventory(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the inventory of all devices seen on the network, and read it back."""
    out = out_path or new_work_dir(spark, "assets")
    found = inventory.asset_inventory(tables.packets(spark, data_dir), tables.feeds(spark, data_dir))
    write_table(found, out, sort_by="address")
    return spark.read.parquet(out)


def coordinated_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources that attack several sites within an hour, which no site sees alone."""
    return activity.coordinated_attacks(tables.packets(spark, data_dir), tables.feeds(spark, data_dir))


def shared_capture_export(spark: SparkSession, data_dir: str, out_path: str | None = None,
                          key: str | None = None) -> DataFrame:
    """Write the packet history with pseudonyms for addresses, and read it back.

    Without a ``key`` a new one is drawn and forgotten, so nobody can link the
    export to another."""
    out = out_path or new_work_dir(spark, "shared-capture")
    write_table(pseudonyms.shared_capture(tables.packets(spark, data_dir), key or secrets.token_hex(32)), out, sort_by="seq")
    return spark.read.parquet(out)
