"""The whole monitor at one point of the feeds, as one table.

``monitor_snapshot`` evaluates every monitor view as of a packet arrival
point and a log arrival point (by default the newest of each): active
alerts, system metrics, site status, the latency baseline, the traffic mix,
the threat timeline, the correlation edges and the advisory lines.  Rows are
``(view, item, payload)`` with the view's row as JSON, so one table holds
views of different shapes and can be written or served as one snapshot.

The views share work: one aggregation over the packets yields the admitted
alert count and the newest packet's protocol and response time, which feed
the metrics, advisories, site status and timeline; one retention of the
newest 500 packets feeds the traffic mix and the 60-packet baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsentry.functions import columns as C
from gridsentry.operators import alerts, correlation, latency, protocols, status
from gridsentry.operators.retention import retain_last
from gridsentry.sources import tables

MIX_WINDOW = 500
BASELINE_WINDOW = 60


def _as_rows(view: str, df: DataFrame, order: list[str]) -> DataFrame:
    payload = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    w = F.row_number().over(Window.orderBy(*order))
    return df.select(F.lit(view).alias("view"), w.cast("int").alias("item"),
                     payload.alias("payload"))


def _packet_stats(packets: DataFrame, threshold: int) -> DataFrame:
    """One row: admitted count, newest protocol and response, packet count."""
    adm = C.is_admitted(threshold=threshold)
    return packets.agg(
        F.count_distinct(F.when(adm, F.col("seq"))).alias("admitted"),
        F.max_by(F.col("protocol"), F.col("seq")).alias("_p"),
        F.max_by(C.truncated_ms("response_time"), F.col("seq")).alias("last_ping_ms"),
        F.count(F.lit(1)).alias("_n"))


def monitor_views(packets: DataFrame, logs: DataFrame, sites: DataFrame,
                  threat_base: DataFrame, packet_seq: int | None = None,
                  log_seq: int | None = None,
                  threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    """All monitor views as of the given arrival points (inclusive)."""
    if packet_seq is not None:
        packets = packets.filter(F.col("seq") <= packet_seq)
        # Threat readings taken after the newest of these packets are not known yet.
        newest = packets.agg(F.max("ts")).first()[0]
        threat_base = threat_base.filter(F.col("ts") <= F.lit(newest).cast("timestamp"))
    if log_seq is not None:
        logs = logs.filter(F.col("seq") <= log_seq)
    stats = _packet_stats(packets, threshold).cache()
    metrics = stats.select(C.capped("admitted").alias("active_threats"),
                           F.lit(threshold).cast("int").alias("threshold"),
                           F.col("last_ping_ms").cast("long"))
    lines = F.array_compact(F.array(
        F.when(F.col("_n") > 0, F.struct(F.lit(1).alias("position"), F.concat(
            F.lit("Insight: Monitoring "), C.or_missing("_p"), F.lit(" traffic.")
        ).alias("message"))),
        F.when(F.col("admitted") > 0, F.struct(F.lit(2).alias("position"),
                                               F.lit(status.ACTION).alias("message")))))
    advice = stats.select(F.explode(lines).alias("_l")).select(
        F.col("_l.position").cast("int").alias("position"), "_l.message")
    recent = retain_last(packets.select("seq", "protocol", "is_anomaly", "response_time"),
                         MIX_WINDOW).cache()
    views = [
        _as_rows("alerts", alerts.active_alerts(packets, threshold), ["rank"]),
        _as_rows("metrics", metrics, ["active_threats"]),
        _as_rows("sites", status.site_status(sites, None, admitted=stats), ["site_id"]),
        _as_rows("baseline", latency.response_baseline(recent, last=BASELINE_WINDOW),
                 ["position"]),
        _as_rows("mix", protocols.protocol_mix(recent, last=None), ["protocol", "traffic_type"]),
        _as_rows("timeline", status.threat_timeline(threat_base, None, admitted=stats),
                 ["point_ts"]),
        _as_rows("correlations", correlation.correlation_edges(logs), ["from_ts", "from_seq"]),
        _as_rows("insights", advice, ["position"]),
    ]
    out = views[0]
    for v in views[1:]:
        out = out.unionByName(v)
    return out


def monitor_snapshot(spark: SparkSession, data_dir: str, packet_seq: int | None = None,
                     log_seq: int | None = None) -> DataFrame:
    return monitor_views(tables.packets(spark, data_dir), tables.sensor_logs(spark, data_dir),
                         tables.sites(spark, data_dir), tables.threat_base(spark, data_dir),
                         packet_seq, log_seq)
