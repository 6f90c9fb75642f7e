"""Run the whole monitor as a set of streaming queries.

``start_monitor`` starts one query per view over packet and log landing
folders, each with its own checkpoint under ``base``; by default they
refresh every two seconds.  ``read_monitor`` returns the current state of
every view as DataFrames, read from the views' tables, so any number of
readers can look at the monitor without touching the streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridsentry.streaming import jobs as J
from gridsentry.streaming import sources as src

REFRESH = {"processingTime": "2 seconds"}

PACKET_VIEWS = {
    "alerts": J.start_active_alerts,
    "metrics": J.start_system_metrics,
    "mix": J.start_protocol_mix,
    "baseline": J.start_response_baseline,
    "rates": J.start_alert_rate_hourly,
}
LOG_VIEWS = {
    "edges": J.start_correlation_edges,
    "chains": J.start_chain_summary,
}


def start_monitor(spark: SparkSession, packets_path: str, logs_path: str, base: str,
                  feeds: DataFrame | None = None, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None) -> dict[str, StreamingQuery]:
    """Start every view's stream; returns the queries by view name.

    With ``feeds`` (the feed dimension table) the per-site alert counts are
    maintained too.  With an ``availableNow`` trigger every query processes
    what has landed and stops.
    """
    trig = trigger or REFRESH
    queries = {}
    for name, start in PACKET_VIEWS.items():
        stream = src.packet_stream(spark, packets_path, max_files_per_trigger)
        queries[name] = start(stream, f"{base}/{name}", f"{base}/_checkpoints/{name}",
                              trigger=trig)
    for name, start in LOG_VIEWS.items():
        stream = src.log_stream(spark, logs_path, max_files_per_trigger)
        queries[name] = start(stream, f"{base}/{name}", f"{base}/_checkpoints/{name}",
                              trigger=trig)
    if feeds is not None:
        stream = src.packet_stream(spark, packets_path, max_files_per_trigger)
        queries["sites"] = J.start_site_alerts(stream, feeds, f"{base}/sites",
                                               f"{base}/_checkpoints/sites", trigger=trig)
    return queries


def read_monitor(spark: SparkSession, base: str,
                 sites: DataFrame | None = None) -> dict[str, DataFrame]:
    """The current state of every view started by ``start_monitor``."""
    views = {
        "alerts": J.read_active_alerts(spark, f"{base}/alerts"),
        "metrics": J.read_system_metrics(spark, f"{base}/metrics"),
        "mix": J.read_protocol_mix(spark, f"{base}/mix"),
        "baseline": J.read_response_baseline(spark, f"{base}/baseline"),
        "rates": J.read_alert_rate_hourly(spark, f"{base}/rates"),
        "edges": J.read_correlation_edges(spark, f"{base}/edges"),
        "chains": J.read_chain_summary(spark, f"{base}/chains"),
    }
    if sites is not None:
        views["sites"] = J.read_site_status(spark, f"{base}/sites", sites)
    return views
