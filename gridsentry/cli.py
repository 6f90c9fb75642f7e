"""Command-line runner: ``python -m gridsentry <view> --data DIR [--out PATH]``.

Runs one packet, log, site or analytics view (or batch job) over a folder of
telemetry tables and either prints the first rows or writes the result as
Parquet.
"""

from __future__ import annotations

import argparse

from gridsentry.plans import analytics, jobs, logs, packets, sites, snapshot

VIEWS = {
    **{name: getattr(packets, name) for name in (
        "label_packets", "derive_alerts", "admit_alerts", "active_alerts",
        "active_alerts_by_feed", "format_alerts", "active_threat_history", "system_metrics",
        "insights", "top_alert_sources", "alert_rate_hourly", "protocol_events",
        "protocol_counts", "protocol_pivot", "protocol_mix", "protocol_mix_all",
        "protocol_mix_by_feed", "command_log", "recent_anomalies", "response_baseline",
        "response_baseline_all", "response_baseline_by_feed", "latency_deviation",
        "latency_forecast", "feed_silence", "duplicate_packet_report",
        "packet_quality_report", "alert_bursts", "protocol_command_profile",
        "new_connections")},
    "retain_last": packets.retain_last_packets,
    **{name: getattr(logs, name) for name in (
        "classify_logs", "source_timeline", "merge_logs", "correlation_chains",
        "correlation_edges", "correlation_edges_all", "chain_summary", "late_log_report",
        "log_source_hourly")},
    **{name: getattr(sites, name) for name in (
        "site_status", "site_alert_status", "threat_timeline", "site_threat_timeline",
        "threat_base_hourly", "site_response_baseline")},
    **{name: getattr(analytics, name) for name in (
        "approx_response_quantiles", "approx_distinct_sources", "approx_heavy_sources",
        "approx_destination_fanout", "host_components", "blast_radius",
        "anomaly_model_train", "anomaly_model_score")},
    **{name: getattr(jobs, name) for name in (
        "alert_generation", "sensor_log_ingest", "log_correlation_job", "packet_table_merge",
        "packet_csv_ingest")},
    "monitor_snapshot": snapshot.monitor_snapshot,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridsentry", description=__doc__)
    parser.add_argument("view", choices=sorted(VIEWS))
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)

    from gridsentry.session import build_session

    spark = build_session(args.master)
    df = VIEWS[args.view](spark, args.data)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
