"""Edge cases on small frames built by the tests (made-up packets and logs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridsentry.operators import alerts, correlation, latency, protocols, status
from gridsentry.operators.retention import retain_last
from gridsentry.sources.tables import PACKET_SCHEMA, SENSOR_LOG_SCHEMA

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _packets(spark, rows):
    """rows: dicts with any packet fields; seq and ts default from position."""
    full = []
    for i, r in enumerate(rows):
        base = {f.name: None for f in PACKET_SCHEMA.fields}
        base.update(seq=i + 1, feed_id=1, ts=T0 + dt.timedelta(seconds=i), protocol="TCP",
                    is_anomaly=0, confidence_score=0, response_time=0.01)
        base.update(r)
        full.append(tuple(base[f.name] for f in PACKET_SCHEMA.fields))
    return spark.createDataFrame(full, PACKET_SCHEMA)


def test_labels_and_threshold(spark):
    p = _packets(spark, [dict(is_anomaly=v, confidence_score=80) for v in (1, 0, 2, -1, None)])
    assert alerts.derive_alerts(p).count() == 1
    p = _packets(spark, [dict(is_anomaly=1, confidence_score=c) for c in (74, 75, 76, None)])
    admitted = alerts.admit_alerts(alerts.derive_alerts(p), 75)
    assert sorted(r["confidence"] for r in admitted.collect()) == [75, 76]


def test_label_fallback_only_when_column_absent(spark):
    p = _packets(spark, [dict(is_anomaly=None, confidence_score=90), dict(is_anomaly=1,
                                                                          confidence_score=90)])
    kept = alerts.label_packets(p, fallback=F.lit(1)).collect()
    assert [r["is_anomaly"] for r in kept] == [None, 1]
    absent = alerts.label_packets(p.drop("is_anomaly"), fallback=F.lit(1)).collect()
    assert [r["confidence"] for r in absent] == [90, 90]


def test_active_alert_cap_and_copies(spark):
    rows = [dict(is_anomaly=1, confidence_score=90) for _ in range(25)]
    p = _packets(spark, rows)
    copies = p.filter("seq > 20")
    view = alerts.active_alerts(p.unionByName(copies)).collect()
    assert [r["seq"] for r in view] == list(range(25, 5, -1))
    assert [r["rank"] for r in view] == list(range(1, 21))
    hist = status.active_threat_history(p.unionByName(copies)).orderBy("seq").collect()
    assert [r["active"] for r in hist][:4] == [1, 2, 3, 4]
    assert hist[-1]["active"] == 20 and hist[1]["escalated"] is False and hist[2]["escalated"]


def test_null_text_and_rounding(spark):
    p = _packets(spark, [dict(source=None, response_time=0.0025),
                         dict(response_time=0.0127), dict(response_time=-0.0003),
                         dict(response_time=float("nan"))])
    log = {r["seq"]: r for r in protocols.command_log(p).collect()}
    assert log[1]["source"] == "N/A"
    assert [log[i]["response"] for i in (1, 2, 3, 4)] == ["2ms", "13ms", "-0ms", "N/A"]
    msg = alerts.derive_alerts(_packets(spark, [dict(is_anomaly=1, source=None,
                                                     destination=" 10.0.0.1 ")])).first()
    assert msg["message"] == "Anomalous TCP traffic detected from N/A to  10.0.0.1 "
    for rt, want in [(0.0025, 2), (0.0127, 12), (-0.0003, 0), (1.001, 1000)]:
        m = status.system_metrics(_packets(spark, [dict(response_time=rt)])).first()
        assert m["last_ping_ms"] == want


def test_mix_one_class_and_null_protocol(spark):
    p = _packets(spark, [dict(protocol="TCP") for _ in range(3)])
    mix = {(r["protocol"], r["traffic_type"]): r["count"]
           for r in protocols.protocol_mix(p).collect()}
    assert mix == {("TCP", "Normal Traffic"): 3, ("TCP", "Anomalous Traffic"): 0}
    rows = [dict(protocol="DNP3") for _ in range(600)]
    rows[550]["protocol"] = None
    counts = protocols.protocol_counts(_packets(spark, rows)).collect()
    assert sum(r["count"] for r in counts) == 499


def test_keyed_retention_and_stale_anomaly(spark):
    rows = [dict(feed_id=i % 2, protocol="TCP") for i in range(1200)]
    mix = protocols.protocol_mix(_packets(spark, rows), by=["feed_id"]).collect()
    per_feed = {}
    for r in mix:
        per_feed[r["feed_id"]] = per_feed.get(r["feed_id"], 0) + r["count"]
    assert per_feed == {0: 500, 1: 500}
    rows = [dict(is_anomaly=1)] + [dict() for _ in range(500)]
    assert protocols.recent_anomalies(_packets(spark, rows)).count() == 0


def test_baseline_non_finite_and_retention_first(spark):
    vals = [float("nan"), 1.0, float("nan"), 3.0, float("inf"), 5.0]
    out = latency.response_baseline(_packets(spark, [dict(response_time=v) for v in vals]))
    got = [r["baseline"] for r in out.orderBy("position").collect()]
    assert got == [None, 1.0, 1.0, 2.0, 2.0, 3.0]
    out = latency.response_baseline(_packets(spark, [dict(response_time=float(v))
                                                     for v in range(1, 71)]))
    got = [r["baseline"] for r in out.orderBy("position").collect()]
    assert got[0] == 11.0 and got[-1] == 65.5
    full = latency.response_baseline_all(_packets(spark, [dict(response_time=v) for v in vals]),
                                         n_buckets=3)
    assert [r["baseline"] for r in full.orderBy("position").collect()] == \
        [None, 1.0, 1.0, 2.0, 2.0, 3.0]


def _logs(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = dict(seq=i + 1, ts=T0 + dt.timedelta(seconds=i), site_id=1, source="network",
                    event={"status": "ok", "code": None, "detail": None}, correlation_id="c")
        base.update(r)
        full.append(tuple(base[f.name] for f in SENSOR_LOG_SCHEMA.fields))
    return spark.createDataFrame(full, SENSOR_LOG_SCHEMA)


def test_split_chain_and_edges(spark):
    rows = []
    for k in range(67):
        for src in ("network", "scada", "sensor"):
            rows.append(dict(source=src, correlation_id=f"CID_{k}"))
    logs = _logs(spark, rows)
    edges = correlation.correlation_edges(logs)
    assert edges.count() == 133
    chains = correlation.correlation_chains(logs).orderBy("first_ts").collect()
    assert chains[0]["n_logs"] == 2


def test_tied_times_flags_and_unknown_sources(spark):
    logs = _logs(spark, [
        dict(ts=T0, correlation_id="a"), dict(ts=T0, correlation_id="a"),
        dict(correlation_id="b", event={"status": "ok", "code": 1, "detail": None}),
        dict(correlation_id="b", source="scada",
             event={"status": "critical", "code": 2, "detail": None}),
        dict(correlation_id="c"),
        dict(correlation_id="d", source="plc"), dict(correlation_id="d", source="SCADA")])
    e = {r["from_seq"]: r for r in correlation.correlation_edges(logs).collect()}
    assert e[1]["to_seq"] == 2
    assert e[3]["abnormal"] is False
    assert 5 not in e
    assert e[6]["from_lane"] is None and e[6]["to_lane"] is None
    full = {r["from_seq"]: r for r in correlation.correlation_edges(logs, last=None,
                                                                    n_buckets=3).collect()}
    assert set(full) == set(e)


def test_site_escalation_and_threat_level(spark):
    sites = spark.createDataFrame([(1, "A", 0.0, 0.0, "Critical", 50, "Z")],
                                  "site_id long, name string, lat double, lon double, "
                                  "escalated_status string, rated_load int, zone string")
    two = _packets(spark, [dict(is_anomaly=1, confidence_score=90) for _ in range(2)])
    three = _packets(spark, [dict(is_anomaly=1, confidence_score=90) for _ in range(3)])
    assert status.site_status(sites, two).first()["status"] == "Normal"
    assert status.site_status(sites, three).first()["status"] == "Critical"
    base = spark.createDataFrame(
        [(T0 + dt.timedelta(minutes=30 * i), 1, 10.0, "ids") for i in range(49)],
        "ts timestamp, site_id long, base double, source string")
    tl = status.threat_timeline(base, three).collect()
    assert len(tl) == 24 and all(r["threat_level"] == 40.0 for r in tl)


def test_retention_handles_copies_crowding_the_newest_rows(spark):
    rows = [dict() for _ in range(30)]
    p = _packets(spark, rows)
    newest = p.filter("seq = 30")
    crowded = p
    for _ in range(60):
        crowded = crowded.unionByName(newest)
    kept = retain_last(crowded, 10).collect()
    assert sorted(r["seq"] for r in kept) == list(range(21, 31))


def test_grouped_views_equal_per_group_runs(spark, odd_dir):
    from gridsentry.sources import tables

    p = tables.packets(spark, odd_dir)
    feeds = [r[0] for r in p.select("feed_id").distinct().orderBy("feed_id").limit(3).collect()]
    grouped = {
        "command_log": protocols.command_log(p, by=["feed_id"]),
        "recent_anomalies": protocols.recent_anomalies(p, by=["feed_id"]),
        "response_baseline": latency.response_baseline(p, by=["feed_id"]),
        "system_metrics": status.system_metrics(p, by=["feed_id"]),
        "insights": status.insights(p, by=["feed_id"]),
        "active_threat_history": status.active_threat_history(p, by=["feed_id"]),
    }
    single = {
        "command_log": protocols.command_log, "recent_anomalies": protocols.recent_anomalies,
        "response_baseline": latency.response_baseline, "system_metrics": status.system_metrics,
        "insights": status.insights, "active_threat_history": status.active_threat_history,
    }
    for name, df in grouped.items():
        for f in feeds:
            got = sorted((tuple(r)[1:] for r in df.filter(F.col("feed_id") == f).collect()),
                         key=repr)
            want = sorted((tuple(r) for r in single[name](p.filter(F.col("feed_id") == f))
                           .collect()), key=repr)
            assert got == want, (name, f)
    logs = tables.sensor_logs(spark, odd_dir)
    sites = [r[0] for r in logs.select("site_id").distinct().orderBy("site_id").limit(3).collect()]
    for fn in (correlation.correlation_edges, correlation.source_timeline,
               correlation.correlation_chains):
        df = fn(logs, by=["site_id"])
        for s in sites:
            got = sorted((tuple(r)[1:] for r in df.filter(F.col("site_id").eqNullSafe(s))
                          .collect()), key=repr)
            want = sorted((tuple(r) for r in fn(logs.filter(F.col("site_id").eqNullSafe(s)))
                           .collect()), key=repr)
            assert got == want, (fn.__name__, s)


def test_command_line_runner_writes_a_view(spark, sf0001, tmp_path):
    from gridsentry import cli

    out = tmp_path / "mix"
    cli.main(["protocol_mix", "--data", sf0001, "--out", str(out)])
    assert spark.read.parquet(str(out)).columns == ["protocol", "traffic_type", "count"]


def test_grouped_retention_with_copies_crowding_one_group(spark):
    rows = [dict(feed_id=i % 2) for i in range(60)]
    p = _packets(spark, rows)
    crowded = p
    for _ in range(40):
        crowded = crowded.unionByName(p.filter("seq = 59"))
    kept = retain_last(crowded, 10, by=["feed_id"]).collect()
    assert sorted(r["seq"] for r in kept) == list(range(41, 61))


def test_a_long_quoted_csv_field_parses(spark):
    from gridsentry.sources.capture_csv import FIELD_PATTERN

    line = ',"' + 'x""' * 30_000 + '",2'
    row = spark.createDataFrame([(line,)], "t string").select(
        F.regexp_extract_all("t", F.lit(FIELD_PATTERN), F.lit(1)).alias("f")).first()
    assert [len(f) for f in row.f] == [90_002, 1]


def test_events_without_a_response_column_take_no_time(spark):
    p = _packets(spark, [dict(), dict(response_time=None)])
    assert [r.response_ms for r in protocols.protocol_events(p).orderBy("seq").collect()] == [10.0, None]
    without = protocols.protocol_events(p.drop("response_time")).collect()
    assert [r.response_ms for r in without] == [0.0, 0.0]


def test_likely_members_keeps_every_row_a_join_needs_and_few_others(spark):
    from gridsentry.operators.joins import likely_members

    rows = spark.range(20_000).select("id", (F.col("id") % 7).cast("int").alias("line"), F.lit("text").alias("text"))
    keys = rows.filter("id % 10 = 3").select("id", "line")
    left = likely_members(rows, keys, ["id", "line"])
    assert left.columns == rows.columns
    assert left.join(keys, ["id", "line"]).count() == 2_000 <= left.count() < 4_000
    assert likely_members(rows, keys.limit(0), ["id", "line"]).count() == 0
