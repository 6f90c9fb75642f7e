"""Views that follow up on alerts against their reference SQL, and odd cases."""

from __future__ import annotations

import pytest

from gridsentry.operators import behaviour, corroboration, reports
from gridsentry.operators.ordered import MIN_SPLIT_ROWS_CONF, nearest_of_other
from gridsentry.plans import investigations as inv
from gridsentry.sources import capture_csv, tables
from tests.compare import assert_same, spark_rows
from tests.conftest import duck

VIEWS = [(inv.corroborated_alerts, inv.CORROBORATED_ALERTS_SQL), (inv.threshold_report, inv.THRESHOLD_REPORT_SQL),
         (inv.command_impact, inv.COMMAND_IMPACT_SQL), (inv.coordinated_attacks, inv.COORDINATED_ATTACKS_SQL),
         (inv.site_daily_report, inv.SITE_DAILY_REPORT_SQL), (inv.asset_inventory, inv.ASSET_INVENTORY_SQL),
         (inv.unusual_command_sequences, inv.UNUSUAL_COMMAND_SEQUENCES_SQL),
         (inv.feed_clock_skew, inv.FEED_CLOCK_SKEW_SQL)]


@pytest.mark.parametrize("fn,sql", VIEWS, ids=[v[0].__name__ for v in VIEWS])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_views_match_sql(spark, fn, sql, which, sf001, odd_dir):
    data_dir = sf001 if which == "sf0.01" else odd_dir
    assert_same(fn(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("fn,sql", VIEWS[-2:], ids=[v[0].__name__ for v in VIEWS[-2:]])
def test_views_that_scan_in_order_match_sql_when_split(spark, fn, sql, sf001):
    spark.conf.set(MIN_SPLIT_ROWS_CONF, "0")
    try:
        assert_same(fn(spark, sf001), duck(sf001), sql)
    finally:
        spark.conf.unset(MIN_SPLIT_ROWS_CONF)


@pytest.mark.parametrize("buckets", [1, 4, 40])
def test_neighbours_of_other_feeds_where_one_fills_several_ranges(spark, buckets):
    feeds = [1, 2, *[3] * 50, 2, 1, 1, *[2] * 30]
    df = spark.createDataFrame([(3 * i, g, 100 + i) for i, g in enumerate(feeds)], "seq long, g long, at long")
    got = {r.seq // 3: (r.at_before, r.at_after)
           for r in nearest_of_other(df, "g", "at", n_buckets=buckets, min_split_rows=0).collect()}
    assert len(got) == len(feeds)
    for i, g in enumerate(feeds):
        before = [100 + j for j in range(i) if feeds[j] != g][-1:]
        after = [100 + j for j in range(i, len(feeds)) if feeds[j] != g][:1]
        assert got[i] == ((before or [None])[0], (after or [None])[0])


def test_a_single_feed_has_no_neighbours(spark):
    packets = spark.range(20).selectExpr("id as seq", "5L as feed_id", "timestamp_seconds(id) as ts")
    assert [tuple(r) for r in behaviour.feed_clock_skew(packets).collect()] == [(5, 20, 0, 0, None, False)]


def test_nearest_log_limits_and_ties(spark):
    times = "timestamp_seconds(s) as ts"
    points = spark.createDataFrame([(1, 7, 10_000), (2, None, 10_000), (3, 8, 10_000), (4, 7, 11_300)],
                                   "seq long, site_id long, s long").selectExpr("seq", "site_id", times)
    logs = spark.createDataFrame(
        [(50, 7, 9_400, "scada"), (51, 7, 10_600, None), (40, 7, 10_600, "scada"), (60, 8, 9_399, "scada"),
         (61, 8, 10_601, "scada"), (62, None, 10_000, "scada")], "seq long, site_id long, s long, source string"
    ).selectExpr("seq", "site_id", times, "source").filter("site_id is not null")
    rows = corroboration.nearby_logs(points, logs, 600, {"n": logs.source.isNotNull()}).collect()
    got = {r.seq: (r.log_before and r.log_before.seq, r.log_after and r.log_after.seq, r.n) for r in rows}
    assert got == {1: (50, 40, 2), 2: (None, None, 0), 3: (None, None, 0), 4: (None, None, 0)}


def test_a_rerun_with_late_data_replaces_only_its_days(spark, sf0001, tmp_path):
    path = str(tmp_path / "report")
    sites, feeds, packets, logs, base = (tables.read_table(spark, sf0001, t) for t in
                                         ("sites", "feeds", "packets", "sensor_logs", "threat_base"))
    late = packets.seq % 3 == 0
    reports.write_daily_report(reports.site_daily_report(sites, feeds, packets.filter(~late), logs, base), path)
    before = {(r[0], r[1]): r for r in spark_rows(reports.read_daily_report(spark, path))}
    day = "2026-03-05"

    def of_day(df):
        return df.filter(reports.utc_day("ts") == day)

    for _ in range(2):
        reports.write_daily_report(reports.site_daily_report(
            sites, feeds, of_day(packets), of_day(logs), of_day(base)), path)
    whole = {(r[0], r[1]): r for r in spark_rows(reports.site_daily_report(sites, feeds, packets, logs, base))}
    after = spark_rows(reports.read_daily_report(spark, path))
    assert len(after) == len({(r[0], r[1]) for r in after})
    for row in after:
        key = (row[0], row[1])
        expected = whole[key] if str(key[1]).startswith(day) or key not in before else before[key]
        assert row == pytest.approx(expected) if None not in row else row[:6] == expected[:6]
    assert any(before.get(k) != whole[k] for k in whole)


def test_capture_file_report_counts_what_the_ingest_accepts(spark, sf001):
    found = {r.file_name: r for r in inv.capture_file_report(spark, sf001).collect()}
    lines = tables.capture_lines(spark, sf001)
    rows, rejects = capture_csv.parse_capture_lines(lines)
    packets, rejected = ({r.file_name: r["count"] for r in x.groupBy("file_name").count().collect()} for x in (rows, rejects))
    assert found.keys() == {r.file_name for r in lines.select("file_name").distinct().collect()}
    means, anomalies = {}, {}
    for r in rows.collect():
        if r.response_time is not None:
            means.setdefault(r.file_name, []).append(r.response_time * 1000)
        anomalies[r.file_name] = anomalies.get(r.file_name, 0) + (r.is_anomaly == 1)
    for name, r in found.items():
        assert (r.packets, r.rejected) == (packets.get(name, 0), rejected.get(name, 0))
        assert r.anomalous == (None if "is_anomaly" in r.missing_columns else anomalies.get(name, 0))
        values = [0.0] * bool(r.packets) if "response_time" in r.missing_columns else means.get(name)
        assert r.mean_response_ms == (pytest.approx(sum(values) / len(values)) if values else None)


def test_capture_file_report_of_odd_files(spark):
    # Made-up export lines: only a header, no labels or response times, and no header.
    rows = [("a", 1, "Time,Source,Destination,Protocol,Flags,response_time,is_anomaly\r"),
            ("b", 1, "Source,Time"), ("b", 2, "plc,1"), ("b", 3, ""), ("b", 4, "plc"), ("c", 2, "plc,1")]
    got = {r.file_name: tuple(r)[1:] for r in reports.capture_file_report(
        spark.createDataFrame(rows, "file_name string, line_no long, text string")).collect()}
    assert got["a"] == (0, 0, [], 0, None)
    assert got["b"] == (1, 1, ["Destination", "Protocol", "Flags", "response_time", "is_anomaly"], None, 0.0)
    assert got["c"][:2] == (0, 1) and len(got["c"][2]) == 7
