"""Approximate statistics within their error bounds, the detector's held-out
quality, and the open-ended views (forecast, snapshot)."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from gridsentry.operators import model
from gridsentry.plans import packets as P
from gridsentry.plans import snapshot
from tests.conftest import duck

DISTINCT = "(SELECT DISTINCT ON (seq) * FROM packets)"


def _check_estimate(est, exact):
    if exact < 100:
        assert est == exact
    else:
        assert abs(est - exact) <= 0.05 * exact


def test_detector_learns_from_counted_rows(spark):
    """Made-up packets: slow or missing captures, the latter rare, are the anomalies."""
    slow = F.pmod(F.hash("id"), F.lit(1000)) / 100
    missing = (F.col("id") % 90 == 0).cast("double")
    rows = spark.range(4_000).select(
        F.when(F.col("id") % 3 == 0, "TCP").otherwise("UDP").alias("protocol_k"), F.lit("<null>").alias("flags_k"),
        slow.alias("rt_log"), F.lit(0.0).alias("rt_missing"), (F.col("id") % 50).cast("double").alias("length_f"),
        F.lit(0.0).alias("length_missing"), F.lit(7.0).alias("info_len"), missing.alias("capture_missing"),
        ((slow > 6) | (missing == 1)).cast("double").alias("label"))
    fitted = model.fit_detector(rows, 4_000, max_single_rows=0)
    wrong = fitted.transform(rows).filter("prediction != label")
    assert wrong.count() < 80 and wrong.filter("capture_missing = 1").count() == 0


def test_latency_forecast_per_feed(spark, sf001):
    got = P.latency_forecast(spark, sf001).collect()
    feeds = duck(sf001).sql("SELECT count(DISTINCT feed_id) FROM packets WHERE "
                            "isfinite(response_time) AND response_time >= 0").fetchall()[0][0]
    assert len(got) == feeds
    for r in got:
        assert r["forecast_ms"] is not None and r["forecast_ms"] >= 0
        assert r["history_hours"] >= 1


def test_monitor_snapshot_has_every_view(spark, sf0001):
    rows = snapshot.monitor_snapshot(spark, sf0001).collect()
    views = {r["view"] for r in rows}
    assert views == {"alerts", "metrics", "sites", "baseline", "mix", "timeline",
                     "correlations", "insights"}
    assert sum(1 for r in rows if r["view"] == "baseline") == 60
    assert sum(1 for r in rows if r["view"] == "timeline") == 24


def test_a_long_chain_is_one_component(spark):
    import random

    from gridsentry.operators.components import connected_components

    names = list(range(250))
    random.Random(4).shuffle(names)
    edges = [*zip(names, names[1:]), (300, 300), (None, 1)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == {**dict.fromkeys(range(250), 0), 300: 300}


def test_empty_text_counts_as_a_distinct_value(spark):
    from gridsentry.operators.sketches import distinct_estimate

    rows = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "v string")
    assert rows.agg(distinct_estimate("v")).first()[0] == 3


def test_monitor_snapshot_views_equal_standalone_views(spark, sf001):
    from gridsentry.plans import logs as L
    from gridsentry.plans import sites as S

    rows = snapshot.monitor_snapshot(spark, sf001).collect()
    by_view = {}
    for r in rows:
        by_view.setdefault(r["view"], []).append(json.loads(r["payload"]))
    standalone = {"alerts": P.active_alerts, "metrics": P.system_metrics,
                  "sites": S.site_status, "baseline": P.response_baseline,
                  "mix": P.protocol_mix, "timeline": S.threat_timeline,
                  "correlations": L.correlation_edges, "insights": P.insights}
    for view, fn in standalone.items():
        df = fn(spark, sf001)
        want = sorted(json.dumps(json.loads(j), sort_keys=True)
                      for j in df.toJSON().collect())
        got = sorted(json.dumps(d, sort_keys=True) for d in by_view[view])
        assert got == want, view


def test_snapshot_of_an_earlier_point_uses_no_later_reading(spark, sf0001):
    packets = spark.read.parquet(f"{sf0001}/packets.parquet")
    seq = packets.selectExpr("median(seq)").first()[0]
    newest = packets.filter(f"seq <= {int(seq)}").selectExpr(
        "date_format(max(ts), \"yyyy-MM-dd'T'HH:mm:ss\")").first()[0]
    rows = snapshot.monitor_snapshot(spark, sf0001, packet_seq=int(seq)).filter("view = 'timeline'").collect()
    points = [json.loads(r.payload)["point_ts"][:19] for r in rows]
    assert points and max(points) <= newest
