"""Streaming jobs on made-up packet files: one file per trigger, a stop and a
restart from the checkpoint in the middle, and the batch view as the answer."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from gridsentry.operators import alerts, protocols
from gridsentry.sources.tables import PACKET_SCHEMA
from gridsentry.streaming import jobs as J
from gridsentry.streaming import sources as src

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _rows(n, start):
    # Made-up packets: every third anomalous, some redelivered copies.
    out = []
    for i in range(start, start + n):
        out.append(dict(seq=i, feed_id=i % 3, ts=T0 + dt.timedelta(minutes=i),
                        capture_time=float(i), source=f"10.0.0.{i % 7}",
                        destination="10.1.0.1", protocol=["TCP", "MODBUS", None][i % 3],
                        flags="ACK", length=60, info=None, response_time=0.01 * (i % 5),
                        is_anomaly=1 if i % 3 == 0 else 0,
                        confidence_score=70 + i % 20 if i % 3 == 0 else 0))
    return out


def _write(folder, name, rows, stamp):
    schema = pa.schema([(f.name, {"LongType": pa.int64(), "TimestampType": pa.timestamp("us"),
                                  "DoubleType": pa.float64(), "StringType": pa.string(),
                                  "IntegerType": pa.int32()}[type(f.dataType).__name__])
                        for f in PACKET_SCHEMA.fields])
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    os.utime(path, (stamp, stamp))


def test_streams_survive_restart_and_equal_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    batches = [_rows(40, 0), _rows(40, 40), _rows(40, 80) + _rows(5, 10)]
    _write(str(landing), "a.parquet", batches[0], 1_000_000)
    _write(str(landing), "b.parquet", batches[1], 1_000_100)

    def run():
        s = src.packet_stream(spark, str(landing), max_files_per_trigger=1)
        J.start_active_alerts(s, str(tmp_path / "alerts"), str(tmp_path / "ck1"))
        s = src.packet_stream(spark, str(landing), max_files_per_trigger=1)
        J.start_protocol_mix(s, str(tmp_path / "mix"), str(tmp_path / "ck2"), last=50)
        s = src.packet_stream(spark, str(landing), max_files_per_trigger=1)
        J.start_packet_dedup(s, str(tmp_path / "dedup"), str(tmp_path / "ck3"))

    run()
    _write(str(landing), "c.parquet", batches[2], 1_000_200)
    run()

    every = spark.createDataFrame([tuple(r[f.name] for f in PACKET_SCHEMA.fields)
                                   for b in batches for r in b], PACKET_SCHEMA)
    got = [tuple(r) for r in J.read_active_alerts(spark, str(tmp_path / "alerts")).collect()]
    want = [tuple(r) for r in alerts.active_alerts(every).collect()]
    assert sorted(g[:-1] for g in got) == sorted(want)
    assert {g[-1] for g in got} == {len(want)}
    got = sorted(tuple(r) for r in J.read_protocol_mix(spark, str(tmp_path / "mix")).collect())
    want = sorted(tuple(r) for r in protocols.protocol_mix(every, last=50).collect())
    assert got == want
    dedup = J.read_sink(spark, str(tmp_path / "dedup"), PACKET_SCHEMA)
    assert dedup.count() == 120 and dedup.select("seq").distinct().count() == 120


def test_monitor_streams_equal_batch_views(spark, tmp_path):
    import pyarrow.parquet as pq_

    from gridsentry.operators import correlation, status
    from gridsentry.streaming import monitor

    data = os.environ["TEST_DATA_DIR"]
    packets_dir = tmp_path / "packets"
    logs_dir = tmp_path / "logs"
    packets_dir.mkdir()
    logs_dir.mkdir()
    for name, folder in (("packets", packets_dir), ("sensor_logs", logs_dir)):
        t = pq_.read_table(os.path.join(data, "sf0.001", f"{name}.parquet"))
        half = t.num_rows // 2
        _put(folder, "a.parquet", t.slice(0, half), 2_000_000)
        _put(folder, "b.parquet", t.slice(half), 2_000_100)
    base = str(tmp_path / "monitor")
    queries = monitor.start_monitor(spark, str(packets_dir), str(logs_dir), base,
                                    trigger={"availableNow": True}, max_files_per_trigger=1)
    assert all(not q.isActive for q in queries.values())
    views = monitor.read_monitor(spark, base)
    p = spark.read.parquet(os.path.join(data, "sf0.001", "packets.parquet"))
    logs = spark.read.parquet(os.path.join(data, "sf0.001", "sensor_logs.parquet"))
    assert sorted(map(tuple, views["metrics"].collect())) == \
        sorted(map(tuple, status.system_metrics(p).collect()))
    assert sorted(map(repr, views["edges"].collect())) == \
        sorted(map(repr, correlation.correlation_edges(logs).collect()))
    assert views["alerts"].count() == 20


def _put(folder, name, table, stamp):
    import pyarrow.parquet as pq_

    path = os.path.join(str(folder), name)
    pq_.write_table(table, path)
    os.utime(path, (stamp, stamp))


def test_csv_export_stream_reads_each_file_once(spark, tmp_path):
    from gridsentry.sources import capture_csv

    landing = tmp_path / "exports"
    landing.mkdir()
    # Made-up export files.
    text_a = "Time,Source,Destination,Protocol,Flags,response_time,is_anomaly\n" \
             "0.1,10.0.0.1,10.0.0.2,TCP,SYN,0.01,0\n0.2,10.0.0.1,10.0.0.2,TCP,ACK,0.02,1\n"
    text_b = "Protocol,Time,Source,Destination,Flags,response_time\nDNP3,1.5,a,b,READ,x\n"
    (landing / "a.csv").write_text(text_a)
    os.utime(landing / "a.csv", (3_000_000, 3_000_000))

    def run():
        s = src.csv_export_stream(spark, str(landing), max_files_per_trigger=1)
        J.start_csv_ingest(s, str(tmp_path / "out"), str(tmp_path / "ck"))

    run()
    (landing / "b.csv").write_text(text_b)
    os.utime(landing / "b.csv", (3_000_100, 3_000_100))
    (landing / "a.csv").write_text(text_a)
    os.utime(landing / "a.csv", (3_000_200, 3_000_200))
    run()
    rows = J.read_csv_ingest(spark, str(tmp_path / "out")).collect()
    assert sorted((r["file_name"], r["line_no"]) for r in rows) == [("a.csv", 2), ("a.csv", 3)]
    rejects = J.read_csv_rejects(spark, str(tmp_path / "out")).collect()
    assert [(r["file_name"], r["line_no"], r["reason"]) for r in rejects] == \
        [("b.csv", 2, "bad_response_time")]
    assert capture_csv.PACKET_ROW_SCHEMA.fieldNames() == \
        J.read_csv_ingest(spark, str(tmp_path / "out")).columns


def test_stream_tables_stay_bounded_and_current(spark, tmp_path):
    """Many batches, some run twice, against plain dicts."""
    from gridsentry.streaming import snapshots as S

    view, keyed = str(tmp_path / "view"), str(tmp_path / "keyed")
    schema = T.StructType.fromDDL("k long, v long")
    merge_every, S.MERGE_EVERY = S.MERGE_EVERY, 3
    newest: dict[int, int] = {}
    try:
        for b in range(14):
            rows = [(k, b) for k in range(b % 4)]
            newest.update(rows)
            for _ in range(1 + (b % 3 == 2)):
                df = spark.createDataFrame(rows, schema).coalesce(1)
                S.write_snapshot(df, view, b)
                S.write_updates(df, keyed, b, ["k"])
            assert sorted(map(tuple, S.latest_snapshot(spark, view, schema).collect())) == rows
            assert sorted(map(tuple, S.read_snapshot(spark, view, b, schema).collect())) == rows
            assert dict(map(tuple, S.latest_per_key(spark, keyed, schema, ["k"]).collect())) == newest
    finally:
        S.MERGE_EVERY = merge_every
    assert len(list((tmp_path / "view").iterdir())) == S.SNAPSHOTS
    assert len(list((tmp_path / "keyed" / "updates").iterdir())) == 6
    assert len(list((tmp_path / "keyed" / "merged").iterdir())) == 2


def test_seen_rows_are_kept_as_intervals(spark, tmp_path):
    from gridsentry.streaming import seen, snapshots as S

    table, known = str(tmp_path / "seen"), set()
    batches = [[1, 2, 3, 3, 7], [4, 5, 7, 1], [6, seen.STRETCH, seen.STRETCH - 1], [100, 2, 6], [8, 9, 100]]
    for b, values in enumerate(batches):
        for _ in range(2):  # the second time as after a restart
            got = [r.seq for r in seen.pass_once(spark.createDataFrame([(v,) for v in values], "seq long"), table, b).collect()]
            assert sorted(got) == sorted(set(values) - known)
        known |= set(values)
    kept = S.latest_per_key(spark, table, T.StructType.fromDDL(seen.SEEN), ["stretch"]).collect()
    assert {r.stretch: [tuple(x) for x in r.seen] for r in kept} == {
        0: [(1, 9), (100, 100), (seen.STRETCH - 1, seen.STRETCH - 1)], 1: [(seen.STRETCH, seen.STRETCH)]}
