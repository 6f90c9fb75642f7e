"""Table-writing jobs: alert table, log table, edges, keyed merge, CSV ingest."""

from __future__ import annotations

import csv
import io
import os
import re
import tempfile

import pyarrow.parquet as pq

from gridsentry.plans import jobs, logs
from gridsentry.sources import capture_csv
from tests.compare import assert_same, spark_rows
from tests.conftest import duck


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="gridsentry-job-"), name)


def test_alert_generation_writes_table(spark, sf001):
    out = jobs.alert_generation(spark, sf001, out_path=_fresh("alerts"))
    assert_same(out, duck(sf001), jobs.ALERT_TABLE_SQL)


def test_sensor_log_ingest_writes_table(spark, odd_dir):
    out = jobs.sensor_log_ingest(spark, odd_dir, out_path=_fresh("logs"))
    assert_same(out, duck(odd_dir), logs.SENSOR_LOG_TABLE_SQL)


def test_log_correlation_job_writes_edges(spark, odd_dir):
    out = jobs.log_correlation_job(spark, odd_dir, out_path=_fresh("edges"))
    assert_same(out, duck(odd_dir), logs.LOG_CORRELATION_EDGES_SQL)


def test_packet_merge_is_idempotent_and_order_free(spark, odd_dir):
    from gridsentry.operators.tables_io import merge_by_key
    from gridsentry.sources import tables

    packets = tables.packets(spark, odd_dir).select(*jobs.PACKET_COLUMNS)
    cut = packets.approxQuantile("seq", [0.4, 0.7], 0.0)
    early = packets.filter(packets.seq <= cut[1])
    late = packets.filter(packets.seq >= cut[0])
    a, b = _fresh("a"), _fresh("b")
    merge_by_key(early, a)
    merge_by_key(late, a)
    merge_by_key(late, a)
    merge_by_key(packets, b)
    merge_by_key(early, b)
    ra = spark.read.parquet(a)
    rb = spark.read.parquet(b)
    assert ra.count() == packets.select("seq").distinct().count()
    assert sorted(spark_rows(ra.select(*jobs.PACKET_COLUMNS))) == sorted(
        spark_rows(rb.select(*jobs.PACKET_COLUMNS)))


NULLS = set(capture_csv.NULL_TOKENS)
DEC = re.compile(capture_csv.DECIMAL_PATTERN)
INT = re.compile(capture_csv.INTEGER_PATTERN)


def _csv_module_parse(lines):
    """Line-by-line parser built on Python's csv module."""
    by_file = {}
    for f, n, text in lines:
        by_file.setdefault(f, []).append((n, text))
    out = []
    for f, rows in by_file.items():
        rows.sort()
        header = None
        for n, text in rows:
            t = text[:-1] if text.endswith("\r") else text
            if n == 1:
                t = t.lstrip("﻿") if t.startswith("﻿") else t
                header = next(csv.reader(io.StringIO(t)))
                continue
            if t == "":
                continue
            if '"' in t and not _strict_ok(t):
                continue
            vals = next(csv.reader(io.StringIO(t)))
            if header is None or len(vals) != len(header):
                continue
            cell = {}
            for name, col in capture_csv.HEADER_COLUMNS.items():
                v = vals[header.index(name)] if name in header else None
                cell[col] = None if v in NULLS else v
            if cell["capture_time"] is not None and not DEC.match(cell["capture_time"]):
                continue
            if cell["response_time"] is not None and not DEC.match(cell["response_time"]):
                continue
            if cell["is_anomaly"] is not None and not INT.match(cell["is_anomaly"]):
                continue
            out.append((f, n,
                        None if cell["capture_time"] is None else float(cell["capture_time"]),
                        cell["source"], cell["destination"], cell["protocol"], cell["flags"],
                        None if cell["response_time"] is None else float(cell["response_time"]),
                        None if cell["is_anomaly"] is None else int(cell["is_anomaly"])))
    return out


def _strict_ok(t: str) -> bool:
    """RFC 4180 shape: quotes only around whole fields, doubled inside."""
    return re.fullmatch(r'(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*', t) is not None


def test_packet_csv_ingest_matches_csv_module_parser(spark, sf001):
    base = _fresh("ingest")
    out = jobs.packet_csv_ingest(spark, sf001, out_path=base)
    rejected = jobs.quarantine(spark, base)
    counts = duck(sf001).sql(
        "SELECT count(*) FILTER (WHERE line_no > 1 AND regexp_replace(text, '\r$', '') <> ''),"
        " count(*) FROM capture_lines").fetchall()[0]
    assert out.count() + rejected.count() == counts[0]
    assert rejected.filter("reason IS NULL OR file_name IS NULL OR line_no IS NULL").count() == 0
    lines = pq.read_table(os.path.join(sf001, "capture_lines.parquet")).to_pylist()
    expected = _csv_module_parse([(r["file_name"], r["line_no"], r["text"]) for r in lines])
    got = spark_rows(out)
    assert sorted(got, key=_line_key) == sorted(expected, key=_line_key)


def _line_key(row):
    return row[0], row[1]


def test_packet_csv_ingest_quarantines_and_handles_absent_input(spark, tmp_path):
    # Made-up export lines for the test, including broken ones.
    rows = [
        ("a.csv", 1, "﻿Time,Source,Destination,Protocol,Flags,response_time,is_anomaly\r"),
        ("a.csv", 2, '1.5,10.0.0.1,10.0.0.2,TCP,"PSH,ACK",0.25,1\r'),
        ("a.csv", 3, "Time,Source,Destination,Protocol,Flags,response_time,is_anomaly\r"),
        ("a.csv", 4, "\r"),
        ("a.csv", 5, "# comment\r"),
        ("a.csv", 6, "2,NA,,MODBUS,READ,12ms,0\r"),
        ("a.csv", 7, '3,"x""y",d,TCP,SYN,N/A,yes\r'),
        ("b.csv", 1, "Protocol,Time,response_time,Source,Destination,Flags"),
        ("b.csv", 2, "DNP3,-1e-3,.5,s, d ,OPERATE"),
        ("c.csv", 1, "Time,Source"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, text string")
    good, bad = capture_csv.parse_capture_lines(lines)
    got = sorted(spark_rows(good))
    assert got == [("a.csv", 2, 1.5, "10.0.0.1", "10.0.0.2", "TCP", "PSH,ACK", 0.25, 1),
                   ("b.csv", 2, -1e-3, "s", " d ", "DNP3", "OPERATE", 0.5, None)]
    reasons = dict(((r[0], r[1]), r[3]) for r in spark_rows(bad))
    assert reasons == {("a.csv", 3): "bad_time", ("a.csv", 5): "field_count",
                       ("a.csv", 6): "bad_response_time", ("a.csv", 7): "bad_is_anomaly"}
    empty = capture_csv.read_capture_lines(spark, str(tmp_path / "absent"))
    good, bad = capture_csv.parse_capture_lines(empty)
    assert good.schema == capture_csv.PACKET_ROW_SCHEMA and good.count() == 0


def test_packet_csv_scan_files(spark, tmp_path):
    # Made-up export files with different column orders and a header-only file.
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a.csv").write_text(
        "Time,Source,Destination,Protocol,Flags,response_time,is_anomaly\n"
        '0.5,10.0.0.1,10.0.0.9,MODBUS,"READ,COILS",0.02,1\n'
        "bad,row\n")
    (folder / "b.csv").write_text(
        "Flags,Protocol,Time,response_time,Destination,Source\r\n"
        "SYN,TCP,1.25,NA,10.0.0.8,10.0.0.2\r\n")
    (folder / "c.csv").write_text("Time,Source\n")
    rows = capture_csv.packet_csv_scan(spark, str(folder)).collect()
    got = sorted(tuple(r) for r in rows)
    assert got == [("a.csv", 2, 0.5, "10.0.0.1", "10.0.0.9", "MODBUS", "READ,COILS", 0.02, 1),
                   ("b.csv", 2, 1.25, "10.0.0.2", "10.0.0.8", "TCP", "SYN", None, None)]
    missing = capture_csv.packet_csv_scan(spark, str(tmp_path / "none"), missing_ok=True)
    assert missing.count() == 0 and missing.schema == capture_csv.PACKET_ROW_SCHEMA


def test_packet_table_merge_rerun_changes_nothing(spark, sf0001):
    path = _fresh("packets-table")
    first = sorted(spark_rows(jobs.packet_table_merge(spark, sf0001, table_path=path)))
    second = sorted(spark_rows(jobs.packet_table_merge(spark, sf0001, table_path=path)))
    assert first == second
    assert len(first) == duck(sf0001).sql(
        "SELECT count(DISTINCT seq) FROM packets").fetchall()[0][0]


def test_exports_that_share_a_file_name_keep_their_own_header(spark, tmp_path):
    for day, text in (("mon", "Source,Protocol\nplc,TCP"), ("tue", "Protocol,Source\nUDP,hmi")):
        (tmp_path / day).mkdir()
        (tmp_path / day / "export.csv").write_text(text)
    rows = capture_csv.packet_csv_scan(spark, str(tmp_path / "*"))
    assert sorted((r.source, r.protocol) for r in rows.collect()) == [("hmi", "UDP"), ("plc", "TCP")]
