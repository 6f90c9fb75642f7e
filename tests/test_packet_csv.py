"""Reading one CSV export in many splits, against Python's csv module."""

from __future__ import annotations

import csv
import io
import random

import pytest

from gridsentry.sources.capture_csv import NULL_TOKENS
from gridsentry.sources.packet_csv import EXPORT_SCHEMA, read_packet_csv

HEADER = ["Time", "Source", "Destination", "Protocol", "Length", "Info", "Flags", "response_time", "is_anomaly"]


def _expected(text: str) -> list[tuple]:
    rows = list(csv.reader(io.StringIO(text, newline="")))
    rows = [r for r in rows if r]
    out = []
    for i, row in enumerate(rows[1:]):
        cell = {k: None if v in NULL_TOKENS else v for k, v in zip(rows[0], row)}
        numbers = {"Time": float, "response_time": float, "Length": int, "is_anomaly": int}
        out.append((i, *[cell.get(k) if k not in numbers or cell.get(k) is None else numbers[k](cell[k])
                         for k in HEADER]))
    return out


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    yield lambda size: (spark.conf.set("spark.sql.files.maxPartitionBytes", size),
                        spark.conf.set("spark.sql.files.openCostInBytes", 0))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("split", [61, 700, 1 << 20])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_that_span_lines_are_whole_at_any_split(spark, tmp_path, small_splits, split, end):
    # Made-up cells: quotes, commas, line breaks, padding and long payloads.
    rng = random.Random(split)
    odd = ["", "NA", "null", " 10.0.0.1 ", "a,b", 'say "hi"', '"', "two\nlines", "\n", "\n\n", "x\r\ny", "é漢🙂",
           "a\\b", "#c", "line, \"with\"\nall\n", "p" * 300, "q\n" * 90]
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator=end)
    order = rng.sample(HEADER, len(HEADER))
    writer.writerow(order)
    for i in range(150):
        row = {k: rng.choice(odd) for k in HEADER}
        row |= {"Time": i / 4, "Length": rng.choice([i, ""]), "response_time": rng.choice(["Infinity", "NaN", "-0.5"]),
                "is_anomaly": rng.choice([0, 1, "NA"])}
        writer.writerow([row[k] for k in order])
    path = tmp_path / "export.csv"
    path.write_bytes(out.getvalue().encode())
    small_splits(split)
    found = read_packet_csv(spark, str(path))
    assert found.schema == EXPORT_SCHEMA
    got = sorted(tuple(r) for r in found.collect())
    assert got == _expected(out.getvalue())


def test_missing_empty_and_partial_files(spark, tmp_path):
    path = tmp_path / "export.csv"
    assert read_packet_csv(spark, str(path)).schema == EXPORT_SCHEMA
    assert read_packet_csv(spark, str(path)).count() == 0
    for text in ("", "\n", "Source,Time\n"):
        path.write_text(text)
        assert read_packet_csv(spark, str(path)).count() == 0
    path.write_text('﻿Source,Other,Time,Source\nplc,x,12ms,hmi\n\n"N/A",y\n')
    got = [(r.position, r.source, r.capture_time, r.info) for r in read_packet_csv(spark, str(path)).collect()]
    assert got == [(0, "plc", None, None), (1, None, None, None)]


@pytest.mark.parametrize("split", [61, 1 << 20])
def test_part_files_are_read_as_one_export(spark, tmp_path, small_splits, split):
    # Made-up cells; the parts are cut at line ends, also inside a quoted cell.
    text = "Source,Time,Info\n" + "".join(f'plc-{i},{i}.5,"first ""{i}""\n\nlast"\n' for i in range(40))
    lines = text.splitlines(keepends=True)
    for part in range(0, len(lines), 9):
        (tmp_path / f"part-{part // 9:05d}.txt").write_text("".join(lines[part:part + 9]))
    small_splits(split)
    got = sorted((r.position, r.source, r.capture_time, r.info) for r in read_packet_csv(spark, str(tmp_path)).collect())
    assert got == [(i, f"plc-{i}", i + 0.5, f'first "{i}"\n\nlast') for i in range(40)]
