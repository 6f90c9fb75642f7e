"""One packet CSV export of any size, read by many tasks.

A quoted cell may hold line breaks, so where a record starts depends on every quote
before it.  Each split of the file therefore first reports how many quotes it holds
and how many records would start in it, inside and outside a quoted cell.  Running
totals over these reports (one row per split) tell every split in which state and
with which record number it begins.  A second scan assembles the records; only those
that cross a border between splits are brought together by a shuffle.

An export may also be a folder of part files, as Spark writes it.  Read in the order of
their names, they are the lines of one file, and only the first begins with the header.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from gridsentry.session import cut_lineage
from gridsentry.sources.capture_csv import BYTE_ORDER_MARK, NULL_TOKENS

# Header name -> column and type, in the order of the result.
EXPORT_COLUMNS = {
    "Time": ("capture_time", T.DoubleType()), "Source": ("source", T.StringType()),
    "Destination": ("destination", T.StringType()), "Protocol": ("protocol", T.StringType()),
    "Length": ("length", T.IntegerType()), "Info": ("info", T.StringType()), "Flags": ("flags", T.StringType()),
    "response_time": ("response_time", T.DoubleType()), "is_anomaly": ("is_anomaly", T.IntegerType()),
}
EXPORT_SCHEMA = T.StructType([T.StructField("position", T.LongType()),
                              *[T.StructField(*column) for column in EXPORT_COLUMNS.values()]])


class _Lines:
    """Consecutive lines of one split, with the quotes before and in each."""

    def __init__(self, texts: pa.StringArray):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        before = np.concatenate([[0], np.cumsum(data[offsets[0]:offsets[-1]] == ord('"'))])[offsets - offsets[0]]
        self.texts, self.total = texts, int(before[-1])
        self.before, self.odd = before[:-1], np.diff(before) % 2 == 1
        size = np.diff(offsets)
        self.blank = size == 0
        one = np.flatnonzero(size == 1)
        self.blank[one] = data[offsets[one]] == ord("\r")


def _by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, _Lines]]:
    """The lines of every batch, cut where another split begins, with the other
    columns of their first row."""
    for batch in batches:
        at = batch.column("at").to_numpy()
        file = batch.column("file").dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero((at[1:] != at[:-1]) | (file[1:] != file[:-1])) + 1
        for low, high in zip([0, *cuts], [*cuts, len(batch)]):
            if high > low:
                first = batch.slice(low, 1).drop_columns("value").to_pylist()[0]
                yield first, _Lines(batch.column("value").slice(low, high - low))


def _report(batches):
    """Per split: its quotes, the records that start in it if it begins outside
    (``even``) or inside (``odd``) a quoted cell, and the first record of the file."""
    key, state = None, None

    def row():
        return pa.RecordBatch.from_pylist([{"file": key[0], "at": key[1], **state}], schema=pa.schema(
            [("file", pa.string()), ("at", pa.int64()), ("quotes", pa.int64()), ("even", pa.int64()),
             ("odd", pa.int64()), ("header", pa.string())]))

    open_header = False
    for first, lines in _by_split(batches):
        if key != (first["file"], first["at"]):
            if key:
                yield row()
            key = (first["file"], first["at"])
            state = {"quotes": 0, "even": 0, "odd": 0, "header": None}
            open_header = key[1] == 0
        inside = (lines.before + state["quotes"]) % 2 == 1
        state["even"] += int((~inside & ~lines.blank).sum())
        state["odd"] += int((inside & ~lines.blank).sum())
        for i in range(len(inside) if open_header else 0):
            if state["header"] is None and lines.blank[i]:
                continue
            text = lines.texts[i].as_py()
            state["header"] = text if state["header"] is None else f"{state['header']}\n{text}"
            if inside[i] == lines.odd[i]:
                open_header = False
                break
        state["quotes"] += lines.total
    if key:
        yield row()


def _records(crossing: bool):
    """Assemble records: those within one split, or the pieces of those that cross
    into another (``piece`` is then the number of the split)."""

    def run(batches):
        key, split, quotes, number, held = None, 0, 0, 0, []

        def made(positions, texts, pieces):
            return pa.RecordBatch.from_arrays([pa.array(positions, pa.int64()), texts, pa.array(pieces, pa.int64())],
                                              names=["position", "text", "piece"])

        def piece():
            return made([number - 1], pa.array(["\n".join(held)]), [split])

        begun_here = False
        for first, lines in _by_split(batches):
            if key != (first["file"], first["at"]):
                if held and crossing:
                    yield piece()
                key, held, begun_here = (first["file"], first["at"]), [], False
                split, quotes, number = first["split"], int(first["inside"]), first["number"]
            inside = (lines.before + quotes) % 2 == 1
            starts = ~inside & ~lines.blank
            numbers = number - 1 + np.cumsum(starts)
            alone = starts & ~lines.odd
            if not crossing and alone.any():
                yield made(numbers[alone], lines.texts.filter(pa.array(alone)), pa.nulls(int(alone.sum())))
            positions, texts = [], []
            for i in np.flatnonzero(inside | (starts & lines.odd)):
                begun_here = begun_here or bool(starts[i])
                held.append(lines.texts[i].as_py())
                if inside[i] and lines.odd[i]:
                    if begun_here != crossing:
                        positions.append(numbers[i])
                        texts.append("\n".join(held))
                    held, begun_here = [], False
            if positions:
                yield made(positions, pa.array(texts), [split if crossing else None] * len(texts))
            quotes += lines.total
            number += int(starts.sum())
        if held and crossing:
            yield piece()

    return run


def csv_records(lines: DataFrame) -> tuple[DataFrame, str | None]:
    """The records of one export as ``position`` (from 0, the header) and ``text``, and
    the header's text (null without any record).

    ``lines`` holds the lines in order as ``file``, ``at`` (start of the split) and
    ``value``.  Blank lines between records are passed over.
    """
    kind = "file string, at long, quotes long, even long, odd long, header string"
    reports = cut_lineage(lines.mapInArrow(_report, kind))
    # One row per split of the export, eight or so for a gigabyte.
    in_order = Window.orderBy("file", "at")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2
    splits = (reports.withColumn("split", F.row_number().over(in_order)).withColumn("inside", inside)
              .withColumn("starts", F.when(F.col("inside") == 1, F.col("odd")).otherwise(F.col("even")))
              .withColumn("number", F.coalesce(F.sum("starts").over(before), F.lit(0)))
              .withColumn("open", (F.col("inside") + F.col("quotes")) % 2 == 1))
    header = reports.filter("header is not null").orderBy("file").select("header").first()
    schema = "position long, text string, piece long"

    def scan(chosen, crossing):
        state = F.broadcast(chosen.select("file", "at", "split", "inside", "number"))
        return lines.join(state, ["file", "at"]).mapInArrow(_records(crossing), schema)

    records = scan(splits, False).drop("piece")
    crossed = splits.filter("inside = 1 or open")
    if not crossed.isEmpty():
        pieces = F.array_sort(F.collect_list(F.struct("piece", "text")))
        records = records.union(scan(crossed, True).groupBy("position").agg(
            F.array_join(F.transform(pieces, lambda x: x["text"]), "\n").alias("text")))
    return records, header and header.header


def _cell(name: str, kind: T.DataType) -> Column:
    value = F.col("cells").getField(name)
    return F.when(~value.isin(*NULL_TOKENS), value).try_cast(kind)


def read_packet_csv(spark: SparkSession, path: str) -> DataFrame:
    """The packets of the CSV export at ``path``, numbered from 0 in file order.  The
    export is one file, or a folder of part files that follow each other by name.

    Columns are matched by header name; those that the header lacks are null, others
    are left out.  Cells that are empty or say that a value is missing (``NA``,
    ``null``, ``NaN`` and the like) are null, also quoted ones, and so is a number
    that can't be read.  All other text is kept as it is, line breaks included.  A
    missing or empty file gives no rows.
    """
    try:
        lines = (spark.read.option("lineSep", "\n").text(path)
                 .select(F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_block_start").alias("at"), "value"))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], EXPORT_SCHEMA)
        raise
    records, header = csv_records(lines)
    if header is None:
        return spark.createDataFrame([], EXPORT_SCHEMA)
    options = {"quote": '"', "escape": '"', "multiLine": "true", "maxColumns": "20480"}

    def cells(text, names):
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        return F.from_csv(F.regexp_replace(text, r"\r\z", ""), schema.simpleString(), options)

    text = F.lit(header.removeprefix(BYTE_ORDER_MARK))
    width = header.count(",") + 1
    listed = spark.range(1).select(cells(text, [f"_{i}" for i in range(width)]).alias("x")).first().x
    # A column that is named twice is read from its first place.
    names = [n if n in EXPORT_COLUMNS and n not in listed[:i] else f"_{i}" for i, n in enumerate(listed)]
    made = [(_cell(name, kind) if name in names else F.lit(None).cast(kind)).alias(column)
            for name, (column, kind) in EXPORT_COLUMNS.items()]
    return (records.filter("position > 0").withColumn("cells", cells(F.col("text"), names))
            .select((F.col("position") - 1).alias("position"), *made))
