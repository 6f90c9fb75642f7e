"""Packet CSV exports: parse raw lines into typed packet rows.

Exports arrive as text lines ``(file_name, line_no, text)``.  Line 1 of each
file is its header; columns are matched by name because their order varies
between exporters.  Parsing is done with Spark SQL string functions only:

* a CSV field tokenizer (RFC 4180 quoting) as one regular expression, with a
  check that the tokens re-assemble the whole line, so broken quoting is
  caught instead of silently mis-split;
* null tokens, number formats and label formats validated per cell;
* every data line either becomes one typed row or one quarantined line with
  the reason it failed.

Lines read from a file carry its header with them.  In a table of lines the
header is joined by file name; the header table has one row per file and is
broadcast when its size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from gridsentry.operators.joins import small_side
from gridsentry.sources.tables import CAPTURE_LINE_SCHEMA

# Cell values that mean "missing".
NULL_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "NaN", "None")

# Export header name -> packet column.
HEADER_COLUMNS = {
    "Time": "capture_time",
    "Source": "source",
    "Destination": "destination",
    "Protocol": "protocol",
    "Flags": "flags",
    "response_time": "response_time",
    "is_anomaly": "is_anomaly",
}

# One CSV field with its leading separator: a quoted field ("" escapes a
# quote) or an unquoted run without separators or quotes.  Lines are matched
# with a separator put in front, so every field, even an empty first one,
# starts with a comma and no match is empty.
# The possessive quantifiers keep the matcher from recursing once per character.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*)'
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
BYTE_ORDER_MARK = "\ufeff"

PACKET_ROW_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("capture_time", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("flags", T.StringType()),
    T.StructField("response_time", T.DoubleType()),
    T.StructField("is_anomaly", T.IntegerType()),
])

REJECT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def _clean_text(text: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return; drop a byte-order mark on line 1."""
    t = F.regexp_replace(text, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(t, "^" + BYTE_ORDER_MARK, "")).otherwise(t)


def split_csv(text: Column) -> tuple[Column, Column]:
    """(fields, well_formed): the unquoted fields of a CSV line, and whether
    the tokens cover the line exactly."""
    line = F.concat(F.lit(","), text)
    raw = F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 0)
    vals = F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)
    covered = F.length(F.array_join(raw, "")) == F.length(line)
    fields = F.transform(vals, _unquote)
    return fields, covered


def header_fields(text: str) -> Column:
    """The column names in the text of a file's first line."""
    return split_csv(_clean_text(F.col(text), F.lit(1)))[0]


def _unquote(f: Column) -> Column:
    """Strip the enclosing quotes of a quoted field and undouble inner quotes."""
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(F.substring(f, 2, 1 << 30), r'"\z', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(f)


def _cell(fields: str, header: str, name: str) -> Column:
    idx = F.array_position(F.col(header), F.lit(name))
    v = F.when(idx > 0, F.try_element_at(F.col(fields), idx.cast("int")))
    return F.when(v.isin(*NULL_TOKENS), F.lit(None)).otherwise(v)


def check_capture_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank data line with its typed-to-be cells and ``reason``
    (null when the line is accepted).

    ``lines`` has ``file_name, line_no, text``, and ``header`` (the text of line 1)
    where files may share a name.  Blank lines and headers give nothing;
    header-only files give no rows.
    """
    own = ([split_csv(_clean_text(F.col("header"), F.lit(1)))[0].alias("_header")]
           if "header" in lines.columns else [])
    x = lines.select("file_name", "line_no",
                     _clean_text(F.col("text"), F.col("line_no")).alias("text"), *own)
    fields, ok = split_csv(F.col("text"))
    x = x.withColumn("_fields", fields).withColumn("_ok", ok)
    joined = x.filter((F.col("line_no") > 1) & (F.col("text") != ""))
    if not own:
        headers = (x.filter(F.col("line_no") == 1)
                   .select("file_name", F.col("_fields").alias("_header")))
        joined = joined.join(small_side(headers), "file_name", "left")

    vals = {col: _cell("_fields", "_header", name) for name, col in HEADER_COLUMNS.items()}
    t, rt, lab = vals["capture_time"], vals["response_time"], vals["is_anomaly"]
    reason = (F.when(F.col("_header").isNull(), F.lit("missing_header"))
              .when(~F.col("_ok"), F.lit("bad_quoting"))
              .when(F.size("_fields") != F.size("_header"), F.lit("field_count"))
              .when(t.isNotNull() & ~t.rlike(DECIMAL_PATTERN), F.lit("bad_time"))
              .when(rt.isNotNull() & ~rt.rlike(DECIMAL_PATTERN), F.lit("bad_response_time"))
              .when(lab.isNotNull() & (~lab.rlike(INTEGER_PATTERN) | lab.try_cast("int").isNull()),
                    F.lit("bad_is_anomaly")))
    return joined.select("file_name", "line_no", "text",
                         *[v.alias(c) for c, v in vals.items()], reason.alias("reason"))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(packet rows, rejected lines) of checked export lines."""
    rows = checked.filter(F.col("reason").isNull()).select(
        "file_name", "line_no",
        F.col("capture_time").try_cast("double").alias("capture_time"),
        "source", "destination", "protocol", "flags",
        F.col("response_time").try_cast("double").alias("response_time"),
        F.col("is_anomaly").try_cast("int").alias("is_anomaly"))
    rejects = checked.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "text", "reason")
    return rows, rejects


def parse_capture_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split export lines into (packet rows, rejected lines)."""
    return split_checked(check_capture_lines(lines))


def read_capture_lines(spark: SparkSession, path: str) -> DataFrame:
    """The export-line table at ``path``; an absent table reads as empty."""
    try:
        return spark.read.parquet(path).select("file_name", "line_no", "received_at", "text")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], CAPTURE_LINE_SCHEMA)
        raise


def packet_csv_scan(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """Read headered packet CSV export files under ``path`` into packet rows.

    Each file is read whole so that its own header names its columns
    (exports differ in column order); lines are numbered from 1.
    """
    try:
        files = (spark.read.format("text").option("wholetext", True).load(path)
                 .select(F.col("_metadata.file_name").alias("file_name"), "value"))
    except AnalysisException as exc:
        if missing_ok and ("PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)):
            return spark.createDataFrame([], PACKET_ROW_SCHEMA)
        raise
    rows, _ = parse_capture_lines(file_lines(files))
    return rows


def file_lines(files: DataFrame) -> DataFrame:
    """``file_name, value`` (whole file text) -> ``file_name, line_no, text`` and
    the file's ``header`` line."""
    lines = files.select("file_name", F.split("value", "\n").alias("_lines"))
    return (lines.select("file_name", F.try_element_at("_lines", F.lit(1)).alias("header"),
                         F.posexplode("_lines").alias("_p", "text"))
            .select("file_name", (F.col("_p") + 1).cast("long").alias("line_no"), "text", "header"))
