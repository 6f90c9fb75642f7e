"""Readers for the telemetry tables stored as Parquet.

Each reader returns a lazy DataFrame; Catalyst prunes columns and pushes
filters into the Parquet scan, so operators only pay for what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PACKET_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("capture_time", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("flags", T.StringType()),
    T.StructField("length", T.IntegerType()),
    T.StructField("info", T.StringType()),
    T.StructField("response_time", T.DoubleType()),
    T.StructField("is_anomaly", T.IntegerType()),
    T.StructField("confidence_score", T.IntegerType()),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("detail", T.StringType()),
])

SENSOR_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("event", EVENT_SCHEMA),
    T.StructField("correlation_id", T.StringType()),
])

THREAT_BASE_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("base", T.DoubleType()),
    T.StructField("source", T.StringType()),
])

CAPTURE_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

SITE_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("escalated_status", T.StringType()),
    T.StructField("rated_load", T.IntegerType()),
    T.StructField("zone", T.StringType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("tap_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("installed_at", T.TimestampType()),
])

SCHEMAS = {
    "packets": PACKET_SCHEMA,
    "sensor_logs": SENSOR_LOG_SCHEMA,
    "threat_base": THREAT_BASE_SCHEMA,
    "capture_lines": CAPTURE_LINE_SCHEMA,
    "sites": SITE_SCHEMA,
    "feeds": FEED_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "packets")


def sensor_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_logs")


def threat_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "threat_base")


def capture_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "capture_lines")


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites")


def feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feeds")
