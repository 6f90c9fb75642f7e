"""Streaming inputs: packet and log tables landing as Parquet files, and
packet CSV exports landing as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.sources.tables import PACKET_SCHEMA, SENSOR_LOG_SCHEMA


def _reader(spark: SparkSession, max_files_per_trigger: int | None):
    r = spark.readStream
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r


def packet_stream(spark: SparkSession, path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Packets from Parquet files as they land under ``path`` (each file read once)."""
    return _reader(spark, max_files_per_trigger).schema(PACKET_SCHEMA).parquet(path)


def log_stream(spark: SparkSession, path: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Sensor, SCADA and network logs from Parquet files as they land."""
    return _reader(spark, max_files_per_trigger).schema(SENSOR_LOG_SCHEMA).parquet(path)


def csv_export_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      name: str = "_metadata.file_name") -> DataFrame:
    """Packet CSV export files as they land: ``file_name, value`` (whole text).

    A file is one record so its header travels with its lines; the file
    source remembers every file it has read and never reads it again.  ``name``
    is the column that names an export, such as a folder column where exports
    land in folders ``file_name=...``.
    """
    return (_reader(spark, max_files_per_trigger).format("text").option("wholetext", True)
            .load(path).select(F.col(name).cast("string").alias("file_name"), "value"))
