"""Batch jobs that write tables: alerts, log table, edges, packet ingest.

Each job takes an explicit output folder; the ``(spark, data_dir)`` forms
write under a fresh folder in the shared working folder and return the
written table read back, so the result is what downstream readers see.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from gridsentry.functions import columns as C
from gridsentry.operators import alerts, correlation
from gridsentry.operators.retention import distinct_rows
from gridsentry.operators.tables_io import merge_by_key, write_table
from gridsentry.session import new_work_dir
from gridsentry.sources import capture_csv, tables

ALERT_TABLE_SQL = """
SELECT seq, capture_time AS id, 'critical' AS type,
       'Anomalous TCP traffic detected from ' || coalesce(source, 'N/A') || ' to '
       || coalesce(destination, 'N/A') AS message,
       confidence_score AS confidence, ts, protocol, feed_id
FROM (SELECT DISTINCT ON (seq) * FROM packets)
WHERE coalesce(is_anomaly = 1, false) AND coalesce(confidence_score >= 75, false)
"""


def alert_table(packets: DataFrame, threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Admitted critical alerts, one per distinct anomalous packet, with feed."""
    derived = alerts.derive_alerts(packets, keep=["feed_id"])
    return distinct_rows(alerts.admit_alerts(derived, threshold))


def write_alerts(packets: DataFrame, out_path: str,
                 threshold: int = C.DEFAULT_THRESHOLD) -> None:
    write_table(alert_table(packets, threshold), out_path, sort_by="seq")


def alert_generation(spark: SparkSession, data_dir: str, out_path: str | None = None,
                     threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    out = out_path or new_work_dir(spark, "alerts")
    write_alerts(tables.packets(spark, data_dir), out, threshold)
    return spark.read.parquet(out)


def sensor_log_ingest(spark: SparkSession, data_dir: str,
                      out_path: str | None = None) -> DataFrame:
    """Write the deduplicated log table (lane, abnormal flag) and read it back."""
    out = out_path or new_work_dir(spark, "log-table")
    write_table(correlation.log_table(tables.sensor_logs(spark, data_dir)), out, sort_by="seq")
    return spark.read.parquet(out)


def log_correlation_job(spark: SparkSession, data_dir: str,
                        out_path: str | None = None) -> DataFrame:
    """Write next-log edges over all history and read the edge table back."""
    out = out_path or new_work_dir(spark, "log-edges")
    edges = correlation.correlation_edges(tables.sensor_logs(spark, data_dir), last=None)
    write_table(edges, out, sort_by="from_seq")
    return spark.read.parquet(out)


PACKET_COLUMNS = [f.name for f in tables.PACKET_SCHEMA.fields]


def packet_table_merge(spark: SparkSession, data_dir: str,
                       table_path: str | None = None) -> DataFrame:
    """Merge the delivered packets into a packet table keyed by ``seq``.

    A second merge of the same deliveries is a no-op; the table is returned
    as read back.
    """
    out = table_path or new_work_dir(spark, "packet-table")
    deliveries = tables.packets(spark, data_dir).select(*PACKET_COLUMNS)
    merge_by_key(deliveries, out, key="seq")
    return spark.read.parquet(out).select(*PACKET_COLUMNS)


def ingest_capture_lines(lines: DataFrame, out_path: str, rejects_path: str) -> None:
    """Parse export lines once; write typed packet rows and quarantined lines."""
    checked = capture_csv.check_capture_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    rows, rejects = capture_csv.split_checked(checked)
    write_table(rows, out_path, sort_by="file_name")
    write_table(rejects, rejects_path)
    checked.unpersist()


def packet_csv_ingest(spark: SparkSession, data_dir: str,
                      out_path: str | None = None) -> DataFrame:
    """Parse the raw export lines into the typed packet table; rejected lines
    go to a quarantine table beside it."""
    base = out_path or new_work_dir(spark, "csv-ingest")
    lines = capture_csv.read_capture_lines(spark, tables.table_path(data_dir, "capture_lines"))
    ingest_capture_lines(lines, f"{base}/packets", f"{base}/rejected")
    return spark.read.schema(capture_csv.PACKET_ROW_SCHEMA).parquet(f"{base}/packets")


def quarantine(spark: SparkSession, ingest_dir: str) -> DataFrame:
    """Rejected lines of a packet CSV ingest run, with file, line and reason."""
    return spark.read.schema(capture_csv.REJECT_SCHEMA).parquet(f"{ingest_dir}/rejected")

