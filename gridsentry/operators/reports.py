"""Reports that operators receive: per site and day, and per capture file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.functions import columns as C
from gridsentry.operators.corroboration import with_site
from gridsentry.operators.joins import small_side
from gridsentry.operators.retention import distinct_rows
from gridsentry.operators.status import ESCALATE_ABOVE, NORMAL
from gridsentry.sources import capture_csv

DAILY_REPORT = ("site_id bigint, day date, name string, packets bigint, anomalous bigint, alerts bigint, "
                "mean_response_ms double, logs bigint, abnormal_logs bigint, mean_base double, status string")


def utc_day(ts: str | Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(C.col(ts)) / 86_400_000_000).cast("int"))


def site_daily_report(sites: DataFrame, feeds: DataFrame, packets: DataFrame, logs: DataFrame, threat_base: DataFrame,
                      threshold: int = C.DEFAULT_THRESHOLD, escalate_above: int = ESCALATE_ABOVE) -> DataFrame:
    """One row per site and UTC day with any packet, log or threat reading.

    Packets belong to the site of their feed; what leads to no known site is left out.
    Means pass over values that are null, NaN or infinite.
    """
    traffic = with_site(distinct_rows(packets.select("seq", "feed_id", "ts", "is_anomaly", "confidence_score",
                                                     "response_time")), feeds)
    events = distinct_rows(logs.select("seq", "site_id", "ts", C.is_abnormal().alias("abnormal")))
    levels = threat_base.select("site_id", "ts", "source", "base").distinct()

    def per_day(rows, *figures):
        return rows.groupBy("site_id", utc_day("ts").alias("day")).agg(*figures)

    days = per_day(traffic, F.count(F.lit(1)).alias("packets"), F.count_if(C.is_anomalous()).alias("anomalous"),
                   F.count_if(C.is_admitted(threshold=threshold)).alias("alerts"),
                   (F.avg(C.finite_or_null("response_time")) * 1000).alias("mean_response_ms"))
    days = days.unionByName(per_day(events, F.count(F.lit(1)).alias("logs"), F.count_if("abnormal").alias("abnormal_logs")),
                            allowMissingColumns=True)
    days = days.unionByName(per_day(levels, F.avg(C.finite_or_null("base")).alias("mean_base")), allowMissingColumns=True)
    counts, means = ["packets", "anomalous", "alerts", "logs", "abnormal_logs"], ["mean_response_ms", "mean_base"]
    # At most three rows per site and day are left to combine.
    rows = days.groupBy("site_id", "day").agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in counts],
                                              *[F.max(c).alias(c) for c in means])
    known = small_side(sites.select("site_id", "name", "escalated_status"))
    status = F.when(F.col("alerts") > escalate_above, F.col("escalated_status")).otherwise(NORMAL)
    return rows.join(known, "site_id").select(
        "site_id", "day", "name", "packets", "anomalous", "alerts", "mean_response_ms", "logs", "abnormal_logs",
        "mean_base", status.alias("status"))


def write_daily_report(report: DataFrame, path: str) -> None:
    """Put the days of ``report`` into the table at ``path``, in place of what the
    table has for the same days; other days stay as they are.

    To correct earlier days after late data, pass a report of just those days, made
    from all their rows.
    """
    (report.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def read_daily_report(spark: SparkSession, path: str) -> DataFrame:
    """The report table; a filter on ``day`` reads only the folders of those days."""
    return spark.read.schema(DAILY_REPORT).parquet(path).select(*[c.split()[0] for c in DAILY_REPORT.split(", ")])


def capture_file_report(lines: DataFrame) -> DataFrame:
    """One row per CSV export in a table of export lines: accepted and rejected lines,
    expected columns that its header lacks, anomalies and mean response time.

    ``anomalous`` is null for a file without labels.  Without response times every
    accepted line counts as 0 ms.
    """
    checked = capture_csv.check_capture_lines(lines)
    accepted = F.col("reason").isNull()
    response = F.when(accepted, F.col("response_time").try_cast("double"))
    counts = checked.groupBy("file_name").agg(
        F.count_if(accepted).alias("packets"), F.count_if(~accepted).alias("rejected"),
        F.count_if(accepted & (F.col("is_anomaly").try_cast("int") == 1)).alias("anomalous"),
        (F.avg(response) * 1000).alias("mean_response_ms"))
    # A file's header is its line 1; a file that lacks that line has no columns.
    files = lines.groupBy("file_name").agg(F.max(F.when(F.col("line_no") == 1, F.col("text"))).alias("text"))
    header = F.coalesce(capture_csv.header_fields("text"), F.array().cast("array<string>"))
    expected = F.array(*[F.lit(name) for name in capture_csv.HEADER_COLUMNS])
    missing = F.col("missing_columns")
    packets = F.coalesce("packets", F.lit(0))
    return (files.select("file_name", F.filter(expected, lambda c: ~F.array_contains(header, c)).alias("missing_columns"))
            .join(counts, "file_name", "left")
            .select("file_name", packets.alias("packets"), F.coalesce("rejected", F.lit(0)).alias("rejected"),
                    "missing_columns",
                    F.when(~F.array_contains(missing, "is_anomaly"), F.coalesce("anomalous", F.lit(0))).alias("anomalous"),
                    F.when(F.array_contains(missing, "response_time"), F.when(packets > 0, F.lit(0.0)))
                    .otherwise(F.col("mean_response_ms")).alias("mean_response_ms")))
