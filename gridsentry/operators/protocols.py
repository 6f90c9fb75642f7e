"""Protocol events, traffic mix and the command and anomaly views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.functions import columns as C
from gridsentry.operators.retention import rank_newest, retain_last

NORMAL_TRAFFIC = "Normal Traffic"
ANOMALOUS_TRAFFIC = "Anomalous Traffic"
SUSPICIOUS_FLAG = "Suspicious Flag"


def protocol_events(packets: DataFrame) -> DataFrame:
    """Normalise packets into protocol events (response time in ms, 0 where the
    table has no such column)."""
    anomalous = C.is_anomalous()
    response = F.col("response_time") if "response_time" in packets.columns else F.lit(0.0)
    return packets.select(
        "seq", "ts", "protocol",
        F.col("flags").alias("command"),
        F.col("source").alias("source_ip"),
        "destination",
        anomalous.alias("is_anomaly"),
        F.when(anomalous, F.lit(SUSPICIOUS_FLAG)).alias("anomaly_type"),
        (response * F.lit(1000.0)).alias("response_ms"))


def _labelled(packets: DataFrame, by: Sequence[str], last: int | None) -> DataFrame:
    kept = retain_last(packets.select("seq", *by, "protocol", "is_anomaly"), last, by=by)
    return kept.filter(F.col("protocol").isNotNull()).withColumn(
        "_anom", C.is_anomalous())


def protocol_counts(packets: DataFrame, last: int | None = 500,
                    by: Sequence[str] = ()) -> DataFrame:
    """Packets per observed (protocol, label) pair among the retained packets."""
    x = _labelled(packets, by, last)
    return (x.groupBy(*by, "protocol", F.col("_anom").alias("is_anomaly"))
            .agg(F.count(F.lit(1)).alias("count")))


def protocol_pivot(packets: DataFrame, last: int | None = 500,
                   by: Sequence[str] = ()) -> DataFrame:
    """One row per protocol with normal and anomalous counts, zeros kept."""
    x = _labelled(packets, by, last)
    return (x.groupBy(*by, "protocol")
            .agg(F.count_if(~F.col("_anom")).alias("normal"),
                 F.count_if(F.col("_anom")).alias("anomalous")))


def protocol_mix(packets: DataFrame, last: int | None = 500,
                 by: Sequence[str] = ()) -> DataFrame:
    """Long form of the pivot: a Normal and an Anomalous row per protocol."""
    wide = protocol_pivot(packets, last, by)
    return wide.select(
        *by, "protocol",
        F.explode(F.array(
            F.struct(F.lit(NORMAL_TRAFFIC).alias("traffic_type"), F.col("normal").alias("count")),
            F.struct(F.lit(ANOMALOUS_TRAFFIC).alias("traffic_type"),
                     F.col("anomalous").alias("count")))).alias("_m")
    ).select(*by, "protocol", "_m.traffic_type", F.col("_m.count").cast("long").alias("count"))


def command_log(packets: DataFrame, n: int = 20, page: int | None = None,
                page_size: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` newest packets as display rows, rank 1 newest; optional page."""
    by = list(by)
    cols = ["seq", *by, "ts", "protocol", "flags", "source", "destination", "response_time",
            "is_anomaly"]
    kept = rank_newest(retain_last(packets.select(*cols), n, by=by), by=by)
    if page is not None:
        kept = kept.filter(F.col("rank").between((page - 1) * page_size + 1, page * page_size))
    return kept.select(
        *by, "rank", "seq", C.utc_clock("ts").alias("time"),
        C.or_missing("protocol").alias("protocol"),
        C.or_missing("flags").alias("command"),
        C.or_missing("source").alias("source"),
        C.or_missing("destination").alias("destination"),
        C.rounded_ms_text("response_time").alias("response"),
        F.when(C.is_anomalous(), F.lit(C.ANOMALY_STATUS)).otherwise(
            F.lit(C.NORMAL_STATUS)).alias("status"))


def recent_anomalies(packets: DataFrame, n: int = 5, last: int = 500,
                     by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` newest anomalies among the ``last`` packets, rank 1 newest.

    Retention comes first, so an anomaly older than the window never shows.
    """
    by = list(by)
    cols = ["seq", *by, "ts", "protocol", "flags", "source", "is_anomaly"]
    window = retain_last(packets.select(*cols), last, by=by)
    anomalies = window.filter(C.is_anomalous())
    kept = rank_newest(retain_last(anomalies, n, by=by), by=by)
    return kept.select(
        *by, "rank", "seq",
        F.concat(C.or_missing("protocol"), F.lit(" - "), C.or_missing("flags")).alias("title"),
        C.or_missing("source").alias("source"),
        C.utc_clock("ts").alias("time"))
