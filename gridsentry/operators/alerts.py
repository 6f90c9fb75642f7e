"""Packet labelling, alert derivation, admission and alert views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.functions import columns as C
from gridsentry.operators.retention import distinct_rows, rank_newest, retain_last


def label_packets(packets: DataFrame, fallback: Column | None = None,
                  score: Column | str = "confidence_score") -> DataFrame:
    """Attach ``anomalous`` and ``confidence`` to every packet.

    A present ``is_anomaly`` column is kept as it is (null cells stay null);
    ``fallback`` fills it only when the column is absent.  Confidence is the
    score for anomalous packets and 0 for all others.
    """
    df = packets
    if "is_anomaly" not in df.columns:
        df = df.withColumn("is_anomaly", (fallback if fallback is not None
                                          else F.lit(None)).cast("int"))
    anomalous = C.is_anomalous("is_anomaly")
    return (df.withColumn("anomalous", anomalous)
              .withColumn("confidence", F.when(anomalous, C.col(score)).otherwise(F.lit(0))
                          .cast("int")))


def derive_alerts(packets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One critical alert per anomalous packet (before any threshold)."""
    return (packets.filter(F.col("is_anomaly") == 1)
            .select("seq",
                    F.col("capture_time").cast("double").alias("id"),
                    F.lit("critical").alias("type"),
                    C.alert_message().alias("message"),
                    F.col("confidence_score").cast("int").alias("confidence"),
                    "ts", "protocol", *keep))


def admit_alerts(alerts: DataFrame, threshold: int | Column = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Alerts whose confidence reaches the threshold (inclusive; null never)."""
    thr = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return alerts.filter(F.col("confidence") >= thr)


def admitted_packets(packets: DataFrame, threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Packets that raise an admitted alert.  Plain comparisons, which a Parquet
    scan can use to skip row groups."""
    return packets.filter((F.col("is_anomaly") == 1) & (F.col("confidence_score") >= threshold))


def active_alerts(packets: DataFrame, threshold: int = C.DEFAULT_THRESHOLD,
                  n: int = C.ACTIVE_ALERT_CAP, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` newest admitted alerts (per ``by`` group), rank 1 newest.

    Admission filters first, then retention keeps the newest, as an alert
    buffer that only ever receives admitted alerts.
    """
    cols = ["seq", *by, "ts", "source", "destination", "protocol", "is_anomaly",
            "confidence_score"]
    adm = admitted_packets(packets.select(*cols), threshold)
    kept = retain_last(adm, n, by=by)
    out = rank_newest(kept, by=by)
    return out.select(*by, "rank", "seq", C.alert_message().alias("message"),
                      F.col("confidence_score").cast("int").alias("confidence"), "ts", "protocol")


def format_alerts(alerts: DataFrame) -> DataFrame:
    """Display card for each alert: severity, icon, title and detail line."""
    sev = F.create_map(*[F.lit(x) for kv in C.SEVERITY_BY_TYPE.items() for x in kv])
    icon = F.create_map(*[F.lit(x) for kv in C.ICON_BY_TYPE.items() for x in kv])
    icon_col = F.try_element_at(icon, F.col("type"))
    return alerts.select(
        "seq",
        F.try_element_at(sev, F.col("type")).alias("severity"),
        icon_col.alias("icon"),
        F.concat(icon_col, F.lit(" "), F.upper("type")).alias("title"),
        F.concat(F.lit("Protocol: "), C.or_missing("protocol"),
                 F.lit(" | AI Confidence: "), C.or_missing("confidence"),
                 F.lit("% | "), C.utc_clock("ts")).alias("detail"))


def top_alert_sources(packets: DataFrame, threshold: int = C.DEFAULT_THRESHOLD,
                      k: int = 10) -> DataFrame:
    """The ``k`` sources with the most admitted alerts and their share.

    The per-source counts are aggregated map-side; the share's denominator
    (all admitted alerts, null sources included) is the total of the same
    per-source table, so the table is aggregated once.
    """
    adm = distinct_rows(admitted_packets(
        packets.select("seq", "source", "is_anomaly", "confidence_score"), threshold))
    per_source = adm.groupBy("source").agg(F.count(F.lit(1)).alias("alerts"))
    total = per_source.agg(F.sum("alerts").alias("_total"))
    top = (per_source.filter(F.col("source").isNotNull())
           .orderBy(F.col("alerts").desc(), F.col("source").asc()).limit(k))
    w = Window.orderBy(F.col("alerts").desc(), F.col("source").asc())
    # Both sides are tiny (k rows and one row); join them on a constant key.
    one = F.lit(1).alias("_one")
    return (top.select("*", one).join(F.broadcast(total.select("*", one)), "_one")
            .select(F.row_number().over(w).cast("int").alias("rank"), "source",
                    F.col("alerts").cast("long").alias("alerts"),
                    (F.col("alerts") / F.col("_total")).cast("double").alias("share")))


def alert_rate_hourly(packets: DataFrame, threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Packets, anomalous packets and admitted alerts per UTC hour and protocol."""
    d = distinct_rows(packets.select("seq", "ts", "protocol", "is_anomaly", "confidence_score"))
    return (d.groupBy(C.utc_hour("ts").alias("hour"), "protocol")
            .agg(F.count(F.lit(1)).alias("packets"),
                 F.count_if(C.is_anomalous()).alias("anomalous"),
                 F.count_if(C.is_admitted(threshold=threshold)).alias("admitted")))
