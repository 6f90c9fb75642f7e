"""Sensor, SCADA and network log views: classification, timelines and chains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.functions import columns as C
from gridsentry.operators import ordered
from gridsentry.operators.retention import distinct_rows, retain_last

def classify_logs(logs: DataFrame) -> DataFrame:
    """Each distinct log with its status and abnormal flag."""
    d = distinct_rows(logs.select("seq", "source", "event"))
    return d.select("seq", "source", F.col("event.status").alias("status"),
                    C.is_abnormal("event.status").alias("abnormal"))


def log_table(logs: DataFrame) -> DataFrame:
    """Deduplicated log rows with status, code, timeline lane and abnormal flag."""
    d = distinct_rows(logs)
    return d.select("seq", "ts", "site_id", "source",
                    F.col("event.status").alias("status"),
                    F.col("event.code").cast("int").alias("code"),
                    "correlation_id",
                    C.lane("source").alias("lane"),
                    C.is_abnormal("event.status").alias("abnormal"))


def merge_logs(*feeds: DataFrame, last: int | None = 200,
               by: Sequence[str] = ()) -> DataFrame:
    """Append log feeds (alike rows kept), keep the newest ``last`` by arrival
    (per ``by`` group), and number them by event time (ties by arrival)."""
    by = list(by)
    merged = feeds[0]
    for f in feeds[1:]:
        merged = merged.unionByName(f)
    kept = retain_last(merged.select("seq", *by, "ts", "source", "event", "correlation_id"),
                       last, by=by)
    w = Window.partitionBy(*by).orderBy("ts", "seq")
    return kept.select(*by, F.row_number().over(w).cast("int").alias("position"), "seq", "ts",
                       "source", F.col("event.status").alias("status"), "correlation_id")


def source_timeline(logs: DataFrame, last: int = 200, by: Sequence[str] = (),
                    lanes: Sequence[str] = C.LANE_SOURCES) -> DataFrame:
    """Retained logs of known sources, one lane per source in ``lanes`` order
    (network 1, scada 2, sensor 3 by default), each lane in time order."""
    by = list(by)
    kept = retain_last(logs.select("seq", *by, "ts", "source", "event"), last, by=by)
    known = kept.withColumn("lane", C.lane("source", lanes)).filter(F.col("lane").isNotNull())
    w = Window.partitionBy(*by).orderBy("lane", "ts", "seq")
    return known.select(*by, F.row_number().over(w).cast("int").alias("position"), "seq",
                        "lane", F.initcap("source").alias("label"), "ts",
                        C.is_abnormal("event.status").alias("abnormal"))


def correlation_chains(logs: DataFrame, last: int | None = 200,
                       by: Sequence[str] = ()) -> DataFrame:
    """Retained logs grouped by correlation id; groups of two or more, in time order.

    Meant for retained (bounded) logs: each chain is gathered into one array.
    """
    by = list(by)
    kept = retain_last(logs.select("seq", *by, "ts", "source", "event", "correlation_id"),
                       last, by=by)
    item = F.struct(F.col("ts"), F.col("seq"), F.col("source"),
                    F.col("event.status").alias("status"))
    g = (kept.groupBy(*by, "correlation_id")
         .agg(F.count(F.lit(1)).cast("int").alias("n_logs"),
              F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
              F.sort_array(F.collect_list(item)).alias("_items"))
         .filter(F.col("n_logs") >= 2))
    logs_col = F.transform("_items", lambda e: F.struct(
        e["seq"].alias("seq"), e["ts"].alias("ts"), e["source"].alias("source"),
        e["status"].alias("status")))
    return g.select(*by, "correlation_id", "n_logs", "first_ts", "last_ts",
                    logs_col.alias("logs"))


def _edge_rows(linked: DataFrame, by: Sequence[str]) -> DataFrame:
    return (linked.filter(F.col("to_seq").isNotNull())
            .select(*by, "correlation_id", F.col("seq").alias("from_seq"), "to_seq",
                    F.col("ts").alias("from_ts"), "to_ts",
                    F.col("lane").alias("from_lane"), "to_lane", "abnormal"))


def correlation_edges(logs: DataFrame, last: int | None = 200,
                      n_buckets: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Link each log to the next log with the same correlation id (by ts, seq).

    With retention the input is small and one window does it.  Over all
    history (``last=None``) null and reused ids can form huge groups, so the
    link is computed by ranges of event time within each id.
    """
    by = list(by)
    cols = logs.select("seq", *by, "ts", "source", "event", "correlation_id")
    kept = retain_last(cols, last, by=by)
    x = kept.select("seq", *by, "ts", "correlation_id", C.lane("source").alias("lane"),
                    C.is_abnormal("event.status").alias("abnormal"))
    if last is not None:
        w = Window.partitionBy(*by, "correlation_id").orderBy("ts", "seq")
        nxt = F.lead(F.struct("seq", "ts", "lane")).over(w)
        linked = (x.withColumn("_n", nxt)
                  .withColumn("to_seq", F.col("_n.seq"))
                  .withColumn("to_ts", F.col("_n.ts"))
                  .withColumn("to_lane", F.col("_n.lane")))
    else:
        linked = ordered.next_in_order(
            x, order=["ts", "seq"], carry=["lane"], prefix="to_", by=[*by, "correlation_id"],
            order_long=F.unix_micros("ts"), n_buckets=n_buckets,
            bounds_from=logs.select(*by, "correlation_id", "ts"))
    return _edge_rows(linked, by)


def chain_summary(logs: DataFrame) -> DataFrame:
    """Per correlation id over all history: size, span, abnormal and per-source counts."""
    d = distinct_rows(logs.select("seq", "ts", "source", "event", "correlation_id"))
    src = F.col("source")
    agg = (d.groupBy("correlation_id")
           .agg(F.count(F.lit(1)).alias("n_logs"),
                F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                F.count_if(C.is_abnormal("event.status")).alias("abnormal_logs"),
                F.count_if(src == "network").alias("n_network"),
                F.count_if(src == "scada").alias("n_scada"),
                F.count_if(src == "sensor").alias("n_sensor")))
    return agg.select(
        "correlation_id", "n_logs", "first_ts", "last_ts",
        C.seconds_between("last_ts", "first_ts").alias("span_seconds"),
        "abnormal_logs", "n_network", "n_scada", "n_sensor",
        (F.col("n_logs") - F.col("n_network") - F.col("n_scada") - F.col("n_sensor"))
        .alias("n_other"))


def late_log_report(logs: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Logs whose event time is earlier than some log that arrived before them."""
    d = distinct_rows(logs.select("seq", "ts"))
    x = ordered.prior_max(d, "ts", "prior_max_ts", order="seq", n_buckets=n_buckets,
                          bounds_from=logs.select("seq"))
    return (x.filter(F.col("ts") < F.col("prior_max_ts"))
            .select("seq", "ts", "prior_max_ts",
                    C.seconds_between("prior_max_ts", "ts").alias("late_by_seconds")))


def log_source_hourly(logs: DataFrame) -> DataFrame:
    """Logs and abnormal logs per UTC hour of event time and source."""
    d = distinct_rows(logs.select("seq", "ts", "source", "event"))
    return (d.groupBy(C.utc_hour("ts").alias("hour"), "source")
            .agg(F.count(F.lit(1)).alias("logs"),
                 F.count_if(C.is_abnormal("event.status")).alias("abnormal")))
