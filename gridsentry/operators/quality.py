"""Data-quality reports over delivered packet rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.functions import columns as C
from gridsentry.operators import ordered
from gridsentry.operators.retention import distinct_rows

LATE_AFTER_SECONDS = 60


def duplicate_packet_report(packets: DataFrame) -> DataFrame:
    """Per feed: delivered rows, distinct packets, redelivered copies and the
    largest number of rows sharing one ``seq``.

    Copies are counted by a two-level aggregation whose first level combines
    map-side, so a packet redelivered many times never lands in one task.
    """
    per_seq = packets.groupBy("feed_id", "seq").agg(F.count(F.lit(1)).alias("_k"))
    return (per_seq.groupBy("feed_id")
            .agg(F.sum("_k").alias("rows"), F.count(F.lit(1)).alias("packets"),
                 F.max("_k").alias("max_copies"))
            .select("feed_id", F.col("rows").cast("long"), F.col("packets").cast("long"),
                    (F.col("rows") - F.col("packets")).cast("long").alias("copies"),
                    F.col("max_copies").cast("long")))


def packet_quality_report(packets: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS,
                          n_buckets: int | None = None) -> DataFrame:
    """Per feed: distinct packets and how many have missing or unusable fields,
    plus how many arrived with event times well behind earlier arrivals."""
    cols = ["seq", "feed_id", "ts", "protocol", "source", "response_time", "is_anomaly",
            "confidence_score"]
    d = distinct_rows(packets.select(*cols))
    x = ordered.prior_max(d, "ts", "_prior", by=["feed_id"], order="seq", n_buckets=n_buckets,
                          bounds_from=packets.select("feed_id", "seq"))
    rt = F.col("response_time")
    bad_rt = rt.isNull() | F.isnan(rt) | (F.abs(rt) == F.lit(float("inf"))) | (rt < 0)
    late = F.coalesce(C.seconds_between("_prior", "ts") > F.lit(late_after_seconds),
                      F.lit(False))
    return (x.groupBy("feed_id")
            .agg(F.count(F.lit(1)).alias("packets"),
                 F.count_if(F.col("protocol").isNull()).alias("null_protocol"),
                 F.count_if(F.col("source").isNull()).alias("null_source"),
                 F.count_if(bad_rt).alias("bad_response"),
                 F.count_if(~F.coalesce(F.col("is_anomaly").isin(0, 1), F.lit(False)))
                 .alias("odd_label"),
                 F.count_if(F.col("confidence_score").isNull()).alias("null_score"),
                 F.count_if(late).alias("late")))
