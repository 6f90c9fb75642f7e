"""Approximate traffic statistics with mergeable sketches.

Each statistic is an aggregate whose partial state (a quantile summary or a
Theta sketch) is built map-side and merged after the shuffle, so the state
per group is bounded no matter how many rows or distinct values it sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.functions import columns as C
from gridsentry.operators.retention import distinct_rows

QUANTILES = (0.5, 0.95, 0.99)
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Theta sketch size (log2 of nominal entries): exact below 2**14 distinct
# values, about 0.8% relative standard error above.
THETA_LG_ENTRIES = 14


def response_quantiles(packets: DataFrame, probs=QUANTILES,
                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per protocol: finite response-time count and approximate percentiles."""
    d = distinct_rows(packets.select("seq", "protocol", "response_time"))
    v = C.finite_or_null("response_time")
    x = d.filter(F.col("protocol").isNotNull()).select("protocol", v.alias("v")).filter(
        F.col("v").isNotNull())
    q = x.groupBy("protocol").agg(F.count(F.lit(1)).alias("n"),
                                  F.percentile_approx("v", list(probs), accuracy).alias("_q"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return q.select("protocol", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_estimate(c: str) -> F.Column:
    """Estimated number of distinct non-null values (Theta sketch).  The sketch
    skips empty text, so every value gets a character in front."""
    value = F.concat(F.lit("="), F.col(c))
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, THETA_LG_ENTRIES))


def distinct_sources(packets: DataFrame) -> DataFrame:
    """Per protocol: distinct packets and estimated distinct source addresses."""
    d = distinct_rows(packets.select("seq", "protocol", "source"))
    return (d.filter(F.col("protocol").isNotNull()).groupBy("protocol")
            .agg(F.count(F.lit(1)).alias("packets"),
                 distinct_estimate("source").cast("long").alias("distinct_sources")))


def destination_fanout(packets: DataFrame) -> DataFrame:
    """Per source: distinct packets and estimated distinct destinations."""
    d = distinct_rows(packets.select("seq", "source", "destination"))
    return (d.filter(F.col("source").isNotNull()).groupBy("source")
            .agg(F.count(F.lit(1)).alias("packets"),
                 distinct_estimate("destination").cast("long").alias("fanout")))


def heavy_sources(packets: DataFrame, share: float = 0.01) -> DataFrame:
    """Sources sending at least ``share`` of all distinct packets.

    Per-source counts are combined map-side, so the shuffle carries one row
    per source and partition; the total is the sum of the same table.
    """
    d = distinct_rows(packets.select("seq", "source"))
    per = d.groupBy("source").agg(F.count(F.lit(1)).alias("est_count"))
    total = per.agg(F.sum("est_count").alias("_n")).withColumn("_one", F.lit(1))
    return (per.filter(F.col("source").isNotNull()).withColumn("_one", F.lit(1))
            .join(F.broadcast(total), "_one")
            .filter(F.col("est_count") >= F.lit(share) * F.col("_n"))
            .select("source", F.col("est_count").cast("long")))
