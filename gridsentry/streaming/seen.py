"""Rows passed on once each, with what was seen kept as intervals.

Copies of a row may arrive at any distance, so every ``seq`` ever seen must be known.
As ``seq`` counts arrivals, the seen values form few intervals: per stretch of values
one interval, and one more for every gap.  They are kept as a keyed table by stretch,
of which a batch reads and changes only the stretches that its rows fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridsentry.operators.retention import distinct_rows
from gridsentry.streaming import snapshots as S

STRETCH = 1 << 16
SEEN = "stretch long, seen array<struct<low: long, high: long>>"


def pass_once(batch: DataFrame, table: str, batch_id: int) -> DataFrame:
    """The rows of ``batch`` whose ``seq`` no earlier batch held, one per ``seq``.

    ``table`` holds the intervals; a batch that is run again sees them as they were
    before it.
    """
    spark = batch.sparkSession
    stretch = F.floor(F.col("seq") / STRETCH).alias("stretch")
    known = S.latest_per_key(spark, table, StructType.fromDDL(SEEN), ["stretch"], before=batch_id)
    rows = distinct_rows(batch).withColumn("stretch", stretch)
    known = known.join(rows.select("stretch").distinct(), "stretch", "left_semi").cache()
    seen = F.coalesce(F.exists("seen", lambda x: F.col("seq").between(x["low"], x["high"])), F.lit(False))
    fresh = rows.join(known, "stretch", "left").filter(~seen).select(*batch.columns).cache()

    bounds = (fresh.select(stretch, F.col("seq").alias("low"), F.col("seq").alias("high"))
              .union(known.select("stretch", F.inline("seen"))))
    w = Window.partitionBy("stretch").orderBy("low")
    # Distinct values lie side by side exactly when each follows the one before it.
    starts = F.coalesce(F.lag("high").over(w) + 1 != F.col("low"), F.lit(True)).cast("long")
    merged = (bounds.withColumn("starts", starts).withColumn("run", F.sum("starts").over(w))
              .groupBy("stretch", "run").agg(F.min("low").alias("low"), F.max("high").alias("high"))
              .groupBy("stretch").agg(F.array_sort(F.collect_list(F.struct("low", "high"))).alias("seen")))
    S.write_updates(merged, table, batch_id, ["stretch"])
    known.unpersist()
    return fresh
