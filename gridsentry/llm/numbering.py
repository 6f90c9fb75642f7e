"""Gapless numbering of rows inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.session import cut_lineage


def number_rows(df: DataFrame, by: list[str], out: str) -> DataFrame:
    """``df`` with a long column ``out``: 0, 1, 2, ... within each ``by`` group.

    Every group is dealt over as many parts as there are shuffle partitions and
    numbered part by part, so a group that holds a third of all rows is still
    numbered in parallel.  The rows are checkpointed first: their physical
    position decides the part, and must not change when a task is repeated.
    The order of numbers within a group is arbitrary.  Null group values form a
    group of their own.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = cut_lineage(df).withColumn("_row", F.monotonically_increasing_id())
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("_row"), F.lit(parts)))
    place = [*by, "_part"]
    before = (rows.groupBy(*place).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.sum("_n").over(
                  Window.partitionBy(*by).orderBy("_part")
                  .rowsBetween(Window.unboundedPreceding, -1)))
              .select(*[F.col(c).alias(f"_of_{c}") for c in place], "_before"))
    same = F.lit(True)
    for c in place:
        same = same & rows[c].eqNullSafe(before[f"_of_{c}"])
    within = F.row_number().over(Window.partitionBy(*place).orderBy("_row")) - 1
    return (rows.withColumn("_within", within).join(before, same)
            .select(*df.columns, (F.col("_within") + F.coalesce("_before", F.lit(0)))
                    .cast("long").alias(out)))
