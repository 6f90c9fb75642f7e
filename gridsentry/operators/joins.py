"""Join helpers: broadcast only what has a checked size, and move only rows that may match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of one stored bitmap, and of all bitmaps that are broadcast for one filter (32 MB).
BITMAP = 32_768
MAX_BITS = 1 << 28
# Row limit under which a dimension table is broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    Meant for dimension tables (sites, feeds): counting them is cheap, and
    beyond the limit the planner's shuffle join takes over.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def likely_members(df: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``df`` whose ``columns`` are among ``keys``, and a few others.

    Put before a join with ``keys``, this leaves wide rows that find no partner where
    they are.  One bit in 32 is set by a key, in bitmaps that are broadcast.
    Beyond ``MAX_BITS`` more rows pass, but never fewer than the join needs.
    """
    bits = min(MAX_BITS, BITMAP * (1 + 32 * keys.count() // BITMAP))
    place = F.pmod(F.xxhash64(*columns), F.lit(bits))
    bucket, at = F.floor(place / BITMAP), place % BITMAP
    members = (keys.select(bucket.alias("_bucket"), at.alias("_at")).repartition("_bucket")
               .groupBy("_bucket").agg(F.bitmap_construct_agg("_at").alias("_members")))
    byte = F.conv(F.hex(F.substring("_members", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df.withColumn("_bucket", bucket).join(F.broadcast(members), "_bucket")
    return found.filter(F.getbit(byte, (at % 8).cast("int")) == 1).select(*df.columns)
