"""Unusual behaviour on the network: rare command sequences and clocks that are off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.operators import ordered
from gridsentry.operators.joins import small_side
from gridsentry.operators.retention import distinct_rows
from gridsentry.session import cut_lineage

CONVERSATION = ["source", "destination", "protocol"]


def unusual_command_sequences(packets: DataFrame, below: float = 0.02) -> DataFrame:
    """Packets whose command follows the one before it in less than ``below`` of the
    cases in which that command is followed by any, over the whole protocol.

    A conversation is what one source sends to one destination over one protocol, in
    order of time; very long ones are split into ranges.  Packets without a source,
    destination, protocol or command take no part.
    """
    known = packets.filter(" and ".join(f"{c} is not null" for c in [*CONVERSATION, "flags"]))
    rows = distinct_rows(known.select("seq", "ts", *CONVERSATION, "flags"))
    pairs = ordered.next_in_order(rows, ["ts", "seq"], ["flags"], "next_", by=CONVERSATION,
                                  order_long=F.unix_micros("ts"), bounds_from=known)
    pairs = cut_lineage(pairs.filter("next_seq is not null").select(
        F.col("next_seq").alias("seq"), *CONVERSATION, F.col("flags").alias("previous"),
        F.col("next_flags").alias("command")))
    step = ["protocol", "previous", "command"]
    total = F.sum("n").over(Window.partitionBy("protocol", "previous"))
    rare = (pairs.groupBy(*step).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("probability", F.col("n") / total).filter(F.col("probability") < below).drop("n"))
    return pairs.join(small_side(rare), step).select(
        "seq", "protocol", "source", "destination", "previous", "command", "probability")


def feed_clock_skew(packets: DataFrame, seconds: float = 1.0) -> DataFrame:
    """Per capture feed, how far event times lie from those of the neighbours in order
    of arrival that other feeds sent.

    ``ahead`` and ``behind`` count packets more than ``seconds`` later, or earlier,
    than each neighbour; ``skew_seconds`` is the median distance from the neighbours'
    midpoint; a feed is ``untrusted`` when either count exceeds half of its packets.
    """
    rows = distinct_rows(packets.select("seq", "feed_id", "ts")).withColumn("at", F.unix_micros("ts")).drop("ts")
    near = ordered.nearest_of_other(rows, "feed_id", "at", bounds_from=packets)
    before, after = F.coalesce("at_before", "at_after"), F.coalesce("at_after", "at_before")
    limit = int(seconds * 1_000_000)
    # Twice the offset is a whole number, so the median can be found by exact order.
    near = near.select("feed_id", (2 * F.col("at") - before - after).alias("twice"),
                       (F.col("at") - F.greatest(before, after) > limit).alias("ahead"),
                       (F.least(before, after) - F.col("at") > limit).alias("behind"))
    near = cut_lineage(near)
    counts = near.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("packets"), F.count_if("ahead").alias("ahead"), F.count_if("behind").alias("behind"),
        F.count("twice").alias("n"))
    placed = ordered.positions(near.filter("twice is not null").select("feed_id", "twice"), "place", by=["feed_id"],
                               order="twice")
    middle = F.col("place").isin(F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2))
    median = (placed.join(small_side(counts.select("feed_id", "n")), "feed_id").filter(middle)
              .groupBy("feed_id").agg((F.avg("twice") / 2_000_000).alias("skew_seconds")))
    return (counts.join(median, "feed_id", "left")
            .select("feed_id", "packets", "ahead", "behind", "skew_seconds",
                    (2 * F.greatest("ahead", "behind") > F.col("packets")).alias("untrusted")))
