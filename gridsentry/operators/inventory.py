"""Which devices are on the network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.operators.corroboration import with_site
from gridsentry.operators.retention import distinct_rows


def asset_inventory(packets: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row per address: when it was seen, packets sent and received, distinct
    other addresses, protocols, and the sites whose feeds captured it.

    Null and empty text are no addresses.  Packets are first counted per pair of
    addresses, so a device that talks to all others stays spread over tasks.
    """
    rows = with_site(distinct_rows(packets.select("seq", "feed_id", "ts", "source", "destination", "protocol")), feeds)
    ends = F.array(*[F.struct(F.col(a).alias("address"), F.col(b).alias("peer"), F.lit(sent).alias("sent"))
                     for a, b, sent in (("source", "destination", 1), ("destination", "source", 0))])
    pairs = (rows.select("ts", "protocol", "site_id", F.explode(ends).alias("end")).select("*", "end.*")
             .filter("address != ''").groupBy("address", "peer")
             .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.sum("sent").alias("sent"),
                  F.count(F.lit(1)).alias("n"), F.collect_set("protocol").alias("protocols"),
                  F.collect_set("site_id").alias("sites")))
    is_peer = (F.col("peer") != "") & (F.col("peer") != F.col("address"))
    totals = pairs.groupBy("address").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("sent").alias("sent"),
        (F.sum("n") - F.sum("sent")).alias("received"), F.count_if(is_peer).alias("peers"))

    def listed(name):
        """The distinct values of each address, in order."""
        return (pairs.select("address", F.explode(name).alias("x")).groupBy("address")
                .agg(F.array_sort(F.collect_set("x")).alias(name)))

    found = totals.join(listed("protocols"), "address", "left").join(listed("sites"), "address", "left")
    return found.select(*totals.columns, F.coalesce("protocols", F.array().cast("array<string>")).alias("protocols"),
                        F.coalesce("sites", F.array().cast("array<bigint>")).alias("sites"))
