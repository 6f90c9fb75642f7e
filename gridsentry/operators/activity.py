"""Activity patterns: alert bursts, attacks on several sites and unusual control commands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.functions import columns as C
from gridsentry.operators import ordered
from gridsentry.operators.alerts import admitted_packets
from gridsentry.operators.retention import distinct_rows

HOUR_US = 3_600_000_000


def alert_bursts(packets: DataFrame, gap_seconds: float = 600.0,
                 threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Storms of admitted alerts per feed, in event time.

    A burst is a run of a feed's admitted alerts in which consecutive alert
    times are at most ``gap_seconds`` apart.  Alerts are first counted per
    (feed, instant); the previous instant and a running count of burst
    starts per feed then number the bursts, both as range-split ordered
    scans, so a busy feed is not processed in one task.
    """
    adm = distinct_rows(packets.select("seq", "feed_id", "ts", "is_anomaly", "confidence_score")
                        .filter(C.is_admitted(threshold=threshold)))
    instants = adm.groupBy("feed_id", "ts").agg(
        F.count(F.lit(1)).alias("_n"), F.max("confidence_score").alias("_conf"))
    micros = F.unix_micros("ts")
    prev = ordered.previous_in_order(instants, "ts", "_prev", by=["feed_id"],
                                     order_long=micros)
    start = F.col("_prev").isNull() | (C.seconds_between("ts", "_prev") > F.lit(gap_seconds))
    numbered = ordered.running_count(prev, start, "burst", by=["feed_id"], order="ts",
                                     order_long=micros)
    return (numbered.groupBy("feed_id", "burst")
            .agg(F.min("ts").alias("burst_start"), F.max("ts").alias("burst_end"),
                 F.sum("_n").alias("alerts"), F.max("_conf").alias("max_confidence"))
            .select("feed_id", "burst", "burst_start", "burst_end",
                    C.seconds_between("burst_end", "burst_start").alias("duration_seconds"),
                    F.col("alerts").cast("long"), F.col("max_confidence").cast("int")))


def protocol_command_profile(packets: DataFrame, recent_hours: int = 24,
                             surge_factor: float = 3.0) -> DataFrame:
    """Per protocol and command: packets over all history and in the last
    ``recent_hours`` before the newest packet, their shares of the protocol's
    traffic, and flags for commands first seen in the recent window or whose
    recent share is ``surge_factor`` times their earlier share.

    Protocol and command (the flags text) are compared exactly.  Only plain
    aggregations and a one-row broadcast are involved.
    """
    d = distinct_rows(packets.select("seq", "ts", "protocol", "flags"))
    as_of = d.agg(F.max("ts").alias("_as_of")).withColumn("_one", F.lit(1))
    x = d.withColumn("_one", F.lit(1)).join(F.broadcast(as_of), "_one")
    recent = (F.unix_micros("_as_of") - F.unix_micros("ts")) < F.lit(recent_hours * HOUR_US)
    per = (x.groupBy("protocol", F.col("flags").alias("command"))
           .agg(F.count(F.lit(1)).alias("packets"), F.count_if(recent).alias("recent_packets")))
    tot = per.groupBy("protocol").agg(F.sum("packets").alias("_p"),
                                      F.sum("recent_packets").alias("_r"))
    y = per.join(tot, per["protocol"].eqNullSafe(tot["protocol"])).drop(tot["protocol"])
    earlier = F.col("packets") - F.col("recent_packets")
    earlier_total = F.col("_p") - F.col("_r")
    share = F.col("packets") / F.col("_p")
    recent_share = F.when(F.col("_r") > 0, F.col("recent_packets") / F.col("_r"))
    earlier_share = F.when(earlier_total > 0, earlier / earlier_total)
    new_command = (earlier == 0) & (F.col("recent_packets") > 0)
    surge = ~new_command & F.coalesce(recent_share >= F.lit(surge_factor) * earlier_share, F.lit(False))
    return y.select("protocol", "command", F.col("packets").cast("long"),
                    F.col("recent_packets").cast("long"), share.alias("share"),
                    recent_share.alias("recent_share"), new_command.alias("new_command"),
                    surge.alias("surge"))


def new_connections(packets: DataFrame, recent_hours: int = 24) -> DataFrame:
    """Source-destination pairs first seen in the last ``recent_hours`` before
    the newest packet, with when they first appeared, how many packets they
    carried and how many of those were labelled anomalous.

    Addresses are compared exactly; pairs with a null or empty address are
    left out.  One aggregation per pair (combined map-side) and a one-row
    broadcast of the newest time.
    """
    d = distinct_rows(packets.select("seq", "ts", "source", "destination", "is_anomaly"))
    d = d.filter(F.col("source").isNotNull() & (F.col("source") != "")
                 & F.col("destination").isNotNull() & (F.col("destination") != ""))
    pairs = d.groupBy("source", "destination").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("packets"), F.count_if(C.is_anomalous()).alias("anomalous"))
    as_of = packets.agg(F.max("ts").alias("_as_of")).withColumn("_one", F.lit(1))
    x = pairs.withColumn("_one", F.lit(1)).join(F.broadcast(as_of), "_one")
    recent = (F.unix_micros("_as_of") - F.unix_micros("first_seen")) < F.lit(
        recent_hours * HOUR_US)
    return x.filter(recent).select("source", "destination", "first_seen", "last_seen",
                                   F.col("packets").cast("long"),
                                   F.col("anomalous").cast("long"))


def coordinated_attacks(packets: DataFrame, feeds: DataFrame, threshold: int = C.DEFAULT_THRESHOLD,
                        seconds: int = 3600, min_sites: int = 3) -> DataFrame:
    """Sources that raise admitted alerts at ``min_sites`` or more sites in less
    than ``seconds``: ``source``, ``window_start``, ``alerts`` and ``sites``.

    Every alert opens a window.  A source is described by the one with most sites,
    the earliest of several.  Alerts without a source or a known site are left out.

    An alert is seen by the windows that open up to ``seconds`` before it.  Per site
    these spans are cut where the previous alert's span ends, so the spans around an
    instant count the distinct sites.  Time is dealt in slots of one window's length,
    so that a busy source is spread over many tasks.
    """
    width = seconds * 1_000_000

    def slot_of(at: str) -> Column:
        return F.expr(f"({at} - pmod({at}, {width})) div {width}")

    known = feeds.select("feed_id", "site_id").filter("site_id is not null")
    alerts = (distinct_rows(admitted_packets(packets, threshold).filter("source != ''").select("seq", "feed_id", "source", "ts"))
              .join(known, "feed_id").groupBy("source", "site_id", F.unix_micros("ts").alias("at"))
              .agg(F.count(F.lit(1)).alias("alerts"))
              .withColumn("slot", slot_of("at")))
    earlier = (alerts.groupBy("source", "site_id", "slot").agg(F.max("at").alias("at"))
               .select("source", "site_id", "at", (F.col("slot") + 1).alias("slot"), F.lit(False).alias("opens")))
    order = Window.partitionBy("source", "site_id", "slot").orderBy("at")
    spans = (alerts.select("source", "site_id", "at", "slot", F.lit(True).alias("opens")).union(earlier)
             .withColumn("begin", F.greatest(F.lag("at").over(order), F.col("at") - width) + 1).filter("opens"))

    def step(slot: Column, at: Column, change: int, opens: bool = False) -> Column:
        return F.struct(slot.alias("slot"), at.alias("at"), F.lit(change).alias("change"), F.lit(opens).alias("opens"))

    slot, begin, at = F.col("slot"), F.col("begin"), F.col("at")
    inside = F.array(step(slot, F.greatest(begin, slot * width), 1), step(slot, at, 0, True), step(slot, at + 1, -1))
    across = F.when(begin < slot * width, F.array(step(slot - 1, begin, 1)))
    steps = spans.select("source", F.inline(F.concat(inside, F.coalesce(across, F.slice(inside, 1, 0)))))
    sites = F.sum("change").over(Window.partitionBy("source", "slot").orderBy("at"))
    best = (steps.withColumn("n", sites).filter("opens").filter(F.col("n") >= min_sites)
            .groupBy("source").agg(F.max(F.struct("n", (-F.col("at")).alias("start"))).alias("best"))
            .select("source", (-F.col("best.start")).alias("start")))
    slots = best.select("source", "start", F.explode(F.array(*[slot_of("start") + i for i in (0, 1)])).alias("slot"))
    return (alerts.join(slots, ["source", "slot"]).filter((at >= F.col("start")) & (at < F.col("start") + width))
            .groupBy("source", "start").agg(F.sum("alerts").alias("alerts"), F.sort_array(F.collect_set("site_id")).alias("sites"))
            .select("source", F.timestamp_micros("start").alias("window_start"), "alerts", "sites"))
