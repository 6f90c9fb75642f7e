"""Abnormal logs around packets: support for alerts, and the effect of commands.

Packets and logs meet by site and stretch of time: every log is placed in its own
stretch and the neighbouring ones, so a packet finds all logs in its reach in one
place, and a busy site is spread over many tasks.  There, both are read in time order
once in each direction; no packet is paired with more than its nearest logs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.functions import columns as C
from gridsentry.operators.alerts import admitted_packets
from gridsentry.operators.joins import small_side
from gridsentry.operators.retention import distinct_rows

SUPPORT_SECONDS = 600
IMPACT_SECONDS = 60
SETTINGS = range(50, 100, 5)
# Log sources that are counted by name; all others count together.
COUNTED_SOURCES = ("network", "scada", "sensor")


def with_site(packets: DataFrame, feeds: DataFrame) -> DataFrame:
    """Packets with the ``site_id`` of their feed; null for an unknown feed."""
    return packets.join(small_side(feeds.select("feed_id", "site_id")), "feed_id", "left")


def abnormal_logs(logs: DataFrame) -> DataFrame:
    """``seq``, ``site_id``, ``ts`` and ``source`` of each abnormal log with a site."""
    rows = logs.filter(C.is_abnormal() & F.col("site_id").isNotNull())
    return distinct_rows(rows.select("seq", "site_id", "ts", "source"))


def nearby_logs(points: DataFrame, logs: DataFrame, seconds: int, counts: dict[str, Column] | None = None) -> DataFrame:
    """``points`` with the nearest log of their site on either side in time.

    Adds ``log_before`` (at or before the point) and ``log_after`` (later), each a
    struct of ``at`` (microseconds) and ``seq``, null where no log lies within
    ``seconds``; of logs at one instant it is that of the smallest ``seq``.  For every
    entry of ``counts`` (name and condition on a log) it adds the number of such logs
    within ``seconds`` on both sides, limits included.  ``points`` need ``seq``,
    ``site_id`` and ``ts``, and one row per ``seq``.  A point without a site has no
    logs.
    """
    counts = counts or {}
    reach = seconds * 1_000_000
    stretch = F.floor(F.unix_micros("ts") / reach)
    point, log = F.struct(*points.columns), F.struct(F.unix_micros("ts").alias("at"), "seq")
    empty_log = F.lit(None).cast("struct<at: bigint, seq: bigint>")

    def rows(df, at, rank, role, span=stretch, **values):
        return df.select("site_id", span.alias("span"), at.alias("at"), F.lit(rank).alias("rank"),
                         F.lit(role).alias("role"), F.col("seq"), *[v.alias(k) for k, v in values.items()])

    none = points.select(point.alias("x")).schema["x"].dataType
    flags = {f"_{name}": condition.cast("long") for name, condition in counts.items()}
    zeros = {name: F.lit(0).cast("long") for name in flags}
    # At one instant: the lower limit of a point, then logs, then points and upper limits.
    events = rows(points, F.unix_micros("ts"), 2, "point", log=empty_log, point=point, **zeros).union(
        rows(logs, F.unix_micros("ts"), 1, "log", F.explode(F.sequence(stretch - 1, stretch + 1)), log=log,
             point=F.lit(None).cast(none), **{k: F.coalesce(v, F.lit(0)) for k, v in flags.items()}))
    if counts:
        for role, rank, at in (("low", 0, F.unix_micros("ts") - reach), ("high", 2, F.unix_micros("ts") + reach)):
            events = events.union(rows(points, at, rank, role, log=empty_log, point=F.lit(None).cast(none), **zeros))

    place = Window.partitionBy("site_id", "span")
    running = (Window.unboundedPreceding, 0)
    up = place.orderBy("at", "rank", F.col("seq").desc()).rowsBetween(*running)
    down = place.orderBy(F.col("at").desc(), F.col("rank").desc(), F.col("seq").desc()).rowsBetween(*running)
    seen = (events.withColumns({"log_before": F.last("log", ignorenulls=True).over(up),
                                **{k: F.sum(k).over(up) for k in flags}})
            .withColumn("log_after", F.last("log", ignorenulls=True).over(down)).filter("role != 'log'"))
    if counts:
        is_point, signed = F.col("role") == "point", F.when(F.col("role") == "high", 1).when(F.col("role") == "low", -1)
        # Grouped as the rows lie already.
        seen = seen.groupBy("site_id", "span", "seq").agg(
            *[F.max(F.when(is_point, F.col(c))).alias(c) for c in ("log_before", "log_after")],
            F.first("point", ignorenulls=True).alias("point"), *[F.sum(F.col(k) * signed).alias(k) for k in flags])
    at = F.unix_micros("point.ts")
    known = F.col("point.site_id").isNotNull()
    return seen.select("point.*", *[
        F.when(known & (F.abs(F.col(c)["at"] - at) <= reach), F.col(c)).alias(c) for c in ("log_before", "log_after")],
        *[F.when(known, F.col(k)).otherwise(0).alias(k[1:]) for k in flags])


def corroborated_alerts(packets: DataFrame, feeds: DataFrame, logs: DataFrame, seconds: int = SUPPORT_SECONDS,
                        threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Every admitted alert with the abnormal logs at its site within ``seconds``.

    Logs are counted by source, and the one closest in time is named, with its
    distance in seconds (negative when it came first).  Alerts of unknown feeds, and
    those without such logs, have counts of 0.
    """
    columns = ["seq", "feed_id", "ts", "is_anomaly", "confidence_score"]
    alerts = with_site(distinct_rows(admitted_packets(packets.select(*columns), threshold)), feeds)
    source = F.coalesce("source", F.lit(""))
    counts = {f"n_{s}": source == s for s in COUNTED_SOURCES} | {"n_other": ~source.isin(*COUNTED_SOURCES)}
    found = nearby_logs(alerts.select("seq", "site_id", "ts"), abnormal_logs(logs), seconds, counts)
    at = F.unix_micros("ts")

    def distance(log):
        return F.when(F.col(log).isNotNull(), F.struct(F.abs(F.col(log)["at"] - at).alias("gap"), F.col(log)["seq"].alias("seq"),
                                                       F.col(log)["at"].alias("at")))

    nearest = F.least(distance("log_before"), distance("log_after"))
    return found.select("seq", "site_id", "ts", *counts, nearest["seq"].alias("nearest_log"),
                        ((nearest["at"] - at) / 1_000_000).alias("gap_seconds"))


def threshold_report(packets: DataFrame, feeds: DataFrame, logs: DataFrame, settings: Sequence[int] = SETTINGS,
                     seconds: int = SUPPORT_SECONDS, escalate_above: int = 2) -> DataFrame:
    """What every setting of the confidence threshold would admit.

    Per setting: alerts, those with an abnormal log at their site within ``seconds``,
    the most alerts in one UTC clock hour, and the sites with more than
    ``escalate_above`` alerts.
    """
    columns = ["seq", "feed_id", "ts", "is_anomaly", "confidence_score"]
    alerts = with_site(distinct_rows(admitted_packets(packets.select(*columns), min(settings))), feeds)
    found = nearby_logs(alerts.select("seq", "site_id", "ts", "confidence_score"), abnormal_logs(logs), seconds)
    supported = (F.col("log_before").isNotNull() | F.col("log_after").isNotNull()).cast("long")
    levels = F.array(*[F.lit(s) for s in settings])
    counts = (found.groupBy("site_id", C.utc_hour("ts").alias("hour"), "confidence_score")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(supported).alias("supported"))
              .withColumn("threshold", F.explode(F.filter(levels, lambda s: s <= F.col("confidence_score")))))
    by_hour = (counts.groupBy("threshold", "hour").agg(F.sum("n").alias("n"), F.sum("supported").alias("supported"))
               .groupBy("threshold").agg(F.sum("n").alias("alerts"), F.sum("supported").alias("supported"),
                                         F.max("n").alias("busiest_hour")))
    by_site = (counts.filter("site_id is not null").groupBy("threshold", "site_id").agg(F.sum("n").alias("n"))
               .filter(F.col("n") > escalate_above).groupBy("threshold").agg(F.count(F.lit(1)).alias("escalated_sites")))
    rows = packets.sparkSession.range(1).select(F.explode(levels).alias("threshold"))
    return (rows.join(by_hour, "threshold", "left").join(by_site, "threshold", "left")
            .fillna(0).select("threshold", "alerts", "supported", "busiest_hour", "escalated_sites"))


def command_impact(packets: DataFrame, feeds: DataFrame, logs: DataFrame, seconds: int = IMPACT_SECONDS) -> DataFrame:
    """Per protocol and command, how often SCADA or sensor logs turn abnormal at the
    site within ``seconds`` after it.

    ``expected`` is how often that would happen if all packets of a site were alike,
    and ``lift`` the ratio of the two.
    """
    rows = distinct_rows(packets.filter("protocol is not null and flags is not null")
                         .select("seq", "feed_id", "ts", "protocol", "flags"))
    sited = with_site(rows, feeds).filter("site_id is not null").select("seq", "site_id", "ts", "protocol", "flags")
    field = abnormal_logs(logs).filter(F.col("source").isin("scada", "sensor"))
    found = nearby_logs(sited, field, seconds)
    followed = F.col("log_after").isNotNull() | F.coalesce(F.col("log_before")["at"] == F.unix_micros("ts"), F.lit(False))
    counts = (found.groupBy("site_id", "protocol", "flags")
              .agg(F.count(F.lit(1)).alias("packets"), F.sum(followed.cast("long")).alias("followed")))
    site = Window.partitionBy("site_id")
    share = F.sum("followed").over(site) / F.sum("packets").over(site)
    return (counts.withColumn("expected", F.col("packets") * share)
            .groupBy("protocol", F.col("flags").alias("command"))
            .agg(F.sum("packets").alias("packets"), F.sum("followed").alias("followed"), F.sum("expected").alias("expected"))
            .withColumn("lift", F.when(F.col("expected") > 0, F.col("followed") / F.col("expected"))))
