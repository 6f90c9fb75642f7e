"""System metrics, advisories, site status and threat timelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.functions import columns as C
from gridsentry.operators import ordered
from gridsentry.operators.joins import small_side
from gridsentry.operators.retention import distinct_rows

NORMAL = "Normal"
INSIGHT = "Insight: Monitoring {} traffic."
ACTION = "Action: Critical anomalies detected. Review alerts."
HOUR_US = 3_600_000_000


def _one(df: DataFrame) -> DataFrame:
    """Add a constant key so one-row tables join without a cross join."""
    return df.withColumn("_one", F.lit(1))


def admitted_count(packets: DataFrame, threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    """One row: ``admitted`` = number of distinct admitted packets."""
    adm = packets.select("seq", "is_anomaly", "confidence_score").filter(
        C.is_admitted(threshold=threshold))
    return distinct_rows(adm.select("seq")).agg(F.count(F.lit(1)).alias("admitted"))


def system_metrics(packets: DataFrame, threshold: int = C.DEFAULT_THRESHOLD,
                   cap: int = C.ACTIVE_ALERT_CAP, by: Sequence[str] = ()) -> DataFrame:
    """One row (per ``by`` group): active threats (capped), threshold, latest
    response in whole ms."""
    adm = C.is_admitted(threshold=threshold)
    row = packets.groupBy(*by).agg(
        F.count_distinct(F.when(adm, F.col("seq"))).alias("_adm"),
        F.max_by(C.truncated_ms("response_time"), F.col("seq")).alias("last_ping_ms"))
    return row.select(*by, C.capped("_adm", cap).alias("active_threats"),
                      F.lit(threshold).cast("int").alias("threshold"),
                      F.col("last_ping_ms").cast("long").alias("last_ping_ms"))


def insights(packets: DataFrame, threshold: int = C.DEFAULT_THRESHOLD,
             by: Sequence[str] = ()) -> DataFrame:
    """Advisory lines (per ``by`` group): the protocol watched now, and an
    action line when alerts exist."""
    row = packets.groupBy(*by).agg(
        F.max_by(F.col("protocol"), F.col("seq")).alias("_p"),
        F.bool_or(C.is_admitted(threshold=threshold)).alias("_any"),
        F.count(F.lit(1)).alias("_n"))
    prefix, suffix = INSIGHT.split("{}")
    lines = F.array(
        F.when(F.col("_n") > 0, F.struct(F.lit(1).alias("position"), F.concat(
            F.lit(prefix), C.or_missing("_p"), F.lit(suffix)).alias("message"))),
        F.when(F.coalesce(F.col("_any"), F.lit(False)),
               F.struct(F.lit(2).alias("position"), F.lit(ACTION).alias("message"))))
    return (row.select(*by, F.explode(F.array_compact(lines)).alias("_l"))
            .select(*by, F.col("_l.position").cast("int").alias("position"), "_l.message"))


# More than this many active alerts escalate a site.
ESCALATE_ABOVE = 2


def _status(active: str, escalated: str, above: int = ESCALATE_ABOVE) -> F.Column:
    return F.when(F.col(active) > above, F.col(escalated)).otherwise(F.lit(NORMAL))


def site_status(sites: DataFrame, packets: DataFrame | None, threshold: int = C.DEFAULT_THRESHOLD,
                cap: int = C.ACTIVE_ALERT_CAP, admitted: DataFrame | None = None,
                escalate_above: int = ESCALATE_ABOVE) -> DataFrame:
    """Every site shows its escalated status once more than two alerts are active
    anywhere; otherwise Normal.

    ``admitted`` may carry a precomputed one-row ``admitted`` count.
    """
    counts = admitted if admitted is not None else admitted_count(packets, threshold)
    active = counts.select(C.capped("admitted", cap).alias("active"))
    s = sites.select("site_id", "name", "lat", "lon", "escalated_status", "rated_load")
    return (_one(s).join(F.broadcast(_one(active)), "_one")
            .select("site_id", "name", "lat", "lon",
                    _status("active", "escalated_status", escalate_above).alias("status"),
                    F.col("rated_load").alias("load"), "active"))


def site_alert_counts(packets: DataFrame, feeds: DataFrame,
                      threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    """``site_id, alerts``: distinct admitted packets per site via the feed table."""
    adm = distinct_rows(packets.select("seq", "feed_id", "is_anomaly", "confidence_score")
                        .filter(C.is_admitted(threshold=threshold)).select("seq", "feed_id"))
    f = small_side(feeds.select("feed_id", "site_id"))
    return adm.join(f, "feed_id").groupBy("site_id").agg(F.count(F.lit(1)).alias("alerts"))


def site_alert_status(sites: DataFrame, feeds: DataFrame, packets: DataFrame,
                      threshold: int = C.DEFAULT_THRESHOLD,
                      cap: int = C.ACTIVE_ALERT_CAP,
                      escalate_above: int = ESCALATE_ABOVE) -> DataFrame:
    """Per-site status from that site's own admitted alerts."""
    counts = site_alert_counts(packets, feeds, threshold)
    s = sites.select("site_id", "name", "escalated_status")
    x = s.join(counts, "site_id", "left").withColumn(
        "alerts", F.coalesce(F.col("alerts"), F.lit(0)).cast("long"))
    x = x.withColumn("active", C.capped("alerts", cap))
    return x.select("site_id", "name", "alerts", "active",
                    _status("active", "escalated_status", escalate_above).alias("status"))


def _as_of(threat_base: DataFrame, as_of) -> DataFrame:
    """One row ``as_of``: the given instant, or the latest reading."""
    if as_of is None:
        return threat_base.agg(F.max("ts").alias("as_of"))
    return threat_base.sparkSession.range(1).select(F.lit(as_of).cast("timestamp").alias("as_of"))


def _readings_window(threat_base: DataFrame, hours: int, as_of) -> DataFrame:
    """Distinct readings in the ``hours`` before ``as_of``, with ``h``:
    the point (1..hours) whose hour-long interval holds them."""
    as_of = _as_of(threat_base, as_of)
    tb = threat_base.select("ts", "site_id", "base", "source")
    x = _one(tb).join(F.broadcast(_one(as_of)), "_one").drop("_one")
    diff = F.unix_micros("as_of") - F.unix_micros("ts")
    x = x.filter((diff > 0) & (diff <= F.lit(hours * HOUR_US)))
    x = x.distinct()
    return x.withColumn("h", F.ceil(diff / F.lit(HOUR_US)).cast("int"))


def _valid_base() -> F.Column:
    return F.when(~F.isnan("base"), F.col("base"))


def threat_timeline(threat_base: DataFrame, packets: DataFrame | None, hours: int = 24,
                    weight: float = 10.0, threshold: int = C.DEFAULT_THRESHOLD,
                    cap: int = C.ACTIVE_ALERT_CAP, as_of=None,
                    admitted: DataFrame | None = None) -> DataFrame:
    """Hourly points before ``as_of`` (default: the latest reading): mean base
    level plus ``weight`` per active alert, with the threshold alongside.
    Points are not hour-aligned and the present is excluded.  ``admitted``
    may carry a precomputed one-row ``admitted`` count."""
    spine = _as_of(threat_base, as_of).select(
        "as_of", F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("h"))
    readings = _readings_window(threat_base, hours, as_of)
    per_h = readings.groupBy("h").agg(F.avg(_valid_base()).alias("_avg"))
    counts = admitted if admitted is not None else admitted_count(packets, threshold)
    active = counts.select(C.capped("admitted", cap).alias("active"))
    x = (spine.join(per_h, "h", "left")
         .withColumn("_one", F.lit(1)).join(F.broadcast(_one(active)), "_one"))
    base_avg = F.coalesce(F.col("_avg"), F.lit(0.0))
    return x.select(
        F.timestamp_micros(F.unix_micros("as_of") - F.col("h") * F.lit(HOUR_US)).alias("point_ts"),
        base_avg.alias("base_avg"),
        (base_avg + F.lit(weight) * F.col("active")).cast("double").alias("threat_level"),
        F.lit(threshold).cast("int").alias("threshold"))


def site_threat_timeline(threat_base: DataFrame, packets: DataFrame, feeds: DataFrame,
                         sites: DataFrame, hours: int = 24, weight: float = 10.0,
                         threshold: int = C.DEFAULT_THRESHOLD,
                         cap: int = C.ACTIVE_ALERT_CAP, as_of=None) -> DataFrame:
    """Per-site hourly points before ``as_of`` (default: the latest reading):
    the site's mean base level plus ``weight`` per active alert at that site."""
    spine = (_one(sites.select("site_id")).join(F.broadcast(_one(_as_of(threat_base, as_of))),
                                                "_one")
             .select("site_id", "as_of",
                     F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("h")))
    readings = _readings_window(threat_base, hours, as_of)
    per_h = readings.groupBy("site_id", "h").agg(F.avg(_valid_base()).alias("_avg"))
    counts = site_alert_counts(packets, feeds, threshold)
    x = spine.join(per_h, ["site_id", "h"], "left").join(counts, "site_id", "left")
    active = C.capped(F.coalesce(F.col("alerts"), F.lit(0)), cap)
    base_avg = F.coalesce(F.col("_avg"), F.lit(0.0))
    return x.select(
        "site_id",
        F.timestamp_micros(F.unix_micros("as_of") - F.col("h") * F.lit(HOUR_US)).alias("point_ts"),
        base_avg.alias("base_avg"),
        (base_avg + F.lit(weight) * active).cast("double").alias("threat_level"))


def threat_base_hourly(threat_base: DataFrame) -> DataFrame:
    """Readings and mean/min/max base level per site and UTC hour."""
    d = threat_base.select("ts", "site_id", "base", "source").distinct()
    v = _valid_base()
    return (d.groupBy("site_id", C.utc_hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg(v).alias("mean_base"),
                 F.min(v).alias("min_base"), F.max(v).alias("max_base")))


def active_threat_history(packets: DataFrame, threshold: int = C.DEFAULT_THRESHOLD,
                          cap: int = C.ACTIVE_ALERT_CAP, by: Sequence[str] = ()) -> DataFrame:
    """Active alert count after each packet, and whether it exceeds two.

    Without groups only the first ``cap`` admitted packets ever change the
    capped count, so their ``seq`` values (at most ``cap`` numbers) are found
    with a top-k and every packet counts how many of them it has passed; no
    ordered window over the whole history is needed.  Per group, a running
    count over ``seq`` ranges does the same work in parallel.
    """
    by = list(by)
    if by:
        d = distinct_rows(packets.select("seq", *by, "is_anomaly", "confidence_score"))
        x = ordered.running_count(d, C.is_admitted(threshold=threshold), "_cnt", by=by,
                                  bounds_from=packets.select("seq", *by))
        return x.select(*by, "seq", C.capped("_cnt", cap).alias("active")).withColumn(
            "escalated", F.col("active") > 2)
    adm = packets.select("seq", "is_anomaly", "confidence_score").filter(
        C.is_admitted(threshold=threshold))
    first = [r[0] for r in distinct_rows(adm.select("seq")).orderBy("seq").limit(cap).collect()]
    marks = F.array(*[F.lit(s).cast("long") for s in first]) if first else F.array().cast(
        "array<bigint>")
    d = distinct_rows(packets.select("seq"))
    active = F.size(F.filter(marks, lambda m: m <= F.col("seq"))).cast("int")
    return d.select("seq", active.alias("active")).withColumn(
        "escalated", F.col("active") > 2)
