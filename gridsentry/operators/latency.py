"""Response-time baselines, deviations, feed silences and forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.functions import columns as C
from gridsentry.operators import ordered
from gridsentry.operators.joins import small_side
from gridsentry.operators.retention import distinct_rows, retain_last


def response_baseline(packets: DataFrame, window: int = 10, last: int = 60,
                      by: Sequence[str] = ()) -> DataFrame:
    """Position, actual and trailing mean over the newest ``last`` packets
    (per ``by`` group).

    Retention comes first, so the first ``window - 1`` positions average
    over shorter frames even when older packets exist.
    """
    by = list(by)
    kept = retain_last(packets.select("seq", *by, "response_time"), last, by=by)
    w = Window.partitionBy(*by).orderBy("seq")
    x = kept.select(*by, "seq", C.finite_or_null("response_time").alias("actual"))
    return x.select(
        *by, (F.row_number().over(w) - 1).cast("int").alias("position"), "seq", "actual",
        F.avg("actual").over(w.rowsBetween(-(window - 1), 0)).alias("baseline"))


def response_baseline_all(packets: DataFrame, window: int = 10, by: list[str] | None = None,
                          n_buckets: int | None = None) -> DataFrame:
    """Trailing ``window``-packet mean for every packet ever received (per ``by``)."""
    by = list(by or [])
    d = distinct_rows(packets.select("seq", *by, "response_time"))
    x = d.select(*by, "seq", C.finite_or_null("response_time").alias("actual"))
    y = ordered.trailing_mean(x, "actual", "baseline", preceding=window - 1, by=by,
                              position="position", n_buckets=n_buckets,
                              bounds_from=packets.select("seq", *by))
    return y.select(*by, "position", "seq", "actual", "baseline")


def site_response_baseline(packets: DataFrame, feeds: DataFrame, window: int = 10,
                           n_buckets: int | None = None) -> DataFrame:
    """Trailing ``window``-packet mean response time per site over all history.

    Packets belong to the site of their feed (the feed table is a small
    dimension, broadcast behind a size check); packets of unknown feeds are
    left out.  A busy site is split into ranges of arrival like any hot group.
    """
    f = small_side(feeds.select("feed_id", "site_id"))
    d = distinct_rows(packets.select("seq", "feed_id", "response_time"))
    x = d.join(f, "feed_id").select("site_id", "seq",
                                    C.finite_or_null("response_time").alias("actual"))
    raw = packets.select("seq", "feed_id").join(f, "feed_id").select("seq", "site_id")
    y = ordered.trailing_mean(x, "actual", "baseline", preceding=window - 1, by=["site_id"],
                              position="position", n_buckets=n_buckets, bounds_from=raw)
    return y.select("site_id", "position", "seq", "actual", "baseline")


def latency_deviation(packets: DataFrame, factor: float = 3.0, window: int = 10,
                      n_buckets: int | None = None) -> DataFrame:
    """Packets whose response time exceeds ``factor`` x the mean of the
    ``window`` packets just before them on the same feed."""
    d = distinct_rows(packets.select("seq", "feed_id", "response_time"))
    x = d.select("feed_id", "seq", C.finite_or_null("response_time").alias("actual"))
    y = ordered.trailing_mean(x, "actual", "expected", preceding=window,
                              include_current=False, by=["feed_id"], n_buckets=n_buckets,
                              bounds_from=packets.select("seq", "feed_id"))
    return (y.filter(F.col("actual").isNotNull() & (F.col("expected") > 0)
                     & (F.col("actual") > F.lit(factor) * F.col("expected")))
            .select("feed_id", "seq", "actual", "expected",
                    (F.col("actual") / F.col("expected")).alias("ratio")))


def feed_silence(packets: DataFrame, gap_seconds: float = 600.0,
                 n_buckets: int | None = None) -> DataFrame:
    """Gaps longer than ``gap_seconds`` between consecutive packets of a feed,
    in event-time order."""
    d = distinct_rows(packets.select("seq", "feed_id", "ts")).select("feed_id", "ts")
    y = ordered.previous_in_order(d, "ts", "_prev", by=["feed_id"],
                                  order_long=F.unix_micros("ts"), n_buckets=n_buckets,
                                  bounds_from=packets.select("feed_id", "ts"))
    gap = C.seconds_between("ts", "_prev")
    return (y.filter(F.col("_prev").isNotNull() & (gap > F.lit(gap_seconds)))
            .select("feed_id", F.col("_prev").alias("gap_start"), F.col("ts").alias("gap_end"),
                    gap.alias("gap_seconds")))


def latency_forecast(packets: DataFrame, half_life_hours: float = 6.0) -> DataFrame:
    """Forecast each feed's mean response time (ms) for the hour after the
    newest reading of any feed.

    Hourly means of finite, non-negative response times are combined with
    exponentially decaying weights (half-life ``half_life_hours``) over the
    feed's whole history, together with a same-hour-of-day mean as a daily-seasonality check.  The weighted mean is
    a plain aggregation, so it parallelises by feed and hour.
    """
    d = distinct_rows(packets.select("seq", "feed_id", "ts", "response_time"))
    v = C.finite_or_null("response_time")
    x = d.filter(v >= 0).select("feed_id", C.utc_hour("ts").alias("hour"),
                               (v * F.lit(1000.0)).alias("ms"))
    hourly = x.groupBy("feed_id", "hour").agg(F.avg("ms").alias("mean_ms"),
                                               F.count(F.lit(1)).alias("n"))
    last = hourly.groupBy("feed_id").agg(F.max("hour").alias("last_hour"))
    newest = last.agg(F.max("last_hour").alias("newest"))
    h = hourly.join(last, "feed_id").crossJoin(F.broadcast(newest))
    age = (F.unix_micros("last_hour") - F.unix_micros("hour")) / F.lit(3_600_000_000.0)
    h = h.withColumn("age", age)
    wt = F.pow(F.lit(0.5), F.col("age") / F.lit(half_life_hours))
    next_hour = F.timestamp_micros(F.unix_micros("newest") + F.lit(3_600_000_000))
    hour_of_day = (lambda t: F.pmod(F.floor(F.unix_micros(t) / F.lit(3_600_000_000)), F.lit(24)))
    same_hour = hour_of_day(F.col("hour")) == hour_of_day(next_hour)
    return (h.groupBy("feed_id", "newest")
            .agg((F.sum(wt * F.col("mean_ms")) / F.sum(wt)).alias("forecast_ms"),
                 F.avg(F.when(same_hour, F.col("mean_ms"))).alias("same_hour_ms"),
                 F.count(F.lit(1)).alias("history_hours"),
                 F.sum("n").alias("history_packets"))
            .select("feed_id", next_hour.alias("forecast_hour"), "forecast_ms", "same_hour_ms",
                    F.col("history_hours").cast("long"), F.col("history_packets").cast("long")))
