"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shown in place of a missing value.
MISSING_TEXT = "N/A"

# Alert type -> display severity and icon.
SEVERITY_BY_TYPE = {"critical": "danger", "warning": "warning", "info": "info"}
ICON_BY_TYPE = {"critical": "🔴", "warning": "🟡", "info": "🔵"}

# Log sources on the correlation timeline, in lane order 1, 2, 3.
LANE_SOURCES = ("network", "scada", "sensor")

# Event statuses that make a log abnormal.
ABNORMAL_STATUSES = ("critical", "suspicious")

# Status labels in the command log.
ANOMALY_STATUS = "🔴 Anomaly"
NORMAL_STATUS = "🟢 Normal"

DEFAULT_THRESHOLD = 75
ACTIVE_ALERT_CAP = 20


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def or_missing(c: str | Column) -> Column:
    """The value as text, or ``N/A`` when it is null."""
    return F.coalesce(col(c).cast("string"), F.lit(MISSING_TEXT))


def is_anomalous(label: str | Column = "is_anomaly") -> Column:
    """True exactly when the label equals 1; 0, 2, -1 and null are normal."""
    return F.coalesce(col(label) == 1, F.lit(False))


def is_admitted(label: str | Column = "is_anomaly",
                score: str | Column = "confidence_score",
                threshold: int | Column = DEFAULT_THRESHOLD) -> Column:
    """Anomalous with a confidence at or above the threshold (null never)."""
    thr = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return is_anomalous(label) & F.coalesce(col(score) >= thr, F.lit(False))


def alert_message(source: str | Column = "source",
                  destination: str | Column = "destination") -> Column:
    """Alert text; it names TCP whatever the protocol."""
    return F.concat(F.lit("Anomalous TCP traffic detected from "), or_missing(source),
                    F.lit(" to "), or_missing(destination))


def finite_or_null(c: str | Column) -> Column:
    """The value with NaN and +/- infinity replaced by null."""
    c = col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)
                  ).otherwise(c).cast("double")


def utc_clock(ts: str | Column) -> Column:
    """``HH:mm:ss`` of an instant in UTC, independent of the session zone."""
    secs = F.pmod(F.floor(F.unix_micros(col(ts)) / F.lit(1_000_000)), F.lit(86_400))
    return F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"),
                           ((secs % 3600) / 60).cast("int"), (secs % 60).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The instant truncated to its UTC clock hour."""
    hour_us = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(col(ts)) / hour_us) * hour_us)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference of two instants in seconds, microsecond precision."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(1_000_000.0)


def lane(source: str | Column = "source", lanes=LANE_SOURCES) -> Column:
    """Timeline lane: 1 network, 2 scada, 3 sensor (exact text), else null."""
    s = col(source)
    expr = None
    for i, name in enumerate(lanes, start=1):
        expr = F.when(s == name, F.lit(i)) if expr is None else expr.when(s == name, F.lit(i))
    return expr.cast("int")


def is_abnormal(status: str | Column = "event.status") -> Column:
    """True exactly when the status is critical or suspicious (exact text)."""
    return F.coalesce(col(status).isin(*ABNORMAL_STATUSES), F.lit(False))


def capped(c: str | Column, cap: int = ACTIVE_ALERT_CAP) -> Column:
    return F.least(col(c), F.lit(cap)).cast("int")


def rounded_ms_text(seconds: str | Column) -> Column:
    """Response time in ms, rounded half to even, as ``<n>ms``; N/A if not finite."""
    ms = finite_or_null(seconds) * F.lit(1000.0)
    return F.when(ms.isNull(), F.lit(MISSING_TEXT)).otherwise(
        F.concat(F.format_string("%.0f", F.rint(ms)), F.lit("ms")))


def truncated_ms(seconds: str | Column) -> Column:
    """Response time in whole ms, truncated toward zero; null if not finite."""
    return (finite_or_null(seconds) * F.lit(1000.0)).try_cast("long")
