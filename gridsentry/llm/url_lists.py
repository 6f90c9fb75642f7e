"""Dated URL lists applied to captured pages as of their fetch time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.session import cut_lineage


def url_host(url: str | Column) -> Column:
    """The lower-case host of an absolute URL; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
    host = F.regexp_replace(host, r"\.+$", "")
    return F.when(host != "", host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list``, ``domain``, ``since`` and ``until`` (null: still in force) from dated
    entries (list, domain, at, listed).

    An entry holds until the next one for the same list and domain.  Of entries
    at the same instant a listing wins over a removal.  Entries without a domain,
    date or state are ignored.
    """
    order = Window.partitionBy("list", "domain").orderBy("at")
    return (entries.select("list", F.lower("domain").alias("domain"), "at", "listed")
            .filter("domain is not null and at is not null and listed is not null")
            .groupBy("list", "domain", "at").agg(F.max("listed").alias("listed"))
            .withColumn("until", F.lead("at").over(order)).filter("listed")
            .select("list", "domain", F.col("at").alias("since"), "until"))


def filter_urls(captures: DataFrame, entries: DataFrame, url: str = "url",
                fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``host``, ``lists`` (the lists that held the host or a parent
    domain when the page was fetched, sorted) and ``blocked`` (any did).

    Every capture is joined with the validity intervals on its host and each
    parent domain, and keeps the interval that its fetch time falls into.
    Intervals include their start and exclude their end.  A capture without a
    host or fetch time is on no list.  Clashing columns are replaced.
    """
    added = ("host", "lists", "blocked")
    rows = cut_lineage(captures.select(*[c for c in captures.columns if c not in added],
                                       url_host(url).alias("host"))
                       .withColumn("_row", F.monotonically_increasing_id()))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = (rows.filter(F.col("host").isNotNull() & F.col(fetched_at).isNotNull())
             .select("_row", F.col(fetched_at).alias("_at"), F.explode(parents).alias("domain")))
    active = (asked.join(validity_intervals(entries), "domain")
              .filter((F.col("_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("_at") < F.col("until")))))
    found = active.groupBy("_row").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    return (rows.join(found, "_row", "left").drop("_row")
            .withColumn("lists", F.coalesce("lists", F.array().cast("array<string>")))
            .withColumn("blocked", F.size("lists") > 0))
