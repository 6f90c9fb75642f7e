"""Order-dependent scans that stay parallel on skewed or unkeyed input.

A window such as ``avg(x) OVER (ORDER BY seq ROWS 9 PRECEDING)`` without a
partition key runs in a single task, and a window partitioned by a hot key
(one busy feed, a reused correlation id) runs that key in one task.  The
functions here split only the *hot* groups: a group is hot when it holds more
than ``max(total / n_buckets, min_split_rows)`` rows, so there are at most
``n_buckets`` hot groups and their list is safe to broadcast.  A hot group's
order column is cut into value ranges ("buckets") at approximate quantiles,
so each range holds a similar share of rows.  Every (group, bucket) is
scanned with an ordinary window; ordinary groups are one bucket and need
nothing more.  For hot groups a small summary table (one row per hot group
and bucket) carries what crosses bucket borders: row counts for positions,
running totals and maxima, the last few values for row frames and the first
row for "next" links.  The windowed rows are checkpointed once so the summary
and the final join read them without recomputing the input; the join is on
the same keys the rows are already partitioned by.

Group keys may be null (all nulls form one group): they are replaced by a
value-and-null-flag pair of columns for partitioning and joining.

Sizing (row count, hot groups, bucket bounds) is read from ``bounds_from``
when given, typically the raw table before deduplication, so it costs a
narrow scan and map-side aggregates rather than another pass over the
deduplicated input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"
HOT = "_hot"
# Groups up to this many rows are always scanned in one task; the session
# setting ``gridsentry.ordered.minSplitRows`` overrides it.
MIN_SPLIT_ROWS = 100_000
MIN_SPLIT_ROWS_CONF = "gridsentry.ordered.minSplitRows"


def _default_buckets(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def _search(value: Column, bounds: list[int]) -> Column:
    """Bucket id = number of bounds <= value.

    A binary search over one constant array: ever smaller steps are taken while
    the bound they lead to is not above the value, so the expression keeps its size
    however many buckets there are.
    """
    if not bounds:
        return F.lit(0)
    listed = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.try_element_at(listed, at + step) <= value, at + step).otherwise(at))


def _stand_in(field: T.StructField) -> Column:
    c = F.col(field.name)
    t = field.dataType
    if isinstance(t, T.StringType):
        return F.coalesce(c, F.lit(""))
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                      T.DoubleType, T.DecimalType)):
        return F.coalesce(c, F.lit(0).cast(t))
    if isinstance(t, T.BooleanType):
        return F.coalesce(c, F.lit(False))
    return F.coalesce(c.cast("string"), F.lit(""))


def _with_keys(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add null-safe key columns ``_kv<i>``/``_kn<i>`` for each group column."""
    keys = []
    fields = {f.name: f for f in df.schema.fields}
    for i, c in enumerate(by):
        df = df.withColumn(f"_kv{i}", _stand_in(fields[c])).withColumn(
            f"_kn{i}", F.col(c).isNull())
        keys += [f"_kv{i}", f"_kn{i}"]
    return df, keys


class _Plan:
    """Bucket assignment for one scan: which groups are split, and where."""

    def __init__(self, df: DataFrame, by: Sequence[str], order_long: Column,
                 n_buckets: int | None, min_split_rows: int | None,
                 bounds_from: DataFrame | None):
        if min_split_rows is None:
            conf = df.sparkSession.conf.get(MIN_SPLIT_ROWS_CONF, None)
            min_split_rows = int(conf) if conf else MIN_SPLIT_ROWS
        src = bounds_from if bounds_from is not None else df
        n = n_buckets or _default_buckets(df)
        self.hot = None
        self.expr = F.lit(0)
        self.split = False
        if n <= 1:
            return
        total = src.count()
        threshold = max(min_split_rows, total // n)
        self.split = total > threshold if by else total > min_split_rows
        if not self.split:
            return
        if by:
            src_k, keys = _with_keys(src, by)
            hot = (src_k.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
                   .filter(F.col("_cnt") > threshold).drop("_cnt"))
            # At most total / threshold <= n groups pass the filter.
            rows = hot.collect()
            if not rows:
                self.split = False
                return
            spark = df.sparkSession
            self.hot = spark.createDataFrame(rows, hot.schema).withColumn(HOT, F.lit(True))
            src = src_k.join(F.broadcast(self.hot), keys)
        probs = [i / n for i in range(1, n)]
        row = src.select(order_long.alias("_v")).agg(
            F.percentile_approx("_v", probs, 10_000).alias("b")).first()
        bounds = sorted({int(b) for b in (row["b"] or []) if b is not None})
        self.expr = _search(order_long, bounds)

    def apply(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Add ``_hot`` and ``_bucket`` to ``df`` (which has the key columns)."""
        if not self.split:
            return df.withColumn(HOT, F.lit(False)).withColumn(BUCKET, F.lit(0))
        if self.hot is None:
            x = df.withColumn(HOT, F.lit(True))
        else:
            x = df.join(F.broadcast(self.hot), keys, "left").withColumn(
                HOT, F.coalesce(F.col(HOT), F.lit(False)))
        return x.withColumn(BUCKET, F.when(F.col(HOT), self.expr).otherwise(F.lit(0))
                            .cast("int"))


def _setup(df, by, order_long, n_buckets, min_split_rows, bounds_from):
    plan = _Plan(df, by, order_long, n_buckets, min_split_rows, bounds_from)
    x, keys = _with_keys(df, by)
    return plan, plan.apply(x, keys), keys


def _finish(x: DataFrame, plan: _Plan, keys: list[str], summarize, defaults: dict,
            drop: list[str]) -> DataFrame:
    """Join the per-bucket summary of hot groups back onto the rows.

    ``summarize(rows)`` builds the summary from the windowed rows of hot
    groups: one row per (keys, bucket) with the columns named in ``defaults``
    (neutral values for rows of ordinary groups).
    """
    if plan.split:
        from gridsentry.session import cut_lineage

        x = cut_lineage(x)
        summary = summarize(x.filter(F.col(HOT)))
        x = x.join(summary, [*keys, BUCKET], "left")
    for c, v in defaults.items():
        x = x.withColumn(c, F.coalesce(F.col(c), v) if plan.split else v)
    return x.drop(*keys, HOT, BUCKET, *drop)


def _summary_window(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(BUCKET)


def trailing_mean(df: DataFrame, value: str, out: str, preceding: int = 9,
                  include_current: bool = True, by: Sequence[str] = (),
                  order: str = "seq", position: str | None = None,
                  n_buckets: int | None = None, min_split_rows: int | None = None,
                  bounds_from: DataFrame | None = None) -> DataFrame:
    """Mean of the non-null ``value`` over a trailing row frame, per ``by``.

    The frame is the ``preceding`` rows before each row in ``order`` plus the
    row itself when ``include_current``; it never crosses ``by`` groups.
    ``df`` must hold one row per ``order`` value within a group.
    Optionally adds ``position``: the 0-based index of the row in its group.
    """
    plan, x, keys = _setup(df, by, F.col(order), n_buckets, min_split_rows, bounds_from)
    part = [*keys, BUCKET]
    w = Window.partitionBy(*part).orderBy(order)
    hi = 0 if include_current else -1
    frame = w.rowsBetween(-preceding, hi)
    x = (x.withColumn("_i", F.row_number().over(w) - 1)
          .withColumn("_s", F.sum(value).over(frame))
          .withColumn("_c", F.count(value).over(frame))
          .withColumn("_avg", F.avg(value).over(frame)))
    if plan.split:
        x = (x.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*part)))
              .withColumn("_r", F.row_number().over(
                  Window.partitionBy(*part).orderBy(F.col(order).desc()))))

    def summarize(rows: DataFrame) -> DataFrame:
        tail = F.sort_array(F.collect_list(F.when(F.col("_r") <= preceding, F.struct(
            F.col(order).alias("o"), F.col(value).alias("v")))))
        s = rows.groupBy(*part).agg(F.first("_n").alias("_n"), tail.alias("_tail"))
        sw = _summary_window(keys)
        prev = F.sort_array(F.flatten(F.collect_list("_tail").over(
            sw.rowsBetween(-preceding, -1))))
        return (s.withColumn("_off", F.sum("_n").over(
                    sw.rowsBetween(Window.unboundedPreceding, -1)))
                 .withColumn("_prev", prev)
                 .withColumn("_halo", F.slice("_prev", F.greatest(
                     F.size("_prev") - preceding + 1, F.lit(1)), preceding))
                 .select(*part, "_off", "_halo"))

    elem = T.StructType([T.StructField("o", df.schema[order].dataType),
                         T.StructField("v", df.schema[value].dataType)])
    y = _finish(x, plan, keys, summarize,
                {"_off": F.lit(0).cast("long"), "_halo": F.array().cast(T.ArrayType(elem))},
                drop=[])
    need = F.greatest(F.lit(preceding) - F.col("_i"), F.lit(0))
    part_halo = F.when(need > 0, F.slice("_halo", F.greatest(
        F.size("_halo") - need + 1, F.lit(1)), need)).otherwise(F.array().cast(
            T.ArrayType(elem)))
    hsum = F.aggregate(part_halo, F.lit(0.0),
                       lambda acc, e: acc + F.coalesce(e["v"], F.lit(0.0)))
    hcnt = F.size(F.filter(part_halo, lambda e: e["v"].isNotNull()))
    total = F.col("_c") + hcnt
    combined = F.when(total > 0, (F.coalesce(F.col("_s"), F.lit(0.0)) + hsum) / total)
    y = y.withColumn(out, F.when((need == 0) | (F.size("_halo") == 0), F.col("_avg"))
                     .otherwise(combined).cast("double"))
    if position:
        y = y.withColumn(position, (F.col("_off") + F.col("_i")).cast("long"))
    return y.drop("_i", "_s", "_c", "_avg", "_n", "_r", "_off", "_halo")


def running_count(df: DataFrame, flag: Column, out: str, by: Sequence[str] = (),
                  order: str = "seq", n_buckets: int | None = None,
                  min_split_rows: int | None = None,
                  bounds_from: DataFrame | None = None,
                  order_long: Column | None = None) -> DataFrame:
    """Number of rows with ``flag`` true at or before each row, per ``by``.

    ``order`` should be unique within a group; ``order_long`` is a long that
    sorts like it (needed for timestamps: their epoch microseconds).
    """
    ov = order_long if order_long is not None else F.col(order)
    plan, x, keys = _setup(df.withColumn("_f", flag.cast("long")), by, ov,
                           n_buckets, min_split_rows, bounds_from)
    part = [*keys, BUCKET]
    w = Window.partitionBy(*part).orderBy(order)
    x = x.withColumn("_loc", F.sum("_f").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    def summarize(rows: DataFrame) -> DataFrame:
        s = rows.groupBy(*part).agg(F.sum("_f").alias("_t"))
        return s.withColumn("_pre", F.sum("_t").over(_summary_window(keys).rowsBetween(
            Window.unboundedPreceding, -1))).drop("_t")

    y = _finish(x, plan, keys, summarize, {"_pre": F.lit(0).cast("long")}, drop=[])
    return y.withColumn(out, (F.col("_pre") + F.col("_loc")).cast("long")).drop(
        "_f", "_loc", "_pre")


def prior_max(df: DataFrame, value: str, out: str, by: Sequence[str] = (),
              order: str = "seq", n_buckets: int | None = None,
              min_split_rows: int | None = None,
              bounds_from: DataFrame | None = None) -> DataFrame:
    """Largest ``value`` among rows strictly before each row in ``order``."""
    plan, x, keys = _setup(df, by, F.col(order), n_buckets, min_split_rows, bounds_from)
    part = [*keys, BUCKET]
    w = Window.partitionBy(*part).orderBy(order)
    x = x.withColumn("_loc", F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1)))

    def summarize(rows: DataFrame) -> DataFrame:
        s = rows.groupBy(*part).agg(F.max(value).alias("_m"))
        return s.withColumn("_pre", F.max("_m").over(_summary_window(keys).rowsBetween(
            Window.unboundedPreceding, -1))).drop("_m")

    y = _finish(x, plan, keys, summarize,
                {"_pre": F.lit(None).cast(df.schema[value].dataType)}, drop=[])
    return y.withColumn(out, F.greatest("_loc", "_pre")).drop("_loc", "_pre")


def previous_in_order(df: DataFrame, value: str, out: str, by: Sequence[str] = (),
                      order_long: Column | None = None, n_buckets: int | None = None,
                      min_split_rows: int | None = None,
                      bounds_from: DataFrame | None = None) -> DataFrame:
    """For rows sorted by ``value`` within ``by``: the value of the row before.

    ``order_long`` is a long that sorts like ``value`` (for timestamps, their
    epoch microseconds).  Equal values are adjacent, so ties yield an equal
    previous value.
    """
    ov = order_long if order_long is not None else F.col(value)
    plan, x, keys = _setup(df, by, ov, n_buckets, min_split_rows, bounds_from)
    part = [*keys, BUCKET]
    x = x.withColumn("_loc", F.lag(value).over(Window.partitionBy(*part).orderBy(value)))

    def summarize(rows: DataFrame) -> DataFrame:
        s = rows.groupBy(*part).agg(F.max(value).alias("_m"))
        return s.withColumn("_pre", F.max("_m").over(_summary_window(keys).rowsBetween(
            Window.unboundedPreceding, -1))).drop("_m")

    y = _finish(x, plan, keys, summarize,
                {"_pre": F.lit(None).cast(df.schema[value].dataType)}, drop=[])
    return y.withColumn(out, F.coalesce("_loc", "_pre")).drop("_loc", "_pre")


def next_in_order(df: DataFrame, order: Sequence[str], carry: Sequence[str], prefix: str,
                  by: Sequence[str] = (), order_long: Column | None = None,
                  n_buckets: int | None = None, min_split_rows: int | None = None,
                  bounds_from: DataFrame | None = None) -> DataFrame:
    """Attach the next row's ``order`` and ``carry`` columns as ``<prefix><name>``.

    Rows are sorted by ``order`` (lexicographic) within ``by``; buckets are
    ranges of ``order_long`` (defaults to the first order column), which
    must sort like the first order column.  The last row of a group gets
    nulls.
    """
    order = list(order)
    fields = [*order, *[c for c in carry if c not in order]]
    ov = order_long if order_long is not None else F.col(order[0])
    plan, x, keys = _setup(df, by, ov, n_buckets, min_split_rows, bounds_from)
    part = [*keys, BUCKET]
    nxt = F.struct(*[F.col(c) for c in fields])
    x = x.withColumn("_loc", F.lead(nxt).over(Window.partitionBy(*part).orderBy(*order)))

    def summarize(rows: DataFrame) -> DataFrame:
        s = rows.groupBy(*part).agg(F.min(nxt).alias("_first"))
        return s.withColumn("_after", F.lead("_first").over(_summary_window(keys))
                            ).drop("_first")

    struct_type = df.select(nxt.alias("s")).schema["s"].dataType
    y = _finish(x, plan, keys, summarize, {"_after": F.lit(None).cast(struct_type)}, drop=[])
    y = y.withColumn("_next", F.coalesce("_loc", "_after"))
    for c in fields:
        y = y.withColumn(f"{prefix}{c}", F.col("_next").getField(c))
    return y.drop("_loc", "_after", "_next")


def positions(df: DataFrame, out: str, by: Sequence[str] = (), order: str = "seq",
              n_buckets: int | None = None, min_split_rows: int | None = None,
              bounds_from: DataFrame | None = None) -> DataFrame:
    """0-based position of each row in ``order`` within ``by`` groups."""
    y = running_count(df, F.lit(True), "_cnt", by=by, order=order, n_buckets=n_buckets,
                      min_split_rows=min_split_rows, bounds_from=bounds_from)
    return y.withColumn(out, (F.col("_cnt") - 1).cast("long")).drop("_cnt")


def nearest_of_other(df: DataFrame, group: str, value: str, order: str = "seq",
                     n_buckets: int | None = None, min_split_rows: int | None = None,
                     bounds_from: DataFrame | None = None) -> DataFrame:
    """Attach ``<value>_before`` and ``<value>_after``: the value of the nearest
    earlier and later row, in ``order`` over the whole table, whose ``group`` differs.

    ``order`` is unique and ``group`` never null.  A bucket in which one group fills
    the border takes the value from beyond it: three or four rows per bucket hold all
    that can be needed there.
    """
    plan, x, _ = _setup(df, (), F.col(order), n_buckets, min_split_rows, bounds_from)
    row = F.struct(F.col(order).alias("o"), F.col(group).alias("g"), F.col(value).alias("v"))

    def attach(rows: DataFrame, row: Column, part: list) -> DataFrame:
        """``_before`` and ``_after`` of every row within its part."""
        w = Window.partitionBy(*part)
        for out, way in (("_before", row["o"].asc()), ("_after", row["o"].desc())):
            ordered = w.orderBy(way)
            rows = rows.withColumn("_last", F.lag(row).over(ordered))
            rows = rows.withColumn(out, F.last(F.when(F.col("_last")["g"] != row["g"], F.col("_last")),
                                               ignorenulls=True)
                                   .over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        return rows.drop("_last")

    def summarize(rows: DataFrame) -> DataFrame:
        first, last = F.min(F.struct(row.alias("r"), "_after")), F.max(F.struct(row.alias("r"), "_before"))
        ends = rows.groupBy(BUCKET).agg(first.alias("_f"), last.alias("_l"))
        border = (ends.select(F.explode(F.array_compact(F.array("_f.r", "_f._after", "_l._before", "_l.r"))).alias("r"))
                  .distinct())
        found = attach(border, F.col("r"), []).select(F.col("r.o").alias("o"), "_before", "_after")
        a, b = found.alias("a"), found.alias("b")
        return (ends.join(a, F.col("_f.r.o") == F.col("a.o")).join(b, F.col("_l.r.o") == F.col("b.o"))
                .select(BUCKET, F.col("a._before").alias("_earlier"), F.col("b._after").alias("_later")))

    none = F.lit(None).cast(df.select(row.alias("r")).schema["r"].dataType)
    y = _finish(attach(x, row, [BUCKET]), plan, [], summarize, {"_earlier": none, "_later": none}, drop=[])
    return (y.withColumn(f"{value}_before", F.coalesce("_before", "_earlier")["v"])
            .withColumn(f"{value}_after", F.coalesce("_after", "_later")["v"])
            .drop("_before", "_after", "_earlier", "_later"))
