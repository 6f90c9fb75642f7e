"""Structured Streaming jobs that keep the monitor views current.

Three patterns, chosen per view:

* **Append sinks** (packets, alerts): the stream is filtered, deduplicated by
  ``seq`` with Spark's streaming state where needed, and written by the Parquet
  file sink, whose commit log makes the output exactly once across restarts.
  Where nearly every packet or log is passed on (deduplicated packets, log
  table), the seen ``seq`` values are kept as intervals instead.
* **Keyed aggregates** (hourly alert rates, chain summaries, per-site
  alerts): Spark's streaming aggregation state in update mode; each batch's
  changed keys go to a keyed table and readers take the newest row per
  key.  Late rows are never dropped because no watermark evicts state.
* **Count-bounded views** (last 20 alerts, last 500 packets, last 200 logs,
  trailing means): ``foreachBatch`` combines the previous small snapshot
  with the new micro-batch using the same batch operators as the
  ``plans`` package, and writes the next snapshot version.  The state is
  bounded by the view size, not by the stream.

Every job takes explicit sink and checkpoint folders; ``trigger`` defaults to
``availableNow`` (process what has landed, then stop) and can be any
``DataStreamWriter.trigger`` keyword set, such as
``{"processingTime": "2 seconds"}`` for a monitor that refreshes itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridsentry.functions import columns as C
from gridsentry.operators import alerts, correlation, ordered, protocols, status
from gridsentry.operators.joins import small_side
from gridsentry.operators.retention import rank_newest, retain_last
from gridsentry.sources import capture_csv
from gridsentry.sources.tables import PACKET_SCHEMA, SENSOR_LOG_SCHEMA
from gridsentry.streaming import snapshots as S
from gridsentry.streaming.seen import pass_once

AVAILABLE_NOW = {"availableNow": True}


def _start(writer, checkpoint: str, trigger: dict | None, sink: str | None = None
           ) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    q = w.start(sink) if sink else w.start()
    if (trigger or AVAILABLE_NOW).get("availableNow"):
        q.awaitTermination()
    return q


def _for_each_batch(stream: DataFrame, fn, checkpoint: str, trigger: dict | None,
                    update: bool = False) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn)
    if update:
        writer = writer.outputMode("update")
    return _start(writer, checkpoint, trigger)


# ---------------------------------------------------------------- append sinks

def start_packet_copy(packets: DataFrame, sink: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Deliver every packet row once to ``sink`` (copies kept as delivered)."""
    return _start(packets.writeStream.format("parquet"), checkpoint, trigger, sink)


def start_packet_dedup(packets: DataFrame, sink: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Pass each distinct packet once, however far apart its copies arrive."""
    return _append_once(packets, lambda rows: rows, sink, checkpoint, trigger)


def start_alert_sink(packets: DataFrame, sink: str, checkpoint: str,
                     threshold: int = C.DEFAULT_THRESHOLD,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append admitted alerts (one per distinct packet) to the alert table.

    Admission is stateless and happens first, so the deduplication state
    holds only admitted packets.
    """
    adm = packets.filter(C.is_admitted(threshold=threshold)).dropDuplicates(["seq"])
    return _start(alerts.derive_alerts(adm, keep=["feed_id"]).writeStream.format("parquet"),
                  checkpoint, trigger, sink)


def start_log_ingest(logs: DataFrame, sink: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct log once, with status, code, lane and abnormal flag."""
    def table(rows: DataFrame) -> DataFrame:
        return rows.select("seq", "ts", "site_id", "source", F.col("event.status").alias("status"),
                           F.col("event.code").cast("int").alias("code"), "correlation_id",
                           C.lane("source").alias("lane"), C.is_abnormal("event.status").alias("abnormal"))
    return _append_once(logs, table, sink, checkpoint, trigger)


def _append_once(stream: DataFrame, form, sink: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Append ``form(rows)`` for the rows of each batch that no earlier one held.  What
    was seen is kept in a folder of ``sink`` that readers pass over."""
    def step(batch: DataFrame, batch_id: int) -> None:
        fresh = pass_once(batch, f"{sink}/_seen", batch_id)
        S.append_rows(form(fresh), sink, batch_id)
        fresh.unpersist()
    return _for_each_batch(stream, step, checkpoint, trigger)


def read_log_table(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).drop(S.VERSION)


def read_sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(sink).select(*schema.names)


# -------------------------------------------------------------- keyed aggregates

RATE_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampType()), T.StructField("protocol", T.StringType()),
    T.StructField("packets", T.LongType()), T.StructField("anomalous", T.LongType()),
    T.StructField("admitted", T.LongType())])


def _updates(table: str, keys: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        S.write_updates(batch, table, batch_id, keys)
    return write


def start_alert_rate_hourly(packets: DataFrame, table: str, checkpoint: str,
                            threshold: int = C.DEFAULT_THRESHOLD,
                            trigger: dict | None = None) -> StreamingQuery:
    """Hourly packet, anomaly and admitted counts per protocol by event hour."""
    agg = alerts.alert_rate_hourly(packets, threshold)
    return _for_each_batch(agg, _updates(table, ["hour", "protocol"]), checkpoint, trigger, update=True)


def read_alert_rate_hourly(spark: SparkSession, table: str) -> DataFrame:
    return S.latest_per_key(spark, table, RATE_SCHEMA, ["hour", "protocol"])


CHAIN_STATE_SCHEMA = T.StructType([
    T.StructField("correlation_id", T.StringType()), T.StructField("n_logs", T.LongType()),
    T.StructField("first_ts", T.TimestampType()), T.StructField("last_ts", T.TimestampType()),
    T.StructField("abnormal_logs", T.LongType()), T.StructField("n_network", T.LongType()),
    T.StructField("n_scada", T.LongType()), T.StructField("n_sensor", T.LongType())])


def start_chain_summary(logs: DataFrame, table: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Per-chain counts, time span and per-source logs, late logs included."""
    d = logs.dropDuplicates(["seq"])
    src = F.col("source")
    agg = (d.groupBy("correlation_id")
           .agg(F.count(F.lit(1)).alias("n_logs"), F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.count_if(C.is_abnormal("event.status")).alias("abnormal_logs"),
                F.count_if(src == "network").alias("n_network"),
                F.count_if(src == "scada").alias("n_scada"),
                F.count_if(src == "sensor").alias("n_sensor")))
    return _for_each_batch(agg, _updates(table, ["correlation_id"]), checkpoint, trigger, update=True)


def read_chain_summary(spark: SparkSession, table: str) -> DataFrame:
    s = S.latest_per_key(spark, table, CHAIN_STATE_SCHEMA, ["correlation_id"])
    return s.select("correlation_id", "n_logs", "first_ts", "last_ts",
                    C.seconds_between("last_ts", "first_ts").alias("span_seconds"),
                    "abnormal_logs", "n_network", "n_scada", "n_sensor",
                    (F.col("n_logs") - F.col("n_network") - F.col("n_scada")
                     - F.col("n_sensor")).alias("n_other"))


SITE_COUNT_SCHEMA = T.StructType([T.StructField("site_id", T.LongType()),
                                  T.StructField("alerts", T.LongType())])


def start_site_alerts(packets: DataFrame, feeds: DataFrame, table: str, checkpoint: str,
                      threshold: int = C.DEFAULT_THRESHOLD,
                      trigger: dict | None = None) -> StreamingQuery:
    """Distinct admitted packets per site (through the static feed table)."""
    adm = (packets.filter(C.is_admitted(threshold=threshold)).select("seq", "feed_id")
           .dropDuplicates(["seq"]))
    counts = (adm.join(small_side(feeds.select("feed_id", "site_id")), "feed_id")
              .groupBy("site_id").agg(F.count(F.lit(1)).alias("alerts")))
    return _for_each_batch(counts, _updates(table, ["site_id"]), checkpoint, trigger, update=True)


def read_site_status(spark: SparkSession, table: str, sites: DataFrame,
                     cap: int = C.ACTIVE_ALERT_CAP) -> DataFrame:
    counts = S.latest_per_key(spark, table, SITE_COUNT_SCHEMA, ["site_id"])
    x = (sites.select("site_id", "name", "escalated_status").join(counts, "site_id", "left")
         .withColumn("alerts", F.coalesce("alerts", F.lit(0)).cast("long")))
    x = x.withColumn("active", C.capped("alerts", cap))
    return x.select("site_id", "name", "alerts", "active",
                    F.when(F.col("active") > 2, F.col("escalated_status"))
                    .otherwise(F.lit(status.NORMAL)).alias("status"))


# ---------------------------------------------------------- count-bounded views

ALERT_STATE_COLUMNS = ["seq", "ts", "source", "destination", "protocol", "is_anomaly",
                       "confidence_score"]
ALERT_STATE_SCHEMA = T.StructType([PACKET_SCHEMA[c] for c in ALERT_STATE_COLUMNS])


def start_active_alerts(packets: DataFrame, table: str, checkpoint: str,
                        threshold: int = C.DEFAULT_THRESHOLD, n: int = C.ACTIVE_ALERT_CAP,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the ``n`` newest admitted alerts; a copy never takes a second slot."""
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = S.read_snapshot(spark, table, batch_id - 1, ALERT_STATE_SCHEMA)
        new = batch.filter(C.is_admitted(threshold=threshold)).select(*ALERT_STATE_COLUMNS)
        S.write_snapshot(retain_last(prev.unionByName(new), n), table, batch_id)
    return _for_each_batch(packets, step, checkpoint, trigger)


def read_active_alerts(spark: SparkSession, table: str) -> DataFrame:
    kept = S.latest_snapshot(spark, table, ALERT_STATE_SCHEMA)
    ranked = rank_newest(kept)
    count = kept.agg(F.count(F.lit(1)).cast("int").alias("active_count"))
    return (ranked.withColumn("_one", F.lit(1))
            .join(F.broadcast(count.withColumn("_one", F.lit(1))), "_one")
            .select("rank", "seq", C.alert_message().alias("message"),
                    F.col("confidence_score").cast("int").alias("confidence"), "ts", "protocol",
                    "active_count"))


METRIC_SEEN_SCHEMA = T.StructType([T.StructField("seq", T.LongType())])
METRIC_LAST_SCHEMA = T.StructType([T.StructField("seq", T.LongType()),
                                   T.StructField("response_time", T.DoubleType())])


def start_system_metrics(packets: DataFrame, table: str, checkpoint: str,
                         threshold: int = C.DEFAULT_THRESHOLD, cap: int = C.ACTIVE_ALERT_CAP,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep active threats, threshold and latest response time current.

    The capped count needs at most ``cap`` distinct admitted ``seq`` values,
    and the latest response time only the packet with the largest ``seq``,
    so the state is ``cap + 1`` rows.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = S.read_snapshot(spark, f"{table}/admitted", batch_id - 1, METRIC_SEEN_SCHEMA)
        last = S.read_snapshot(spark, f"{table}/latest", batch_id - 1, METRIC_LAST_SCHEMA)
        adm = batch.filter(C.is_admitted(threshold=threshold)).select("seq")
        S.write_snapshot(retain_last(seen.unionByName(adm), cap), f"{table}/admitted", batch_id)
        newest = retain_last(last.unionByName(batch.select("seq", "response_time")), 1)
        S.write_snapshot(newest, f"{table}/latest", batch_id)
    return _for_each_batch(packets, step, checkpoint, trigger)


def read_system_metrics(spark: SparkSession, table: str, threshold: int = C.DEFAULT_THRESHOLD,
                        cap: int = C.ACTIVE_ALERT_CAP) -> DataFrame:
    seen = S.latest_snapshot(spark, f"{table}/admitted", METRIC_SEEN_SCHEMA)
    last = S.latest_snapshot(spark, f"{table}/latest", METRIC_LAST_SCHEMA)
    a = seen.agg(C.capped(F.count(F.lit(1)), cap).alias("active_threats"))
    b = last.agg(F.max_by(C.truncated_ms("response_time"), F.col("seq")).alias("last_ping_ms"))
    return (a.withColumn("_one", F.lit(1)).join(b.withColumn("_one", F.lit(1)), "_one")
            .select("active_threats", F.lit(threshold).cast("int").alias("threshold"),
                    F.col("last_ping_ms").cast("long")))


MIX_STATE_COLUMNS = ["seq", "protocol", "is_anomaly"]
MIX_STATE_SCHEMA = T.StructType([PACKET_SCHEMA[c] for c in MIX_STATE_COLUMNS])


def start_protocol_mix(packets: DataFrame, table: str, checkpoint: str, last: int = 500,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep the newest ``last`` distinct packets; the mix is computed from them."""
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = S.read_snapshot(spark, table, batch_id - 1, MIX_STATE_SCHEMA)
        S.write_snapshot(retain_last(prev.unionByName(batch.select(*MIX_STATE_COLUMNS)), last),
                        table, batch_id)
    return _for_each_batch(packets, step, checkpoint, trigger)


def read_protocol_mix(spark: SparkSession, table: str) -> DataFrame:
    return protocols.protocol_mix(S.latest_snapshot(spark, table, MIX_STATE_SCHEMA), last=None)


BASELINE_SCHEMA = T.StructType([
    T.StructField("position", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("actual", T.DoubleType()), T.StructField("baseline", T.DoubleType())])
DROPPED_SCHEMA = T.StructType([T.StructField("dropped", T.LongType()),
                               T.StructField("accepted", T.LongType()),
                               T.StructField("max_seq", T.LongType())])


def start_response_baseline(packets: DataFrame, table: str, checkpoint: str,
                            window: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Emit each accepted packet's trailing ``window``-packet mean.

    Packets are taken in ``seq`` order; a row whose ``seq`` is not above every
    ``seq`` already accepted (a copy or an out-of-order row) is dropped and
    counted in ``<table>/dropped``.  The state is the last ``window - 1``
    accepted rows and three counters.
    """
    keep = window - 1

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tail = S.read_snapshot(spark, f"{table}/tail", batch_id - 1, BASELINE_SCHEMA).cache()
        cnt = S.read_snapshot(spark, f"{table}/dropped", batch_id - 1, DROPPED_SCHEMA).agg(
            F.coalesce(F.sum("dropped"), F.lit(0)).alias("d"),
            F.coalesce(F.sum("accepted"), F.lit(0)).alias("a"),
            F.max("max_seq").alias("m")).first()
        prev_dropped, prev_n, prev_max = int(cnt["d"]), int(cnt["a"]), cnt["m"]
        rows = batch.select("seq", C.finite_or_null("response_time").alias("actual"))
        above = F.col("seq") > F.lit(prev_max) if prev_max is not None else F.lit(True)
        stats = rows.agg(F.count(F.lit(1)).alias("n"),
                         F.count_distinct(F.when(above, F.col("seq"))).alias("fresh"),
                         F.max(F.when(above, F.col("seq"))).alias("top")).first()
        n_rows, n_fresh, new_max = int(stats["n"]), int(stats["fresh"]), stats["top"]
        fresh = rows.filter(above).dropDuplicates(["seq"])
        n_tail = tail.count()
        both = tail.select("seq", "actual").unionByName(fresh)
        small = n_tail + n_fresh <= ordered.MIN_SPLIT_ROWS
        out = ordered.trailing_mean(both, "actual", "baseline", preceding=keep,
                                    position="_p", n_buckets=1 if small else None)
        out = (out.filter(F.col("_p") >= n_tail)
               .withColumn("position", (F.col("_p") - n_tail + prev_n).cast("long"))
               .select("position", "seq", "actual", "baseline")).cache()
        S.append_rows(out, f"{table}/rows", batch_id)
        new_tail = retain_last(tail.unionByName(out), keep) if keep > 0 else tail.limit(0)
        S.write_snapshot(new_tail, f"{table}/tail", batch_id)
        top = max(x for x in (prev_max, new_max) if x is not None) if (
            prev_max is not None or new_max is not None) else None
        S.write_snapshot(spark.createDataFrame(
            [(prev_dropped + n_rows - n_fresh, prev_n + n_fresh, top)], DROPPED_SCHEMA),
            f"{table}/dropped", batch_id)
        out.unpersist()
        tail.unpersist()
    return _for_each_batch(packets, step, checkpoint, trigger)


def read_response_baseline(spark: SparkSession, table: str) -> DataFrame:
    """Every accepted packet's row (all versions hold disjoint packets)."""
    return S.all_rows(spark, f"{table}/rows", BASELINE_SCHEMA)


def read_dropped_rows(spark: SparkSession, table: str) -> DataFrame:
    """``dropped, accepted, max_seq`` after the newest batch."""
    return S.latest_snapshot(spark, f"{table}/dropped", DROPPED_SCHEMA)


LOG_STATE_COLUMNS = ["seq", "ts", "source", "event", "correlation_id"]
LOG_STATE_SCHEMA = T.StructType([SENSOR_LOG_SCHEMA[c] for c in LOG_STATE_COLUMNS])
EDGE_SCHEMA = T.StructType([
    T.StructField("correlation_id", T.StringType()), T.StructField("from_seq", T.LongType()),
    T.StructField("to_seq", T.LongType()), T.StructField("from_ts", T.TimestampType()),
    T.StructField("to_ts", T.TimestampType()), T.StructField("from_lane", T.IntegerType()),
    T.StructField("to_lane", T.IntegerType()), T.StructField("abnormal", T.BooleanType())])


def start_correlation_edges(logs: DataFrame, table: str, checkpoint: str, last: int = 200,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keep the newest ``last`` logs and write their edges as a new version
    each batch; a late log that sorts between two logs replaces their edge."""
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = S.read_snapshot(spark, f"{table}/logs", batch_id - 1, LOG_STATE_SCHEMA)
        kept = retain_last(prev.unionByName(batch.select(*LOG_STATE_COLUMNS)), last).cache()
        S.write_snapshot(kept, f"{table}/logs", batch_id)
        S.write_snapshot(correlation.correlation_edges(kept, last=last), f"{table}/edges",
                        batch_id)
        kept.unpersist()
    return _for_each_batch(logs, step, checkpoint, trigger)


def read_correlation_edges(spark: SparkSession, table: str) -> DataFrame:
    return S.latest_snapshot(spark, f"{table}/edges", EDGE_SCHEMA)


def start_csv_ingest(exports: DataFrame, table: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Parse each landed export file once into packet rows and rejected lines."""
    def step(batch: DataFrame, batch_id: int) -> None:
        checked = capture_csv.check_capture_lines(capture_csv.file_lines(batch)).persist()
        rows, rejects = capture_csv.split_checked(checked)
        S.append_rows(rows, f"{table}/packets", batch_id)
        S.append_rows(rejects, f"{table}/rejected", batch_id)
        checked.unpersist()
    return _for_each_batch(exports, step, checkpoint, trigger)


def read_csv_ingest(spark: SparkSession, table: str) -> DataFrame:
    return S.all_rows(spark, f"{table}/packets", capture_csv.PACKET_ROW_SCHEMA)


def read_csv_rejects(spark: SparkSession, table: str) -> DataFrame:
    return S.all_rows(spark, f"{table}/rejected", capture_csv.REJECT_SCHEMA)
