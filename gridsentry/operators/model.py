"""A packet anomaly detector trained with Spark ML.

Features come only from observable packet fields (protocol, flags or
command, response time, length, capture summary and tap); the label and the
upstream confidence are never inputs.  Training data are the labelled
packets (label 0 or 1) split by arrival: the oldest 80% train, the newest
20% test, which mimics deploying a model on traffic it has not seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.functions import columns as C
from gridsentry.operators import ordered
from gridsentry.operators.retention import distinct_rows

TRAIN_SHARE = 0.8
CATEGORICAL = ["protocol", "flags"]
NUMERIC = ["rt_log", "rt_missing", "length_f", "length_missing", "info_len", "capture_missing"]
# Values of one input that the trees tell apart; Spark's own default.
BINS = 32
# Training rows up to which the trees are fitted on the rows themselves.
MAX_SINGLE_ROWS = 100_000


def _category(c: str) -> F.Column:
    """Text category with null and empty made explicit (indexers reject "")."""
    return (F.when(F.col(c).isNull(), F.lit("<null>"))
            .when(F.col(c) == "", F.lit("<empty>")).otherwise(F.col(c)))


def packet_features(packets: DataFrame) -> DataFrame:
    """``seq``, the label where there is one, and the model inputs derived from
    observable columns (nulls made explicit).  Payload text is left behind."""
    rt = C.finite_or_null("response_time")
    return packets.select(
        *[c for c in ("seq", "is_anomaly") if c in packets.columns],
        _category("protocol").alias("protocol_k"),
        _category("flags").alias("flags_k"),
        F.coalesce(F.signum(rt) * F.log1p(F.abs(rt) * 1000.0), F.lit(0.0)).alias("rt_log"),
        rt.isNull().cast("double").alias("rt_missing"),
        F.coalesce(F.col("length").cast("double"), F.lit(0.0)).alias("length_f"),
        F.col("length").isNull().cast("double").alias("length_missing"),
        F.coalesce(F.length("info").cast("double"), F.lit(0.0)).alias("info_len"),
        F.col("capture_time").isNull().cast("double").alias("capture_missing"))


def labelled_split(features: DataFrame, train_share: float = TRAIN_SHARE,
                   n_buckets: int | None = None) -> DataFrame:
    """Distinct labelled packets with ``label`` and ``is_train`` (oldest share by seq)."""
    labelled = features.filter(F.col("is_anomaly").isin(0, 1))
    d = distinct_rows(labelled)
    n = d.count()
    cut = int(n * train_share)
    pos = ordered.positions(d, "_pos", order="seq", n_buckets=n_buckets,
                            bounds_from=labelled.select("seq"))
    return (pos.withColumn("label", F.col("is_anomaly").cast("double"))
            .withColumn("is_train", F.col("_pos") < F.lit(cut)).drop("_pos"))


def _indexers() -> list[StringIndexer]:
    return [StringIndexer(inputCol=f"{c}_k", outputCol=f"{c}_i", handleInvalid="keep")
            for c in CATEGORICAL]


def _trees(numeric: list[str], seed: int, weight: str | None = None) -> list:
    """The stages from indexed categories and ``numeric`` inputs to the classifier."""
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                        outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + numeric,
                          outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4,
                        maxBins=BINS, seed=seed)
    return [enc, vec, gbt.setWeightCol(weight) if weight else gbt]


def build_pipeline(seed: int = 7) -> Pipeline:
    return Pipeline(stages=[*_indexers(), *_trees(NUMERIC, seed)])


def _bounds(train: DataFrame) -> dict[str, list[float]]:
    """Bounds of equally full bins for each input with more than ``BINS`` values."""
    row = train.agg(*[F.approx_count_distinct(c).alias(f"{c}_n") for c in NUMERIC],
                    *[F.percentile_approx(c, [i / BINS for i in range(1, BINS)], 10_000).alias(c)
                      for c in NUMERIC]).first()
    return {c: [-float("inf"), *sorted(set(row[c])), float("inf")] for c in NUMERIC if row[f"{c}_n"] > BINS}


def fit_detector(train: DataFrame, n_train: int, seed: int = 7,
                 max_single_rows: int = MAX_SINGLE_ROWS) -> PipelineModel:
    """Fit the detector on all ``n_train`` rows.

    The trees see only the bin of a value, so beyond ``max_single_rows`` equal rows
    of bins are first counted and then weigh as much as they are many.  All 40 trees
    are grown on that table, which hardly grows with the traffic.
    """
    if n_train <= max_single_rows:
        return build_pipeline(seed).fit(train)
    bounds = _bounds(train)
    stages = _indexers()
    if bounds:
        stages.append(Bucketizer(splitsArray=list(bounds.values()), inputCols=list(bounds),
                                 outputCols=[f"{c}_bin" for c in bounds]))
    binned = Pipeline(stages=stages).fit(train)
    numeric = [f"{c}_bin" if c in bounds else c for c in NUMERIC]
    counted = (binned.transform(train).groupBy(*[f"{c}_i" for c in CATEGORICAL], *numeric, "label")
               .agg(F.count(F.lit(1)).cast("double").alias("weight")).cache())
    grown = Pipeline(stages=_trees(numeric, seed, "weight")).fit(counted)
    counted.unpersist()
    return PipelineModel([*binned.stages, *grown.stages])


def train_detector(packets: DataFrame, model_path: str | None = None,
                   n_buckets: int | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training part; return the model and a one-row quality table
    (``n_train, n_test, auc`` on the held-out part)."""
    data = labelled_split(packet_features(packets), n_buckets=n_buckets).cache()
    train = data.filter("is_train")
    test = data.filter("NOT is_train")
    n_train = train.count()
    model = fit_detector(train, n_train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                        metricName="areaUnderROC", numBins=0).evaluate(scored)
    n_test = test.count()
    spark = packets.sparkSession
    quality = spark.createDataFrame([(n_train, n_test, float(auc))],
                                    "n_train bigint, n_test bigint, auc double")
    data.unpersist()
    return model, quality


def score_packets(model: PipelineModel, packets: DataFrame) -> DataFrame:
    """``seq, score``: 0-100 anomaly confidence for every distinct packet."""
    d = distinct_rows(packet_features(packets))
    out = model.transform(d)
    p1 = vector_to_array("probability")[1]
    return out.select("seq", F.coalesce(F.round(p1 * 100), F.lit(0)).cast("int").alias("score"))
