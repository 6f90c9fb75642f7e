"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, data_dir)``, works on all that the stage before
it kept, and returns a table in the form of ``documents``; the last one returns
the packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.llm.decontamination import find_benchmark_passages
from gridsentry.llm.line_runs import repeated_runs
from gridsentry.llm.lines import drop_lines
from gridsentry.llm.near_duplicates import near_duplicates
from gridsentry.llm.packing import pack
from gridsentry.llm.quality import score_quality, train_quality_model
from gridsentry.llm.tokens import token_pieces
from gridsentry.session import new_work_dir
from gridsentry.sources.tables import read_table

WINDOW = 2048


def _passing(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The documents that meet ``condition`` on what ``judge`` adds to them, with all
    columns as they were, also those whose names ``judge`` uses."""
    own = {c: c if c in ("doc_id", "text") else f"own_{c}" for c in docs.columns}
    judged = judge(docs.select(*[F.col(c).alias(name) for c, name in own.items()]))
    return judged.filter(condition).select(*[F.col(name).alias(c) for c, name in own.items()])


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and the trained quality model."""
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return _passing(docs, lambda rows: score_quality(rows, model), "kept")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the runs of lines that stand earlier in the corpus.  A
    document of which only white space remains is dropped."""
    left = drop_lines(docs, repeated_runs(docs)).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every near-duplicate class, without further copies of its
    row.  Documents without an id belong to no class and stay."""
    kept = near_duplicates(docs).filter("kept").select("doc_id")
    once = (docs.join(kept, "doc_id", "left_semi").withColumn("_text_key", F.xxhash64("text"))
            .dropDuplicates(["doc_id", "_text_key"]).select(*docs.columns))
    return once.union(docs.filter("doc_id is null"))


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return _passing(docs, lambda rows: find_benchmark_passages(rows, benchmark), "n_hit = 0")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences; its
    token ids are represented by their checksum."""
    pieces = token_pieces(docs, WINDOW, keep=["doc_id"])
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), WINDOW)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; what each returns is written to
    the shared working folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = new_work_dir(spark, f"corpus-{i}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
