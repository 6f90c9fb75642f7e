"""The corpus operators applied to whole tables.

Every function takes ``(spark, data_dir)``, reads the tables stored there as
``<name>.parquet`` and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.llm.alignment import align_tokenizers
from gridsentry.llm.decontamination import find_benchmark_passages
from gridsentry.llm.filter_audit import audit_filters
from gridsentry.llm.language import identify_language, train_profiles
from gridsentry.llm.line_runs import repeated_runs
from gridsentry.llm.lines import drop_lines
from gridsentry.llm.near_duplicates import near_duplicates
from gridsentry.llm.packing import pack
from gridsentry.llm.quality import score_quality, train_quality_model
from gridsentry.llm.sharding import assign_shards
from gridsentry.llm.substrings import remove_repeated_strings
from gridsentry.llm.tokens import token_pieces
from gridsentry.llm.toxicity import score_toxicity, train_toxicity_model
from gridsentry.sources.tables import read_table


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of eight shards of nearly equal bytes; documents
    with equal texts share a shard.

    ``size`` is the text's UTF-8 length plus 1, ``text_crc32`` its checksum (of
    the empty text where it is null), ``slot`` its place within the shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    return assign_shards(rows, "text_key", "size", 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words belong to benchmark passages,
    and which items they come from (count and checksum of the sorted ids)."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"),
                                    read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document.  One document in five is held out: it
    takes no part in building the profiles, so accuracy can be measured on it."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    profiles = train_profiles(docs.filter(~held_out))
    found = identify_language(docs.select("doc_id", "text"), profiles, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is worth keeping, by
    fixed rules and by a classifier trained on the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model, ["doc_id"])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every document, placed in training sequences of 2,048.
    Token ids are represented by their checksum."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), 2048, keep=["doc_id"])
    narrow = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(narrow)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def _removed_lines(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """Per document: lines, removed ones, and the text that stays."""
    lists = marked.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_removed"))
    kept = drop_lines(docs.select("doc_id", "text"), marked)
    return (kept.join(lists, "doc_id", "left")
            .select("doc_id", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), "text"))


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines (three or more, or 50 words or
    more) that stand earlier in the corpus: ``n_removed`` lines, and the text that
    stays."""
    docs = read_table(spark, data_dir, "documents")
    return _removed_lines(docs, repeated_runs(docs))


def substring_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 50-byte strings that also stand in a document of
    smaller id; what is left is represented by its checksum."""
    found = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how usual the
    id pairs are that meet in it."""
    return align_tokenizers(read_table(spark, data_dir, "documents"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five common filters remove from each language's documents, in every
    order, and what good or toxic documents go with it."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic.  One document in four is held out: its
    label takes no part in training, so accuracy can be measured on it."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = score_toxicity(docs, train_toxicity_model(docs, labels.filter(~held_out)), ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= 0.3).cast("int").alias("predicted"))
