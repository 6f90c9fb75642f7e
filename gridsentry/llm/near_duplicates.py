"""Near-duplicate documents by tensored MinHash banding.

A few small collections of MinHash values are computed per document, and every
pair of collections forms the key of one hash table.  n collections give
n (n - 1) / 2 tables, so the number of hashes needed is about the square root of
what separate bands would take.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.llm.similar import similar_classes, sketch, table_key
from gridsentry.operators.joins import likely_members
from gridsentry.session import cut_lineage

# Two documents of similarity s share a table unless fewer than two collections
# agree, each of which does with probability s ** ROWS: at 0.75, one pair in
# 5,000 is missed.
COLLECTIONS = 14
ROWS = 2


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (distinct five-word
    shingles), ``component_id`` (smallest id of its class) and ``kept`` (whether
    it is that document).

    Documents are linked at a Jaccard similarity of 0.75.  Words are separated by
    ASCII white space, A-Z lower-cased.  A document without words, a null text or
    a document without an id is linked with nothing and kept.
    """
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketched = cut_lineage(sketch(rows.withColumn("text_key", key), COLLECTIONS, ROWS, ["doc_id", "text_key"]))
    distinct = cut_lineage(sketched.filter("n_shingles > 0 and doc_id is not null").groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch")))
    tables = F.array(*[table_key([i, j]) for i, j in combinations(range(COLLECTIONS), 2)])
    keyed = distinct.select(F.explode(tables).alias("key"), "text_key", "n_shingles")

    def fetch(keys: DataFrame) -> DataFrame:
        wanted = cut_lineage(distinct.join(keys, "text_key").select("doc_id", "text_key"))
        return likely_members(rows, wanted, ["doc_id"]).join(wanted, "doc_id").filter(key == F.col("text_key")).select("text_key", "text")

    classes = similar_classes(keyed, distinct, COLLECTIONS, 2, fetch)
    named = cut_lineage(distinct.select("text_key", "doc_id").join(classes, "text_key", "left")
                        .withColumn("class_key", F.coalesce("class_key", "text_key")))
    smallest = named.groupBy("class_key").agg(F.min("doc_id").alias("component_id"))
    component = named.join(smallest, "class_key").select("text_key", "component_id")
    linked = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return (sketched.join(component, "text_key", "left")
            .select("doc_id", "n_shingles", F.coalesce(linked, "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
