"""Stages of the corpus pipeline on small tables with nulls and clashing columns."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline
from gridsentry.llm.sharding import assign_shards

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, kept string, items string"


def _words(start: int, n: int = 80) -> str:
    return " ".join(f"word{(start + i) * 7919 % 100_000}" for i in range(n))


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.createDataFrame([("a", _words(5000, 12)), (None, None)], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, 1, 0), (None, 0, None)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_stages_keep_what_is_clean_as_it_was(spark, data_dir):
    texts = {1: _words(0), 2: _words(1000), 3: None, 4: "too short", 5: f"{_words(2000)} {_words(5000, 12)}",
             6: f"\t\n{_words(0)}\n \t", 7: _words(0), None: _words(3000)}
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "own words", "own kept", "own items") for i, t in texts.items()], SCHEMA)
    found = {}
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir)
        assert kept.columns == docs.columns
        rows = kept.collect()
        found[name] = {r.doc_id for r in rows}
        assert {(r.n_words, r.kept, r.items) for r in rows} == {("own words", "own kept", "own items")}
        assert stage(spark, docs.limit(0), data_dir).count() == 0
    everything = set(texts)
    assert found["quality rules"] == everything - {3, 4}
    assert found["line dedup"] == everything - {3, 6, 7}
    assert found["near-duplicate removal"] == everything - {6, 7}
    assert found["benchmark decontamination"] == everything - {5}
    packed = pipeline.pack_sequences(spark, docs, data_dir)
    assert {r.doc_id for r in packed.collect()} == everything


def test_shards_replace_columns_of_the_same_name(spark):
    rows = spark.createDataFrame([(i, 1, "x", "y") for i in range(20)], "g long, size long, shard string, slot string")
    found = assign_shards(rows, "g", "size", 2)
    assert found.columns == ["g", "size", "shard", "slot"] and found.count() == 20
    assert assign_shards(rows.limit(0), "g", "size", 2).count() == 0
