"""The whole corpus pipeline on a small stored table."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from linkpulse.llm import membership


def test_pipeline_stages_follow_each_other(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/odd"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir).cache()
        assert kept.columns == columns, name
        assert 0.5 * before < kept.count() <= before, name
        docs, before = kept, kept.count()
    last = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert set(columns) < set(last.columns)
    assert last.agg(F.max("position")).first()[0] <= 1


def test_documents_are_dropped_where_they_are_read(spark, monkeypatch):
    text = "made up words that several of these documents share"
    docs = spark.createDataFrame([(1, text), (2, text), (2, text), (3, "others"), (None, text), (4, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert "Join" not in kept._jdf.queryExecution().executedPlan().toString()
    ids = lambda found: sorted(str(r["doc_id"]) for r in found.collect())
    assert ids(kept) == ["1", "3", "4", "None"]
    monkeypatch.setattr(membership, "MAX_FILTER_BITS", 0)
    assert ids(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == ["1", "3", "4", "None"]
