"""From raw documents to a training set, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps. All but
the last return the columns of ``documents``; the last returns the documents in
training order, each as often as the mix of sources asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm.benchmark_leaks import without_benchmark_leaks
from linkpulse.llm.membership import having_key
from linkpulse.llm.mixing import training_order
from linkpulse.llm.near_duplicates import near_duplicates
from linkpulse.llm.quality import quality_sample
from linkpulse.llm.repeated_lines import without_repeated_lines
from linkpulse.sources.snapshots import stage
from linkpulse.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that read unlike those labelled good."""
    judged = quality_sample(docs, read_table(spark, data_dir, "labels"))
    return _kept(docs, judged)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop long lines that many documents share from all but the newest of them."""
    kept = without_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return _kept(docs, near_duplicates(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return without_benchmark_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in training order, with sources mixed to their target weights."""
    return training_order(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs


def _kept(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """``docs`` without those that ``judged(doc_id, kept)``, which has them all, does not keep."""
    ids = F.col("doc_id").alias("key")
    return having_key(docs, "doc_id", judged.where("not kept").select(ids), judged.select(ids), there=False)
