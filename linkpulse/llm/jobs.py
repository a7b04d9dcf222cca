"""The corpus operations over stored tables, as jobs taking ``(spark, data_dir)``.

Tables are Parquet at ``<data_dir>/<name>.parquet``: ``documents`` (doc_id, text,
lang, source, n_chars), ``pages`` (page_id, url, html), ``benchmark`` (item_id,
text), ``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm.benchmark_leaks import benchmark_leaks
from linkpulse.llm.fingerprints import compare_with_next
from linkpulse.llm.language import identify_languages
from linkpulse.llm.main_text import main_text
from linkpulse.llm.mixing import mix_sources
from linkpulse.llm.near_duplicates import near_duplicates
from linkpulse.llm.quality import quality_sample
from linkpulse.llm.repeated_lines import without_repeated_lines
from linkpulse.llm.repeated_passages import without_repeated_passages
from linkpulse.llm.simhash import simhash_groups
from linkpulse.llm.url_filter import Rule, judge_urls
from linkpulse.llm.vector_clusters import cluster_vectors
from linkpulse.sources.tables import read_table

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
#: Hosts that carry one of these words between dots and hyphens are blocked unless a rule says otherwise.
BLOCKED_HOST_WORDS = ("casino", "casinos", "bet", "bets", "betting", "poker", "slots", "pill", "pills", "pharmacy", "viagra", "porn", "xxx")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return main_text(read_table(spark, data_dir, "pages"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, compared with an edited version and with the next document."""
    return compare_with_next(documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often, and when in training, every document is used when sources are mixed to target weights."""
    return mix_sources(documents(spark, data_dir)).orderBy(F.get("positions", F.lit(0)), "doc_id")


def leaking_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with the items."""
    return benchmark_leaks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, on sets of four-word shingles."""
    return near_duplicates(documents(spark, data_dir), shingle_words=4, percent=80)


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 50 words that an earlier one holds are gone."""
    kept = without_repeated_passages(documents(spark, data_dir), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the rest can judge the result."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of every web page is allowed."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES, BLOCKED_HOST_WORDS)


def line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once long lines that many documents share stay only in the newest."""
    kept = without_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality weight of every document and whether sampling by it keeps the document."""
    return quality_sample(documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding with 64 components, and a digest of the cluster's centroid."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"), dimensions=64, clusters=16, rounds=3)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ",").cast("binary"), 256)).drop("centroid")


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of documents with nearly the same one."""
    found = simhash_groups(documents(spark, data_dir), shingle_words=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
