"""Each corpus operator applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatcost.llm import archives, centroids, cleaning, decontaminate, language, language_model, licenses, packing, pages, simhash, toxicity, vector_search
from chatcost.session import raw_path


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(raw_path(folder, table))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return vector_search.top_inner_products(_read(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from those that name one."""
    return language.predicted_languages(_read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens in sequences of 4,096."""
    return packing.pack_documents(_read(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in four bits at most."""
    return simhash.simhash_groups(_read(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, learned from the labelled ones."""
    return toxicity.toxic_documents(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages that documents contain, with a few edits at most."""
    return decontaminate.contaminated_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of each document under a language model learned from most of them."""
    return language_model.score_texts(_read(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and licence paragraphs in documents."""
    return licenses.scan_licenses(_read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return pages.extract_main_text(_read(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages written to archives and read back."""
    return archives.archive_round_trip(_read(spark, folder, "pages"))


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What line-first cleaning measures in each document, and whether it keeps it."""
    cleaned = cleaning.clean_documents(_read(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster after five rounds around forty centroids."""
    return centroids.cluster_vectors(_read(spark, folder, "embeddings"))
