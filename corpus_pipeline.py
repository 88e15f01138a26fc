"""Documents to training sequences: filters, near-duplicate removal, decontamination and packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatcost.llm.decontaminate import mark_passages
from chatcost.llm.language import identify_languages, train_language_model
from chatcost.llm.common import fold
from chatcost.llm.packing import pack_documents
from chatcost.llm.simhash import drop_near_duplicates
from chatcost.llm.toxicity import score_toxicity, train_toxicity_chain
from chatcost.session import new_work_dir, raw_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain, learned from the labelled ones among them, doesn't reject."""
    chain = train_toxicity_chain(docs, spark.read.parquet(raw_path(sf_dir, "labels")))
    return score_toxicity(docs, chain, prefix="toxicity of text: ").where("not `toxicity of text: is_toxic`").select(*docs.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus names, recognised with a probability of at least one half."""
    trees = train_language_model(docs.where(fold("doc_id", 4) != 2))
    marked = identify_languages(docs, trees, "language of text", "language score of text")
    return marked.where("`language of text` != 'und' and `language score of text` >= 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: four-word shingles, at most four bits apart."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    marked = mark_passages(docs, spark.read.parquet(raw_path(sf_dir, "benchmark")), column="leaks in text")
    return marked.where(F.size("`leaks in text`") == 0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents packed into training sequences."""
    return pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("language", keep_languages), ("near_duplicates", drop_copies), ("decontamination", drop_leaks), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored and read by the next."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(raw_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
