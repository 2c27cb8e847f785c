"""From raw documents to a training mix: filter by quality, drop near duplicates and repeated passages, remove
benchmark text, and mix the sources.

Every stage takes the documents its predecessor kept and is written before the next one reads it, so a job that is
interrupted loses one stage at most. A stage is a function of ``(spark, docs, tables_dir)``; the folder holds the
tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import decontamination, mixing, near_duplicates, quality, repeats
from encore.session import fresh_dir
from encore.sources.tables import read_table

#: Documents below this probability of being good are dropped.
MIN_QUALITY = 0.7


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date after texts were cut."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the classifier, trained on the labelled ones, takes for good; null texts go."""
    network = quality.learn(docs, read_table(spark, tables_dir, "labels"))
    scored = quality.score(docs, network)
    return scored.where((F.col("quality_score") >= MIN_QUALITY) & F.col("text").isNotNull()).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_duplicates.keep_one(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document that consists of them alone goes."""
    return _with_length(repeats.remove(docs)).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages, and drop documents that are mostly made of them."""
    return _with_length(decontamination.remove(docs, read_table(spark, tables_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's share; ``copies`` tells how often training should see a document."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality classifier", filter_quality),
    ("near-duplicate join", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(path := fresh_dir(spark, name.replace(" ", "-")))
        docs = spark.read.parquet(path)
    return docs
