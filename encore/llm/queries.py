"""Runnable jobs over a folder of tables: each applies one operator to its whole table and returns a digest of the result.

Every function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import decontamination, exact_copies, katz, language, main_text, mixing, near_duplicates, neighbours, quality, repeats, warc
from encore.llm.words import slices
from encore.session import fresh_dir
from encore.sources.tables import read_table


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items these come from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = decontamination.mark(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0), lambda s, x: s + x[1] - x[0]).cast("long")
    return marked.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, index the archives, and return the captures as the index lists them."""
    archive = fresh_dir(spark, "archive")
    pages = read_table(spark, tables_dir, "pages")
    warc.write(pages, archive)
    warc.build_index(spark, archive, f"{archive}-index")
    return warc.fetch(warc.lookup(spark, f"{archive}-index", pages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "offset", "length"
    )


def _fold(doc_id: str, folds: int) -> Column:
    """Number of a document's fold, from its id as text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds; ``held_out`` marks the fourth."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _fold("doc_id", 4) == 2
    dictionaries = language.learn(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), dictionaries)
    return found.select(
        "doc_id", held_out.alias("held_out"), F.coalesce("lang_best", F.lit("und")).alias("lang_pred"),
        F.col("lang_margin").alias("score"), F.col("lang_accepted").alias("accepted"),
    )


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of three of four folds; ``held_out`` marks the fourth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 4) == 2
    network = quality.learn(docs.where(~held_out), read_table(spark, tables_dir, "labels"))
    scored = quality.score(docs, network)
    good = F.when(F.col("quality_score") >= 0.7, 1).otherwise(0)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), good.alias("predicted"))


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page and its length in characters."""
    pages = main_text.extract(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates and number of near duplicates of every document."""
    return near_duplicates.classes(read_table(spark, tables_dir, "documents"))


def exact_copies_of_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which copy of its text stays and how many there are."""
    return exact_copies.find(read_table(spark, tables_dir, "documents"))


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeats of an earlier document, and a digest of the words kept."""
    found = repeats.find(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.mapInArrow(_kept_words, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: tuple[list, list, list] = ([], [], [])
        spans = batch.column(2).to_pylist()
        for lo, hi, found in slices(batch.column(1)):
            keep = np.ones(len(found.start), bool)
            for i in range(hi - lo):
                first = found.first[i]
                for a, b in spans[lo + i]:
                    keep[first + a : first + b] = False
                rows[0].append(int(found.counts[i]))
                rows[1].append(sum(b - a for a, b in spans[lo + i]))
                rows[2].append(hashlib.sha256(found.kept_text(i, keep)).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int64()), pa.array(rows[2], pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_sha256"],
        )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 20 = 0"))


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document by a model of nine of ten folds; ``held_out`` marks the tenth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 10) == 0
    model = katz.fit(docs.where(~held_out))
    return katz.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
