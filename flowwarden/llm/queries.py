"""The corpus operators applied to the corpus tables of a data folder.

Each function takes ``(spark, data_dir)`` and covers every row and every whole text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.llm import (decontamination, language, minhash, packing, phrases, quality, ranking, scoring, similarity,
                            simhash, substrings, toxicity, warc)
from flowwarden.llm.text import fold_of
from flowwarden.session import fresh_dir
from flowwarden.sources.catalog import read_table


def _labelled(spark: SparkSession, data_dir: str, label: str, folds: int, held_out: int) -> DataFrame:
    """Documents with a label that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(fold_of(F.col("doc_id"), folds) != held_out)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return documents.join(labels.select("doc_id", label), "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the offending spans; a fifth of the labels is held out."""
    model = toxicity.fit_toxicity(_labelled(spark, data_dir, "toxic", folds=5, held_out=0))
    scored = toxicity.tag_toxicity(read_table(spark, data_dir, "documents"), model)
    return scored.select("doc_id", (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted", "spans")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out."""
    model = quality.fit_quality(_labelled(spark, data_dir, "quality", folds=3, held_out=1))
    scored = quality.score_quality(read_table(spark, data_dir, "documents"), model)
    return scored.select("doc_id", (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is never learned from."""
    documents = read_table(spark, data_dir, "documents")
    model = language.fit_languages(documents.filter(fold_of(F.col("doc_id"), 4) != 2))
    found = language.identify_languages(documents, model)
    return found.select("doc_id", (fold_of(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document: four-word shingles, at most four differing bits."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, radius=4)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2,048 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives in the shared folder and read every record back."""
    path = fresh_dir(spark, "archives")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    records = warc.read_archive(spark, path)
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.expr("try_cast(refers_to AS long)").alias("refers_to"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, give or take 7% of its characters."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def most_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return similarity.top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the 13-word passages that an earlier one holds."""
    cut = substrings.remove_repeats(read_table(spark, data_dir, "documents"), window=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under the attention model and under word counts."""
    scored = scoring.score_documents(read_table(spark, data_dir, "documents"), fold_of(F.col("doc_id"), 7) != 2)
    return scored.withColumn("held_out", fold_of(F.col("doc_id"), 7) == 2)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two to four words that occur 30 times or more."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents"), threshold=30, best=2000)


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return ranking.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=20)


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document: five-word shingle sets that are 85% alike."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=5, percent=85)
