"""From raw documents to packed training sequences, stage by stage.

Every stage works on all documents that the one before it kept. Run it with ``run``, or take
single stages from ``STAGES``; each is called with the session, the documents and the folder
of the labels and benchmark tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.llm import decontamination, packing, quality, simhash, substrings
from flowwarden.session import fresh_dir
from flowwarden.sources.catalog import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key of their whole ``row``, so that missing or repeated ids do no harm.

    Keys are in the order of the ids, rows without an id (or with one beyond 39 bits) come last, and
    only equal rows share a key.
    """
    content = F.xxhash64(*COLUMNS, *[F.isnull(c) for c in COLUMNS])
    usual = F.col("doc_id").between(0, (1 << 39) - 1)
    return docs.select(*COLUMNS, F.when(usual, F.shiftleft("doc_id", 23) + F.pmod(content, F.lit(1 << 23)))
                       .otherwise(F.pmod(content, F.lit(1 << 62)) + F.lit(1 << 62)).alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model scores below 0.5."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    model = quality.fit_quality(docs.select("doc_id", "text").join(labels, "doc_id"))
    rejected = quality.score_quality(_keyed(docs), model, key="row").filter("predicted = 0").select(F.col("doc_id").alias("row"))
    return _keyed(docs).join(rejected, "row", "left_anti").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each near-duplicate component; of equal rows, one stays."""
    found = simhash.near_duplicates(_keyed(docs), key="row", shingle=4, radius=4)
    copies = found.filter("doc_id <> component_id").select(F.col("doc_id").alias("row"))
    return _keyed(docs).join(copies, "row", "left_anti").dropDuplicates(["row"]).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document holds too; a document made up of them goes."""
    cut = substrings.remove_repeats(_keyed(docs), window=13, key="row", carry=("doc_id", "lang", "source"))
    return (cut.filter("n_removed = 0 OR kept <> ''").withColumn("text", F.col("kept"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(_keyed(docs), read_table(spark, sf_dir, "benchmark"), key="row")
    return _keyed(docs).join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of training sequences of 2,048 tokens, piece by piece."""
    return packing.pack_documents(docs, capacity=2048)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
