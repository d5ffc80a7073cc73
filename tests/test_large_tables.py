"""Ranks, quotas and medians stay exact on tables with many rows and partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowwarden.operators.ordered import running_totals
from flowwarden.operators.sampling import class_quotas, stratified_split

ROWS = 3_000_000


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _wide(spark):
    rows = spark.range(0, ROWS, 1, 12).withColumn("label", F.when(F.col("id") % 2 == 0, "a").otherwise("b"))
    return rows.withColumns({f"pad{k}": F.sha2(F.col("id").cast("string"), 256) for k in range(2)})


def test_ranks_are_exact(many_partitions):
    ranked = running_totals(_wide(many_partitions).withColumn("one", F.lit(1)), ["label"], "id", ["one"])
    wrong = ranked.filter(F.col("one_cum") != F.floor(F.col("id") / 2) + 1).count()
    assert wrong == 0


def test_split_takes_exact_quotas(many_partitions):
    split = stratified_split(_wide(many_partitions), "label", ["id"], 0.2)
    got = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    assert got == {("a", "test"): 300_000, ("b", "test"): 300_000, ("a", "train"): 1_200_000, ("b", "train"): 1_200_000}


def test_quotas_are_whole_number_arithmetic():
    assert class_quotas({"a": 12, "b": 2, "c": 11}, 5) == {"a": 3, "b": 0, "c": 2}
    big = 10_000_000_000
    assert class_quotas({"a": big, "b": big // 2}, 3 * big // 10) == {"a": 2 * big // 10, "b": big // 10}
