"""Every stage of the corpus pipeline on repeated rows and rows without an id; all texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def prose(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("ka lo mi ren tu sa vor el din po".split(), k=rng.randint(1, 3))) for _ in range(count))


def documents(spark, rows):
    return spark.createDataFrame([(k, t, "xx", "made", len(t or "")) for k, t in rows], SCHEMA).repartition(3)


def result(spark, stage, rows, folder=""):
    return Counter((r["doc_id"], r["text"]) for r in STAGES[stage](spark, documents(spark, rows), folder).collect())


def test_near_duplicates_leave_one_of_equal_rows(spark):
    texts = [prose(k, 60) for k in range(6)]
    rows = [(1, texts[0])] * 3 + [(None, texts[1])] * 2 + [(2, texts[2]), (2, texts[3]), (None, texts[4]), (5, texts[5]), (6, texts[5])]
    found = result(spark, "near duplicates", rows)
    assert sorted(t for _, t in found.elements()) == sorted(texts) and set(found) <= set(rows)


def test_passages_keep_every_other_row(spark):
    passage = prose(90, 30)
    rows = [(1, prose(1, 40))] * 3 + [(None, prose(2, 40)), (None, f"{prose(3, 20)} {passage}"), (7, f"{passage} {prose(4, 20)}"), (8, None)]
    found = result(spark, "repeated passages", rows)
    assert found[rows[0]] == 3 and found[rows[3]] == 1 and found[8, ""] == 1 and sum(found.values()) == len(rows)
    assert sum(passage in t for _, t in found) == 1


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, prose(50, 30))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_leaks_go_with_or_without_an_id(spark, folder):
    leak = f"{prose(1, 9)} {prose(50, 30)}"
    rows = [(1, leak), (None, leak), (1, prose(2, 40)), (None, prose(3, 40)), (None, prose(3, 40))]
    assert result(spark, "benchmark decontamination", rows, folder) == Counter(rows[2:])


def test_quality_and_all_stages_together(spark, small_dir):
    given = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select(*corpus_pipeline.COLUMNS)
    extra = documents(spark, [(None, prose(1, 80))] * 2)
    kept = STAGES["quality classifier"](spark, given.union(given).union(extra), small_dir)
    counts = Counter(r["doc_id"] for r in kept.select("doc_id").collect())
    assert len(counts) > 50 and all(n == 2 for n in counts.values())
    packed = corpus_pipeline.run(spark, small_dir)
    assert {"doc_id", "ids", "sequence_id"} <= set(packed.columns) and packed.count() > 0
