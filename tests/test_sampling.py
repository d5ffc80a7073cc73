"""Exact-quota stratified splits, capped samples and per-file budgets."""

from __future__ import annotations

import math
from collections import Counter

from flowwarden.operators import sampling


def _frame(spark, counts):
    rows = [(i, label) for i, label in enumerate(label for label, n in counts.items() for _ in range(n))]
    return spark.createDataFrame(rows, "row_key long, label string")


def test_split_has_exact_test_size_and_class_quotas(spark):
    counts = {"a": 503, "b": 97, "c": 11, "d": 2}
    out = sampling.stratified_split(_frame(spark, counts), "label", ["row_key"], 0.2).collect()
    test = Counter(r["label"] for r in out if r["split"] == "test")
    assert sum(test.values()) == math.ceil(0.2 * sum(counts.values()))
    for label, n in counts.items():
        assert abs(test[label] - 0.2 * n) < 1.0 + 1e-9
    assert len(out) == sum(counts.values())


def test_split_is_repeatable_and_partition_independent(spark):
    df = _frame(spark, {"a": 300, "b": 40})
    a = {r["row_key"]: r["split"] for r in sampling.stratified_split(df, "label", ["row_key"]).collect()}
    b = {r["row_key"]: r["split"] for r in sampling.stratified_split(df.repartition(9), "label", ["row_key"]).collect()}
    assert a == b


def test_split_with_singleton_class_ignores_class(spark):
    out = sampling.stratified_split(_frame(spark, {"a": 50, "b": 1}), "label", ["row_key"], 0.2).collect()
    assert sum(r["split"] == "test" for r in out) == 11


def test_cap_takes_exact_size_or_everything(spark):
    df = _frame(spark, {"a": 700, "b": 250, "c": 50})
    assert sampling.stratified_cap(df, "label", ["row_key"], max_rows=100).count() == 100
    assert sampling.stratified_cap(df, "label", ["row_key"], max_rows=5000).count() == 1000


def test_class_preserving_sample_keeps_rare_classes(spark):
    df = _frame(spark, {"big": 2000, "rare": 3, "other": 40})
    out = sampling.class_preserving_sample(df, "label", ["row_key"], n=50, per_class=5).collect()
    seen = Counter(r["label"] for r in out)
    assert len(out) == 50 and seen["rare"] == 3 and seen["other"] >= 5


def test_file_quotas_roll_unused_budget_forward():
    assert sampling.file_quotas([("b", 10), ("a", 2), ("c", 100)], 30) == [("a", 2), ("b", 10), ("c", 18)]
    assert sampling.file_quotas([("a", 5)], 0) == [("a", 0)]


def test_per_file_budget_takes_leading_rows(spark):
    rows = [(i, f"f{i % 3}") for i in range(30)]
    df = spark.createDataFrame(rows, "row_id long, source_file string")
    got = sampling.per_file_row_budget(df, cap=7).collect()
    by_file = {}
    for r in got:
        by_file.setdefault(r["source_file"], []).append(r["row_id"])
    assert {k: sorted(v) for k, v in by_file.items()} == {"f0": [0, 3, 6], "f1": [1, 4], "f2": [2, 5]}
