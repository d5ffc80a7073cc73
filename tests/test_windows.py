"""Anchored windows and duplicate collapsing against a row-by-row replay."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from flowwarden.operators.windows import anchored_windows, collapse_duplicates

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def _at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _replay(rows, length):
    """Brute force: per key, walk rows by (time, id); a row more than ``length`` seconds after the
    current anchor opens the next window (the boundary itself is inclusive)."""
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    for key, group in by_key.items():
        anchor = None
        for r in sorted(group, key=lambda x: (x[2], x[0])):
            if anchor is None or (r[2] - anchor).total_seconds() > length:
                anchor = r[2]
            out[r[0]] = anchor
    return out


ROWS = [
    # id, key, time, score
    ("a1", "k", _at(0), 1.0),
    ("a2", "k", _at(59.999), 5.0),
    ("a3", "k", _at(60), 2.0),      # exactly one window length later: still inside
    ("a4", "k", _at(60.001), 2.0),  # just beyond: opens the next window
    ("a6", "k", _at(60.001), 2.0),  # same instant, larger id
    ("a5", "k", _at(200), 0.5),
    ("b1", None, _at(10), 3.0),     # null key forms its own group
    ("b2", None, _at(30), 3.0),     # score tie: the earlier row survives
    ("c1", "z", _at(5), 9.0),
]


def test_anchored_windows_match_replay(spark):
    df = spark.createDataFrame(ROWS, "alert_id string, key string, timestamp timestamp, risk_score double")
    got = {r["alert_id"]: r["window_start"] for r in
           anchored_windows(df, ["key"], "timestamp", "alert_id", 60.0).collect()}
    assert got == _replay(ROWS, 60.0)


def test_window_sizes_follow_inclusive_rule(spark):
    rows = [(f"x{s:03d}", "k", _at(s), 1.0) for s in (30, 70, 90, 91, 140, 152)]
    df = spark.createDataFrame(rows, "alert_id string, key string, timestamp timestamp, risk_score double")
    sizes = sorted(r["n"] for r in anchored_windows(df, ["key"], "timestamp", "alert_id", 60.0)
                   .groupBy("window_start").count().withColumnRenamed("count", "n").collect())
    assert sizes == [1, 2, 3]


def test_windows_unchanged_by_repartition(spark):
    df = spark.createDataFrame(ROWS, "alert_id string, key string, timestamp timestamp, risk_score double")
    a = sorted(anchored_windows(df, ["key"], "timestamp", "alert_id", 60.0).collect())
    b = sorted(anchored_windows(df.repartition(5), ["key"], "timestamp", "alert_id", 60.0).collect())
    assert a == b


def test_windows_cross_bucket_edges(spark):
    # A chain of rows 50 s apart spans many hour buckets; every row opens or joins correctly.
    rows = [(f"r{i:04d}", "k", _at(50 * i), 1.0) for i in range(400)]
    df = spark.createDataFrame(rows, "alert_id string, key string, timestamp timestamp, risk_score double")
    got = {r["alert_id"]: r["window_start"] for r in
           anchored_windows(df, ["key"], "timestamp", "alert_id", 60.0, bucket_seconds=600).collect()}
    assert got == _replay(rows, 60.0)


def test_collapse_survivor_count_and_lineage(spark):
    df = spark.createDataFrame(ROWS, "alert_id string, key string, timestamp timestamp, risk_score double")
    out = collapse_duplicates(df, keys=["key"], threshold=1).collect()
    merged = [i for r in out for i in r["merged_ids"]]
    assert sorted(merged) == sorted(r[0] for r in ROWS)          # lineage partitions the input ids
    by_window = {tuple(r["merged_ids"]): r for r in out}
    assert by_window[("a1", "a2", "a3")]["alert_id"] == "a2"      # highest risk wins
    assert by_window[("a1", "a2", "a3")]["deduplicated"] is True
    assert by_window[("b1", "b2")]["alert_id"] == "b1"            # tie: earliest wins
    assert by_window[("a4", "a6")]["alert_id"] == "a4"            # tie in time too: smallest id
    assert by_window[("a5",)]["duplicate_count"] == 1


def test_a_long_run_is_spread_over_buckets_and_matches_a_replay(spark):
    count, step, length = 1_000_000, 1_000_000, 60_000_000
    rows = spark.range(count).select(F.col("id").cast("string").alias("id"), F.lit("k").alias("key"),
                                     F.timestamp_micros(F.col("id") * step + F.col("id") % 7 * 100_000).alias("t"))
    found = anchored_windows(rows, ["key"], "t", "id", 60.0).select(F.unix_micros("t"), F.unix_micros("window_start"))
    times = [k * step + k % 7 * 100_000 for k in range(count)]
    expected, anchor = {}, None
    for t in times:
        anchor = t if anchor is None or t - anchor > length else anchor
        expected[t] = anchor
    assert dict(map(tuple, found.toPandas().to_numpy())) == expected


def test_windows_match_a_replay_for_any_gaps(spark):
    rng = random.Random(4)
    rows, second = [], {k: 0.0 for k in range(6)}
    for n in range(4_000):
        key = rng.randrange(6)
        second[key] += rng.choice([0, 0.5, 3, 59, 60, 61, 119, 4_000]) * rng.random() ** key
        rows.append((f"r{n}", None if key == 5 else f"k{key}", _at(round(second[key], 3)), 1.0))
    table = spark.createDataFrame(rows, "id string, key string, t timestamp, score double")
    found = anchored_windows(table, ["key"], "t", "id", 60.0, bucket_seconds=240.0).collect()
    assert {r["id"]: r["window_start"] for r in found} == _replay(rows, 60)


def test_one_python_call_follows_many_keys(spark):
    # Keys come in any order, share tasks and reach over several batches; null and empty keys are keys of their own.
    keys = [None, "", *(f"k{n}" for n in range(30))]
    rows = [(f"{k}-{n}", key, _at(45 * n + k), 1.0) for n in range(12) for k, key in enumerate(keys)]
    table = spark.createDataFrame(rows, "id string, key string, t timestamp, score double")
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "5")
    try:
        found = anchored_windows(table, ["key"], "t", "id", 60.0, bucket_seconds=240.0)
        assert {r["id"]: r["window_start"] for r in found.collect()} == _replay(rows, 60)
    finally:
        spark.conf.set(batch, before)
    assert "FlatMapGroupsInPandas" not in found._jdf.queryExecution().toString()
