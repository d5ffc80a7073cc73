"""Anchored windows and the alert-collapsing operators built on them.

An anchored window splits one key's timeline into fixed-length windows, each
opened by the first row not covered by the previous one: a row joins while
``ts - anchor <= length`` (inclusive). Neither tumbling nor session windows give
this grouping, and each anchor depends on the previous one.

The anchors are found by a parallel prefix scan, so that a key with a long unbroken
run of rows, or a large share of all rows, is still spread over many tasks:

1. The distinct times of each key are cut into time buckets. For every anchor that could
   enter a bucket, a small table tells which anchor leaves it.
2. These tables are chained along each key, which gives the anchor that enters each bucket.
3. Each bucket lists its anchors, and every row takes the last one at or before its time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.session import checkpoint

_TS, _KEY, _BUCKET = "__fw_ts_us", "__fw_key", "__fw_bucket"


def leaving_anchors(times: np.ndarray, edge: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which anchor leaves a bucket, by the first row that the entering window does not cover.

    ``times`` are the bucket's distinct times in order and ``edge`` is its start. The first row after the
    entering window is the first of the returned times that lies after it, or one with the same outcome.
    """
    after = np.searchsorted(times, times + length, side="right")
    last = np.where(after < len(times), after, np.arange(len(times)))
    while not np.array_equal(last, further := last[last]):
        last = further
    reached = int(np.searchsorted(times, edge + length, side="right")) + 1  # a window from before the edge ends by then
    first, last = times[:reached], times[last[:reached]]
    different = np.append(last[1:] != last[:-1], True)
    return first[different], last[different]


def anchors_from(times: np.ndarray, entering: int | None, length: int) -> list[int]:
    """All anchors that cover rows of a bucket, the entering one first."""
    anchors = [] if entering is None else [entering]
    place = 0 if entering is None else int(np.searchsorted(times, entering + length, side="right"))
    while place < len(times):
        anchors.append(int(times[place]))
        place = int(np.searchsorted(times, times[place] + length, side="right"))
    return anchors


def anchored_windows(df: DataFrame, keys: Sequence[str], time_col: str, id_col: str,
                     length_seconds: float, bucket_seconds: float = 3600.0) -> DataFrame:
    """Add ``window_start`` (anchor time) to every row of ``df``.

    ``keys`` may hold nulls; null key values are equal to each other. ``time_col`` must
    be non-null (apply the as-of rule first). Rows of one time share a window, so their order
    by ``id_col`` does not matter here.
    """
    length = int(round(length_seconds * 1_000_000))
    width = max(int(bucket_seconds * 1_000_000), length * 4)
    work = (df.withColumn(_TS, F.unix_micros(F.col(time_col))).withColumn(_KEY, F.to_json(F.struct(*keys)))
            .withColumn(_BUCKET, F.floor(F.col(_TS) / width).cast("long")))

    def summarize(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [leaving_anchors(np.asarray(t), b * width, length) for t, b in zip(frame["times"], frame["bucket"])]
            yield frame.assign(first=[f for f, _ in found], last=[x for _, x in found])

    def chain(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = anchor = None
        for frame in frames:
            entering = []
            for row_key, first, last in zip(frame["key"], frame["first"], frame["last"]):
                if row_key != key:
                    key, anchor = row_key, None
                entering.append(anchor)
                place = 0 if anchor is None else int(np.searchsorted(first, anchor + length, side="right"))
                anchor = int(last[place]) if place < len(last) else anchor
            yield pd.DataFrame({"key": frame["key"], "bucket": frame["bucket"], "entering": pd.array(entering, "Int64")})

    def list_anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            anchors = [anchors_from(np.asarray(t), None if pd.isna(e) else int(e), length)
                       for t, e in zip(frame["times"], frame["entering"])]
            yield pd.DataFrame({_KEY: frame["key"], _BUCKET: frame["bucket"], "__fw_anchors": anchors})

    times = work.groupBy(F.col(_KEY).alias("key"), F.col(_BUCKET).alias("bucket")).agg(F.array_sort(F.collect_set(_TS)).alias("times"))
    tables = checkpoint(times.mapInPandas(summarize, "key string, bucket long, times array<long>, first array<long>, last array<long>"))
    # Most keys have few buckets, so one task follows many sorted keys instead of calling Python for each.
    entering = (tables.select("key", "bucket", "first", "last").repartition("key").sortWithinPartitions("key", "bucket")
                .mapInPandas(chain, "key string, bucket long, entering long"))
    anchors = (tables.select("key", "bucket", "times").join(entering, ["key", "bucket"])
               .mapInPandas(list_anchors, f"{_KEY} string, {_BUCKET} long, __fw_anchors array<long>"))
    anchor = F.array_max(F.filter("__fw_anchors", lambda a: a <= F.col(_TS)))
    return (work.join(anchors, [_KEY, _BUCKET]).withColumn("window_start", F.timestamp_micros(anchor))
            .select(*df.columns, "window_start"))


def window_summary(windowed: DataFrame, keys: Sequence[str], time_col: str, id_col: str,
                   score_col: str) -> DataFrame:
    """One row per (key, window): the highest-score row (ties: earliest, then smallest id),
    its window's row count and the window's ids ordered by time then id."""
    keys = list(keys)
    rank_key = F.struct(
        F.coalesce(-F.col(score_col).cast("double"), F.lit(float("inf"))).alias("neg_score"),
        F.col(time_col).alias("t"), F.col(id_col).alias("i"))
    return windowed.groupBy(*keys, "window_start").agg(
        F.min_by(F.struct(*[F.col(c) for c in windowed.columns if c not in keys and c != "window_start"]),
                 rank_key).alias("survivor"),
        F.count(F.lit(1)).alias("duplicate_count"),
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(time_col).alias("t"), F.col(id_col).alias("i")))),
                    lambda s: s["i"]).alias("merged_ids"),
    )


def collapse_duplicates(alerts: DataFrame, keys: Sequence[str] = ("src_ip", "attack_type", "dst_port"),
                        time_col: str = "timestamp", id_col: str = "alert_id", score_col: str = "risk_score",
                        window_seconds: float = 60.0, threshold: int = 3) -> DataFrame:
    """Collapse each anchored window of a key into its highest-risk row.

    Returns the survivor's columns plus ``window_start``, ``duplicate_count``,
    ``deduplicated`` (count above ``threshold``) and ``merged_ids`` (lineage ordered
    by time, then id). The merged ids of all rows partition the input ids.
    """
    keys = list(keys)
    windowed = anchored_windows(alerts, keys, time_col, id_col, window_seconds)
    summary = window_summary(windowed, keys, time_col, id_col, score_col)
    survivor_cols = [c for c in alerts.columns if c not in keys]
    return summary.select(
        *[F.col("survivor")[c].alias(c) for c in survivor_cols], *keys, "window_start",
        F.col("duplicate_count").cast("long").alias("duplicate_count"),
        (F.col("duplicate_count") > threshold).alias("deduplicated"),
        F.col("merged_ids"),
    )


def cluster_representatives(alerts: DataFrame, cluster_col: str = "cluster_id", time_col: str = "timestamp",
                            id_col: str = "alert_id", score_col: str = "risk_score",
                            window_minutes: float = 5.0, noise_label: int = -1) -> DataFrame:
    """Keep the highest-risk alert per anchored window of each cluster; suppress the rest.

    Noise rows are never suppressed. ``cluster_size`` is the window size for a
    representative and the whole cluster's size otherwise; ``merged_ids`` is the
    window's ids for representatives and null otherwise.
    """
    cid = F.coalesce(F.col(cluster_col).cast("int"), F.lit(noise_label))
    base = alerts.withColumn("__fw_cluster", cid)
    clustered = base.filter(F.col("__fw_cluster") != noise_label)
    noise = base.filter(F.col("__fw_cluster") == noise_label)

    windowed = anchored_windows(clustered, ["__fw_cluster"], time_col, id_col, window_minutes * 60.0)
    per_window = window_summary(windowed.select("__fw_cluster", "window_start", time_col, id_col, score_col),
                                ["__fw_cluster"], time_col, id_col, score_col)
    reps = per_window.select(
        F.col("survivor")[id_col].alias("__fw_rep_id"),
        F.col("duplicate_count").alias("__fw_window_rows"), F.col("merged_ids").alias("__fw_merged"))
    sizes = base.groupBy("__fw_cluster").agg(F.count(F.lit(1)).alias("__fw_cluster_rows"))

    marked = windowed.drop("window_start").unionByName(noise)
    marked = marked.join(reps, on=marked[id_col] == reps["__fw_rep_id"], how="left")
    marked = marked.join(sizes, on="__fw_cluster", how="left")
    is_rep = F.col("__fw_rep_id").isNotNull()
    return marked.select(
        *[F.col(c) for c in alerts.columns],
        F.col("__fw_cluster").alias("__cluster"),
        ((F.col("__fw_cluster") != noise_label) & ~is_rep).alias("is_suppressed"),
        F.when(is_rep, F.col("__fw_window_rows")).otherwise(F.col("__fw_cluster_rows")).cast("long").alias("cluster_size"),
        F.when(is_rep, F.col("__fw_merged")).alias("merged_ids"),
    )
