"""Exact, seeded sampling and splitting.

Rows are ordered by a seeded 64-bit hash of their stable key (ties broken by the
key), so the same seed gives the same rows whatever the partitioning. Per-class
ranks come from range-sliced running totals, not from a window per class, so a
class holding most rows is still spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.operators.ordered import running_totals

_H = "__fw_hash"
_ONE = "__fw_one"


def seeded_hash(key_cols: Sequence[str], seed: int = 42):
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])


def _rank_within(df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str], seed: int) -> DataFrame:
    """Add ``__fw_rank``: 1-based rank by seeded hash (then key) inside each group."""
    work = df.withColumn(_H, F.struct(seeded_hash(key_cols, seed).alias("h"),
                                      *[F.col(c).alias(f"k{i}") for i, c in enumerate(key_cols)]))
    work = work.withColumn(_ONE, F.lit(1).cast("long"))
    ranked = running_totals(work, list(group_cols), _H, [_ONE])
    return ranked.withColumnRenamed(f"{_ONE}_cum", "__fw_rank").drop(_ONE, _H)


def class_quotas(counts: dict, target: int) -> dict:
    """Largest-remainder quotas per class that sum to ``target``; ties go to the smaller class name.

    Whole numbers throughout, so quotas are exact for any number of rows.
    """
    rows = sum(counts.values())
    quotas = {c: target * n // rows for c, n in counts.items()}
    by_remainder = sorted(counts, key=lambda c: (-(target * counts[c] % rows), c is not None, c or ""))
    for c in by_remainder[:target - sum(quotas.values())]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, label_col: str, key_cols: Sequence[str], test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` ('train'/'test'): exactly ceil(fraction x rows) test rows with per-class quotas
    (largest remainder), or without regard to class when some class has fewer than 2 rows."""
    share = Fraction(str(test_fraction))
    chosen = _chosen(df, label_col, key_cols, lambda rows: math.ceil(share * rows), seed)
    return df.withColumn("split", F.when(chosen, F.lit("test")).otherwise(F.lit("train")))


def _chosen(df: DataFrame, label_col: str, key_cols: Sequence[str], target: Callable[[int], int], seed: int):
    """Condition that picks ``target(rows)`` rows by seeded hash, with a quota for every class.

    Only key, class and hash are ranked. Each class's last picked hash comes back to the driver (one
    row per class), and all other rows are compared with it where they are.
    """
    counts = {r[0]: int(r[1]) for r in df.groupBy(label_col).count().collect()}
    wanted = target(sum(counts.values()))
    order = lambda: F.struct(seeded_hash(key_cols, seed).alias("h"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(key_cols)])
    stratified = min(counts.values(), default=0) >= 2
    quotas = class_quotas(counts, wanted) if stratified else {None: wanted}
    groups = [label_col] if stratified else []
    ranked = _rank_within(df.select(*dict.fromkeys([label_col, *key_cols])), groups, key_cols, seed)
    label = F.col(label_col) if stratified else F.lit(None)
    last = F.lit(False)
    for c, quota in quotas.items():
        last = last | (label.eqNullSafe(F.lit(c)) & (F.col("__fw_rank") == quota))
    chosen = F.lit(False)
    for row in ranked.filter(last).select(label.alias("c"), order().alias("o")).distinct().collect():
        bound = F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row["o"], ranked.select(order().alias("o")).schema["o"].dataType)])
        chosen = chosen | (label.eqNullSafe(F.lit(row["c"])) & (order() <= bound))
    return chosen


def stratified_cap(df: DataFrame, label_col: str, key_cols: Sequence[str], max_rows: int = 100_000,
                   seed: int = 42) -> DataFrame:
    """A class-proportional sample of exactly ``max_rows`` rows; smaller inputs pass unchanged."""
    return df.filter(_chosen(df, label_col, key_cols, lambda rows: min(max_rows, rows), seed))


def class_preserving_sample(df: DataFrame, class_col: str, key_cols: Sequence[str], n: int = 1000,
                            per_class: int = 5, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows: up to ``per_class`` rows of every class first (1 when that
    would exceed ``n``), then seeded-random others. More classes than ``n``: a plain sample."""
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(class_col)).alias("k"),
                   F.max(F.col(class_col).isNull().cast("int")).alias("has_null")).first()
    classes = int(stats["k"]) + int(stats["has_null"] or 0)
    work = df.withColumn(_H, seeded_hash(key_cols, seed))
    if classes > n:
        return work.orderBy(_H, *key_cols).limit(n).drop(_H)
    floor_rows = per_class if classes * per_class <= n else 1
    ranked = _rank_within(df, [class_col], key_cols, seed)
    first = ranked.filter(F.col("__fw_rank") <= floor_rows).drop("__fw_rank", _H)
    taken = first.count()
    rest = ranked.filter(F.col("__fw_rank") > floor_rows).drop("__fw_rank", _H)
    rest = rest.withColumn(_H, seeded_hash(key_cols, seed)).orderBy(_H, *key_cols).limit(max(n - taken, 0)).drop(_H)
    return first.unionByName(rest)


def file_quotas(file_counts: list[tuple[str, int]], cap: int) -> list[tuple[str, int]]:
    """Walk files in order: each gets ceil(remaining / files left) and unused budget rolls on."""
    remaining, out = cap, []
    files = sorted(file_counts, key=lambda fc: fc[0])
    for i, (name, rows) in enumerate(files):
        quota = math.ceil(remaining / (len(files) - i)) if remaining > 0 else 0
        take = min(quota, rows)
        out.append((name, take))
        remaining -= take
    return out


def per_file_row_budget(df: DataFrame, cap: int = 1000, file_col: str = "source_file",
                        order_col: str = "row_id") -> DataFrame:
    """The leading rows of each file under a total budget spread over files in path order.

    Only the per-file row counts (one row per file) reach the driver.
    """
    counts = [(r[0], int(r[1])) for r in df.groupBy(file_col).count().collect()]
    quotas = file_quotas(counts, cap)
    spark = df.sparkSession
    quota_df = spark.createDataFrame(quotas, f"{file_col} string, __fw_quota long")
    within = Window.partitionBy(file_col).orderBy(order_col)
    ranked = df.join(F.broadcast(quota_df), on=file_col, how="inner")
    return ranked.withColumn("__fw_n", F.row_number().over(within)).filter(
        F.col("__fw_n") <= F.col("__fw_quota")).drop("__fw_n", "__fw_quota")
