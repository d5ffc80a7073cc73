"""How far the values of some columns have moved from a reference, by the population stability index.

Both sides are reduced to counted distinct values first; exact deciles then come from range-sliced
running totals, so no column is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.text import finite
from flowwarden.operators.ordered import running_totals

BINS = 10
LEAST_SHARE = 0.0001  #: a bin's share counts as at least this much, so that empty bins have a logarithm


def counted_values(rows: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """``group``, ``feature``, ``value`` and the ``rows`` that hold it; missing and non-finite values count as 0."""
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.coalesce(finite(F.col(c)), F.lit(0.0)).alias("value"))
                                  for c in columns]))
    return (rows.select(group, entries.alias("e")).groupBy(group, F.col("e.feature").alias("feature"), F.col("e.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")))


def cut_points(reference: DataFrame, keys: Sequence[str], bins: int = BINS) -> DataFrame:
    """``cuts`` per key: for each k the smallest value that at least k of ``bins`` equal parts of the rows don't exceed."""
    totals = reference.groupBy(*keys).agg(F.sum("rows").alias("total"))
    ranked = running_totals(reference, keys, "value", ["rows"]).join(totals, list(keys))
    cuts = F.array(*[F.min(F.when(bins * F.col("rows_cum") >= k * F.col("total"), F.col("value"))) for k in range(1, bins)])
    return ranked.groupBy(*keys).agg(F.array_distinct(cuts).alias("cuts"))


def population_drift(reference: DataFrame, current: DataFrame, group: str, groups: Sequence[str],
                     columns: Sequence[str], bins: int = BINS) -> DataFrame:
    """One row per group and column: ``reference_rows``, ``current_rows``, ``bin_count`` and ``drift``.

    The drift is the sum over bins of (current - reference share) * ln(current / reference share). It is 0
    for equal distributions, and null where either side has no rows. Groups without rows are reported too.
    """
    keys = [group, "feature"]
    before = counted_values(reference, group, columns)
    now = counted_values(current, group, columns)
    asked = reference.sparkSession.createDataFrame([(g, c) for g in groups for c in columns], f"{group} string, feature string")
    bounds = asked.join(cut_points(before, keys, bins), keys, "left").withColumn("cuts", F.coalesce("cuts", F.array().cast("array<double>")))
    sides = before.withColumn("is_current", F.lit(False)).unionByName(now.withColumn("is_current", F.lit(True)))
    # One row per group and column on this side, whatever the size of the data.
    placed = sides.join(F.broadcast(bounds), keys).withColumn(
        "bin", F.size(F.filter("cuts", lambda cut: cut < F.col("value"))))
    held = lambda side, k: F.coalesce(F.sum(F.when((F.col("is_current") == side) & (F.col("bin") == k), F.col("rows"))), F.lit(0))
    counts = placed.groupBy(*keys).agg(F.array(*[held(False, k) for k in range(bins)]).alias("before"),
                                       F.array(*[held(True, k) for k in range(bins)]).alias("now"))
    total = lambda column: F.aggregate(F.coalesce(column, F.array().cast("array<bigint>")), F.lit(0).cast("long"), lambda a, v: a + v)
    out = bounds.join(counts, keys, "left").select(
        *keys, total(F.col("before")).alias("reference_rows"), total(F.col("now")).alias("current_rows"),
        (F.size("cuts") + 1).alias("bin_count"), "before", "now")
    share = lambda count, rows: F.greatest(count / F.col(rows), F.lit(LEAST_SHARE))
    moved = lambda b, n: ((share(n, "current_rows") - share(b, "reference_rows"))
                          * F.ln(share(n, "current_rows") / share(b, "reference_rows")))
    parts = F.zip_with(F.slice("before", F.lit(1), F.col("bin_count")), F.slice("now", F.lit(1), F.col("bin_count")), moved)
    drift = F.when((F.col("reference_rows") > 0) & (F.col("current_rows") > 0),
                   F.aggregate(parts, F.lit(0.0), lambda a, v: a + v))
    return out.select(*keys, "reference_rows", "current_rows", "bin_count", drift.alias("drift"))
