"""Running totals along a sorted column without gathering a group into one task.

Window functions partitioned by a low-cardinality key (a class, a feature) put
every row of that key in one task. Here rows are range-partitioned on
(group, order value) so each task holds a contiguous, bounded slice; totals are
computed inside each slice and shifted by the totals of the earlier slices,
taken from a small per-(slice, group) aggregate.

Spark samples the bounds of a range partitioning anew each time it runs. The sliced
table is therefore checkpointed once, and both the totals inside the slices and the
totals of the slices are read from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.session import checkpoint

_PID = "__fw_slice"


def _sliced(df: DataFrame, *order: str) -> DataFrame:
    """Rows with the number of their range slice, fixed in the shared folder."""
    return checkpoint(df.repartitionByRange(*order).withColumn(_PID, F.spark_partition_id()))


def running_totals(df: DataFrame, group_cols: Sequence[str], order_col: str, sum_cols: Sequence[str],
                   suffix: str = "_cum", descending: bool = False) -> DataFrame:
    """Add ``<col><suffix>``: the sum of ``col`` over rows of the same group whose order value
    is <= this row's (>= when ``descending``). Rows with equal order values get equal totals."""
    group_cols, sum_cols = list(group_cols), list(sum_cols)
    key = F.col(order_col) if not descending else -F.col(order_col)
    sliced = _sliced(df.withColumn("__fw_key", key), *group_cols, "__fw_key")
    inside = Window.partitionBy(_PID, *group_cols).orderBy("__fw_key").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = sliced.select("*", *[F.sum(c).over(inside).alias(f"__fw_local_{c}") for c in sum_cols])
    per_slice = sliced.groupBy(_PID, *group_cols).agg(*[F.sum(c).alias(f"__fw_slice_{c}") for c in sum_cols])
    earlier = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(_PID, *group_cols, *[
        F.coalesce(F.sum(f"__fw_slice_{c}").over(earlier), F.lit(0)).alias(f"__fw_off_{c}") for c in sum_cols])
    cond = local[_PID] == offsets[_PID]
    for g in group_cols:
        cond = cond & local[g].eqNullSafe(offsets[g])
    joined = local.join(offsets, on=cond, how="left")
    return joined.select(
        *[local[c] for c in df.columns],
        *[(local[f"__fw_local_{c}"] + F.coalesce(offsets[f"__fw_off_{c}"], F.lit(0))).alias(f"{c}{suffix}")
          for c in sum_cols])


def running_max(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the maximum of ``value_col`` over rows whose ``order_col`` is <= this
    row's (a global prefix maximum), computed in range slices with slice offsets."""
    sliced = _sliced(df, order_col)
    inside = Window.partitionBy(_PID).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.withColumn("__fw_local_max", F.max(value_col).over(inside))
    per_slice = sliced.groupBy(_PID).agg(F.max(value_col).alias("__fw_slice_max"))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(F.col(_PID).alias("__fw_pid2"), F.max("__fw_slice_max").over(earlier).alias("__fw_off"))
    joined = local.join(offsets, local[_PID] == offsets["__fw_pid2"], "left")
    return joined.select(*[joined[c] for c in df.columns],
                         F.greatest(F.col("__fw_local_max"), F.col("__fw_off")).alias(out_col))
