"""Feature preparation: numeric coercion, non-finite values, indicators, medians,
constant columns, label indices and standardisation.

Column statistics are computed in one pass over a long (column, value) form that
is pre-aggregated per distinct value before any shuffle, so wide tables and
heavy values stay cheap. Learned state (vocabularies, medians, means) is small
and is applied back as literal expressions in a single projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.text import is_plain_number, plain_number
from flowwarden.operators.ordered import running_totals


def long_form(df: DataFrame, columns: Sequence[str], value_type: str = "double",
              value_of=None) -> DataFrame:
    """Unpivot ``columns`` to (column_name, value)."""
    value_of = value_of or (lambda c: F.col(c).cast(value_type))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), value_of(c).alias("value")) for c in columns])
    return df.select(F.inline(pairs))


def finite_value(c: str) -> Column:
    d = F.col(c).cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == float("inf")), F.lit(None).cast("double")).otherwise(d)


def numeric_text_stats(df: DataFrame, candidates: Sequence[str], threshold: float = 0.98) -> DataFrame:
    """Per text column: non-null values, values that are plain numbers, and whether the
    column should be converted (share >= threshold, inclusive)."""
    aggs = []
    for c in candidates:
        aggs += [F.count(F.col(c)).alias(f"nn_{c}"), F.count_if(is_plain_number(F.col(c))).alias(f"num_{c}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"nn_{c}").cast("long").alias("non_null_count"),
                              F.col(f"num_{c}").cast("long").alias("numeric_count")) for c in candidates])
    out = wide.select(F.inline(rows))
    return out.withColumn("is_numeric", (F.col("non_null_count") > 0)
                          & (F.col("numeric_count") >= F.lit(threshold) * F.col("non_null_count")))


def coerce_numeric(df: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
    """Convert the chosen text columns to DOUBLE; unparseable values become null."""
    return df.withColumns({c: plain_number(F.col(c)) for c in numeric_columns})


def nonfinite_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per DOUBLE column: values turned into null, nulls afterwards, and whether all are null."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        d = F.col(c).cast("double")
        bad = F.isnan(d) | (F.abs(d) == float("inf"))
        aggs += [F.count_if(bad).alias(f"bad_{c}"), F.count_if(d.isNull() | bad).alias(f"null_{c}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"bad_{c}").cast("long").alias("nonfinite_count"),
                              F.col(f"null_{c}").cast("long").alias("null_count"),
                              (F.col(f"null_{c}") == F.col("__rows")).alias("dropped")) for c in columns])
    return wide.select(F.inline(rows))


def indicator_levels(df: DataFrame, columns: Sequence[str], missing: str = "missing") -> DataFrame:
    """(column_name, level, indicator_name, row_count) for each categorical column; null is ``missing``."""
    pairs = long_form(df, columns, value_of=lambda c: F.coalesce(F.col(c).cast("string"), F.lit(missing)))
    levels = pairs.groupBy("column_name", F.col("value").alias("level")).agg(F.count(F.lit(1)).alias("row_count"))
    return levels.select("column_name", "level", F.concat_ws("=", "column_name", "level").alias("indicator_name"),
                         F.col("row_count").cast("long"))


def one_hot(df: DataFrame, vocabulary: dict[str, list[str]], missing: str = "missing") -> DataFrame:
    """Replace each categorical column by one 0/1 column per learned level (``col=level``)."""
    out = []
    for c, levels in vocabulary.items():
        v = F.coalesce(F.col(c).cast("string"), F.lit(missing))
        out += [F.when(v == lvl, 1.0).otherwise(0.0).alias(f"{c}={lvl}") for lvl in levels]
    keep = [F.col(f"`{c}`") for c in df.columns if c not in vocabulary]
    return df.select(*keep, *out)


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, median, non_null_count, null_count): exact medians (mean of the two middle
    values for an even count), NaN read as null, 0 for an all-null column.

    Values are reduced to (column, value, count) first; ranks come from range-sliced
    running totals, so no column's values are gathered in one task or array.
    """
    pairs = long_form(df, columns, value_of=finite_value)
    totals = pairs.groupBy("column_name").agg(F.count("value").alias("n"),
                                              F.count_if(F.col("value").isNull()).alias("nulls"))
    points = pairs.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("c"))
    cum = running_totals(points, ["column_name"], "value", ["c"])
    cum = cum.join(totals, on="column_name")
    k1 = F.floor((F.col("n") + 1) / 2)
    k2 = F.floor(F.col("n") / 2) + 1
    mids = cum.groupBy("column_name").agg(F.min(F.when(F.col("c_cum") >= k1, F.col("value"))).alias("v1"),
                                          F.min(F.when(F.col("c_cum") >= k2, F.col("value"))).alias("v2"))
    out = totals.join(mids, on="column_name", how="left")
    med = F.when(F.col("n") == 0, F.lit(0.0)).otherwise((F.col("v1") + F.col("v2")) / 2.0)
    return out.select("column_name", med.alias("median"), F.col("n").cast("long").alias("non_null_count"),
                      F.col("nulls").cast("long").alias("null_count"))


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate medians (mergeable quantile sketches) with exact non-null counts.

    The returned value is an element of the column whose rank is within n / accuracy of n/2.
    """
    aggs = []
    for c in columns:
        v = finite_value(c)
        aggs += [F.percentile_approx(v, 0.5, accuracy).alias(f"m_{c}"), F.count(v).alias(f"n_{c}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").cast("double").alias("approx_median"),
                              F.col(f"n_{c}").cast("long").alias("non_null_count")) for c in columns])
    return wide.select(F.inline(rows))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, distinct_values) of non-null, finite values; all-null columns give 0."""
    pairs = long_form(df, columns, value_of=finite_value).filter(F.col("value").isNotNull()).distinct()
    found = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(found, on="column_name", how="left")
    return out.select("column_name", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))


def fit_standardizer(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation (0 replaced by 1) per column; only these numbers are collected."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c)).alias(f"m_{c}"), F.stddev_pop(F.col(c)).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    stats = {}
    for c in columns:
        m = row[f"m_{c}"] if row[f"m_{c}"] is not None else 0.0
        s = row[f"s_{c}"]
        stats[c] = (float(m), float(s) if s not in (None, 0.0) else 1.0)
    return stats


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """z = (x - mean) / deviation for every fitted column, as one projection."""
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})
