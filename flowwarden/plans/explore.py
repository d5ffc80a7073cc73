"""Exploratory profiles of the labelled flow sources: sizes, classes, feature spread.

Every profile here is a single-pass (or two-pass) aggregation over the whole
table: per-column statistics are computed side by side in one ``agg`` so the
scan happens once and only partial aggregation buffers are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType

from flowwarden.functions.labels import tidy_label
from flowwarden.sources.catalog import read_table

#: Label column of each labelled flow source.
LABEL_COLUMNS = {"cic_flows": "label", "iot_flows": "category"}

HISTOGRAM_BINS = 50
CORRELATION_FEATURES = 20
HISTOGRAM_FEATURES = 6


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, DoubleType):
        return F.count_if(c.isNull() | F.isnan(c))
    return F.count_if(c.isNull())


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, distinct tidied classes and missing cells (null, or NaN in DOUBLE) per source."""
    parts = []
    for table, label in LABEL_COLUMNS.items():
        df = read_table(spark, data_dir, table)
        missing = [_missing(df, c) for c in df.columns]
        total = missing[0]
        for m in missing[1:]:
            total = total + m
        parts.append(df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(tidy_label(F.col(label))).alias("class_count"),
            total.cast("bigint").alias("missing_cells"),
        ).select(F.lit(table).alias("dataset"), "row_count",
                 F.lit(len(df.columns)).cast("int").alias("column_count"),
                 "class_count", "missing_cells"))
    return parts[0].unionByName(parts[1])


def class_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per tidied label of each source (null is its own group) and its percent share."""
    parts = []
    for table, label in LABEL_COLUMNS.items():
        df = read_table(spark, data_dir, table)
        parts.append(df.groupBy(tidy_label(F.col(label)).alias("label")).agg(
            F.count(F.lit(1)).alias("row_count")).withColumn("dataset", F.lit(table)))
    counts = parts[0].unionByName(parts[1])
    # The grouped table has one row per class, so this window is tiny.
    total = F.sum("row_count").over(Window.partitionBy("dataset"))
    return counts.select("dataset", "label", "row_count",
                         (F.lit(100.0) * F.col("row_count") / total).alias("percent"))


def finite(c: Column) -> Column:
    """The value as DOUBLE, with NaN and infinities turned into null."""
    d = c.cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != float("inf")), d)


def numeric_features(df: DataFrame, exclude: tuple[str, ...] = ("row_id",)) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def rank_by_variance(df: DataFrame, columns: list[str]) -> list[tuple[str, float]]:
    """Columns ordered by sample variance of their finite values, highest first, ties by name.

    Columns with fewer than two finite values have no variance and are left out.
    One aggregation computes every column's variance; only that one row reaches the driver.
    """
    row = df.agg(*[F.var_samp(finite(F.col(f"`{c}`"))).alias(c) for c in columns]).first()
    ranked = [(c, float(row[c])) for c in columns if row[c] is not None]
    return sorted(ranked, key=lambda cv: (-cv[1], cv[0]))


def _cic_top_features(spark: SparkSession, data_dir: str, k: int) -> tuple[DataFrame, list[str]]:
    cic = read_table(spark, data_dir, "cic_flows")
    ranked = rank_by_variance(cic, numeric_features(cic))
    return cic, [c for c, _ in ranked[:k]]


def feature_correlation(spark: SparkSession, data_dir: str, k: int = CORRELATION_FEATURES) -> DataFrame:
    """Pairwise Pearson correlation of the ``k`` highest-variance capture-tool features.

    Each pair is correlated over rows where both values are finite. A pair with
    fewer than two such rows, or a side without spread on them, has no correlation.
    All pairs are computed in one aggregation pass. A column without gaps has the
    same rows in every pair, so its spread is checked once; pair-specific spread
    checks are added only for pairs that involve a column with gaps.
    """
    cic, cols = _cic_top_features(spark, data_dir, k)
    if not cols:
        return spark.createDataFrame([], "feature_a string, feature_b string, correlation double")
    vals = {c: finite(F.col(f"`{c}`")) for c in cols}
    col_aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        col_aggs += [F.count(vals[c]).alias(f"n_{i}"), (F.max(vals[c]) > F.min(vals[c])).alias(f"s_{i}")]
    col_row = cic.agg(*col_aggs).first()
    full = {i: col_row[f"n_{i}"] == col_row["__rows"] for i in range(len(cols))}
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    aggs = []
    for i, j in pairs:
        a, b = vals[cols[i]], vals[cols[j]]
        both = a.isNotNull() & b.isNotNull()
        aggs.append(F.count_if(both).alias(f"n_{i}_{j}"))
        if i != j:
            aggs.append(F.corr(a, b).alias(f"r_{i}_{j}"))
        if not (full[i] and full[j]):
            a_on, b_on = F.when(both, a), F.when(both, b)
            aggs += [(F.max(a_on) > F.min(a_on)).alias(f"sa_{i}_{j}"),
                     (F.max(b_on) > F.min(b_on)).alias(f"sb_{i}_{j}")]
    row = cic.agg(*aggs).first()
    out = []
    for i, j in pairs:
        if full[i] and full[j]:
            spread = bool(col_row[f"s_{i}"]) and bool(col_row[f"s_{j}"])
        else:
            spread = bool(row[f"sa_{i}_{j}"]) and bool(row[f"sb_{i}_{j}"])
        defined = spread and row[f"n_{i}_{j}"] >= 2
        if i == j:
            value = 1.0 if defined else None
        else:
            r = row[f"r_{i}_{j}"]
            value = float(r) if (defined and r is not None) else None
        out.append((cols[i], cols[j], value))
        if i != j:
            out.append((cols[j], cols[i], value))
    return spark.createDataFrame(out, "feature_a string, feature_b string, correlation double")


def _bin_of(v: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin index with bin i covering [lo + i w, lo + (i+1) w); ``hi`` falls in the last bin."""
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(0))
    w = (hi - lo) / bins
    guess = F.floor((v - F.lit(lo)) / F.lit(w)).cast("int")
    # Correct the division's rounding against the stated edges, then clamp.
    fixed = (F.when(v < F.lit(lo) + guess.cast("double") * F.lit(w), guess - 1)
             .when(v >= F.lit(lo) + (guess + 1).cast("double") * F.lit(w), guess + 1)
             .otherwise(guess))
    return F.when(v.isNotNull(), F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)))


def feature_histograms(spark: SparkSession, data_dir: str, k: int = HISTOGRAM_FEATURES,
                       bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histograms of the ``k`` highest-variance capture-tool features over all rows.

    Pass one finds the ranking and each column's range; pass two stacks the kept
    columns' bin indexes and counts (feature, bin) with map-side partial
    aggregation, so at most ``k * bins`` groups are shuffled. Empty bins are
    filled in from a small grid.
    """
    cic, cols = _cic_top_features(spark, data_dir, k)
    schema = "feature string, bin int, lower double, upper double, row_count bigint"
    if not cols:
        return spark.createDataFrame([], schema)
    rng = cic.agg(*[F.min(finite(F.col(f"`{c}`"))).alias(f"lo_{i}") for i, c in enumerate(cols)],
                  *[F.max(finite(F.col(f"`{c}`"))).alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
    bounds = {c: (float(rng[f"lo_{i}"]), float(rng[f"hi_{i}"])) for i, c in enumerate(cols)}
    stacked = cic.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), _bin_of(finite(F.col(f"`{c}`")), *bounds[c], bins).alias("bin"))
        for c in cols])).alias("s")).select("s.feature", "s.bin").filter(F.col("bin").isNotNull())
    counts = stacked.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("row_count"))
    grid_rows = []
    for c in cols:
        lo, hi = bounds[c]
        w = (hi - lo) / bins
        for i in range(bins):
            grid_rows.append((c, i, lo + i * w, lo + (i + 1) * w))
    grid = spark.createDataFrame(grid_rows, "feature string, bin int, lower double, upper double")
    return (grid.join(counts, ["feature", "bin"], "left")
            .select("feature", "bin", "lower", "upper",
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")))
