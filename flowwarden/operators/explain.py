"""Explanation operators: evidence ranking, attribution summaries and percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.operators.ordered import running_totals


def percentile_against_background(queries: DataFrame, background: DataFrame, names: list[str],
                                  id_col: str = "request_id", features_col: str = "features") -> DataFrame:
    """100 x share of background rows with value <= the query's value, per (query, feature), 2 dp.

    The background is reduced to (feature, distinct value, count); query values are
    added as zero-count points so that a running total over distinct values gives the
    exact count at or below each query value. Only the reduced table is sorted, in
    range slices, and queries meet it through an equi-join.
    """
    def long_form(df, extra):
        return df.select(*extra, F.posexplode(features_col).alias("pos", "value")).withColumn(
            "feature", F.element_at(F.array(*[F.lit(n) for n in names]), F.col("pos") + 1)).drop("pos")

    q = long_form(queries, [id_col])
    bg = long_form(background, [])
    total = background.agg(F.count(F.lit(1)).alias("bg_rows"))
    points = bg.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")).unionByName(
        q.select("feature", "value").distinct().withColumn("n", F.lit(0).cast("long")))
    points = points.groupBy("feature", "value").agg(F.sum("n").alias("n"))
    cdf = running_totals(points, ["feature"], "value", ["n"])
    looked = q.join(cdf.select("feature", "value", "n_cum"), on=["feature", "value"], how="left").join(total)
    pct = F.when(F.col("bg_rows") == 0, F.lit(100.0)).otherwise(
        F.round(100.0 * F.coalesce(F.col("n_cum"), F.lit(0)) / F.col("bg_rows"), 2))
    return looked.select(id_col, "feature", "value", pct.alias("percentile"))


def top_attributions(alerts: DataFrame, top: int = 3, features_col: str = "top_features") -> DataFrame:
    """Per alert, the ``top`` entries with the largest |shap_value| (ties: array position)."""
    ranked = alerts.select(
        "alert_id",
        F.slice(F.array_sort(F.filter(
            F.transform(F.coalesce(F.col(features_col), F.array()), lambda e, i: F.struct(
                (-F.abs(e["shap_value"])).alias("k"), i.alias("pos"), e.alias("e"))),
            lambda s: s["e"]["shap_value"].isNotNull())), 1, top).alias("best"))
    out = ranked.select("alert_id", F.posexplode("best").alias("r", "s"))
    return out.select("alert_id", (F.col("r") + 1).cast("int").alias("rank"), F.col("s.e.feature").alias("feature"),
                      F.round(F.col("s.e.value"), 4).alias("value"), F.round(F.col("s.e.shap_value"), 6)
                      .alias("shap_value"), F.col("s.e.percentile").alias("percentile"))


def global_importance(alerts: DataFrame, top: int = 20, features_col: str = "top_features") -> DataFrame:
    """Features ranked by mean |contribution| over all attribution entries (ties: name)."""
    entries = alerts.select(F.explode(features_col).alias("e")).filter(
        F.col("e.feature").isNotNull() & F.col("e.shap_value").isNotNull())
    per = entries.groupBy(F.col("e.feature").alias("feature")).agg(
        F.avg(F.abs(F.col("e.shap_value"))).alias("mean_abs_contribution"),
        F.count(F.lit(1)).alias("entries"))
    best = per.orderBy(F.col("mean_abs_contribution").desc(), F.col("feature").asc()).limit(top)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("mean_abs_contribution").desc(), F.col("feature").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_abs_contribution",
                       F.col("entries").cast("long"))
