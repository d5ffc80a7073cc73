"""Principal-component embeddings of alert features, per group of alerts.

Each group's features are centred and scaled by their population deviation, the
group's covariance matrix (d x d, d small) is aggregated in Spark, and only that
small matrix is eigen-decomposed, inside an Arrow-batched pandas function. Rows are
then projected with literal-free joins, so no group's rows are collected anywhere.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _finite0(c: str):
    d = F.col(c).cast("double")
    return F.when(d.isNull() | F.isnan(d) | (F.abs(d) == float("inf")), F.lit(0.0)).otherwise(d)


def embed(df: DataFrame, feature_cols: list[str], group_cols: list[str] | None = None, max_components: int = 10
          ) -> DataFrame:
    """Add ``embedding`` (scores on the top k components, k = min(max, d, max(1, n - 1)))
    and ``cluster_x`` / ``cluster_y`` (first two scores, with the documented fallbacks)."""
    group_cols = list(group_cols or [])
    gkey = group_cols or ["__fw_all"]
    work = df.withColumns({f"__x{i}": _finite0(c) for i, c in enumerate(feature_cols)})
    if not group_cols:
        work = work.withColumn("__fw_all", F.lit(0))
    d = len(feature_cols)
    moments = work.groupBy(*gkey).agg(F.count(F.lit(1)).alias("__n"), *[
        F.avg(f"__x{i}").alias(f"__m{i}") for i in range(d)], *[F.stddev_pop(f"__x{i}").alias(f"__s{i}")
                                                                 for i in range(d)])
    # Without groups there is one row of statistics.
    work = work.join(moments if group_cols else F.broadcast(moments), on=gkey)
    work = work.withColumns({f"__z{i}": (F.col(f"__x{i}") - F.col(f"__m{i}")) / F.when(
        F.col(f"__s{i}") > 0, F.col(f"__s{i}")).otherwise(F.lit(1.0)) for i in range(d)})
    cov = work.groupBy(*gkey).agg(F.first("__n").alias("n"), *[
        F.avg(F.col(f"__z{i}") * F.col(f"__z{j}")).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)])
    comp_schema = T.StructType([*[work.schema[g] for g in gkey],
                                T.StructField("k", T.IntegerType()),
                                T.StructField("components", T.ArrayType(T.ArrayType(T.DoubleType()))),
                                T.StructField("variance", T.ArrayType(T.DoubleType()))])

    def decompose(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            m = np.zeros((d, d))
            for i in range(d):
                for j in range(i, d):
                    m[i, j] = m[j, i] = r[f"c{i}_{j}"]
            vals, vecs = np.linalg.eigh(m)
            order = np.argsort(-vals, kind="stable")
            k = int(min(max_components, d, max(1, int(r["n"]) - 1)))
            comps = [vecs[:, o].tolist() for o in order[:k]]
            out.append({**{g: r[g] for g in gkey}, "k": k, "components": comps,
                        "variance": [float(max(vals[o], 0.0)) for o in order[:k]]})
        return pd.DataFrame(out, columns=[*gkey, "k", "components", "variance"])

    comps = cov.groupBy(*gkey).applyInPandas(decompose, comp_schema)
    work = work.join(comps if group_cols else F.broadcast(comps), on=gkey)
    z = F.array(*[F.col(f"__z{i}") for i in range(d)])
    scores = F.transform(F.col("components"), lambda v: F.aggregate(
        F.zip_with(v, z, lambda a, b: a * b), F.lit(0.0), lambda acc, t: acc + t))
    work = work.withColumn("embedding", scores)
    no_var = F.aggregate(F.col("variance"), F.lit(0.0), lambda a, b: a + b) <= 1e-12
    cx = (F.when(no_var, F.lit(0.0)).when(F.col("k") < 2, F.col("__z0"))
          .otherwise(F.col("embedding")[0]))
    cy = F.when(no_var | (F.col("k") < 2), F.lit(0.0)).otherwise(F.col("embedding")[1])
    work = work.withColumns({"cluster_x": cx, "cluster_y": cy})
    drop = [c for c in work.columns if c.startswith("__")] + ["k", "components", "variance"]
    return work.drop(*drop)
