"""Range-sliced running totals, prefix maxima and exact quantiles against numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd

from flowwarden.operators.ordered import running_max, running_totals


def test_running_totals_match_cumsum(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", None], 500), "s": rng.permutation(500).astype(float),
                        "v": rng.integers(0, 10, 500)})
    df = spark.createDataFrame(pdf).repartition(7)
    got = running_totals(df, ["g"], "s", ["v"]).toPandas()
    for g, part in pdf.groupby("g", dropna=False):
        exp = part.sort_values("s").assign(cum=lambda x: x["v"].cumsum())
        mask = got["g"].isna() if pd.isna(g) else got["g"] == g
        mine = got[mask].sort_values("s")
        assert list(mine["v_cum"]) == list(exp["cum"])


def test_running_totals_descending(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 2), (3.0, 3)], "s double, v long")
    got = {r["s"]: r["v_cum"] for r in running_totals(df, [], "s", ["v"], descending=True).collect()}
    assert got == {1.0: 6, 2.0: 5, 3.0: 3}


def test_running_max_is_prefix_max(spark):
    vals = [5, 1, 7, 3, 3, 9, 0, 2]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i long, v long").repartition(3)
    got = [r["m"] for r in running_max(df, "i", "v", "m").orderBy("i").collect()]
    assert got == list(np.maximum.accumulate(vals))
