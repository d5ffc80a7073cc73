"""Profiles of the flow sources, checked against a pandas brute force over the same files."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from flowwarden.plans import explore


@pytest.fixture(scope="module")
def data_dir(tables_root):
    return os.path.join(tables_root, "sf0.01")


def _pandas(data_dir, table):
    return pd.read_parquet(os.path.join(data_dir, f"{table}.parquet"))


def _finite_numeric(pdf):
    cols = [c for c in pdf.columns if c != "row_id" and pd.api.types.is_numeric_dtype(pdf[c])
            and not pd.api.types.is_bool_dtype(pdf[c])]
    out = pdf[cols].astype("float64")
    return out.where(np.isfinite(out))


def _ranked(pdf, k):
    num = _finite_numeric(pdf)
    var = num.var(ddof=1)
    var = var[num.count() >= 2].dropna()
    order = sorted(var.index, key=lambda c: (-var[c], c))
    return num, order[:k]


def test_dataset_profile_counts(spark, data_dir):
    got = {r["dataset"]: r for r in explore.dataset_profile(spark, data_dir).collect()}
    for table in ("cic_flows", "iot_flows"):
        pdf = _pandas(data_dir, table)
        missing = int(pdf.isna().sum().sum())  # pandas counts NaN in float columns too
        assert got[table]["row_count"] == len(pdf)
        assert got[table]["column_count"] == pdf.shape[1]
        assert got[table]["missing_cells"] == missing
        assert got[table]["class_count"] >= 1


def test_class_breakdown_sums(spark, data_dir):
    rows = explore.class_breakdown(spark, data_dir).collect()
    for table, label in explore.LABEL_COLUMNS.items():
        mine = [r for r in rows if r["dataset"] == table]
        assert sum(r["row_count"] for r in mine) == len(_pandas(data_dir, table))
        assert math.isclose(sum(r["percent"] for r in mine), 100.0, rel_tol=1e-9)
        labels = [r["label"] for r in mine]
        assert len(labels) == len(set(labels))


def test_feature_correlation_matches_pairwise_pearson(spark, data_dir):
    pdf = _pandas(data_dir, "cic_flows")
    num, kept = _ranked(pdf, 20)
    got = {(r["feature_a"], r["feature_b"]): r["correlation"]
           for r in explore.feature_correlation(spark, data_dir).collect()}
    assert len(got) == len(kept) ** 2
    for a in kept:
        for b in kept:
            pair = num[[a, b]].dropna()
            x, y = pair.iloc[:, 0].to_numpy(), pair.iloc[:, -1].to_numpy()
            if len(pair) < 2 or x.max() == x.min() or y.max() == y.min():
                assert got[(a, b)] is None
            else:
                expect = 1.0 if a == b else float(np.corrcoef(x, y)[0, 1])
                assert got[(a, b)] == pytest.approx(expect, abs=1e-9)
            assert got[(a, b)] == got[(b, a)]


def test_feature_histograms_match_edges(spark, data_dir):
    pdf = _pandas(data_dir, "cic_flows")
    num, kept = _ranked(pdf, 6)
    got = explore.feature_histograms(spark, data_dir).toPandas()
    assert sorted(got["feature"].unique()) == sorted(kept)
    for c in kept:
        vals = num[c].dropna().to_numpy()
        mine = got[got["feature"] == c].sort_values("bin")
        assert list(mine["bin"]) == list(range(50))
        lo, hi = vals.min(), vals.max()
        w = (hi - lo) / 50
        expect = np.zeros(50, dtype=np.int64)
        for v in vals:
            if hi == lo:
                i = 0
            else:
                i = next(b for b in range(50) if b == 49 or v < lo + (b + 1) * w)
            expect[i] += 1
        assert list(mine["row_count"]) == list(expect)
        assert mine["row_count"].sum() == len(vals)
