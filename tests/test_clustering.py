"""Density clusters against a plain replay of the definition."""

import tracemalloc

import numpy as np
import pytest

from flowwarden.operators.clustering import _hdbscan, density_clusters
from flowwarden.plans import triage


def expected_clusters(ids, x, eps, min_points):
    near = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2) <= eps * eps
    core = near.sum(axis=1) >= min_points
    label = {}
    for start in sorted(np.flatnonzero(core), key=lambda i: ids[i]):
        if start in label:
            continue
        number, stack = len(set(label.values())), [start]
        while stack:
            i = stack.pop()
            if i not in label:
                label[i] = number
                stack.extend(j for j in np.flatnonzero(near[i] & core) if j not in label)
    out = {}
    for i, name in enumerate(ids):
        reachable = [label[j] for j in np.flatnonzero(near[i] & core)]
        out[name] = (label[i] if core[i] else min(reachable, default=-1), bool(core[i]))
    return out


def as_rows(frame):
    return {r["alert_id"]: (r["cluster_id"], r["is_core"]) for r in frame.collect()}


@pytest.mark.parametrize(("dims", "min_points"), [(2, 2), (4, 5)])
def test_density_clusters_match_the_definition(spark, dims, min_points):
    rng = np.random.default_rng(dims)
    x = np.vstack([rng.normal(size=(120, dims)) * 4, np.repeat(rng.normal(size=(3, dims)) * 9, 20, axis=0)])
    ids = [f"a{i:03d}" for i in rng.permutation(len(x))]
    frame = spark.createDataFrame([(n, v.tolist()) for n, v in zip(ids, x)], "alert_id string, embedding array<double>")
    got = as_rows(density_clusters(frame, eps=1.5, min_points=min_points))
    assert got == expected_clusters(ids, x, 1.5, min_points)


def test_groups_do_not_meet_and_empty_tables_give_no_rows(spark):
    rows = [(f"{g}{i}", g, [float(i), 0.0]) for g in "ab" for i in range(3)]
    frame = spark.createDataFrame(rows, "alert_id string, batch string, embedding array<double>")
    got = as_rows(density_clusters(frame, group_cols=["batch"]))
    assert got == {f"{g}{i}": (n, True) for n, g in enumerate("ab") for i in range(3)}
    assert density_clusters(frame.limit(0)).count() == 0


def test_cells_are_linked_by_any_two_points(spark):
    """Cells are 1.06 wide, and some touch only by points that are not their first."""
    x = np.array([[0.1, 0.1], [1.0, 0.1],  # linked to the next cell by its last point
                  [3.0, 0.1], [2.2, 0.1],
                  [20.0, 20.0], [20.1, 20.1], [23.0, 23.0], [23.1, 23.1],  # never linked
                  [0.1, 50.9], [1.05, 50.0], [3.1, 50.9], [2.5, 50.2]])
    ids = [f"a{i:02d}" for i in range(len(x))]
    frame = spark.createDataFrame([(n, v.tolist()) for n, v in zip(ids, x)], "alert_id string, embedding array<double>")
    assert as_rows(density_clusters(frame)) == expected_clusters(ids, x, 1.5, 2)


def test_texts_of_alerts_do_not_move_for_clustering(spark, tmp_path):
    rows = [(f"a{i}", i, i, i, 1.0 * i, i, 0.5, 10.0, "long text") for i in range(3)]
    spark.createDataFrame(rows, "alert_id string, write_id long, written_at long, timestamp long, flow_packets_s double, syn_count int, "
                                "confidence double, risk_score double, explanation_text string").write.parquet(f"{tmp_path}/alerts.parquet")
    found = triage.embed_alerts(spark, str(tmp_path))
    assert found.count() == 3
    assert "explanation_text" not in found._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]


def test_hierarchical_clusters_hold_no_table_of_all_pairs():
    x = np.concatenate([np.random.default_rng(1).normal(size=(1000, 2)) + at for at in (0, 50)])
    tracemalloc.start()
    labels = _hdbscan(x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10_000_000  # one table of all distances takes 32 MB
    assert not set(labels[:1000]) & set(labels[1000:]) - {-1} and labels.max() > 0
