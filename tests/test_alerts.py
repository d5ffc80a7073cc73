"""Duplicate collapsing over a small alert store made up for the tests."""

from __future__ import annotations

import pytest

from flowwarden.plans import alerts


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Two versions of one alert, its duplicate, an alert without an id and one with hardly any values."""
    folder = str(tmp_path_factory.mktemp("store"))
    spark.sql("""select alert_id, write_id, timestamp_seconds(write_id) as written_at, timestamp_seconds(second) as timestamp, src_ip,
        80 as dst_port, 'DDoS' as attack_type, risk_score, ground_truth, explanation_text,
        array(named_struct('feature', 'words', 'value', 1D, 'shap_value', 1D, 'percentile', 1D)) as top_features
        from values ('a', 1L, 0L, '10.0.0.1', 50D, 'DDoS', 'older text'), ('a', 2L, 0L, '10.0.0.1', 90D, 'DDoS', 'four words of text'),
        ('b', 3L, 30L, '10.0.0.1', 60D, 'DDoS', 'text of a duplicate'), (null, 4L, 500L, '10.0.0.2', 70D, null, 'two words'),
        ('c', 5L, null, null, null, 'BENIGN', null)
        as t(alert_id, write_id, second, src_ip, risk_score, ground_truth, explanation_text)""").write.parquet(f"{folder}/alerts.parquet")
    return folder


def final_plan(table):
    return table._jdf.queryExecution().executedPlan().toString()


def test_represented_ids_resolve_versions_once(spark, store):
    found = alerts.represented_ids(spark, store)
    assert {r["alert_id"] for r in found.collect()} == {"a", "b", "c", None}
    assert "FileScan" not in final_plan(found)


def test_preservation_resolves_versions_once(spark, store):
    found = alerts.attack_preservation(spark, store)
    assert found.collect() == [(2, 2, 100.0, 0.0)]
    assert "FileScan" not in final_plan(found)


def test_scorecard_counts_survivors_without_id_or_text(spark, store):
    assert alerts.triage_scorecard(spark, store).collect() == [(4, 3, 25.0, 100.0, 0.0, 2.0, 0.667)]
