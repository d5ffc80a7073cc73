"""Clustering and suppression jobs on a small alert store made up for the tests."""

import pytest

from flowwarden.plans import triage


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))
    spark.sql("""select concat('a', id) as alert_id, id as write_id, timestamp_seconds(id) as written_at, timestamp_seconds(id) as timestamp,
        '10.0.0.1' as src_ip, 80 as dst_port, 'DDoS' as attack_type, 0.9D as confidence, 50D + id as risk_score, 10D * (id div 4) as flow_packets_s,
        1 as syn_count, 'DDoS' as ground_truth, 'i1' as incident_id, 'four words of text' as explanation_text,
        array(named_struct('feature', 'words', 'value', 1D, 'shap_value', 1D, 'percentile', 1D)) as top_features
        from range(8)""").write.parquet(f"{folder}/alerts.parquet")
    return folder


@pytest.fixture
def clustered_columns(monkeypatch):
    """Columns of all rows that were clustered."""
    seen, real = set(), triage.clustered_and_suppressed
    monkeypatch.setattr(triage, "clustered_and_suppressed", lambda alerts, **how: seen.update(alerts.columns) or real(alerts, **how))
    return seen


def test_suppression_moves_no_texts(spark, store, clustered_columns):
    assert triage.cluster_and_suppress(spark, store).count() == 8
    assert "explanation_text" not in clustered_columns


def test_backtest_moves_no_texts_through_triage(spark, store, clustered_columns):
    row = triage.backtest_triage(spark, store).first()
    assert (row["alerts_before"], row["alerts_after"], row["attacks_preserved"], row["mean_explanation_words"]) == (8, 1, 8, 4.0)
    assert "explanation_text" not in clustered_columns


def test_ablation_moves_no_texts_through_triage(spark, store, clustered_columns):
    rows = {r["scenario"]: r for r in triage.triage_ablation(spark, store).collect()}
    assert {r["preservation_pct"] for r in rows.values()} == {100.0} and rows["full_pipeline"]["mean_explanation_words"] == 4.0
    assert rows["full_pipeline"]["mean_visible_risk"] == 57.0 and rows["no_risk_scoring"]["mean_visible_risk"] == 50.0
    assert "explanation_text" not in clustered_columns
