"""Clustering, suppression and end-to-end triage jobs: embed alerts, density-cluster them,
suppress redundant cluster members, collapse duplicates, and score what triage removes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.timeparse import DEFAULT_AS_OF
from flowwarden.operators import clustering, embedding, live, windows
from flowwarden.operators.store import with_event_time
from flowwarden.plans.alerts import DEDUP_KEYS, coverage, load_current_alerts, mean_words, preservation, represented
from flowwarden.session import checkpoint, fresh_dir
from flowwarden.sources.catalog import read_table

EMBED_FEATURES = ["flow_packets_s", "syn_count", "confidence", "risk_score"]
#: What triage decides by. Texts are joined to its survivors afterwards, as they make up most of an alert.
TRIAGE_COLUMNS = ["timestamp", *DEDUP_KEYS, *EMBED_FEATURES]


def embedded_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = load_current_alerts(spark, data_dir, ["timestamp", *EMBED_FEATURES])
    return embedding.embed(cur, EMBED_FEATURES)


def embed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current alerts projected on the principal components of their numeric features."""
    return embedded_alerts(spark, data_dir).select("alert_id", "cluster_x", "cluster_y", "embedding")


def density_clusters(spark: SparkSession, data_dir: str, eps: float = 1.5, min_points: int = 2) -> DataFrame:
    """DBSCAN of all current alerts in their embedding."""
    return clustering.density_clusters(embed_alerts(spark, data_dir), eps=eps, min_points=min_points)


def hierarchical_density_clusters(spark: SparkSession, data_dir: str, min_cluster_size: int = 5,
                                  max_batch_rows: int = 5000, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """HDBSCAN of alert embeddings per hour of event time (bounded batches), noise as -1."""
    emb = with_event_time(embedded_alerts(spark, data_dir), as_of).withColumn(
        "batch_hour", F.date_trunc("hour", "timestamp"))
    return clustering.hierarchical_density_clusters(emb, ["batch_hour"], min_cluster_size=min_cluster_size,
                                                    max_batch_rows=max_batch_rows)


def clustered_and_suppressed(alerts: DataFrame, eps: float = 1.5, min_points: int = 2,
                             window_minutes: float = 5.0, group_cols: list[str] | None = None) -> DataFrame:
    """Embed (per group), density-cluster, then keep one representative per cluster window."""
    emb = checkpoint(embedding.embed(alerts, EMBED_FEATURES, group_cols))
    labels = clustering.density_clusters(emb, eps=eps, min_points=min_points, group_cols=group_cols)
    # The search for windows reads these rows several times.
    out = checkpoint(emb.drop("embedding").join(labels, on="alert_id"))
    marked = windows.cluster_representatives(out, window_minutes=window_minutes)
    return marked.drop("__cluster")


def cluster_and_suppress(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """Embed, cluster and suppress redundant current alerts; the cluster marks are written as a table."""
    cur = with_event_time(load_current_alerts(spark, data_dir, ["timestamp", *EMBED_FEATURES]), as_of)
    marked = clustered_and_suppressed(cur)
    out = marked.select("alert_id", "cluster_id", "cluster_x", "cluster_y", "is_suppressed", "cluster_size",
                        F.col("merged_ids").alias("merged_alert_ids"))
    path = out_dir or fresh_dir(spark, "cluster_marks")
    out.write.parquet(path)
    return spark.read.parquet(path)


def _pipeline(alerts: DataFrame, scenario: str) -> DataFrame:
    """Survivors of one triage scenario: alert rows with merged_ids lineage and without texts."""
    if scenario == "no_risk_scoring":
        alerts = alerts.withColumn("risk_score", F.lit(50.0))
    cluster = scenario != "no_clustering"
    dedup = scenario != "no_deduplication"
    rows = alerts
    if cluster:
        marked = clustered_and_suppressed(rows)
        kept = marked.filter(~F.col("is_suppressed"))
        # Representatives carry their window's lineage; noise rows stand for themselves.
        rows = checkpoint(kept.withColumn("merged_ids", F.coalesce("merged_ids", F.array("alert_id"))))
    else:
        rows = rows.withColumn("merged_ids", F.array("alert_id"))
    if dedup:
        lineage = rows.select("alert_id", F.col("merged_ids").alias("__lineage"))
        collapsed = windows.collapse_duplicates(rows.drop("merged_ids"), DEDUP_KEYS)
        # Merge the members' own lineage so cluster merges survive collapsing.
        exploded = collapsed.select(F.col("alert_id").alias("__survivor"), F.posexplode("merged_ids").alias("pos", "m"))
        merged = exploded.join(lineage, exploded["m"] == lineage["alert_id"]).groupBy("__survivor").agg(
            F.array_distinct(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("pos", "__lineage"))),
                                                   lambda s: s["__lineage"]))).alias("merged_ids"))
        rows = collapsed.drop("merged_ids").join(merged, collapsed["alert_id"] == merged["__survivor"]).drop(
            "__survivor")
    return rows


def _survivors(before: DataFrame, scenario: str, texts: list[str]) -> DataFrame:
    """Survivors of one triage scenario with their ``texts``; the lineage of the plan is cut, as scorecards read them often."""
    after = _pipeline(before.select("alert_id", *TRIAGE_COLUMNS), scenario).select("alert_id", "risk_score", "merged_ids")
    return checkpoint(after.join(before.select("alert_id", *texts), "alert_id"))


def scenario_scorecard(before: DataFrame, after: DataFrame) -> DataFrame:
    counts = before.agg(F.count(F.lit(1)).alias("alerts_before")).join(
        after.agg(F.count(F.lit(1)).alias("alerts_after"), F.round(F.avg("risk_score"), 3).alias("mean_visible_risk")))
    kept = preservation(before, represented(after))
    words = mean_words(after).select(F.col("mean_words").alias("mean_explanation_words"))
    cov = coverage(after).select("feature_coverage")
    reduction = F.when(F.col("alerts_before") == 0, F.lit(0.0)).otherwise(
        F.round(100.0 * (F.col("alerts_before") - F.col("alerts_after")) / F.col("alerts_before"), 2))
    out = counts.join(kept).join(words).join(cov)
    return out.select(F.col("alerts_before").cast("long"), F.col("alerts_after").cast("long"),
                      reduction.alias("reduction_pct"), "preservation_pct", "false_negative_pct",
                      "mean_explanation_words", "feature_coverage", "mean_visible_risk")


SCENARIOS = ["full_pipeline", "no_clustering", "no_deduplication", "no_risk_scoring"]


def triage_ablation(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Triage scorecards with all stages and without clustering, collapsing or risk scoring."""
    texts = ["explanation_text", "top_features"]
    before = with_event_time(load_current_alerts(spark, data_dir, [*TRIAGE_COLUMNS, "ground_truth", *texts]), as_of).persist()
    parts = []
    for name in SCENARIOS:
        after = _survivors(before, name, texts)
        parts.append(scenario_scorecard(before, after).withColumn("scenario", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("scenario", *[c for c in out.columns if c != "scenario"])


def backtest_triage(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Replay the labelled store through clustering and collapsing; score each incident."""
    texts = ["incident_id", "explanation_text"]
    before = with_event_time(load_current_alerts(spark, data_dir, [*TRIAGE_COLUMNS, "ground_truth", *texts]), as_of).persist()
    after = _survivors(before, "full_pipeline", texts)
    kept_ids = represented(after).withColumn("__kept", F.lit(True))
    from flowwarden.functions.labels import is_attack_text
    from flowwarden.functions.text import word_count
    per_before = before.join(kept_ids, on="alert_id", how="left").groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("alerts_before"),
        F.count_if(is_attack_text(F.col("ground_truth"))).alias("attacks_before"),
        F.count_if(is_attack_text(F.col("ground_truth")) & F.col("__kept").isNotNull()).alias("attacks_preserved"))
    per_after = after.groupBy("incident_id").agg(F.count(F.lit(1)).alias("alerts_after"),
                                                 F.round(F.avg(word_count(F.col("explanation_text"))), 2)
                                                 .alias("mean_explanation_words"))
    out = per_before.join(per_after, on="incident_id", how="left").fillna(0, subset=["alerts_after"])
    pct = F.when(F.col("attacks_before") == 0, F.lit(100.0)).otherwise(
        F.round(100.0 * F.col("attacks_preserved") / F.col("attacks_before"), 2))
    return out.select("incident_id", F.col("alerts_before").cast("long"), F.col("alerts_after").cast("long"),
                      F.round(100.0 * (F.col("alerts_before") - F.col("alerts_after")) / F.col("alerts_before"), 2)
                      .alias("reduction_pct"), F.col("attacks_before").cast("long"),
                      F.col("attacks_preserved").cast("long"), pct.alias("preservation_pct"),
                      "mean_explanation_words")


def triage_flows(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, threshold: int = 3,
                 storm_threshold: int = 50) -> DataFrame:
    """Triage each request batch of incoming flows end to end: enrich, cluster and suppress within
    the batch, collapse duplicates of unsuppressed alerts, mark every alert, and flag storm minutes."""
    flows = read_table(spark, data_dir, "live_flows")
    enriched = live.enrich(flows, as_of)
    alerts = enriched.select(
        "batch_id", "request_id", F.col("alert_id"), F.col("event_time").alias("timestamp"), "src_ip", "dst_port",
        "attack_type", "confidence", "risk_score", "risk_tier", "flow_packets_s",
        F.col("syn_flag_count").alias("syn_count"))
    # No duplicate or cluster state crosses request batches: batch_id is part of every key.
    marked = clustered_and_suppressed(alerts.withColumn("orig_alert_id", F.col("alert_id"))
                                      .withColumn("alert_id", F.concat_ws("#", F.col("batch_id").cast("string"),
                                                                          F.col("request_id").cast("string"))),
                                      group_cols=["batch_id"])
    # Read three times below (survivors, storm minutes, final marks): cluster once.
    marked = checkpoint(marked)
    visible = marked.filter(~F.col("is_suppressed")).select("alert_id", "timestamp", "batch_id", *DEDUP_KEYS,
                                                             "risk_score")
    collapsed = windows.collapse_duplicates(visible, ["batch_id", *DEDUP_KEYS], threshold=threshold)
    members = collapsed.select(F.col("alert_id").alias("__survivor"), "duplicate_count", "deduplicated",
                               F.explode("merged_ids").alias("alert_id"))
    minute = F.date_trunc("minute", "timestamp")
    storms = marked.groupBy("batch_id", minute.alias("__minute")).agg(F.count(F.lit(1)).alias("__per_minute"))
    out = marked.join(members, on="alert_id", how="left").join(
        storms, on=[marked["batch_id"] == storms["batch_id"], minute == storms["__minute"]], how="left").drop(
        storms["batch_id"])
    return out.select(
        "batch_id", "request_id", F.col("orig_alert_id").alias("alert_id"), "timestamp", "attack_type", "risk_score",
        "risk_tier", "cluster_id", "is_suppressed",
        (F.col("__survivor").isNotNull() & (F.col("__survivor") == F.col("alert_id"))).alias("is_survivor"),
        F.when(F.col("__survivor") == F.col("alert_id"), F.col("duplicate_count")).otherwise(F.lit(1)).cast("long")
        .alias("duplicate_count"),
        (F.col("__per_minute") > storm_threshold).alias("in_storm_minute"))
