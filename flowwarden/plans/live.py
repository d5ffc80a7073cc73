"""Jobs over incoming flows: identity, rule classification, risk, evidence,
narrative, enrichment into the alert store and the analyst priority feed."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowwarden.functions import narrative
from flowwarden.functions.labels import five_class_label
from flowwarden.functions.timeparse import DEFAULT_AS_OF
from flowwarden.operators import live, windows
from flowwarden.session import output_dir, path_exists
from flowwarden.sources.catalog import read_table


def _flows(spark, data_dir):
    return read_table(spark, data_dir, "live_flows")


def alert_identity(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stable alert identity for every incoming flow."""
    out = live.identity(_flows(spark, data_dir), as_of)
    return out.select("request_id", "alert_id", "event_time", "src_ip", "dst_ip", "dst_port", "ground_truth")


def rule_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-free class and confidence for every incoming flow."""
    out = live.classify_by_rules(_flows(spark, data_dir))
    return out.select("request_id", "attack_type", "confidence")


def score_risk(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Risk score and tier of every incoming flow."""
    out = live.score(live.classify_by_rules(_flows(spark, data_dir)), as_of)
    return out.select("request_id", "attack_type", "confidence", "severity_points", "asset_part", "time_part",
                      "risk_score", "risk_tier")


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-feature detector input vector of every incoming flow."""
    flows = _flows(spark, data_dir)
    return flows.select("request_id", live.aligned_features(flows).alias("features"))


def magnitude_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-free evidence: the three largest-magnitude features per flow."""
    flows = _flows(spark, data_dir)
    ev = flows.select("request_id", F.posexplode(live.evidence(live.aligned_features(flows))).alias("p", "e"))
    return ev.select("request_id", (F.col("p") + 1).cast("int").alias("rank"), F.col("e.feature").alias("feature"),
                     F.col("e.value").alias("value"), F.col("e.contribution").alias("contribution"))


def narrate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-sentence explanation and recommended action per flow."""
    out = live.enrich(_flows(spark, data_dir))
    return out.select("request_id", "explanation_text", "recommended_action")


ENRICHED_COLUMNS = ["request_id", "alert_id", "event_time", "src_ip", "dst_ip", "dst_port", "attack_type",
                    "confidence", "risk_score", "risk_tier", "top_features", "explanation_text",
                    "recommended_action", "ground_truth"]


def upsert_alerts(enriched: DataFrame, store_dir: str, batch_tag: str) -> None:
    """Write one version per alert_id of this batch (greatest request_id wins).

    The batch goes to its own ``batch=<tag>`` partition with dynamic partition
    overwrite, so replaying the same batch rewrites the same rows and leaves the
    store unchanged. A new batch gets the next number, which tells readers what is newer; batches
    are written one at a time. Feedback is stored elsewhere and never touched.
    """
    spark, number = enriched.sparkSession, 1
    if path_exists(spark, store_dir):
        own = F.max(F.when(F.col("batch").cast("string") == batch_tag, F.col("number")))
        number = spark.read.parquet(store_dir).agg(F.coalesce(own, F.max("number") + 1, F.lit(1))).first()[0]
    latest = enriched.groupBy("alert_id").agg(
        F.max_by(F.struct(*[c for c in ENRICHED_COLUMNS if c != "alert_id"]), F.col("request_id")).alias("v"))
    rows = latest.select("alert_id", "v.*").withColumns({"number": F.lit(int(number)), "batch": F.lit(batch_tag)})
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(store_dir))


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Current alert per id across all written batches (latest batch, then request id)."""
    log = spark.read.parquet(store_dir)
    latest = log.groupBy("alert_id").agg(
        F.max_by(F.struct(*[c for c in log.columns if c != "alert_id"]), F.struct("number", "request_id")).alias("v"))
    return latest.select("alert_id", "v.*")


def enrich_flows(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, store_dir: str | None = None,
                 batch_tag: str | None = None) -> DataFrame:
    """Turn incoming flows into scored, explained alerts and upsert them into the store."""
    enriched = live.enrich(_flows(spark, data_dir), as_of).select(*ENRICHED_COLUMNS)
    store_dir = store_dir or output_dir(spark, "alert_store")
    tag = batch_tag or hashlib.sha1(f"{data_dir}|{as_of}".encode()).hexdigest()[:16]
    upsert_alerts(enriched, store_dir, tag)
    return enriched


def priority_feed(spark: SparkSession, data_dir: str, top: int = 50, window_seconds: float = 60.0,
                  threshold: int = 3, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Which incoming alerts to open first: classify, score, collapse repeats, list the top ``top``."""
    flows = _flows(spark, data_dir)
    scored = live.score(live.classify_by_rules(live.identity(flows, as_of)), as_of)
    scored = scored.select("request_id", "event_time", "src_ip", "attack_type", "dst_port", "risk_score",
                           "risk_tier")
    collapsed = windows.collapse_duplicates(scored, ["src_ip", "attack_type", "dst_port"], time_col="event_time",
                                            id_col="request_id", score_col="risk_score",
                                            window_seconds=window_seconds, threshold=threshold)
    order = [F.col("risk_score").desc(), F.col("event_time").desc(), F.col("request_id").asc()]
    best = collapsed.orderBy(*order).limit(top)
    ranked = best.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("position").cast("int"), "request_id", "event_time", "src_ip", "attack_type",
                         "dst_port", "risk_score", "risk_tier", "duplicate_count", "deduplicated")


def harmonize_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared flow features of incoming flows of either field family, chosen per row."""
    from flowwarden.operators.harmonize import harmonize_live
    out = harmonize_live(_flows(spark, data_dir))
    return out.select("request_id", "duration_seconds", "protocol_number", "total_packets", "total_bytes",
                      "packet_rate", "byte_rate")


def background_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile of each incoming flow feature among benign capture-tool flows."""
    from flowwarden.operators.explain import percentile_against_background
    cic = read_table(spark, data_dir, "cic_flows")
    background = cic.filter(five_class_label(F.col("label")) == "BENIGN")
    background = background.select(live.aligned_features(cic).alias("features"))
    flows = _flows(spark, data_dir)
    queries = flows.select("request_id", live.aligned_features(flows).alias("features"))
    return percentile_against_background(queries, background, live.DEFAULT_FEATURES)


__all__ = ["narrative"]
