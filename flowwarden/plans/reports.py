"""Reports that combine stored alerts, analysts' verdicts and flows: incidents, searches for confirmed
attackers, drift of incoming flows, and result files for other tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.text import tidy_text
from flowwarden.operators import store
from flowwarden.operators.drift import population_drift
from flowwarden.operators.harmonize import CIC_DATASET, IOT_DATASET, IOT_SOURCE_NAMES, harmonize_live
from flowwarden.operators.live import classify_by_rules
from flowwarden.plans import alerts, evaluation, explanations
from flowwarden.plans.prepare import shared_flows
from flowwarden.session import fresh_dir
from flowwarden.sources.catalog import read_table
from flowwarden.sources.results import read_csv, write_csv, write_markdown

DRIFT_FEATURES = ["duration_seconds", "protocol_number", "total_packets", "total_bytes", "packet_rate", "byte_rate"]


def judged_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current alerts with the winning ``feedback`` and its ``submitted_at``, both null without a valid verdict."""
    valid, _ = alerts.feedback_verdicts(spark, data_dir)
    won = store.winning_verdicts(valid).select("alert_id", "feedback", "submitted_at")
    return alerts.load_current_alerts(spark, data_dir).join(won, "alert_id", "left")


def summed_incidents(judged: DataFrame) -> DataFrame:
    """One row per ``incident_id`` of :func:`judged_alerts`: size, span, sources, main attack, risk and verdicts."""
    is_verdict = lambda value: F.coalesce(F.col("feedback") == value, F.lit(False))
    decided = is_verdict("true_positive") | is_verdict("false_positive")
    sums = judged.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("alert_count"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.count_distinct("src_ip").alias("source_count"),
        F.max(F.when(~F.isnan("risk_score"), F.col("risk_score"))).alias("top_risk"),
        F.count_if(is_verdict("true_positive")).alias("true_positives"),
        F.count_if(is_verdict("false_positive")).alias("false_positives"),
        F.count_if(~decided).alias("open_alerts"), F.min("submitted_at").alias("first_verdict_at"))
    attacks = judged.groupBy("incident_id", "attack_type").agg(F.count("attack_type").alias("n"))
    main = attacks.filter("n > 0").groupBy(F.col("incident_id").alias("incident")).agg(
        F.min_by("attack_type", F.struct(-F.col("n"), F.col("attack_type"))).alias("main_attack"))
    return sums.join(main, F.col("incident_id").eqNullSafe(F.col("incident")), "left").select(
        "incident_id", "alert_count", "first_seen", "last_seen", "source_count", "main_attack", "top_risk",
        "true_positives", "false_positives", "open_alerts", "first_verdict_at")


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each incident amounts to and what analysts have decided, for the shift handover."""
    return summed_incidents(judged_alerts(spark, data_dir))


def known_address(address: Column) -> Column:
    """An address without outer white space and quotes; null where there is none."""
    tidy = tidy_text(address)
    return F.when(tidy != "unknown", tidy)


def traces_of(confirmed: DataFrame, recorded: list[DataFrame], scored: DataFrame) -> DataFrame:
    """Flows of each ``src_ip`` in ``confirmed``: recorded and scored ones, those passed as benign, and their targets.

    Flow tables hold ``src`` and ``dst``, and ``scored`` also ``attack_type``. Flows are summed per pair of
    addresses before they meet the confirmed ones, so that a busy address is spread over its targets.
    """
    no, yes = F.lit(False), F.lit(True)
    flows = scored.select("src", "dst", yes.alias("scored"), F.coalesce(F.col("attack_type") == "BENIGN", no).alias("passed"))
    for table in recorded:
        flows = flows.unionByName(table.select("src", "dst", no.alias("scored"), no.alias("passed")))
    pairs = flows.groupBy(known_address(F.col("src")).alias("src_ip"), known_address(F.col("dst")).alias("dst")).agg(
        F.count_if(~F.col("scored")).alias("recorded"), F.count_if("scored").alias("scored"), F.count_if("passed").alias("passed"))
    totals = pairs.filter("src_ip IS NOT NULL").groupBy("src_ip").agg(
        F.sum("recorded").alias("recorded_flows"), F.sum("scored").alias("scored_flows"),
        F.sum("passed").alias("passed_as_benign"), F.count("dst").alias("target_count"))
    return confirmed.join(totals, "src_ip", "left").fillna(0, ["recorded_flows", "scored_flows", "passed_as_benign", "target_count"])


def retro_hunt(spark: SparkSession, data_dir: str) -> DataFrame:
    """All that confirmed attackers did in recorded and scored flows, and what the rules let pass."""
    confirmed = (judged_alerts(spark, data_dir).filter("feedback = 'true_positive'")
                 .groupBy(known_address(F.col("src_ip")).alias("src_ip")).agg(F.count(F.lit(1)).alias("confirmed_alerts"))
                 .filter("src_ip IS NOT NULL"))
    ends = lambda table, src, dst: read_table(spark, data_dir, table).select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    scored = classify_by_rules(read_table(spark, data_dir, "live_flows")).select(
        F.col("src_ip").alias("src"), F.col("dst_ip").alias("dst"), "attack_type")
    return traces_of(confirmed, [ends("cic_flows", "source_ip", "destination_ip"), ends("iot_flows", "saddr", "daddr")], scored)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far incoming flows have moved from the training flows of their kind, feature by feature."""
    is_iot = F.coalesce(F.lower("dataset").isin(IOT_SOURCE_NAMES), F.lit(False))
    incoming = harmonize_live(read_table(spark, data_dir, "live_flows")).withColumn(
        "source_dataset", F.when(is_iot, IOT_DATASET).otherwise(CIC_DATASET))
    out = population_drift(shared_flows(spark, data_dir), incoming, "source_dataset", [CIC_DATASET, IOT_DATASET], DRIFT_FEATURES)
    return out.withColumnsRenamed({"reference_rows": "training_rows", "current_rows": "live_rows"})


def export_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write result tables as CSV, ``<folder>/<artifact>/run=<run id>/``, and list them with their row counts.

    Training runs get their model comparison (also as Markdown, under ``model_comparison_markdown``) and
    their scores by flow source; the alert store, as run ``store``, gets its alerts before and after
    duplicates are collapsed and the quality of their explanations. Every export has a new folder of its own unless
    ``out_dir`` names one, which must not exist yet; so files of two exports never mix. The counts are
    those of the files, read back; tables without rows are not listed.
    """
    folder = out_dir or fresh_dir(spark, "exports")
    in_store = lambda table: table.withColumn("run", F.lit("store"))
    of_runs = lambda table: table.withColumn("run", F.col("run_id"))
    board = of_runs(evaluation.model_leaderboard(spark, data_dir))
    tables = {
        "model_comparison": board.repartition("run").sortWithinPartitions("run", "rank"),
        "source_metrics": of_runs(evaluation.metrics_by_source(spark, data_dir)),
        "alerts_before": in_store(alerts.current_alerts(spark, data_dir)),
        "alerts_after": in_store(alerts.collapse_duplicates(spark, data_dir)),
        "explanation_quality": in_store(explanations.score_explanations(spark, data_dir)),
    }
    write_markdown(board, f"{folder}/model_comparison_markdown", "rank")
    manifest = None
    for name, table in tables.items():
        write_csv(table, f"{folder}/{name}")
        columns = ", ".join(f"`{c}` string" for c in table.columns)
        found = read_csv(spark, f"{folder}/{name}", columns).groupBy(F.col("run").alias("run_id")).agg(F.count(F.lit(1)).alias("row_count"))
        found = found.select(F.lit(name).alias("artifact"), "run_id", "row_count")
        manifest = found if manifest is None else manifest.unionByName(found)
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")
