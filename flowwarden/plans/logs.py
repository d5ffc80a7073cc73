"""Jobs over security logs: sensor events to signal lines, SIEM signal decoding and
tagging, SIEM response messages to flows, enrichment and escalation."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions import sensor
from flowwarden.functions.text import plain_number
from flowwarden.operators import live
from flowwarden.session import fresh_dir, output_dir
from flowwarden.sources import logs as src
from flowwarden.sources.catalog import read_table

INTEGRATION_TAG = "flowtriage"


def _tag(*parts: str) -> str:
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


# ---------------------------------------------------------------- sensor log

def parsed_sensor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.parse_sensor_lines(read_table(spark, data_dir, "sensor_log"))


def sensor_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.sensor_events(parsed_sensor_log(spark, data_dir))


SENSOR_COLUMNS = ["line_id", "file_name", "event_time", "event_type", "src_ip", "src_port", "dest_ip", "dest_port",
                  "proto", "pkts_toserver", "pkts_toclient", "flow_start", "signature", "category", "severity"]


def scan_sensor_events(spark: SparkSession, data_dir: str, reject_dir: str | None = None) -> DataFrame:
    """Typed sensor events; blank, truncated, array and plain-text lines are set aside."""
    parsed = parsed_sensor_log(spark, data_dir)
    parsed.filter(~F.col("parsed")).select("line_id", "file_name", "line").write.parquet(
        reject_dir or fresh_dir(spark, "rejected_sensor_lines"))
    return src.sensor_events(parsed).select(*SENSOR_COLUMNS)


def classified_sensor_alerts(events: DataFrame) -> DataFrame:
    alerts = events.filter(F.col("event_type") == "alert")
    return alerts.withColumns({
        "attack_type": sensor.sensor_class(F.col("category"), F.col("signature"), F.col("metadata")),
        "confidence": sensor.severity_confidence(F.col("severity")),
    })


def classify_sensor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack class from keywords and confidence from severity for every sensor alert."""
    return classified_sensor_alerts(sensor_event_table(spark, data_dir)).select("line_id", "attack_type",
                                                                                 "confidence")


def with_flow_features(alerts: DataFrame) -> DataFrame:
    packets = F.coalesce("pkts_toserver", F.lit(0)) + F.coalesce("pkts_toclient", F.lit(0))
    span = (F.unix_micros("event_time") - F.unix_micros("flow_start")) / 1e6
    duration = F.when(F.col("event_time").isNull() | F.col("flow_start").isNull(), F.lit(1.0)).otherwise(
        F.greatest(span, F.lit(1.0)))
    return alerts.withColumns({
        "flow_packets_s": F.round(F.greatest(packets / duration, F.lit(1.0)), 4),
        "syn_count": sensor.syn_evidence(F.col("tcp"), F.col("attack_type")),
    })


def sensor_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packet rate and SYN evidence of every sensor alert."""
    out = with_flow_features(classified_sensor_alerts(sensor_event_table(spark, data_dir)))
    return out.select("line_id", "flow_packets_s", "syn_count")


def _sanitize(c: Column, default: str) -> Column:
    text = F.regexp_replace(c.cast("string"), r"[\r\n|]+", " ")
    return F.when(text.isNull() | (text == ""), F.lit(default)).otherwise(text)


def signal_lines(alerts: DataFrame, prefix: str = src.SIGNAL_PREFIX, dataset: str = "Suricata",
                 asset_criticality: float = 70) -> Column:
    port = F.when(F.coalesce(F.col("dest_port"), F.lit(0)) == 0, F.lit(0)).otherwise(F.col("dest_port"))
    values = [
        ("dataset", _sanitize(F.lit(dataset), "unknown")),
        ("attack_type", _sanitize(F.col("attack_type"), "unknown")),
        ("srcip", _sanitize(F.col("src_ip"), "unknown")),
        ("dstip", _sanitize(F.col("dest_ip"), "unknown")),
        ("dstport", _sanitize(port, "0")),
        ("confidence", _sanitize(F.format_string("%.2f", F.col("confidence")), "0.75")),
        ("asset_criticality", _sanitize(F.format_string("%.0f", F.lit(float(asset_criticality))), "70")),
        ("flow_packets_s", _sanitize(F.format_string("%.4f", F.col("flow_packets_s")), "unknown")),
        ("syn_count", _sanitize(F.col("syn_count"), "unknown")),
    ]
    return F.concat_ws("|", F.lit(prefix), *[F.concat(F.lit(f"{k}="), v) for k, v in values])


def export_signal_log(spark: SparkSession, data_dir: str, prefix: str = src.SIGNAL_PREFIX,
                      dataset: str = "Suricata", asset_criticality: float = 70, log_dir: str | None = None) -> DataFrame:
    """Nine-field signal lines for every sensor alert, appended to the signal log."""
    alerts = with_flow_features(classified_sensor_alerts(sensor_event_table(spark, data_dir)))
    out = alerts.select("line_id", signal_lines(alerts, prefix, dataset, asset_criticality).alias("line"))
    target = log_dir or output_dir(spark, "signal_log")
    # One partition per source run: a replay rewrites its own lines instead of appending twice.
    (out.withColumn("run", F.lit(_tag(data_dir, prefix, dataset, str(asset_criticality)))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(target))
    return out


# ---------------------------------------------------------------- SIEM signals

def load_signal_log(spark: SparkSession, data_dir: str, prefix: str = src.SIGNAL_PREFIX) -> DataFrame:
    """Signal lines in the exact nine-field format, split into their named fields."""
    out = src.decode_signal_lines(read_table(spark, data_dir, "signal_log"), prefix)
    return out.select("line_id", "received_at", *src.SIGNAL_FIELDS)


def tag_raw_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """SIEM rule id, level and group of every decoded signal."""
    rule = sensor.signal_rule(F.col("attack_type"))
    return load_signal_log(spark, data_dir).select("line_id", rule["rule_id"].cast("int").alias("rule_id"),
                                                   rule["level"].cast("int").alias("level"),
                                                   rule["rule_group"].alias("rule_group"))


# ---------------------------------------------------------------- SIEM messages

def unwrapped(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.unwrap_messages(read_table(spark, data_dir, "siem_messages"))


def unwrap_siem_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every SIEM message (ok, ignored, error) with its command and alert id."""
    return unwrapped(spark, data_dir).select("msg_id", "status", "command", "alert_id")


# Flow field -> aliases looked up (without case) in the SIEM alert's fields, first non-empty wins.
FLOW_ALIASES = {
    "src_ip": ["srcip", "src_ip", "src ip", "saddr"],
    "dst_ip": ["dstip", "dst_ip", "dst ip", "daddr"],
    "destination_port": ["dstport", "dst_port", "destination port", "dport"],
    "flow_packets_s": ["flow_packets_s", "flow packets/s", "rate", "srate"],
    "syn_count": ["syn_count", "syn flag count"],
    "asset_criticality": ["asset_criticality", "asset criticality"],
    "ground_truth": ["attack_type", "label", "category"],
    "source_dataset": ["dataset", "source_dataset"],
}
NUMERIC_FLOW_FIELDS = ["destination_port", "flow_packets_s", "syn_count", "asset_criticality"]
DEFAULT_ASSET_CRITICALITY = 50.0


def alert_fields(alert_json: Column) -> Column:
    """The alert's flow fields: a JSON-object full_log overridden key by key by ``data``."""
    data = F.from_json(F.get_json_object(alert_json, "$.data"), "map<string,string>")
    full_log = F.get_json_object(alert_json, "$.full_log")
    log_map = F.when(src.is_json_object(full_log), F.from_json(full_log, "map<string,string>"))
    data_entries = F.coalesce(F.map_entries(data), F.array().cast("array<struct<key:string,value:string>>"))
    log_entries = F.coalesce(F.map_entries(log_map), F.array().cast("array<struct<key:string,value:string>>"))
    data_keys = F.transform(data_entries, lambda e: e["key"])
    kept_log = F.filter(log_entries, lambda e: ~F.array_contains(data_keys, e["key"]))
    return F.concat(kept_log, data_entries)


def lookup(entries: Column, aliases: list[str]) -> Column:
    """First alias (without case) with a non-empty value; among same-name keys the last one."""
    candidates = []
    for a in aliases:
        hits = F.filter(entries, lambda e: (F.lower(e["key"]) == a) & e["value"].isNotNull() & (e["value"] != ""))
        candidates.append(F.try_element_at(hits, F.lit(-1))["value"])
    return F.coalesce(*candidates)


def siem_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows_from_unwrapped(unwrapped(spark, data_dir))


def siem_alerts_to_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A flow record per accepted SIEM alert, from its data fields over its raw log."""
    return siem_flows(spark, data_dir).select("msg_id", "alert_id", *FLOW_ALIASES.keys())


ENRICHED_EVENT_COLUMNS = ["msg_id", "integration", "origin_alert_id", "origin_rule_id", "agent_id", "agent_name",
                          "attack_type", "confidence", "risk_score", "risk_tier"]


def enriched_events(spark: SparkSession, data_dir: str, integration: str = INTEGRATION_TAG) -> DataFrame:
    return enriched_from_unwrapped(unwrapped(spark, data_dir), integration)


def flows_from_unwrapped(unwrapped_df: DataFrame) -> DataFrame:
    ok = unwrapped_df.filter(F.col("status") == "ok")
    ok = ok.withColumn("__fields", alert_fields(F.col("alert_json")))
    cols = {}
    for field, aliases in FLOW_ALIASES.items():
        value = lookup(F.col("__fields"), aliases)
        cols[field] = plain_number(value) if field in NUMERIC_FLOW_FIELDS else value
    cols["asset_criticality"] = F.coalesce(cols["asset_criticality"], F.lit(DEFAULT_ASSET_CRITICALITY))
    return ok.withColumns(cols).drop("__fields")


def enriched_from_unwrapped(unwrapped_df: DataFrame, integration: str = INTEGRATION_TAG) -> DataFrame:
    """Classified, scored and explained events from unwrapped SIEM messages."""
    flows = flows_from_unwrapped(unwrapped_df)
    flows = live.classify_by_rules(flows, rate_col="flow_packets_s", syn_col="syn_count",
                                   port_col="destination_port")
    flows = flows.withColumn("__ts", F.get_json_object("alert_json", "$.timestamp"))
    scored = live.score(flows, time_text_col="__ts", asset_col="asset_criticality")
    from flowwarden.functions import narrative
    return scored.select(
        "msg_id", F.lit(integration).alias("integration"), F.col("alert_id").alias("origin_alert_id"),
        F.get_json_object("alert_json", "$.rule.id").alias("origin_rule_id"),
        F.get_json_object("alert_json", "$.agent.id").alias("agent_id"),
        F.get_json_object("alert_json", "$.agent.name").alias("agent_name"),
        "attack_type", "confidence", "risk_score", "risk_tier",
        narrative.explanation_text(F.col("attack_type"), F.col("confidence"),
                                   F.array().cast("array<struct<feature:string,value:double,contribution:double>>"))
        .alias("explanation_text"),
        narrative.recommended_action(F.col("attack_type")).alias("recommended_action"))


def export_enriched_events(spark: SparkSession, data_dir: str, integration: str = INTEGRATION_TAG,
                           log_dir: str | None = None) -> DataFrame:
    """One enriched JSON event per accepted SIEM alert, written with explicit nulls."""
    events = enriched_events(spark, data_dir, integration)
    target = log_dir or output_dir(spark, "enriched_events")
    lines = events.select(F.to_json(F.struct(*events.columns), {"ignoreNullFields": "false"}).alias("value"))
    lines.write.mode("overwrite").text(f"{target}/run={_tag(data_dir, integration)}")
    return events.select(*ENRICHED_EVENT_COLUMNS)


def escalate_enriched(spark: SparkSession, data_dir: str, integration: str = INTEGRATION_TAG) -> DataFrame:
    """SIEM escalation rule of every enriched event, from its risk tier."""
    ev = enriched_events(spark, data_dir, integration).filter(F.col("integration") == integration)
    rule = sensor.enriched_rule(F.col("risk_tier"))
    return ev.select("msg_id", rule["rule_id"].cast("int").alias("rule_id"), rule["level"].cast("int").alias("level"),
                     rule["rule_group"].alias("rule_group"),
                     F.concat(F.lit("Enriched alert: "), F.col("attack_type"), F.lit(", risk "),
                              F.col("risk_score").cast("string")).alias("description"))
