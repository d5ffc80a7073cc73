"""Operators that turn incoming (unlabelled) flows into scored, explained alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions import narrative, risk
from flowwarden.functions.text import plain_number
from flowwarden.functions.timeparse import DEFAULT_AS_OF, instant_or_as_of, written_hour

#: Detector input order when no model is trained (the nine default flow features).
DEFAULT_FEATURES = ["destination_port", "flow_duration", "total_fwd_packets", "total_backward_packets",
                    "flow_bytes_s", "flow_packets_s", "syn_flag_count", "ack_flag_count", "protocol"]

GENERATED_ID_PREFIX = "fw-req-"


def _empty_to(c: Column, default: str) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def identity(flows: DataFrame, as_of: str = DEFAULT_AS_OF, id_col: str = "request_id") -> DataFrame:
    """Stable identity per flow: id, event instant, addresses, port text and ground truth."""
    given = F.col("alert_id")
    generated = F.concat(F.lit(GENERATED_ID_PREFIX), F.col(id_col).cast("string"))
    return flows.withColumns({
        "alert_id": F.when(given != "", given).otherwise(generated),
        "event_time": instant_or_as_of(F.col("timestamp"), as_of),
        "src_ip": _empty_to(F.col("src_ip"), "unknown"),
        "dst_ip": _empty_to(F.col("dst_ip"), "unknown"),
        "dst_port": F.coalesce(F.col("destination_port").cast("string"), F.lit("")),
    })


def classify_by_rules(flows: DataFrame, rate_col: str = "flow_packets_s", syn_col: str = "syn_flag_count",
                      port_col: str = "destination_port") -> DataFrame:
    rule = risk.rule_classify(F.col(rate_col), F.col(syn_col), F.col(port_col))
    return flows.withColumns({"attack_type": rule["attack_type"], "confidence": rule["confidence"]})


def score(flows: DataFrame, as_of: str = DEFAULT_AS_OF, time_text_col: str = "timestamp",
          asset_col: str = "asset_criticality") -> DataFrame:
    """Add severity_points, asset_part, time_part, risk_score and risk_tier."""
    out = flows.withColumns({
        "severity_points": risk.severity_points(risk.severity_level(F.col("attack_type"))),
        "asset_part": risk.asset_part(F.col(asset_col)) if asset_col in flows.columns else F.lit(50.0),
        "time_part": risk.time_of_day_part(written_hour(F.col(time_text_col), as_of)),
    })
    out = out.withColumn("risk_score", risk.risk_score(F.col("confidence"), F.col("severity_points"),
                                                       F.col("asset_part"), F.col("time_part")))
    return out.withColumn("risk_tier", risk.risk_tier(F.col("risk_score")))


def feature_value(flows: DataFrame, name: str) -> Column:
    """A default feature as a finite DOUBLE; absent, null, non-numeric or non-finite gives 0."""
    if name not in flows.columns:
        return F.lit(0.0)
    c = F.col(name)
    if dict(flows.dtypes)[name] == "string":
        c = plain_number(c)
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d) | (F.abs(d) == float("inf")), F.lit(0.0)).otherwise(d)


def aligned_features(flows: DataFrame, names: list[str] = DEFAULT_FEATURES) -> Column:
    return F.array(*[feature_value(flows, n) for n in names])


def evidence(features: Column, names: list[str] = DEFAULT_FEATURES, top: int = 3) -> Column:
    """The ``top`` features with the largest absolute value (ties: feature order)."""
    entries = F.transform(features, lambda v, i: F.struct(
        (-F.abs(v)).alias("neg_abs"), i.alias("pos"), F.element_at(F.array(*[F.lit(n) for n in names]), i + 1)
        .alias("feature"), v.alias("v")))
    ranked = F.slice(F.array_sort(entries), 1, top)
    return F.transform(ranked, lambda e: F.struct(
        e["feature"].alias("feature"), F.round(e["v"], 4).alias("value"), F.round(e["v"], 4).alias("contribution")))


def enrich(flows: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Identity, rule classification, risk, evidence and narrative for every flow."""
    out = identity(flows, as_of)
    out = classify_by_rules(out)
    out = score(out, as_of)
    out = out.withColumn("top_features", evidence(aligned_features(flows)))
    return out.withColumns({
        "explanation_text": narrative.explanation_text(F.col("attack_type"), F.col("confidence"),
                                                       F.col("top_features")),
        "recommended_action": narrative.recommended_action(F.col("attack_type")),
    })
