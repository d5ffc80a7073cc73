"""Model-free classification, attack severity and the 0-100 risk score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowwarden.functions.labels import attack_family
from flowwarden.functions.text import strip_ws

# Severity level of a class, keyed by the trimmed upper-cased class name.
SEVERITY_BY_CLASS = {
    "BENIGN": "Low",
    "NORMAL": "Low",
    "PORTSCAN": "Medium",
    "PORT SCAN": "Medium",
    "RECONNAISSANCE": "Medium",
    "DOS": "High",
    "DDOS": "High",
    "BRUTE FORCE": "High",
    "FTP-PATATOR": "High",
    "SSH-PATATOR": "High",
    "WEB ATTACK": "High",
    "WEB ATTACK - BRUTE FORCE": "High",
    "WEB ATTACK - XSS": "High",
    "WEB ATTACK - SQL INJECTION": "High",
    "BOT": "Critical",
    "BOTNET": "Critical",
    "THEFT": "Critical",
    "INFILTRATION": "Critical",
    "HEARTBLEED": "Critical",
}

# Points of each severity level in the risk score.
SEVERITY_POINTS = {"Low": 20, "Medium": 50, "High": 75, "Critical": 95}

# Risk tier lower bounds on the rounded score, highest first.
TIER_BOUNDS = [(85.0, "Critical"), (65.0, "High"), (40.0, "Medium")]

# Fixed rules used when no detector is trained: (class, confidence).
RULE_DDOS = ("DDoS", 0.78)
RULE_PORTSCAN = ("PortScan", 0.68)
RULE_BENIGN = ("BENIGN", 0.64)
RULE_PACKET_RATE_BOUND = 50.0
RULE_SYN_BOUND = 3.0
RULE_COMMON_PORTS = [0, 53, 80, 443]


def _literal_map(d: dict) -> Column:
    pairs = []
    for k, v in d.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def _magnitude(c: Column) -> Column:
    """|value| as DOUBLE; null and NaN count as 0, +/-Infinity stays infinite."""
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d), F.lit(0.0)).otherwise(F.abs(d))


def rule_classify(packets_per_s: Column, syn_count: Column, dst_port: Column) -> Column:
    """struct(attack_type, confidence) from the fixed rate / SYN / port rules."""
    p, s, d = _magnitude(packets_per_s), _magnitude(syn_count), _magnitude(dst_port)
    common = d.isin([float(x) for x in RULE_COMMON_PORTS])

    def pick(rule):
        return F.struct(F.lit(rule[0]).alias("attack_type"), F.lit(rule[1]).alias("confidence"))

    return (
        F.when((p > RULE_PACKET_RATE_BOUND) | (s > RULE_SYN_BOUND), pick(RULE_DDOS))
        .when(~common & (s > 0), pick(RULE_PORTSCAN))
        .otherwise(pick(RULE_BENIGN))
    )


def severity_level(attack_type: Column) -> Column:
    """Severity by exact class, then by attack family, else Medium."""
    key = F.upper(strip_ws(attack_type))
    table = _literal_map(SEVERITY_BY_CLASS)
    return F.coalesce(
        F.try_element_at(table, key),
        F.try_element_at(table, attack_family(key)),
        F.lit("Medium"),
    )


def severity_points(level: Column) -> Column:
    return F.try_element_at(_literal_map(SEVERITY_POINTS), level).cast("int")


def clamp100(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(100.0))


def time_of_day_part(local_hour: Column) -> Column:
    """100 outside office hours (before 07:00 or from 18:00), else 40."""
    return F.when((local_hour < 7) | (local_hour >= 18), F.lit(100.0)).otherwise(F.lit(40.0))


def asset_part(asset_criticality: Column, default: float = 50.0) -> Column:
    """Asset criticality clamped to 0..100; null (or NaN) means the default, 0 stays 0."""
    a = asset_criticality.cast("double")
    return clamp100(F.when(a.isNull() | F.isnan(a), F.lit(default)).otherwise(a))


def risk_score(confidence: Column, points: Column, asset: Column, time_part: Column) -> Column:
    """0.4 confidence + 0.3 severity + 0.2 asset + 0.1 time, clamped, rounded half up to 2 dp."""
    conf_part = clamp100(F.lit(100.0) * confidence.cast("double"))
    raw = (F.lit(0.4) * conf_part + F.lit(0.3) * points.cast("double")
           + F.lit(0.2) * asset + F.lit(0.1) * time_part)
    return F.round(clamp100(raw), 2)


def risk_tier(score: Column) -> Column:
    out = None
    for bound, name in TIER_BOUNDS:
        out = F.when(score >= bound, F.lit(name)) if out is None else out.when(score >= bound, F.lit(name))
    return out.otherwise(F.lit("Low"))
