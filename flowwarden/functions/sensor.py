"""Rules applied to sensor alerts and SIEM signals (keyword classes, severities, rule tags)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword groups tested in order on the lower-cased category, signature and metadata text.
SENSOR_CLASS_KEYWORDS = [
    ("DDoS", ["ddos"]),
    ("DoS", ["dos", "denial"]),
    ("Reconnaissance", ["scan", "recon"]),
    ("Brute Force", ["brute", "login", "credential"]),
    ("Botnet", ["bot", "trojan", "malware", "c2"]),
    ("Web Attack", ["web", "sql", "xss"]),
]
SENSOR_DEFAULT_CLASS = "Other Attack"

# Confidence by sensor severity (1 is the most severe).
SEVERITY_CONFIDENCE = {1: 0.95, 2: 0.85, 3: 0.75, 4: 0.65}
DEFAULT_CONFIDENCE = 0.75

# Classes whose alerts imply SYN evidence when the TCP record shows none.
SYN_IMPLIED_CLASSES = ["DDoS", "DoS", "Reconnaissance"]

# SIEM rules for raw signals: (rule id, level, group, keywords); exact-match benign rule is separate.
SIGNAL_BASE_RULE = (100100, 3, None)
SIGNAL_BENIGN_RULE = (100101, 1, None)
SIGNAL_RULES = [  # highest level first, so the first match is the winning child
    (100105, 13, "command_and_control", ["bot", "infiltration"]),
    (100104, 11, "credential_access", ["patator", "brute", "theft"]),
    (100103, 10, "availability", ["dos"]),
    (100102, 7, "reconnaissance", ["scan", "recon"]),
]

# SIEM rules for enriched events by risk tier.
ENRICHED_BASE_RULE = (100110, 3, None)
ENRICHED_TIER_RULES = {"High": (100111, 10, "high_risk"), "Critical": (100112, 14, "critical_risk")}


def _any(text: Column, words: list[str]) -> Column:
    cond = None
    for w in words:
        cond = text.contains(w) if cond is None else cond | text.contains(w)
    return cond


def sensor_class(category: Column, signature: Column, metadata: Column) -> Column:
    text = F.lower(F.concat_ws(" ", F.coalesce(category, F.lit("")), F.coalesce(signature, F.lit("")),
                               F.coalesce(metadata, F.lit(""))))
    out = None
    for name, words in SENSOR_CLASS_KEYWORDS:
        out = F.when(_any(text, words), F.lit(name)) if out is None else out.when(_any(text, words), F.lit(name))
    return out.otherwise(F.lit(SENSOR_DEFAULT_CLASS))


def severity_confidence(severity: Column) -> Column:
    out = None
    for sev, conf in SEVERITY_CONFIDENCE.items():
        out = F.when(severity == sev, F.lit(conf)) if out is None else out.when(severity == sev, F.lit(conf))
    return out.otherwise(F.lit(DEFAULT_CONFIDENCE))


def syn_evidence(tcp: Column, attack_type: Column) -> Column:
    """1 when a TCP record value mentions 'syn' or is hex with the SYN bit; else 5 for
    flood/scan classes; else 0. Keys are ignored."""
    def flagged(v):
        low = F.lower(v)
        hexdigits = F.regexp_replace(low, "^0x", "")
        is_hex = low.rlike("^(0x)?[0-9a-f]+$")
        # Only the last hex digit holds bit 0x02, so long values cannot overflow.
        last = F.conv(F.substring(hexdigits, -1, 1), 16, 10).cast("int")
        bit = F.when(is_hex, last.bitwiseAND(2) == 2).otherwise(F.lit(False))
        return F.coalesce(low.contains("syn") | bit, F.lit(False))

    has = F.coalesce(F.exists(F.map_values(tcp), flagged), F.lit(False))
    return (F.when(has, F.lit(1)).when(attack_type.isin(SYN_IMPLIED_CLASSES), F.lit(5)).otherwise(F.lit(0))
            .cast("int"))


def signal_rule(attack_type: Column) -> Column:
    """struct(rule_id, level, rule_group): the highest-level matching child rule, else the base rule."""
    low = F.lower(attack_type)

    def rule(r):
        return F.struct(F.lit(r[0]).alias("rule_id"), F.lit(r[1]).alias("level"),
                        F.lit(r[2]).cast("string").alias("rule_group"))

    out = None
    for rid, level, group, words in SIGNAL_RULES:
        cond = _any(low, words)
        out = F.when(cond, rule((rid, level, group))) if out is None else out.when(cond, rule((rid, level, group)))
    out = out.when(low.isin("benign", "normal"), rule(SIGNAL_BENIGN_RULE))
    return out.otherwise(rule(SIGNAL_BASE_RULE))


def enriched_rule(risk_tier: Column) -> Column:
    def rule(r):
        return F.struct(F.lit(r[0]).alias("rule_id"), F.lit(r[1]).alias("level"),
                        F.lit(r[2]).cast("string").alias("rule_group"))

    out = None
    for tier, r in ENRICHED_TIER_RULES.items():
        out = F.when(risk_tier == tier, rule(r)) if out is None else out.when(risk_tier == tier, rule(r))
    return out.otherwise(rule(ENRICHED_BASE_RULE))
