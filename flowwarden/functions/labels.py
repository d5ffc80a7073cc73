"""The three label mappings used across the project. They differ and stay separate.

* :func:`tidy_label`      -- spelling normalisation (exact word matches)
* :func:`five_class_label` -- cross-source five-class taxonomy used for training
* :func:`attack_family`   -- ten operational families used for playbooks and severity
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowwarden.functions.text import collapse_ws, once, strip_quotes, strip_ws

BENIGN_WORDS = ["BENIGN", "NORMAL", "0", "FALSE"]

# Canonical spellings for tidy_label, keyed by upper-cased cleaned text.
TIDY_CANONICAL = {
    "DDOS": "DDoS",
    "DOS": "DoS",
    "RECONNAISSANCE": "Reconnaissance",
    "RECON": "Reconnaissance",
    "THEFT": "Theft",
    "1": "ATTACK",
    "TRUE": "ATTACK",
}

FIVE_CLASSES = ["BENIGN", "DDoS", "DoS", "Other Attack", "Reconnaissance"]


def _clean(c: Column, replace_fffd: bool = False) -> Column:
    text = strip_quotes(strip_ws(c))
    text = F.regexp_replace(text, "_", " ")
    if replace_fffd:
        text = F.regexp_replace(text, "�", " ")
    return collapse_ws(text)


def tidy_label(c: Column) -> Column:
    """Normalise label spelling; unknown labels keep their cleaned text and case."""
    text = _clean(c)
    up = F.upper(text)
    out = F.when(up.isin(BENIGN_WORDS), F.lit("BENIGN"))
    for key, value in TIDY_CANONICAL.items():
        out = out.when(up == key, F.lit(value))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(out.otherwise(text))


def five_class_label(c: Column) -> Column:
    """Map any raw label (null included) to BENIGN, DDoS, DoS, Reconnaissance or Other Attack."""
    return once(F.upper(_clean(F.coalesce(c.cast("string"), F.lit("")), replace_fffd=True)), lambda up: (
        F.when(up.isin(BENIGN_WORDS), F.lit("BENIGN"))
        .when(up.contains("DDOS"), F.lit("DDoS"))
        .when((up == "DOS") | up.startswith("DOS "), F.lit("DoS"))
        .when(up.contains("RECON") | up.contains("PORTSCAN"), F.lit("Reconnaissance"))
        .otherwise(F.lit("Other Attack"))
    ))


def attack_family(c: Column) -> Column:
    """Operational family of a class label, tested on the upper-cased value only."""
    up = F.upper(c)
    has = up.contains
    return (
        F.when(up.isin("BENIGN", "NORMAL"), F.lit("BENIGN"))
        .when(has("DDOS"), F.lit("DDOS"))
        .when(has("DOS") | has("HEARTBLEED"), F.lit("DOS"))
        .when(has("PORT") & has("SCAN"), F.lit("PORTSCAN"))
        .when(has("PATATOR") | has("BRUTE"), F.lit("BRUTE FORCE"))
        .when(has("BOT"), F.lit("BOTNET"))
        .when(has("WEB") | has("SQL") | has("XSS"), F.lit("WEB ATTACK"))
        .when(has("INFILTRATION"), F.lit("INFILTRATION"))
        .when(has("RECON") | has("SCAN"), F.lit("RECONNAISSANCE"))
        .when(has("THEFT") | has("KEYLOG") | has("EXFIL"), F.lit("THEFT"))
        .otherwise(up)
    )


def is_attack_text(c: Column) -> Column:
    """False for null or a benign word (trimmed, upper-cased); true otherwise."""
    up = F.upper(strip_ws(c))
    return F.when(c.isNull(), F.lit(False)).otherwise(~up.isin(BENIGN_WORDS))
