"""Column functions: labels, protocols, rule classes, severity and risk scoring."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowwarden.functions import labels, protocol, risk, text


def _apply(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_tidy_and_five_class_labels(spark):
    raw = ["  benign ", "\"DDoS\"", "dos", "Recon_Scanning", "PortScan", "0", None, "Web  Attack"]
    assert _apply(spark, raw, labels.tidy_label) == ["BENIGN", "DDoS", "DoS", "Recon Scanning", "PortScan",
                                                     "BENIGN", None, "Web Attack"]
    assert _apply(spark, raw, labels.five_class_label) == ["BENIGN", "DDoS", "DoS", "Reconnaissance",
                                                           "Reconnaissance", "BENIGN", "Other Attack",
                                                           "Other Attack"]


def test_protocol_numbers(spark):
    got = _apply(spark, ["tcp", " UDP ", "6", "17.0", "icmp", "weird", None], protocol.protocol_number)
    assert got[:5] == [6.0, 17.0, 6.0, 17.0, 1.0]


def test_rule_classify_bounds(spark):
    rows = [(50.0, 0.0, 80.0), (50.1, 0.0, 80.0), (1.0, 4.0, 80.0), (1.0, 1.0, 22.0), (1.0, 1.0, 443.0),
            (None, None, None)]
    df = spark.createDataFrame(rows, "p double, s double, d double")
    got = [tuple(r[0]) for r in df.select(risk.rule_classify(F.col("p"), F.col("s"), F.col("d"))).collect()]
    assert got == [("BENIGN", 0.64), ("DDoS", 0.78), ("DDoS", 0.78), ("PortScan", 0.68), ("BENIGN", 0.64),
                   ("BENIGN", 0.64)]


def test_severity_by_class_then_family(spark):
    got = _apply(spark, ["ddos", "Bot", "something else", "BENIGN"], risk.severity_level)
    assert got[0] == "High" and got[1] == "Critical" and got[2] == "Medium" and got[3] == "Low"


@pytest.mark.parametrize("conf,points,asset,hour,expected", [
    (0.9, 75, 80.0, 3, 0.4 * 90 + 0.3 * 75 + 0.2 * 80 + 0.1 * 100),
    (1.5, 95, 100.0, 12, 0.4 * 100 + 0.3 * 95 + 0.2 * 100 + 0.1 * 40),
    (0.0, 20, None, 18, 0.3 * 20 + 0.2 * 50 + 0.1 * 100),
])
def test_risk_score(spark, conf, points, asset, hour, expected):
    df = spark.createDataFrame([(conf, points, asset, hour)], "c double, p int, a double, h int")
    score = risk.risk_score(F.col("c"), F.col("p"), risk.asset_part(F.col("a")), risk.time_of_day_part(F.col("h")))
    got = df.select(score.alias("s"), risk.risk_tier(score).alias("t")).first()
    assert got["s"] == pytest.approx(round(expected, 2))


def test_risk_tier_bounds(spark):
    got = _apply(spark, [85.0, 84.99, 65.0, 40.0, 39.99], risk.risk_tier, "double")
    assert got == ["Critical", "High", "High", "Medium", "Low"]


def test_word_and_sentence_counts(spark):
    assert _apply(spark, ["  one two\tthree ", "", None], text.word_count) == [3, 0, 0]


@pytest.mark.parametrize("mapped", [labels.five_class_label, protocol.protocol_number, text.tidy_text, text.plain_number])
def test_text_is_cleaned_once_a_row(mapped):
    plan = str(mapped(F.col("v")))
    assert plan.count("(v,") + plan.count("CAST(v ") <= 1 and plan.count("regexp_replace") <= 7
