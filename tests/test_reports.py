"""Incident sums, address searches, drift and exported files on small rows; all rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from flowwarden.functions.quality import names_in_text
from flowwarden.operators.drift import population_drift
from flowwarden.plans import alerts, reports
from flowwarden.sources.results import read_csv, write_csv, write_markdown


def test_incidents_are_summed_with_ties_gaps_and_verdicts(spark):
    day = lambda d: dt.datetime(2026, 5, d)
    rows = [
        ("a", "x", day(2), "10.0.0.1", "DoS", 5.0, "true_positive", day(9)),
        ("a", "y", None, "10.0.0.1", "DDoS", float("nan"), "needs_review", day(8)),
        ("a", "z", day(1), None, None, 7.0, None, None),
        ("b", "u", None, None, None, float("nan"), "false_positive", day(7)),
        (None, "v", day(3), "10.0.0.2", "Scan", 1.0, None, None),
    ]
    judged = spark.createDataFrame(rows, "incident_id string, alert_id string, timestamp timestamp, src_ip string, attack_type string, "
                                         "risk_score double, feedback string, submitted_at timestamp")
    found = {r[0]: tuple(r)[1:] for r in reports.summed_incidents(judged).collect()}
    assert found == {
        "a": (3, day(1), day(2), 1, "DDoS", 7.0, 1, 0, 2, day(8)),
        "b": (1, None, None, 0, None, None, 0, 1, 0, day(7)),
        None: (1, day(3), day(3), 1, "Scan", 1.0, 0, 0, 1, None),
    }


def test_every_alert_is_in_one_incident(spark, small_dir):
    total = reports.incident_report(spark, small_dir).agg(
        F.sum("alert_count"), F.sum(F.col("open_alerts") + F.col("true_positives") + F.col("false_positives"))).first()
    assert total[0] == total[1] == alerts.load_current_alerts(spark, small_dir).count()


def test_flows_of_confirmed_attackers(spark):
    confirmed = spark.createDataFrame([("10.0.0.1", 2), ("10.0.0.9", 1)], "src_ip string, confirmed_alerts long")
    ends = "src string, dst string"
    first = spark.createDataFrame([(' "10.0.0.1" ', "a"), ("10.0.0.1", "a"), ("10.0.0.1", None), ("10.0.0.2", "b"), (None, "a")], ends)
    second = spark.createDataFrame([("10.0.0.1", "'b'"), ("unknown", "b")], ends)
    scored = spark.createDataFrame([("10.0.0.1", "b ", "BENIGN"), ("10.0.0.1", "unknown", "DDoS"), ("10.0.0.1", "c", None)],
                                   ends + ", attack_type string")
    found = {r[0]: tuple(r)[1:] for r in reports.traces_of(confirmed, [first, second], scored).collect()}
    assert found == {"10.0.0.1": (2, 4, 3, 1, 3), "10.0.0.9": (1, 0, 0, 0, 0)}


def _drift(before, now):
    """Plain version of the drift of one column."""
    ordered = sorted(before)
    cuts = sorted({ordered[math.ceil(k * len(ordered) / 10) - 1] for k in range(1, 10)})
    share = lambda values, k: max(sum(sum(c < v for c in cuts) == k for v in values) / len(values), 0.0001)
    pairs = [(share(before, k), share(now, k)) for k in range(len(cuts) + 1)]
    return len(cuts) + 1, sum((n - b) * math.log(n / b) for b, n in pairs)


def test_drift_equals_a_plain_count(spark):
    rng = random.Random(3)
    before = [float(rng.choice([0, 0, 1, 2, 5, 9, 13, 40])) for _ in range(77)]
    now = [float(rng.randrange(50)) for _ in range(31)]
    table = lambda values, group="g": spark.createDataFrame([(group, v) for v in values], "side string, v double")
    odd = table([None, float("nan"), float("inf")])
    found = population_drift(table(before).union(odd), table(now).union(table([1.0], "h")), "side", ["g", "h", "i"], ["v"])
    rows = {r["side"]: r for r in found.collect()}
    bins, drift = _drift(before + [0.0] * 3, now)
    assert (rows["g"]["reference_rows"], rows["g"]["current_rows"], rows["g"]["bin_count"]) == (80, 31, bins)
    assert math.isclose(rows["g"]["drift"], drift, rel_tol=1e-9)
    assert (rows["h"]["reference_rows"], rows["h"]["current_rows"], rows["h"]["drift"]) == (0, 1, None)
    assert (rows["i"]["reference_rows"], rows["i"]["current_rows"], rows["i"]["drift"]) == (0, 0, None)
    doubled = population_drift(table(before * 2), table(before), "side", ["g"], ["v"]).first()
    assert doubled["drift"] == 0.0


def test_exported_rows_read_back_equal(spark, tmp_path):
    texts = ['a, "b"', "two\nlines", "\r\n", " spaces ", "back\\slash", 'ends with \\"', "Zürich 日本", "|"]
    moment = dt.datetime(2026, 5, 4, 1, 2, 3, 456789)
    rows = [("r/1" if k % 2 else "007", t, 0.1 + k, moment, [t, "x"]) for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "run string, t string, v double, at timestamp, names array<string>")
    write_csv(table, str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv"), "t string, v double, at timestamp, names string, run string")
    back = back.select("run", "t", "v", "at", F.from_json("names", "array<string>").alias("names"))
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    write_csv(table.limit(0), str(tmp_path / "none"))
    assert not list((tmp_path / "none").glob("**/*.csv"))
    write_markdown(table.select("run", "v", "t"), str(tmp_path / "md"), "v")
    lines = [p.read_text().splitlines() for p in sorted((tmp_path / "md").glob("run=007/*.txt"))]
    assert lines == [["| v | t |", "| --- | --- |", '| 0.1 | a, "b" |', "| 2.1 |   |", "| 4.1 | back\\slash |", "| 6.1 | Zürich 日本 |"]]


def test_export_lists_what_it_wrote(spark, small_dir):
    found = {(r["artifact"], r["run_id"]): r["row_count"] for r in reports.export_results(spark, small_dir).collect()}
    assert found["alerts_before", "store"] == alerts.current_alerts(spark, small_dir).count()
    assert found["alerts_after", "store"] == alerts.collapse_duplicates(spark, small_dir).count()
    assert {a for a, _ in found} == {"model_comparison", "source_metrics", "alerts_before", "alerts_after", "explanation_quality"}


def test_names_from_evidence_text(spark):
    cases = [
        ('[{"feature": "syn"}, {"feature": "a, b"}]', ["syn", "a, b"]), ('["x", "x", "Y"]', ["x", "x", "Y"]), ("[]", []),
        ('[1, {"other": 2}]', ["1", '{"other":2}']), ('{"feature": "syn"}', []), ("12", []), ('"text"', []), ("null", []),
        ("syn,  rate ,,Port", ["syn", "rate", "Port"]), ("12, 13", ["12", "13"]), ('["a"], b', ['["a"]', "b"]),
        ("", []), (" ", []), (None, []),
    ]
    rows = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(cases)], "k int, t string")
    found = [r[0] for r in rows.orderBy("k").select(names_in_text(F.col("t"))).collect()]
    assert found == [names for _, names in cases]
