"""Log parsing, alert identity and the alert store on small rows; all messages are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from flowwarden.functions.timeparse import iso_instant
from flowwarden.operators import live as operators
from flowwarden.plans import alerts, live, logs
from flowwarden.sources import logs as src
from flowwarden.streaming import alerts as streams

OBJECTS = ['{}', '{"a": 1}', '\t{"a": {"b": [1]}}\n', '{"a": "}{"}']
OTHERS = [None, "", " ", "[]", '[{"a": 1}]', "1", '"{}"', "{", '{"a": 1', "{'a': 1}", '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}',
          '{}}', '{}]', '{} , "w": 1', "plain text", '{"a" 1}']


def test_only_whole_json_objects_are_objects(spark):
    rows = spark.createDataFrame([(t,) for t in [*OBJECTS, *OTHERS]], "t string")
    found = {r[0] for r in rows.filter(src.is_json_object(F.col("t"))).collect()}
    assert found == set(OBJECTS)
    fields = rows.select(src.json_fields(F.lit('{"port": 443, "ip": "10.0.0.1", "x": {"y": [1]}}')).alias("f")).first()["f"]
    assert fields == {"port": "443", "ip": "10.0.0.1", "x": '{"y":[1]}'}


def test_messages_are_told_apart_by_object_command_and_alert(spark):
    alert = {"id": 7, "data": {}}
    body = lambda command, value: json.dumps({"command": command, "parameters": {"alert": value}})
    cases = [
        (body("ADD", alert), "ok", "7"), ("\t" + body("add", {}) + "\n", "ok", None),
        (body("delete", alert), "ignored", None), (body("delete", None), "ignored", None), ("{}", "ignored", None),
        (body("add", json.dumps(alert)), "error", None), (body("add", [alert]), "error", None), (body("add", None), "error", None),
        (body("add", alert).replace('"', "'"), "error", None), (body("add", alert) * 2, "error", None), ("[]", "error", None),
    ]
    rows = spark.createDataFrame([(k, text) for k, (text, _, _) in enumerate(cases)], "msg_id long, body string")
    found = src.unwrap_messages(rows).orderBy("msg_id").select("status", "alert_id").collect()
    assert [tuple(r) for r in found] == [(status, key) for _, status, key in cases]


def test_lines_and_verdicts_that_do_not_count_are_kept_apart(spark, small_dir, tmp_path):
    good = logs.scan_sensor_events(spark, small_dir, reject_dir=str(tmp_path / "rejected")).count()
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert rejected.count() > 0 and good + rejected.count() == spark.read.parquet(os.path.join(small_dir, "sensor_log.parquet")).count()
    valid, refused = alerts.feedback_verdicts(spark, small_dir)
    assert {r[0] for r in refused.select("reason").distinct().collect()} == {"invalid_value", "unknown_alert"}
    assert valid.count() + refused.count() == spark.read.parquet(os.path.join(small_dir, "feedback.parquet")).count()


def test_times_without_an_offset_are_utc_in_any_session(spark):
    rows = spark.createDataFrame([("2026-05-04 10:00:00",), ("2026-05-04T12:00:00.5+0200",), ("2026-05-04T10:00Z",), ("n/a",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = [r[0] for r in rows.select(F.unix_micros(iso_instant(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    ten = int(dt.datetime(2026, 5, 4, 10, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    assert found == [ten, ten + 500_000, ten, None]


def test_only_empty_identities_are_replaced(spark):
    rows = spark.createDataFrame([(1, " ", None, "", " ", 0), (2, "", None, None, "10.0.0.1", None)],
                                 "request_id long, alert_id string, timestamp string, src_ip string, dst_ip string, destination_port int")
    found = operators.identity(rows).orderBy("request_id").select("alert_id", "src_ip", "dst_ip", "dst_port").collect()
    assert tuple(found[0]) == (" ", "unknown", " ", "0")
    assert found[1]["alert_id"] not in ("", " ") and tuple(found[1])[1:] == ("unknown", "10.0.0.1", "")


def test_the_later_batch_wins_and_a_replay_changes_nothing(spark, tmp_path):
    store = str(tmp_path / "store")

    def batch(risk, request):
        row = {c: None for c in live.ENRICHED_COLUMNS} | {"request_id": request, "alert_id": "a", "risk_score": risk}
        types = {"request_id": "long", "risk_score": "double"}
        return spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} {types.get(c, 'string')}" for c in row))

    current = lambda: [(r["alert_id"], r["risk_score"]) for r in live.read_store(spark, store).collect()]
    live.upsert_alerts(batch(1.0, 9), store, "z-first")
    live.upsert_alerts(batch(2.0, 1), store, "a-second")
    assert current() == [("a", 2.0)]
    live.upsert_alerts(batch(1.0, 9), store, "z-first")
    assert current() == [("a", 2.0)] and spark.read.parquet(store).count() == 2


def test_streams_fail_when_their_state_cannot_be_read(spark, tmp_path):
    assert streams._version(spark, str(tmp_path / "none"), -1, streams.MINUTE_SCHEMA).count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streams._version(spark, str(tmp_path / "none"), 3, streams.MINUTE_SCHEMA)
