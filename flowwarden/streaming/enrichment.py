"""Continuous enrichment of SIEM response messages into scored, re-emitted events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.plans import logs
from flowwarden.sources import logs as src
from flowwarden.streaming.common import file_stream, read_output, run_available

SIEM_MESSAGE_SCHEMA = "msg_id BIGINT, received_at TIMESTAMP, body STRING"


def enrichment_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      integration: str = logs.INTEGRATION_TAG) -> None:
    """Validate, map, classify, score and explain each message; write enriched events (JSON
    lines with explicit nulls), the message status side output and the upserted alerts."""
    messages = file_stream(spark, landing_dir, SIEM_MESSAGE_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        unwrapped = src.unwrap_messages(batch).persist()
        status = unwrapped.select("msg_id", "status", "command", "alert_id")
        events = logs.enriched_from_unwrapped(unwrapped, integration)
        lines = events.select(F.to_json(F.struct(*events.columns), {"ignoreNullFields": "false"}).alias("value"))
        alerts = events.select(F.col("origin_alert_id").alias("alert_id"), "msg_id", "attack_type", "confidence",
                               "risk_score", "risk_tier")
        for table, df in (("status", status), ("events", events.select(*logs.ENRICHED_EVENT_COLUMNS)),
                          ("alerts", alerts)):
            (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{out_dir}/{table}"))
        lines.write.mode("overwrite").text(f"{out_dir}/event_log/batch={batch_id}")
        unwrapped.unpersist()

    run_available(lambda: messages.writeStream.foreachBatch(write), checkpoint_dir)


def enriched_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_output(spark, f"{out_dir}/events").select(*logs.ENRICHED_EVENT_COLUMNS)


def current_stream_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Upserted alerts: per alert id, the version from the latest message."""
    a = read_output(spark, f"{out_dir}/alerts")
    latest = a.groupBy("alert_id").agg(F.max_by(F.struct(*[c for c in a.columns if c != "alert_id"]), "msg_id")
                                       .alias("v"))
    return latest.select("alert_id", "v.*")
