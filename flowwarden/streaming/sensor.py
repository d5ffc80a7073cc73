"""Continuous parsing of the sensor's JSON event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.plans.logs import SENSOR_COLUMNS
from flowwarden.sources import logs as src
from flowwarden.streaming.common import file_stream, read_output, run_available

SENSOR_LINE_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"


def sensor_event_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> None:
    """Parse landed sensor lines into typed events; unparseable lines go to a reject table."""
    lines = file_stream(spark, landing_dir, SENSOR_LINE_SCHEMA)
    parsed = src.parse_sensor_lines(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        events = src.sensor_events(batch).select(*SENSOR_COLUMNS)
        rejects = batch.filter(~F.col("parsed")).select("line_id", "file_name", "line")
        for table, df in (("events", events), ("rejects", rejects)):
            (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{out_dir}/{table}"))
        batch.unpersist()

    run_available(lambda: parsed.writeStream.foreachBatch(write), checkpoint_dir)


def sensor_events_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_output(spark, f"{out_dir}/events").select(*SENSOR_COLUMNS)
