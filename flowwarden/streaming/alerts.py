"""Streaming duplicate collapsing and storm detection over the alert store's write log.

Rows arrive in write order. A row is late when its event time is more than the
lateness bound before the greatest event time of all earlier rows; late rows and
rows without a time are dropped and counted. Because every later row is at most
that bound behind, ``max event time - bound`` is a safe watermark: a window or
minute ending before it can no longer change and is emitted exactly once.

Per-key state (rows of windows still open, counts of minutes still open) is kept as
a small table versioned by micro-batch id under the job's output folder, so a
replayed batch recomputes the same version and a restart resumes from the last one.
The windows themselves are computed with the batch anchored-window operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.operators import windows
from flowwarden.operators.ordered import running_max
from flowwarden.streaming.common import file_stream, run_available

ALERT_EVENT_SCHEMA = ("write_id BIGINT, alert_id STRING, timestamp TIMESTAMP, src_ip STRING, attack_type STRING, "
                      "dst_port INT, risk_score DOUBLE")
KEYS = ["src_ip", "attack_type", "dst_port"]


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def _version(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Rows of ``path`` written by micro-batch ``batch_id``; there are none before the first, and read errors are raised."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch BIGINT").parquet(path).filter(F.col("batch") == batch_id).drop("batch")


def _prior_max(spark: SparkSession, out_dir: str, batch_id: int):
    if batch_id == 0:
        return None
    return spark.read.parquet(f"{out_dir}/progress").filter(F.col("batch") < batch_id).agg(F.max("max_ts")).first()[0]


def accept(batch: DataFrame, batch_id: int, out_dir: str, lateness_minutes: float):
    """(accepted rows, watermark) of one micro-batch; drop counts and progress are written."""
    spark = batch.sparkSession
    prior = _prior_max(spark, out_dir, batch_id)
    timed = batch.filter(F.col("timestamp").isNotNull())
    ranked = running_max(timed, "write_id", "timestamp", "__max_so_far")
    if prior is not None:
        ranked = ranked.withColumn("__max_so_far", F.greatest("__max_so_far", F.lit(prior).cast("timestamp")))
    bound = F.expr(f"INTERVAL {int(lateness_minutes * 60)} SECONDS")
    ranked = ranked.withColumn("__late", F.col("timestamp") < F.col("__max_so_far") - bound).persist()
    stats = ranked.agg(F.count_if("__late").alias("late"), F.max("timestamp").alias("max_ts")).first()
    null_rows = batch.filter(F.col("timestamp").isNull()).count()
    max_ts = max([t for t in (prior, stats["max_ts"]) if t is not None], default=None)
    progress = spark.createDataFrame([(max_ts, int(stats["late"] or 0), int(null_rows))],
                                     "max_ts timestamp, dropped_late long, dropped_null long")
    _write(progress, f"{out_dir}/progress", batch_id)
    accepted = ranked.filter(~F.col("__late")).drop("__late", "__max_so_far")
    watermark = None
    if max_ts is not None:
        from datetime import timedelta
        watermark = max_ts - timedelta(minutes=lateness_minutes)
    return accepted, watermark


PENDING_SCHEMA = "write_id BIGINT, timestamp TIMESTAMP, src_ip STRING, attack_type STRING, dst_port INT, " \
                 "risk_score DOUBLE"


def duplicate_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                     window_seconds: float = 60.0, threshold: int = 3, lateness_minutes: float = 10.0) -> None:
    """Collapse repeated alerts per (source, class, port) anchored window on the write stream."""
    events = file_stream(spark, landing_dir, ALERT_EVENT_SCHEMA)

    def step(batch: DataFrame, batch_id: int) -> None:
        accepted, watermark = accept(batch.select(*[c.split()[0] for c in PENDING_SCHEMA.split(", ")]), batch_id,
                                     out_dir, lateness_minutes)
        pending = _version(spark, f"{out_dir}/pending", batch_id - 1, PENDING_SCHEMA)
        rows = pending.unionByName(accepted).persist()
        win = windows.anchored_windows(rows, KEYS, "timestamp", "write_id", window_seconds)
        end = F.col("window_start") + F.expr(f"INTERVAL {int(window_seconds * 1_000_000)} MICROSECONDS")
        closed = end < F.lit(watermark).cast("timestamp") if watermark is not None else F.lit(False)
        win = win.withColumn("__closed", closed).persist()
        done = win.filter("__closed").drop("__closed")
        summary = windows.window_summary(done, KEYS, "timestamp", "write_id", "risk_score")
        out = summary.select(
            F.col("survivor")["write_id"].alias("write_id"), *KEYS, "window_start",
            F.col("duplicate_count").cast("long"), (F.col("duplicate_count") > threshold).alias("deduplicated"),
            F.col("merged_ids").alias("merged_write_ids"))
        _write(out, f"{out_dir}/windows", batch_id)
        _write(win.filter(~F.col("__closed")).select(*[c.split()[0] for c in PENDING_SCHEMA.split(", ")]),
               f"{out_dir}/pending", batch_id)
        win.unpersist()
        rows.unpersist()

    run_available(lambda: events.writeStream.foreachBatch(step), checkpoint_dir)


MINUTE_SCHEMA = "minute_start TIMESTAMP, alert_count BIGINT"


def storm_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, threshold: int = 50,
                 lateness_minutes: float = 10.0) -> None:
    """Count alert writes per UTC minute; emit each minute once it is closed, flagging storms."""
    events = file_stream(spark, landing_dir, ALERT_EVENT_SCHEMA)

    def step(batch: DataFrame, batch_id: int) -> None:
        accepted, watermark = accept(batch.select("write_id", "timestamp"), batch_id, out_dir, lateness_minutes)
        counts = accepted.groupBy(F.date_trunc("minute", "timestamp").alias("minute_start")).agg(
            F.count(F.lit(1)).alias("alert_count"))
        pending = _version(spark, f"{out_dir}/pending", batch_id - 1, MINUTE_SCHEMA)
        merged = pending.unionByName(counts).groupBy("minute_start").agg(F.sum("alert_count").alias("alert_count"))
        end = F.col("minute_start") + F.expr("INTERVAL 1 MINUTE")
        closed = end <= F.lit(watermark).cast("timestamp") if watermark is not None else F.lit(False)
        merged = merged.withColumn("__closed", closed).persist()
        _write(merged.filter("__closed").select("minute_start", F.col("alert_count").cast("long"),
                                                (F.col("alert_count") > threshold).alias("is_storm")),
               f"{out_dir}/minutes", batch_id)
        _write(merged.filter(~F.col("__closed")).select("minute_start", F.col("alert_count").cast("long")),
               f"{out_dir}/pending", batch_id)
        merged.unpersist()

    run_available(lambda: events.writeStream.foreachBatch(step), checkpoint_dir)


def duplicate_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/windows").drop("batch")


def storm_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/minutes").drop("batch")


def dropped_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/progress").agg(F.sum("dropped_late").alias("dropped_late"),
                                                         F.sum("dropped_null").alias("dropped_null"))
