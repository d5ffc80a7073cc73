"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_stream(spark: SparkSession, landing_dir: str, schema: str, files_per_trigger: int = 1) -> DataFrame:
    """Parquet files of ``landing_dir`` as a stream, oldest file first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", False).parquet(landing_dir))


def idempotent_batch_writer(target: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink writing each micro-batch to ``target/batch=<id>``, replacing it on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(target))

    return write


def run_available(query_builder, checkpoint_dir: str):
    """Run a stream over everything available now, then stop; progress is checkpointed, so the
    next run resumes with the files that arrived since. ``query_builder`` returns a writer."""
    q = query_builder().option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def read_output(spark: SparkSession, target: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(target).drop("batch")
