"""The alert store: an append-only log of alert versions resolved on read.

Writers append one row per stored version; readers take, per ``alert_id``, the
version with the greatest ``written_at`` (ties: greatest ``write_id``). Analyst
feedback lives in its own table, so rewriting an alert never erases a verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.timeparse import DEFAULT_AS_OF, as_of_literal

VALID_VERDICTS = ["true_positive", "false_positive", "needs_review"]

# Columns added to the store after its first release, with the value older rows read as.
LATER_COLUMN_DEFAULTS = {
    "cluster_x": None,
    "cluster_y": None,
    "ground_truth": None,
    "duplicate_count": 1,
    "triage_duration_ms": 0.0,
}


def current_alerts(log: DataFrame) -> DataFrame:
    """Resolve the write log to one current row per alert, plus ``version_count``.

    Uses a grouped ``max_by`` (partial aggregation before the shuffle) rather than a
    window, so a frequently rewritten alert does not gather its versions in one task.
    """
    cols = [c for c in log.columns if c != "alert_id"]
    order = F.struct(F.col("written_at"), F.col("write_id"))
    latest = log.groupBy("alert_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("v"),
        F.count(F.lit(1)).alias("version_count"),
    )
    out = latest.select("alert_id", "version_count", *[F.col("v")[c].alias(c) for c in cols])
    # Older rows: null triage time reads as 0; the log stores no duplicate count.
    if "triage_duration_ms" in out.columns:
        out = out.withColumn("triage_duration_ms", F.coalesce(F.col("triage_duration_ms"), F.lit(0.0)))
    else:
        out = out.withColumn("triage_duration_ms", F.lit(0.0))
    for name, default in LATER_COLUMN_DEFAULTS.items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(default))
    if "duplicate_count" in log.columns:
        out = out.withColumn("duplicate_count", F.coalesce(F.col("duplicate_count").cast("int"), F.lit(1)))
    else:
        out = out.withColumn("duplicate_count", F.lit(1).cast("int"))
    return out


def with_event_time(alerts: DataFrame, as_of: str = DEFAULT_AS_OF, col: str = "timestamp") -> DataFrame:
    """Null event times read as the ``as_of`` instant."""
    return alerts.withColumn(col, F.coalesce(F.col(col), as_of_literal(as_of)))


def verdicts(feedback: DataFrame, alerts_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split feedback into (valid, quarantined) rows.

    Valid: the verdict text is exactly one of :data:`VALID_VERDICTS` and the alert
    exists. Quarantined rows carry a ``reason``.
    """
    known = alerts_log.select("alert_id").distinct()
    tagged = feedback.join(known.withColumn("__known", F.lit(True)), on="alert_id", how="left")
    ok_value = F.coalesce(F.col("feedback").isin(VALID_VERDICTS), F.lit(False))
    reason = (F.when(~ok_value, F.lit("invalid_value"))
              .when(F.col("__known").isNull(), F.lit("unknown_alert")))
    tagged = tagged.withColumn("reason", reason).drop("__known")
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def winning_verdicts(valid: DataFrame) -> DataFrame:
    """Per alert: the latest valid verdict (ties: greatest feedback_id) and the valid count."""
    order = F.struct(F.col("submitted_at"), F.col("feedback_id"))
    won = valid.groupBy("alert_id").agg(
        F.max_by(F.struct("feedback", "feedback_id", "submitted_at"), order).alias("w"),
        F.count(F.lit(1)).alias("valid_verdicts"),
    )
    return won.select("alert_id", F.col("w.feedback").alias("feedback"), F.col("w.feedback_id").alias("feedback_id"),
                      F.col("w.submitted_at").alias("submitted_at"), "valid_verdicts")
