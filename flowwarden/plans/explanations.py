"""Jobs that score stored alert explanations and summarize their feature attributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions import quality
from flowwarden.functions.text import sentence_count, strip_ws, word_count
from flowwarden.operators import explain
from flowwarden.plans.alerts import coverage, load_current_alerts, mean_words


def explanation_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean word count of current alert explanations."""
    return mean_words(load_current_alerts(spark, data_dir))


def explanation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean share of evidence feature names that the explanation text mentions."""
    return coverage(load_current_alerts(spark, data_dir))


def scored_explanations(alerts: DataFrame) -> DataFrame:
    text = F.col("explanation_text")
    c = quality.completeness(F.col("attack_type"), F.col("confidence"), F.col("risk_score"), F.col("top_features"),
                             text)
    a = quality.actionability(F.col("recommended_action"), text)
    k = quality.conciseness(strip_ws(F.coalesce(text, F.lit(""))))
    return alerts.select(
        "alert_id", F.round(c, 3).alias("completeness"), F.round(a, 3).alias("actionability"),
        F.round(k, 3).alias("conciseness"), F.round((c + a + k) / 3.0, 3).alias("overall"),
        word_count(text).alias("word_count"), sentence_count(text).alias("sentence_count"))


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness, actionability and conciseness of every current explanation."""
    return scored_explanations(load_current_alerts(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean explanation scores over all current alerts (one row)."""
    s = score_explanations(spark, data_dir)
    cols = ["completeness", "actionability", "conciseness", "overall", "word_count", "sentence_count"]
    return s.agg(F.count(F.lit(1)).cast("long").alias("alerts"),
                 *[F.coalesce(F.round(F.avg(c), 3), F.lit(0.0)).alias(f"mean_{c}") for c in cols])


def top_attributions(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The three largest absolute contributions per current alert, rounded for display."""
    return explain.top_attributions(load_current_alerts(spark, data_dir), top)


def global_importance(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Features ranked by mean absolute contribution over all current attributions."""
    return explain.global_importance(load_current_alerts(spark, data_dir), top)
