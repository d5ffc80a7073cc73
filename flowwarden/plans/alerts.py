"""Jobs over the alert store: current versions, duplicate collapsing, cluster
suppression, storms, volume, feed, detail, feedback and KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowwarden.functions.labels import is_attack_text
from flowwarden.functions.timeparse import DEFAULT_AS_OF
from flowwarden.operators import store, windows
from flowwarden.session import checkpoint, fresh_dir
from flowwarden.sources.catalog import read_table
from flowwarden.sources.logs import json_fields

DEDUP_KEYS = ["src_ip", "attack_type", "dst_port"]


#: Expected-result SQL (DuckDB, over a view named ``alerts``) for the current version of each alert:
#: the row with the latest written_at, then the highest write_id.
CURRENT_ALERTS_SQL = """
SELECT alert_id, write_id, version_count, "timestamp", src_ip, dst_port, attack_type, confidence,
       risk_score, risk_tier, cluster_id, ground_truth,
       COALESCE(triage_duration_ms, 0.0) AS triage_duration_ms, 1 AS duplicate_count
FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY alert_id) AS version_count,
         ROW_NUMBER() OVER (PARTITION BY alert_id
                            ORDER BY written_at DESC NULLS LAST, write_id DESC NULLS LAST) AS rn
  FROM alerts
) AS versions
WHERE rn = 1
"""

#: Expected-result SQL (DuckDB, UTC session) for per-minute alert counts per class, zero-filled
#: between each class's first and last minute.
ALERT_VOLUME_SQL = """
WITH cur AS (""" + CURRENT_ALERTS_SQL + """),
counts AS (
  SELECT attack_type, date_trunc('minute', "timestamp") AS minute_start, COUNT(*) AS alert_count
  FROM cur WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
),
spans AS (SELECT attack_type, MIN(minute_start) AS lo, MAX(minute_start) AS hi FROM counts GROUP BY 1),
grid AS (
  SELECT attack_type, UNNEST(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute_start FROM spans
)
SELECT g.attack_type, g.minute_start, COALESCE(c.alert_count, 0) AS alert_count
FROM grid AS g LEFT JOIN counts AS c
  ON g.attack_type IS NOT DISTINCT FROM c.attack_type AND g.minute_start = c.minute_start
"""


#: Expected-result SQL (DuckDB, UTC session) for storm minutes: clock minutes holding more than 50
#: current alerts, a null alert time reading as the default as-of instant.
ALERT_STORMS_SQL = """
WITH cur AS (""" + CURRENT_ALERTS_SQL + """)
SELECT date_trunc('minute', COALESCE("timestamp", TIMESTAMPTZ '2026-05-11 00:00:00+00')) AS minute_start,
       COUNT(*) AS alert_count
FROM cur GROUP BY 1 HAVING COUNT(*) > 50
"""

#: Expected-result SQL (DuckDB, UTC session) for the one-row storm summary.
STORM_SUMMARY_SQL = """
WITH cur AS (""" + CURRENT_ALERTS_SQL + """),
per_minute AS (
  SELECT date_trunc('minute', COALESCE("timestamp", TIMESTAMPTZ '2026-05-11 00:00:00+00')) AS minute_start,
         COUNT(*) AS n
  FROM cur GROUP BY 1
),
types AS (
  SELECT attack_type, COUNT(*) AS n FROM cur WHERE attack_type IS NOT NULL
  GROUP BY 1 ORDER BY n DESC, attack_type ASC LIMIT 3
)
SELECT (SELECT COUNT(*) FROM per_minute WHERE n > 50) > 0 AS is_storm,
       COALESCE((SELECT MAX(n) FROM per_minute), 0) AS peak_per_minute,
       COALESCE((SELECT list(minute_start ORDER BY minute_start) FROM per_minute WHERE n > 50), [])
         AS storm_minutes,
       COALESCE((SELECT list(attack_type ORDER BY n DESC, attack_type ASC) FROM types), [])
         AS top_attack_types
"""


def load_current_alerts(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current alerts, with only the id and ``columns`` if given: texts make up most of an alert and need not move."""
    log = read_table(spark, data_dir, "alerts")
    if columns is None:
        return store.current_alerts(log)
    known = [c for c in columns if c in log.columns]
    return store.current_alerts(log.select("alert_id", "written_at", "write_id", *known)).select("alert_id", *columns)


def current_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every alert, with defaults for columns older rows lack."""
    cur = load_current_alerts(spark, data_dir)
    return cur.select(
        "alert_id", "write_id", F.col("version_count").cast("long"), "timestamp", "src_ip", "dst_port",
        "attack_type", "confidence", "risk_score", "risk_tier", "cluster_id", "ground_truth",
        "triage_duration_ms", F.col("duplicate_count").cast("int"))


def _timed_current(spark, data_dir, as_of):
    return store.with_event_time(load_current_alerts(spark, data_dir), as_of)


def anchored_windows(spark: SparkSession, data_dir: str, window_seconds: float = 60.0,
                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Anchor time and window size of every current alert on its duplicate key."""
    cur = _timed_current(spark, data_dir, as_of).select("alert_id", "timestamp", *DEDUP_KEYS)
    win = windows.anchored_windows(cur, DEDUP_KEYS, "timestamp", "alert_id", window_seconds)
    size = Window.partitionBy(*DEDUP_KEYS, "window_start")
    return win.select("alert_id", "window_start", F.count(F.lit(1)).over(size).cast("long").alias("window_rows"))


def alerts_to_collapse(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                       extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Current alerts with the columns that collapsing decides by and ``extra_cols``."""
    return _timed_current(spark, data_dir, as_of).select(
        "alert_id", "timestamp", *DEDUP_KEYS, "risk_score", *extra_cols)


def collapsed_alerts(spark: SparkSession, data_dir: str, window_seconds: float = 60.0, threshold: int = 3,
                     as_of: str = DEFAULT_AS_OF, current: DataFrame | None = None) -> DataFrame:
    """Survivors of duplicate collapsing. ``current`` are :func:`alerts_to_collapse` that the caller has stored or cached."""
    if current is None:
        # The search for windows reads them twice; stored, they are resolved from their versions once.
        current = checkpoint(alerts_to_collapse(spark, data_dir, as_of))
    return windows.collapse_duplicates(current, DEDUP_KEYS, window_seconds=window_seconds, threshold=threshold)


def collapse_duplicates(spark: SparkSession, data_dir: str, window_seconds: float = 60.0, threshold: int = 3,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One highest-risk alert per (source, class, port) minute window, with count, flag and lineage."""
    out = collapsed_alerts(spark, data_dir, window_seconds, threshold, as_of)
    return out.select("alert_id", "timestamp", "src_ip", "attack_type", "dst_port", "risk_score", "window_start",
                      "duplicate_count", "deduplicated", F.col("merged_ids").alias("merged_alert_ids"))


def cluster_representatives(spark: SparkSession, data_dir: str, window_minutes: float = 5.0,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Keep the highest-risk alert per cluster and five-minute anchored window; suppress the rest."""
    cur = _timed_current(spark, data_dir, as_of).select("alert_id", "timestamp", "cluster_id", "risk_score")
    out = windows.cluster_representatives(cur, window_minutes=window_minutes)
    return out.select("alert_id", F.col("__cluster").cast("int").alias("cluster_id"), "is_suppressed",
                      "cluster_size", F.col("merged_ids").alias("merged_alert_ids"))


def minute_counts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(F.date_trunc("minute", "timestamp").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("alert_count"))


def alert_storms(spark: SparkSession, data_dir: str, threshold: int = 50, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """UTC clock minutes holding more than ``threshold`` current alerts."""
    counts = minute_counts(_timed_current(spark, data_dir, as_of))
    return counts.filter(F.col("alert_count") > threshold).select("minute_start", F.col("alert_count").cast("long"))


def storm_summary(spark: SparkSession, data_dir: str, threshold: int = 50, top: int = 3,
                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row: any storm, peak minute count, storm minutes and the most frequent classes."""
    cur = _timed_current(spark, data_dir, as_of)
    per_minute = minute_counts(cur).agg(
        F.coalesce(F.max("alert_count"), F.lit(0)).cast("long").alias("peak_per_minute"),
        F.array_sort(F.collect_list(F.when(F.col("alert_count") > threshold, F.col("minute_start"))))
        .alias("storm_minutes"),
    )
    types = cur.filter(F.col("attack_type").isNotNull()).groupBy("attack_type").agg(F.count(F.lit(1)).alias("n"))
    top_types = types.agg(F.slice(F.transform(
        F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("neg_n"), F.col("attack_type").alias("t")))),
        lambda s: s["t"]), 1, top).alias("top_attack_types"))
    joined = per_minute.join(top_types, how="left")
    return joined.select((F.size("storm_minutes") > 0).alias("is_storm"), "peak_per_minute", "storm_minutes",
                         F.coalesce("top_attack_types", F.array().cast("array<string>")).alias("top_attack_types"))


def alert_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute counts per class, zero-filled between each class's first and last minute."""
    cur = load_current_alerts(spark, data_dir).filter(F.col("timestamp").isNotNull())
    counts = cur.groupBy("attack_type", F.date_trunc("minute", "timestamp").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("alert_count"))
    spans = counts.groupBy("attack_type").agg(F.min("minute_start").alias("lo"), F.max("minute_start").alias("hi"))
    grid = spans.select("attack_type", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MINUTE")))
                        .alias("minute_start"))
    found = counts.select(F.col("attack_type").alias("c_type"), F.col("minute_start").alias("c_minute"),
                          "alert_count")
    cond = grid["attack_type"].eqNullSafe(found["c_type"]) & (grid["minute_start"] == found["c_minute"])
    out = grid.join(found, on=cond, how="left")
    return out.select("attack_type", "minute_start",
                      F.coalesce(F.col("alert_count"), F.lit(0)).cast("long").alias("alert_count"))


def represented(collapsed: DataFrame, id_col: str = "alert_id", lineage_col: str = "merged_ids") -> DataFrame:
    """Distinct ids in survivors' lineage; a survivor with no lineage stands for itself."""
    ids = F.when(F.coalesce(F.size(lineage_col), F.lit(0)) > 0, F.col(lineage_col)).otherwise(F.array(F.col(id_col)))
    return collapsed.select(F.explode(ids).alias(id_col)).distinct()


def represented_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert ids still represented after duplicate collapsing."""
    return represented(collapsed_alerts(spark, data_dir))


def preservation(before: DataFrame, represented_ids_df: DataFrame) -> DataFrame:
    """Attacks before, attacks still represented, and the two percentages (one row)."""
    flagged = before.select("alert_id", is_attack_text(F.col("ground_truth")).alias("is_attack"))
    marked = flagged.join(represented_ids_df.withColumn("__kept", F.lit(True)), on="alert_id", how="left")
    agg = marked.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_attack")).alias("attacks_before"),
        F.count_if(F.col("is_attack") & F.col("__kept").isNotNull()).alias("attacks_preserved"))
    pct = (F.when(F.col("rows") == 0, F.lit(0.0))
           .when(F.col("attacks_before") == 0, F.lit(100.0))
           .otherwise(F.round(100.0 * F.col("attacks_preserved") / F.col("attacks_before"), 2)))
    return agg.select(F.col("attacks_before").cast("long"), F.col("attacks_preserved").cast("long"),
                      pct.alias("preservation_pct"), F.round(100.0 - pct, 2).alias("false_negative_pct"))


def attack_preservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of true attacks still represented after duplicate collapsing."""
    # The alerts before and the search for windows need the same rows, so these are resolved from their versions once.
    before = checkpoint(alerts_to_collapse(spark, data_dir, extra_cols=("ground_truth",)))
    return preservation(before, represented(collapsed_alerts(spark, data_dir, current=before.drop("ground_truth"))))


def mean_words(alerts: DataFrame, text_col: str = "explanation_text") -> DataFrame:
    from flowwarden.functions.text import word_count
    return alerts.agg(F.count(F.lit(1)).cast("long").alias("alerts"),
                      F.coalesce(F.round(F.avg(word_count(F.col(text_col))), 2), F.lit(0.0)).alias("mean_words"))


def coverage(alerts: DataFrame, features_col: str = "top_features", text_col: str = "explanation_text",
             first: int = 10) -> DataFrame:
    from flowwarden.functions.quality import evidence_names, named_share
    share = named_share(evidence_names(F.col(features_col), first),
                        F.when(F.col(text_col).isNotNull(), F.col(text_col)).otherwise(F.lit("")))
    # Null text covers nothing: an empty string never contains a (non-empty) name.
    scored = alerts.select(share.alias("share")).filter(F.col("share").isNotNull())
    return scored.agg(F.count(F.lit(1)).cast("long").alias("alerts_scored"),
                      F.coalesce(F.round(F.avg("share"), 3), F.lit(0.0)).alias("feature_coverage"))


def triage_scorecard(spark: SparkSession, data_dir: str, window_seconds: float = 60.0, threshold: int = 3,
                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reduction, attack preservation and explanation quality of duplicate collapsing (one row)."""
    before = load_current_alerts(spark, data_dir).persist()
    explained = alerts_to_collapse(spark, data_dir, as_of, ("explanation_text", "top_features"))
    after = collapsed_alerts(spark, data_dir, window_seconds, threshold, as_of, explained).persist()
    counts = before.agg(F.count(F.lit(1)).alias("alerts_before")).join(
        after.agg(F.count(F.lit(1)).alias("alerts_after")))
    kept = preservation(before, represented(after))
    words = mean_words(after).select(F.col("mean_words").alias("mean_explanation_words"))
    cov = coverage(after).select("feature_coverage")
    reduction = F.when(F.col("alerts_before") == 0, F.lit(0.0)).otherwise(
        F.round(100.0 * (F.col("alerts_before") - F.col("alerts_after")) / F.col("alerts_before"), 2))
    out = counts.join(kept).join(words).join(cov)
    return out.select(F.col("alerts_before").cast("long"), F.col("alerts_after").cast("long"),
                      reduction.alias("reduction_pct"), "preservation_pct", "false_negative_pct",
                      "mean_explanation_words", "feature_coverage")


def alert_feed(spark: SparkSession, data_dir: str, tier: str | None = None, page: int = 1,
               size: int = 50) -> DataFrame:
    """One page of current alerts, highest risk first (suppressed alerts included)."""
    if not isinstance(page, int) or page < 1:
        raise ValueError("page must be an integer >= 1")
    if not isinstance(size, int) or not 1 <= size <= 250:
        raise ValueError("size must be an integer between 1 and 250")
    cur = load_current_alerts(spark, data_dir)
    if tier is not None:
        cur = cur.filter(F.col("risk_tier") == tier)
    order = [F.col("risk_score").desc(), F.col("timestamp").desc_nulls_last(), F.col("alert_id").asc()]
    # Global order: a top-(page x size) selection, so no full sort is needed.
    top = cur.orderBy(*order).limit(page * size)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return ranked.filter(F.col("position") > (page - 1) * size).select(
        F.col("position").cast("long"), "alert_id", "timestamp", "attack_type", "risk_score", "risk_tier")


def alert_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current alert with its stored evidence; the raw flow JSON decoded to a map."""
    cur = load_current_alerts(spark, data_dir)
    return cur.select("alert_id", "timestamp", "attack_type", "risk_score", "recommended_action", "top_features",
                      json_fields(F.col("raw_flow_json")).alias("raw_flow"))


def feedback_verdicts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return store.verdicts(read_table(spark, data_dir, "feedback"), read_table(spark, data_dir, "alerts"))


def apply_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning analyst verdict per alert; invalid values and unknown ids are quarantined."""
    valid, rejected = feedback_verdicts(spark, data_dir)
    rejected.write.parquet(fresh_dir(spark, "rejected_feedback"))
    won = store.winning_verdicts(valid)
    return won.select("alert_id", "feedback", "feedback_id", "submitted_at",
                      F.col("valid_verdicts").cast("long"))


def alert_kpis(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Alert total, suppressed share, analyst-confirmed precision and mean triage time (one row)."""
    cur = _timed_current(spark, data_dir, as_of).select("alert_id", "timestamp", "cluster_id", "risk_score",
                                                        "triage_duration_ms")
    marked = windows.cluster_representatives(cur)
    base = marked.agg(F.count(F.lit(1)).alias("total"), F.count_if("is_suppressed").alias("suppressed"),
                      F.avg("triage_duration_ms").alias("ms"))
    valid, _ = feedback_verdicts(spark, data_dir)
    won = store.winning_verdicts(valid).agg(
        F.count_if(F.col("feedback") == "true_positive").alias("tp"),
        F.count_if(F.col("feedback") == "false_positive").alias("fp"))
    out = base.join(won)
    empty = F.col("total") == 0
    return out.select(
        F.col("total").cast("long").alias("total_alerts"),
        F.when(empty, 0.0).otherwise(F.round(100.0 * F.col("suppressed") / F.col("total"), 2)).alias("suppressed_pct"),
        F.when(empty | (F.col("tp") + F.col("fp") == 0), 0.0)
        .otherwise(F.round(100.0 * F.col("tp") / (F.col("tp") + F.col("fp")), 2)).alias("true_positive_rate"),
        F.when(empty, 0.0).otherwise(F.round(F.col("ms"), 3)).alias("mean_triage_ms"),
    )
