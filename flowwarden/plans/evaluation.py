"""Jobs that evaluate stored detector predictions and training-run metric records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowwarden.operators import metrics as m
from flowwarden.session import fresh_dir
from flowwarden.sources.catalog import read_table

GROUP = ["run_id", "model_name"]


def _pred(spark, data_dir):
    return read_table(spark, data_dir, "predictions")


def _groups(pred: DataFrame) -> DataFrame:
    return pred.select(*GROUP, "task").distinct()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual x predicted counts for every run and model, zero cells included."""
    pred = _pred(spark, data_dir)
    classes = m.class_table(spark)
    grid = _groups(pred).join(classes.select("task", F.col("class_index").alias("t"), F.col("label").alias("a")),
                              on="task").join(
        classes.select("task", F.col("class_index").alias("p"), F.col("label").alias("b")), on="task")
    counts = m.confusion_counts(pred, GROUP)
    out = grid.join(counts, on=GROUP + ["t", "p"], how="left")
    return out.select(*GROUP, F.col("a").alias("actual_label"), F.col("b").alias("predicted_label"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("row_count"))


def _declared_per_class(spark, pred):
    classes = m.class_table(spark)
    grid = _groups(pred).join(classes.select("task", F.col("class_index").alias("c"), "label"), on="task")
    seen = m.per_class(m.confusion_counts(pred, GROUP), GROUP)
    out = grid.join(seen, on=GROUP + ["c"], how="left").fillna(0, subset=["tp", "fp", "fn", "support"])
    return m.with_scores(out.drop("precision", "recall", "f1"))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of every declared class per run and model."""
    out = _declared_per_class(spark, _pred(spark, data_dir))
    return out.select(*GROUP, "label", "precision", "recall", "f1", F.col("support").cast("long"))


def detection_vs_fpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection rate and false-positive rate of every declared class from hard predictions."""
    pred = _pred(spark, data_dir)
    out = _declared_per_class(spark, pred)
    totals = pred.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("rows"))
    out = out.join(totals, on=GROUP)
    tn = F.col("rows") - F.col("tp") - F.col("fp") - F.col("fn")
    return out.select(*GROUP, "label",
                      F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
                      .otherwise(0.0).alias("detection_rate"),
                      F.when(F.col("fp") + tn > 0, F.col("fp") / (F.col("fp") + tn)).otherwise(0.0)
                      .alias("false_positive_rate"))


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro / weighted precision, recall and F1 per run and model."""
    pred = _pred(spark, data_dir)
    out = m.headline(pred, GROUP).join(_groups(pred), on=GROUP)
    return out.select(*GROUP, "task", F.col("row_count").cast("long"), "accuracy", "macro_precision", "macro_recall",
                      "macro_f1", "weighted_precision", "weighted_recall", "weighted_f1")


def _benign_idx_col():
    idx = m.benign_index()
    out = None
    for task, i in idx.items():
        out = F.when(F.col("task") == task, F.lit(i)) if out is None else out.when(F.col("task") == task, F.lit(i))
    return out.otherwise(F.lit(0))


def binary_attack_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro precision, recall and F1 after collapsing classes to benign versus attack."""
    pred = _pred(spark, data_dir).withColumn("__b", _benign_idx_col())
    collapsed = pred.select(*GROUP, (F.col("y_true") != F.col("__b")).cast("int").alias("yt"),
                            (F.col("y_pred") != F.col("__b")).cast("int").alias("yp"))
    out = m.headline(collapsed, GROUP, "yt", "yp")
    return out.select(*GROUP, F.col("macro_precision").alias("binary_precision"),
                      F.col("macro_recall").alias("binary_recall"), F.col("macro_f1").alias("binary_f1"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest AUC per declared class, their macro mean, and benign-versus-attack AUC."""
    pred = _pred(spark, data_dir)
    groups = _groups(pred)
    classes = m.class_table(spark)
    scored = pred.filter(F.col("probability").isNotNull())
    per_class = m.auc_from_points(m.score_points(scored, GROUP), GROUP)
    grid = groups.join(classes.select("task", F.col("class_index").alias("c"), "label"), on="task")
    cls = grid.join(per_class, on=GROUP + ["c"], how="left").select(*GROUP, F.col("label").alias("scope"), "auc")
    truth_classes = scored.groupBy(*GROUP).agg(F.count_distinct("y_true").alias("k"))
    macro = per_class.groupBy(*GROUP).agg(F.avg("auc").alias("a")).join(truth_classes, on=GROUP)
    macro = groups.join(macro, on=GROUP, how="left").select(
        *GROUP, F.lit("macro").alias("scope"), F.when(F.col("k") > 1, F.col("a")).alias("auc"))
    b = scored.withColumn("__b", _benign_idx_col())
    binary_pts = b.select(*GROUP, F.lit(0).alias("c"), (1.0 - F.element_at("probability", F.col("__b") + 1)).alias("s"),
                          (F.col("y_true") != F.col("__b")).alias("is_pos")).groupBy(*GROUP, "c", "s").agg(
        F.count_if("is_pos").alias("pos"), F.count_if(~F.col("is_pos")).alias("neg"))
    binary = m.auc_from_points(binary_pts, GROUP)
    binary = groups.join(binary, on=GROUP, how="left").select(*GROUP, F.lit("binary").alias("scope"), "auc")
    return cls.unionByName(macro).unionByName(binary)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """TPR and FPR at every distinct score threshold per run, model and declared class."""
    pred = _pred(spark, data_dir)
    pts = m.roc_points(m.score_points(pred, GROUP), GROUP)
    classes = m.class_table(spark)
    named = pts.join(_groups(pred), on=GROUP).join(
        classes.select("task", F.col("class_index").alias("c"), "label"), on=["task", "c"])
    return named.select(*GROUP, "label", "threshold", "tp", "fp", "tpr", "fpr")


def metrics_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro F1 per run, model and flow source of the test rows."""
    out = m.headline(_pred(spark, data_dir), GROUP + ["source_dataset"])
    return out.select(*GROUP, "source_dataset", F.col("row_count").cast("long"), "accuracy", "macro_f1")


def probability_column(name: str) -> str:
    return "probability_" + name.lower().replace(" ", "_").replace("/", "_")


def prediction_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Row-level predictions with one probability column per class, written as a table."""
    pred = _pred(spark, data_dir)
    cols = {}
    for task, names in m.TASK_CLASSES.items():
        for i, name in enumerate(names):
            col = probability_column(name)
            value = F.when(F.col("task") == task, F.try_element_at("probability", F.lit(i + 1)))
            cols[col] = value if col not in cols else F.coalesce(cols[col], value)
    out = pred.select("pred_id", "run_id", "model_name", "y_true", "y_pred", "true_label", "pred_label",
                      *[v.cast("double").alias(k) for k, v in cols.items()])
    order = ["probability_benign", "probability_ddos", "probability_dos", "probability_other_attack",
             "probability_reconnaissance", "probability_attack"]
    out = out.select(*out.columns[:7], *order)
    path = out_dir or fresh_dir(spark, "prediction_table")
    out.write.parquet(path)
    return spark.read.parquet(path)


def _nan_null(c):
    return F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model records ranked within each run by macro F1 (nulls last, then model name)."""
    mm = read_table(spark, data_dir, "model_metrics").filter(F.col("model_name").isNotNull()).distinct()
    cols = ["accuracy", "macro_precision", "macro_recall", "macro_f1", "weighted_f1", "roc_auc_macro", "binary_f1"]
    latest = mm.groupBy(*GROUP).agg(F.max_by(F.struct(*cols), "recorded_at").alias("v"))
    flat = latest.select(*GROUP, *[F.col("v")[c].alias(c) for c in cols])
    w = Window.partitionBy("run_id").orderBy(_nan_null("macro_f1").desc_nulls_last(), F.col("model_name").asc())
    return flat.withColumn("rank", F.row_number().over(w).cast("int"))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per training run with a model record: data set, models, best model and its scores."""
    board = model_leaderboard(spark, data_dir)
    runs = read_table(spark, data_dir, "model_metrics").groupBy("run_id").agg(
        F.first("dataset").alias("dataset"), F.max("recorded_at").alias("last_recorded_at"))
    best = board.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("models"),
        F.min_by(F.struct("model_name", "accuracy", "macro_f1", "roc_auc_macro", "binary_f1"), "rank").alias("b"))
    out = runs.join(best, on="run_id", how="inner")
    return out.select("run_id", "dataset", F.col("models").cast("long"), F.col("b.model_name").alias("best_model"),
                      F.col("b.accuracy").alias("accuracy"), F.col("b.macro_f1").alias("macro_f1"),
                      F.col("b.roc_auc_macro").alias("roc_auc_macro"), F.col("b.binary_f1").alias("binary_f1"),
                      "last_recorded_at")


def class_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """First test row of each true class per run (multiclass predictions), as explanation input."""
    pred = _pred(spark, data_dir).filter(F.col("task") == "multiclass")
    return pred.groupBy("run_id", "true_label").agg(F.min("row_id").alias("row_id"))
