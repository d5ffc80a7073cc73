"""Jobs that load, tidy, harmonize, profile, sample and prepare labelled flows for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.labels import attack_family as family_of
from flowwarden.functions.labels import five_class_label, is_attack_text, tidy_label
from flowwarden.functions.protocol import protocol_number
from flowwarden.functions.risk import severity_level, severity_points
from flowwarden.functions.text import strip_quotes, strip_ws
from flowwarden.operators import features, harmonize, sampling
from flowwarden.session import fresh_dir
from flowwarden.sources import exports
from flowwarden.sources import flows as src
from flowwarden.sources.catalog import read_table

CIC_METADATA = ["row_id", "flow_id", "source_ip", "destination_ip", "timestamp", "source_file", "label"]
IOT_TEXT_FEATURES = ["flgs", "proto", "sport", "dport", "state"]
IOT_NOT_FEATURES = ["pkSeqID", "stime", "ltime", "attack"]
SHARED_OUT = ["duration_seconds", "protocol_number", "total_packets", "total_bytes", "packet_rate", "byte_rate",
              "average_packet_bytes"]


def _write(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


# ---------------------------------------------------------------- loading

def load_cic_flows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled CIC flows with a usable label; others go to a quarantine table."""
    good, bad = src.clean_cic(src.read_cic(spark, data_dir))
    base = out_dir or fresh_dir(spark, "cic_flows_clean")
    _write(bad, f"{base}/quarantine")
    _write(good, f"{base}/flows")
    clean = spark.read.parquet(f"{base}/flows")
    if clean.limit(1).count() == 0:
        raise ValueError("no labelled capture-tool flow remains")
    return clean.select("row_id", "label", "source_file", "source_dataset", "flow_duration", *src.CIC_RATE_COLUMNS)


def load_iot_flows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """IoT flows with tidied text and a category; others go to a quarantine table."""
    good, bad = src.clean_iot(src.read_iot(spark, data_dir))
    base = out_dir or fresh_dir(spark, "iot_flows_clean")
    _write(bad, f"{base}/quarantine")
    _write(good, f"{base}/flows")
    clean = spark.read.parquet(f"{base}/flows")
    if clean.limit(1).count() == 0:
        raise ValueError("no IoT flow with a category remains")
    return clean.select("pkSeqID", "proto", "saddr", "sport", "dport", "category", "subcategory", "source_dataset")


def load_flow_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled flows of all raw CSV exports, each file read by its own header; misfits are set aside."""
    flows, _ = exports.load_exports(read_table(spark, data_dir, "flow_exports"))
    return flows.select("file_id", "line_number", "source_dataset", "source_file", "label", "duration_seconds", "source_packets")


def tidy_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """IoT text columns with outer space and quotes removed; empty text as null."""
    out = src.tidy_iot_strings(src.read_iot(spark, data_dir), src.IOT_TEXT_COLUMNS)
    return out.select("pkSeqID", *src.IOT_TEXT_COLUMNS)


def tidy_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw header names of the capture table with their tidy form and whether each is kept."""
    names = read_table(spark, data_dir, "cic_flows").columns
    rows = [(i, raw, tidy, keep) for i, (raw, tidy, keep) in enumerate(src.tidy_headers(names))]
    return spark.createDataFrame(rows, "position int, raw_name string, tidy_name string, kept boolean")


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose label (found by the preference list) is present, for both flow tables."""
    parts = []
    for table, key, configured in (("cic_flows", "row_id", "label"), ("iot_flows", "pkSeqID", "category")):
        df = read_table(spark, data_dir, table)
        col = src.find_label_column(df.columns, configured)
        if col is None:
            continue
        parts.append(df.filter(F.col(col).isNotNull()).select(
            F.lit(table).alias("source_table"), F.col(key).cast("long").alias("row_key"),
            F.lit(col).alias("label_column"), F.col(col).cast("string").alias("label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- harmonizing

def harmonize_cic(spark: SparkSession, data_dir: str) -> DataFrame:
    out = harmonize.harmonize_cic(src.read_cic(spark, data_dir))
    return out.select("row_id", *harmonize.SHARED_FEATURES, "common_label", "source_dataset")


def harmonize_iot(spark: SparkSession, data_dir: str) -> DataFrame:
    out = harmonize.harmonize_iot(src.read_iot(spark, data_dir))
    return out.select("pkSeqID", *harmonize.SHARED_FEATURES, "common_label", "source_dataset")


def shared_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both labelled sources stacked in the shared schema (row_key, source_file, 15 features)."""
    cic = harmonize.harmonize_cic(src.read_cic(spark, data_dir)).select(
        "source_dataset", F.col("row_id").alias("row_key"), "source_file", *harmonize.SHARED_FEATURES,
        "common_label")
    iot = harmonize.harmonize_iot(src.read_iot(spark, data_dir)).select(
        "source_dataset", F.col("pkSeqID").alias("row_key"), F.lit(None).cast("string").alias("source_file"),
        *harmonize.SHARED_FEATURES, "common_label")
    return cic.unionByName(iot)


def load_flows_shared(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stacked shared-feature table of both sources and return it."""
    path = out_dir or fresh_dir(spark, "flows_shared")
    _write(shared_flows(spark, data_dir), path)
    out = spark.read.parquet(path)
    return out.select("source_dataset", "row_key", "source_file", *SHARED_OUT, "common_label")


def load_flows_native(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sources with every native column (null-padded), the shared features and common_label."""
    cic = harmonize.harmonize_cic(src.read_cic(spark, data_dir))
    iot = harmonize.harmonize_iot(src.read_iot(spark, data_dir))
    return cic.unionByName(iot, allowMissingColumns=True)


# ---------------------------------------------------------------- label maps

def _distinct_values(spark, data_dir, sources, keep_null=False):
    parts = [read_table(spark, data_dir, t).select(F.col(c).cast("string").alias("raw")) for t, c in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if not keep_null:
        out = out.filter(F.col("raw").isNotNull())
    return out.distinct()


def tidy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    vals = _distinct_values(spark, data_dir, [("cic_flows", "label"), ("iot_flows", "category"),
                                              ("alerts", "ground_truth"), ("live_flows", "ground_truth")])
    return vals.select(F.col("raw").alias("raw_label"), tidy_label(F.col("raw")).alias("label"))


def five_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    vals = _distinct_values(spark, data_dir, [("cic_flows", "label"), ("iot_flows", "category"),
                                              ("live_flows", "ground_truth")], keep_null=True)
    return vals.select(F.col("raw").alias("raw_label"), five_class_label(F.col("raw")).alias("common_label"))


def attack_family(spark: SparkSession, data_dir: str) -> DataFrame:
    vals = _distinct_values(spark, data_dir, [("alerts", "attack_type"), ("cic_flows", "label")])
    return vals.select(F.col("raw").alias("raw_label"), family_of(F.col("raw")).alias("family"))


def protocol_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    vals = _distinct_values(spark, data_dir, [("iot_flows", "proto"), ("live_flows", "protocol")], keep_null=True)
    return vals.select(F.col("raw").alias("raw_protocol"), protocol_number(F.col("raw")).alias("protocol_number"))


def attach_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    vals = _distinct_values(spark, data_dir, [("alerts", "attack_type")])
    level = severity_level(F.col("raw"))
    return vals.select(F.col("raw").alias("attack_type"), level.alias("severity"),
                       severity_points(level).alias("severity_points"))


def attack_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alerts").select(
        "write_id", is_attack_text(F.col("ground_truth")).alias("is_attack"))


# ---------------------------------------------------------------- feature preparation

def _iot_tidy(spark, data_dir):
    return src.tidy_iot_strings(src.read_iot(spark, data_dir), src.IOT_TEXT_COLUMNS)


def coerce_numeric_columns(spark: SparkSession, data_dir: str, threshold: float = 0.98) -> DataFrame:
    """Which IoT text feature columns are numeric (share of plain numbers >= threshold)."""
    return features.numeric_text_stats(_iot_tidy(spark, data_dir), IOT_TEXT_FEATURES, threshold)


def _iot_numeric_text(spark, data_dir, threshold=0.98) -> list[str]:
    stats = coerce_numeric_columns(spark, data_dir, threshold).collect()
    return [r["column_name"] for r in stats if r["is_numeric"]]


def null_nonfinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-finite values per DOUBLE column of the capture table, and columns left all-null."""
    cic = read_table(spark, data_dir, "cic_flows")
    doubles = [f.name for f in cic.schema.fields if f.dataType.simpleString() == "double"]
    return features.nonfinite_stats(cic, doubles)


def drop_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture rows with a non-empty label and no missing or non-finite feature."""
    cic = read_table(spark, data_dir, "cic_flows")
    feats = [c for c in cic.columns if c not in CIC_METADATA]
    label = strip_ws(strip_quotes(strip_ws(F.col("label"))))
    ok = F.coalesce(label != "", F.lit(False))
    for c in feats:
        if dict(cic.dtypes)[c] in ("double", "float"):
            ok = ok & F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != float("inf"))
        else:
            ok = ok & F.col(c).isNotNull()
    return cic.filter(ok).select("row_id", label.alias("label"))


def one_hot_encode(spark: SparkSession, data_dir: str, threshold: float = 0.98) -> DataFrame:
    """Indicator vocabulary of the categorical IoT features (null is the level 'missing')."""
    numeric = set(_iot_numeric_text(spark, data_dir, threshold))
    cats = [c for c in IOT_TEXT_FEATURES if c not in numeric]
    return features.indicator_levels(_iot_tidy(spark, data_dir), cats)


def _iot_numeric_features(spark, data_dir, threshold=0.98):
    iot = _iot_tidy(spark, data_dir)
    numeric_text = _iot_numeric_text(spark, data_dir, threshold)
    iot = features.coerce_numeric(iot, numeric_text)
    cols = [f.name for f in iot.schema.fields
            if f.dataType.simpleString() in ("bigint", "int", "double", "float", "smallint")
            and f.name not in IOT_NOT_FEATURES]
    return iot, cols


def impute_median(spark: SparkSession, data_dir: str, threshold: float = 0.98) -> DataFrame:
    """Exact median of every numeric IoT feature and how many nulls it fills."""
    iot, cols = _iot_numeric_features(spark, data_dir, threshold)
    med = features.exact_medians(iot, cols)
    return med.select("column_name", "median", F.col("null_count").alias("filled_count"))


def _cic_numeric(cic: DataFrame) -> list[str]:
    return [f.name for f in cic.schema.fields
            if f.dataType.simpleString() in ("bigint", "int", "double", "float", "smallint") and f.name != "row_id"]


def approx_feature_medians(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate medians of all numeric capture-tool features."""
    cic = read_table(spark, data_dir, "cic_flows")
    return features.approx_medians(cic, _cic_numeric(cic), accuracy)


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per numeric capture-tool feature; single-valued columns are dropped."""
    cic = read_table(spark, data_dir, "cic_flows")
    out = features.distinct_counts(cic, _cic_numeric(cic)).withColumn("kept", F.col("distinct_values") > 1)
    if out.filter("kept").limit(1).count() == 0:
        raise ValueError("every feature column is constant")
    return out


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each five-class label in binary text order, with its row count."""
    counts = shared_flows(spark, data_dir).groupBy(F.col("common_label").alias("label")).agg(
        F.count(F.lit(1)).alias("row_count"))
    rows = sorted(counts.collect(), key=lambda r: r["label"].encode("utf-8"))
    if len(rows) < 2:
        raise ValueError("at least two classes are needed")
    return spark.createDataFrame([(r["label"], i, int(r["row_count"])) for i, r in enumerate(rows)],
                                 "label string, label_index int, row_count bigint")


def split_flows(spark: SparkSession, data_dir: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    return sampling.stratified_split(shared_flows(spark, data_dir), "common_label", ["source_dataset", "row_key"],
                                     test_fraction, seed)


def stratified_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """80/20 train/test split of the stacked flows with exact per-class test quotas."""
    return split_flows(spark, data_dir, test_fraction, seed).select("source_dataset", "row_key", "common_label",
                                                                     "split")


def stratified_cap(spark: SparkSession, data_dir: str, max_rows: int = 100_000, seed: int = 42) -> DataFrame:
    """A class-proportional sample of exactly ``max_rows`` training rows."""
    train = split_flows(spark, data_dir, seed=seed).filter(F.col("split") == "train")
    out = sampling.stratified_cap(train, "common_label", ["source_dataset", "row_key"], max_rows, seed)
    return out.select("source_dataset", "row_key", "common_label")


def split_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts overall and per split, per class and per source."""
    s = split_flows(spark, data_dir).select("split", "common_label", "source_dataset")
    both = s.withColumn("split", F.lit("all")).unionByName(s)
    classes = s.select("common_label").distinct()
    splits = spark.createDataFrame([("all",), ("train",), ("test",)], "split string")
    class_grid = splits.join(classes, how="cross")
    class_counts = both.groupBy("split", "common_label").agg(F.count(F.lit(1)).alias("n"))
    per_class = class_grid.join(class_counts, on=["split", "common_label"], how="left").select(
        "split", F.lit("class").alias("kind"), F.col("common_label").alias("value"),
        F.coalesce("n", F.lit(0)).cast("long").alias("row_count"))
    per_rows = splits.join(both.groupBy("split").agg(F.count(F.lit(1)).alias("n")), on="split", how="left").select(
        "split", F.lit("rows").alias("kind"), F.lit("all").alias("value"),
        F.coalesce("n", F.lit(0)).cast("long").alias("row_count"))
    per_source = s.groupBy("source_dataset").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("all").alias("split"), F.lit("source").alias("kind"), F.col("source_dataset").alias("value"),
        F.col("n").cast("long").alias("row_count"))
    return per_rows.unionByName(per_class).unionByName(per_source)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-split mean and deviation of the 15 shared features and z-score moments per split."""
    s = split_flows(spark, data_dir).persist()
    stats = features.fit_standardizer(s.filter(F.col("split") == "train"), harmonize.SHARED_FEATURES)
    z = features.standardize(s, stats)
    aggs = []
    for c in harmonize.SHARED_FEATURES:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    per_split = z.groupBy("split").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(stats[c][0]).alias("train_mean"),
                              F.lit(stats[c][1]).alias("train_deviation"), F.col(f"m_{c}").alias("z_mean"),
                              F.col(f"s_{c}").alias("z_deviation")) for c in harmonize.SHARED_FEATURES])
    out = per_split.select("split", F.inline(rows))
    return out.select("feature", "split", "train_mean", "train_deviation", "z_mean", "z_deviation")


def per_file_row_budget(spark: SparkSession, data_dir: str, cap: int = 1000) -> DataFrame:
    """Leading rows of each capture file under a shared row budget."""
    cic = read_table(spark, data_dir, "cic_flows").select("row_id", "source_file")
    return sampling.per_file_row_budget(cic, cap).select("row_id", "source_file")


def class_preserving_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A fixed-size sample of capture flows that keeps a few rows of every class."""
    cic = read_table(spark, data_dir, "cic_flows").select(
        "row_id", strip_ws(strip_quotes(strip_ws(F.col("label")))).alias("label_class"))
    return sampling.class_preserving_sample(cic, "label_class", ["row_id"], n=n, seed=seed).select(
        "row_id", "label_class")
