"""Flow-capture sources with declared schemas, quarantine of unusable rows, and
header normalisation for raw CSV exports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.text import strip_double_quotes, strip_ws, tidy_text
from flowwarden.sources.catalog import table_path

# Declared schema of the capture-tool flow table (names lower case, '/' written as '_').
CIC_SCHEMA = (
    "row_id BIGINT, flow_id STRING, source_ip STRING, source_port INT, destination_ip STRING, "
    "destination_port INT, protocol BIGINT, timestamp STRING, flow_duration BIGINT, total_fwd_packets BIGINT, "
    "total_backward_packets BIGINT, fwd_packets_length_total BIGINT, bwd_packets_length_total BIGINT, "
    "fwd_packet_length_max DOUBLE, fwd_packet_length_mean DOUBLE, bwd_packet_length_max DOUBLE, "
    "bwd_packet_length_mean DOUBLE, flow_bytes_s DOUBLE, flow_packets_s DOUBLE, fwd_packets_s DOUBLE, "
    "bwd_packets_s DOUBLE, flow_iat_mean DOUBLE, flow_iat_std DOUBLE, flow_iat_max DOUBLE, flow_iat_min DOUBLE, "
    "fin_flag_count INT, syn_flag_count INT, rst_flag_count INT, psh_flag_count INT, ack_flag_count INT, "
    "urg_flag_count INT, cwe_flag_count INT, fwd_urg_flags INT, init_fwd_win_bytes INT, init_bwd_win_bytes INT, "
    "down_up_ratio DOUBLE, avg_packet_size DOUBLE, subflow_fwd_packets BIGINT, subflow_bwd_packets BIGINT, "
    "label STRING, source_file STRING"
)

# Declared schema of the IoT-testbed flow table (29 of the 46 exported columns).
IOT_SCHEMA = (
    "pkSeqID BIGINT, stime DOUBLE, flgs STRING, proto STRING, saddr STRING, sport STRING, daddr STRING, "
    "dport STRING, pkts BIGINT, bytes BIGINT, state STRING, ltime DOUBLE, seq BIGINT, dur DOUBLE, mean DOUBLE, "
    "stddev DOUBLE, sum DOUBLE, min DOUBLE, max DOUBLE, spkts BIGINT, dpkts BIGINT, sbytes BIGINT, dbytes BIGINT, "
    "rate DOUBLE, srate DOUBLE, drate DOUBLE, attack INT, category STRING, subcategory STRING"
)

IOT_TEXT_COLUMNS = ["flgs", "proto", "saddr", "sport", "daddr", "dport", "state", "category", "subcategory"]
CIC_RATE_COLUMNS = ["flow_bytes_s", "flow_packets_s", "fwd_packets_s", "bwd_packets_s"]

# Label column preference when none is configured (compared without case).
LABEL_PREFERENCE = ["label", "category", "attack_type", "class", "target", "attack", "subcategory"]


def read_cic(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CIC_SCHEMA).parquet(table_path(data_dir, "cic_flows"))


def read_iot(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(IOT_SCHEMA).parquet(table_path(data_dir, "iot_flows"))


def tidy_iot_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Trim white space, then quotes, then white space from text columns; empty -> null."""
    cols = columns or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: tidy_text(F.col(c)) for c in cols})


def cic_label(c) -> F.Column:
    """Label with outer white space and outer double quotes removed; empty -> null."""
    cleaned = strip_ws(strip_double_quotes(strip_ws(c)))
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def null_nonfinite_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: F.when(F.isnan(c) | (F.abs(F.col(c)) == float("inf")), F.lit(None).cast("double"))
                           .otherwise(F.col(c)) for c in columns})


def clean_cic(flows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows) of CIC flows: label tidied, rates made finite or null."""
    tagged = flows.withColumn("label", cic_label(F.col("label")))
    tagged = null_nonfinite_columns(tagged, CIC_RATE_COLUMNS).withColumn("source_dataset", F.lit("CICIDS2017"))
    return tagged.filter(F.col("label").isNotNull()), tagged.filter(F.col("label").isNull())


def clean_iot(flows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows) of IoT flows: text tidied, category required."""
    tagged = tidy_iot_strings(flows, IOT_TEXT_COLUMNS).withColumn("source_dataset", F.lit("BoT-IoT"))
    return tagged.filter(F.col("category").isNotNull()), tagged.filter(F.col("category").isNull())


def find_label_column(columns: list[str], configured: str | None = None) -> str | None:
    """First existing column, compared without case, from the configured name and the preference list."""
    lower = {}
    for c in columns:
        lower.setdefault(c.lower(), c)
    for name in ([configured] if configured else []) + LABEL_PREFERENCE:
        if name.lower() in lower:
            return lower[name.lower()]
    return None


def tidy_header(name: str) -> str:
    """Header text without byte-order marks, outer quotes/space, with inner white space collapsed."""
    text = name.replace("﻿", "")
    text = text.strip().strip("\"'").strip()
    return re.sub(r"\s+", " ", text)


def tidy_headers(names: list[str]) -> list[tuple[str, str, bool]]:
    """(raw, tidy, kept) per header; of duplicate tidy names only the first is kept."""
    seen: set[str] = set()
    out = []
    for raw in names:
        tidy = tidy_header(raw)
        out.append((raw, tidy, tidy not in seen))
        seen.add(tidy)
    return out
