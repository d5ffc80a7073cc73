"""Raw CSV exports with mixed headers and encodings; all records are made up for these tests."""

from __future__ import annotations

import csv
import math
import os

import pytest
from pyspark.sql import functions as F

from flowwarden.sources import exports

SCHEMA = "file_id long, source_dataset string, path string, content binary"
CIC, IOT = "CICIDS2017", "BoT-IoT"


def iot_record(**values):
    return ",".join(str(values.get(n, n[:1])) for n in exports.IOT_NAMES)


FILES = [
    (1, CIC, "a/b/one.csv", '﻿"Flow ID", " Flow   Duration",Total Fwd Packets, Label,label\r\n'
                            '"x, ""y""",1500000,3," DDoS ",no\r\n\r\n'
                            "x,NaN,Infinity,,no\r\n"
                            "x,1,2\r\n"
                            "x,1,2,3,4,5\r\n".encode()),
    (2, CIC, "two.csv", "\n \nlabel,FLOW DURATION\nWeb Attack – XSS,-1\n".encode("cp1252")),
    (3, IOT, "iot/three.csv", "\n".join([iot_record(dur=0.5, spkts=7, category="'DoS'"), iot_record(dur="1e999", spkts="0x1f", category=" ")]).encode()),
    (4, IOT, "iot/four.csv", b",'pkSeqID','category','dur','spkts'\n0,1,Theft,2.5,9\n"),
    (5, IOT, "iot/Data_Names.CSV", ",".join(exports.IOT_NAMES).encode()),
    (6, CIC, "header-only.csv", b"Label,Flow Duration\n"),
    (7, CIC, "blank.csv", b"\n\r\n"),
]


@pytest.fixture(scope="module")
def loaded(spark):
    flows, rejected = exports.load_exports(spark.createDataFrame(FILES, SCHEMA))
    return flows.cache(), rejected.cache()


def test_files_are_read_by_their_own_header_and_encoding(loaded):
    names = ["file_id", "line_number", "source_file", "label", "duration_seconds", "source_packets"]
    assert sorted(map(tuple, loaded[0].select(names).collect())) == [
        (1, 2, "one.csv", "DDoS", 1.5, 3.0),
        (1, 4, "one.csv", None, None, None),
        (1, 5, "one.csv", None, 1e-6, 2.0),
        (2, 4, "two.csv", "Web Attack \x96 XSS", -1e-6, None),
        (3, 1, "three.csv", "DoS", 0.5, 7.0),
        (3, 2, "three.csv", None, None, None),
        (4, 2, "four.csv", "Theft", 2.5, 9.0),
    ]


def test_records_longer_than_their_header_are_set_aside(loaded):
    assert [tuple(r) for r in loaded[1].collect()] == [(1, 6, CIC, "one.csv", "x,1,2,3,4,5")]


def test_the_table_has_the_union_of_all_columns(loaded):
    flows = loaded[0]
    assert {"flow id", "flow duration", "unnamed", "label_raw", *[n.lower() for n in exports.IOT_NAMES]} <= set(flows.columns)
    row = flows.filter("file_id = 1 AND line_number = 2").first()
    assert (row["flow id"], row["label_raw"], row["dur"]) == ('x, "y"', " DDoS ", None)


@pytest.mark.parametrize("content", [b"a,b\n1,2\n", b"Label,b\n", b"Label,b\n1,2,3\n"])
def test_a_source_without_labels_or_flows_is_an_error(spark, content):
    files = spark.createDataFrame([*FILES[:2], (9, "other", "x.csv", content)], SCHEMA)
    with pytest.raises(ValueError, match="other"):
        exports.load_exports(files)


def test_folders_of_files_can_be_read(spark, tmp_path):
    for _, source, path, content in FILES:
        target = tmp_path / source / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    files = exports.export_files(spark, str(tmp_path / IOT), IOT)
    assert exports.read_exports(files).groupBy("source_file").count().orderBy("source_file").collect() == [("four.csv", 1), ("three.csv", 2)]


def test_given_exports_match_a_plain_csv_reader(spark, small_dir):
    files = spark.read.parquet(os.path.join(small_dir, "flow_exports.parquet"))
    flows, rejected = exports.load_exports(files)
    good, bad = {}, set()

    def number(text, scale=1.0):
        try:
            value = float(text)
        except (TypeError, ValueError):
            return None
        return value / scale if math.isfinite(value) else None

    for file in files.collect():
        content = bytes(file["content"]).removeprefix(b"\xef\xbb\xbf")
        try:
            text = content.decode()
        except UnicodeDecodeError:
            text = content.decode("latin-1")
        records = [(n, next(csv.reader([line]))) for n, line in enumerate(text.replace("\r\n", "\n").split("\n"), 1) if line.strip()]
        if file["path"].lower().endswith("data_names.csv"):
            continue
        names = [" ".join(n.strip().strip("\"'").split()).lower() for n in records[0][1]]
        if file["source_dataset"] == IOT and len(names) == 46 and "pkseqid" not in names:
            names = [n.lower() for n in exports.IOT_NAMES]
        else:
            records = records[1:]
        for n, fields in records:
            if len(fields) > len(names):
                bad.add((file["file_id"], n))
                continue
            row = dict(zip(reversed(names), reversed(fields + [None] * (len(names) - len(fields)))))
            label = (row.get("label", row.get("category")) or "").strip().strip("\"'").strip()
            seconds = number(row["flow duration"], 1e6) if "flow duration" in row else number(row.get("dur"))
            good[file["file_id"], n] = label or None, seconds, number(row.get("total fwd packets", row.get("spkts")))
    assert {(r[0], r[1]): tuple(r)[2:] for r in flows.select(
        "file_id", "line_number", "label", "duration_seconds", "source_packets").collect()} == good
    assert {tuple(r) for r in rejected.select("file_id", F.col("line_number").cast("long")).collect()} == bad
