"""Raw flow exports: CSV files with encodings, headers and column sets of their own, read into one table.

Every file is described by its first record, so files of different releases can lie side by side.
Their columns are matched by name, and records that don't fit their header are set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.text import collapse_ws, finite, plain_number, strip_quotes, strip_ws, tidy_text
from flowwarden.session import fresh_dir

IOT_SOURCE = "BoT-IoT"
#: columns of IoT-testbed files that come without a header
IOT_NAMES = (
    "pkSeqID", "stime", "flgs", "flgs_number", "proto", "proto_number", "saddr", "sport", "daddr", "dport", "pkts",
    "bytes", "state", "state_number", "ltime", "seq", "dur", "mean", "stddev", "sum", "min", "max", "spkts", "dpkts",
    "sbytes", "dbytes", "rate", "srate", "drate", "TnBPSrcIP", "TnBPDstIP", "TnP_PSrcIP", "TnP_PDstIP",
    "TnP_PerProto", "TnP_Per_Dport", "AR_P_Proto_P_SrcIP", "AR_P_Proto_P_DstIP", "N_IN_Conn_P_DstIP",
    "N_IN_Conn_P_SrcIP", "AR_P_Proto_P_Sport", "AR_P_Proto_P_Dport", "Pkts_P_State_P_Protocol_P_DestIP",
    "Pkts_P_State_P_Protocol_P_SrcIP", "attack", "category", "subcategory",
)
#: names by which a file without any of them is known to start with a flow
IOT_MARKS = ("pkseqid", "category", "subcategory")
NAME_LISTS = "data_names.csv"  #: files that list column names and hold no flows

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'


def export_files(spark: SparkSession, folder: str, source_dataset: str) -> DataFrame:
    """The CSV files below ``folder``, one row each, as :func:`read_exports` takes them (2 GB a file at most)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.[cC][sS][vV]")
             .load(folder))
    return files.select(F.xxhash64("path").alias("file_id"), F.lit(source_dataset).alias("source_dataset"), "path", "content")


def csv_fields(record: Column) -> Column:
    """Fields of one CSV record; double quotes may enclose a field, and two of them stand for one inside it."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_QUOTED}[^,]*+|[^,]*+)"), 1)
    plain = lambda field: F.replace(F.regexp_replace(field, r'^"([^"]*+(?:""[^"]*+)*+)"', "$1"), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda field: F.when(field.startswith('"'), plain(field)).otherwise(field))


def decoded(content: Column) -> Column:
    """Text of a file: UTF-8 where the bytes are valid, else Latin-1, without a byte-order mark."""
    marked = F.substring(content, 1, 3) == F.lit(b"\xef\xbb\xbf")
    body = F.when(marked, F.expr("substring(content, 4)")).otherwise(content)
    return F.when(F.is_valid_utf8(body.cast("string")), body.cast("string")).otherwise(F.decode(body, "ISO-8859-1"))


def _described(files: DataFrame) -> DataFrame:
    """Files with their text, tidy lower-case column names, and the line from which flows follow."""
    name = F.substring_index("path", "/", -1)
    texts = files.filter(F.lower(name) != NAME_LISTS).select(
        "file_id", "source_dataset", name.alias("source_file"), decoded(F.col("content")).alias("text"))
    first = F.regexp_extract("text", r"[^\r\n]*[^\s][^\r\n]*", 0)
    tidy = F.transform(csv_fields(first), lambda n: F.lower(collapse_ws(strip_quotes(strip_ws(n)))))
    named = texts.withColumn("names", tidy).filter(F.col("text").rlike(r"\S"))
    bare = ((F.col("source_dataset") == IOT_SOURCE) & (F.size("names") == len(IOT_NAMES))
            & ~F.arrays_overlap("names", F.array(*map(F.lit, IOT_MARKS))))
    blank = F.regexp_count(F.regexp_extract("text", r"^(?:[^\S\n]*+\n)*+", 0), F.lit("\n"))
    return (named.withColumn("from_line", blank + F.when(bare, 1).otherwise(2))
            .withColumn("names", F.when(bare, F.array(*[F.lit(n.lower()) for n in IOT_NAMES])).otherwise(F.col("names"))))


def read_exports(files: DataFrame) -> DataFrame:
    """One row per record of all files, with the union of their columns by name.

    ``files`` has ``file_id``, ``source_dataset``, ``path`` and ``content``. Added are ``source_file``,
    ``line_number`` (from 1), the tidy ``label``, ``duration_seconds``, ``source_packets`` and
    ``malformed``: true for records longer than their header, whose whole text is in ``record`` and whose
    columns are null. Shorter records have nulls at their end. Columns are named in lower case; the first
    of equal names counts, a nameless one is ``unnamed``, and one named like an added column ends in
    ``_raw``. A source without a label column is an error.
    """
    described = _described(files)
    layouts = described.select("source_dataset", "names").distinct().collect()
    for source in sorted({r["source_dataset"] for r in layouts}):
        if not any({"label", "category"} & set(r["names"]) for r in layouts if r["source_dataset"] == source):
            raise ValueError(f"no file of {source} has a label column")
    union = sorted({n for r in layouts for n in r["names"]})
    place = lambda name: F.array_position("names", name)
    first_of = lambda a, b: F.when(place(a) > 0, place(a)).otherwise(place(b))
    lines = described.select(
        "file_id", "source_dataset", "source_file", "from_line", F.size("names").alias("width"),
        F.array(*map(place, union)).alias("places"), first_of("label", "category").alias("label_place"),
        place("flow duration").alias("micros_place"), place("dur").alias("seconds_place"),
        first_of("total fwd packets", "spkts").alias("packets_place"),
        F.posexplode(F.split("text", "\r?\n")).alias("line", "record"))
    parsed = (lines.withColumn("line_number", F.col("line").cast("long") + 1)
              .filter((F.col("line_number") >= F.col("from_line")) & F.col("record").rlike(r"\S"))
              .withColumn("fields", csv_fields(F.col("record"))).withColumn("malformed", F.size("fields") > F.col("width"))
              .withColumn("fields", F.when(~F.col("malformed"), F.col("fields"))))
    field = lambda at: F.get("fields", F.col(at).cast("int") - 1)
    number = lambda at: finite(plain_number(field(at)))
    added = {
        "file_id": F.col("file_id"), "line_number": F.col("line_number"), "source_dataset": F.col("source_dataset"),
        "source_file": F.col("source_file"), "label": tidy_text(field("label_place")),
        "duration_seconds": F.when(F.col("micros_place") > 0, number("micros_place") / 1e6).otherwise(number("seconds_place")),
        "source_packets": number("packets_place"), "malformed": F.col("malformed"),
        "record": F.when(F.col("malformed"), F.col("record")),
    }
    columns = {n: F.get("fields", F.get("places", F.lit(k)).cast("int") - 1) for k, n in enumerate(union)}
    return parsed.select(*[c.alias(n) for n, c in added.items()], *[
        c.alias(f"{n}_raw" if n in added else n or "unnamed") for n, c in columns.items()])


def load_exports(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write all records as one table in the shared folder; returns its flows and the records set aside.

    A source of which no flow remains is an error.
    """
    spark = files.sparkSession
    path = fresh_dir(spark, "flow_exports")
    read_exports(files).write.partitionBy("malformed").parquet(path)
    table = spark.read.parquet(path)
    flows, rejected = table.filter("malformed = 'false'").drop("malformed", "record"), table.filter("malformed = 'true'")
    sources = {r[0] for r in files.select("source_dataset").distinct().collect()}
    if empty := sources - {r[0] for r in flows.select("source_dataset").distinct().collect()}:
        raise ValueError(f"no flows in the files of {', '.join(sorted(empty))}")
    return flows, rejected.select("file_id", "line_number", "source_dataset", "source_file", "record")
