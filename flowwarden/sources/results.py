"""Result tables as CSV files for other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A quote inside a field is doubled, every text is quoted, and times keep their microseconds.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "quoteAll": "true", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_csv(table: DataFrame, folder: str, part: str = "run") -> None:
    """Write one subfolder ``part=<value>`` per value of the column ``part``; lists, maps and structs become JSON text.

    Every file starts with the column names. A table without rows leaves no file.
    """
    nested = ("array", "map", "struct")
    flat = [F.to_json(F.col(f"`{c}`"), {"ignoreNullFields": "false"}).alias(c) if kind.startswith(nested) else F.col(f"`{c}`")
            for c, kind in table.dtypes]
    table.select(*flat).write.partitionBy(part).options(**CSV_OPTIONS).csv(folder)


def read_csv(spark, folder: str, columns: str) -> DataFrame:
    """Rows of :func:`write_csv`, with the column types given as a schema text (the ``part`` column included)."""
    return spark.read.schema(columns).options(**CSV_OPTIONS, multiLine="true").csv(folder)


def write_markdown(table: DataFrame, folder: str, order: str, part: str = "run") -> None:
    """Write a small table as Markdown, one file per value of ``part``, rows by ``order``."""
    names = [c for c in table.columns if c != part]
    line = lambda cells: F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |"))
    cell = lambda c: F.regexp_replace(F.regexp_replace(F.coalesce(F.col(c).cast("string"), F.lit("")), r"\|", r"\\|"), r"[\r\n]+", " ")
    rows = table.select(part, F.col(order).cast("long").alias("place"), line([cell(c) for c in names]).alias("value"))
    head = table.select(part).distinct().select(part, F.explode(F.array(
        F.struct(F.lit(-1).cast("long").alias("place"), line([F.lit(c) for c in names]).alias("value")),
        F.struct(F.lit(0).cast("long").alias("place"), line([F.lit("---") for _ in names]).alias("value")))).alias("h")).select(part, "h.*")
    (head.unionByName(rows).repartition(part).sortWithinPartitions(part, "place").select(part, "value")
     .write.partitionBy(part).text(folder))
