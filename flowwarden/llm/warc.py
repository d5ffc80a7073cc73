"""Web archives: writing pages as WARC records and reading them back safely.

Reading splits the archives at the record magic. A payload may hold the magic too, so each
candidate only claims where its successor starts, and pointer jumping from the start of the
file keeps the candidates that the chain of claims reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"    #: ends a header, and a record
SHORTEST = 100        #: bytes of the shortest payload that is stored once for all its copies
FILE_RECORDS = 50_000

_CANDIDATES = ("file string, place long, size long, header long, length long, fields map<string,string>, "
               "digest string, raw binary")


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per page to gzip-compressed archives in ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest key is stored
    as response and the others as revisits that name it. A null payload counts as empty.
    """
    rows = pages.select(F.col(key).alias("id"), F.coalesce(F.regexp_replace(url, r"[\r\n]+", " "), F.lit("")).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("payload"))
    digest, size = F.sha2("payload", 256), F.octet_length("payload")
    prints = rows.select("id", digest.alias("digest"), size.alias("size")).filter(F.col("size") >= SHORTEST)
    first = prints.groupBy("digest", "size").agg(F.min("id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    revisits = prints.join(first, ["digest", "size"]).filter("id > first").select("id", "first").distinct()
    rows = rows.withColumns({"digest": digest, "size": size}).join(revisits, "id", "left")
    kept = F.when(F.col("first").isNull(), F.col("payload")).otherwise("")
    lines = F.concat_ws("\r\n",
                        F.concat(F.lit(MAGIC + "WARC-Type: "), F.when(F.col("first").isNull(), "response").otherwise("revisit")),
                        F.format_string("WARC-Record-ID: <urn:page:%s>", F.col("id").cast("string")),
                        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
                        F.concat(F.lit("WARC-Target-URI: "), "url"),
                        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
                        F.concat(F.lit("WARC-Payload-Length: "), F.col("size").cast("string")),
                        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">")),
                        F.lit("Content-Type: text/html"),
                        F.concat(F.lit("Content-Length: "), F.octet_length(kept).cast("string")))
    (rows.select(F.concat(lines, F.lit(BREAK), kept).alias("value")).write.option("lineSep", BREAK)
     .option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def _candidates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What follows each magic: header fields, the claimed length, and a digest of a complete payload.

    Raw bytes are passed on only for records that do not end at the next magic, and for the
    lines that such a record may reach into.
    """
    brk = BREAK.encode()
    file, place, missing = None, 0, 0
    for frame in frames:
        out = []
        for name, line in zip(frame["file"], frame["value"]):
            if name != file:
                file, place, missing = name, 0, 0
            header, found, body = line.partition(brk)
            fields = dict(f.split(": ", 1) for f in header.decode("utf-8", "replace").split("\r\n") if ": " in f)
            claimed = fields.get("Content-Length", "")
            length = int(claimed) if found and claimed.isascii() and claimed.isdigit() and place else -1
            complete = length >= 0 and len(body) == length + len(brk)
            digest = sha256(body[:length]).hexdigest() if complete else None
            inside = missing > 0
            missing = max(missing - len(line) - len(MAGIC), length + len(brk) - len(body), 0)
            out.append((name, place, len(line), len(header), length, fields if length >= 0 else None, digest,
                        None if complete and not inside else line))
            place += 1
        yield pd.DataFrame(out, columns=["file", "place", "size", "header", "length", "fields", "digest", "raw"])


def reachable(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Places of the candidates on the chain from the first one, by pointer jumping."""
    count = len(offsets)
    jump = np.searchsorted(offsets, successors)
    exact = (jump < count) & (offsets[np.minimum(jump, count - 1)] == successors)
    jump = np.append(np.where(exact, jump, count), count)
    on_chain = np.zeros(count + 1, bool)
    on_chain[0] = True
    for _ in range(max(count, 1).bit_length()):
        on_chain[jump[on_chain]] = True
        jump = jump[jump]
    return np.flatnonzero(on_chain[:count])


def _records(frame: pd.DataFrame) -> pd.DataFrame:
    """The records of one file, from its candidates."""
    frame = frame.sort_values("place", ignore_index=True)
    sizes = frame["size"].to_numpy()
    offsets = np.concatenate([sizes[:1], sizes[:1] + np.cumsum(sizes[1:] + len(MAGIC))])[:-1]
    frame = frame.iloc[1:].reset_index(drop=True)  # before the first magic stands nothing of use
    if not len(frame):
        return pd.DataFrame({"file": [], "offset": [], "fields": [], "payload_bytes": [], "digest": [], "payload": []})
    length, header = frame["length"].to_numpy(), frame["header"].to_numpy()
    successors = np.where(length < 0, -1, offsets + len(MAGIC) + header + length + 2 * len(BREAK))
    kept = reachable(offsets, successors)
    kept = kept[length[kept] >= 0]
    digests, payloads = [], []
    for at in kept:
        payload, digest = None, frame["digest"][at]
        if digest is None:  # the payload holds the magic: join what was split
            until = int(np.searchsorted(offsets, successors[at]))
            start = header[at] + len(BREAK)
            payload = MAGIC.encode().join(frame["raw"][at:until])[start:start + length[at]]
            digest = sha256(payload).hexdigest()
        digests.append(digest)
        payloads.append(payload)
    return pd.DataFrame({"file": frame["file"].iloc[kept], "offset": offsets[kept], "fields": frame["fields"].iloc[kept],
                         "payload_bytes": length[kept], "digest": digests, "payload": payloads})


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``.

    Columns: ``record_id``, ``record_type``, ``url``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` (SHA-256, hex). A revisit has the figures of the payload it refers to.
    A damaged record ends its file's chain; an archive without records gives no rows.
    """
    lines = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
    found = lines.mapInPandas(_candidates, _CANDIDATES).groupBy("file").applyInPandas(
        _records, "file string, offset long, fields map<string,string>, payload_bytes long, digest string, payload binary")
    revisit = F.col("fields")["WARC-Type"] == "revisit"
    name = lambda field: F.regexp_extract(F.col("fields")[field], r"^<urn:page:(.*)>$", 1)
    return found.select(
        name("WARC-Record-ID").alias("record_id"), F.col("fields")["WARC-Type"].alias("record_type"),
        F.col("fields")["WARC-Target-URI"].alias("url"), name("WARC-Refers-To").alias("refers_to"),
        F.when(revisit, F.col("fields")["WARC-Payload-Length"].cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.replace(F.col("fields")["WARC-Payload-Digest"], F.lit("sha256:"), F.lit("")))
        .otherwise(F.col("digest")).alias("payload_digest"))
