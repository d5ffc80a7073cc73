"""Exchanges of packed arrays: one row for each task, bucket and kind instead of millions of small ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

TOGETHER = 4_000_000   #: characters handled at once


def portions(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Parts of a batch of about ``TOGETHER`` characters."""
    sizes = frame["text"].str.len().fillna(0).to_numpy()
    for _, part in frame.groupby(np.cumsum(sizes) // TOGETHER, sort=False):
        yield part


def by_bucket(buckets: np.ndarray, kind: int, *columns: np.ndarray) -> pd.DataFrame:
    """One row per bucket with its entries of each column as bytes."""
    order = np.argsort(buckets, kind="stable")
    found, first = np.unique(buckets[order], return_index=True)
    edges = [*first.tolist(), len(order)]
    data = [[c[order[a:b]].tobytes() for a, b in zip(edges, edges[1:])] for c in columns]
    return pd.DataFrame({"bucket": found.astype(np.int32), "kind": kind,
                         **{f"c{k}": data[k] if k < len(data) else None for k in range(4)}})


PACKED = "bucket int, kind int, c0 binary, c1 binary, c2 binary, c3 binary"


def column(frame: pd.DataFrame, name: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(frame[name]), dtype)


def by_owner(frames: Iterator[pd.DataFrame], owner: str, types: dict[str, type]) -> Iterator[pd.DataFrame]:
    """One row per owner (``c0`` of packed rows) with its entries of the other columns, named and typed."""
    rows = pd.concat([pd.DataFrame(columns=["c0", "c1", "c2"]), *frames])
    ids = column(rows, "c0", np.int64)
    order = np.argsort(ids, kind="stable")
    own, first = np.unique(ids[order], return_index=True)
    edges = [*first.tolist(), len(order)]
    data = {name: column(rows, f"c{k}", kind)[order] for k, (name, kind) in enumerate(types.items(), 1)}
    yield pd.DataFrame({owner: own} | {n: [v[a:b].tobytes() for a, b in zip(edges, edges[1:])] for n, v in data.items()})


def bucket_count(spark: SparkSession) -> int:
    """Several buckets for each shuffle partition, so that partitions come out even."""
    return 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
