"""Connected components of a large graph, on Spark and within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.session import checkpoint


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the components of ``a[i]`` and ``b[i]``; a label is its component's smallest place."""
    a, b = labels[a], labels[b]
    while len(a := a[apart := a != b]):
        b = b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, shorter := labels[labels]):
            labels = shorter
        a, b = labels[a], labels[b]
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: ``node``, ``component``.

    ``links`` has long columns ``a`` and ``b``. Large-star and small-star steps alternate until
    nothing changes: each hangs a node's neighbours under the smallest of them, so every
    component ends as a star around its smallest node. Nothing is collected; every round is
    checkpointed in the shared folder.
    """
    def star(edges: DataFrame, large: bool) -> DataFrame:
        # edges point from the larger node u to the smaller node v
        both = edges.select(F.col("u").alias("x"), F.col("v").alias("y"))
        if large:
            both = both.union(edges.select("v", "u"))
        least = both.groupBy("x").agg(F.min("y").alias("m")).withColumn("m", F.least("m", "x"))
        hung = both.join(least, "x")
        if large:
            hung = hung.filter("y > x").select(F.col("y").alias("u"), F.col("m").alias("v"))
        else:
            hung = hung.select(F.col("y").alias("u"), F.col("m").alias("v")).union(least.select("x", "m"))
        return hung.filter("u <> v").distinct()

    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct()
    edges = checkpoint(edges)
    state = None
    while True:
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
        edges = checkpoint(star(star(edges, large=True), large=False))
