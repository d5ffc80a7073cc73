"""SimHash near-duplicates: fingerprints linked through BK-trees.

A fingerprint has 64 bits; two of them link when at most ``radius`` bits differ. Links are
sought among fingerprints that agree on some of their blocks of bits: with more blocks than
may differ, any two linked fingerprints agree on at least ``blocks - radius`` of them. Each
such shard is a BK-tree, whose children are keyed by their Hamming distance to the parent,
so a search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.components import connected_components, merge_labels
from flowwarden.llm.text import words
from flowwarden.session import checkpoint

BITS = 64
PIECE = 1 << 16     #: shingles hashed at once
FRONTIER = 1 << 20  #: query and node pairs compared at once
SHARD = 50_000      #: fingerprints of one tree; larger shards are split into trees of this size


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """SimHash of the word shingles of a text (A-Z lower-cased), repeats included; 0 without words."""
    parts = [w.lower() for w in words(text)]
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(w) + 1 for w in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends.tolist()[min(shingle, len(parts)) - 1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(ends), PIECE):
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[at:at + PIECE], ends[at:at + PIECE])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view("<u8")[0])


class BKForest:
    """BK-trees over fingerprints, one for each value of ``shard``.

    All trees grow together: in each pass every waiting fingerprint moves down one edge, and
    the first to arrive at a free edge becomes the node there.
    """

    def __init__(self, fingerprints: np.ndarray, shards: np.ndarray):
        self.values = fingerprints
        size = len(fingerprints)
        self.shards, self.roots = np.unique(shards, return_index=True)
        node = self.roots[np.searchsorted(self.shards, shards)]
        waiting = np.flatnonzero(node != np.arange(size))
        keys, children = [], []
        while len(waiting):
            edge = node[waiting] * (BITS + 1) + np.bitwise_count(fingerprints[node[waiting]] ^ fingerprints[waiting])
            new, first, back = np.unique(edge, return_index=True, return_inverse=True)
            keys.append(new)
            children.append(waiting[first])
            node[waiting] = waiting[first][back]
            waiting = waiting[node[waiting] != waiting]
        self.keys = np.concatenate([*keys, np.empty(0, np.int64)])
        order = np.argsort(self.keys)
        self.keys, self.children = self.keys[order], np.concatenate([*children, np.empty(0, np.int64)])[order]

    def search(self, fingerprints: np.ndarray, shards: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, node) within ``radius``, in parts; each query searches its own shard's tree."""
        place = np.minimum(np.searchsorted(self.shards, shards), max(len(self.shards) - 1, 0))
        queries = np.flatnonzero(self.shards[place] == shards) if len(self.shards) else np.empty(0, np.int64)
        stack = [(queries, self.roots[place[queries]])] if len(queries) else []
        while stack:
            query, node = stack.pop()
            if len(query) > FRONTIER:
                stack += [(query[at:at + FRONTIER], node[at:at + FRONTIER]) for at in range(0, len(query), FRONTIER)]
                continue
            distance = np.bitwise_count(fingerprints[query] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            low = np.searchsorted(self.keys, node * (BITS + 1) + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.keys, node * (BITS + 1) + np.minimum(distance + radius, BITS), side="right")
            count = high - low
            if total := int(count.sum()):
                edge = np.arange(total) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
                stack.append((np.repeat(query, count), self.children[edge]))


def _shard_keys(radius: int, agree: int) -> list[int]:
    """Masks of the bits on which a shard's fingerprints agree."""
    blocks = radius + agree
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, agree)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def link_fingerprints(nodes: DataFrame, radius: int, agree: int = 2, shard: int = SHARD) -> DataFrame:
    """Links that connect all fingerprints within ``radius`` of one another: ``a`` and ``b``.

    ``nodes`` has distinct ``fingerprint`` values (long) with the ``node`` that stands for each.
    A shard's links are reduced to one per fingerprint, to the smallest node of its part.
    """
    masks = F.array(*[F.struct(F.lit(k).alias("k"), (F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))).alias("bits"))
                      for k, mask in enumerate(_shard_keys(radius, agree))])
    keyed = nodes.select("fingerprint", "node", F.explode(masks).alias("key")).select("fingerprint", "node", F.xxhash64("key.k", "key.bits").alias("key"))
    # shards above the size of one tree are cut into tiles, and every pair of tiles is searched
    large = keyed.groupBy("key").count().filter(F.col("count") > shard).select(
        "key", F.ceil(F.col("count") / shard).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    tiled = (keyed.join(large, "key", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1))).withColumn("tile", tile)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("fingerprint", "node", F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other")).alias("key")))

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(frames)
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        alone = ~rows["key"].duplicated(keep=False)
        rows = rows[~alone]
        values, keys = rows["fingerprint"].to_numpy().view(np.uint64), rows["key"].to_numpy()
        forest, labels = BKForest(values, keys), np.arange(len(values))
        for query, node in forest.search(values, keys, radius):
            labels = merge_labels(labels, query, node)
        nodes = rows["node"].to_numpy()
        smallest = nodes.copy()
        np.minimum.at(smallest, labels, nodes)
        linked = smallest[labels] != nodes
        yield pd.DataFrame({"a": nodes[linked], "b": smallest[labels][linked]})

    return tiled.repartition("key").mapInPandas(link, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 4,
                    radius: int = 4) -> DataFrame:
    """One row per document: its key, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and the component
    is the smallest key reachable over links. Null and empty texts have fingerprint zero, which
    links like any other. Rows without a key get the component of their fingerprint but cannot
    name one. Repeated rows are kept and other columns are ignored.
    """
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def prints(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = np.array([fingerprint(t, shingle) for t in frame["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "fingerprint": values.view(np.int64)})

    printed = checkpoint(rows.mapInPandas(prints, "doc_id long, fingerprint long"))
    nodes = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).filter("node IS NOT NULL")
    labels = connected_components(link_fingerprints(nodes, radius))
    labelled = nodes.join(labels, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return printed.join(labelled, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
