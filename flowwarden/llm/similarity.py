"""Exact top-k search by inner product, pruned by vector lengths.

A task goes through its candidates by descending length, so the first ones give high scores and
later ones can be ruled out together: no product exceeds the product of the lengths. After an
SVD rotation the first dimensions hold most of each vector, and a product of those plus the
product of the remaining lengths (Cauchy-Schwarz) rules out most of the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.llm.text import bounded_sample
from flowwarden.session import checkpoint

PART = 65_536     #: candidates, and queries, of one task
LEAST_PARTS = 16  #: tasks that small tables are dealt to
STRIDE = 4_096    #: candidates compared at once
QUERIES = 1_024   #: queries compared at once
SEEDS = 2_048     #: longest vectors, which give every query its first threshold
LEADING = 0.25    #: share of the rotated dimensions that the partial products cover
EXACT = 2.0 ** 52  #: whole numbers below it are exact as doubles


def scaled_vectors(rows: DataFrame, scale: int, vector: str, key: str) -> DataFrame:
    """``vec_id`` and ``v``: every component times ``scale``, rounded down.

    Left out are vectors that are null, hold a null or non-finite component, or whose length
    is not the most common one.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = rows.filter(F.col(vector).isNotNull() & ~bad & (F.size(vector) > 0))
    size = kept.agg(F.mode(F.size(vector), deterministic=True)).first()[0]
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return kept.filter(F.size(vector) == (size or 0)).select(F.col(key).alias("vec_id"), whole.alias("v"))


def rotation(vectors: DataFrame, sample: int = 20_000) -> np.ndarray:
    """Orthonormal rotation that puts the directions of most weight first, from a bounded sample."""
    def gram(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for frame in frames:
            if len(frame):
                v = np.stack(frame["v"].to_numpy())
                total = total + v.T @ v
        if np.ndim(total):
            yield pd.DataFrame({"gram": [total.tobytes()]})

    parts = [np.frombuffer(r["gram"]) for r in
             bounded_sample(vectors, "vec_id", sample).repartition(8).mapInPandas(gram, "gram binary").collect()]
    if not parts:
        return np.eye(1)
    size = int(np.sqrt(len(parts[0])))
    return np.linalg.svd(np.sum(parts, axis=0).reshape(size, size))[0]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if most < EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best_of(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` highest scores, ties to the smaller id, in query order."""
    order = np.lexsort((ids, -scores, query))
    query = query[order]
    first = np.concatenate([[True], query[1:] != query[:-1]]) if len(query) else np.empty(0, bool)
    rank = np.arange(len(query)) - np.maximum.accumulate(np.where(first, np.arange(len(query)), 0))
    return order[rank < k]


class Part:
    """Candidates of one task, by descending length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray):
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths, self.turn = ids[order], vectors[order], lengths[order], turn
        self.leading = max(1, int(len(turn) * LEADING))
        self.head = self.vectors @ turn[:, :self.leading]
        self.tail = np.sqrt(np.maximum(self.lengths ** 2 - (self.head ** 2).sum(axis=1), 0))

    def search(self, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int):
        """(query place, candidate id, score) of each query's best candidates that reach its threshold."""
        lengths = np.linalg.norm(vectors, axis=1)
        head = vectors @ self.turn[:, :self.leading]
        tail = np.sqrt(np.maximum(lengths ** 2 - (head ** 2).sum(axis=1), 0))
        least = least.astype(float)
        query, found, scores = np.empty(0, np.int64), np.empty(0, self.ids.dtype), np.empty(0, np.int64)
        for at in range(0, len(self.ids), STRIDE):
            slack = 1e-9 * lengths * self.lengths[at] + 1e-6
            alive = np.flatnonzero(lengths * self.lengths[at] + slack >= least)
            if not len(alive):
                break
            part = slice(at, at + STRIDE)
            bound = head[alive] @ self.head[part].T + tail[alive, None] * self.tail[part]
            near = np.flatnonzero((bound + slack[alive, None] >= least[alive, None]).any(axis=0)) + at
            exact = products(vectors[alive], self.vectors[near])
            q, c = np.nonzero((exact >= least[alive, None]) & (ids[alive, None] != self.ids[near]))
            query = np.concatenate([query, alive[q]])
            found = np.concatenate([found, self.ids[near][c]])
            scores = np.concatenate([scores, exact[q, c]])
            kept = best_of(query, found, scores, k)
            query, found, scores = query[kept], found[kept], scores[kept]
            count = np.bincount(query, minlength=len(ids))
            lowest = np.full(len(ids), np.inf)
            np.minimum.at(lowest, query, scores)
            least = np.where(count >= k, np.maximum(least, lowest), least)
        return query, found, scores


def top_products(rows: DataFrame, queries: Column, k: int = 20, scale: int = 64, vector: str = "embedding",
                 key: str = "vec_id") -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` is a condition on ``vec_id`` that picks the query rows; candidates are all rows but the
    query's own. Components are scaled and rounded down, so scores are exact whole numbers; ties go to
    the smaller id. Vectors that ``scaled_vectors`` leaves out take no part; a table without others
    gives no rows.
    """
    vectors = checkpoint(scaled_vectors(rows, scale, vector, key))
    turn = rotation(vectors)
    length = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    seeds = vectors.orderBy(length.desc(), "vec_id").limit(SEEDS).toPandas()
    seed_ids = seeds["vec_id"].to_numpy(np.int64)
    seed_vectors = np.stack(seeds["v"].to_numpy()) if len(seeds) else np.empty((0, 1))
    lowest = np.iinfo(np.int64).min

    def start(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query's first threshold: its k-th best score among the longest vectors."""
        for frame in frames:
            if len(frame):
                scores = products(np.stack(frame["v"].to_numpy()), seed_vectors)
                scores[frame["vec_id"].to_numpy()[:, None] == seed_ids] = lowest
                least = np.partition(scores, -k, axis=1)[:, -k] if len(seed_ids) >= k else lowest
                yield frame.assign(least=least)

    asked = vectors.filter(queries)
    groups = max(1, -(-asked.count() // PART))
    parts = max(LEAST_PARTS, -(-vectors.count() // PART))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    of = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    candidates = vectors.withColumn("part", of(parts)).withColumn("group", every(groups))
    asked = (asked.mapInPandas(start, "vec_id long, v array<double>, least long")
             .withColumn("group", of(groups)).withColumn("part", every(parts)))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(queries):
            part = Part(candidates["vec_id"].to_numpy(), np.stack(candidates["v"].to_numpy()), turn)
            for at in range(0, len(queries), QUERIES):
                own = queries.iloc[at:at + QUERIES]
                names = own["vec_id"].to_numpy()
                query, found, scores = part.search(names, np.stack(own["v"].to_numpy()), own["least"].to_numpy(), k)
                out.append(pd.DataFrame({"query_id": names[query], "vec_id": found, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = asked.groupBy("part", "group").cogroup(candidates.groupBy("part", "group")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
