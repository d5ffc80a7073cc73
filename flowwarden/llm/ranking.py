"""Ranked lexical search: the best documents for each query by weighted term counts.

Each task indexes its own documents. A term's posting list carries the score that the term adds
to each document, and a sparse table finds the highest of them in any range of the list. A query
searches intervals of documents, best bound first: the sum of the terms' range maxima bounds
every document inside. An interval splits at the document with the highest single addend; that
one is scored in full, and the two sides get bounds of their own. The search ends when no bound
reaches the query's k-th best score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.llm.exchange import portions
from flowwarden.session import checkpoint

BLOCK = 2_000_000     #: characters of queries that one pass over the documents answers
POSTINGS = 1_000_000  #: postings of one index
WIDE = 256            #: intervals split at once
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(_LETTERS).split() if isinstance(text, str) else []


class ImpactIndex:
    """Posting lists, one after another, with range maxima of what each posting adds to a score."""

    def __init__(self, lists: np.ndarray, documents: np.ndarray, impacts: np.ndarray, size: int, count: int):
        order = np.argsort(lists * size + documents)
        self.size, self.documents, self.impacts = size, documents[order], impacts[order]
        self.keys = (lists * size + documents)[order]
        self.edges = np.searchsorted(self.keys, np.arange(count + 1) * size)
        levels = max(1, int(np.diff(self.edges).max(initial=1)).bit_length())
        self.peaks = np.zeros((levels, len(order)), np.int32)  # place of the maximum of 2**level postings
        self.peaks[0] = np.arange(len(order))
        for level in range(1, levels):
            half = 1 << (level - 1)
            left, right = self.peaks[level - 1, :-half], self.peaks[level - 1, half:]
            self.peaks[level, :-half] = np.where(self.impacts[right] > self.impacts[left], right, left)

    def peak(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and value of the highest posting of each range; empty ranges have the value 0."""
        some = high > low
        level = np.frexp(np.maximum(high - low, 1))[1] - 1
        left = self.peaks[level, np.where(some, low, 0)]
        right = self.peaks[level, np.where(some, high - (1 << level), 0)]
        a, b = self.impacts[left], self.impacts[right]
        return np.where(b > a, right, left), np.maximum(a, b) * some

    def search(self, lists: np.ndarray, repeats: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores among which are the ``k`` best of at least ``least`` (1 or more), ties included."""
        lists, repeats = lists[:, None], repeats[:, None]
        low, high = self.edges[lists], self.edges[lists + 1]
        bounds = (self.peak(low, high)[1] * repeats).sum(axis=0)
        found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        while len(bounds):
            best = np.argpartition(-bounds, WIDE)[:WIDE] if len(bounds) > WIDE else np.arange(len(bounds))
            rest = np.ones(len(bounds), bool)
            rest[best] = False
            a, b = low[:, best], high[:, best]
            places, values = self.peak(a, b)
            strongest = (values * repeats).argmax(axis=0)
            split = self.documents[places[strongest, np.arange(len(best))]]
            middle = np.searchsorted(self.keys, lists * self.size + split)
            inside = middle < b
            inside &= self.documents[np.where(inside, middle, 0)] == split
            found = np.concatenate([found, split])
            scores = np.concatenate([scores, (self.impacts[np.where(inside, middle, 0)] * inside * repeats).sum(axis=0)])
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            found, scores = found[scores >= least], scores[scores >= least]
            low = np.concatenate([low[:, rest], a, middle + inside], axis=1)
            high = np.concatenate([high[:, rest], middle, b], axis=1)
            new = (self.peak(low[:, rest.sum():], high[:, rest.sum():])[1] * repeats).sum(axis=0)
            bounds = np.concatenate([bounds[rest], new])
            open_ = bounds >= least
            low, high, bounds = low[:, open_], high[:, open_], bounds[open_]
        return found, scores


def _counted(part: pd.DataFrame, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, ...]:
    """Number of terms of each document, and postings: list, document (by number) and occurrences."""
    lengths, numbers = np.zeros(len(part), np.int64), []
    for k, text in enumerate(part["text"]):
        own = terms(text)
        lengths[k] = len(own)
        numbers.append(np.array([n for n in map(vocabulary.get, own) if n is not None], np.int64))
    owner = np.repeat(np.arange(len(part)), [len(n) for n in numbers])
    keys, times = np.unique(np.concatenate([*numbers, np.empty(0, np.int64)]) * len(part) + owner, return_counts=True)
    return lengths, keys // max(len(part), 1), keys % max(len(part), 1), times


def _rank_block(rows: DataFrame, block: dict[int, Counter], k: int) -> DataFrame:
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*block.values())))}

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holders, documents, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for frame in frames:
            for part in portions(frame):
                lengths, lists, _, _ = _counted(part, vocabulary)
                holders += np.bincount(lists, minlength=len(vocabulary))
                documents, total = documents + int((lengths > 0).sum()), total + int(lengths.sum())
        yield pd.DataFrame({"list": np.arange(-2, len(vocabulary)), "total": [documents, total, *holders]})

    totals = dict(rows.mapInPandas(count, "list long, total long").groupBy("list").agg(F.sum("total")).collect())
    documents, length = totals.get(-2, 0), totals.get(-1, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * totals.get(n, 0) + 1)))
                        for n in range(len(vocabulary))], np.int64)
    queries = {item: (np.array([vocabulary[t] for t in own], np.int64), np.array([*own.values()], np.int64))
               for item, own in block.items() if own}

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nothing = np.empty(0, np.int64)
        best = dict.fromkeys(queries, (nothing, nothing))

        def answer(held: list[tuple[np.ndarray, ...]]) -> None:
            """Search some portions as one index."""
            sizes = np.cumsum([0, *(len(ids) for ids, *_ in held)])
            ids, lists, _, impacts = (np.concatenate(c) for c in zip(*held))
            places = np.concatenate([own + first for (_, _, own, _), first in zip(held, sizes)])
            index = ImpactIndex(lists, places, impacts, len(ids), len(vocabulary))
            for item, (own, repeats) in queries.items():
                names, scores = best[item]
                found, new = index.search(own, repeats, k, int(scores[-1]) if len(scores) == k else 1)
                names, scores = np.concatenate([names, ids[found]]), np.concatenate([scores, new])
                order = np.lexsort((names, -scores))[:k]
                best[item] = names[order], scores[order]

        held, waiting = [], 0
        for frame in frames:
            for part in portions(frame[frame["doc_id"].notna()]):
                lengths, lists, places, times = _counted(part, vocabulary)
                damping = 75 + 25 * lengths * documents // max(length, 1)
                impacts = weights[lists] * (1_000_000_000 * times // (1000 * times + 12 * damping[places]))
                if len(lists):
                    held.append((part["doc_id"].to_numpy(np.int64), lists, places, impacts))
                    waiting += len(lists)
                if waiting >= POSTINGS:
                    answer(held)
                    held, waiting = [], 0
        if held:
            answer(held)
        for item, (names, scores) in best.items():
            yield pd.DataFrame({"item_id": item, "doc_id": names, "score": scores})

    return rows.mapInPandas(search, "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 20, text: str = "text", key: str = "doc_id",
                   query_key: str = "item_id") -> DataFrame:
    """Each query's ``k`` best documents with a score above 0: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term adds its weight, which falls with the number of documents that hold it, times a share that
    rises with its occurrences in the document and falls with the document's length. All scores are whole
    numbers; equal ones rank by the smaller key. Queries are taken in blocks of bounded size, each one
    pass over the documents. Null and empty texts match nothing. Documents without a key count in the
    statistics but are not ranked, and rows that repeat a key rank one by one. Query rows of the same
    key and text count once, other texts of the key add their terms, and rows without a key are left
    out. Other columns are ignored.
    """
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    asked = (queries.filter(F.col(query_key).isNotNull() & F.col(text).isNotNull()).groupBy(F.col(query_key).cast("long"))
             .agg(F.array_join(F.array_sort(F.collect_set(text)), "\n")))
    found, block, size = [], {}, 0
    for item, words in asked.toLocalIterator():
        if size and size + len(words) > BLOCK:
            found.append(checkpoint(_rank_block(rows, block, k)))
            block, size = {}, 0
        block[item], size = Counter(terms(words)), size + len(words)
    found.append(_rank_block(rows, block, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
