"""Benchmark passages in documents, found with a bounded number of edits.

An item with an error budget of k edits is split into k + 1 pieces. By the pigeonhole
principle a passage within the budget holds at least one piece unchanged, so the exact hits
of all pieces are the only places worth a look, and Myers' bit-parallel distance decides.
Short items could be mistaken for ordinary prose, so they are only found unchanged, as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.text import texts

SHORTEST = 40          #: letters and digits from which an item may hold edits
MOST_EDITS = 0.1       #: largest share of edits; beyond it, pieces of the shortest items get too short
BLOCK = 4_000_000      #: bytes of the items that are searched in one pass over the documents
TOGETHER = 500         #: documents searched at once
KEY = 8                #: bytes by which a piece is looked up
_BITS = 20             #: size of the table that rules out most places
_PLAIN = bytes(32 if b < 48 or 57 < b < 65 or 90 < b < 97 or 122 < b < 128 else b | 32 if 64 < b < 91 else b
               for b in range(256))


def plain(documents: list[str]) -> tuple[bytes, np.ndarray]:
    """Lower-cased letters and digits of some texts with single spaces, and where each text ends.

    The texts follow one another, each with a zero byte at its end.
    """
    joined = b"".join(t.encode("utf-8", "replace").translate(_PLAIN) + b"\0" for t in documents)
    raw = np.frombuffer(joined, np.uint8)
    blank = raw <= 32
    kept = raw[~((raw == 32) & np.concatenate([[True], blank[:-1]]))]
    return kept.tobytes(), np.flatnonzero(kept == 0)


def pieces(item: bytes, budget: int) -> list[tuple[int, int]]:
    """Bounds of ``budget + 1`` pieces of nearly equal length."""
    edges = [len(item) * k // (budget + 1) for k in range(budget + 2)]
    return list(zip(edges, edges[1:]))


def edits_allowed(item: bytes, share: float) -> int:
    return int(share * len(item)) if len(item) >= SHORTEST else 0


def closest(item: bytes, text: bytes) -> tuple[int, int]:
    """Fewest edits between ``item`` and any part of ``text``, and where that part ends."""
    size = len(item)
    every, high = (1 << size) - 1, 1 << (size - 1)
    at: dict[int, int] = {}
    for k, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << k
    plus, minus, distance = every, 0, size
    best, end = size, 0
    for k, c in enumerate(text, 1):
        equal = at.get(c, 0)
        across = equal | minus
        equal |= (((equal & plus) + plus) ^ plus)
        up = minus | (~(equal | plus) & every)
        down = plus & equal
        if up & high:
            distance += 1
        elif down & high:
            distance -= 1
        up, down = up << 1 & every, down << 1 & every
        plus = down | (~(across | up) & every)
        minus = up & across
        if distance < best:
            best, end = distance, k
    return best, end


def _keys(text: bytes) -> np.ndarray:
    """The ``KEY`` bytes from every place of a text, as numbers."""
    return np.ndarray((len(text),), "<u8", text + bytes(KEY), strides=(1,))


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)


@lru_cache(maxsize=2)
def _pieces_by_key(items: tuple[tuple[int, bytes], ...], share: float):
    """Pieces of all items by their first bytes: {key: [(item number, start, piece)]}, and a table of used slots.

    There is one such pair for every length of keys, as pieces may be shorter than ``KEY``.
    """
    tables: dict[int, dict[int, list[tuple[int, int, bytes]]]] = {}
    for number, (_, item) in enumerate(items):
        for start, end in pieces(item, edits_allowed(item, share)):
            key = item[start:min(start + KEY, end)]
            tables.setdefault(len(key), {}).setdefault(int.from_bytes(key, "little"), []).append((number, start, item[start:end]))
    result = []
    for size, found in tables.items():
        used = np.zeros(1 << _BITS, bool)
        used[_slots(np.fromiter(found, np.uint64, len(found)))] = True
        result.append((np.uint64((1 << 8 * size) - 1), found, used))
    return result


def leaks(documents: list[str], items: tuple[tuple[int, bytes], ...], share: float) -> list[tuple[int, int, int, int]]:
    """Items in some texts: (text number, item, edits, end), each with its closest passage in the text."""
    text, ends = plain(documents)
    every = _keys(text)
    looks: dict[tuple[int, int, int], int] = {}
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for mask, found, used in _pieces_by_key(items, share):
        keys = every & mask
        places = np.flatnonzero(used[_slots(keys)])
        for place, key in zip(places.tolist(), keys[places].tolist()):
            for number, offset, piece in found.get(key, ()):
                if not text.startswith(piece, place):
                    continue
                document, item = int(np.searchsorted(ends, place)), items[number][1]
                if len(item) < SHORTEST:
                    end = place + len(item)
                    if (not place or text[place - 1] <= 32) and text[end] <= 32:
                        best.setdefault((document, number), (0, end - (int(ends[document - 1]) + 1 if document else 0)))
                    continue
                start = place - offset  # where the item would begin without edits
                looks.setdefault((document, number, start // max(edits_allowed(item, share), 1)), start)
    for (document, number, _), start in looks.items():
        item = items[number][1]
        budget = edits_allowed(item, share)
        most = best.get((document, number), (budget + 1,))[0]
        first = int(ends[document - 1]) + 1 if document else 0
        low = max(start - 2 * budget - 1, first)
        if most:
            edits, end = closest(item, text[low:min(start + len(item) + 2 * budget + 1, int(ends[document]))])
            if edits < most:
                best[document, number] = (edits, low + end - first)
    return [(document, items[number][0], edits, end) for (document, number), (edits, end) in best.items()]


def item_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[tuple[int, bytes], ...]]:
    """Plain items in blocks of bounded size; nulls and items without letters and digits are left out."""
    block, size = [], 0
    for name, value in benchmark.select(item, text).distinct().orderBy(item, text).toLocalIterator():
        value = plain([value or ""])[0].strip(b" \0")
        if not value:
            continue
        block.append((name, value))
        size += len(value)
        if size >= BLOCK:
            yield tuple(block)
            block, size = [], 0
    if block:
        yield tuple(block)


def find_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
               item: str = "item_id", share: float = 0.07) -> DataFrame:
    """One row per document and benchmark item that it holds: ``doc_id``, ``item_id``, ``edits``, ``end``.

    A passage may differ from the item by ``share`` of the item's letters and digits; case,
    punctuation and white space do not count. Items of fewer than ``SHORTEST`` characters must occur
    unchanged, as whole words. Repeated documents are searched one by one, repeated items once. ``end`` is the passage's end among those characters.
    Documents without a leak have no row, nor have null and empty texts. Only the benchmark is sent to
    the tasks, in blocks of bounded size.
    """
    if not 0 <= share <= MOST_EDITS:
        raise ValueError(f"share must lie between 0 and {MOST_EDITS}")
    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).filter("text IS NOT NULL")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {benchmark.schema[item].dataType.simpleString()}, edits int, end long"

    def search(items: tuple[tuple[int, bytes], ...]):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for at in range(0, len(frame), TOGETHER):
                    part = frame.iloc[at:at + TOGETHER]
                    names = part["doc_id"].to_numpy()
                    found = [(names[k], *leak) for k, *leak in leaks(list(texts(part)), items, share)]
                    yield pd.DataFrame(found, columns=["doc_id", "item_id", "edits", "end"])
        return run

    found = [rows.mapInPandas(search(items), schema) for items in item_blocks(benchmark, item, "text")]
    return reduce(DataFrame.union, found) if found else rows.sparkSession.createDataFrame([], schema)
