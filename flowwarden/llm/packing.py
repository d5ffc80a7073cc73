"""Packing of tokenized documents into training windows of equal length.

Each task packs its documents in groups. Whole windows are cut off long documents first;
the rests are spread over windows by Karmarkar-Karp multiway differencing, which keeps
merging the two partial partitions with the largest imbalance, the fullest window of one
onto the emptiest of the other. The windows come out nearly equal, and moving a few tokens
between them makes them exactly full.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.text import texts
from flowwarden.llm.tokens import tokenizer_path, word_tokenizer

END = 1              #: id after each document
GROUP_WINDOWS = 64   #: windows that are packed together


def differencing(lengths: list[int], windows: int) -> list[list[int]]:
    """Items of each of ``windows`` windows, with nearly equal sums of ``lengths``."""
    heap = []
    for k, length in enumerate(lengths):
        sums = np.zeros(windows, np.int64)
        sums[0] = length
        heap.append((-length, k, sums, [[k], *([] for _ in range(windows - 1))]))
    heapq.heapify(heap)
    tick = len(lengths)
    while len(heap) > 1:
        _, _, sums, items = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        sums = sums + more[::-1]
        order = np.argsort(-sums, kind="stable")
        merged = [items[k] + others[-1 - k] for k in order]
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), tick := tick + 1, sums, merged))
    return heap[0][3] if heap else [[] for _ in range(windows)]


def pack_whole(lengths: list[int], capacity: int) -> list[list[int]]:
    """Windows of uncut items (none longer than ``capacity``); their count rises until all fit."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        packed = differencing(lengths, windows)
        if all(sum(lengths[k] for k in own) <= capacity for own in packed):
            return packed
        windows += 1


def pack_cut(pieces: list[tuple[int, int, int]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows filled exactly; ``pieces`` are (document, start, length) with a sum of whole windows."""
    windows = sum(p[2] for p in pieces) // capacity
    packed = [[pieces[k] for k in own] for own in differencing([p[2] for p in pieces], windows)]
    spare = []
    for own in packed:  # what stands over a full window is cut off ...
        over = sum(p[2] for p in own) - capacity
        while over > 0:
            document, start, length = own.pop()
            moved = min(over, length)
            if moved < length:
                own.append((document, start, length - moved))
            spare.append((document, start + length - moved, moved))
            over -= moved
    for own in packed:  # ... and fills the others
        room = capacity - sum(p[2] for p in own)
        while room > 0:
            document, start, length = spare.pop()
            taken = min(room, length)
            own.append((document, start, taken))
            if taken < length:
                spare.append((document, start + taken, length - taken))
            room -= taken
    return packed


def take(pieces: list[tuple[int, int, int]], count: int) -> list[tuple[int, int, int]]:
    """Cut ``count`` tokens off the end of ``pieces``."""
    taken = []
    while count > 0:
        document, start, length = pieces.pop()
        cut = min(count, length)
        if cut < length:
            pieces.append((document, start, length - cut))
        taken.append((document, start + length - cut, cut))
        count -= cut
    return taken


def pack_documents(documents: DataFrame, capacity: int = 2048, text: str = "text", key: str = "doc_id",
                   tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset``.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit numbers. Every document ends
    with the id 1; null and empty texts consist of it alone. Sequences are full, except for the last
    few of each task, whose lengths are powers of two, so none needs padding. Repeated rows are packed
    like any others; columns beside the key and the text are ignored.
    """
    path = tokenizer or tokenizer_path()
    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_tokenizer(path).encode
        next_id = TaskContext.get().partitionId() << 36
        held: dict[int, tuple[object, np.ndarray]] = {}  # documents with tokens that are not packed yet
        rests: list[tuple[int, int, int]] = []
        waiting = number = 0

        def rows_of(sequences: list[list[tuple[int, int, int]]]) -> pd.DataFrame:
            nonlocal next_id
            out = []
            for sequence in sequences:
                offset = 0
                for document, start, length in sequence:
                    name, ids = held[document]
                    out.append((name, start, length, ids[start:start + length].tobytes(), len(ids), next_id, offset))
                    offset += length
                next_id += 1
            return pd.DataFrame(out, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for frame in frames:
            for at in range(0, len(frame), 200):
                part = frame.iloc[at:at + 200]
                full = []
                for name, ids in zip(part["doc_id"], encode(list(texts(part)))):
                    held[number] = (name, np.append(np.frombuffer(ids, "<u4"), np.uint32(END)).astype("<u4"))
                    size = len(held[number][1])
                    whole = size - size % capacity
                    full += [[(number, start, capacity)] for start in range(0, whole, capacity)]
                    if size > whole:
                        rests.append((number, whole, size - whole))
                        waiting += size - whole
                    number += 1
                if full:
                    yield rows_of(full)
                if waiting >= GROUP_WINDOWS * capacity:
                    over = take(rests, waiting % capacity)
                    yield rows_of(pack_cut(rests, capacity))
                    rests, waiting = over, waiting % capacity
                held = {k: held[k] for k in {r[0] for r in rests}}
        over = take(rests, waiting % capacity)
        last = pack_cut(rests, capacity) if rests else []
        left = waiting % capacity
        last += [take(over, 1 << bit) for bit in reversed(range(left.bit_length())) if left >> bit & 1]
        if last:
            yield rows_of(last)

    return rows.mapInPandas(pack, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, "
                                  "sequence_id long, offset long")
