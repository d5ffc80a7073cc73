"""Removal of passages that an earlier document holds as well.

A passage is a window of consecutive words. Each window has an anchor, the smallest hash among
its runs of a few words, so equal windows have equal anchors. Anchors that only one document
has rule out most text in a first exchange. What is left goes to shards by anchor, and each
shard builds an FM-index: backward search over its wavelet matrix finds how far each window's
words occur elsewhere, and the matches of full length tell the earliest document.

Tasks merge equal passages before they send them: the earliest document speaks for the others,
which are known to repeat it. Anchors that very many documents share are split by whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.fmindex import FMIndex
from flowwarden.llm.exchange import PACKED, bucket_count, by_bucket, by_owner, column, portions
from flowwarden.llm.text import WordHashes, words

RUN = 6                #: words whose hash can be an anchor
BUCKET = 2_000_000     #: characters of the table for each bucket, until there are several a partition
CROWDED = 200          #: documents from which an anchor's windows are dealt out one by one
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place."""
    total = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for k in range(length):
        total = total * _FACTOR + hashes[k:k + len(total)]
    return _mix(total)


class Windows:
    """All windows of some documents: their document (by number), first word, anchor and word hashes."""

    def __init__(self, documents: list[list[bytes]], hashes: WordHashes, window: int):
        sizes = np.array([len(d) for d in documents], np.int64)
        self.first_words = np.cumsum(sizes) - sizes
        self.hashes = hashes.of([w for d in documents for w in d])
        owner = np.repeat(np.arange(len(documents)), sizes)
        count = max(len(owner) - window + 1, 0)
        run = min(RUN, window)
        runs = _run_hashes(self.hashes, run)
        anchors = runs[:count].copy()
        for k in range(1, window - run + 1):
            np.minimum(anchors, runs[k:k + count], out=anchors)
        inside = np.flatnonzero(owner[:count] == owner[window - 1:]) if count else np.empty(0, np.int64)
        self.places, self.documents, self.anchors = inside, owner[inside], anchors[inside]


ASKED, SHARED, KNOWN = 0, 1, 2   # an anchor of a document; of a crowd in one portion; and the answer for a document
PASSAGES, REPEATS = 0, 1         # passages to search; and places known to repeat an earlier document


def _anchor_tasks(window: int, buckets: int):
    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for frame in frames:
            for part in portions(frame):
                found = Windows([words(t) for t in part["text"]], hashes, window)
                new = np.ones(len(found.anchors), bool)
                new[1:] = (found.anchors[1:] != found.anchors[:-1]) | (found.documents[1:] != found.documents[:-1])
                anchors, ids = found.anchors[new], part["doc_id"].to_numpy(np.int64)[found.documents[new]]
                order = np.lexsort((ids, anchors))
                anchors, ids = anchors[order], ids[order]
                new = np.ones(len(anchors), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (ids[1:] != ids[:-1])
                anchors, ids = anchors[new], ids[new]
                own, first, count = np.unique(anchors, return_index=True, return_counts=True)
                # a crowd within the portion needs no answer, so an anchor's task gets few documents from each portion
                crowd = count > CROWDED
                yield by_bucket(own[crowd] % np.uint64(buckets), SHARED, own[crowd])
                sure = np.repeat(crowd, count)
                yield by_bucket(anchors[~sure] % np.uint64(buckets), ASKED, anchors[~sure], ids[~sure])
                yield by_bucket(ids[sure].astype(np.uint64) % np.uint64(buckets), KNOWN, anchors[sure], ids[sure])

    def answer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"kind": [], "c0": [], "c1": []}), *frames])
        asked, shared, known = (rows[rows["kind"] == k] for k in (ASKED, SHARED, KNOWN))
        anchors, ids = column(asked, "c0", np.uint64), column(asked, "c1", np.int64)
        _, place, total = np.unique(anchors, return_inverse=True, return_counts=True)
        total = total[place]
        crowded = (total > CROWDED) | np.isin(anchors, column(shared, "c0", np.uint64))
        answered = (total > 1) | crowded
        sure = column(known, "c0", np.uint64)
        anchors = np.concatenate([anchors[answered], sure])
        ids = np.concatenate([ids[answered], column(known, "c1", np.int64)])
        crowded = np.concatenate([crowded[answered], np.ones(len(sure), bool)])
        yield by_bucket(ids.astype(np.uint64) % np.uint64(buckets), KNOWN, ids, anchors, crowded)

    return ask, answer


def _passage_tasks(window: int, buckets: int):
    def marked(found: Windows, part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Windows whose anchor is in their document's list, and those whose anchor is crowded."""
        number = np.repeat(np.arange(len(part)), part["anchors"].str.len() // 8).astype(np.uint64)
        listed = _mix(column(part, "anchors", np.uint64) + number * _FACTOR)
        own = _mix(found.anchors + found.documents.astype(np.uint64) * _FACTOR)
        return np.isin(own, listed), np.isin(own, listed[column(part, "crowded", bool)])

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for frame in frames:
            for part in portions(frame[frame["anchors"].notna()]):
                found = Windows([words(t) for t in part["text"]], hashes, window)
                kept, crowded = marked(found, part)
                whole = _run_hashes(found.hashes, window)[found.places]
                keys = np.where(crowded, whole, found.anchors)[kept]
                places, documents, whole = found.places[kept], found.documents[kept], whole[kept]
                if not len(places):
                    continue
                new = np.ones(len(places), bool)
                new[1:] = (places[1:] != places[:-1] + 1) | (documents[1:] != documents[:-1]) | (keys[1:] != keys[:-1])
                first = np.flatnonzero(new)
                count = np.diff([*first, len(places)])
                rank = (np.arange(len(places)) - np.repeat(first, count) + 1).astype(np.uint64)
                content = np.add.reduceat(whole * _mix(rank * _FACTOR), first)
                ids = part["doc_id"].to_numpy(np.int64)[documents[first]]
                starts = places[first] - found.first_words[documents[first]]
                # the earliest document with the same passage speaks for the others of this portion
                _, group = np.unique(content, return_inverse=True)
                earliest = np.full(group.max() + 1, np.iinfo(np.int64).max)
                np.minimum.at(earliest, group, ids)
                repeats = ids > earliest[group]
                yield by_bucket(ids[repeats].astype(np.uint64) % np.uint64(buckets), REPEATS, ids[repeats],
                                 starts[repeats], starts[repeats] + count[repeats] + window - 1)
                first, count, keys = first[~repeats], count[~repeats], keys[first[~repeats]]
                ids, starts = ids[~repeats], starts[~repeats]
                shard = keys % np.uint64(buckets)
                order = np.argsort(shard, kind="stable")
                own, edge = np.unique(shard[order], return_index=True)
                out = []
                for bucket, a, b in zip(own.tolist(), edge, [*edge[1:], len(order)]):
                    chosen = order[a:b]
                    length = count[chosen] + window - 1
                    inner = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                    text = found.hashes[np.repeat(places[first[chosen]], length) + inner]
                    out.append((bucket, PASSAGES, ids[chosen].tobytes(), starts[chosen].tobytes(), length.tobytes(), text.tobytes()))
                yield pd.DataFrame(out, columns=["bucket", "kind", "c0", "c1", "c2", "c3"])

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"bucket": [], "kind": [], "c0": [], "c1": [], "c2": [], "c3": []}), *frames])
        passages, repeats = rows[rows["kind"] == PASSAGES], rows[rows["kind"] == REPEATS]
        types = {"c0": np.int64, "c1": np.int64, "c2": np.int64, "c3": np.uint64}
        # equal anchors share a bucket, so each bucket has an index of its own
        found = [repeated_windows(*(column(own, c, d) for c, d in types.items()), window) for _, own in passages.groupby("bucket")]
        ids, starts, ends = (np.concatenate([column(repeats, c, np.int64), *(f[k] for f in found)]) for k, c in enumerate(("c0", "c1", "c2")))
        yield by_bucket(ids.astype(np.uint64) % np.uint64(buckets), REPEATS, ids, starts, ends)

    return send, search


def repeated_windows(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, text: np.ndarray,
                     window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of words (document, start, end) covered by windows that an earlier document also has.

    Passages are given by document, first word and length; ``text`` holds their words one after another.
    """
    if not len(ids):
        return ids, starts, starts
    # the indexed sequence has a zero after each passage
    passage = np.repeat(np.arange(len(ids)), lengths + 1)
    inner = np.arange(len(passage)) - np.repeat(np.cumsum(lengths + 1) - lengths - 1, lengths + 1)
    sequence = np.zeros(len(passage), np.int64)
    sequence[inner < lengths[passage]] = np.unique(text, return_inverse=True)[1] + 1
    index = FMIndex(sequence, window)
    windows = np.flatnonzero(inner <= lengths[passage] - window)
    _, first, place = np.unique(index.rank[windows], return_index=True, return_inverse=True)
    low, high = (found[place] for found in index.matches(sequence, windows[first], window))  # equal windows are searched once
    several = high - low > 1
    windows, low, high = windows[several], low[several], high[several]
    if not len(windows):
        return ids[:0], starts[:0], starts[:0]
    ranges, place = np.unique(low, return_inverse=True)
    ends = np.zeros(len(ranges), np.int64)
    ends[place] = high
    holders = np.append(ids[passage[index.order]], np.iinfo(np.int64).max)
    earliest = np.minimum.reduceat(holders, np.column_stack([ranges, ends]).ravel())[::2][place]
    repeated = windows[earliest < ids[passage[windows]]]
    owner, first = passage[repeated], starts[passage[repeated]] + inner[repeated]
    new = np.ones(len(repeated), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (first[1:] != first[:-1] + 1)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(repeated)) - 1 if len(begin) else begin
    return ids[owner[begin]], first[begin], first[end] + window


def remove_repeats(documents: DataFrame, window: int = 13, text: str = "text", key: str = "doc_id",
                   carry: Sequence[str] = ()) -> DataFrame:
    """One row per document: its key, ``n_words``, ``n_removed`` and ``kept``, the text that stays.

    Removed is every word covered by a window of ``window`` words that also starts in a document with a
    smaller key. All windows are judged on the input. Kept words are joined by single spaces. Null and
    empty texts have no words; rows without a key keep all words. Keys are whole numbers and unique;
    rows that repeat a key and its text get the same result. The columns that ``carry`` names stay with
    their rows, others are ignored.
    """
    # each task writes a row for each bucket it has words for, so small tables get few buckets
    size = documents.agg(F.sum(F.length(text))).first()[0] or 0
    buckets = min(bucket_count(documents.sparkSession), 1 + size // BUCKET)
    carried = {f"carried_{k}": name for k, name in enumerate(carry)}
    whole = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"),
                             *[F.col(name).cast("string").alias(c) for c, name in carried.items()])
    rows = whole.select("doc_id", "text")
    ask, answer = _anchor_tasks(window, buckets)
    answers = (rows.filter("doc_id IS NOT NULL AND text IS NOT NULL").mapInPandas(ask, PACKED).repartition("bucket")
               .mapInPandas(answer, PACKED).repartition("bucket")
               .mapInPandas(lambda frames: by_owner(frames, "doc_id", {"anchors": np.uint64, "crowded": bool}),
                            "doc_id long, anchors binary, crowded binary"))
    send, search = _passage_tasks(window, buckets)
    spans = (rows.join(answers, "doc_id", "left").mapInPandas(send, PACKED).repartition("bucket")
             .mapInPandas(search, PACKED).repartition("bucket")
             .mapInPandas(lambda frames: by_owner(frames, "doc_id", {"starts": np.int64, "ends": np.int64}),
                          "doc_id long, starts binary, ends binary"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for value, starts, ends in zip(frame["text"], frame["starts"], frame["ends"]):
                parts = words(value)
                total = len(parts)
                if starts is not None:
                    steps = np.zeros(total + 1, np.int32)
                    np.add.at(steps, np.frombuffer(starts, np.int64), 1)
                    np.add.at(steps, np.frombuffer(ends, np.int64), -1)
                    parts = [parts[k] for k in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
                out.append((total, total - len(parts), b" ".join(parts).decode()))
            yield pd.DataFrame(out, columns=["n_words", "n_removed", "kept"]).assign(
                doc_id=frame["doc_id"].astype("Int64").to_numpy(), **{c: frame[c].to_numpy(object) for c in carried})

    found = whole.join(spans, "doc_id", "left").mapInPandas(
        cut, ", ".join(["doc_id long, n_words long, n_removed long, kept string", *[f"{c} string" for c in carried]]))
    return found.select(*([] if key in carry else [F.col("doc_id").alias(key)]), "n_words", "n_removed", "kept",
                        *[F.col(c).cast(documents.schema[name].dataType).alias(name) for c, name in carried.items()])
