"""Near-duplicate documents by shared word shingles: banded MinHash with Bayesian pruning.

A document's signature holds one minimum for each of many hash functions; two documents agree on
one with the probability of their shingle sets' similarity. Documents that agree on a whole band
are candidates. Candidates compare their signatures batch by batch, and a pair is dropped once the
posterior probability that it reaches the similarity is below the allowed chance of a miss. What is
left falls into small groups. The whole shingle sets of a group then meet in one place, where every
pair that pruning leaves is counted exactly.

Pairs inside a linked part are never listed: a group picks one pivot after another, the most typical
document first, and compares it only with documents that are not yet linked to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.components import connected_components, merge_labels
from flowwarden.llm.text import WordHashes, words
from flowwarden.session import checkpoint

BANDS, ROWS = 25, 5   #: candidates agree on all rows of a band; a pair at 0.85 shares none with probability 4e-7
LANES = BANDS * ROWS
BATCH = 25            #: signature entries compared at once
MISS = 1e-6           #: posterior probability below which a candidate pair is dropped
CROWD = 4_096         #: candidates of one band that are compared; larger crowds go on to exact comparison together
TILE = 20_000         #: documents of one exact comparison; larger groups are cut, and every two cuts meet
SHINGLES = 1 << 16    #: shingles whose signature entries are computed at once
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_TURNS = np.random.default_rng(11).integers(1, 1 << 31, LANES).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct word shingles (A-Z lower-cased); short texts have one, of all their words."""
    own = hashes.of([w.lower() for w in words(text)])
    size = min(size, len(own))
    total = np.zeros(len(own) - size + 1 if size else 0, np.uint64)
    for k in range(size):
        total = total * _FACTOR + own[k:k + len(total)]
    total = np.sort(_mix(total + np.uint64(size)))
    return total[np.append(True, total[1:] != total[:-1])] if len(total) else total


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a shingle set."""
    least = np.full(LANES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), SHINGLES):
        part = (shingles[at:at + SHINGLES] >> np.uint64(32)).astype(np.uint32)
        np.minimum(least, (part * _TURNS[:, None]).min(axis=1), out=least)
    return least


def set_key(shingles: np.ndarray) -> int:
    """One number for a whole shingle set."""
    return int(_mix(_mix(shingles * _FACTOR).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


@lru_cache
def least_matches(percent: int) -> tuple[int, ...]:
    """Agreeing entries that a pair needs after each batch to stay.

    With an even prior, the posterior of the agreement rate after m of n entries is a beta distribution,
    and its upper tail equals a binomial sum. A lane keeps one byte, so unequal entries agree once in 256.
    """
    rate = percent / 100 + (1 - percent / 100) / 256
    needed = []
    for n in range(BATCH, LANES + 1, BATCH):
        tail, m = 0.0, -1
        while tail < MISS:
            m += 1
            tail += comb(n + 1, m) * rate ** m * (1 - rate) ** (n + 1 - m)
        needed.append(m)
    return tuple(needed)


def likely(lanes: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which of the pairs (a[i], b[i]) may reach the similarity, by set sizes and signature batches."""
    kept = np.flatnonzero(100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b]))
    matches = np.zeros(len(kept), np.int64)
    for at, needed in zip(range(0, LANES, BATCH), least_matches(percent)):
        matches += (lanes[a[kept], at:at + BATCH] == lanes[b[kept], at:at + BATCH]).sum(axis=1)
        stay = matches >= needed
        kept, matches = kept[stay], matches[stay]
    return kept


def link_groups(groups: np.ndarray, lanes: np.ndarray, sizes: np.ndarray, percent: int,
                confirm: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """Labels of the linked parts within each group; ``groups`` is sorted. ``confirm`` has the last word on a pair."""
    count = len(groups)
    labels = np.arange(count)
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])) if count else labels
    ends = np.append(starts[1:], count)
    pivot = starts.copy()
    while len(pivot := pivot[open_ := pivot + 1 < ends]):
        ends = ends[open_]
        rest = ends - pivot - 1
        a = np.repeat(pivot, rest)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(rest) - rest, rest)
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]
        kept = likely(lanes, sizes, a, b, percent)
        a, b = a[kept], b[kept]
        if confirm is not None and len(a):
            sure = confirm(a, b)
            a, b = a[sure], b[sure]
        labels = merge_labels(labels, a, b)
        # a group is done when all its documents are linked
        first = np.minimum(pivot + 1, count - 1)
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        pivot = np.where(changes[ends - 1] == changes[first], ends, pivot + 1)
    return labels


def _typical_first(groups: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    """An order that puts in front of each group the documents that agree with most others of it."""
    score = np.zeros(len(groups), np.int64)
    numbers = np.unique(groups, return_inverse=True)[1]
    for lane in range(0, LANES, ROWS):
        _, place, times = np.unique(numbers * 256 + lanes[:, lane], return_inverse=True, return_counts=True)
        score += times[place]
    return np.lexsort((-score, groups))


def whole_groups(frames: Iterator[pd.DataFrame], key: str, least: int) -> Iterator[pd.DataFrame]:
    """Rows that come sorted by ``key``, in parts of ``least`` rows or more that never cut a group."""
    held, size = [], 0
    for frame in frames:
        if not len(frame):
            continue
        if size >= least:
            own = frame[key].to_numpy()
            same = int(np.argmax(np.append(own != held[-1][key].iloc[-1], True)))
            held.append(frame.iloc[:same])
            if same == len(frame):
                continue
            yield pd.concat(held, ignore_index=True)
            held, size, frame = [], 0, frame.iloc[same:]
        held.append(frame)
        size += len(frame)
    if held:
        yield pd.concat(held, ignore_index=True)


def _lanes(rows: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(rows["lanes"]), np.uint8).reshape(-1, LANES)


def _links(nodes: np.ndarray, labels: np.ndarray) -> pd.DataFrame:
    linked = labels != np.arange(len(labels))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[labels[linked]]})


def candidate_links(nodes: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join all nodes whose signatures leave a similarity of ``percent`` possible."""
    banded = nodes.select("node", F.posexplode("bands").alias("band", "hash")).select("node", F.xxhash64("band", "hash").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("holders"), F.min("node").alias("first")).filter("holders > 1")
    held = checkpoint(banded.join(shared, "band"))
    crowded = held.filter(F.col("holders") > CROWD).select(F.col("node").alias("a"), F.col("first").alias("b"))

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(frames, "band", 20_000):
            labels = link_groups(rows["band"].to_numpy(), _lanes(rows), rows["size"].to_numpy(), percent)
            yield _links(rows["node"].to_numpy(), labels)

    compared = (held.filter(F.col("holders") <= CROWD).select("node", "band").join(nodes.select("node", "size", "lanes"), "node")
                .repartition("band").sortWithinPartitions("band").mapInPandas(link, "a long, b long"))
    return compared.union(crowded).filter("a <> b").distinct()


def exact_links(members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join all members of a group whose shingle sets reach the similarity.

    ``members`` has ``group``, ``node``, ``size``, ``lanes`` and ``text``.
    """
    large = members.groupBy("group").count().filter(F.col("count") > TILE).select(
        "group", F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    tiled = (members.join(large, "group", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1))).withColumn("tile", tile)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumn("group", F.xxhash64("group", F.least("tile", "other"), F.greatest("tile", "other"))))

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for rows in whole_groups(frames, "group", 1_000):
            sets = [shingle_set(t, shingle, hashes) for t in rows["text"]]
            # a key that repeats with another text brings rows that are not the node's
            own = np.array([set_key(s) for s in sets]) == rows["node"].to_numpy()
            rows, sets = rows[own].reset_index(drop=True), [s for s, kept in zip(sets, own) if kept]
            order = _typical_first(rows["group"].to_numpy(), _lanes(rows))
            rows, sets = rows.iloc[order], [sets[k] for k in order]

            def confirm(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                sure = np.zeros(len(a), bool)
                for k, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
                    one, other = sets[x], sets[y]
                    place = np.searchsorted(one, other)
                    common = int((one[np.minimum(place, len(one) - 1)] == other).sum())
                    sure[k] = 100 * common >= percent * (len(one) + len(other) - common)
                return sure

            labels = link_groups(rows["group"].to_numpy(), _lanes(rows), rows["size"].to_numpy(), percent, confirm)
            yield _links(rows["node"].to_numpy(), labels)

    return (tiled.select("group", "node", "size", "lanes", "text").repartition("group").sortWithinPartitions("group")
            .mapInPandas(link, "a long, b long").filter("a <> b").distinct())


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 85, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents link when their sets of distinct word shingles have a Jaccard similarity of ``percent``
    percent or more. The component is the smallest key reachable over links, and the document of that
    key is kept. Null and blank texts have no shingles and link with nothing. Rows without a key are not
    linked: they have no component and are kept. Repeated rows stay, each with the same result, and other
    columns are ignored.
    """
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for frame in frames:
            sets = [shingle_set(t, shingle, hashes) for t in frame["text"]]
            signed = np.array([signature(s) for s in sets]).reshape(-1, LANES)
            bands = signed.reshape(-1, BANDS, ROWS).astype(np.uint64)
            total = np.zeros(bands.shape[:2], np.uint64)
            for k in range(ROWS):
                total = total * _FACTOR + bands[:, :, k]
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "size": [len(s) for s in sets],
                                "node": [set_key(s) for s in sets], "bands": list(_mix(total).view(np.int64)),
                                "lanes": [own.tobytes() for own in (signed * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)]})

    sketched = checkpoint(rows.mapInPandas(sketch, "doc_id long, size long, node long, bands array<long>, lanes binary"))
    nodes = sketched.filter("size > 0 AND doc_id IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("holder"), F.first("size").alias("size"), F.first("bands").alias("bands"), F.first("lanes").alias("lanes"))
    nodes = checkpoint(nodes)
    groups = connected_components(candidate_links(nodes, percent))
    groups = checkpoint(groups.select("node", F.col("component").alias("group")).union(groups.select("component", "component")).distinct())
    members = (nodes.select("node", "holder", "size", "lanes").join(groups, "node")
               .join(rows.withColumnRenamed("doc_id", "holder"), "holder"))
    linked = connected_components(exact_links(members, shingle, percent))
    labelled = nodes.select("node", "holder").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("holder").alias("component_id"))
    named = labelled.filter("component <> node").join(smallest, "component").select("node", "component_id").union(
        labelled.filter("component = node").join(smallest, "component").select("node", "component_id"))
    return (sketched.select("doc_id", F.col("size").alias("n_shingles"), "node").join(named, "node", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
