"""Phrase mining: word sequences that occur together more often than their parts suggest.

Frequent phrases are found by dynamic itemset counting. The corpus lies in a few shards that are
scanned in turn, over and over. Words are counted from the first shard on; a longer phrase joins
as soon as both phrases it has without its last and without its first word have reached the
threshold, and leaves after one full cycle. So phrases of all lengths are counted side by side,
and each of them over every shard exactly once.

Running counts stay in buckets on Spark. What tasks need to know of them is two bytes for each slot
of a table of fixed size: the scan after which a phrase of that slot reached the threshold, and a
part of the corpus that holds it. Phrases that share a slot can only be counted too early, never missed.
Until the best phrases are known, words are numbers; only then are their texts looked up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.llm.exchange import bucket_count, column, portions
from flowwarden.llm.text import WordHashes, texts
from flowwarden.session import checkpoint, fresh_dir

LONGEST = 4           #: words of the longest phrase
SLOT_BITS = 24        #: the table has two to this power slots; allow a few for each frequent phrase
TOGETHER = 2_000_000  #: words counted at once
BUCKET = 1_000_000    #: words of the corpus for each bucket of counts, until there are several a partition
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_ENDS = bytes(46 if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_COUNTS = "bucket int, part int, keys binary, counts binary, starts binary, slots binary, homes binary, grown boolean"


def spoken(texts: Iterable[str]) -> list[bytes]:
    """Words of the texts with A-Z lower-cased, and a full stop wherever a piece of text ends."""
    return b".".join([t.encode("utf-8", "replace") for t in (*texts, "")]).translate(_ENDS).replace(b".", b" . ").split()


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _numbers(words: list[bytes], language: str, hashes: WordHashes) -> np.ndarray:
    """Numbers of the words in this language; 0 where a piece of text ends."""
    found = hashes.of(words)
    ends = found == np.uint64(xxhash.xxh64_intdigest(b"."))
    found = _mix(found * _FACTOR + np.uint64(xxhash.xxh64_intdigest(language.encode("utf-8", "replace"))))
    found[ends] = 0
    return found


def _phrases(words: np.ndarray, reached: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """By length: places of the phrases whose parts have reached the threshold, keys, and the scan after which they had."""
    places = np.flatnonzero(words)
    keys, since = words[places], np.zeros(len(places), np.uint8)
    for length in range(1, LONGEST + 1):
        yield length, places, keys, since
        known = reached[_slots(keys)]
        kept = known > 0
        places, keys, since = places[kept], keys[kept], np.maximum(since, known)[kept]
        both = np.flatnonzero(places[1:] == places[:-1] + 1)
        last = words[places[both] + length]
        keys, since = _mix(keys[both] * _FACTOR + last), np.maximum(since[both], since[both + 1])
        places = places[both]


@lru_cache(maxsize=1)
def _table(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8)


def _tasks(step: int, shards: int, threshold: int, buckets: int, packed: bytes):
    """Count one shard, and merge its counts with those so far."""
    width = -(-(1 << SLOT_BITS) // buckets)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, words in zip(frame["part"], frame["words"]):
                keys, starts = [], []
                for length, _, own, since in _phrases(np.frombuffer(words, np.uint64), _table(packed)):
                    open_ = since >= step - shards
                    keys.append(own[open_])
                    starts.append(since[open_] * np.uint8(8) + np.uint8(length))
                keys, first, counts = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
                starts = np.concatenate(starts)[first]
                own, edge = np.unique(_slots(keys) // width, return_index=True)  # keys are in order, so buckets are
                spans = list(zip(edge, [*edge[1:], len(keys)]))
                yield pd.DataFrame({"bucket": own, "part": part, "slots": None, "homes": None, "grown": False} | {
                    name: [values[a:b].tobytes() for a, b in spans]
                    for name, values in (("keys", keys), ("counts", counts.astype(np.int64)), ("starts", starts))})

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bucket, rows in pd.concat([pd.DataFrame({"bucket": []}), *frames]).groupby("bucket"):
            keys, first, place = np.unique(column(rows, "keys", np.uint64), return_index=True, return_inverse=True)
            starts, counts = column(rows, "starts", np.uint8)[first], column(rows, "counts", np.int64)
            parts = np.repeat(rows["part"].to_numpy(np.uint8), rows["keys"].str.len() // 8)  # 0: earlier counts
            totals, homes = np.bincount(place, counts, len(keys)).astype(np.int64), np.zeros(len(keys), np.uint8)
            homes[place[parts > 0]] = parts[parts > 0]
            earlier = np.bincount(place, counts * (parts == 0), len(keys))
            new = (totals >= threshold) & (earlier < threshold)
            slots, at, times = np.unique(_slots(keys[new]), return_index=True, return_counts=True)
            kept = (totals >= threshold) | (starts // 8 + shards > step)
            yield pd.DataFrame({"bucket": [int(bucket)], "part": 0, "keys": [keys[kept].tobytes()], "counts": [totals[kept].tobytes()],
                                "starts": [starts[kept].tobytes()], "slots": [slots.astype(np.int32).tobytes()],
                                "homes": [np.where(times > 1, 0, homes[new][at]).astype(np.uint8).tobytes()],
                                "grown": [bool((starts[new] % 8 < LONGEST).any())]})

    return count, merge


def frequent_phrases(documents: DataFrame, threshold: int, shards: int = 3, text: str = "text",
                     language: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of up to four words that occur ``threshold`` times or more in a language, and word totals.

    The first table has ``lang``, ``phrase`` (an array of word numbers) and ``total``; the second ``lang``
    and ``n``. There can be up to seven shards.
    """
    spark = documents.sparkSession

    def number(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, held = WordHashes(), {}

        def row(shard: int, lang: str) -> pd.DataFrame:
            numbers = np.concatenate(held.pop((shard, lang)))
            return pd.DataFrame({"shard": [shard], "lang": [lang], "n": [np.count_nonzero(numbers)],
                                 "part": [zlib.crc32(numbers) % 255 + 1], "words": [numbers.tobytes()]})

        for frame in frames:
            for part in portions(frame):
                for group, own in part.groupby([np.arange(len(part)) % shards, "lang"]):
                    held.setdefault(group, []).append(_numbers(spoken(texts(own)), group[1], hashes))
                    if sum(map(len, held[group])) >= TOGETHER:
                        yield row(*group)
        for group in list(held):
            yield row(*group)

    schema, path = "lang string, n long, part int, words binary, shard int", fresh_dir(spark, "phrases")
    (_with_language(documents, text, language).mapInPandas(number, schema).write.partitionBy("shard")
     .option("compression", "zstd").parquet(f"{path}/words"))
    words = spark.read.schema(schema).parquet(f"{path}/words")
    buckets = min(bucket_count(spark), 1 + (words.agg(F.sum("n")).first()[0] or 0) // BUCKET)
    reached, homes = np.zeros(1 << SLOT_BITS, np.uint8), np.zeros(1 << SLOT_BITS, np.uint8)
    packed, state, step, last = zlib.compress(reached, 1), None, 0, shards
    while step < last:
        step += 1
        count, merge = _tasks(step, shards, threshold, buckets, packed)
        counts = words.filter(F.col("shard") == (step - 1) % shards).select("part", "words").mapInPandas(count, _COUNTS)
        counts = counts if state is None else counts.union(state.withColumns({"slots": F.lit(None), "homes": F.lit(None)}))
        (counts.repartition("bucket").mapInPandas(merge, _COUNTS).write.option("compression", "zstd")
         .parquet(f"{path}/counts-{step}"))
        state = spark.read.schema(_COUNTS).parquet(f"{path}/counts-{step}")
        for row in state.filter("length(slots) > 0").select("slots", "homes", "grown").toLocalIterator():
            slots = np.frombuffer(row["slots"], np.int32)
            taken = reached[slots] > 0
            homes[slots] = np.where(taken, 0, np.frombuffer(row["homes"], np.uint8))  # 0: look everywhere
            reached[slots[~taken]] = step
            if row["grown"]:
                last = step + shards
        packed = zlib.compress(reached, 1)
    packed_homes = zlib.compress(homes, 1)

    def totals(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys, counts = column(frame, "keys", np.int64), column(frame, "counts", np.int64)
            yield pd.DataFrame({"key": keys, "total": counts})[counts >= threshold]

    def spell(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Word numbers of the frequent phrases that are at home in a part."""
        reached, homes = _table(packed), np.frombuffer(zlib.decompress(packed_homes), np.uint8)
        for frame in frames:
            for lang, part, own in zip(frame["lang"], frame["part"], frame["words"]):
                numbers = np.frombuffer(own, np.uint64)
                for length, places, keys, _ in _phrases(numbers, reached):
                    slots = _slots(keys)
                    here = (reached[slots] > 0) & ((homes[slots] == part) | (homes[slots] == 0))
                    keys, first = np.unique(keys[here], return_index=True)
                    if len(keys):
                        found = numbers[places[here][first][:, None] + np.arange(length)].view(np.int64)
                        yield pd.DataFrame({"key": keys.view(np.int64), "lang": lang, "phrase": list(found)})

    spelled = words.select("lang", "part", "words").mapInPandas(spell, "key long, lang string, phrase array<long>")
    found = spelled.dropDuplicates(["key"]).join(state.select("keys", "counts").mapInPandas(totals, "key long, total long"), "key")
    found.select("lang", "phrase", "total").write.parquet(f"{path}/phrases")
    return spark.read.parquet(f"{path}/phrases"), words.groupBy("lang").agg(F.sum("n").alias("n"))


def _with_language(documents: DataFrame, text: str, language: str) -> DataFrame:
    return documents.select(F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))


def word_texts(documents: DataFrame, numbers: np.ndarray) -> DataFrame:
    """Texts of some words (``number``, ``word``); ``documents`` has ``lang`` and ``text``."""
    numbers = np.sort(numbers)

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, open_ = WordHashes(), np.ones(len(numbers), bool)
        for frame in frames:
            for part in portions(frame):
                for lang, own in part.groupby("lang"):
                    words = spoken(texts(own))
                    found = _numbers(words, lang, hashes)
                    place = np.minimum(np.searchsorted(numbers, found), len(numbers) - 1)
                    hit = np.flatnonzero((numbers[place] == found) & open_[place])
                    place, first = np.unique(place[hit], return_index=True)
                    open_[place] = False
                    if len(place):
                        yield pd.DataFrame({"number": numbers[place].view(np.int64), "word": [words[k].decode() for k in hit[first]]})

    return documents.mapInPandas(look_up, "number long, word string").distinct()


def mine_phrases(documents: DataFrame, threshold: int = 30, best: int = 2000, covered: int = 80, shards: int = 3,
                 text: str = "text", language: str = "lang") -> DataFrame:
    """Each language's ``best`` phrases of two to four words: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase occurs ``a`` times. Cut in two, its parts occur ``l`` and ``r`` times, and the cut scores
    2,000,000 a / (l + r), rounded down; the lowest-scoring cut counts, of equal ones the first. Phrases
    found inside a longer one that has ``covered`` percent of their occurrences or more are left out. Ties
    go to more occurrences, then to the phrase that comes first. ``n`` counts the language's words. Phrases
    never cross punctuation or line ends. Null texts are empty, null languages count as ``und``, every
    row counts, repeated ones too, and other columns are ignored.
    """
    found, totals = frequent_phrases(documents, threshold, shards, text, language)
    size, part = F.size("phrase"), lambda start, length: F.slice("phrase", start, length)
    phrases = found.filter(size > 1)
    total = lambda side: found.select(F.col("phrase").alias(side), F.col("total").alias(f"{side}_total"))
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumn("first", part(F.lit(1), F.col("k"))).withColumn("rest", part(F.col("k") + 1, size - F.col("k")))
            .join(total("first"), "first").join(total("rest"), "rest")
            .withColumn("score", F.expr("(2000000BD * CAST(total AS DECIMAL(20,0))) div (CAST(first_total AS DECIMAL(20,0)) + rest_total)")))
    scored = cuts.groupBy("lang", "phrase", F.col("total").alias("a")).agg(
        F.min(F.struct("score", "k", F.col("first_total").alias("l"), F.col("rest_total").alias("r"))).alias("cut"))
    inner = F.expr("flatten(transform(sequence(2, size(phrase) - 1), n -> transform(sequence(1, size(phrase) - n + 1), s -> slice(phrase, s, n))))")
    longer = (phrases.filter(size > 2).select(F.explode(inner).alias("phrase"), "total")
              .groupBy("phrase").agg(F.max("total").alias("longer")))
    kept = scored.join(longer, "phrase", "left").filter(F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * covered))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    leading = checkpoint(kept.withColumn("rank", F.rank().over(order)).filter(F.col("rank") <= best))  # with all ties of the last
    numbers = np.array([r[0] for r in leading.select(F.explode("phrase")).distinct().collect()], np.int64).view(np.uint64)
    if not len(numbers):
        numbers = np.zeros(1, np.uint64)
    spelled = (leading.select("phrase", F.posexplode("phrase").alias("at", "number"))
               .join(word_texts(_with_language(documents, text, language), numbers), "number")
               .groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words")))
    named = leading.join(spelled, "phrase").withColumn("phrase", F.array_join("words.word", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (named.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
