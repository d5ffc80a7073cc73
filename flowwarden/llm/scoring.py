"""Log-probabilities of documents under a language model, beside those of plain word counts.

The language model is a causal self-attention model of subword ids. It starts from a bounded
sample; then every task goes on training on all of its training texts, and the tasks' models are
averaged, so what it learns from grows with the corpus. It scores every id of every
document once, in overlapping windows. The word counts cover all training documents: counts of the most frequent words are sent to every task, all
other words meet in an exchange that carries one entry per document and word.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.attention import PAD, REACH, START, AttentionModel, learn_on, train_attention, windows_within
from flowwarden.llm.exchange import PACKED, bucket_count, by_bucket, column, portions
from flowwarden.llm.text import REMEMBERED, WordHashes, bounded_sample, texts, words
from flowwarden.llm.tokens import tokenizer_path, word_tokenizer
from flowwarden.session import checkpoint

FREQUENT = 8_192          #: words of the sample whose counts every task gets
ALL_IDS = 49_408          #: ids of the tokenizer
END_ID = 49_407           #: its end of a text
END = np.uint64(0)        #: stands for the end of a text among word hashes
TOGETHER = 200            #: documents scored at once
STRETCH = 128             #: words that training takes from a text at once
SLICE = 4_096             #: weights in one row, when models are averaged
FIGURES = ["row", "doc_id", "n_tokens", "n_known", "log_count", "score", "words"]
WORDS, DOCUMENTS = 0, 1   # kinds of entries: a document's less frequent words; and its other figures


class TextModel:
    """An attention model with the subword ids that its numbers stand for.

    The last number stands for all ids that hardly occur in training texts; they share its probability evenly.
    """

    def __init__(self, ids: np.ndarray, model: AttentionModel, path: str):
        self.ids, self.model, self.path = ids, model, path
        self.numbers = np.full(ALL_IDS, len(ids) + 2, np.int32)
        self.numbers[ids] = np.arange(len(ids)) + 2
        self.share = np.log(1 / max(ALL_IDS - len(ids), 1))

    def encode(self, documents: list[str]) -> list[np.ndarray]:
        return [self.numbers[np.append(np.frombuffer(ids, "<u4"), END_ID)] for ids in word_tokenizer(self.path).encode(documents)]

    def score(self, documents: list[str]) -> np.ndarray:
        """Log10 probability of each text and its end."""
        numbers = self.encode(documents)
        found = self.model.log_probabilities(numbers)
        found += np.where(np.concatenate(numbers) == len(self.ids) + 2, self.share, 0)
        starts = np.cumsum([0, *(len(n) for n in numbers[:-1])])
        return np.add.reduceat(found.astype(float), starts) / np.log(10)


def frequent_words(rows: DataFrame, sample: int) -> np.ndarray:
    """Sorted hashes of the most frequent words in about ``sample`` rows of (key, text), and of the end."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        found = [hashes.of([w.lower() for t in texts(frame) for w in words(t)]) for frame in frames]
        seen, times = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
        yield pd.DataFrame({"frequent": [np.sort(np.append(seen[np.argsort(-times, kind="stable")[:FREQUENT - 1]], END)).tobytes()]})

    found = bounded_sample(rows, "key", sample).repartition(1).mapInPandas(count, "frequent binary").collect()
    return np.frombuffer(found[0]["frequent"], np.uint64) if found else np.array([END])


def first_model(rows: DataFrame, sample: int, steps: int, path: str, common: np.ndarray) -> TextModel:
    """A model trained on about ``sample`` rows of (key, text), for the ids in ``common`` and those that the sample repeats."""
    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat([pd.DataFrame({"key": [], "text": []}), *frames]).sort_values(["key", "text"])
        documents = list(texts(frame))
        count = np.bincount(np.frombuffer(b"".join(word_tokenizer(path).encode(documents)), "<u4"), minlength=ALL_IDS)
        count[common] += 2
        count[END_ID] = 0
        order = np.argsort(-count, kind="stable")
        ids = np.append(order[count[order] > 1], END_ID).astype(np.int64)
        model = train_attention(TextModel(ids, None, path).encode(documents), len(ids) + 3, steps)
        np.savez(packed := io.BytesIO(), **model.weights)
        yield pd.DataFrame({"ids": [ids.tobytes()], "weights": [packed.getvalue()]})

    fitted = bounded_sample(rows, "key", sample).repartition(1).mapInPandas(fit, "ids binary, weights binary").collect()
    if not fitted:  # no training documents
        return TextModel(np.array([END_ID]), AttentionModel(4), path)
    ids = np.frombuffer(fitted[0]["ids"], np.int64)
    return TextModel(ids, AttentionModel(len(ids) + 3, weights=dict(np.load(io.BytesIO(fitted[0]["weights"])))), path)


def stretches(documents: Iterator[str], model: TextModel, every: int = 1) -> Iterator[np.ndarray]:
    """One stretch in ``every`` of some texts and their ends, as model numbers.

    Each starts with the numbers before it that a first window needs, if the stretch before it was taken too.
    """
    passed, before = 0, np.append(np.full(REACH, PAD, np.int32), START)
    for text in documents:
        own = words(text)
        for start in range(-passed % every * STRETCH, len(own) + 1, STRETCH * every):
            part = b" ".join(own[start:start + STRETCH]).decode("utf-8", "replace")
            ids = np.frombuffer(word_tokenizer(model.path).encode([part])[0], "<u4")
            numbers = model.numbers[np.append(ids, END_ID) if start + STRETCH > len(own) else ids]
            seen = before if not start else seen[-len(before):] if every == 1 else seen[:0]
            seen = np.concatenate([seen, numbers])
            yield seen
        passed += len(own) // STRETCH + 1


def learn_everywhere(rows: DataFrame, model: TextModel, every: int = 1) -> TextModel:
    """Go on training in every task, on one stretch in ``every`` of all texts, and average what the tasks learned.

    Every id's weights are averaged by how often the tasks have seen it, so an id that only one task knows
    keeps all that this task learned.
    """
    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = AttentionModel(model.model.size, weights={k: v.copy() for k, v in model.model.weights.items()})
        parts = (t for frame in frames for t in texts(frame))
        moved, count = learn_on(own, map(windows_within, stretches(parts, model, every)))
        cuts = range(0, len(moved), SLICE)
        yield pd.DataFrame({"slice": range(len(cuts)), "moved": [(moved * count)[k:k + SLICE].tobytes() for k in cuts],
                            "count": [count[k:k + SLICE].tobytes() for k in cuts]})

    def total(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            for k, *sides in frame.itertuples(index=False):
                sums[k] = sums.get(k, 0) + np.array([np.frombuffer(side, np.float32) for side in sides], np.float64)
        yield pd.DataFrame({"slice": list(sums), "moved": [(m / np.maximum(n, 1)).astype(np.float32).tobytes() for m, n in sums.values()],
                            "count": [b""] * len(sums)})

    schema = "slice int, moved binary, count binary"
    found = rows.mapInPandas(learn, schema).repartition("slice").mapInPandas(total, schema).collect()
    if not found:
        return model
    moved = np.frombuffer(b"".join(r["moved"] for r in sorted(found, key=lambda r: r["slice"])), np.float32)
    weights, at = {}, 0
    for name in sorted(model.model.weights):
        old = model.model.weights[name]
        weights[name] = old + moved[at:at + old.size].reshape(old.shape)
        at += old.size
    return TextModel(model.ids, AttentionModel(model.model.size, weights=weights), model.path)


def _word_numbers(part: pd.DataFrame, hashes: WordHashes, frequent: np.ndarray):
    """Hashes of all words and ends, the row of each, and its place among frequent words (-1: none)."""
    documents = [t.encode("utf-8", "replace").lower().split() for t in texts(part)]
    sizes = np.array([len(d) + 1 for d in documents])
    found = np.full(sizes.sum(), END)
    inner = np.ones(len(found), bool)
    inner[np.cumsum(sizes) - 1] = False
    found[inner] = hashes.of([w for d in documents for w in d])
    place = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
    return found, np.repeat(np.arange(len(documents)), sizes), np.where(frequent[place] == found, place, -1), sizes


def score_documents(documents: DataFrame, learned: Column, text: str = "text", key: str = "doc_id",
                    sample: int = 2_500, steps: int = 600, tokenizer: str | None = None) -> DataFrame:
    """One row per document with its log10 probabilities.

    ``learned`` is a condition on ``doc_id`` that picks the training documents. Columns: ``doc_id``;
    ``n_tokens``, its words (A-Z lower-cased) and its end; ``n_known``, those that occur in training
    documents; ``train_tokens``, the tokens of all training documents; ``base_score`` by add-one smoothed
    word counts; and ``score`` by the attention model. That model starts with ``steps`` steps on about
    ``sample`` documents and then learns from every word of all training texts. Null texts count as empty,
    repeated rows are scored one by one, and other columns are ignored.
    """
    path = tokenizer or tokenizer_path()
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.withColumn("learned", F.coalesce(learned, F.lit(False)))
    training = rows.filter("learned").select(F.col("doc_id").alias("key"), "text")
    frequent = frequent_words(training, sample)
    places = len(frequent) + 1  # the last one counts all other words

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, total, holds = WordHashes(), np.zeros(places, np.int64), np.zeros(ALL_IDS, np.int64)

        def note_ids():
            ids = word_tokenizer(path).encode([b" ".join(hashes).decode("utf-8", "replace")])[0]
            holds[np.frombuffer(ids, "<u4")] = 1
            hashes.clear()

        for frame in frames:
            for part in portions(frame):
                total += np.bincount(_word_numbers(part, hashes, frequent)[2] % places, minlength=places)
                if len(hashes) > REMEMBERED // 2:
                    note_ids()
        note_ids()
        sums = np.concatenate([total, holds])
        found = np.flatnonzero(sums)
        yield pd.DataFrame({"place": found, "count": sums[found]})

    counts = np.zeros(places + ALL_IDS, np.int64)  # of frequent words, and of the tasks that hold each subword id
    for row in training.mapInPandas(count, "place int, count long").groupBy("place").agg(F.sum("count").alias("count")).collect():
        counts[row["place"]] = row["count"]
    counts, holders = counts[:places], counts[places:]
    model = learn_everywhere(training, first_model(training, sample, steps, path, np.flatnonzero(holders > 1)))
    train_tokens = int(counts.sum())
    logs, known = np.log10(counts[:-1] + 1.0), counts[:-1] > 0
    buckets = np.uint64(bucket_count(documents.sparkSession))
    figures = "row long, doc_id long, n_tokens long, n_known long, log_count double, score double, words long"
    columns = ["bucket", "kind", "c0", "c1", "c2", "c3", *FIGURES]

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, number = WordHashes(), TaskContext.get().partitionId() << 36
        for frame in frames:
            for part in portions(frame):
                row = number + np.arange(len(part))  # names the row in the exchange, as keys may repeat
                number += len(part)
                found, owner, place, sizes = _word_numbers(part, hashes, frequent)
                common = place >= 0
                sums = np.bincount(owner[common], weights=logs[place[common]], minlength=len(part))
                hits = np.bincount(owner[common], weights=known[place[common]], minlength=len(part))
                ours = list(texts(part))
                scores = np.concatenate([model.score(ours[at:at + TOGETHER]) for at in range(0, len(ours), TOGETHER)])
                ids = part["doc_id"].astype("Int64")
                yield pd.DataFrame({"bucket": (row % int(buckets)).astype(np.int32), "kind": DOCUMENTS,
                                    "row": row, "doc_id": ids.to_numpy(), "n_tokens": sizes, "n_known": hits.astype(np.int64),
                                    "log_count": sums, "score": scores}).reindex(columns=columns)
                rare = np.flatnonzero(~common)
                rare = rare[np.lexsort((owner[rare], found[rare]))]
                new = np.ones(len(rare), bool)
                new[1:] = (found[rare[1:]] != found[rare[:-1]]) | (owner[rare[1:]] != owner[rare[:-1]])
                first = np.flatnonzero(new)
                times = np.diff([*first, len(rare)]).astype(np.int32)
                rare = rare[first]
                learns = part["learned"].to_numpy(bool)[owner[rare]]
                yield by_bucket(found[rare] % buckets, WORDS, found[rare], row[owner[rare]], np.where(learns, times, -times)).reindex(columns=columns)

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for frame in frames:
            own = frame["kind"] == DOCUMENTS
            if own.any():
                yield frame[own]
            held.append(frame.loc[~own, ["c0", "c1", "c2"]])
        if not held:
            return
        held = pd.concat(held)
        found, row, times = column(held, "c0", np.uint64), column(held, "c1", np.int64), column(held, "c2", np.int32)
        seen, place = np.unique(found, return_inverse=True)
        total = np.bincount(place, weights=np.maximum(times, 0), minlength=len(seen))
        rows, owner = np.unique(row, return_inverse=True)
        times = np.abs(times)
        yield by_bucket(rows % int(buckets), WORDS, rows, np.bincount(owner, times * (total[place] > 0), len(rows)),
                        np.bincount(owner, times * np.log10(total[place] + 1), len(rows))).reindex(columns=columns)
        yield pd.DataFrame({"bucket": [0], "kind": DOCUMENTS, "row": [-1], "words": [int((total > 0).sum())]}).reindex(columns=columns)

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The documents' own figures plus those of their less frequent words."""
        held = pd.concat([pd.DataFrame(columns=columns), *frames], ignore_index=True)
        own = held.loc[held["kind"] == DOCUMENTS, FIGURES].sort_values("row", ignore_index=True)
        packed = held[held["kind"] == WORDS]
        rows = own["row"].to_numpy(np.int64)
        place = np.searchsorted(rows, column(packed, "c0", np.int64))
        for name, part in (("n_known", "c1"), ("log_count", "c2")):
            own[name] = own[name].astype(float) + np.bincount(place, column(packed, part, np.float64), len(rows))
        yield own

    gathered = (rows.mapInPandas(score, f"{PACKED}, {figures}").repartition("bucket")
                .mapInPandas(gather, f"{PACKED}, {figures}").repartition("bucket").mapInPandas(add, figures))
    gathered = checkpoint(gathered)
    distinct = int(known.sum()) + (gathered.filter("row = -1").agg(F.sum("words")).first()[0] or 0)
    smoothing = float(np.log10(train_tokens + distinct + 1))
    return gathered.filter("row >= 0").select(
        "doc_id", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_count") - F.col("n_tokens") * smoothing).alias("base_score"), "score")
