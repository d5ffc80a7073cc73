"""Text quality scores: kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel over the statistics of a whole
text. Each task sums the normal equations of its rows, the sums are added and solved once,
and an isotonic fit on rows kept apart turns the ridge output into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.text import bounded_sample, texts

TASKS = 12  #: tasks that sum the normal equations of the bounded sample
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def statistics(text: str) -> list[float]:
    """Statistics of a whole text: its length, characters, words, repetition and lines."""
    raw = text.encode("utf-8", "replace")
    if not raw:
        return [0.0] * 14
    bytes_seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = len(raw)
    words = raw.split()
    count = max(len(words), 1)
    tally = Counter(words)
    top = max(tally.values(), default=0)
    lines = raw.split(b"\n")
    letters = int(bytes_seen[_LETTER].sum())
    spaces = int(bytes_seen[32] + bytes_seen[9:14].sum())
    upper, digits = int(bytes_seen[65:91].sum()), int(bytes_seen[48:58].sum())
    stops = int(bytes_seen[46] + bytes_seen[44])
    symbols = size - letters - spaces - digits - stops
    return [np.log1p(count), size / count, letters / size, upper / size, digits / size,
            stops / count, symbols / size, np.log1p(symbols), len(tally) / count,
            np.log(len(tally) + 1) / np.log(count + 2), top / count, len(set(lines)) / len(lines),
            np.log1p(count / len(lines)), spaces / size]


@dataclass(frozen=True)
class QualityModel:
    """Scaling, random frequencies, ridge weights and the steps of the isotonic fit."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return _features((stats - self.mean) / self.scale, self.frequencies, self.phases) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of statistics."""
        return np.interp(self.raw(stats), self.steps, self.levels)


def _features(scaled: np.ndarray, frequencies: np.ndarray, phases: np.ndarray) -> np.ndarray:
    waves = np.cos(np.clip(scaled, -8, 8) @ frequencies + phases) * np.sqrt(2 / len(phases))
    return np.hstack([waves, np.ones((len(scaled), 1))])


def isotonic(values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: rising levels and the mean value of each pooled block."""
    order = np.argsort(values, kind="stable")
    blocks: list[list[float]] = []  # sum of labels, count, sum of values
    for v, y in zip(values[order], labels[order]):
        blocks.append([float(y), 1.0, float(v)])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    table = np.array(blocks).reshape(-1, 3)
    return table[:, 2] / table[:, 1], table[:, 0] / table[:, 1]


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
                sample: int = 20_000, waves: int = 384, ridge: float = 1e-3, seed: int = 11) -> QualityModel:
    """Fit on a sample of about ``sample`` labelled documents (labels 0 and 1; nulls are left out).

    One row in five, chosen by key, is kept for the isotonic fit.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label"))
    rows = bounded_sample(rows.filter("label IS NOT NULL"), "key", sample)
    rows = rows.withColumn("apart", F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(5)) == 0)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"stats": [statistics(t) for t in texts(frame)],
                                    "label": frame["label"].astype(float), "apart": frame["apart"]})

    measured = rows.repartition(TASKS).mapInPandas(
        measure, "stats array<double>, label double, apart boolean").persist()
    size = len(statistics(""))
    moments = measured.agg(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    mean = np.array([v or 0.0 for v in moments[:size]])
    scale = np.array([v or 1.0 for v in moments[size:]])
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(0, 1 / np.sqrt(size), (size, waves))
    phases = rng.uniform(0, 2 * np.pi, waves)

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram, moment = np.zeros((waves + 1, waves + 1)), np.zeros(waves + 1)
        for frame in frames:
            frame = frame[~frame["apart"]]
            if len(frame):
                x = _features((np.stack(frame["stats"].to_numpy()) - mean) / scale, frequencies, phases)
                gram += x.T @ x
                moment += x.T @ frame["label"].to_numpy()
        yield pd.DataFrame({"gram": [gram.tobytes()], "moment": [moment.tobytes()]})

    gram, moment = ridge * np.eye(waves + 1), np.zeros(waves + 1)
    for part in measured.mapInPandas(equations, "gram binary, moment binary").toLocalIterator():
        gram += np.frombuffer(part["gram"]).reshape(gram.shape)
        moment += np.frombuffer(part["moment"])
    model = QualityModel(mean, scale, frequencies, phases, np.linalg.solve(gram, moment),
                         np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    kept = measured.filter("apart").select("stats", "label").toPandas()
    measured.unpersist()
    if len(kept):
        steps, levels = isotonic(model.raw(np.stack(kept["stats"].to_numpy())), kept["label"].to_numpy())
        model = QualityModel(mean, scale, frequencies, phases, model.weights, steps, levels)
    return model


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its key, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 up).

    Null texts count as empty. Repeated rows are kept and other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                values = model.score(np.array([statistics(t) for t in texts(frame)]))
                yield pd.DataFrame({"doc_id": frame["doc_id"], "score": values,
                                    "predicted": (values >= 0.5).astype(np.int32)})

    return rows.mapInPandas(score, f"doc_id {id_type}, score double, predicted int")
