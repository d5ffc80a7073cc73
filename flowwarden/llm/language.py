"""Language identification with hyperdimensional letter-trigram profiles.

Every letter has a fixed random vector of +1 and -1. A trigram's vector binds (multiplies)
its letters' vectors, each permuted by its place. A document's vector bundles (adds) those
of its trigrams, a language's prototype bundles its documents, and a document is given the
language whose prototype is nearest by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.text import bounded_sample, texts

UNKNOWN = "und"
SYMBOLS = 64  #: 0 separates words, 1-26 are a-z, the other letters share the rest
BLOCK = 256   #: documents bundled by one matrix product


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    """Symbol of every code point; 0 for all that are no letters."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = code - 96 if 97 <= code <= 122 else 27 + code % (SYMBOLS - 27)
    return table


@lru_cache(maxsize=4)
def _letter_vectors(dimensions: int, seed: int) -> np.ndarray:
    signs = np.random.default_rng(seed).integers(0, 2, (SYMBOLS, dimensions))
    return (signs * 2 - 1).astype(np.float32)


def trigrams(text: str) -> np.ndarray:
    """Trigram numbers of a text's letters, with one separator between words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    symbols = _symbol_table()[codes]
    if not symbols.any():
        return np.empty(0, np.int32)
    symbols = np.concatenate([[0], symbols, [0]]).astype(np.int32)
    symbols = symbols[np.concatenate([[True], (symbols[1:] > 0) | (symbols[:-1] > 0)])]
    return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]


def bundle(grams: list[np.ndarray], dimensions: int, seed: int) -> np.ndarray:
    """Unit-length document vectors, one row per trigram list (zeros if it is empty)."""
    letters = _letter_vectors(dimensions, seed)
    out = np.zeros((len(grams), dimensions), np.float32)
    for at in range(0, len(grams), BLOCK):
        part = grams[at:at + BLOCK]
        flat = np.concatenate(part)
        if not len(flat):
            continue
        counts = np.bincount(flat, minlength=SYMBOLS ** 3)
        used = np.flatnonzero(counts)
        place = np.zeros(SYMBOLS ** 3, np.int32)
        place[used] = np.arange(len(used))
        tally = np.stack([np.bincount(place[g], minlength=len(used)) for g in part]).astype(np.float32)
        first, second, third = used // SYMBOLS ** 2, used // SYMBOLS % SYMBOLS, used % SYMBOLS
        bound = np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]
        vectors = tally @ bound
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        out[at:at + BLOCK] = vectors / np.maximum(norms, 1e-12)
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Prototype vectors of the learned languages, in name order."""

    names: list[str]
    prototypes: np.ndarray
    seed: int

    def predict(self, documents: list[str]) -> tuple[list[str], np.ndarray]:
        """Nearest language of each text, and how clearly it wins (0 to 1)."""
        grams = [trigrams(t) for t in documents]
        if not self.names:
            return [UNKNOWN] * len(documents), np.zeros(len(documents))
        cosines = bundle(grams, self.prototypes.shape[1], self.seed) @ self.prototypes.T
        best = cosines.argmax(axis=1)
        odds = np.exp(20 * (cosines - cosines.max(axis=1, keepdims=True)))
        shares = 1 / odds.sum(axis=1)
        has_letters = np.array([len(g) > 0 for g in grams], bool)
        names = [self.names[b] if ok else UNKNOWN for b, ok in zip(best, has_letters)]
        return names, np.where(has_letters, shares, 0.0).astype(float)


def fit_languages(documents: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  sample: int = 20_000, dimensions: int = 1024, seed: int = 7) -> LanguageModel:
    """Learn prototypes from a sample of about ``sample`` documents with a known language."""
    known = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    known = bounded_sample(known.filter("lang IS NOT NULL AND text IS NOT NULL"), "key", sample)

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            vectors = bundle([trigrams(t) for t in texts(frame)], dimensions, seed)
            for name in frame["lang"].unique():
                total = vectors[(frame["lang"] == name).to_numpy()].sum(axis=0, dtype=np.float64)
                sums[name] = sums.get(name, 0) + total
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": [v.tolist() for v in sums.values()]})

    sums: dict[str, np.ndarray] = {}
    for row in known.select("lang", "text").repartition(12).mapInPandas(
            partial, "lang string, vector array<double>").collect():
        sums[row["lang"]] = sums.get(row["lang"], 0) + np.array(row["vector"])
    names = sorted(n for n, v in sums.items() if np.any(v))
    prototypes = np.array([sums[n] / np.linalg.norm(sums[n]) for n in names], np.float32)
    return LanguageModel(names, prototypes.reshape(len(names), dimensions), seed)


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text",
                       key: str = "doc_id") -> DataFrame:
    """One row per document: its key, ``lang_pred`` and ``score``.

    Null texts and texts without a letter get ``und`` with score 0. Other columns of the
    input are ignored, repeated rows are kept, and an empty table gives an empty result.
    """
    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BLOCK):
                part = frame.iloc[at:at + BLOCK]
                names, scores = model.predict(list(texts(part)))
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "lang_pred": names, "score": scores})

    return rows.mapInPandas(predict, f"doc_id {id_type}, lang_pred string, score double")
