"""Toxic span tagging with a linear-chain conditional random field.

The field tags each token as clean or toxic. Its training tags come from labelled
documents: words that occur far more often in toxic than in clean documents are toxic
tokens where they stand in a toxic document. Forward-backward marginals give each token's
probability; a document's score and its offending offsets are derived from them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.text import bounded_sample, texts

CHAIN = 64      #: tokens of one chain; longer texts are cut into chains of this length
TOGETHER = 500  #: documents whose chains are passed over at once
RARE_LIFT = 8   #: how many times likelier a word must be in toxic than in clean documents
MIN_SHARE = 0.03  #: of toxic documents that must hold such a word
MIN_DOCUMENTS = 3
PLAIN_CHAINS = 12  #: one chain in so many is trained on if it has no such word
#: ASCII letters and all bytes of other scripts make up tokens; the rest separates them
_SEPARATORS = bytes(32 if b < 65 or 90 < b < 97 or 122 < b < 128 else b for b in range(256))
_TOKEN = re.compile(rb"[^ ]+")


def _letters(text: str) -> bytes:
    return text.encode("utf-8", "replace").lower().translate(_SEPARATORS)


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, the weight of all other words, tag transitions and document weights."""

    index: dict[bytes, int]
    emissions: np.ndarray      # log-odds of "toxic" per word; entry 0 is for all other words
    transitions: np.ndarray    # 2 x 2 scores of a tag after a tag
    document: np.ndarray       # weights of the document features and a constant

    def marginals(self, documents: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of "toxic" for every token of texts given as word numbers."""
        lengths = np.array([len(ids) for ids in documents], np.int64)
        chains = -(-lengths // CHAIN)
        starts = np.cumsum(chains) * CHAIN - chains * CHAIN
        ids = np.full(int(chains.sum()) * CHAIN, -1, np.int32)
        for start, own in zip(starts, documents):
            ids[start:start + len(own)] = own
        ids = ids.reshape(-1, CHAIN)
        inside = ids >= 0
        forward, backward = _passes(self.emissions[np.maximum(ids, 0)], inside, self.transitions)
        found = _sigmoid(forward + backward).reshape(-1)
        return [found[start:start + n] for start, n in zip(starts, lengths)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _passes(scores: np.ndarray, inside: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of the two tags from the left (with the token itself) and from the right."""
    t = transitions
    scores, inside = scores.T.copy(), inside.T.copy()  # a row for each place, so that steps read whole rows
    forward, backward = np.empty_like(scores), np.zeros_like(scores)
    forward[0] = scores[0]
    for k in range(1, len(scores)):
        before = forward[k - 1]
        forward[k] = scores[k] + np.logaddexp(t[0, 1], t[1, 1] + before) - np.logaddexp(t[0, 0], t[1, 0] + before)
    for k in range(len(scores) - 2, -1, -1):
        after = backward[k + 1] + scores[k + 1]
        step = np.logaddexp(t[1, 0], t[1, 1] + after) - np.logaddexp(t[0, 0], t[0, 1] + after)
        backward[k] = np.where(inside[k + 1], step, 0.0)
    return forward.T, backward.T


def _fit_field(chains: np.ndarray, inside: np.ndarray, tags: np.ndarray, size: int,
               steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood by gradient ascent: observed minus expected counts."""
    emissions, transitions = np.zeros(size), np.zeros((2, 2))
    emissions[0] = -3.0
    speed = [np.full(size, 1e-3), np.full((2, 2), 1e-3)]
    pair = inside[:, 1:]
    seen = [np.array([[np.sum((tags[:, :-1] == a) & (tags[:, 1:] == b) & pair) for b in (0, 1)] for a in (0, 1)], float),
            np.bincount(chains[inside], weights=tags[inside], minlength=size)]
    total = max(int(inside.sum()), 1)
    for _ in range(steps):
        scores = emissions[chains]
        forward, backward = _passes(scores, inside, transitions)
        expected = np.bincount(chains[inside], weights=_sigmoid(forward + backward)[inside], minlength=size)
        # pair marginals from the left odds, the transition and the right odds
        left, right = forward[:, :-1], (scores + backward)[:, 1:]
        table = np.stack([np.full_like(left, transitions[0, 0]), transitions[0, 1] + right,
                          transitions[1, 0] + left, transitions[1, 1] + left + right])
        table = np.exp(table - table.max(axis=0))
        pairs = ((table / table.sum(axis=0)) * pair).sum(axis=(1, 2)).reshape(2, 2)
        for value, gradient, pace, rate in ((emissions, seen[1] - expected - 0.05 * emissions, speed[0], 0.5),
                                            (transitions, (seen[0] - pairs) / total * 100 - 0.05 * transitions, speed[1], 0.1)):
            pace += gradient ** 2
            value += rate * gradient / np.sqrt(pace)
    return emissions, transitions


def _document_features(marginals: np.ndarray) -> list[float]:
    if not len(marginals):
        return [0.0, 0.0, 0.0, 1.0]
    expected = float(marginals.sum())
    return [np.log1p(expected), float(marginals.max()), min(100 * expected / len(marginals), 10.0), 1.0]


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge-damped Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = _sigmoid(x @ weights)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        weights += np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * weights)
    return weights


def train(documents: list[str], labels: np.ndarray, steps: int = 50) -> ToxicityModel:
    """Train on labelled documents held in memory (a bounded sample)."""
    tokens = [_letters(t).split() for t in documents]
    with_word = (Counter(), Counter())
    for words, y in zip(tokens, labels):
        with_word[int(y)].update(set(words))
    toxic, clean = max(int(labels.sum()), 1), max(int((1 - labels).sum()), 1)
    offending = {w for w, n in with_word[1].items() if n >= max(MIN_DOCUMENTS, MIN_SHARE * toxic)
                 and (n + 0.5) / toxic > RARE_LIFT * (with_word[0][w] + 0.5) / clean}
    common = [w for w, _ in (with_word[0] + with_word[1]).most_common(5_000)]
    index = {w: k + 1 for k, w in enumerate(dict.fromkeys([*sorted(offending), *common]))}
    chains, tags = [], []
    for words, y in zip(tokens, labels):
        ids = np.array([index.get(w, 0) for w in words], np.int32)
        marks = np.array([w in offending for w in words], np.int8) * int(y)
        for at in range(0, len(ids), CHAIN):
            plain = not any(w in offending for w in words[at:at + CHAIN])
            if plain and (at // CHAIN + len(ids)) % PLAIN_CHAINS:
                continue
            chains.append(np.pad(ids[at:at + CHAIN], (0, max(0, at + CHAIN - len(ids))), constant_values=-1))
            tags.append(np.pad(marks[at:at + CHAIN], (0, max(0, at + CHAIN - len(ids)))))
    chains = np.array(chains, np.int32).reshape(-1, CHAIN)
    inside = chains >= 0
    emissions, transitions = _fit_field(np.maximum(chains, 0), inside, np.array(tags).reshape(-1, CHAIN),
                                        len(index) + 1, steps)
    model = ToxicityModel(index, emissions, transitions, np.zeros(4))
    ids = [np.array([index.get(w, 0) for w in words], np.int32) for words in tokens]
    features = [_document_features(m) for m in model.marginals(ids)]
    return ToxicityModel(index, emissions, transitions, _logistic(np.array(features).reshape(-1, 4), labels))


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
                 sample: int = 6_000) -> ToxicityModel:
    """Train on a sample of about ``sample`` labelled documents (labels 0 and 1; nulls are left out)."""
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label"))
    rows = bounded_sample(rows.filter("label IS NOT NULL AND text IS NOT NULL"), "key", sample)

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat([pd.DataFrame({"key": [], "text": [], "label": []}), *frames]).sort_values("key")
        m = train(list(frame["text"]), frame["label"].to_numpy(float))
        yield pd.DataFrame({"words": [list(m.index)], "emissions": [m.emissions.tolist()],
                            "transitions": [m.transitions.ravel().tolist()], "document": [m.document.tolist()]})

    fitted = rows.repartition(1).mapInPandas(
        fit, "words array<binary>, emissions array<double>, transitions array<double>, document array<double>").collect()
    if not fitted:  # no labelled documents
        return train([], np.empty(0))
    fitted = fitted[0]
    return ToxicityModel({bytes(w): k + 1 for k, w in enumerate(fitted["words"])}, np.array(fitted["emissions"]),
                         np.array(fitted["transitions"]).reshape(2, 2), np.array(fitted["document"]))


def tag_texts(model: ToxicityModel, documents: list[str], threshold: float) -> tuple[np.ndarray, list[list[dict]]]:
    """Scores and toxic spans of some texts."""
    letters = [_letters(t) for t in documents]
    find = model.index.get
    marginals = model.marginals([np.array([find(w, 0) for w in t.split()], np.int32) for t in letters])
    spans = []
    for text, own in zip(letters, marginals):
        hits = np.flatnonzero(own >= threshold)
        places = [m.span() for m in _TOKEN.finditer(text)] if len(hits) else []
        spans.append([{"start": places[k][0], "end": places[k][1], "probability": float(own[k])} for k in hits])
    features = np.array([_document_features(m) for m in marginals]).reshape(-1, 4)
    return _sigmoid(features @ model.document), spans


def tag_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", key: str = "doc_id",
                 threshold: float = 0.5) -> DataFrame:
    """One row per document: its key, ``score``, ``predicted`` and the offending ``spans``.

    A span has its ``start`` and ``end`` as byte offsets in the UTF-8 text and its ``probability``.
    Null texts count as empty and have no spans. Repeated rows are kept and other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def tag(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), TOGETHER):
                part = frame.iloc[at:at + TOGETHER]
                scores, spans = tag_texts(model, list(texts(part)), threshold)
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": scores,
                                    "predicted": (scores >= 0.5).astype(np.int32), "spans": spans})

    return rows.mapInPandas(tag, f"doc_id {id_type}, score double, predicted int, "
                                 "spans array<struct<start: long, end: long, probability: double>>")
