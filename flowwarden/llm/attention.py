"""A small causal self-attention model of token ids, in numpy.

The next id is predicted from the ones before it in a window: one attention head mixes their
value vectors, the last id adds its own, and a two-step softmax (first a class of ids, then
the id within it) gives exact probabilities at a small cost.
"""

from __future__ import annotations

import numpy as np

REACH = 8            #: ids scored by one window; it also sees as many before them
WIDTH = 24           #: length of all vectors
CLASS_SIZE = 48      #: ids of one class
PAD, START = 0, 1    #: model numbers that stand before a text; ids follow from 2 on
TOGETHER = 1024      #: windows scored at once
_HIDDEN = np.float32(-1e9)


def blocks_of(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of REACH inputs and the numbers to predict from each, PAD where there is none.

    A block of PAD stands before every text; each block and the one before it form a window, so
    windows overlap and every number is predicted once.
    """
    inputs, targets = [], []
    for text in texts:
        rest = np.zeros(-len(text) % REACH, np.int32)
        inputs += [np.zeros(REACH, np.int32), [START][:len(text)], text[:-1], rest]
        targets += [np.zeros(REACH, np.int32), text, rest]
    return (np.concatenate(inputs).astype(np.int32).reshape(-1, REACH),
            np.concatenate(targets).astype(np.int32).reshape(-1, REACH))


def _squash(x: np.ndarray) -> np.ndarray:
    """Softsign: between -1 and 1 like the hyperbolic tangent, but much cheaper."""
    return x / (1 + np.abs(x))


class AttentionModel:
    """Weights by name; ``size`` counts the model's numbers, PAD and START included."""

    def __init__(self, size: int, seed: int = 3, weights: dict[str, np.ndarray] | None = None):
        self.size, self.classes = size, -(-size // CLASS_SIZE)
        if weights is None:
            rng = np.random.default_rng(seed)
            small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
            weights = {"query": small(size, WIDTH), "key": small(size, WIDTH), "value": small(size, WIDTH),
                       "last": small(size, WIDTH), "place": np.zeros((REACH, 2 * REACH), np.float32),
                       "first": small(WIDTH, self.classes), "first_bias": np.zeros(self.classes, np.float32),
                       "second": small(self.classes, WIDTH, CLASS_SIZE),
                       "second_bias": np.zeros((self.classes, CLASS_SIZE), np.float32)}
            used = size - (self.classes - 1) * CLASS_SIZE
            weights["second_bias"][-1, used:] = _HIDDEN
        self.weights = weights
        self.causal = np.where(np.arange(2 * REACH) <= np.arange(REACH)[:, None] + REACH, np.float32(0), _HIDDEN)

    def _attend(self, inputs: np.ndarray):
        w, now = self.weights, inputs[:, REACH:]
        query, key, value = w["query"][now], w["key"][inputs], w["value"][inputs]
        scores = query @ key.transpose(0, 2, 1) + (w["place"] + self.causal)
        scores += np.where(inputs == PAD, _HIDDEN, np.float32(0))[:, None, :]
        scores -= scores.max(axis=2, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        hidden = _squash(scores @ value + w["last"][now])
        return query, key, value, scores, hidden

    def log_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of every number of some texts, one text after another."""
        if not texts:
            return np.empty(0, np.float32)
        inputs, targets = blocks_of(texts)
        w, out = self.weights, np.zeros(targets.shape, np.float32)
        table = np.hstack([w["query"], w["last"], w["key"], w["value"]])
        # arrays are used again for every part, which saves the system from clearing memory each time
        rows = np.empty(((TOGETHER + 1) * REACH, 4 * WIDTH), np.float32)
        shares = np.empty((TOGETHER, REACH, 2 * REACH), np.float32)
        hidden = np.empty((TOGETHER, REACH, WIDTH), np.float32)
        for at in range(1, len(inputs), TOGETHER):
            ids = inputs[at - 1:at + TOGETHER]
            count = len(ids) - 1
            own = np.take(table, ids.ravel(), axis=0, out=rows[:ids.size], mode="clip").reshape(-1, REACH, 4 * WIDTH)
            now, (step, row, item) = own[1:], own.strides
            window = np.lib.stride_tricks.as_strided(own, (count, 2 * REACH, 4 * WIDTH), (step, row, item))
            scores = np.matmul(now[:, :, :WIDTH], window[:, :, 2 * WIDTH:3 * WIDTH].transpose(0, 2, 1), out=shares[:count])
            scores += w["place"] + self.causal
            empty = np.flatnonzero((ids == PAD).any(axis=1))
            for side, blocks in ((0, empty[empty < count]), (1, empty[empty > 0] - 1)):
                scores[blocks, :, side * REACH:(side + 1) * REACH] += np.where(ids[blocks + side] == PAD, _HIDDEN, np.float32(0))[:, None]
            scores -= scores.max(axis=2, keepdims=True)
            np.exp(scores, out=scores)
            total = scores.sum(axis=2, keepdims=True)
            mixed = np.matmul(scores, window[:, :, 3 * WIDTH:], out=hidden[:count])
            mixed /= total
            mixed += now[:, :, WIDTH:2 * WIDTH]
            out[at:at + count] = self._choose(_squash(mixed).reshape(-1, WIDTH), targets[at:at + count].ravel())[0].reshape(-1, REACH)
        return out[targets != PAD]

    def _choose(self, hidden: np.ndarray, targets: np.ndarray, learn: bool = False):
        """Log-probabilities of both softmax steps; with ``learn`` also all gradients."""
        w, group, place = self.weights, targets // CLASS_SIZE, targets % CLASS_SIZE
        rows = np.arange(len(targets))
        first = hidden @ w["first"] + w["first_bias"]
        chosen = first[rows, group]
        np.exp(first, out=first)
        total = first @ np.ones(first.shape[1], first.dtype)
        result = chosen - np.log(total)
        gradients = {}
        if learn:
            first /= -total[:, None]
            first[rows, group] += 1
            first[targets == PAD] = 0
            back = first @ w["first"].T
            gradients = {"first": hidden.T @ first, "first_bias": first.sum(axis=0),
                         "second": np.zeros_like(w["second"]), "second_bias": np.zeros_like(w["second_bias"])}
        order = np.argsort(group.astype(np.int16), kind="stable")
        edges = np.searchsorted(group[order], np.arange(self.classes + 1))
        for c in np.flatnonzero(np.diff(edges)):
            own = order[edges[c]:edges[c + 1]]
            scores = hidden[own] @ w["second"][c] + w["second_bias"][c]
            chosen = scores[np.arange(len(own)), place[own]]
            np.exp(scores, out=scores)
            total = scores @ np.ones(CLASS_SIZE, scores.dtype)
            result[own] += chosen - np.log(total)
            if learn:
                scores /= -total[:, None]
                scores[np.arange(len(own)), place[own]] += 1
                scores[targets[own] == PAD] = 0
                back[own] += scores @ w["second"][c].T
                gradients["second"][c] = hidden[own].T @ scores
                gradients["second_bias"][c] = scores.sum(axis=0)
        return (result, back, gradients) if learn else (result, None, None)

    def gradients(self, inputs: np.ndarray, targets: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log-probability of the targets and its gradient for every weight."""
        query, key, value, shares, hidden = self._attend(inputs)
        flat = hidden.reshape(-1, WIDTH)
        found, back, out = self._choose(flat, targets.ravel(), learn=True)
        back = (back * (1 - np.abs(flat)) ** 2).reshape(hidden.shape)
        to_shares = back @ value.transpose(0, 2, 1)
        to_scores = shares * (to_shares - (to_shares * shares).sum(axis=2, keepdims=True))
        now = inputs[:, REACH:]
        for name, ids, own in (("last", now, back), ("query", now, to_scores @ key),
                               ("key", inputs, to_scores.transpose(0, 2, 1) @ query),
                               ("value", inputs, shares.transpose(0, 2, 1) @ back)):
            order = np.argsort(ids.ravel(), kind="stable")
            seen, first = np.unique(ids.ravel()[order], return_index=True)
            out[name] = np.zeros_like(self.weights[name])
            out[name][seen] = np.add.reduceat(own.reshape(-1, WIDTH)[order], first, axis=0)
        out["place"] = to_scores.sum(axis=0)
        count = max(int((targets != PAD).sum()), 1)
        return float(found[targets.ravel() != PAD].sum()) / count, {k: v / count for k, v in out.items()}


class Learner:
    """Adam steps on the weights of a model."""

    def __init__(self, model: AttentionModel):
        self.model, self.step = model, 0
        self.mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
        self.spread = {k: np.zeros_like(v) for k, v in model.weights.items()}

    def learn(self, inputs: np.ndarray, targets: np.ndarray, rate: float) -> None:
        self.step += 1
        _, gradients = self.model.gradients(inputs, targets)
        pace = np.float32(rate * np.sqrt(1 - 0.99 ** self.step) / (1 - 0.9 ** self.step))
        for name, g in gradients.items():
            self.mean[name] += np.float32(0.1) * (g - self.mean[name])
            self.spread[name] += np.float32(0.01) * (g * g - self.spread[name])
            self.model.weights[name] += pace * self.mean[name] / (np.sqrt(self.spread[name]) + np.float32(1e-8))


def train_attention(texts: list[np.ndarray], size: int, steps: int = 600, batch: int = 1024, rate: float = 0.01,
                    seed: int = 3) -> AttentionModel:
    """Train on texts given as model numbers, by Adam steps over random windows."""
    model, rng = AttentionModel(size, seed), np.random.default_rng(seed)
    texts = [t for t in texts if len(t)]
    if not texts:
        return model
    inputs, targets = blocks_of(texts)
    inputs, targets = np.hstack([inputs[:-1], inputs[1:]]), targets[1:]
    learner = Learner(model)
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(inputs), min(batch, len(inputs)))
        learner.learn(inputs[rows], targets[rows], rate * min(1.0, 2 * (1 - step / (steps + 1))))
    return model


def windows_within(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of a stretch of text and the numbers to predict from each; its first REACH + 1 numbers are only seen."""
    if len(numbers) < REACH + 2:
        return np.empty((0, 2 * REACH), np.int32), np.empty((0, REACH), np.int32)
    whole = np.append(numbers, np.zeros((REACH + 1 - len(numbers)) % REACH, np.int32))
    found = np.lib.stride_tricks.sliding_window_view(whole, 2 * REACH + 1)[::REACH]
    return found[:, :-1], found[:, REACH + 1:]


def flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    """All weights in one row, in the order of their names."""
    return np.concatenate([weights[name].ravel() for name in sorted(weights)])


def learn_on(model: AttentionModel, windows, batch: int = 1024, rate: float = 0.002) -> tuple[np.ndarray, np.ndarray]:
    """Train on a stream of windows; how far every weight moved, and how many ids it learned from.

    Weights of an id count its own occurrences, all others every id. So whoever averages several
    models can trust each one for the ids that it has seen.
    """
    before, learner = flat(model.weights), Learner(model)
    seen, asked = np.zeros(model.size, np.int64), np.zeros(model.classes * CLASS_SIZE, np.int64)
    held, size = [], 0

    def learn():
        inputs, targets = (np.concatenate(side) for side in zip(*held))
        for at in range(0, len(inputs), batch):
            learner.learn(inputs[at:at + batch], targets[at:at + batch], rate)
        np.add(seen, np.bincount(inputs.ravel(), minlength=len(seen)), out=seen)
        np.add(asked, np.bincount(targets[targets != PAD], minlength=len(asked)), out=asked)

    for inputs, targets in windows:
        if len(inputs):
            held.append((inputs, targets))
            size += len(inputs)
        if size >= batch:
            learn()
            held, size = [], 0
    if held:
        learn()
    own = {"first": asked.sum(), "first_bias": asked.sum(), "place": asked.sum(), "second_bias": asked.reshape(-1, CLASS_SIZE),
           "second": asked.reshape(-1, 1, CLASS_SIZE)} | dict.fromkeys(("query", "key", "value", "last"), seen[:, None])
    counts = {k: np.broadcast_to(own[k], w.shape).astype(np.float32) for k, w in model.weights.items()}
    return flat(model.weights) - before, flat(counts)
