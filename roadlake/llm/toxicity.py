"""Toxicity scores from a small recurrent network, trained and run in numpy.

A text is read in overlapping windows of words. Each word comes in as numbers for the word
itself and for its first and last characters, so that unseen endings of a known stem still tell.
Gated recurrent units read a window in both directions, attention weighs their states into one
vector, and a logistic layer scores it. A text is as toxic as its worst window.

The inputs start from how much more often toxic training texts hold the word or characters; a
training text's own share is left out of its inputs, so the network cannot learn texts by heart.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.words import ALPHANUMERIC, Words, text_slices

BUCKETS = 1 << 18  # for each kind of input
KINDS = 5
WINDOW, STRIDE = 24, 12
_BATCH = 2048


def _inputs(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word, its first 4, 5 and 6 bytes and its last 4, and where texts begin."""
    words = Words(texts, ALPHANUMERIC, fold=True)
    a, b = words.starts, words.ends
    spans = [(a, b), (a, np.minimum(a + 4, b)), (a, np.minimum(a + 5, b)), (a, np.minimum(a + 6, b)), (np.maximum(b - 4, a), b)]
    codes = words.hashes(*spans)
    return np.stack([(c % np.uint64(BUCKETS)).astype(np.int32) + k * BUCKETS for k, c in enumerate(codes)], 1), words.offsets


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _window_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of every window; each text with words has at least one."""
    sizes = np.diff(offsets)
    counts = np.where(sizes > 0, 1 + np.ceil(np.maximum(sizes - WINDOW, 0) / STRIDE), 0).astype(int)
    owner = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return offsets[owner] + number * STRIDE, owner


class _Network:
    """Parameters by name, the forward pass and its gradients. Arrays are (time, window, unit)."""

    def __init__(self, inputs: int, hidden: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.hidden = hidden
        self.p = {}
        for way in "fb":  # forward and backward in time
            self.p |= {f"x{way}": draw(inputs, 3 * hidden), f"h{way}": draw(hidden, 3 * hidden), f"c{way}": np.zeros(3 * hidden, np.float32)}
        self.p |= {"a": draw(2 * hidden, hidden), "v": draw(hidden), "o": draw(2 * hidden), "d": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        n, p = self.hidden, self.p
        gates = x @ p[f"x{way}"] + p[f"c{way}"]
        weights, state = p[f"h{way}"], np.zeros((x.shape[1], n), np.float32)
        states = np.empty((*x.shape[:2], n), np.float32)
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            both = _sigmoid(gates[t, :, : 2 * n] + state @ weights[:, : 2 * n])
            update, reset = both[:, :n], both[:, n:]
            fresh = np.tanh(gates[t, :, 2 * n :] + (reset * state) @ weights[:, 2 * n :])
            if keep is not None:
                keep.append((t, state, update, reset, fresh))
            state = state + update * (fresh - state)
            states[t] = state
        return states

    def forward(self, x: np.ndarray, real: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Scores (before the logistic) of windows; ``real`` marks words, as opposed to padding."""
        steps = {w: [] if keep is not None else None for w in "fb"}
        states = np.concatenate([self._read(x, w, steps[w]) for w in "fb"], 2)
        bent = np.tanh(states @ self.p["a"])
        share = np.where(real, bent @ self.p["v"], -30)
        share = np.exp(share - share.max(0))
        share /= share.sum(0)
        pooled = (share[..., None] * states).sum(0)
        if keep is not None:
            keep |= {"steps": steps, "states": states, "bent": bent, "share": share, "pooled": pooled}
        return pooled @ self.p["o"] + self.p["d"]

    def gradients(self, x: np.ndarray, keep: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the parameters for the scores' gradient ``error``."""
        n, p, states, share = self.hidden, self.p, keep["states"], keep["share"]
        g = {"o": keep["pooled"].T @ error, "d": error.sum(keepdims=True)}
        by_pooled = error[:, None] * p["o"]
        by_share = (states * by_pooled).sum(2)
        by_share = share * (by_share - (share * by_share).sum(0))
        g["v"] = np.einsum("tbn,tb->n", keep["bent"], by_share)
        by_bent = by_share[..., None] * p["v"] * (1 - keep["bent"] ** 2)
        g["a"] = np.einsum("tbi,tbj->ij", states, by_bent, optimize=True)
        by_states = share[..., None] * by_pooled + by_bent @ p["a"].T
        for k, way in enumerate("fb"):
            weights, later = p[f"h{way}"], np.zeros((x.shape[1], n), np.float32)
            by_gates = np.empty((*x.shape[:2], 3 * n), np.float32)
            g[f"h{way}"] = np.zeros_like(weights)
            for t, state, update, reset, fresh in reversed(keep["steps"][way]):
                later = later + by_states[t, :, k * n : (k + 1) * n]
                by_fresh = later * update * (1 - fresh**2)
                by_update = later * (fresh - state) * update * (1 - update)
                inner = by_fresh @ weights[:, 2 * n :].T
                by_both = np.concatenate([by_update, inner * state * reset * (1 - reset)], 1)
                g[f"h{way}"][:, : 2 * n] += state.T @ by_both
                g[f"h{way}"][:, 2 * n :] += (reset * state).T @ by_fresh
                by_gates[t] = np.concatenate([by_both, by_fresh], 1)
                later = later * (1 - update) + inner * reset + by_both @ weights[:, : 2 * n].T
            g[f"x{way}"] = np.einsum("tbi,tbj->ij", x, by_gates, optimize=True)
            g[f"c{way}"] = by_gates.sum((0, 1))
        return g


def _windows(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of the windows as (time, window, kind), 0 beyond each text's end, and the mask of real words."""
    places = starts + np.arange(WINDOW)[:, None]
    real = places < ends
    return np.where(real[..., None], values[np.minimum(places, len(values) - 1)], 0).astype(np.float32), real


@dataclass(frozen=True)
class ToxicityModel:
    """``leaning`` has the input number of each bucket; ``slope`` and ``shift`` turn scores into chances."""

    leaning: np.ndarray
    network: _Network
    slope: float = 1.0
    shift: float = 0.0

    def worst(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The largest window score of each text; -30 for a text without words."""
        starts, owner = _window_starts(offsets)
        found = np.full(len(offsets) - 1, -30.0)
        for i in range(0, len(starts), _BATCH):
            own = owner[i : i + _BATCH]
            np.maximum.at(found, own, self.network.forward(*_windows(values, starts[i : i + _BATCH], offsets[own + 1])))
        return found

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """The chance that each text is toxic."""
        found = [np.zeros(0)]
        for a, b in text_slices(texts):
            buckets, offsets = _inputs(texts[a:b])
            found.append(self.worst(self.leaning[buckets], offsets))
        return _sigmoid(self.slope * np.concatenate(found) + self.shift)


def _leaning(toxic: np.ndarray, clean: np.ndarray, n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
    """Log ratio of the shares of toxic and clean texts that hold a feature, drawn to 0 if few do."""
    rate = lambda count, of: (count + 0.5) / (of + 1)
    trust = np.minimum(1, (toxic + clean) / 3)
    return (trust * np.log(rate(toxic, n_toxic) / rate(clean, n_clean))).astype(np.float32)


def fit_toxicity(labelled: Sequence[tuple[str, int]], share: float = 0.1, hidden: int = 8, epochs: int = 6) -> ToxicityModel:
    """Fit on (text, 1 if toxic else 0); ``share`` is how much of all texts is toxic.

    Only a text's label is known, not which window earned it: at first every window of a toxic
    text counts as toxic, later only its worst one. At last the scores of whole texts are turned
    into chances. Without texts of both labels, every text scores 0.
    """
    y = np.array([label for _, label in labelled], int)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(np.zeros(KINDS * BUCKETS, np.float32), _Network(KINDS, hidden), 0.0, -30.0)
    texts = [text for text, _ in labelled]
    parts = [_inputs(texts[a:b]) for a, b in text_slices(texts)]
    buckets = np.concatenate([p for p, _ in parts])
    offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(o) for _, o in parts]))])
    owner = np.repeat(np.arange(len(y)), np.diff(offsets))
    counts = np.zeros((2, KINDS * BUCKETS), np.int32)  # texts of each label that hold a feature
    for label, a, b in zip(y, offsets[:-1], offsets[1:], strict=True):
        counts[label, np.unique(buckets[a:b])] += 1
    clean, toxic = counts
    n_toxic, n_clean = int(y.sum()), int(len(y) - y.sum())
    values = np.empty(buckets.shape, np.float32)
    for i in range(0, len(buckets), 1 << 17):
        part, own = buckets[i : i + (1 << 17)], y[owner[i : i + (1 << 17)]][:, None]
        values[i : i + (1 << 17)] = _leaning(toxic[part] - own, clean[part] - (1 - own), n_toxic - own, n_clean - (1 - own))
    model = ToxicityModel(_leaning(toxic, clean, n_toxic, n_clean), _Network(KINDS, hidden))

    starts, of = _window_starts(offsets)
    rng, rate, step = np.random.default_rng(3), 0.01, 0
    first = {k: np.zeros_like(v) for k, v in model.network.p.items()}
    second = {k: np.zeros_like(v) for k, v in model.network.p.items()}
    for epoch in range(epochs):
        chosen = np.arange(len(starts))
        if epoch >= 2:  # the worst window of each text, and other windows of clean texts
            scores = np.concatenate([model.network.forward(*_windows(values, starts[i : i + _BATCH], offsets[of[i : i + _BATCH] + 1])) for i in range(0, len(starts), _BATCH)])
            order = np.lexsort((-scores, of))
            worst = order[np.unique(of[order], return_index=True)[1]]
            others = rng.permutation(np.flatnonzero(y[of] == 0))[: 2 * len(worst)]
            chosen = np.concatenate([worst, worst, others])
        for batch in np.array_split(rng.permutation(chosen), max(1, len(chosen) // 256)):
            keep: dict = {}
            x, real = _windows(values, starts[batch], offsets[of[batch] + 1])
            score = model.network.forward(x, real, keep)
            grads = model.network.gradients(x, keep, ((_sigmoid(score) - y[of[batch]]) / len(batch)).astype(np.float32))
            step += 1
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g**2 - second[k])
                model.network.p[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
    worst = model.worst(values, offsets)
    weight = np.where(y == 1, share / n_toxic, (1 - share) / n_clean)
    slope, shift = 1.0, 0.0
    for _ in range(50):  # Newton's method, kept from running away by a weak pull to slope 1
        chance = _sigmoid(slope * worst + shift)
        error, curve = weight * (chance - y), weight * chance * (1 - chance)
        hessian = np.array([[(curve * worst**2).sum() + 0.01, (curve * worst).sum()], [(curve * worst).sum(), curve.sum() + 1e-4]])
        change = np.linalg.solve(hessian, [(error * worst).sum() + 0.01 * (slope - 1), error.sum() + 1e-4 * shift])
        slope, shift = slope - np.clip(change[0], -0.5, 0.5), shift - np.clip(change[1], -1, 1)
    return ToxicityModel(model.leaning, model.network, max(slope, 0.1), shift)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id") -> DataFrame:
    """(id, score) for every row of ``docs``, from its whole text; other columns are ignored.

    The score is the chance that the text is toxic; null and empty texts score about 0.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": model.score(batch["text"].tolist())})

    rows = docs.select(F.col(id_column).alias("id"), "text")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(score, f"id {kind}, score double").withColumnRenamed("id", id_column)
