"""Text quality by ordinal regression on graded ratings.

A cumulative-link model: hashed features of a text share one weight vector, whose weighted sum
is the text's latent quality, and ordered thresholds split that line into grades. The model
gives the chance of each grade, hence the expected grade and the chance of reaching a level.
Features are words, how words are written (case, symbols, digits, length) and how soon words
repeat, each counted as a share of the text's words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.words import Words, mix, text_slices

BUCKETS = 1 << 18
_KINDS = 3  # features that each word has

_BYTE = np.arange(256)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_SYMBOL = (_BYTE > 32) & (_BYTE < 127) & ~_UPPER & ~_DIGIT & ~((_BYTE >= 97) & (_BYTE <= 122))


def _counted(flags: np.ndarray, words: Words) -> np.ndarray:
    sums = np.zeros(len(words.written) + 1, np.int32)
    np.cumsum(flags[words.written], out=sums[1:])
    return sums[words.ends] - sums[words.starts]


def _features(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features, ``_KINDS`` in a row for each word, and where each text's words begin."""
    words = Words(texts)
    codes = words.hashes()[0]
    length = words.ends - words.starts
    upper, digits, symbols = (_counted(f, words) for f in (_UPPER, _DIGIT, _SYMBOL))
    shape = (
        np.minimum(symbols, 4) * 64 + np.minimum(digits, 3) * 16 + (upper > 1) * 8 + (symbols == length) * 4 + np.digitize(length, [2, 13, 25])
    )
    gap = np.zeros(len(codes), np.int64)
    for step in (8, 7, 6, 5, 4, 3, 2, 1):
        gap[step:][codes[step:] == codes[:-step]] = step
    hashed = np.stack([codes, mix(shape.astype(np.uint64) + np.uint64(1 << 40)), mix(gap.astype(np.uint64) + np.uint64(1 << 41))], 1)
    return (hashed % np.uint64(BUCKETS)).astype(np.int32), words.offsets


def _means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean per text of one value per word; 0 for a text without words."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass(frozen=True)
class QualityModel:
    """Shared feature weights and the thresholds between grades, in rising order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reaches(self, texts: Sequence[str | None]) -> np.ndarray:
        """For each text, the chance to reach grade 1, grade 2 and so on, as columns."""
        latent = [np.zeros(0)]
        for a, b in text_slices(texts):
            features, offsets = _features(texts[a:b])
            latent.append(_means(self.weights[features].sum(1), offsets))
        return _sigmoid(np.concatenate(latent)[:, None] - self.thresholds)


def fit_quality(ratings: Sequence[tuple[str, int]], grades: int, steps: int = 200, rate: float = 0.3, decay: float = 1e-5) -> QualityModel:
    """Fit by maximum likelihood on (text, grade from 0 to ``grades`` - 1).

    Gradient steps with per-weight scaling; thresholds stay ordered since their distances are
    exponentials. Without ratings every text is as likely to reach a grade as not.
    """
    weights, thresholds = np.zeros(BUCKETS), np.zeros(grades - 1)
    if not ratings:
        return QualityModel(weights.astype(np.float32), thresholds)
    texts, y = [t for t, _ in ratings], np.array([g for _, g in ratings])
    # Each text as (feature, share of its words), slice by slice, which is shorter than its words.
    parts = []
    for a, b in text_slices(texts):
        features, offsets = _features(texts[a:b])
        sizes = np.diff(offsets)
        keys, counts = np.unique(np.repeat(np.arange(b - a), sizes * _KINDS) * BUCKETS + features.ravel(), return_counts=True)
        own = keys // BUCKETS
        parts.append((own + a, keys % BUCKETS, counts * (1 / np.maximum(sizes, 1))[own]))
    owner, feature, share = (np.concatenate(columns) for columns in zip(*parts, strict=True))
    del parts
    raw = np.concatenate([[-1.0], np.zeros(grades - 2)])  # first threshold, then logs of the distances
    state = [np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros(grades - 1), np.zeros(grades - 1)]
    for step in range(1, steps + 1):
        thresholds = raw[0] + np.concatenate([[0.0], np.cumsum(np.exp(raw[1:]))])
        latent = np.bincount(owner, share * weights[feature], len(texts))
        reach = np.concatenate([np.ones((len(y), 1)), _sigmoid(latent[:, None] - thresholds), np.zeros((len(y), 1))], 1)
        slope = reach * (1 - reach)
        rows = np.arange(len(y))
        chance = np.maximum(reach[rows, y] - reach[rows, y + 1], 1e-9)
        by_latent = -(slope[rows, y] - slope[rows, y + 1]) / chance / len(y)
        by_threshold = np.zeros(grades + 1)
        np.add.at(by_threshold, y, slope[rows, y] / chance / len(y))
        np.add.at(by_threshold, y + 1, -slope[rows, y + 1] / chance / len(y))
        inner = by_threshold[1:-1]
        by_raw = np.array([inner.sum(), *[np.exp(raw[k]) * inner[k:].sum() for k in range(1, grades - 1)]])
        gradients = (np.bincount(feature, share * by_latent[owner], BUCKETS) + decay * weights, by_raw)
        for k, (value, gradient) in enumerate(zip((weights, raw), gradients, strict=True)):
            first, second = state[2 * k], state[2 * k + 1]
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient**2 - second)
            value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    return QualityModel(weights.astype(np.float32), raw[0] + np.concatenate([[0.0], np.cumsum(np.exp(raw[1:]))]))


def reaching(model: QualityModel, text: Column, level: int = 1) -> Column:
    """The chance that ``text`` reaches grade ``level``, as a column expression."""

    @F.pandas_udf("double")
    def chance(texts: pd.Series) -> pd.Series:
        return pd.Series(model.reaches(texts.tolist())[:, level - 1])

    return chance(text)


def rate_quality(docs: DataFrame, model: QualityModel, level: int = 1, least: float = 0.5, id_column: str = "doc_id") -> DataFrame:
    """(id, expected_grade, tail_probability, kept) for every row of ``docs``; other columns are ignored.

    ``tail_probability`` is the chance to reach grade ``level``; a text is kept if it is at
    least ``least``. Null and empty texts have no features and so the latent quality 0.
    """

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reach = model.reaches(batch["text"].tolist())
            tail = reach[:, level - 1]
            yield pd.DataFrame({"id": batch["id"], "expected_grade": reach.sum(1), "tail_probability": tail, "kept": tail >= least})

    rows = docs.select(F.col(id_column).alias("id"), "text")
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInPandas(rate, f"id {kind}, expected_grade double, tail_probability double, kept boolean")
    return found.withColumnRenamed("id", id_column)
