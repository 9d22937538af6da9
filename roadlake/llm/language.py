"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is the product of its
letters' vectors, each rotated by its place, so runs of the same letters in another order are
unrelated. A text is the sum of its runs, a language the sum of its texts (each scaled to the
same length), and a text gets the language with the largest cosine. All sums are linear, so the
tasks add up run counts per language and only one vector per language reaches the driver.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.words import text_slices

UNDETERMINED = "und"
DIMENSIONS = 1024


@functools.lru_cache(maxsize=50_000)
def _letter_vector(code: int, dimensions: int) -> np.ndarray:
    """The vector of a letter, the same in every process; code 0 stands for the gap between words."""
    return (np.random.default_rng(code).integers(0, 2, dimensions, dtype=np.int8) * 2 - 1).astype(np.int8)


@functools.cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _distinct(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys below ``size``, sorted, and how often each occurs."""
    if size <= 1 << 24:
        counts = np.bincount(keys, minlength=1)
        found = np.flatnonzero(counts)
        return found, counts[found]
    return np.unique(keys, return_counts=True)


@dataclass
class _Runs:
    """Three-letter runs of a slice of texts: ``times`` of ``text`` has run ``run``, whose vector is a row."""

    text: np.ndarray
    run: np.ndarray
    times: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray


def _runs(texts: list[str | None], dimensions: int) -> _Runs:
    joined = "  ".join(["", *[(t or "").lower() for t in texts], ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len((t or "").lower()) + 2 for t in texts])
    owner = np.concatenate([[0, 0], np.repeat(np.arange(len(texts)), lengths)])
    codes = np.where(_letters()[codes], codes, 0)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0)  # one gap between words
    codes, owner = codes[keep], owner[keep]
    alphabet, _ = _distinct(codes, 0x110000)
    place = np.zeros(int(alphabet[-1]) + 1, np.int64)
    place[alphabet] = np.arange(len(alphabet))
    ids, n = place[codes], len(alphabet)
    runs, middle = (ids[:-2] * n + ids[1:-1]) * n + ids[2:], codes[1:-1] > 0
    runs, owner = runs[middle], owner[1:-1][middle]
    found, _ = _distinct(runs, n**3)
    if n**3 <= 1 << 24:
        rank = np.zeros(n**3, np.int64)
        rank[found] = np.arange(len(found))
        rank = rank[runs]
    else:
        rank = np.searchsorted(found, runs)
    width = max(1, len(found))
    pairs, times = _distinct(owner * width + rank, len(texts) * width)
    letters = np.stack([_letter_vector(int(c), dimensions) for c in alphabet])
    first, second = np.roll(letters, 2, 1), np.roll(letters, 1, 1)
    vectors = first[found // n**2] * second[found // n % n] * letters[found % n]
    text = pairs // width
    # Vectors of different runs are orthogonal but for noise, so a sum's length follows from the counts.
    norms = np.sqrt(np.bincount(text, times.astype(float) ** 2, len(texts)) * dimensions)
    return _Runs(text, pairs % width, times, vectors, norms)


@dataclass(frozen=True)
class LanguageProfiles:
    """Language names and one unit vector each, as rows."""

    names: list[str]
    vectors: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its cosine from 0 to 1."""
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        if self.names:
            for a, b in text_slices(texts):
                runs = _runs(texts[a:b], self.vectors.shape[1])
                by_run = runs.vectors.astype(np.float32) @ self.vectors.T.astype(np.float32)
                dots = np.stack([np.bincount(runs.text, runs.times * by_run[runs.run, k], b - a) for k in range(len(self.names))], 1)
                cosines = dots / np.maximum(runs.norms, 1)[:, None]
                best[a:b] = np.where(runs.norms > 0, cosines.argmax(1), -1)
                score[a:b] = np.where(runs.norms > 0, cosines.max(1).clip(0, 1), 0)
        return [self.names[k] if k >= 0 else UNDETERMINED for k in best], score


def fit_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", dimensions: int = DIMENSIONS) -> LanguageProfiles:
    """Profiles of every language in ``labelled``, from all of its whole texts.

    Rows without a language or without a letter add nothing. Each task sends one vector per
    language, which the cluster adds up; the driver gets one vector per language.
    """

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch["text"].tolist(), batch["lang"].to_numpy()
            for a, b in text_slices(texts):
                runs = _runs(texts[a:b], dimensions)
                weights = runs.times / np.maximum(runs.norms, 1)[runs.text]
                for name in set(langs[a:b]):
                    own = (langs[a:b] == name)[runs.text]
                    shares = np.bincount(runs.run[own], weights[own], len(runs.vectors)).astype(np.float32)
                    totals[name] = totals.get(name, 0) + shares @ runs.vectors.astype(np.float32)
        for name, total in totals.items():
            yield pd.DataFrame({"lang": name, "place": np.arange(dimensions), "total": np.asarray(total, float)})

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sums = rows.mapInPandas(bundle, "lang string, place int, total double").groupBy("lang", "place").agg(F.sum("total").alias("total"))
    profiles = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "total"))).alias("v")).orderBy("lang").collect()
    vectors = np.array([[x.total for x in row.v] for row in profiles]).reshape(len(profiles), dimensions)
    lengths = np.linalg.norm(vectors, axis=1)
    return LanguageProfiles([r.lang for r, n in zip(profiles, lengths, strict=True) if n > 0], vectors[lengths > 0] / lengths[lengths > 0, None])


def predict_languages(docs: DataFrame, profiles: LanguageProfiles, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row of ``docs``; other columns are ignored.

    A text that is null or has no letter gets ``und`` and score 0, as does every text if there
    are no profiles. Equal cosines go to the language that sorts first.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = profiles.predict(batch["text"].tolist())
            yield pd.DataFrame({"id": batch["id"], "lang_pred": names, "score": scores})

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)
