"""Resampling: CRCs of word runs, weights and ranks against a plain computation."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from roadlake.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_crcs_of_all_runs(monkeypatch):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcXYZ09éß漢") for _ in range(rng.choice((1, 3, 8, 90, 700))))
    texts = ["", None, "one", "a-b", "  ,x  ", " ".join(word() for _ in range(300)), "漢" * 100_000 + " end of it", "two words"]
    data = [t.encode() if t is not None else None for t in texts]
    for piece, words in ((1 << 20, 1 << 17), (50, 1), (50, 40)):  # long texts in one piece and in many
        monkeypatch.setattr(resampling, "_PIECE", piece)
        monkeypatch.setattr(resampling, "_WORDS", words)
        found = Counter((int(r), int(c)) for _, rows, crcs in resampling.word_runs(data) for r, c in zip(rows, crcs, strict=True))
        assert found == Counter((row, crc32(run.encode())) for row, text in enumerate(texts) for run in runs(text))


def test_draw_matches_a_plain_computation(spark, documents):
    rng = random.Random(2)
    vocabulary = ["red", "Green", "blue", "né", "42", "x"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.choice((0, 3, 19, 20, 45)))) for _ in range(400)] + [None, ""]
    target = ["red red blue", "blue 42", None]
    bucket = lambda run: crc32(run.encode()) % 10_000
    source, wanted = (Counter(bucket(r) for t in side for r in runs(t)) for side in (texts, target))
    n_source, n_target = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (n_source + 10_000) / ((source[b] + 1) * (n_target + 10_000))))
    expected, able = {}, []
    for i, text in enumerate(texts):
        weight = sum(gain(bucket(r)) for r in runs(text))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [len(runs(text)), weight, score, None]
        if len((text or "").split()) >= 20:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: 5 * len(able) // 100], 1):
        expected[i][3] = rank
    items = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id int, text string")
    found = resampling.resample(documents(texts), items)
    assert {r[0]: list(r[1:]) for r in found.collect()} == expected
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]


def test_empty_tables_and_repeated_rows(spark, documents):
    items = spark.createDataFrame([], "text string")
    assert resampling.resample(documents([]), items).collect() == []
    text = "word " * 25
    rows = resampling.resample(documents([(1, text), (1, text), (2, text), (3, "short")]), items, percent=70).collect()
    assert sorted(r["rank"] or 0 for r in rows) == [0, 0, 1, 2]
