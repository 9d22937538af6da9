"""Benchmark passages: exact and altered ones are found, other texts are left alone."""

from __future__ import annotations

import itertools
import random

from roadlake.llm import decontamination
from roadlake.llm.decontamination import MASKS, find_passages


def test_masks_leave_a_seed_whole_after_any_replacements():
    for length, replaced in ((15, 3), (20, 4)):
        for gone in itertools.combinations(range(length), replaced):
            assert any(all(i + k not in gone for k in mask) for mask in MASKS for i in range(length - mask[-1]))


def test_finds_altered_passages_only(spark, documents):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(3))
    items = [[word() for _ in range(n)] for n in (5, 8, 12, 40, 200)]
    filler = [word() for _ in range(400)]
    altered = list(items[3])
    for i in (2, 9, 14, 21, 30):
        altered[i] = "changed"
    texts = [
        " ".join(filler),
        " ".join(filler[:50] + items[3] + filler[50:]),
        ("; ".join(filler[:9] + altered)).upper(),
        " ".join(items[4][90:120] + filler),
        " ".join(items[1]),
        " ".join(filler + items[2]),
        " ".join(items[3][::2] + filler),
        " ".join(items[0]),
        None,
        "",
    ]
    benchmark = spark.createDataFrame([*[(i, " ".join(w), 0) for i, w in enumerate(items)], (9, None, 0)], "item_id int, text string, seed int")
    found = {(r.doc_id, r.item_id): r.first_word for r in find_passages(documents(texts), benchmark).collect()}
    assert set(found) == {(1, 3), (2, 3), (3, 4), (4, 1), (5, 2)}
    assert found[4, 1] == 0 and found[5, 2] == 400
    assert find_passages(documents(texts), benchmark.limit(0)).collect() == []
    assert find_passages(documents([]), benchmark).collect() == []


def test_every_altered_passage_is_found(spark, documents, monkeypatch):
    """Passages of exactly 20 words, anywhere in an item, with up to 4 words replaced, at the edges of a text too."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    items = [[word() for _ in range(rng.choice((20, 45, 70)))] for _ in range(60)]
    texts = []
    for i, item in enumerate(items * 5):
        first = rng.randrange(len(item) - 19)
        passage = item[first : first + 20]
        for place in rng.sample(range(20), i % 6):  # the sixth has one replaced word too many
            passage[place] = word()
        before, after = ([word() for _ in range(rng.choice((0, 30)))] for _ in range(2))
        texts.append(" ".join(before + passage + after))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id int, text string")
    expected = {(i, i % 60) for i in range(300) if i % 6 < 5}
    for limit in (500_000, 0):  # seeds broadcast, and joined
        monkeypatch.setattr(decontamination, "BROADCAST_WORDS", limit)
        found = decontamination.find_passages(documents(texts), benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected
        assert all(r.matched_words >= 16 for r in found)
