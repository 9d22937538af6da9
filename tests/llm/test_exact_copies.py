"""Exact copies: the perfect hash, groups against a plain grouping, and a separate history."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np

from roadlake.llm import exact_copies as copies


def test_perfect_hash_fills_all_slots_once():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 5000):
        digests = rng.integers(0, 2**63, (n, 4)).astype(np.uint64)
        hashed = copies.PerfectHash.unpacked(*copies.PerfectHash.build(digests).packed())
        assert sorted(hashed.slots(digests)) == list(range(n))
        assert all(-1 <= s < n for s in hashed.slots(rng.integers(0, 2**63, (100, 4)).astype(np.uint64)))


def groups(rows):
    found = defaultdict(list)
    for i, text in rows:
        found[re.sub("[A-Z]", lambda m: m[0].lower(), text or "")].append(i)
    return {(i, max(ids), len(ids), i == max(ids)) for ids in found.values() for i in ids}


def test_groups_match_a_plain_grouping(documents, monkeypatch):
    monkeypatch.setattr(copies, "PART_DIGESTS", 40)
    monkeypatch.setattr(copies, "CELL_ROWS", 30)  # the most frequent text is looked up in several tasks
    rng = random.Random(3)
    texts = ["same"] * 200 + [f"Text {rng.randrange(150)}" for _ in range(300)] + [None, "", " ", "É", "é", "SAME", "a" * 300_000, "A" * 300_000]
    rng.shuffle(texts)
    found = copies.exact_copies(documents(texts))
    assert {tuple(r)[:4] for r in found.collect()} == groups(enumerate(texts)) and found.count() == len(texts)
    assert copies.exact_copies(documents([])).collect() == []


def test_documents_that_a_history_knows(spark, documents):
    history = documents([(1, "old"), (2, "OLD"), (3, "other")])
    new = [(10, "Old"), (11, "new"), (12, "New"), (13, None), (14, "alone")]
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in copies.exact_copies(documents(new), history).collect()}
    assert found == {10: (2, 2, False), 11: (12, 2, False), 12: (12, 2, True), 13: (13, 1, True), 14: (14, 1, True)}


def test_repeated_rows_and_rows_without_an_id(documents):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b")]
    found = sorted(copies.exact_copies(documents(rows)).drop("digest").collect(), key=str)
    assert [tuple(r) for r in found] == [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, False)]
