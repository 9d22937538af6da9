"""Near-duplicate documents against all pairs compared in plain Python."""

from __future__ import annotations

import random

from roadlake.llm import near_duplicates
from roadlake.llm.near_duplicates import near_duplicates as find


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, percent):
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_rows(seed=7):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = [word() for _ in range(60)]  # stands in many texts that are not copies
    rows = [None, "", "   \n", "one two", "One TWO", "one two three", "Ünï çödé ünï", "ÜNÏ çödé ünï"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([8, 40, 200, 900]))]
        for _ in range(rng.choice([1, 3, 6])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 60)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
        rows.append(" ".join(passage + [word() for _ in range(50)]))
    rng.shuffle(rows)
    return list(enumerate(rows))


def result(df):
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def test_same_groups_as_brute_force(documents):
    rows = made_up_rows()
    assert result(find(documents(rows), percent=85)) == brute_force(rows, 85)


def test_families_that_span_blocks(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    rows = made_up_rows(seed=8)
    assert result(find(documents(rows), percent=80)) == brute_force(rows, 80)


def test_empty_table(documents):
    assert result(find(documents([]))) == {}
