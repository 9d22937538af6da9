"""License phrases and template automata."""

from __future__ import annotations

import re

import pytest

from roadlake.llm.licenses import PHRASES, TEMPLATES, TokenAutomaton, _codes, scan_licenses


def accepted(template, text):
    return TokenAutomaton.compile(template).matches(_codes(text))


def test_optional_and_replaceable_regions():
    template = "made by {{2}} under [[the]] rules"
    assert accepted(template, "MADE by me, under the rules!") == [(0, 6)]
    assert accepted(template, "it was made by under rules, made by a b under rules") == [(2, 6), (6, 12)]
    assert accepted(template, "made by a b c under rules") == []
    assert accepted(template, "made by a under these rules") == []


@pytest.mark.parametrize("broken", ["[[all optional]]", "open [[region", "nested [[a [[b]] ]]"])
def test_broken_templates_are_refused(broken):
    with pytest.raises(ValueError):
        TokenAutomaton.compile(broken)


def test_every_template_accepts_its_own_wording(documents):
    plain = {label: re.sub(r"\[\[.*?\]\]|\{\{\d+\}\}", " ", text, flags=re.DOTALL) for label, text in TEMPLATES.items()}
    found = {r.doc_id: {m.label for m in r.matches} for r in scan_licenses(documents(list(plain.values()))).collect()}
    assert all(label in found[i] for i, label in enumerate(plain))


def test_places_equal_a_plain_search(documents):
    texts = ["MIT License, mit license", "cc by-nc; CC\nBY", "gnu general public", "license apache", "apache licensed", None, "", "É cc éby by"]
    for row in scan_licenses(documents(texts)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        places = sorted(
            (label, i) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
        )
        assert row.n_words == len(words)
        assert sorted((m.label, m.first) for m in row.mentions) == places
