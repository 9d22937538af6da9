"""License scans: phrases that name a license, and license wording matched against templates.

A template is text with two kinds of markup, after the matching guidelines that license lists
publish: ``[[...]]`` is optional and ``{{n}}`` stands for up to n words of any kind (a name, a
year). Each template is compiled into an automaton over word hashes. It accepts a run of words
only if all mandatory wording is there, word for word; case and punctuation do not count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.words import ALPHANUMERIC, Words, text_slices

# Phrases that name a license, with the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Published license texts, notices and short grants, with the label each gives.
TEMPLATES = {
    "gpl-3.0": "licensed under the [[terms of the]] GNU General Public License [[as published by the Free Software Foundation]] version 3",
    "gpl-2.0": "licensed under the [[terms of the]] GNU General Public License [[as published by the Free Software Foundation]] version 2",
    "gpl-notice": """you can redistribute it and/or modify it under the terms of the GNU General Public License
        as published by the Free Software Foundation; either version {{2}} of the License, or (at your option) any later version""",
    "apache-2.0": "licensed under the Apache License, Version 2.0",
    "apache-2.0-notice": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at [[http://www.apache.org/licenses/LICENSE-2.0]]
        [[https://www.apache.org/licenses/LICENSE-2.0]] Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied.""",
    "cc-by-4.0": "licensed under [[a]] [[the]] [[Creative Commons]] CC BY 4.0",
    "cc-by-nc-4.0": "licensed under [[a]] [[the]] [[Creative Commons]] CC BY-NC 4.0",
    "cc-by-sa-4.0": "licensed under [[a]] [[the]] [[Creative Commons]] CC BY-SA 4.0",
    "mit-grant": "released under the MIT License",
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice [[(including the next paragraph)]] shall be included in all
        copies or substantial portions of the Software. [[THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND]]""",
    "isc-text": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "bsd-2-clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: [[1.]] Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. [[2.]] Redistributions in binary form must reproduce
        the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    "bsd-3-clause": """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
        the following disclaimer in the documentation and/or other materials provided with the distribution. [[3.]] Neither
        the name of {{20}} may be used to endorse or promote products derived from this software without specific prior
        written permission.""",
}

def _codes(text: str) -> np.ndarray:
    return Words([text], ALPHANUMERIC).hashes()[0]


@dataclass
class TokenAutomaton:
    """States in a row: ``words[s]`` leads from s to s + 1 (None: any word), ``skips[s]`` are free moves."""

    words: list[int | None] = field(default_factory=list)
    skips: dict[int, set[int]] = field(default_factory=dict)
    mandatory: set[int] = field(default_factory=set)

    @classmethod
    def compile(cls, template: str) -> TokenAutomaton:
        """Raises ValueError if optional regions are nested or left open, or if no wording is mandatory."""
        made, opened = cls(), None
        for part in re.split(r"(\[\[|\]\]|\{\{\d+\}\})", template):
            if part == "[[" and opened is None:
                opened = len(made.words)
            elif part == "]]" and opened is not None:
                made.skips.setdefault(opened, set()).add(len(made.words))
                opened = None
            elif part in ("[[", "]]"):
                raise ValueError(f"unbalanced optional region in {template!r}")
            elif part.startswith("{{"):
                for _ in range(int(part[2:-2])):
                    made.skips.setdefault(len(made.words), set()).add(len(made.words) + 1)
                    made.words.append(None)
            else:
                codes = _codes(part).tolist()
                made.words += codes
                made.mandatory |= set(codes) if opened is None else set()
        if opened is not None or not made.mandatory:
            raise ValueError(f"open optional region or no mandatory wording in {template!r}")
        return made

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.skips.get(todo.pop(), ()):
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def end_of_match(self, codes: list[int], start: int) -> int | None:
        """End of the longest accepted run of words that begins at ``start``; None if there is none."""
        states, found = self._closed({0}), None
        for at in range(start, len(codes) + 1):
            if len(self.words) in states:
                found = at
            if at == len(codes):
                break
            states = self._closed({s + 1 for s in states if s < len(self.words) and self.words[s] in (None, codes[at])})
            if not states:
                break
        return found

    def matches(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """All accepted runs (start, end) that do not overlap, from the left."""
        if not all((codes == np.uint64(word)).any() for word in self.mandatory):
            return []
        firsts = {self.words[s] for s in self._closed({0}) if s < len(self.words)}
        starts = range(len(codes)) if None in firsts else np.flatnonzero(np.isin(codes, np.array(list(firsts), np.uint64))).tolist()
        words, found, after = codes.tolist(), [], 0
        for start in starts:
            if start >= after and (end := self.end_of_match(words, start)) is not None:
                found.append((start, end))
                after = end
        return found


_SPAN = "array<struct<label: string, first: bigint, past: bigint>>"


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(id, n_words, mentions, matches) for every row of ``docs``; other columns are ignored.

    ``mentions`` are the places where a phrase's words stand in a row, ``matches`` the runs that
    a template accepts, both as spans of word positions. Words are runs of ASCII letters, digits
    and characters beyond ASCII, with A-Z lower-cased. Null and empty texts have no words.
    """
    wanted = [(label, _codes(phrase)) for phrase, label in phrases.items()]
    automata = [(label, TokenAutomaton.compile(template)) for label, template in templates.items()]
    # One word that each template needs, the one fewest templates share, picks the texts to try it on.
    shared = [w for _, a in automata for w in a.mandatory]
    keys = [min(a.mandatory, key=lambda w: (shared.count(w), w)) for _, a in automata]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["id"]
            for a, b in text_slices(texts):
                words = Words(texts[a:b], ALPHANUMERIC)
                codes, offsets = words.hashes()[0], words.offsets
                mentions: list[list[dict]] = [[] for _ in range(a, b)]
                matches: list[list[dict]] = [[] for _ in range(a, b)]
                for label, phrase in wanted:
                    runs = max(0, len(codes) - len(phrase) + 1)
                    hits = np.flatnonzero(codes[:runs] == phrase[0])
                    for k in range(1, len(phrase)):
                        hits = hits[codes[hits + k] == phrase[k]]
                    owners = np.searchsorted(offsets, hits, "right") - 1
                    for hit, owner in zip(hits.tolist(), owners.tolist(), strict=True):
                        if hit + len(phrase) <= offsets[owner + 1]:
                            first = hit - int(offsets[owner])
                            mentions[owner].append({"label": label, "first": first, "past": first + len(phrase)})
                for (label, automaton), key in zip(automata, keys, strict=True):
                    hits = np.flatnonzero(codes == np.uint64(key))
                    for owner in np.unique(np.searchsorted(offsets, hits, "right") - 1).tolist():
                        for first, past in automaton.matches(codes[offsets[owner] : offsets[owner + 1]]):
                            matches[owner].append({"label": label, "first": first, "past": past})
                yield pd.DataFrame({"id": ids[a:b].to_numpy(), "n_words": np.diff(offsets), "mentions": mentions, "matches": matches})

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInPandas(scan, f"id {kind}, n_words bigint, mentions {_SPAN}, matches {_SPAN}")
    return found.withColumnRenamed("id", id_column)
