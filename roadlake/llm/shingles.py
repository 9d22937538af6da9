"""Sets of word shingles of whole texts, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from roadlake.llm.words import Words, mix, text_slices

_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: Sequence[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of all its runs of ``width`` words.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text with
    fewer words has its whole word sequence as its only shingle; a text without words, or null,
    has none.
    """
    for first, last in text_slices(texts):
        words = Words(texts[first:last])
        codes, offsets = words.hashes()[0], words.offsets
        runs = np.zeros(max(0, len(codes) - width + 1), np.uint64)
        for i in range(width):
            runs = runs * _MULTIPLIER + codes[i : i + len(runs)]
        runs = mix(runs)
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                short = np.uint64(b - a)
                for code in codes[a:b]:
                    short = np.uint64((int(short) * int(_MULTIPLIER) + int(code)) % 2**64)
                yield mix(np.array([short]))
            else:
                yield np.empty(0, np.uint64)
