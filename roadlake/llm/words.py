"""Words of many texts at once as 64-bit hashes, computed with numpy on UTF-8 bytes.

No Python object is made for a word, so hashing costs a few nanoseconds a character. Hashes do
not depend on the process or machine: a task that runs again after a lost executor makes the
same values. Texts are handled whole; memory is bounded by slicing batches at ``SLICE_BYTES``
and by hashing a longer text in chunks of that size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
# Anything but ASCII white space (tab to carriage return, blank) belongs to a word.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
# ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
)

_BASE = 0x9E3779B97F4A7C15
_SALTS = np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Powers:
    """Powers of an odd number modulo 2^64, as many as were asked for so far."""

    def __init__(self, base: int):
        self.base = base
        self.values = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = np.uint64(pow(self.base, len(self.values), 2**64))
            self.values = np.concatenate([self.values, self.values * step])
        return self.values[:n]


_POWERS, _INVERSES = _Powers(_BASE), _Powers(pow(_BASE, -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(texts: Sequence[str | None], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges (start, end) of about ``limit`` characters each, one text at least."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        length = len(text) if text else 0
        if size and size + length > limit:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


class Words:
    """Word spans of a list of texts; null counts as empty.

    ``starts`` and ``ends`` are byte positions, and words ``offsets[i]`` to ``offsets[i + 1]``
    belong to text ``i``. With ``fold`` all letters are lower-cased, otherwise only A-Z. ``written``
    holds the bytes as they were, at the same positions unless ``fold`` is set.
    """

    def __init__(self, texts: Sequence[str | None], members: np.ndarray = NOT_SPACE, fold: bool = False):
        parts = [(t.lower() if fold else t).encode("utf-8", "surrogatepass") if t else b"" for t in texts]
        joined = b"\n".join(parts) + b"\n"
        self.written = np.frombuffer(joined, np.uint8)
        self.data = np.frombuffer(joined.lower(), np.uint8)
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[1:] = members[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        bounds = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
        self.offsets = np.searchsorted(self.starts, bounds)

    def hashes(self, *spans: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        """For each pair of arrays (from, to), inside the words, the hashes of those bytes.

        Without pairs, the hashes of the whole words.
        """
        spans = spans or ((self.starts, self.ends),)
        out = [np.empty(len(self.starts), np.uint64) for _ in spans]
        first = 0
        while first < len(self.starts):
            at = self.starts[first]
            last = max(first + 1, int(np.searchsorted(self.ends, at + 2 * SLICE_BYTES, "right")))
            size = int(self.ends[last - 1] - at)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(_SALTS[self.data[at : at + size]] * _POWERS.upto(size), out=sums[1:])
            inverses = _INVERSES.upto(size + 1)
            for values, (lo, hi) in zip(out, spans, strict=True):
                a, b = lo[first:last] - at, hi[first:last] - at
                values[first:last] = mix((sums[b] - sums[a]) * inverses[a])
            first = last
        return out
