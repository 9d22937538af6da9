"""Token ids of whole texts, with the ids of each piece of text remembered while a worker lives.

Texts repeat their words, and a tokenizer that drops white space and marks word ends treats each
word alone. So texts are cut into words and what stands between them, all at once on their UTF-8
bytes, and only pieces not seen lately go through the tokenizer.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Pieces that a worker remembers, at some 250 bytes each.
REMEMBERED = 1_000_000

_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122))
_SIGN = (_BYTES < 128) & ~_LETTER
_TWO_BYTES = (_BYTES >= 0xC2) & (_BYTES < 0xE0)
# Letters among the characters that UTF-8 writes with two bytes, but for one that leaves an accent behind when lower-cased.
_LETTERS = np.array([chr(i).isalpha() and chr(i).lower().isalpha() for i in range(0x800)])
# The first byte of the first accent that joins the letter before it.
_ACCENTS = 0xCC


class _PieceIds(dict):
    """Ids of pieces of text, both as bytes; ids are little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.folds = tokenizer.encode("A", add_special_tokens=False).ids == tokenizer.encode("a", add_special_tokens=False).ids
        suffix = tokenizer.model.end_of_word_suffix
        self.ends = np.zeros(tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Words of letters only, many in one text: each ends where a token marks a word's end."""
        groups, out = [words[i : i + 256] for i in range(0, len(words), 256)], []
        encoded = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, found in zip(groups, encoded, strict=True):
            ids = np.array(found.ids, "<u4")
            past = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            if len(past) == len(group) and past[-1] == 4 * len(ids):
                joined = ids.tobytes()
                out += [joined[a:b] for a, b in zip([0, *past], past)]
            else:  # some capitals leave an accent behind, which is a word of its own
                out += self._encode(group)
        return out

    def learn(self, pieces: list[bytes], remembered: int) -> None:
        """Make sure that all ``pieces`` are here; the others are forgotten once there are more than ``remembered``."""
        new = [p for p in pieces if p not in self]
        if len(self) + len(new) > remembered:
            self.clear()
            new = pieces
        words, rest = [], []
        for piece in new:
            text = piece.decode()
            (words if text.isalpha() else rest).append((piece, text))
        for part, encode in ((words, self._encode_words), (rest, self._encode)):
            self.update(zip([piece for piece, _ in part], encode([text for _, text in part]), strict=True))


def _pieces(texts: Sequence[str | None], fold: bool) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All texts cut into pieces, and the first piece of each text and the end of the last.

    Cuts lie before words and after letters that an ASCII sign or blank follows. No token spans these, and neither
    accents nor lower-casing reach over them. With ``fold``, A-Z are lower-cased, except before accents that may join them.
    """
    parts = [t.encode() if t else b"" for t in texts]
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    letter, space = _LETTER[data], _SPACE[data]
    lead = np.flatnonzero(_TWO_BYTES[data])
    letter[lead + 1] = _LETTERS[(data[lead] & 31).astype(np.int32) << 6 | data[lead + 1] & 63]
    cuts = np.flatnonzero(letter[:-1] & _SIGN[data[1:]] | space[:-1] & ~space[1:]) + 1
    if fold:
        capital = _CAPITAL[data]
        capital[:-1] &= data[1:] < _ACCENTS
        data = data + 32 * capital.astype(np.uint8)
    bounds = np.concatenate([[0], cuts, [len(data)]]).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    # White space at the start of a text may belong to the last piece of the one before; it has no ids.
    starts = np.cumsum([0, *[len(p) + 1 for p in parts]])
    return pieces.dictionary_encode(), np.searchsorted(bounds[:-1], starts)


@functools.lru_cache(maxsize=2)
def _loaded(path: str) -> tuple[Tokenizer, _PieceIds | None]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cluster runs one task per core already
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # control strings inside a text are ordinary text
    return tokenizer, _PieceIds(tokenizer) if tokenizer.model.end_of_word_suffix else None


def encode_texts(texts: Sequence[str | None], path: str, remembered: int = REMEMBERED) -> list[bytes]:
    """The ids of each whole text as little-endian unsigned 32-bit numbers; none for null.

    ``path`` is a tokenizer file. One whose model marks word ends must drop white space and part letters from signs.
    """
    tokenizer, known = _loaded(path)
    if known is None:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)]
    pieces, firsts = _pieces(texts, known.folds)
    different = pieces.dictionary.to_pylist()
    known.learn(different, remembered)
    ids = pa.array([known[p] for p in different], pa.large_binary()).take(pieces.indices)
    _, offsets, joined = ids.buffers()
    bounds = np.frombuffer(offsets, np.int64)[ids.offset :][firsts].tolist()
    joined = memoryview(joined or b"")
    return [bytes(joined[a:b]) for a, b in zip(bounds, bounds[1:])]
