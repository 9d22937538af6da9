"""Packing: every token in exactly one place, full sequences, and the corpus mixture in each."""

from __future__ import annotations

import os
import random
from array import array
from collections import defaultdict

from tokenizers import Tokenizer

from roadlake.llm.packing import pack_documents
from roadlake.llm.tokens import _loaded, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up to be hard to split into words the way the tokenizer does.
ODD = ["It's a.b,c 'll we'LL!!", "ΑΣ. ΟΔΟΣ Σ", "éa ,́ ͅ", "12a3 ǅ ß İ. İx", "a\x1cb a　b\x85c ​x", "中文字 ﬁ", "<|endoftext|>a </s>", "", None]


def expected(texts):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return [array("I", e.ids).tolist() for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_equal_the_tokenizers():
    assert [array("I", x).tolist() for x in encode_texts(ODD, PATH)] == expected(ODD)


def test_ids_of_mixed_signs_equal_the_tokenizers():
    # Made up from characters that change each other when they meet.
    signs = [*"aIsSKé'.,=3 \n\t", "'s", "'LL", "É", "İ", "Σ", "ñ", "×", "ǅ", "ж", "\u0301", "\u0331", "\u0338", "\x1c", "\x85", "\xa0", "\u3000", "中", "…", "😀"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(signs, k=rng.randrange(12))) for _ in range(20_000)]
    assert [array("I", x).tolist() for x in encode_texts(texts, PATH)] == expected(texts)


def test_a_word_is_learned_once_whatever_its_case_and_the_signs_after_it():
    encode_texts(["Zyxqo zyxqo, ZYXQO. zyxqo!\nzyxqo"], PATH)
    assert sum("zyxqo" in (w if isinstance(w, str) else w.decode()).lower() for w in _loaded(PATH)[1]) == 1


def test_every_token_is_packed_once(documents):
    texts = [*ODD, *[" ".join(f"word{i}x{j}" for j in range(7 * i)) for i in range(60)]]
    pieces = pack_documents(documents(texts), PATH, end_id=2, length=256, partition_tokens=20_000, least=32).collect()
    ids = [x + [2] for x in expected(texts)]
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert array("I", bytes(p.ids)).tolist() == ids[p.doc_id][p.start : p.start + p.length]
        assert p.length > 0 and p.doc_tokens == len(ids[p.doc_id])
    for doc, parts in by_doc.items():
        assert sum((list(range(p.start, p.start + p.length)) for p in sorted(parts, key=lambda p: p.start)), []) == list(range(len(ids[doc])))
    assert set(by_doc) == set(range(len(texts)))
    sizes = []
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        sizes.append(sum(p.length for p in parts))
    assert max(sizes) == 256
    assert sum(size < 256 for size in sizes) <= max(1, round(sum(map(len, ids)) / 20_000))


def test_sequences_hold_the_corpus_mixture(spark):
    rows = [(i, "cat " * 199, "large" if i % 4 else "small") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    pieces = pack_documents(docs, PATH, end_id=2, length=1000, partition_tokens=40_000, least=100)
    share = defaultdict(int)
    for p in pieces.join(docs, "doc_id").where("source = 'small'").collect():
        share[p.sequence_id] += p.length
    assert len(share) == 80
    assert all(100 <= tokens <= 400 for tokens in share.values())


def test_empty_table(documents):
    assert pack_documents(documents([]), PATH, end_id=2).collect() == []
