"""Vector codes: exact products of large integers, and codes against a plain computation."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from roadlake.llm import vector_codes


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for bits, inner in ((1, 5000), (12, 8), (28, 40), (30, 7), (31, 1), (5, 0)):
        a, b = (rng.integers(-(2**bits), 2**bits, shape) for shape in ((9, inner), (inner, 6)))
        assert (vector_codes.exact_product(a, b) == a.astype(object) @ b.astype(object)).all()


def plain(rows):
    """(codes, errors, codebooks) by the definition, with Python's integers."""
    size = len(rows[0][1]) // 8
    parts = [[v[p * size : (p + 1) * size] for _, v in rows] for p in range(8)]
    books = [[list(v) for v in part[:16]] for part in parts]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    near = lambda v, book: min(range(len(book)), key=lambda k: (distance(v, book[k]), k))
    for _ in range(6):
        for part, book in zip(parts, books, strict=True):
            own = [near(v, book) for v in part]
            for k in range(len(book)):
                if members := [v for v, o in zip(part, own, strict=True) if o == k]:
                    book[k] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    codes = [[near(part[i], book) for part, book in zip(parts, books, strict=True)] for i in range(len(rows))]
    errors = [sum(distance(part[i], book[c]) for part, book, c in zip(parts, books, code, strict=True)) for i, code in enumerate(codes)]
    return codes, errors, ",".join(str(x) for book in books for entry in book for x in entry)


def test_codes_match_a_plain_computation(spark):
    rng = random.Random(4)
    for n, spread in ((300, 1.0), (5, 0.001), (60, 3e9)):  # the last needs more than 64 bits for its squares
        vectors = [[rng.choice((-1, 1)) * rng.random() * spread for _ in range(16)] for _ in range(n)]
        vectors += [vectors[0], None, [None] * 16, [math.nan] * 16, [math.inf] + [0.0] * 15, [1.0] * 8, []]
        table = spark.createDataFrame([(i, v, i % 3 or None, "x") for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label int, code string")
        whole = [(i, [math.floor(4096 * x) for x in v]) for i, v in enumerate(vectors[: n + 1])]
        codes, errors, books = plain(whole)
        found, learned = vector_codes.encode_vectors(table)
        rows = sorted(found.collect())
        assert [(r.vec_id, r.label, r.code, r.error) for r in rows] == [
            (i, i % 3 or None, code, min(error, 2**63 - 1)) for i, (code, error) in enumerate(zip(codes, errors, strict=True))
        ]
        assert vector_codes.codebook_digest(learned) == hashlib.sha256(books.encode()).hexdigest()


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id bigint, embedding array<float>, label int")
    assert vector_codes.encode_vectors(table)[0].collect() == []
