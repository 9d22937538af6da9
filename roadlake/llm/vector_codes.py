"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Codebooks are learned with whole numbers only, so every run and cluster gets the same ones. The
many dot products behind the distances still go through fast floating-point matrix products: numbers are broken into
limbs so small that no sum reaches 2^53, where doubles stop being exact, and the products of
limbs are put together again as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.session import run_dir

PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Vectors whose distances are computed at once.
_SLICE = 8192
# Sums are kept as those of the lower bits of each number and those of the rest.
_LOWER = 24
_MOST = 2**63 - 1


def _limbs(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Doubles of ``width`` bits, the lowest first, that make up 64-bit integers; the last has their sign."""
    limbs = []
    while values.size and (values.max() >= 1 << width or values.min() <= -(1 << width)):
        limbs.append((values & ((1 << width) - 1)).astype(np.float64))
        values = values >> width
    return [*limbs, values.astype(np.float64)]


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of 64-bit integers, exact wherever it fits in 64 bits."""
    width = (53 - a.shape[1].bit_length()) // 2
    total = np.zeros((a.shape[0], b.shape[1]), np.int64)
    right = _limbs(b, width)
    for i, x in enumerate(_limbs(a, width)):
        for j, y in enumerate(right):
            if (shift := width * (i + j)) < 64:
                total += (x @ y).astype(np.int64) << shift
    return total


def nearest(vectors: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, the first nearest entry of ``book`` and the squared distance to it."""
    largest = max(max(int(side.max(initial=0)), -int(side.min(initial=0))) for side in (vectors, book))
    if 4 * largest**2 * max(1, vectors.shape[1]) >= 2**62:  # squares would not fit in 64 bits
        vectors, book = vectors.astype(object), book.astype(object)
        scores = (book * book).sum(1) - 2 * (vectors @ book.T)
    else:
        scores = (book * book).sum(1) - 2 * exact_product(vectors, book.T)
    found = scores.argmin(1)
    return found, (vectors * vectors).sum(1) + scores[np.arange(len(vectors)), found]


def _parted(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """Slices of a batch's vectors, which have one length, each as ``PARTS`` matrices."""
    for first in range(0, len(batch), _SLICE):
        vectors = batch.column("vector").slice(first, _SLICE)
        flat = vectors.flatten().to_numpy()
        yield np.array_split(flat.reshape(len(vectors), len(flat) // len(vectors)), PARTS, axis=1)


def _summed(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """(part, entry, place, high, low, rows): what a task's vectors add to each entry."""
    sums = [np.zeros((2, *book.shape), np.int64) for book in books]
    counts = np.zeros((len(books), len(books[0])), np.int64)
    for batch in batches:
        for parts in _parted(batch):
            for total, count, book, vectors in zip(sums, counts, books, parts, strict=True):
                chosen = (nearest(vectors, book)[0] == np.arange(len(book))[:, None]).astype(np.int64)
                count += chosen.sum(1)
                total[0] += exact_product(chosen, vectors >> _LOWER)
                total[1] += exact_product(chosen, vectors & ((1 << _LOWER) - 1))
    for part, (total, count) in enumerate(zip(sums, counts, strict=True)):
        entry, place = (axis.ravel() for axis in np.indices(total.shape[1:]))
        used = count[entry] > 0
        columns = [np.full(len(entry), part), entry, place, total[0].ravel(), total[1].ravel(), count[entry]]
        yield pa.RecordBatch.from_arrays([pa.array(c[used].astype(np.int64)) for c in columns], ["part", "entry", "place", "high", "low", "rows"])


def learn_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> list[np.ndarray]:
    """Codebooks for the parts of (id, vector) rows, by rounds of nearest entries and their means, rounded down.

    They begin as the parts of the vectors with the smallest ids.
    """
    first = vectors.orderBy("id", "vector").limit(ENTRIES).select("vector").collect()
    if not first:
        return []
    books = np.array_split(np.array([r.vector for r in first], np.int64), PARTS, axis=1)
    for _ in range(rounds):
        added = vectors.select("vector").mapInArrow(
            lambda batches, books=books: _summed(batches, books), "part bigint, entry bigint, place bigint, high bigint, low bigint, rows bigint"
        )
        books = [book.copy() for book in books]
        # As many rows as the codebooks have numbers.
        for r in added.groupBy("part", "entry", "place").agg(*[F.sum(c).alias(c) for c in ("high", "low", "rows")]).collect():
            books[r.part][r.entry, r.place] = ((r.high << _LOWER) + r.low) // r["rows"]
    return books


def whole_numbers(vector: Column, scale: int) -> Column:
    """``scale`` times each component, rounded down; null for vectors that hold a null or non-finite one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def encode_vectors(
    table: DataFrame, scale: int = 4096, vector_column: str = "embedding", id_column: str = "vec_id", label_column: str = "label"
) -> tuple[DataFrame, list[np.ndarray]]:
    """(id, label, code, error) of each vector, and the codebooks that decode them.

    ``code`` has the entry's index for each part, and ``error`` is the squared distance between the
    vector and what its code stands for, in whole numbers. Rows whose vector is null, or holds a null
    or non-finite component, are left out, and so are those whose length differs from that of the smallest
    id's vector. Repeated rows count each time. Lengths that ``PARTS`` does not divide make the first parts
    longer. An error beyond 64 bits becomes the largest number. Without usable vectors, the result is empty.
    """
    spark = table.sparkSession
    folder = run_dir(spark, "vectors")
    # Fresh names, so that no other column can clash.
    rows = table.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), whole_numbers(F.col(vector_column), scale).alias("vector"))
    rows.where("vector is not null").write.parquet(folder)
    vectors = spark.read.parquet(folder)
    if (first := vectors.orderBy("id", "vector").select(F.size("vector").alias("size")).first()) is not None:
        vectors = vectors.where(F.size("vector") == first["size"])
    books = learn_codebooks(vectors)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = [], []
            for parts in _parted(batch):
                found = [nearest(part, book) for part, book in zip(parts, books, strict=True)]
                codes += np.stack([code for code, _ in found], axis=1).tolist()
                errors += np.minimum(sum(error.astype(object) for _, error in found), _MOST).tolist()
            columns = [batch.column("id"), batch.column("label"), pa.array(codes, pa.list_(pa.int32())), pa.array(errors, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    coded = vectors.mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code array<int>, error bigint")
    return coded.withColumnsRenamed({"id": id_column, "label": label_column}), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all numbers of the codebooks in order, as decimal text with commas between."""
    return hashlib.sha256(",".join(str(v) for book in books for v in book.ravel().tolist()).encode()).hexdigest()
