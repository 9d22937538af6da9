"""Exact copies of texts, found in an index of the texts that are already known.

1. Each text is reduced to the SHA-256 digest of its bytes with A-Z lower-cased.
2. The history's distinct digests are dealt into parts of bounded size. Each part gets a minimal perfect
   hash: ``n`` digests fill slots 0 to ``n - 1`` without gaps or clashes. A slot holds the whole
   digest, the row that stays and the number of rows with this text.
3. A text is looked up in its part. A perfect hash sends strangers to some slot too, so the digest
   there is compared byte by byte. Equal means a repeat. Texts that the history lacks get an index of
   their own and are grouped by it.

A text may make up a large share of all rows: its rows are looked up in many tasks, each with a
copy of the one part that knows it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.words import mix
from roadlake.session import run_dir

# Digests in a part of the index, and rows that are looked up in it at once, about.
PART_DIGESTS = 50_000
CELL_ROWS = 50_000

_LEVEL = np.uint64(0x9E3779B97F4A7C15)
_NO_ID = -(2**63)


def _words(digests: list[bytes]) -> np.ndarray:
    """Digests as rows of four 64-bit numbers."""
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


class PerfectHash:
    """A minimal perfect hash in levels: at each, digests alone in their place settle and the others go on."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = [np.cumsum(level) - 1 for level in levels]
        self.before = np.concatenate([[0], np.cumsum([int(level.sum()) for level in levels])])

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        # Levels take turns at the digest's four numbers, so distinct digests part in the end.
        return (mix(digests[:, level % 4] + np.uint64(level) * _LEVEL) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        """For distinct ``digests``."""
        levels = []
        while len(digests):
            places = cls._places(digests, len(levels), 2 * len(digests))
            alone = np.bincount(places, minlength=2 * len(digests)) == 1
            levels.append(alone)
            digests = digests[~alone[places]]
        return cls(levels)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for some of the strangers."""
        found, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, alone in enumerate(self.levels):
            places = self._places(digests[left], level, len(alone))
            settled = alone[places]
            found[left[settled]] = self.before[level] + self.ranks[level][places[settled]]
            left = left[~settled]
        return found

    def packed(self) -> tuple[list[int], bytes]:
        return [len(level) for level in self.levels], np.packbits(np.concatenate([np.empty(0, bool), *self.levels])).tobytes()

    @classmethod
    def unpacked(cls, sizes: list[int], bits: bytes) -> PerfectHash:
        flat = np.unpackbits(np.frombuffer(bits, np.uint8), count=int(sum(sizes))).astype(bool)
        return cls(np.split(flat, np.cumsum(sizes, dtype=np.int64))[:-1])


def text_digests(docs: DataFrame, id_column: str) -> DataFrame:
    """(id, digest) of every row; null texts count as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            found = [hashlib.sha256((text.as_py() or b"").lower()).digest() for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], ["id", "digest"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(digest, "id bigint, digest binary")


def _part(parts: int):
    return F.pmod(F.xxhash64("digest"), F.lit(parts)).alias("part")


def build_index(digests: DataFrame, parts: int) -> DataFrame:
    """One row per part of the distinct digests: the perfect hash and its slots."""
    known = digests.groupBy("digest").agg(F.coalesce(F.max("id"), F.lit(_NO_ID)).alias("winner"), F.count(F.lit(1)).alias("rows"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        digests = _words(rows["digest"].tolist())
        hashed = PerfectHash.build(digests)
        order = np.argsort(hashed.slots(digests))
        sizes, bits = hashed.packed()
        slots = [values[order].tobytes() for values in (digests, rows["winner"].to_numpy(np.int64), rows["rows"].to_numpy(np.int64))]
        return pd.DataFrame([(rows["part"].iloc[0], sizes, bits, *slots)], columns=["part", "sizes", "bits", "digests", "winners", "rows"])

    schema = "part bigint, sizes array<bigint>, bits binary, digests binary, winners binary, rows binary"
    return known.select(_part(parts), "digest", "winner", "rows").groupBy("part").applyInPandas(build, schema)


def _look_up(rows: pa.Table, index: pa.Table) -> pa.Table:
    """``rows`` with what the slots of their part hold; ``known`` is false for digests that are not there."""
    winner, size, known = (np.zeros(len(rows), kind) for kind in (np.int64, np.int64, bool))
    if len(rows) and len(index):
        part = index.to_pylist()[0]
        digests = _words(rows.column("digest").to_pylist())
        slots = PerfectHash.unpacked(part["sizes"], part["bits"]).slots(digests)
        held = np.frombuffer(part["digests"], np.uint64).reshape(-1, 4)
        known = (slots >= 0) & (held[slots] == digests).all(1)
        winner[known], size[known] = (np.frombuffer(part[name], np.int64)[slots[known]] for name in ("winners", "rows"))
    return pa.table(
        {
            "id": rows.column("id"),
            "digest": rows.column("digest"),
            "known": pa.array(known),
            "winner": pa.array(winner, mask=~known | (winner == _NO_ID)),
            "rows": pa.array(size, mask=~known),
        }
    )


def look_up(digests: DataFrame, index: DataFrame, parts: int) -> DataFrame:
    """(id, digest, known, winner, rows) of every row of ``digests``."""
    placed = digests.select("id", "digest", _part(parts))
    cells = placed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).alias("cells"))
    rows = placed.join(cells, "part").select("part", F.pmod(F.xxhash64("id", F.lit(1)), "cells").alias("cell"), "id", "digest")
    copies = index.join(cells, "part").select(F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)).alias("cell"), *index.columns)
    both = rows.groupBy("part", "cell").cogroup(copies.groupBy("part", "cell"))
    return both.applyInArrow(_look_up, "id bigint, digest binary, known boolean, winner bigint, rows bigint")


def exact_copies(docs: DataFrame, history: DataFrame | None = None, id_column: str = "doc_id") -> DataFrame:
    """(id, keep_id, group_size, kept, digest) for every row of ``docs``; other columns are ignored.

    Texts are equal if they differ in the case of A-Z at most; null counts as empty. ``keep_id`` is the
    row that stays, the largest id among equal texts, and ``group_size`` counts these. Without
    ``history``, the documents are their own history. With one, a text that it knows is a repeat of
    the history's row and none of ``docs`` is kept for it; ids must then differ between the two.
    Rows that repeat an id and text are kept or dropped together. A row without an id counts in its
    group, but is never kept. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "digests")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def looked_up(rows: DataFrame, known: DataFrame, name: str) -> DataFrame:
        parts = 1 + known.count() // PART_DIGESTS
        return look_up(rows, stored(build_index(known, parts), f"{name}-index"), parts)

    own = stored(text_digests(docs, id_column), "documents")
    if history is None:
        found = looked_up(own, own, "documents")
    else:
        found = stored(looked_up(own, stored(text_digests(history, id_column), "history"), "history"), "found")
        strangers = found.where("not known").select("id", "digest")
        found = found.where("known").unionByName(looked_up(strangers, strangers, "strangers"))
    return found.select(
        F.col("id").alias(id_column),
        F.col("winner").alias("keep_id"),
        F.col("rows").alias("group_size"),
        F.coalesce(F.col("id") == F.col("winner"), F.lit(False)).alias("kept"),
        "digest",
    )
