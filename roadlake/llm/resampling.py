"""Importance resampling: a draw of documents whose words look like those of a target corpus.

Features are runs of one to three words, hashed into buckets by the CRC-32 of their text. A text is
scanned once: with single blanks between its words, the running CRC is stored at the end of each
word. The CRC of any run follows from two of these. Feeding zero bytes to a CRC is a linear map
over GF(2), so the earlier value, shifted by the length of the run, cancels all that came before it.

A bucket's gain is how much likelier it is in the target than in the documents. A document's weight
is the sum of the gains of its features. Random noise of the right shape, fixed by the document's id, is
added to the weights, and the highest sums are a sample without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.session import run_dir

LONGEST = 3
BUCKETS = 10_000
# Bytes of one text, and words of several, that are handled at once.
_PIECE = 1 << 20
_WORDS = 1 << 17
# A-Z in lower case, letters, digits and bytes beyond ASCII as they are, blanks for all others.
_NORMAL = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_BYTE = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)


def _after_zero(crc: np.ndarray) -> np.ndarray:
    """CRCs (of differences, that is, without their constant) after one more zero byte."""
    return _BYTE[crc & 255] ^ (crc >> 8)


def _shift_tables() -> np.ndarray:
    """For 0 to 255 zero bytes, what each value of each of a CRC's four bytes turns into; then for 256."""
    table = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    return np.stack(list(accumulate(range(256), lambda t, _: _after_zero(t), initial=table)))


_SHIFTS = _shift_tables()
_FLAT = _SHIFTS[:256].ravel()


def _mapped(crc: np.ndarray, table: np.ndarray, base: np.ndarray | int = 0) -> np.ndarray:
    out = table[base + (crc & 255)]
    for k in (1, 2, 3):
        out ^= table[base + (256 * k + ((crc >> (8 * k)) & 255))]
    return out


def shifted(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``crc32(A + B) ^ crc32(B)``, given ``crc32(A)`` and the length of B in bytes."""
    out = _mapped(crc, _FLAT, (lengths & 255) * 1024)
    more, table = lengths >> 8, _SHIFTS[256]
    while more.any():
        odd = np.flatnonzero(more & 1)
        out[odd] = _mapped(out[odd], table.ravel())
        more, table = more >> 1, _mapped(table, table.ravel())
    return out


def _pieces(texts: Iterable[bytes | None]) -> Iterator[tuple[int, list[bytes], int]]:
    """(row, words, repeated) of all texts, long ones in pieces.

    A piece begins with the last words of the one before, so that no run is cut; ``repeated`` counts them.
    """
    for row, text in enumerate(texts):
        data, start, tail = (text or b"").translate(_NORMAL), 0, []
        while start < len(data):
            end = data.find(b" ", start + _PIECE)
            end = end if end >= 0 else len(data)
            words = tail + data[start:end].split()
            yield row, words, len(tail)
            start, tail = end, words[1 - LONGEST :]


def _slices(texts: Iterable[bytes | None]) -> Iterator[list[tuple[int, list[bytes], int]]]:
    held, size = [], 0
    for piece in _pieces(texts):
        held.append(piece)
        size += len(piece[1])
        if size >= _WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def word_runs(texts: Iterable[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length in words, rows, CRC-32s) of all runs of one to ``LONGEST`` words, with one blank between words."""
    for pieces in _slices(texts):
        words = list(chain.from_iterable(own for _, own, _ in pieces))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # One scan for the whole slice: what stands before a run cancels, be it of the same text or not.
        running = accumulate(map(b" ".__add__, words), lambda crc, word: crc32(word, crc), initial=0)
        running = np.fromiter(running, np.uint32, len(words) + 1)
        begins = shifted(running[:-1], np.ones(1, np.int64)) ^ np.uint32(crc32(b" "))
        ends = np.cumsum(sizes + 1)
        counts = np.array([len(own) for _, own, _ in pieces])
        piece = np.repeat(np.arange(len(pieces)), counts)
        new = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts) >= np.repeat([again for _, _, again in pieces], counts)
        rows = np.array([row for row, _, _ in pieces])
        for length in range(1, LONGEST + 1):
            last = np.flatnonzero(new[length - 1 :]) + length - 1
            last = last[piece[last - length + 1] == piece[last]]
            first = last - length + 1
            yield length, rows[piece[last]], running[last + 1] ^ shifted(begins[first], ends[last] - ends[first] + sizes[first])


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, crcs in word_runs(batch.column("text").to_pylist()):
                counts += np.bincount(crcs % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "features"])

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket bigint, features bigint")
    total = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        total[row.bucket] = row.features
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in ``target``, rounded down; unseen buckets count as seen once."""
    n_source, n_target = float(source.sum()), float(target.sum())
    ratios = [(t + 1.0) * (n_source + BUCKETS) / ((s + 1.0) * (n_target + BUCKETS)) for s, t in zip(source.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, id_column: str) -> DataFrame:
    """(id, n_words, n_features, weight) of every row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = (np.zeros(len(batch), np.int64) for _ in range(3))
            for length, rows, crcs in word_runs(batch.column("text").to_pylist()):
                found = np.bincount(rows, minlength=len(batch))
                features += found
                words += found * (length == 1)
                # Sums of doubles, exact up to 2^53.
                weights += np.bincount(rows, gains[crcs % BUCKETS], len(batch)).astype(np.int64)
            columns = [batch.column("id"), *map(pa.array, (words, features, weights))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(weigh, "id bigint, n_words bigint, n_features bigint, weight bigint")


def ranked(scored: DataFrame, percent: int, folder: str) -> DataFrame:
    """``scored`` with the place of each of the highest ``percent`` of 100 of the ``able`` rows, null for all others.

    Rows are sorted over many tasks. A row's place is its place in its task plus the rows of the tasks before.
    """
    spark = scored.sparkSession
    order = [F.col("able").desc(), F.col("score").desc(), F.col("id")]
    tasks = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    place = F.monotonically_increasing_id()  # the task's number in the upper bits, the row's in the lower 33
    scored.repartitionByRange(tasks, *order).sortWithinPartitions(*order).withColumn("place", place).write.parquet(folder)
    rows = spark.read.parquet(folder).withColumn("task", F.shiftright("place", 33))
    before, offsets, able = 0, [], 0
    for task in rows.groupBy("task").agg(F.count(F.lit(1)).alias("rows"), F.count_if("able").alias("able")).orderBy("task").collect():
        offsets.append((task.task, before - (task.task << 33) + 1))
        before, able = before + task["rows"], able + task.able
    offsets = spark.createDataFrame(offsets, "task bigint, offset bigint")  # one row per task
    rank = F.col("place") + F.col("offset")
    return rows.join(F.broadcast(offsets), "task").withColumn("rank", F.when(rank <= percent * able // 100, rank))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, id_column: str = "doc_id") -> DataFrame:
    """(id, n_features, weight, score, rank) of every row of ``docs``; other columns are ignored.

    ``percent`` of 100 of the documents with ``least_words`` or more words are drawn, those with the highest scores; ties go to
    the smaller id. ``rank`` counts them from 1 and is null for all others. Null and empty texts have no
    features and weight 0. Rows that repeat an id and text are drawn side by side. With an empty ``target``
    all buckets count as equally likely there. An empty table gives no rows.
    """
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    draw = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 2**32)))
    scored = weigh_documents(docs, gains, id_column).select(
        "id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= least_words).alias("able")
    )
    return ranked(scored, percent, run_dir(docs.sparkSession, "draw")).select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")
