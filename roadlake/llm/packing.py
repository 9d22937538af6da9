"""Packing token streams into fixed-length sequences that all hold the same mixture of sources.

Every source is a queue of documents. Each window (one training sequence) owes every queue its
share of tokens; queues are served in turn, a queue is served only once it is owed a worthwhile
piece, and what a window leaves owing or overpays is carried to the next (deficit round-robin).

To pack in parallel, each queue's token stream is cut into as many equal parts as there are
packing partitions. The cuts are rounded on running totals, so a partition starts with the
fraction of a token that the ones before it left owing, and every partition holds the corpus
mixture. A partition has about ``PARTITION_TOKENS`` tokens however large the corpus or a source
is, since a document longer than its part is cut as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm.tokens import REMEMBERED, encode_texts
from roadlake.llm.words import text_slices
from roadlake.session import run_dir

SEQUENCE_TOKENS = 4096
PARTITION_TOKENS = 2_000_000
LEAST_PIECE = 512
# Characters of text for each piece remembered that are encoded together, so that common pieces are looked up once.
SLICE_CHARACTERS = 6
BROADCAST_ROWS = 200_000
_REST = "\0rest"


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id", remembered: int = REMEMBERED) -> DataFrame:
    """Ids of every document, followed by ``end_id``, with its place in this task's run of its source.

    Columns: id, source, chunk (the task), before (ids of the same source earlier in the chunk),
    size, ids. Null texts have ``end_id`` alone; null sources count as one source without a name.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in text_slices(texts, SLICE_CHARACTERS * remembered):
                ids = [x + end for x in encode_texts(texts[a:b], tokenizer, remembered)]
                part, before = batch[a:b], []
                for source, x in zip(part["source"], ids, strict=True):
                    before.append(seen.get(source, 0))
                    seen[source] = before[-1] + len(x) // 4
                yield pd.DataFrame({"id": part["id"], "source": part["source"], "chunk": chunk, "before": before, "size": [len(x) // 4 for x in ids], "ids": ids})

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(encode, f"id {kind}, source string, chunk int, before bigint, size bigint, ids binary")


def _serve(queues: dict[str, pd.DataFrame], length: int, least: int) -> Iterator[tuple[str, int, int, int, int, int]]:
    """Deficit round-robin over one partition: (queue, row, start in the row, tokens, window, offset)."""
    names = sorted(queues)
    sizes = {q: queues[q]["tokens"].to_numpy() for q in names}
    left = {q: int(sizes[q].sum()) for q in names}
    total = sum(left.values())
    share = {q: left[q] / total for q in names}
    owed, row, start = dict.fromkeys(names, 0.0), dict.fromkeys(names, 0), dict.fromkeys(names, 0)
    window = 0
    while total:
        space, offset = min(length, total), 0
        for q in names:
            owed[q] += share[q] * space
        turn = window % len(names)
        due = [q for q in names[turn:] + names[:turn] if left[q] and owed[q] >= min(least, left[q])]
        while space:
            # After those that are due, the queue that is owed most fills the window.
            q = due.pop(0) if due else max((n for n in names if left[n]), key=owed.get)
            quota = min(max(int(owed[q]), least), left[q], space)
            owed[q] -= quota
            left[q] -= quota
            total -= quota
            space -= quota
            while quota:
                piece = min(quota, int(sizes[q][row[q]]) - start[q])
                yield q, row[q], start[q], piece, window, offset
                offset += piece
                quota -= piece
                start[q] += piece
                if start[q] == sizes[q][row[q]]:
                    row[q], start[q] = row[q] + 1, 0
        window += 1


def _pack(length: int, least: int, stride: int):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        queues = {q: g.sort_values("position", ignore_index=True) for q, g in rows.groupby("queue")}
        columns = {q: [g[c].to_numpy() for c in ("id", "start", "size", "ids")] for q, g in queues.items()}
        out = []
        for q, row, start, tokens, window, offset in _serve(queues, length, least):
            ident, first, size, ids = (c[row] for c in columns[q])
            out.append((ident, first + start, tokens, size, part * stride + window, offset, ids[4 * start : 4 * (start + tokens)]))
        return pd.DataFrame(out, columns=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = SEQUENCE_TOKENS,
    partition_tokens: int = PARTITION_TOKENS,
    least: int = LEAST_PIECE,
    id_column: str = "doc_id",
    remembered: int = REMEMBERED,
) -> DataFrame:
    """Pieces of documents laid into sequences of at most ``length`` tokens.

    Columns: id, start (of the piece in its document), length, doc_tokens, sequence_id, offset (in
    the sequence) and ids (little-endian unsigned 32-bit). Every token lies in one piece. Only the
    last sequence of a packing partition is short. Documents with equal ids are packed each on its
    own, an empty table gives no rows, and columns other than id, source and text are ignored.
    Fewer pieces of text ``remembered`` take less memory and more time; the result is the same.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "token-ids")
    tokenize(docs, tokenizer, end_id, id_column, remembered).write.option("compression", "zstd").parquet(folder)
    ids = spark.read.parquet(folder)
    runs = ids.groupBy("chunk", "source").agg(F.sum("size").alias("tokens"))
    sources = runs.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    parts = max(1, round(total / partition_tokens))
    # A source too small to give every partition a piece shares a queue with others like it; if
    # they are too small together as well, they join the largest source.
    small = F.col("tokens") < parts * least
    rest, largest = sources.agg(F.sum(F.when(small, F.col("tokens"))), F.max_by("source", F.struct("tokens", "source"))).first()
    shared = _REST if (rest or 0) >= parts * least else largest
    queue_of = sources.select("source", F.when(small, F.lit(shared)).otherwise(F.col("source")).alias("queue"))
    in_queue = Window.partitionBy("queue").orderBy("chunk", "source")
    placed = runs.join(queue_of, "source").withColumn("first", F.sum("tokens").over(in_queue) - F.col("tokens"))
    lengths = placed.groupBy("queue").agg(F.sum("tokens").alias("queue_tokens"))
    placed = placed.drop("tokens").join(lengths, "queue")
    # One row per task and source: sent to every executor while that is small, or else the ids are shuffled once more.
    if runs.count() <= BROADCAST_ROWS:
        placed = F.broadcast(placed)

    per_part = F.col("queue_tokens") / parts

    def cut(part: Column) -> Column:
        return F.when(part >= parts, F.col("queue_tokens")).otherwise(F.floor(part * per_part))

    position = F.col("first") + F.col("before")
    guess = F.sequence(F.greatest(F.floor(position / per_part) - 1, F.lit(0)), F.least(F.floor((position + F.col("size")) / per_part) + 1, F.lit(parts - 1)))
    pieces = (
        ids.join(placed, ["chunk", "source"])
        .withColumn("position", position)
        .withColumn("part", F.explode(guess))
        .withColumn("start", F.greatest(cut(F.col("part")) - F.col("position"), F.lit(0)))
        .withColumn("tokens", F.least(cut(F.col("part") + 1) - F.col("position"), F.col("size")) - F.col("start"))
        .where("tokens > 0")
        .select(
            "part",
            "queue",
            (F.col("position") + F.col("start")).alias("position"),
            "id",
            "start",
            "tokens",
            "size",
            F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * tokens as int))").alias("ids"),
        )
    )
    # Rounding may give a partition one token more per queue.
    stride = (total // parts + partition_tokens // least) // length + 2
    kind = ids.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    return pieces.groupBy("part").applyInPandas(_pack(length, least, stride), schema).withColumnRenamed("id", id_column)
