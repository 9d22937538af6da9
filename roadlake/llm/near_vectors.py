"""Near-duplicate embeddings by sorted projection passes.

In each pass every vector gets a hash of random hyperplane sides, and vectors are sorted by
label and hash, so that similar ones tend to stand close together. Each is compared with a
bounded window of those before it. Where vectors are dense, more of them than a window share the
leading bits; these are compared in full, in blocks of bounded size. So every pair that shares
those bits in any pass is compared. Pairs found are verified by exact cosine, and all passes
together link the vectors into groups. Within a group, whose members the passes have only
chained together, blocks are then compared in full to count each vector's links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.operators.linking import connected_components
from roadlake.session import run_dir

WINDOW = 64
BLOCK = 1024
_BITS = 62


def leading_bits(vectors: int, window: int = WINDOW) -> int:
    """Bits that leave about ``window`` of evenly spread vectors, or fewer, with the same ones."""
    return max(0, math.ceil(math.log2(max(1, vectors) / window)))


def passes_needed(vectors: int, cosine: float, window: int = WINDOW, missed: float = 1e-4) -> int:
    """Passes after which a pair at the threshold stays apart with a chance of at most ``missed``.

    A pair meets if its hashes agree on all ``leading_bits``; each agrees with chance 1 - angle / pi.
    """
    meets = (1 - math.acos(cosine) / math.pi) ** leading_bits(vectors, window)
    return max(1, math.ceil(math.log(missed) / math.log(max(1e-12, 1 - meets)))) if meets < 1 else 1


def _matrix(column: pd.Series) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    rows = np.array(column.tolist(), np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # before squaring, which may overflow or vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hashes(passes: int):
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, part in batch.groupby("size"):
                if size not in planes:
                    planes[size] = np.random.default_rng(int(size)).standard_normal((int(size), passes * _BITS))
                sides = (_matrix(part["vector"]) @ planes[size] > 0).reshape(len(part), passes, _BITS)
                codes = sides @ (1 << np.arange(_BITS - 1, -1, -1, dtype=np.int64))
                yield pd.DataFrame({"id": part["id"], "label": part["label"], "size": part["size"], "codes": list(codes), "vector": part["vector"]})

    return hashes


class _Forest:
    """Groups of this task's rows, to return one link per row and not one per pair."""

    def __init__(self):
        self.up: dict = {}

    def top(self, x):
        while self.up.get(x, x) != x:
            self.up[x] = self.up.get(self.up[x], self.up[x])
            x = self.up[x]
        return x

    def join(self, a, b) -> bool:
        a, b = self.top(a), self.top(b)
        self.up[max(a, b)] = min(a, b)
        return a != b


def _neighbours(cosine: float, window: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links between rows at most ``window`` places apart, in the order they come."""
        before: dict = {}  # the last rows of the current run, and that run's groups
        for batch in batches:
            for key, part in batch.groupby(["turn", "label", "size"], sort=False):
                run = before.get(key)
                ids, rows = part["id"].to_numpy(), _matrix(part["vector"])
                held, forest = (len(run[0]), run[2]) if run else (0, _Forest())
                if run:
                    ids, rows = np.concatenate([run[0], ids]), np.concatenate([run[1], rows])
                links = []
                for step in range(1, min(window, len(ids) - 1) + 1):
                    first = max(step, held)
                    near = np.flatnonzero(np.einsum("ij,ij->i", rows[first:], rows[first - step : len(rows) - step]) >= cosine) + first
                    links += [(ids[i], ids[i - step]) for i in near if forest.join(ids[i], ids[i - step])]
                before = {key: (ids[-window:], rows[-window:], forest)}
                yield pd.DataFrame(links, columns=["src", "dst"], dtype="int64")

    return compare


def _blocks(members: DataFrame, keys: list[str]) -> DataFrame:
    """``members``, with their number of ``rows`` by ``keys``, once for each pair (low, high) of blocks to compare."""
    placed = members.withColumn("blocks", F.ceil(F.col("rows") / BLOCK)).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return pairs.select(*keys, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "vector")


def _link_blocks(cosine: float):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        """Links that join the groups of two blocks, or of one, each row with the first of its group."""
        ids, unit = rows["id"].to_numpy(), _matrix(rows["vector"])
        near = unit @ unit.T >= cosine
        np.fill_diagonal(near, False)
        left, links = near.any(1), []
        for root in np.flatnonzero(left):
            if not left[root]:
                continue
            left[root], todo = False, [root]
            while todo:
                found = np.flatnonzero(near[todo.pop()] & left)
                left[found] = False
                todo += found.tolist()
                links += [(ids[f], ids[root]) for f in found]
        return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")

    return link


def _count_links(cosine: float):
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of each vector of one block to the vectors of the other, itself left out."""
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        ids, block, unit = rows["id"].to_numpy(), rows["block"].to_numpy(), _matrix(rows["vector"])
        near = unit[block == low] @ unit[block == high].T >= cosine
        if low == high:
            np.fill_diagonal(near, False)
            return pd.DataFrame({"id": ids, "links": near.sum(1)})
        return pd.DataFrame({"id": np.concatenate([ids[block == low], ids[block == high]]), "links": np.concatenate([near.sum(1), near.sum(0)])})

    return count


def near_vectors(
    table: DataFrame,
    cosine: float = 0.93,
    window: int = WINDOW,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``table``; other columns are ignored.

    Vectors are linked if their labels and lengths are equal and their cosine is at least
    ``cosine``. One that is null, empty, zero, or has a null or non-finite component, or whose
    label is null, has no links. ``component_id`` is the smallest id that links reach, and the row
    with that id is ``kept``. Ids are integers; rows that repeat an id count as one vector, the
    one that sorts first.
    """
    spark = table.sparkSession
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    fit = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & fit).withColumn("size", F.size("vector"))
    usable = usable.groupBy("id").agg(F.min(F.struct("label", "size", "vector")).alias("v")).select("id", "v.*")
    vectors = usable.count()
    passes = passes_needed(vectors, cosine, window)
    kind = usable.schema["label"].dataType.simpleString()
    folder = run_dir(spark, "vector-hashes")
    usable.mapInPandas(_hashes(passes), f"id bigint, label {kind}, size int, codes array<bigint>, vector array<double>").write.parquet(folder)
    hashed = spark.read.parquet(folder)

    turns = hashed.select("id", "label", "size", "vector", F.posexplode("codes").alias("turn", "code"))
    keys = ["turn", "label", "size", "code", "id"]
    ordered = turns.repartitionByRange(*keys).sortWithinPartitions(*keys)
    links = ordered.mapInPandas(_neighbours(cosine, window), "src bigint, dst bigint")

    # A window covers all that share the leading bits if they are at most one more than it.
    run = ["turn", "label", "size", "start"]
    starts = turns.withColumn("start", F.shiftright("code", _BITS - leading_bits(vectors, window)))
    dense = starts.groupBy(*run).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > window + 1)
    cells = _blocks(starts.join(dense, run), run).groupBy(*run, "low", "high")
    groups = connected_components(links.unionByName(cells.applyInPandas(_link_blocks(cosine), "src bigint, dst bigint")))

    members = hashed.select("id", "vector").join(groups, "id")
    cells = _blocks(members.join(members.groupBy("component").agg(F.count(F.lit(1)).alias("rows")), "component"), ["component"])
    counts = cells.groupBy("component", "low", "high").applyInPandas(_count_links(cosine), "id bigint, links bigint")
    linked = counts.groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id")
    found = rows.select("id").join(linked, "id", "left").select(
        "id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return found.withColumn("kept", F.col("id") == F.col("component_id")).withColumnRenamed("id", id_column)
