"""Near-duplicate documents by the Jaccard similarity of their whole shingle sets.

1. One hash function gives each text's shingle set, and its ``SKETCH`` smallest values are the
   text's bottom-k sketch. Texts with equal sets form a class, and one of them goes on.
2. Inverted lists of sketch values bring similar texts together. Sketches of similar texts share
   so many values that their rarest ones must meet as well, so each text is listed under only
   those: a passage that thousands of texts share does not bring all of them together.
3. Texts that meet, directly or through others, form a family. A family is compared in blocks of
   bounded size. There, the sketch of a union estimates the similarity of a pair, and what may
   reach the threshold is compared exactly. A text already linked to a group is not compared
   with the rest of it, and only one link per text leaves the task, so a group of n copies
   costs n rows and not n^2.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.shingles import shingle_sets
from roadlake.operators.linking import connected_components
from roadlake.session import run_dir

SKETCH = 64
BLOCK_SHINGLES = 1_000_000
# Standard deviations that a sketch may stray from the true similarity before a link is missed.
_SURE = 5.0


def sketch_documents(docs: DataFrame, width: int, size: int, id_column: str) -> DataFrame:
    """(id, n_shingles, set_key, sketch) for each row: a digest of the whole set and its smallest values."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, keys, values = [], [], []
            for found in shingle_sets(batch["text"].tolist(), width):
                counts.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                values.append(found[:size].view(np.int64))
            yield pd.DataFrame({"id": batch["id"], "n_shingles": counts, "set_key": keys, "sketch": values})

    rows = docs.select(F.col(id_column).alias("id"), "text")
    return rows.mapInPandas(sketch, "id bigint, n_shingles bigint, set_key binary, sketch array<bigint>")


def _families(sketches: DataFrame, percent: int, folder: str) -> DataFrame:
    """(id, family) of texts whose rarest sketch values meet those of another text."""
    share = percent / 100
    common = math.floor(SKETCH * share - _SURE * math.sqrt(SKETCH * share * (1 - share)))
    n = F.col("n_shingles")
    # A set within the sketch size is known in full; a similar larger set may drop a few of its values.
    fewest = F.when(n > SKETCH, common).otherwise(F.ceil(n * share) - F.greatest(F.ceil(n / share) - SKETCH, F.lit(0)))
    values = sketches.select("id", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    met = values.join(shared, "value").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("texts", "value"))).alias("met"))
    # Values that no other text holds are the rarest and take up places first.
    alone = F.size("sketch") - F.size("met")
    places = (F.size("sketch") - F.greatest(fewest, F.lit(1)) + 1 - alone).cast("int")
    lists = met.join(sketches, "id").where(places > 0).select("id", F.explode(F.slice("met", F.lit(1), places)).alias("m")).select("id", "m.value")
    lists.write.parquet(folder)
    rarest = sketches.sparkSession.read.parquet(folder)
    hubs = rarest.groupBy("value").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("texts")).where("texts > 1").drop("texts")
    edges = rarest.join(hubs, "value").where("id != hub").select(F.col("id").alias("src"), F.col("hub").alias("dst"))
    return connected_components(edges).withColumnRenamed("component", "family")


class _Block:
    """Shingle sets of some texts, as ranks of their hashes among all of the block."""

    def __init__(self, texts: list[str], width: int):
        sets = list(shingle_sets(texts, width))
        self.sizes = np.array([len(s) for s in sets])
        universe, ranks = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(ranks, np.cumsum(self.sizes)[:-1])
        self.marks = np.zeros(len(universe) + 1, np.int32)
        self.sketches = np.full((len(sets), SKETCH), len(universe))
        for row, values in zip(self.sketches, self.sets, strict=True):
            row[: len(values)] = values[:SKETCH]
        # Up to its last value, a sketch knows its set; a set smaller than the sketch is known in full.
        self.known = np.where(self.sizes > SKETCH, self.sketches[:, -1], len(universe) - 1)

    def similar(self, one: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Those of ``others`` whose set has at least ``percent`` of 100 of the union in common with ``one``'s."""
        share, size = percent / 100, self.sizes[one]
        sizes = self.sizes[others]
        others = others[100 * np.minimum(size, sizes) >= percent * np.maximum(size, sizes)]
        own, rows = self.sketches[one], self.sketches[others]
        upto = np.minimum(self.known[one], self.known[others])
        self.marks[own] = 1
        self.marks[-1] = 0
        common = self.marks[rows].sum(1)
        self.marks[own] = 0
        union = np.searchsorted(own, upto, "right") + (rows <= upto[:, None]).sum(1) - common
        near = common >= union * share - _SURE * np.sqrt(union * share * (1 - share))
        self.marks[self.sets[one]] = 1
        found = [o for o in others[near] if 100 * (c := int(self.marks[self.sets[o]].sum())) >= percent * (size + self.sizes[o] - c)]
        self.marks[self.sets[one]] = 0
        return np.array(found, int)


def _link(width: int, percent: int):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        """(src, dst, whole) from each linked text of a pair of blocks to the smallest id of its group."""
        rows = rows.sort_values("id", ignore_index=True)
        whole = bool(rows["blocks"].iloc[0] == 1)
        block = _Block(rows["text"].tolist(), width)
        ids, side = rows["id"].to_numpy(), rows["block"].to_numpy()
        both = rows["low"].iloc[0] != rows["high"].iloc[0]
        left, links = np.arange(len(ids)), []
        while len(left):
            root, left = left[0], left[1:]
            todo = [root]
            while todo and len(left):
                one = todo.pop()
                found = block.similar(one, left[side[left] != side[one]] if both else left, percent)
                left = np.setdiff1d(left, found, assume_unique=True)
                todo += found.tolist()
                links += [(ids[f], ids[root]) for f in found]
        return pd.DataFrame(links, columns=["src", "dst"], dtype="int64").assign(whole=whole)

    return link


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, id_column: str = "doc_id") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``; other columns are ignored.

    Two texts are linked if their shingle sets share at least ``percent`` of 100 of their union.
    ``component_id`` is the smallest id that links reach, and the row with that id is ``kept``.
    Texts without words are linked with nothing. Ids are integers that name one text each: rows may
    repeat, but links of different texts under one id can be missed.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "sketches")
    sketch_documents(docs, width, SKETCH, id_column).write.parquet(folder)
    sketches = spark.read.parquet(folder)
    classes = sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first"))
    firsts = sketches.join(classes.select(F.col("first").alias("id"), "set_key"), ["id", "set_key"], "left_semi").dropDuplicates(["id"])
    families = _families(firsts, percent, f"{folder}-lists")

    members = firsts.select("id", "n_shingles").join(families, "id")
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    placed = members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    pairs = placed.select("family", "id", "blocks", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    texts = docs.select(F.col(id_column).alias("id"), "text")
    cells = pairs.join(texts, "id").select(
        "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "blocks", "block", "id", "text"
    )
    links = cells.groupBy("family", "low", "high").applyInPandas(_link(width, percent), "src bigint, dst bigint, whole boolean")
    links.write.parquet(f"{folder}-links")
    links = spark.read.parquet(f"{folder}-links")
    # A family of one block is settled; groups that span blocks are still to be joined.
    groups = links.where("whole").select(F.col("src").alias("first"), F.col("dst").alias("component"))
    parts = links.where("not whole")
    if not parts.isEmpty():
        groups = groups.unionByName(connected_components(parts).withColumnRenamed("id", "first"))

    found = sketches.where("n_shingles > 0").select("id", "n_shingles", "set_key").join(classes, "set_key").join(groups, "first", "left")
    found = found.select("id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    alone = sketches.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("id") == F.col("component_id")).withColumnRenamed("id", id_column)
