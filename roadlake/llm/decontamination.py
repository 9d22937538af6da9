"""Benchmark passages inside training texts, found by spaced-seed hashing.

A seed is a hash of five words picked by a fixed mask, which ignores the words between them. So
a passage still shares seeds with its source after single words were replaced. Every word
position of a text is hashed under every mask and joined with the benchmark's seeds. A hit says how
the two texts lie side by side. Then every stretch of the item is compared with the words beside it,
and it is a passage if enough of them agree.

All of it is column expressions. Seeds of the benchmark are broadcast while they are few, so that texts are
neither shuffled nor copied per position. A large benchmark is joined by its seeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Picked word positions. Any 3 replaced words among 15, or 4 among 20, leave a seed of one of them whole.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 3, 7), (0, 1, 5, 6, 8), (0, 1, 3, 5, 8))
# Words of a passage.
REGION = 20
LEAST_WORDS = 8
# Words of all benchmark items up to which their seeds are broadcast, some 30 bytes for each word and mask.
BROADCAST_WORDS = 500_000


def word_hashes(text: str | Column) -> Column:
    """Hashes of the words of a text: lower-cased runs of letters and digits."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(words: Column, place: Column) -> Column:
    """One hash per mask of the words from ``place`` on, null where the mask passes the end."""
    return F.array(
        *[F.when(place + mask[-1] < F.size(words), F.xxhash64(F.lit(k), *[F.get(words, place + i) for i in mask])) for k, mask in enumerate(MASKS)]
    )


def _placed_seeds(table: DataFrame, words: str) -> DataFrame:
    """A row for each word position and mask, in ``place`` and ``seed``."""
    places = table.withColumn("place", F.explode(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)))))
    return places.withColumn("seed", F.explode(_seeds(F.col(words), F.col("place"))))


def find_passages(
    docs: DataFrame, benchmark: DataFrame, share: float = 0.8, id_column: str = "doc_id", item_column: str = "item_id"
) -> DataFrame:
    """(id, item id, first_word, matched_words, matched_share) for each text and item that share a passage.

    A passage is ``REGION`` words of an item, or all words of a shorter one, of which at least
    ``share`` stand in the text at the same distances. ``first_word`` is where the passage with the most such words, or else
    the first of these, begins; less than 0 if its first words are cut off. Items of fewer than ``LEAST_WORDS`` words say
    nothing about a text and are left out. Null texts have no words, rows that repeat an id count as one text, and other
    columns are ignored.
    """
    items = benchmark.select(F.col(item_column).alias("item"), word_hashes("text").alias("item_words")).where(F.size("item_words") >= LEAST_WORDS)
    texts = docs.select(F.col(id_column).alias("id"), word_hashes("text").alias("words"))
    seeds = _placed_seeds(items, "item_words").select("seed", "item", F.col("place").alias("item_place"), F.size("item_words").alias("size"))
    # ``shift`` is the place in the text that the item's first word lies beside.
    shift = (F.col("place") - F.col("item_place")).alias("shift")
    beside = F.slice("words", F.greatest(F.col("shift"), F.lit(0)) + 1, F.col("size")).alias("beside")
    if (items.agg(F.sum(F.size("item_words"))).first()[0] or 0) <= BROADCAST_WORDS:
        hits = _placed_seeds(texts, "words").join(F.broadcast(seeds), "seed").select("id", "item", "size", "words", shift)
    else:
        hits = _placed_seeds(texts, "words").select("id", "place", "seed").join(seeds, "seed").select("id", "item", "size", shift).distinct().join(texts, "id")
    # Several seeds hit one passage; distinct() also keeps whole texts out of the rows compared below.
    hits = hits.select("id", "item", "shift", beside).distinct().join(items, "item")
    # If the item begins before the text does, ``beside`` lacks its first words.
    same = F.transform("item_words", lambda w, i: F.coalesce(w == F.get("beside", i + F.least("shift", F.lit(0))), F.lit(False)).cast("int"))
    compared = hits.select("id", "item", "shift", same.alias("same"))
    length = F.least(F.lit(REGION), F.size("same"))
    stretch = lambda first: F.struct(
        F.aggregate(F.slice("same", first + 1, length), F.lit(0), lambda total, one: total + one).alias("matched"),
        (-first - F.col("shift")).alias("back"),
        length.alias("length"),
    )
    best = F.array_max(F.transform(F.sequence(F.lit(0), F.size("same") - length), stretch))
    passages = compared.select("id", "item", best.alias("best")).groupBy("id", "item").agg(F.max("best").alias("best"))
    return passages.where(F.col("best.matched") >= F.ceil(F.col("best.length") * share)).select(
        F.col("id").alias(id_column),
        F.col("item").alias(item_column),
        (-F.col("best.back")).cast("long").alias("first_word"),
        F.col("best.matched").cast("long").alias("matched_words"),
        (F.col("best.matched") / F.col("best.length")).alias("matched_share"),
    )
