"""Exact order statistics per group, computed without gathering a group's rows in one place."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(
    df: DataFrame, groups: list[str], value: str, probs: dict[str, float], bucket_width: float = 1.0
) -> DataFrame:
    """Nearest-rank percentiles: per group, the smallest value with at least share p at or below.

    Exact, in two passes that never sort a whole group in one task:

    1. Equal values of a group are counted once, before any join, and the counts are summed per
       bucket of ``bucket_width``. A window over a group's
       bucket counts (one row per occupied bucket) locates, for each p, the bucket holding the
       target rank and the number of values below it.
    2. Only values in those target buckets are kept (a join with the small table of targets), and
       their distinct values are ranked within the bucket to find the exact value.

    A group with a hot value range therefore costs one bucket's distinct values per task. Shares
    are compared in exact decimal arithmetic (0.95 x 20 is exactly 19). NULL values are ignored;
    output columns are named by the keys of ``probs``.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    values = counted.select(*groups, "_v", "_n", F.floor(F.col("_v") / F.lit(bucket_width)).alias("_b"))
    per_bucket = values.groupBy(*groups, "_b").agg(F.sum("_n").alias("_n"))
    ordered = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_bucket.select(
        *groups,
        "_b",
        F.sum("_n").over(ordered).alias("_cum"),
        (F.sum("_n").over(ordered) - F.col("_n")).alias("_below"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias("_total"),
    )
    need = F.array(
        *[F.struct(F.lit(name).alias("p"), F.ceil(F.lit(Decimal(str(p))) * F.col("_total")).alias("rank")) for name, p in probs.items()]
    )
    wanted = cum.select("*", F.explode(need).alias("_t")).where(
        (F.col("_cum") >= F.col("_t.rank")) & (F.col("_below") < F.col("_t.rank"))
    ).select(
        *[F.col(g).alias(f"_k{i}") for i, g in enumerate(groups)],
        F.col("_b").alias("_kb"),
        "_below",
        F.col("_t.p").alias("_p"),
        F.col("_t.rank").alias("_rank"),
    )
    # One target row per group and percentile; joined null-safely on the group keys.
    cond = [F.col(g).eqNullSafe(F.col(f"_k{i}")) for i, g in enumerate(groups)] + [F.col("_b") == F.col("_kb")]
    inside = values.join(wanted, cond).select(*groups, "_p", "_below", "_rank", "_v", "_n")
    within = Window.partitionBy(*groups, "_p").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = inside.select(*groups, "_p", "_v", (F.col("_below") + F.sum("_n").over(within)).alias("_cum"), "_rank")
    picked = located.where(F.col("_cum") >= F.col("_rank")).groupBy(*groups, "_p").agg(F.min("_v").alias("_v"))
    return picked.groupBy(*groups).pivot("_p", list(probs)).agg(F.first("_v"))


def value_fingerprint(c: Column) -> Column:
    """96-bit fingerprint of one value (64-bit xxHash and 32-bit Murmur3)."""
    return F.struct(F.xxhash64(c).alias("h1"), F.hash(c).alias("h2"))


def column_profile(
    df: DataFrame, columns: list[str], counters: dict[str, Callable[[Column], Column]] | None = None
) -> DataFrame:
    """Per column: ``rows``, ``nulls``, one count per named predicate, and ``distinct_values``.

    One scan and one shuffle: every row emits, per column, the column's index, a 96-bit
    fingerprint of the value (NULL for NULL) and the predicate flags. Rows are counted per
    (column, fingerprint) with a map-side partial count, so a repeated value costs one row per
    task, and the shuffle carries a few bytes per distinct value whatever its width (long
    descriptions included). Two distinct values of one column share a fingerprint with
    probability about n^2 / 2^97.
    """
    counters = counters or {}
    entries = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("k"),
                    F.when(F.col(c).isNotNull(), value_fingerprint(F.col(c))).alias("f"),
                    *[F.coalesce(pred(F.col(c)), F.lit(False)).alias(name) for name, pred in counters.items()],
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    per_value = (
        df.select(entries.alias("e"))
        .groupBy(F.col("e.k").alias("k"), F.col("e.f").alias("f"))
        .agg(F.count(F.lit(1)).alias("n"), *[F.max(f"e.{name}").alias(name) for name in counters])
    )
    per_column = per_value.groupBy("k").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("f").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        *[F.sum(F.when(F.col(name), F.col("n")).otherwise(0)).alias(name) for name in counters],
        F.count("f").alias("distinct_values"),
    )
    names = F.array(*[F.lit(c) for c in columns])
    return per_column.select(
        F.element_at(names, F.col("k") + 1).alias("column_name"), "rows", "nulls", *counters, "distinct_values"
    )
