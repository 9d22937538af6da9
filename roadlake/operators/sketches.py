"""Cheap estimates: distinct counts by HyperLogLog++, quantiles by Greenwald-Khanna summaries.

Both are mergeable aggregate buffers of fixed size, so partial results combine map-side and
a group of any size costs the same memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions import columns as C

# Relative standard deviation of the distinct-count sketches (1%: ~40 KB buffer per group).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most readings / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_ids(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows and estimated distinct ids per state and month."""
    return df.groupBy("State", C.month_start().alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("ID", rsd).alias("approx_ids")
    )


def approx_temperature_quantiles(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Readings and estimated 10th, 50th and 90th temperature percentiles per state."""
    t = F.col("Temperature_F").cast("double")
    qs = F.percentile_approx(t, [0.1, 0.5, 0.9], accuracy)
    per_state = (
        df.where(F.col("Temperature_F").isNotNull())
        .groupBy("State")
        .agg(F.count(F.lit(1)).alias("readings"), qs.alias("q"))
    )
    return per_state.select(
        "State", "readings", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def approx_daily_distinct_streets(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows and estimated distinct (State, County, Street) per day."""
    street = F.when(
        F.col("State").isNotNull() & F.col("County").isNotNull() & F.col("Street").isNotNull(),
        F.to_json(F.array("State", "County", "Street")),
    )
    return df.groupBy(C.event_date().alias("Date")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(street, rsd).alias("approx_streets")
    )


def approx_heavy_counties(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Counties holding at least ``share`` of all rows, with their counts.

    Counting per county is a grouped count whose partial aggregation leaves one row per county
    and task, so it is cheaper than any sketch here and exact. The total row count is a one-row
    aggregate, joined by broadcast.
    """
    counts = df.where(F.col("County").isNotNull()).groupBy("State", "County").agg(F.count(F.lit(1)).alias("n"))
    total_rows = df.agg(F.count(F.lit(1)).alias("total"), F.lit(1).alias("_k"))
    joined = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total_rows), "_k")
    return joined.where(F.col("n") >= F.lit(share) * F.col("total")).select(
        "State", "County", F.col("n").alias("approx_incidents")
    )

