"""Loading curated days from raw landings, and keeping day-partitioned tables current.

The curated table is Parquet partitioned by ``Date``. A load names the days it covers and
replaces exactly those partitions: days with new rows are rewritten by a dynamic partition
overwrite, days in the range with no loadable rows are emptied, and every other day is left as
it was. Reruns and late backfills therefore converge on the same table, where appending would
double a day or never pick up a late row.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions import casts as K
from roadlake.functions import columns as C
from roadlake.operators import curate as U
from roadlake.schema import FIELD_NAMES


class CastFailure(ValueError):
    """Raised by a strict load when some record of the loaded days fails to cast."""


def day_list(from_date: str, to_date: str) -> list[str]:
    """Every calendar day from ``from_date`` to ``to_date`` inclusive, as ISO text."""
    start, end = dt.date.fromisoformat(from_date), dt.date.fromisoformat(to_date)
    return [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]


def curated_layout(df: DataFrame) -> DataFrame:
    """The 46 typed fields followed by the ``Date`` partition column."""
    return df.select(*FIELD_NAMES, C.event_date().alias("Date"))


def typed_days(raw: DataFrame, from_date: str, to_date: str) -> DataFrame:
    """Typed records (one per message_id) whose Start_Time casts to a day in the range.

    Records whose Start_Time fails to cast could belong to any day, so they come along with a NULL
    ``Date``. A missing Start_Time is no failure; such records belong to no day.

    Raw rows are filtered on their start day before the per-message shuffle; copies of a message
    share their fields, so the filter keeps or drops all copies together. A raw table landed by
    this package carries the parsed day as its ``Date`` partition column, and the filter then
    prunes to the partitions of the range instead of parsing every row.
    """
    if "Date" in raw.columns:
        day = F.col("Date")
    else:
        day = F.to_date(K.parsed_start_time(F.col("Start_Time")))
    in_range = (day >= F.to_date(F.lit(from_date))) & (day <= F.to_date(F.lit(to_date)))
    failed = K.cast_text(F.col("Start_Time"), "timestamp")[1]
    # The first condition needs the day alone, so it prunes partitions.
    first = U.first_landings(raw.where(in_range | day.isNull()).where(in_range | failed))
    return U.curate_records(first, keep=["message_id"])


def replace_days(df: DataFrame, path: str, days: list[str], present: set[str | None]) -> None:
    """Replace the ``Date`` partitions of ``days`` at ``path`` with the rows of ``df``.

    ``present`` holds the days that have rows in ``df``, None for rows without a day; the others are written as empty
    partitions so stale rows of those days disappear too. Rows are rebalanced by day before the
    write: few files per day, and a large day is still split across tasks.
    """
    spark = df.sparkSession
    if present:
        (
            df.where(F.col("Date").isin(sorted(present - {None})) | (F.col("Date").isNull() & F.lit(None in present)))
            .hint("rebalance", "Date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("Date")
            .parquet(path)
        )
    empty = spark.createDataFrame([], df.drop("Date").schema)
    for day in days:
        if day not in present:
            empty.write.mode("overwrite").parquet(f"{path}/Date={day}")


def load_curated_days(
    raw: DataFrame,
    curated_path: str,
    quarantine_path: str,
    from_date: str,
    to_date: str | None = None,
    strict: bool = False,
    mode: str = "overwrite",
) -> dict[str, int]:
    """Load the raw records of a day range into the curated table; returns counts per outcome.

    Records whose every field casts are written to the curated partitions of their day.
    Records of those days with a failing cast, and all whose Start_Time fails, go to the quarantine
    table with their failing column names; ``strict`` instead raises ``CastFailure`` before anything is written.
    ``mode="append"`` adds rows without replacing the days (reruns then duplicate them).
    """
    to_date = to_date or from_date
    days = day_list(from_date, to_date)
    typed = typed_days(raw, from_date, to_date).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loadable, quarantined = U.split_loadable(typed)
        outcome = typed.groupBy(
            "Date", (F.size("reject_columns") == 0).alias("ok")
        ).count().collect()
        loaded_days = {r["Date"].isoformat() for r in outcome if r["ok"]}
        rejected_days = {r["Date"] and r["Date"].isoformat() for r in outcome if not r["ok"]}
        rejected = sum(r["count"] for r in outcome if not r["ok"])
        if strict and rejected:
            raise CastFailure(f"{rejected} records of {from_date}..{to_date} fail to cast")
        curated_rows = loadable.select(*FIELD_NAMES, "Date")
        quarantine_rows = quarantined.select(*FIELD_NAMES, "message_id", "reject_columns", "Date")
        if mode == "append":
            curated_rows.write.mode("append").partitionBy("Date").parquet(curated_path)
            quarantine_rows.write.mode("append").partitionBy("Date").parquet(quarantine_path)
        else:
            replace_days(curated_rows, curated_path, days, loaded_days)
            replace_days(quarantine_rows, quarantine_path, days, rejected_days)
        return {
            "loaded": sum(r["count"] for r in outcome if r["ok"]),
            "quarantined": rejected,
        }
    finally:
        typed.unpersist()


def seed_curated(history: DataFrame, curated_path: str) -> str:
    """Write a typed history table in the curated layout (Parquet partitioned by ``Date``)."""
    curated_layout(history).hint("rebalance", "Date").write.mode("overwrite").partitionBy("Date").parquet(curated_path)
    return curated_path


def read_curated(spark: SparkSession, curated_path: str) -> DataFrame:
    """The curated table: 46 typed fields and ``Date``; a ``Date`` filter prunes partitions."""
    return spark.read.option("basePath", curated_path).parquet(curated_path).select(*FIELD_NAMES, "Date")
