"""Streaming jobs: equal to the batch result, split into batches, and restartable."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from comparing import rows_of
from roadlake.schema import RAW_SCHEMA


def same(a, b):
    """Equal as multisets of rows (collected: these tables are small)."""
    return rows_of(a) == rows_of(b)


def ranked_parts(df, parts, order):
    """``df`` with ``_p``, its part number 1..parts in ``order``, computed once (cached)."""
    return df.withColumn("_p", F.ntile(parts).over(Window.orderBy(order, "message_id"))).cache()


def spool(df, folder, parts, order, only=None):
    """Writes ``df`` as ``parts`` files in ``order``, one file per write, in time order."""
    ranked = ranked_parts(df, parts, order)
    for p in only or range(1, parts + 1):
        ranked.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)


def test_raw_schema_has_message_columns():
    assert RAW_SCHEMA.fieldNames()[-2:] == ["message_id", "ingest_time"]
