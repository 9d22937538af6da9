"""Table reads and writes, and where jobs stage their output."""

from __future__ import annotations

import datetime as dt

import pytest

from roadlake.session import run_dir, shared_dir
from roadlake.sources import tables as T


def test_overwrite_partitions_keeps_other_days(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    first = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))], "v int, Date date")
    T.overwrite_partitions(first, path)
    T.overwrite_partitions(spark.createDataFrame([(3, dt.date(2024, 1, 2))], "v int, Date date"), path)
    assert sorted((r["v"], r["Date"]) for r in spark.read.parquet(path).collect()) == [
        (1, dt.date(2024, 1, 1)), (3, dt.date(2024, 1, 2))
    ]


def test_write_modes(spark, scratch_dir):
    path = f"{scratch_dir}/w"
    df = spark.createDataFrame([(1,)], "v int")
    T.table_write(df, path)
    T.table_replace(df, path)
    assert T.table_scan(spark, path).count() == 1
    T.raw_append(df, path, ["v"])
    assert T.table_scan(spark, path).count() == 2
    with pytest.raises(Exception):
        T.table_write(df, path, mode="error")


def test_jobs_stage_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a.startswith(base + "/job-") and a != b


def test_table_path():
    assert T.table_path("/data/", "accident_history") == "/data/accident_history.parquet"
