"""Physical plans: pruned scans, pushed filters, one exchange per aggregate, no Python rows."""

from __future__ import annotations

import pytest

from comparing import sf_dir
from roadlake.plans import history, landing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    # Plans must show the Parquet scan, not a table another test left cached.
    spark.catalog.clearCache()


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schema(text: str) -> str:
    return text.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]


@pytest.mark.parametrize(
    "name",
    ["counts_by_hour", "temperature_ranges", "humidity_ranges", "weather_conditions", "road_features",
     "precipitation_ranges", "wind_speed_ranges", "visibility_ranges", "day_night"],
)
def test_aggregate_is_one_exchange_and_no_python(spark, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(getattr(history, name)(spark, sf_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 1, text
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_used_columns(spark):
    text = plan(history.counts_by_hour(spark, sf_dir("sf0.01")))
    assert sorted(f.split(":")[0] for f in read_schema(text).split(",")) == ["Country", "County", "Start_Time", "State"]


def test_day_filter_reaches_the_scan(spark):
    text = plan(history.day_rows(spark, sf_dir("sf0.01"), "2024-01-02"))
    pushed = text.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "GreaterThanOrEqual(Start_Time" in pushed and "LessThan(Start_Time" in pushed


def test_curation_runs_in_the_jvm(spark):
    text = plan(landing.curate_types(spark, sf_dir("sf0.01")))
    assert not any(node in text for node in PYTHON_NODES)
    assert text.count("Exchange hashpartitioning") == 1


def test_condition_fold_runs_after_counting(spark):
    # The Python fold sees one row per stored spelling, after the first aggregate.
    text = plan(history.weather_condition_normalized(spark, sf_dir("sf0.01")))
    python_at = text.index("ArrowEvalPython")
    assert text.rfind("HashAggregate", python_at) > python_at
