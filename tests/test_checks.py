"""Daylight fields against the sun, and levels of reporting."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparing import sf_dir
from roadlake.operators import checks
from roadlake.plans import history

# Almanac times of sunrise or sunset, where the sun stands at -0.833 degrees: local time, zone, latitude, longitude.
RISE_AND_SET = [
    ("2023-06-21 05:25:00", "US/Eastern", 40.7128, -74.0060),  # New York
    ("2023-06-21 20:31:00", "US/Eastern", 40.7128, -74.0060),
    ("2023-12-21 16:48:00", "US/Pacific", 34.0522, -118.2437),  # Los Angeles
    ("2023-03-20 06:03:00", "Europe/London", 51.5074, -0.1278),  # London
]
FIELDS = list(checks.DAY_FROM)


def incidents(spark, rows):
    """(start, zone, lat, lng, four daylight texts) as incident rows, made up for the test."""
    schema = "Start_Time string, Timezone string, Start_Lat double, Start_Lng double, " + ", ".join(f"{f} string" for f in FIELDS)
    return spark.createDataFrame(rows, schema).withColumn("Start_Time", F.to_timestamp("Start_Time")).withColumn("ID", F.col("Timezone"))


def test_sun_stands_at_the_horizon_when_it_rises_and_sets(spark):
    got = checks.daylight_check(incidents(spark, [(*r, None, None, None, None) for r in RISE_AND_SET])).collect()
    for row in got:
        assert row.sun_height == pytest.approx(-0.833, abs=0.2)  # almanacs round to minutes
        assert row.contradictions == []


def test_clock_changes_and_unknown_places(spark):
    place = ("US/Eastern", 40.0, -75.0)
    twice, skipped, later = "2023-11-05 01:30:00", "2023-03-12 02:30:00", "2023-03-12 03:30:00"
    none = (None,) * 4
    rows = [(twice, *place, *none), ("2023-11-05 05:30:00", "UTC", 40.0, -75.0, *none), (skipped, *place, *none), (later, *place, *none)]
    heights = [r.sun_height for r in checks.daylight_check(incidents(spark, rows)).collect()]
    assert heights[0] == pytest.approx(heights[1]) and heights[2] == pytest.approx(heights[3])
    odd = [("2023-05-05 12:00:00", zone, lat, lng, *["Night"] * 4) for zone, lat, lng in [("No/Where", 40.0, -75.0), (None, 40.0, -75.0), ("UTC", 91.0, 0.0), ("UTC", None, 0.0)]]
    assert [(r.sun_height, r.contradictions) for r in checks.daylight_check(incidents(spark, odd)).collect()] == [(None, [])] * 4


def test_contradictions_are_named_in_order(spark):
    rows = [("2023-06-21 12:00:00", "US/Eastern", 40.0, -75.0, "Night", "Day", "Night", "Dusk")]
    assert checks.daylight_check(incidents(spark, rows)).first().contradictions == ["Sunrise_Sunset", "Nautical_Twilight"]


def all_splits(counts):
    days = len(counts)
    for cuts in itertools.product([False, True], repeat=days - 1):
        ends = [i for i, cut in enumerate(cuts) if cut] + [days - 1]
        yield list(zip([0, *[e + 1 for e in ends[:-1]]], ends))


def score(counts, runs):
    total = 0.0
    for first, last in runs:
        s = int(sum(counts[first : last + 1]))
        total += (s * math.log(s / (last - first + 1)) if s else 0.0) - math.log(len(counts))
    return total


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_the_best_of_all_splits(seed):
    rng = np.random.default_rng(seed)
    counts = np.concatenate([rng.poisson(rng.choice([0, 1, 6, 20]), rng.integers(1, 5)) for _ in range(3)])
    counts[0] += counts.sum() == 0
    scored = [(round(score(counts, runs), 8), [-last for _, last in runs], runs) for runs in all_splits(counts)]
    assert checks.level_runs(counts) == max(scored)[2]


def test_runs_cover_all_days_and_count_all_incidents(spark):
    data = sf_dir("odd")
    df = spark.read.parquet(f"{data}/accident_history.parquet")
    first, last = df.select(F.min(F.to_date("Start_Time")), F.max(F.to_date("Start_Time"))).first()
    got = history.reporting_level_shifts(spark, data).toPandas()
    assert got["incidents"].sum() == df.distinct().count()
    for _, runs in got.groupby(["Source", "State"], dropna=False):
        runs = runs.sort_values("first_day")
        assert runs["first_day"].iloc[0] == first and runs["last_day"].iloc[-1] == last
        assert [d + dt.timedelta(days=1) for d in runs["last_day"][:-1]] == list(runs["first_day"][1:])
