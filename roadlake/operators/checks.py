"""Checks of recorded fields against what must hold, and of a feed against its own past."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions import columns as C
from roadlake.functions.sun import sun_height
from roadlake.operators.linking import distinct_rows

# Least height of the sun, in degrees, at which each field says 'Day'.
DAY_FROM = {"Sunrise_Sunset": -0.833, "Civil_Twilight": -6.0, "Nautical_Twilight": -12.0, "Astronomical_Twilight": -18.0}


def _known_zone(zone: Column) -> Column:
    """``zone``, or null if there is no time zone of that name."""
    known = F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), zone).isNotNull()
    return F.when(zone.isin("EST", "MST", "HST") | known, zone)


def daylight_check(df: DataFrame) -> DataFrame:
    """Every row's ``sun_height`` at its start, and the daylight fields that contradict it.

    Start_Time is local time in Timezone: of two moments that fit the earlier counts, and a time that the clocks
    skip has the offset before the change. Without a known Timezone and valid coordinates the height is null and
    nothing is contradicted; the same goes for texts other than 'Day' and 'Night'.
    """
    lat, lng = F.col("Start_Lat"), F.col("Start_Lng")
    placed = lat.between(-90, 90) & lng.between(-180, 180)
    rows = df.select("ID", "Start_Time", *DAY_FROM, "Start_Lat", "Start_Lng", _known_zone(F.col("Timezone")).alias("zone"))
    height = F.when(placed, sun_height(F.to_utc_timestamp("Start_Time", F.col("zone")), lat, lng))
    rows = rows.withColumn("sun_height", height)
    is_day = {name: F.col("sun_height") >= least for name, least in DAY_FROM.items()}
    wrong = [F.when(((F.col(name) == "Day") & ~day) | ((F.col(name) == "Night") & day), F.lit(name)) for name, day in is_day.items()]
    return rows.select("ID", "Start_Time", "sun_height", F.array_compact(F.array(*wrong)).alias("contradictions"))


def level_runs(counts: np.ndarray) -> list[tuple[int, int]]:
    """Cuts daily ``counts`` into runs (first, last) of one level each, so that their score is largest.

    A run of n days with S incidents scores S * ln(S / n), less ln of the number of all days. Of equal
    scores, the one whose first differing run ends earlier wins.
    """
    days = len(counts)
    sums = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    mean = sums[-1] / days  # levels relative to the mean change no comparison, and keep the numbers small
    best, ends = np.zeros(days + 1), np.zeros(days, dtype=int)
    for first in range(days - 1, -1, -1):
        incidents = sums[first + 1 :] - sums[first]
        level = incidents / np.arange(1, days - first + 1)
        scores = incidents * np.log(np.where(incidents > 0, level / mean, 1.0)) - math.log(days) + best[first + 1 :]
        top = scores.max()
        ends[first] = first + int(np.argmax(scores >= top - 1e-11 * max(1.0, abs(top))))  # equal but for rounding
        best[first] = top
    runs, first = [], 0
    while first < days:
        runs.append((first, int(ends[first])))
        first = runs[-1][1] + 1
    return runs


def reporting_level_shifts(df: DataFrame) -> DataFrame:
    """Per Source and State, the runs of days with a steady number of incidents, over all days of the table.

    Exact copies count once. Incidents are counted per day first, so a group is one small row a day, however many
    incidents it has.
    """
    rows = distinct_rows(df, ["Source", "State", "Start_Time"]).select("Source", "State", C.event_date().alias("Date"))
    span = df.select(F.struct(F.min(C.event_date()).alias("first"), F.max(C.event_date()).alias("last")).alias("span")).scalar()
    daily = rows.groupBy("Source", "State", "Date").agg(F.count(F.lit(1)).alias("incidents")).withColumn("span", span)
    daily = daily.select("Source", "State", "incidents", F.date_diff("Date", "span.first").alias("day"), (F.date_diff("span.last", "span.first") + 1).alias("days"))

    def runs(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(group["days"].iloc[0], dtype=np.int64)
        counts[group["day"]] = group["incidents"]
        found = [(*key, first, last, int(counts[first : last + 1].sum())) for first, last in level_runs(counts)]
        return pd.DataFrame(found, columns=["Source", "State", "first", "last", "incidents"])

    levels = daily.groupBy("Source", "State").applyInPandas(runs, "Source string, State string, first int, last int, incidents bigint")
    day = lambda name: F.date_add("span.first", F.col(name)).alias(f"{name}_day")
    return levels.withColumn("span", span).select(
        "Source", "State", day("first"), day("last"), "incidents", (F.col("incidents") / (F.col("last") - F.col("first") + 1)).alias("daily_mean")
    )
