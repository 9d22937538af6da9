"""Alerts for counties that have far more incidents in an hour than their history leads one to expect.

An alert needs a number of incidents that is known beforehand, ``needed``. Its time is when that many had
been published, so the state of an hour is its count and its ``needed`` smallest publish times. Any order of arrival
leads to the same state: late messages can only move an alert to an earlier time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadlake.functions import casts as K

KEYS = ["State", "County", "window_start"]
# An hour is unusual with this many incidents at least, and more than this many times the usual number.
LEAST_INCIDENTS = 3
TIMES_USUAL = 5


def usual_hours(history: DataFrame, year: int = 2023) -> DataFrame:
    """Per State, County and hour of day: incidents per day over one ``year``, and the number that an alert needs."""
    days = (pd.Timestamp(year + 1, 1, 1) - pd.Timestamp(year, 1, 1)).days
    start, end = (F.lit(f"{y}-01-01 00:00:00").cast("timestamp") for y in (year, year + 1))
    rows = history.where((F.col("Start_Time") >= start) & (F.col("Start_Time") < end)).where("State is not null and County is not null")
    counts = rows.groupBy("State", "County", F.hour("Start_Time").alias("hour")).agg(F.count(F.lit(1)).alias("incidents"))
    # In whole numbers: more than TIMES_USUAL * incidents / days.
    above = F.expr(f"incidents * {TIMES_USUAL} div {days}") + 1
    return counts.select("State", "County", "hour", (F.col("incidents") / days).alias("usual"), F.greatest(above, F.lit(LEAST_INCIDENTS)).cast("long").alias("needed"))


def _watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds new messages to an hour's state; gives the hour's alert as it now stands, if there is one."""
    count, times = state.get if state.exists else (0, [])
    for batch in batches:
        count += len(batch)
        needed, usual = int(batch["needed"].iloc[0]), float(batch["usual"].iloc[0])
        times = heapq.nsmallest(needed, [*times, *batch["published"].tolist()])
    state.update((count, times))
    if count >= needed:
        yield pd.DataFrame([(*key, count, usual, times[-1])], columns=[*KEYS, "incidents", "usual", "alert_micros"])


def county_alerts(records: DataFrame, usual: DataFrame) -> DataFrame:
    """Changed alerts from a stream of decoded records with ``start`` and ``publish_time``, each message once.

    ``usual`` is a table that ``usual_hours`` made. Records without a State or County are left out.
    """
    place = {name: K.cast_text(F.col(name), "string")[0].alias(name) for name in ("State", "County")}
    rows = records.select(*place.values(), F.date_trunc("hour", "start").alias("window_start"), F.unix_micros("publish_time").alias("published"))
    rows = rows.where("State is not null and County is not null").withColumn("hour", F.hour("window_start"))
    known = rows.join(usual, ["State", "County", "hour"], "left")
    known = known.select(*KEYS, "published", F.coalesce("usual", F.lit(0.0)).alias("usual"), F.coalesce("needed", F.lit(LEAST_INCIDENTS)).alias("needed"))
    alerts = known.groupBy(*KEYS).applyInPandasWithState(
        _watch,
        "State string, County string, window_start timestamp, incidents bigint, usual double, alert_micros bigint",
        "incidents bigint, times array<bigint>",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return alerts.withColumn("alert_time", F.timestamp_micros("alert_micros")).drop("alert_micros")
