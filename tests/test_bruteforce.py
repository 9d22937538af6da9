"""Reports without a SQL statement, against plain pandas computations over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from comparing import sf_dir
from roadlake.functions.text import fold_condition
from roadlake.plans import history


@pytest.fixture(scope="module")
def frame(spark):
    df = spark.read.parquet(f"{sf_dir('odd')}/accident_history.parquet")
    return df.select("Weather_Condition", "Severity", "County", "State", F.to_date("Start_Time").alias("Date")).toPandas()


def _records(frame):
    return [(None if w is None else w, None if pd.isna(v) else int(v)) for w, v in zip(frame["Weather_Condition"], frame["Severity"])]


def test_weather_condition_normalized(spark, frame):
    got = {r["condition"]: r for r in history.weather_condition_normalized(spark, sf_dir("odd")).collect()}
    texts = {}
    for text, _ in _records(frame):
        key = None if text is None else fold_condition(text)
        texts.setdefault(key, Counter())[text] += 1
    assert set(got) == set(texts)
    for key, counts in texts.items():
        row = got[key]
        assert row["incidents"] == sum(counts.values())
        assert row["spellings"] == len([t for t in counts if t is not None])
        named = [(t, n) for t, n in counts.items() if t is not None]
        best = min(named, key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[0] if named else None
        assert row["example"] == best


def test_severity_by_weather(spark, frame):
    got = {(r["condition"], r["Severity"]): r for r in history.severity_by_weather(spark, sf_dir("odd")).collect()}
    pairs = Counter((None if t is None else fold_condition(t), sev) for t, sev in _records(frame))
    totals = Counter()
    for (cond, _), n in pairs.items():
        totals[cond] += n
    assert set(got) == set(pairs)
    for key, n in pairs.items():
        assert got[key]["incidents"] == n
        assert got[key]["share"] == pytest.approx(n / totals[key[0]])


def test_incident_count_forecast(spark):
    data = sf_dir("sf0.01")
    got = history.incident_count_forecast(spark, data).toPandas()
    hist = spark.read.parquet(f"{data}/accident_history.parquet").select(
        "County", "State", F.to_date("Start_Time").alias("Date")
    ).toPandas()
    last = hist["Date"].max()
    counts = hist.dropna(subset=["County"]).groupby(["County", "State", "Date"], dropna=False).size()
    counties = hist.dropna(subset=["County"])[["County", "State"]].drop_duplicates()
    assert len(got) == len(counties) * 7
    for _, (county, state, day, forecast) in got.sample(200, random_state=1).iterrows():
        back = [day - dt.timedelta(days=7 * w) for w in range(1, 5)]
        want = np.mean([counts.get((county, state, b), 0) for b in back])
        assert forecast == pytest.approx(want)
        assert last < day <= last + dt.timedelta(days=7)


def test_hotspot_clusters_cover_every_located_incident(spark):
    data = sf_dir("sf0.01")
    got = history.hotspot_clusters(spark, data).toPandas()
    located = spark.read.parquet(f"{data}/accident_history.parquet").where(
        F.col("Start_Lat").isNotNull() & F.col("Start_Lng").isNotNull()
    )
    assert len(got) == 12 and got["incidents"].sum() == located.count()
    assert got["center_lat"].between(-90, 90).all() and got["center_lng"].between(-180, 180).all()
    assert (got["severe_share"].between(0, 1)).all()
