"""Stretches that were hit before, against comparing all pairs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from comparing import rows_of, sf_dir
from roadlake.operators import stretches
from roadlake.schema import CURATED_SCHEMA


def common_point(a, b):
    """Solves for the common point of two lines in fractions; parallel ones are compared end by end."""
    (ax, ay, bx, by), (cx, cy, dx, dy) = ([Fraction(v) for v in s] for s in (a, b))
    on = lambda px, py, x1, y1, x2, y2: (x2 - x1) * (py - y1) == (y2 - y1) * (px - x1) and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)
    turn = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
    if turn == 0:
        return on(ax, ay, cx, cy, dx, dy) or on(bx, by, cx, cy, dx, dy) or on(cx, cy, ax, ay, bx, by) or on(dx, dy, ax, ay, bx, by)
    t = ((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / turn
    u = ((cx - ax) * (by - ay) - (cy - ay) * (bx - ax)) / turn
    return 0 <= t <= 1 and 0 <= u <= 1


def brute_force(rows):
    found = Counter()
    for name, start, line in rows:
        earlier = [s for _, s, other in rows if s < start and common_point(line, other)]
        if earlier:
            found[(name, start, max(earlier))] += 1
    return found


def incidents(spark, rows):
    schema = "ID string, Start_Time timestamp, Start_Lng decimal(38,9), Start_Lat decimal(38,9), End_Lng decimal(38,9), End_Lat decimal(38,9)"
    df = spark.createDataFrame([(name, start, *line) for name, start, line in rows], schema)
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in CURATED_SCHEMA])


@pytest.mark.parametrize("chunk", [2, 256])
def test_equals_comparing_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(stretches, "CHUNK", chunk)  # small chunks make rows look back several times
    rng = random.Random(chunk)
    rows = []
    for n in range(250):
        size = rng.choice([0, 1, 1, 3, 40, 900])
        x, y = rng.randint(-40, 40), rng.randint(-40, 40)
        line = [Decimal(v).scaleb(-3) for v in (x, y, x + rng.randint(-size, size), y + rng.randint(-size, size))]
        rows.append((f"made-up-{n}", dt.datetime(2023, 1, 1) + dt.timedelta(hours=rng.randint(0, 150)), line))
    got = rows_of(stretches.repeat_stretches(incidents(spark, [*rows, rows[0]])))
    assert got == brute_force(rows)


def test_direction_does_not_matter(spark):
    df = spark.read.parquet(f"{sf_dir('odd')}/accident_history.parquet")
    ends = {"Start_Lat": "End_Lat", "End_Lat": "Start_Lat", "Start_Lng": "End_Lng", "End_Lng": "Start_Lng"}
    turned = df.select(*[F.col(ends.get(c, c)).alias(c) for c in df.columns])
    assert rows_of(stretches.repeat_stretches(df)) == rows_of(stretches.repeat_stretches(turned))
