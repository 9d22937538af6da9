"""Pair-based reports against brute force on small rows built here (with repeats and odd rows)."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from decimal import Decimal

from pyspark.sql import functions as F

from roadlake.operators import linking as N
from roadlake.schema import CURATED_SCHEMA, FIELD_NAMES

T0 = dt.datetime(2024, 1, 3, 8, 0, 0)


def row(**kw):
    base = {n: None for n in FIELD_NAMES}
    base.update({"ID": "A-1", "Source": "Source1", "Severity": 2, "Start_Time": T0, "State": "CA",
                 "County": "Marrowell", "Street": "Main St", "Start_Lat": Decimal("37.0"), "Start_Lng": Decimal("-120.0")})
    base.update(kw)
    return tuple(base[n] for n in FIELD_NAMES)


def km(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1] - a[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def chain_rows():
    rows = []
    # A chain along a road: 25 minutes and ~0.9 km apart, so only neighbours link.
    for i in range(6):
        rows.append(row(ID=f"A-{i}", Start_Time=T0 + dt.timedelta(minutes=25 * i),
                        Start_Lat=Decimal("37.0") + Decimal("0.008") * i, State="CA" if i < 4 else "NV"))
    rows.append(rows[2])  # an exact repeat counts once
    rows.append(row(ID="A-far", Start_Time=T0, Start_Lat=Decimal("38.0")))  # isolated
    rows.append(row(ID="A-pair1", Start_Time=T0 + dt.timedelta(days=1), Start_Lng=Decimal("179.9999")))
    rows.append(row(ID="A-pair2", Start_Time=T0 + dt.timedelta(days=1, minutes=30), Start_Lng=Decimal("-179.9999")))
    rows.append(row(ID="A-nolat", Start_Lat=None))
    return rows


def brute_components(rows):
    pts = [r for r in dict.fromkeys(rows) if r[FIELD_NAMES.index("Start_Lat")] is not None]
    t = FIELD_NAMES.index("Start_Time")
    la, lo = FIELD_NAMES.index("Start_Lat"), FIELD_NAMES.index("Start_Lng")
    parent = list(range(len(pts)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(pts)), 2):
        close_t = abs((pts[i][t] - pts[j][t]).total_seconds()) <= 1800
        close_d = km((float(pts[i][la]), float(pts[i][lo])), (float(pts[j][la]), float(pts[j][lo]))) <= 1.0
        if close_t and close_d:
            parent[find(i)] = find(j)
    groups = {}
    for i in range(len(pts)):
        groups.setdefault(find(i), []).append(pts[i])
    return sorted(len(g) for g in groups.values() if len(g) > 1)


def test_components_follow_chains(spark):
    rows = chain_rows()
    df = spark.createDataFrame(rows, CURATED_SCHEMA)
    got = N.incident_components(df).collect()
    assert sorted(r["incidents"] for r in got) == brute_components(rows) == [2, 6]
    chain = [r for r in got if r["incidents"] == 6][0]
    assert chain["states"] == 2 and chain["first_start"] == T0


def test_close_pairs_match_brute_force(spark):
    import random

    rnd = random.Random(5)
    pts = [(i, T0 + dt.timedelta(minutes=rnd.randint(0, 240)), 37 + rnd.random() * 0.05, -120 + rnd.random() * 0.05)
           for i in range(150)]
    df = spark.createDataFrame(pts, "id long, t timestamp, lat double, lng double")
    got = {(r["src"], r["dst"]) for r in N.close_pairs(df, 30, 1.0).collect()}
    want = {(a[0], b[0]) for a, b in itertools.combinations(pts, 2)
            if abs((a[1] - b[1]).total_seconds()) <= 1800 and km(a[2:], b[2:]) <= 1.0}
    assert got == want and len(want) > 10


def test_cross_source_duplicates(spark):
    rows = [
        row(ID="a", Source="Source1"),
        row(ID="b", Source="Source2", Start_Time=T0 + dt.timedelta(seconds=60), Start_Lat=Decimal("37.001")),
        row(ID="b", Source="Source2", Start_Time=T0 + dt.timedelta(seconds=60), Start_Lat=Decimal("37.001")),
        row(ID="c", Source="Source2", Start_Time=T0 + dt.timedelta(seconds=61)),  # too late
        row(ID="d", Source="Source1", Start_Time=T0 + dt.timedelta(seconds=30)),  # same source as a
        row(ID="e", Source="Source3", Start_Lat=Decimal("37.01")),  # too far (~1.1 km)
        row(ID="f", Source="Source3", Street=None),
        row(ID="g", Source="Source2", Start_Time=dt.datetime(2024, 1, 3, 23, 59, 50), Street="Elm"),
        row(ID="h", Source="Source1", Start_Time=dt.datetime(2024, 1, 4, 0, 0, 20), Street="Elm"),
    ]
    got = {(r["Date"], r["State"]): (r["pairs"], r["rows_in_pairs"])
           for r in N.cross_source_duplicates(spark.createDataFrame(rows, CURATED_SCHEMA)).collect()}
    assert got == brute_cross_source(rows)
    assert got[(dt.date(2024, 1, 3), "CA")][0] == 4


def brute_cross_source(rows):
    ix = {n: FIELD_NAMES.index(n) for n in ("Source", "Start_Time", "Street", "County", "State", "Start_Lat", "Start_Lng")}
    out = {}
    for a, b in itertools.combinations(list(dict.fromkeys(rows)), 2):
        if a[ix["Street"]] is None or a[ix["Source"]] == b[ix["Source"]]:
            continue
        if any(a[ix[k]] != b[ix[k]] for k in ("Street", "County", "State")):
            continue
        if abs((a[ix["Start_Time"]] - b[ix["Start_Time"]]).total_seconds()) > 60:
            continue
        pa = (float(a[ix["Start_Lat"]]), float(a[ix["Start_Lng"]]))
        if km(pa, (float(b[ix["Start_Lat"]]), float(b[ix["Start_Lng"]]))) > 0.2:
            continue
        key = (min(a[ix["Start_Time"]], b[ix["Start_Time"]]).date(), a[ix["State"]])
        pairs, members = out.get(key, (0, set()))
        out[key] = (pairs + 1, members | {a, b})
    return {k: (p, len(m)) for k, (p, m) in out.items()}


def test_episodes_split_on_quiet_gaps(spark):
    times = [0, 30, 60, 91, 91, 200]
    rows = [row(ID=f"A-{i}", Start_Time=T0 + dt.timedelta(minutes=m), Severity=1 + i % 4) for i, m in enumerate(times)]
    rows.append(rows[0])
    rows.append(row(ID="x", Street=None))
    got = sorted((r["first_start"], r["incidents"], r["max_severity"]) for r in N.incident_episodes(spark.createDataFrame(rows, CURATED_SCHEMA)).collect())
    assert got == [(T0, 3, 3), (T0 + dt.timedelta(minutes=91), 2, 4), (T0 + dt.timedelta(minutes=200), 1, 2)]


def test_fingerprint_separates_rows_that_differ_anywhere(spark):
    rows = [row(), row(), row(Description="x")]
    df = spark.createDataFrame(rows, CURATED_SCHEMA)
    assert N.distinct_rows(df, ["ID"]).count() == 2
    assert df.select(N.row_fingerprint().alias("f")).distinct().count() == 2
    assert df.where(F.col("Description").isNull()).count() == 2
