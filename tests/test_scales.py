"""Band edges of every range scale, a value on each side, negatives and NULL."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roadlake.functions import scales as S

# (input in source units, expected label)
CASES = {
    "precipitation": (S.precipitation_label, [
        (0, "0-0.25 cm"), (0.09, "0-0.25 cm"), (0.1, "0.25-0.5 cm"), (0.39, "0.75-1.0 cm"),
        (1.96, "4.75-5.0 cm"), (1.97, ">5.0 cm"), (-0.01, ">5.0 cm"), (None, ">5.0 cm"),
    ]),
    "humidity": (S.humidity_label, [
        (0, "0-10 %"), (10, "0-10 %"), (10.1, "10-20 %"), (100, "90-100 %"), (100.1, "Unknown"),
        (-1, "Unknown"), (None, "Unknown"),
    ]),
    "wind_mph": (S.wind_mph_label, [
        (0, "0-1 mph"), (1, "0-1 mph"), (1.1, "1-2 mph"), (10, "9-10 mph"), (10.1, "10+ mph"),
        (-1, "10+ mph"), (None, "10+ mph"),
    ]),
    "temperature": (S.temperature_label, [
        (-20, ">(-)20 C"), (-4, ">(-)20 C"), (-3.9, "(-)20-(-)15 C"), (32, "(-)5-0 C"), (32.1, "0-5 C"),
        (41, "0-5 C"), (113, "40-45 C"), (113.1, "+45 C"), (None, "+45 C"), (-40, ">(-)20 C"),
    ]),
    "visibility": (S.visibility_label, [
        (0, "0-1 km"), (0.6, "0-1 km"), (0.7, "1-2 km"), (6.2, "9-10 km"), (6.3, "+10 km"),
        (-0.1, "+10 km"), (None, "NaN"),
    ]),
    "humidity_nan": (S.humidity_nan_label, [
        (0, "0-10 %"), (100, "90-100 %"), (100.1, None), (-1, None), (None, "NaN"),
    ]),
    "wind_kmph": (S.wind_kmph_label, [
        (0, "0-5 kmph"), (3.1, "0-5 kmph"), (3.2, "5-10 kmph"), (18.6, "25-30 kmph"), (18.7, "+30 kmph"),
        (-1, "+30 kmph"), (None, "NaN"),
    ]),
}


@pytest.mark.parametrize("scale", sorted(CASES))
def test_scale_edges(spark, scale):
    label_fn, cases = CASES[scale]
    rows = [(i, None if v is None else Decimal(str(v))) for i, (v, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "i int, x decimal(38,9)")
    got = {r["i"]: r["label"] for r in df.select("i", label_fn("x").alias("label")).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


def test_every_band_has_one_label_per_value(spark):
    # Each edge value and midpoint of every scale gets exactly one label.
    for scale in S.SCALES.values():
        points = sorted({float(e) for e in scale.edges} | {(a + b) / 2 for a, b in zip(scale.edges, scale.edges[1:])})
        df = spark.createDataFrame([(p,) for p in points], "v double")
        labels = [r[0] for r in df.select(S.range_label(F.col("v"), scale)).collect()]
        assert len(labels) == len(points)
        allowed = set(scale.labels) | {scale.below, scale.above}
        assert set(labels) <= allowed


def test_scale_rejects_mismatched_edges():
    with pytest.raises(ValueError):
        S.Scale("bad", (0, 1, 2), ("a",), None, None, None)


def test_null_label_override(spark):
    # A caller can route missing readings away from the top band.
    scale = S.PRECIPITATION.with_labels(missing="missing")
    df = spark.createDataFrame([(None,), (Decimal("0.1"),)], "x decimal(38,9)")
    assert [r[0] for r in df.select(S.precipitation_label("x", scale)).collect()] == ["missing", "0.25-0.5 cm"]
