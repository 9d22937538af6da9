"""Strict casts, quarantine and day loads on small raw rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from comparing import sf_dir
from pyspark.sql import functions as F

from roadlake.functions import casts as K
from roadlake.operators import curate as U
from roadlake.operators import loads as D
from roadlake.schema import FIELD_NAMES, RAW_SCHEMA


def raw_row(message_id, ingest, **fields):
    base = {n: None for n in FIELD_NAMES}
    base.update({"ID": "A-1", "Start_Time": "2024-01-15 10:00:00", "Severity": "2", "State": "OH"})
    base.update(fields)
    return tuple(base[n] for n in FIELD_NAMES) + (message_id, ingest)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_cast_rules(spark):
    cases = [
        ("decimal", "1e-05", Decimal("0.000010000"), False),
        ("decimal", "0.0000000005", Decimal("0.000000001"), False),
        ("decimal", " 39.7 ", Decimal("39.700000000"), False),
        ("decimal", "None", None, False),
        ("decimal", "abc", None, True),
        ("decimal", "NaN", None, True),
        ("bigint", "2", 2, False),
        ("bigint", "2.0", None, True),
        ("bigint", "High", None, True),
        ("bigint", "-3", -3, False),
        ("boolean", "True", True, False),
        ("boolean", "false", False, False),
        ("boolean", "yes", None, True),
        ("boolean", "1", None, True),
        ("boolean", "N", None, True),
        ("timestamp", "2024-01-07 14:48:34.508732", dt.datetime(2024, 1, 7, 14, 48, 34, 508732), False),
        ("timestamp", "2024-01-07T14:48:34", dt.datetime(2024, 1, 7, 14, 48, 34), False),
        ("timestamp", "12:00:00", None, True),
        ("timestamp", "2024-02-30 10:00:00", None, True),
        ("timestamp", "yesterday", None, True),
        ("string", "None", None, False),
        ("string", " Light  Rain ", " Light  Rain ", False),
    ]
    df = spark.createDataFrame([(i, c[1]) for i, c in enumerate(cases)], "i int, raw string")
    for i, (kind, _, want, want_failed) in enumerate(cases):
        value, failed = K.cast_text(F.col("raw"), kind)
        got = df.where(F.col("i") == i).select(value.alias("v"), failed.alias("f")).first()
        assert (got["v"], got["f"]) == (want, want_failed), cases[i]


def test_partial_record_is_quarantined_with_failing_field(spark):
    # A made-up partial record: 7 fields only, Severity 'High'.
    raw = raw_df(spark, [raw_row("m1", dt.datetime(2024, 1, 15, 12), Severity="High", Start_Lat="40.1")])
    typed = U.curate_types(raw).first()
    assert typed["reject_columns"] == ["Severity"]
    assert typed["Severity"] is None and typed["Start_Lat"] == Decimal("40.100000000")
    loadable, quarantined = U.split_loadable(U.curate_types(raw))
    assert loadable.count() == 0 and quarantined.count() == 1


def test_landing_without_ingest_time_is_kept(spark):
    rows = [raw_row("m1", None), raw_row("m2", None), raw_row("m2", dt.datetime(2024, 1, 15, 12))]
    assert sorted(r["message_id"] for r in U.first_landings(raw_df(spark, rows)).collect()) == ["m1", "m2"]
    assert U.first_landings(raw_df(spark, rows)).where(F.col("ID").isNull()).count() == 0


def test_redelivered_message_is_curated_once(spark):
    rows = [raw_row("m1", dt.datetime(2024, 1, 15, 12)), raw_row("m1", dt.datetime(2024, 1, 15, 13)),
            raw_row("m2", dt.datetime(2024, 1, 15, 12))]
    assert U.curate_types(raw_df(spark, rows)).count() == 2


def test_stringify_round_trip(spark):
    history = spark.read.parquet(f"{sf_dir('sf0.01')}/accident_history.parquet")
    text = U.stringify_records(history)
    values, _ = K.curated_columns()
    back = text.select(*values)
    assert back.exceptAll(history.select(*FIELD_NAMES)).count() == 0
    assert history.select(*FIELD_NAMES).exceptAll(back).count() == 0


def _day(spark, path, day):
    return D.read_curated(spark, path).where(F.col("Date") == F.to_date(F.lit(day)))


def test_daily_load_rerun_and_late_row(spark, scratch_dir):
    curated, quarantine = f"{scratch_dir}/curated", f"{scratch_dir}/quarantine"
    early = [
        raw_row("m0", dt.datetime(2024, 1, 15, 1), Start_Time="2024-01-14 23:59:59"),
        raw_row("m1", dt.datetime(2024, 1, 15, 1), Start_Time="2024-01-15 00:00:00"),
        raw_row("m2", dt.datetime(2024, 1, 16, 1), Start_Time="2024-01-15 23:59:59"),
        raw_row("m3", dt.datetime(2024, 1, 16, 1), Start_Time="2024-01-16 00:00:00"),
        raw_row("m4", dt.datetime(2024, 1, 16, 1), Start_Time=None),
    ]
    other_day = spark.createDataFrame(
        [raw_row("h1", dt.datetime(2024, 1, 10, 9), Start_Time="2024-01-10 08:00:00")], RAW_SCHEMA
    )
    D.seed_curated(U.curate_types(other_day).select(*FIELD_NAMES), curated)
    D.load_curated_days(raw_df(spark, early), curated, quarantine, "2024-01-15")
    assert sorted(r["Start_Time"] for r in _day(spark, curated, "2024-01-15").collect()) == [
        dt.datetime(2024, 1, 15, 0, 0, 0), dt.datetime(2024, 1, 15, 23, 59, 59)
    ]
    D.load_curated_days(raw_df(spark, early), curated, quarantine, "2024-01-15")
    assert _day(spark, curated, "2024-01-15").count() == 2
    late = early + [raw_row("m5", dt.datetime(2024, 1, 17, 9), Start_Time="2024-01-15 12:00:00")]
    D.load_curated_days(raw_df(spark, late), curated, quarantine, "2024-01-15")
    assert _day(spark, curated, "2024-01-15").count() == 3
    assert _day(spark, curated, "2024-01-10").count() == 1


def test_append_mode_doubles_a_rerun(spark, scratch_dir):
    curated, quarantine = f"{scratch_dir}/curated", f"{scratch_dir}/quarantine"
    rows = raw_df(spark, [raw_row("m1", dt.datetime(2024, 1, 15, 12))])
    D.load_curated_days(rows, curated, quarantine, "2024-01-15", mode="append")
    D.load_curated_days(rows, curated, quarantine, "2024-01-15", mode="append")
    assert _day(spark, curated, "2024-01-15").count() == 2


def test_day_without_loadable_rows_is_emptied(spark, scratch_dir):
    curated, quarantine = f"{scratch_dir}/curated", f"{scratch_dir}/quarantine"
    D.load_curated_days(raw_df(spark, [raw_row("m1", dt.datetime(2024, 1, 15, 12))]), curated, quarantine, "2024-01-15")
    bad = raw_df(spark, [raw_row("m1", dt.datetime(2024, 1, 15, 12), Severity="High")])
    counts = D.load_curated_days(bad, curated, quarantine, "2024-01-15")
    assert counts == {"loaded": 0, "quarantined": 1}
    assert _day(spark, curated, "2024-01-15").count() == 0
    q = spark.read.parquet(quarantine).first()
    assert q["reject_columns"] == ["Severity"] and q["message_id"] == "m1"


def test_strict_load_fails_without_writing(spark, scratch_dir):
    bad = raw_df(spark, [raw_row("m1", dt.datetime(2024, 1, 15, 12), Amenity="yes")])
    with pytest.raises(D.CastFailure):
        D.load_curated_days(bad, f"{scratch_dir}/c", f"{scratch_dir}/q", "2024-01-15", strict=True)
    import os
    assert not os.path.exists(f"{scratch_dir}/c")


def test_only_the_bare_marker_is_missing_in_text_fields(spark):
    row = raw_row("m1", dt.datetime(2024, 1, 15, 12), Street=" None ", City="None", Temperature_F=" None ", Description="None of the lanes")
    typed = U.curate_types(raw_df(spark, [row])).first()
    assert (typed["Street"], typed["City"], typed["Description"]) == (" None ", None, "None of the lanes")
    assert typed["Temperature_F"] is None and typed["reject_columns"] == []


def test_plain_decimal_text(spark):
    vals = ["29.920000000", "0", "-0.000000001", "0.000000500", "0.000001000", "-12.5", "100", None]
    df = spark.createDataFrame([(None if v is None else Decimal(v),) for v in vals], "x decimal(38,9)")
    got = [r[0] for r in df.select(K.plain_decimal(F.col("x"))).collect()]
    assert got == ["29.92", "0", "-0.000000001", "0.0000005", "0.000001", "-12.5", "100", None]
