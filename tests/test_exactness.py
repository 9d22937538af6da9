"""Rows, records and tables that are easily confused, lost or overwritten. All rows here are made up."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from comparing import sf_dir
from roadlake.functions import casts as K
from roadlake.operators import linking as L
from roadlake.plans import landing
from roadlake.sources.tables import read_table


def test_rows_that_differ_in_which_field_is_null(spark):
    one = read_table(spark, sf_dir("sf0.001"), "accident_history").limit(1)
    number = one.schema["Temperature_F"].dataType
    rows = [(30, None), (None, 30), (None, None), (30, None)]
    same = [one.withColumn("Temperature_F", F.lit(a).cast(number)).withColumn("Wind_Chill_F", F.lit(b).cast(number)) for a, b in rows]
    table = same[0].unionByName(same[1]).unionByName(same[2]).unionByName(same[3])
    assert L.distinct_rows(table, ["ID"]).count() == 3


def test_all_surrounding_white_space_is_ignored(spark):
    cases = [("boolean", "True\n", True), ("decimal", "39.5\t", 39.5), ("bigint", "\r\n 3", 3), ("boolean", "\tNone\n", None)]
    for kind, text, expected in cases:
        value, failed = K.cast_text(F.col("x"), kind)
        row = spark.createDataFrame([(text,)], "x string").select(value.alias("v"), failed.alias("f")).first()
        assert row.v == expected and not row.f, (kind, text)


def test_published_ids_are_unique_across_runs(spark):
    ids = [landing.publish_messages(spark, sf_dir("sf0.001")).select("message_id") for _ in range(2)]
    assert ids[0].intersect(ids[1]).count() == 0
