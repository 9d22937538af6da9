"""Incidents on stretches of road that were hit before.

A stretch is a straight line between two points of longitude and latitude. It belongs to the grid whose cells are
just larger than itself, so it lies in four of them at most. In each coarser grid that other stretches
belong to it is a visitor. Two stretches that meet share a cell of the coarser one's grid.

In a cell, rows are cut by time into chunks. A row is first compared with its own chunk and the one before. Only if
nothing there meets it does it go on to earlier chunks, twice as many each time. So a junction with a million
incidents costs each of them a few hundred comparisons.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.operators.linking import distinct_rows
from roadlake.session import run_dir

# Degrees across a cell of the finest grid, and how many times wider those of the next one are.
FINEST = 0.0005
WIDER = 8
# Rows of a cell that make a chunk; one hour's rows stay together.
CHUNK = 256

_POINTS = {"x1": "Start_Lng", "y1": "Start_Lat", "x2": "End_Lng", "y2": "End_Lat"}
_CELL = ["level", "cx", "cy"]


def _apart(a: str, b: str) -> Column:
    """Whether both ends of stretch ``b`` lie on one side of the line through ``a``, in exact arithmetic."""
    dx, dy = F.col(f"{a}.x2") - F.col(f"{a}.x1"), F.col(f"{a}.y2") - F.col(f"{a}.y1")
    side = lambda end: F.signum(dx * (F.col(f"{b}.y{end}") - F.col(f"{a}.y1")) - dy * (F.col(f"{b}.x{end}") - F.col(f"{a}.x1")))
    return side(1) * side(2) > 0


def stretches_meet(a: str, b: str) -> Column:
    """Whether two stretches, columns with x1, y1, x2 and y2 as decimals, have a point in common."""
    low = lambda s, axis: F.least(f"{s}.{axis}1", f"{s}.{axis}2")
    high = lambda s, axis: F.greatest(f"{s}.{axis}1", f"{s}.{axis}2")
    boxes = [(low(a, axis) <= high(b, axis)) & (low(b, axis) <= high(a, axis)) for axis in "xy"]
    return boxes[0] & boxes[1] & ~_apart(a, b) & ~_apart(b, a)


def _in_cells(rows: DataFrame) -> DataFrame:
    """``rows`` once for each cell that they lie in, of their own grid (``home``) or a coarser one."""
    extent = F.greatest(F.abs(F.col("s.x2") - F.col("s.x1")), F.abs(F.col("s.y2") - F.col("s.y1"))).cast("double")
    own = F.greatest(F.lit(0), F.ceil(F.log(F.greatest(extent, F.lit(FINEST)) / FINEST) / math.log(WIDER))).cast("int")
    rows = rows.withColumn("own", own)
    levels = F.array(*[F.lit(row.own) for row in rows.select("own").distinct().collect()]).cast("array<int>")  # about a dozen at most
    rows = rows.withColumn("level", F.explode(F.filter(levels, lambda level: level >= F.col("own"))))
    cell = lambda end: F.floor(end.cast("double") / (F.lit(FINEST) * F.pow(F.lit(float(WIDER)), F.col("level"))))
    for axis in "xy":
        ends = F.col(f"s.{axis}1"), F.col(f"s.{axis}2")
        rows = rows.withColumn(f"c{axis}", F.explode(F.sequence(cell(F.least(*ends)), cell(F.greatest(*ends)))))
    return rows.withColumn("home", F.col("own") == F.col("level")).drop("own")


def _in_chunks(rows: DataFrame) -> DataFrame:
    """``rows`` with the number of their ``chunk`` in the cell, counted by hours so that no cell is sorted whole."""
    rows = rows.withColumn("hour", F.date_trunc("hour", "Start_Time"))
    earlier = Window.partitionBy(*_CELL).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*_CELL, "hour").agg(F.count(F.lit(1)).alias("rows"))
    hours = hours.select(*_CELL, "hour", F.floor(F.coalesce(F.sum("rows").over(earlier), F.lit(0)) / CHUNK).alias("chunk"))
    return rows.join(hours, [*_CELL, "hour"]).drop("hour")


def repeat_stretches(df: DataFrame) -> DataFrame:
    """Incidents whose stretch meets that of an earlier one, with the latest ``previous_start`` among those.

    Exact copies count once, and rows that lack a coordinate are left out. Incidents that start at the same moment are
    not earlier than each other.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "stretches")
    rows = distinct_rows(df.where(" and ".join(f"{c} is not null" for c in _POINTS.values())), ["ID", "Start_Time", *_POINTS.values()])
    # With 8 digits before the point, products of differences are exact in 38 digits.
    points = F.struct(*[F.col(c).cast("decimal(17,9)").alias(name) for name, c in _POINTS.items()])
    _in_chunks(_in_cells(rows.select("fp", "ID", "Start_Time", points.alias("s")))).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    others = cells.select(*_CELL, "chunk", F.col("home").alias("other_home"), F.col("Start_Time").alias("previous_start"), F.col("s").alias("other"))

    waiting, nearest, farthest, turn = cells, 0, 1, 0
    while True:
        back = F.sequence(F.greatest(F.lit(0), F.col("chunk") - farthest), F.col("chunk") - nearest)
        # Two visitors of a cell are compared in a finer grid.
        looking = waiting.withColumn("own_chunk", F.col("chunk")).withColumn("chunk", F.explode(back))
        looking = looking.withColumn("other_home", F.explode(F.when(F.col("home"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
        met = looking.join(others, [*_CELL, "chunk", "other_home"]).where((F.col("previous_start") < F.col("Start_Time")) & stretches_meet("s", "other"))
        met.groupBy("fp", "ID", "Start_Time", *_CELL).agg(F.max("previous_start").alias("previous_start")).write.parquet(f"{folder}/met/turn={turn}")
        found = spark.read.parquet(f"{folder}/met/turn={turn}")
        waiting.where(F.col("chunk") > farthest).join(found, ["fp", *_CELL], "left_anti").write.parquet(f"{folder}/waiting/turn={turn}")
        waiting = spark.read.parquet(f"{folder}/waiting/turn={turn}")
        if waiting.isEmpty():
            break
        nearest, farthest, turn = farthest + 1, 2 * farthest + 1, turn + 1
    latest = spark.read.parquet(f"{folder}/met").groupBy("fp", "ID", "Start_Time").agg(F.max("previous_start").alias("previous_start"))
    return latest.select("ID", "Start_Time", "previous_start")
