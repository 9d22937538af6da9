"""Incidents on a time line: how many are open at once, and the weather report nearest to each.

Both put rows in order of time. A busy county or airport is never one task: the line is cut into
days or hours, and what a piece needs from its neighbours is carried over as a few numbers or copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.operators.linking import distinct_rows

# Readings that a report of the same station can stand in for, in table order.
WEATHER_MEASURES = ["Temperature_F", "Wind_Chill_F", "Humidity_percent", "Pressure_in", "Visibility_mi", "Wind_Speed_mph", "Precipitation_in"]


def peak_open_incidents(df: DataFrame) -> DataFrame:
    """Per State, County and day with a start: most incidents open at one moment, and the first such moment.

    Exact copies count once. An incident is open from its start up to, but not including, its end. Rows
    without a County or an end after the start are left out.

    Starts count 1 and ends -1; the running sum is the number open. Sums over whole days give how
    many are open when a day begins, so each day is then swept on its own.
    """
    place = ["State", "County"]
    rows = distinct_rows(df.where("County is not null and End_Time > Start_Time"), [*place, "Start_Time", "End_Time"])
    ends = F.explode(F.array(F.struct(F.col("Start_Time").alias("moment"), F.lit(1).alias("step")), F.struct(F.col("End_Time").alias("moment"), F.lit(-1).alias("step"))))
    steps = rows.select(*place, ends.alias("e")).groupBy(*place, F.col("e.moment").alias("moment")).agg(
        F.sum("e.step").alias("step"), F.count_if(F.col("e.step") > 0).alias("starts")
    )
    steps = steps.withColumn("Date", F.to_date("moment"))
    days = steps.groupBy(*place, "Date").agg(F.sum("step").alias("step"), F.sum("starts").alias("starts"))
    earlier = Window.partitionBy(*place).orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("open", F.coalesce(F.sum("step").over(earlier), F.lit(0))).where("starts > 0")
    # What is open at midnight comes in as a step of its own.
    begins = days.select(*place, F.col("Date").cast("timestamp").alias("moment"), F.col("open").alias("step"), F.lit(0).alias("starts"), "Date")
    sofar = Window.partitionBy(*place, "Date").orderBy("moment")  # equal moments count together
    counted = steps.unionByName(begins).select(*place, "Date", "moment", "starts", F.sum("step").over(sofar).alias("open"))
    peaks = counted.groupBy(*place, "Date").agg(
        F.max(F.struct("open", (-F.unix_micros("moment")).alias("back"))).alias("peak"), F.sum("starts").alias("starts")
    )
    return peaks.where("starts > 0").select(*place, "Date", F.col("peak.open").alias("peak_open"), F.timestamp_micros(-F.col("peak.back")).alias("peak_time"))


def fill_missing_weather(df: DataFrame, minutes: int = 60) -> DataFrame:
    """Every row's weather readings, missing ones filled from the nearest report of its airport station.

    A report is any row's reading with its Weather_Timestamp, at most ``minutes`` before or after the
    incident's start. The nearest wins, of two equally near the earlier, then the smallest value. Each
    measure is filled on its own, and ``filled`` names those that were. Repeated rows are kept.

    Reports of one station and moment become one row. Time is cut into pieces of ``minutes``, and each
    report is copied to the pieces before and after its own. There, the last report up to an incident and the first one
    from it on are the only candidates.
    """
    reach = minutes * 60_000_000
    lacking = F.expr(" or ".join(f"{m} is null" for m in WEATHER_MEASURES)) & F.col("Airport_Code").isNotNull() & F.col("Start_Time").isNotNull()
    kept = ["ID", "Start_Time", *WEATHER_MEASURES]
    piece = lambda at: F.floor(at / reach)

    reports = df.where("Airport_Code is not null and Weather_Timestamp is not null").groupBy("Airport_Code", F.unix_micros("Weather_Timestamp").alias("at"))
    reports = reports.agg(*[F.min(m).alias(m) for m in WEATHER_MEASURES])
    values = lambda m: F.when(F.col(m).isNotNull(), F.struct("at", F.col(m).alias("value")))
    reports = reports.select(
        "Airport_Code", "at", F.explode(F.sequence(piece(F.col("at")) - 1, piece(F.col("at")) + 1)).alias("piece"),
        *[values(m).alias(f"r_{m}") for m in WEATHER_MEASURES],
    )
    wanting = df.where(lacking).select("Airport_Code", F.unix_micros("Start_Time").alias("at"), F.struct(*kept).alias("row")).withColumn("piece", piece(F.col("at")))
    line = wanting.unionByName(reports, allowMissingColumns=True)

    # At equal moments reports come first, whichever way the line is read.
    of = Window.partitionBy("Airport_Code", "piece")
    is_row = F.col("row").isNotNull()
    before, after = of.orderBy("at", is_row), of.orderBy(F.desc("at"), is_row)
    met = line.select(
        "at", "row",
        *[F.last(f"r_{m}", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, 0)).alias(f"b_{m}") for m in WEATHER_MEASURES],
        *[F.last(f"r_{m}", ignorenulls=True).over(after.rowsBetween(Window.unboundedPreceding, 0)).alias(f"a_{m}") for m in WEATHER_MEASURES],
    ).where(is_row)

    def nearest(m: str) -> Column:
        back, ahead = F.col("at") - F.col(f"b_{m}.at"), F.col(f"a_{m}.at") - F.col("at")
        back, ahead = F.when(back <= reach, back), F.when(ahead <= reach, ahead)
        return F.when(back.isNotNull() & (ahead.isNull() | (back <= ahead)), F.col(f"b_{m}.value")).when(ahead.isNotNull(), F.col(f"a_{m}.value"))

    found = met.select("row", *[F.when(F.col(f"row.{m}").isNull(), nearest(m)).alias(m) for m in WEATHER_MEASURES])
    names = F.array_compact(F.array(*[F.when(F.col(m).isNotNull(), F.lit(m)) for m in WEATHER_MEASURES]))
    filled = found.select("row.ID", "row.Start_Time", *[F.coalesce(f"row.{m}", m).alias(m) for m in WEATHER_MEASURES], names.alias("filled"))
    whole = df.where(~F.coalesce(lacking, F.lit(False))).select(*kept, F.array().cast("array<string>").alias("filled"))
    return whole.unionByName(filled)
