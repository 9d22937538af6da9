"""Grouped incident counts per day and place: the aggregates behind the reporting tables.

Every aggregate is ``groupBy(dimension..., GRAIN).count()`` over the curated history: NULL keys
form their own group, empty groups give no row, repeated rows count each time, so the counts
always sum to the input row count. Spark plans each as scan (pruned to the few columns used),
partial count, one hash exchange on the keys, final count; the partial count absorbs hot keys
such as a county holding a large share of all rows before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions import columns as C
from roadlake.functions import scales as S
from roadlake.schema import DAYLIGHT, FLAGS, GRAIN


def grouped_count(df: DataFrame, dims: dict[str, Column] | list[str], grain: list[str] = GRAIN) -> DataFrame:
    """Counts rows per dimension values and GRAIN, projecting only what the grouping needs."""
    if isinstance(dims, list):
        dims = {d: F.col(d) for d in dims}
    keyed = df.select(*[expr.alias(name) for name, expr in dims.items()], *_grain_columns(grain))
    return keyed.groupBy(*dims.keys(), *grain).count()


def _grain_columns(grain: list[str]) -> list[Column]:
    return [C.event_date().alias("Date") if g == "Date" else F.col(g) for g in grain]


def counts_by_location_day(df: DataFrame) -> DataFrame:
    """Incidents per day and place (city within county, state and country), with an address."""
    counted = grouped_count(df, ["City"])
    return counted.select("Date", C.address().alias("Address"), "City", "State", "count")


def counts_by_hour(df: DataFrame) -> DataFrame:
    """Incidents per hour of day, per day and place."""
    counted = grouped_count(df, {"Hour": C.event_hour()})
    return counted.select("Date", "Hour", "County", "State", "Country", "count")


def _labelled(df: DataFrame, label_column: str, label: Column) -> DataFrame:
    return grouped_count(df, {label_column: label}).select(label_column, *GRAIN, "count")


def precipitation_ranges(
    df: DataFrame,
    precipitation_column: str = "Precipitation_in",
    labeled_precipitation_column: str = "precipitation_label",
    scale: S.Scale = S.PRECIPITATION,
) -> DataFrame:
    """Incidents per 0.25 cm precipitation band, per day and place."""
    return _labelled(df, labeled_precipitation_column, S.precipitation_label(precipitation_column, scale))


def weather_conditions(df: DataFrame) -> DataFrame:
    """Incidents per weather condition text exactly as stored, per day and place."""
    return grouped_count(df, ["Weather_Condition"]).select("Weather_Condition", *GRAIN, "count")


def road_features(df: DataFrame) -> DataFrame:
    """Incidents per combination of the thirteen road-feature flags, per day and place."""
    return grouped_count(df, list(FLAGS)).select(*FLAGS, *GRAIN, "count")


def day_night(df: DataFrame) -> DataFrame:
    """Incidents per combination of the four daylight fields, per day and place."""
    return grouped_count(df, list(DAYLIGHT)).select(*DAYLIGHT, *GRAIN, "count")


def humidity_ranges(
    df: DataFrame,
    humidity_column: str = "Humidity_percent",
    labeled_humidity_column: str = "humidity_label",
    scale: S.Scale = S.HUMIDITY,
) -> DataFrame:
    """Incidents per ten-percent humidity band, per day and place."""
    return _labelled(df, labeled_humidity_column, S.humidity_label(humidity_column, scale))


def humidity_ranges_nan(
    df: DataFrame,
    humidity_column: str = "Humidity_percent",
    labeled_humidity_column: str = "humidity_label",
) -> DataFrame:
    """Humidity bands telling missing readings ('NaN') apart from out-of-range ones (NULL)."""
    return _labelled(df, labeled_humidity_column, S.humidity_nan_label(humidity_column))


def wind_speed_ranges(
    df: DataFrame,
    wind_speed_column: str = "Wind_Speed_mph",
    labeled_wind_speed_column: str = "wind_speed_label",
    scale: S.Scale = S.WIND_MPH,
) -> DataFrame:
    """Incidents per one-mph wind band, per day and place."""
    return _labelled(df, labeled_wind_speed_column, S.wind_mph_label(wind_speed_column, scale))


def wind_speed_ranges_kmph(
    df: DataFrame,
    wind_speed_column: str = "Wind_Speed_mph",
    labeled_wind_speed_column: str = "wind_speed_label",
) -> DataFrame:
    """Incidents per five-km/h wind band, per day and place."""
    return _labelled(df, labeled_wind_speed_column, S.wind_kmph_label(wind_speed_column))


def temperature_ranges(
    df: DataFrame,
    temperature_column: str = "Temperature_F",
    labeled_temperature_column: str = "temperature_label",
    scale: S.Scale = S.TEMPERATURE,
) -> DataFrame:
    """Incidents per five-degree Celsius band, per day and place."""
    return _labelled(df, labeled_temperature_column, S.temperature_label(temperature_column, scale))


def visibility_ranges(
    df: DataFrame,
    visibility_column: str = "Visibility_mi",
    labeled_visibility_column: str = "visibility_label",
    keep_grain: bool = False,
) -> DataFrame:
    """Incidents per one-km visibility band.

    Counts are taken per band, day and place; by default the day and place keys are then dropped,
    so a band repeats once per day and place, as the published table has it. ``keep_grain`` keeps
    them.
    """
    counted = _labelled(df, labeled_visibility_column, S.visibility_label(visibility_column))
    if keep_grain:
        return counted
    return counted.select(labeled_visibility_column, "count")


# The ten reporting aggregates, in the order the batch job builds them, under their table names.
AGGREGATE_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "accidents_per_location_and_day": counts_by_location_day,
    "accidents_per_hour": counts_by_hour,
    "precipitation_ranges_per_location_and_day": precipitation_ranges,
    "accidents_per_weather_conditions": weather_conditions,
    "true_false_columns_per_location_and_day": road_features,
    "day_night_columns_per_location_and_day": day_night,
    "humidity_ranges_per_location_and_day": humidity_ranges,
    "wind_speed_ranges_per_location_and_day": wind_speed_ranges,
    "temperature_ranges_per_location_and_day": temperature_ranges,
    "visibility_ranges_per_location_and_day": visibility_ranges,
}

# Columns each aggregate reads from the curated table (for a shared, pruned scan).
AGGREGATE_INPUTS: list[str] = sorted(
    {"Start_Time", "City", "County", "State", "Country", "Weather_Condition", "Humidity_percent",
     "Precipitation_in", "Temperature_F", "Wind_Speed_mph", "Visibility_mi", *FLAGS, *DAYLIGHT}
)


def _table_keys() -> dict[str, dict[str, Column]]:
    """Grouping keys of each reporting table (dimension columns first, then GRAIN)."""
    date = C.event_date().alias("Date")
    grain = {"Date": date, "County": F.col("County"), "State": F.col("State"), "Country": F.col("Country")}

    def with_grain(dims: dict[str, Column]) -> dict[str, Column]:
        return {**dims, **grain}

    return {
        "accidents_per_location_and_day": with_grain({"City": F.col("City")}),
        "accidents_per_hour": with_grain({"Hour": C.event_hour()}),
        "precipitation_ranges_per_location_and_day": with_grain({"precipitation_label": S.precipitation_label()}),
        "accidents_per_weather_conditions": with_grain({"Weather_Condition": F.col("Weather_Condition")}),
        "true_false_columns_per_location_and_day": with_grain({f: F.col(f) for f in FLAGS}),
        "day_night_columns_per_location_and_day": with_grain({d: F.col(d) for d in DAYLIGHT}),
        "humidity_ranges_per_location_and_day": with_grain({"humidity_label": S.humidity_label()}),
        "wind_speed_ranges_per_location_and_day": with_grain({"wind_speed_label": S.wind_mph_label()}),
        "temperature_ranges_per_location_and_day": with_grain({"temperature_label": S.temperature_label()}),
        "visibility_ranges_per_location_and_day": with_grain({"visibility_label": S.visibility_label()}),
    }


# Output columns of each reporting table, as the single aggregates return them.
TABLE_COLUMNS: dict[str, list[str]] = {
    "accidents_per_location_and_day": ["Date", "Address", "City", "State", "count"],
    "accidents_per_hour": ["Date", "Hour", "County", "State", "Country", "count"],
    "precipitation_ranges_per_location_and_day": ["precipitation_label", *GRAIN, "count"],
    "accidents_per_weather_conditions": ["Weather_Condition", *GRAIN, "count"],
    "true_false_columns_per_location_and_day": [*FLAGS, *GRAIN, "count"],
    "day_night_columns_per_location_and_day": [*DAYLIGHT, *GRAIN, "count"],
    "humidity_ranges_per_location_and_day": ["humidity_label", *GRAIN, "count"],
    "wind_speed_ranges_per_location_and_day": ["wind_speed_label", *GRAIN, "count"],
    "temperature_ranges_per_location_and_day": ["temperature_label", *GRAIN, "count"],
    "visibility_ranges_per_location_and_day": ["visibility_label", "count"],
}


def all_table_counts(df: DataFrame, tables: list[str] | None = None) -> tuple[DataFrame, dict[str, int]]:
    """The counts of several reporting tables from one scan and one shuffle.

    One ``GROUPING SETS`` aggregate over the union of the tables' keys: each row is expanded
    once per table, counted map-side, shuffled once, and tagged with ``grouping_id``. Returns
    that result and, per table, the grouping id that selects its rows (a NULL key from the
    data stays distinct from a key the table does not group by).
    """
    wanted = tables or list(TABLE_COLUMNS)
    keys = _table_keys()
    columns: dict[str, Column] = {}
    for name in wanted:
        for k, expr in keys[name].items():
            columns.setdefault(k, expr)
    order = list(columns)
    keyed = df.select(*[expr.alias(k) for k, expr in columns.items()])
    sets = [list(keys[name]) for name in wanted]
    counted = keyed.groupingSets(sets, *order).agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_gid"))
    ids = {}
    for name, cols in zip(wanted, sets):
        ids[name] = sum(1 << (len(order) - 1 - i) for i, k in enumerate(order) if k not in cols)
    return counted, ids


def table_from_counts(counted: DataFrame, ids: dict[str, int], name: str) -> DataFrame:
    """One reporting table's rows out of ``all_table_counts``, with the table's own columns."""
    rows = counted.where(F.col("_gid") == F.lit(ids[name]))
    if name == "accidents_per_location_and_day":
        rows = rows.withColumn("Address", C.address())
    return rows.select(*TABLE_COLUMNS[name])
