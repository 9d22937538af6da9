"""Reports over the curated incident history, one function per report.

Each takes a session and the folder holding the tables, reads ``accident_history`` and returns a
lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions import columns as C
from roadlake.functions import scales as S
from roadlake.operators import aggregates as A
from roadlake.operators import breakdown as B
from roadlake.operators import checks as H
from roadlake.operators import linking as N
from roadlake.operators import models as Q
from roadlake.operators import reports as R
from roadlake.operators import sketches as K
from roadlake.operators import stretches as E
from roadlake.operators import timelines as T
from roadlake.schema import FIELD_NAMES, HISTORY_TABLE
from roadlake.session import configure, shared_dir
from roadlake.sources.tables import read_table


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated history table, with the session set to the wall-clock (UTC) conventions."""
    configure(spark)
    return read_table(spark, data_dir, HISTORY_TABLE)


def counts_by_location_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.counts_by_location_day(history(spark, data_dir))


def counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.counts_by_hour(history(spark, data_dir))


def precipitation_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.precipitation_ranges(history(spark, data_dir))


def weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.weather_conditions(history(spark, data_dir))


def road_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.road_features(history(spark, data_dir))


def day_night(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.day_night(history(spark, data_dir))


def humidity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.humidity_ranges(history(spark, data_dir))


def wind_speed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.wind_speed_ranges(history(spark, data_dir))


def temperature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.temperature_ranges(history(spark, data_dir))


def visibility_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.visibility_ranges(history(spark, data_dir))


def humidity_ranges_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.humidity_ranges_nan(history(spark, data_dir))


def wind_speed_ranges_kmph(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.wind_speed_ranges_kmph(history(spark, data_dir))


def weather_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.weather_breakdown(history(spark, data_dir))


def derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-incident derived values the aggregates use: date, hour, address, metric units."""
    df = history(spark, data_dir)
    return df.select(
        "ID",
        "Start_Time",
        C.event_date().alias("Date"),
        C.event_hour().alias("Hour"),
        C.address().alias("Address"),
        C.miles_to_km("Visibility_mi").alias("visibility_km"),
        C.mph_to_kmph("Wind_Speed_mph").alias("wind_kmph"),
        C.fahrenheit_to_celsius("Temperature_F").alias("temperature_c"),
        C.inches_to_cm("Precipitation_in").alias("precipitation_cm"),
    )


def range_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident labelled with all seven range scales."""
    df = history(spark, data_dir)
    return df.select(
        "ID",
        "Start_Time",
        S.precipitation_label().alias("precipitation_label"),
        S.humidity_label().alias("humidity_label"),
        S.wind_mph_label().alias("wind_mph_label"),
        S.temperature_label().alias("temperature_label"),
        S.visibility_label().alias("visibility_label"),
        S.humidity_nan_label().alias("humidity_nan_label"),
        S.wind_kmph_label().alias("wind_kmph_label"),
    )


def rows_of_day(df: DataFrame, run_date: str) -> DataFrame:
    """Rows whose Start_Time falls on ``run_date`` as written; NULL times never match.

    The filter is a half-open timestamp range rather than ``to_date(Start_Time) = run_date``, so
    it reaches the Parquet scan as min/max statistics pushdown.
    """
    start = F.to_timestamp(F.lit(run_date))
    return df.where((F.col("Start_Time") >= start) & (F.col("Start_Time") < start + F.expr("INTERVAL 1 DAY")))


def day_rows(spark: SparkSession, data_dir: str, run_date: str = "2024-01-02") -> DataFrame:
    """All 46 columns of the history rows of one event day, repeats kept."""
    return rows_of_day(history(spark, data_dir), run_date).select(*FIELD_NAMES)



def daily_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_state_totals(history(spark, data_dir))


def top_counties_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_counties_per_state(history(spark, data_dir))


def top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_streets(history(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekday_hour_profile(history(spark, data_dir))


def severity_by_daylight_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.severity_by_daylight_hour(history(spark, data_dir))


def weather_condition_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weather_condition_normalized(history(spark, data_dir))


def severity_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.severity_by_weather(history(spark, data_dir))


def road_feature_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.road_feature_rates(history(spark, data_dir))


def daylight_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daylight_rates(history(spark, data_dir))


def incident_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.incident_duration_stats(history(spark, data_dir))


def rolling_county_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rolling_county_counts(history(spark, data_dir))


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.day_over_day_change(history(spark, data_dir))


def cumulative_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cumulative_state_counts(history(spark, data_dir))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_rollup(history(spark, data_dir))


def source_severity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.source_severity_cube(history(spark, data_dir))


def out_of_range_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.out_of_range_readings(history(spark, data_dir))


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.history_quality_report(history(spark, data_dir))


def history_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.history_dedupe(history(spark, data_dir))


def distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_incidents(history(spark, data_dir))


def description_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.description_terms(history(spark, data_dir))


def zip_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.zip_area_counts(history(spark, data_dir))


def airport_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.airport_weather_summary(history(spark, data_dir))


def weather_report_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weather_report_delay(history(spark, data_dir))


def grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.grid_hotspots(history(spark, data_dir))


def county_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.county_anomaly_days(history(spark, data_dir))


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_distinct_ids(history(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_temperature_quantiles(history(spark, data_dir))


def approx_heavy_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_heavy_counties(history(spark, data_dir))


def approx_daily_distinct_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_daily_distinct_streets(history(spark, data_dir))


def incident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.incident_episodes(history(spark, data_dir))


def cross_source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.cross_source_duplicates(history(spark, data_dir))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.hotspot_clusters(history(spark, data_dir))


def severe_incident_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.severe_incident_model(history(spark, data_dir))


def incident_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.incident_count_forecast(history(spark, data_dir))


def incident_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of incidents; iterations checkpoint to the shared checkpoint folder."""
    df = history(spark, data_dir)
    shared_dir(spark)
    return N.incident_components(df)


def peak_open_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.peak_open_incidents(history(spark, data_dir))


def fill_missing_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.fill_missing_weather(history(spark, data_dir))


def daylight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.daylight_check(history(spark, data_dir))


def reporting_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.reporting_level_shifts(history(spark, data_dir))


def road_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.road_feature_sets(history(spark, data_dir))


def repeat_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.repeat_stretches(history(spark, data_dir))
