"""Analytical reports over the curated history: rates, rankings, calendars and data quality.

All count repeated rows each time unless a report says it deduplicates. Rankings use a
``row_number`` window filtered to the top k, which Spark plans with a per-task group limit
before the exchange, so only k candidates per key and task are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions import columns as C
from roadlake.functions import text as X
from roadlake.operators.linking import row_fingerprint
from roadlake.operators.stats import column_profile, nearest_rank
from roadlake.schema import DAYLIGHT, FIELD_NAMES, FLAGS

SEVERE = C.is_severe


def _count() -> Column:
    return F.count(F.lit(1))


def _severe_count() -> Column:
    return F.count(F.when(SEVERE(), 1))


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int) -> DataFrame:
    """Rows ranked 1..k within each partition (distinct ranks, ties broken by ``order``)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def daily_state_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(C.event_date().alias("Date"), "State").agg(
        _count().alias("incidents"),
        F.count(F.when(C.is_three_or_four(), 1)).alias("severe"),
        F.avg(F.col("Severity").cast("double")).alias("mean_severity"),
    )


def top_counties_per_state(df: DataFrame, k: int = 5) -> DataFrame:
    counts = (
        df.where(F.col("County").isNotNull() & F.col("State").isNotNull())
        .groupBy("State", "County")
        .agg(_count().alias("incidents"))
    )
    return top_k(counts, ["State"], [F.desc("incidents"), F.asc("County")], k).select(
        "State", "County", "incidents", "rank"
    )


def top_streets(df: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        df.where(F.col("Street").isNotNull() & F.col("State").isNotNull())
        .groupBy("State", "Street")
        .agg(_count().alias("incidents"))
    )
    return top_k(counts, ["State"], [F.desc("incidents"), F.asc("Street")], k).select(
        "State", "Street", "incidents", "rank"
    )


def weekday_hour_profile(df: DataFrame) -> DataFrame:
    return df.groupBy(C.weekday().alias("weekday"), C.event_hour().alias("Hour")).agg(
        _count().alias("incidents"), _severe_count().alias("severe")
    )


def severity_by_daylight_hour(df: DataFrame) -> DataFrame:
    counted = df.groupBy(C.event_hour().alias("Hour"), "Civil_Twilight").agg(
        _count().alias("incidents"), _severe_count().alias("severe")
    )
    return counted.withColumn("severe_share", F.col("severe") / F.col("incidents"))


def _condition_counts(df: DataFrame, extra: list[str]) -> DataFrame:
    """Counts per stored condition text (and ``extra`` keys) with the folded condition key.

    Counting first shrinks the table to its distinct spellings, so the Python fold runs once per
    spelling and key combination, not once per incident.
    """
    per_text = df.groupBy("Weather_Condition", *extra).agg(_count().alias("n"))
    return per_text.withColumn("condition", X.condition_key(F.col("Weather_Condition")))


def weather_condition_normalized(df: DataFrame) -> DataFrame:
    per_text = _condition_counts(df, [])
    return per_text.groupBy("condition").agg(
        F.sum("n").alias("incidents"),
        F.count("Weather_Condition").alias("spellings"),
        F.min_by(F.col("Weather_Condition"), F.struct(-F.col("n"), F.col("Weather_Condition"))).alias("example"),
    )


def severity_by_weather(df: DataFrame) -> DataFrame:
    per_text = _condition_counts(df, ["Severity"])
    counted = per_text.groupBy("condition", "Severity").agg(F.sum("n").alias("incidents"))
    total = F.sum("incidents").over(Window.partitionBy("condition"))
    return counted.withColumn("share", F.col("incidents") / total)


def road_feature_rates(df: DataFrame) -> DataFrame:
    """One row per flag: rows with it true, false and unknown, and the severe share when true.

    All 13 flags are counted in a single global aggregate (one pass, partial per task), then the
    one-row result is unpivoted.
    """
    aggs = []
    for f in FLAGS:
        aggs += [
            F.count(F.when(F.col(f), 1)).alias(f"{f}__t"),
            F.count(F.when(~F.col(f), 1)).alias(f"{f}__f"),
            F.count(F.when(F.col(f).isNull(), 1)).alias(f"{f}__n"),
            F.count(F.when(F.col(f) & C.is_three_or_four(), 1)).alias(f"{f}__s"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("feature"),
                    F.col(f"{f}__t").alias("true_count"),
                    F.col(f"{f}__f").alias("false_count"),
                    F.col(f"{f}__n").alias("null_count"),
                    F.col(f"{f}__s").alias("severe_true"),
                )
                for f in FLAGS
            ]
        )
    )
    long = wide.select(rows.alias("r")).select("r.*")
    return long.select(
        "feature",
        "true_count",
        "false_count",
        "null_count",
        F.when(F.col("true_count") > 0, F.col("severe_true") / F.col("true_count")).alias("severe_when_true"),
    )


def daylight_rates(df: DataFrame) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in DAYLIGHT]))
    return df.select(pairs.alias("p")).groupBy(F.col("p.field").alias("field"), F.col("p.value").alias("value")).agg(
        _count().alias("incidents")
    )


def incident_duration_stats(df: DataFrame) -> DataFrame:
    minutes = C.minutes_between("End_Time", "Start_Time")
    valid = F.col("End_Time").isNotNull() & (F.col("End_Time") >= F.col("Start_Time"))
    base = df.select("Severity", F.when(valid, minutes).alias("minutes"), valid.alias("valid"))
    stats = base.groupBy("Severity").agg(
        _count().alias("rows"),
        F.count(F.when(~F.col("valid") | F.col("valid").isNull(), 1)).alias("invalid"),
        F.avg("minutes").alias("mean_minutes"),
        F.max("minutes").alias("max_minutes"),
    )
    median = nearest_rank(base, ["Severity"], "minutes", {"median_minutes": 0.5})
    return stats.join(median, stats["Severity"].eqNullSafe(median["Severity"]), "left").select(
        stats["Severity"], "rows", "invalid", "mean_minutes", "median_minutes", "max_minutes"
    )


def _daily(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys, C.event_date().alias("Date")).agg(_count().alias("incidents")).withColumn(
        "_day", F.unix_date("Date")
    )


def rolling_county_counts(df: DataFrame, days: int = 7) -> DataFrame:
    """Each county's daily count with the total over that day and the ``days - 1`` days before.

    A range frame over the day number counts calendar days, so days without rows count zero
    without building a calendar; the window runs over daily totals (one row per county-day).
    """
    daily = _daily(df.where(F.col("County").isNotNull()), ["County", "State"])
    w = Window.partitionBy("County", "State").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select("County", "State", "Date", "incidents", F.sum("incidents").over(w).alias("last_7_days"))


def day_over_day_change(df: DataFrame) -> DataFrame:
    daily = _daily(df, ["State"])
    w = Window.partitionBy("State").orderBy("_day").rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("incidents").over(w), F.lit(0)).cast("bigint")
    return daily.select("State", "Date", "incidents", prev.alias("previous")).withColumn(
        "change", F.col("incidents") - F.col("previous")
    )


def cumulative_state_counts(df: DataFrame) -> DataFrame:
    daily = _daily(df, ["State"])
    w = Window.partitionBy("State").orderBy("_day").rangeBetween(Window.unboundedPreceding, 0)
    return daily.select("State", "Date", "incidents", F.sum("incidents").over(w).alias("running_total"))


def monthly_rollup(df: DataFrame) -> DataFrame:
    """Counts per (State, month, County) with subtotals per (State, month), State and in total."""
    keyed = df.select("State", C.month_start().alias("month"), "County")
    rolled = keyed.rollup("State", "month", "County").agg(_count().alias("incidents"), F.grouping_id().alias("g"))
    level = (
        F.when(F.col("g") == 0, "county").when(F.col("g") == 1, "state_month").when(F.col("g") == 3, "state").otherwise("total")
    )
    return rolled.select(level.alias("level"), "State", "County", "month", "incidents")


def source_severity_cube(df: DataFrame) -> DataFrame:
    cubed = df.cube("State", "Source", "Severity").agg(_count().alias("incidents"), F.grouping_id().alias("g"))
    return cubed.select(F.col("g").cast("int").alias("grouping_id"), "State", "Source", "Severity", "incidents")


# Plausible range of each reading, inclusive; values outside are counted as violations.
READING_BOUNDS: dict[str, tuple[float, float]] = {
    "Temperature_F": (-60, 140),
    "Wind_Chill_F": (-90, 140),
    "Humidity_percent": (0, 100),
    "Pressure_in": (20, 32),
    "Visibility_mi": (0, 100),
    "Wind_Speed_mph": (0, 200),
    "Precipitation_in": (0, 20),
    "Distance_mi": (0, 500),
}


def out_of_range_readings(df: DataFrame) -> DataFrame:
    checks = [
        F.when((F.col(m) < lo) | (F.col(m) > hi), F.lit(m)) for m, (lo, hi) in READING_BOUNDS.items()
    ]
    checks.append(F.when(F.col("End_Time") < F.col("Start_Time"), F.lit("End_Time")))
    flagged = df.select("State", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("measure"))
    return flagged.groupBy("measure", "State").agg(_count().alias("violations"))


def history_quality_report(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, distinct non-null values, and duplicate whole rows (same in every row).

    Values and whole rows are compared by fingerprint (see ``column_profile``), so the shuffles
    carry narrow keys rather than the columns themselves.
    """
    per_column = column_profile(df, FIELD_NAMES)
    distinct_rows = df.agg(F.count_distinct(row_fingerprint()).alias("distinct_rows"), F.lit(1).alias("_k"))
    joined = per_column.withColumn("_k", F.lit(1)).join(F.broadcast(distinct_rows), "_k")
    return joined.select(
        "column_name", "rows", "nulls", "distinct_values", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows")
    )


def history_dedupe(df: DataFrame) -> DataFrame:
    """One row per distinct whole row (NULL equal to NULL); rows differing anywhere stay apart."""
    return df.select(*FIELD_NAMES).distinct()


def distinct_incidents(df: DataFrame) -> DataFrame:
    """Per day and state: rows, distinct ids and distinct whole rows.

    Whole rows are identified by their fingerprint, so the shuffles carry a few narrow keys
    instead of all 46 columns: rows collapse per record, then per id, then per day and state.
    """
    keyed = df.select(C.event_date().alias("Date"), "State", "ID", row_fingerprint().alias("fp"))
    records = keyed.groupBy("Date", "State", "ID", "fp").agg(_count().alias("n"))
    per_id = records.groupBy("Date", "State", "ID").agg(F.sum("n").alias("n"), _count().alias("records"))
    return per_id.groupBy("Date", "State").agg(
        F.sum("n").alias("rows"),
        F.count("ID").alias("distinct_ids"),
        F.sum("records").alias("distinct_records"),
    )


def description_terms(df: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent description words per state: occurrences, rows containing them, rank 1..k.

    Each row emits (word, 1, 0) per occurrence and (word, 0, 1) per distinct word it contains, so
    one grouped sum yields both counts in a single shuffle.
    """
    w = X.words(F.col("Description"))
    marks = F.concat(
        F.transform(w, lambda x: F.struct(x.alias("word"), F.lit(1).alias("o"), F.lit(0).alias("r"))),
        F.transform(F.array_distinct(w), lambda x: F.struct(x.alias("word"), F.lit(0).alias("o"), F.lit(1).alias("r"))),
    )
    exploded = df.select("State", F.explode(marks).alias("m"))
    counted = exploded.groupBy("State", F.col("m.word").alias("word")).agg(
        F.sum("m.o").cast("bigint").alias("occurrences"), F.sum("m.r").cast("bigint").alias("rows")
    )
    return top_k(counted, ["State"], [F.desc("occurrences"), F.asc("word")], k).select(
        "State", "word", "occurrences", "rows", "rank"
    )


def zip_area_counts(df: DataFrame) -> DataFrame:
    z = F.trim(F.col("Zipcode"))
    keyed = df.where(F.length(z) >= 5).select("State", F.substring(z, 1, 5).alias("zip5"), "City")
    return keyed.groupBy("State", "zip5").agg(_count().alias("incidents"), F.count_distinct("City").alias("cities"))


def airport_weather_summary(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("Airport_Code").isNotNull())
        .groupBy("Airport_Code", "State")
        .agg(
            _count().alias("incidents"),
            F.avg(C.fahrenheit_to_celsius("Temperature_F")).alias("mean_temperature_c"),
            F.avg(C.miles_to_km("Visibility_mi")).alias("mean_visibility_km"),
            F.count(F.when(F.col("Weather_Timestamp").isNull(), 1)).alias("missing_weather"),
        )
    )


def weather_report_delay(df: DataFrame) -> DataFrame:
    base = df.select("State", C.minutes_between("Start_Time", "Weather_Timestamp").alias("delay"))
    stats = base.groupBy("State").agg(
        _count().alias("rows"),
        F.count(F.when(F.col("delay").isNull(), 1)).alias("missing"),
        F.max("delay").alias("max_delay"),
        F.count(F.when((F.col("delay") > 60) | (F.col("delay") < 0), 1)).alias("over_hour"),
    )
    median = nearest_rank(base, ["State"], "delay", {"median_delay": 0.5})
    return stats.join(median, stats["State"].eqNullSafe(median["State"]), "left").select(
        stats["State"], "rows", "missing", "median_delay", "max_delay", "over_hour"
    )


def _tenth_cell(c: str) -> Column:
    """Lower edge of the tenth-of-a-degree cell holding a coordinate, as an exact decimal."""
    return (F.floor(F.col(c).cast("decimal(20,9)") * 10) / 10).cast("decimal(38,9)")


def grid_hotspots(df: DataFrame, k: int = 50) -> DataFrame:
    """The k map cells of a tenth of a degree with the most incidents (exact decimal cells)."""
    counted = df.groupBy(_tenth_cell("Start_Lat").alias("cell_lat"), _tenth_cell("Start_Lng").alias("cell_lng")).agg(
        _count().alias("incidents"), _severe_count().alias("severe")
    )
    ranked = counted.withColumn(
        "rank",
        F.row_number().over(
            Window.orderBy(F.desc("incidents"), F.asc_nulls_last("cell_lat"), F.asc_nulls_last("cell_lng"))
        ),
    )
    return ranked.where(F.col("rank") <= k)


def county_anomaly_days(df: DataFrame, days: int = 28, sigmas: float = 3.0, min_incidents: int = 5) -> DataFrame:
    """County days far above the county's previous ``days`` calendar days.

    Baseline mean and population deviation come from range-window sums of counts and squared
    counts over the day number, so days without incidents count as zero with no calendar table;
    the variance is formed in exact integer arithmetic before the square root.
    """
    daily = _daily(df.where(F.col("County").isNotNull()), ["County", "State"])
    key = ["County", "State"]
    prior = Window.partitionBy(*key).orderBy("_day").rangeBetween(-days, -1)
    s = F.coalesce(F.sum("incidents").over(prior), F.lit(0))
    ss = F.coalesce(F.sum(F.col("incidents") * F.col("incidents")).over(prior), F.lit(0))
    first_day = F.min("_day").over(Window.partitionBy(*key))
    staged = daily.select(*key, "Date", "incidents", "_day", s.alias("_s"), ss.alias("_ss"), first_day.alias("_first"))
    mean = F.col("_s") / F.lit(float(days))
    var = (F.lit(days) * F.col("_ss") - F.col("_s") * F.col("_s")).cast("double") / F.lit(float(days * days))
    std = F.sqrt(var)
    out = staged.where(F.col("_day") - days >= F.col("_first")).select(
        *key, "Date", "incidents", mean.alias("baseline_mean"), std.alias("baseline_std")
    )
    return out.withColumn(
        "anomaly",
        (F.col("incidents") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"))
        & (F.col("incidents") >= min_incidents),
    )


def road_feature_sets(df: DataFrame) -> DataFrame:
    """Every set of road features that occur together: incidents, severe ones, and lift over chance.

    A row counts in all subsets of its features. Rows are counted per combination of flags first, so subsets are
    listed for at most 8,192 combinations, however many rows there are. ``lift`` compares the share of
    incidents with the whole set with the product of its features' own shares.
    """
    present = F.array_compact(F.array(*[F.when(F.col(flag), F.lit(place)) for place, flag in enumerate(FLAGS)]))
    combinations = df.groupBy(present.alias("present")).agg(_count().alias("incidents"), F.count(F.when(C.is_three_or_four(), 1)).alias("severe"))
    # Each feature doubles the list of subsets: those without it, and the same with it.
    no_features = F.array(F.array().cast("array<int>"))
    subsets = F.reduce("present", no_features, lambda sets, place: F.concat(sets, F.transform(sets, lambda s: F.array_append(s, place))))
    counted = combinations.select(F.explode(subsets).alias("set"), "incidents", "severe").groupBy("set").agg(
        F.sum("incidents").alias("incidents"), F.sum("severe").alias("severe")
    )
    # The empty set counts all rows, sets of one each feature.
    small = F.map_from_entries(F.collect_list(F.when(F.size("set") <= 1, F.struct(F.coalesce(F.get("set", F.lit(0)), F.lit(-1)), "incidents"))))
    counted = counted.withColumn("rows_with", counted.select(small).scalar())
    share = lambda n: n / F.col("rows_with")[-1]
    expected = F.reduce("set", F.lit(1.0), lambda product, place: product * share(F.col("rows_with")[place]))
    names = F.array(*[F.lit(flag) for flag in FLAGS])
    features = F.array_join(F.transform("set", lambda place: F.get(names, place)), "+")
    return counted.where(F.size("set") > 0).select(features.alias("features"), "incidents", "severe", (share(F.col("incidents")) / expected).alias("lift"))
