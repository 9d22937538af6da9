"""Learned views of the history: spatial hotspots, severe-incident risk and a count forecast.

All training runs on Spark ML estimators, which fit from distributed aggregates (k-means
centroid sums, logistic-regression gradients) rather than gathering rows on the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions import columns as C
from roadlake.operators.linking import row_fingerprint
from roadlake.schema import DAYLIGHT, FLAGS

# Weather measures used as model features.
WEATHER_MEASURES = [
    "Temperature_F",
    "Wind_Chill_F",
    "Humidity_percent",
    "Pressure_in",
    "Visibility_mi",
    "Wind_Speed_mph",
    "Precipitation_in",
]


def hotspot_clusters(df: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """k spatial hotspots of incident start points, with their size and severe share.

    Points are clustered as unit vectors on the sphere (so longitude wrap and the shrinking of
    degrees toward the poles do not distort distances); every incident counts, repeats included.
    Centres are reported back in degrees with the mean great-circle distance of members.
    """
    pts = df.where(F.col("Start_Lat").isNotNull() & F.col("Start_Lng").isNotNull()).select(
        F.col("Start_Lat").cast("double").alias("lat"),
        F.col("Start_Lng").cast("double").alias("lng"),
        C.is_severe().alias("severe"),
    )
    lat, lng = F.radians("lat"), F.radians("lng")
    unit = pts.select(
        "*", (F.cos(lat) * F.cos(lng)).alias("ux"), (F.cos(lat) * F.sin(lng)).alias("uy"), F.sin(lat).alias("uz")
    )
    features = VectorAssembler(inputCols=["ux", "uy", "uz"], outputCol="features").transform(unit)
    # k-means passes over the points once per iteration; keep them rather than rescanning.
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=40).fit(features)
    features.unpersist()
    assigned = model.transform(features)
    per_cluster = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(F.when(F.col("severe"), 1)).alias("severe"),
        F.avg("ux").alias("mx"),
        F.avg("uy").alias("my"),
        F.avg("uz").alias("mz"),
    )
    centre_lat = F.degrees(F.atan2(F.col("mz"), F.sqrt(F.col("mx") ** 2 + F.col("my") ** 2)))
    centre_lng = F.degrees(F.atan2(F.col("my"), F.col("mx")))
    centres = per_cluster.select(
        "cluster", centre_lat.alias("center_lat"), centre_lng.alias("center_lng"), "incidents", "severe"
    )
    spread = assigned.join(F.broadcast(centres.select("cluster", "center_lat", "center_lng")), "cluster").groupBy("cluster").agg(
        F.avg(C.great_circle_km(F.col("lat"), F.col("lng"), F.col("center_lat"), F.col("center_lng"))).alias(
            "mean_distance_km"
        )
    )
    return centres.join(spread, "cluster").select(
        "cluster",
        "center_lat",
        "center_lng",
        "incidents",
        "severe",
        (F.col("severe") / F.col("incidents")).alias("severe_share"),
        "mean_distance_km",
    )


# Indicator features: poor visibility, freezing air, any precipitation, strong wind, late night.
THRESHOLDS = ["low_visibility", "very_low_visibility", "freezing", "precipitating", "windy", "late_night"]


def threshold_features() -> dict[str, Column]:
    """The indicator features by name (threshold effects a linear model cannot form itself)."""
    return {
        "low_visibility": F.col("Visibility_mi") < 2,
        "very_low_visibility": F.col("Visibility_mi") < 0.5,
        "freezing": F.col("Temperature_F") <= 32,
        "precipitating": F.col("Precipitation_in") > 0,
        "windy": F.col("Wind_Speed_mph") >= 20,
        "late_night": F.hour("Start_Time").between(0, 4),
    }


def severity_features(df: DataFrame, *extra) -> DataFrame:
    """Model inputs: weather measures, folded condition, flags, daylight, state and hour."""
    condition = F.lower(F.trim(F.regexp_replace(F.regexp_replace("Weather_Condition", "[–—]", "-"), r"\s+", " ")))
    cols = [F.col(m).cast("double").alias(m) for m in WEATHER_MEASURES]
    cols += [F.col(m).isNull().cast("double").alias(f"{m}_missing") for m in WEATHER_MEASURES]
    cols += [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f"flag_{f}") for f in FLAGS]
    cols += [F.coalesce((F.col(d) == F.lit("Night")).cast("double"), F.lit(0.0)).alias(f"night_{d}") for d in DAYLIGHT]
    cols += [F.coalesce(cond.cast("double"), F.lit(0.0)).alias(name) for name, cond in threshold_features().items()]
    cols += [
        F.coalesce(condition, F.lit("unknown")).alias("condition"),
        F.coalesce(F.col("State"), F.lit("unknown")).alias("state"),
        C.event_hour().cast("string").alias("hour"),
    ]
    return df.select("ID", "Start_Time", "Severity", *cols, *extra)


def severity_pipeline() -> Pipeline:
    """Imputation, one-hot encoding of condition, state and hour, then logistic regression."""
    imputed = [f"{m}_filled" for m in WEATHER_MEASURES]
    categorical = ["condition", "state", "hour"]
    stages = [
        Imputer(inputCols=WEATHER_MEASURES, outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=categorical, outputCols=[f"{c}_idx" for c in categorical], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical],
                      handleInvalid="keep"),
        VectorAssembler(
            inputCols=imputed
            + [f"{m}_missing" for m in WEATHER_MEASURES]
            + [f"flag_{f}" for f in FLAGS]
            + [f"night_{d}" for d in DAYLIGHT]
            + list(THRESHOLDS)
            + [f"{c}_vec" for c in categorical],
            outputCol="features",
            handleInvalid="keep",
        ),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, regParam=0.001,
                           standardization=True),
    ]
    return Pipeline(stages=stages)


def severe_incident_model(df: DataFrame, cutoff: str = "2023-11-01") -> DataFrame:
    """Probability that an incident is severe (Severity >= 3), learned from earlier incidents.

    Trains on distinct rows that started before ``cutoff`` and scores every row from ``cutoff``
    on, repeats included. Severity, ID, Description and End_Time are never features.
    """
    start = F.to_timestamp(F.lit(cutoff))
    # Exact repeats count once: features are projected first, then deduplicated on the
    # fingerprint of the whole row, so the shuffle carries the features only.
    earlier = severity_features(df.where(F.col("Start_Time") < start), row_fingerprint().alias("fp"))
    train = earlier.dropDuplicates(["fp"]).drop("fp").where(F.col("Severity").isNotNull()).withColumn(
        "label", C.is_severe().cast("double")
    )
    # Fitting passes over the training rows several times (imputer, indexer, optimiser), so the
    # deduplicated features are kept rather than recomputed through the shuffle each time.
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = severity_pipeline().fit(train)
    finally:
        train.unpersist()
    scored = model.transform(severity_features(df.where(F.col("Start_Time") >= start)))
    return scored.select("ID", "Start_Time", vector_to_array("probability")[1].alias("p_severe"))


def incident_count_forecast(df: DataFrame, horizon_days: int = 7, weeks: int = 4) -> DataFrame:
    """Next ``horizon_days`` of daily incidents per county after the last day of the history.

    Seasonal mean: the forecast for a day is the mean count of the same weekday over the last
    ``weeks`` weeks, days without incidents counting zero. Each daily count is sent forward to
    the forecast days it informs (``weeks`` copies at most), then summed, so no calendar of
    county-days is built. Counties with history get a row for every forecast day.
    """
    daily = (
        df.where(F.col("County").isNotNull())
        .groupBy("County", "State", C.event_date().alias("Date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    last = df.agg(F.max(C.event_date()).alias("last"), F.lit(1).alias("_k"))
    dated = daily.withColumn("_k", F.lit(1)).join(F.broadcast(last), "_k")
    forward = dated.select(
        "County", "State", "n", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("w"), "last", "Date"
    ).select("County", "State", "n", "last", F.date_add("Date", F.col("w") * 7).alias("target"))
    forward = forward.where((F.col("target") > F.col("last")) & (F.col("target") <= F.date_add("last", horizon_days)))
    counties = dated.groupBy("County", "State").agg(F.first("last").alias("last"))
    days = counties.select(
        "County", "State", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon_days))).alias("target")
    )
    # Every forecast day counts 0 once more, so days without incidents appear without a join.
    zeros = days.select("County", "State", "target", F.lit(0).cast("long").alias("n"))
    counted = forward.select("County", "State", "target", "n").unionByName(zeros)
    return counted.groupBy("County", "State", F.col("target").alias("Date")).agg((F.sum("n") / F.lit(float(weeks))).alias("forecast"))
