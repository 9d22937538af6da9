"""Versions of the weather breakdown, one per landing day, kept while records stream in.

A message lands when its first delivery does. Each micro-batch stores the earliest delivery of its messages, and
publishing reduces these to the earliest of all. That does not depend on the order of arrival, so the stream
itself needs no state.

The version of a day counts the messages that had landed by then, so that old versions cost no copies of the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlake.operators import breakdown as B
from roadlake.operators import curate as U
from roadlake.schema import CURATED_SCHEMA, GRAIN
from roadlake.streaming import pipelines as P

FIGURE = ["breakdown", "label", *GRAIN]
# What the breakdown needs of a record.
_FACTS = ["Start_Time", "County", "State", "Country", "Humidity_percent", "Precipitation_in", "Temperature_F", "Weather_Condition", "Wind_Speed_mph"]
_FIELDS = ", ".join(f"{name}: {CURATED_SCHEMA[name].dataType.simpleString()}" for name in _FACTS)
_PUBLISHED = f"message_id string, landing struct<unknown: boolean, landed: timestamp, facts: struct<{_FIELDS}>>, _batch bigint"


def deliveries(raw: DataFrame) -> DataFrame:
    """``message_id`` and ``landing`` of raw rows: when each came, unknown times last, and its facts, null if it cannot be loaded."""
    typed = U.curate_records(raw, keep=["message_id", "ingest_time"])
    facts = F.when(U.is_loadable(), F.struct(*_FACTS))
    time = F.col("ingest_time")
    return typed.select("message_id", F.struct(time.isNull().alias("unknown"), time.alias("landed"), facts.alias("facts")).alias("landing"))


def _earliest(changes: DataFrame) -> DataFrame:
    return changes.groupBy("message_id").agg(F.min("landing").alias("landing"), F.max("_batch").alias("_batch"))


def publish(spark: SparkSession, out: str) -> None:
    """Make all that has come so far visible to readers, in one step."""
    P.fold_changes(spark, out, _earliest)


def _newest_day(landings: DataFrame) -> dt.date | None:
    return landings.where("landing.facts is not null").agg(F.max(F.to_date("landing.landed"))).first()[0]


def publishing_sink(landings: DataFrame, out: str) -> StreamingQuery:
    """Store a stream of ``deliveries`` under ``out`` and publish whenever the first records of a new landing day have come.

    What is published then holds all that arrived of the days before. A micro-batch that is repeated after a
    stop replaces its own rows, or finds them published already.
    """
    spark = landings.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= P.folded_up_to(spark, out):
            return
        path = f"{out}/changes/_batch={batch_id}"
        batch.groupBy("message_id").agg(F.min("landing").alias("landing")).write.mode("overwrite").parquet(path)
        newest, published = _newest_day(spark.read.parquet(path)), _newest_day(published_landings(spark, out))
        if newest is not None and (published is None or newest > published):
            publish(spark, out)

    return landings.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()


def published_landings(spark: SparkSession, out: str) -> DataFrame:
    """The first landing of each message, as last published; none before that."""
    up_to = P.folded_up_to(spark, out)
    return spark.createDataFrame([], _PUBLISHED) if up_to < 0 else spark.read.parquet(f"{out}/snapshots/up_to={up_to}")


def published_versions(spark: SparkSession, out: str) -> DataFrame:
    """Every count a figure had, with the first version that has it and the first later one that does not.

    ``valid_to`` is null for counts that still hold.
    """
    days = Window.partitionBy(*FIGURE).orderBy("landed")
    records = published_landings(spark, out).where("landing.facts is not null").select("landing.facts.*", F.to_date("landing.landed").alias("landed"))
    changes = B.breakdown_pairs(records, keep=["landed"]).groupBy(*FIGURE, "landed").agg(F.count(F.lit(1)).alias("change"))
    return changes.select(*FIGURE, F.sum("change").over(days).alias("count"), F.col("landed").alias("valid_from"), F.lead("landed").over(days).alias("valid_to"))


def version(versions: DataFrame, day: str) -> DataFrame:
    """The breakdown as published for landing day ``day``, from ``published_versions``."""
    at = F.lit(day).cast("date")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*B.BREAKDOWN_COLUMNS)
