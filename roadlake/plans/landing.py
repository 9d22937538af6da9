"""Reports over the raw landing table and the bus envelopes, one function per report.

Each takes a session and the folder holding the tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions import casts as K
from roadlake.functions import columns as C
from roadlake.operators import curate as U
from roadlake.operators import messages as M
from roadlake.operators.stats import nearest_rank
from roadlake.schema import BUS_TABLE, FIELD_NAMES, HISTORY_TABLE, RAW_TABLE
from roadlake.session import configure
from roadlake.sources.tables import read_table


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, RAW_TABLE)


def bus(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, BUS_TABLE)


def curate_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.curate_types(raw(spark, data_dir))


def cast_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.cast_failure_summary(raw(spark, data_dir))


def quarantine_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.quarantine_by_day(raw(spark, data_dir))


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.text_profile(raw(spark, data_dir), [*FIELD_NAMES, "message_id", "ingest_time"])


def raw_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.first_landings(raw(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: raw landings, distinct messages, loadable and rejected ones, late arrivals."""
    per_message = U.message_landings(raw(spark, data_dir))
    typed = U.curate_records(per_message, prefix="r.", keep=["message_id", "first_ingest", "landings"])
    loadable = F.size("reject_columns") == 0
    return typed.groupBy("Date").agg(
        F.sum("landings").alias("landed"),
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(loadable, 1)).alias("loadable"),
        F.count(F.when(~loadable, 1)).alias("rejected"),
        F.count(F.when(F.to_date("first_ingest") > F.col("Date"), 1)).alias("late"),
    )


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: messages, late arrivals and nearest-rank lag percentiles in minutes."""
    first = U.first_landings(raw(spark, data_dir))
    lagged = first.select(
        K.parsed_start_time(F.col("Start_Time")).alias("start"), "ingest_time"
    ).where(F.col("start").isNotNull())
    lagged = lagged.select(
        C.event_date("start").alias("Date"),
        "ingest_time",
        C.minutes_between("ingest_time", "start").alias("lag"),
    )
    counts = lagged.groupBy("Date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.to_date("ingest_time") > F.col("Date"), 1)).alias("late_records"),
        F.max("lag").alias("max_lag_minutes"),
    )
    pct = nearest_rank(lagged, ["Date"], "lag", {"p50_lag_minutes": 0.5, "p95_lag_minutes": 0.95})
    return counts.join(pct, ["Date"], "left").select(
        "Date", "records", "late_records", "p50_lag_minutes", "p95_lag_minutes", "max_lag_minutes"
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.decode_messages(bus(spark, data_dir))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.reject_summary(bus(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.redelivery_report(bus(spark, data_dir))


def stringify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return U.stringify_records(read_table(spark, data_dir, HISTORY_TABLE))


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return M.publish_messages(read_table(spark, data_dir, HISTORY_TABLE))
