"""The whole chain, night after night, on tables that last.

One run takes the messages published on one date. Everything it adds lies in folders named after
its date, and its record is written last. Readers see finished runs only, so a run that was cut off
leaves no trace in the tables: done again, it replaces its own folders. A finished run is not repeated.

Under the target folder, each with one ``run_date=...`` folder a run:

``landed``     decoded messages, filed by ``outcome`` (accepted, or rejected with a reason)
``typed``      accepted records with typed fields, filed by ``outcome`` (curated, or quarantined with the failing columns) and ``Date``
``counts``     all counts so far that the reporting tables need
``published``  the ten reporting tables and the weather breakdown after this run
``runs``       what the run loaded, per ``Date``

A night reads its own messages and the counts of the last run, never the curated history.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.operators import aggregates as A
from roadlake.operators import breakdown as B
from roadlake.operators import curate as U
from roadlake.operators import messages as M
from roadlake.plans.jobs import BREAKDOWN_SOURCES
from roadlake.schema import BUS_TABLE, FIELD_NAMES
from roadlake.session import configure, run_dir
from roadlake.sources.tables import read_table, table_exists, table_replace

BREAKDOWN_TABLE = "weather_breakdown"
RUN_COLUMNS = ["run_date", "Date", "loaded", "rejected", "day_total"]
_RUN_SCHEMA = "Date date, loaded bigint, rejected bigint, day_total bigint, step bigint, run_date date"


def finished_runs(spark: SparkSession, target: str) -> DataFrame:
    """What each finished run loaded and rejected per ``Date``; ``step`` numbers the runs."""
    path = f"{target}/runs"
    return spark.read.schema(_RUN_SCHEMA).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], _RUN_SCHEMA)


def _run_dates(runs: DataFrame) -> list[dt.date]:
    """Dates of the finished runs, the last one last."""
    return [r.run_date for r in runs.groupBy("run_date").agg(F.max("step").alias("step")).orderBy("step").collect()]


def curated_rows(spark: SparkSession, target: str) -> DataFrame:
    """The curated table: typed records of all finished runs, with their ``Date`` and ``run_date``."""
    rows = spark.read.parquet(f"{target}/typed").where("outcome = 'curated'")
    done = F.col("run_date").isin(_run_dates(finished_runs(spark, target)))
    return rows.where(done).select(*FIELD_NAMES, F.col("Date").cast("date").alias("Date"), "run_date")


def published(spark: SparkSession, target: str, name: str, run_date: dt.date | None = None) -> DataFrame:
    """A reporting table, or the weather breakdown, as the last finished run left it, or the run of ``run_date``."""
    return spark.read.parquet(f"{target}/published/run_date={run_date or _run_dates(finished_runs(spark, target))[-1]}/{name}")


def _publish(spark: SparkSession, own: DataFrame, target: str, run_date: dt.date, last: dt.date | None) -> None:
    """Adds the counts of ``own`` rows to those of the ``last`` run and writes the reporting tables from them."""
    counts, ids = A.all_table_counts(own)
    if last is not None:
        counts = counts.unionByName(spark.read.parquet(f"{target}/counts/run_date={last}"))
    keys = [c for c in counts.columns if c != "count"]
    path = table_replace(counts.groupBy(*keys).agg(F.sum("count").alias("count")), f"{target}/counts/run_date={run_date}")
    counts = spark.read.parquet(path)
    tables = {name: A.table_from_counts(counts, ids, name) for name in A.AGGREGATE_TABLES}
    tables[BREAKDOWN_TABLE] = B.stack_breakdown(*[tables[BREAKDOWN_SOURCES[name]] for name in B.BREAKDOWN_NAMES])
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(lambda name: table_replace(tables[name], f"{target}/published/run_date={run_date}/{name}"), tables))


def run_night(envelopes: DataFrame, target: str, run_date: dt.date) -> bool:
    """Load the messages published on ``run_date`` (UTC), each ``message_id`` once; false if that was done before."""
    spark = envelopes.sparkSession
    runs = finished_runs(spark, target)
    done = _run_dates(runs)
    if run_date in done:
        return False
    start = F.lit(dt.datetime.combine(run_date, dt.time()).isoformat(" ")).cast("timestamp")
    night = envelopes.where((F.col("publish_time") >= start) & (F.col("publish_time") < start + F.expr("interval 1 day")))
    folder = lambda table: f"{target}/{table}/run_date={run_date}"

    landed = M.landing_rows(night.dropDuplicates(["message_id"])).drop("Date")
    landed.write.mode("overwrite").partitionBy("outcome").parquet(folder("landed"))
    landed = spark.read.parquet(folder("landed"))

    typed = U.curate_records(landed.where("outcome = 'accepted'"), keep=["message_id"])
    typed = typed.withColumn("outcome", F.when(U.is_loadable(), "curated").otherwise("quarantined"))
    typed.hint("rebalance", "outcome", "Date").write.mode("overwrite").partitionBy("outcome", "Date").parquet(folder("typed"))
    typed = spark.read.schema(typed.schema).parquet(folder("typed"))

    _publish(spark, typed.where("outcome = 'curated'"), target, run_date, done[-1] if done else None)

    outcomes = typed.select("Date", "outcome").unionByName(landed.where("outcome = 'rejected'").select(F.lit(None).cast("date").alias("Date"), "outcome"))
    loaded = F.count_if(F.col("outcome") == "curated")
    own = outcomes.groupBy("Date").agg(loaded.alias("loaded"), (F.count(F.lit(1)) - loaded).alias("rejected"))
    before = runs.groupBy("Date").agg(F.sum("loaded").alias("before"))
    record = own.join(before, "Date", "left").select(
        "Date", "loaded", "rejected", (F.col("loaded") + F.coalesce("before", F.lit(0))).alias("day_total"), F.lit(len(done)).cast("long").alias("step")
    )
    record.coalesce(1).write.mode("overwrite").parquet(folder("runs"))  # one file, which appears at once
    return True


def nightly_runs(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run every night of the bus table that has not been run yet; returns what each night did, per ``Date``."""
    configure(spark)
    target = target or run_dir(spark, "nights")
    envelopes = read_table(spark, data_dir, BUS_TABLE)
    nights = envelopes.select(F.to_date("publish_time").alias("night")).where("night is not null").distinct().orderBy("night")
    for row in nights.collect():
        run_night(envelopes, target, row.night)
    return finished_runs(spark, target).select(*RUN_COLUMNS)
