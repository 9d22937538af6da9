"""From raw landing text to the typed, date-partitioned curated table.

A raw row is one landing of one bus message; redeliveries land again under the same
``message_id`` with the same fields. Curation keeps one row per message, casts every field by the
strict rules in ``roadlake.functions.casts`` and records, per message, the names of fields that
failed to cast, so one bad value quarantines one record rather than failing the whole load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions import casts as K
from roadlake.functions import columns as C
from roadlake.operators.stats import column_profile
from roadlake.schema import FIELD_NAMES

def _landing_order():
    """Orders landings by ingest_time, known times first, so a NULL time never hides a row."""
    return F.struct(F.col("ingest_time").isNull(), F.col("ingest_time"))


def first_landings(raw: DataFrame) -> DataFrame:
    """One raw row per message_id: the earliest landing, all fields and ingest_time unchanged.

    ``min_by`` is an ordinary aggregate, so each task keeps one candidate per message before the
    shuffle and a much-redelivered message costs no more than any other.
    """
    row = F.struct(*[F.col(c) for c in FIELD_NAMES])
    first = raw.groupBy("message_id").agg(
        F.min_by(row, _landing_order()).alias("r"),
        F.min("ingest_time").alias("ingest_time"),
    )
    return first.select(*[F.col(f"r.{c}").alias(c) for c in FIELD_NAMES], "message_id", "ingest_time")


def message_landings(raw: DataFrame) -> DataFrame:
    """One row per message_id with its fields, first ingest_time and number of landings."""
    row = F.struct(*[F.col(c) for c in FIELD_NAMES])
    return raw.groupBy("message_id").agg(
        F.min_by(row, _landing_order()).alias("r"),
        F.min("ingest_time").alias("first_ingest"),
        F.count(F.lit(1)).alias("landings"),
    )


def curate_records(raw_fields: DataFrame, prefix: str = "", keep: list[str] | None = None) -> DataFrame:
    """Casts the 46 text fields to the curated types.

    Adds ``Date`` (date of Start_Time, NULL when missing or failed) and ``reject_columns``
    (failing field names in field order, empty when all cast). ``keep`` columns pass through.
    """
    values, rejects = K.curated_columns(prefix)
    out = raw_fields.select(*values, *(keep or []), rejects.alias("reject_columns"))
    return out.withColumn("Date", C.event_date("Start_Time"))


def curate_types(raw: DataFrame) -> DataFrame:
    """One typed row per distinct message_id, with Date, message_id and reject_columns."""
    first = first_landings(raw)
    typed = curate_records(first, keep=["message_id"])
    return typed.select(*FIELD_NAMES, "Date", "message_id", "reject_columns")


def is_loadable() -> Column:
    """Whether every field of a typed record cast and its Start_Time is known."""
    return (F.size("reject_columns") == 0) & F.col("Start_Time").isNotNull()


def split_loadable(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable, quarantined) records."""
    return typed.where(is_loadable()), typed.where(~is_loadable())


def stringify_records(df: DataFrame) -> DataFrame:
    """Typed rows rendered as the raw table's 46 text columns; casting back returns the input."""
    return df.select(*K.stringify_columns())


def cast_failure_summary(raw: DataFrame) -> DataFrame:
    """Per field that fails in at least one message: distinct failing messages and an example.

    The example is the smallest failing raw text (before trimming) in code-point order. One pass:
    each message emits (field, raw text) for its failures, then a single grouped aggregate.
    """
    first = first_landings(raw)
    failures = []
    for name in FIELD_NAMES:
        _, failed = K.cast_text(F.col(name), K.FIELD_KINDS[name])
        failures.append(F.when(failed, F.struct(F.lit(name).alias("field"), F.col(name).alias("raw"))))
    exploded = first.select(
        "message_id", F.explode(F.filter(F.array(*failures), lambda x: x.isNotNull())).alias("f")
    )
    return (
        exploded.groupBy(F.col("f.field").alias("field"))
        .agg(F.count_distinct("message_id").alias("failures"), F.min("f.raw").alias("example"))
    )


def text_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column of text: rows, nulls, legacy 'None' markers, blanks and distinct values.

    Columns are profiled as text (non-text columns are cast), with case and white space
    significant; see ``column_profile`` for how the counts are distributed.
    """
    text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    return column_profile(
        text,
        columns,
        {
            "none_text": lambda c: c == F.lit(K.LEGACY_MISSING),
            "blank": lambda c: c.rlike(r"^\s*$"),
        },
    )


def quarantine_by_day(raw: DataFrame) -> DataFrame:
    """Per event day and field: messages quarantined for that field, and the smallest failing text.

    Shows which fields keep which days' records out of the curated table. ``Date`` is the day of
    Start_Time, NULL when Start_Time itself is missing or fails (those records belong to no day).
    """
    first = first_landings(raw)
    failures = []
    for name in FIELD_NAMES:
        _, failed = K.cast_text(F.col(name), K.FIELD_KINDS[name])
        failures.append(F.when(failed, F.struct(F.lit(name).alias("field"), F.col(name).alias("raw"))))
    day = C.event_date(K.parsed_start_time(F.col("Start_Time")))
    exploded = first.select(
        day.alias("Date"), "message_id", F.explode(F.filter(F.array(*failures), lambda x: x.isNotNull())).alias("f")
    )
    return exploded.groupBy("Date", F.col("f.field").alias("field")).agg(
        F.count_distinct("message_id").alias("records"), F.min("f.raw").alias("example")
    )
