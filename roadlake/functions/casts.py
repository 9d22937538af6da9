"""Strict text-to-type casts of the curation step, and the reverse rendering to raw text.

Spark's own casts are lenient in ways that would let bad records through: it accepts ``yes``
and ``1`` as booleans, ``2024`` or ``12:00:00`` (today at noon) as timestamps. Each cast here
first checks the text against the exact accepted shape, then casts with a ``try_`` function,
so a bad value becomes NULL plus a failure flag instead of an error that stops the whole load.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlake.schema import FIELD_KINDS, FIELD_NAMES

# Accepted text shapes, after trimming surrounding white space.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
BOOLEAN_PATTERN = r"^(?i)(true|false)$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Text an older ingest wrote for a missing value.
LEGACY_MISSING = "None"


def stripped(raw: Column) -> Column:
    """Raw text without surrounding white space of any kind (``trim`` removes blanks only)."""
    return F.regexp_replace(raw, r"^\s+|\s+$", "")


def missing_text(raw: Column) -> Column:
    """True where text of a typed field stands for a missing value: NULL or the legacy 'None' marker, padded or not."""
    return raw.isNull() | (stripped(raw) == F.lit(LEGACY_MISSING))


def cast_text(raw: Column, kind: str) -> tuple[Column, Column]:
    """Casts raw text to ``kind``; returns (value, failed).

    ``failed`` is true when the text is present but not of the accepted shape or out of range;
    a missing value gives (NULL, false).
    """
    if kind == "string":  # white space is part of the text here, so only the bare marker is missing
        return F.nullif(raw, F.lit(LEGACY_MISSING)), F.lit(False)
    t = stripped(raw)
    if kind == "bigint":
        value = F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))
    elif kind == "decimal":
        value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(38,9)"))
    elif kind == "timestamp":
        value = F.when(
            t.rlike(TIMESTAMP_PATTERN),
            F.try_to_timestamp(F.regexp_replace(t, "T", " "), F.lit(TIMESTAMP_FORMAT)),
        )
    elif kind == "boolean":
        value = F.when(t.rlike(BOOLEAN_PATTERN), F.lower(t) == F.lit("true"))
    else:
        raise ValueError(f"unknown field kind {kind}")
    present = ~missing_text(raw)
    value = F.when(present, value)
    failed = present & value.isNull()
    return value, failed


def curated_columns(prefix: str = "") -> tuple[list[Column], Column]:
    """Typed columns for the 46 raw text fields, and the array of failing field names.

    ``prefix`` addresses the raw fields inside a struct (e.g. ``"r."``). The failure array lists
    field names in field order and is empty when every field cast.
    """
    values, failures = [], []
    for name in FIELD_NAMES:
        value, failed = cast_text(F.col(f"{prefix}{name}"), FIELD_KINDS[name])
        values.append(value.alias(name))
        failures.append(F.when(failed, F.lit(name)))
    reject_columns = F.filter(F.array(*failures), lambda x: x.isNotNull())
    return values, reject_columns


def parsed_start_time(raw: Column) -> Column:
    """Start_Time parsed by the curation rules; NULL when missing or invalid."""
    return cast_text(raw, "timestamp")[0]


def render_text(c: Column, kind: str) -> Column:
    """Typed value rendered as the raw table writes it; NULL stays NULL.

    Strings unchanged, integers as digits, flags 'True'/'False', decimals in plain notation
    without trailing zeros,
    times as 'yyyy-MM-dd HH:mm:ss' with a six-digit fraction only when it is non-zero.
    """
    if kind == "string":
        return c
    if kind == "bigint":
        return c.cast("string")
    if kind == "decimal":
        return plain_decimal(c)
    if kind == "boolean":
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    if kind == "timestamp":
        whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        fraction = F.date_format(c, "SSSSSS")
        return F.when(c.isNull(), F.lit(None).cast("string")).when(
            fraction == F.lit("000000"), whole
        ).otherwise(F.concat(whole, F.lit("."), fraction))
    raise ValueError(f"unknown field kind {kind}")


def plain_decimal(c: Column, scale: int = 9) -> Column:
    """A decimal as plain text without trailing zeros: 29.920000000 -> '29.92', 0 -> '0'.

    Casting a decimal to text switches to scientific notation below 1e-6 (0 gives '0E-9'), so
    those values are rebuilt from their unscaled digits; at most three digits remain there.
    """
    tiny = F.abs(c) < F.lit(Decimal("0.000001"))
    digits = F.lpad((F.abs(c) * F.lit(10**scale)).cast("bigint").cast("string"), scale, "0")
    tiny_text = F.concat(F.when(c < 0, F.lit("-")).otherwise(F.lit("")), F.lit("0."), digits)
    text = F.when(tiny, tiny_text).otherwise(c.cast("string"))
    trimmed = F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", "")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c == 0, F.lit("0")).otherwise(trimmed)


def stringify_columns() -> list[Column]:
    """The 46 fields rendered as raw text, under their own names."""
    return [render_text(F.col(n), FIELD_KINDS[n]).alias(n) for n in FIELD_NAMES]
