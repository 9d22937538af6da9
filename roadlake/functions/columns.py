"""Per-incident derived values: event date and hour, printable address and metric units.

All are built-in Column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factors. Miles to kilometres uses 1.60934 (not 1.609344) so that band edges fall
# exactly where the published aggregates put them.
MILES_TO_KM = 1.60934
INCHES_TO_CM = 2.54
FAHRENHEIT_OFFSET = 32.0
FAHRENHEIT_PER_CELSIUS = 1.8


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(c: str | Column = "Start_Time") -> Column:
    """Calendar date of a timestamp as written (the session runs in UTC)."""
    return F.to_date(_col(c))


def event_hour(c: str | Column = "Start_Time") -> Column:
    """Hour of day, 0 to 23, of a timestamp as written."""
    return F.hour(_col(c))


def address(*parts: str) -> Column:
    """Joins the place fields with ', ', skipping NULL parts; '' when all are NULL."""
    names = parts or ("City", "County", "State", "Country")
    return F.concat_ws(", ", *[F.col(p) for p in names])


def miles_to_km(c: str | Column) -> Column:
    return _col(c).cast("double") * F.lit(MILES_TO_KM)


def mph_to_kmph(c: str | Column) -> Column:
    return _col(c).cast("double") * F.lit(MILES_TO_KM)


def fahrenheit_to_celsius(c: str | Column) -> Column:
    return (_col(c).cast("double") - F.lit(FAHRENHEIT_OFFSET)) / F.lit(FAHRENHEIT_PER_CELSIUS)


def inches_to_cm(c: str | Column) -> Column:
    return _col(c).cast("double") * F.lit(INCHES_TO_CM)


def month_start(c: str | Column = "Start_Time") -> Column:
    """First day of the month of a timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def weekday(c: str | Column = "Start_Time") -> Column:
    """ISO day of week: 1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(_col(c)) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def is_severe(c: str | Column = "Severity") -> Column:
    """Severity 3 or higher marks a severe incident."""
    return _col(c) >= F.lit(3)


def is_three_or_four(c: str | Column = "Severity") -> Column:
    """Severe on the regular scale of 1 to 4; raw data may hold values beyond it."""
    return _col(c).isin(3, 4)


def minutes_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in minutes, as double, with microsecond precision."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return micros.cast("double") / F.lit(60_000_000.0)


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius_km: float = 6371.0) -> Column:
    """Haversine distance between two points given in degrees, on a sphere of ``radius_km``."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dlat = p2 - p1
    dlng = F.radians(lng2.cast("double")) - F.radians(lng1.cast("double"))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))
