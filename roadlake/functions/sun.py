"""The sun's height above the horizon, as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2000-01-01 12:00 UTC, from which the sun's elements below are counted in days.
_EPOCH_SECONDS = 946_728_000


def sun_height(moment: Column, lat: Column, lng: Column) -> Column:
    """Degrees of the sun's centre above the horizon, without refraction, at a UTC ``moment``.

    Uses the sun's mean longitude and anomaly with two terms for the ellipse of the earth's orbit, which is
    right to some 0.01 degrees between 1950 and 2050.
    """
    days = (F.unix_micros(moment) / 1e6 - _EPOCH_SECONDS) / 86_400.0
    anomaly = F.radians(357.528 + 0.9856003 * days)
    longitude = F.radians(280.460 + 0.9856474 * days + 1.915 * F.sin(anomaly) + 0.020 * F.sin(2 * anomaly))
    tilt = F.radians(23.439 - 0.0000004 * days)
    ascension = F.atan2(F.cos(tilt) * F.sin(longitude), F.cos(longitude))
    declination = F.asin(F.sin(tilt) * F.sin(longitude))
    sidereal = F.radians(280.46061837 + 360.98564736629 * days + lng.cast("double"))
    north = F.radians(lat.cast("double"))
    height = F.sin(north) * F.sin(declination) + F.cos(north) * F.cos(declination) * F.cos(sidereal - ascension)
    return F.degrees(F.asin(F.when(F.abs(height) > 1, F.signum(height)).otherwise(height)))  # rounding may pass 1
