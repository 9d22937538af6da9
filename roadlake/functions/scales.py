"""Range scales: label a measurement by the band it falls in.

Bands are closed on the right, ``lo < v <= hi``. The first band also takes its lower edge unless
the scale says otherwise. Values are compared after unit conversion and are never rounded.
Each scale is data; ``range_label`` turns it into one CASE expression of plain comparisons
(``width_bucket``, ``floor`` and ``Bucketizer`` are all left-closed, so none of them fits).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlake.functions import columns as C


@dataclass(frozen=True)
class Scale:
    """Band edges and labels of one measurement scale.

    ``edges`` has one more entry than ``labels``. ``below`` labels values under the first edge,
    ``above`` values over the last, ``missing`` NULL values; any of them may be None for a NULL
    label. With ``first_closed`` False the lowest edge itself goes to ``below``.
    """

    name: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]
    below: str | None
    above: str | None
    missing: str | None
    first_closed: bool = True

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError(f"scale {self.name}: {len(self.edges)} edges for {len(self.labels)} labels")

    def with_labels(self, below: str | None = ..., above: str | None = ..., missing: str | None = ...) -> Scale:
        """A copy with other out-of-range or NULL labels (e.g. to stop NULLs inflating a top band)."""
        return Scale(
            self.name,
            self.edges,
            self.labels,
            self.below if below is ... else below,
            self.above if above is ... else above,
            self.missing if missing is ... else missing,
            self.first_closed,
        )


# Precipitation in centimetres: 0.25 cm bands from 0 to 5; out of range and missing share the top label.
PRECIPITATION = Scale(
    "precipitation",
    (0, 0.25, 0.5, 0.75, 1.0, 1.25, 1.5, 1.75, 2.0, 2.25, 2.5, 2.75, 3.0, 3.25, 3.5, 3.75, 4.0, 4.25, 4.5, 4.75, 5.0),
    (
        "0-0.25 cm", "0.25-0.5 cm", "0.5-0.75 cm", "0.75-1.0 cm", "1.0-1.25 cm",
        "1.25-1.5 cm", "1.5-1.75 cm", "1.75-2.0 cm", "2.0-2.25 cm", "2.25-2.5 cm",
        "2.5-2.75 cm", "2.75-3.0 cm", "3.0-3.25 cm", "3.25-3.5 cm", "3.5-3.75 cm",
        "3.75-4.0 cm", "4.0-4.25 cm", "4.25-4.5 cm", "4.5-4.75 cm", "4.75-5.0 cm",
    ),
    below=">5.0 cm",
    above=">5.0 cm",
    missing=">5.0 cm",
)

# Relative humidity in percent: ten-percent bands; anything else is 'Unknown'.
HUMIDITY = Scale(
    "humidity",
    (0, 10, 20, 30, 40, 50, 60, 70, 80, 90, 100),
    ("0-10 %", "10-20 %", "20-30 %", "30-40 %", "40-50 %", "50-60 %", "60-70 %", "70-80 %", "80-90 %", "90-100 %"),
    below="Unknown",
    above="Unknown",
    missing="Unknown",
)

# Humidity telling missing readings ('NaN') apart from out-of-range ones (NULL label).
HUMIDITY_NAN = Scale(
    "humidity_nan",
    HUMIDITY.edges,
    HUMIDITY.labels,
    below=None,
    above=None,
    missing="NaN",
)

# Wind speed in miles per hour: one-mph bands; out of range and missing share '10+ mph'.
WIND_MPH = Scale(
    "wind_mph",
    (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10),
    ("0-1 mph", "1-2 mph", "2-3 mph", "3-4 mph", "4-5 mph", "5-6 mph", "6-7 mph", "7-8 mph", "8-9 mph", "9-10 mph"),
    below="10+ mph",
    above="10+ mph",
    missing="10+ mph",
)

# Wind speed in kilometres per hour: five-km/h bands; missing readings are 'NaN'.
WIND_KMPH = Scale(
    "wind_kmph",
    (0, 5, 10, 15, 20, 25, 30),
    ("0-5 kmph", "5-10 kmph", "10-15 kmph", "15-20 kmph", "20-25 kmph", "25-30 kmph"),
    below="+30 kmph",
    above="+30 kmph",
    missing="NaN",
)

# Temperature in Celsius: five-degree bands from -20 to 45, minus signs printed as '(-)';
# -20 and below is '>(-)20 C', above 45 and missing are '+45 C'.
TEMPERATURE = Scale(
    "temperature",
    (-20, -15, -10, -5, 0, 5, 10, 15, 20, 25, 30, 35, 40, 45),
    (
        "(-)20-(-)15 C", "(-)15-(-)10 C", "(-)10-(-)5 C", "(-)5-0 C", "0-5 C", "5-10 C",
        "10-15 C", "15-20 C", "20-25 C", "25-30 C", "30-35 C", "35-40 C", "40-45 C",
    ),
    below=">(-)20 C",
    above="+45 C",
    missing="+45 C",
    first_closed=False,
)

# Visibility in kilometres: one-km bands; out of range is '+10 km', missing is 'NaN'.
VISIBILITY = Scale(
    "visibility",
    (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10),
    ("0-1 km", "1-2 km", "2-3 km", "3-4 km", "4-5 km", "5-6 km", "6-7 km", "7-8 km", "8-9 km", "9-10 km"),
    below="+10 km",
    above="+10 km",
    missing="NaN",
)

SCALES: dict[str, Scale] = {
    s.name: s for s in (PRECIPITATION, HUMIDITY, HUMIDITY_NAN, WIND_MPH, WIND_KMPH, TEMPERATURE, VISIBILITY)
}


def _lit(label: str | None) -> Column:
    return F.lit(label).cast("string")


def range_label(value: Column, scale: Scale) -> Column:
    """Label of the band holding ``value`` (already in the scale's unit), as one CASE expression."""
    v = value.cast("double")
    edges = [float(e) for e in scale.edges]
    expr = F.when(v.isNull(), _lit(scale.missing))
    if scale.first_closed:
        expr = expr.when((v >= edges[0]) & (v <= edges[1]), _lit(scale.labels[0]))
    else:
        expr = expr.when(v <= edges[0], _lit(scale.below)).when(v <= edges[1], _lit(scale.labels[0]))
    for lo, hi, label in zip(edges[1:-1], edges[2:], scale.labels[1:]):
        expr = expr.when((v > lo) & (v <= hi), _lit(label))
    expr = expr.when(v > edges[-1], _lit(scale.above))
    return expr.otherwise(_lit(scale.below))


# Each labelled measure: default input column, unit conversion, scale and label column name.
def precipitation_label(c: str = "Precipitation_in", scale: Scale = PRECIPITATION) -> Column:
    return range_label(C.inches_to_cm(c), scale)


def humidity_label(c: str = "Humidity_percent", scale: Scale = HUMIDITY) -> Column:
    return range_label(F.col(c), scale)


def humidity_nan_label(c: str = "Humidity_percent", scale: Scale = HUMIDITY_NAN) -> Column:
    return range_label(F.col(c), scale)


def wind_mph_label(c: str = "Wind_Speed_mph", scale: Scale = WIND_MPH) -> Column:
    return range_label(F.col(c), scale)


def wind_kmph_label(c: str = "Wind_Speed_mph", scale: Scale = WIND_KMPH) -> Column:
    return range_label(C.mph_to_kmph(c), scale)


def temperature_label(c: str = "Temperature_F", scale: Scale = TEMPERATURE) -> Column:
    return range_label(C.fahrenheit_to_celsius(c), scale)


def visibility_label(c: str = "Visibility_mi", scale: Scale = VISIBILITY) -> Column:
    return range_label(C.miles_to_km(c), scale)
