"""Record layout shared by every stage: bus envelope, raw landing text and curated history.

One ordered field list yields both the raw (all text) and the curated (typed) schema, so the
two can never drift apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 46 record fields, in table order, with their curated types.
FIELDS: list[tuple[str, str]] = [
    ("ID", "string"),
    ("Source", "string"),
    ("Severity", "bigint"),
    ("Start_Time", "timestamp"),
    ("End_Time", "timestamp"),
    ("Start_Lat", "decimal"),
    ("Start_Lng", "decimal"),
    ("End_Lat", "decimal"),
    ("End_Lng", "decimal"),
    ("Distance_mi", "decimal"),
    ("Description", "string"),
    ("Street", "string"),
    ("City", "string"),
    ("County", "string"),
    ("State", "string"),
    ("Zipcode", "string"),
    ("Country", "string"),
    ("Timezone", "string"),
    ("Airport_Code", "string"),
    ("Weather_Timestamp", "timestamp"),
    ("Temperature_F", "decimal"),
    ("Wind_Chill_F", "decimal"),
    ("Humidity_percent", "decimal"),
    ("Pressure_in", "decimal"),
    ("Visibility_mi", "decimal"),
    ("Wind_Direction", "string"),
    ("Wind_Speed_mph", "decimal"),
    ("Precipitation_in", "decimal"),
    ("Weather_Condition", "string"),
    ("Amenity", "boolean"),
    ("Bump", "boolean"),
    ("Crossing", "boolean"),
    ("Give_Way", "boolean"),
    ("Junction", "boolean"),
    ("No_Exit", "boolean"),
    ("Railway", "boolean"),
    ("Roundabout", "boolean"),
    ("Station", "boolean"),
    ("Stop", "boolean"),
    ("Traffic_Calming", "boolean"),
    ("Traffic_Signal", "boolean"),
    ("Turning_Loop", "boolean"),
    ("Sunrise_Sunset", "string"),
    ("Civil_Twilight", "string"),
    ("Nautical_Twilight", "string"),
    ("Astronomical_Twilight", "string"),
]

FIELD_NAMES: list[str] = [name for name, _ in FIELDS]
FIELD_KINDS: dict[str, str] = dict(FIELDS)

DECIMAL = T.DecimalType(38, 9)

_SPARK_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "timestamp": T.TimestampType(),
    "decimal": DECIMAL,
    "boolean": T.BooleanType(),
}

# Keys every per-day, per-place aggregate groups by.
GRAIN: list[str] = ["Date", "County", "State", "Country"]

# The thirteen road-feature flags, in table order.
FLAGS: list[str] = [name for name, kind in FIELDS if kind == "boolean"]

# The four daylight fields, in table order.
DAYLIGHT: list[str] = ["Sunrise_Sunset", "Civil_Twilight", "Nautical_Twilight", "Astronomical_Twilight"]

NUMERIC_FIELDS: list[str] = [name for name, kind in FIELDS if kind == "decimal"]
TIME_FIELDS: list[str] = [name for name, kind in FIELDS if kind == "timestamp"]
TEXT_FIELDS: list[str] = [name for name, kind in FIELDS if kind == "string"]

CURATED_SCHEMA = T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k in FIELDS])
RAW_FIELDS_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in FIELD_NAMES])
RAW_SCHEMA = T.StructType(
    RAW_FIELDS_SCHEMA.fields
    + [T.StructField("message_id", T.StringType(), True), T.StructField("ingest_time", T.TimestampType(), True)]
)

ATTRIBUTES_TYPE = T.StructType(
    [
        T.StructField("origin", T.StringType(), True),
        T.StructField("schema_version", T.StringType(), True),
        T.StructField("trace", T.StringType(), True),
    ]
)

# A bus message as delivered: id and publish time from the delivery context, base64 payload,
# optional attributes and message type.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
        T.StructField("data", T.StringType(), True),
        T.StructField("attributes", ATTRIBUTES_TYPE, True),
        T.StructField("type", T.StringType(), True),
    ]
)

# Message type stamped on every published record.
RECORD_TYPE = "accident.record.v1"

# Names of the tables the batch job and the scheduled steps share.
HISTORY_TABLE = "accident_history"
RAW_TABLE = "raw_landing"
BUS_TABLE = "bus_messages"
