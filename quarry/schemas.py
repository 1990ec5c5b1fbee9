"""Declared schemas of the raw inputs and load targets.

Raw inputs are read with these schemas rather than inferred ones, so a job
never scans data to guess types and a malformed file cannot change a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Incident reports as the open-data export delivers them: every column but the
# record id is text; the report time is parsed later.
INCIDENT_COLUMNS = [
    "incident_id",
    "case_number",
    "date",
    "block",
    "iucr",
    "primary_type",
    "description",
    "location_description",
    "arrest",
    "domestic",
    "beat",
    "district",
    "latitude",
    "longitude",
    "updated_on",
]

INCIDENT_SCHEMA = T.StructType(
    [T.StructField("incident_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in INCIDENT_COLUMNS[1:]]
)

# Police station list, all text; ``district`` is unpadded.
STATION_COLUMNS = [
    "district",
    "district_name",
    "address",
    "city",
    "state",
    "zip",
    "website",
    "phone",
    "fax",
    "tty",
    "x_coordinate",
    "y_coordinate",
    "latitude",
    "longitude",
    "location",
]
STATION_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in STATION_COLUMNS])

# One row per call of the current-weather API.
WEATHER_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("city_query", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The current-weather document.
# Texts and measures are read as variants: they keep the kind of the JSON value, so
# a number where a text belongs (or a quoted number) can be told from the real thing.
WEATHER_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField(
            "coord",
            T.StructType([T.StructField("lon", T.VariantType()), T.StructField("lat", T.VariantType())]),
        ),
        T.StructField(
            "weather",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("main", T.StringType()),
                        T.StructField("description", T.VariantType()),
                        T.StructField("icon", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("base", T.StringType()),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.VariantType()),
                    T.StructField("feels_like", T.VariantType()),
                    T.StructField("temp_min", T.VariantType()),
                    T.StructField("temp_max", T.VariantType()),
                    T.StructField("pressure", T.VariantType()),
                    T.StructField("humidity", T.VariantType()),
                ]
            ),
        ),
        T.StructField("visibility", T.LongType()),
        T.StructField(
            "wind",
            T.StructType(
                [
                    T.StructField("speed", T.VariantType()),
                    T.StructField("deg", T.LongType()),
                    T.StructField("gust", T.VariantType()),
                ]
            ),
        ),
        T.StructField("clouds", T.StructType([T.StructField("all", T.LongType())])),
        T.StructField("dt", T.LongType()),
        T.StructField(
            "sys",
            T.StructType(
                [
                    T.StructField("type", T.LongType()),
                    T.StructField("id", T.LongType()),
                    T.StructField("country", T.VariantType()),
                    T.StructField("sunrise", T.LongType()),
                    T.StructField("sunset", T.LongType()),
                ]
            ),
        ),
        T.StructField("timezone", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.VariantType()),
        T.StructField("cod", T.LongType()),
    ]
)

# The weather load target, in table order.  REAL columns are 32-bit floats.
WEATHER_TARGET_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("todays_date", T.DateType()),
        T.StructField("humidity", T.FloatType()),
        T.StructField("pressure", T.FloatType()),
        T.StructField("min_temp", T.FloatType()),
        T.StructField("max_temp", T.FloatType()),
        T.StructField("temp", T.FloatType()),
        T.StructField("weather", T.StringType()),
    ]
)
WEATHER_TARGET_COLUMNS = [f.name for f in WEATHER_TARGET_SCHEMA.fields]

# Passenger list, as inferred from the CSV the segment job watches for.
PASSENGER_SCHEMA = T.StructType(
    [
        T.StructField("passenger_id", T.LongType()),
        T.StructField("survived", T.IntegerType()),
        T.StructField("pclass", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("sib_sp", T.IntegerType()),
        T.StructField("parch", T.IntegerType()),
        T.StructField("ticket", T.StringType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("cabin", T.StringType()),
        T.StructField("embarked", T.StringType()),
    ]
)

# Lines of text files with their origin.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)
