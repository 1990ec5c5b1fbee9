"""Police station lookups.

The station list is a small, fixed dimension.  Lookups by key are plain
filters; the padded key is what incident districts join on.  The text-line
job reproduces a quote-blind, line-based read of the station CSV, which
splits the one record whose address holds a line break and cuts the quoted
location at its comma.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.strings import pad_key, split_fields
from quarry.operators.filters import drop_header_lines, filter_at_least, filter_in
from quarry.schemas import STATION_COLUMNS, STATION_SCHEMA
from quarry.sources.files import read_table, scan_csv, snake_case_columns

# Fields kept by the line-based lookup: key, name, address and zip.
TEXT_FIELD_POSITIONS = {"district": 0, "district_name": 1, "address": 2, "zip": 5}


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "police_stations", STATION_SCHEMA)


def stations_from_csv(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """The station list from its CSV file (upper-case headers, quoted fields with line breaks).

    Read with ``multiLine`` so a quoted address ending in a line break stays
    one record; the file is small and fixed, so reading it in one task is fine.
    """
    return snake_case_columns(scan_csv(spark, path, multi_line=True, null_value=null_value)).select(*STATION_COLUMNS)


def padded_keys(stations: DataFrame, width: int = 3) -> DataFrame:
    return stations.select("district", "district_name", pad_key("district", width).alias("format_district"))


def key_name_address_zip(stations: DataFrame) -> DataFrame:
    return stations.select("district", "district_name", "address", "zip")


def station_csv_lines(stations: DataFrame) -> DataFrame:
    """Render stations as the lines of their CSV file, header line included.

    Fields holding a comma, quote or line break are quoted; a quoted line
    break starts a new line, exactly as in the file.  One row per line with
    ``record`` (the station key it came from, NULL for the header) and
    ``part`` (line number within the record, from 0).
    """
    text = F.to_csv(
        F.struct(*[F.col(c) for c in STATION_COLUMNS]),
        {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "emptyValue": ""},
    )
    records = stations.select(F.col("district").alias("record"), text.alias("text"))
    header = records.sparkSession.createDataFrame([(None, station_csv_header())], "record string, text string")
    return header.unionByName(records).select(
        "record", F.posexplode(F.split(F.col("text"), "\n")).alias("part", "value")
    )


def station_csv_header() -> str:
    return ",".join(name.upper().replace("_", " ") for name in STATION_COLUMNS)


def project_text_fields(lines: DataFrame, header: str, positions: dict[str, int] = TEXT_FIELD_POSITIONS) -> DataFrame:
    """Drop header lines, split every line on ``,`` ignoring quotes, keep fields by position.

    Missing fields are NULL rather than an error.
    """
    body = drop_header_lines(lines, header)
    parts = split_fields("value")
    return body.select(
        *[c for c in ("record", "part") if c in lines.columns],
        *[F.get(parts, i).alias(name) for name, i in positions.items()],
    )


# ---------------------------------------------------------------- jobs


def station_padded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return padded_keys(read_stations(spark, data_dir))


def stations_from_key_seven(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose key sorts at or after ``'7'`` as text (so ``'Headquarters'`` too)."""
    return key_name_address_zip(filter_at_least(read_stations(spark, data_dir), "district", "7"))


def stations_ten_eleven(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations of districts ``'10'`` and ``'11'``, exact text match."""
    return key_name_address_zip(filter_in(read_stations(spark, data_dir), "district", ["10", "11"]))


def incident_station_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, name, address and zip fields as a line-based, quote-blind reader sees them."""
    lines = station_csv_lines(read_stations(spark, data_dir))
    return project_text_fields(lines, station_csv_header())


STATION_PADDED_KEYS_SQL = (
    "SELECT district, district_name, lpad(district, 3, '0') AS format_district FROM police_stations"
)

STATIONS_FROM_KEY_SEVEN_SQL = (
    "SELECT district, district_name, address, zip FROM police_stations WHERE district >= '7'"
)

STATIONS_TEN_ELEVEN_SQL = (
    "SELECT district, district_name, address, zip FROM police_stations WHERE district IN ('10', '11')"
)
