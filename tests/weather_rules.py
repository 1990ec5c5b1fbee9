"""A plain-Python statement of the weather rules, row by row, for checking the Spark jobs.

It reads the responses with DuckDB and applies ``json.loads`` per body, so it
shares no code with the Spark implementation.
"""

from __future__ import annotations

import json
import math
import os
import struct

import duckdb

FIELDS = ["city", "country", "latitude", "longitude", "humidity", "pressure", "min_temp", "max_temp", "temp", "weather"]
MEASURES = {"latitude", "longitude", "humidity", "pressure", "min_temp", "max_temp", "temp"}
PATHS = {
    "city": ("name",),
    "country": ("sys", "country"),
    "latitude": ("coord", "lat"),
    "longitude": ("coord", "lon"),
    "humidity": ("main", "humidity"),
    "pressure": ("main", "pressure"),
    "min_temp": ("main", "temp_min"),
    "max_temp": ("main", "temp_max"),
    "temp": ("main", "temp"),
}


def responses(data_dir: str):
    path = os.path.join(data_dir, "weather_responses.parquet")
    return duckdb.sql(f"SELECT request_id, city_query, run_date, requested_at, status_code, body FROM '{path}'").fetchall()


def _get(doc, path):
    node = doc
    for key in path:
        if not isinstance(node, dict) or key not in node:
            return None
        node = node[key]
    return node


def flatten(body):
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return {f: None for f in FIELDS}
    out = {}
    for name, path in PATHS.items():
        v = _get(doc, path)
        if name in MEASURES:
            out[name] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        else:
            out[name] = v if isinstance(v, str) else None
    arr = doc.get("weather")
    first = arr[0] if isinstance(arr, list) and arr else None
    desc = first.get("description") if isinstance(first, dict) else None
    out["weather"] = desc if isinstance(desc, str) else None
    return out


def reason(flat):
    bad = [f for f in FIELDS if flat[f] is None or (f in MEASURES and math.isnan(flat[f]))]
    return ",".join(bad) or None


def f32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def flattened(data_dir: str):
    """(request_id, run_date, requested_at, flat) for every status-200 row."""
    return [(r[0], r[2], r[3], flatten(r[5])) for r in responses(data_dir) if r[4] == 200]


def load_rows(data_dir: str):
    """The eleven target columns of every valid row, measures narrowed to 32 bits."""
    rows = []
    for _, run_date, _, flat in flattened(data_dir):
        if reason(flat) is None:
            rows.append(
                (flat["city"], flat["country"], f32(flat["latitude"]), f32(flat["longitude"]), run_date,
                 f32(flat["humidity"]), f32(flat["pressure"]), f32(flat["min_temp"]), f32(flat["max_temp"]),
                 f32(flat["temp"]), flat["weather"])
            )
    return rows


def valid_rows_with_request(data_dir: str):
    """(request_id, requested_at, target row) for every valid row."""
    out = []
    for rid, run_date, requested_at, flat in flattened(data_dir):
        if reason(flat) is None:
            row = (flat["city"], flat["country"], f32(flat["latitude"]), f32(flat["longitude"]), run_date,
                   f32(flat["humidity"]), f32(flat["pressure"]), f32(flat["min_temp"]), f32(flat["max_temp"]),
                   f32(flat["temp"]), flat["weather"])
            out.append((rid, requested_at, row))
    return out


def loaded_rows(data_dir: str):
    path = os.path.join(data_dir, "weather_loaded.parquet")
    cols = "city, country, latitude, longitude, todays_date, humidity, pressure, min_temp, max_temp, temp, weather"
    return duckdb.sql(f"SELECT {cols} FROM '{path}'").fetchall()
