"""Readers and writers: files, tables, JDBC, HTTP and landing zones."""

from quarry.sources.files import (
    read_table,
    scan_csv,
    scan_csv_inferred,
    scan_json,
    scan_lines,
    scan_numbered_lines,
    scan_parquet,
    scan_text,
    sql_over_views,
    table_from_rows,
)

__all__ = [
    "read_table",
    "scan_csv",
    "scan_csv_inferred",
    "scan_json",
    "scan_lines",
    "scan_numbered_lines",
    "scan_parquet",
    "scan_text",
    "sql_over_views",
    "table_from_rows",
]
