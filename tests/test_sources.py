"""Readers, writers and small column functions."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from quarry.session import session_conf
from quarry.sources.files import scan_csv, scan_csv_inferred, scan_json, scan_numbered_lines, sql_over_views
from quarry.sources.sinks import ensure_table, publish_dataset
from quarry.schemas import WEATHER_TARGET_SCHEMA


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


# A made-up station file for the test, with a quoted line break and a comma inside a field.
STATION_CSV = (
    "DISTRICT,DISTRICT NAME,ADDRESS,ZIP,LOCATION\n"
    "Headquarters,Headquarters,100 N Main St,60600,\"(41.9, -87.6)\"\n"
    "12,Marston,\"1744 N Marston Ave\n\",60612,\"(41.8, -87.7)\"\n"
    "7,Hawthorne, 1059 W Hawthorne Ave ,60607,\"(41.7, -87.5)\"\n"
)


def test_csv_with_quoted_line_break_needs_multi_line(spark, scratch_dir):
    path = os.path.join(scratch_dir, "stations.csv")
    _write(path, STATION_CSV)
    whole = scan_csv(spark, path, multi_line=True)
    rows = {r.DISTRICT: r for r in whole.collect()}
    assert len(rows) == 3 and rows["12"].ADDRESS == "1744 N Marston Ave\n"
    assert rows["7"].ADDRESS == " 1059 W Hawthorne Ave " and rows["Headquarters"].LOCATION == "(41.9, -87.6)"
    assert all(f.dataType.typeName() == "string" for f in whole.schema.fields)
    assert scan_csv(spark, path).count() == 4


def test_inferred_csv_types_and_blank_as_missing(spark, scratch_dir):
    # Made-up passengers for the test.
    path = os.path.join(scratch_dir, "train.csv")
    _write(path, "PassengerId,Sex,Age\n1,male,22\n2,female,\n3,male,0.5\n")
    df = scan_csv_inferred(spark, path)
    assert [f.dataType.typeName() for f in df.schema.fields] == ["integer", "string", "double"]
    assert [r.Age for r in df.orderBy("PassengerId").collect()] == [22.0, None, 0.5]


def test_json_one_document_per_file_or_json_lines(spark, scratch_dir):
    # Made-up weather documents for the test.
    pretty = os.path.join(scratch_dir, "2022-05-04.json")
    _write(pretty, '{\n  "name": "Toronto",\n  "main": {"temp": 284.08, "humidity": 95}\n}\n')
    lines = os.path.join(scratch_dir, "lines.json")
    _write(lines, '{"name": "A", "main": {"temp": NaN}}\n{"name": "B"}\n')
    schema = "name string, main struct<temp double, humidity double>"
    doc = scan_json(spark, pretty, schema, multi_line=True).first()
    assert (doc.name, doc.main.temp, doc.main.humidity) == ("Toronto", 284.08, 95.0)
    rows = scan_json(spark, lines, schema).orderBy("name").collect()
    assert rows[0].main.temp != rows[0].main.temp and rows[1].main is None


def test_ensure_table_keeps_existing_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "weather_table")
    ensure_table(spark, path, WEATHER_TARGET_SCHEMA)
    assert spark.read.parquet(path).count() == 0
    row = ("Toronto", "CA", 43.7, -79.4, dt.date(2022, 5, 4), 95.0, 1010.0, 283.26, 284.53, 284.08, "mist")
    publish_dataset(spark.createDataFrame([row], WEATHER_TARGET_SCHEMA), path)
    ensure_table(spark, path, WEATHER_TARGET_SCHEMA)
    back = spark.read.parquet(path).collect()
    assert len(back) == 1 and back[0].city == "Toronto"
    assert abs(back[0].min_temp - 283.26) < 1e-4


def test_sql_over_views(spark):
    a = spark.createDataFrame([("b", 6), ("b", 1), ("c", 4)], "name string, value int")
    out = sql_over_views(spark, "SELECT name AS Name, SUM(value) AS Sum FROM kv GROUP BY name ORDER BY name", kv=a)
    assert [tuple(r) for r in out.collect()] == [("b", 7), ("c", 4)]


def test_csv_round_trip_of_incidents_and_stations(spark, odd_dir, scratch_dir):
    from quarry.plans import incidents, stations
    from quarry.sources.files import write_csv

    raw = incidents.read_incidents(spark, odd_dir)
    export = raw.toDF(*["ID" if c == "incident_id" else c.replace("_", " ").title() for c in raw.columns])
    write_csv(export, f"{scratch_dir}/exact", null_value="\\N")
    back = incidents.incidents_from_csv(spark, f"{scratch_dir}/exact", null_value="\\N")
    assert back.columns == raw.columns
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    # Without a NULL marker, empty text comes back as NULL (as in the open-data export).
    write_csv(export, f"{scratch_dir}/plain")
    plain = incidents.incidents_from_csv(spark, f"{scratch_dir}/plain")
    blanked = raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c != "incident_id" else F.col(c) for c in raw.columns])
    assert plain.exceptAll(blanked).count() == 0 and blanked.exceptAll(plain).count() == 0

    st = stations.read_stations(spark, odd_dir)
    header = st.toDF(*[c.upper().replace("_", " ") for c in st.columns]).coalesce(1)
    write_csv(header, f"{scratch_dir}/stations_csv", null_value="\\N")
    again = stations.stations_from_csv(spark, f"{scratch_dir}/stations_csv", null_value="\\N")
    assert again.count() == st.count()
    assert again.exceptAll(st).count() == 0 and st.exceptAll(again).count() == 0


def test_database_tables_are_read_in_ranges():
    from types import SimpleNamespace

    from quarry.sources.jdbc import RangeSplit, TableRef

    calls = []
    session = SimpleNamespace(read=SimpleNamespace(jdbc=lambda *args, **options: calls.append((args, options))))
    TableRef("accounts", url="jdbc:example", split=RangeSplit("user_id", 1, 900, 8)).read(session)
    assert calls == [(("jdbc:example", "accounts"), {
        "column": "user_id", "lowerBound": 1, "upperBound": 900, "numPartitions": 8, "properties": {},
    })]


def test_line_numbers_do_not_depend_on_how_a_file_is_split(spark, scratch_dir):
    ends = ["\n", "\r", "\r\n"]
    lines = [f"line {k} " + "é" * (k % 50) for k in range(3000)]
    with open(os.path.join(scratch_dir, "large.txt"), "wb") as out:
        out.write("\ufeff".encode() + "".join(line + ends[k % 3] for k, line in enumerate(lines)).encode())
    for size in ("1000", "7777", "128m"):
        with session_conf(spark, {"spark.sql.files.maxPartitionBytes": size, "spark.sql.files.openCostInBytes": "1"}):
            found = scan_numbered_lines(spark, scratch_dir)
        assert [r.value for r in found.orderBy("line_no").collect()] == lines
        assert found.agg({"line_no": "max"}).first()[0] == 3000


def test_lines_are_not_shuffled_to_be_numbered(spark, scratch_dir):
    for k in range(3):
        _write(os.path.join(scratch_dir, f"{k}.txt"), "a\nb\n")
    lines = scan_numbered_lines(spark, scratch_dir)
    assert "Exchange hashpartitioning" not in lines._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.line_no for r in lines.collect()) == [1, 1, 1, 2, 2, 2]
