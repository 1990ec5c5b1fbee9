"""Station lookups."""

from __future__ import annotations

import pytest

from compare import assert_same
from quarry.plans import stations


@pytest.mark.parametrize("job", ["station_padded_keys", "stations_from_key_seven", "stations_ten_eleven"])
def test_job_matches_statement(spark, small_dir, odd_dir, job):
    for folder in (small_dir, odd_dir):
        assert_same(getattr(stations, job)(spark, folder), getattr(stations, job.upper() + "_SQL"), folder)


def test_key_seven_is_text_order(spark, small_dir):
    keys = sorted(r.district for r in stations.stations_from_key_seven(spark, small_dir).collect())
    assert keys == ["7", "8", "9", "Headquarters"]


def test_text_fields_split_on_line_breaks_and_commas(spark):
    # Made-up stations for the test.
    columns = stations.STATION_COLUMNS
    rows = [
        ("12", "Marston", "1744 N Marston Ave\n", "Lakeport", "IL", "60612", "w", "p", "f", "t", "1", "2", "41.9", "-87.6", "(41.9, -87.6)"),
        ("1", "Birch", "237 S Birch Ave", "Lakeport", "IL", "60601", "w", "p", "f", "t", "1", "2", "41.9", "-87.6", "(41.9, -87.6)"),
    ]
    df = spark.createDataFrame(rows, columns)
    lines = stations.station_csv_lines(df)
    out = stations.project_text_fields(lines, stations.station_csv_header())
    got = sorted((r.record, r.part, r.district, r.address, r.zip) for r in out.collect())
    # The record with a line break in its address becomes two lines; fields are cut quote-blind.
    assert got[0] == ("1", 0, "1", "237 S Birch Ave", "60601")
    assert got[1][:4] == ("12", 0, "12", '"1744 N Marston Ave')
    assert got[2][:3] == ("12", 1, '"')
    assert len(got) == 3
