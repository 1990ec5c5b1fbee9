"""Spikes, series and nearest stations."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same
from quarry.plans import incident_patterns as patterns


@pytest.mark.parametrize("job", ["district_spike_days", "incident_repeat_series", "incident_nearest_station"])
def test_job_matches_statement(spark, small_dir, odd_dir, job):
    for folder in (small_dir, odd_dir):
        assert_same(getattr(patterns, job)(spark, folder), getattr(patterns, job.upper() + "_SQL"), folder)


def test_a_count_on_the_limit_is_no_spike(spark):
    start = dt.datetime(2017, 1, 1, 12)
    rows = [("003", start)]  # sets the earliest day
    for district, last in (("001", 4), ("002", 5)):
        # 14 days with 2 incidents and 14 with none: mean 1, deviation 1, limit 4.
        rows += [(district, start + dt.timedelta(days=d)) for d in range(0, 28, 2) for _ in range(2)]
        rows += [(district, start + dt.timedelta(days=28))] * last
    found = patterns.spike_days(spark.createDataFrame(rows, "district string, date timestamp")).collect()
    assert [tuple(r) for r in found] == [("002", dt.date(2017, 1, 29), 5, 1.0, 1.0)]


def test_series_end_after_a_longer_pause(spark):
    at = lambda *a: dt.datetime(2017, 3, *a)
    rows = [
        (1, "A", at(1, 8), "true"), (1, "A", at(1, 8), "false"),  # delivered twice, corrected
        (2, "A", at(3, 8), "false"), (3, "A", at(5, 8, 0, 1), None), (4, "A", at(5, 9), "TRUE"),
        (5, "B", at(1, 8), "true"), (5, "B", at(2, 8), "true"),  # one incident only
    ]
    base = spark.createDataFrame([(i, b, "THEFT", d, a) for i, b, d, a in rows], "incident_id long, block string, primary_type string, date timestamp, arrest string")
    found = sorted(tuple(r) for r in patterns.repeat_series(base, pause_days=2).collect())
    assert found == [("A", "THEFT", at(1, 8), at(3, 8), 2, 1), ("A", "THEFT", at(5, 8, 0, 1), at(5, 9), 2, 0)]


def test_nearest_station_without_usable_positions(spark):
    stations = spark.createDataFrame([("2", "Two", "0", "1"), ("1", "One", "0", "-1"), ("9", "Nine", "0", "x")], "district string, district_name string, latitude string, longitude string")
    base = spark.createDataFrame([("001", "0", "0"), ("001", "91", "0"), (None, "0", "0.5"), (None, None, None)], "district string, latitude string, longitude string")
    found = sorted((tuple(r) for r in patterns.nearest_stations(base, stations).collect()), key=str)
    assert [r[:4] for r in found] == [("001", "1", "One", 1), ("001", None, None, 1), (None, "2", "Two", 1), (None, None, None, 1)]
    assert found[0][4] == pytest.approx(111.19, abs=0.01)
    nowhere = patterns.nearest_stations(base, stations.limit(0)).collect()
    assert sorted(r.incidents for r in nowhere) == [2, 2]
