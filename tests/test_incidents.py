"""Incident jobs against their DuckDB statements, plus the edge cases of the rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from quarry.plans import incidents
from quarry.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA

JOBS_WITH_SQL = sorted(
    n[: -len("_SQL")].lower() for n in dir(incidents) if n.endswith("_SQL") and not n.startswith("_")
)
ORDERED = {"primary_type_sorted_distinct", "non_criminal_description_counts", "primary_type_top10", "location_top3", "latest_incidents_with_day_union"}


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_statement(spark, small_dir, odd_dir, job):
    sql = getattr(incidents, job.upper() + "_SQL")
    for folder in (small_dir, odd_dir):
        assert_same(getattr(incidents, job)(spark, folder), sql, folder, ordered=job in ORDERED)


def _raw(spark, rows):
    """Incident rows from (incident_id, date, primary_type, arrest, district, location) tuples.

    The rows are made up for the tests; unused columns get placeholder text.
    """
    full = []
    for i, (iid, date, ptype, arrest, district, loc) in enumerate(rows):
        values = {c: f"{c}-{i}" for c in INCIDENT_COLUMNS}
        values.update(
            incident_id=iid, date=date, primary_type=ptype, arrest=arrest, district=district,
            location_description=loc, updated_on="01/01/2019 12:00:00 PM", case_number=f"JA{iid:07d}",
        )
        full.append(tuple(values[c] for c in INCIDENT_COLUMNS))
    return spark.createDataFrame(full, INCIDENT_SCHEMA)


def test_cutoff_keeps_midnight_and_drops_later_and_bad_times(spark):
    raw = _raw(spark, [
        (1, "11/11/2018 12:00:00 AM", "THEFT", "true", "001", "STREET"),
        (2, "11/11/2018 12:00:01 AM", "THEFT", "true", "001", "STREET"),
        (3, "3/04/2016 02:08:11 PM", "THEFT", "true", "001", "STREET"),
        (4, "2016-12-13 19:25:38", "THEFT", "true", "001", "STREET"),
        (5, "13/45/2017 25:61:00 PM", "THEFT", "true", "001", "STREET"),
        (6, None, "THEFT", "true", "001", "STREET"),
        (7, "11/10/2018 11:59:59 PM", "THEFT", "true", "001", "STREET"),
    ])
    base = incidents.incident_base(raw)
    assert sorted(r.incident_id for r in base.collect()) == [1, 7]
    assert base.schema["date"].dataType.typeName() == "timestamp"


def test_day_union_repeats_rows_in_both_parts(spark):
    raw = _raw(spark, [
        (1, "09/05/2015 12:00:00 AM", "THEFT", "true", "001", "STREET"),
        (2, "09/05/2015 12:00:00 AM", "THEFT", "true", "001", "STREET"),
        (3, "09/05/2015 03:00:00 PM", "THEFT", "false", "001", "STREET"),
        (4, "11/12/2018 10:00:00 AM", "THEFT", "false", "001", "STREET"),
    ])
    out = incidents.latest_with_midnight_rows(raw, n=15).collect()
    assert [r.incident_id for r in out] == [3, 1, 1, 2, 2]
    day = incidents.reports_on_day(raw).collect()
    assert sorted((r.incident_id, r.at_midnight) for r in day) == [(1, True), (2, True), (3, False)]


def test_top_k_breaks_ties_by_text_with_null_last(spark):
    raw = _raw(spark, [
        (i, "01/01/2016 10:00:00 AM", p, "false", "001", loc)
        for i, (p, loc) in enumerate([("B", None), ("B", None), ("A", "x"), ("A", "x"), (None, ""), (None, ""), ("C", "y")])
    ])
    base = incidents.incident_base(raw)
    from quarry.operators.ranking import top_k_by_count

    top = [(r.primary_type, r["count"], r["rank"]) for r in top_k_by_count(base, "primary_type", 3).collect()]
    assert top == [("A", 2, 1), ("B", 2, 2), (None, 2, 3)]
    locs = [(r.location_description, r["count"]) for r in top_k_by_count(base, "location_description", 2).collect()]
    assert locs == [("", 2), ("x", 2)]


def test_station_key_padding_cuts_long_keys_and_keeps_fact_columns(spark):
    raw = _raw(spark, [
        (1, "01/01/2016 10:00:00 AM", "THEFT", "true", "007", "STREET"),
        (2, "01/01/2016 10:00:00 AM", "THEFT", "TRUE", "Hea", "STREET"),
        (3, "01/01/2016 10:00:00 AM", "THEFT", None, None, "STREET"),
        (4, "01/01/2016 10:00:00 AM", "THEFT", "false", "013", "STREET"),
    ])
    stations = spark.createDataFrame(
        [("7", "Seventh", "1 Main St\n", "Lakeport", "IL", "60607", "w", "p", "f", "t", "1", "2", "41.9", "-87.6", "(41.9, -87.6)"),
         ("Headquarters", "HQ", "2 Main St", "Lakeport", "IL", "60600", "w", "", "", None, "1", "2", "41.9", "-87.6", "(41.9, -87.6)")],
        [c for c in ["district", "district_name", "address", "city", "state", "zip", "website", "phone", "fax", "tty", "x_coordinate", "y_coordinate", "latitude", "longitude", "location"]],
    )
    enriched = incidents.enrich_with_stations(incidents.incident_base(raw), stations)
    assert enriched.columns == INCIDENT_COLUMNS + ["station_district", "district_name", "format_district"]
    got = sorted((r.incident_id, r.district_name, r.format_district, r.latitude) for r in enriched.collect())
    assert got == [(1, "Seventh", "007", "latitude-0"), (2, "HQ", "Hea", "latitude-1"), (3, None, None, "latitude-2"), (4, None, None, "latitude-3")]
    counts = incidents.district_counts(incidents.incident_base(raw), stations)
    got = sorted(((r.district or ""), r.district_name or "", r.incidents, r.arrests) for r in counts.collect())
    assert got == [("", "", 1, 0), ("007", "Seventh", 1, 1), ("013", "", 1, 0), ("Hea", "HQ", 1, 0)]


def test_arrest_share_is_null_on_empty_input(spark):
    raw = _raw(spark, [(1, "01/01/2019 10:00:00 AM", "THEFT", "true", "001", "STREET")])
    from quarry.operators.aggregates import share_where

    row = share_where(incidents.incident_base(raw), incidents.is_arrest(), "arrests", "incidents", "arrest_share").first()
    assert (row.arrests, row.incidents, row.arrest_share) == (0, 0, None)


def test_latest_version_prefers_parsed_update_then_arrest(spark):
    cols = INCIDENT_COLUMNS
    base = {c: "x" for c in cols}
    def row(iid, updated, arrest, case):
        v = dict(base, incident_id=iid, updated_on=updated, arrest=arrest, case_number=case)
        return tuple(v[c] for c in cols)
    raw = spark.createDataFrame([
        row(1, "01/01/2016 10:00:00 AM", "false", "A"),
        row(1, "02/01/2016 10:00:00 AM", "false", "A"),
        row(1, "garbage", "true", "Z"),
        row(2, "01/01/2016 10:00:00 AM", None, "A"),
        row(2, "01/01/2016 10:00:00 AM", "false", "A"),
        row(2, "01/01/2016 10:00:00 AM", "false", "B"),
    ], INCIDENT_SCHEMA)
    got = sorted((r.incident_id, r.updated_on, r.arrest, r.case_number) for r in incidents.latest_versions(raw).collect())
    assert got == [(1, "02/01/2016 10:00:00 AM", "false", "A"), (2, "01/01/2016 10:00:00 AM", "false", "B")]


def test_report_time_formats_label_the_matching_pattern(spark):
    raw = _raw(spark, [
        (1, "10/23/2016 02:08:11 PM", "T", "true", "1", "L"),
        (2, "2016-12-13 19:25:38", "T", "true", "1", "L"),
        (3, "05/Dec/2019 13:30:00", "T", "true", "1", "L"),
        (4, "13/45/2017 25:61:00 PM", "T", "true", "1", "L"),
        (5, None, "T", "true", "1", "L"),
    ])
    got = {r.incident_id: (r.occurred_at, r.occurred_on, r.format) for r in incidents.report_time_formats(raw).collect()}
    assert got[1] == (dt.datetime(2016, 10, 23, 14, 8, 11), dt.date(2016, 10, 23), "us_12h")
    assert got[2][2] == "iso" and got[3] == (dt.datetime(2019, 12, 5, 13, 30), dt.date(2019, 12, 5), "day_month")
    assert got[4] == (None, None, None) and got[5] == (None, None, None)


def test_group_counts_add_up_to_the_base_size(spark, small_dir):
    base_size = incidents.incident_count(spark, small_dir).first().incidents
    for job, column in [("primary_type_counts", "count"), ("weekday_counts", "count"), ("hourly_incident_profile", "incidents")]:
        total = getattr(incidents, job)(spark, small_dir).agg(F.sum(column)).first()[0]
        assert total == base_size


def test_exact_duplicates_equal_a_plain_count(spark, odd_dir):
    from quarry.operators.dedup import exact_duplicates

    raw = incidents.read_incidents(spark, odd_dir)
    found = {tuple(r)[:-1]: r.copies for r in exact_duplicates(raw).collect()}
    assert found == {row: n for row, n in Counter(map(tuple, raw.collect())).items() if n > 1} and found


def test_exact_duplicates_treat_nulls_and_signed_zero_as_equal(spark):
    from quarry.operators.dedup import exact_duplicates

    df = spark.createDataFrame([("1", None, 0.0), ("1", None, -0.0), (None, "a", 1.0), ("1", None, 1.0)], "a string, b string, c double")
    got = [(r.a, r.b, r.c, r.copies) for r in exact_duplicates(df).collect()]
    assert got == [("1", None, 0.0, 2)]


def test_year_over_year_compares_whole_months_and_shows_zeros(spark):
    months = ["2017-09-01"] * 4 + ["2017-10-01"] * 3 + ["2018-09-01"] * 5 + ["2018-11-01"] + ["2017-11-01"] * 2
    base = spark.createDataFrame([("001", m) for m in months], "district string, month string").selectExpr("district", "date(month) AS month")
    got = sorted((str(r.month), r.incidents, r.incidents_year_before, r.change) for r in incidents.year_over_year(base, "2018-11-11 00:00:00").collect())
    assert got == [("2017-09-01", 4, None, None), ("2017-10-01", 3, None, None), ("2017-11-01", 2, None, None),
                   ("2018-09-01", 5, 4, 1), ("2018-10-01", 0, 3, -3)]
    whole = incidents.year_over_year(base, "2018-11-30 23:59:59").filter("month = DATE '2018-11-01'").collect()
    assert [(r.incidents, r.incidents_year_before) for r in whole] == [(1, 2)]
