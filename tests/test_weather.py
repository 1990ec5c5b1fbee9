"""Weather ETL against a plain-Python statement of its rules, plus landing and merge semantics."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import weather_rules as rules
from compare import _key, _norm, assert_same, spark_rows
from quarry.plans import weather


def _sorted(rows):
    return sorted(rows, key=_key)


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_flatten_matches_plain_python(spark, folder):
    got = _sorted(spark_rows(weather.weather_flatten(spark, folder)))
    want = _sorted([tuple(_norm(v) for v in (rid, rd, *[f[k] for k in rules.FIELDS])) for rid, rd, _, f in rules.flattened(folder)])
    assert got == want


def test_validation_matches_plain_python(spark, folder):
    got = _sorted(spark_rows(weather.weather_validation(spark, folder)))
    want = _sorted([(rid, _norm(rd), rules.reason(f) is None, rules.reason(f)) for rid, rd, _, f in rules.flattened(folder)])
    assert got == want


def test_daily_etl_appends_plain_python_rows(spark, folder, scratch_dir):
    got = _sorted(spark_rows(weather.weather_daily_etl(spark, folder, root=scratch_dir)))
    want = _sorted([tuple(_norm(v) for v in r) for r in rules.load_rows(folder)])
    assert got == want
    target = spark.read.parquet(f"{scratch_dir}/weather_table")
    assert target.count() == len(want)
    quarantined = spark.read.parquet(f"{scratch_dir}/quarantine").count()
    failed = spark.read.parquet(f"{scratch_dir}/failed").count()
    assert quarantined + len(want) + failed == len(rules.responses(folder))


def test_derived_reports_match_plain_python(spark, folder):
    rows = rules.load_rows(folder)
    flat = rules.flattened(folder)
    per_date = {}
    for _, rd, _, f in flat:
        v, r = per_date.get(rd, (0, 0))
        per_date[rd] = (v + (rules.reason(f) is None), r + (rules.reason(f) is not None))
    got = {r.run_date: (r.valid, r.rejected) for r in weather.weather_rejects_daily(spark, folder).collect()}
    assert got == per_date
    docs = [r.doc for r in weather.weather_rows_as_json(spark, folder).collect()]
    import json

    parsed = _sorted([tuple(_norm(v) for v in json.loads(d).values()) for d in docs])
    assert parsed == _sorted([tuple(_norm(v) for v in (*r[:4], r[4].isoformat(), *r[5:])) for r in rows])
    assert list(json.loads(docs[0]).keys()) == weather.WEATHER_TARGET_COLUMNS


def test_conditions_match_plain_python(spark, folder):
    import json

    want = []
    for rid, _, _, status, body in [(r[0], r[2], r[3], r[4], r[5]) for r in rules.responses(folder)]:
        if status != 200:
            continue
        try:
            doc = json.loads(body) if body else None
        except ValueError:
            doc = None
        doc = doc if isinstance(doc, dict) else {}
        arr = doc.get("weather")
        arr = arr if isinstance(arr, list) else None
        gust = (doc.get("wind") or {}).get("gust")
        desc = lambda i: arr[i].get("description") if arr is not None and len(arr) > i else None
        want.append((rid, _norm(gust), None if arr is None else len(arr), desc(0), desc(1)))
    assert _sorted(spark_rows(weather.weather_condition_extract(spark, folder))) == _sorted(want)


def test_landing_round_trips_bodies_and_replaces_only_written_dates(spark, scratch_dir):
    # Made-up responses: one pretty-printed body with line breaks and a tab.
    schema = weather.WEATHER_RESPONSE_SCHEMA
    ts = dt.datetime(2022, 5, 4, 6, 0)
    day1, day2 = dt.date(2022, 5, 4), dt.date(2022, 5, 5)
    pretty = '{\n  "name": "Toronto",\n\t"main": {"temp": NaN}\n}\n'
    first = spark.createDataFrame(
        [(1, "Toronto, CA", day1, ts, 200, pretty), (2, "Toronto, CA", day2, ts, 200, '{"name":"A"}'),
         (3, "Toronto, CA", day2, ts, 500, "Internal Server Error"), (4, "Toronto, CA", day2, ts, None, None)],
        schema,
    )
    landing = f"{scratch_dir}/landing"
    weather.land_responses(first, landing)
    back = sorted((r.run_date, r.body) for r in weather.read_landed(spark, landing, weather.LANDED_SCHEMA, "run_date").collect())
    assert back == [(day1, pretty), (day2, '{"name":"A"}')]
    rerun = spark.createDataFrame([(5, "Toronto, CA", day2, ts, 200, '{"name":"B"}')], schema)
    weather.land_responses(rerun, landing)
    back = sorted((r.run_date, r.body) for r in weather.read_landed(spark, landing, weather.LANDED_SCHEMA, "run_date").collect())
    assert back == [(day1, pretty), (day2, '{"name":"B"}')]
    one = weather.documents_for_date(spark, landing, "2022-05-04").collect()
    assert len(one) == 1 and one[0].city == "Toronto" and one[0].temp != one[0].temp
    assert weather.documents_for_date(spark, landing, "2022-06-01").count() == 0


def test_merge_replaces_loaded_city_days(spark):
    cols = weather.WEATHER_TARGET_SCHEMA
    existing = spark.createDataFrame(
        [("A", "CA", 1.0, 2.0, dt.date(2022, 1, 1), 50.0, 1000.0, 1.0, 2.0, 1.5, "old"),
         ("A", "CA", 1.0, 2.0, dt.date(2022, 1, 1), 50.0, 1000.0, 1.0, 2.0, 1.5, "old"),
         ("A", "CA", 1.0, 2.0, dt.date(2022, 1, 2), 50.0, 1000.0, 1.0, 2.0, 1.5, "keep"),
         ("A", "CA", 1.0, 2.0, dt.date(2022, 1, 2), 50.0, 1000.0, 1.0, 2.0, 1.5, "keep")],
        cols,
    )
    new = spark.createDataFrame(
        [(10, dt.datetime(2022, 1, 1, 6), "A", "CA", 1.0, 2.0, dt.date(2022, 1, 1), 50.0, 1000.0, 1.0, 2.0, 1.5, "early"),
         (11, dt.datetime(2022, 1, 1, 9), "A", "CA", 1.0, 2.0, dt.date(2022, 1, 1), 50.0, 1000.0, 1.0, 2.0, 1.5, "late"),
         (12, dt.datetime(2022, 1, 1, 9), "A ", "CA", 1.0, 2.0, dt.date(2022, 1, 1), 50.0, 1000.0, 1.0, 2.0, 1.5, "padded")],
        "request_id bigint, requested_at timestamp_ntz, city string, country string, latitude double, longitude double, "
        "todays_date date, humidity double, pressure double, min_temp double, max_temp double, temp double, weather string",
    )
    merged = sorted((r.city, r.todays_date.day, r.weather) for r in weather.merge_into_target(new, existing).collect())
    assert merged == [("A", 1, "late"), ("A", 2, "keep"), ("A", 2, "keep"), ("A ", 1, "padded")]


@pytest.mark.parametrize("job", ["failed_responses", "weather_failed_daily", "response_status_daily", "late_landed_responses", "duplicate_response_requests", "weather_response_landing"])
def test_job_matches_statement(spark, small_dir, odd_dir, job):
    for f in (small_dir, odd_dir):
        assert_same(getattr(weather, job)(spark, f), getattr(weather, job.upper() + "_SQL"), f)


def test_duplicate_keys_compare_copies_in_full(spark):
    from quarry.operators.dedup import duplicate_keys

    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "c"), (None, "x"), (None, "x")], "request_id bigint, body string"
    )
    got = sorted((r.request_id or 0, r.copies, r.identical) for r in duplicate_keys(df, "request_id").collect())
    assert got == [(0, 2, True), (1, 2, True), (2, 2, False)]


def test_etl_rerun_replaces_dates_in_side_outputs(spark, odd_dir, scratch_dir):
    responses = weather.read_responses(spark, odd_dir)
    paths = dict(landing=f"{scratch_dir}/l", target=f"{scratch_dir}/t", quarantine=f"{scratch_dir}/q", failed=f"{scratch_dir}/f")
    first = weather.weather_etl(responses, **paths).count()
    counts = {k: spark.read.format("json" if k == "landing" else "parquet").load(v).count() for k, v in paths.items() if k != "target"}
    weather.weather_etl(responses, **paths)
    again = {k: spark.read.format("json" if k == "landing" else "parquet").load(v).count() for k, v in paths.items() if k != "target"}
    assert again == counts
    # The target itself is a plain append; rerun-safe loading goes through the merge or the stream.
    assert spark.read.parquet(paths["target"]).count() == 2 * first


def _f(v):
    return None if v is None else float(v)


def test_city_monthly_stats_match_plain_python(spark, folder):
    groups = {}
    for r in rules.load_rows(folder):
        key = (r[0], r[4].replace(day=1))
        groups.setdefault(key, []).append(r)
    want = []
    for (city, month), rows in groups.items():
        n = len(rows)
        want.append((city, month.isoformat(), n, _norm(sum(_f(r[9]) for r in rows) / n), _norm(min(_f(r[7]) for r in rows)),
                     _norm(max(_f(r[8]) for r in rows)), _norm(sum(_f(r[5]) for r in rows) / n)))
    got = spark_rows(weather.weather_city_monthly_stats(spark, folder))
    assert _sorted(got) == _sorted(want)


def test_latest_per_city_matches_plain_python(spark, folder):
    best = {}
    for rid, requested_at, row in rules.valid_rows_with_request(folder):
        key = (row[4], requested_at, rid)
        if row[0] not in best or key > best[row[0]][0]:
            best[row[0]] = (key, row, rid)
    want = [tuple(_norm(v) for v in (row[0], row[4], row[9], row[5], row[10], rid)) for _, row, rid in best.values()]
    assert _sorted(spark_rows(weather.weather_latest_per_city(spark, folder))) == _sorted(want)


def test_city_daily_changes_match_plain_python(spark, folder):
    newest = {}
    for rid, requested_at, row in rules.valid_rows_with_request(folder):
        key = (row[0], row[4])
        if key not in newest or (requested_at, rid) > newest[key][0]:
            newest[key] = ((requested_at, rid), row, rid)
    by_city = {}
    for (city, day), (_, row, rid) in newest.items():
        by_city.setdefault(city, []).append((day, row, rid))
    want = []
    for city, days in by_city.items():
        days.sort(key=lambda d: d[0])
        previous = None
        for day, row, rid in days:
            temp, humidity = row[9], row[5]
            if previous is None:
                changes = (None, None, None, None)
            else:
                p_day, p_row = previous
                changes = (p_day, (day - p_day).days, float(temp) - float(p_row[9]), float(humidity) - float(p_row[5]))
            want.append(tuple(_norm(v) for v in (city, day, temp, humidity, *changes, rid)))
            previous = (day, row)
    got = spark_rows(weather.weather_city_daily_changes(spark, folder))
    assert _sorted(got) == _sorted(want)


def test_target_merge_matches_plain_python(spark, folder):
    newest = {}
    for rid, requested_at, row in rules.valid_rows_with_request(folder):
        key = (row[0], row[4])
        if key not in newest or (requested_at, rid) > newest[key][0]:
            newest[key] = ((requested_at, rid), row)
    kept = [r for r in rules.loaded_rows(folder) if (r[0], r[4]) not in newest]
    want = [tuple(_norm(v) for v in r) for r in kept + [row for _, row in newest.values()]]
    got = spark_rows(weather.weather_target_merge(spark, folder))
    assert _sorted(got) == _sorted(want)


def test_documents_for_one_date_match_plain_python(spark, small_dir, scratch_dir):
    flat = rules.flattened(small_dir)
    day = sorted({str(rd) for _, rd, _, _ in flat})[len(flat) // 7 % 50]
    got = spark_rows(weather.weather_documents_for_date(spark, small_dir, day, landing=None))
    want = [tuple(_norm(v) for v in (rd, *[f[k] for k in rules.FIELDS])) for _, rd, _, f in flat if str(rd) == day]
    assert len(want) > 0 and _sorted(got) == _sorted(want)


def test_daily_run_touches_only_its_date(spark, small_dir, scratch_dir):
    responses = weather.read_responses(spark, small_dir)
    paths = dict(landing=f"{scratch_dir}/l", target=f"{scratch_dir}/t", quarantine=f"{scratch_dir}/q", failed=f"{scratch_dir}/f")
    day = sorted({str(r.run_date) for r in responses.select("run_date").distinct().collect()})[3]
    rows = weather.weather_etl(responses, run_dates=day, **paths).collect()
    assert rows and {str(r.todays_date) for r in rows} == {day}
    landed = spark.read.json(paths["landing"]).select("run_date").distinct().collect()
    assert [str(r.run_date) for r in landed] == [day]


def test_merge_into_partitioned_table_rewrites_only_new_dates(spark, small_dir, scratch_dir):
    target = f"{scratch_dir}/weather_table"
    existing = spark.read.parquet(f"{small_dir}/weather_loaded.parquet")
    existing.write.partitionBy("todays_date").parquet(target)
    new_rows = weather.valid_rows(weather.read_responses(spark, small_dir), ["request_id", "run_date", "requested_at"])
    new_rows = new_rows.withColumnRenamed("run_date", "todays_date")
    untouched = {p: os.path.getmtime(f"{target}/{p}") for p in os.listdir(target) if p.startswith("todays_date=")}
    new_dates = {f"todays_date={r[0]}" for r in new_rows.select("todays_date").distinct().collect()}
    weather.merge_into_table(new_rows, target)
    weather.merge_into_table(new_rows, target)
    got = weather.read_merged_table(spark, target).select(*weather.WEATHER_TARGET_COLUMNS)
    want = weather.merge_into_target(new_rows, existing)
    assert sorted(spark_rows(got), key=_key) == sorted(spark_rows(want), key=_key)
    for folder, mtime in untouched.items():
        if folder not in new_dates:
            assert os.path.getmtime(f"{target}/{folder}") == mtime


def _response(request_id, day, status, body):
    return (request_id, "Toronto, CA", day, dt.datetime(2022, 5, 4, 6, 0), status, body)


# A made-up complete document.
GOOD = (
    '{"name":"Toronto","sys":{"country":"CA"},"coord":{"lat":1,"lon":2.5},"weather":[{"description":"mist"}],'
    '"main":{"temp":3,"temp_min":2,"temp_max":4,"pressure":1000,"humidity":50}}'
)


def test_values_of_the_wrong_kind_are_null(spark):
    bodies = [
        GOOD,
        GOOD.replace('"Toronto"', "123"),
        GOOD.replace('"CA"', '{"a":1}'),
        GOOD.replace('"mist"', "true"),
        GOOD.replace('"temp":3', '"temp":"NaN"'),
        GOOD.replace('"temp":3', '"temp":true'),
        GOOD.replace('"temp":3', '"temp":NaN'),
        GOOD.replace('"Toronto"', '"123"'),
        GOOD.replace('"Toronto"', "NaN"),
    ]
    rows = [_response(i, dt.date(2022, 5, 4), 200, body) for i, body in enumerate(bodies)]
    flat = weather.flatten_responses(spark.createDataFrame(rows, weather.WEATHER_RESPONSE_SCHEMA))
    got = {r.request_id: r for r in weather.validate_flat(flat).collect()}
    assert [got[i].reason for i in range(9)] == [None, "city", "country", "weather", "temp", "temp", "temp", None, "city"]
    assert [got[i].temp is None for i in (4, 5, 6)] == [True, True, False]
    assert got[7].city == "123"


def test_rerun_clears_failures_and_rejects_of_its_dates(spark, scratch_dir):
    day, other = dt.date(2022, 5, 4), dt.date(2022, 5, 5)
    places = {k: f"{scratch_dir}/{k}" for k in ("landing", "target", "quarantine", "failed")}

    def run(rows, **options):
        weather.weather_etl(spark.createDataFrame(rows, weather.WEATHER_RESPONSE_SCHEMA), **places, **options)

    def ids(place):
        return sorted((r.run_date, r.request_id) for r in spark.read.parquet(places[place]).collect())

    run([_response(n, d, status, body) for d, base in ((day, 0), (other, 10))
         for n, status, body in ((base + 1, 500, None), (base + 2, 200, "{}"), (base + 3, 200, GOOD))])
    assert ids("failed") == [(day, 1), (other, 11)] and ids("quarantine") == [(day, 2), (other, 12)]
    run([_response(4, day, 200, GOOD), _response(14, other, 200, GOOD)], run_dates="2022-05-04")
    assert ids("failed") == [(other, 11)] and ids("quarantine") == [(other, 12)]
    # A rerun without any success keeps the documents landed before.
    run([_response(5, day, 503, None)])
    assert ids("failed") == [(day, 5), (other, 11)]
    assert weather.documents_for_date(spark, places["landing"], "2022-05-04").count() == 1


def test_documents_without_a_run_date_are_rejected(spark, scratch_dir):
    rows = spark.createDataFrame([_response(1, None, 200, GOOD)], weather.WEATHER_RESPONSE_SCHEMA)
    weather.weather_etl(rows, *[f"{scratch_dir}/{k}" for k in ("landing", "target", "quarantine", "failed")])
    assert [r.reason for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect()] == ["run_date"]
    assert spark.read.parquet(f"{scratch_dir}/target").count() == 0
    undated = weather.valid_rows(rows, ["request_id", "run_date", "requested_at"]).withColumnRenamed("run_date", "todays_date")
    with pytest.raises(ValueError):
        weather.merge_into_table(undated, f"{scratch_dir}/merged")


def test_only_the_requested_date_is_landed(spark, small_dir, scratch_dir, monkeypatch):
    landing = f"{scratch_dir}/landing"
    monkeypatch.setattr(weather, "job_dir", lambda *_: landing)
    ok = weather.read_responses(spark, small_dir).filter("status_code = 200")
    day = ok.selectExpr("min(run_date) AS day").first().day
    documents = weather.weather_documents_for_date(spark, small_dir, str(day))
    assert documents.count() == ok.filter(ok.run_date == day).count() > 0
    assert [f for f in os.listdir(landing) if f.startswith("run_date=")] == [f"run_date={day}"]
