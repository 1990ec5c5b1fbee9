"""Coverage and load checks against a plain-Python statement of the same questions."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import weather_rules as rules
from quarry.plans import weather, weather_checks
from quarry.plans.weather import read_responses, weather_target_merge
from quarry.schemas import WEATHER_RESPONSE_SCHEMA


def _key(row):
    return tuple(str(v) for v in row)  # NaN equals NaN


def test_gaps_match_a_day_by_day_walk(spark, small_dir, odd_dir):
    day = dt.timedelta(days=1)
    for folder in (small_dir, odd_dir):
        calls, covered = defaultdict(list), set()
        for request, city, run_date, at, status, body in rules.responses(folder):
            calls[city, run_date].append((at, request, status))
            if status == 200 and rules.reason(rules.flatten(body)) is None:
                covered.add((city, run_date))
        first, last = min(d for _, d in calls), max(d for _, d in calls)
        want = []
        for city in {c for c, _ in calls}:
            gap, today = [], first
            while today <= last + day:
                if today <= last and (city, today) not in covered:
                    gap.append(today)
                elif gap:
                    made = [c for d in gap for c in calls.get((city, d), [])]
                    status = max(made, key=lambda c: c[:2])[2] if made else None
                    want.append((city, gap[0], gap[-1], len(gap), len({c[1] for c in made}), status))
                    gap = []
                today += day
        found = [tuple(r) for r in weather_checks.weather_coverage_gaps(spark, folder).collect()]
        assert sorted(found, key=str) == sorted(want, key=str)


def test_gaps_of_an_empty_table(spark, small_dir):
    responses = read_responses(spark, small_dir)
    nothing = weather_checks.coverage_gaps(responses.limit(0))
    assert nothing.collect() == [] and nothing.dtypes == weather_checks.coverage_gaps(responses).dtypes


def test_audit_matches_a_row_by_row_comparison(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        newest = {}
        for request, at, row in rules.valid_rows_with_request(folder):
            newest[row[0], row[4]] = max(newest.get((row[0], row[4]), ((at, request), row)), ((at, request), row))
        loaded = defaultdict(Counter)
        for row in rules.loaded_rows(folder):
            loaded[row[0], row[4]][_key(row)] += 1
        want = []
        for place in newest.keys() | loaded.keys():
            rows = loaded[place]
            matching = rows[_key(newest[place][1])] if place in newest else 0
            if not (place in newest and sum(rows.values()) == matching == 1):
                want.append((*place, place in newest, sum(rows.values()), matching))
        found = [tuple(r) for r in weather_checks.weather_load_audit(spark, folder).collect()]
        assert sorted(found) == sorted(want)


def test_audit_finds_nothing_after_a_merge(spark, small_dir):
    merged = weather_target_merge(spark, small_dir)
    readings = weather_checks.source_readings(read_responses(spark, small_dir))
    assert weather_checks.audit_load(readings, merged).where("has_source").isEmpty()


def test_last_known_readings(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        calls = {}
        for request_id, city, run_date, at, status, body in rules.responses(folder):
            row = rules.flatten(body)
            valid = status == 200 and rules.reason(row) is None
            calls[request_id] = (city, at, request_id, valid, row, run_date, status)
        want = []
        for city, at, request_id, valid, _, run_date, status in calls.values():
            if not valid:
                known = max(((c[1], c[2]) for c in calls.values() if c[0] == city and c[3] and c[1] < at), default=None)
                row = calls[known[1]][4] if known else {}
                numbers = [None if row.get(m) is None else rules.f32(row[m]) for m in ("temp", "humidity")]
                want.append((request_id, city, run_date, at, status, known and known[1], known and known[0], *numbers, row.get("weather")))
        found = weather_checks.weather_last_known_reading(spark, folder)
        assert sorted(map(tuple, found.collect())) == sorted(want)
        assert len(want) > 50


def test_a_reading_of_the_same_moment_is_not_known_yet(spark, small_dir):
    sample = spark.read.parquet(os.path.join(small_dir, "weather_responses.parquet"))
    good = weather.valid_rows(sample, ["request_id", "run_date"]).select("request_id").first()[0]
    body = sample.where(sample.request_id == good).select("body").first()[0]
    at = lambda day, hour: dt.datetime(2022, 5, day, hour)
    rows = [(1, "A", at(1, 3), 200, body), (2, "A", at(3, 9), 500, "down"), (3, "A", at(3, 9), 200, body), (4, "A", at(3, 9), 200, body),
            (5, "A", at(3, 10), None, None), (5, "A", at(3, 10), None, None), (6, "B", at(4, 1), 404, None), (7, None, at(4, 2), 404, None)]
    table = spark.createDataFrame([(i, c, t.date(), t, s, b) for i, c, t, s, b in rows], WEATHER_RESPONSE_SCHEMA)
    found = {r.request_id: r.reading_id for r in weather_checks.last_known_readings(table).collect()}
    assert found == {2: 1, 5: 4, 6: None, 7: None}
