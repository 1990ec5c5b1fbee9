"""Hotspots against a comparison of all pairs in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from quarry.operators.components import connected_components
from quarry.plans.hotspots import Grid, hotspots, incident_hotspots
from quarry.plans.incidents import base_incidents

SCHEMA = "incident_id long, date timestamp, latitude string, longitude string"


def brute_force(rows, meters=250, days=7, least=3):
    points = []
    for i, at, lat, lon in set(rows):
        try:
            lat, lon = float(lat), float(lon)
        except (TypeError, ValueError):
            continue
        if at and abs(lat) <= 90 and abs(lon) <= 180:
            points.append((i, at, lat, lon, math.radians(lat), math.radians(lon)))
    points.sort(key=lambda p: p[1])
    near = [[k] for k in range(len(points))]
    for a, p in enumerate(points):
        for b in range(a + 1, len(points)):
            q = points[b]
            if q[1] - p[1] > dt.timedelta(days=days):
                break
            h = math.sin((q[4] - p[4]) / 2) ** 2 + math.cos(p[4]) * math.cos(q[4]) * math.sin((q[5] - p[5]) / 2) ** 2
            if 2 * 6371000 * math.asin(min(1, math.sqrt(h))) <= meters:
                near[a].append(b)
                near[b].append(a)
    dense = [len({points[b][0] for b in near[a]}) >= least for a in range(len(points))]
    found, seen = [], set()
    for start in range(len(points)):
        if not dense[start] or start in seen:
            continue
        core, todo = {start}, [start]
        while todo:
            fresh = {b for b in near[todo.pop()] if dense[b]} - core
            core |= fresh
            todo += fresh
        seen |= core
        rows = [points[b] for b in {b for a in core for b in near[a]}]
        ids, at, lat, lon = ([r[k] for r in rows] for k in range(4))
        found.append((min(points[a][0] for a in core), min(at), max(at), min(lat), max(lat), min(lon), max(lon), len(set(ids))))
    return sorted(found)


@pytest.mark.parametrize("center", [(41.9, -87.7), (0.0, 179.9995), (89.998, 10.0), (-60.0, 0.0)])
def test_hotspots_equal_a_comparison_of_all_pairs(spark, center):
    dice = random.Random(11)  # made-up incidents, some places very crowded
    rows = []
    for i in range(500):
        spread = dice.choice([0.0005, 0.01, 0.02])
        lat = min(center[0] + dice.uniform(-spread, spread), 90)
        lon = center[1] + dice.uniform(-spread, spread) / max(math.cos(math.radians(center[0])), 0.0001)
        lon = (lon + 180) % 360 - 180
        at = dt.datetime(2017, 1, 1) + dt.timedelta(hours=dice.randrange(24 * 400))
        rows.append((i // 2 if i % 10 == 0 else i, at, f"{lat:.4f}", f"{lon:.4f}"))
    rows += rows[:60] + [(900, None, "41.9", "-87.7"), (901, rows[0][1], None, "-87.7"), (902, rows[0][1], "95", "x")]
    want = brute_force(rows)
    assert len(want) > 3
    found = hotspots(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect())) == want


def test_limits_count_as_near_and_chains_grow(spark):
    day = lambda d, s=0: dt.datetime(2017, 1, 1) + dt.timedelta(days=d, seconds=s)
    rows = [(i, day(7 * i), "10", "20") for i in range(1, 6)]  # each exactly seven days after the last
    rows += [(i, day(7 * i, i), "50", "20") for i in range(11, 16)]  # a second too late
    found = hotspots(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(2, day(7), day(35), 10.0, 10.0, 20.0, 20.0, 5)]


def test_each_incident_goes_to_few_blocks_and_long_hotspots_are_put_together(spark):
    at = dt.datetime(2017, 1, 1)  # made-up incidents 200 m and half a day apart, over 60 km
    rows = [(i, at + dt.timedelta(hours=12 * i), f"{41 + i * 0.0018:.4f}", "-87.7") for i in range(300)]
    (found,) = hotspots(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (found.first_incident_id, found.incidents, found.south, found.ended_at) == (1, 300, 41.0, rows[-1][1])
    points = spark.range(20000).selectExpr("id * 7000000000 AS at", "41 + id * 7919 % 20000 / 4e4 AS latitude", "-87 - id * 104729 % 20000 / 4e4 AS longitude")
    assert 20000 <= Grid(250, 7).spread(points).count() < 3 * 20000


def test_whole_table(spark, tiny_dir, odd_dir):
    for folder in (tiny_dir, odd_dir):
        base = base_incidents(spark, folder).select("incident_id", "date", "latitude", "longitude")
        found = incident_hotspots(spark, folder)
        assert sorted(map(tuple, found.collect())) == brute_force([tuple(r) for r in base.collect()])
    assert hotspots(base.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    found = {tuple(r) for r in connected_components(edges).collect()}
    assert found == {(i, 0) for i in range(41)} | {(100, 99), (99, 99)}
