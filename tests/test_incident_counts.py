"""Incident counts kept current from changed reports alone."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from quarry.plans.incidents import read_incidents
from quarry.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from quarry.streaming import incident_counts
from quarry.streaming.incident_counts import INCIDENT_COUNTS_UPKEEP_SQL, incident_counts_upkeep


def _land(df, scratch, source, n):
    """Put ``df`` into the folder ``source`` as one complete file."""
    df.coalesce(1).write.parquet(f"{scratch}/part{n}")
    [name] = [f for f in os.listdir(f"{scratch}/part{n}") if f.endswith(".parquet")]
    os.rename(f"{scratch}/part{n}/{name}", f"{source}/incident_reports_{n}.parquet")


def _report(incident_id, updated, arrest="false", district="001", kind="THEFT", date="01/02/2017 03:04:05 PM"):
    """A report made up for the tests."""
    row = {"incident_id": incident_id, "updated_on": updated, "arrest": arrest, "district": district, "primary_type": kind, "date": date}
    return tuple(row.get(c) for c in INCIDENT_COLUMNS)


def test_counts_equal_a_recount(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(incident_counts_upkeep(spark, folder), INCIDENT_COUNTS_UPKEEP_SQL, folder)


def test_counts_equal_a_recount_however_reports_are_delivered(spark, odd_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(incident_counts, "IDS_PER_RANGE", 3000)
    source, root = f"{scratch_dir}/landing", f"{scratch_dir}/job"
    os.makedirs(source)
    parts = read_incidents(spark, odd_dir).randomSplit([1.0, 3.0, 1.0], seed=5)
    for n, part in enumerate([*parts, parts[0]]):  # the first delivery comes again
        _land(part, scratch_dir, source, n)
        found = incident_counts_upkeep(spark, source, root)
    assert_same(found, INCIDENT_COUNTS_UPKEEP_SQL, odd_dir)
    assert_same(incident_counts_upkeep(spark, source, root), INCIDENT_COUNTS_UPKEEP_SQL, odd_dir)


def test_corrections_move_incidents_and_older_versions_change_nothing(spark, scratch_dir):
    source, root = f"{scratch_dir}/landing", f"{scratch_dir}/job"
    os.makedirs(source)
    may, june = "05/01/2017 01:00:00 PM", "06/01/2017 01:00:00 PM"
    deliveries = [
        ([], []),
        ([_report(1, may), _report(2, may, "true"), _report(None, may)], [("001", "THEFT", "2017-01-01", 2, 1)]),
        ([_report(1, june, "true", None, date="x")], [("001", "THEFT", "2017-01-01", 1, 1), (None, "THEFT", "None", 1, 1)]),
        ([_report(1, may), _report(1, "soon"), _report(2, june, kind="ARSON")], [("001", "ARSON", "2017-01-01", 1, 0), (None, "THEFT", "None", 1, 1)]),
    ]
    for n, (rows, want) in enumerate(deliveries):
        _land(spark.createDataFrame(rows, INCIDENT_SCHEMA), scratch_dir, source, n)
        found = incident_counts_upkeep(spark, source, root).collect()
        assert sorted([(r.district, r.primary_type, str(r.month), r.incidents, r.arrests) for r in found], key=str) == sorted(want, key=str)


def test_a_delivery_run_again_after_a_crash_counts_once(spark, odd_dir, scratch_dir, monkeypatch):
    source, root = f"{scratch_dir}/landing", f"{scratch_dir}/job"
    os.makedirs(source)
    parts = read_incidents(spark, odd_dir).randomSplit([1.0, 1.0], seed=6)
    _land(parts[0], scratch_dir, source, 0)
    incident_counts_upkeep(spark, source, root)
    _land(parts[1], scratch_dir, source, 1)
    with monkeypatch.context() as broken:
        def crash(*_):
            raise RuntimeError("made-up crash between log and counts")

        broken.setattr(incident_counts, "write_batch", crash)
        with pytest.raises(Exception, match="made-up crash"):
            incident_counts_upkeep(spark, source, root)
    assert_same(incident_counts_upkeep(spark, source, root), INCIDENT_COUNTS_UPKEEP_SQL, odd_dir)
