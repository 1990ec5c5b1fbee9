"""Reusable DataFrame steps that no single job test pins down."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from quarry.functions.documents import array_element, is_nan
from quarry.operators.filters import filter_contains, filter_equals, filter_on_day, with_columns_once
from quarry.operators.ranking import limit_rows
from quarry.sources.files import scan_parquet


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_with_columns_once_equals_with_columns(spark):
    rows = [
        (1, "01/02/2018 03:04:05 PM", "a"),
        (2, "not a time", "b"),
        (3, None, None),
        (3, None, None),
        (4, "12/31/2018 11:59:59 PM", "a"),
    ]
    df = spark.createDataFrame(rows, "id long, t string, k string")
    parsed = F.try_to_timestamp(F.col("t"), F.lit("MM/dd/yyyy hh:mm:ss a"))
    derived = {"t": parsed, "year": F.year(parsed)}
    got = with_columns_once(df, derived)
    want = df.withColumns(derived)
    assert got.columns == want.columns == ["id", "t", "k", "year"]
    assert got.schema == want.schema
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    cutoff = F.lit(dt.datetime(2018, 6, 1))
    assert sorted(got.filter(F.col("t") <= cutoff).collect()) == sorted(want.filter(F.col("t") <= cutoff).collect())


def test_with_columns_once_keeps_pushdown_and_evaluates_once(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "incident_reports.parquet"))
    parsed = F.try_to_timestamp(F.col("date"), F.lit("MM/dd/yyyy hh:mm:ss a"))
    df = (
        with_columns_once(raw, {"date": parsed})
        .filter(F.col("date") <= F.lit(dt.datetime(2018, 11, 11)))
        .filter(F.col("primary_type") == "THEFT")
        .select("incident_id", "date")
    )
    plan = _plan(df)
    assert plan.count("gettimestamp(") == 1
    assert "EqualTo(primary_type,THEFT)" in plan
    assert "ReadSchema: struct<incident_id:bigint,date:string,primary_type:string>" in plan


def test_row_filters_match_exactly(spark):
    rows = [(1, "K. ran", dt.datetime(2018, 1, 2)), (2, "k. ran ", dt.datetime(2018, 1, 2, 23, 59, 59)), (3, "Kx", dt.datetime(2018, 1, 3)), (4, None, None)]
    df = spark.createDataFrame(rows, "id long, text string, at timestamp")
    ids = lambda found: sorted(r.id for r in found.collect())
    assert ids(filter_equals(df, "text", "k. ran")) == [] and ids(filter_equals(df, "text", "Kx")) == [3]
    assert ids(filter_contains(df, "text", "K.")) == [1]
    assert ids(filter_on_day(df, "at", "2018-01-02")) == [1]
    assert ids(filter_on_day(df, "at", "2018-01-02", whole_day=True)) == [1, 2]
    assert ids(limit_rows(df, 2, [F.col("id").desc()])) == [3, 4] and limit_rows(df, 9).count() == 4


def test_missing_elements_and_numbers(spark, scratch_dir):
    df = spark.createDataFrame([([7, 8], float("nan")), ([], 1.0), (None, None)], "items array<int>, x double")
    df.coalesce(1).write.parquet(f"{scratch_dir}/table")
    found = scan_parquet(spark, f"{scratch_dir}/table").select(array_element("items", 1), is_nan("x")).collect()
    assert sorted(map(tuple, found), key=str) == [(8, True), (None, False), (None, False)]
