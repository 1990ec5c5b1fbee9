"""Physical plans: pruning, pushdown, broadcast lookups, single passes, no Python."""

from __future__ import annotations

from quarry.plans import accounts, incidents, prose, stations, weather


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_incident_aggregates_read_only_needed_columns(spark, small_dir):
    plan = _plan(incidents.arrest_share(spark, small_dir))
    assert "ReadSchema: struct<date:string,arrest:string>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_equality_filters_reach_the_scan(spark, small_dir):
    df = incidents.read_incidents(spark, small_dir).filter("primary_type = 'THEFT'").select("incident_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(primary_type), EqualTo(primary_type,THEFT)]" in plan


def test_station_lookup_is_broadcast(spark, small_dir):
    enriched = incidents.enrich_with_stations(incidents.base_incidents(spark, small_dir), stations.read_stations(spark, small_dir))
    plan = _plan(enriched)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_single_scan_for_multi_measure_aggregates(spark, small_dir):
    for df in (incidents.arrest_share(spark, small_dir), prose.line_term_counts(spark, small_dir)):
        assert _plan(df).count("FileScan") == 1


def test_year_over_year_needs_no_self_join(spark, small_dir):
    plan = _plan(incidents.district_year_over_year(spark, small_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_accounts_are_not_shuffled_for_the_pairing(spark, small_dir):
    plan = _plan(accounts.role_account_pairs(spark, small_dir))
    assert "BroadcastHashJoin" in plan


def test_documents_are_parsed_once_per_row(spark, small_dir):
    plan = _plan(weather.weather_flatten(spark, small_dir))
    assert plan.count("from_json(") == 1
    # Filtering on validity must not copy the parse into the scan's Filter.
    for df in (weather.weather_latest_per_city(spark, small_dir), weather.weather_city_daily_changes(spark, small_dir)):
        assert _plan(df).count("from_json(") == 1


def test_branch_means_in_one_scan(spark, small_dir):
    from quarry.plans import passengers

    assert _plan(passengers.branch_mean_ages(spark, small_dir)).count("FileScan") == 1


def test_merges_parse_documents_once(spark, small_dir):
    new_rows = weather.valid_rows(weather.read_responses(spark, small_dir), ["request_id", "run_date", "requested_at"])
    assert _plan(new_rows).count("from_json(") == 1
    new_rows = new_rows.withColumnRenamed("run_date", "todays_date")
    existing = spark.createDataFrame([], weather.WEATHER_TARGET_SCHEMA)
    # The merge reads the parsed rows from their checkpoint.
    assert "from_json(" not in _plan(weather.merge_into_target(new_rows, existing))
