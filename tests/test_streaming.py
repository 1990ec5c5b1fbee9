"""Incremental jobs: files arriving across runs, restarts, and equality with the batch jobs."""

from __future__ import annotations

import os

from compare import _key, assert_same, spark_rows
from quarry.plans import passengers, probes, weather
from quarry.streaming import jobs


def _stage_parts(spark, df, folder, name, parts):
    """Write ``df`` as ``parts`` separate Parquet files named like the table, one per call of the returned function."""
    pieces = df.randomSplit([1.0] * parts, seed=7)
    def land(i):
        tmp = f"{folder}/_incoming_{i}"
        pieces[i].coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(f"{tmp}/{part}", f"{folder}/{name}_{i}.parquet")
    return land


def test_incremental_load_counts_every_row_once_across_runs(spark, small_dir, scratch_dir):
    source = f"{scratch_dir}/landing"
    os.makedirs(source)
    responses = weather.read_responses(spark, small_dir)
    land = _stage_parts(spark, responses, source, "weather_responses", 3)
    root = f"{scratch_dir}/job"
    land(0)
    first = jobs.weather_incremental_load(spark, source, root=root).count()
    again = jobs.weather_incremental_load(spark, source, root=root).count()
    assert again == first
    land(1)
    land(2)
    final = jobs.weather_incremental_load(spark, source, root=root)
    want = weather.load_rows(responses)
    assert sorted(spark_rows(final), key=_key) == sorted(spark_rows(want), key=_key)
    quarantine = spark.read.parquet(f"{root}/quarantine").count()
    failed = spark.read.parquet(f"{root}/failed").count()
    assert final.count() + quarantine + failed == responses.count()


def test_stream_daily_counts_equal_batch(spark, small_dir, scratch_dir):
    source = f"{scratch_dir}/landing"
    os.makedirs(source)
    responses = weather.read_responses(spark, small_dir)
    land = _stage_parts(spark, responses, source, "weather_responses", 2)
    root = f"{scratch_dir}/job"
    land(0)
    jobs.weather_stream_daily_counts(spark, source, root=root)
    land(1)
    got = jobs.weather_stream_daily_counts(spark, source, root=root)
    want = weather.weather_rejects_daily(spark, small_dir)
    assert sorted(spark_rows(got), key=_key) == sorted(spark_rows(want), key=_key)


def test_segment_means_on_arrival_equal_batch(spark, odd_dir, scratch_dir):
    source = f"{scratch_dir}/landing"
    os.makedirs(source)
    people = passengers.read_passengers(spark, odd_dir)
    land = _stage_parts(spark, people, source, "passengers", 2)
    root = f"{scratch_dir}/job"
    land(0)
    jobs.segment_means_on_arrival(spark, source, root=root)
    land(1)
    got = jobs.segment_means_on_arrival(spark, source, root=root)
    want = passengers.branch_mean_ages(spark, odd_dir).select(*got.columns)
    assert sorted(spark_rows(got), key=_key) == sorted(spark_rows(want), key=_key)


def test_replayed_batch_after_a_crash_is_counted_once(spark, small_dir, scratch_dir):
    from pyspark.sql import functions as F

    from quarry.schemas import WEATHER_RESPONSE_SCHEMA
    from quarry.streaming.files import run_incremental, stream_file_arrivals, write_batch

    source = f"{scratch_dir}/landing"
    os.makedirs(source)
    responses = weather.read_responses(spark, small_dir)
    land = _stage_parts(spark, responses, source, "weather_responses", 2)
    land(0)
    land(1)
    out_a, out_b, checkpoint = f"{scratch_dir}/a", f"{scratch_dir}/b", f"{scratch_dir}/cp"
    crashed = []

    def handle(batch, batch_id):
        write_batch(batch.select("request_id"), out_a, batch_id)
        if not crashed:
            crashed.append(batch_id)
            raise RuntimeError("made-up crash between two writes")
        write_batch(batch.select("request_id"), out_b, batch_id)

    def stream():
        return stream_file_arrivals(spark, source, "parquet", WEATHER_RESPONSE_SCHEMA, glob="weather_responses*.parquet", max_files_per_batch=1)

    try:
        run_incremental(stream(), handle, checkpoint)
    except Exception:
        pass
    run_incremental(stream(), handle, checkpoint)
    for out in (out_a, out_b):
        assert spark.read.parquet(out).count() == responses.count()
        assert spark.read.parquet(out).select("load_batch").distinct().count() == 2
    assert spark.read.parquet(out_a).groupBy("request_id").count().agg(F.sum("count")).first()[0] == responses.count()


def test_append_unseen_skips_rows_already_written(spark, scratch_dir):
    from quarry.sources.jdbc import TableRef
    from quarry.streaming.files import append_unseen

    target = TableRef(f"{scratch_dir}/t")
    spark.createDataFrame([(1, "a")], "id bigint, v string").write.parquet(target.location)
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id bigint, v string")
    append_unseen(batch, target, ["id"])
    append_unseen(batch, target, ["id"])
    assert sorted(r.id for r in target.read(spark).collect()) == [1, 2, 3]


def test_table_stored_as_a_folder_streams_its_part_files(spark, small_dir, scratch_dir):
    people = passengers.read_passengers(spark, small_dir)
    people.repartition(3).write.parquet(f"{scratch_dir}/data/passengers.parquet")
    got = jobs.segment_means_on_arrival(spark, f"{scratch_dir}/data", root=f"{scratch_dir}/job")
    want = passengers.branch_mean_ages(spark, small_dir).select(*got.columns)
    assert sorted(spark_rows(got), key=_key) == sorted(spark_rows(want), key=_key)


def test_polling_stream_picks_up_new_files_while_running(spark, odd_dir, scratch_dir):
    source = f"{scratch_dir}/landing"
    os.makedirs(source)
    people = passengers.read_passengers(spark, odd_dir)
    land = _stage_parts(spark, people, source, "passengers", 2)
    land(0)
    root = f"{scratch_dir}/job"
    query = jobs.start_segment_means(spark, source, root, interval="1 second")
    try:
        query.processAllAvailable()
        land(1)
        query.processAllAvailable()
        got = spark.read.parquet(f"{root}/result")
        want = passengers.branch_mean_ages(spark, odd_dir).select(*got.columns)
        assert sorted(spark_rows(got), key=_key) == sorted(spark_rows(want), key=_key)
    finally:
        query.stop()


def test_incremental_merge_equals_the_batch_merge(spark, small_dir, scratch_dir):
    source = f"{scratch_dir}/landing"
    os.makedirs(source)
    responses = weather.read_responses(spark, small_dir)
    land = _stage_parts(spark, responses, source, "weather_responses", 3)
    root = f"{scratch_dir}/job"
    existing = spark.read.parquet(f"{small_dir}/weather_loaded.parquet")
    existing.write.partitionBy("todays_date").parquet(f"{root}/target")
    land(0)
    jobs.weather_incremental_merge(spark, source, root)
    land(1)
    land(2)
    got = jobs.weather_incremental_merge(spark, source, root)
    again = jobs.weather_incremental_merge(spark, source, root)
    new_rows = weather.valid_rows(responses, ["request_id", "run_date", "requested_at"]).withColumnRenamed("run_date", "todays_date")
    want = weather.merge_into_target(new_rows, existing)
    assert sorted(spark_rows(got), key=_key) == sorted(spark_rows(want), key=_key)
    assert again.count() == got.count()


def test_outage_alerts_do_not_depend_on_the_batches(spark, small_dir, odd_dir, scratch_dir):
    for n, folder in enumerate((small_dir, odd_dir)):
        calls = probes.read_probes(spark, folder).orderBy("requested_at", "request_id").collect()
        source, root = f"{scratch_dir}/landing{n}", f"{scratch_dir}/job{n}"
        os.makedirs(source)
        cuts = [0, 1, 2, 3, *range(17, len(calls), max(len(calls) // 12, 1)), len(calls)]
        for k, (start, end) in enumerate(zip(cuts, cuts[1:])):
            part = spark.createDataFrame(calls[start:end], probes.PROBE_SCHEMA)
            part.coalesce(1).write.parquet(f"{scratch_dir}/part{n}-{k}")
            [name] = [f for f in os.listdir(f"{scratch_dir}/part{n}-{k}") if f.endswith(".parquet")]
            os.rename(f"{scratch_dir}/part{n}-{k}/{name}", f"{source}/probe_responses_{k}.parquet")
            found = jobs.probe_outage_alerts(spark, source, root)
        assert_same(found, probes.PROBE_OUTAGE_ALERTS_SQL, folder)
        assert_same(jobs.probe_outage_alerts(spark, source, root), probes.PROBE_OUTAGE_ALERTS_SQL, folder)
