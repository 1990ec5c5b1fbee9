"""Incremental versions of the weather load and the segment statistics.

The input tables are read as file streams from the folder that holds them,
so a scheduled run picks up whatever landed since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from quarry.operators.aggregates import branch_means
from quarry.operators.validation import split_by_status
from quarry.plans.passengers import BRANCH_ROUTES
from quarry.plans.probes import PROBE_SCHEMA, failed_runs
from quarry.plans.weather import (
    CHECKED_FIELDS,
    daily_valid_counts,
    flatten_responses,
    merge_into_table,
    read_merged_table,
    to_target_rows,
    valid_rows,
    validate_flat,
)
from quarry.schemas import PASSENGER_SCHEMA, WEATHER_RESPONSE_SCHEMA, WEATHER_TARGET_COLUMNS
from quarry.session import ensure_checkpoint_dir, job_dir
from quarry.sources.sinks import child_folders
from quarry.streaming.files import POLL_INTERVAL, batch_folder, run_incremental, stream_file_arrivals, write_batch, write_snapshot


def table_stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``data_dir``.

    A table stored as a folder (``<name>.parquet/part-*.parquet``) streams the
    files landing in that folder; otherwise files named ``<name>*.parquet``
    landing directly in ``data_dir`` are the stream.
    """
    root = data_dir.rstrip("/")
    if f"{name}.parquet" in child_folders(spark, root):
        return stream_file_arrivals(spark, f"{root}/{name}.parquet", "parquet", schema, glob="*.parquet")
    return stream_file_arrivals(spark, root, "parquet", schema, glob=f"{name}*.parquet")


def load_weather_batches(
    stream: DataFrame,
    target: str,
    quarantine: str,
    failed: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = POLL_INTERVAL,
) -> None:
    """Validate each micro-batch of responses and append it.

    Valid rows go to ``target``, rejects (with the failing columns) to
    ``quarantine``, non-200 responses to ``failed``.  Each batch writes its
    own ``load_batch=<id>`` folder in each place, so a replayed batch replaces
    its output and every response is loaded exactly once across restarts.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            ok, bad = split_by_status(batch)
            marked = validate_flat(flatten_responses(ok, ["request_id", "run_date"])).persist()
            write_batch(to_target_rows(marked.filter(F.col("valid"))), target, batch_id)
            write_batch(
                marked.filter(~F.col("valid")).select("request_id", "run_date", "reason", *CHECKED_FIELDS),
                quarantine,
                batch_id,
            )
            write_batch(bad, failed, batch_id)
            marked.unpersist()
        finally:
            batch.unpersist()

    run_incremental(stream, handle, checkpoint, available_now, interval)


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """The rows loaded so far, in target-table order."""
    return spark.read.parquet(target).select(*WEATHER_TARGET_COLUMNS)


def weather_incremental_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One scheduled run of the incremental load over ``data_dir``; returns the target read back.

    Progress is kept in ``root``'s checkpoint: calling again with the same
    ``root`` adds only responses landed since.
    """
    root = root or job_dir(spark, "weather_incremental_load")
    stream = table_stream(spark, data_dir, "weather_responses", WEATHER_RESPONSE_SCHEMA)
    load_weather_batches(
        stream,
        target=f"{root}/target",
        quarantine=f"{root}/quarantine",
        failed=f"{root}/failed",
        checkpoint=f"{root}/checkpoint",
    )
    return read_loaded(spark, f"{root}/target")


def merge_weather_batches(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = POLL_INTERVAL,
) -> None:
    """Merge each micro-batch's valid readings into a date-partitioned target.

    Each (city, date) ends up with one row, the latest request winning; only
    the dates a batch touches are rewritten.  Replaying a batch after a
    failure merges the same rows again and leaves the same table.  Responses
    without a run date stay out: no city-day of the table is theirs.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.filter(F.col("run_date").isNotNull())
        new_rows = valid_rows(dated, ["request_id", "run_date", "requested_at"]).withColumnRenamed(
            "run_date", "todays_date"
        )
        merge_into_table(new_rows, target)

    run_incremental(stream, handle, checkpoint, available_now, interval)


def weather_incremental_merge(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """One scheduled run merging newly landed responses into ``<root>/target``; returns the table."""
    stream = table_stream(spark, data_dir, "weather_responses", WEATHER_RESPONSE_SCHEMA)
    merge_weather_batches(stream, f"{root}/target", f"{root}/checkpoint")
    return read_merged_table(spark, f"{root}/target").select(*WEATHER_TARGET_COLUMNS)


def daily_counts_stream(stream: DataFrame) -> DataFrame:
    """Running valid / rejected counts per run date (no watermark: late rows still count)."""
    ok, _ = split_by_status(stream)
    return daily_valid_counts(validate_flat(flatten_responses(ok, ["request_id", "run_date"])))


def weather_stream_daily_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep the per-date counts up to date as responses land; returns the latest result.

    The aggregate's state is one row per run date, kept in the checkpoint;
    each batch rewrites the complete result.
    """
    root = root or job_dir(spark, "weather_stream_daily_counts")
    stream = table_stream(spark, data_dir, "weather_responses", WEATHER_RESPONSE_SCHEMA)
    result = f"{root}/result"
    run_incremental(
        daily_counts_stream(stream),
        lambda batch, _: write_snapshot(batch, result),
        f"{root}/checkpoint",
        output_mode="complete",
    )
    return spark.read.parquet(result)


def segment_means_stream(stream: DataFrame) -> DataFrame:
    return branch_means(stream, "sex", BRANCH_ROUTES, "age")


def _passenger_stream(spark: SparkSession, data_dir: str, glob: str | None, fmt: str) -> DataFrame:
    if glob or fmt != "parquet":
        return stream_file_arrivals(spark, data_dir, fmt, PASSENGER_SCHEMA, glob=glob)
    return table_stream(spark, data_dir, "passengers", PASSENGER_SCHEMA)


def segment_means_on_arrival(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    glob: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """One scheduled run: branch mean ages over every passenger file landed so far.

    The run processes what has arrived since the last run and stops; the
    checkpoint under ``root`` carries the running sums across runs, and the
    complete result is rewritten after each batch.
    """
    root = root or job_dir(spark, "segment_means_on_arrival")
    result = f"{root}/result"
    run_incremental(
        segment_means_stream(_passenger_stream(spark, data_dir, glob, fmt)),
        lambda batch, _: write_snapshot(batch, result),
        f"{root}/checkpoint",
        output_mode="complete",
    )
    return spark.read.parquet(result)


def start_segment_means(
    spark: SparkSession,
    data_dir: str,
    root: str,
    glob: str | None = None,
    fmt: str = "parquet",
    interval: str = POLL_INTERVAL,
) -> StreamingQuery:
    """Keep branch mean ages up to date, polling ``data_dir`` every ``interval``.

    Returns the running query; the latest complete result is under
    ``<root>/result`` after each batch.
    """
    result = f"{root}/result"
    return run_incremental(
        segment_means_stream(_passenger_stream(spark, data_dir, glob, fmt)),
        lambda batch, _: write_snapshot(batch, result),
        f"{root}/checkpoint",
        available_now=False,
        interval=interval,
        output_mode="complete",
    )


ALERT_SCHEMA = "request_id long, requested_at timestamp_ntz, alert string, failed_calls long"
_OPEN_OUTAGE = "request_id long, requested_at timestamp_ntz, failed_calls long"


def send_outage_alerts(
    stream: DataFrame, alerts: str, state: str, checkpoint: str, available_now: bool = True, interval: str = POLL_INTERVAL
) -> None:
    """Write an alert as soon as the probed endpoint goes down, and one when it is back.

    The calls must arrive in order of time.  What a batch leaves behind is at
    most one row: the last failed call of an outage that is still going on, and
    how many there were.  The next batch starts with that call, so an outage may
    span any number of batches.  Alerts and state have a folder per batch; a
    batch that is run again reads the state before it and replaces its own.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        before = spark.read.schema(_OPEN_OUTAGE).parquet(batch_folder(state, batch_id - 1)).first() if batch_id else None
        calls = batch.select("request_id", "requested_at", "status_code")
        if before:
            still_down = spark.createDataFrame([(before.request_id, before.requested_at, None)], calls.schema)
            calls = calls.union(still_down)
        known = F.col("first.request_id").eqNullSafe(F.lit(before and before.request_id).cast("long"))
        runs = failed_runs(calls).withColumn("known", known & F.lit(before is not None)).checkpoint()
        failed = F.col("failed_calls") + F.when(F.col("known"), F.lit(before.failed_calls - 1 if before else 0)).otherwise(0)
        alert = lambda call, kind, n: [F.col(f"{call}.request_id"), F.col(f"{call}.requested_at"), F.lit(kind).alias("alert"), n.alias("failed_calls")]
        down = runs.filter("NOT known").select(alert("first", "down", F.lit(None).cast("long")))
        up = runs.filter("success IS NOT NULL").select(alert("success", "up", failed))
        write_batch(down.union(up), alerts, batch_id)
        going_on = runs.filter("success IS NULL").select("last.request_id", "last.requested_at", failed.alias("failed_calls"))
        write_batch(going_on, state, batch_id)

    run_incremental(stream, handle, checkpoint, available_now, interval)


def probe_outage_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One scheduled run over the probes that landed since the last; returns all alerts so far.

    Progress, state and alerts are kept under ``root``.
    """
    root = root or job_dir(spark, "probe_outage_alerts")
    stream = table_stream(spark, data_dir, "probe_responses", PROBE_SCHEMA)
    send_outage_alerts(stream, f"{root}/alerts", f"{root}/state", f"{root}/checkpoint")
    return spark.read.schema(f"{ALERT_SCHEMA}, load_batch int").parquet(f"{root}/alerts").drop("load_batch")
