"""Incident and arrest counts that follow new and corrected reports.

A delivery changes only what it brings: of each report the version that counts
now, and the one that it replaces, go to a log.  The counts gain the first and
lose the second.  Earlier deliveries are looked up in the log, and there only in
the ranges of ids that the new one touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.times import parse_timestamp
from quarry.plans.incidents import is_arrest, us12_sql
from quarry.schemas import INCIDENT_SCHEMA
from quarry.session import job_dir
from quarry.sources.sinks import child_folders
from quarry.streaming.files import POLL_INTERVAL, batch_folder, run_incremental, write_batch
from quarry.streaming.jobs import table_stream

#: Consecutive ids that share a folder of the log.
IDS_PER_RANGE = 1_000_000

#: Fields in the order that decides which version of a report counts: the greatest, NULL lowest.
_VERSION = "struct<updated: timestamp, arrest: string, date: string, district: string, primary_type: string>"
_LOG = f"incident_id long, now {_VERSION}, before {_VERSION}"
_COUNTS = "district string, primary_type string, month date, incidents long, arrests long"


def changed_versions(delivered: DataFrame, known: DataFrame) -> DataFrame:
    """``incident_id``, ``now``, ``before`` of the reports that ``delivered`` adds or corrects.

    Both inputs have ``incident_id`` and ``version``.  Copies and versions older
    than a known one change nothing.  One aggregation compares them, so a report
    delivered very often is reduced in each task first.
    """
    both = delivered.select("incident_id", "version", F.lit(False).alias("known")).union(
        known.select("incident_id", "version", F.lit(True))
    )
    newest = both.groupBy("incident_id").agg(
        F.max("version").alias("now"), F.max(F.when(F.col("known"), F.col("version"))).alias("before")
    )
    return newest.filter(~F.col("now").eqNullSafe(F.col("before")))


def updated_counts(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """``counts`` with the new versions of ``changes`` added and the replaced ones taken out."""

    def part(version: str, sign: int):
        fields = [F.col(f"{version}.{c}").alias(c) for c in ("district", "primary_type", "date", "arrest")]
        return F.struct(*fields, F.lit(sign).alias("sign"))

    replaced = F.when(F.col("before").isNotNull(), part("before", -1))
    signed = changes.select(F.inline(F.array_compact(F.array(part("now", 1), replaced))))
    steps = signed.select(
        "district",
        "primary_type",
        F.trunc(parse_timestamp("date"), "month").alias("month"),
        F.col("sign").cast("long").alias("incidents"),
        F.when(is_arrest(), F.col("sign")).otherwise(0).cast("long").alias("arrests"),
    )
    totals = counts.union(steps).groupBy("district", "primary_type", "month")
    return totals.agg(F.sum("incidents").alias("incidents"), F.sum("arrests").alias("arrests")).filter("incidents > 0")


def keep_incident_counts(
    stream: DataFrame, counts: str, log: str, checkpoint: str, available_now: bool = True, interval: str = POLL_INTERVAL
) -> None:
    """Bring the counts up to date after each micro-batch of reports.

    Log and counts have a folder per batch.  A batch that is run again reads
    those before it and replaces its own, so no delivery is lost or counted
    twice.  The newest folder of ``counts`` holds the whole table; older ones
    serve only to look back.  Reports without an id are left out, because no
    correction could find them.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = F.struct(parse_timestamp("updated_on").alias("updated"), "arrest", "date", "district", "primary_type")
        id_range = F.expr(f"incident_id div {IDS_PER_RANGE}").alias("id_range")
        delivered = batch.filter("incident_id IS NOT NULL").select("incident_id", version.alias("version"), id_range)
        if batch_id:
            touched = [row.id_range for row in delivered.select("id_range").distinct().collect()]  # one number per million ids
            earlier = spark.read.schema(f"{_LOG}, load_batch int, id_range long").parquet(log)
            known = earlier.filter((F.col("load_batch") < batch_id) & F.col("id_range").isin(touched))
            before = spark.read.schema(_COUNTS).parquet(batch_folder(counts, batch_id - 1))
        else:
            known, before = spark.createDataFrame([], _LOG), spark.createDataFrame([], _COUNTS)
        changes = changed_versions(delivered, known.select("incident_id", F.col("now").alias("version")))
        mine = batch_folder(log, batch_id)
        (
            changes.withColumn("id_range", id_range)
            .hint("rebalance", "id_range")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("id_range")
            .parquet(mine)
        )
        write_batch(updated_counts(before, spark.read.schema(f"{_LOG}, id_range long").parquet(mine)), counts, batch_id)

    run_incremental(stream, handle, checkpoint, available_now, interval)


def read_counts(spark: SparkSession, counts: str) -> DataFrame:
    """The counts after the last batch; no rows before the first."""
    batches = [int(name.partition("=")[2]) for name in child_folders(spark, counts) if name.startswith("load_batch=")]
    if not batches:
        return spark.createDataFrame([], _COUNTS)
    return spark.read.schema(_COUNTS).parquet(batch_folder(counts, max(batches)))


def incident_counts_upkeep(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One scheduled run over the reports that landed since the last; returns the counts.

    There is one row per district, primary type and month of the incident (NULL
    if its time doesn't parse).  Progress, log and counts are kept under ``root``.
    """
    root = root or job_dir(spark, "incident_counts_upkeep")
    stream = table_stream(spark, data_dir, "incident_reports", INCIDENT_SCHEMA)
    keep_incident_counts(stream, f"{root}/counts", f"{root}/log", f"{root}/checkpoint")
    return read_counts(spark, f"{root}/counts")


# ---------------------------------------------------------------- statement (DuckDB)

INCIDENT_COUNTS_UPKEEP_SQL = (
    "WITH v AS (SELECT *, " + us12_sql("updated_on") + " AS u, " + us12_sql("date") + " AS d FROM incident_reports), "
    "c AS (SELECT * FROM v WHERE incident_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY incident_id "
    "ORDER BY u DESC NULLS LAST, arrest DESC NULLS LAST, date DESC NULLS LAST, district DESC NULLS LAST, "
    "primary_type DESC NULLS LAST) = 1) "
    "SELECT district, primary_type, date_trunc('month', d)::DATE AS month, count(*)::BIGINT AS incidents, "
    "(count(*) FILTER (WHERE arrest = 'true'))::BIGINT AS arrests FROM c GROUP BY ALL"
)
