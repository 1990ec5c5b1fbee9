"""Checks of the weather load: days without readings, what was known before, and rows that differ from their source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.weather import flatten_responses, newest_readings, read_responses, valid_rows, validate_flat
from quarry.schemas import WEATHER_TARGET_COLUMNS, WEATHER_TARGET_SCHEMA
from quarry.session import ensure_checkpoint_dir
from quarry.sources.files import read_table


def coverage_gaps(responses: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a city has no valid reading, to hand to a backfill.

    The calendar runs from the first to the last ``run_date`` of all cities.
    ``requests`` counts the calls made for a gap's days and ``last_status`` is
    the status of the newest one, NULL without a response.  Calls are reduced
    to one row each first; windows then order the days of a city.
    """
    ensure_checkpoint_dir(responses.sparkSession)
    answered = F.col("status_code").eqNullSafe(200)
    bodies = responses.withColumn("body", F.when(answered, F.col("body")))
    marked = validate_flat(flatten_responses(bodies, ["city_query", "run_date", "request_id", "requested_at", "status_code"]))
    calls = (
        marked.filter("city_query IS NOT NULL")
        .groupBy("city_query", "run_date", "request_id")
        .agg(F.bool_or(F.col("valid") & answered).alias("valid"), F.max(F.struct("requested_at", "request_id", "status_code")).alias("call"))
        .checkpoint()
    )
    span = responses.agg(F.min("run_date").alias("first"), F.max("run_date").alias("last")).first()
    if span.first is None:
        return calls.limit(0).selectExpr(
            "city_query", "run_date AS first_day", "run_date AS last_day", "0 AS days", "0L AS requests", "call.status_code AS last_status"
        )
    calendar = F.explode(F.sequence(F.lit(span.first), F.lit(span.last))).alias("run_date")
    days = calls.select("city_query").distinct().select("city_query", calendar)
    covered = calls.filter("valid").select("city_query", "run_date").distinct()
    # Consecutive days keep the same distance to their place among the uncovered ones.
    place = F.row_number().over(Window.partitionBy("city_query").orderBy("run_date"))
    missing = days.join(covered, ["city_query", "run_date"], "left_anti").withColumn("gap", F.date_sub("run_date", place))
    return (
        missing.join(calls, ["city_query", "run_date"], "left")
        .groupBy("city_query", "gap")
        .agg(
            F.min("run_date").alias("first_day"),
            F.max("run_date").alias("last_day"),
            F.count_distinct("request_id").alias("requests"),
            F.max("call").getField("status_code").alias("last_status"),
        )
        .select(
            "city_query", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).alias("days"), "requests", "last_status"
        )
    )


def last_known_readings(responses: DataFrame) -> DataFrame:
    """Every call without a valid reading, next to the last one its city had before it.

    A reading counts as known only from the moment after it was made; of several
    made at once the greatest ``request_id`` wins.  Copies of a call count once.
    It is looked up among the city's calls of the same day first, then among the
    last readings of earlier days, so no task orders more than a city's calls of
    one day, or one row per day.
    """
    ensure_checkpoint_dir(responses.sparkSession)
    answered = F.col("status_code").eqNullSafe(200)
    call = ["request_id", "city_query", "run_date", "requested_at", "status_code"]
    marked = validate_flat(flatten_responses(responses.withColumn("body", F.when(answered, F.col("body"))), call))
    reading = F.struct(
        F.col("requested_at").alias("reading_at"),
        F.col("request_id").alias("reading_id"),
        F.col("temp").cast("float").alias("temp"),
        F.col("humidity").cast("float").alias("humidity"),
        "weather",
    )
    valid = F.col("valid") & answered
    calls = marked.select(*call, F.to_date("requested_at").alias("day"), valid.alias("valid"), F.when(valid, reading).alias("reading"))
    calls = calls.dropDuplicates(["request_id"]).checkpoint()

    # At one moment, calls without a reading come first: they don't know the others yet.
    order = Window.partitionBy("city_query", "day").orderBy("requested_at", "valid", "request_id")
    same_day = F.last("reading", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    days = calls.groupBy("city_query", "day").agg(F.max("reading").alias("latest"))
    earlier = Window.partitionBy("city_query").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("city_query", "day", F.last("latest", ignorenulls=True).over(earlier).alias("earlier"))
    missing = calls.withColumn("same_day", same_day).filter("NOT valid").join(days, ["city_query", "day"], "left")
    known = F.when(F.col("city_query").isNotNull(), F.coalesce("same_day", "earlier"))
    return missing.withColumn("known", known).select(
        *call, *[F.col(f"known.{c}").alias(c) for c in ("reading_id", "reading_at", "temp", "humidity", "weather")]
    )


def weather_last_known_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every call that brought no valid reading, what to show instead."""
    return last_known_readings(read_responses(spark, data_dir))


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days for which a city has no valid weather reading, as date ranges."""
    return coverage_gaps(read_responses(spark, data_dir))


def source_readings(responses: DataFrame) -> DataFrame:
    """What the target table should hold: the newest valid response of each city and day."""
    new_rows = valid_rows(responses, ["request_id", "run_date", "requested_at"])
    return newest_readings(new_rows.withColumnRenamed("run_date", "todays_date"))


def audit_load(readings: DataFrame, loaded: DataFrame) -> DataFrame:
    """City-days whose loaded rows are missing, repeated, unexpected, or unlike their reading.

    ``readings`` holds one row per city and day.  Both sides are stacked and
    equal rows counted together, so nothing is joined; NULL equals NULL and NaN
    equals NaN.
    """
    source = readings.select(*WEATHER_TARGET_COLUMNS, F.lit(1).alias("source"), F.lit(0).alias("loaded"))
    stacked = source.union(loaded.select(*WEATHER_TARGET_COLUMNS, F.lit(0), F.lit(1)))
    rows = stacked.groupBy(*WEATHER_TARGET_COLUMNS).agg(F.sum("source").alias("source"), F.sum("loaded").alias("loaded"))
    return (
        rows.groupBy("city", "todays_date")
        .agg(
            (F.sum("source") > 0).alias("has_source"),
            F.sum("loaded").alias("loaded_rows"),
            F.sum(F.when(F.col("source") > 0, F.col("loaded")).otherwise(0)).alias("matching_rows"),
        )
        .filter(~(F.col("has_source") & (F.col("loaded_rows") == 1) & (F.col("matching_rows") == 1)))
    )


def weather_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the loaded weather table against the newest valid response of each city and day."""
    readings = source_readings(read_responses(spark, data_dir))
    return audit_load(readings, read_table(spark, data_dir, "weather_loaded", WEATHER_TARGET_SCHEMA))
