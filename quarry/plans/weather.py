"""Weather ETL: API responses -> dated landing zone -> flat rows -> validated load.

A *usable* response has status 200 and a JSON object body (on one line or
pretty-printed; the bare token ``NaN`` is a number).  Flattening maps document
paths to the eleven target columns; a missing key, JSON null, an empty or
missing ``weather`` array, or a value of the wrong kind gives NULL.  Text is
kept as sent.  A row is *valid* when no field is NULL and none of the seven
measures is NaN; other rows are quarantined with the names of the failing
columns.  Valid rows are narrowed to the 32-bit floats of the target table.

Documents are parsed by ``from_json`` with a declared schema -- a JVM
expression inside the scan's code-generated stage -- never by Python code.
Failed responses are kept as rows rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from quarry.functions.documents import variant_number, variant_text
from quarry.functions.times import stamp_run_date
from quarry.operators.dedup import duplicate_keys, latest_per_key
from quarry.operators.filters import with_columns_once
from quarry.operators.sets import cached_scan
from quarry.operators.validation import mark_valid, split_by_status
from quarry.schemas import (
    WEATHER_DOCUMENT_SCHEMA,
    WEATHER_RESPONSE_SCHEMA,
    WEATHER_TARGET_COLUMNS,
    WEATHER_TARGET_SCHEMA,
)
from quarry.session import ensure_checkpoint_dir, job_dir
from quarry.sources.files import read_table
from quarry.sources.sinks import append_table, child_folders, empty_dates, ensure_table, land_by_date, read_landed

# Target column <- document path.  ``todays_date`` is the run date, not a path.
FIELD_PATHS = {
    "city": "name",
    "country": "sys.country",
    "latitude": "coord.lat",
    "longitude": "coord.lon",
    "humidity": "main.humidity",
    "pressure": "main.pressure",
    "min_temp": "main.temp_min",
    "max_temp": "main.temp_max",
    "temp": "main.temp",
}
MEASURES = ["latitude", "longitude", "humidity", "pressure", "min_temp", "max_temp", "temp"]
# Validation order of the fields, as reported in ``reason``.
CHECKED_FIELDS = [
    "city",
    "country",
    "latitude",
    "longitude",
    "humidity",
    "pressure",
    "min_temp",
    "max_temp",
    "temp",
    "weather",
]

# What the landing zone holds per response (the run date is the folder).
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_responses", WEATHER_RESPONSE_SCHEMA)


def parse_document(body: Column | str = "body") -> Column:
    """The body as a weather document struct; NULL when it is not a JSON object."""
    body = F.col(body) if isinstance(body, str) else body
    return F.from_json(body, WEATHER_DOCUMENT_SCHEMA, _JSON_OPTIONS)


def flat_fields(doc: Column) -> list[Column]:
    """The ten document fields, measures as doubles (NaN kept)."""
    out = []
    for name in CHECKED_FIELDS:
        if name == "weather":
            out.append(variant_text(F.get(doc["weather"], 0)["description"]).alias("weather"))
            continue
        node = doc
        for part in FIELD_PATHS[name].split("."):
            node = node[part]
        read = variant_number if name in MEASURES else variant_text
        out.append(read(node).alias(name))
    return out


def flatten_responses(ok: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flatten usable responses: ``keep`` columns, ``run_date`` and the ten fields."""
    keep = keep if keep is not None else ["request_id", "run_date"]
    # Parse once into a struct column, then read its fields.  The fields are
    # derived once per row, so a later validity filter does not parse every
    # document a second time; filters on the ``keep`` columns reach the scan.
    parsed = ok.select(*keep, parse_document("body").alias("__doc"))
    fields = dict(zip(CHECKED_FIELDS, flat_fields(F.col("__doc"))))
    return with_columns_once(parsed, fields).drop("__doc")


def validate_flat(flat: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reason`` (failing columns in field order, NULL when valid)."""
    return mark_valid(flat, CHECKED_FIELDS, nan_checked=MEASURES)


def to_target_rows(valid: DataFrame) -> DataFrame:
    """Valid rows in target-table order and types (measures narrowed to 32-bit floats)."""
    renamed = valid.withColumnRenamed("run_date", "todays_date") if "todays_date" not in valid.columns else valid
    return renamed.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in WEATHER_TARGET_SCHEMA.fields]
    )


def valid_rows(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid flattened rows of usable responses, before narrowing."""
    ok, _ = split_by_status(responses)
    marked = validate_flat(flatten_responses(ok, keep))
    return marked.filter(F.col("valid"))


def load_rows(responses: DataFrame) -> DataFrame:
    """What the daily load appends: valid rows in target form, one per valid response row."""
    return to_target_rows(valid_rows(responses))


def condition_fields(ok: DataFrame) -> DataFrame:
    """Nested optional fields: wind gust and the weather conditions."""
    parsed = ok.select("request_id", parse_document("body").alias("__doc"))
    doc = F.col("__doc")
    conditions = doc["weather"]
    return parsed.select(
        "request_id",
        variant_number(doc["wind"]["gust"]).alias("wind_gust"),
        F.when(conditions.isNotNull(), F.size(conditions)).alias("condition_count"),
        variant_text(F.get(conditions, 0)["description"]).alias("first_condition"),
        variant_text(F.get(conditions, 1)["description"]).alias("second_condition"),
    )


def newest_readings(new_rows: DataFrame) -> DataFrame:
    """One target row per (city, date): of the latest ``requested_at``, ties to the greatest ``request_id``."""
    return to_target_rows(
        latest_per_key(new_rows, ["city", "todays_date"], [F.col("requested_at"), F.col("request_id")])
    )


def merge_into_target(new_rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Rerun-safe merge: one new row per (city, date) replaces every existing row of that city-day.

    ``new_rows`` carries ``requested_at`` and ``request_id``; the latest
    request wins.  Existing rows of other city-days are kept as they are,
    duplicates included.  The replaced keys are removed with an anti join
    (a shuffle on city and date, where AQE splits a hot city).  The winning
    rows are checkpointed, because both the join and the union read them.
    """
    ensure_checkpoint_dir(new_rows.sparkSession)
    fresh = newest_readings(new_rows).checkpoint()
    keys = fresh.select("city", "todays_date")
    kept = existing.join(keys, ["city", "todays_date"], "left_anti")
    return kept.select(*WEATHER_TARGET_COLUMNS).unionByName(fresh)


# A merged table keeps, next to the eleven target columns, the request that
# produced each row, so later merges know which reading is the newest.
MERGED_TABLE_SCHEMA = T.StructType(
    list(WEATHER_TARGET_SCHEMA.fields)
    + [T.StructField("requested_at", T.TimestampNTZType()), T.StructField("request_id", T.LongType())]
)


def read_merged_table(spark: SparkSession, target: str) -> DataFrame:
    """A date-partitioned weather table; rows loaded without request details read them as NULL."""
    return spark.read.schema(MERGED_TABLE_SCHEMA).option("basePath", target).parquet(target)


def merge_into_table(new_rows: DataFrame, target: str) -> None:
    """Merge new readings into a target table partitioned by ``todays_date``, in place.

    For every (city, date) with new rows the newest reading wins -- latest
    ``requested_at``, then greatest ``request_id`` -- among the new rows and
    the rows earlier merges left in the table; rows loaded without request
    details rank lowest.  Other rows stay as they are.  Only the dates present
    in ``new_rows`` are read and rewritten (dynamic partition overwrite), so a
    daily merge costs one day of the table, and merging the same rows twice
    leaves the same table.  The new rows are checkpointed, so they are parsed
    once for all the steps that read them; so are the merged days before they
    replace their folders, because a job may not overwrite files it reads.
    Readings without a date belong to no folder: they raise a ``ValueError``.
    """
    spark = new_rows.sparkSession
    ensure_checkpoint_dir(spark)
    keys = ["city", "todays_date"]
    order = [F.col("requested_at"), F.col("request_id")]
    columns = [f.name for f in MERGED_TABLE_SCHEMA.fields]
    incoming = new_rows.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in MERGED_TABLE_SCHEMA.fields]
    ).checkpoint()
    dates = [r[0] for r in incoming.select("todays_date").distinct().collect()]
    if None in dates:
        raise ValueError("readings without todays_date can't be merged into a table partitioned by it")
    present = child_folders(spark, target)
    folders = [f"{target.rstrip('/')}/todays_date={d}" for d in dates if f"todays_date={d}" in present]
    if folders:
        existing = (
            spark.read.schema(MERGED_TABLE_SCHEMA).option("basePath", target).parquet(*folders).select(*columns)
        )
    else:
        existing = spark.createDataFrame([], MERGED_TABLE_SCHEMA)
    touched = incoming.select(*keys).distinct()
    kept = existing.join(touched, keys, "left_anti")
    contenders = existing.filter(F.col("requested_at").isNotNull()).join(touched, keys, "left_semi").unionByName(incoming)
    winners = latest_per_key(contenders, keys, order).select(*columns)
    merged = kept.unionByName(winners).checkpoint(eager=True)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("todays_date").parquet(target)


# ---------------------------------------------------------------- load steps


def land_responses(responses: DataFrame, landing: str) -> None:
    """Land bodies of status-200 responses in one folder per run date (rerun replaces those dates)."""
    ok, _ = split_by_status(responses)
    land_by_date(ok.select("run_date", "request_id", "requested_at", "body"), landing, "run_date")


def weather_etl(
    responses: DataFrame,
    landing: str,
    target: str,
    quarantine: str,
    failed: str,
    run_dates: str | list[str] | None = None,
) -> DataFrame:
    """Land, flatten, validate and load one batch of responses.

    ``run_dates`` limits the batch to those run dates (a daily run passes its
    own date; a backfill several); by default every response is processed.

    1. Responses that are not status 200 are kept in ``failed`` as rows.
    2. Bodies of the others are landed per run date.
    3. The landed documents of those dates are flattened and validated.
    4. Rejects go to ``quarantine`` with the failing column names.
    5. The target table is created if missing (existing rows kept) and the
       valid rows are appended by column name.

    ``failed``, the landing zone and ``quarantine`` are partitioned by run
    date, and a rerun replaces exactly the dates it covers: the dates in
    ``run_dates``, or else those of ``responses``.  A covered date without
    failures (or rejects) ends up with none.  When no call of a date succeeds,
    the documents landed for it earlier stay, with their rejects.  Documents
    without a run date are rejected for that reason.  The target is a plain
    append (use :func:`merge_into_target` for rerun-safe loads).

    Returns the appended rows.
    """
    spark = responses.sparkSession
    if run_dates is not None:
        wanted = [run_dates] if isinstance(run_dates, str) else list(run_dates)
        responses = responses.filter(F.col("run_date").isin([stamp_run_date(d) for d in wanted]))
    # One short row per calendar day, fetched to plan the reads and writes below.
    per_date = responses.groupBy("run_date").agg(
        F.count_if(F.col("status_code").eqNullSafe(200)).alias("ok"), F.count(F.lit(1)).alias("calls")
    ).collect()
    covered = wanted if run_dates is not None else [r.run_date for r in per_date]
    with_failures = [r.run_date for r in per_date if r.calls > r.ok]
    landed_dates = [r.run_date for r in per_date if r.ok]
    _, bad = split_by_status(responses)
    land_by_date(bad, failed, "run_date", fmt="parquet")
    empty_dates(bad, failed, "run_date", covered, with_failures)
    land_responses(responses, landing)
    # Read back only the folders of this batch's dates.
    landed = read_landed(spark, landing, LANDED_SCHEMA, "run_date", landed_dates)
    checked = mark_valid(
        flatten_responses(landed, ["request_id", "run_date"]), ["run_date", *CHECKED_FIELDS], nan_checked=MEASURES
    )
    # Parsed once, used by the writes below (recomputed from the landing
    # zone if an executor holding it is lost).
    with cached_scan(checked) as marked:
        rejects = marked.filter(~F.col("valid")).select("request_id", "run_date", "reason", *CHECKED_FIELDS)
        land_by_date(rejects, quarantine, "run_date", fmt="parquet")
        with_rejects = [r.run_date for r in rejects.select("run_date").distinct().collect()]
        empty_dates(rejects, quarantine, "run_date", landed_dates, with_rejects)
        ensure_table(spark, target, WEATHER_TARGET_SCHEMA)
        append_table(to_target_rows(marked.filter(F.col("valid"))), target, WEATHER_TARGET_SCHEMA)
    return to_target_rows(checked.filter(F.col("valid")))


def documents_for_date(spark: SparkSession, landing: str, run_date: str) -> DataFrame:
    """Flatten the documents landed for one run date, reading only that date's folder."""
    landed = read_landed(spark, landing, LANDED_SCHEMA, "run_date", run_date)
    parsed = landed.select("run_date", parse_document("body").alias("__doc"))
    return parsed.select("run_date", *flat_fields(F.col("__doc")))


def weather_documents_for_date(
    spark: SparkSession, data_dir: str, run_date: str = "2022-05-04", landing: str | None = None
) -> DataFrame:
    """Flatten the documents of one run date from the landing zone.

    Without ``landing`` the responses of that date are landed first into a
    fresh landing zone; either way only the folder of ``run_date`` is read back.
    """
    if landing is None:
        landing = job_dir(spark, "weather_landing")
        responses = read_responses(spark, data_dir).filter(F.col("run_date") == stamp_run_date(run_date))
        land_responses(responses, landing)
    return documents_for_date(spark, landing, run_date)


# ---------------------------------------------------------------- jobs (spark, data_dir)


def weather_daily_etl(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the daily load over all responses; returns the appended rows.

    Landing zone, target, quarantine and failed responses live under ``root``
    (a fresh folder of the shared work area by default).  A fresh target
    holds exactly the appended rows, so it is returned read back.
    """
    fresh = root is None
    root = root or job_dir(spark, "weather_daily_etl")
    appended = weather_etl(
        read_responses(spark, data_dir),
        landing=f"{root}/landing",
        target=f"{root}/weather_table",
        quarantine=f"{root}/quarantine",
        failed=f"{root}/failed",
    )
    return spark.read.parquet(f"{root}/weather_table") if fresh else appended


def weather_response_landing(spark: SparkSession, data_dir: str, landing: str | None = None) -> DataFrame:
    """Land status-200 bodies per run date and return the landing zone read back."""
    landing = landing or job_dir(spark, "weather_landing")
    land_responses(read_responses(spark, data_dir), landing)
    return read_landed(spark, landing, LANDED_SCHEMA, "run_date").select("run_date", "body")


def failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    _, bad = split_by_status(read_responses(spark, data_dir))
    return bad


def weather_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    ok, _ = split_by_status(read_responses(spark, data_dir))
    return flatten_responses(ok)


def weather_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_flatten(spark, data_dir).transform(validate_flat).select(
        "request_id", "run_date", "valid", "reason"
    )


def weather_condition_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    ok, _ = split_by_status(read_responses(spark, data_dir))
    return condition_fields(ok)


def weather_target_merge(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Merge the valid responses into the loaded table; write and return the merged table."""
    output = output or job_dir(spark, "weather_target_merge")
    new_rows = valid_rows(read_responses(spark, data_dir), ["request_id", "run_date", "requested_at"])
    new_rows = new_rows.withColumnRenamed("run_date", "todays_date")
    existing = read_table(spark, data_dir, "weather_loaded", WEATHER_TARGET_SCHEMA)
    merge_into_target(new_rows, existing).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def weather_city_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = load_rows(read_responses(spark, data_dir))
    return rows.groupBy("city", F.trunc("todays_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.col("temp").cast("double")).alias("mean_temp"),
        F.min("min_temp").cast("double").alias("lowest"),
        F.max("max_temp").cast("double").alias("highest"),
        F.avg(F.col("humidity").cast("double")).alias("mean_humidity"),
    )


def weather_latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_rows(read_responses(spark, data_dir), ["request_id", "run_date", "requested_at"])
    rows = valid.select(
        "request_id",
        "requested_at",
        F.col("run_date").alias("todays_date"),
        "city",
        F.col("temp").cast("float").alias("temp"),
        F.col("humidity").cast("float").alias("humidity"),
        "weather",
    )
    latest = latest_per_key(
        rows, ["city"], [F.col("todays_date"), F.col("requested_at"), F.col("request_id")]
    )
    return latest.select("city", "todays_date", "temp", "humidity", "weather", "request_id")


def weather_city_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of each city's temperature and humidity, to spot sensor jumps.

    Valid readings are first reduced to one per city and day -- the newest
    request, as the merge keeps it (a partial aggregate, so a hot city spreads
    over its dates).  Each day is then compared with the city's previous
    reading day; the first day of a city has no previous values.  The window is
    partitioned by city, and after the reduction a city holds at most one row
    per calendar day, so a window partition grows with the span of dates, not
    with the number of readings.
    """
    valid = valid_rows(read_responses(spark, data_dir), ["request_id", "run_date", "requested_at"])
    rows = valid.select(
        "city",
        F.col("run_date").alias("todays_date"),
        "requested_at",
        "request_id",
        F.col("temp").cast("float").alias("temp"),
        F.col("humidity").cast("float").alias("humidity"),
    )
    daily = latest_per_key(rows, ["city", "todays_date"], [F.col("requested_at"), F.col("request_id")])
    by_day = Window.partitionBy("city").orderBy("todays_date")
    previous_date = F.lag("todays_date").over(by_day)
    previous_temp = F.lag("temp").over(by_day)
    previous_humidity = F.lag("humidity").over(by_day)
    return daily.select(
        "city",
        "todays_date",
        "temp",
        "humidity",
        previous_date.alias("previous_date"),
        F.datediff("todays_date", previous_date).alias("days_since_previous"),
        (F.col("temp").cast("double") - previous_temp.cast("double")).alias("temp_change"),
        (F.col("humidity").cast("double") - previous_humidity.cast("double")).alias("humidity_change"),
        "request_id",
    )


def response_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_responses(spark, data_dir).groupBy("run_date", "status_code").agg(
        F.count(F.lit(1)).alias("responses"),
        F.countDistinct("request_id").alias("distinct_requests"),
    )


def late_landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    late = F.datediff(F.to_date("requested_at"), F.col("run_date"))
    return (
        read_responses(spark, data_dir)
        .select("request_id", "run_date", "requested_at", late.alias("days_late"))
        .filter(F.col("days_late") >= 1)
    )


def duplicate_response_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_keys(read_responses(spark, data_dir), "request_id")


def weather_failed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed calls per run date and status (NULL status: no response), with first and last call time."""
    _, bad = split_by_status(read_responses(spark, data_dir))
    return bad.groupBy("run_date", "status_code").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )


def weather_rejects_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_valid_counts(weather_validation(spark, data_dir))


def daily_valid_counts(validated: DataFrame) -> DataFrame:
    """Valid and rejected rows per run date."""
    return validated.groupBy("run_date").agg(
        F.count_if(F.col("valid")).alias("valid"), F.count_if(~F.col("valid")).alias("rejected")
    )


def weather_rows_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid daily row as one JSON object, keys in table order.

    Measures are widened first, so the numbers written equal the stored 32-bit values.
    """
    rows = load_rows(read_responses(spark, data_dir))
    rows = rows.withColumns({c: F.col(c).cast("double") for c, kind in rows.dtypes if kind == "float"})
    return rows.select(F.to_json(F.struct(*WEATHER_TARGET_COLUMNS)).alias("doc"))


# ---------------------------------------------------------------- statements (DuckDB)

FAILED_RESPONSES_SQL = "SELECT * FROM weather_responses WHERE status_code IS DISTINCT FROM 200"

WEATHER_FAILED_DAILY_SQL = (
    "SELECT run_date, status_code, count(*)::BIGINT AS failures, min(requested_at) AS first_requested_at, "
    "max(requested_at) AS last_requested_at FROM weather_responses WHERE status_code IS DISTINCT FROM 200 GROUP BY 1, 2"
)

RESPONSE_STATUS_DAILY_SQL = (
    "SELECT run_date, status_code, count(*)::BIGINT AS responses, count(DISTINCT request_id)::BIGINT AS distinct_requests "
    "FROM weather_responses GROUP BY 1, 2"
)

LATE_LANDED_RESPONSES_SQL = (
    "SELECT request_id, run_date, requested_at, (requested_at::DATE - run_date)::INTEGER AS days_late "
    "FROM weather_responses WHERE requested_at::DATE > run_date"
)

DUPLICATE_RESPONSE_REQUESTS_SQL = (
    "SELECT request_id, sum(n)::BIGINT AS copies, count(*) = 1 AS identical FROM "
    "(SELECT request_id, city_query, run_date, requested_at, status_code, body, count(*) AS n "
    "FROM weather_responses GROUP BY ALL) GROUP BY request_id HAVING sum(n) > 1"
)

WEATHER_RESPONSE_LANDING_SQL = "SELECT run_date, body FROM weather_responses WHERE status_code = 200"
