"""Incident reports as records: profiling, importing and keeping their versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import decimal_number
from quarry.functions.times import parse_timestamp
from quarry.operators.dedup import latest_per_key
from quarry.operators.filters import with_columns_once
from quarry.operators.profiles import profile_columns
from quarry.operators.sets import cached_scan
from quarry.plans.incidents import DEFAULT_CUTOFF, is_arrest, read_incidents, us12_sql
from quarry.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from quarry.session import job_dir
from quarry.sources.files import scan_quoted_csv

# ---------------------------------------------------------------- column profile


def incident_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank, distinct and most frequent values of every column of the reports."""
    return profile_columns(read_incidents(spark, data_dir))


# ---------------------------------------------------------------- CSV import


def _flag(name: str):
    return F.when(F.col(name) == "true", True).when(F.col(name) == "false", False)


def import_incident_csv(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Import CSV files with the reports' columns into a typed table; returns it read back.

    Records without a usable time go to ``quarantine`` next to the table
    (``incidents``) under ``root``, with their raw text.  Flags are exactly
    ``true`` or ``false`` and coordinates decimal numbers, else NULL.  Each run
    replaces both.  A file whose fields may hold line breaks is read by one
    task, so exports should come as many files.
    """
    root = root or job_dir(spark, "incident_csv_import")
    raw = scan_quoted_csv(spark, path, INCIDENT_SCHEMA)
    overwrite = lambda df, name: df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{root}/{name}")
    typed = {
        "date": F.col("__time"),
        "arrest": _flag("arrest"),
        "domestic": _flag("domestic"),
        "latitude": decimal_number("latitude"),
        "longitude": decimal_number("longitude"),
        "updated_on": parse_timestamp("updated_on"),
    }
    # Both writes share one reading of the files; raw text is kept for them only of the records held back.
    held_back = F.when(F.col("__time").isNull(), F.struct(*raw.columns)).alias("__held_back")
    timed = with_columns_once(raw, {"__time": parse_timestamp("date")})
    with cached_scan(timed.select(*[typed.get(c, F.col(c)).alias(c) for c in INCIDENT_COLUMNS], held_back)) as records:
        overwrite(records.filter("__held_back IS NULL").drop("__held_back"), "incidents")
        overwrite(records.filter("__held_back IS NOT NULL").select("__held_back.*"), "quarantine")
    return spark.read.parquet(f"{root}/incidents")


# ---------------------------------------------------------------- versions


def version_history(raw: DataFrame) -> DataFrame:
    """Every version of each report with the period in which it was the valid one.

    Copies are one version.  A version holds from its ``updated_on`` to that of
    the next one; versions with the same time share their period, and one
    without a readable time comes before all others.
    """
    versions = with_columns_once(raw.distinct(), {"valid_from": parse_timestamp("updated_on")})
    place = F.coalesce(F.unix_seconds("valid_from"), F.lit(-(1 << 60)))
    newest_first = Window.partitionBy("incident_id").orderBy(place.desc())
    later = newest_first.rangeBetween(Window.unboundedPreceding, -1)
    return versions.select(
        *raw.columns,
        "valid_from",
        F.min("valid_from").over(later).alias("valid_to"),
        F.dense_rank().over(Window.partitionBy("incident_id").orderBy(place)).alias("version"),
        (F.dense_rank().over(newest_first) == 1).alias("is_current"),
    )


def incident_version_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the history of all reports and return it read back."""
    output = output or job_dir(spark, "incident_version_history")
    version_history(read_incidents(spark, data_dir)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


# ---------------------------------------------------------------- figures as once known


def figures_as_known(raw: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Incidents and arrests per month as the reports stood at the end of every month with updates.

    Of each report only the last version of a month counts, however often it was
    delivered.  It adds to its incident month until a later version takes its
    place, so a report contributes two rows per change rather than one for every
    month that it lasts; running totals over the changes give the figures.  A
    version without a readable ``updated_on`` counts as older than all others.
    """
    texts = raw.select("incident_id", "date", "arrest", "updated_on")
    versions = with_columns_once(texts, {"updated": parse_timestamp("updated_on"), "time": parse_timestamp("date")})
    month = F.trunc("updated", "month")
    ends = sorted(versions.agg(F.collect_set(month)).first()[0])  # one date per calendar month
    first = F.lit(ends[0] if ends else None).cast("date")
    versions = versions.drop("updated_on").withColumn("month", F.coalesce(month, first))
    last = latest_per_key(versions, ["incident_id", "month"], [F.col("updated"), F.col("arrest"), F.col("date")])

    counted = F.when(F.col("time") <= F.lit(cutoff).cast("timestamp"), F.trunc("time", "month"))
    part = lambda of, sign: F.struct(
        of["incident_month"].alias("incident_month"), F.lit(sign).alias("incidents"), (of["arrest"] * sign).alias("arrests")
    )
    now = F.struct(counted.alias("incident_month"), F.coalesce(is_arrest(), F.lit(False)).cast("int").alias("arrest"))
    before = F.lag("now").over(Window.partitionBy("incident_id").orderBy("month"))
    states = last.select("incident_id", "month", now.alias("now")).withColumn("before", before)
    changes = states.select("month", F.inline(F.array(part(F.col("now"), 1), part(F.col("before"), -1))))
    changes = changes.filter("incident_month IS NOT NULL").groupBy("incident_month", "month").agg(
        F.sum("incidents").alias("incidents"), F.sum("arrests").alias("arrests")
    )
    order = Window.partitionBy("incident_month").orderBy("month")
    figures = changes.select(
        "incident_month",
        "month",
        F.lead("month").over(order).alias("next"),
        F.sum("incidents").over(order).alias("incidents"),
        F.sum("arrests").over(order).alias("arrests"),
    )
    holds = lambda m: (m >= F.col("month")) & (F.col("next").isNull() | (m < F.col("next")))
    months = F.filter(F.array(*map(F.lit, ends)).cast("array<date>"), holds)
    as_of = F.explode(F.transform(months, F.last_day)).alias("as_of")
    return figures.filter("incidents > 0").select(as_of, "incident_month", "incidents", "arrests")


def arrests_as_known(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """How each month's incident and arrest figures grew and were corrected later."""
    return figures_as_known(read_incidents(spark, data_dir), cutoff)


# ---------------------------------------------------------------- statements (DuckDB)

ARRESTS_AS_KNOWN_SQL = (
    "WITH v AS (SELECT DISTINCT incident_id, arrest, date AS written, " + us12_sql("date") + " AS d, " + us12_sql("updated_on") + " AS u "
    "FROM incident_reports), m AS (SELECT DISTINCT date_trunc('month', u) AS m FROM v WHERE u IS NOT NULL), "
    "s AS (SELECT m, d, arrest, row_number() OVER (PARTITION BY m, incident_id "
    "ORDER BY u DESC NULLS LAST, arrest DESC NULLS LAST, written DESC NULLS LAST) AS place "
    "FROM m JOIN v ON u IS NULL OR u < m + INTERVAL 1 MONTH) "
    "SELECT last_day(m)::DATE AS as_of, date_trunc('month', d)::DATE AS incident_month, count(*)::BIGINT AS incidents, "
    "(count(*) FILTER (WHERE arrest = 'true'))::BIGINT AS arrests FROM s WHERE place = 1 AND d <= TIMESTAMP '2018-11-11' GROUP BY 1, 2"
)

INCIDENT_COLUMN_PROFILE_SQL = (
    "WITH v AS (" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c}::VARCHAR AS value FROM incident_reports" for c in INCIDENT_COLUMNS) + "), "
    "c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY ALL) "
    "SELECT column_name, sum(n)::BIGINT AS rows, coalesce(sum(n) FILTER (WHERE value IS NULL), 0)::BIGINT AS nulls, "
    "coalesce(sum(n) FILTER (WHERE regexp_full_match(value, ' *')), 0)::BIGINT AS blanks, count(value)::BIGINT AS distinct_values, "
    "min(length(value))::INTEGER AS shortest, max(length(value))::INTEGER AS longest, "
    "first(value ORDER BY n DESC, value) FILTER (WHERE value IS NOT NULL) AS top_value, "
    "coalesce(max(n) FILTER (WHERE value IS NOT NULL), 0)::BIGINT AS top_count FROM c GROUP BY column_name"
)

INCIDENT_VERSION_HISTORY_SQL = (
    "WITH v AS (SELECT *, " + us12_sql("updated_on") + " AS valid_from FROM (SELECT DISTINCT * FROM incident_reports)), "
    "t AS (SELECT incident_id, valid_from, lead(valid_from) OVER w AS valid_to, row_number() OVER w AS version, "
    "lead(incident_id) OVER w IS NULL AS is_current FROM (SELECT DISTINCT incident_id, valid_from FROM v) "
    "WINDOW w AS (PARTITION BY incident_id ORDER BY valid_from NULLS FIRST)) "
    "SELECT v.*, valid_to, version::INTEGER AS version, is_current FROM v JOIN t "
    "ON v.incident_id = t.incident_id AND v.valid_from IS NOT DISTINCT FROM t.valid_from"
)
