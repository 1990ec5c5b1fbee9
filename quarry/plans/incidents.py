"""Incident analytics.

Raw incident reports arrive as text (the open-data export).  The *base table*
is the reports whose report time parses as ``MM/dd/yyyy hh:mm:ss a`` and falls
at or before a cutoff; repeated rows stay repeated.  All profiling questions
-- top categories, arrest rates, date ranges, weekday and hour profiles,
station lookups -- are asked of the base table.

Every job here is a narrow scan-parse-filter followed by at most one hash
aggregate (with a map-side partial step) or one broadcast lookup, so it scales
with the number of input files and tolerates a district holding a large share
of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.strings import first_chars, lower_upper
from quarry.functions.times import (
    DAY_MONTH_FORMAT,
    ISO_FORMAT,
    US_12H_FORMAT,
    parse_timestamp,
    parse_timestamp_first,
    weekday_name,
    weekday_number,
)
from quarry.operators import aggregates
from quarry.operators.aggregates import (
    count_by,
    count_by_weekday,
    count_rows,
    distinct_values,
    share_by,
    share_where,
    value_range,
)
from quarry.operators.dedup import exact_duplicates, latest_per_key
from quarry.operators.filters import day_bounds, filter_any, filter_until, with_columns_once
from quarry.operators.joins import enrich_lookup, join_padded_key
from quarry.operators.ranking import latest_rows, sort_by_count, sorted_distinct, top_k_by_count, with_rank
from quarry.plans.stations import read_stations
from quarry.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from quarry.session import job_dir
from quarry.sources.files import read_table, scan_csv, snake_case_columns

# Base-table cutoff and the day the one-day questions look at.
DEFAULT_CUTOFF = "2018-11-11 00:00:00"
DEFAULT_DAY = "2015-09-05"

# Time formats tried, in order, when profiling how report times are written.
REPORT_TIME_FORMATS = [
    ("us_12h", US_12H_FORMAT),
    ("iso", ISO_FORMAT),
    ("day_month", DAY_MONTH_FORMAT),
]


def is_arrest(c: str = "arrest"):
    """Arrest flag: text exactly ``'true'`` (``'TRUE'`` and NULL are not)."""
    return F.col(c) == F.lit("true")


# ---------------------------------------------------------------- inputs


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw incident reports with the declared all-text schema."""
    return read_table(spark, data_dir, "incident_reports", INCIDENT_SCHEMA)


def incidents_from_csv(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """Raw incident reports from the open-data CSV export (header names like ``Case Number``).

    Every column is read as text; the record id (``ID``) becomes a 64-bit
    integer, and only the columns the jobs use are kept, in table order.
    """
    raw = snake_case_columns(scan_csv(spark, path, null_value=null_value))
    if "id" in raw.columns and "incident_id" not in raw.columns:
        raw = raw.withColumnRenamed("id", "incident_id")
    return raw.select(
        F.col("incident_id").try_cast("bigint").alias("incident_id"), *INCIDENT_COLUMNS[1:]
    )


def incident_base(raw: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Parse the report time and keep reports at or before ``cutoff``.

    Unparseable or missing times become NULL and drop out; nothing fails.
    Every other column keeps its raw text.
    """
    return filter_until(with_columns_once(raw, {"date": parse_timestamp("date")}), "date", cutoff)


def base_incidents(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return incident_base(read_incidents(spark, data_dir), cutoff)


# ---------------------------------------------------------------- DataFrame steps


def enrich_with_stations(base: DataFrame, stations: DataFrame) -> DataFrame:
    """Left-join each incident to the station whose zero-padded key equals its district.

    Only the station's key (as ``station_district``), ``district_name`` and the
    padded key (``format_district``) are attached.
    """
    return enrich_lookup(
        base,
        stations,
        fact_key="district",
        dim_key="district",
        keep={"district": "station_district", "district_name": "district_name"},
    ).select(*INCIDENT_COLUMNS, "station_district", "district_name", "format_district")


def district_counts(base: DataFrame, stations: DataFrame) -> DataFrame:
    """Incidents and arrests per district, named after the matching station.

    Aggregates first (one row per district) and joins the station names to
    that small result, so the join never sees the incident rows.
    """
    counts = share_by(base, ["district"], is_arrest(), hits="arrests", total="incidents")
    names = stations.select(F.col("district").alias("station_key"), "district_name")
    joined = join_padded_key(counts, names, "district", "station_key", padded_name="__padded")
    return joined.select("district", "district_name", "incidents", "arrests")


def non_criminal_descriptions(base: DataFrame) -> DataFrame:
    """Description counts among non-criminal reports (both spellings), most frequent first."""
    pt = F.col("primary_type")
    rows = filter_any(base, pt == F.lit("NON-CRIMINAL"), pt == F.lit("NON - CRIMINAL"))
    return sort_by_count(count_by(rows, "description"), "description")


def case_forms(base: DataFrame) -> DataFrame:
    lower, upper = lower_upper("primary_type")
    return base.select(
        "incident_id",
        "primary_type",
        lower.alias("lower"),
        upper.alias("upper"),
        first_chars("primary_type", 4).alias("first4"),
    )


def reports_on_day(raw: DataFrame, day: str = DEFAULT_DAY) -> DataFrame:
    """Reports of one calendar day, flagging those stamped exactly at midnight."""
    start, end = day_bounds(day)
    parsed = with_columns_once(
        raw.select("incident_id", "case_number", "date", "primary_type"), {"date": parse_timestamp("date")}
    )
    return parsed.filter((F.col("date") >= start) & (F.col("date") < end)).withColumn(
        "at_midnight", F.col("date") == start
    )


def latest_with_midnight_rows(
    raw: DataFrame, n: int = 15, day: str = DEFAULT_DAY, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """The ``n`` newest rows of (base table UNION ALL reports at midnight of ``day``).

    Both parts come from one scan: each report is emitted once per part it
    belongs to (twice when in both), then a take-ordered step keeps the top
    ``n``.  Ties: ``incident_id`` ascending, then parsed ``updated_on`` descending.
    """
    start, _ = day_bounds(day)
    ts = F.col("date")
    in_base = F.coalesce(ts <= F.lit(cutoff).cast("timestamp"), F.lit(False))
    at_midnight = F.coalesce(ts == start, F.lit(False))
    parsed = with_columns_once(
        raw.select("incident_id", "case_number", "date", "primary_type", "arrest", "updated_on"),
        {"date": parse_timestamp("date")},
    )
    copies = in_base.cast("int") + at_midnight.cast("int")
    union = (
        parsed.withColumn("__copies", copies)
        .filter(F.col("__copies") > 0)
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    )
    ties = [F.col("incident_id").asc_nulls_last(), parse_timestamp("updated_on").desc_nulls_last()]
    return latest_rows(union, "date", n, ties).select(
        "incident_id", "case_number", "date", "primary_type", "arrest", "updated_on"
    )


def top_descriptions_by_type(base: DataFrame, k: int = 3) -> DataFrame:
    """For every primary type, its ``k`` most frequent descriptions.

    Counts first (one row per type and description), then ranks within each
    type; the ranking sees only the counted groups, and Spark keeps at most
    ``k`` rows per type before the window's shuffle.
    """
    counts = count_by(base, "primary_type", "description")
    order = Window.partitionBy("primary_type").orderBy(
        F.col("count").desc(), F.col("description").asc_nulls_last()
    )
    return counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def description_shares(base: DataFrame) -> DataFrame:
    """Each description's count and share within its primary type.

    The type totals come from a window over the counted groups (one row per
    type and description), never over incident rows.
    """
    counts = count_by(base, "primary_type", "description")
    per_type = Window.partitionBy("primary_type")
    return counts.withColumn("type_count", F.sum("count").over(per_type)).withColumn(
        "share", F.col("count") / F.col("type_count")
    )


def report_time_formats(raw: DataFrame) -> DataFrame:
    """Parse every report time under the known formats; label the one that matched."""
    value, label = parse_timestamp_first("date", REPORT_TIME_FORMATS)
    return raw.select(
        "incident_id",
        "date",
        value.alias("occurred_at"),
        F.to_date(value).alias("occurred_on"),
        label.alias("format"),
    )


def latest_versions(raw: DataFrame) -> DataFrame:
    """The current version of every incident: one row per ``incident_id``.

    Versions are ordered by parsed ``updated_on`` (unparseable lowest), then
    by arrest text and case number, greatest wins.
    """
    order = [parse_timestamp("updated_on"), F.col("arrest"), F.col("case_number")]
    return latest_per_key(raw, ["incident_id"], order).select(*INCIDENT_COLUMNS)


# ---------------------------------------------------------------- jobs (spark, data_dir)


def incident_base_load(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, output: str | None = None
) -> DataFrame:
    """Write the typed base table and return it read back.

    Written once, the base table spares later questions the text parsing; its
    time column is a real timestamp, so their time filters reach the scan.
    """
    output = output or job_dir(spark, "incident_base")
    base_incidents(spark, data_dir, cutoff).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def incident_station_enrichment(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, output: str | None = None
) -> DataFrame:
    """Write the base table enriched with station names and return it read back."""
    output = output or job_dir(spark, "incident_station_enrichment")
    enriched = enrich_with_stations(base_incidents(spark, data_dir, cutoff), read_stations(spark, data_dir))
    enriched.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def district_arrest_counts(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return district_counts(base_incidents(spark, data_dir, cutoff), read_stations(spark, data_dir))


def non_criminal_description_counts(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return non_criminal_descriptions(base_incidents(spark, data_dir, cutoff))


def incident_count(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return count_rows(base_incidents(spark, data_dir, cutoff), "incidents")


def primary_type_counts(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return count_by(base_incidents(spark, data_dir, cutoff), "primary_type")


def primary_type_top10(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return top_k_by_count(base_incidents(spark, data_dir, cutoff), "primary_type", 10)


def location_top3(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return top_k_by_count(base_incidents(spark, data_dir, cutoff), "location_description", 3)


def arrest_share(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return share_where(
        base_incidents(spark, data_dir, cutoff), is_arrest(), hits="arrests", total="incidents", share="arrest_share"
    )


def arrest_values(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return distinct_values(base_incidents(spark, data_dir, cutoff), "arrest")


def weekday_counts(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return count_by_weekday(base_incidents(spark, data_dir, cutoff), "date")


def incident_date_range(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return value_range(base_incidents(spark, data_dir, cutoff), "date")


def padded_date_range(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, days: int = 3) -> DataFrame:
    """The date ``days`` before the oldest base report and ``days`` after the newest."""
    return aggregates.padded_date_range(base_incidents(spark, data_dir, cutoff), "date", days)


def primary_type_sorted_distinct(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return sorted_distinct(base_incidents(spark, data_dir, cutoff), "primary_type")


def primary_type_case_forms(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return case_forms(base_incidents(spark, data_dir, cutoff))


def incidents_on_day(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return reports_on_day(read_incidents(spark, data_dir), day)


def latest_incidents_with_day_union(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    return latest_with_midnight_rows(read_incidents(spark, data_dir), 15, day, cutoff)


def incident_without_iucr(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Base incidents without the offense code and with a constant column ``one``."""
    return base_incidents(spark, data_dir, cutoff).drop("iucr").withColumn("one", F.lit(1))


def incident_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_time_formats(read_incidents(spark, data_dir))


def incident_weekday_numbers(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    base = base_incidents(spark, data_dir, cutoff)
    return base.select(
        "incident_id",
        "date",
        weekday_number("date").alias("weekday_number"),
        weekday_name("date").alias("weekday_name"),
    )


def monthly_type_trend(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    base = base_incidents(spark, data_dir, cutoff).withColumn("month", F.trunc("date", "month"))
    return share_by(base, ["month", "primary_type"], is_arrest(), hits="arrests", total="incidents")


def district_year_over_year(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Base incidents per district and month next to the same month a year earlier.

    Only whole months are compared: a month that the cutoff splits is left
    out.  A month without incidents appears with 0 when the district had some
    a year earlier.  ``incidents_year_before`` is NULL when the district had
    no base incidents in that month of the previous year; ``change`` and
    ``change_share`` (change over the earlier count) are NULL then too.

    Months are counted first (a partial aggregate, so a hot district is
    reduced inside each task).  Each count then stands in two rows, for its own
    month and for the one a year later, and a second small aggregate pairs them.
    """
    base = base_incidents(spark, data_dir, cutoff).select("district", F.trunc("date", "month").alias("month"))
    return year_over_year(base, cutoff)


def year_over_year(base: DataFrame, cutoff: str) -> DataFrame:
    """Rows per ``district`` and ``month`` next to a year earlier, for months over by ``cutoff``."""
    monthly = base.groupBy("district", "month").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(None).cast("bigint")
    own = F.struct(F.col("month"), F.col("n").alias("now"), none.alias("before"))
    later = F.struct(F.add_months("month", 12).alias("month"), none.alias("now"), F.col("n").alias("before"))
    # Times are whole seconds, so a month is over when its last second is.
    next_second = F.lit(cutoff).cast("timestamp") + F.expr("INTERVAL 1 SECOND")
    paired = monthly.select("district", F.inline(F.array(own, later)))
    return (
        paired.filter(F.add_months("month", 1).cast("timestamp") <= next_second)
        .groupBy("district", "month")
        .agg(
            F.coalesce(F.sum("now"), F.lit(0).cast("bigint")).alias("incidents"),
            F.sum("before").alias("incidents_year_before"),
        )
        .withColumn("change", F.col("incidents") - F.col("incidents_year_before"))
        .withColumn("change_share", F.col("change") / F.col("incidents_year_before").cast("double"))
    )


def incident_latest_version(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the current-version table (one row per incident) and return it read back."""
    output = output or job_dir(spark, "incident_latest_version")
    latest_versions(read_incidents(spark, data_dir)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def incident_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    dups = exact_duplicates(read_incidents(spark, data_dir))
    return dups.select("incident_id", "case_number", "updated_on", "copies")


def hourly_incident_profile(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    base = base_incidents(spark, data_dir, cutoff).withColumn("hour", F.hour("date"))
    return share_by(base, ["hour"], is_arrest(), hits="arrests", total="incidents")


def weekday_hour_profile(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Base incidents and arrests per weekday (1 = Sunday) and hour of the report time."""
    base = base_incidents(spark, data_dir, cutoff).select(
        weekday_number("date").alias("weekday_number"),
        weekday_name("date").alias("weekday_name"),
        F.hour("date").alias("hour"),
        "arrest",
    )
    return share_by(base, ["weekday_number", "weekday_name", "hour"], is_arrest(), hits="arrests", total="incidents")


def location_arrest_rates(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return share_by(
        base_incidents(spark, data_dir, cutoff),
        ["location_description"],
        is_arrest(),
        hits="arrests",
        total="incidents",
        share="arrest_share",
    )


def description_top3_by_type(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return top_descriptions_by_type(base_incidents(spark, data_dir, cutoff), 3)


def incident_description_share(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return description_shares(base_incidents(spark, data_dir, cutoff))


def top_districts(spark: SparkSession, data_dir: str, cutoff: str = "2018-11-11 00:00:00", k: int = 10) -> DataFrame:
    """Which districts have the most incidents up to a cutoff, and what share ended in an arrest.

    Counts per district, names them after their station, keeps the ``k``
    busiest (ties by district name, NULL last).
    """
    counts = district_counts(base_incidents(spark, data_dir, cutoff), read_stations(spark, data_dir))
    rated = counts.withColumn("arrest_share", F.try_divide(F.col("arrests"), F.col("incidents")))
    order = [F.col("incidents").desc(), F.col("district_name").asc_nulls_last(), F.col("district").asc_nulls_last()]
    return with_rank(rated.orderBy(*order).limit(k), order)


# ---------------------------------------------------------------- statements (DuckDB)


def us12_sql(column: str) -> str:
    """DuckDB: parse ``MM/dd/yyyy hh:mm:ss a`` text, two-digit fields required."""
    return (
        f"CASE WHEN regexp_full_match({column}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}} [AP]M') "
        f"THEN try_strptime({column}, '%m/%d/%Y %I:%M:%S %p') END"
    )


BASE_CTE = (
    "WITH b AS (SELECT * REPLACE (" + us12_sql("date") + " AS date) FROM incident_reports), "
    "base AS (SELECT * FROM b WHERE date <= TIMESTAMP '2018-11-11 00:00:00') "
)

INCIDENT_BASE_LOAD_SQL = BASE_CTE + "SELECT * FROM base"

INCIDENT_COUNT_SQL = BASE_CTE + "SELECT count(*)::BIGINT AS incidents FROM base"

PRIMARY_TYPE_COUNTS_SQL = BASE_CTE + "SELECT primary_type, count(*)::BIGINT AS count FROM base GROUP BY 1"

PRIMARY_TYPE_TOP10_SQL = BASE_CTE + (
    "SELECT primary_type, count, row_number() OVER (ORDER BY count DESC, primary_type ASC NULLS LAST)::INTEGER AS rank "
    "FROM (SELECT primary_type, count(*)::BIGINT AS count FROM base GROUP BY 1) "
    "ORDER BY count DESC, primary_type ASC NULLS LAST LIMIT 10"
)

LOCATION_TOP3_SQL = BASE_CTE + (
    "SELECT location_description, count, row_number() OVER (ORDER BY count DESC, location_description ASC NULLS LAST)::INTEGER AS rank "
    "FROM (SELECT location_description, count(*)::BIGINT AS count FROM base GROUP BY 1) "
    "ORDER BY count DESC, location_description ASC NULLS LAST LIMIT 3"
)

ARREST_SHARE_SQL = BASE_CTE + (
    "SELECT count(*) FILTER (WHERE arrest = 'true')::BIGINT AS arrests, count(*)::BIGINT AS incidents, "
    "CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE arrest = 'true') / count(*) END::DOUBLE AS arrest_share FROM base"
)

ARREST_VALUES_SQL = BASE_CTE + "SELECT DISTINCT arrest FROM base"

WEEKDAY_COUNTS_SQL = BASE_CTE + "SELECT strftime(date, '%a') AS weekday, count(*)::BIGINT AS count FROM base GROUP BY 1"

INCIDENT_DATE_RANGE_SQL = BASE_CTE + "SELECT min(date) AS earliest, max(date) AS latest FROM base"

PADDED_DATE_RANGE_SQL = BASE_CTE + (
    "SELECT (min(date)::DATE - INTERVAL 3 DAY)::DATE AS start_date, (max(date)::DATE + INTERVAL 3 DAY)::DATE AS end_date FROM base"
)

PRIMARY_TYPE_SORTED_DISTINCT_SQL = BASE_CTE + (
    "SELECT DISTINCT primary_type FROM base ORDER BY primary_type ASC NULLS FIRST"
)

PRIMARY_TYPE_CASE_FORMS_SQL = BASE_CTE + (
    "SELECT incident_id, primary_type, lower(primary_type) AS lower, upper(primary_type) AS upper, "
    "substr(primary_type, 1, 4) AS first4 FROM base"
)

INCIDENTS_ON_DAY_SQL = (
    "WITH b AS (SELECT incident_id, case_number, " + us12_sql("date") + " AS date, primary_type FROM incident_reports) "
    "SELECT incident_id, case_number, date, primary_type, date = TIMESTAMP '2015-09-05 00:00:00' AS at_midnight "
    "FROM b WHERE date >= TIMESTAMP '2015-09-05 00:00:00' AND date < TIMESTAMP '2015-09-06 00:00:00'"
)

LATEST_INCIDENTS_WITH_DAY_UNION_SQL = (
    "WITH p AS (SELECT incident_id, case_number, " + us12_sql("date") + " AS date, primary_type, arrest, updated_on, "
    + us12_sql("updated_on") + " AS upd FROM incident_reports), "
    "u AS (SELECT * FROM p WHERE date <= TIMESTAMP '2018-11-11 00:00:00' "
    "UNION ALL SELECT * FROM p WHERE date = TIMESTAMP '2015-09-05 00:00:00') "
    "SELECT incident_id, case_number, date, primary_type, arrest, updated_on FROM u "
    "ORDER BY date DESC NULLS LAST, incident_id ASC NULLS LAST, upd DESC NULLS LAST LIMIT 15"
)

INCIDENT_WITHOUT_IUCR_SQL = BASE_CTE + "SELECT * EXCLUDE (iucr), 1::INTEGER AS one FROM base"

INCIDENT_DATE_FORMATS_SQL = (
    "WITH p AS (SELECT incident_id, date, "
    + us12_sql("date") + " AS a, "
    "CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS b, "
    "CASE WHEN regexp_full_match(date, '\\d{2}/[A-Za-z]{3}/\\d{4} \\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(date, '%d/%b/%Y %H:%M:%S') END AS c FROM incident_reports) "
    "SELECT incident_id, date, coalesce(a, b, c) AS occurred_at, coalesce(a, b, c)::DATE AS occurred_on, "
    "CASE WHEN a IS NOT NULL THEN 'us_12h' WHEN b IS NOT NULL THEN 'iso' WHEN c IS NOT NULL THEN 'day_month' END AS format FROM p"
)

INCIDENT_WEEKDAY_NUMBERS_SQL = BASE_CTE + (
    "SELECT incident_id, date, (dayofweek(date) + 1)::INTEGER AS weekday_number, strftime(date, '%a') AS weekday_name FROM base"
)

MONTHLY_TYPE_TREND_SQL = BASE_CTE + (
    "SELECT date_trunc('month', date)::DATE AS month, primary_type, count(*)::BIGINT AS incidents, "
    "count(*) FILTER (WHERE arrest = 'true')::BIGINT AS arrests FROM base GROUP BY 1, 2"
)

DISTRICT_YEAR_OVER_YEAR_SQL = BASE_CTE + (
    ", m AS (SELECT district, date_trunc('month', date)::DATE AS month, count(*)::BIGINT AS n FROM base GROUP BY 1, 2), "
    "k AS (SELECT district, month FROM m UNION SELECT district, (month + INTERVAL 1 YEAR)::DATE FROM m) "
    "SELECT k.district, k.month, coalesce(m.n, 0) AS incidents, p.n AS incidents_year_before, "
    "coalesce(m.n, 0) - p.n AS change, (coalesce(m.n, 0) - p.n) / p.n::DOUBLE AS change_share "
    "FROM k LEFT JOIN m ON m.district IS NOT DISTINCT FROM k.district AND m.month = k.month "
    "LEFT JOIN m AS p ON p.district IS NOT DISTINCT FROM k.district AND p.month = (k.month - INTERVAL 1 YEAR)::DATE "
    "WHERE k.month < DATE '2018-11-01'"
)

INCIDENT_LATEST_VERSION_SQL = (
    "SELECT * EXCLUDE (rn, upd) FROM (SELECT *, row_number() OVER (PARTITION BY incident_id "
    "ORDER BY upd DESC NULLS LAST, arrest DESC NULLS LAST, case_number DESC NULLS LAST, "
    "date DESC NULLS LAST, block DESC NULLS LAST, iucr DESC NULLS LAST, primary_type DESC NULLS LAST, "
    "description DESC NULLS LAST, location_description DESC NULLS LAST, domestic DESC NULLS LAST, "
    "beat DESC NULLS LAST, district DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, "
    "updated_on DESC NULLS LAST) AS rn "
    "FROM (SELECT *, " + us12_sql("updated_on") + " AS upd FROM incident_reports)) WHERE rn = 1"
)

INCIDENT_EXACT_DUPLICATES_SQL = (
    "SELECT incident_id, case_number, updated_on, count(*)::BIGINT AS copies FROM incident_reports "
    "GROUP BY incident_id, case_number, date, block, iucr, primary_type, description, location_description, "
    "arrest, domestic, beat, district, latitude, longitude, updated_on HAVING count(*) >= 2"
)

HOURLY_INCIDENT_PROFILE_SQL = BASE_CTE + (
    "SELECT hour(date)::INTEGER AS hour, count(*)::BIGINT AS incidents, count(*) FILTER (WHERE arrest = 'true')::BIGINT AS arrests "
    "FROM base GROUP BY 1"
)

LOCATION_ARREST_RATES_SQL = BASE_CTE + (
    "SELECT location_description, count(*)::BIGINT AS incidents, count(*) FILTER (WHERE arrest = 'true')::BIGINT AS arrests, "
    "(count(*) FILTER (WHERE arrest = 'true') / count(*))::DOUBLE AS arrest_share FROM base GROUP BY 1"
)

NON_CRIMINAL_DESCRIPTION_COUNTS_SQL = BASE_CTE + (
    "SELECT description, count(*)::BIGINT AS count FROM base "
    "WHERE primary_type = 'NON-CRIMINAL' OR primary_type = 'NON - CRIMINAL' GROUP BY 1 "
    "ORDER BY count DESC, description ASC NULLS LAST"
)

DESCRIPTION_TOP3_BY_TYPE_SQL = BASE_CTE + (
    "SELECT * FROM (SELECT primary_type, description, count, row_number() OVER (PARTITION BY primary_type "
    "ORDER BY count DESC, description ASC NULLS LAST)::INTEGER AS rank FROM "
    "(SELECT primary_type, description, count(*)::BIGINT AS count FROM base GROUP BY 1, 2)) WHERE rank <= 3"
)

_STATION_KEYS = "(SELECT district AS station_district, district_name, lpad(district, 3, '0') AS format_district FROM police_stations)"

DISTRICT_ARREST_COUNTS_SQL = BASE_CTE + (
    "SELECT c.district, s.district_name, c.incidents, c.arrests FROM "
    "(SELECT district, count(*)::BIGINT AS incidents, count(*) FILTER (WHERE arrest = 'true')::BIGINT AS arrests FROM base GROUP BY 1) c "
    "LEFT JOIN " + _STATION_KEYS + " s ON c.district = s.format_district"
)

INCIDENT_STATION_ENRICHMENT_SQL = BASE_CTE + (
    "SELECT base.*, s.station_district, s.district_name, s.format_district FROM base "
    "LEFT JOIN " + _STATION_KEYS + " s ON base.district = s.format_district"
)


TOP_DISTRICTS_SQL = BASE_CTE + (
    "SELECT *, row_number() OVER (ORDER BY incidents DESC, district_name ASC NULLS LAST, district ASC NULLS LAST)::INTEGER AS rank "
    "FROM (SELECT c.district, s.district_name, c.incidents, c.arrests, (c.arrests / c.incidents)::DOUBLE AS arrest_share FROM "
    "(SELECT district, count(*)::BIGINT AS incidents, (count(*) FILTER (WHERE arrest = 'true'))::BIGINT AS arrests FROM base GROUP BY 1) c "
    "LEFT JOIN (SELECT district_name, lpad(district, 3, '0') AS format_district FROM police_stations) s "
    "ON c.district = s.format_district) ORDER BY incidents DESC, district_name ASC NULLS LAST, district ASC NULLS LAST LIMIT 10"
)

WEEKDAY_HOUR_PROFILE_SQL = BASE_CTE + (
    "SELECT (dayofweek(date) + 1)::INTEGER AS weekday_number, strftime(date, '%a') AS weekday_name, "
    "hour(date)::INTEGER AS hour, count(*)::BIGINT AS incidents, "
    "(count(*) FILTER (WHERE arrest = 'true'))::BIGINT AS arrests FROM base GROUP BY 1, 2, 3"
)

INCIDENT_DESCRIPTION_SHARE_SQL = BASE_CTE + (
    "SELECT primary_type, description, count, sum(count) OVER (PARTITION BY primary_type)::BIGINT AS type_count, "
    "(count / sum(count) OVER (PARTITION BY primary_type))::DOUBLE AS share FROM "
    "(SELECT primary_type, description, count(*)::BIGINT AS count FROM base GROUP BY 1, 2)"
)
