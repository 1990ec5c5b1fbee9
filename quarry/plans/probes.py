"""Connectivity probes: who called the echo endpoint, and notification text.

The caller address is the top-level ``origin`` field of the JSON body; it may
be a comma-separated proxy chain (kept whole), empty, or absent (NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.documents import json_field
from quarry.functions.strings import fill_template
from quarry.operators.validation import split_by_status
from quarry.sources.files import read_table

PROBE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Notification templates; a missing address prints as ``null``.
SUBJECT_TEMPLATE = "Server connected from %s"
BODY_TEMPLATE = "Seems like today your server is connected from IP %s<br>"


def read_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "probe_responses", PROBE_SCHEMA)


def with_origin(ok: DataFrame) -> DataFrame:
    return ok.withColumn("origin", json_field("body", "origin"))


def message_text(ok: DataFrame) -> DataFrame:
    """Subject and body of the notification for each successful probe."""
    rows = with_origin(ok)
    return rows.select(
        "request_id",
        "origin",
        fill_template(SUBJECT_TEMPLATE, "origin").alias("subject"),
        fill_template(BODY_TEMPLATE, "origin").alias("body"),
    )


def origin_counts(ok: DataFrame) -> DataFrame:
    return with_origin(ok).groupBy("origin").agg(
        F.count(F.lit(1)).alias("responses"),
        F.min("requested_at").alias("first_seen"),
        F.max("requested_at").alias("last_seen"),
    )


def failed_runs(probes: DataFrame) -> DataFrame:
    """Unbroken runs of failed calls (any status but 200, or none), in order of time and request.

    One row per run: its ``first`` and ``last`` call, ``failed_calls``, and the
    ``success`` that ended it.

    The failed calls before one and the same success are one outage.  That
    success is looked up within the hour first and then among the first
    successes of later hours, so no task orders more calls than an hour holds,
    or more than one row per hour.
    """
    calls = probes.select(
        F.date_trunc("hour", "requested_at").alias("hour"),
        F.struct("requested_at", "request_id").alias("call"),
        F.col("status_code").eqNullSafe(200).alias("ok"),
    )
    success = F.when(F.col("ok"), F.col("call"))
    latest_first = Window.partitionBy("hour").orderBy(F.col("call").desc(), "ok")
    failed = calls.withColumn("same_hour", F.last(success, ignorenulls=True).over(latest_first)).filter("NOT ok")
    hours = calls.groupBy(F.col("hour").alias("__hour")).agg(F.min(success).alias("first_success"))
    later = Window.orderBy(F.col("__hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("__hour", F.last("first_success", ignorenulls=True).over(later).alias("later_hour"))
    return (
        failed.join(hours, F.col("hour").eqNullSafe(F.col("__hour")))
        .groupBy(F.coalesce("same_hour", "later_hour").alias("success"))
        .agg(F.min("call").alias("first"), F.max("call").alias("last"), F.count(F.lit(1)).alias("failed_calls"))
    )


def outages(probes: DataFrame) -> DataFrame:
    """The runs of failed calls with their start, length and end."""
    return failed_runs(probes).select(
        F.col("first.request_id").alias("first_request_id"),
        F.col("first.requested_at").alias("started_at"),
        F.col("last.requested_at").alias("last_failed_at"),
        "failed_calls",
        F.col("success.requested_at").alias("recovered_at"),
    )


def probe_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When calls of the probed endpoint began to fail, how many failed in a row, and when it recovered."""
    return outages(read_probes(spark, data_dir))


def probe_message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    ok, _ = split_by_status(read_probes(spark, data_dir))
    return message_text(ok)


def probe_origin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ok, _ = split_by_status(read_probes(spark, data_dir))
    return origin_counts(ok)


_ORIGIN_SQL = (
    "CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.origin') = 'VARCHAR' "
    "THEN json_extract_string(body, '$.origin') END"
)

PROBE_MESSAGE_TEXT_SQL = (
    "SELECT request_id, o AS origin, 'Server connected from ' || coalesce(o, 'null') AS subject, "
    "'Seems like today your server is connected from IP ' || coalesce(o, 'null') || '<br>' AS body "
    "FROM (SELECT request_id, " + _ORIGIN_SQL + " AS o FROM probe_responses WHERE status_code = 200)"
)

PROBE_ORIGIN_COUNTS_SQL = (
    "SELECT " + _ORIGIN_SQL + " AS origin, count(*)::BIGINT AS responses, min(requested_at) AS first_seen, "
    "max(requested_at) AS last_seen FROM probe_responses WHERE status_code = 200 GROUP BY 1"
)

PROBE_OUTAGE_ALERTS_SQL = (
    "WITH c AS (SELECT *, coalesce(status_code = 200, false) AS ok, row_number() OVER (ORDER BY requested_at, request_id) AS place FROM probe_responses), "
    "b AS (SELECT *, lag(ok, 1, true) OVER (ORDER BY place) AS before, coalesce(max(CASE WHEN ok THEN place END) "
    "OVER (ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS success FROM c) "
    "SELECT request_id, requested_at, CASE WHEN ok THEN 'up' ELSE 'down' END AS alert, "
    "CASE WHEN ok THEN place - success - 1 END AS failed_calls FROM b WHERE ok <> before"
)

PROBE_OUTAGES_SQL = (
    "WITH c AS (SELECT *, coalesce(status_code = 200, false) AS ok FROM probe_responses), "
    "n AS (SELECT *, count(*) FILTER (WHERE ok) OVER (ORDER BY requested_at, request_id) AS successes FROM c), "
    "r AS (SELECT successes, requested_at FROM n WHERE ok) "
    "SELECT arg_min(request_id, (n.requested_at, request_id)) AS first_request_id, min(n.requested_at) AS started_at, "
    "max(n.requested_at) AS last_failed_at, count(*)::BIGINT AS failed_calls, any_value(r.requested_at) AS recovered_at "
    "FROM n LEFT JOIN r ON r.successes = n.successes + 1 WHERE NOT ok GROUP BY n.successes"
)
