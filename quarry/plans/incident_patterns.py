"""Patterns in time and place among the base incidents.

Sudden rises per district, incidents that keep recurring on a block, and the
station nearest to where things happen.  Incidents are first reduced to one row
per calendar day (or district and station), inside each task, so windows only
ever order days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import decimal_number
from quarry.operators.filters import with_columns_once
from quarry.plans.incidents import BASE_CTE, DEFAULT_CUTOFF, base_incidents, is_arrest
from quarry.plans.stations import read_stations

BASELINE_DAYS = 28
SPIKE_DEVIATIONS = 3
SERIES_PAUSE_DAYS = 14
EARTH_RADIUS_KM = 6371.0


# ---------------------------------------------------------------- spikes


def spike_days(base: DataFrame, days: int = BASELINE_DAYS, deviations: int = SPIKE_DEVIATIONS) -> DataFrame:
    """Days on which a district had more incidents than usual in the ``days`` before.

    Usual is up to the mean plus ``deviations`` standard deviations; days without
    incidents count as 0.  Only days whose whole baseline lies within the data
    are judged.  Only days with incidents can be spikes and zeros add nothing to
    a sum, so no calendar is filled in.  The limit is compared in whole numbers:
    a count exactly on it is no spike.
    """
    daily = base.groupBy("district", F.to_date("date").alias("day")).agg(F.count(F.lit(1)).alias("incidents"))
    earliest = base.agg(F.to_date(F.min("date"))).scalar()
    before = Window.partitionBy("district").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    exact = F.col("incidents").cast("decimal(18,0)")
    none = F.lit(0).cast("decimal(38,0)")
    total = F.coalesce(F.sum(exact).over(before), none).cast("decimal(18,0)")
    squares = F.coalesce(F.sum(exact * exact).over(before), none).cast("decimal(34,0)")
    judged = daily.select("district", "day", "incidents", total.alias("total"), squares.alias("squares"))
    judged = judged.filter(F.date_sub("day", days) >= earliest)
    # With n days, sum s and sum of squares q: mean = s / n, deviation = sqrt(n q - s s) / n.
    spread = F.lit(days) * F.col("squares") - F.col("total") * F.col("total")
    above = F.lit(days) * F.col("incidents").cast("decimal(16,0)") - F.col("total")
    return judged.filter((above > 0) & (above * above > F.lit(deviations**2) * spread)).select(
        "district",
        "day",
        "incidents",
        (F.col("total").cast("double") / days).alias("baseline_mean"),
        (F.sqrt(spread.cast("double")) / days).alias("baseline_deviation"),
    )


def district_spike_days(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Days on which a district had far more incidents than in the four weeks before."""
    return spike_days(base_incidents(spark, data_dir, cutoff))


# ---------------------------------------------------------------- series


def repeat_series(base: DataFrame, pause_days: int = SERIES_PAUSE_DAYS) -> DataFrame:
    """Series of at least two incidents of one type on one block, no pause longer than ``pause_days``.

    ``pause_days`` is at least 1.  Incidents of one day then always belong
    together, so the window that looks for pauses sees one row per block, type
    and day, however many incidents a block has.  An incident delivered again
    or corrected counts once.
    """
    if pause_days < 1:
        raise ValueError("pause_days must be at least 1")
    place = ["block", "primary_type"]
    daily = base.groupBy(*place, F.to_date("date").alias("day")).agg(F.min("date").alias("first"), F.max("date").alias("last"))
    order = Window.partitionBy(*place).orderBy("day")
    pause = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(order))
    begins = F.when(F.coalesce(pause > pause_days * 86400, F.lit(True)), F.col("first"))
    series = daily.withColumn("begins", begins).select(
        *[F.col(c).alias(f"__{c}") for c in [*place, "day"]],
        F.last("begins", ignorenulls=True).over(order).alias("started_at"),
    )
    incidents = base.groupBy(*place, F.to_date("date").alias("day"), "incident_id").agg(
        F.max("date").alias("last"), F.coalesce(F.bool_or(is_arrest()), F.lit(False)).alias("arrest")
    )
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in [*place, "day"]]
    return (
        incidents.join(series, same)
        .groupBy(*place, "started_at", "incident_id")
        .agg(F.max("last").alias("last"), F.bool_or("arrest").alias("arrest"))
        .groupBy(*place, "started_at")
        .agg(F.max("last").alias("ended_at"), F.count("incident_id").alias("incidents"), F.count_if("arrest").alias("arrests"))
        .filter(F.col("incidents") >= 2)
    )


def incident_repeat_series(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, pause_days: int = SERIES_PAUSE_DAYS
) -> DataFrame:
    """Incidents of one type that keep recurring on the same block within days."""
    return repeat_series(base_incidents(spark, data_dir, cutoff), pause_days)


# ---------------------------------------------------------------- nearest station


def _located(df: DataFrame) -> DataFrame:
    """``df`` with the point ``x``, ``y``, ``z`` of the unit sphere for its coordinates, NULL unless both are usable."""
    degrees = with_columns_once(df, {name: decimal_number(name) for name in ("latitude", "longitude")})
    usable = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    lat, lon = F.when(usable, F.radians("latitude")), F.when(usable, F.radians("longitude"))
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return with_columns_once(degrees, point).drop("latitude", "longitude")


def nearest_stations(base: DataFrame, stations: DataFrame) -> DataFrame:
    """Incidents per district and nearest station, with their mean great-circle distance.

    The district an incident belongs to plays no part in which station is near.
    The station list is a fixed dimension of a few rows and reaches the
    incidents as one array value; ties go to the smallest station key.
    """
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    known = _located(stations.select("district", "district_name", "latitude", "longitude")).filter("x IS NOT NULL")
    listed = known.agg(F.array_sort(F.collect_list(F.struct("district", "district_name", "x", "y", "z")))).scalar()
    placed = _located(base.select("district", "latitude", "longitude")).withColumn("stations", listed)
    # The product of two points is the cosine of the angle between them: greatest for the nearest station.
    cosines = F.when(x.isNotNull(), F.transform("stations", lambda s: x * s["x"] + y * s["y"] + z * s["z"]))
    measured = with_columns_once(placed, {"cosines": cosines})
    # The first of equally near stations has the smallest key.
    place = F.array_position("cosines", F.array_max("cosines")).cast("int")
    nearest = with_columns_once(measured, {"station": F.get("stations", place - 1)})
    # The straight line between the points is exact for short distances too.
    half_chord = F.sqrt(sum((F.pow(c - F.col("station")[n], F.lit(2)) for n, c in (("x", x), ("y", y), ("z", z))), F.lit(0.0))) / 2
    km = 2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    return nearest.select(
        "district",
        F.col("station.district").alias("station_district"),
        F.col("station.district_name").alias("district_name"),
        km.alias("km"),
    ).groupBy("district", "station_district", "district_name").agg(
        F.count(F.lit(1)).alias("incidents"), F.avg("km").alias("mean_km")
    )


def incident_nearest_station(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Which station is nearest to each district's incidents, and how far away."""
    return nearest_stations(base_incidents(spark, data_dir, cutoff), read_stations(spark, data_dir))


# ---------------------------------------------------------------- statements (DuckDB)

DISTRICT_SPIKE_DAYS_SQL = BASE_CTE + (
    ", daily AS (SELECT district, date::DATE AS day, count(*) AS n FROM base GROUP BY ALL), "
    "calendar AS (SELECT unnest(generate_series((SELECT min(day) FROM daily), (SELECT max(day) FROM daily), INTERVAL 1 DAY))::DATE AS day), "
    "filled AS (SELECT d.district, c.day, coalesce(n, 0) AS n FROM (SELECT DISTINCT district FROM daily) d CROSS JOIN calendar c "
    "LEFT JOIN daily x ON x.district IS NOT DISTINCT FROM d.district AND x.day = c.day), "
    "judged AS (SELECT *, count(*) OVER w AS days, sum(n) OVER w AS s, sum(n * n) OVER w AS q FROM filled "
    "WINDOW w AS (PARTITION BY district ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)) "
    "SELECT district, day, n::BIGINT AS incidents, (s / 28)::DOUBLE AS baseline_mean, (sqrt(28 * q - s * s) / 28)::DOUBLE AS baseline_deviation "
    "FROM judged WHERE days = 28 AND 28 * n > s AND (28 * n - s) * (28 * n - s) > 9 * (28 * q - s * s)"
)

INCIDENT_REPEAT_SERIES_SQL = BASE_CTE + (
    ", paused AS (SELECT *, date - lag(date) OVER (PARTITION BY block, primary_type ORDER BY date) AS pause FROM base), "
    "numbered AS (SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > INTERVAL 336 HOUR) "
    "OVER (PARTITION BY block, primary_type ORDER BY date) AS series FROM paused) "
    "SELECT block, primary_type, min(date) AS started_at, max(date) AS ended_at, count(DISTINCT incident_id)::BIGINT AS incidents, "
    "(count(DISTINCT incident_id) FILTER (WHERE arrest = 'true'))::BIGINT AS arrests "
    "FROM numbered GROUP BY block, primary_type, series HAVING count(DISTINCT incident_id) >= 2"
)

_POSITION_SQL = (
    "CASE WHEN regexp_full_match(latitude, '[+-]?[0-9]+([.][0-9]+)?') AND regexp_full_match(longitude, '[+-]?[0-9]+([.][0-9]+)?') "
    "AND try_cast(latitude AS DOUBLE) BETWEEN -90 AND 90 AND try_cast(longitude AS DOUBLE) BETWEEN -180 AND 180 THEN "
)
INCIDENT_NEAREST_STATION_SQL = BASE_CTE + (
    ", s AS (SELECT district AS station_district, district_name, " + _POSITION_SQL + "latitude::DOUBLE END AS lat, longitude FROM police_stations), "
    "i AS (SELECT row_number() OVER () AS id, district, " + _POSITION_SQL + "latitude::DOUBLE END AS lat, longitude FROM base), "
    "near AS (SELECT i.id, min((2 * 6371 * asin(sqrt(least(1, pow(sin(radians(s.lat - i.lat) / 2), 2) + cos(radians(s.lat)) * cos(radians(i.lat)) "
    "* pow(sin(radians(s.longitude::DOUBLE - i.longitude::DOUBLE) / 2), 2)))), station_district, district_name)) AS best "
    "FROM i JOIN s ON i.lat IS NOT NULL AND s.lat IS NOT NULL GROUP BY i.id) "
    "SELECT i.district, best[2] AS station_district, best[3] AS district_name, count(*)::BIGINT AS incidents, avg(best[1]) AS mean_km "
    "FROM i LEFT JOIN near USING (id) GROUP BY ALL"
)
