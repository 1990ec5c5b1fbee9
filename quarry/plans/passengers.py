"""Passenger segment statistics.

Segments are exact ``sex`` texts: ``'male'`` and ``'female'`` only; other
spellings (``'Male'``, ``' male'``, empty, NULL) are not routed.  Ages that
are NULL or NaN are skipped by every mean.  All branch means are computed in
one aggregation pass instead of one job per branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.documents import nan_to_null
from quarry.operators.aggregates import age_stats, branch_means, segment_mean
from quarry.operators.dedup import latest_per_key
from quarry.schemas import PASSENGER_SCHEMA
from quarry.sources.files import read_table

# Segment value -> branch label.
BRANCH_ROUTES = {"male": "foo", "female": "bar"}

# Passengers that a group's wider group counts as, when survival chances are estimated.
PRIOR_PASSENGERS = 20


def read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers", PASSENGER_SCHEMA)


def sex_profile(passengers: DataFrame, routes: dict[str, str] = BRANCH_ROUTES) -> DataFrame:
    """Rows per exact sex text, and whether branch routing takes them."""
    return passengers.groupBy("sex").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "routed", F.coalesce(F.col("sex").isin(list(routes)), F.lit(False))
    )


def survival_chances(passengers: DataFrame) -> DataFrame:
    """Each passenger's survival chance, learned from all passengers but themselves.

    The model is the share of survivors in ever narrower groups: all, by sex, by
    class, by age group.  A narrow group starts from its wider group's share,
    weighed as ``PRIOR_PASSENGERS`` passengers, so few members say little.  The
    passenger's own outcome is taken out of every count before it is used.
    Spelling of ``sex`` is forgiven; missing values form groups of their own.
    Copies of a ``passenger_id`` count once.  A lone passenger gets 0.5.
    """
    people = latest_per_key(passengers, ["passenger_id"], [])
    sex = F.lower(F.trim("sex"))
    age = nan_to_null("age")
    people = people.select(
        "passenger_id",
        "survived",
        F.when(sex.isin("male", "female"), sex).otherwise("unknown").alias("by_sex"),
        F.when(F.col("pclass").between(1, 3), F.col("pclass")).otherwise(0).alias("by_class"),
        F.when(age < 13, "child").when(age < 50, "adult").when(age >= 50, "elder").otherwise("unknown").alias("by_age"),
    )
    levels = ["by_sex", "by_class", "by_age"]
    groups = people.groupBy(*levels).agg(F.count("survived").alias("n"), F.coalesce(F.sum("survived"), F.lit(0)).alias("alive"))
    sums = []  # at most 48 groups, so their totals come from windows without a cost
    for depth in range(len(levels) + 1):
        wider = Window.partitionBy(*levels[:depth])
        sums += [F.sum("n").over(wider).alias(f"n{depth}"), F.sum("alive").over(wider).alias(f"alive{depth}")]
    own, one = F.coalesce("survived", F.lit(0)), F.col("survived").isNotNull().cast("int")
    chance = F.lit(0.5)
    for depth in range(len(levels) + 1):
        prior = PRIOR_PASSENGERS if depth else 1
        chance = (F.col(f"alive{depth}") - own + prior * chance) / (F.col(f"n{depth}") - one + prior)
    scored = people.join(groups.select(*levels, *sums), levels).select("passenger_id", "survived", chance.alias("survival_chance"))
    return scored.withColumn("predicted", (F.col("survival_chance") >= 0.5).cast("int"))


def passenger_survival_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A survival chance per passenger from a model that hasn't seen their outcome."""
    return survival_chances(read_passengers(spark, data_dir))


def segment_mean_age(spark: SparkSession, data_dir: str, segment: str = "male") -> DataFrame:
    return segment_mean(read_passengers(spark, data_dir), "sex", segment, "age")


def branch_mean_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return branch_means(read_passengers(spark, data_dir), "sex", BRANCH_ROUTES, "age")


def passenger_age_by_class_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_passengers(spark, data_dir).groupBy("pclass", "sex").agg(*age_stats("age"))


def survival_by_class_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers, survivors and survival rate per class and exact sex text (NULL a group)."""
    return read_passengers(spark, data_dir).groupBy("pclass", "sex").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("survived") == 1).alias("survivors"),
        F.try_divide(F.count_if(F.col("survived") == 1), F.count(F.lit(1))).alias("survival_rate"),
    )


def passenger_sex_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return sex_profile(read_passengers(spark, data_dir))


_AGE_STATS_SQL = (
    "count(*)::BIGINT AS rows, count(CASE WHEN NOT isnan(age) THEN age END)::BIGINT AS ages, "
    "avg(CASE WHEN NOT isnan(age) THEN age END)::DOUBLE AS mean_age"
)

SEGMENT_MEAN_AGE_SQL = "SELECT 'male' AS sex, " + _AGE_STATS_SQL + " FROM passengers WHERE sex = 'male'"

BRANCH_MEANS_SQL = (
    "SELECT CASE sex WHEN 'male' THEN 'foo' ELSE 'bar' END AS branch, sex, " + _AGE_STATS_SQL
    + " FROM passengers WHERE sex IN ('male', 'female') GROUP BY sex"
)

PASSENGER_AGE_BY_CLASS_SEX_SQL = "SELECT pclass, sex, " + _AGE_STATS_SQL + " FROM passengers GROUP BY pclass, sex"

PASSENGER_SEX_VALUES_SQL = (
    "SELECT sex, count(*)::BIGINT AS rows, coalesce(sex IN ('male', 'female'), false) AS routed "
    "FROM passengers GROUP BY sex"
)

SURVIVAL_BY_CLASS_SEX_SQL = (
    "SELECT pclass, sex, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE survived = 1))::BIGINT AS survivors, "
    "((count(*) FILTER (WHERE survived = 1)) / count(*))::DOUBLE AS survival_rate FROM passengers GROUP BY pclass, sex"
)
