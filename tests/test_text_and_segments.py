"""Term counts, publishing, passenger segments and probes."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from quarry.operators.aggregates import branch_means, count_lines_with, segment_mean
from quarry.plans import passengers, probes, prose
from quarry.sources.sinks import publish_dataset


@pytest.mark.parametrize(
    "module,job",
    [(prose, "line_term_counts"), (prose, "term_counts_per_file"), (prose, "lines_publish"),
     (passengers, "segment_mean_age"), (passengers, "survival_by_class_sex"), (passengers, "passenger_age_by_class_sex"), (passengers, "passenger_sex_values"),
     (probes, "probe_message_text"), (probes, "probe_origin_counts"), (probes, "probe_outages"), (prose, "prose_word_index"), (prose, "prose_phrase_search")],
)
def test_job_matches_statement(spark, small_dir, odd_dir, module, job):
    for folder in (small_dir, odd_dir):
        assert_same(getattr(module, job)(spark, folder), getattr(module, job.upper() + "_SQL"), folder)


def test_branch_means_match_statement(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(passengers.branch_mean_ages(spark, folder), passengers.BRANCH_MEANS_SQL, folder)


def test_terms_are_literal_and_case_sensitive(spark):
    lines = spark.createDataFrame(
        [("J. K. wrote",), ("ok.",), ("OK.",), ("trials. Trial",), ("TRIAL",), ("K.trial",), ("",), ("KX",)], "value string"
    )
    got = {r.term: r.lines for r in count_lines_with(lines, ["K.", "trial"]).collect()}
    assert got == {"K.": 3, "trial": 2}


def test_publish_replaces_destination(spark, scratch_dir):
    dest = f"{scratch_dir}/published"
    first = spark.createDataFrame([("a", 1, "x\ty "), ("a", 2, "")], "file_name string, line_no int, value string")
    second = spark.createDataFrame([("b", 1, "  z  ")], "file_name string, line_no int, value string")
    publish_dataset(first, dest)
    back = publish_dataset(second, dest)
    assert [tuple(r) for r in back.collect()] == [("b", 1, "  z  ")]
    again = publish_dataset(second, dest)
    assert again.count() == 1


def test_segments_skip_nan_and_unrouted(spark):
    # Made-up passengers: odd spellings of sex, NULL and NaN ages.
    rows = [("male", 20.0), ("male", float("nan")), ("male", None), ("Male", 50.0), (" male", 60.0),
            ("female", 30.0), ("female", 40.0), (None, 70.0), ("", 80.0)]
    df = spark.createDataFrame(rows, "sex string, age double")
    male = segment_mean(df, "sex", "male", "age").first()
    assert (male.sex, male.rows, male.ages, male.mean_age) == ("male", 3, 1, 20.0)
    got = {r.branch: (r.sex, r.rows, r.ages, r.mean_age) for r in branch_means(df, "sex", {"male": "foo", "female": "bar"}, "age").collect()}
    assert got == {"foo": ("male", 3, 1, 20.0), "bar": ("female", 2, 2, 35.0)}
    none = segment_mean(df, "sex", "other", "age").first()
    assert (none.rows, none.ages, none.mean_age) == (0, 0, None)


def test_probe_text_with_missing_origin(spark):
    # Made-up probe bodies: a proxy chain, an empty origin, a missing one, and a non-JSON body.
    rows = [(1, '{"origin": "203.0.113.5, 198.51.100.7"}'), (2, '{"origin": ""}'), (3, '{"url": "x"}'), (4, "<html>")]
    df = spark.createDataFrame(rows, "request_id bigint, body string")
    got = {r.request_id: (r.origin, r.subject, r.body) for r in probes.message_text(df).collect()}
    assert got[1] == ("203.0.113.5, 198.51.100.7", "Server connected from 203.0.113.5, 198.51.100.7",
                      "Seems like today your server is connected from IP 203.0.113.5, 198.51.100.7<br>")
    assert got[2][0] == "" and got[3] == (None, "Server connected from null", "Seems like today your server is connected from IP null<br>")
    assert got[4][0] is None


def test_terms_come_back_unchanged(spark):
    from quarry.operators.aggregates import count_lines_with

    terms = ["a\\b", "it's", "\\n"]
    lines = spark.createDataFrame([("x a\\b it's",), ("a\\b",), (None,)], "value string")
    assert {r.term: r.lines for r in count_lines_with(lines, terms).collect()} == dict(zip(terms, [2, 1, 0]))


def test_outages_span_hours_and_stay_open_at_the_end(spark):
    at = lambda *a: dt.datetime(2022, 6, *a)
    calls = [
        (5, at(1, 0, 10), 500), (6, at(1, 0, 10), 200), (4, at(1, 0, 10), None),  # one time, ordered by id
        (7, at(1, 0, 50), 502), (8, at(1, 2, 5), 504), (9, at(1, 5, 0), None), (10, at(1, 9, 0), 200),
        (11, at(1, 9, 1), 200), (12, at(1, 9, 2), 404), (13, at(2, 9, 2), 404),
    ]
    df = spark.createDataFrame(calls, "request_id long, requested_at timestamp_ntz, status_code int")
    assert sorted(map(tuple, probes.outages(df).collect())) == [
        (4, at(1, 0, 10), at(1, 0, 10), 2, at(1, 0, 10)),
        (7, at(1, 0, 50), at(1, 5, 0), 3, at(1, 9, 0)),
        (12, at(1, 9, 2), at(2, 9, 2), 2, None),
    ]
    assert probes.outages(df.where("status_code = 200")).count() == probes.outages(df.limit(0)).count() == 0


def test_word_index_counts_words_and_lines(spark):
    lines = spark.createDataFrame(
        [("a", 1, "Trial, trial; trial-run"), ("a", 2, ""), ("a", 3, "trial e\u0301t\u00e9 x2"), ("b", 1, "trial"), ("b", 1, "run"), ("c", 1, None)],
        "file_name string, line_no int, value string",
    )
    found = {tuple(r)[:5]: r.weight for r in prose.word_index(lines).collect()}
    assert found == pytest.approx({
        ("trial", "a", 3, 2, 1): 3 * math.log(3 / 2), ("trial", "b", 1, 1, 1): math.log(3 / 2), ("Trial", "a", 1, 1, 1): math.log(3),
        ("run", "a", 1, 1, 1): math.log(3 / 2), ("run", "b", 1, 1, 1): math.log(3 / 2),
        ("e\u0301t\u00e9", "a", 1, 1, 3): math.log(3), ("x2", "a", 1, 1, 3): math.log(3),
    })


def test_survival_chances_beat_the_share_by_sex(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        people = passengers.read_passengers(spark, folder)
        scores = passengers.survival_chances(people)
        assert scores.count() == people.select("passenger_id").distinct().count()
        assert scores.where("survival_chance IS NULL OR NOT survival_chance BETWEEN 0 AND 1").isEmpty()
        by_sex = people.dropDuplicates(["passenger_id"]).groupBy("sex").agg(F.var_pop("survived").alias("v"), F.count("*").alias("n"))
        plain = by_sex.agg(F.sum(F.expr("v * n")) / F.sum("n")).first()[0]
        error = scores.agg(F.avg(F.expr("pow(survival_chance - survived, 2)"))).first()[0]
        assert error < plain


def test_own_outcome_never_moves_the_chance(spark, small_dir):
    people = passengers.read_passengers(spark, small_dir)
    before = {r.passenger_id: r.survival_chance for r in passengers.survival_chances(people).collect()}
    for one in sorted(before)[::400]:
        changed = people.withColumn("survived", F.when(F.col("passenger_id") == one, 1 - F.col("survived")).otherwise(F.col("survived")))
        after = passengers.survival_chances(changed).where(F.col("passenger_id") == one).first()
        assert after.survival_chance == pytest.approx(before[one], abs=1e-9)
    alone = passengers.survival_chances(people.where(F.col("passenger_id") == min(before))).first()
    assert alone.survival_chance == 0.5


def test_phrases_run_over_lines_and_overlap(spark, monkeypatch):
    monkeypatch.setattr(prose, "LINES_PER_BLOCK", 2)
    rows = [
        ("a", 1, "to be, to"), ("a", 2, ""), ("a", 3, "be to"), ("a", 5, "-- be to be"), ("a", 4, None),
        ("b", 1, "To be"), ("b", 2, "be to"), ("b", 7, "be"), ("c", 1, "to"), ("d", 1, "be to be"), ("e", 3, "to.be?to(be"),
    ]
    positions = prose.word_positions(spark.createDataFrame(rows, "file_name string, line_no int, value string"))
    found = lambda phrase: sorted(map(tuple, prose.find_phrase(positions, phrase).collect()))
    assert found("to be") == [("a", 4, 1, 1), ("b", 1, 2, 3), ("d", 1, 1, 3), ("e", 2, 3, 2)]
    assert found("to -be- to") == [("a", 3, 1, 1), ("e", 1, 3, 2)]
    assert found("...") == found("not there") == []
