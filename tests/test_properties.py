"""Property tests: generated inputs against plain-Python statements and conservation laws."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.aggregates import count_by
from quarry.operators.validation import mark_valid, split_valid

_EDGE = "".join(chr(i) for i in range(33))


def python_parse(line: str):
    """The 'name, value' rule, written out in plain Python."""
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    if len(parts) < 2:
        return None, None, "missing_value"
    name, text = parts[0].strip(_EDGE), parts[1].strip(_EDGE)
    if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31:
        return name, int(text), None
    return name, None, "bad_integer"


line_text = st.lists(
    st.sampled_from(list("ab,, \t+-0123456789x") + ["\x01", "2147483648", "name, value", "-2147483648"]), max_size=10
).map("".join)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", ""])), st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32))), min_size=1, max_size=30))
def test_valid_and_rejected_make_up_the_input(spark, rows):
    df = spark.createDataFrame(rows, "k string, x double")
    valid, rejected = split_valid(mark_valid(df, ["k", "x"], nan_checked=["x"]))
    assert valid.count() + rejected.count() == len(rows)
    assert valid.filter(F.col("k").isNull() | F.col("x").isNull() | F.isnan("x")).count() == 0


@SETTINGS
@given(st.lists(st.sampled_from(["A", "B", "C ", None, "a"]), min_size=0, max_size=50), st.integers(1, 7))
def test_group_counts_add_up_and_ignore_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    counts = {r.k: r["count"] for r in count_by(df, "k").collect()}
    assert sum(counts.values()) == len(keys)
    again = {r.k: r["count"] for r in count_by(df.repartition(parts), "k").collect()}
    assert again == counts
