"""The Spark cleaning functions agree with a plain-Python statement of the rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from routecast.functions.numbers import parse_demand
from routecast.functions.text import UNICODE_WHITESPACE, strip_outer_whitespace

PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def python_demand(text):
    if text is None or not PLAIN.fullmatch(text):
        return 0.0
    return float(text)


def python_strip(text):
    if text is None:
        return None
    return text.strip(UNICODE_WHITESPACE)


pieces = st.sampled_from(list(UNICODE_WHITESPACE) + ["", "İ", "ı", "ş", "7", "12.5", "-3", ",", ".", "e5", "NaN", "abc", " x "])
texts = st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join), st.text(max_size=8))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(texts, min_size=1, max_size=40))
def test_parse_and_strip_match_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(
        F.col("v"), parse_demand(F.col("v")).alias("d"), strip_outer_whitespace(F.col("v")).alias("s")
    ).collect()
    for row in got:
        assert row.d == python_demand(row.v)
        assert row.s == python_strip(row.v)
