"""Amount parsing against a plain-Python parse on generated cell text."""

from __future__ import annotations

import brute_force as B
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions import text

CELL = st.text(alphabet="0123456789,.-() na", max_size=14)
CELLS = st.lists(st.one_of(CELL, st.sampled_from(["1,23,456.78", "(12.50)", "--", "0.00", "n.a.", "", "12.34567", "-0.00005"])),
                 min_size=1, max_size=300)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(CELLS)
def test_parse_and_coerce_match_plain_parse(spark, cells):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, raw string")
    got = {
        r.i: (r.parsed, r.coerced)
        for r in df.select("i", text.parse_amount(F.col("raw")).alias("parsed"),
                           text.coerce_amount(F.col("raw")).alias("coerced")).collect()
    }
    for i, c in enumerate(cells):
        assert got[i] == (B.parse_amount(c), B.parse_amount(c, remove_commas=False)), c
