"""Pairing rows with a small fixed table without a join."""

from __future__ import annotations

from ledgerloom.session import with_fixed_rows


def test_every_row_meets_every_fixed_row(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "company string, n int")
    fixed = spark.createDataFrame([(1, "x"), (2, None)], "row_no int, label string")
    got = sorted(tuple(r) for r in with_fixed_rows(df, fixed).collect())
    want = sorted((c, n, r, lab) for c, n in [("a", 1), ("b", 2), ("c", None)] for r, lab in [(1, "x"), (2, None)])
    assert got == want


def test_empty_fixed_table_gives_no_rows(spark):
    df = spark.createDataFrame([("a",)], "company string")
    fixed = spark.createDataFrame([], "row_no int")
    assert with_fixed_rows(df, fixed).count() == 0


def test_layout_of_any_length(spark):
    df = spark.createDataFrame([("a",), ("b",)], "company string")
    fixed = spark.range(25_000).selectExpr("cast(id as int) as row_no")
    both = with_fixed_rows(df, fixed)
    assert both.count() == 50_000 and both.distinct().count() == 50_000
    assert "NestedLoop" not in both._jdf.queryExecution().toString()
