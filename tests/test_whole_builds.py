"""Whole builds against plain Python or SQL written for the test: the outer merge, reports from pages, templates by position."""

from __future__ import annotations

from collections import Counter

import brute_force as B
import pyarrow.parquet as pq
import pytest
from compare import differences, duck, norm
from folders import data_dir
from pyspark.sql import types as T

from ledgerloom import jobs
from ledgerloom.operators import metrics, report
from ledgerloom.sources import  tables


def rows_of(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def stored(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outer_merge_matches_plain_build(spark, folder):
    root = data_dir(folder)
    want = B.build_statements_outer(stored(root, "statement_rows"), stored(root, "anchors"))
    want = Counter(tuple(norm(v) for v in r) for r in want)
    assert want and rows_of(jobs.merge_pages_outer(spark, root)) == want
    assert rows_of(jobs.build_statements_outer(spark, root)) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_template_by_position_matches_sql(spark, folder):
    root = data_dir(folder)
    con = duck(root)
    # Metrics by place instead of period: the place stands where the period was.
    con.execute(f"CREATE OR REPLACE VIEW saved_facts AS SELECT * REPLACE (CAST(period_no AS VARCHAR) AS period) FROM '{root}/saved_facts.parquet'")
    sql = f"""
    SELECT c.company, c.basis, t.sheet, t.row_no, t.col_no, s.label, t.cell_type,
      coalesce(CAST(m.amount AS VARCHAR), t.value) AS "value", m.amount IS NULL AS stale
    FROM (SELECT DISTINCT company, basis FROM saved_facts) c CROSS JOIN template_cells t
    JOIN (SELECT DISTINCT sheet, row_no, label FROM ({report.SLICE_TEMPLATE_SQL})) s USING (sheet, row_no)
    LEFT JOIN ({metrics.STANDARD_METRICS_SQL}) m
      ON m.company = c.company AND m.basis = c.basis AND m.metric = s.label AND m.period = CAST(t.col_no - 3 AS VARCHAR)
    WHERE t.sheet = '{report.DEFAULT_SHEET}' AND t.col_no >= 3
    """
    assert differences(jobs.template_fill_by_position(spark, root), con, sql) == ""
