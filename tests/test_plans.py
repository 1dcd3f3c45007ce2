"""Physical plans: Python only where pages are parsed, no cross joins, keyed windows, pushed filters."""

from __future__ import annotations

import re

import pytest

from ledgerloom import jobs
from ledgerloom.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return _plan(df)


NO_PYTHON = [jobs.merge_pages_sectioned, jobs.standard_metrics, jobs.build_report, jobs.missing_metric_terms,
             jobs.template_fill_by_position, jobs.metric_growth]


@pytest.mark.parametrize("job", NO_PYTHON, ids=[j.__name__ for j in NO_PYTHON])
def test_statement_and_report_plans_stay_in_the_jvm(spark, tiny, job):
    plan = _final_plan(job(spark, tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    for node in ("BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan


def test_every_window_has_a_partition_key(spark, tiny):
    plan = _final_plan(jobs.merge_pages_sectioned(spark, tiny)) + _final_plan(jobs.build_report(spark, tiny))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows
    assert all(keys.strip() for keys in windows)


def test_statement_filter_reaches_the_scan(spark, tiny):
    plan = _plan(jobs.first_statements(spark, tiny, 2))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("statement" in line and ("PushedFilters: [In(statement" in line or "PartitionFilters" in line)
                        for line in scan)



@pytest.mark.parametrize("job", [jobs.merge_pages_sectioned, jobs.merge_pages_outer], ids=["sectioned", "outer"])
def test_statement_build_never_exchanges_rows_after_the_checkpoint(spark, tiny, job):
    # The rows are hash-partitioned by statement key before the checkpoint; every window and
    # aggregation after it reuses that partitioning, so only the small anchor table is exchanged.
    plan = _plan(job(spark, tiny))
    assert "Scan ExistingRDD" in plan
    assert "Exchange hashpartitioning(company" not in plan


@pytest.mark.parametrize("job", [jobs.merge_pages_sectioned, jobs.merge_pages_outer], ids=["sectioned", "outer"])
def test_statement_build_sorts_table_rows_for_few_windows(spark, tiny, job):
    # One window over the packed pages and three over lines; each further one over table rows is another pass.
    plan = _plan(job(spark, tiny)).split("== Initial Plan ==")[-1]
    assert 0 < len(re.findall(r"[-+] Window \[", plan)) <= 4
    assert "Union" not in plan


def test_fetch_history_shuffles_hashes_and_not_cells(spark, tiny):
    plan = _plan(jobs.fetch_history(spark, tiny)).split("== Initial Plan ==")[-1]
    assert re.search(r"partial_collect_set\([^\n]*xxhash64\(cells", plan)
    assert "first(cells" not in plan


def _filters(df) -> list[str]:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if re.match(r"[\s:+-]*Filter ", line)]


@pytest.mark.parametrize("job", [jobs.merge_pages_sectioned, jobs.merge_pages_outer], ids=["sectioned", "outer"])
def test_statement_build_does_not_work_out_page_arrays_again_in_filters(spark, tiny, job):
    # Whether a page is usable is a filter over its rows; nothing else needs array functions there.
    again = [line for line in _filters(job(spark, tiny)) if "transform(" in line or "array_sort(" in line or "sort_array(" in line]
    assert not again


def test_restated_lines_reads_todays_statements_instead_of_building_them_twice(spark, tiny):
    plan = jobs.restated_lines(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Window" not in plan


def test_renamed_lines_are_compared_without_joining_all_amounts(spark, tiny):
    plan = jobs.match_renamed_lines(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Join [^\n]*amount#", plan)


def test_revisions_exchange_whole_lines_rather_than_single_amounts(spark, tiny):
    keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", _plan(jobs.statement_revisions(spark, tiny)))
    assert any("label#" in k for k in keys)
    assert not any("period#" in k for k in keys)
