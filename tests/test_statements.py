"""Merged statements against a plain-Python build, on stored and hand-made rows."""

from __future__ import annotations

import datetime
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import brute_force as B
import pyarrow.parquet as pq
import pytest
from compare import norm

from ledgerloom import jobs
from ledgerloom.operators import merge
from ledgerloom.plans import statements
from ledgerloom.schemas import ANCHORS, STATEMENT_ROWS, K


def _rows_of(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def _want(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def _tables(root):
    rows = pq.read_table(f"{root}/statement_rows.parquet").to_pylist()
    anchors = pq.read_table(f"{root}/anchors.parquet").to_pylist()
    return rows, anchors


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_statement_family_matches_brute_force(spark, folder):
    from folders import data_dir

    root = data_dir(folder)
    rows, anchors = _tables(root)
    assert _rows_of(jobs.common_anchors(spark, root)) == _want(B.common_anchors(rows, anchors))
    assert _rows_of(jobs.assign_sections(spark, root)) == _want(B.assign_sections(rows, anchors))
    assert _rows_of(jobs.order_lines(spark, root)) == _want(B.order_lines(rows, anchors))
    assert _rows_of(jobs.merge_pages_sectioned(spark, root)) == _want(B.build_statements(rows, anchors))


def test_build_statements_saves_and_reads_back(spark, tiny):
    rows, anchors = _tables(tiny)
    assert _rows_of(jobs.build_statements(spark, tiny)) == _want(B.build_statements(rows, anchors))


T0 = datetime.datetime(2025, 3, 1)
NBSP = "\u00a0"

# Anchors for a made-up statement kind; the last is the footer.
SMALL_ANCHORS = [
    ("balance_sheet", 1, "ASSETS", False),
    ("balance_sheet", 2, "Total Assets", False),
    ("balance_sheet", 3, "Source :", True),
]


def _page(page_id, page_no, cells_list, company="acme", fetched=T0):
    return [
        (page_id, company, "standalone", "balance_sheet", page_no, fetched, i, cells)
        for i, cells in enumerate(cells_list)
    ]


def _small_rows():
    """Two pages of a made-up company with the dirt stored pages carry."""
    recent = _page(1, 0, [
        [],
        [" ", "Mar 24", "Mar 23 "],
        ["12 mths", "12 mths"],
        ["ASSETS"],
        ["Cash And Cash Equivalents" + NBSP, "1,23,456.78", "(12.50)"],
        ["Inventories", "--", ""],
        ["Inventories", "5.00", "6.00"],
        ["Mar 24", "Mar 23"],
        ["Total Assets", "10", "20"],
        ["Source : made-up vendor"],
        ["After footer", "1", "2"],
    ])
    older = _page(2, 1, [
        ["", "Mar 22", "Mar 21"],
        ["ASSETS"],
        ["Cash And Cash Equivalents", "7", "8"],
        ["Trade Receivables", "3", "4"],
        ["Total Assets", "30", "40"],
        ["Source : made-up vendor"],
    ])
    # A stale fetch of the recent page, replaced by page 1.
    stale = _page(0, 0, [["", "Mar 24"], ["ASSETS"], ["Total Assets", "99"], ["x"], ["y"]], fetched=T0 - datetime.timedelta(days=1))
    # A key whose only page has too few rows.
    thin = _page(3, 0, [["", "Mar 24"], ["Total Assets", "1"]], company="thin")
    return recent + older + stale + thin + recent[:3]


def _small_build(spark, rows):
    df = spark.createDataFrame(rows, STATEMENT_ROWS)
    return statements.build_statements_from_rows(df, spark.createDataFrame(SMALL_ANCHORS, ANCHORS))


def _anchor_dicts():
    return [dict(zip(["statement", "anchor_no", "label", "is_footer"], a)) for a in SMALL_ANCHORS]


def _row_dicts(rows):
    return [dict(zip(STATEMENT_ROWS.fieldNames(), r)) for r in rows]


def test_small_statement_edge_cases(spark):
    rows = _small_rows()
    got = _rows_of(_small_build(spark, rows))
    assert got == _want(B.build_statements(_row_dicts(rows), _anchor_dicts()))
    facts = {(r[4], r[5], r[8]): r for r in _small_build(spark, rows).collect()}
    # Lakh grouping parses, brackets stay text, a trailing no-break space is stripped.
    assert facts[("Cash And Cash Equivalents", 1, "Mar 24")].amount == Decimal("123456.7800")
    assert facts[("Cash And Cash Equivalents", 1, "Mar 23")].amount is None
    assert facts[("Cash And Cash Equivalents", 1, "Mar 23")].raw == "(12.50)"
    # A line absent from the older page is filled with zero there.
    filled = facts[("Inventories", 2, "Mar 22")]
    assert filled.filled and filled.amount == Decimal("0.0000") and filled.raw is None
    # A line only on the older page is zero-filled on the recent page's periods.
    assert facts[("Trade Receivables", 1, "Mar 24")].filled
    assert facts[("Trade Receivables", 1, "Mar 21")].amount == Decimal("4.0000")
    # Nothing at or after the footer, nothing from the stale fetch or the thin key.
    labels = {r[4] for r in got}
    assert "After footer" not in labels and ("thin",) not in {(r[0],) for r in got}
    assert facts[("Total Assets", 1, "Mar 24")].amount == Decimal("10.0000")


def test_shuffled_rows_give_same_statements(spark):
    rows = _small_rows()
    shuffled = rows[:]
    random.Random(7).shuffle(shuffled)
    assert _rows_of(_small_build(spark, rows)) == _rows_of(_small_build(spark, shuffled))


def test_one_company_never_affects_another(spark):
    rows = _small_rows()
    other = [(r[0] + 100, "other", *r[2:]) for r in rows if r[1] == "acme"]
    alone = _rows_of(_small_build(spark, rows))
    together = {k: v for k, v in _rows_of(_small_build(spark, rows + other)).items() if k[0] != "other"}
    assert alone == together


def test_split_into_pages_and_merge_restores_statement(spark):
    periods = ["Mar 24", "Mar 23", "Mar 22", "Mar 21", "Mar 20", "Mar 19"]
    lines = [("Cash And Cash Equivalents", [str(i + 1) for i in range(6)]), ("Inventories", [str(10 * i) for i in range(6)])]

    def page(pid, page_no, cols):
        body = [["", *[periods[c] for c in cols]], ["ASSETS"]]
        body += [[label, *[vals[c] for c in cols]] for label, vals in lines]
        body += [["Total Assets", *["1"] * len(cols)], ["Source : x"]]
        return _page(pid, page_no, body)

    got = _small_build(spark, page(1, 0, [0, 1, 2]) + page(2, 1, [3, 4, 5])).collect()
    cash = {r.period: r.raw for r in got if r.label == "Cash And Cash Equivalents"}
    assert cash == dict(zip(periods, lines[0][1]))
    assert {r.period_no for r in got if r.period is not None} == set(range(6))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restated_lines_match_plain_comparison(spark, folder):
    from folders import data_dir

    root = data_dir(folder)
    rows, anchors = _tables(root)
    built = {}
    for r in B.build_statements(rows, anchors):
        if r[8] is not None:
            built[(r[0], r[1], r[2], r[3], r[4], r[5], r[8])] = r[10]
    saved_rows = pq.read_table(f"{root}/saved_facts.parquet").to_pylist()
    saved, seen = {}, set()
    for r in saved_rows:
        ident = (r["company"], r["basis"], r["statement"], r["line_no"], r["period_no"])
        if r["period"] is None or ident in seen:
            continue
        seen.add(ident)
        saved[(r["company"], r["basis"], r["statement"], r["section_no"], r["label"], r["occurrence"], r["period"])] = r["amount"]
    shared = {k[:3] for k in built} & {k[:3] for k in saved}
    want = []
    for key in {k for k in built.keys() | saved.keys() if k[:3] in shared}:
        if key not in saved:
            want.append((*key, None, built[key], None, "added"))
        elif key not in built:
            want.append((*key, saved[key], None, None, "removed"))
        elif saved[key] != built[key]:
            a, b = saved[key], built[key]
            change = None if a is None or b is None else b - a
            want.append((*key, a, b, change, "changed"))
    got = jobs.restated_lines(spark, root)
    assert shared and want
    assert _rows_of(got) == _want(want)


def test_fetch_history_matches_plain_count(spark, odd):
    rows, _ = _tables(odd)
    fetch_rows = defaultdict(dict)
    meta = {}
    for r in rows:
        fetch_rows[r["page_id"]][r["row_no"]] = tuple(r["cells"])
        meta[r["page_id"]] = (r["company"], r["basis"], r["statement"], r["page_no"], r["fetched_at"])
    pages = defaultdict(list)
    for page_id, (c, b, s, n, at) in meta.items():
        content = tuple(sorted(fetch_rows[page_id].items()))
        pages[(c, b, s, n)].append((at, page_id, content))
    want = []
    for key, fetches in pages.items():
        times = [f[0] for f in fetches]
        versions = len({f[2] for f in fetches})
        want.append((*key, len(fetches), min(times), max(times), max(fetches)[1], versions, versions > 1))
    assert _rows_of(jobs.fetch_history(spark, odd)) == _want(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_views_of_merged_statements_match_brute_force(spark, folder):
    from folders import data_dir

    root = data_dir(folder)
    rows, anchors = _tables(root)
    built = B.build_statements(rows, anchors)

    alone = {key for key, info in B.prepared_keys(rows, anchors).items() if len(info["pages"]) == 1}
    single = [r for r in built if r[:3] in alone]
    assert single and not any(r[-1] for r in single)
    assert _rows_of(jobs.merge_single_page(spark, root)) == _want(single)

    least = {}
    for *key, section, label, occurrence, line_no in B.order_lines(rows, anchors):
        line = (*key, label, occurrence)
        least[line] = min(least.get(line, (section, line_no)), (section, line_no))
    labels = [(*line[:3], section, *line[3:], line_no) for line, (section, line_no) in least.items()]
    assert _rows_of(jobs.union_labels(spark, root)) == _want(labels)

    wide = {}
    for r in built:
        amounts, periods = wide.setdefault((*r[:3], r[6], r[4]), ([None] * 10, [None] * 10))
        if r[7] is not None and r[7] < 10:
            amounts[r[7]], periods[r[7]] = r[10], r[8]
    lines = [(*line, *amounts, *periods) for line, (amounts, periods) in wide.items()]
    assert _rows_of(jobs.statement_history_wide(spark, root)) == _want(lines)


def test_single_pages_are_merged_without_the_others(spark, monkeypatch):
    from folders import data_dir

    merged, real = [], merge.merge_lines
    monkeypatch.setattr(merge, "merge_lines", lambda lines, *more, **named: merged.append(lines) or real(lines, *more, **named))
    facts = jobs.merge_single_page(spark, data_dir("odd"))
    keys = lambda df: set(map(tuple, df.select(*K).distinct().collect()))
    assert keys(merged[0]) == keys(facts) != set()


def test_lines_are_merged_without_sorting_them_as_rows(spark):
    at = datetime.datetime(2025, 1, 1)
    cells = [["Balance Sheet"], ["", "Mar 24", "Mar 23"], ["Cash", "1", "2"], ["Other", "3", "4"], ["Other", "5", "6"], ["Other", "7", "8"]]
    stored = [
        {"page_id": 1, "company": "a", "basis": "standalone", "statement": "balance_sheet", "page_no": 0, "fetched_at": at, "row_no": i, "cells": c}
        for i, c in enumerate(cells)
    ]
    rows, anchors = spark.createDataFrame(stored, STATEMENT_ROWS), spark.createDataFrame([], ANCHORS)
    for build in (statements.build_statements_from_rows, statements.build_statements_outer_from_rows):
        facts = build(rows, anchors)
        plan = facts._jdf.queryExecution().executedPlan().toString()
        assert not re.findall(r"\bSort \[[^\]]*\blabel#", plan)
        other = facts.where("label = 'Other' and period = 'Mar 23'").select("occurrence", "raw")
        assert sorted(map(tuple, other.collect())) == [(1, "4"), (2, "6"), (3, "8")]
