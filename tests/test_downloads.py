"""The download list on small made-up pages, and a statement stream that stops and goes on."""

from __future__ import annotations

import datetime
from ledgerloom.plans import downloads
from ledgerloom.schemas import  STATEMENT_PAGES, STATEMENTS
from ledgerloom.sources import tables

GOOD = '<div class="boxBg"><table class="table4"><tr><td>Sales</td><td>1</td></tr></table></div>'


def _time(day: int) -> datetime.datetime:
    return datetime.datetime(2025, 1, day)


def test_download_list_names_missing_and_failed_pages(spark):
    # Made up: a page whose latest fetch failed, one that recovered, one without a table, one good.
    pages = [
        (1, "acme", "standalone", "ratios", 0, "u1", _time(1), GOOD),
        (2, "acme", "standalone", "ratios", 0, "u2", _time(2), None),
        (3, "acme", "standalone", "ratios", 1, "u3", _time(1), None),
        (4, "acme", "standalone", "ratios", 1, "u4", _time(1), GOOD),
        (5, "acme", "consolidated", "cash_flow", 0, None, _time(3), "<p>busy</p>"),
        (6, "bolt", "standalone", "profit_loss", 0, "u6", _time(1), GOOD),
    ]
    resolved = [(1, "q", "old", "acme"), (2, "q", "new", "acme"), (3, "q", "x", ""), (4, "q", "x", None), (5, "q", "c", "crux")]
    found = downloads.plan_page_fetches(
        spark.createDataFrame(pages, STATEMENT_PAGES),
        spark.createDataFrame(resolved, "search_id long, query string, url string, company string"),
    )
    got = {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()}
    want = {
        (company, basis, statement, page_no): ("missing", None, url)
        for company, url, bases in [
            ("acme", "new", ["standalone", "consolidated"]), ("bolt", None, ["standalone"]), ("crux", "c", ["standalone"])
        ]
        for basis in bases for statement in STATEMENTS for page_no in (0, 1)
    }
    del want["acme", "standalone", "ratios", 1], want["bolt", "standalone", "profit_loss", 0]
    want["acme", "standalone", "ratios", 0] = ("no_html", _time(2), "u2")
    want["acme", "consolidated", "cash_flow", 0] = ("no_table", _time(3), None)
    assert got == want
