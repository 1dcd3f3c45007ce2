"""Ratio outliers against exact ranks, with summaries made in one run and in several; page layouts on made-up pages."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from folders import data_dir
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.sources import tables
from ledgerloom.sources.layouts import page_layout


def ratios(spark, root):
    """The last amount of each company, basis, label and period, picked in plain Python."""
    found = {}
    for r in spark.read.parquet(f"{root}/saved_facts.parquet").where("statement = 'ratios'").collect():
        if r.period is not None and r.amount is not None and not r.filled:
            order = (r.line_no, r.period_no is not None, -(r.period_no or 0))
            key = (r.company, r.basis, r.period, r.label)
            found[key] = max(found.get(key, (order, r.amount)), (order, r.amount))
    return {key: amount for key, (_, amount) in found.items()}


def check_outliers(got, values, spread=3):
    """Rows that all allowed quartiles report must be there, and rows that none reports must not."""
    peers = defaultdict(list)
    for (_, basis, _, label), amount in values.items():
        peers[basis, label].append(amount)
    for amounts in peers.values():
        amounts.sort()
    must, may = set(), set()
    for key, amount in values.items():
        known = peers[key[1], key[3]]
        n = len(known)
        slack = max(1, n / 100)
        at = lambda rank: known[min(n, max(1, rank)) - 1]
        low1, high1, low3, high3 = (
            at(f(n * q + s * slack)) for q in (0.25, 0.75) for f, s in ((math.ceil, -1), (math.floor, 1))
        )
        below = [amount < q1 - spread * (q3 - q1) for q1 in (low1, high1) for q3 in (low3, high3)]
        above = [amount > q3 + spread * (q3 - q1) for q1 in (low1, high1) for q3 in (low3, high3)]
        for side, seen in (("low", below), ("high", above)):
            must |= {(*key, side)} if all(seen) else set()
            may |= {(*key, side)} if any(seen) else set()
    assert len(got) == len(set(got)) and must <= set(got) <= may
    return must


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outliers_lie_beyond_their_peers_quartiles(spark, folder):
    root = data_dir(folder)
    rows = jobs.ratio_outliers(spark, root).collect()
    values = ratios(spark, root)
    assert all(values[r.company, r.basis, r.period, r.label] == r.amount for r in rows)
    assert check_outliers([(r.company, r.basis, r.period, r.label, r.side) for r in rows], values)


def test_summaries_are_extended_with_new_statements_only(spark, sf001, tmp_path):
    facts = tables.read_table(spark, sf001, "saved_facts")
    middle = facts.select(F.percentile_approx(F.unix_micros("saved_at"), 0.5)).first()[0]
    early = F.unix_micros("saved_at") <= middle
    store = str(tmp_path / "summaries")
    facts.where(early).write.parquet(str(tmp_path / "first/saved_facts.parquet"))
    jobs.ratio_outliers(spark, str(tmp_path / "first"), store).count()
    # The second folder's early statements have other amounts, which would move the limits if they were read again.
    changed = facts.withColumn("amount", F.when(early, F.col("amount") * 0 + 1).otherwise(F.col("amount")).cast("decimal(20,4)"))
    changed.write.parquet(str(tmp_path / "second/saved_facts.parquet"))
    jobs.ratio_outliers(spark, str(tmp_path / "second"), store).count()
    rows = jobs.ratio_outliers(spark, sf001, store).collect()
    check_outliers([(r.company, r.basis, r.period, r.label, r.side) for r in rows], ratios(spark, sf001))


@pytest.mark.parametrize(
    "html,layout",
    [
        ("<HTML><body><div class='a  b'><br><table><tr><td>x<td> Mar 24 </table>", "html>body>div.a.b>table>tr>td"),
        ("<table class=t><tbody><tr><th>Mar 24</th></tr><tr><td>Mar&nbsp;24<td>Mar 23&nbsp;</td>", "table.t>tbody>tr>td"),
        ("<table><tr><td class=o><table><tr><td class=i>Mar 24</td></tr></table></td></tr></table>", "table>tr>td.o"),
        ("<table><tr><td class=o>x<table><tr><td class=i>Mar 24</td></tr></table></td></tr></table>", "table>tr>td.o>table>tr>td.i"),
        ("<table><tr><td>Mar 2</td><td>1</td></tr></table>", None),
        ("</td></table><table><tr><td>Dec 16", "table>tr>td"),
        ("", None),
    ],
)
def test_layout_is_the_path_to_the_first_period_cell(html, layout):
    assert page_layout(html) == layout


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_layouts_count_every_page_with_html(spark, folder):
    root = data_dir(folder)
    rows = jobs.page_layout_changes(spark, root).collect()
    pages = spark.read.parquet(f"{root}/statement_pages.parquet").where("html is not null")
    read = jobs.extract_table_rows(spark, root).select("page_id").distinct().count()
    assert sum(r.pages for r in rows) == pages.count() and sum(r.readable for r in rows) == read
    assert len({(r.statement, r.layout) for r in rows}) == len(rows)
    assert {r.layout for r in rows} == {page_layout(r.html) for r in pages.collect()}
    first, last = pages.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    assert (min(r.first_fetched_at for r in rows), max(r.last_fetched_at for r in rows)) == (first, last)
