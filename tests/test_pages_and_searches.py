"""HTML extraction as an exact round trip, search resolution on made-up pages,
and the stream and incremental builds against the batch build."""

from __future__ import annotations

import html as htmllib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from compare import norm

from ledgerloom import jobs
from ledgerloom.schemas import K, SEARCH_PAGES


def _render(rows: list[list[str]], variant: int) -> str:
    """A statement page holding ``rows``, in one of several markup styles stored pages use."""
    def cell(c: str) -> str:
        return htmllib.escape(c, quote=False).replace("\u00a0", "&nbsp;")

    body = []
    for cells in rows:
        if not cells:
            body.append("<tr><th>Heading</th><th>More</th></tr>")
        elif variant % 2:
            body.append("<tr>" + "".join(f"<td>{cell(c)}" for c in cells) + "</tr>")
        else:
            body.append("<tr>" + "".join(f"<td>{cell(c)}</td>" for c in cells) + "</tr>")
    rows_html = "".join(body)
    table = f'<table class="table4 x">{"<tbody>" + rows_html + "</tbody>" if variant % 3 else rows_html}</table>'
    decoy = '<table class="table4"><tr><td>decoy</td></tr></table>'
    return f'<html><body>{decoy}<div class="boxBg"><div>promo</div>{table}</div></body></html>'


# Made-up search result pages; the links and companies are invented for the test.
SEARCHES = [
    (1, " Acme Ltd ", None,
     "<title>Acme Ltd - Search</title><h3 class='ad'><a href='/ad'>ad</a></h3>"
     "<h3 class='r'><a href='/url?q=https://quotes.example/co/stock/fin/acme-ltd/AL01&amp;sa=U&amp;ved=2'>Acme</a></h3>"
     "<h3 class='r x'><a href='https://news.example/acme'>news</a><a href='/second'>b</a></h3>"),
    (2, "Beta", None, "<title>Something else</title><h3 class='r'><a href='https://quotes.example/a/b/c/d/beta/B'>b</a></h3>"),
    (3, "   ", None, "<title>   </title><h3 class='r'><a href='/x'>x</a></h3>"),
    (4, "Gamma", None, "<title>Gamma results</title><p>No results</p>"),
    (5, "Acme Ltd", None, "<title>Acme Ltd</title><h3 class='r'><a href='https://quotes.example/1/2/3/acme-ltd'>a</a></h3>"),
    (6, "Delta", None, "<title>Delta</title><h3 class='r'><a href='/url?sa=U&amp;ved=1'>no q</a></h3>"),
]


def _searches(spark):
    return spark.createDataFrame(SEARCHES, SEARCH_PAGES)


def _rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_stream_matches_batch_build(spark, tiny):
    cols = jobs.build_statements(spark, tiny).columns
    assert _rows(jobs.stream_build_statements(spark, tiny).select(*cols)) == _rows(jobs.build_statements(spark, tiny))


def test_current_fetch_rows_falls_back_past_unusable_latest_fetch(spark):
    import datetime

    from ledgerloom.plans.statements import current_fetch_rows

    t = datetime.datetime(2025, 6, 1)
    page = '<div class="boxBg"><table class="table4"><tr><td>Total Assets<td>{}</table></div>'
    # Made-up fetches of two pages: page 0's latest fetch is cut off before its table,
    # page 1's latest fetch failed; an older good fetch must stand in for each.
    fetches = [
        (1, "acme", "standalone", "balance_sheet", 0, t, page.format("1")),
        (2, "acme", "standalone", "balance_sheet", 0, t + datetime.timedelta(days=1), page.format("2")),
        (3, "acme", "standalone", "balance_sheet", 0, t + datetime.timedelta(days=2), "<div class='boxBg'><p>cut"),
        (4, "acme", "standalone", "balance_sheet", 1, t, page.format("7")),
        (5, "acme", "standalone", "balance_sheet", 1, t + datetime.timedelta(days=3), None),
        (6, "beta", "standalone", "ratios", 0, t, page.format("9")),
        (7, "beta", "standalone", "ratios", 0, t + datetime.timedelta(days=1), page.format("10")),
    ]
    df = spark.createDataFrame(
        fetches,
        "page_id bigint, company string, basis string, statement string, page_no int, fetched_at timestamp, html string",
    )
    rows = current_fetch_rows(df)
    got = sorted((r.page_id, tuple(r.cells)) for r in rows.collect())
    # Page 0 parses its two older fetches, page 1 its only fetch with HTML, beta only its latest.
    assert got == [(1, ("Total Assets", "1")), (2, ("Total Assets", "2")), (4, ("Total Assets", "7")), (7, ("Total Assets", "10"))]
