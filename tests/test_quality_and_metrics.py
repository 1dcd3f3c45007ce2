"""Page quality reasons and standard metrics on small made-up tables with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from ledgerloom.operators import metrics
from ledgerloom.plans import quality

PAGE_SCHEMA = "page_id bigint, company string, basis string, statement string, page_no int, html string"


def _page(*rows: str) -> str:
    cells = "".join(f"<tr><td>{row.replace('|', '</td><td>')}</td></tr>" for row in rows)
    return f'<div class="boxBg"><table class="table4">{cells}</table></div>'


# Made-up pages, one for each reason and a good one.
LINES = ["A|1", "B|2", "C|3", "D|4"]
PAGES = {
    1: (None, "no_html"),
    2: ("<table class='table4'><tr><td>outside the box</td></tr></table>", "no_table"),
    3: (_page("|Mar 24", "A|1", " | ", "", "Source : x"), "too_few_rows"),
    4: (_page(*LINES, "Source : x"), "no_header"),
    5: (_page("|Mar 24", *LINES), "no_footer"),
    6: (_page("|Mar 24", *LINES, " Source : x"), None),
    7: ("", "no_table"),
}


def _pages(spark):
    return spark.createDataFrame([(k, "acme", "standalone", "ratios", 0, page) for k, (page, _) in PAGES.items()], PAGE_SCHEMA)


def test_every_bad_page_gets_its_first_reason(spark):
    bad = quality.bad_pages(_pages(spark))
    assert {r.page_id: r.reason for r in bad.collect()} == {k: reason for k, (_, reason) in PAGES.items() if reason}
    plan = bad._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan and plan.count("MapInArrow") == 1


def test_core_profit_metrics(spark):
    facts = spark.createDataFrame(
        [
            ("acme", "standalone", "profit_loss", "Revenue", 1, "Mar 24", Decimal(90)),
            ("acme", "standalone", "profit_loss", "Revenue", 5, "Mar 24", Decimal(100)),  # the later line counts
            ("acme", "standalone", "profit_loss", "Materials", 2, "Mar 24", Decimal(30)),
            ("acme", "standalone", "profit_loss", "Materials", 3, "Mar 24", None),
            ("acme", "standalone", "profit_loss", "Revenue", 5, "Mar 23", None),
            ("acme", "standalone", "profit_loss", "Revenue", 5, None, None),
            ("acme", "standalone", "profit_loss", "Other", 6, "Mar 22", Decimal(1)),
        ],
        "company string, basis string, statement string, label string, line_no int, period string, amount decimal(20,4)",
    )
    rules = spark.createDataFrame(
        [
            ("Sales", "direct", "Revenue", 1),
            ("Gross Profit", "derived", "Revenue", 1),
            ("Gross Profit", "derived", "Materials", -1),
            ("Unwanted", "direct", "Other", 1),
        ],
        "metric string, kind string, source_label string, sign int",
    )
    got = {(r.period, r.metric): r.amount for r in metrics.core_profit_metrics(facts, rules).collect()}
    assert got == {
        ("Mar 24", "Sales"): 100,
        ("Mar 24", "Gross Profit"): 160,  # every matching line adds up
        ("Mar 23", "Sales"): None,
        ("Mar 23", "Gross Profit"): 0,
    }
