"""Named jobs over a folder of stored tables.

Each job takes a Spark session and the folder holding the tables and returns
a lazy DataFrame. No data rows reach the driver: only the small fixed
configuration (a report layout, the metric rules) is read there, after a
size check, to be held in the plan. Jobs that must leave a
table behind (saved statements, reports, grids, quarantine lists) write it
below the session's checkpoint folder and return what reading it back gives,
which also cuts the lineage of the plan before later stages reuse it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import text
from ledgerloom.operators import cleaning, comparison, metrics, report, search, totals
from ledgerloom.operators import fetch as fetching
from ledgerloom.plans import downloads, history, identity, outliers, peers, quality, refresh, statements
from ledgerloom.schemas import FACT_COLUMNS, STATEMENTS, K
from ledgerloom.session import checkpoint_dir, fresh_path, saved
from ledgerloom.sources import html, layouts, sinks, tables
from ledgerloom.streaming import statements as stream


def _rows(spark: SparkSession, root: str) -> DataFrame:
    """statement_rows with each delivered copy of a row once."""
    return fetching.distinct_rows(tables.read_table(spark, root, "statement_rows"))


def _anchors(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "anchors")


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "metric_rules")


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "template_cells")


def _saved(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "saved_facts")


# -- cleaning of extracted rows, page by page -------------------------------------------


def compact_cells(spark: SparkSession, root: str, keep_blanks: bool = False) -> DataFrame:
    """Cells stripped, empty ones removed (only outer ones with keep_blanks)."""
    out = cleaning.compact_cells(_rows(spark, root), keep_blanks)
    return out.select("page_id", "row_no", "cells", F.col("n_cells").cast("int").alias("n_cells"))


def drop_empty_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that hold some text."""
    return cleaning.drop_empty_rows(_rows(spark, root)).select("page_id", "row_no")


def drop_noise_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows without the '12 mths' period-length marker."""
    return cleaning.drop_noise_rows(_rows(spark, root)).select("page_id", "row_no")


def tag_period_header(spark: SparkSession, root: str, pattern: str = text.PERIOD_PATTERN) -> DataFrame:
    """Period header rows, ranked per page; the first is labelled YEAR."""
    out = cleaning.tag_period_header(_rows(spark, root), pattern)
    return out.select("page_id", "row_no", "periods", "header_rank", "label")


def keep_first_header(spark: SparkSession, root: str) -> DataFrame:
    """All rows but repeated period headers."""
    return cleaning.keep_first_header(_rows(spark, root)).select("page_id", "row_no")


def pad_ragged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Compacted cells padded with NULL to the widest row of the page."""
    return cleaning.pad_ragged_rows(_rows(spark, root)).select("page_id", "row_no", "pos", "width", "cell")


def realign_header(spark: SparkSession, root: str) -> DataFrame:
    """Positional header of every page: title, then the second surviving row."""
    return cleaning.realign_header(_rows(spark, root)).select("page_id", "title", "header")


def promote_header(spark: SparkSession, root: str) -> DataFrame:
    """(label, period, value) cells of the rows after each page's first header."""
    out = cleaning.promote_header(_rows(spark, root))
    return out.select("page_id", "row_no", "label", "period_no", "period", "value")


def drop_period_label_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that do not repeat the page's first period as their label."""
    return cleaning.drop_period_label_rows(_rows(spark, root)).select("page_id", "row_no")


def dedupe_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct compacted rows per page with their first row_no and copy count."""
    return cleaning.dedupe_rows(_rows(spark, root)).select("page_id", "row_no", "cells", "copies")


def usable_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page with its count of non-empty rows and whether it is usable."""
    out = cleaning.usable_pages(_rows(spark, root))
    return out.select("page_id", "company", "basis", "statement", "page_no", "rows_nonempty", "usable")


def parse_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Value cells parsed as numbers with every grouping comma removed."""
    return cleaning.value_cells(_rows(spark, root), text.parse_amount)


def coerce_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Value cells parsed as numbers with commas left in (so they give NULL)."""
    return cleaning.value_cells(_rows(spark, root), text.coerce_amount)


def locate_anchors(spark: SparkSession, root: str) -> DataFrame:
    """First row of every section anchor on every page."""
    return statements.locate_page_anchors(_rows(spark, root), _anchors(spark, root))


# -- fetches -------------------------------------------------------------------------------


def latest_page_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the current fetch of every page, each once."""
    return fetching.latest_page_fetch(tables.read_table(spark, root, "statement_rows"))


def fetch_history(spark: SparkSession, root: str) -> DataFrame:
    """Per stored page: fetch count, first and latest fetch, current fetch and distinct contents."""
    return fetching.fetch_history(tables.read_table(spark, root, "statement_rows"))


def scan_statement_pages(spark: SparkSession, root: str, statements_wanted: list[str] | None = None) -> DataFrame:
    """Current fetch of every stored statement page of the listed statements."""
    pages = tables.read_table(spark, root, "statement_pages")
    return fetching.scan_statement_pages(pages, statements_wanted)


def statement_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per statement key: pages fetched, usable pages and periods they give."""
    return statements.statement_coverage(tables.read_table(spark, root, "statement_rows"))


# -- merged statements ---------------------------------------------------------------------


def common_anchors(spark: SparkSession, root: str) -> DataFrame:
    """Per statement key, the anchors found on every usable page."""
    return statements.common_anchor_table(tables.read_table(spark, root, "statement_rows"), _anchors(spark, root))


def assign_sections(spark: SparkSession, root: str) -> DataFrame:
    """Section of every cleaned row of the usable current pages."""
    return statements.section_table(tables.read_table(spark, root, "statement_rows"), _anchors(spark, root))


def union_labels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct labels of a statement key with their smallest section and line number."""
    return statements.union_labels(tables.read_table(spark, root, "statement_rows"), _anchors(spark, root))


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Merged lines of every statement key, numbered in report order."""
    return statements.order_lines(tables.read_table(spark, root, "statement_rows"), _anchors(spark, root))


def merge_pages_sectioned(spark: SparkSession, root: str) -> DataFrame:
    """Both pages merged line by line within sections, absent lines zero-filled."""
    return statements.build_statements_from_rows(
        tables.read_table(spark, root, "statement_rows"), _anchors(spark, root)
    )


def merge_single_page(spark: SparkSession, root: str) -> DataFrame:
    """Merged rows of statement keys with exactly one usable page."""
    return statements.merge_single_page(tables.read_table(spark, root, "statement_rows"), _anchors(spark, root))


def build_statements(spark: SparkSession, root: str) -> DataFrame:
    """Ten-year statements from every stored page, saved partitioned by statement."""
    facts = statements.build_statements_from_rows(
        tables.read_table(spark, root, "statement_rows"), _anchors(spark, root)
    )
    path = fresh_path(checkpoint_dir(spark), "statements")
    sinks.write_statements(facts, path)
    return sinks.read_statements(spark, path)


def build_statements_outer(spark: SparkSession, root: str) -> DataFrame:
    """Outer-merge flavour of the statements, saved partitioned by statement."""
    facts = statements.build_statements_outer_from_rows(
        tables.read_table(spark, root, "statement_rows"), _anchors(spark, root)
    )
    path = fresh_path(checkpoint_dir(spark), "statements-outer")
    sinks.write_statements(facts, path)
    return sinks.read_statements(spark, path)


def merge_pages_outer(spark: SparkSession, root: str) -> DataFrame:
    """Full outer merge of both pages on label, gaps left NULL."""
    return statements.build_statements_outer_from_rows(
        tables.read_table(spark, root, "statement_rows"), _anchors(spark, root)
    )


def statement_history_wide(spark: SparkSession, root: str) -> DataFrame:
    """Merged statements with one column per period, recent first."""
    lines = statements.merged_lines(tables.read_table(spark, root, "statement_rows"), _anchors(spark, root))
    return statements.statement_history_wide(lines)


def core_profit_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Sales, cost of goods sold, gross and operating profit per company year from pages."""
    facts = statements.build_statements_from_rows(
        tables.read_table(spark, root, "statement_rows"), _anchors(spark, root)
    )
    return metrics.core_profit_metrics(facts, _rules(spark, root))


def refresh_missing_companies(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Statements of the keys that saved_facts lacks, each built once and kept in the statement store from then on."""
    rows, saved = tables.read_table(spark, root, "statement_rows"), _saved(spark, root)
    store = refresh.statement_store(spark, saved, root, store_path)
    refresh.refresh_missing(store, rows, _anchors(spark, root))
    return store.read().join(refresh.missing_keys(rows, saved), K, "left_semi").select(*FACT_COLUMNS)


def refresh_changed_statements(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """The statement store after statements fetched again since they were saved are rebuilt, and new ones added."""
    store = refresh.statement_store(spark, _saved(spark, root), root, store_path)
    refresh.refresh_changed(store, tables.read_table(spark, root, "statement_rows"), _anchors(spark, root))
    return store.read()


def statement_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every amount that stored pages have reported, with the time it stood there."""
    return history.statement_revisions(tables.read_table(spark, root, "statement_rows"), _anchors(spark, root))


def statements_as_of(spark: SparkSession, root: str, dates: list[datetime.datetime] | None = None) -> DataFrame:
    """Statements as they stood on each of some dates, by default every half year from July 2025 to January 2027."""
    rows = tables.read_table(spark, root, "statement_rows")
    return history.statements_as_of(rows, _anchors(spark, root), history.DATES if dates is None else dates)


def match_renamed_lines(spark: SparkSession, root: str, min_periods: int = 3) -> DataFrame:
    """Lines that a statement has reported under an old and a new label."""
    return identity.match_renamed_lines(tables.read_table(spark, root, "statement_rows"), min_periods)


def restated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Saved line periods whose amounts today's pages restate, add or drop."""
    built = statements.build_statements_from_rows(
        tables.read_table(spark, root, "statement_rows"), _anchors(spark, root)
    )
    # Both the keys and the lines of today's statements are compared, so these are built once and read twice.
    compared = built.select(*K, "section_no", "label", "occurrence", "period", "amount")
    return statements.restated_lines(saved(compared, "todays-statements"), _saved(spark, root))


def stream_build_statements(
    spark: SparkSession, root: str, state: str | None = None, out: str | None = None
) -> DataFrame:
    """Statements built by a stream over the stored rows, run until all have arrived.

    ``state`` and ``out`` are the folders for its progress and its statements
    (new ones by default); a run with the folders of an earlier one reads
    only what has arrived since and changes only the statements it touches.
    """
    base = checkpoint_dir(spark)
    return stream.run_statement_stream(
        spark,
        tables.table_path(spark, root, "statement_rows"),
        tables.read_table(spark, root, "anchors"),
        state or fresh_path(base, "stream-state"),
        out or fresh_path(base, "stream-out"),
    )


# -- HTML pages -----------------------------------------------------------------------------


def extract_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Table rows of every stored statement page, in document order; pages that cannot be parsed go to a quarantine table."""
    pages = tables.read_table(spark, root, "statement_pages")
    path = fresh_path(checkpoint_dir(spark), "parsed-pages")
    with html.small_batches(spark):
        html.parse_pages(pages.select("page_id", "company", "basis", "statement", "page_no", "html")).write.parquet(path)
    parsed = spark.read.parquet(path)
    quality.write_quarantine(spark, quality.failed_pages(parsed), fresh_path(checkpoint_dir(spark), "unparsed-pages"))
    rows = html.explode_rows(parsed)
    return rows.select("page_id", "company", "basis", "statement", "page_no", "row_no", "cells")


def quarantine_bad_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages that cannot feed a statement, with the first reason, saved as a table."""
    bad = quality.bad_pages(tables.read_table(spark, root, "statement_pages"))
    path = fresh_path(checkpoint_dir(spark), "quarantine")
    return quality.write_quarantine(spark, bad, path)


def page_layout_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which layouts each statement's stored pages have had, from when to when, and how many of them can be read."""
    return layouts.layout_changes(tables.read_table(spark, root, "statement_pages"))


def company_from_url(spark: SparkSession, root: str) -> DataFrame:
    """Company named by every page's URL, and whether it matches the page's company."""
    pages = tables.read_table(spark, root, "statement_pages")
    url_company = text.url_part(F.col("url"))
    return pages.select(
        "page_id", url_company.alias("url_company"), (url_company == F.col("company")).alias("matches")
    )


def report_from_pages(spark: SparkSession, root: str, sheet: str = report.DEFAULT_SHEET) -> DataFrame:
    """Standard report of every company straight from stored HTML pages."""
    return statements.report_from_pages(
        spark,
        tables.read_table(spark, root, "statement_pages"),
        _anchors(spark, root),
        _rules(spark, root),
        _cells(spark, root),
        checkpoint_dir(spark),
        sheet,
    )


# -- search pages ---------------------------------------------------------------------------


def extract_result_links(spark: SparkSession, root: str) -> DataFrame:
    """Result links of searches whose title holds the query, in page order."""
    links = search.result_links(tables.read_table(spark, root, "search_pages"))
    return links.select("search_id", "pos", "href")


def unwrap_result_url(spark: SparkSession, root: str) -> DataFrame:
    """Result links with redirect wrappers removed."""
    links = search.result_links(tables.read_table(spark, root, "search_pages"))
    return links.select("search_id", "pos", "href", text.unwrap_redirect(F.col("href")).alias("url"))


def first_result_link(spark: SparkSession, root: str) -> DataFrame:
    """The first result of every search."""
    return search.first_result_link(tables.read_table(spark, root, "search_pages"))


def resolve_companies(spark: SparkSession, root: str) -> DataFrame:
    """Company quote URL and company key named by every search."""
    return search.resolve_companies(tables.read_table(spark, root, "search_pages"))


def same_company_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every stored company key with the main key of its company, across renames."""
    return identity.same_company_keys(tables.read_table(spark, root, "statement_pages"), unwrap_result_url(spark, root))


def plan_page_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Statement pages to download next: those never fetched and those whose latest fetch failed."""
    return downloads.plan_page_fetches(
        tables.read_table(spark, root, "statement_pages"), resolve_companies(spark, root)
    )


def report_from_search(spark: SparkSession, root: str, sheet: str = report.DEFAULT_SHEET) -> DataFrame:
    """Reports of the companies that searches resolve to, with the query."""
    resolved = search.resolve_companies(tables.read_table(spark, root, "search_pages"))
    pages = tables.read_table(spark, root, "statement_pages")
    return statements.report_from_search(
        spark, resolved, pages, _anchors(spark, root), _rules(spark, root), _cells(spark, root),
        checkpoint_dir(spark), sheet,
    )


# -- saved statements and metrics -----------------------------------------------------------


def map_direct_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The 27 direct metrics of every company period."""
    return metrics.map_direct_metrics(_saved(spark, root), _rules(spark, root))


def last_matching_line(spark: SparkSession, root: str) -> DataFrame:
    """Per company period and label, the last line carrying it."""
    return metrics.last_matching_line(_saved(spark, root))


def present_formula_terms(spark: SparkSession, root: str) -> DataFrame:
    """Derived-metric terms each company reports."""
    return metrics.present_formula_terms(_saved(spark, root), _rules(spark, root))


def sum_lines(spark: SparkSession, root: str, labels: list[str] | None = None) -> DataFrame:
    """Per company period, the sum of a set of lines (default cost of goods)."""
    return metrics.sum_lines(_saved(spark, root), labels)


def subtract_lines(
    spark: SparkSession, root: str, minuend: str = "Total Current Liabilities", subtrahends: list[str] | None = None
) -> DataFrame:
    """Per company period, one line minus the sum of others."""
    return metrics.subtract_lines(_saved(spark, root), minuend, subtrahends)


def derive_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The nine derived metrics of every company period."""
    return metrics.derive_metrics(_saved(spark, root), _rules(spark, root))


def standard_metrics(spark: SparkSession, root: str) -> DataFrame:
    """All 36 standard metrics of every company period."""
    return metrics.standard_metrics(_saved(spark, root), _rules(spark, root))


def missing_metric_terms(spark: SparkSession, root: str) -> DataFrame:
    """Source lines each company period lacks for each standard metric."""
    return metrics.missing_metric_terms(_saved(spark, root), _rules(spark, root))


def number_report_periods(spark: SparkSession, root: str) -> DataFrame:
    """Report periods of every company, numbered most recent first."""
    return metrics.company_periods(_saved(spark, root))


def pivot_periods(spark: SparkSession, root: str) -> DataFrame:
    """Standard metrics with one column per report period."""
    saved = _saved(spark, root)
    values = metrics.standard_metrics(saved, _rules(spark, root))
    return metrics.pivot_periods(values, metrics.company_periods(saved))


def metric_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of every standard metric per company and basis."""
    saved = _saved(spark, root)
    values = metrics.standard_metrics(saved, _rules(spark, root))
    return metrics.metric_growth(values, metrics.company_periods(saved))


def common_size_statements(spark: SparkSession, root: str) -> DataFrame:
    """Balance sheet lines as shares of total assets, profit and loss lines as shares of revenue."""
    return comparison.common_size(_saved(spark, root))


def rank_companies(spark: SparkSession, root: str) -> DataFrame:
    """Each company's rank among all others on every published ratio and period."""
    return comparison.rank_companies(_saved(spark, root))


def ratio_outliers(spark: SparkSession, root: str, summaries: str | None = None, spread: float = 3.0) -> DataFrame:
    """Published ratios far outside their peers' quartiles.

    Give the folder of an earlier run's ``summaries``, and only statements saved since are added to them.
    """
    store = outliers.summary_store(spark, summaries or fresh_path(checkpoint_dir(spark), "ratio-summaries"))
    outliers.summarise_new(store, _saved(spark, root))
    return outliers.outliers(_saved(spark, root), store, spread)


def peer_groups(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Companies of each basis in ``k`` groups with similar ratios."""
    return peers.peer_groups(_saved(spark, root), k)


def unbalanced_balance_sheets(spark: SparkSession, root: str, tolerance: float = 0.05) -> DataFrame:
    """Saved balance sheets whose totals do not add up."""
    return quality.unbalanced_balance_sheets(_saved(spark, root), tolerance)


def infer_missing_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Missing amounts of saved statements that their totals leave just one value for."""
    return totals.infer_missing_amounts(_saved(spark, root))


def near_miss_labels(spark: SparkSession, root: str) -> DataFrame:
    """Reported lines that the metrics miss only because their label is spelled differently."""
    current = fetching.keep_current(tables.read_table(spark, root, "statement_rows"))
    return quality.near_miss_labels(current, _rules(spark, root))


def stack_statements(spark: SparkSession, root: str) -> DataFrame:
    """All saved rows of each company in statement order, numbered."""
    return metrics.stack_statements(_saved(spark, root))


def select_basis(spark: SparkSession, root: str, basis: str = "standalone") -> DataFrame:
    """Saved statements of one accounting basis."""
    return _saved(spark, root).where(F.col("basis") == basis)


def scan_statements(spark: SparkSession, root: str, statements_wanted: list[str] | None = None) -> DataFrame:
    """Saved statements of the listed statements, read with a declared schema."""
    return tables.scan_statements(spark, root, statements_wanted)


def first_statements(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Saved statements among the first n in the fixed statement order."""
    return tables.scan_statements(spark, root, STATEMENTS[:n])


def write_statements(spark: SparkSession, root: str) -> DataFrame:
    """Saved statements written partitioned by statement and read back."""
    path = fresh_path(checkpoint_dir(spark), "saved-statements")
    sinks.write_statements(_saved(spark, root).select(*FACT_COLUMNS), path)
    return sinks.read_statements(spark, path)


def export_statement_grid(spark: SparkSession, root: str) -> DataFrame:
    """Saved lines as a CSV grid per company, read back."""
    path = fresh_path(checkpoint_dir(spark), "statement-grid")
    sinks.export_statement_grid(_saved(spark, root), path)
    return sinks.read_statement_grid(spark, path)


# -- report templates -----------------------------------------------------------------------


def scan_template(spark: SparkSession, root: str, sheet: str | None = None) -> DataFrame:
    """All cells of one layout sheet (the first by name by default)."""
    return tables.scan_template(_cells(spark, root), sheet)


def clean_template_labels(spark: SparkSession, root: str) -> DataFrame:
    """Row labels of every layout sheet."""
    return report.clean_template_labels(_cells(spark, root))


def reset_template_values(spark: SparkSession, root: str) -> DataFrame:
    """Layout cells with every float value set to zero."""
    return report.reset_template_values(_cells(spark, root))


def slice_template(spark: SparkSession, root: str) -> DataFrame:
    """Layout rows of each report part between the bound labels."""
    return report.slice_template(_cells(spark, root))


def check_template_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Where each layout sheet has each bound label."""
    return report.check_template_bounds(_cells(spark, root))


def fill_template(spark: SparkSession, root: str, sheet: str = report.DEFAULT_SHEET) -> DataFrame:
    """Metric values written into the template rows, missing ones left NULL."""
    filled = report.fill_template(_saved(spark, root), _rules(spark, root), _cells(spark, root), sheet)
    return filled.select(*report.FILLED_COLUMNS)


def fill_missing_amounts(spark: SparkSession, root: str, sheet: str = report.DEFAULT_SHEET) -> DataFrame:
    """Filled template rows with missing amounts set to zero."""
    filled = report.fill_template(_saved(spark, root), _rules(spark, root), _cells(spark, root), sheet)
    return report.fill_missing_amounts(filled).select(*report.FILLED_COLUMNS)


def build_report(spark: SparkSession, root: str, sheet: str = report.DEFAULT_SHEET) -> DataFrame:
    """The standard report of every company period from saved statements, saved as Parquet with a folder per company."""
    return write_report(spark, root, "parquet", True, sheet)


def write_report(
    spark: SparkSession, root: str, fmt: str = "csv", by_company: bool = True, sheet: str = report.DEFAULT_SHEET
) -> DataFrame:
    """The standard report written as files (CSV per company by default) and read back."""
    rep = report.build_report(_saved(spark, root), _rules(spark, root), _cells(spark, root), sheet)
    path = fresh_path(checkpoint_dir(spark), "report")
    sinks.write_report(rep, path, fmt, by_company)
    return sinks.read_report(spark, path, fmt)


def template_fill_by_position(spark: SparkSession, root: str, sheet: str = report.DEFAULT_SHEET) -> DataFrame:
    """The template filled by column position, stale numbers kept."""
    return report.template_fill_by_position(_saved(spark, root), _rules(spark, root), _cells(spark, root), sheet)


# -- SQL statements of the same results, over the stored tables as views -----------------

COMPANY_FROM_URL_SQL = """
SELECT page_id, url_company, url_company = company AS matches
FROM (SELECT page_id, company, split_part(string_split(url, '/')[7], '?', 1) AS url_company FROM statement_pages)
"""
