"""Building merged ten-year statements from the table rows of fetched pages.

Two flavours are offered. The default (:func:`build_statements`) cleans
pages by content: it rejects pages with too few rows, drops the period-length
row and repeated headers, keeps blank cells in place, and fills a line
absent from a page with zeros flagged as filled. The outer flavour
(:func:`build_statements_outer`) takes the header by position, drops
repeated rows, merges a distinct label union and leaves gaps NULL.

Both start from :func:`materialized_current`, which partitions the
current-fetch rows by statement key once and packs them into one row per
page. Steps that look at one page or at the pages of a key work on these; the
lines of a statement become rows again once they are merged. Every later
window and aggregation is keyed on the statement key, so the build needs no
further exchange.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import text
from ledgerloom.functions.arrays import unpack
from ledgerloom.operators import cleaning, merge, sections
from ledgerloom.operators import report as reporting
from ledgerloom.operators import fetch as fetching
from ledgerloom.operators.fetch import PAGE_KEY, current_statement_rows
from ledgerloom.schemas import K, PAGE, REPORT_COLUMNS
from ledgerloom.session import checkpoint_dir, fresh_path
from ledgerloom.sources import html, sinks


#: What tells the lines of a statement apart in either flavour.
LINE_KEY, OUTER_LINE_KEY = ["section_no", "label", "occurrence"], ["label", "occurrence"]


def materialized_current(
    rows: DataFrame, pattern: str = text.PERIOD_PATTERN, prepare: Callable[[DataFrame], DataFrame] = lambda packed: packed
) -> DataFrame:
    """Current fetches as packed pages, partitioned by statement key, checkpointed once.

    ``prepare`` is what to do with the packed pages before, as all branches need it.

    The statement build reads these pages in several branches (anchors,
    lines, periods); the checkpoint, written below the session's
    checkpoint folder, keeps its partitioning, so every branch reads it
    without recomputing the fetch choice or shuffling again, and a lost
    executor never forces the scan to rerun.

    Adaptive execution is paused while this one plan is made: an adaptive
    plan reports no output partitioning, and the checkpoint would then
    forget that its pages are hash-partitioned by statement key. The fetch
    choice is a grouped max and a semi join on the unique page_id, and the
    kept rows are bounded per key, so this stage needs no run-time skew
    handling. The previous setting is restored at once.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    key = "spark.sql.adaptive.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return prepare(cleaning.packed_pages(fetching.keep_current(rows).repartition(*K), pattern)).checkpoint(eager=True)
    finally:
        spark.conf.set(key, previous)


def prepare_pages(current: DataFrame, anchors: DataFrame, min_rows: int = 5) -> DataFrame:
    """Usable pages of :func:`materialized_current`, their cleaned rows cut into sections by their common anchors.

    They have the page key, ``periods``, ``located`` (the first row of every
    anchor on the page), ``common`` (the numbers of the anchors found on all
    pages of the key) and what :func:`sections.assign_sections` adds.
    """
    located = sections.locate_anchors(cleaning.usable_packed(current, min_rows), anchors)
    pages = located.withColumn("common", sections.common_anchors(F.col("located")))
    is_line = lambda r: (
        (F.size(r["cells"]) > 0)
        & (~r["is_header"] | (r["row_no"] == F.col("header_row")))
        & ~text.has_noise(r["cells"])
    )
    return sections.assign_sections(pages, F.filter("rows", is_line))


def merged_lines(
    rows: DataFrame, anchors: DataFrame, pattern: str = text.PERIOD_PATTERN, min_rows: int = 5
) -> DataFrame:
    """The lines of every merged statement (default flavour), as :func:`merge.line_table` gives them."""
    return merge.line_table(prepare_pages(materialized_current(rows, pattern), anchors, min_rows), LINE_KEY)


def build_statements_from_rows(
    rows: DataFrame, anchors: DataFrame, pattern: str = text.PERIOD_PATTERN, min_rows: int = 5
) -> DataFrame:
    """Merged statements in long form from raw statement rows (default flavour)."""
    return merge.merge_lines(merged_lines(rows, anchors, pattern, min_rows), fill_absent=True)


def merge_single_page(
    rows: DataFrame, anchors: DataFrame, pattern: str = text.PERIOD_PATTERN, min_rows: int = 5
) -> DataFrame:
    """The merged rows of statement keys that have exactly one usable page; no other pages are merged."""
    current = materialized_current(rows, pattern)
    usable = current.where(cleaning.is_usable(min_rows)).dropna(subset=K)
    counted = usable.withColumn("_n", F.count("*").over(Window.partitionBy(*K)))
    pages = prepare_pages(counted.where("_n = 1").drop("_n"), anchors, min_rows)
    return merge.merge_lines(merge.line_table(pages, LINE_KEY), fill_absent=True)


def with_surviving_rows(current: DataFrame) -> DataFrame:
    """Packed pages after positional cleaning: adds ``survivors``, ``header_row`` and ``periods``.

    Cells are compacted, repeated identical rows and empty rows dropped; the
    second surviving row is the header and its cells the periods. Pages with
    fewer than two surviving rows have neither.
    """
    compacted = F.transform(
        "rows", lambda r: F.struct(r["row_no"].alias("row_no"), F.filter(r["cells"], lambda c: c != F.lit("")).alias("cells"))
    )
    pages = current.withColumn("_compacted", F.filter(compacted, lambda r: F.size(r["cells"]) > 0))
    # The first row of each distinct cell list, back in row order.
    # Hashes come first in the order, so that few rows are compared cell by cell.
    keyed = lambda r: F.struct(F.xxhash64(r["cells"]).alias("hash"), r["cells"].alias("cells"), r["row_no"].alias("row_no"))
    by_cells = F.sort_array(F.transform("_compacted", keyed))
    pages = pages.withColumn("_by_cells", by_cells)
    first = F.filter(
        "_by_cells",
        lambda r, i: (i == 0)
        | (r["hash"] != F.get(F.col("_by_cells"), i - 1)["hash"])
        | ~r["cells"].eqNullSafe(F.get(F.col("_by_cells"), i - 1)["cells"]),
    )
    survivors = F.sort_array(F.transform(first, lambda r: F.struct(r["row_no"].alias("row_no"), r["cells"].alias("cells"))))
    pages = pages.withColumn("survivors", survivors)
    header = F.get("survivors", F.lit(1))
    return pages.select(
        *current.columns, "survivors", header["row_no"].alias("header_row"), header["cells"].alias("periods")
    )


def build_statements_outer_from_rows(
    rows: DataFrame, anchors: DataFrame, pattern: str = text.PERIOD_PATTERN, min_rows: int = 5
) -> DataFrame:
    """Merged statements in long form, outer flavour: positional header, distinct rows, NULL gaps.

    Sections are cut by the anchors common to the key's usable pages, as in
    the default flavour, located on each page's own rows. Rows after the
    header that repeat the first period are dropped.
    """

    def prepare(packed: DataFrame) -> DataFrame:
        located = sections.locate_anchors(with_surviving_rows(packed), anchors)
        return located.withColumn("usable", cleaning.is_usable(min_rows)).drop("rows")

    pages = materialized_current(rows, pattern, prepare)
    pages = pages.withColumn("common", sections.common_anchors(F.when(F.col("usable"), F.col("located"))))

    first_period = F.get(F.col("periods"), 0)
    is_line = lambda r: (r["row_no"] > F.col("header_row")) & (
        first_period.isNull() | (F.get(r["cells"], 0) != first_period)
    )
    sectioned = sections.assign_sections(pages, F.filter("survivors", is_line))
    return merge.merge_lines(merge.line_table(sectioned, OUTER_LINE_KEY), fill_absent=False)


def statement_history_wide(lines: DataFrame, width: int = 10) -> DataFrame:
    """One row per line of :func:`merged_lines` with amounts and period texts in columns p0.. and h0..."""
    shown = merge.with_cells(lines).withColumn("slots", F.when(~F.col("heading"), F.slice("slots", 1, width)))
    amounts = F.transform("slots", lambda slot: merge.slot_amount(slot, fill_absent=True))
    wide = shown.select(*K, "line_no", "label", amounts.alias("amounts"), F.col("slots.period").alias("periods"))
    cols = [F.get(F.col(c), F.lit(i)).alias(f"{name}{i}") for name, c in (("p", "amounts"), ("h", "periods")) for i in range(width)]
    return wide.select(*K, "line_no", "label", *cols)


def locate_page_anchors(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """First row of every anchor of the page's statement, on every page of ``rows``."""
    located = sections.locate_anchors(cleaning.packed_pages(rows), anchors)
    return located.select("page_id", F.inline("located")).select("page_id", "anchor_no", "label", "row_no")


def common_anchor_table(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per statement key, the anchors located on every usable current page."""
    pages = prepare_pages(materialized_current(rows), anchors)
    common = F.filter("located", lambda a: F.array_contains("common", a["anchor_no"]))
    return pages.select(*K, F.inline(common)).select(*K, "anchor_no", "label").dropDuplicates(K + ["anchor_no"])


def section_table(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Section of every cleaned row of the usable current pages."""
    pages = prepare_pages(materialized_current(rows), anchors)
    return unpack(pages, ["page_id"], F.col("sectioned")).select("page_id", "row_no", "section_no")


def order_lines(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every merged line (section, label, occurrence) of a statement key with its line_no."""
    return merged_lines(rows, anchors).select(*K, F.col("section_no").cast("int").alias("section_no"), "label", "occurrence", "line_no")


def union_labels(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Each distinct (label, occurrence) of a statement key once, in its smallest section.

    Its line_no is that of its line in the smallest section, as ordered by
    :func:`order_lines`.
    """
    lines = order_lines(rows, anchors)
    return lines.groupBy(*K, "label", "occurrence").agg(
        F.min("section_no").alias("section_no"), F.min("line_no").alias("line_no")
    ).select(*K, "section_no", "label", "occurrence", "line_no")


def statement_coverage(rows: DataFrame, pattern: str = text.PERIOD_PATTERN, min_rows: int = 5) -> DataFrame:
    """Per statement key: pages fetched, usable pages with a header, and distinct periods."""
    current = current_statement_rows(rows)
    cells = F.col("cells")
    is_header = text.is_period_header(cells, pattern)
    per_page = current.groupBy(*PAGE_KEY).agg(
        (F.count(F.when(text.has_text(cells), 1)) >= min_rows).alias("enough"),
        F.max(is_header).alias("has_header"),
        F.flatten(F.collect_list(F.when(is_header, text.compact(cells)))).alias("periods"),
    )
    good = F.col("enough") & F.col("has_header")
    return per_page.groupBy(*K).agg(
        F.countDistinct("page_no").cast("int").alias("pages"),
        F.count(F.when(good, 1)).cast("int").alias("usable_pages"),
        F.size(F.array_distinct(F.flatten(F.collect_list(F.when(good, F.col("periods")))))).cast("int").alias("periods"),
    )


def restated_lines(built: DataFrame, saved: DataFrame) -> DataFrame:
    """Line periods whose amount differs between a saved statement and one built today.

    Only statement keys present on both sides are compared. A line period is
    matched on the statement key, section, label, occurrence and period
    text (line numbers may shift when pages change). ``status`` is
    ``changed`` where both sides have it and the amounts differ (NULL-safe),
    ``added`` where only today's build has it and ``removed`` where only the
    save has it; equal line periods and heading rows give no row. The join
    keys go down to the period, so no statement key is a hot group.
    """
    line_key = [*K, "section_no", "label", "occurrence", "period"]
    shared = built.select(*K).distinct().join(saved.select(*K).distinct(), K)
    now = built.where(F.col("period").isNotNull()).join(shared, K, "left_semi").select(
        *line_key, F.col("amount").alias("current_amount"), F.lit(True).alias("_now")
    )
    before = (
        saved.where(F.col("period").isNotNull())
        .dropDuplicates([*K, "line_no", "period_no"])
        .join(shared, K, "left_semi")
        .select(*line_key, F.col("amount").alias("saved_amount"), F.lit(True).alias("_before"))
    )
    both = before.join(now, line_key, "full")
    status = (
        F.when(F.col("_before").isNull(), "added")
        .when(F.col("_now").isNull(), "removed")
        .when(~F.col("saved_amount").eqNullSafe(F.col("current_amount")), "changed")
    )
    change = (F.col("current_amount") - F.col("saved_amount")).cast("decimal(21,4)")
    return both.select(
        *line_key, "saved_amount", "current_amount", change.alias("change"), status.alias("status")
    ).where(F.col("status").isNotNull())


def current_fetch_rows(pages: DataFrame) -> DataFrame:
    """Table rows of the fetches that can be the current fetch of each page.

    The current fetch of a page is its latest fetch that yields rows. Only
    the latest fetch with HTML of each page is parsed first; the older
    fetches of a page are parsed only where that one yields no rows (a cut
    or empty page). A page fetched many times is thus parsed about once,
    however many stale copies are stored. The first pass is checkpointed so
    its rows are parsed once and survive a lost executor.
    """
    with_html = pages.where(F.col("html").isNotNull())
    latest = fetching.keep_current(with_html)
    checkpoint_dir(pages.sparkSession)
    with html.small_batches(pages.sparkSession):
        first = html.extract_table_rows(latest).checkpoint(eager=True)
    answered = first.select(*PAGE).distinct()
    # Fetches are chosen from narrow columns; their HTML is joined once.
    older = with_html.select("page_id", *PAGE).join(latest.select("page_id"), "page_id", "left_anti")
    wanted = older.join(answered, PAGE, "left_anti").select("page_id")
    return first.unionByName(html.extract_table_rows(with_html.join(wanted, "page_id", "left_semi")))


def report_from_pages(
    spark: SparkSession,
    pages: DataFrame,
    anchors: DataFrame,
    rules: DataFrame,
    cells: DataFrame,
    base: str,
    sheet: str = reporting.DEFAULT_SHEET,
) -> DataFrame:
    """The standard report of every company straight from stored HTML pages.

    Pages are parsed, the current fetch of each page is merged into
    statements, which are saved partitioned by statement below ``base``;
    the report is built from them and saved per company, and the saved
    report is returned.
    """
    meta = pages.select("page_id", "company", "basis", "statement", "page_no", "fetched_at", "html")
    facts = build_statements_from_rows(current_fetch_rows(meta), anchors)
    facts_path = fresh_path(base, "page-statements")
    sinks.write_statements(facts, facts_path)
    saved = sinks.read_statements(spark, facts_path)
    rep = reporting.build_report(saved, rules, cells, sheet)
    report_path = fresh_path(base, "page-report")
    sinks.write_report(rep, report_path, "parquet", by_company=True)
    return sinks.read_report(spark, report_path, "parquet")


def report_from_search(
    spark: SparkSession,
    resolved: DataFrame,
    pages: DataFrame,
    anchors: DataFrame,
    rules: DataFrame,
    cells: DataFrame,
    base: str,
    sheet: str = reporting.DEFAULT_SHEET,
) -> DataFrame:
    """Reports of the companies that searches resolved to, one copy per resolving query.

    Only pages of resolved companies are parsed.
    """
    found = resolved.where(F.col("company").isNotNull()).select("query", "company").distinct()
    wanted = pages.join(found.select("company").distinct(), "company", "left_semi")
    rep = report_from_pages(spark, wanted, anchors, rules, cells, base, sheet)
    return found.join(rep, "company").select("query", *REPORT_COLUMNS)


# -- SQL statements of the same results, over the stored tables as views -----------------

STATEMENT_COVERAGE_SQL = f"""
WITH cur AS ({fetching.LATEST_PAGE_FETCH_SQL}),
r AS (SELECT * FROM ({cleaning.STRIPPED_ROWS_SQL}) WHERE page_id IN (SELECT page_id FROM cur)),
p AS (SELECT company, basis, statement, page_no, page_id,
        count(*) FILTER (WHERE len(compacted) > 0) >= 5 AND bool_or(is_header) AS good,
        flatten(list(compacted) FILTER (WHERE is_header)) AS periods
      FROM r GROUP BY company, basis, statement, page_no, page_id)
SELECT company, basis, statement, CAST(count(DISTINCT page_no) AS INT) AS pages,
  CAST(count(*) FILTER (WHERE good) AS INT) AS usable_pages,
  CAST(coalesce(len(list_distinct(flatten(list(periods) FILTER (WHERE good)))), 0) AS INT) AS periods
FROM p GROUP BY company, basis, statement
"""
