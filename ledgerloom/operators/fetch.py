"""Choosing the current fetch of every page.

A page (company, basis, statement, page_no) may be fetched many times, and
one company can hold a large share of all fetches. The current fetch is
found with a grouped max over (fetched_at, page_id) -- which Spark combines
map-side, so a hot company never lands in one task -- and the rows are then
kept with a semi join on page_id, which the planner broadcasts when the
runtime size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.schemas import K, PAGE, STATEMENTS

#: Columns that identify a fetched page; page_id alone is unique, the others
#: ride along so windows keyed on them reuse a partitioning by statement key.
PAGE_KEY = K + ["page_no", "page_id"]
#: Columns that identify one table row of a fetched page.
ROW_KEY = PAGE_KEY + ["row_no"]


def current_fetches(pages: DataFrame) -> DataFrame:
    """page_id of the current fetch per page: latest fetched_at, ties to the larger page_id."""
    latest = pages.groupBy(*PAGE).agg(F.max(F.struct("fetched_at", "page_id")).alias("cur"))
    return latest.select(*PAGE, F.col("cur.page_id").alias("page_id"))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Each (page_id, row_no) once: copies delivered twice are identical."""
    return rows.dropDuplicates(ROW_KEY)


def keep_current(rows: DataFrame, key: str = "page_id") -> DataFrame:
    """Rows (or pages) of current fetches only, however late older fetches arrived."""
    current = current_fetches(rows.select(*PAGE, "fetched_at", "page_id"))
    return rows.join(current.select(key), key, "left_semi")


def latest_page_fetch(rows: DataFrame) -> DataFrame:
    """Every distinct row of the current fetch of each page, cells unchanged."""
    cols = ["page_id", "company", "basis", "statement", "page_no", "fetched_at", "row_no", "cells"]
    return distinct_rows(keep_current(rows)).select(*cols)


def current_statement_rows(rows: DataFrame) -> DataFrame:
    """Current-fetch rows, each once, hash-partitioned by statement key.

    Every later step groups or windows on the statement key plus more
    columns, so this one exchange serves the whole statement build.
    """
    return distinct_rows(keep_current(rows).repartition(*K))


def fetch_history(rows: DataFrame) -> DataFrame:
    """Per page: how often it was fetched, when, its current fetch, and how many contents it had.

    A fetch's content is the hash of its distinct rows in row order; fetches
    with equal rows share it, so ``versions`` above 1 means a later fetch
    restated or changed the page. Each row's cells are hashed where they are
    read, so that only numbers are shuffled and gathered per fetch (one page
    each, a bounded group). Fetches are then grouped per page with partial
    aggregation, so a page fetched many times never gathers in one task.
    """
    hashed = F.struct("row_no", F.xxhash64("cells").alias("cells"))
    per_fetch = rows.groupBy(*PAGE, "page_id", "fetched_at").agg(
        F.xxhash64(F.sort_array(F.collect_set(hashed))).alias("content")
    )
    return per_fetch.groupBy(*PAGE).agg(
        F.count("*").cast("int").alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("current_page_id"),
        F.count_distinct("content").cast("int").alias("versions"),
    ).withColumn("restated", F.col("versions") > 1)


def scan_statement_pages(pages: DataFrame, statements: list[str] | None = None) -> DataFrame:
    """The current fetch of every stored page of the listed statements (default all four).

    The statement filter reaches the Parquet scan; html and url pass unchanged.
    """
    wanted = list(STATEMENTS if statements is None else statements)
    listed = pages.where(F.col("statement").isin(wanted))
    cols = ["page_id", "company", "basis", "statement", "page_no", "url", "fetched_at", "html"]
    return keep_current(listed).select(*cols)


# -- SQL statements of the same results, over the stored tables as views -----------------

_CURRENT_PAGE_IDS_SQL = """
SELECT page_id FROM (
  SELECT page_id, row_number() OVER (
    PARTITION BY company, basis, statement, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM (SELECT DISTINCT page_id, company, basis, statement, page_no, fetched_at FROM {table}))
WHERE rn = 1
"""

LATEST_PAGE_FETCH_SQL = f"""
SELECT DISTINCT ON (page_id, row_no) page_id, company, basis, statement, page_no, fetched_at, row_no, cells
FROM statement_rows WHERE page_id IN ({_CURRENT_PAGE_IDS_SQL.format(table="statement_rows")})
"""

SCAN_STATEMENT_PAGES_SQL = f"""
SELECT page_id, company, basis, statement, page_no, url, fetched_at, html
FROM statement_pages
WHERE statement IN ('balance_sheet', 'profit_loss', 'cash_flow', 'ratios')
  AND page_id IN ({_CURRENT_PAGE_IDS_SQL.format(table="statement_pages")})
"""
