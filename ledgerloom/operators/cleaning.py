"""Cleaning the table rows of fetched pages.

Every function takes rows with the page key columns (see
``ledgerloom.operators.fetch.PAGE_KEY``), ``row_no`` and ``cells``, each row
once, and works page by page, through windows partitioned on the page key or
on one packed row per page (:func:`packed_pages`).
Pages are small, so a window partition is one page; ordering always uses
``row_no`` and never the arrival order of rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import text
from ledgerloom.functions.arrays import unpack
from ledgerloom.operators.fetch import PAGE_KEY


def _page():
    return Window.partitionBy(*PAGE_KEY)


def _page_ordered():
    return Window.partitionBy(*PAGE_KEY).orderBy("row_no")


def compact_cells(rows: DataFrame, keep_blanks: bool = False) -> DataFrame:
    """Cells stripped with empty ones removed; with keep_blanks only outer ones.

    Adds ``cells`` (replaced) and ``n_cells``.
    """
    cells = text.compact_keep_blanks(F.col("cells")) if keep_blanks else text.compact(F.col("cells"))
    return rows.withColumn("cells", cells).withColumn("n_cells", F.size("cells"))


def drop_empty_rows(rows: DataFrame) -> DataFrame:
    """Rows with at least one cell that is non-empty after stripping."""
    return rows.where(text.has_text(F.col("cells")))


def drop_noise_rows(rows: DataFrame, marker: str = text.NOISE_MARKER) -> DataFrame:
    """Rows none of whose cells contains the period-length marker."""
    return rows.where(~text.has_noise(F.col("cells"), marker))


def with_headers(rows: DataFrame, pattern: str = text.PERIOD_PATTERN) -> DataFrame:
    """Adds ``is_header`` and ``header_rank`` (NULL on other rows)."""
    flagged = rows.withColumn("is_header", text.is_period_header(F.col("cells"), pattern))
    rank = F.sum(F.col("is_header").cast("int")).over(
        _page_ordered().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return flagged.withColumn("header_rank", F.when(F.col("is_header"), rank))


def tag_period_header(rows: DataFrame, pattern: str = text.PERIOD_PATTERN) -> DataFrame:
    """Period header rows with their periods, rank on the page, and label YEAR on the first."""
    tagged = with_headers(rows, pattern).where("is_header")
    return tagged.select(
        *PAGE_KEY,
        "row_no",
        text.compact(F.col("cells")).alias("periods"),
        F.col("header_rank").cast("int").alias("header_rank"),
        F.when(F.col("header_rank") == 1, F.lit("YEAR")).alias("label"),
    )


def keep_first_header(rows: DataFrame, pattern: str = text.PERIOD_PATTERN) -> DataFrame:
    """All rows except period headers after the page's first."""
    marked = with_headers(rows, pattern)
    return marked.where(F.coalesce(F.col("header_rank"), F.lit(1)) == 1).drop("is_header", "header_rank")


def with_page_header(rows: DataFrame, pattern: str = text.PERIOD_PATTERN) -> DataFrame:
    """Adds ``header_row`` and ``periods`` of the page's first period header (NULL if none)."""
    is_header = text.is_period_header(F.col("cells"), pattern)
    header_row = F.min(F.when(is_header, F.col("row_no"))).over(_page())
    marked = rows.withColumn("header_row", header_row)
    periods = F.first(
        F.when(F.col("row_no") == F.col("header_row"), text.compact(F.col("cells"))), ignorenulls=True
    ).over(_page())
    return marked.withColumn("periods", periods)


def packed_pages(rows: DataFrame, pattern: str = text.PERIOD_PATTERN) -> DataFrame:
    """One row per fetched page: its key and ``rows``, each table row once, in order.

    Every element has row_no, the cells stripped and without outer blank
    ones, and ``is_header`` for period headers. Most steps of a build look at
    one page at a time; on packed pages they need no sort and no window over
    table rows. Rows that are partitioned by columns of the page key stay so.
    """
    stripped = rows.select(*PAGE_KEY, "row_no", text.strip_all(F.col("cells")).alias("cells"))
    row = F.struct("row_no", text.drop_outer_blanks(F.col("cells")).alias("cells"))
    packed = stripped.groupBy(*PAGE_KEY).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    first = lambda r, i: (i == 0) | ~r["row_no"].eqNullSafe(F.get(F.col("rows"), i - 1)["row_no"])
    once = packed.withColumn("rows", F.filter("rows", first))
    is_header = lambda cells: F.coalesce(F.exists(cells, lambda c: c.rlike(pattern)), F.lit(False))
    flagged = lambda r: F.struct(r["row_no"].alias("row_no"), r["cells"].alias("cells"), is_header(r["cells"]).alias("is_header"))
    return once.withColumn("rows", F.transform("rows", flagged))


def is_usable(min_rows: int = 5) -> Column:
    """True for packed pages with at least ``min_rows`` rows that hold text and a period header."""
    filled = F.size(F.filter("rows", lambda r: F.size(r["cells"]) > 0))
    return (filled >= min_rows) & F.exists("rows", lambda r: r["is_header"])


def usable_packed(packed: DataFrame, min_rows: int = 5) -> DataFrame:
    """Packed pages with at least ``min_rows`` rows that hold text and a period header.

    Adds ``header_row`` and ``periods`` of the page's first header.
    """
    headed = packed.where(is_usable(min_rows)).withColumn("_header", F.get(F.filter("rows", lambda r: r["is_header"]), 0))
    return headed.select(
        *packed.columns,
        F.col("_header.row_no").alias("header_row"),
        F.filter("_header.cells", lambda c: c != F.lit("")).alias("periods"),
    )


def pad_ragged_rows(rows: DataFrame) -> DataFrame:
    """Compacted cells right-padded with NULL to the page's widest row, one row per cell."""
    compacted = rows.withColumn("cells", text.compact(F.col("cells")))
    widths = compacted.withColumn("width", F.max(F.size("cells")).over(_page())).where("width >= 1")
    padded = F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda i: F.get(F.col("cells"), i))
    return widths.select(
        *PAGE_KEY,
        "row_no",
        F.col("width").cast("int").alias("width"),
        F.posexplode(padded).alias("pos", "cell"),
    ).select(*PAGE_KEY, "row_no", F.col("pos").cast("int").alias("pos"), "width", "cell")


def dedupe_rows(rows: DataFrame) -> DataFrame:
    """One row per page and distinct compacted cell list: its first row_no and number of copies."""
    compacted = rows.withColumn("cells", text.compact(F.col("cells")))
    return compacted.groupBy(*PAGE_KEY, "cells").agg(
        F.min("row_no").alias("row_no"), F.count("*").cast("int").alias("copies")
    )


def usable_pages(rows: DataFrame, min_rows: int = 5) -> DataFrame:
    """Per page, the rows with text before any other cleaning, and whether there are enough."""
    counted = rows.groupBy(*PAGE_KEY).agg(
        F.count(F.when(text.has_text(F.col("cells")), 1)).cast("int").alias("rows_nonempty")
    )
    return counted.withColumn("usable", F.col("rows_nonempty") >= min_rows)


def drop_period_label_rows(rows: DataFrame, pattern: str = text.PERIOD_PATTERN) -> DataFrame:
    """Rows whose first compacted cell is not the page's first period.

    Rows with no cells and pages without a header are kept.
    """
    marked = with_page_header(rows, pattern)
    first_cell = F.get(text.compact(F.col("cells")), 0)
    first_period = F.get(F.col("periods"), 0)
    keep = first_cell.isNull() | first_period.isNull() | (first_cell != first_period)
    return marked.where(keep).drop("header_row", "periods")


def promote_header(rows: DataFrame, pattern: str = text.PERIOD_PATTERN) -> DataFrame:
    """Rows after the page's first period header as (label, period, value) cells.

    Values keep their period: only leading and trailing blanks are dropped,
    and an inner blank cell gives a NULL value.
    """
    return period_cells(usable_packed(packed_pages(rows, pattern), 0))


def period_cells(usable: DataFrame) -> DataFrame:
    """The cells that :func:`promote_header` gives, from the pages of :func:`usable_packed`."""
    is_line = lambda r: (r["row_no"] > F.col("header_row")) & ~r["is_header"] & (F.size(r["cells"]) > 0)
    later = unpack(usable, [*PAGE_KEY, "periods"], F.filter("rows", is_line))
    pairs = F.transform(
        F.col("periods"),
        lambda p, i: F.struct(
            i.alias("period_no"), p.alias("period"), F.nullif(F.get(F.col("cells"), i + 1), F.lit("")).alias("value")
        ),
    )
    labelled = later.withColumn("label", F.get(F.col("cells"), 0))
    return unpack(labelled, [*PAGE_KEY, "row_no", "label"], pairs).withColumn("period_no", F.col("period_no").cast("int"))


def surviving_rows(rows: DataFrame) -> DataFrame:
    """Compacted rows, repeated identical rows and empty rows removed, with their rank.

    Adds ``survivor_no`` from 1 in row order.
    """
    kept = dedupe_rows(rows).where(F.size("cells") > 0).drop("copies")
    return kept.withColumn("survivor_no", F.row_number().over(_page_ordered()))


def realign_header(rows: DataFrame) -> DataFrame:
    """A page's second surviving row as header, with the first row's title in front."""
    survivors = surviving_rows(rows).where(F.col("survivor_no") <= 2)
    page = survivors.groupBy(*PAGE_KEY).agg(
        F.min_by(F.get(F.col("cells"), 0), F.col("survivor_no")).alias("title"),
        F.max_by(F.col("cells"), F.col("survivor_no")).alias("second"),
        F.count("*").alias("n"),
    )
    page = page.where(F.col("n") >= 2)
    return page.select(*PAGE_KEY, "title", F.concat(F.array(F.col("title")), F.col("second")).alias("header"))


def value_cells(rows: DataFrame, parse: Callable[[Column], Column]) -> DataFrame:
    """Every cell after a row's first, stripped, with its parsed amount.

    One row per (page_id, row_no, pos), pos counting from 1 in the row as
    extracted; ``parse`` turns the stripped text into a decimal or NULL.
    """
    cells = rows.select("page_id", "row_no", F.posexplode("cells").alias("pos", "cell")).where("pos >= 1")
    raw = text.strip(F.col("cell"))
    return cells.select(
        "page_id", "row_no", F.col("pos").cast("int").alias("pos"), raw.alias("raw"), parse(raw).alias("amount")
    )


# -- SQL statements of the same results, over the stored tables as views -----------------

_SPACE_SQL = text.UNICODE_SPACE
_PERIOD_SQL = "[A-Z][a-z]{2} [0-9]{2}"

#: Distinct extracted rows with their compacted and stripped cells and flags.
STRIPPED_ROWS_SQL = f"""
SELECT page_id, company, basis, statement, page_no, fetched_at, row_no, cells,
  list_filter(list_transform(cells, lambda c: trim(c, '{_SPACE_SQL}')), lambda c: c <> '') AS compacted,
  list_transform(cells, lambda c: trim(c, '{_SPACE_SQL}')) AS stripped,
  len(list_filter(cells, lambda c: regexp_full_match(trim(c, '{_SPACE_SQL}'), '{_PERIOD_SQL}'))) > 0 AS is_header
FROM (SELECT DISTINCT ON (page_id, row_no) * FROM statement_rows)
"""

#: The first period header row of every page.
_FIRST_HEADER_SQL = f"""
SELECT page_id, row_no AS header_row, compacted AS periods
FROM (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY row_no) AS k
      FROM ({STRIPPED_ROWS_SQL}) WHERE is_header)
WHERE k = 1
"""

COMPACT_CELLS_SQL = f"""
SELECT page_id, row_no, compacted AS cells, CAST(len(compacted) AS INT) AS n_cells FROM ({STRIPPED_ROWS_SQL})
"""

DROP_EMPTY_ROWS_SQL = f"SELECT page_id, row_no FROM ({STRIPPED_ROWS_SQL}) WHERE len(compacted) > 0"

DROP_NOISE_ROWS_SQL = f"""
SELECT page_id, row_no FROM ({STRIPPED_ROWS_SQL})
WHERE len(list_filter(cells, lambda c: contains(c, '12 mths'))) = 0
"""

TAG_PERIOD_HEADER_SQL = f"""
SELECT page_id, row_no, compacted AS periods, CAST(k AS INT) AS header_rank,
       CASE WHEN k = 1 THEN 'YEAR' END AS label
FROM (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY row_no) AS k
      FROM ({STRIPPED_ROWS_SQL}) WHERE is_header)
"""

KEEP_FIRST_HEADER_SQL = f"""
SELECT page_id, row_no FROM ({STRIPPED_ROWS_SQL}) r
WHERE NOT r.is_header OR r.row_no = (SELECT min(row_no) FROM ({STRIPPED_ROWS_SQL}) h WHERE h.page_id = r.page_id AND h.is_header)
"""

PAD_RAGGED_ROWS_SQL = f"""
SELECT page_id, row_no, CAST(pos AS INT) AS pos, CAST(width AS INT) AS width, compacted[pos + 1] AS cell
FROM (SELECT page_id, row_no, compacted, width, unnest(range(width)) AS pos
      FROM (SELECT *, max(len(compacted)) OVER (PARTITION BY page_id) AS width FROM ({STRIPPED_ROWS_SQL})))
"""

DEDUPE_ROWS_SQL = f"""
SELECT page_id, min(row_no) AS row_no, compacted AS cells, CAST(count(*) AS INT) AS copies
FROM ({STRIPPED_ROWS_SQL}) GROUP BY page_id, compacted
"""

REALIGN_HEADER_SQL = f"""
WITH d AS (SELECT page_id, compacted AS cells, min(row_no) AS row_no
           FROM ({STRIPPED_ROWS_SQL}) WHERE len(compacted) > 0 GROUP BY page_id, compacted),
s AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY row_no) AS k FROM d)
SELECT a.page_id, a.cells[1] AS title, list_concat([a.cells[1]], b.cells) AS header
FROM s a JOIN s b ON a.page_id = b.page_id AND a.k = 1 AND b.k = 2
"""

PROMOTE_HEADER_SQL = f"""
WITH r AS (
  SELECT x.*, h.periods,
    list_filter(list_transform(x.stripped, lambda c, i: CASE WHEN c <> '' THEN i END), lambda i: i IS NOT NULL) AS idx
  FROM ({STRIPPED_ROWS_SQL}) x JOIN ({_FIRST_HEADER_SQL}) h ON x.page_id = h.page_id
  WHERE x.row_no > h.header_row AND NOT x.is_header),
k AS (SELECT page_id, row_no, periods, stripped[list_min(idx):list_max(idx)] AS kept FROM r WHERE len(idx) > 0),
e AS (SELECT page_id, row_no, periods, kept, unnest(range(len(periods))) AS i FROM k)
SELECT page_id, row_no, kept[1] AS label, CAST(i AS INT) AS period_no, periods[i + 1] AS period,
       nullif(kept[i + 2], '') AS value
FROM e
"""

DROP_PERIOD_LABEL_ROWS_SQL = f"""
SELECT r.page_id, r.row_no FROM ({STRIPPED_ROWS_SQL}) r LEFT JOIN ({_FIRST_HEADER_SQL}) h ON r.page_id = h.page_id
WHERE h.periods IS NULL OR len(r.compacted) = 0 OR r.compacted[1] <> h.periods[1]
"""

USABLE_PAGES_SQL = f"""
SELECT page_id, min(company) AS company, min(basis) AS basis, min(statement) AS statement,
       min(page_no) AS page_no, CAST(count(*) FILTER (WHERE len(compacted) > 0) AS INT) AS rows_nonempty,
       count(*) FILTER (WHERE len(compacted) > 0) >= 5 AS usable
FROM ({STRIPPED_ROWS_SQL}) GROUP BY page_id
"""

_NUMBER_SQL = r"-?[0-9]+(\.[0-9]+)?"

_VALUE_CELLS_SQL = f"""
SELECT page_id, row_no, CAST(pos AS INT) AS pos, trim(cells[pos + 1], '{_SPACE_SQL}') AS raw
FROM (SELECT page_id, row_no, cells, unnest(range(1, len(cells))) AS pos FROM ({STRIPPED_ROWS_SQL}))
"""

PARSE_AMOUNTS_SQL = f"""
SELECT page_id, row_no, pos, raw,
  CASE WHEN regexp_full_match(replace(raw, ',', ''), '{_NUMBER_SQL}')
       THEN TRY_CAST(replace(raw, ',', '') AS DECIMAL(20,4)) END AS amount
FROM ({_VALUE_CELLS_SQL})
"""

COERCE_AMOUNTS_SQL = f"""
SELECT page_id, row_no, pos, raw,
  CASE WHEN regexp_full_match(raw, '{_NUMBER_SQL}') THEN TRY_CAST(raw AS DECIMAL(20,4)) END AS amount
FROM ({_VALUE_CELLS_SQL})
"""

LOCATE_ANCHORS_SQL = f"""
WITH c AS (SELECT page_id, statement, row_no, unnest(stripped) AS cell FROM ({STRIPPED_ROWS_SQL})),
a AS (SELECT DISTINCT statement, anchor_no, label, is_footer FROM anchors)
SELECT c.page_id, a.anchor_no, min(a.label) AS label, CAST(min(c.row_no) AS INT) AS row_no
FROM c JOIN a ON a.statement = c.statement
  AND ((NOT a.is_footer AND c.cell = a.label) OR (a.is_footer AND starts_with(c.cell, a.label)))
GROUP BY c.page_id, a.anchor_no
"""
