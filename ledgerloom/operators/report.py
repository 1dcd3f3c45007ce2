"""Report templates: reading layouts and filling them with metric values.

A template is a table of cells (sheet, row_no, col_no). Column 1 holds the
row label, column 2 a code that is never used, and columns 3 onward the
values of report periods 0, 1, ... The four bound labels split a sheet into
the balance sheet, income statement and cash-flow parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import text
from ledgerloom.operators import metrics as M
from ledgerloom.schemas import CP, TOTAL
from ledgerloom.session import with_fixed_rows

#: The labels that bound the report parts, in sheet order.
BOUNDS = ["Balance Sheet", "Income Statement", "Statement of Cash Flows", "Shares Outstanding"]


#: Default sheet of the standard report.
DEFAULT_SHEET = "standard"

#: Columns of a filled template before and after missing amounts become zero.
FILLED_COLUMNS = ["company", "basis", "period", "period_no", "row_no", "label", "matched", "amount"]


def reset_template_values(cells: DataFrame) -> DataFrame:
    """Every float cell set to '0'; text, integer and formula cells stay."""
    value = F.when(F.col("cell_type") == "float", F.lit("0")).otherwise(F.col("value"))
    return cells.select("sheet", "row_no", "col_no", "cell_type", value.alias("value"))


def clean_template_labels(cells: DataFrame) -> DataFrame:
    """Row labels: column 1 text cells, stripped, non-empty; column 2 is never read."""
    label = text.strip(F.col("value"))
    firsts = cells.where((F.col("col_no") == 1) & (F.col("cell_type") == "text"))
    return firsts.select("sheet", "row_no", label.alias("label")).where(F.col("label") != "")


def bound_rows(labels: DataFrame, bounds: list[str] | None = None) -> DataFrame:
    """Per sheet, the first row_no of each bound label (b1..b4, NULL when absent)."""
    names = BOUNDS if bounds is None else bounds
    aggs = [F.min(F.when(F.col("label") == b, F.col("row_no"))).alias(f"b{i}") for i, b in enumerate(names, 1)]
    return labels.groupBy("sheet").agg(*aggs)


def slice_template(cells: DataFrame, bounds: list[str] | None = None) -> DataFrame:
    """Labelled rows inside any report part, bounds included, each once with its lowest part."""
    names = BOUNDS if bounds is None else bounds
    labels = clean_template_labels(cells)
    marked = labels.join(bound_rows(labels, names), "sheet")
    part = F.lit(None).cast("int")
    for i in reversed(range(1, len(names))):
        lo, hi = F.col(f"b{i}"), F.col(f"b{i + 1}")
        part = F.when(F.col("row_no").between(lo, hi), F.lit(i)).otherwise(part)
    return marked.select("sheet", "row_no", part.alias("part"), "label").where(F.col("part").isNotNull())


def check_template_bounds(cells: DataFrame, bounds: list[str] | None = None) -> DataFrame:
    """Per sheet and bound label: its first row, whether found, and how many rows carry it."""
    names = BOUNDS if bounds is None else bounds
    labels = clean_template_labels(cells)
    sheets = cells.select("sheet").distinct()
    wanted = sheets.select("sheet", F.explode(F.array(*[F.lit(b) for b in names])).alias("bound"))
    stats = labels.where(F.col("label").isin(names)).groupBy("sheet", F.col("label").alias("bound")).agg(
        F.min("row_no").alias("row_no"), F.count("*").cast("int").alias("rows")
    )
    out = wanted.join(stats, ["sheet", "bound"], "left")
    return out.select(
        "sheet", "bound", "row_no", F.col("row_no").isNotNull().alias("found"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("int").alias("rows"),
    )


def template_rows(cells: DataFrame, sheet: str = DEFAULT_SHEET, bounds: list[str] | None = None) -> DataFrame:
    """The report rows of one sheet, first bound to last, with their column-3 cell.

    Rows are those with a text label from the first bound row through the
    last bound row, each once.
    """
    names = BOUNDS if bounds is None else bounds
    sheet_cells = cells.where(F.col("sheet") == sheet)
    labels = clean_template_labels(sheet_cells)
    marked = labels.join(bound_rows(labels, names), "sheet")
    last = f"b{len(names)}"
    rows = marked.where(F.col("row_no").between(F.col("b1"), F.col(last))).select("row_no", "label")
    first_values = sheet_cells.where(F.col("col_no") == 3).select(
        "row_no", F.col("cell_type").alias("value_type"), F.col("value").alias("value_text")
    )
    return rows.join(first_values, "row_no", "left").withColumn("is_bound", F.col("label").isin(names))


def fill_template(
    facts: DataFrame, rules: DataFrame, cells: DataFrame, sheet: str = DEFAULT_SHEET
) -> DataFrame:
    """Metric values written into the template rows named after the metrics, by period.

    One row per company period and template row. A metric row takes the
    metric's value (``matched``) or NULL when the period has none. Other rows
    take their column-3 cell: a float is reset to 0, text and integers keep
    amount NULL and give their text as ``raw``.
    """
    values = M.standard_metrics(facts, rules).select(*CP, F.col("metric").alias("label"), "amount")
    periods = M.company_periods(facts)
    metric_names = M.rules_table(rules).select(F.col("metric").alias("label")).distinct()
    layout = template_rows(cells, sheet).join(
        metric_names.withColumn("is_metric", F.lit(True)), "label", "left"
    ).withColumn("is_metric", F.coalesce(F.col("is_metric"), F.lit(False)))
    grid = with_fixed_rows(periods, layout)
    filled = grid.join(values.withColumn("matched", F.lit(True)), CP + ["label"], "left")
    is_float = F.col("value_type") == "float"
    keeps_text = F.col("value_type").isin("text", "int", "formula")
    amount = F.when(F.col("is_metric"), F.col("amount")).when(is_float, F.lit(0))
    raw = F.when(~F.col("is_metric") & keeps_text, F.col("value_text"))
    return filled.select(
        *CP,
        "period_no",
        "row_no",
        "label",
        F.coalesce(F.col("matched") & F.col("is_metric"), F.lit(False)).alias("matched"),
        amount.cast(TOTAL).alias("amount"),
        raw.alias("raw"),
        "is_metric",
        "is_bound",
        "value_type",
    )


def fill_missing_amounts(filled: DataFrame) -> DataFrame:
    """NULL amounts become 0 on every row except bound rows and rows whose column-3 cell is text."""
    text_only = F.col("is_bound") | (F.coalesce(F.col("value_type"), F.lit("")) == "text")
    amount = F.when(~text_only, F.coalesce(F.col("amount"), F.lit(0).cast(TOTAL))).otherwise(F.col("amount"))
    return filled.withColumn("amount", amount.cast(TOTAL))


def build_report(facts: DataFrame, rules: DataFrame, cells: DataFrame, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """The standard report: every company period in the template's rows, stale numbers reset.

    Metric rows without a value become 0; text and integer rows keep amount
    NULL and their column-3 text as ``raw``.
    """
    filled = fill_template(facts, rules, cells, sheet)
    amount = F.when(F.col("is_metric"), F.coalesce(F.col("amount"), F.lit(0).cast(TOTAL))).otherwise(F.col("amount"))
    return filled.select(*CP, "period_no", "row_no", "label", "raw", amount.cast(TOTAL).alias("amount"))


def template_fill_by_position(
    facts: DataFrame, rules: DataFrame, cells: DataFrame, sheet: str = DEFAULT_SHEET
) -> DataFrame:
    """The template filled by column position, as a spreadsheet macro would.

    Metrics are computed per statement period number rather than period
    text, and the value of position n goes to column n + 3 of the metric's
    row. Cells without a value keep the template's (stale) value.
    """
    by_position = facts.withColumn("period", F.col("period_no").cast("string"))
    values = M.standard_metrics(by_position, rules).select(
        "company", "basis", F.col("period").cast("int").alias("position"), F.col("metric").alias("label"),
        F.col("amount"),
    )
    sheet_cells = cells.where((F.col("sheet") == sheet) & (F.col("col_no") >= 3))
    # A bound label's row ends one part and starts the next.
    rows = slice_template(cells.where(F.col("sheet") == sheet)).select("row_no", "label").distinct()
    layout = sheet_cells.join(rows, "row_no").withColumn("position", F.col("col_no") - 3)
    companies = facts.select("company", "basis").distinct()
    grid = with_fixed_rows(companies, layout)
    joined = grid.join(values, ["company", "basis", "label", "position"], "left")
    value = F.coalesce(F.col("amount").cast("string"), F.col("value"))
    return joined.select(
        "company", "basis", "sheet", "row_no", "col_no", "label", "cell_type",
        value.alias("value"), F.col("amount").isNull().alias("stale"),
    )


# -- SQL statements of the same results, over the stored tables as views -----------------

_SPACE_SQL = text.UNICODE_SPACE

RESET_TEMPLATE_VALUES_SQL = """
SELECT sheet, row_no, col_no, cell_type, CASE WHEN cell_type = 'float' THEN '0' ELSE value END AS value
FROM template_cells
"""

CLEAN_TEMPLATE_LABELS_SQL = f"""
SELECT sheet, row_no, trim(value, '{_SPACE_SQL}') AS label
FROM template_cells
WHERE col_no = 1 AND cell_type = 'text' AND trim(value, '{_SPACE_SQL}') <> ''
"""

_BOUNDS_SQL = f"""
SELECT sheet,
  min(row_no) FILTER (WHERE label = 'Balance Sheet') AS b1,
  min(row_no) FILTER (WHERE label = 'Income Statement') AS b2,
  min(row_no) FILTER (WHERE label = 'Statement of Cash Flows') AS b3,
  min(row_no) FILTER (WHERE label = 'Shares Outstanding') AS b4
FROM ({CLEAN_TEMPLATE_LABELS_SQL}) GROUP BY sheet
"""

SLICE_TEMPLATE_SQL = f"""
SELECT * FROM (
  SELECT l.sheet, l.row_no,
    CASE WHEN l.row_no BETWEEN b.b1 AND b.b2 THEN 1
         WHEN l.row_no BETWEEN b.b2 AND b.b3 THEN 2
         WHEN l.row_no BETWEEN b.b3 AND b.b4 THEN 3 END AS part,
    l.label
  FROM ({CLEAN_TEMPLATE_LABELS_SQL}) l JOIN ({_BOUNDS_SQL}) b USING (sheet))
WHERE part IS NOT NULL
"""

CHECK_TEMPLATE_BOUNDS_SQL = f"""
WITH l AS ({CLEAN_TEMPLATE_LABELS_SQL}),
s AS (SELECT DISTINCT sheet FROM template_cells),
b AS (SELECT * FROM (VALUES ('Balance Sheet'), ('Income Statement'), ('Statement of Cash Flows'),
                             ('Shares Outstanding')) t(bound))
SELECT s.sheet, b.bound, min(l.row_no) AS row_no, min(l.row_no) IS NOT NULL AS found,
       CAST(count(l.row_no) AS INT) AS rows
FROM s CROSS JOIN b LEFT JOIN l ON l.sheet = s.sheet AND l.label = b.bound
GROUP BY s.sheet, b.bound
"""

_FILLED_SQL = f"""
WITH periods AS ({M.NUMBER_REPORT_PERIODS_SQL}),
metrics AS ({M.STANDARD_METRICS_SQL}),
labels AS (SELECT * FROM ({CLEAN_TEMPLATE_LABELS_SQL}) WHERE sheet = 'standard'),
bounds AS (SELECT * FROM ({_BOUNDS_SQL}) WHERE sheet = 'standard'),
layout AS (SELECT l.row_no, l.label FROM labels l, bounds b WHERE l.row_no BETWEEN b.b1 AND b.b4),
c3 AS (SELECT row_no, cell_type, value FROM template_cells WHERE sheet = 'standard' AND col_no = 3),
names AS (SELECT DISTINCT metric FROM metric_rules)
SELECT p.company, p.basis, p.period, p.period_no, t.row_no, t.label,
  n.metric IS NOT NULL AS is_metric, m.metric IS NOT NULL AS has_value, m.amount AS value,
  c3.cell_type, c3.value AS text_value,
  t.label IN ('Balance Sheet', 'Income Statement', 'Statement of Cash Flows', 'Shares Outstanding') AS is_bound
FROM periods p CROSS JOIN layout t
LEFT JOIN c3 ON c3.row_no = t.row_no
LEFT JOIN names n ON n.metric = t.label
LEFT JOIN metrics m ON m.company = p.company AND m.basis = p.basis AND m.period = p.period AND m.metric = t.label
"""

FILL_TEMPLATE_SQL = f"""
SELECT company, basis, period, period_no, row_no, label, is_metric AND has_value AS matched,
  CAST(CASE WHEN is_metric THEN value WHEN cell_type = 'float' THEN 0 END AS DECIMAL(38,4)) AS amount
FROM ({_FILLED_SQL})
"""

FILL_MISSING_AMOUNTS_SQL = f"""
SELECT company, basis, period, period_no, row_no, label, is_metric AND has_value AS matched,
  CAST(CASE WHEN is_metric THEN coalesce(value, 0)
            WHEN cell_type = 'float' THEN 0
            WHEN is_bound OR cell_type = 'text' THEN NULL
            ELSE 0 END AS DECIMAL(38,4)) AS amount
FROM ({_FILLED_SQL})
"""

BUILD_REPORT_SQL = f"""
SELECT company, basis, period, period_no, row_no, label,
  CASE WHEN NOT is_metric AND cell_type IN ('text', 'int', 'formula') THEN text_value END AS raw,
  CAST(CASE WHEN is_metric THEN coalesce(value, 0) WHEN cell_type = 'float' THEN 0 END AS DECIMAL(38,4)) AS amount
FROM ({_FILLED_SQL})
"""
