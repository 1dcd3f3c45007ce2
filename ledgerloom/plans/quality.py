"""Finding pages, balance sheets and labels that need attention.

Bad pages never fail a job: the statement jobs simply find no usable rows in
them. This plan lists them with the first reason that applies, so they can be
fetched again, and saves the list as a quarantine table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import text
from ledgerloom.operators import fetch
from ledgerloom.schemas import K, TOTAL
from ledgerloom.sources import html

#: Reasons in the order they are checked; a page gets the first that applies.
REASONS = ["no_html", "no_table", "too_few_rows", "no_header", "no_footer"]

QUARANTINE_COLUMNS = ["page_id", "company", "basis", "statement", "page_no", "reason"]


def bad_pages(pages: DataFrame, min_rows: int = 5, pattern: str = text.PERIOD_PATTERN) -> DataFrame:
    """Every bad page with the first reason that applies; good pages give no row.

    Each page is read and parsed once and judged by its own rows. A page that
    cannot be parsed has no table.
    """
    parsed = html.parse_pages(pages.select(*QUARANTINE_COLUMNS[:-1], "html"))
    is_footer = lambda cells: F.coalesce(F.get(text.compact(cells), 0).startswith(text.FOOTER_PREFIX), F.lit(False))
    reason = (
        F.when(F.col("failure") == "no_html", "no_html")
        .when(F.coalesce(F.size("rows"), F.lit(0)) <= 0, "no_table")
        .when(F.size(F.filter("rows", text.has_text)) < min_rows, "too_few_rows")
        .when(~F.exists("rows", lambda cells: text.is_period_header(cells, pattern)), "no_header")
        .when(~F.exists("rows", is_footer), "no_footer")
    )
    return parsed.select(*QUARANTINE_COLUMNS[:-1], reason.alias("reason")).where(F.col("reason").isNotNull())


def failed_pages(parsed: DataFrame) -> DataFrame:
    """The pages from ``html.parse_pages`` without HTML or with HTML that cannot be parsed, and which of the two."""
    return parsed.where(F.col("failure").isNotNull()).withColumnRenamed("failure", "reason").select(*QUARANTINE_COLUMNS)


def write_quarantine(spark: SparkSession, bad: DataFrame, path: str) -> DataFrame:
    """Save the bad-page list as Parquet at ``path`` and return it read back."""
    with html.small_batches(spark):
        bad.select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*QUARANTINE_COLUMNS)


def unbalanced_balance_sheets(saved: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Saved balance sheets whose total assets differ from what they should add up to.

    Check ``sides`` compares total assets with total capital and liabilities,
    check ``assets`` with the sum of non-current and current assets. A check
    applies where all its lines were reported with an amount; of a repeated
    label the last line counts. Differences up to ``tolerance`` are rounding.
    """
    labels = ["Total Assets", "Total Capital And Liabilities", "Total Non-Current Assets", "Total Current Assets"]
    sheets = saved.where(
        (F.col("statement") == "balance_sheet") & F.col("period_no").isNotNull() & F.col("label").isin(labels)
    )
    reported = F.struct(F.when(~F.col("filled"), F.col("amount")).alias("amount"))
    last = [F.max_by(reported, F.when(F.col("label") == label, F.col("line_no")))["amount"] for label in labels]
    totals = sheets.groupBy("company", "basis", "period_no").agg(*[c.alias(f"_{k}") for k, c in enumerate(last)])
    check = lambda name, other: F.struct(F.lit(name).alias("check"), other.cast(TOTAL).alias("counterpart"))
    checks = F.array(check("sides", F.col("_1")), check("assets", F.col("_2") + F.col("_3")))
    compared = totals.select("company", "basis", "period_no", F.col("_0").alias("total"), F.inline(checks))
    compared = compared.withColumn("difference", (F.col("total") - F.col("counterpart")).cast(TOTAL))
    return compared.select("company", "basis", "period_no", "check", "total", "counterpart", "difference").where(
        F.abs("difference") > F.lit(Decimal(str(tolerance)))
    )


def near_miss_labels(current: DataFrame, rules: DataFrame) -> DataFrame:
    """Reported line labels that no metric uses, but which differ from a used one in case, spaces or an added note.

    ``current`` has the rows of each page's current fetch. Each label is
    looked up whole and cut off before every " (", so rules are found by an
    equality join and not by comparing each label with each rule.
    """
    spaces = f"[{text.UNICODE_SPACE}]+"
    fold = lambda label: F.regexp_replace(F.lower(label), spaces, " ")
    cells = text.compact(F.col("cells"))
    lines = current.where(F.size(cells) >= 2).select(*K, F.get(cells, 0).alias("label"), "page_no")
    labels = lines.groupBy(*K, "label").agg(F.count_distinct("page_no").cast("int").alias("pages"))
    sources = rules.groupBy("source_label").agg(F.count_distinct("metric").cast("int").alias("metrics"))
    unused = labels.join(sources.select(F.col("source_label").alias("label")), "label", "left_anti")
    parts = F.split(fold(F.col("label")), r" \(")
    spelled = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), " ("))
    found = unused.withColumn("folded", F.explode(F.array_distinct(spelled)))
    found = found.join(sources.withColumn("folded", fold(F.col("source_label"))), "folded")
    return found.select(*K, "label", "source_label", "pages", "metrics")


# -- SQL statements of the same results, over the stored tables as views -----------------

UNBALANCED_BALANCE_SHEETS_SQL = """
WITH l AS (
  SELECT company, basis, period_no, label, amount FROM (
    SELECT * FROM saved_facts WHERE statement = 'balance_sheet' AND period_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company, basis, period_no, label ORDER BY line_no DESC) = 1)
  WHERE NOT filled AND amount IS NOT NULL),
c AS (
  SELECT t.company, t.basis, t.period_no, 'sides' AS "check", t.amount AS total, o.amount AS counterpart
  FROM l t JOIN l o USING (company, basis, period_no)
  WHERE t.label = 'Total Assets' AND o.label = 'Total Capital And Liabilities'
  UNION ALL
  SELECT t.company, t.basis, t.period_no, 'assets', t.amount, n.amount + o.amount
  FROM l t JOIN l n USING (company, basis, period_no) JOIN l o USING (company, basis, period_no)
  WHERE t.label = 'Total Assets' AND n.label = 'Total Non-Current Assets' AND o.label = 'Total Current Assets')
SELECT company, basis, period_no, "check", total, CAST(counterpart AS DECIMAL(38, 4)) AS counterpart,
  CAST(total - counterpart AS DECIMAL(38, 4)) AS difference
FROM c WHERE abs(total - counterpart) > 0.05
"""

NEAR_MISS_LABELS_SQL = f"""
WITH lines AS (
  SELECT company, basis, statement, page_no,
    [trim(c, '{text.UNICODE_SPACE}') FOR c IN cells IF trim(c, '{text.UNICODE_SPACE}') <> ''] AS kept
  FROM ({fetch.LATEST_PAGE_FETCH_SQL})),
labels AS (
  SELECT company, basis, statement, kept[1] AS label, count(DISTINCT page_no) AS pages,
    regexp_replace(lower(kept[1]), '[{text.UNICODE_SPACE}]+', ' ', 'g') AS folded
  FROM lines WHERE len(kept) >= 2 GROUP BY ALL),
sources AS (
  SELECT source_label, count(DISTINCT metric) AS metrics,
    regexp_replace(lower(source_label), '[{text.UNICODE_SPACE}]+', ' ', 'g') AS folded
  FROM metric_rules GROUP BY ALL)
SELECT company, basis, statement, label, source_label, CAST(pages AS INT) AS pages, CAST(metrics AS INT) AS metrics
FROM labels l JOIN sources s ON l.folded = s.folded OR starts_with(l.folded, s.folded || ' (')
WHERE label NOT IN (SELECT source_label FROM metric_rules)
"""
