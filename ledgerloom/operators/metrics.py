"""Standard metrics from merged statement lines.

The metric rules are a fixed table of signed terms: a direct metric renames
one source line, a derived metric is a signed sum of source lines. Rules are
joined as data (broadcast after a size check), so one aggregation evaluates
every formula for every company period at once, with map-side partial sums.
Labels are compared exactly and case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.schemas import CP, STATEMENTS, TOTAL
from ledgerloom.session import bounded_broadcast, with_fixed_rows

#: Upper bound on the metric rule table (terms).
MAX_RULES = 10_000

#: The three cost-of-goods lines, the default set for :func:`sum_lines`.
COST_OF_GOODS_LINES = [
    "Cost Of Materials Consumed",
    "Purchase Of Stock-In Trade",
    "Changes In Inventories Of FG,WIP And Stock-In Trade",
]


def statement_order(col: str = "statement") -> F.Column:
    """1 for balance_sheet, 2 profit_loss, 3 cash_flow, 4 ratios."""
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(STATEMENTS, start=1))):
        expr = F.when(F.col(col) == name, F.lit(i)).otherwise(expr)
    return expr


def period_lines(facts: DataFrame) -> DataFrame:
    """Statement rows that carry a period (headings left out)."""
    return facts.where(F.col("period").isNotNull())


def rules_table(rules: DataFrame, kind: str | None = None) -> DataFrame:
    """Distinct metric rules, optionally of one kind, broadcast when small."""
    picked = rules if kind is None else rules.where(F.col("kind") == kind)
    return bounded_broadcast(picked.dropDuplicates(["metric", "source_label"]), MAX_RULES)


def last_matching_line(facts: DataFrame) -> DataFrame:
    """Per company period and label, the line of the last statement, then the largest line_no."""
    lines = period_lines(facts).withColumn("_order", statement_order())
    picked = lines.groupBy(*CP, "label").agg(
        F.max_by(F.struct("statement", "line_no", "amount"), F.struct("_order", "line_no")).alias("pick")
    )
    return picked.select(*CP, "label", "pick.statement", "pick.line_no", "pick.amount")


def map_direct_metrics(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Direct metrics: the last matching source line renamed, one row per company period and metric."""
    direct = rules_table(rules, "direct")
    labels = direct.select(F.col("source_label").alias("label"))
    lines = period_lines(facts).join(labels, "label", "left_semi")
    picked = last_matching_line(lines)
    joined = picked.join(direct, picked["label"] == direct["source_label"])
    return joined.select(*CP, "metric", F.col("amount").cast(TOTAL).alias("amount"))


def derive_metrics(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Derived metrics: per company period, the signed sum of every line of each term.

    NULL amounts count as zero; a period where none of a metric's terms
    occurs gives no row.
    """
    derived = rules_table(rules, "derived")
    terms = period_lines(facts).join(derived, F.col("label") == F.col("source_label"))
    signed = F.when(F.col("sign") < 0, -F.coalesce(F.col("amount"), F.lit(0))).otherwise(
        F.coalesce(F.col("amount"), F.lit(0))
    )
    return terms.groupBy(*CP, "metric").agg(F.sum(signed).cast(TOTAL).alias("amount"))


def standard_metrics(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """All standard metrics per company period, direct and derived, with their kind.

    Gives what :func:`map_direct_metrics` and :func:`derive_metrics` give, in
    one pass over ``facts``, so that a build behind them runs once.
    """
    terms = rules.where(F.col("kind").isin("direct", "derived")).dropDuplicates(["kind", "metric", "source_label"])
    lines = period_lines(facts).join(bounded_broadcast(terms, MAX_RULES), F.col("label") == F.col("source_label"))
    direct = F.col("kind") == "direct"
    amount = F.coalesce(F.col("amount"), F.lit(0))
    results = (
        lines.withColumn("_line", F.when(direct, F.col("label")))
        .withColumn("_order", statement_order())
        .groupBy(*CP, "metric", "kind", "_line")
        .agg(
            F.max_by(F.struct("amount"), F.struct("_order", "line_no")).alias("last"),
            F.sum(F.when(F.col("sign") < 0, -amount).otherwise(amount)).alias("total"),
        )
    )
    value = F.when(direct, F.col("last.amount").cast(TOTAL)).otherwise(F.col("total").cast(TOTAL))
    return results.select(*CP, "metric", value.alias("amount"), "kind")


def present_formula_terms(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per company and basis, the derived-formula terms whose source line it reports."""
    derived = rules_table(rules, "derived")
    labels = period_lines(facts).select("company", "basis", "label").distinct()
    joined = labels.join(derived, F.col("label") == F.col("source_label"))
    return joined.select("company", "basis", "metric", "source_label", "sign")


def sum_lines(facts: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Per company period having one of the lines, the sum of their amounts (NULL if all NULL)."""
    wanted = list(COST_OF_GOODS_LINES if labels is None else labels)
    lines = period_lines(facts).where(F.col("label").isin(wanted))
    return lines.groupBy(*CP).agg(F.sum("amount").cast(TOTAL).alias("total"))


def subtract_lines(
    facts: DataFrame, minuend: str = "Total Current Liabilities", subtrahends: list[str] | None = None
) -> DataFrame:
    """Per company period having any of the lines: minuend minus the subtrahends' sum.

    Every matching line counts; NULL amounts and absent lines count as zero.
    """
    subs = list(["Trade Payables"] if subtrahends is None else subtrahends)
    lines = period_lines(facts).where(F.col("label").isin([minuend, *subs]))
    amount = F.coalesce(F.col("amount"), F.lit(0))
    plus = F.when(F.col("label") == minuend, amount).otherwise(F.lit(0))
    minus = F.when(F.col("label").isin(subs), amount).otherwise(F.lit(0))
    return lines.groupBy(*CP).agg((F.sum(plus) - F.sum(minus)).cast(TOTAL).alias("result"))


def company_periods(facts: DataFrame) -> DataFrame:
    """Each company period once, numbered from 0 per company and basis.

    ``first_no`` is the lowest period_no the period has in any statement;
    periods are numbered by it, ties by period text, never read as dates.
    """
    periods = period_lines(facts).groupBy(*CP).agg(F.min("period_no").alias("first_no"))
    order = Window.partitionBy("company", "basis").orderBy("first_no", "period")
    return periods.withColumn("period_no", (F.row_number().over(order) - 1).cast("int")).select(
        *CP, F.col("first_no").cast("int").alias("first_no"), "period_no"
    )


def metric_growth(metrics: DataFrame, periods: DataFrame) -> DataFrame:
    """Year-over-year change of every standard metric per company and basis.

    ``metrics`` comes from :func:`standard_metrics` and ``periods`` from
    :func:`company_periods`. The prior value is the metric in the next older
    report period (period_no + 1) of the same company and basis; it is NULL
    when that period lacks the metric, so a gap never compares two years
    apart. ``change_ratio`` is the change over the prior value's magnitude,
    NULL when the prior is NULL or zero. A window per company, basis and
    metric holds one row per report period, a bounded group.
    """
    numbered = metrics.join(periods, CP).select("company", "basis", "metric", "period_no", "period", "amount")
    by_metric = Window.partitionBy("company", "basis", "metric").orderBy("period_no")
    next_no = F.lead("period_no").over(by_metric)
    adjacent = next_no == F.col("period_no") + 1
    with_prior = numbered.select(
        "*",
        F.when(adjacent, F.lead("period").over(by_metric)).alias("prior_period"),
        F.when(adjacent, F.lead("amount").over(by_metric)).alias("prior_amount"),
    )
    change = (F.col("amount") - F.col("prior_amount")).cast(TOTAL)
    ratio = F.when(
        F.col("prior_amount") != 0,
        F.round(change.cast("double") / F.abs(F.col("prior_amount")).cast("double"), 6),
    )
    return with_prior.select(
        "company", "basis", "metric", F.col("period_no").cast("int").alias("period_no"), "period", "amount",
        "prior_period", "prior_amount", change.alias("change"), ratio.alias("change_ratio"),
    )


def missing_metric_terms(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per company period and rule, the source lines the metric needs but the period lacks.

    A line counts as reported only with a non-NULL amount. Each company
    period is paired with every rule of the fixed, size-checked rule table.
    """
    all_rules = rules_table(rules).select("metric", "source_label")
    cps = period_lines(facts).select(*CP).distinct()
    reported = period_lines(facts).where(F.col("amount").isNotNull()).select(
        *CP, F.col("label").alias("source_label")
    ).join(all_rules.select("source_label").distinct(), "source_label", "left_semi").distinct()
    wanted = with_fixed_rows(cps, all_rules)
    return wanted.join(reported, CP + ["source_label"], "left_anti").select(*CP, "metric", "source_label")


def pivot_periods(metrics: DataFrame, periods: DataFrame, width: int = 10) -> DataFrame:
    """One row per company, basis and metric with amounts in columns p0 to p{width-1}."""
    numbered = metrics.join(periods.select(*CP, "period_no"), CP)
    slots = list(range(width))
    wide = numbered.groupBy("company", "basis", "metric").pivot("period_no", slots).agg(F.first("amount"))
    return wide.select("company", "basis", "metric", *[F.col(str(i)).cast(TOTAL).alias(f"p{i}") for i in slots])


#: The metrics of the core profit view, in report order.
CORE_PROFIT_METRICS = ["Sales", "Cost of Goods Sold", "Gross Profit", "Operating Profit"]


def core_profit_metrics(facts: DataFrame, rules: DataFrame, wanted: list[str] | None = None) -> DataFrame:
    """Sales, cost of goods sold, gross and operating profit per company period.

    Only the rules of the wanted metrics are joined, so lines that feed no
    wanted metric are dropped before any shuffle.
    """
    names = list(CORE_PROFIT_METRICS if wanted is None else wanted)
    picked = rules.where(F.col("metric").isin(names))
    return standard_metrics(facts, picked).select(*CP, "metric", "amount")


def stack_statements(facts: DataFrame) -> DataFrame:
    """Every saved row of a company in statement order, numbered by ``seq`` from 1.

    Rows are ordered by statement, line_no, then period_no with NULL first.
    A company may hold a large share of all rows, so the running count is
    taken over lines (one row each, a tenth of the rows), and periods are
    ranked only within their line; no window ever holds all of one
    company's rows.
    """
    ordered = facts.withColumn("stmt_order", statement_order())
    per_line = ordered.groupBy("company", "basis", "stmt_order", "line_no").agg(F.count("*").alias("n"))
    before = Window.partitionBy("company", "basis").orderBy("stmt_order", "line_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_line.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    in_line = Window.partitionBy("company", "basis", "stmt_order", "line_no").orderBy(
        F.col("period_no").asc_nulls_first()
    )
    ranked = ordered.withColumn("_rank", F.row_number().over(in_line))
    joined = ranked.join(offsets, ["company", "basis", "stmt_order", "line_no"])
    return joined.select(
        "company", "basis", "statement", F.col("stmt_order").cast("int").alias("stmt_order"),
        (F.col("offset") + F.col("_rank")).cast("int").alias("seq"),
        "label", "line_no", "period_no", "raw", "amount",
    )


# -- SQL statements of the same results, over the stored tables as views -----------------

#: Statement order as a SQL expression over ``statement``.
_STATEMENT_ORDER_SQL = (
    "CASE statement WHEN 'balance_sheet' THEN 1 WHEN 'profit_loss' THEN 2 "
    "WHEN 'cash_flow' THEN 3 WHEN 'ratios' THEN 4 END"
)

LAST_MATCHING_LINE_SQL = f"""
SELECT company, basis, period, label, statement, line_no, amount
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY company, basis, period, label
    ORDER BY {_STATEMENT_ORDER_SQL} DESC, line_no DESC) AS rn
  FROM saved_facts WHERE period IS NOT NULL)
WHERE rn = 1
"""

MAP_DIRECT_METRICS_SQL = f"""
SELECT l.company, l.basis, l.period, r.metric, CAST(l.amount AS DECIMAL(38,4)) AS amount
FROM ({LAST_MATCHING_LINE_SQL}) l
JOIN (SELECT DISTINCT metric, source_label FROM metric_rules WHERE kind = 'direct') r
  ON l.label = r.source_label
"""

DERIVE_METRICS_SQL = """
SELECT f.company, f.basis, f.period, r.metric,
       CAST(sum(r.sign * coalesce(f.amount, 0)) AS DECIMAL(38,4)) AS amount
FROM saved_facts f
JOIN (SELECT DISTINCT metric, source_label, sign FROM metric_rules WHERE kind = 'derived') r
  ON f.label = r.source_label
WHERE f.period IS NOT NULL
GROUP BY f.company, f.basis, f.period, r.metric
"""

STANDARD_METRICS_SQL = f"""
SELECT *, 'direct' AS kind FROM ({MAP_DIRECT_METRICS_SQL})
UNION ALL
SELECT *, 'derived' AS kind FROM ({DERIVE_METRICS_SQL})
"""

PRESENT_FORMULA_TERMS_SQL = """
SELECT DISTINCT f.company, f.basis, r.metric, r.source_label, r.sign
FROM (SELECT DISTINCT company, basis, label FROM saved_facts WHERE period IS NOT NULL) f
JOIN (SELECT DISTINCT metric, source_label, sign FROM metric_rules WHERE kind = 'derived') r
  ON f.label = r.source_label
"""

SUM_LINES_SQL = """
SELECT company, basis, period, CAST(sum(amount) AS DECIMAL(38,4)) AS total
FROM saved_facts
WHERE period IS NOT NULL AND label IN (
  'Cost Of Materials Consumed', 'Purchase Of Stock-In Trade',
  'Changes In Inventories Of FG,WIP And Stock-In Trade')
GROUP BY company, basis, period
"""

SUBTRACT_LINES_SQL = """
SELECT company, basis, period,
       CAST(sum(CASE WHEN label = 'Total Current Liabilities' THEN coalesce(amount, 0) ELSE 0 END)
          - sum(CASE WHEN label = 'Trade Payables' THEN coalesce(amount, 0) ELSE 0 END) AS DECIMAL(38,4)) AS result
FROM saved_facts
WHERE period IS NOT NULL AND label IN ('Total Current Liabilities', 'Trade Payables')
GROUP BY company, basis, period
"""

NUMBER_REPORT_PERIODS_SQL = """
SELECT company, basis, period, CAST(first_no AS INT) AS first_no,
       CAST(row_number() OVER (PARTITION BY company, basis ORDER BY first_no, period) - 1 AS INT) AS period_no
FROM (SELECT company, basis, period, min(period_no) AS first_no
      FROM saved_facts WHERE period IS NOT NULL GROUP BY company, basis, period)
"""

MISSING_METRIC_TERMS_SQL = """
WITH cp AS (SELECT DISTINCT company, basis, period FROM saved_facts WHERE period IS NOT NULL),
rep AS (SELECT DISTINCT company, basis, period, label FROM saved_facts
        WHERE period IS NOT NULL AND amount IS NOT NULL),
r AS (SELECT DISTINCT metric, source_label FROM metric_rules)
SELECT cp.company, cp.basis, cp.period, r.metric, r.source_label
FROM cp CROSS JOIN r
LEFT JOIN rep ON rep.company = cp.company AND rep.basis = cp.basis AND rep.period = cp.period
             AND rep.label = r.source_label
WHERE rep.label IS NULL
"""

PIVOT_PERIODS_SQL = f"""
SELECT m.company, m.basis, m.metric,
  {", ".join(f"CAST(max(CASE WHEN p.period_no = {i} THEN m.amount END) AS DECIMAL(38,4)) AS p{i}" for i in range(10))}
FROM ({STANDARD_METRICS_SQL}) m
JOIN ({NUMBER_REPORT_PERIODS_SQL}) p USING (company, basis, period)
GROUP BY m.company, m.basis, m.metric
"""

METRIC_GROWTH_SQL = f"""
WITH m AS (
  SELECT m.company, m.basis, m.metric, p.period_no, m.period, m.amount
  FROM ({STANDARD_METRICS_SQL}) m JOIN ({NUMBER_REPORT_PERIODS_SQL}) p USING (company, basis, period))
SELECT a.company, a.basis, a.metric, a.period_no, a.period, a.amount,
       b.period AS prior_period, b.amount AS prior_amount,
       CAST(a.amount - b.amount AS DECIMAL(38,4)) AS change,
       CASE WHEN b.amount <> 0 THEN round(CAST(a.amount - b.amount AS DOUBLE) / CAST(abs(b.amount) AS DOUBLE), 6) END
         AS change_ratio
FROM m a LEFT JOIN m b
  ON a.company = b.company AND a.basis = b.basis AND a.metric = b.metric AND b.period_no = a.period_no + 1
"""

STACK_STATEMENTS_SQL = f"""
SELECT company, basis, statement, CAST({_STATEMENT_ORDER_SQL} AS INT) AS stmt_order,
       CAST(row_number() OVER (PARTITION BY company, basis
            ORDER BY {_STATEMENT_ORDER_SQL}, line_no, period_no NULLS FIRST) AS INT) AS seq,
       label, line_no, period_no, raw, amount
FROM saved_facts
"""
