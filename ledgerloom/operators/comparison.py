"""Comparing companies by their saved statements: shares of a base line, and ranks among peers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.schemas import K

#: The line that every other line of a statement is a share of.
BASE_LINES = {"balance_sheet": "Total Assets", "profit_loss": "Total Operating Revenues"}

#: Companies that report one ratio for one period.
PEERS = ["label", "basis", "period"]


def common_size(saved: DataFrame, base_lines: dict[str, str] = BASE_LINES) -> DataFrame:
    """Every line period of the statements in ``base_lines`` as a share of its statement's base line.

    A base label that repeats counts with its last line. The share is NULL
    where the amount or the base is missing or the base is zero.
    """
    lines = saved.where(F.col("statement").isin(list(base_lines)) & F.col("period_no").isNotNull())
    is_base = F.lit(False)
    for statement, label in base_lines.items():
        is_base |= (F.col("statement") == statement) & (F.col("label") == label)
    # One statement period: a few hundred lines at most.
    period = Window.partitionBy(*K, "period_no")
    base = F.max_by("amount", F.when(is_base, F.col("line_no"))).over(period).cast("double")
    share = F.col("amount").cast("double") / F.nullif(base, F.lit(0.0))
    return lines.select(*K, "line_no", "period_no", "period", "label", "amount", share.alias("share"))


def ratio_values(saved: DataFrame, *more: Column) -> DataFrame:
    """Each company's published ratios by period, from the last line where a label repeats, with ``more`` aggregates."""
    ratios = saved.where("statement = 'ratios' AND period IS NOT NULL AND amount IS NOT NULL AND NOT filled")
    last = F.struct("line_no", F.col("period_no").isNotNull(), -F.col("period_no"))
    return ratios.groupBy("company", *PEERS).agg(F.max_by("amount", last).alias("amount"), *more)


def place_amounts(values: DataFrame, by: list[str], slices: int = 64) -> DataFrame:
    """Each distinct amount among its peers, the rows equal in ``by``.

    Adds how many have it (n), how many have a larger one (before) and how
    many peers there are. No task sorts all peers: each takes one of ``slices``.
    """
    cuts = values.groupBy(*by).agg(
        F.percentile_approx("amount", [k / slices for k in range(1, slices)]).alias("cuts"),
        F.count("*").alias("peers"),
    )
    counts = values.groupBy(*by, "amount").agg(F.count("*").alias("n")).join(cuts, by)
    counts = counts.withColumn("slice", F.size(F.filter("cuts", lambda cut: cut > F.col("amount")))).drop("cuts")
    sizes = counts.groupBy(*by, "slice").agg(F.sum("n").alias("size"))
    above = F.sum("size").over(Window.partitionBy(*by).orderBy("slice")) - F.col("size")
    sizes = sizes.select(*by, "slice", above.alias("above"))
    within = F.sum("n").over(Window.partitionBy(*by, "slice").orderBy(F.desc("amount"))) - F.col("n")
    placed = counts.withColumn("within", within).join(sizes, [*by, "slice"])
    return placed.withColumn("before", F.col("above") + F.col("within"))


def rank_companies(saved: DataFrame, slices: int = 64) -> DataFrame:
    """Each company's place among all companies that report the same ratio for the same period.

    The largest amount has rank 1 and equal amounts share a rank. A ratio that
    very many companies report is never sorted in one task: its distinct
    amounts are cut into ``slices`` at approximate percentiles, counted per
    slice, and ranked within their slice on top of the slices above it. The
    percentiles decide only where the cuts lie, so ranks and medians are exact.
    """
    values = ratio_values(saved)

    placed = place_amounts(values, PEERS, slices)

    def amount_at(place):
        return F.max(F.when((F.col("before") < place) & (place <= F.col("before") + F.col("n")), F.col("amount")))

    middle = amount_at(F.floor((F.col("peers") + 1) / 2)) + amount_at(F.floor(F.col("peers") / 2) + 1)
    medians = placed.groupBy(*PEERS).agg((middle.cast("double") / 2).alias("median"))
    ranks = placed.select(*PEERS, "amount", (F.col("before") + 1).cast("int").alias("rank"), F.col("peers").cast("int"))
    ranked = values.join(ranks, [*PEERS, "amount"]).join(medians, PEERS)
    return ranked.select("company", "basis", "period", "label", "amount", "rank", "peers", "median")


# -- SQL statements of the same results, over the stored tables as views -----------------

COMMON_SIZE_SQL = """
WITH base AS (
  SELECT company, basis, statement, period_no, amount FROM saved_facts
  WHERE (statement = 'balance_sheet' AND label = 'Total Assets')
     OR (statement = 'profit_loss' AND label = 'Total Operating Revenues')
  QUALIFY row_number() OVER (PARTITION BY company, basis, statement, period_no ORDER BY line_no DESC) = 1)
SELECT s.company, s.basis, s.statement, s.line_no, s.period_no, s.period, s.label, s.amount,
  CAST(s.amount AS DOUBLE) / nullif(CAST(b.amount AS DOUBLE), 0) AS share
FROM saved_facts s LEFT JOIN base b USING (company, basis, statement, period_no)
WHERE s.statement IN ('balance_sheet', 'profit_loss') AND s.period_no IS NOT NULL
"""

RANK_COMPANIES_SQL = """
WITH v AS (
  SELECT company, basis, period, label, amount FROM saved_facts
  WHERE statement = 'ratios' AND period IS NOT NULL AND amount IS NOT NULL AND NOT filled
  QUALIFY row_number() OVER (
    PARTITION BY company, basis, period, label ORDER BY line_no DESC, period_no ASC NULLS LAST) = 1)
SELECT company, basis, period, label, amount,
  CAST(rank() OVER (PARTITION BY label, basis, period ORDER BY amount DESC) AS INT) AS rank,
  CAST(count(*) OVER (PARTITION BY label, basis, period) AS INT) AS peers,
  median(CAST(amount AS DOUBLE)) OVER (PARTITION BY label, basis, period) AS median
FROM v
"""
