"""Recovering amounts from the totals that a statement's lines add up to."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.schemas import K, TOTAL


@dataclass(frozen=True)
class TotalRule:
    """In ``statement``, the line ``total`` is the sum of the lines ``parts``; all are different labels."""

    statement: str
    total: str
    parts: tuple[str, ...]


TOTAL_RULES = [
    TotalRule("balance_sheet", "Total Assets", ("Total Non-Current Assets", "Total Current Assets")),
    TotalRule("balance_sheet", "Total Capital And Liabilities", ("Total Assets",)),
    TotalRule("profit_loss", "Total Revenue", ("Total Operating Revenues", "Other Income")),
    TotalRule("profit_loss", "Profit/Loss Before Tax", ("Profit/Loss For The Period", "Total Tax Expenses")),
]


def infer_missing_amounts(saved: DataFrame, rules: list[TotalRule] = TOTAL_RULES) -> DataFrame:
    """Amounts that saved statements lack, wherever a rule leaves just one possible value.

    An amount is missing where its line is absent, was filled in, or holds
    text; of a repeated label the last line counts. A rule with one missing
    amount gives it, which may complete other rules in the next round. Of
    several rules that give an amount in the same round, the first in
    ``rules`` counts. Reported amounts stay, even where they break a rule.

    The lines of one statement period are gathered in one array and solved
    within their row, so the statements are exchanged once.
    """
    lines = list(dict.fromkeys((r.statement, label) for r in rules for label in (r.total, *r.parts)))
    reported = F.struct(F.when(~F.col("filled"), F.col("amount")).cast(TOTAL).alias("amount"))
    last = lambda line: F.max_by(reported, F.when((F.col("statement") == line[0]) & (F.col("label") == line[1]), F.col("line_no")))
    periods = (
        saved.where(F.col("period_no").isNotNull() & F.col("label").isin([label for _, label in lines]))
        .groupBy(*K, "period_no")
        .agg(F.array(*[last(line)["amount"] for line in lines]).alias("known"))
    )

    def solved(found: Column, round_no: Column) -> Column:
        """What the rules give, once amounts in ``found`` are known as well."""
        amount = lambda line: F.coalesce(
            F.get("known", F.lit(lines.index(line))), F.get(F.filter(found, lambda f: f["line"] == lines.index(line)), F.lit(0))["amount"]
        )
        given = []
        for rule_no, rule in enumerate(rules, 1):
            total, parts = amount((rule.statement, rule.total)), [amount((rule.statement, p)) for p in rule.parts]
            for k, label in enumerate((rule.total, *rule.parts)):
                # The sum is NULL, and gives nothing, while another amount is missing too.
                value = sum(parts[1:], parts[0]) if k == 0 else sum((-p for p in parts[: k - 1] + parts[k:]), total)
                line = (rule.statement, label)
                value = F.when(amount(line).isNull(), value.cast(TOTAL))
                columns = {"line": F.lit(lines.index(line)), "amount": value, "rule_no": F.lit(rule_no), "round": round_no}
                given.append(F.struct(*[c.alias(name) for name, c in columns.items()]))
        return F.filter(F.array(*given), lambda g: g["amount"].isNotNull())

    nothing = F.array().cast("array<struct<line:int,amount:decimal(38,4),rule_no:int,round:int>>")
    rounds = F.sequence(F.lit(1), F.lit(len(lines)))  # each round but the last gives a line at least
    found = F.aggregate(rounds, nothing, lambda found, round_no: F.concat(found, solved(found, round_no)))
    each = periods.select(*K, "period_no", F.inline(found))
    first = each.groupBy(*K, "period_no", "line").agg(F.min_by(F.struct("amount", "rule_no", "round"), "rule_no").alias("first"))
    label = F.get(F.array(*[F.lit(label) for _, label in lines]), F.col("line"))
    return first.select(*K, "period_no", label.alias("label"), "first.*")
