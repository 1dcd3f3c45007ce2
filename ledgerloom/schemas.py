"""Declared schemas of every table the jobs read or write.

Reading with a declared schema keeps the plans stable when a folder holds
files written by different producers, and lets Parquet prune columns before
any row is decoded.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: A statement key: one company, accounting basis and statement.
K = ["company", "basis", "statement"]
#: A page of a statement key: the recent (0) or the older (1) five years.
PAGE = K + ["page_no"]
#: A company period: the unit every metric is computed for.
CP = ["company", "basis", "period"]

#: The statements in the order they are reported and stacked.
STATEMENTS = ["balance_sheet", "profit_loss", "cash_flow", "ratios"]

AMOUNT = T.DecimalType(20, 4)
TOTAL = T.DecimalType(38, 4)

STATEMENT_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("company", T.StringType()),
        T.StructField("basis", T.StringType()),
        T.StructField("statement", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

STATEMENT_ROWS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("company", T.StringType()),
        T.StructField("basis", T.StringType()),
        T.StructField("statement", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

SEARCH_PAGES = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("searched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

FACT_FIELDS = [
    T.StructField("company", T.StringType()),
    T.StructField("basis", T.StringType()),
    T.StructField("statement", T.StringType()),
    T.StructField("section_no", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("occurrence", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("period_no", T.IntegerType()),
    T.StructField("period", T.StringType()),
    T.StructField("raw", T.StringType()),
    T.StructField("amount", AMOUNT),
    T.StructField("filled", T.BooleanType()),
]
#: Merged statements in long form, one row per line and period.
FACTS = T.StructType(FACT_FIELDS)
FACT_COLUMNS = [f.name for f in FACT_FIELDS]
#: Merged statements as saved, with the time the key was saved.
SAVED_FACTS = T.StructType(FACT_FIELDS + [T.StructField("saved_at", T.TimestampType())])

ANCHORS = T.StructType(
    [
        T.StructField("statement", T.StringType()),
        T.StructField("anchor_no", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("is_footer", T.BooleanType()),
    ]
)

METRIC_RULES = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("source_label", T.StringType()),
        T.StructField("sign", T.IntegerType()),
    ]
)

TEMPLATE_CELLS = T.StructType(
    [
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("col_no", T.IntegerType()),
        T.StructField("cell_type", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

REPORT = T.StructType(
    [
        T.StructField("company", T.StringType()),
        T.StructField("basis", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("period_no", T.IntegerType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("raw", T.StringType()),
        T.StructField("amount", TOTAL),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT.fields]

#: Schema of each stored table, by table name.
TABLES = {
    "statement_pages": STATEMENT_PAGES,
    "statement_rows": STATEMENT_ROWS,
    "search_pages": SEARCH_PAGES,
    "saved_facts": SAVED_FACTS,
    "anchors": ANCHORS,
    "metric_rules": METRIC_RULES,
    "template_cells": TEMPLATE_CELLS,
}
