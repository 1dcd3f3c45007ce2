"""Reading the stored tables with declared schemas.

Every reader returns a lazy DataFrame, so filters and projections applied
later still reach the Parquet scan as pushed filters and a pruned schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.schemas import FACT_COLUMNS, STATEMENTS, TABLES


def file_status(spark: SparkSession, path: str):
    """What the file system that ``path`` belongs to, shared or local, knows of it; None if it isn't there."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.getFileStatus(where) if system.exists(where) else None


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table `name` below the folder `root`."""
    plain = os.path.join(root, f"{name}.parquet")
    return plain if file_status(spark, plain) else os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(schema or TABLES[name]).parquet(table_path(spark, root, name))


def scan_statements(
    spark: SparkSession, root: str, statements: list[str] | None = None, name: str = "saved_facts"
) -> DataFrame:
    """Saved merged statements, limited to `statements` (default all four).

    The statement filter is pushed into the scan, and prunes partitions when
    the table is partitioned by statement. Rows are never merged.
    """
    wanted = list(statements) if statements is not None else list(STATEMENTS)
    facts = read_table(spark, root, name, TABLES["saved_facts"])
    return facts.where(F.col("statement").isin(wanted)).select(*FACT_COLUMNS)


def scan_template(template_cells: DataFrame, sheet: str | None = None) -> DataFrame:
    """All cells of one report layout sheet; the first sheet by name by default.

    An unknown sheet gives no rows.
    """
    if sheet is None:
        first = template_cells.agg(F.min("sheet").alias("first_sheet"))
        return template_cells.join(F.broadcast(first), F.col("sheet") == F.col("first_sheet"), "left_semi")
    return template_cells.where(F.col("sheet") == sheet)


# -- SQL statements of the same results, over the stored tables as views -----------------

_FACT_LIST = ", ".join(FACT_COLUMNS)

SCAN_STATEMENTS_SQL = f"""
SELECT {_FACT_LIST} FROM saved_facts
WHERE statement IN ('balance_sheet', 'profit_loss', 'cash_flow', 'ratios')
"""

FIRST_STATEMENTS_SQL = f"""
SELECT {_FACT_LIST} FROM saved_facts WHERE statement IN ('balance_sheet', 'profit_loss')
"""

SELECT_BASIS_SQL = f"SELECT {_FACT_LIST}, saved_at FROM saved_facts WHERE basis = 'standalone'"

SCAN_TEMPLATE_SQL = """
SELECT sheet, row_no, col_no, cell_type, value FROM template_cells
WHERE sheet = (SELECT min(sheet) FROM template_cells)
"""
