"""Deciding which statement pages to download next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import fetch
from ledgerloom.plans import quality
from ledgerloom.schemas import PAGE, STATEMENTS

#: Reasons in ``quality.REASONS`` that another download may cure.
FAILED = ["no_html", "no_table"]


def needed_pages(companies: DataFrame) -> DataFrame:
    """Both pages of each statement, for every company (company, has_consolidated) and basis it reports on."""
    every = lambda values: F.array(*map(F.lit, values))
    bases = F.when(F.col("has_consolidated"), every(["standalone", "consolidated"])).otherwise(every(["standalone"]))
    return (
        companies.select("company", F.explode(bases).alias("basis"))
        .withColumn("statement", F.explode(every(STATEMENTS)))
        .withColumn("page_no", F.explode(every([0, 1])))
    )


def plan_page_fetches(pages: DataFrame, resolved: DataFrame) -> DataFrame:
    """Needed pages that were never fetched, or whose current fetch holds no HTML or no table.

    Companies are those with stored pages and those that searches resolved
    to (``resolved``: search_id, company, url). A missing page gets the url of
    its company's latest search. Current fetches are chosen from narrow
    columns; only their HTML is parsed.
    """
    stored = pages.groupBy(*PAGE).agg(F.max(F.struct("fetched_at", "page_id", "url")).alias("cur"))
    found = resolved.where("company != ''").groupBy("company").agg(F.max_by("url", "search_id").alias("search_url"))
    known = stored.select("company", (F.col("basis") == "consolidated").alias("consolidated"))
    known = known.unionByName(found.select("company", F.lit(False).alias("consolidated")))
    needed = needed_pages(known.groupBy("company").agg(F.bool_or("consolidated").alias("has_consolidated")))

    failed = quality.bad_pages(fetch.keep_current(pages)).where(F.col("reason").isin(FAILED)).select(*PAGE, "reason")
    listed = needed.join(stored, PAGE, "left").join(failed, PAGE, "left").join(found, "company", "left")
    missing = F.col("cur").isNull()
    return listed.where(missing | F.col("reason").isNotNull()).select(
        *PAGE,
        F.when(missing, "missing").otherwise(F.col("reason")).alias("reason"),
        F.col("cur.fetched_at").alias("last_fetched_at"),
        F.when(missing, F.col("search_url")).otherwise(F.col("cur.url")).alias("url"),
    )
