"""Statements through time: every amount with the time it held, and statements as they stood on given dates."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import text
from ledgerloom.functions.arrays import unpack
from ledgerloom.operators import cleaning, sections
from ledgerloom.operators.fetch import PAGE_KEY
from ledgerloom.plans.statements import build_statements_from_rows
from ledgerloom.schemas import FACT_COLUMNS, K, PAGE

DATES = [datetime.datetime(year, month, 1, tzinfo=datetime.UTC) for year, month in [(2025, 7), (2026, 1), (2026, 7), (2027, 1)]]


def fetch_validity(rows: DataFrame) -> DataFrame:
    """Each page's fetches with the time of the next one; of those at the same time only the largest page_id.

    The window holds one row for each fetch of one page, not its table rows.
    """
    fetches = rows.groupBy(*PAGE, "fetched_at").agg(F.max("page_id").alias("page_id"))
    following = F.lead("fetched_at").over(Window.partitionBy(*PAGE).orderBy("fetched_at"))
    return fetches.withColumn("next_at", following)


def fetched_lines(usable: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every line of every fetch that has some value: page key columns, label, occurrence and ``amounts`` by period.

    ``usable`` has packed usable pages. Rows from the footer on and those
    with the period-length marker are left out. occurrence numbers the rows
    of a fetch that have the same label and some value. Of a period that the
    header repeats, the first place counts.
    """
    located = sections.locate_anchors(usable, anchors.where("is_footer"))
    first = F.filter(
        F.transform("periods", lambda p, i: F.struct(p.alias("period"), i.alias("pos"))),
        lambda x: F.array_position("periods", x["period"]) == x["pos"] + 1,
    )
    pages = located.withColumns({"_footer": F.array_min(F.col("located.row_no")), "_first": first})
    is_line = lambda r: (
        (r["row_no"] > F.col("header_row"))
        & ~r["is_header"]
        & (F.size(r["cells"]) > 1)
        & (F.col("_footer").isNull() | (r["row_no"] < F.col("_footer")))
        & ~text.has_noise(r["cells"])
    )
    rows = unpack(pages, [*PAGE_KEY, "_first"], F.filter("rows", is_line))
    value = lambda x: F.nullif(F.get(F.col("cells"), x["pos"] + 1), F.lit(""))
    given = F.filter(F.transform("_first", lambda x: F.struct(x["period"].alias("period"), value(x).alias("value"))), lambda x: x["value"].isNotNull())
    amounts = F.transform(given, lambda x: F.struct(x["period"].alias("period"), text.parse_amount(x["value"]).alias("amount")))
    has_value = F.exists("_first", lambda x: value(x).isNotNull())
    line = ["page_id", *K, "page_no", "label"]
    occurrence = F.row_number().over(Window.partitionBy(*line).orderBy("row_no"))
    lines = rows.where(has_value).select(*PAGE_KEY, "row_no", F.get(F.col("cells"), 0).alias("label"), amounts.alias("amounts"))
    return lines.select(*PAGE_KEY, "label", occurrence.alias("occurrence"), "amounts")


def statement_revisions(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every amount a page has reported, with the time from which and until which it stood there.

    Successive usable fetches that give the same amount are one row; a fetch
    that lacks the value ends it. valid_to is the time of the next usable
    fetch, NULL if there is none. Fetches may arrive in any order.

    Table rows are exchanged by page_id once and handled fetch by fetch, so a
    page that is fetched very often is no hot group. Lines are then compared
    with those of the fetches before and after as a whole, and only amounts
    that start or end there become rows.
    """
    usable = cleaning.usable_packed(cleaning.packed_pages(rows.repartition("page_id")))
    candidates = fetch_validity(rows).drop("next_at")
    counted = usable.select("page_id")
    by_time = Window.partitionBy(*PAGE).orderBy("fetched_at")
    fetches = (
        candidates.join(counted, "page_id", "left_semi")
        .withColumn("fetch_no", F.row_number().over(by_time))
        .withColumn("next_at", F.lead("fetched_at").over(by_time))
    )
    lines = fetched_lines(usable, anchors).join(fetches.select("page_id", "fetched_at", "next_at", "fetch_no"), "page_id")
    # The hash comes first, so that lines are sorted by numbers rather than by texts that begin alike.
    line = ["_hash", *PAGE, "label", "occurrence"]
    in_turn = Window.partitionBy(*line).orderBy("fetch_no")
    whole = F.struct("fetch_no", "amounts")
    near = lines.withColumn("_hash", F.xxhash64(*line[1:])).select(
        *line, "fetch_no", "fetched_at", "next_at", "amounts",
        F.lag(whole).over(in_turn).alias("before"), F.lead(whole).over(in_turn).alias("after"),
    )

    def differs(x: Column, other: str, step: int) -> Column:
        same = F.exists(F.col(other)["amounts"], lambda y: (y["period"] == x["period"]) & y["amount"].eqNullSafe(x["amount"]))
        return ~F.coalesce((F.col(other)["fetch_no"] == F.col("fetch_no") + step) & same, F.lit(False))

    marked = F.transform(
        "amounts",
        lambda x: F.struct(
            x["period"].alias("period"), x["amount"].alias("amount"),
            differs(x, "before", -1).alias("starts"), differs(x, "after", 1).alias("ends"),
        ),
    )
    edges = unpack(near, [*line, "fetch_no", "fetched_at", "next_at"], F.filter(marked, lambda x: x["starts"] | x["ends"]))
    # What follows a start that does not end at once is the end of the same run.
    following = F.lead("next_at").over(Window.partitionBy(*line, "period").orderBy("fetch_no"))
    runs = edges.withColumn("valid_to", F.when(F.col("ends"), F.col("next_at")).otherwise(following)).where("starts")
    return runs.select(*line[1:], "period", "amount", F.col("fetched_at").alias("valid_from"), "valid_to")


def statements_as_of(rows: DataFrame, anchors: DataFrame, dates: list[datetime.datetime]) -> DataFrame:
    """The merged statements that the fetches up to each of ``dates`` give, with as_of the date.

    Dates between which no page of a statement was fetched share an edition
    of it, which is built once. All editions go through one build, each under
    a company name of its own, and are then handed to their dates.
    """
    given = F.array(*[F.lit(d) for d in sorted(set(dates))]) if dates else F.array().cast("array<timestamp>")
    holds = F.filter(given, lambda d: (d >= F.col("fetched_at")) & (F.col("next_at").isNull() | (d < F.col("next_at"))))
    current = fetch_validity(rows).select(*PAGE, "page_id", F.explode(holds).alias("as_of"))
    pages = current.groupBy(*K, "as_of").agg(F.sort_array(F.collect_list("page_id")).alias("pages"))  # two or so
    first = F.min("as_of").over(Window.partitionBy(*K, "pages"))
    editions = pages.withColumn("edition", F.concat(F.unix_micros(first), F.lit(" "), F.col("company")))
    wanted = editions.select("edition", F.explode("pages").alias("page_id")).distinct()
    built = build_statements_from_rows(rows.join(wanted, "page_id").withColumn("company", F.col("edition")).drop("edition"), anchors)
    dated = editions.select(F.col("edition"), F.col("company").alias("name"), "basis", "statement", "as_of")
    joined = built.withColumnRenamed("company", "edition").join(dated, ["edition", "basis", "statement"])
    return joined.withColumnRenamed("name", "company").select("as_of", *FACT_COLUMNS)
