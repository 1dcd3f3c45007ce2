"""Merging the recent and older page of each statement key into one history.

A statement key has a few pages of some dozen lines each. They are gathered
into one row, whose lines are numbered, matched and ordered as arrays, so
lines are neither sorted nor grouped as rows of a table. After the pages are
partitioned by statement key once, the merge runs without another exchange.
Periods are keyed by their text: a period shared by two pages takes its value
from the lowest page_no, and no value moves to another year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import text
from ledgerloom.functions.arrays import let, unpack
from ledgerloom.schemas import FACT_COLUMNS, K


def with_lines(pages: DataFrame, line_key: list[str]) -> DataFrame:
    """Adds ``lines`` to pages of :func:`sections.assign_sections`: every row but the header as a line of the statement.

    A row's first cell is its label and the rest are its values in period
    order. occurrence numbers the rows of a section that have the same
    label. lead_rank is 0 for a section's first line on the lowest page, 1 on
    the next, else 2; a section that starts with the header has no leading
    line. The fields of ``line_key`` come first, so that lines sort by them.
    """
    lead = lambda r: F.when(r["is_lead"] & (F.col("page_rank") == 1), 0).when(r["is_lead"] & (F.col("page_rank") == 2), 1)
    by_label = F.transform(
        F.filter("sectioned", lambda r: r["row_no"] != F.col("header_row")),
        lambda r: F.struct(
            r["section_no"].alias("section_no"),
            F.get(r["cells"], 0).alias("label"),
            r["row_no"].alias("row_no"),
            F.slice(r["cells"], 2, F.greatest(F.size(r["cells"]) - 1, F.lit(0))).alias("values"),
            lead(r).otherwise(2).alias("lead_rank"),
        ),
    )
    named = pages.withColumn("_named", F.sort_array(by_label))
    named = named.withColumn("_places", F.transform("_named", lambda x: F.struct(x["section_no"], x["label"])))
    # Most labels occur once in a section; only repeats look for the first.
    place = lambda i: F.get("_places", i)
    repeats = lambda i: (i > 0) & (place(i) == place(i - 1))
    occurrence = lambda i: F.when(repeats(i), (i + 2 - F.array_position("_places", place(i))).cast("int")).otherwise(1)
    order = [*line_key, *[c for c in ("page_no", "section_no", "row_no", "values", "lead_rank") if c not in line_key]]
    field = lambda c, x, i: occurrence(i) if c == "occurrence" else F.col("page_no") if c == "page_no" else x[c]
    lines = F.transform("_named", lambda x, i: F.struct(*[field(c, x, i).alias(c) for c in order]))
    return named.withColumn("lines", lines).drop("_named", "_places")


def key_periods(headers: Column) -> Column:
    """The periods of a statement key, each once, in (page_no, position) order; NULL if no page has any.

    ``headers`` has the page_no and header ``periods`` of each page. Each
    element of the result holds the period text, the page that supplies it
    and its position on that page; a period on two pages is supplied by the
    lower page_no.
    """
    flat = F.flatten(
        F.transform(
            F.array_sort(headers),
            lambda h: F.transform(
                h["periods"],
                lambda p, i: F.struct(p.alias("period"), h["page_no"].alias("page_no"), i.alias("pos")),
            ),
        )
    )
    first = lambda found: let(
        found["period"], lambda names: F.filter(found, lambda x, i: F.array_position(names, x["period"]) == i + 1)
    )
    return F.when(F.size(headers) > 0, let(flat, first))


def line_table(pages: DataFrame, line_key: list[str]) -> DataFrame:
    """One row per line with ``line_no`` from 1 per statement key, its ``values`` and the ``key_periods``.

    ``pages`` are those of :func:`sections.assign_sections`; ``values`` has
    the line's values on each page of ``page_nos``. When the line key
    leaves out ``section_no``, a line sits in the smallest section it occurs
    in. Order: section, lead rank, label by code point, occurrence; Spark
    compares strings by their UTF-8 bytes, which is code-point order.
    """
    header = F.when(F.col("periods").isNotNull(), F.struct("page_no", "periods"))
    keys = with_lines(pages, line_key).groupBy(*K).agg(
        F.collect_list("lines").alias("_pages"), F.collect_set(header).alias("_headers")
    )
    keys = keys.select(*K, key_periods(F.col("_headers")).alias("key_periods"), F.sort_array(F.flatten("_pages")).alias("_all"))

    before = lambda i: F.get("_all", i - 1)
    is_new = lambda x, i: (i == 0) | (x["label"] != before(i)["label"]) | F.exists(
        F.array(*[x[c] != before(i)[c] for c in line_key if c != "label"]), lambda differs: differs
    )
    starts = F.filter(F.transform("_all", lambda x, i: F.when(is_new(x, i), i)), lambda i: i.isNotNull())
    keys = keys.withColumn("_starts", starts)
    end = lambda n: F.coalesce(F.get("_starts", n + 1), F.size("_all"))
    appearances = F.transform("_starts", lambda start, n: F.slice("_all", start + 1, end(n) - start))
    lines = F.transform(
        appearances,
        lambda found: F.struct(
            F.array_min(found["section_no"]).alias("section_no"),
            F.array_min(found["lead_rank"]).alias("lead_rank"),
            F.get(found, 0)["label"].alias("label"),
            F.get(found, 0)["occurrence"].alias("occurrence"),
            F.array_max(F.transform(found["values"], lambda values: F.size(values))).alias("n_values"),
            found["page_no"].alias("page_nos"),
            found["values"].alias("values"),
        ),
    )
    ordered = keys.withColumn("_lines", F.sort_array(lines))
    numbered = F.transform("_lines", lambda x, i: F.struct((i + 1).alias("line_no"), x.alias("line")))
    return unpack(ordered, [*K, "key_periods"], numbered).select(*K, "key_periods", "line_no", "line.*")


def with_cells(lines: DataFrame) -> DataFrame:
    """Adds ``heading`` and ``slots`` to lines of :func:`line_table`: the line's cell in every period of its statement.

    A period takes the line's value from the page supplying the period;
    ``absent`` tells that this page lacks the line. A blank cell is empty
    text. A line without values on any page is a heading and has one slot
    without a period.
    """
    heading = F.col("n_values") == 0
    slot_type = lines.schema["key_periods"].dataType
    slots = F.when(heading | F.col("key_periods").isNull(), F.array(F.lit(None).cast(slot_type.elementType))).otherwise(
        F.col("key_periods")
    )
    on_page = lambda slot: F.get("values", (F.array_position("page_nos", slot["page_no"]) - 1).cast("int"))
    cells = F.transform(
        slots,
        lambda slot: F.struct(
            slot["period"].alias("period"), on_page(slot).isNull().alias("absent"), F.get(on_page(slot), slot["pos"]).alias("cell")
        ),
    )
    return lines.withColumns({"heading": heading, "slots": cells})


def slot_amount(slot: Column, fill_absent: bool) -> Column:
    """The amount of a slot of :func:`with_cells`; where the line is absent, zero when ``fill_absent``, else NULL."""
    zero = F.lit(0 if fill_absent else None).cast("decimal(20,4)")
    return F.when(slot["absent"], zero).otherwise(text.parse_amount(slot["cell"]))


def merge_lines(lines: DataFrame, fill_absent: bool) -> DataFrame:
    """Merged statement rows: every line of :func:`line_table` across the periods of its statement key.

    Where the line is absent from the page that supplies a period, the value
    is zero with ``filled`` set when ``fill_absent``, else NULL. A heading
    gives one row with NULL period.
    """
    columns = [*K, "section_no", "label", "occurrence", "line_no", "heading"]
    placed = with_cells(lines).select(*columns, F.posexplode_outer("slots").alias("period_no", "slot"))
    valued = ~F.col("heading")
    absent = F.col("slot.absent")
    out = placed.where("period_no is not null").select(
        *K,
        F.col("section_no").cast("int").alias("section_no"),
        "label",
        "occurrence",
        "line_no",
        F.when(valued, F.col("period_no")).cast("int").alias("period_no"),
        F.col("slot.period").alias("period"),
        F.when(valued & ~absent, F.nullif(F.col("slot.cell"), F.lit(""))).alias("raw"),
        F.when(valued, slot_amount(F.col("slot"), fill_absent)).alias("amount"),
        (F.lit(fill_absent) & valued & absent).alias("filled"),
    )
    return out.select(*FACT_COLUMNS)
