"""Section anchors: where they occur, which ones a statement key shares, and
which section every row falls in.

Anchors are a fixed configuration table of a few dozen rows. It is folded to
one array per statement and broadcast after a size check, so locating
anchors is a map-side lookup with no shuffle of the page rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.arrays import let
from ledgerloom.operators.fetch import PAGE_KEY
from ledgerloom.schemas import K
from ledgerloom.session import bounded_broadcast

#: Upper bound on the anchor configuration rows; the index built from them,
#: one row per statement, is no larger.
MAX_ANCHOR_ROWS = 10_000



def anchor_index(anchors: DataFrame) -> DataFrame:
    """One row per statement: a map from exact anchor label to its anchors, its labels, and the footers.

    Rows without any of the labels are told by one hashed comparison, so only
    those that hold an anchor are looked up in the map.
    The table has one row per statement, a fixed configuration; it is
    broadcast after a size check.
    """
    unique = anchors.dropDuplicates(["statement", "anchor_no"])
    entry = F.struct("anchor_no", "label", "is_footer")
    exact = unique.where(~F.col("is_footer")).groupBy("statement", "label").agg(
        F.collect_list(entry).alias("held")
    )
    exact = exact.groupBy("statement").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "held"))).alias("exact"), F.collect_list("label").alias("labels")
    )
    footers = unique.where("is_footer").groupBy("statement").agg(F.collect_list(entry).alias("footers"))
    index = exact.join(footers, "statement", "full")
    return bounded_broadcast(index, MAX_ANCHOR_ROWS, source=anchors)


def held_anchors(stripped: Column) -> Column:
    """The anchors that a row with these stripped cells holds, where :func:`anchor_index` is joined.

    A row holds an anchor when a cell equals its label exactly, or, for the
    footer, starts with it.
    """
    exact = F.filter(F.transform(stripped, lambda c: F.try_element_at(F.col("exact"), c)), lambda h: h.isNotNull())
    footers = F.filter("footers", lambda f: F.exists(stripped, lambda c: c.startswith(f["label"])))
    return F.array_distinct(F.flatten(F.array_compact(F.array(F.flatten(exact), footers))))


def locate_anchors(packed: DataFrame, anchors: DataFrame) -> DataFrame:
    """Adds ``located`` to packed pages: every anchor found on the page with the first row holding it."""
    columns = packed.columns
    indexed = packed.join(anchor_index(anchors), "statement", "left")
    may_hold = lambda r: F.coalesce(F.arrays_overlap(r["cells"], F.col("labels")), F.lit(False)) | F.exists(
        "footers", lambda f: F.exists(r["cells"], lambda c: c.startswith(f["label"]))
    )
    on_row = lambda r: F.transform(
        held_anchors(r["cells"]),
        lambda a: F.struct(
            a["anchor_no"].alias("anchor_no"), a["label"].alias("label"), a["is_footer"].alias("is_footer"),
            r["row_no"].alias("row_no"),
        ),
    )
    hits = indexed.select(*columns, F.flatten(F.transform(F.filter("rows", may_hold), on_row)).alias("_hits"))
    numbers = F.col("_hits.anchor_no")
    first = F.filter("_hits", lambda h, i: F.array_position(numbers, h["anchor_no"]) == i + 1)
    return hits.select(*columns, first.alias("located"))


def common_anchors(located: Column) -> Column:
    """The numbers of the anchors found on all pages of a statement key, by a window over its pages.

    ``located`` is the column of :func:`locate_anchors`, NULL for pages that don't count.
    """
    found = F.collect_list(located["anchor_no"]).over(Window.partitionBy(*K))
    return F.filter(F.get(found, 0), lambda a: F.forall(found, lambda page: F.array_contains(page, a)))


def assign_sections(pages: DataFrame, rows: Column) -> DataFrame:
    """The pages with ``sectioned``, the elements of ``rows`` before the page's footer, and ``page_rank``.

    ``pages`` have ``located`` and ``common``, the numbers of the anchors
    that cut sections. Every element of ``sectioned`` has row_no, cells,
    section_no and is_lead. The section is the anchor_no of the last common anchor
    located at or before the row (the larger anchor_no when two share a row),
    0 before the first. is_lead marks the first row of a section. page_rank
    is the page's place by page_no, from 1, among those of its key that have
    rows besides the header.
    """
    cuts = let(F.col("common"), lambda common: F.filter("located", lambda a: ~a["is_footer"] & F.array_contains(common, a["anchor_no"])))
    marks = F.sort_array(F.transform(cuts, lambda a: F.struct(a["row_no"].alias("row_no"), a["anchor_no"].alias("anchor_no"))))
    footer = F.array_min(F.transform(F.filter("located", lambda a: a["is_footer"]), lambda a: a["row_no"]))
    marked = pages.withColumns({"_marks": marks, "_footer": footer, "_rows": rows})
    before_footer = F.filter("_rows", lambda r: F.col("_footer").isNull() | (r["row_no"] < F.col("_footer")))
    marked = marked.withColumn("_rows", before_footer)
    has_lines = F.coalesce(F.exists("_rows", lambda r: r["row_no"] != F.col("header_row")), F.lit(False))
    in_turn = Window.partitionBy(*K, "_has_lines").orderBy("page_no")
    marked = marked.withColumn("_has_lines", has_lines).withColumn("page_rank", F.dense_rank().over(in_turn))
    last_mark = lambda marks, r: F.try_element_at(F.filter(marks, lambda m: m["row_no"] <= r["row_no"]), F.lit(-1))
    section = lambda marks, r: F.coalesce(last_mark(marks, r)["anchor_no"], F.lit(0)).cast("int")
    marked = marked.withColumn("_sections", let(F.col("_marks"), lambda marks: F.transform("_rows", lambda r: section(marks, r))))
    of_row = lambda i: F.get(F.col("_sections"), i)
    changes = lambda i: (i == 0) | (of_row(i) != of_row(i - 1))
    numbered = F.transform(
        "_rows",
        lambda r, i: F.struct(
            r["row_no"].alias("row_no"), r["cells"].alias("cells"), of_row(i).alias("section_no"),
            (changes(i) & (F.array_position("_sections", of_row(i)) == i + 1)).alias("is_lead"),
        ),
    )
    return marked.select(*PAGE_KEY, "header_row", "periods", "located", "common", "page_rank", numbered.alias("sectioned"))
