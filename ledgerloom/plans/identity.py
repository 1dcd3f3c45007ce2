"""Finding what is the same under another name: relabelled statement lines and renamed companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import text
from ledgerloom.operators import cleaning
from ledgerloom.operators.linking import components
from ledgerloom.schemas import K
from ledgerloom.session import saved


def reported_amounts(rows: DataFrame, min_rows: int = 5) -> DataFrame:
    """Every amount but zero that a usable page has reported: statement key, page_id, page_no, label, period and amount.

    Amounts that a page gives twice under one label may come twice.
    """
    usable = cleaning.usable_packed(cleaning.packed_pages(rows.repartition("page_id")), min_rows)
    cells = cleaning.period_cells(usable).withColumn("amount", text.parse_amount(F.col("value")))
    return cells.where("amount != 0").select(*K, "page_id", "page_no", "label", "period", "amount")


def match_renamed_lines(rows: DataFrame, min_periods: int = 3) -> DataFrame:
    """Pairs of labels that one line of a statement has had, one after the other.

    Such labels are never on the same page, both have values for at least
    ``min_periods`` periods, and in each of those periods some fetch reported
    the same amount under both. All fetches count, as the periods that a new
    page shares with an old one tell the most.

    Labels are compared only where they share a period's amount. No group is
    larger than the labels of one statement, however often it was fetched.
    """
    amounts = saved(reported_amounts(rows), "reported-amounts")
    fetched = rows.groupBy("page_id").agg(F.max("fetched_at").alias("fetched_at"))
    on_page = amounts.select(*K, "label", "page_id", "page_no").distinct().join(fetched, "page_id")
    on_page = saved(on_page, "labels-by-page")
    lines = (
        on_page.groupBy(*K, "label")
        .agg(F.max(F.struct(-F.col("page_no"), "fetched_at", "label")).alias("latest"), F.min("fetched_at").alias("since"))
        .join(amounts.groupBy(*K, "label").agg(F.collect_set("period").alias("periods")), [*K, "label"])
    )

    # One shuffle serves both steps, and only amounts that several labels share give pairs.
    # The hash comes first in the keys, so that rows are sorted by numbers rather than by texts that begin alike.
    hashed = amounts.select(F.xxhash64(*K, "period", "amount").alias("hash"), *K, "period", "amount", "label")
    values = hashed.repartition("hash").distinct()
    shared = values.groupBy("hash", *K, "period", "amount").agg(F.collect_list("label").alias("labels")).where(F.size("labels") > 1)
    side = lambda df, name: df.withColumnRenamed("label", name)
    equal = shared.select(*K, "period", "labels", F.explode("labels").alias("a"))
    equal = equal.select(*K, "period", "a", F.explode("labels").alias("b")).where("a < b")
    equal = equal.groupBy(*K, "a", "b").agg(F.count_distinct("period").cast("int").alias("n")).where(F.col("n") >= min_periods)
    packed = lines.select(*K, "label", F.struct("latest", "since", "periods").alias("line"))
    for name in "ab":
        equal = equal.join(side(packed, name).withColumnRenamed("line", f"line_{name}"), [*K, name])
    always = equal.where(F.size(F.array_intersect("line_a.periods", "line_b.periods")) == F.col("n"))

    pages = on_page.select(*K, "label", "page_id")
    together = always.select(*K, "a", "b").join(side(pages, "a"), [*K, "a"]).join(side(pages, "b"), [*K, "b", "page_id"])
    apart = always.join(together.select(*K, "a", "b").distinct(), [*K, "a", "b"], "left_anti")
    a_is_new = F.col("line_a.latest") > F.col("line_b.latest")
    return apart.select(
        *K,
        F.when(a_is_new, F.col("b")).otherwise(F.col("a")).alias("old_label"),
        F.when(a_is_new, F.col("a")).otherwise(F.col("b")).alias("new_label"),
        F.col("n").alias("periods"),
        F.when(a_is_new, F.col("line_a.since")).otherwise(F.col("line_b.since")).alias("first_new"),
    )


def same_company_keys(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Every company key with the first key, by name, of the company it stands for, and how many keys that has.

    A page address names a company by its key and by a code that stays when
    the company is renamed. So keys seen with one code are one company, and
    so are the key under which a page was stored and the one in its address,
    in chains of any length. ``pages`` have company and url, ``links`` (from
    searches) have url.
    """
    parts = F.split(F.split_part("url", F.lit("?"), F.lit(1)), "/")
    part = lambda n: F.nullif(F.get(parts, n), F.lit(""))
    stored = pages.select("company", "url").unionByName(links.select(F.lit(None).cast("string").alias("company"), "url"))
    held = saved(stored.select(F.nullif("company", F.lit("")).alias("company"), part(6).alias("key"), part(7).alias("code")).distinct(), "company-keys")
    first = held.where("key is not null").groupBy("code").agg(F.min("key").alias("first"))
    by_code = held.join(first, "code").select(F.col("key").alias("a"), F.col("first").alias("b"))
    pairs = by_code.unionAll(held.select("company", "key")).where("a is not null and b is not null")
    groups = components(pairs).withColumnRenamed("id", "company")
    keys = held.select(F.explode(F.array("company", "key")).alias("company")).where("company is not null").distinct()
    named = keys.join(groups, "company", "left").select("company", F.coalesce("class_id", "company").alias("main_company"))
    sizes = named.groupBy("main_company").agg(F.count("*").cast("int").alias("keys"))
    return named.join(sizes, "main_company").select("company", "main_company", "keys")
