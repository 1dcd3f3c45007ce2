"""Grouping what is linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id (a, b) reaches, as id and class_id.

    Alternates between hanging larger and smaller neighbours on the least
    one, until every component is a star. Each round is a saved table.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    before = None
    while True:
        edges = saved(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("class_id")).unionAll(
                edges.select("v", "v").distinct()
            )
        before = state
        both = edges.unionAll(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = edges.groupBy("u").agg(F.min("v").alias("m"))
        large_edges = large.unionAll(edges.join(small, "u").select("u", F.col("m").alias("v")))
        hung = edges.join(small, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = large_edges.unionAll(hung).where("u != v").distinct()
