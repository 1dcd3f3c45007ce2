"""Implausible ratios, judged by quantile summaries that grow with each save of statements."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.comparison import ratio_values
from ledgerloom.session import bounded_broadcast, saved
from ledgerloom.sources.versions import VersionedTable

#: Amounts with one basis and label are peers.
PEERS = ["basis", "label"]

#: Size of a quantile sketch: ranks are right to about 0.1 % of the peers, and exact for fewer peers than this.
SKETCH_SIZE = 4096


def summary_store(spark: SparkSession, path: str) -> VersionedTable:
    """The versioned table of summaries at ``path``: a sketch of the amounts for each basis and label."""
    empty = spark.createDataFrame([], "basis string, label string, saved_at timestamp, amounts binary")
    store = VersionedTable(spark, path, empty.schema, PEERS)
    store.create(empty, buckets=8)
    return store


def summarise_new(store: VersionedTable, facts: DataFrame) -> None:
    """Add to the summaries the ratios of statements saved after the last ones that they hold.

    Only those statements are read. The summaries change in one step, so a
    run that is stopped adds nothing and can be repeated. A sketch can't
    forget: for a statement saved again, both saves count.
    """
    last = store.read().agg(F.unix_micros(F.max("saved_at"))).first()[0]
    if last is not None:
        facts = facts.where(F.col("saved_at") > F.timestamp_micros(F.lit(last)))
    values = ratio_values(facts, F.max("saved_at").alias("saved_at"))
    sketch = F.kll_sketch_agg_double(F.col("amount").cast("double"), SKETCH_SIZE)
    new = saved(values.groupBy(*PEERS).agg(F.max("saved_at").alias("saved_at"), sketch.alias("amounts")), "new-summaries")
    keys = new.select(*PEERS)
    both = new.unionByName(store.read_keys(keys)).groupBy(*PEERS)
    merged = both.agg(F.max("saved_at").alias("saved_at"), F.kll_merge_agg_double("amounts", SKETCH_SIZE).alias("amounts"))
    store.replace(keys, saved(merged, "summaries"))


def outliers(facts: DataFrame, store: VersionedTable, spread: float = 3.0) -> DataFrame:
    """Ratios further than ``spread`` times the distance between their peers' quartiles beyond the nearer quartile."""
    summaries = store.read()
    quartile = lambda rank: F.kll_sketch_get_quantile_double("amounts", F.lit(rank)).cast("decimal(20,4)")
    limits = summaries.select(*PEERS, quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
    reach = (F.col("q3") - F.col("q1")) * F.lit(Decimal(str(spread)))
    side = F.when(F.col("amount") < F.col("q1") - reach, "low").when(F.col("amount") > F.col("q3") + reach, "high")
    limits = bounded_broadcast(limits, 200_000, summaries.select("label"))
    judged = ratio_values(facts).join(limits, PEERS).withColumn("side", side)
    return judged.where("side is not null").select("company", "basis", "period", "label", "amount", "side")
