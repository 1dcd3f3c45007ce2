"""From raw documents to packed training sequences, one saved table after another.

Stages: quality rules, repeated lines, near copies, benchmark passages,
packing. ``run`` applies them to the documents of a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import find_benchmark_items
from ledgerloom.llm.jaccard_join import similar_documents
from ledgerloom.llm.line_dedup import dedupe_lines
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.quality_rules import good_documents
from ledgerloom.session import saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long lines that occurred before; those with nothing else left go."""
    cut = dedupe_lines(docs)
    left = cut.where((F.size("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document by doc_id of each group of copies and near copies; rows without a doc_id stay."""
    later = similar_documents(docs).groupBy("doc_id").agg(F.bool_or(F.expr("doc_id = component_id")).alias("first"))
    return docs.join(later.where("not first"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token sequences that hold all remaining documents."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the stored documents, each written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
