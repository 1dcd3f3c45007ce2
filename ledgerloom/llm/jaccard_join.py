"""Join documents whose word n-gram sets overlap by a given share, exactly, copies and near copies alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import GOLDEN, MIX, SHIFT, texts_of, window_hashes, word_hashes
from ledgerloom.llm.link_classes import bitmap, link_classes, shared_keys
from ledgerloom.session import saved

SMALLEST_BAND = 8


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of ``words`` lower-case words; of all its words when it has fewer."""
    codes = word_hashes(text.lower().split())
    return np.unique(window_hashes(codes, min(words, len(codes)))) if len(codes) else codes


def set_print(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def band_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set, of which every set that overlaps it by ``percent`` shares at least one.

    Sizes fall into bands that double. In a band, hashing deals a set's
    elements into a fixed number of parts, so two sets that differ in d
    elements have all parts but d in common. With parts in an order that all
    sets share, fullest first, one of the first d + 1 parts of both is then
    equal. A set that may match a larger one of the next band gets that
    band's keys as well.
    """
    n = len(shingles)
    differ = (100 - percent) * n // percent
    if not differ:  # only an equal set can match
        return np.empty(0, np.uint64)
    top = SMALLEST_BAND
    while top < n:
        top *= 2
    out = []
    for size in (top, 2 * top) if 100 * n // percent > top else (top,):
        n_parts = max(size // 5, (100 - percent) * size // percent + 1)
        part = ((shingles >> np.uint64(20)) % np.uint64(n_parts)).astype(np.int64)
        filled = np.bincount(part, minlength=n_parts)
        content = np.zeros(n_parts, np.uint64)
        np.add.at(content, part, (shingles ^ (shingles >> SHIFT)) * MIX)
        content = (content ^ (np.arange(n_parts, dtype=np.uint64) + np.full(1, size, np.uint64) * GOLDEN)) * MIX
        content ^= content >> SHIFT
        out.append(content[np.lexsort((content, -filled))[: differ + 1]])
    return np.concatenate(out)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Two documents link when their sets of distinct ``words``-word runs have
    an intersection of at least ``percent`` % of their union; component_id is
    the smallest doc_id that links lead to. Case doesn't count. A text with
    fewer words is one run; a null text or one without words is linked with
    nothing. Repeated rows are copies of one another.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies in this task give their keys once
        for whole in batches:
            for batch in (whole.slice(k, 1000) for k in range(0, len(whole), 1000)):
                sizes, prints, keys = [], [], []
                for text in texts_of(batch.column(1)):
                    shingles = shingle_set(text, words)
                    mark = set_print(shingles)
                    sizes.append(len(shingles))
                    prints.append(mark)
                    keys.append(() if mark in seen else band_keys(shingles, percent).view(np.int64))
                    seen.add(mark)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "print", "keys"],
                )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, 500) for k in range(0, len(whole), 500)):
                sets = [shingle_set(text, words) for text in texts_of(batch.column(1))]
                columns = [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(map(bitmap, sets), pa.binary()),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "bits", "body"])

    def allowed(a, b):
        """In how many elements two matching sets of these sizes differ at most; -1 if none can match."""
        common = -(-percent * (a + b) // (100 + percent))
        return np.where(common <= np.minimum(a, b), a + b - 2 * common, -1)

    def alike(left: list[bytes], right: list[bytes]) -> np.ndarray:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return np.array(out, bool)

    signed = saved(docs.mapInArrow(sign, "doc_id long, n_shingles long, print long, keys array<long>"), "set-keys")
    shared = saved(shared_keys(signed.select(F.explode("keys").alias("key"), F.col("print").alias("id"))), "shared-keys")
    # One document stands for all with the same set.
    first = signed.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    wanted = first.join(shared.select(F.col("id").alias("print")).distinct(), "print")
    texts = docs.join(wanted, "doc_id").dropDuplicates(["print"]).select("print", "text")
    items = saved(texts.mapInArrow(gather, "id long, size long, bits binary, body binary"), "sets")
    classes = link_classes(shared, items, allowed, alike)

    rows = signed.drop("keys").join(classes.withColumnRenamed("id", "print"), "print", "left")
    rows = rows.withColumn("class_id", F.coalesce("class_id", "print"))
    least = rows.where("n_shingles > 0").groupBy("class_id").agg(F.min("doc_id").alias("least"))
    named = rows.join(least, "class_id", "left")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("least"))
    return named.select("doc_id", "n_shingles", own.alias("component_id"))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of stored documents whose sets of four-word runs overlap by 85 % or more."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4, percent=85)
