"""Group records that are alike, directly or through others, from keys that every pair of like records shares."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.linking import components
from ledgerloom.session import saved


BITMAP_BITS = 1024
TILE_ROWS = 2000


def bitmap(hashes: np.ndarray) -> bytes:
    """A hashed bitmap of a set: each element flips one bit, so bitmaps differ in no more bits than sets in elements."""
    odd = np.bincount((hashes & np.uint64(BITMAP_BITS - 1)).astype(np.int64), minlength=BITMAP_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def read_bitmaps(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.uint64).reshape(len(rows), -1)


def shared_keys(keys: DataFrame) -> DataFrame:
    """The rows of ``keys`` (key, id) whose key has several ids.

    Each task reads its keys in order and holds one row at a time, so a key
    that very many ids share needs no more memory than any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, paired = np.empty(0, np.int64), np.empty(0, np.int64), False
        for batch in batches:
            key = np.concatenate([key, batch.column(0).to_numpy()])
            ids = np.concatenate([ids, batch.column(1).to_numpy()])
            fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])]) if len(key) else np.empty(0, bool)
            key, ids = key[fresh], ids[fresh]
            if len(key) > 1:
                same = key[1:] == key[:-1]
                keep = np.concatenate([[paired], same[:-1]]) | same
                yield pa.RecordBatch.from_arrays([pa.array(key[:-1][keep]), pa.array(ids[:-1][keep])], names=["key", "id"])
                paired = bool(same[-1])
                key, ids = key[-1:], ids[-1:]
        if paired:
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(ids)], names=["key", "id"])

    return keys.repartition("key").sortWithinPartitions("key", "id").mapInArrow(run, "key long, id long")


def near_pairs(rows: DataFrame, allowed: Callable) -> DataFrame:
    """Pairs of unlike class within each key's tile whose bitmaps allow a link.

    ``rows`` have key, low, high (the tile), id, class_id, size and bits. A
    tile holds two blocks of a key's rows at most, however many it has.
    """

    def pairs(ids, classes, sizes, bits) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for k in range(len(ids) - 1):
            apart = np.flatnonzero(classes[k + 1 :] != classes[k]) + k + 1
            most = allowed(sizes[k], sizes[apart])
            apart, most = apart[most >= 0], most[most >= 0]
            near = apart[np.bitwise_count(bits[apart] ^ bits[k]).sum(1) <= most]
            yield np.minimum(ids[near], ids[k]), np.maximum(ids[near], ids[k])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held else table
            tile = np.column_stack([held.column(c).to_numpy() for c in ("key", "low", "high")])
            edges = np.flatnonzero((tile[1:] != tile[:-1]).any(1)) + 1
            if len(edges):
                yield from found(held.slice(0, edges[-1]), [0, *edges.tolist()])
                held = held.slice(edges[-1])
        if held:
            yield from found(held, [0, len(held)])

    def found(table: pa.Table, edges: list[int]) -> Iterator[pa.RecordBatch]:
        ids, classes, sizes = (table.column(c).to_numpy() for c in ("id", "class_id", "size"))
        bits = read_bitmaps(table.column("bits").to_pylist())
        out = [p for a, b in zip(edges, edges[1:]) for p in pairs(ids[a:b], classes[a:b], sizes[a:b], bits[a:b]) if len(p[0])]
        if out:
            both = np.unique(np.column_stack([np.concatenate(side) for side in zip(*out)]), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

    tiles = rows.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "id")
    return tiles.mapInArrow(run, "a long, b long").distinct()


def verified(pairs: DataFrame, items: DataFrame, allowed: Callable, alike: Callable) -> DataFrame:
    """The pairs (a, b) that are alike: bit counts first, then the exact comparison."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, 500) for k in range(0, len(whole), 500)):
                table = {name: batch.column(name) for name in batch.schema.names}
                most = allowed(table["size_a"].to_numpy(), table["size_b"].to_numpy())
                differ = np.bitwise_count(read_bitmaps(table["bits_a"].to_pylist()) ^ read_bitmaps(table["bits_b"].to_pylist())).sum(1)
                rows = np.flatnonzero((most >= 0) & (differ <= most))
                if len(rows):
                    sides = [table[c].take(pa.array(rows)).to_pylist() for c in ("body_a", "body_b")]
                    rows = rows[alike(*sides)]
                    yield pa.RecordBatch.from_arrays([table[c].take(pa.array(rows)) for c in "ab"], names=["a", "b"])

    side = lambda s: items.select(F.col("id").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("size", "bits", "body")])
    return pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(run, "a long, b long")


def link_classes(shared: DataFrame, items: DataFrame, allowed: Callable, alike: Callable) -> DataFrame:
    """id and class_id of every record that is linked to another, directly or through others.

    ``shared`` (key, id) are keys such that two records that are alike have
    one in common. ``items`` has each id's size, bits (see ``bitmap``) and
    body. ``allowed`` gives, for two sizes, in how many bits the bitmaps of
    like records may differ, or -1; ``alike`` compares lists of bodies.

    First, each record is compared with one hub for each of its keys, the
    record that shares the most keys. That links nearly all of a large
    group of near copies at a cost that grows with its size only. Keys whose
    records are still in several classes are then compared in tiles of
    bitmaps, and only pairs that may be alike leave a tile, so no link is
    missed and no group is held as a whole.
    """
    degree = shared.groupBy("id").agg(F.count("*").alias("degree"))
    hubs = shared.join(degree, "id").groupBy("key").agg(F.max(F.struct("degree", -F.col("id"))).alias("hub"), F.count("*").alias("n"))
    hubs = saved(hubs.select("key", (-F.col("hub.col2")).alias("hub"), "n"), "hubs")
    star = shared.join(hubs, "key").where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = saved(verified(star, items, allowed, alike), "hub-links")
    classes = saved(components(links), "classes")

    members = shared.join(hubs.where("n > 2").select("key", "n"), "key").join(classes, "id", "left")
    members = members.withColumn("class_id", F.coalesce("class_id", "id"))
    open_keys = members.groupBy("key").agg(F.min("class_id").alias("x"), F.max("class_id").alias("y")).where("x != y")
    blocks = F.ceil(F.col("n") / TILE_ROWS).cast("int")
    tiled = (
        members.join(open_keys.select("key"), "key", "left_semi")
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .join(items.select("id", "size", "bits"), "id")
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "class_id", "size", "bits")
    )
    more = verified(near_pairs(tiled, allowed), items, allowed, alike)
    return components(links.unionAll(more))
