"""Remove long byte strings that occur earlier in the corpus, by externally sorted suffixes and induction.

Sorting every suffix of a large corpus would shuffle far more than the corpus.
Each string of the given length is instead reached from one seed inside it, the
place with the smallest hash, which equal strings share. Spark's sort, which
spills to disk, orders the suffixes that start at seeds. The order of suffixes
that start 1, 2, 3... bytes before a seed follows from that of the suffixes one
byte shorter, dealt out by the byte in front. Lengths of common prefixes go
along and tell which suffixes share the whole string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.common import GOLDEN, MIX, SHIFT, texts_of
from ledgerloom.session import saved

SEED_BYTES = 32
PLACE_BITS = np.uint64((1 << 24) - 1)
#: A text is read in pieces of so many bytes, so that places in a piece fit in PLACE_BITS.
PIECE = 1 << 22
MOST_SEEN = 300_000
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def signed_hash(part: bytes) -> int:
    """A 64-bit hash as Spark's long type has it."""
    number = xxhash.xxh3_64_intdigest(part)
    return number - (number >> 63 << 64)


def find_seeds(text: bytes, length: int) -> np.ndarray:
    """Rows of key, place, and first and last start of the strings of ``length`` bytes that have their seed there."""
    found = []
    for offset in range(0, max(0, len(text) - length + 1), PIECE):
        piece = np.frombuffer(text, np.uint8, min(PIECE + length - 1, len(text) - offset), offset)
        grams, size = piece.astype(np.uint64) + GOLDEN, 1
        while size < SEED_BYTES:
            grams = (grams[:-size] * GOLDEN) ^ grams[size:]
            grams = (grams ^ (grams >> SHIFT)) * MIX
            size *= 2
        width = length - SEED_BYTES + 1
        value = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max)
        value[: len(grams)] = (grams & ~PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        rows = value.reshape(-1, width)
        ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(rows, axis=1).ravel()
        n = len(piece) - length + 1
        least = np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])
        edges = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1], [True]]))
        at = (least[edges[:-1]] & PLACE_BITS).astype(np.int64)
        found.append(np.column_stack([grams[at].view(np.int64), at + offset, edges[:-1] + offset, edges[1:] - 1 + offset]))
    return np.concatenate(found) if found else np.empty((0, 4), np.int64)


def later_strings(table: dict[str, np.ndarray], right: list[bytes], left: list[bytes], length: int) -> np.ndarray:
    """Rows of row number, start and stop of the bytes in strings that also occur at an earlier place.

    Rows are seeds sorted by key and by the suffix that starts there.
    ``right`` is that suffix and ``left`` the bytes before it, as far as the
    strings of the seed's row reach. The table has doc_id, at, first and last.
    """
    n = len(right)
    low, high = table["at"] - table["last"], table["at"] - table["first"]
    width = int(high.max()) + 1
    sizes = np.array([len(r) for r in right])
    after = np.frombuffer(b"".join(r.ljust(length, b"\0") for r in right), np.uint8).reshape(n, length)
    before = np.frombuffer(b"".join(b[::-1].ljust(width, b"\0") for b in left), np.uint8).reshape(n, width)
    differ = np.column_stack([after[1:] != after[:-1], np.ones(n - 1, bool)]).argmax(1)
    common = np.concatenate([[0], np.minimum(differ, np.minimum(sizes[1:], sizes[:-1]))])
    by_place = np.lexsort((table["at"], table["doc_id"]))
    moved = np.any([np.diff(table[c][by_place]) != 0 for c in ("doc_id", "at")], axis=0)
    place = np.empty(n, np.int64)
    place[by_place] = np.concatenate([[0], np.cumsum(moved)])

    gone = np.zeros((n, width + 2), bool)
    order, group = np.arange(n), np.zeros(n, np.int64)  # group: those with the same bytes between start and seed
    for back in range(width):
        if back:
            stays = high[order] >= back
            order, group = order[stays], group[stays]
            front = before[order, back - 1]
            dealt = np.argsort(front, kind="stable")
            order, group, front = order[dealt], group[dealt], front[dealt]
            same = (front[1:] == front[:-1]) & (group[1:] == group[:-1])
            group = np.concatenate([np.zeros(min(1, len(order)), np.int64), np.cumsum(~same)])
            paired = np.concatenate([[False], same]) | np.concatenate([same, [False]]) if len(order) else np.empty(0, bool)
            order, group = order[paired], group[paired]
        if not len(order):
            break
        suffix = np.cumsum(common < length - back)  # equal for suffixes that share the rest of the string
        open_now = low[order] <= back
        rows, left_part = order[open_now], group[open_now]
        if len(rows) < 2:
            continue
        right_part = suffix[rows]
        starts = np.flatnonzero(np.concatenate([[True], (left_part[1:] != left_part[:-1]) | (right_part[1:] != right_part[:-1])]))
        first = np.repeat(np.minimum.reduceat(place[rows], starts), np.diff([*starts, len(rows)]))
        gone[rows[place[rows] > first], back + 1] = True
    edge = gone[:, 1:] != gone[:, :-1]
    row, back = np.nonzero(edge)
    row, least, most = row[::2], back[::2], back[1::2] - 1
    return np.column_stack([row, table["at"][row] - most, table["at"][row] - least + length])


def merged(spans: np.ndarray) -> np.ndarray:
    """Rows of start and stop of the stretches that ``spans`` cover, in order; those that touch are one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.column_stack([spans[new, 0], reach[np.concatenate([new[1:], [True]])]])


def remove_repeated_strings(docs: DataFrame, length: int = 100, block_rows: int = 100_000) -> DataFrame:
    """doc_id, n_bytes, removed and kept of every row of ``docs`` (doc_id, text).

    Every byte is removed that lies in a string of ``length`` bytes of its
    text, in UTF-8, that also starts earlier: in a document with a smaller
    doc_id, or earlier in the same one. removed has the start and stop of
    each stretch taken out, kept the other bytes (which may cut a character).
    Strings are judged on the texts as given. Null texts are empty. Rows
    without a doc_id are kept whole and others aren't compared with them.
    Rows with the same doc_id count as one document, so of rows that are
    equal none is earlier. Other columns are ignored. ``length`` is over 32
    and at most 255.

    A seed's surroundings are all the strings that have their seed there.
    Where they are equal as a whole, only the earliest are sorted and the
    others are settled by hash, first within a task: a passage that very many
    documents share is shuffled about once a task.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = texts.where("doc_id is not null")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, int], tuple[int, int]] = {}
        for whole in batches:
            for batch in (whole.slice(k, 200) for k in range(0, len(whole), 200)):
                rows = []
                for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                    for key, at, first, last in find_seeds(text, length).tolist():
                        mark, place = signed_hash(text[first : last + length]), (doc_id, at)
                        settled = place > seen.get((key, mark), place)
                        if settled:
                            key = mark ^ (at * 0x9E3779B9)  # spreads copies over the tasks
                        else:
                            seen[key, mark] = place
                        rows.append((key, mark, doc_id, at, last - first, at - first, settled))
                if len(seen) > MOST_SEEN:
                    seen.clear()
                columns = zip(*rows) if rows else [[]] * 7
                types = [pa.int64()] * 4 + [pa.int16()] * 2 + [pa.bool_()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], names=["key", "mark", "doc_id", "at", "more", "back", "settled"]
                )

    seeds = known.mapInArrow(sign, "key long, mark long, doc_id long, at long, more short, back short, settled boolean")
    alike = Window.partitionBy("key", "settled")
    judged = (
        seeds.repartition("key")
        .withColumn("later", F.col("settled") | (F.rank().over(Window.partitionBy("key", "settled", "mark").orderBy("doc_id", "at")) > 1))
        .withColumn("several", F.min("mark").over(alike) != F.max("mark").over(alike))
        .where("later or several")
        .select("doc_id", "key", "mark", "later", (F.col("at") - F.col("back")).alias("first"), "more", "back")
    )
    judged = saved(judged, "seeds")
    # A document's own seeds at most.
    asked = judged.where("not later").groupBy("doc_id").agg(F.collect_list(F.struct("key", "mark", "first", "more", "back")).alias("seeds"))

    names = ("key", "doc_id", "at", "first", "last")

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, 500) for k in range(0, len(whole), 500)):
                rows = []
                for doc_id, text, found in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), batch.column(2).to_pylist()):
                    for s in found:
                        first, at, last = s["first"], s["first"] + s["back"], s["first"] + s["more"]
                        if signed_hash(text[first : last + length]) == s["mark"]:  # else of another text with this doc_id
                            rows.append((s["key"], doc_id, at, first, last, text[at : last + length], text[first:at]))
                columns = zip(*rows) if rows else [[]] * 7
                types = [pa.int64()] * 5 + [pa.binary()] * 2
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*names, "suffix", "before"])

    suffixes = known.join(asked, "doc_id").select("doc_id", "text", "seeds").mapInArrow(
        surround, ", ".join(f"{c} long" for c in names) + ", suffix binary, before binary"
    )

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for batch in batches:
            held.append(batch)
            n_held += len(batch)
            if n_held >= block_rows:
                table = pa.Table.from_batches(held).combine_chunks()
                keys = table.column("key").to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
                if cut:
                    yield from spans_of(table.slice(0, cut))
                held, n_held = table.slice(cut).to_batches(), len(table) - cut
        if n_held:
            yield from spans_of(pa.Table.from_batches(held))

    def spans_of(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(table) > 1:
            numbers = {c: table.column(c).to_numpy() for c in names}
            suffix, before = table.column("suffix").to_pylist(), table.column("before").to_pylist()
            found = later_strings(numbers, suffix, before, length)
            marks = []
            for row, start, stop in found.tolist():
                first = int(numbers["first"][row])
                marks.append(signed_hash((before[row] + suffix[row])[start - first : stop - first]))
            columns = [numbers["doc_id"][found[:, 0]], found[:, 1], found[:, 2], marks]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "stop", "mark"])

    ordered = suffixes.repartition("key").sortWithinPartitions("key", "suffix")
    spans = ordered.mapInArrow(induce, "doc_id long, start long, stop long, mark long").unionAll(
        judged.where("later").select("doc_id", "first", F.col("first") + F.col("more") + length, "mark")
    )
    gone = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", "mark")).alias("gone"))  # as above

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, 500) for k in range(0, len(whole), 500)):
                removed, kept, texts = [], [], texts_of(batch.column(1))
                for text, found in zip(texts, batch.column(2).to_pylist()):
                    own = [(s["start"], s["stop"]) for s in found or () if signed_hash(text[s["start"] : s["stop"]]) == s["mark"]]
                    spans = merged(np.array(own)).tolist() if own else []
                    edges = [0, *(edge for span in spans for edge in span), len(text)]
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    removed.append([{"start": a, "stop": b} for a, b in spans])
                columns = [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(removed, SPANS), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "removed", "kept"])

    joined = known.join(gone, "doc_id", "left").select("doc_id", "text", "gone")
    alone = texts.where("doc_id is null").select("doc_id", "text", F.lit(None).cast("array<struct<start:long,stop:long,mark:long>>").alias("gone"))
    schema = "doc_id long, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary"
    return joined.unionAll(alone).mapInArrow(cut_out, schema)


def document_remainders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every stored document, how much of it is in 100-byte strings that occur earlier, and a digest of the rest."""
    cut = remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
