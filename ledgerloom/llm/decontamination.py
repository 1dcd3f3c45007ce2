"""Find benchmark items in training documents: rare word runs as seeds, then local alignment."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import texts_of, window_hashes, word_hashes

SEED_WORDS = 2
#: A passage must be worth this many equal words, or the whole of an item that has fewer.
LEAST_WORDS = 5
MATCH, MISS, GAP = 2, 1, 1
SLOTS = np.uint64((1 << 20) - 1)
FOUND_SCHEMA = "doc_id long, item_id long, score double, first_word long, last_word long"


def best_alignment(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The Smith-Waterman score of two word sequences, and where in ``text`` the best local alignment ends."""
    ramp = GAP * np.arange(len(text) + 1)
    above = np.zeros(len(text) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = np.maximum(above[:-1] + np.where(text == word, MATCH, -MISS), above[1:] - GAP)
        np.maximum(row, 0, out=row)
        row = np.maximum.accumulate(row + ramp) - ramp  # gaps along the text
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
        above = row
    return best, end


class Seeds:
    """The word pairs of benchmark items, found in a text by hash. ``items`` are (item_id, word hashes).

    ``limit`` is the alignment score from which a passage counts. A changed
    word loses MATCH + MISS and breaks two pairs, so a passage that reaches
    the limit keeps at least ``intact`` pairs of its item. Half of that many
    must be found, and the other half is how many of an item's commonest
    pairs can be left out without losing a passage.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]], min_score: float):
        self.items = items
        self.n_words = np.array([len(words) for _, words in items], np.int64)
        self.limit = MATCH * np.maximum(min_score * self.n_words, np.minimum(self.n_words, LEAST_WORDS))
        changed = np.floor((MATCH * self.n_words - self.limit) / (MATCH + MISS)).astype(np.int64)
        intact = np.maximum(self.n_words - 1 - 2 * changed, 1)
        self.needed = (intact + 1) // 2
        self.spare = intact - self.needed
        grams = [window_hashes(words, SEED_WORDS) for _, words in items]
        self.hashes = np.concatenate([*grams, np.empty(0, np.uint64)])
        self.owner = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        self.place = np.concatenate([np.arange(len(g)) for g in grams] + [np.empty(0, np.int64)]).astype(np.int64)
        self.keep(np.ones(len(self.hashes), bool))

    def keep(self, rows: np.ndarray) -> None:
        order = np.argsort(self.hashes[rows], kind="stable")
        self.hashes, self.owner, self.place = (x[rows][order] for x in (self.hashes, self.owner, self.place))
        self.slots = np.zeros(int(SLOTS) + 1, bool)
        self.slots[self.hashes & SLOTS] = True

    def keep_rare(self, documents: dict[int, int]) -> None:
        """Leave out each item's commonest pairs, by how many documents times how many items hold them."""
        _, which, items = np.unique(self.hashes, return_inverse=True, return_counts=True)
        often = np.array([documents.get(h, 0) for h in self.hashes.tolist()], np.int64) * items[which]
        order = np.lexsort((self.place, -often, self.owner))
        first = np.searchsorted(self.owner[order], self.owner[order])
        rare = np.zeros(len(order), bool)
        rare[order] = np.arange(len(order)) - first >= self.spare[self.owner[order]]
        self.keep(rare)

    def positions(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in a text a seed starts, and that seed's hash."""
        grams = window_hashes(words, SEED_WORDS)
        at = np.flatnonzero(self.slots[grams & SLOTS])
        near = np.minimum(np.searchsorted(self.hashes, grams[at]), max(0, len(self.hashes) - 1))
        at = at[self.hashes[near] == grams[at]] if len(self.hashes) else at[:0]
        return at, grams[at]

    def passages(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item's place in ``items``, start, end) of each part of a text with enough of an item's seeds in line."""
        at, hashes = self.positions(words)
        low, high = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        n = high - low
        seed = np.repeat(high - np.cumsum(n), n) + np.arange(n.sum())
        owner, shift = self.owner[seed], np.repeat(at, n) - self.place[seed]
        order = np.lexsort((shift, owner))
        owner, shift = owner[order], shift[order]
        slack = self.n_words[owner] // 2
        last = np.arange(len(owner)) + self.needed[owner] - 1
        inside = np.minimum(last, len(owner) - 1)
        enough = (last == inside) & (owner[inside] == owner) & (shift[inside] - shift <= slack)
        owner, slack, low, high = owner[enough], slack[enough], shift[enough], shift[inside[enough]]
        edge = np.flatnonzero((np.diff(owner) != 0) | (low[1:] > high[:-1] + slack[1:])) + 1
        if len(owner):
            for a, b in zip([0, *edge], [*edge, len(owner)]):
                yield int(owner[a]), max(0, int(low[a] - slack[a])), int(high[b - 1] + self.n_words[owner[a]] + slack[a])

    def matches(self, words: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """(item_id, score, first word, last word) of each item that the text holds."""
        found: dict[int, tuple[float, int, int]] = {}
        for k, start, end in self.passages(words):
            item, part = self.items[k][1], words[start:end]
            if MATCH * np.isin(item, part).sum() < self.limit[k]:
                continue
            best, last = best_alignment(item, part)
            score = best / (MATCH * len(item))
            if best >= self.limit[k] and score > found.get(k, (0,))[0]:
                back = best_alignment(item[::-1], part[:last][::-1])[1]
                found[k] = (score, start + last - back, start + last - 1)
        for k, result in found.items():
            yield self.items[k][0], *result


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, min_score: float = 0.5, block_chars: int = 4_000_000
) -> DataFrame:
    """Each pair of a document (doc_id, text) and a benchmark item (item_id, text) that it holds, copied or edited.

    Alignment of the words decides: score is a passage's share of a perfect
    match, at least ``min_score``, and a passage must be worth five equal
    words at least. Items of two to five words thus match only unchanged;
    those of one word match nothing, as a lone word is no sign of a copy.
    Parts of a text are aligned where enough of an item's rarer word pairs
    lie in line. Any passage with words changed or left out has those, however
    many documents hold it; one with words put in at over half of the
    places between the item's words may be missed.

    Case doesn't count. first_word and last_word bound the passage. Null or
    empty texts match nothing; repeated rows give repeated pairs. Items are
    sent to the executors in blocks of about ``block_chars`` characters,
    however many there are.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    n_blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return reduce(
        DataFrame.unionAll,
        [find_block(docs, items.where(block_of == k), min_score) for k in range(n_blocks)],
    )


def find_block(docs: DataFrame, items: DataFrame, min_score: float) -> DataFrame:
    """``find_benchmark_items`` for items that fit in memory."""
    rows = sorted(items.collect(), key=lambda r: (r.item_id is None, r.item_id, r.text))
    seeds = Seeds([(r.item_id, word_hashes(r.text.encode().lower().split())) for r in rows], min_score)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.unique(seeds.positions(word_hashes(t.lower().split()))[1]) for t in texts_of(batch.column(1))]
            seed, n = np.unique(np.concatenate([*held, np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seed.view(np.int64)), pa.array(n)], names=["seed", "n"])

    counted = docs.mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).toPandas()
    seeds.keep_rare(dict(zip(counted["seed"].to_numpy(np.int64).view(np.uint64).tolist(), counted["n"])))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (doc_id, *match)
                for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)))
                for match in seeds.matches(word_hashes(text.lower().split()))
            ]
            fields = [f.split() for f in FOUND_SCHEMA.split(", ")]
            columns = zip(*found) if found else [[] for _ in fields]
            types = [pa.float64() if kind == "double" else pa.int64() for _, kind in fields]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[n for n, _ in fields])

    return docs.mapInArrow(align, FOUND_SCHEMA)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored document that holds a benchmark item, with the item, the score and the passage."""
    read = lambda name: spark.read.parquet(f"{sf_dir}/{name}.parquet")
    return find_benchmark_items(read("documents"), read("benchmark"))
