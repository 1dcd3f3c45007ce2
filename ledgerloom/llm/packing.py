"""Pack documents into token sequences, neighbours in content first, along a Hilbert curve."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import texts_of

AXES, BITS, BUCKETS = 4, 8, 512
UPPER_TO_LOWER = bytes.maketrans(bytes(range(65, 91)) + b"\n", bytes(range(97, 123)) + b" ")
PIECES_SCHEMA = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each integer point (row) along a Hilbert curve through a grid of 2**bits per axis."""
    x = [column.astype(np.int64) for column in points.T]
    last = len(x) - 1
    for level in reversed(range(1, bits)):  # undo the turns of the larger squares
        corner, low = 1 << level, (1 << level) - 1
        for k in range(len(x)):
            set_here = (x[k] & corner) > 0
            swap = np.where(set_here, 0, (x[0] ^ x[k]) & low)
            x[0] = np.where(set_here, x[0] ^ low, x[0] ^ swap)
            x[k] = x[k] ^ swap if k else x[0]
    for k in range(1, len(x)):
        x[k] = x[k] ^ x[k - 1]
    turn = np.zeros_like(x[0])
    for level in reversed(range(1, bits)):
        turn ^= np.where(x[last] & (1 << level), (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in reversed(range(bits)):
        for column in x:
            key = (key << 1) | (((column ^ turn) >> level) & 1)
    return key


def content_points(texts: list[bytes]) -> np.ndarray:
    """Grid points of texts: hashed counts of three-byte strings, projected to AXES dimensions and spread over the grid."""
    normal = NormalDist()
    steps = np.array([normal.inv_cdf(k / 2**BITS) for k in range(1, 2**BITS)])
    projection = np.random.default_rng(11).normal(size=(BUCKETS, AXES))
    vectors = np.zeros((len(texts), BUCKETS))
    for row, text in zip(vectors, texts):
        b = np.frombuffer(text, np.uint8).astype(np.uint16)
        if len(b) > 2:
            row += np.bincount((b[:-2] * 40503 + b[1:-1] * 1031 + b[2:] * 14411) >> 7, minlength=BUCKETS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return np.searchsorted(steps, vectors @ projection)


class WordTokens(dict):
    """Token ids of white-space-separated words, as little-endian 32-bit integers, remembered up to ``size`` words.

    A tokenizer that drops white space gives a text the ids of its words in
    order. ``fresh`` holds recent words; when it is full it takes the place
    of the older ones, so that common words stay and memory is bounded.
    """

    def __init__(self, tokenizer, size: int = 300_000):
        super().__init__()
        self.tokenizer, self.size, self.old = tokenizer, size, {}

    def learn(self, words: set[bytes]) -> None:
        """Encode, in one call, those of the words that aren't known yet."""
        if len(self) > self.size:
            self.old = dict(self)
            self.clear()
        new = []
        for word in words:
            if word not in self:
                if word in self.old:
                    self[word] = self.old[word]
                else:
                    new.append(word)
        if new:
            encoded = self.tokenizer.encode([w.decode() for w in new], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4").tobytes()
            cuts = 4 * np.searchsorted(np.array(encoded.word_ids, np.int64), np.arange(len(new) + 1))
            cuts = cuts.tolist()
            for word, a, b in zip(new, cuts, cuts[1:]):
                self[word] = ids[a:b]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    from tokenizers import Tokenizer

    return WordTokens(Tokenizer.from_file(path))


def encode_words(memory: WordTokens, texts: list[bytes]) -> Iterator[bytes]:
    """The ids of each text. A text with ``<|`` may hold a special token and is encoded as it is."""
    split = [[] if b"<|" in text else text.translate(UPPER_TO_LOWER).split(b" ") for text in texts]
    memory.learn(set().union(*split))
    for text, words in zip(texts, split):
        if words:
            yield b"".join(map(memory.__getitem__, words))
        else:
            yield np.array(memory.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()


def fill_sequences(rows: Iterator[tuple[int, bytes]], size: int) -> Iterator[tuple]:
    """Cut (doc_id, ids) one after another into sequences of ``size`` tokens.

    What is left at the end becomes sequences whose lengths are powers of
    two, which need no padding. Yields doc_id, start, ids, the document's
    tokens, the number of the sequence and the offset in it.
    """
    open_pieces, filled, number = [], 0, 0
    for doc_id, ids in rows:
        total, start = len(ids) // 4, 0
        while start < total:
            take = min(size - filled, total - start)
            open_pieces.append((doc_id, start, ids[4 * start : 4 * (start + take)], total, number, filled))
            start, filled = start + take, filled + take
            if filled == size:
                yield from open_pieces
                open_pieces, filled, number = [], 0, number + 1
    room = offset = 0
    for doc_id, start, ids, total, _, _ in open_pieces:
        while ids:
            if not room:
                room, offset = 1 << (filled.bit_length() - 1), 0
                filled -= room
            take = min(room, len(ids) // 4)
            yield doc_id, start, ids[: 4 * take], total, number, offset
            ids, start, offset, room = ids[4 * take :], start + take, offset + take, room - take
            number += not room


def pack_documents(docs: DataFrame, size: int = 4096, end_id: int = 2, tokenizer_path: str | None = None) -> DataFrame:
    """Pieces of sequences of at most ``size`` tokens that hold every token of every row of ``docs`` once.

    Documents (doc_id, text) are sorted by the Hilbert key of their hashed
    content, so that a sequence holds documents of like content, and cut where
    a sequence is full. Each ends with ``end_id``; a null or empty text is
    that token alone. Repeated rows are packed as often as they occur.
    token_ids are little-endian unsigned 32-bit integers. ``tokenizer_path``
    is the file of a tokenizer that drops white space, by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path
    end = np.array([end_id], "<u4").tobytes()

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, 1000) for k in range(0, len(whole), 1000)):
                keys = hilbert_keys(content_points(texts_of(batch.column(1))), BITS)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], names=["doc_id", "text", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_tokens(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        first = TaskContext.get().partitionId() << 32

        def encoded() -> Iterator[tuple[int, bytes]]:
            for whole in batches:
                for batch in (whole.slice(k, 200) for k in range(0, len(whole), 200)):
                    for doc_id, ids in zip(batch.column(0).to_pylist(), encode_words(memory, texts_of(batch.column(1)))):
                        yield doc_id, ids + end

        rows: list[tuple] = []

        def flush() -> pa.RecordBatch:
            doc_ids, starts, ids, totals, numbers, offsets = map(list, zip(*rows))
            columns = [doc_ids, starts, [len(i) // 4 for i in ids], ids, totals, [first + n for n in numbers], offsets]
            names = [f.split()[0] for f in PIECES_SCHEMA.split(", ")]
            types = [pa.binary() if name == "token_ids" else pa.int64() for name in names]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for piece in fill_sequences(encoded(), size):
            rows.append(piece)
            if len(rows) == 1000:
                yield flush()
        if rows:
            yield flush()

    keyed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        add_keys, "doc_id long, text string, place long"
    )
    # The id in the key splits a group of copies over several partitions.
    along = keyed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id", "text")
    return along.select("doc_id", "text").mapInArrow(pack, PIECES_SCHEMA)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each stored document's tokens lie in the packed sequences, with a checksum of the ids."""
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
