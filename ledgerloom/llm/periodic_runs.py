"""Find stretches of a text that repeat the same words over and over, by block convolution."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import texts_of, word_hashes

#: A prime of the form k * 2**27 + 1, which has a root of unity for every length up to 2**27.
PRIME, ROOT = 2013265921, 31
P = np.uint64(PRIME)
CHUNK = 1 << 20
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def powers(size: int, inverse: bool) -> np.ndarray:
    """The powers 0 to ``size`` / 2 of a root of unity of order ``size``."""
    root = pow(ROOT, (PRIME - 1) // size, PRIME)
    out = np.ones(1, np.uint64)
    step = pow(root, -1, PRIME) if inverse else root
    while len(out) < size // 2:
        out = np.concatenate([out, out * np.uint64(pow(step, len(out), PRIME)) % P])
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """Number theoretic transform of each row, in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % P, (a + P - b) * powers(2 * half, False) % P], axis=2).reshape(len(rows), -1)
        half //= 2
    return rows


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The rows that ``transform`` was given."""
    half = 1
    while half < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * powers(2 * half, True) % P
        rows = np.stack([(a + b) % P, (a + P - b) % P], axis=2).reshape(len(rows), -1)
        half *= 2
    return rows * np.uint64(pow(rows.shape[1], -1, PRIME)) % P


def equal_distances(codes: np.ndarray, blocks: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Each block start and distance from ``low`` to ``high`` at which the ``size`` codes from there occur again.

    The sum of squared differences between a block and the text at each
    distance comes from one exact convolution with the window that follows.
    Where it is no multiple of the prime, some code differs; the few others
    that may differ all the same are for the caller to tell.
    """
    length = 1 << (2 * size + high - 1).bit_length()
    padded = np.concatenate([codes, np.full(size + high, codes.max() + 1)]).astype(np.uint64)
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(padded * padded % P)])
    found = []
    for k in range(0, len(blocks), max(1, CHUNK // length)):
        start = blocks[k : k + max(1, CHUNK // length), None]
        block, window = np.zeros((2, len(start), length), np.uint64)
        block[:, :size] = padded[start + np.arange(size - 1, -1, -1)]
        window[:, : size + high] = padded[start + np.arange(size + high)]
        product = transform_back(transform(block) * transform(window) % P)[:, size - 1 + low : size + high]
        there = start + np.arange(low, high + 1)
        own = squares[start + size] - squares[start]
        rows, columns = np.nonzero((own + squares[there + size] - squares[there] + 2 * (P - product)) % P == 0)
        found.append((start[rows, 0], columns + low))
    return tuple(map(np.concatenate, zip(*found)))


def match_end(left: np.ndarray, right: np.ndarray) -> int:
    """How many codes two arrays have in common from their start on, read in growing pieces."""
    done, step, most = 0, 64, min(len(left), len(right))
    while done < most:
        differ = left[done : min(done + step, most)] != right[done : min(done + step, most)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return most


def find_runs(codes: np.ndarray, longest: int, min_periods: int = 4, min_length: int = 6) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run in ``codes``, small non-negative numbers, by start and period.

    A run is as long as its period allows, ``min_length`` codes at least and
    ``min_periods`` periods at least (2 or more); none is longer than
    ``longest``. Any run with a period of the range that belongs to a block
    size holds a whole block that occurs again one period later. Those
    distances are then followed in both directions.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    again = np.full(n, n)  # distance to the next equal code
    same = codes[order[1:]] == codes[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    known_end, known_period = np.zeros(n, np.int64), np.ones(n, np.int64)
    found: dict[tuple[int, int], int] = {}
    size, low = 2, 1
    while low * min_periods <= longest and low < n:
        above = -(-(4 * size - 1) // (min_periods - 1))  # from this period on, blocks of twice the size fit
        high = min(above - 1, longest // min_periods)
        blocks = size * np.flatnonzero(again[: n - n % size].reshape(-1, size).max(1) <= high)
        if len(blocks):
            at, period = equal_distances(codes, blocks, size, low, high)
            new = (period % known_period[at] != 0) | (at + period + size > known_end[at])
            at, period = at[new], period[new]
            place = period * n + at
            order = np.argsort(place)
            at, period, place = at[order], period[order], place[order]
            k = 0
            while k < len(at):
                start, p = int(at[k]), int(period[k])
                after = match_end(codes[start:], codes[start + p :])
                if after < size:
                    k += 1
                    continue
                before = match_end(codes[:start][::-1], codes[: start + p][::-1])
                first, end = start - before, start + after + p
                if end - first >= max(min_length, min_periods * p) and (first, end) not in found:
                    found[first, end] = p
                    longer = np.flatnonzero(known_end[first:end] < end) + first
                    known_end[longer], known_period[longer] = end, p
                k = int(np.searchsorted(place, p * n + start + after))
        size, low = 2 * size, above
    return sorted((first, end - first, p) for (first, end), p in found.items())


def collapse_runs(docs: DataFrame, min_periods: int = 4, min_length: int = 6) -> DataFrame:
    """doc_id, n_words, runs and collapsed of every row of ``docs`` (doc_id, text).

    Words are separated by white space. runs has the start (a word number
    from 0), length and smallest period of each stretch of ``min_length``
    words or more that repeats the same words ``min_periods`` times or more,
    as long as it can be. collapsed has the text's words with one space
    between, without those that a run repeats after its first period. Null
    and empty texts have no words and an empty collapsed text. Repeated rows
    give a result each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, 500) for k in range(0, len(whole), 500)):
                texts = [text.split() for text in texts_of(batch.column(1))]
                counts = np.array([len(words) for words in texts])
                starts = np.concatenate([[0], np.cumsum(counts + 1)])
                hashes = [word_hashes(words) for words in texts]
                _, codes = np.unique(np.concatenate(hashes), return_inverse=True)
                # Each text ends with a code of its own, so no run crosses it.
                ends = np.arange(len(texts)) + len(codes)
                codes = np.insert(codes, np.cumsum(counts), ends)
                runs: list[list[dict]] = [[] for _ in texts]
                left = np.ones(len(codes), bool)
                for start, length, period in find_runs(codes, int(counts.max()), min_periods, min_length):
                    k = int(np.searchsorted(starts, start, "right")) - 1
                    runs[k].append({"start": start - int(starts[k]), "length": length, "period": period})
                    left[start + period : start + length] = False
                kept = [
                    b" ".join(words if left[a : a + len(words)].all() else [w for w, stays in zip(words, left[a:]) if stays])
                    for words, a in zip(texts, starts.tolist())
                ]
                columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(RUN_TYPE)), pa.array(kept, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "collapsed"])

    schema = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def run_digests(found: DataFrame) -> DataFrame:
    """Of ``collapse_runs``: each document's number of runs, its longest one, and digests of all runs and of what is left."""
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    return found.withColumn("top", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.col2")).alias("start"),
        F.col("top.length"),
        (-F.col("top.col3")).alias("period"),
        F.expr("1000 * top.length div -top.col3").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
