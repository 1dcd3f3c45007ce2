"""Count the tokens of whole documents and attribute them to the lines they come from."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the rank files' tokenizers split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNTS_SCHEMA = "doc_id long, n_tokens long, n_shared_tokens long, section_tokens array<long>"


@lru_cache(maxsize=1)
def rank_tokenizer(path: str):
    """The byte-level tokenizer of a rank file, and how many bytes each of its tokens stands for."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def line_starts(text: bytes) -> np.ndarray:
    """Where each line starts; a line holds the newline that ends it."""
    starts = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate([[0], starts[starts < len(text)]]).astype(np.int64)


def attribute_tokens(ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, int]:
    """Tokens for each section, and how many tokens lie in several sections.

    ``ends`` are the tokens' end offsets, ``starts`` the sections' starts,
    both sorted and without gaps. A token belongs to the section that holds
    most of it, the earliest of them if several hold as much.
    """
    begins = np.concatenate([[0], ends[:-1]])
    owner = np.searchsorted(starts, begins, side="right") - 1
    last = np.searchsorted(starts, ends, side="left") - 1
    shared = np.flatnonzero(last > owner)
    bounds = np.append(starts, ends[-1] if len(ends) else 0)
    for k in shared:  # few: only tokens that hold a section's edge
        inside = np.arange(owner[k], last[k] + 1)
        held = np.minimum(bounds[inside + 1], ends[k]) - np.maximum(bounds[inside], begins[k])
        owner[k] += held.argmax()
    return np.bincount(owner, minlength=len(starts)), len(shared)


def count_tokens(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every whole text of ``docs`` (doc_id, text), in all and by line.

    A text is encoded once, as a whole; token offsets then place each token
    in a line. A token over a line's edge goes to the line that holds most
    of its bytes, to the earlier one in a tie, so section_tokens always add
    up to n_tokens. n_shared_tokens counts such tokens. A null or empty text
    has no tokens and no sections. ``ranks_path`` is a tiktoken rank file,
    byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names by default.
    """
    path = ranks_path

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = rank_tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        for whole in batches:
            for batch in (whole.slice(k, 500) for k in range(0, len(whole), 500)):
                totals, shared, sections = [], [], []
                for text in batch.column(1).to_pylist():
                    ids = encoding.encode_to_numpy(text) if text else ()
                    counts, crossing = attribute_tokens(np.cumsum(lengths[ids]), line_starts(text.encode())) if text else ((), 0)
                    totals.append(len(ids))
                    shared.append(crossing)
                    sections.append(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(totals, pa.int64()), pa.array(shared, pa.int64()), pa.array(sections, pa.list_(pa.int64()))],
                    names=["doc_id", "n_tokens", "n_shared_tokens", "section_tokens"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, COUNTS_SCHEMA)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every stored document and each of its lines."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
