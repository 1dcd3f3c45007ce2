"""Render conversations as marked text, encode them once, and mask what a model should learn.

A turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>``. In roles and
texts a backslash goes between ``<`` and ``|``, so no text can open or close
a turn, and taking it out again gives back the exact text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)

FORMAT_SCHEMA = "conv_id long, formatted string, input_ids array<int>, loss_mask array<byte>, loss_spans array<long>"
DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_tokens long, n_loss_tokens long"
)


def escape(text: str) -> str:
    """``text`` without any ``<|``: one backslash more after each ``<`` that backslashes and ``|`` follow."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The marked text of (role, text) turns, and the span of each assistant text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that ``render`` was given."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def token_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """1 for each token that shares a character with one of the sorted, disjoint spans.

    Each token looks up, by binary search, the last span that starts before
    the token ends.
    """
    if not len(offsets) or not spans:
        return np.zeros(len(offsets), np.int8)
    starts, ends = np.array(spans).T
    last = np.searchsorted(starts, offsets[:, 1], side="left") - 1
    return ((last >= 0) & (ends[last] > offsets[:, 0])).astype(np.int8)


def masked_spans(offsets: np.ndarray, mask: np.ndarray) -> list[int]:
    """Start and end of each unbroken stretch of text under the mask, flattened."""
    out: list[int] = []
    for start, end in offsets[mask > 0].tolist():
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += start, end
    return out


@lru_cache(maxsize=2)
def chat_tokenizer(path: str):
    """The tokenizer at ``path`` with the turn marks as tokens of their own, which text never merges with."""
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in (START, SEPARATOR, END)])
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """One row per conversation: its marked text, token ids, loss mask and the text spans under the mask.

    ``turns`` has conv_id, turn, role and text. Turns are in order of turn,
    those without a number first, ties by role and text. A null role or text
    counts as empty; repeated rows are turns of their own; rows without a
    conv_id form one conversation. ``tokenizer_path`` is a byte-level
    tokenizer file, byte_bpe_50k.json in the folder that TOKENIZER_DIR names
    by default. A conversation is encoded as a whole, so it has to fit in a
    task's memory.
    """
    path = tokenizer_path

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        for whole in batches:
            for batch in (whole.slice(k, 256) for k in range(0, len(whole), 256)):
                rendered = [
                    render([(t["role"] or "", t["text"] or "") for t in conversation])
                    for conversation in batch.column(1).to_pylist()
                ]
                encoded = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                ids, masks, loss = [], [], []
                for (_, spans), e in zip(rendered, encoded):
                    offsets = np.array(e.offsets, np.int64).reshape(-1, 2)
                    mask = token_mask(offsets, spans)
                    ids.append(e.ids)
                    masks.append(mask)
                    loss.append(masked_spans(offsets, mask))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array([text for text, _ in rendered], pa.string()),
                        pa.array(ids, pa.list_(pa.int32())),
                        pa.array(masks, pa.list_(pa.int8())),
                        pa.array(loss, pa.list_(pa.int64())),
                    ],
                    names=["conv_id", "formatted", "input_ids", "loss_mask", "loss_spans"],
                )

    one_turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    gathered = turns.select(F.col("conv_id").cast("long").alias("conv_id"), one_turn.alias("t")).groupBy("conv_id")
    return gathered.agg(F.sort_array(F.collect_list("t")).alias("turns")).mapInArrow(run, FORMAT_SCHEMA)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest their turns and the text under the loss mask.

    Lets two exports be compared without their texts. turns_sha256 is of
    role, newline, text, newline for every turn; loss_sha256 is of all text
    under the mask, without the escapes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text, cuts = row["formatted"], row["loss_spans"]
                turns = read_turns(text)
                loss = "".join(unescape(text[a:b]) for a, b in zip(cuts[::2], cuts[1::2]))
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                digests = [sha256(x.encode()).hexdigest() for x in (said, loss)]
                mask = row["loss_mask"]
                rows.append(
                    (row["conv_id"], len(turns), digests[0], len(loss), digests[1], len(text), len(mask), sum(mask))
                )
            names = [f.split()[0] for f in DIGEST_SCHEMA.split(", ")]
            types = [pa.string() if "sha256" in name else pa.int64() for name in names]
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return formatted.mapInArrow(run, DIGEST_SCHEMA)
