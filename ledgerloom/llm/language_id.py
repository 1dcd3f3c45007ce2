"""Name the language of texts with a bidirectional gated recurrent network over bytes, trained in numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import texts_of

UNDETERMINED = "und"
WINDOW = 64
ASCII_LETTER = re.compile(rb"[A-Za-z]")


def windows_of(text: bytes) -> np.ndarray:
    """All bytes of ``text`` as rows of WINDOW, the last one filled up with zeros."""
    padded = text + bytes(-len(text) % WINDOW)
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)


def has_letter(text: bytes) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode(errors="replace")))


class ByteTagger:
    """Two gated recurrent layers read a window of bytes, one from each end; each position gets language odds.

    ``inputs`` (direction, byte, 3 x hidden) holds each byte's part of the
    reset gate, update gate and candidate; ``loops`` the state's part;
    ``outputs`` and ``bias`` turn both states at a position into odds.
    """

    def __init__(self, n_labels: int, hidden: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        self.hidden = hidden
        self.weights = {
            "inputs": draw(0.3, 2, 256, 3 * hidden),
            "loops": draw(0.5 / np.sqrt(hidden), 2, hidden, 3 * hidden),
            "outputs": draw(0.3, 2, hidden, n_labels),
            "bias": np.zeros(n_labels, np.float32),
        }

    def forward(self, x: np.ndarray, steps: list | None = None) -> np.ndarray:
        """Label probabilities (position, row, label) of byte rows ``x``; ``steps`` collects what training needs."""
        w, size = self.weights, self.hidden
        width = x.shape[1]
        states = np.empty((2, width, len(x), size), np.float32)
        h = np.zeros((2, len(x), size), np.float32)
        columns = np.ascontiguousarray(x.T)
        for t in range(width):
            from_input = np.stack([w["inputs"][0].take(columns[t], 0), w["inputs"][1].take(columns[-1 - t], 0)])
            from_state = h @ w["loops"]
            gates = from_input[..., : 2 * size] + from_state[..., : 2 * size]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            reset, update = gates[..., :size], gates[..., size:]
            new = np.tanh(from_input[..., 2 * size :] + reset * from_state[..., 2 * size :])
            if steps is not None:
                steps.append((h, reset, update, new, from_state[..., 2 * size :]))
            h = h + update * (new - h)
            states[0, t], states[1, width - 1 - t] = h[0], h[1]
        odds = states[0] @ w["outputs"][0] + states[1] @ w["outputs"][1] + w["bias"]
        odds -= odds.max(-1, keepdims=True)
        np.exp(odds, out=odds)
        odds /= odds.sum(-1, keepdims=True)
        if steps is not None:
            steps.append(states)
        return odds

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions that hold a byte, by backpropagation through time."""
        w, size, width = self.weights, self.hidden, x.shape[1]
        steps: list = []
        error = self.forward(x, steps)
        states = steps.pop()
        error[:, np.arange(len(x)), y] -= 1
        filled = (x.T > 0).astype(np.float32)
        error *= (filled / max(1.0, filled.sum()))[..., None]
        out = {"bias": error.sum((0, 1))}
        out["outputs"] = np.stack([np.tensordot(s, error, ((0, 1), (0, 1))) for s in states])
        from_output = [error @ w["outputs"][d].T for d in (0, 1)]
        loops, to_input = np.zeros_like(w["loops"]), np.empty((2, width, len(x), 3 * size), np.float32)
        after = np.zeros((2, len(x), size), np.float32)
        for t in reversed(range(width)):
            h, reset, update, new, looped = steps[t]
            after = after + np.stack([from_output[0][t], from_output[1][width - 1 - t]])
            d_new = after * update * (1 - new * new)
            d_update = after * (new - h) * update * (1 - update)
            d_reset = d_new * looped * reset * (1 - reset)
            to_state = np.concatenate([d_reset, d_update, d_new * reset], -1)
            to_input[0, t] = np.concatenate([d_reset[0], d_update[0], d_new[0]], -1)
            to_input[1, width - 1 - t] = np.concatenate([d_reset[1], d_update[1], d_new[1]], -1)
            loops += h.transpose(0, 2, 1) @ to_state
            after = after * (1 - update) + to_state @ w["loops"].transpose(0, 2, 1)
        order = np.argsort(x.T.ravel(), kind="stable")
        seen, first = np.unique(x.T.ravel()[order], return_index=True)
        out["inputs"], out["loops"] = np.zeros_like(w["inputs"]), loops
        for d in (0, 1):
            out["inputs"][d, seen] = np.add.reduceat(to_input[d].reshape(-1, 3 * size)[order], first)
        return out

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int, batch: int = 256, rate: float = 0.02, seed: int = 7) -> None:
        """Adam over batches that hold each label equally often."""
        rng = np.random.default_rng(seed)
        groups = [np.flatnonzero(y == label) for label in np.unique(y)]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = np.concatenate([rng.choice(g, max(1, batch // len(groups))) for g in groups])
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, g in self.gradients(x[rows], y[rows]).items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                scale = np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8
                self.weights[name] -= (pace * mean[name] / (1 - 0.9**step) / scale).astype(np.float32)


def pooled_probabilities(tagger: ByteTagger, texts: list[bytes], rows: int = 2048) -> np.ndarray:
    """For each text, the mean over all its positions of their label probabilities; zeros for an empty text."""
    labels = len(tagger.weights["bias"])
    total = np.zeros((len(texts), labels))
    blocks = [windows_of(text) for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(b) for b in blocks])
    for start in range(0, len(owner), rows):
        # Only this block's windows are copied together, however long the texts are.
        mine = owner[start : start + rows]
        first = np.searchsorted(owner, np.arange(mine[0], mine[-1] + 1))
        cuts = [
            blocks[k][max(0, start - at) : start + rows - at] for k, at in zip(range(mine[0], mine[-1] + 1), first)
        ]
        x = np.concatenate(cuts)
        odds = tagger.forward(x)
        odds *= (x.T > 0)[..., None]
        np.add.at(total, mine, odds.sum(0))
    return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def training_windows(docs: DataFrame, max_labelled: int, per_text: int) -> tuple[np.ndarray, list[str]]:
    """Byte windows spread over at most ``max_labelled`` labelled texts, and the language of each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, langs = [], []
            for key, text, lang in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), batch.column(2).to_pylist()):
                rng = np.random.default_rng(crc32(str(key).encode()))
                for at in rng.integers(0, max(1, len(text) - WINDOW + 1), per_text).tolist():
                    found.append(text[at : at + WINDOW].ljust(WINDOW, b"\0"))
                    langs.append(lang)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(langs, pa.string())], names=["bytes", "lang"])

    labelled = docs.where("text is not null and lang is not null").select("doc_id", "lang")
    chosen = F.broadcast(labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "lang").limit(max_labelled).select("doc_id").distinct())
    sample = docs.where("text is not null and lang is not null").join(chosen, "doc_id", "left_semi").select("doc_id", "text", "lang")
    rows = sample.mapInArrow(cut, "bytes binary, lang string").toPandas().sort_values(["lang", "bytes"])
    return np.frombuffer(b"".join(rows["bytes"]), np.uint8).reshape(-1, WINDOW), list(rows["lang"])


def identify_languages(
    docs: DataFrame,
    labelled: DataFrame,
    max_labelled: int = 4_000,
    per_text: int = 8,
    hidden: int = 8,
    steps: int = 300,
) -> DataFrame:
    """lang_pred and score for every row of ``docs`` (doc_id, text), from its whole text.

    The network learns from at most ``max_labelled`` rows of ``labelled``
    (doc_id, text, lang), ``per_text`` windows each. It labels every byte
    position; a text's probabilities are the means over its positions, and
    score is the largest. A text that is null or has no letter is ``und``
    with score 0, as is every text when there is nothing to learn from.
    """
    typed = lambda df, *more: df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *more)
    x, langs = training_windows(typed(labelled, F.col("lang").cast("string")), max_labelled, per_text)
    names = sorted(set(langs))
    tagger = ByteTagger(max(1, len(names)), hidden)
    if len(names) > 1:
        tagger.fit(x, np.searchsorted(names, langs), steps)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, 500) for k in range(0, len(whole), 500)):
                texts = [text if names and has_letter(text) else b"" for text in texts_of(batch.column(1))]
                odds = pooled_probabilities(tagger, texts)
                best = odds.argmax(1)
                pred = [names[k] if text else UNDETERMINED for k, text in zip(best, texts)]
                score = np.clip(odds[np.arange(len(best)), best], 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(pred, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"]
                )

    return typed(docs).mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every stored document, learnt from three quarters of them; held_out marks the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
