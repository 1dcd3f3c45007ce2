"""Score texts with word counts and a log-bilinear model trained in numpy by noise-contrastive estimation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import texts_of, word_hashes
from ledgerloom.session import saved

#: Stands for the end of a text among the word hashes.
END = np.array([0x2D5E_A1C0_77F3_9B41], np.uint64)
SMOOTHING = 0.1


def text_tokens(text: bytes) -> np.ndarray:
    """Hashes of the lower-case words of a text, then its end."""
    return np.concatenate([word_hashes(text.lower().split()), END])


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in ``docs`` (doc_id, text); summed in each task first, then by word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, 2000) for k in range(0, len(whole), 2000)):
                word, n = np.unique(np.concatenate([text_tokens(t) for t in texts_of(batch.column(1))]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Frequent:
    """The counts of frequent words, and classes for the commonest; class 0 is every other word."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, n_classes: int):
        common = np.lexsort((words, -counts))[: n_classes - 1]
        classes = np.zeros(len(words), np.int64)
        classes[common] = np.arange(1, len(common) + 1)
        order = np.argsort(words)
        self.words, self.counts, self.classes = words[order], counts[order], classes[order]
        self.n_classes = len(common) + 1
        self.class_counts = np.concatenate([[0], counts[common]]).astype(np.float64)

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and class of each token; count -1 for a word that isn't frequent."""
        if not len(self.words):
            return np.full(len(tokens), -1), np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        known = self.words[at] == tokens
        return np.where(known, self.counts[at], -1), np.where(known, self.classes[at], 0)


def previous(classes: np.ndarray) -> np.ndarray:
    """The class before each; a text's first word follows an end."""
    return np.concatenate([classes[-1:], classes[:-1]])


def count_pairs(docs: DataFrame, frequent: Frequent) -> np.ndarray:
    """How often each class follows each other one in ``docs``, as a matrix of bounded size."""
    size = frequent.n_classes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for text in texts_of(batch.column(1)):
                classes = frequent.look_up(text_tokens(text))[1]
                np.add.at(total, previous(classes) * size + classes, 1)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], names=["pair", "n"])

    rows = docs.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(size * size)
    total[rows["pair"].to_numpy(np.int64)] = rows["n"]
    return total.reshape(size, size)


def fit_log_bilinear(pairs: np.ndarray, width: int = 32, noise: float = 20.0, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Normalised log10 probabilities of each class (column) after each class (row).

    A context's vector, mapped by a matrix, is multiplied with the next
    word's vector. Noise-contrastive estimation tells observed pairs from
    ``noise`` times as many with a word drawn by frequency; its expectation
    over all pairs is a few matrix products, so nothing is sampled.
    """
    size = len(pairs)
    rng = np.random.default_rng(5)
    unigram = (pairs.sum(0) + SMOOTHING) / (pairs.sum() + SMOOTHING * size)
    weights = [rng.normal(0, 0.1, (size, width)), np.eye(width), rng.normal(0, 0.1, (size, width)), np.log(unigram)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    context = pairs.sum(1, keepdims=True)
    # Rare contexts count more than their share, or only the commonest would be learnt.
    scale = 1 / np.sqrt(context * max(1.0, context.sum()) + 1)
    real, false = pairs * scale, noise * context * unigram * scale
    for step in range(1, steps + 1):
        vectors, mapping, words, bias = weights
        mapped = vectors @ mapping
        odds = mapped @ words.T + bias - np.log(noise * unigram)
        sure = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        error = sure * false - (1 - sure) * real
        back = error @ words
        gradients = [back @ mapping.T, vectors.T @ back, error.T @ mapped, error.sum(0)]
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in enumerate(gradients):
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            weights[k] = weights[k] - pace * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-10)
    vectors, mapping, words, bias = weights
    odds = vectors @ mapping @ words.T + bias
    odds -= odds.max(1, keepdims=True)
    return (odds - np.log(np.exp(odds).sum(1, keepdims=True))) / np.log(10)


def score_texts(docs: DataFrame, training: DataFrame, n_classes: int = 512, frequent_share: int = 2_000_000) -> DataFrame:
    """log10 probabilities of every whole text of ``docs``, learnt from all of ``training`` (both doc_id, text).

    Tokens are lower-case words and one end for each text; a null text is
    its end alone. base_score has smoothed word frequencies. score has the
    log-bilinear model over the ``n_classes`` commonest words and one class
    for all others, times a word's smoothed frequency within that class, so
    that probabilities add up to 1 over known words and one unknown word.
    Also returned: n_tokens, n_known (tokens seen in training) and
    train_tokens. Repeated rows are scored each.

    Words with over 1 / ``frequent_share`` of all training tokens, of which
    there can be no more than ``frequent_share``, are looked up in each task.
    Only the rarer ones are joined by word, so no word is a hot key.
    """
    typed = lambda df: df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs, training = typed(docs), typed(training)
    counts = saved(count_words(training), "word-counts")
    n_train, n_words = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("n")).first())
    rows = counts.where(F.col("n") * frequent_share > n_train).toPandas()
    frequent = Frequent(rows["word"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64), n_classes)
    after = fit_log_bilinear(count_pairs(training, frequent))
    n_other = n_train - frequent.class_counts.sum()
    other_total = np.log10(n_other + SMOOTHING * (n_words - frequent.n_classes + 2))
    all_total = np.log10(n_train + SMOOTHING * (n_words + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for whole in batches:
            for batch in (whole.slice(k, 1000) for k in range(0, len(whole), 1000)):
                parts, rare = [], []
                for text in texts_of(batch.column(1)):
                    tokens = text_tokens(text)
                    n, classes = frequent.look_up(tokens)
                    logs = np.log10(np.maximum(n, 0) + SMOOTHING) * (n >= 0)
                    other = classes == 0
                    model = after[previous(classes), classes].sum() + logs[other].sum() - other.sum() * other_total
                    parts.append((len(tokens), (n >= 0).sum(), logs.sum() - len(tokens) * all_total, model))
                    rare.append(tokens[n < 0].view(np.int64))
                n_tokens, n_known, base, model = zip(*parts)
                columns = [np.arange(row, row + len(batch)), n_tokens, n_known, base, model]
                row += len(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *map(pa.array, columns), pa.array(rare, pa.list_(pa.int64()))],
                    names=["doc_id", "row", "n_tokens", "n_known", "base_score", "score", "rare"],
                )

    schema = "doc_id long, row long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    partial = saved(docs.mapInArrow(run, schema), "partial-scores")
    log = F.log10(F.coalesce(F.col("n"), F.lit(0)) + SMOOTHING)
    joined = (
        partial.select("row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .select(
            F.lit(None).cast("long").alias("doc_id"),
            "row",
            F.lit(0).cast("long").alias("n_tokens"),
            F.col("n").isNotNull().cast("long").alias("n_known"),
            log.alias("base_score"),
            log.alias("score"),
        )
    )
    summed = partial.drop("rare").unionByName(joined).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    )
    return summed.select(
        "doc_id", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of every stored document, learnt from nine tenths of them; held_out marks the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
