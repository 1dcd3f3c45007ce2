"""Keep or reject documents with fixed limits and boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import GOLDEN, texts_of, window_hashes

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
CONTINUATION = bytes(range(0x80, 0xC0))
EDGE_MARKS = ".,;:!?\"'()"
#: Lengths of the word beginnings that are learnt beside whole words, which end in WORD_END.
BEGINNINGS = range(5, 9)
WORD_END = "$"
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"

STATISTICS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_distinct_words long, n_upper long, n_digits long, n_flagged_words long"
)
#: What the trees see, and whether a larger value may only lower (-1) the score or move it freely (0).
FEATURES = {
    "log_words": 0,
    "mean_word_chars": 0,
    "symbol_share": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "distinct_word_share": 0,
    "upper_share": -1,
    "digit_share": 0,
    "words_per_line": 0,
    "flagged_words": -1,
    "flagged_share": -1,
}


class FlaggedWords:
    """Tells whether a word is one of some whole words (ending in WORD_END) or has one of some beginnings."""

    def __init__(self, marks: list[str] = []):
        self.marks = frozenset(marks)
        self.heads = frozenset(mark.removesuffix(WORD_END)[: BEGINNINGS[0]] for mark in marks)

    def __contains__(self, word: str) -> bool:
        if word[: BEGINNINGS[0]] not in self.heads:
            return False
        return word + WORD_END in self.marks or any(word[:k] in self.marks for k in BEGINNINGS if k <= len(word))

    def count(self, words: set[bytes]) -> int:
        """How many of some words are flagged; case and marks around a word don't count."""
        if not self.marks:
            return 0
        bare = [word.strip(EDGE_MARKS) for word in b" ".join(words).decode(errors="replace").lower().split(" ")]
        return sum(word in self for word in bare if word[: BEGINNINGS[0]] in self.heads)


def repeated_window_words(words: list[bytes], size: int = 8) -> int:
    """How many words lie in a ``size``-word window that occurs twice or more, first occurrence included."""
    if len(words) < size + 1:
        return 0
    seen: dict[bytes, int] = {}
    codes = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    hashed = np.sort(window_hashes(codes.astype(np.uint64) * GOLDEN, size))
    if not (hashed[1:] == hashed[:-1]).any():
        return 0
    windows, covered = np.lib.stride_tricks.sliding_window_view(codes, size), 1
    ranks = codes
    while covered < size:  # exact: rank windows of twice the length from pairs of ranks
        step = min(covered, size - covered)
        pairs = ranks[: len(ranks) - step] * (ranks.max() + 1) + ranks[step:]
        ranks, covered = np.unique(pairs, return_inverse=True)[1], covered + step
    often = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, often, 1)
    np.add.at(edges, often + size, -1)
    assert len(windows) == len(ranks)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def text_statistics(text: bytes, flagged: FlaggedWords) -> tuple[int, ...]:
    """The statistics of one UTF-8 text, in the order of STATISTICS_SCHEMA after doc_id."""
    words = text.split()
    solid = text.translate(None, SPACES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    distinct = set(words)
    return (
        len(words),
        len(solid.translate(None, CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        len(distinct),
        len(solid) - len(solid.translate(None, UPPER)),
        len(solid) - len(solid.translate(None, DIGITS)),
        flagged.count(distinct),
    )


def statistics_table(texts: list[bytes], flagged: FlaggedWords) -> dict[str, np.ndarray]:
    """The statistics of texts, one array per column of STATISTICS_SCHEMA after doc_id."""
    names = [f.split()[0] for f in STATISTICS_SCHEMA.split(", ")][1:]
    rows = [text_statistics(text, flagged) for text in texts]
    return dict(zip(names, np.array(rows, np.int64).reshape(-1, len(names)).T))


def document_statistics(
    docs: DataFrame, flagged: FlaggedWords = FlaggedWords(), more: Callable | None = None, more_schema: str = ""
) -> DataFrame:
    """Statistics of every whole text, one row per row of ``docs`` (doc_id, text).

    A null or empty text has zeros. Repeated rows each get their own row.
    ``more`` turns a batch's statistics, numpy arrays by name, into further
    columns by name, whose types ``more_schema`` declares. One Python worker
    per task thus does both.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, 1000) for k in range(0, len(whole), 1000)):
                table = statistics_table(texts_of(batch.column(1)), flagged)
                if more:
                    table |= more(table)
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, table.values())], names=["doc_id", *table])

    schema = ", ".join(filter(None, (STATISTICS_SCHEMA, more_schema)))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def feature_matrix(table) -> np.ndarray:
    """FEATURES of rows given as a mapping of statistic names to numpy arrays."""
    words = np.maximum(table["n_words"], 1)
    chars = np.maximum(table["word_chars"], 1)
    lines = np.maximum(table["n_lines"], 1)
    return np.column_stack(
        [
            np.log1p(table["n_words"]),
            table["word_chars"] / words,
            table["n_symbols"] / chars,
            table["n_dup_lines"] / lines,
            table["n_repeat_words"] / words,
            table["n_distinct_words"] / words,
            table["n_upper"] / chars,
            table["n_digits"] / chars,
            table["n_words"] / lines,
            table["n_flagged_words"],
            table["n_flagged_words"] / np.maximum(table["n_distinct_words"], 1),
        ]
    ).astype(np.float64)


@dataclass(frozen=True)
class Trees:
    """Boosted trees of one depth, as arrays: node k has children 2k+1 and 2k+2.

    ``feature`` and ``threshold`` hold a row per tree and a column per inner
    node, ``leaf`` a column per leaf. Without trees every score is ``base``.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row, all trees walked at once level by level."""
        total = np.full(len(x), self.base)
        if len(self.feature):
            inner = self.feature.shape[1]
            trees = np.arange(len(self.feature))
            rows = np.arange(len(x))[:, None]
            node = np.zeros((len(x), len(trees)), np.int64)
            while node[0, 0] < inner if len(x) else False:
                node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
            total += self.leaf[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    monotone: list[int],
    n_trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    min_weight: float = 2.0,
) -> Trees:
    """Gradient-boosted trees for 0/1 labels by histograms, with logistic loss.

    ``monotone`` has -1, 0 or 1 per feature: a split on a constrained feature
    is taken only when its sides are in that order, and both sides then stay
    on their side of the midpoint all the way down.
    """
    inner, leaves = 2**depth - 1, 2**depth
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.999
    base = float(np.log(share / (1 - share)))
    if len(y) == 0 or y.min() == y.max():
        return Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])
    raw = np.full(len(y), base)
    features, thresholds, values = [], [], []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-raw))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        bounds = {0: (-np.inf, np.inf)}
        for k in range(inner):
            low, high = bounds[k]
            rows = np.flatnonzero(node == k)
            best = (1e-6, None)
            g, h = gradient[rows], weight[rows]
            value = lambda a, b: np.clip(a / (b + 1.0), low, high)
            gain_of = lambda a, b, v: a * v - 0.5 * (b + 1.0) * v * v
            whole = gain_of(g.sum(), h.sum(), value(g.sum(), h.sum()))
            for f, c in enumerate(cuts):
                if not len(c) or len(rows) < 2:
                    continue
                left_g = np.cumsum(np.bincount(binned[rows, f], g, len(c) + 1))[:-1]
                left_h = np.cumsum(np.bincount(binned[rows, f], h, len(c) + 1))[:-1]
                right_g, right_h = g.sum() - left_g, h.sum() - left_h
                a, b = value(left_g, left_h), value(right_g, right_h)
                gain = gain_of(left_g, left_h, a) + gain_of(right_g, right_h, b) - whole
                gain[(left_h < min_weight) | (right_h < min_weight) | (monotone[f] * (b - a) < 0)] = -1
                at = int(gain.argmax())
                if gain[at] > best[0]:
                    best = (gain[at], (f, at, float(a[at]), float(b[at])))
            bounds[2 * k + 1] = bounds[2 * k + 2] = (low, high)
            right = np.zeros(len(rows), bool)
            if best[1]:
                f, at, a, b = best[1]
                feature[k], threshold[k] = f, cuts[f][at]
                right = binned[rows, f] > at
                if monotone[f]:
                    middle = (a + b) / 2
                    below, above = (low, middle), (middle, high)
                    bounds[2 * k + 1], bounds[2 * k + 2] = (below, above) if monotone[f] > 0 else (above, below)
            node[rows] = 2 * k + 1 + right
        at = node - inner
        low, high = np.array([bounds[inner + k] for k in range(leaves)]).T
        leaf = rate * np.clip(np.bincount(at, gradient, leaves) / (np.bincount(at, weight, leaves) + 1.0), low, high)
        raw += leaf[at]
        features.append(feature)
        thresholds.append(threshold)
        values.append(leaf)
    return Trees(base, np.array(features), np.array(thresholds), np.array(values))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_labelled: int) -> DataFrame:
    """Texts of at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    ``keep`` is 1 for a document of good quality that is not toxic.
    """
    chosen = (
        labels.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("quality").cast("int").alias("quality"),
            F.coalesce(F.col("toxic").cast("int"), F.lit(0)).alias("toxic"),
        )
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "toxic")
        .limit(max_labelled)
        .withColumn("keep", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int"))
    )
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.join(F.broadcast(chosen), "doc_id")  # bounded by max_labelled rows


def flagged_words(sample: DataFrame, min_share: float = 0.01, min_lift: float = 10.0) -> FlaggedWords:
    """Words and word beginnings that toxic texts of the sample hold ``min_lift`` times as often as the others.

    ``min_share`` of the toxic texts, five at least, must hold one. That is
    low enough for a language with few of the toxic texts, and beginnings
    unite the forms of an inflected word.
    """
    totals = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, others = totals[0] or 0, totals[1] or 0
    if not toxic or not others:
        return FlaggedWords()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    whole = F.transform(words, lambda word: F.concat(word, F.lit(WORD_END)))
    starts = [F.transform(F.filter(words, lambda w: F.length(w) >= k), lambda w: F.substring(w, 1, k)) for k in BEGINNINGS]
    marks = F.explode(F.array_distinct(F.concat(whole, *starts))).alias("mark")
    often = sample.where("toxic = 1").select(marks).groupBy("mark").agg(F.count("*").alias("bad"))
    often = often.where(F.col("bad") >= max(5, min_share * toxic))
    # At most the words of the bounded sample, so the other texts' words are looked up where they are read.
    clean = sample.where("toxic = 0").select(marks).join(F.broadcast(often.select("mark")), "mark")
    counted = often.join(clean.groupBy("mark").agg(F.count("*").alias("good")), "mark", "left")
    found = counted.where(F.col("bad") / toxic >= min_lift * F.coalesce("good", F.lit(0)) / others)
    return FlaggedWords([row.mark for row in found.select("mark").collect()])


def fit_verdict(docs: DataFrame, labels: DataFrame, max_labelled: int, min_score: float) -> tuple[FlaggedWords, Callable]:
    """The flagged words and a function from a batch's statistics to base_failed, score and kept."""
    sample = labelled_sample(docs, labels, max_labelled)
    flagged = flagged_words(sample)
    marks = sample.select("doc_id", "keep").distinct()
    rows = document_statistics(sample, flagged).join(marks, "doc_id").toPandas()
    trees = fit_trees(
        feature_matrix({c: rows[c].to_numpy() for c in rows}), rows["keep"].to_numpy(np.float64), [*FEATURES.values()]
    )

    def verdict(table: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        failed = (table["n_words"] < 20) | (100 * table["n_repeat_words"] > 30 * table["n_words"])
        score = trees.score(feature_matrix(table))
        return {"base_failed": failed, "score": score, "kept": ~failed & (score >= min_score)}

    return flagged, verdict


def judge_quality(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, min_score: float = 0.5
) -> DataFrame:
    """Document statistics with base_failed, score and kept for every row of ``docs``.

    A document fails the fixed limits with fewer than 20 words, or with over
    30 % of its words in repeated 8-word windows. The others are kept when
    boosted trees, fitted on at most ``max_labelled`` labelled documents,
    give them a score of ``min_score`` or more. Without usable labels only
    the fixed limits decide. A null text counts as empty and fails.
    """
    flagged, verdict = fit_verdict(docs, labels, max_labelled, min_score)
    return document_statistics(docs, flagged, verdict, "base_failed boolean, score double, kept boolean")


def good_documents(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, min_score: float = 0.5
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``judge_quality`` keeps.

    Each row is judged where it is read, so no text is shuffled, and rows
    that share a doc_id or have none are judged one by one.
    """
    flagged, verdict = fit_verdict(docs, labels, max_labelled, min_score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, 1000) for k in range(0, len(whole), 1000)):
                table = statistics_table(texts_of(batch.column("text")), flagged)
                yield batch.filter(pa.array(verdict(table)["kept"]))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict and statistics of every stored document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = judge_quality(docs, labels)
    return judged.select(*first, *[c for c in judged.columns if c not in first])
