"""Group words that are one edit apart, by sorting the rotations of each word."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import saved


LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Marks where a word ends within its rotations; no word holds it.
MARK = "$"
UPPER_TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def count_words(docs: DataFrame, min_chars: int = 6) -> DataFrame:
    """How often each run of letters with ``min_chars`` or more occurs in ``docs`` (text), A to Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, 2000) for k in range(0, len(whole), 2000)):
                found: Counter[str] = Counter()
                for text in batch.column(0).to_pylist():
                    found.update(LETTERS.findall((text or "").translate(UPPER_TO_LOWER)))
                kept = {word: n for word, n in found.items() if len(word) >= min_chars}
                yield pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n) with a near word: n_near, and the best near word by n, then by name.

    Words are near when one character replaced, inserted or deleted makes one
    of the other. Every rotation of a word and its end mark is sorted. Where
    the rotation ends with the edited character, all before it is the same in
    both words if one character is replaced; if it is missing from the
    shorter word, that is a whole rotation of the shorter word. So near words
    lie in one range of equal prefixes, which has one word at most for each
    letter of the alphabet and one more, however many words there are.
    """
    size = F.length("word")
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    before, after = F.expr("substring(word, 1, at)"), F.expr("substring(word, at + 1)")
    rest = F.expr("substring(word, at + 2)")
    rotations = turned.select(
        "word",
        "n",
        F.explode(
            F.when(F.col("at") == size, F.array(F.struct(F.concat(after, F.lit(MARK), before).alias("prefix"), F.lit("").alias("last")))).otherwise(
                F.array(
                    F.struct(F.concat(after, F.lit(MARK), before).alias("prefix"), F.lit("").alias("last")),
                    F.struct(F.concat(rest, F.lit(MARK), before).alias("prefix"), F.expr("substring(word, at + 1, 1)").alias("last")),
                )
            )
        ).alias("rotation"),
    ).select("word", "n", "rotation.*")

    alike = Window.partitionBy("prefix")
    ranked = alike.orderBy(F.desc("n"), "word")
    # A letter that doubles the one before it can be left out at either place; only the first of them counts.
    fresh = (F.col("last") != "") & (F.col("last") != F.expr("right(prefix, 1)"))
    scanned = (
        rotations.withColumn("place", F.row_number().over(ranked))
        .withColumn("members", F.count("*").over(alike))
        .where("members > 1")
        .withColumn("cut", F.count(F.when(F.col("last") != "", 1)).over(alike))
        .withColumn("longer", F.count(F.when(fresh, 1)).over(alike))
        .withColumn("first", F.max(F.when(F.col("place") == 1, F.struct("n", "word"))).over(alike))
        .withColumn("second", F.max(F.when(F.col("place") == 2, F.struct("n", "word"))).over(alike))
    )
    shorter = (F.col("members") > F.col("cut")) & fresh
    number = F.when(F.col("last") == "", F.col("longer")).otherwise(F.col("cut") - 1 + shorter.cast("long"))
    best = F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("first"))
    near = scanned.select("word", number.alias("n_near"), (-best["n"]).alias("less"), best["word"].alias("near"))
    found = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    return found.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root: where following ``forms`` (word, form) from each word ends.

    Each round doubles the steps taken, so a chain of length n needs log2(n)
    rounds. A form is several times as common as its word, which bounds the
    chains and rules out circles.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = saved(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "forms")
        roots = joined.drop("further")
        if joined.where("further is not null").isEmpty():
            return roots


def group_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of ``docs`` (text) with the commoner spelling that each is a variant of.

    Words are runs of letters with ``min_chars`` or more that occur
    ``min_count`` times or more. form is a word's commonest near word, see
    ``near_words``, where that is ``ratio`` times as common or more, else
    null; form_n is how often it occurs. root is where following the forms
    ends, the word itself if it has none. n_near is the number of near
    words. Null and empty texts hold no words; repeated rows count each;
    other columns are ignored.
    """
    words = saved(count_words(docs, min_chars).where(F.col("n") >= min_count), "words")
    near = saved(near_words(words), "near-words")
    common = F.col("near_n") >= ratio * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, F.col("near")).alias("form"),
        F.when(common, F.col("near_n")).alias("form_n"),
    )
    judged = saved(judged, "judged-words")
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
