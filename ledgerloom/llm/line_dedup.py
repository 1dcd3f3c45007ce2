"""Remove lines and passages that repeat earlier ones of the corpus, as they are or a few edits apart."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from ledgerloom.llm.common import GOLDEN, MIX, SHIFT, window_hashes
from ledgerloom.llm.link_classes import bitmap, link_classes, shared_keys, verified
from ledgerloom.session import saved

TOP = np.uint64(63)
MOST_SEEN = 500_000
UNGOLDEN = np.uint64(pow(int(GOLDEN), -1, 1 << 64))
NUMBERS = re.compile(r"[0-9]+")


def mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> SHIFT)) * MIX


class Prints:
    """Hashes of any runs of a sequence of hashes, free of their place: sums of hashes times powers of one number."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes) + 1
        powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, GOLDEN)]))
        self.back = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, UNGOLDEN)]))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1], dtype=np.uint64)])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.back[start])


def sentence_ends(letters: np.ndarray, place: np.ndarray, lines: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Which of ``letters``, numbers of those before a gap, end a sentence or a paragraph.

    ``letters`` are all but white space, with their ``place`` in the text;
    ``lines`` counts the line ends up to each place. A single line end before
    a small letter is a mere wrap.
    """
    after = letters[np.minimum(gaps + 1, len(letters) - 1)]
    small = ((after >= ord("a")) & (after <= ord("z"))) | ((after >= ord("ß")) & (after <= ord("ÿ")) & (after != ord("÷")))
    broken = lines[np.append(place, len(lines))[gaps + 1] - 1] - lines[place[gaps]]
    stop = np.isin(letters[gaps], [ord(c) for c in ".!?"])
    full = np.flatnonzero(np.isin(letters, [ord(c) for c in "。！？"])) if letters.max() > 0x3000 else gaps[:0]
    return np.concatenate([gaps[stop | (broken > 1) | ((broken == 1) & ~small)], full])


def passages(texts: list[str], min_chars: int) -> np.ndarray:
    """Rows of text number, print, start and stop of the shortest runs of neighbouring sentences with ``min_chars`` or more.

    There is a run from each sentence on and one up to each, so those within
    a longer copied passage cover all of it. How much white space lies
    between words doesn't count.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    place = np.flatnonzero((codes > 32) & (codes != 0xA0) & (codes != 0x3000))
    if not len(place):
        return np.empty((0, 4), np.int64)
    letters = codes[place]
    text_stops = np.cumsum([len(text) for text in texts])
    gap = np.diff(place, append=len(codes)) > 1
    ends = np.zeros(len(place) + 1, bool)
    ends[np.searchsorted(place, text_stops) - 1] = True  # for texts before the first letter, that is the place behind all
    ends[sentence_ends(letters, place, np.cumsum(codes == 10, dtype=np.int32), np.flatnonzero(gap))] = True
    last = np.flatnonzero(ends[:-1])
    first = np.concatenate([[0], last[:-1] + 1])
    owner = np.searchsorted(text_stops, place[first], "right")
    starts = place[first]
    stops = np.minimum(np.append(starts[1:], len(codes)), text_stops[owner])

    n = np.arange(len(owner))
    both = np.append(first, len(place))
    edges = both + np.concatenate([[0], np.cumsum(gap)])[both]  # a gap counts as one character
    from_each = np.searchsorted(edges, edges[:-1] + min_chars) - 1
    to_each = np.searchsorted(edges, edges[1:] - min_chars, "right") - 1
    whole = from_each < np.searchsorted(owner, owner, "right")
    also = to_each >= np.searchsorted(owner, owner)
    runs = np.sort(np.concatenate([n[whole] * len(n) + from_each[whole], to_each[also] * len(n) + n[also]]))
    runs = runs[np.diff(runs, prepend=-1) != 0]
    a, b = runs // len(n), runs % len(n)
    content = memoryview(letters.tobytes())
    prints = [xxhash.xxh3_64_intdigest(content[4 * x : 4 * y]) for x, y in zip(first.tolist(), both[1:].tolist())]
    marks = Prints(np.array(prints, np.uint64)).of(a, b + 1)
    offset = (text_stops - [len(text) for text in texts])[owner[a]]
    return np.column_stack([owner[a], marks.view(np.int64), starts[a] - offset, stops[b] - offset])


def repeated_here(runs: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Which rows of ``passages`` have an equal one at an earlier place of these texts."""
    doc, start = doc_ids[runs[:, 0]], runs[:, 2]
    order = np.lexsort((start, doc, runs[:, 1]))
    new = np.concatenate([[True], np.diff(runs[order, 1]) != 0])[: len(runs)]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    out = np.zeros(len(runs), bool)
    out[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return out


def without_spans(text: str, spans: list[tuple[int, int]]) -> tuple[str, list[int], list[int]]:
    """``text`` less the characters in ``spans``, the lines of which nothing is left, and those that lost a part."""
    stay, reach = [], 0
    for first, last in sorted(spans):
        if first > reach:
            stay.append((reach, first))
        reach = max(reach, last)
    if reach < len(text):
        stay.append((reach, len(text)))
    lines, removed, cut, start, at = [], [], [], 0, 0
    for number, line in enumerate(text.split("\n")):
        stop, rest = start + len(line), []
        while at < len(stay) and stay[at][1] <= start:
            at += 1
        k = at
        while k < len(stay) and stay[k][0] < stop:
            rest.append(text[max(start, stay[k][0]) : min(stop, stay[k][1])])
            k += 1
        left = "".join(rest)
        if len(left) == len(line) or not line.strip():
            lines.append(line)
        elif left.strip():
            lines.append(left.rstrip())
            cut.append(number)
        else:
            removed.append(number)
        start = stop + 1
    return "\n".join(lines), removed, cut


def line_print(line: str) -> int:
    """One signed 64-bit number for a line."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(line.encode())).view(np.int64))


def edits_for(length, max_edits: int):
    """How many edits a line of some length, the shorter of two, may be away from another: one for each 50 characters."""
    return np.minimum(max_edits, length // 50)


def segment_keys(lines: list[str], max_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys, and the number of the line that each is from.

    Two lines with the same numbers that are no more edits apart than their
    length allows share a key. Cut into one segment more than there may be
    edits, a line keeps one segment whole. Each line looks for the segments
    of lines of its own and of shorter lengths, only at places that the edits
    on either side of a segment can explain. Its own segments are among
    those. Lines that allow no edits have no keys.
    """
    codes = np.frombuffer("".join(f"{line}\n" for line in lines).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.array([len(line) for line in lines], np.int64)
    offsets = np.cumsum(sizes + 1) - sizes - 1
    letters = Prints(mixed(codes * GOLDEN))
    digit = (codes >= ord("0")) & (codes <= ord("9"))
    numeric = digit | np.concatenate([[False], digit[:-1]])  # with what ends each number
    counts = np.concatenate([[0], np.cumsum(numeric)])
    numbers = Prints(mixed(np.where(digit, codes, 1)[numeric] * GOLDEN)).of(counts[offsets], counts[offsets + sizes + 1])
    keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for gap in range(max_edits + 1):
        allowed = edits_for(sizes - gap, max_edits)
        for edits in range(max(1, gap), max_edits + 1):
            rows = np.flatnonzero(allowed == edits)
            length = sizes[rows] - gap
            short, n_long = np.divmod(length, edits + 1)
            start = np.zeros(len(rows), np.int64)
            for k in range(edits + 1):
                size, left = short + (k >= edits + 1 - n_long), edits - k
                low = np.maximum(0, np.maximum(start - k, start + gap - left))
                high = np.minimum(sizes[rows] - size, np.minimum(start + k, start + gap + left))
                for step in range(2 * edits + 1):
                    fits = low + step <= high
                    at = (offsets[rows] + low + step)[fits]
                    kind = (length[fits] * 16 + k).astype(np.uint64) * GOLDEN
                    keys.append(mixed(letters.of(at, at + size[fits]) + kind + numbers[rows[fits]]))
                    owners.append(rows[fits])
                start += size
    return np.concatenate(keys), np.concatenate(owners)


def length_blocks(lengths: np.ndarray, most_rows: int = 500, most_chars: int = 1_000_000) -> Iterator[np.ndarray]:
    """Row numbers by length, in blocks that are small when padded to their longest row; a longer row is alone."""
    order = np.argsort(lengths, kind="stable")
    start = 0
    for end in range(1, len(order) + 1):
        if end == len(order) or end - start == most_rows or (end - start + 1) * lengths[order[end]] > most_chars:
            yield order[start:end]
            start = end


def edit_distances(left: list[str], right: list[str], max_edits: int) -> np.ndarray:
    """The edit distance of each pair of texts longer than ``max_edits``; some larger number if it is over that.

    Bit-parallel edit distance in a band around the diagonal, for all pairs
    at once: each step reads one character of every right text, and a pair's
    bits hold how neighbouring distances in its band differ.
    """
    codes = lambda texts: [np.frombuffer(t.encode("utf-32-le"), np.uint32) for t in texts]
    out = np.zeros(len(left), np.int64)
    for rows in length_blocks(np.array([max(len(a), len(b)) for a, b in zip(left, right)], np.int64)):
        a, b = codes([left[k] for k in rows]), codes([right[k] for k in rows])
        n_a, n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
        width = max(n_b.max(), n_a.max()) + 1
        pattern = np.zeros((width + 2 * max_edits, len(rows)), np.uint32)
        text = np.full((width, len(rows)), 0xFFFFFFFF, np.uint32)
        for k, (x, y) in enumerate(zip(a, b)):
            pattern[max_edits : max_edits + len(x), k] = x + 1  # 0 lies outside the text
            text[: len(y), k] = y + 1
        up = np.full(len(rows), ((1 << (max_edits + 1)) - 1) << (63 - max_edits), np.uint64)
        down = np.zeros(len(rows), np.uint64)
        distance = np.full(len(rows), max_edits)
        for k in range(int(n_b.max())):
            equal = np.zeros(len(rows), np.uint64)
            for d in range(2 * max_edits + 1):
                equal |= (pattern[k + 2 * max_edits - d] == text[k]).astype(np.uint64) << np.uint64(63 - d)
            diagonal = (((equal & up) + up) ^ up) | equal | down
            right_up, right_down = down | ~(diagonal | up), diagonal & up
            past = k - (n_a - max_edits)  # 0 and more: along the last row of the matrix
            along = np.clip(62 - past, 0, 63).astype(np.uint64)
            step = np.where(
                past < 0,
                1 - (diagonal >> TOP).astype(np.int64),
                ((right_up >> along) & np.uint64(1)).astype(np.int64) - ((right_down >> along) & np.uint64(1)).astype(np.int64),
            )
            distance += np.where(k < n_b, step, 0)
            shifted = diagonal >> np.uint64(1)
            up, down = right_down | ~(shifted | right_up), shifted & right_up
        out[rows] = np.where(np.abs(n_a - n_b) <= max_edits, distance, max_edits + 1)
    return out


def within_edits(left: list[str], right: list[str], max_edits: int) -> np.ndarray:
    """Whether each pair of lines has the same numbers and is no more edits apart than their length allows."""
    most = edits_for(np.array([min(len(a), len(b)) for a, b in zip(left, right)], np.int64), max_edits)
    same = np.array([NUMBERS.findall(a) == NUMBERS.findall(b) for a, b in zip(left, right)], bool)
    return same & (edit_distances(left, right, max_edits) <= most)


def free_name(name: str, taken: list[str]) -> str:
    """``name``, with as many underscores behind it as it takes to differ from all ``taken``."""
    while name.lower() in (other.lower() for other in taken):
        name += "_"
    return name


def nearest_first(classes: DataFrame, firsts: DataFrame, items: DataFrame, allowed: Callable, max_edits: int) -> DataFrame:
    """id and head: for each line in ``classes`` the earliest line that it is itself close to and that stays.

    A class holds lines that are alike through others. Its earliest line
    stays and takes those that are close to it; what is left goes on in the
    same way, until no class has two lines.
    """
    open_lines = saved(classes.join(firsts.select(F.col("print").alias("id"), "first"), "id"), "alike-lines")
    done = None
    while True:
        head = open_lines.groupBy("class_id").agg(F.min(F.struct("first", "id"))["id"].alias("head"), F.count("*").alias("n"))
        pairs = open_lines.join(head.where("n > 1"), "class_id").where("id != head").select(F.col("head").alias("a"), F.col("id").alias("b"))
        near = saved(verified(pairs, items, allowed, lambda a, b: within_edits(a, b, max_edits)), "near-lines")
        found = near.select(F.col("b").alias("id"), F.col("a").alias("head"))
        done = found if done is None else done.unionAll(found)
        rest = open_lines.join(found.select("id"), "id", "left_anti").join(head.select(F.col("head").alias("id")), "id", "left_anti")
        open_lines = saved(rest, "alike-lines")
        if open_lines.isEmpty():
            return done


def dedupe_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 100) -> DataFrame:
    """Every row of ``docs`` with its text less what repeats, and columns n_lines, removed_lines and cut_lines.

    Of what is alike, the first by doc_id and place stays. Alike are:

    - lines that are equal, or have the same numbers and are one edit apart
      for each 50 characters, ``max_edits`` at most. Each is compared with
      the line that stays. They go if all their copies together have twice
      ``min_chars`` characters or more: two of a long line, or many of a short
      one, which texts may share by chance;
    - equal runs of neighbouring sentences that have ``min_chars`` characters
      together, also inside longer lines or when wrapped at other places.

    removed_lines has the numbers, from 0, of lines taken out, and cut_lines
    of those that lost a part. Rows with the same doc_id count as one
    document; rows without one take no part and keep their lines. A null text
    stays null with no lines. Other columns are handed through; where one has
    the name of a new column, the new one gets an underscore behind it.
    """
    text_mark = F.xxhash64(F.col("text").cast("string"))  # tells apart texts that have the same doc_id
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), text_mark.alias("text_mark")).where("doc_id is not null")

    def listed(owner: np.ndarray, n: int, **columns: np.ndarray) -> pa.Array:
        """For each of ``n`` rows the list of its structs; ``owner`` is sorted."""
        edges = pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32())
        return pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays(list(map(pa.array, columns.values())), names=list(columns)))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies in this task give their keys once
        for whole in batches:
            for batch in (whole.slice(k, 500) for k in range(0, len(whole), 500)):
                texts = [text or "" for text in batch.column(1).to_pylist()]
                lines, new = [], {}
                for k, text in enumerate(texts):
                    start = 0
                    for line in text.split("\n"):
                        if line.strip():
                            mark = line_print(line)
                            lines.append((k, mark, start, start + len(line)))
                            if len(line) >= 50 and mark not in seen:
                                seen.add(mark)
                                new[mark] = k, line
                        start += len(line) + 1
                if len(seen) > MOST_SEEN:
                    seen.clear()
                keys, line = segment_keys([x[1] for x in new.values()], max_edits)
                order = np.argsort(line, kind="stable")
                key, line = keys[order].view(np.int64), line[order]
                holder, marks = np.array([x[0] for x in new.values()], np.int64), np.array([*new], np.int64)
                lines, runs = np.array(lines, np.int64).reshape(-1, 4), passages(texts, min_chars)
                later = repeated_here(runs, batch.column(0).to_numpy())
                places = lambda t: {"start": t[:, 2].astype(np.int32), "stop": t[:, 3].astype(np.int32)}
                spans = [listed(t[:, 0], len(texts), print=t[:, 1], **places(t)) for t in (lines, runs[~later], runs[later])]
                columns = [batch.column(0), batch.column(2), *spans, listed(holder[line], len(texts), key=key, id=marks[line])]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_mark", "lines", "runs", "later_runs", "keys"])

    kind = "array<struct<print:long,start:int,stop:int>>"
    spans = f"lines {kind}, runs {kind}, later_runs {kind}"
    signed = saved(texts.mapInArrow(sign, f"doc_id long, text_mark long, {spans}, keys array<struct<key:long,id:long>>"), "line-keys")
    shared = saved(shared_keys(signed.select(F.inline("keys"))), "shared-keys")

    placed = lambda column: signed.select("doc_id", "text_mark", F.inline(column))
    place = F.struct("doc_id", "start")
    lines = placed("lines")
    firsts = lines.groupBy("print").agg(F.min(place).alias("first"), F.count("*").alias("n"), F.first(F.expr("stop - start")).alias("size"))
    compared = shared.select(F.col("id").alias("print"), F.lit(True).alias("compared")).distinct()
    # Lines that occur once and are like no other need nothing more.
    firsts = saved(firsts.join(compared, "print", "left").where("n > 1 or compared"), "first-lines")
    wanted = firsts.where("compared")
    # The first document with a line hands over its text; only documents that hold such a line are read again.
    asked = wanted.groupBy("first.doc_id").agg(F.collect_list("print").alias("prints"))  # a document's own lines at most

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, 1000) for k in range(0, len(whole), 1000)):
                found: dict[int, str] = {}
                for text, prints in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    marks = set(prints)
                    for line in (text or "").split("\n"):
                        if len(line) >= 50 and (mark := line_print(line)) in marks:
                            found[mark] = line
                pairs = [np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64) for line in found.values()]
                columns = [
                    pa.array(found, pa.int64()),
                    pa.array(map(len, found.values()), pa.int64()),
                    pa.array([bitmap(window_hashes(p, 2)) for p in pairs], pa.binary()),
                    pa.array(found.values(), pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "bits", "body"])

    bodies = texts.join(asked, "doc_id").select("text", "prints").mapInArrow(gather, "id long, size long, bits binary, body string")
    items = saved(bodies.dropDuplicates(["id"]), "lines")

    def allowed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """An edit changes at most two of a line's character pairs into two others."""
        most = edits_for(np.minimum(a, b), max_edits)
        return np.where(np.abs(a - b) <= most, 4 * most, -1)

    classes = link_classes(shared, items, allowed, lambda a, b: within_edits(a, b, max_edits))
    heads = nearest_first(classes, wanted, items, allowed, max_edits).withColumnRenamed("id", "print")

    # Copies of one line can be very many; a saved table on the other side lets Spark split them over tasks.
    counted = firsts.join(heads, "print", "left").withColumn("head", F.coalesce("head", "print"))
    groups = counted.groupBy("head").agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("size")).alias("chars"))
    many = groups.where((F.col("n") > 1) & (F.col("chars") >= 2 * min_chars)).select("head", "first")
    later_lines = saved(counted.select("print", "head").join(many, "head").select("print", "first"), "repeated-lines")
    repeated_lines = placed("lines").join(later_lines, "print").where(place != F.col("first"))
    # A batch of texts hands over each passage once, so one that very many texts share is no large group.
    in_turn = F.rank().over(Window.partitionBy("print").orderBy("doc_id", "start"))
    repeated_runs = placed("runs").withColumn("turn", in_turn).where("turn > 1")
    repeats = reduce(DataFrame.unionAll, [t.select("doc_id", "text_mark", "start", "stop") for t in (repeated_lines, repeated_runs, placed("later_runs"))])
    own = docs.columns
    number, mark, gone = free_name("document", own), free_name("mark", own), free_name("gone", own)
    # A document's own lines at most.
    repeats = repeats.groupBy(F.col("doc_id").alias(number), F.col("text_mark").alias(mark)).agg(F.collect_list(F.struct("start", "stop")).alias(gone))

    new = [free_name(name, own) for name in ("n_lines", "removed_lines", "cut_lines")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, 1000) for k in range(0, len(whole), 1000)):
                rows = []
                edges = batch.column(gone).offsets.to_numpy()
                spans = list(zip(*(column.to_pylist() for column in batch.column(gone).flatten().flatten())))
                edges = (edges - edges[0]).tolist()
                for text, a, b in zip(batch.column("text").to_pylist(), edges, edges[1:]):
                    done = without_spans(text, spans[a:b]) if text and a < b else (text, [], [])
                    rows.append((0 if text is None else text.count("\n") + 1, *done))
                n_lines, left, removed, parts = zip(*rows)
                columns = [pa.array(left, batch.column(c).type) if c == "text" else batch.column(c) for c in own]
                more = [pa.array(n_lines, pa.int64()), pa.array(removed, pa.list_(pa.int32())), pa.array(parts, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([*columns, *more], names=[*own, *new])

    same_text = (docs["doc_id"].cast("long") == F.col(number)) & (text_mark == F.col(mark))
    # Repeats grow with the corpus, so they are never sent to every executor.
    joined = docs.join(repeats.hint("merge"), same_text, "left").drop(number, mark)
    schema = StructType([*docs.schema.fields])
    for name, kind in zip(new, (LongType(), ArrayType(IntegerType()), ArrayType(IntegerType()))):
        schema = schema.add(name, kind)
    return joined.mapInArrow(cut, schema)


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored document without the lines and passages that an earlier document or line has."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return dedupe_lines(docs).select("doc_id", "n_lines", "removed_lines", "cut_lines", "text")
