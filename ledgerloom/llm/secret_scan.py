"""Find credentials in texts: fixed patterns, and strings that context and known identifiers don't explain."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import saved


#: Kinds in the order that spans with the same start are listed in.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_HINT = re.compile(r"(?:passw|secret|token|api_?key)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: Runs shorter than 24 are no findings, and none can start inside a run.
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings with letters and digits that could be a credential.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
SENSITIVE = re.compile(
    r"passw|secret|token|api|key|auth|bearer|credential|private|access|login|pwd|signature", re.IGNORECASE | re.ASCII
)
IDENTIFIER = r"([A-Za-z_][A-Za-z0-9_]{3,})"
CONTEXT = 80

FOUND_SCHEMA = (
    "doc_id long, base array<struct<start:long,kind:int,stop:long>>, "
    "candidates array<struct<start:long,stop:long,before:string,text:string,after:string>>"
)
SCAN_SCHEMA = "doc_id long, spans array<struct<kind:string,start:long,stop:long,novelty:double>>"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the fixed patterns' findings, sorted."""
    out = []
    if ASSIGN_HINT.search(text):
        out += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        out += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    out += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(out)


def candidates(text: str) -> list[dict]:
    """Strings that may be a credential, with a sensitive word just before them, and their surroundings."""
    out = []
    if SENSITIVE.search(text):
        for m in CANDIDATE.finditer(text):
            before = text[max(0, m.start() - CONTEXT) : m.start()]
            if SENSITIVE.search(before[-40:]):
                after = text[m.end() : m.end() + CONTEXT]
                out.append({"start": m.start(), "stop": m.end(), "before": before, "text": m[0], "after": after})
    return out


def find_spans(docs: DataFrame) -> DataFrame:
    """Pattern findings and candidates of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("stop", pa.int64())])
        parts = pa.struct([("start", pa.int64()), ("stop", pa.int64()), *((n, pa.string()) for n in ("before", "text", "after"))])
        for whole in batches:
            for batch in (whole.slice(k, 500) for k in range(0, len(whole), 500)):
                texts = [text or "" for text in batch.column(1).to_pylist()]
                base = [[dict(zip(("start", "kind", "stop"), s)) for s in pattern_spans(text)] for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(base, pa.list_(types)), pa.array(map(candidates, texts), pa.list_(parts))],
                    names=["doc_id", "base", "candidates"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, FOUND_SCHEMA)


def identifier_dictionary(found: DataFrame, max_words: int) -> bytes:
    """The identifiers around candidates that most rows share, the commonest last, where zstandard sees them nearest."""
    around = F.explode("candidates").alias("c")
    words = F.array_distinct(F.regexp_extract_all(F.concat_ws(" ", "c.before", "c.after"), F.lit(IDENTIFIER), F.lit(1)))
    counted = found.select(around).select(F.explode(words).alias("word")).groupBy("word").count().where("count > 1")
    top = counted.orderBy(F.desc("count"), "word").limit(max_words).collect()
    return " ".join(row.word for row in reversed(top)).encode()


def novelty(compressor: zstandard.ZstdCompressor, before: str, text: str, after: str) -> float:
    """Compressed bytes that ``text`` adds to its surroundings, for each of its own bytes."""
    around = f"{before} {after}".encode()
    body = text.encode()
    # The surroundings come first in both, so that what they share with the text costs nothing.
    return (len(compressor.compress(around + b" " + body)) - len(compressor.compress(around + b" "))) / len(body)


def scan_secrets(docs: DataFrame, min_novelty: float = 0.7, max_words: int = 4_000) -> DataFrame:
    """Spans of likely secrets in every whole text, one row per row of ``docs`` (doc_id, text).

    Fixed patterns give the kinds assign, access and hex. Kind novel are
    strings of 16 characters or more, with letters and digits, just after a
    sensitive word, that add at least ``min_novelty`` compressed bytes per
    byte to their surroundings, with zstandard primed by the ``max_words``
    commonest identifiers of such surroundings. A string that a pattern has
    found already isn't listed again. Positions are code points, ends are
    exclusive. A null or empty text has no spans.
    """
    found = saved(find_spans(docs), "secret-candidates")
    known = identifier_dictionary(found, max_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        primed = {"dict_data": zstandard.ZstdCompressionDict(known, zstandard.DICT_TYPE_RAWCONTENT)} if known else {}
        compressor = zstandard.ZstdCompressor(level=3, write_content_size=False, **primed)
        types = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("novelty", pa.float64())])
        for batch in batches:
            spans = []
            for base, more in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                rows = [(s["start"], s["kind"], s["stop"], None) for s in base]
                for c in more:
                    if not any(start < c["stop"] and c["start"] < stop for start, _, stop, _ in rows):
                        new = novelty(compressor, c["before"], c["text"], c["after"])
                        if new >= min_novelty:
                            rows.append((c["start"], 3, c["stop"], new))
                spans.append([{"kind": KINDS[k], "start": a, "stop": b, "novelty": n} for a, k, b, n in sorted(rows, key=lambda r: r[:3])])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(types))], names=["doc_id", "spans"])

    return found.mapInArrow(run, SCAN_SCHEMA)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of the pattern findings in each stored document, their digest, and all spans as text."""
    found = scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s.kind != "novel")
    return found.select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count("novel"),
    )
