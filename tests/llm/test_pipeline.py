"""The corpus pipeline on stored documents with one made-up case for each stage."""

from __future__ import annotations

import itertools
import os
import random

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def folder(spark, tiny, tmp_path_factory):
    """The small stored tables with documents added that are made up from the words of a good one."""
    path = str(tmp_path_factory.mktemp("corpus"))
    read = lambda name: spark.read.parquet(f"{tiny}/{name}.parquet")
    labels, docs = read("labels"), read("documents")
    good = docs.join(labels.where("quality = 1 and toxic = 0"), "doc_id").where("lang = 'en'")
    words = [w for r in good.orderBy("doc_id").limit(20).collect() for w in r.text.lower().replace(".", "").replace(",", "").split()]
    item = read("benchmark").where(F.size(F.split("text", " ")) > 20).orderBy("item_id").first().text

    def prose(seed: int, edited: bool = False) -> str:
        draw, sentences = random.Random(seed), []
        for _ in range(6):
            sentence = draw.sample(words, 60)
            if edited:
                sentence[30] = "unchangeable"
            sentences.append(" ".join(sentence).capitalize() + ".")
        return "\n\n".join(sentences)

    planted = {
        "clean": prose(1),
        "other": prose(2),
        "junk": "buy now " * 300,
        "copy": prose(1).replace("\n\n", "\n \n"),
        "near copy": prose(2, edited=True),
        "leak": f"{prose(3)}\n{item}\n{prose(4)}",
    }
    rows = [(10**6 + k, text, "en", "made-up", len(text)) for k, text in enumerate(planted.values())]
    spark_rows = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.unionByName(spark_rows.select(*[F.col(f.name).cast(f.dataType) for f in docs.schema])).write.parquet(f"{path}/documents.parquet")
    labels.write.parquet(f"{path}/labels.parquet")
    read("benchmark").write.parquet(f"{path}/benchmark.parquet")
    return path, {name: 10**6 + k for k, name in enumerate(planted)}


def test_each_stage_drops_its_own_case(spark, folder):
    path, ids = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    schema, left = docs.schema, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, path), "stage")
        assert docs.schema == schema
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        left.append([case for case, doc_id in ids.items() if doc_id in kept])
    assert left == [
        ["clean", "other", "copy", "near copy", "leak"],
        ["clean", "other", "near copy", "leak"],
        ["clean", "other", "leak"],
        ["clean", "other"],
    ]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(text.strip() for text in texts.values())

    pieces: dict[int, list] = {}
    for r in corpus_pipeline.pack_sequences(spark, docs, path).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    assert set(pieces) == set(texts)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id, own in pieces.items():
        own.sort(key=lambda r: r.start)
        assert [r.start for r in own] == [0, *itertools.accumulate(r.length for r in own[:-1])]
        ids_of = np.frombuffer(b"".join(r.token_ids for r in own), "<u4").tolist()
        assert ids_of == tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [2]


def test_pipeline_of_odd_and_empty_documents(spark, folder, tmp_path):
    path, _ = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{path}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    odd = [(1, None), (2, ""), (3, " \n\t"), (None, "no id"), (4, "one word"), (4, "one word")]
    rows = spark.createDataFrame(odd, "doc_id long, text string")
    for column in docs.schema.fields[2:]:
        rows = rows.withColumn(column.name, F.lit(None).cast(column.dataType))
    assert docs.columns[:2] == ["doc_id", "text"]
    for rows in (rows, rows.limit(0)):
        rows.write.mode("overwrite").parquet(str(tmp_path / "documents.parquet"))
        assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
