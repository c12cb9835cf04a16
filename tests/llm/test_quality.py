"""The quality classifier on held-out documents, and on odd rows."""

from __future__ import annotations

import os
import tracemalloc



import pandas as pd

from tideline.llm import quality
from tideline.llm.quality import score


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").dropDuplicates(["text"])
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    fitted, held = (labels.where(f"pmod(xxhash64(doc_id, 1), 3) {c} 0") for c in ("<>", "="))
    seen = score(docs, fitted).join(held, "doc_id").select("verdict.rejected", "quality", held["toxic"]).toPandas()
    poor, toxic = seen["quality"] == 0, seen["toxic"] == 1
    assert seen[poor]["rejected"].mean() > 0.97
    assert seen[toxic]["rejected"].mean() > 0.8
    assert seen[~poor & ~toxic]["rejected"].mean() < 0.01


def test_odd_rows_and_empty_tables(spark, make_docs):
    docs = make_docs([(1, None), (2, ""), (3, "plain words here", None), (3, "plain words here", None), (None, "x" * 100_000)])
    labels = spark.createDataFrame([(1, 0, 0), (3, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = score(docs.withColumn("verdict", docs["lang"]).withColumn("e", docs["lang"]), labels)
    assert got.count() == 5
    assert got.columns == [*docs.columns, "e", "verdict"]
    assert score(docs, labels.limit(0)).where("verdict.rejected").count() == 0
    assert score(docs.limit(0), labels).count() == 0


def test_words_of_many_texts_take_little_memory():
    # Made-up texts of 1,000 words, of which 200 differ.
    texts = pd.Series([" ".join(f"word{chr(97 + i % 20)}{chr(97 + i % 10)}{chr(97 + (i + n) % 25)}" for i in range(1_000)).encode() for n in range(500)])
    tracemalloc.start()
    try:
        told = quality._family_words(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert told["words"].map(set).tolist() == [set(quality.text_words(t)) for t in texts]
    assert peak < 10_000_000
