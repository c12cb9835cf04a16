"""The whole pipeline on the small corpus."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_work_on_what_the_last_one_kept(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder).checkpoint()
        assert out.dtypes == docs.dtypes
        sizes.append(out.count())
        docs = out
    assert sizes[0] < 1000 and sizes[1] < sizes[0] and sizes[2] == sizes[1]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.where("piece = 0").count() == sizes[3]
