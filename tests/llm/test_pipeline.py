"""The chain of corpus jobs on small documents, with extra columns that are named like its own."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from callscope.llm import mixing, near_copies, pieces

CLASHING = ["key", "_key", "of", "mark", "times", "rule", "copy", "node", "prefix"]


@pytest.fixture(scope="module")
def crowded(documents):
    return documents.drop("node").withColumns({c: F.lit(c) for c in CLASHING})


def test_extra_columns_pass_all_stages(crowded, tokenizers_dir):
    model = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    kept = near_copies.keep_one_per_class(crowded)
    mixed = mixing.mixed_documents(kept, copy="number")
    encoded = pieces.encode_pieces(mixed, model, copy="number")
    assert kept.columns == crowded.columns and encoded.columns == [*crowded.columns, "number", "token_ids"]
    rows = pieces.decode_pieces(encoded, model).collect()
    assert rows and all(r[c] == c for r in rows for c in CLASHING) and all(r["decoded"] == (r["text"] or "") for r in rows)


def test_the_pipeline_keeps_its_promises(spark, data_root):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    folder = f"{data_root}/sf0.001"
    encoded = corpus_pipeline.run(spark, folder)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    assert encoded.columns == [*(c for c in documents.columns if c != "text"), "token_ids"]
    assert 0 < encoded.select("doc_id").distinct().count() < documents.count()
    assert encoded.join(documents, "doc_id", "left_anti").count() == 0
