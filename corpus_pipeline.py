"""Turn raw documents into a training mix of piece ids.

Documents of poor quality and toxic ones go, one document of each group of near
copies stays, sources are mixed to their target weights, and the result is encoded.
Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import mixing, near_copies, pieces, quality, toxicity
from callscope.llm.jobs import tokenizer_path
from callscope.session import materialize
from callscope.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the compression classifier takes for good ones."""
    model = quality.train_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model).filter("score >= 0.5").select(*docs.columns)


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic language."""
    model = toxicity.train_severity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_severity(docs, model).filter(~F.col("toxic")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one_per_class(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, their copies numbered."""
    return mixing.mixed_documents(docs, copy="_copy")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with merge-dropout that differs between its copies."""
    return pieces.encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"), copy="_copy").drop("text", "_copy")


STAGES = [
    ("quality", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near copies", drop_near_copies),
    ("mixing", mix_by_source),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
