"""Corpus jobs over a data folder: each takes a session and the folder of the Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import lengths, main_text, mixing, nearest, pieces, quality, token_files, topk, toxicity
from callscope.llm import near_copies as near_copy_join
from callscope.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to seekable files, read them back, and say where each lies."""
    place = token_files.new_folder(spark)
    files = token_files.write_token_files(read_table(spark, folder, "documents"), place, tokenizer_path("word_bpe_49k.json"), 2)
    return token_files.read_token_files(files, place, keep_ids=False)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one."""
    return nearest.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def best_matching_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty largest integer inner products of every twentieth vector with all others."""
    return topk.top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def piece_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids with merge-dropout, and whether they decode to its exact text."""
    model = tokenizer_path("piece_bpe_32k.model")
    decoded = pieces.decode_pieces(pieces.encode_pieces(read_table(spark, folder, "documents").select("doc_id", "text"), model), model)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), same.alias("lossless"), "token_ids")


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """What each context limit leaves of the corpus in documents and tokens."""
    counted = lengths.encoded_lengths(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))
    return lengths.length_histogram(counted)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents from a model that a third of the ids is held out from."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality.train_quality(documents, read_table(spark, folder, "labels"), ~held_out)
    scored = quality.score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.train_severity(documents, read_table(spark, folder, "labels"))
    return toxicity.score_severity(documents.select("doc_id", "text"), model).drop("text")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to, and its number of links."""
    return near_copy_join.join_near_copies(read_table(spark, folder, "documents")).drop("text_hash", "class_key")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    found = main_text.extract_main_text(pages, main_text.train_labeller(pages))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
