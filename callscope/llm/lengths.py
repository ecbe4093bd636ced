"""Token totals, quantiles and truncated totals for every context limit, from one exact histogram.

Documents are encoded once and counted by length. Everything asked later about a
context limit follows from sums over the histogram, which has one row per length.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.totals import totals_before
from callscope.session import materialize

#: The split pattern that belongs to the rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


#: White space in runs so long that the pattern's look-ahead would exhaust the stack.
BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


@functools.lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_count(encoding, text: str) -> int:
    """Number of tokens of the whole text.

    A very long run of white space is one piece, without its last character if more text
    follows; it is encoded apart from the text around it, which gives the same tokens.
    """
    total = at = 0
    for run in BLANKS.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        total += len(encoding.encode_ordinary(text[at : run.start()])) + len(encoding._encode_single_piece(text[run.start() : end]))
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def encoded_lengths(documents: DataFrame, ranks: str) -> DataFrame:
    """doc_id and n_tokens of every document, encoded whole; 0 for null and empty texts."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            counts = pa.array([token_count(encoding, t) if t else 0 for t in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], ["doc_id", "n_tokens"])

    kept = documents.select("doc_id", "text")
    return kept.mapInArrow(lengths, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """What each context limit means for the corpus, one row per length that occurs.

    - context_limit: the length, in tokens
    - documents, tokens: documents of exactly this length, and their tokens
    - longer_documents, longer_tokens: the same for all longer ones
    - documents_within, tokens_within: documents that fit whole, and their tokens
    - tokens_truncated: tokens left when every document is cut to the limit

    No documents give no rows.
    """
    sums = lengths.groupBy(F.col("n_tokens").alias("context_limit")).agg(F.count(F.lit(1)).alias("documents"))
    sums, _ = materialize(sums.withColumn("tokens", F.col("context_limit") * F.col("documents")), "length-counts")
    suffix = totals_before(
        sums, [F.col("context_limit").desc()], {"longer_documents": "documents", "longer_tokens": "tokens"}, "lengths"
    )
    whole = sums.agg(F.sum("documents").alias("_documents"), F.sum("tokens").alias("_tokens"))
    within = F.col("_tokens") - F.col("longer_tokens")
    return suffix.crossJoin(F.broadcast(whole)).select(
        "context_limit", "documents", "tokens", "longer_documents", "longer_tokens",
        (F.col("_documents") - F.col("longer_documents")).alias("documents_within"),
        within.alias("tokens_within"),
        (within + F.col("context_limit") * F.col("longer_documents")).alias("tokens_truncated"),
    )


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut to ``limit``, whether or not that length occurs."""
    cut = F.least(F.col("context_limit"), F.lit(limit)) * F.col("documents")
    return histogram.agg(F.coalesce(F.sum(cut), F.lit(0))).first()[0]


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of all documents do not exceed; null without documents."""
    enough = F.col("documents_within") >= F.lit(share) * (F.col("documents_within") + F.col("longer_documents"))
    return histogram.filter(enough).agg(F.min("context_limit")).first()[0]
