"""Bounded samples of labelled texts for fitting small models."""

from __future__ import annotations

import zlib
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.session import materialize


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, keep=None, chars: int = 20_000) -> list[tuple[str, int]]:
    """Up to ``rows`` (text, label) pairs, chosen and ordered by a hash of doc_id.

    Only the ids of the chosen rows, at most ``rows``, are sent to the documents. A
    document with several labels or rows counts once, with the largest label and text.
    Rows without doc_id, label or text are left out. ``keep`` is a condition on doc_id.
    Texts are whole, since a label may rest on any passage. The sample takes at most
    ``rows * chars`` characters on the driver; if it has more, the longest texts are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("_label")).dropna()
    if keep is not None:
        known = known.filter(keep)
    known = known.groupBy("doc_id").agg(F.max("_label").alias("_label"))
    mark = F.xxhash64("doc_id")
    chosen = known.orderBy(mark, "doc_id").limit(rows)
    texts = documents.select("doc_id", F.col("text").alias("_text")).dropna()
    found = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.max("_text").alias("_text"), F.max("_label").alias("_label"))
    found, _ = materialize(found, "labelled-texts")
    lengths = sorted(n for n, in found.select(F.length("_text")).collect())
    fitting = sum(total <= rows * chars for total in accumulate(lengths))
    if fitting < len(lengths):
        found = found.filter(F.length("_text") < lengths[fitting])
    return [(text, label) for _, text, label in sorted(found.collect(), key=lambda r: (zlib.crc32(str(r[0]).encode()), r[0]))]
