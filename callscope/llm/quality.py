"""Quality scores from how well a text compresses with dictionaries of good and of bad text.

A text like those that people marked as good shrinks more with a dictionary of good
texts than with one of bad texts. The difference of the two compressed sizes and the
size itself, both per byte of text, become a probability by logistic regression on
labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.samples import labelled_sample

LEVEL = 3


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last one is the constant."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + ridge * w)
    return w


class CompressionModel:
    """Two dictionaries and the calibration of what they measure."""

    def __init__(self, good: bytes, bad: bytes, centre=(0.0, 0.0), spread=(1.0, 1.0), weights=(1.0, 0.0, 0.0)):
        self.good, self.bad = good, bad
        self.centre, self.spread, self.weights = np.array(centre), np.array(spread), np.array(weights)
        self._zips = None

    def __getstate__(self):
        return {**self.__dict__, "_zips": None}

    def measure(self, texts: list[str]) -> np.ndarray:
        """Size difference (bad less good) and size with the good dictionary, per byte; zeros for empty texts."""
        if self._zips is None:
            self._zips = []
            for data in (self.good, self.bad):
                words = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                words.precompute_compress(level=LEVEL)
                self._zips.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_checksum=False))
        out = np.zeros((len(texts), 2))
        for k, data in enumerate(t.encode() for t in texts):
            if data:
                good, bad = (len(z.compress(data)) for z in self._zips)
                out[k] = (bad - good) / len(data), good / len(data)
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of good quality."""
        x = (self.measure(texts) - self.centre) / self.spread
        return 1 / (1 + np.exp(-np.clip(np.c_[x, np.ones(len(x))] @ self.weights, -30, 30)))


def spread_pieces(texts: list[bytes], size: int, piece: int = 128) -> bytes:
    """At most ``size`` bytes in pieces that lie evenly all through the texts."""
    whole = b"\n".join(texts)
    if len(whole) <= size:
        return whole
    return b"".join(whole[a : a + piece] for a in np.linspace(0, len(whole) - piece, size // piece).astype(int))


def fit_compression(sample: list[tuple[str, int]], dictionary_bytes: int = 400_000) -> CompressionModel:
    """Build dictionaries from one half of the sample and calibrate on the other.

    Each dictionary takes pieces from all through the texts of its kind. Without texts of
    either kind, in either half, every text scores the share of good ones in the
    sample (0.5 for an empty sample).
    """
    halves = sample[0::2], sample[1::2]
    kinds = [[t.encode() for t, label in halves[0] if label == kind and t] for kind in (1, 0)]
    if not all(kinds) or len({label for _, label in halves[1]}) < 2:
        share = (sum(label for _, label in sample) + 1) / (len(sample) + 2)
        return CompressionModel(b"", b"", weights=(0.0, 0.0, np.log(share / (1 - share))))
    model = CompressionModel(*(spread_pieces(texts, dictionary_bytes) for texts in kinds))
    x = model.measure([t for t, _ in halves[1]])
    model.centre, model.spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    model.weights = logistic((x - model.centre) / model.spread, np.array([label for _, label in halves[1]], dtype=float))
    return model


@functools.lru_cache(maxsize=2)
def _loaded(data: bytes):
    return pickle.loads(data)


def train_quality(documents: DataFrame, labels: DataFrame, keep: Column | None = None, rows: int = 6_000) -> CompressionModel:
    """Fit on up to ``rows`` labelled documents for which ``keep``, a condition on doc_id, holds."""
    return fit_compression(labelled_sample(documents, labels, "quality", rows, keep))


def score_quality(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """The rows and columns of ``documents`` plus ``score``, 0 to 1, from the whole text.

    A null text counts as empty. A column that is already called score is replaced.
    """
    rows, data = documents.drop("score"), pickle.dumps(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _loaded(data).score([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, "score"])

    return rows.mapInArrow(score, rows.withColumn("score", F.lit(0.0)).schema)
