"""Small helpers for work on batches of texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes not to be a column of ``rows``."""
    while name in rows.columns:
        name = f"_{name}"
    return name


def slices(texts: list[str], chars: int = 1 << 20) -> Iterator[slice]:
    """Cut a batch into runs of about ``chars`` characters, so that what is made of a run stays small.

    A longer text is a run of its own.
    """
    start = held = 0
    for k, text in enumerate(texts):
        if held and held + len(text) > chars:
            yield slice(start, k)
            start, held = k, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
