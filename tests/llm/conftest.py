"""Small tables with odd rows, made up for these tests."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: null, empty, blank, long and repeated texts, ties, null keys, and a column named like an output."""
    words = " ".join(f"w{k % 97}x{k % 31}" for k in range(30_000))
    base = [f"word{k}" for k in range(60)]
    near = " ".join(base[:30] + ["other"] + base[31:])
    rows = [
        (1, None, "en", "a", 0), (2, "", "en", "a", 0), (3, " \n\t ", None, None, 4), (4, words, "en", "b", len(words)),
        (5, " ".join(base), "en", "b", 1), (6, " ".join(base), "en", "a", 1), (7, near, "de", "c", 1), (8, "one two three", "de", "c", 1),
        (8, "one two three", "de", "c", 1), (9, "ein  zwei\n\nÄrger ▁ \x00 😀 　 end ", "de", None, 1), (None, "no id here at all my friend", "en", "b", 1),
        (10, "shared id with one text of its own", "en", "b", 1), (10, "another text under the same id as before", "en", "b", 1),
    ]
    return spark.createDataFrame([(*r, 0.5, "kept") for r in rows], DOCUMENTS + ", score double, node string")


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
