from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="session")
def prose():
    """Makes texts of invented words, the same for the same seed."""
    def make(seed: int, words: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choice("abcdefghijklm") for _ in range(draw.randint(2, 7))) for _ in range(words))
    return make


@pytest.fixture
def documents(spark):
    """A table of documents from texts; ids count from 0."""
    def make(*texts: str | None):
        return spark.createDataFrame([(i, t, None, "s", None) for i, t in enumerate(texts)], COLUMNS)
    return make
