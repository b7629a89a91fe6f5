"""Small tables of documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def prose():
    """Makes texts of invented words; equal seeds give equal texts."""

    def make(seed: int, words: int) -> str:
        chance = random.Random(seed)
        return " ".join("".join(chance.choice("abcdefghinorstu") for _ in range(chance.randint(2, 8)))
                        + chance.choice(["", "", "", ",", ".\n"]) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def table(spark):
    """Makes a documents table of (doc_id, text) pairs."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOCUMENTS)

    return make
