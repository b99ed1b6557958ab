"""Helpers shared by the tests of the corpus operators."""

import os
import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from (id, text) pairs."""

    def make(pairs):
        rows = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in pairs]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make


@pytest.fixture
def prose():
    """Made-up sentences of random words."""
    rng = random.Random(4)
    syllables = "ba ke li mo nu ra se ti vo zu dor fen gil han".split()

    def text(words: int) -> str:
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))

    return text

