"""Small document tables that the tests of the corpus operators build."""

from __future__ import annotations

import os

import pytest

from voltcensus.llm.subwords import load_vocabulary


@pytest.fixture
def documents(spark):
    """A function making a documents table of (doc_id, text, source) rows."""

    def make(rows):
        return spark.createDataFrame(rows, "doc_id long, text string, source string")

    return make


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts with every kind of white space, scripts without pieces, and extreme lengths."""
    return [
        None, "", " ", "  two  spaces ", "\n\tA\r\nb\n", "naïve ▁ café", "日本語 текст 🙂🙂", " x\x00y", "the the the",
        "x" * 3000, "an other " * 4000, "</s><s><0x41>",
    ]
