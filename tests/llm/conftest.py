"""Tables of odd documents, made up for the tests."""

import os

import pytest

LONG = "tiny words in a very long text " * 30_000
ODD = [(1, "The same short text."), (2, "The same short text."), (2, "The same short text."), (3, ""), (4, None), (5, " \n\t "),
       (None, "Text without an id, número 12."), (6, LONG), (7, "<|endoftext|> é \U0001f389 <|startoftext|>"), (8, "123 456 !!!")]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULLs, blanks, ties, repeated rows, a long text, and columns whose names operators use themselves."""
    rows = [(i, t, "en", 0.5, 1, "x") for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, fingerprint int, row string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
