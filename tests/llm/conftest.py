"""Rows for the tests of the text operators. All texts here are made up for the tests."""

import pytest

ODD_TEXTS = [
    None, "", " ", "a", "  two  blanks ", "line\n \n break \t tab", "x" * 5000,
    "É́clair ça va? ŁÓDŹ 漢字 😀😀 İstanbul Σας", "the same text twice", "the same text twice",
    "it's we'll I'd 12345 a1b2 <|endoftext|> <|startoftext|>x", "no break space\x1cbar",
    "word " * 3000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, repeated rows, long texts and extra columns of clashing names."""
    rows = [(i, t, "kept out", i) for i, t in enumerate(ODD_TEXTS)] + [(1, "", "kept out", 1)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, id string, length int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
