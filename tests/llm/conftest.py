"""Small made-up documents for the tests of the training-data operations."""

from __future__ import annotations

import pytest

KINDS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows and an extra column."""
    long = " ".join(f"word{i % 977} and more." for i in range(60_000))
    rows = [
        (1, None, "en", "a", None, None), (2, "", None, None, 0, "x"), (3, " \n\t ", "en", "a", 4, "x"),
        (4, "One short text.", "en", "b", 15, None), (4, "One short text.", "en", "b", 15, None),
        (None, "One short text.", "en", None, 15, "y"), (5, long, "en", "a", len(long), "z"), (6, "été où 日本語 😀", "fr", "b", 9, "z"),
    ]
    return spark.createDataFrame(rows, KINDS)
