from __future__ import annotations

import pytest

# Texts made up for the tests, with null, empty, blank, very long, repeated and non-ASCII ones.
TEXTS = [
    None,
    "",
    " \n\t ",
    "One",
    "two words",
    "Äpfel und Birnen,  sagte sie \n \n leise.",
    "the cat sat on the mat and looked at the small red bird over there",
    "The cat sat on the mat and looked at the small red bird over there",
    "the cat  sat on the mat and\nlooked at the small red bird over there",
    "he said the cat sat on the mat and looked at the small red bird over there again",
    "mail a.b@x.org or +1 (555) 010-9999, from 10.0.0.1 with 4111 1111 1111 1111",
    " ".join(f"word{i % 977} tail{i % 31}." for i in range(20_000)),
    "x" * 50_000,
]


@pytest.fixture
def texts() -> list[tuple[int | None, str | None]]:
    return [*enumerate(TEXTS), *((i + 100, t) for i, t in enumerate(TEXTS)), (None, "no id")]


@pytest.fixture
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "a") for i, t in texts], "doc_id long, text string, size int, word string")


@pytest.fixture
def no_docs(docs):
    return docs.where("false")
