"""Documents made up for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, score double, _cut string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioubdklmnrst", k=draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, short, very long, repeated and copied texts, repeated and null ids, clashing columns."""
    long = words(1, 60_000)
    near = words(2, 300)
    rows = [
        (1, words(3, 80)), (2, None), (3, ""), (4, "one two"), (5, "one two"), (6, long), (7, near), (7, near),
        (8, near + " and more"), (None, near), (None, "lost id"), (9, "ab " * 400), (10, words(3, 80)), (11, "é" * 300), (12, " \n\t "),
    ]
    return spark.createDataFrame([(i, t, f"site{n % 4}", 0.5, "x") for n, (i, t) in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
