"""Small document tables that the tests build; all texts, credentials and copies in them are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def table(spark, texts: dict | list):
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], SCHEMA)


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def corpus() -> dict:
    """Exact and near copies, shared passages, odd white space, stutter, empty and null texts."""
    shared, base = prose(1, 90), prose(2, 200)
    edited = base.split()
    edited[50] = "changed"
    return {
        0: prose(3, 150) + " " + shared + " " + prose(4, 30),
        2: base,
        3: base,
        5: " ".join(edited),
        7: shared + "\n" + prose(5, 120),
        8: "",
        9: None,
        11: "one two",
        12: "One  Two\n",
        13: "again " * 300,
        14: "é ü " + prose(6, 40) + " " + shared,
        15: " \t\n ",
        -4: prose(7, 3000) + " " + shared,
    }
