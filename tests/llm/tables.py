"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, anchors string, features int"


def words(seed: int, n: int) -> str:
    """n made-up words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def documents(spark, texts, first=0):
    """A table of the texts, with columns whose names the operators use themselves."""
    rows = [(first + i, t, None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, tiny, very long, repeated and non-ASCII texts."""
    return [None, "", " \t\n", "one", "one", "a b c", words(1, 30_000), "é日本 😀 " * 5, "x" * 30_000, words(2, 40), words(2, 40)]
